"""DuckDB statement of the daily snapshots, by brute force: every date joined with its two months of rows."""

import datetime as dt

from costlens.functions.sql_text import date, merged_metering, rdiv, rnd, ts

START = dt.date(2024, 1, 1)
END = dt.date(2024, 3, 31)
_FIRST_ROW = dt.datetime(2023, 12, 1)
_LAST_ROW = dt.datetime(2024, 3, 31, 23, 59, 59, 999999)

_COST = "CAST(CAST({v} AS DECIMAL(24,6)) * CAST(rate AS DECIMAL(6,2)) AS DECIMAL(31,8))"

DAILY_SNAPSHOTS = f"""
WITH dates AS (SELECT CAST(range AS DATE) AS sd
               FROM range({date(START)}, {date(END + dt.timedelta(days=1))}, INTERVAL 1 DAY)),
merged AS {merged_metering(f"start_time >= {ts(_FIRST_ROW)} AND start_time <= {ts(_LAST_ROW)}")},
per AS (SELECT d.sd, m.account_id,
               sum(CASE WHEN m.start_time >= CAST(date_trunc('month', d.sd) AS TIMESTAMP)
                        THEN coalesce(m.credits_used, 0) ELSE 0 END) AS cur,
               sum(CASE WHEN m.start_time < CAST(date_trunc('month', d.sd) AS TIMESTAMP)
                        THEN coalesce(m.credits_used, 0) ELSE 0 END) AS prior
        FROM dates d JOIN merged m
          ON m.start_time >= CAST(date_trunc('month', d.sd) AS TIMESTAMP) - INTERVAL 1 MONTH
         AND m.start_time < CAST(d.sd AS TIMESTAMP) + INTERVAL 1 DAY
        GROUP BY 1, 2),
levels AS (SELECT account_id, usage_date, max(service_level) AS lvl FROM currency_usage_daily GROUP BY 1, 2),
rated AS (SELECT p.*,
                 (SELECT CAST(CASE WHEN l.lvl = 'Standard' THEN 2 ELSE 3.7 END AS DECIMAL(10,2)) FROM levels l
                  WHERE l.account_id = p.account_id AND l.usage_date <= p.sd
                  ORDER BY l.usage_date DESC LIMIT 1) AS rate,
                 day(last_day(p.sd)) AS n, day(p.sd) AS d
          FROM per p)
SELECT sd AS snapshot_date, account_id, rate,
       {rnd(_COST.format(v="cur"), 2)} AS mtd,
       {rdiv(_COST.format(v="cur") + " * n", "d", 2)} AS forecast,
       {rnd(_COST.format(v="prior"), 2)} AS prior_month,
       {rdiv("(cur * n - prior * d) * 100", "prior * d", 1)} AS change_pct
FROM rated
"""

R_START = dt.date(2024, 3, 1)
R_END = dt.date(2024, 3, 31)
_R_FIRST_ROW = dt.datetime(2024, 2, 1)

RESOURCE_DAILY_SNAPSHOTS = f"""
WITH dates AS (SELECT CAST(range AS DATE) AS sd
               FROM range({date(R_START)}, {date(R_END + dt.timedelta(days=1))}, INTERVAL 1 DAY)),
merged AS {merged_metering(f"start_time >= {ts(_R_FIRST_ROW)} AND start_time <= {ts(_LAST_ROW)}")},
per AS (SELECT d.sd, m.account_id, m.name,
               sum(CASE WHEN m.start_time >= CAST(date_trunc('month', d.sd) AS TIMESTAMP)
                        THEN coalesce(m.credits_used, 0) ELSE 0 END) AS cur,
               sum(CASE WHEN m.start_time < CAST(date_trunc('month', d.sd) AS TIMESTAMP)
                        THEN coalesce(m.credits_used, 0) ELSE 0 END) AS prior
        FROM dates d JOIN merged m
          ON m.start_time >= CAST(date_trunc('month', d.sd) AS TIMESTAMP) - INTERVAL 1 MONTH
         AND m.start_time < CAST(d.sd AS TIMESTAMP) + INTERVAL 1 DAY
        GROUP BY 1, 2, 3),
levels AS (SELECT account_id, usage_date, max(service_level) AS lvl FROM currency_usage_daily GROUP BY 1, 2),
rated AS (SELECT p.*,
                 (SELECT CAST(CASE WHEN l.lvl = 'Standard' THEN 2 ELSE 3.7 END AS DECIMAL(10,2)) FROM levels l
                  WHERE l.account_id = p.account_id AND l.usage_date <= p.sd
                  ORDER BY l.usage_date DESC LIMIT 1) AS rate,
                 day(last_day(p.sd)) AS n, day(p.sd) AS d
          FROM per p)
SELECT sd AS snapshot_date, account_id, name, rate,
       {rnd(_COST.format(v="cur"), 2)} AS mtd,
       {rdiv(_COST.format(v="cur") + " * n", "d", 2)} AS forecast,
       {rnd(_COST.format(v="prior"), 2)} AS prior_month,
       {rdiv("(cur * n - prior * d) * 100", "prior * d", 1)} AS change_pct
FROM rated
"""

FORECAST_ACCURACY_BACKTEST = f"""
WITH merged AS {merged_metering("start_time >= TIMESTAMP '2023-03-01 00:00:00' AND start_time < TIMESTAMP '2024-03-01 00:00:00'")},
daily AS (SELECT account_id, CAST(start_time AS DATE) AS day, sum(coalesce(credits_used, 0)) AS c FROM merged GROUP BY 1, 2),
months AS (SELECT account_id, date_trunc('month', day) AS m, sum(c) AS actual FROM daily GROUP BY 1, 2 HAVING sum(c) <> 0),
days AS (SELECT mo.account_id, mo.m, mo.actual, CAST(r.range AS DATE) AS sd
         FROM months mo, range(CAST(mo.m AS DATE), CAST(last_day(mo.m) AS DATE) + INTERVAL 1 DAY, INTERVAL 1 DAY) r),
f AS (SELECT d.account_id, d.m, d.actual, d.sd,
             coalesce((SELECT sum(c) FROM daily x WHERE x.account_id = d.account_id AND x.day >= CAST(d.m AS DATE)
                       AND x.day <= d.sd), 0) AS cur,
             day(last_day(d.sd)) AS n, day(d.sd) AS dd
      FROM days d),
e AS (SELECT account_id, m, sd, n,
             (CAST(cur AS DOUBLE) * n / dd - CAST(actual AS DOUBLE)) / CAST(actual AS DOUBLE) * 100 AS err
      FROM f)
SELECT account_id, CAST(year(m) * 100 + month(m) AS INTEGER) AS month_key, CAST(count(*) AS INTEGER) AS days,
       avg(abs(err)) AS mean_abs_error_pct, max(abs(err)) AS max_abs_error_pct,
       avg(CASE WHEN abs(err) <= 25 THEN 1.0 ELSE 0.0 END) AS within_25_pct,
       max(err) FILTER (WHERE sd = last_day(m)) AS last_day_error_pct
FROM e GROUP BY account_id, m
"""
