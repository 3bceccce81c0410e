"""DuckDB statements of the breakdown, audit and heavy-hitter queries at their default parameters."""

from costlens.functions.dates import DEFAULT_AS_OF, Period
from costlens.functions.numbers import GIB_BYTES
from costlens.functions.sql_text import date, merged_metering, rdiv, rnd, ts
from costlens.operators import compute_sql

_P = Period.of(DEFAULT_AS_OF)
AS_OF = ts(_P.as_of)
AS_OF_DATE = date(_P.as_of_date)
MONTH_START = ts(_P.month_start_ts)
PRIOR_START = ts(_P.prior_start_ts)
N, D = _P.n, _P.d

METERING_QUALITY_AUDIT = """
WITH r AS (SELECT *, CAST(start_time AS DATE) AS usage_date FROM metering_history),
per_day AS (
  SELECT account_id, usage_date, count(*) AS raw_rows,
         count(*) FILTER (WHERE inserted_at > end_time + INTERVAL 24 HOUR) AS late_rows,
         count(*) FILTER (WHERE inserted_at > end_time + INTERVAL 62 DAY) AS very_late_rows,
         count(*) FILTER (WHERE credits_used IS NULL OR credits_used_cloud_services IS NULL) AS null_credit_rows
  FROM r GROUP BY 1, 2),
copies AS (SELECT account_id, usage_date, service_type, entity_id, start_time, count(*) AS c
           FROM r GROUP BY ALL),
distinct_rows AS (SELECT DISTINCT * FROM r),
versions AS (SELECT account_id, usage_date, service_type, entity_id, start_time, count(*) AS v
             FROM distinct_rows GROUP BY ALL),
per_key AS (SELECT c.account_id, c.usage_date, sum(c.c - v.v) AS repeated, count(*) FILTER (WHERE v.v >= 2) AS restated
            FROM copies c JOIN versions v
              ON c.account_id = v.account_id AND c.usage_date = v.usage_date AND c.service_type = v.service_type
             AND c.entity_id = v.entity_id AND c.start_time = v.start_time
            GROUP BY 1, 2)
SELECT d.account_id, d.usage_date, d.raw_rows, CAST(k.repeated AS BIGINT) AS repeated_rows,
       k.restated AS restated_keys, d.late_rows, d.very_late_rows, d.null_credit_rows
FROM per_day d JOIN per_key k ON d.account_id = k.account_id AND d.usage_date = k.usage_date
"""

METERING_DAILY_ROLLUP = f"""
WITH m AS (SELECT *, CAST(start_time AS DATE) AS usage_date,
                  first_value(name) OVER (PARTITION BY account_id, service_type, entity_id, CAST(start_time AS DATE)
                                          ORDER BY start_time DESC) AS day_name
           FROM {merged_metering()} x)
SELECT account_id, service_type, entity_id, usage_date, any_value(day_name) AS name,
       CAST(sum(coalesce(credits_used_compute, 0)) AS DECIMAL(38,6)) AS credits_used_compute,
       CAST(sum(coalesce(credits_used_cloud_services, 0)) AS DECIMAL(38,6)) AS credits_used_cloud_services,
       CAST(sum(coalesce(credits_used, 0)) AS DECIMAL(38,6)) AS credits_used,
       count(*) AS hours
FROM m GROUP BY 1, 2, 3, 4
"""

SERVICE_TYPE_MONTHLY_CREDITS = f"""
SELECT account_id, CAST(year(start_time) * 100 + month(start_time) AS INTEGER) AS month_key, service_type,
       CAST(sum(coalesce(credits_used_compute, 0)) AS DECIMAL(38,6)) AS credits_used_compute,
       CAST(sum(coalesce(credits_used_cloud_services, 0)) AS DECIMAL(38,6)) AS credits_used_cloud_services,
       CAST(sum(coalesce(credits_used, 0)) AS DECIMAL(38,6)) AS credits_used,
       count(DISTINCT entity_id) AS entities
FROM {merged_metering(f"start_time <= {AS_OF}")} m
GROUP BY 1, 2, 3
"""

CLOUD_SERVICES_SHARE = f"""
SELECT account_id, month_key, credits_used_compute AS compute, credits_used_cloud_services AS cloud_services,
       CASE WHEN credits_used_compute + credits_used_cloud_services = 0 THEN NULL
            ELSE CAST(credits_used_cloud_services AS DOUBLE)
                 / CAST(credits_used_compute + credits_used_cloud_services AS DOUBLE) END AS share
FROM ({compute_sql.MONTHLY_CREDITS}) m
"""

STORAGE_DAILY_TOTALS = f"""
SELECT account_id, usage_date,
       {rdiv("sum(average_database_bytes)", str(GIB_BYTES), 3)} AS database_gib,
       {rdiv("sum(coalesce(average_failsafe_bytes, 0))", str(GIB_BYTES), 3)} AS failsafe_gib,
       count(DISTINCT database_id) FILTER (WHERE average_database_bytes <> 0) AS databases
FROM (SELECT DISTINCT * FROM storage_usage_daily WHERE usage_date <= {AS_OF_DATE}) s
GROUP BY 1, 2
"""

METERING_BILLING_RECONCILIATION = f"""
WITH m AS ({compute_sql.MONTHLY_CREDITS}),
b AS (SELECT account_id, CAST(year(usage_date) * 100 + month(usage_date) AS INTEGER) AS month_key,
             sum(usage) AS units, sum(usage_in_currency) AS amount
      FROM (SELECT DISTINCT * FROM currency_usage_daily
            WHERE usage_date <= {AS_OF_DATE} AND usage_type IN ('compute', 'cloud services')) r
      GROUP BY 1, 2)
SELECT coalesce(m.account_id, b.account_id) AS account_id, coalesce(m.month_key, b.month_key) AS month_key,
       CAST(coalesce(m.credits_used, 0) AS DECIMAL(38,6)) AS metered_credits,
       CAST(coalesce(b.units, 0) AS DECIMAL(38,9)) AS billed_units,
       CAST(coalesce(b.amount, 0) AS DECIMAL(38,6)) AS billed_amount,
       CAST(CAST(coalesce(m.credits_used, 0) AS DECIMAL(38,9)) - CAST(coalesce(b.units, 0) AS DECIMAL(38,9))
            AS DECIMAL(38,9)) AS unit_gap,
       CASE WHEN coalesce(b.units, 0) = 0 THEN NULL ELSE CAST(b.amount AS DOUBLE) / CAST(b.units AS DOUBLE) END
         AS implied_price
FROM m FULL OUTER JOIN b ON m.account_id = b.account_id AND m.month_key = b.month_key
"""

SERVICE_LEVEL_HISTORY = """
WITH days AS (SELECT account_id, usage_date, max(service_level) AS service_level
              FROM currency_usage_daily WHERE service_level IS NOT NULL GROUP BY 1, 2),
numbered AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY usage_date)
                     - row_number() OVER (PARTITION BY account_id, service_level ORDER BY usage_date) AS island
             FROM days)
SELECT account_id, service_level, min(usage_date) AS valid_from, max(usage_date) AS valid_to,
       CAST(count(*) AS INTEGER) AS billing_days
FROM numbered GROUP BY account_id, service_level, island
"""

ORGANIZATION_MONTHLY_ROLLUP = f"""
WITH c AS (SELECT account_id, month_key, credits_used AS credits, 0 AS bytes, 0 AS spend
           FROM ({compute_sql.MONTHLY_CREDITS}) m),
s AS (SELECT account_id, CAST(year(usage_date) * 100 + month(usage_date) AS INTEGER) AS month_key,
             0 AS credits, sum(average_database_bytes) AS bytes, 0 AS spend
      FROM (SELECT DISTINCT * FROM storage_usage_daily WHERE usage_date <= {AS_OF_DATE}) x GROUP BY 1, 2),
b AS (SELECT account_id, CAST(year(usage_date) * 100 + month(usage_date) AS INTEGER) AS month_key,
             0 AS credits, 0 AS bytes, sum(usage_in_currency) AS spend
      FROM (SELECT DISTINCT * FROM currency_usage_daily WHERE usage_date <= {AS_OF_DATE}) y GROUP BY 1, 2),
u AS (SELECT * FROM c UNION ALL SELECT * FROM s UNION ALL SELECT * FROM b)
SELECT a.organization_name, u.month_key, CAST(sum(u.credits) AS DECIMAL(38,6)) AS credits_used,
       {rdiv("sum(u.bytes)", str(GIB_BYTES), 3)} AS storage_gib_days,
       {rnd("sum(u.spend)", 2)} AS spend, count(DISTINCT u.account_id) AS accounts
FROM u JOIN accounts a ON a.account_id = u.account_id
GROUP BY 1, 2
"""

HOURLY_USAGE_PROFILE = f"""
WITH m AS (SELECT account_id, hour(start_time) AS h, coalesce(credits_used, 0) AS c
           FROM {merged_metering(f"start_time >= {PRIOR_START} AND start_time < {MONTH_START}")} x),
grid AS (SELECT DISTINCT account_id, CAST(r.range AS INTEGER) AS hour_of_day FROM m CROSS JOIN range(24) r),
sums AS (SELECT g.account_id, g.hour_of_day, CAST(coalesce(sum(m.c), 0) AS DECIMAL(38,6)) AS credits_used
         FROM grid g LEFT JOIN m ON m.account_id = g.account_id AND m.h = g.hour_of_day
         GROUP BY 1, 2)
SELECT account_id, hour_of_day, credits_used,
       CAST(credits_used AS DOUBLE) / {_P.prior_end.day} AS avg_per_day,
       CASE WHEN sum(credits_used) OVER (PARTITION BY account_id) = 0 THEN NULL
            ELSE CAST(credits_used AS DOUBLE) / CAST(sum(credits_used) OVER (PARTITION BY account_id) AS DOUBLE) END
         AS share
FROM sums
"""

_RESOURCE_SUMS = f"""
merged AS {merged_metering(f"start_time >= {PRIOR_START} AND start_time <= {AS_OF}")},
sums AS (SELECT account_id, name,
                sum(CASE WHEN start_time >= {MONTH_START} THEN coalesce(credits_used, 0) ELSE 0 END) AS cur,
                sum(CASE WHEN start_time < {MONTH_START} THEN coalesce(credits_used, 0) ELSE 0 END) AS prior,
                max(start_time) AS last_start_time
         FROM merged GROUP BY 1, 2)"""

IDLE_RESOURCES = f"""
WITH {_RESOURCE_SUMS}
SELECT account_id, name, CAST(prior AS DECIMAL(38,6)) AS prior_credits, last_start_time
FROM sums WHERE prior > 0 AND cur = 0
"""

TOP_RESOURCES_BY_FORECAST = f"""
WITH c AS (SELECT account_id, name, forecast, change_pct FROM ({compute_sql.RESOURCE_TREND}) r
           UNION ALL
           SELECT account_id, name, forecast, change_pct FROM ({compute_sql.NEW_RESOURCE_TREND}) n),
ranked AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY forecast DESC, name ASC NULLS LAST) AS rk
           FROM c WHERE forecast IS NOT NULL)
SELECT account_id, CAST(rk AS INTEGER) AS resource_rank, name, forecast, change_pct FROM ranked WHERE rk <= 5
"""

COST_CHANGE_ATTRIBUTION = f"""
WITH {_RESOURCE_SUMS},
d AS (SELECT account_id, name, cur * {N} - prior * {D} AS scaled FROM sums)
SELECT account_id, name, {rdiv("scaled", str(D), 6)} AS delta_credits,
       CASE WHEN sum(scaled) OVER (PARTITION BY account_id) = 0 THEN NULL
            ELSE CAST(scaled AS DOUBLE) / CAST(sum(scaled) OVER (PARTITION BY account_id) AS DOUBLE) END
         AS share_of_change
FROM d
"""

MONTHLY_COST_HISTORY = f"""
WITH m AS (SELECT * FROM ({compute_sql.MONTHLY_CREDITS}) x WHERE month_key < {_P.month_key}),
ends AS (SELECT *, last_day(make_date(CAST(month_key // 100 AS INTEGER), CAST(month_key % 100 AS INTEGER), 1))
                   AS month_end FROM m),
newest AS (SELECT e.account_id, e.month_key,
                  (SELECT max(b.usage_date) FROM currency_usage_daily b
                   WHERE b.account_id = e.account_id AND b.usage_date <= e.month_end) AS d
           FROM ends e),
lvl AS (SELECT n.account_id, n.month_key, n.d,
               (SELECT max(b.service_level) FROM currency_usage_daily b
                WHERE b.account_id = n.account_id AND b.usage_date = n.d) AS service_level
        FROM newest n),
r AS (SELECT account_id, month_key,
             CAST(CASE WHEN d IS NULL THEN NULL WHEN service_level = 'Standard' THEN 2 ELSE 3.7 END
                  AS DECIMAL(10,2)) AS rate
      FROM lvl)
SELECT m.account_id, m.month_key, m.credits_used, r.rate,
       {rnd("CAST(m.credits_used AS DECIMAL(24,6)) * CAST(r.rate AS DECIMAL(6,2))", 2)} AS cost
FROM m JOIN r ON r.account_id = m.account_id AND r.month_key = m.month_key
"""

LATE_ARRIVAL_AUDIT = """
WITH t AS (SELECT inserted_at, max(start_time) AS m FROM metering_history GROUP BY 1),
w AS (SELECT inserted_at, max(m) OVER (ORDER BY inserted_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hw
      FROM t),
r AS (SELECT h.*, w.hw, coalesce(h.start_time < w.hw - INTERVAL 62 DAY, false) AS behind
      FROM metering_history h JOIN w USING (inserted_at))
SELECT account_id, count(*) AS row_count, count(*) FILTER (WHERE behind) AS behind_watermark,
       CAST(coalesce(sum(coalesce(credits_used, 0)) FILTER (WHERE behind), 0) AS DECIMAL(38,6)) AS behind_credits,
       CAST(max(greatest(0, floor(epoch(inserted_at - end_time) / 86400))) AS INTEGER) AS max_delay_days
FROM r GROUP BY 1
"""

RESOURCE_NAME_CHANGES = f"""
WITH m AS {merged_metering()},
ent AS (SELECT account_id, service_type, entity_id,
               count(DISTINCT coalesce(name, chr(0) || 'null')) AS name_count,
               list_sort(list(DISTINCT name) FILTER (WHERE name IS NOT NULL)) AS names,
               bool_or(name IS NULL) AS null_name, min(start_time) AS first_start, max(start_time) AS last_start
        FROM m GROUP BY 1, 2, 3),
shared AS (SELECT DISTINCT a.account_id, a.service_type, a.entity_id
           FROM m a JOIN m b ON a.account_id = b.account_id AND a.name = b.name AND a.entity_id <> b.entity_id)
SELECT e.account_id, e.service_type, e.entity_id, e.names, e.null_name, e.first_start, e.last_start,
       s.entity_id IS NOT NULL AS shared_name
FROM ent e LEFT JOIN shared s
  ON s.account_id = e.account_id AND s.service_type = e.service_type AND s.entity_id = e.entity_id
WHERE e.name_count >= 2 OR s.entity_id IS NOT NULL
"""

RESOURCE_ACTIVITY_SESSIONS = f"""
WITH m AS {merged_metering()},
f AS (SELECT *, CASE WHEN lag(end_time) OVER w = start_time THEN 0 ELSE 1 END AS s
      FROM m WINDOW w AS (PARTITION BY account_id, service_type, entity_id ORDER BY start_time)),
g AS (SELECT *, sum(s) OVER (PARTITION BY account_id, service_type, entity_id ORDER BY start_time
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM f)
SELECT account_id, service_type, entity_id, min(start_time) AS session_start,
       arg_max(end_time, start_time) AS session_end, count(*) AS intervals,
       CAST(sum(coalesce(credits_used, 0)) AS DECIMAL(38,6)) AS credits_used
FROM g GROUP BY account_id, service_type, entity_id, session
"""

APPROX_HEAVY_RESOURCES = f"""
WITH r AS (SELECT CAST(year(start_time) * 100 + month(start_time) AS INTEGER) AS month_key,
                  account_id, service_type, entity_id, sum(coalesce(credits_used, 0)) AS credits
           FROM {merged_metering(f"start_time <= {AS_OF}")} m GROUP BY 1, 2, 3, 4),
t AS (SELECT month_key, sum(credits) AS total FROM r GROUP BY 1)
SELECT r.month_key, account_id, service_type, entity_id, CAST(credits AS DOUBLE) AS est_credits
FROM r JOIN t USING (month_key) WHERE credits >= total * 0.01
"""

COST_SPIKE_ALERTS = f"""
WITH a AS (SELECT account_id, 'account' AS level, account_id AS label, forecast, prior_month, change_pct
           FROM ({compute_sql.ACCOUNT_TREND}) t),
r AS (SELECT account_id, 'resource' AS level, name AS label, forecast, prior_month, change_pct
      FROM (SELECT * FROM ({compute_sql.RESOURCE_TREND}) o UNION ALL SELECT * FROM ({compute_sql.NEW_RESOURCE_TREND}) n) t)
SELECT *, CAST(forecast - prior_month AS DECIMAL(38,2)) AS increase
FROM (SELECT * FROM a UNION ALL SELECT * FROM r) u
WHERE (prior_month <> 0 OR forecast > 0) AND forecast >= CAST(prior_month AS DECIMAL(24,2)) * 1.25
"""
