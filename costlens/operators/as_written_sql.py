"""DuckDB statements of legacy-compatible arithmetic at the default ``as_of``."""

import datetime as dt

from costlens.functions.dates import DEFAULT_AS_OF, Period, add_months
from costlens.functions.numbers import GIB_BYTES
from costlens.functions.sql_text import date, merged_metering, rdiv, rnd, ts

_P = Period.of(DEFAULT_AS_OF)
AS_OF = ts(_P.as_of)
AS_OF_DATE = date(_P.as_of_date)
MONTH = _P.as_of_date.month
MONTH_END = date(_P.month_end)

_ORG_RATES = f"""
org_newest AS (SELECT organization_name, max(usage_date) AS d FROM currency_usage_daily
               WHERE usage_date <= {AS_OF_DATE} GROUP BY 1),
org_level AS (SELECT n.organization_name, max(b.service_level) AS lvl FROM org_newest n
              JOIN currency_usage_daily b ON b.organization_name = n.organization_name AND b.usage_date = n.d
              GROUP BY 1),
acct_rate AS (SELECT a.account_id,
                     CAST(CASE WHEN n.d IS NULL THEN 0 WHEN l.lvl = 'Standard' THEN 2 ELSE 3.7 END AS DECIMAL(6,2))
                       AS r
              FROM accounts a LEFT JOIN org_newest n USING (organization_name)
              LEFT JOIN org_level l USING (organization_name))"""


def _groups(by: str = "") -> str:
    cols = f"{by}, " if by else ""
    return f"""
g AS (SELECT account_id, {cols}CAST(year(start_time) * 100 + month(start_time) AS INTEGER) AS k,
             CAST(sum(coalesce(credits_used, 0)) AS DECIMAL(38,6)) AS credits,
             count(credits_used) AS nrows, max(start_time) AS last_start
      FROM {merged_metering(f"start_time <= {AS_OF}")} m
      WHERE month(start_time) <= {MONTH}
      GROUP BY ALL),
gf AS (SELECT *,
              CASE WHEN k % 100 = {MONTH}
                   THEN CAST(credits * (nrows + date_diff('day', CAST(last_start AS DATE), {MONTH_END})) AS DECIMAL(38,6))
                   ELSE credits END AS fnum,
              CASE WHEN k % 100 = {MONTH} THEN (CASE WHEN nrows > 0 THEN nrows END) ELSE 1 END AS fden
       FROM g)"""


def _priced(cur: str, fnum: str, fden: str, prior: str, r: str) -> str:
    return f"""{rnd(f"CAST({cur} AS DECIMAL(24,6)) * {r}", 2)} AS mtd,
       {rdiv(f"CAST({fnum} AS DECIMAL(24,6)) * {r}", fden, 2)} AS forecast,
       {rnd(f"CAST({prior} AS DECIMAL(24,6)) * {r}", 2)} AS prior_month,
       {rdiv(f"CAST(({fnum} - {prior} * {fden}) AS DECIMAL(24,6)) * {r} * {r} * 100", f"{prior} * {fden}", 1)}
         AS change_pct"""


def _account_rows(ids: str, rate: str) -> str:
    return f"""
WITH {_ORG_RATES}, {_groups()},
ids AS ({ids}),
both_keys AS (SELECT account_id, k, credits, fnum, fden FROM gf WHERE account_id IN (SELECT account_id FROM ids)
              UNION ALL
              SELECT account_id, 10990101, 0.01, 0.1, 1 FROM ids),
ranked AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY k) AS rk FROM both_keys),
two AS (SELECT * FROM ranked WHERE rk <= 2),
cur AS (SELECT * FROM two t WHERE k = (SELECT max(k) FROM two u WHERE u.account_id = t.account_id)),
pri AS (SELECT * FROM two t WHERE k = (SELECT min(k) FROM two u WHERE u.account_id = t.account_id))
SELECT cur.account_id,
       {_priced("cur.credits", "cur.fnum", "cur.fden", "pri.credits", rate)}
FROM cur JOIN pri USING (account_id) LEFT JOIN acct_rate ar ON ar.account_id = cur.account_id
"""


ACCOUNT_TREND_AS_WRITTEN = _account_rows("SELECT DISTINCT account_id FROM accounts", "ar.r")

CREDIT_TREND_AS_WRITTEN = _account_rows(
    f"SELECT DISTINCT account_id FROM metering_history WHERE start_time <= {AS_OF}", "CAST(1 AS DECIMAL(6,2))"
)

_BACK = _P.as_of - dt.timedelta(days=30)

STORAGE_TREND_AS_WRITTEN = f"""
WITH r AS (SELECT DISTINCT * FROM storage_usage_daily WHERE usage_date <= {AS_OF_DATE}),
s AS (SELECT account_id,
             coalesce(sum(average_database_bytes) FILTER (WHERE year(usage_date) = {_P.as_of_date.year}
                                                          AND month(usage_date) = {MONTH}), 0) AS cur,
             count(*) FILTER (WHERE year(usage_date) = {_P.as_of_date.year} AND month(usage_date) = {MONTH}) AS cnt,
             max(usage_date) FILTER (WHERE year(usage_date) = {_P.as_of_date.year} AND month(usage_date) = {MONTH})
               AS last_day,
             sum(average_database_bytes) FILTER (WHERE year(usage_date) = {_BACK.year}
                                                 AND month(usage_date) = {_BACK.month}) AS prior_sum,
             count(*) AS n
      FROM r GROUP BY 1),
f AS (SELECT account_id, cur, CAST(coalesce(prior_sum, n) AS DECIMAL(30,0)) AS p,
             CASE WHEN cnt > 0
                  THEN cur * (cnt + date_diff('day', last_day, {MONTH_END})) + coalesce(prior_sum, n) * cnt
                  ELSE coalesce(prior_sum, n) END AS fnum,
             CASE WHEN cnt > 0 THEN cnt ELSE 1 END AS fden
      FROM s)
SELECT account_id, 'DATABASE_BYTES(GB)' AS label,
       {rdiv("cur", str(GIB_BYTES), 3)} AS mtd,
       {rdiv("fnum", f"fden * {GIB_BYTES}", 3)} AS forecast,
       {rdiv("p", str(GIB_BYTES), 3)} AS prior_month,
       {rdiv("(fnum - p * fden) * 100", "p * fden", 1)} AS change_pct
FROM f
"""

_LOWER = add_months(_P.as_of, -2)
_UPPER = add_months(_P.as_of, -1)

SPEND_TREND_AS_WRITTEN = f"""
WITH r AS (SELECT DISTINCT * FROM currency_usage_daily WHERE usage_date <= {AS_OF_DATE}),
s AS (SELECT organization_name,
             {rnd(f"sum(usage_in_currency) FILTER (WHERE usage_date >= {date(_P.month_start)})", 2)} AS mtd,
             coalesce(sum(usage_in_currency) FILTER (WHERE CAST(usage_date AS TIMESTAMP) > {ts(_P.as_of - dt.timedelta(days=30))}), 0) AS trail,
             coalesce(sum(usage_in_currency) FILTER (WHERE CAST(usage_date AS TIMESTAMP) > {ts(_LOWER)}
                                                     AND CAST(usage_date AS TIMESTAMP) < {ts(_UPPER)}), 0) AS prior
      FROM r WHERE organization_name IS NOT NULL GROUP BY 1)
SELECT organization_name, 'Total Usage' AS label, mtd,
       {rdiv(f"mtd * 30 + trail * {_P.n - _P.d}", "30", 2)} AS forecast,
       {rnd("prior", 2)} AS prior_month,
       {rdiv("(mtd - prior) * 100", "prior", 1)} AS change_pct
FROM s
"""


def _resource_rows(where: str, change: str) -> str:
    return f"""
WITH {_ORG_RATES}, {_groups("name")},
bounds AS (SELECT account_id, max(k) AS newest, min(k) AS oldest FROM gf GROUP BY 1),
sel AS (SELECT g.*, b.newest, b.oldest FROM gf g JOIN bounds b USING (account_id) WHERE k = newest OR k = oldest),
per AS (SELECT account_id, name,
               coalesce(sum(credits) FILTER (WHERE k = newest), 0) AS cur,
               CASE WHEN count(*) FILTER (WHERE k = newest) = 0 THEN 0 ELSE max(fnum) FILTER (WHERE k = newest) END
                 AS fnum,
               CASE WHEN count(*) FILTER (WHERE k = newest) = 0 THEN 1 ELSE max(fden) FILTER (WHERE k = newest) END
                 AS fden,
               coalesce(sum(credits) FILTER (WHERE k = oldest), 0) AS prior
        FROM sel GROUP BY 1, 2),
priced AS (SELECT p.account_id, p.name, {_priced("p.cur", "p.fnum", "p.fden", "p.prior", "ar.r")},
                  {rdiv("CAST(p.fnum AS DECIMAL(24,6)) * ar.r", "p.fden", 1)} AS forecast_as_change, p.prior
           FROM per p LEFT JOIN acct_rate ar ON ar.account_id = p.account_id)
SELECT account_id, name, mtd, forecast, prior_month, {change} AS change_pct FROM priced WHERE {where}
"""


RESOURCE_TREND_AS_WRITTEN = _resource_rows("prior <> 0", "change_pct")
NEW_RESOURCE_TREND_AS_WRITTEN = _resource_rows("prior = 0", "forecast_as_change")

_N3 = "CAST({} AS DECIMAL(38,3))"


def _report_rows(section: str, label: str, source: str, alias: str) -> str:
    return (f"SELECT {alias}.account_id, '{section}' AS section, {label} AS label, "
            f"{_N3.format(alias + '.mtd')} AS mtd, {_N3.format(alias + '.forecast')} AS forecast, "
            f"{_N3.format(alias + '.prior_month')} AS prior_month, "
            f"CAST({alias}.change_pct AS DECIMAL(38,1)) AS change_pct FROM ({source}) {alias}")


ACCOUNT_REPORT_AS_WRITTEN = f"""
{_report_rows("compute", "c.account_id", ACCOUNT_TREND_AS_WRITTEN, "c")}
UNION ALL
{_report_rows("storage", "s.label", STORAGE_TREND_AS_WRITTEN, "s")}
WHERE s.account_id IN (SELECT account_id FROM accounts)
"""

RESOURCE_REPORT_AS_WRITTEN = f"""
SELECT a.account_id, 'total' AS section, 'Total Usage' AS label, {_N3.format("t.mtd")} AS mtd,
       {_N3.format("t.forecast")} AS forecast, {_N3.format("t.prior_month")} AS prior_month,
       CAST(t.change_pct AS DECIMAL(38,1)) AS change_pct
FROM accounts a LEFT JOIN ({SPEND_TREND_AS_WRITTEN}) t USING (organization_name)
UNION ALL
{_report_rows("compute", "r.name", RESOURCE_TREND_AS_WRITTEN, "r")}
WHERE r.account_id IN (SELECT account_id FROM accounts)
UNION ALL
{_report_rows("compute", "n.name", NEW_RESOURCE_TREND_AS_WRITTEN, "n")}
WHERE n.account_id IN (SELECT account_id FROM accounts)
UNION ALL
{_report_rows("storage", "s.label", STORAGE_TREND_AS_WRITTEN, "s")}
WHERE s.account_id IN (SELECT account_id FROM accounts)
"""
