"""DuckDB statements of the report, feed and digest queries at their default parameters.

They are composed from the compute, storage and spend statements.
"""

from costlens.functions.dates import DEFAULT_AS_OF, Period
from costlens.functions.sql_text import date, ts
from costlens.operators import compute_sql, spend_sql, storage_sql

_P = Period.of(DEFAULT_AS_OF)

ACTIVE_ACCOUNTS = f"""
WITH m AS (SELECT DISTINCT account_id FROM metering_history WHERE start_time <= {ts(_P.as_of)}),
s AS (SELECT DISTINCT account_id FROM storage_usage_daily WHERE usage_date <= {date(_P.as_of_date)}),
b AS (SELECT DISTINCT account_id FROM currency_usage_daily WHERE usage_date <= {date(_P.as_of_date)}),
a AS (SELECT account_id FROM m UNION SELECT account_id FROM s UNION SELECT account_id FROM b)
SELECT a.account_id,
       a.account_id IN (SELECT account_id FROM m) AS in_metering,
       a.account_id IN (SELECT account_id FROM s) AS in_storage,
       a.account_id IN (SELECT account_id FROM b) AS in_billing
FROM a WHERE a.account_id IS NOT NULL
"""

_N = "CAST({} AS DECIMAL(38,3))"

_STORAGE_ROWS = f"""
SELECT a.account_id, 'storage' AS section, 'DATABASE_BYTES(GB)' AS label, 'gib' AS unit,
       {_N.format("coalesce(st.mtd, 0)")} AS mtd, {_N.format("coalesce(st.forecast, 0)")} AS forecast,
       {_N.format("coalesce(st.prior_month, 0)")} AS prior_month, st.change_pct
FROM ({ACTIVE_ACCOUNTS}) a LEFT JOIN ({storage_sql.STORAGE_TREND}) st USING (account_id)
"""

ACCOUNT_REPORT = f"""
SELECT a.account_id, 'compute' AS section, a.account_id AS label, 'currency' AS unit,
       {_N.format("CASE WHEN t.account_id IS NOT NULL THEN t.mtd WHEN a.in_billing THEN 0 END")} AS mtd,
       {_N.format("CASE WHEN t.account_id IS NOT NULL THEN t.forecast WHEN a.in_billing THEN 0 END")} AS forecast,
       {_N.format("CASE WHEN t.account_id IS NOT NULL THEN t.prior_month WHEN a.in_billing THEN 0 END")} AS prior_month,
       t.change_pct
FROM ({ACTIVE_ACCOUNTS}) a LEFT JOIN ({compute_sql.ACCOUNT_TREND}) t USING (account_id)
UNION ALL
{_STORAGE_ROWS}
"""

RESOURCE_REPORT = f"""
SELECT a.account_id, 'total' AS section, 'Total Usage' AS label, 'currency' AS unit,
       {_N.format("coalesce(s.mtd, 0)")} AS mtd, {_N.format("coalesce(s.forecast, 0)")} AS forecast,
       {_N.format("coalesce(s.prior_month, 0)")} AS prior_month, s.change_pct
FROM ({ACTIVE_ACCOUNTS}) a LEFT JOIN ({spend_sql.SPEND_TREND}) s USING (account_id)
UNION ALL
SELECT account_id, 'compute', name, 'currency', {_N.format("mtd")}, {_N.format("forecast")},
       {_N.format("prior_month")}, change_pct
FROM ({compute_sql.RESOURCE_TREND}) r
UNION ALL
SELECT account_id, 'compute', name, 'currency', {_N.format("mtd")}, {_N.format("forecast")},
       {_N.format("prior_month")}, change_pct
FROM ({compute_sql.NEW_RESOURCE_TREND}) n
UNION ALL
{_STORAGE_ROWS}
"""


def _text(col: str) -> str:
    return (
        f"CASE WHEN {col} IS NULL THEN NULL WHEN unit = 'gib' THEN format('{{:,.3f}}', {col}) "
        f"ELSE format('{{:,.2f}}', {col}) END"
    )


_CHANGE_TEXT = "format('{:,.1f}', change_pct) || '%'"

FORMAT_TREND = f"""
SELECT account_id, section, label, {_text("mtd")} AS mtd_text, {_text("forecast")} AS forecast_text,
       {_text("prior_month")} AS prior_text, {_CHANGE_TEXT} AS change_text
FROM ({RESOURCE_REPORT}) r
"""

def _feed(report_sql: str) -> str:
    return f"""
SELECT account_id,
       CAST(row_number() OVER (
         PARTITION BY account_id
         ORDER BY CASE section WHEN 'total' THEN 0 WHEN 'compute' THEN 1 ELSE 2 END,
                  forecast DESC NULLS LAST, label ASC NULLS LAST) - 1 AS INTEGER) AS position,
       label, {_text("forecast")} AS forecast, {_CHANGE_TEXT} AS change
FROM ({report_sql}) r
"""


REPORT_FEED = _feed(RESOURCE_REPORT)


def _pad(expr: str, width: int) -> str:
    return f"({expr}) || repeat(' ', greatest(0, {width} - length({expr})))"


_FORECAST_SHOWN = (
    "CASE WHEN forecast IS NULL THEN 'n/a' "
    "WHEN coalesce(label LIKE '%(GB)', false) THEN trim(forecast) ELSE '$' || trim(forecast) END"
)

def _lines(report_sql: str) -> str:
    return f"""
SELECT account_id, position,
       {_pad("coalesce(label, 'n/a')", 19)} || ' | ' || {_pad(_FORECAST_SHOWN, 12)} || ' | ' ||
       coalesce(trim(change), 'n/a') AS line
FROM ({_feed(report_sql)}) f
"""


def _digest(report_sql: str) -> str:
    return f"""
SELECT a.account_id,
       concat_ws(chr(10), 'Account             | Forecast*    | Change',
                 repeat('-', 43),
                 CASE WHEN count(l.line) > 0 THEN string_agg(l.line, chr(10) ORDER BY l.position) END,
                 '* Forecast components may be ±15-25%') AS text
FROM ({ACTIVE_ACCOUNTS}) a LEFT JOIN ({_lines(report_sql)}) l USING (account_id)
GROUP BY a.account_id
"""


def _payloads(report_sql: str) -> str:
    fence = "chr(96) || chr(96) || chr(96)"
    return f"""
SELECT account_id, 'slack' AS channel,
       CAST(json_object('text', {fence} || text || {fence}) AS VARCHAR) AS payload
FROM ({_digest(report_sql)}) d
UNION ALL
SELECT account_id, 'teams' AS channel,
       CAST(json_object('text', {fence} || chr(10) || text || chr(10) || {fence}) AS VARCHAR) AS payload
FROM ({_digest(report_sql)}) d
"""


DIGEST_LINES = _lines(RESOURCE_REPORT)
DIGEST = _digest(RESOURCE_REPORT)
WEBHOOK_PAYLOADS = _payloads(RESOURCE_REPORT)
NOTIFY_RESOURCE_REPORT = WEBHOOK_PAYLOADS
NOTIFY_ACCOUNT_REPORT = _payloads(ACCOUNT_REPORT)

DRAFT_USAGE_REPORTS = f"""
SELECT 'account' AS report, a.account_id, 'compute' AS section, a.account_id AS label,
       {_N.format("coalesce(t.mtd, 0)")} AS mtd, {_N.format("coalesce(t.forecast, 0)")} AS forecast,
       {_N.format("coalesce(t.prior_month, 0)")} AS prior_month, t.change_pct
FROM ({ACTIVE_ACCOUNTS}) a LEFT JOIN ({compute_sql.CREDIT_TREND}) t USING (account_id)
UNION ALL
SELECT 'account', account_id, section, label, mtd, forecast, prior_month, change_pct FROM ({_STORAGE_ROWS}) s1
UNION ALL
SELECT 'resource', a.account_id, 'total', 'Total Usage', {_N.format("coalesce(t.mtd, 0)")},
       {_N.format("coalesce(t.forecast, 0)")}, CAST(NULL AS DECIMAL(38,3)), CAST(NULL AS DECIMAL(38,1))
FROM ({ACTIVE_ACCOUNTS}) a LEFT JOIN ({spend_sql.SPEND_TRAILING_MONTH}) t USING (account_id)
UNION ALL
SELECT 'resource', account_id, 'compute', name, {_N.format("mtd")}, {_N.format("forecast")},
       {_N.format("prior_month")}, change_pct
FROM ({compute_sql.CREDIT_TREND_BY_RESOURCE}) r
UNION ALL
SELECT 'resource', account_id, section, label, mtd, forecast, prior_month, change_pct FROM ({_STORAGE_ROWS}) s2
"""

ACCOUNT_FIRST_SEEN = """
WITH m AS (SELECT account_id, min(start_time) AS first_metering FROM metering_history
           WHERE account_id IS NOT NULL GROUP BY 1),
s AS (SELECT account_id, min(usage_date) AS first_storage FROM storage_usage_daily
      WHERE account_id IS NOT NULL GROUP BY 1),
b AS (SELECT account_id, min(usage_date) AS first_billing FROM currency_usage_daily
      WHERE account_id IS NOT NULL GROUP BY 1)
SELECT coalesce(m.account_id, s.account_id, b.account_id) AS account_id, m.first_metering, s.first_storage,
       b.first_billing
FROM m FULL OUTER JOIN s ON s.account_id = m.account_id
FULL OUTER JOIN b ON b.account_id = coalesce(m.account_id, s.account_id)
"""
