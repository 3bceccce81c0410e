"""DuckDB statements of the billed-spend queries at their default parameters."""

from costlens.functions.dates import DEFAULT_AS_OF, Period
from costlens.functions.sql_text import date, rdiv, rnd

_P = Period.of(DEFAULT_AS_OF)
AS_OF_DATE = date(_P.as_of_date)
MONTH_START = date(_P.month_start)
PRIOR_START = date(_P.prior_start)
PRIOR_END = date(_P.prior_end)
TRAILING_FIRST = date(_P.trailing_first_date(30))
TRAILING_MONTH_FIRST = date(_P.trailing_month_first_date())
DAYS_LEFT = _P.n - _P.d


def _sums(key: str) -> str:
    return f"""
rows AS (SELECT DISTINCT * FROM currency_usage_daily WHERE usage_date <= {AS_OF_DATE}),
sums AS (
  SELECT {key},
    coalesce(sum(usage_in_currency) FILTER (WHERE usage_date >= {MONTH_START}), 0) AS mtd_exact,
    coalesce(sum(usage_in_currency) FILTER (WHERE usage_date >= {TRAILING_FIRST}), 0) AS trail,
    coalesce(sum(usage_in_currency) FILTER (WHERE usage_date BETWEEN {PRIOR_START} AND {PRIOR_END}), 0) AS prior
  FROM rows GROUP BY 1),
f AS (SELECT *, {rnd("mtd_exact", 2)} AS mtd,
             {rnd("mtd_exact", 2)} * 30 + trail * {DAYS_LEFT} AS forecast30 FROM sums)"""


SPEND_MTD = f"WITH {_sums('account_id')} SELECT account_id, mtd FROM f"

SPEND_FORECAST = f"""
WITH {_sums('account_id')}
SELECT account_id, CAST(trail AS DECIMAL(38,6)) AS "trailing", {rdiv("forecast30", "30", 2)} AS forecast FROM f
"""

SPEND_PRIOR_PERIOD = f"WITH {_sums('account_id')} SELECT account_id, {rnd('prior', 2)} AS prior_month FROM f"


def _trend(key: str) -> str:
    return f"""
WITH {_sums(key)}
SELECT {key}, 'Total Usage' AS label, mtd, {rdiv("forecast30", "30", 2)} AS forecast,
       {rnd("prior", 2)} AS prior_month,
       {rdiv("(forecast30 - prior * 30) * 100", "prior * 30", 1)} AS change_pct
FROM f
"""


SPEND_TREND = _trend("account_id")
ORGANIZATION_SPEND_TREND = _trend("organization_name")

SPEND_TRAILING_MONTH = f"""
WITH rows AS (SELECT DISTINCT * FROM currency_usage_daily WHERE usage_date <= {AS_OF_DATE}),
t AS (SELECT account_id,
        {rnd(f"coalesce(sum(usage_in_currency) FILTER (WHERE usage_date >= {TRAILING_MONTH_FIRST}), 0)", 2)} AS v
      FROM rows GROUP BY 1)
SELECT account_id, 'Total Usage' AS label, v AS mtd, v AS forecast,
       CAST(NULL AS DECIMAL(38,2)) AS prior_month, CAST(NULL AS DECIMAL(38,1)) AS change_pct
FROM t
"""

SPEND_BY_USAGE_TYPE_MONTHLY = f"""
SELECT account_id, CAST(year(usage_date) * 100 + month(usage_date) AS INTEGER) AS month_key, usage_type,
       {rnd("sum(usage_in_currency)", 2)} AS amount, CAST(sum(usage) AS DECIMAL(38,9)) AS units,
       CAST(count(DISTINCT usage_date) AS INTEGER) AS days
FROM (SELECT DISTINCT * FROM currency_usage_daily WHERE usage_date <= {AS_OF_DATE}) r
GROUP BY 1, 2, 3
"""
