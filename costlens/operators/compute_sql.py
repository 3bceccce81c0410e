"""DuckDB statements of the compute and pricing queries at their default parameters.

Each constant is a SELECT over views named after the exports.  They are
written independently of the Spark plans (window ranking instead of struct
aggregates, outer joins instead of conditional sums) to cross-check them.
"""

from costlens.functions.dates import DEFAULT_AS_OF, Period
from costlens.functions.sql_text import date, merged_metering, rdiv, rnd, ts

_P = Period.of(DEFAULT_AS_OF)
AS_OF = ts(_P.as_of)
AS_OF_DATE = date(_P.as_of_date)
MONTH_START = ts(_P.month_start_ts)
PRIOR_START = ts(_P.prior_start_ts)
N, D = _P.n, _P.d

MERGE_METERING_HISTORY = f"SELECT * FROM {merged_metering()} AS m"

MONTHLY_CREDITS = f"""
SELECT account_id,
       CAST(year(start_time) * 100 + month(start_time) AS INTEGER) AS month_key,
       CAST(sum(coalesce(credits_used_compute, 0)) AS DECIMAL(38,6)) AS credits_used_compute,
       CAST(sum(coalesce(credits_used_cloud_services, 0)) AS DECIMAL(38,6)) AS credits_used_cloud_services,
       CAST(sum(coalesce(credits_used, 0)) AS DECIMAL(38,6)) AS credits_used
FROM {merged_metering(f"start_time <= {AS_OF}")} AS m
GROUP BY 1, 2
"""

MONTHLY_CREDITS_BY_RESOURCE = f"""
SELECT account_id, name,
       CAST(year(start_time) * 100 + month(start_time) AS INTEGER) AS month_key,
       CAST(sum(coalesce(credits_used_compute, 0)) AS DECIMAL(38,6)) AS credits_used_compute,
       CAST(sum(coalesce(credits_used_cloud_services, 0)) AS DECIMAL(38,6)) AS credits_used_cloud_services,
       CAST(sum(coalesce(credits_used, 0)) AS DECIMAL(38,6)) AS credits_used
FROM {merged_metering(f"start_time <= {AS_OF}")} AS m
GROUP BY 1, 2, 3
"""

RESOURCE_RUN_RATE_FORECAST = f"""
SELECT account_id, name, CAST(mtd AS DECIMAL(38,6)) AS mtd_credits,
       CAST({rdiv(f"mtd * {N}", str(D), 6)} AS DECIMAL(38,6)) AS forecast_credits
FROM (
  SELECT account_id, name, sum(coalesce(credits_used, 0)) AS mtd
  FROM {merged_metering(f"start_time >= {MONTH_START} AND start_time <= {AS_OF}")} AS m
  GROUP BY 1, 2
) s
"""


def _period_sums(keys: list[str]) -> str:
    """Current and prior sums per key from two grouped subqueries and a full outer join."""
    cols = ", ".join(keys)
    on = " AND ".join(f"c.{k} IS NOT DISTINCT FROM p.{k}" for k in keys)
    pick = ", ".join(f"coalesce(c.{k}, p.{k}) AS {k}" for k in keys)
    return f"""
merged AS {merged_metering(f"start_time >= {PRIOR_START} AND start_time <= {AS_OF}")},
cur AS (SELECT {cols}, sum(coalesce(credits_used, 0)) AS v FROM merged
        WHERE start_time >= {MONTH_START} GROUP BY {cols}),
pri AS (SELECT {cols}, sum(coalesce(credits_used, 0)) AS v FROM merged
        WHERE start_time < {MONTH_START} GROUP BY {cols}),
sums AS (SELECT {pick}, coalesce(c.v, 0) AS cur, coalesce(p.v, 0) AS prior
         FROM cur c FULL OUTER JOIN pri p ON {on})"""


_CHANGE = rdiv(f"(cur * {N} - prior * {D}) * 100", f"prior * {D}", 1)

CREDIT_TREND = f"""
WITH {_period_sums(["account_id"])}
SELECT account_id, {rnd("cur", 2)} AS mtd, {rdiv(f"cur * {N}", str(D), 2)} AS forecast,
       {rnd("prior", 2)} AS prior_month, {_CHANGE} AS change_pct
FROM sums
"""

CREDIT_TREND_BY_RESOURCE = f"""
WITH {_period_sums(["account_id", "name"])}
SELECT account_id, name, {rnd("cur", 2)} AS mtd, {rdiv(f"cur * {N}", str(D), 2)} AS forecast,
       {rnd("prior", 2)} AS prior_month, {_CHANGE} AS change_pct
FROM sums
"""

_LEVELS = f"""
newest AS (SELECT account_id, max(usage_date) AS latest_usage_date FROM currency_usage_daily
           WHERE usage_date <= {AS_OF_DATE} GROUP BY 1),
levels AS (SELECT n.account_id, n.latest_usage_date, max(b.service_level) AS service_level
           FROM newest n JOIN currency_usage_daily b
             ON b.account_id = n.account_id AND b.usage_date = n.latest_usage_date
           GROUP BY 1, 2),
rates AS (SELECT account_id, service_level,
                 CAST(CASE WHEN service_level = 'Standard' THEN 2 ELSE 3.7 END AS DECIMAL(10,2)) AS rate
          FROM levels)"""

LATEST_SERVICE_LEVEL = f"""
WITH {_LEVELS}
SELECT account_id, latest_usage_date, service_level FROM levels
"""

CREDIT_RATE = f"""
WITH {_LEVELS}
SELECT account_id, service_level, rate FROM rates
"""

ORGANIZATION_CREDIT_RATE = f"""
WITH newest AS (SELECT organization_name, max(usage_date) AS d FROM currency_usage_daily
                WHERE usage_date <= {AS_OF_DATE} GROUP BY 1),
levels AS (SELECT n.organization_name, max(b.service_level) AS service_level
           FROM newest n JOIN currency_usage_daily b
             ON b.organization_name = n.organization_name AND b.usage_date = n.d
           GROUP BY 1),
orgs AS (SELECT DISTINCT organization_name FROM accounts)
SELECT o.organization_name, l.service_level,
       CAST(CASE WHEN n.d IS NULL THEN 0 WHEN l.service_level = 'Standard' THEN 2 ELSE 3.7 END
            AS DECIMAL(10,2)) AS rate
FROM orgs o LEFT JOIN newest n USING (organization_name) LEFT JOIN levels l USING (organization_name)
"""

_COST = "CAST(CAST({v} AS DECIMAL(24,6)) * CAST(rate AS DECIMAL(6,2)) AS DECIMAL(31,8))"


def _priced(keys: list[str]) -> str:
    cols = ", ".join(f"s.{k}" for k in keys)
    return f"""
SELECT {cols}, r.rate,
       {rnd(_COST.format(v="cur"), 2)} AS mtd,
       {rdiv(_COST.format(v="cur") + f" * {N}", str(D), 2)} AS forecast,
       {rnd(_COST.format(v="prior"), 2)} AS prior_month,
       {_CHANGE} AS change_pct,
       prior AS prior_credits
FROM sums s LEFT JOIN rates r ON r.account_id = s.account_id"""


ACCOUNT_TREND = f"""
WITH {_period_sums(["account_id"])}, {_LEVELS}
SELECT account_id, rate, mtd, forecast, prior_month, change_pct FROM ({_priced(["account_id"])}) t
"""

RESOURCE_TREND = f"""
WITH {_period_sums(["account_id", "name"])}, {_LEVELS}
SELECT account_id, name, rate, mtd, forecast, prior_month, change_pct
FROM ({_priced(["account_id", "name"])}) t
WHERE prior_credits <> 0
"""

NEW_RESOURCE_TREND = f"""
WITH {_period_sums(["account_id", "name"])}, {_LEVELS}
SELECT account_id, name, rate, mtd, forecast, prior_month, CAST(NULL AS DECIMAL(38,1)) AS change_pct
FROM ({_priced(["account_id", "name"])}) t
WHERE prior_credits = 0
"""
