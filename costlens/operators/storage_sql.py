"""DuckDB statements of the storage queries at their default parameters."""

from costlens.functions.dates import DEFAULT_AS_OF, Period
from costlens.functions.numbers import GIB_BYTES
from costlens.functions.sql_text import date, rdiv

_P = Period.of(DEFAULT_AS_OF)
AS_OF_DATE = date(_P.as_of_date)
MONTH_START = date(_P.month_start)
PRIOR_START = date(_P.prior_start)
PRIOR_END = date(_P.prior_end)
N, D = _P.n, _P.d

_DISTINCT = "(SELECT DISTINCT * FROM storage_usage_daily)"

STORAGE_FORECAST = f"""
SELECT account_id, CAST(mtd AS DECIMAL(38,0)) AS mtd_bytes,
       {rdiv(f"mtd * {N}", str(D), 6)} AS forecast_bytes
FROM (SELECT account_id, sum(average_database_bytes) AS mtd FROM {_DISTINCT} s
      WHERE usage_date BETWEEN {MONTH_START} AND {AS_OF_DATE} GROUP BY 1) t
"""

STORAGE_PRIOR_MONTH = f"""
SELECT account_id, CAST(sum(average_database_bytes) AS DECIMAL(38,0)) AS prior_bytes,
       CAST(count(DISTINCT usage_date) AS INTEGER) AS prior_days
FROM {_DISTINCT} s
WHERE usage_date BETWEEN {PRIOR_START} AND {PRIOR_END}
GROUP BY 1
"""


def _trend(keys: list[str], extra_select: str = "", extra_cte: str = "") -> str:
    cols = ", ".join(keys)
    on = " AND ".join(f"c.{k} = p.{k}" for k in keys)
    pick = ", ".join(f"coalesce(c.{k}, p.{k}) AS {k}" for k in keys)
    return f"""
WITH cur AS (SELECT {cols}, sum(average_database_bytes) AS v FROM {_DISTINCT} s
             WHERE usage_date BETWEEN {MONTH_START} AND {AS_OF_DATE} GROUP BY {cols}),
pri AS (SELECT {cols}, sum(average_database_bytes) AS v FROM {_DISTINCT} s
        WHERE usage_date BETWEEN {PRIOR_START} AND {PRIOR_END} GROUP BY {cols}),
sums AS (SELECT {pick}, coalesce(c.v, 0) AS cur, coalesce(p.v, 0) AS prior
         FROM cur c FULL OUTER JOIN pri p ON {on}){extra_cte}
SELECT sums.*, {extra_select}
       {rdiv("cur", str(GIB_BYTES), 3)} AS mtd,
       {rdiv(f"cur * {N}", str(D * GIB_BYTES), 3)} AS forecast,
       {rdiv("prior", str(GIB_BYTES), 3)} AS prior_month,
       {rdiv(f"(cur * {N} - prior * {D}) * 100", f"prior * {D}", 1)} AS change_pct
FROM sums"""


STORAGE_TREND = f"""
SELECT account_id, 'DATABASE_BYTES(GB)' AS label, mtd, forecast, prior_month, change_pct
FROM ({_trend(["account_id"])}) t
"""

STORAGE_BY_DATABASE_TREND = f"""
SELECT t.account_id, t.database_id, n.database_name, mtd, forecast, prior_month, change_pct
FROM ({_trend(["account_id", "database_id"])}) t
LEFT JOIN (
  SELECT account_id, database_id, database_name FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, database_id
                                 ORDER BY usage_date DESC, database_name DESC NULLS LAST) AS r
    FROM storage_usage_daily WHERE usage_date <= {AS_OF_DATE}) x
  WHERE r = 1
) n ON n.account_id = t.account_id AND n.database_id = t.database_id
"""
