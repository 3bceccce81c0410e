"""DuckDB statements of the queries on daily series at their default parameters."""

from costlens.functions.dates import DEFAULT_AS_OF, Period
from costlens.functions.sql_text import date, merged_metering

_DAY = date(Period.of(DEFAULT_AS_OF).as_of_date)

MISSING_USAGE_DAYS = f"""
WITH r AS (SELECT 'storage' AS source, account_id, database_id, usage_date AS day, deleted IS NOT NULL AS dropped
           FROM storage_usage_daily WHERE usage_date <= {_DAY}
           UNION ALL SELECT 'billing', account_id, NULL, usage_date, FALSE FROM currency_usage_daily WHERE usage_date <= {_DAY}),
ends AS (SELECT source, account_id, database_id, min(day) AS first_day, max(day) AS last_row,
                CASE WHEN arg_max(dropped, day) THEN max(day) ELSE {_DAY} END AS last_day FROM r GROUP BY 1, 2, 3),
expected AS (SELECT *, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day FROM ends),
missing AS (SELECT e.*, e.day - CAST(row_number() OVER (PARTITION BY source, account_id, database_id ORDER BY day) AS INTEGER) AS run
            FROM expected e WHERE NOT EXISTS (
              SELECT 1 FROM r WHERE r.source = e.source AND r.account_id = e.account_id
              AND r.database_id IS NOT DISTINCT FROM e.database_id AND r.day = e.day))
SELECT source, account_id, database_id, min(day) AS gap_start, max(day) AS gap_end, CAST(count(*) AS INTEGER) AS days,
       min(day) > any_value(last_row) AS still_open
FROM missing GROUP BY source, account_id, database_id, run
"""

USAGE_LEVEL_SHIFTS = f"""
WITH r AS (SELECT account_id, service_type, entity_id, CAST(start_time AS DATE) AS day, sum(coalesce(credits_used, 0)) AS x
           FROM {merged_metering(f"start_time < {_DAY}")} m GROUP BY ALL),
days AS (SELECT account_id, service_type, entity_id,
                CAST(unnest(generate_series(min(day), {_DAY} - 1, INTERVAL 1 DAY)) AS DATE) AS day
         FROM r GROUP BY 1, 2, 3),
v AS (SELECT d.*, coalesce(r.x, 0) AS x FROM days d LEFT JOIN r USING (account_id, service_type, entity_id, day)),
s AS (SELECT *, count(*) OVER a AS n, sum(x) OVER a AS total, count(*) OVER b AS n1, sum(x) OVER b AS before,
             var_pop(CAST(x AS DOUBLE)) OVER a AS variance
      FROM v WINDOW a AS (PARTITION BY account_id, service_type, entity_id),
                    b AS (PARTITION BY account_id, service_type, entity_id ORDER BY day
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
g AS (SELECT *, CAST(before AS DOUBLE) / n1 AS m1, CAST(total - before AS DOUBLE) / (n - n1) AS m2,
             power(CAST(n * before - n1 * total AS DOUBLE), 2) / (CAST(n AS DOUBLE) * n1 * (n - n1)) AS gain
      FROM s WHERE n1 >= 7 AND n - n1 >= 7),
best AS (SELECT *, max(gain) OVER (PARTITION BY account_id, service_type, entity_id) AS top FROM g)
SELECT account_id, service_type, entity_id, min(day) AS shift_date, arg_min(m1, day) AS level_before, arg_min(m2, day) AS level_after,
       arg_min(gain / (variance * n), day) AS explained
FROM best WHERE gain > 0 AND gain >= top * (1 - 1e-12) GROUP BY 1, 2, 3
"""
