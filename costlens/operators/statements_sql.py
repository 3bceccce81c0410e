"""DuckDB statements of the billed-cost cube and the chargeback statement at their default parameters."""

from costlens.functions.dates import DEFAULT_AS_OF, Period
from costlens.functions.sql_text import date, merged_metering, ts

_P = Period.of(DEFAULT_AS_OF)
_MONTH = "CAST(year(usage_date) * 100 + month(usage_date) AS INTEGER)"
_BILLED = f"(SELECT *, {_MONTH} AS month_key FROM (SELECT DISTINCT * FROM currency_usage_daily WHERE usage_date <= {date(_P.as_of_date)}))"

COST_EXPLORER_CUBE = f"""
WITH c AS (
  SELECT currency, month_key, organization_name, account_id, region, usage_type,
         grouping_id(organization_name, account_id, region, usage_type) AS g,
         CAST(round(sum(usage_in_currency), 2) AS DECIMAL(38,2)) AS cost, count(DISTINCT account_id) AS accounts
  FROM {_BILLED} b
  GROUP BY currency, month_key, CUBE (organization_name, account_id, region, usage_type))
SELECT c.currency, c.month_key, c.organization_name, c.account_id, c.region, c.usage_type, c.cost, p.cost AS prior_cost, c.accounts
FROM c LEFT JOIN c p
  ON p.g = c.g AND p.currency IS NOT DISTINCT FROM c.currency
 AND p.organization_name IS NOT DISTINCT FROM c.organization_name AND p.account_id IS NOT DISTINCT FROM c.account_id
 AND p.region IS NOT DISTINCT FROM c.region AND p.usage_type IS NOT DISTINCT FROM c.usage_type
 AND (p.month_key // 100) * 12 + p.month_key % 100 + 1 = (c.month_key // 100) * 12 + c.month_key % 100
"""

CHARGEBACK_STATEMENT = f"""
WITH b AS (SELECT account_id, month_key,
                  CASE WHEN usage_type IN ('compute', 'cloud services', 'serverless') THEN 'resource'
                       WHEN usage_type = 'storage' THEN 'database' ELSE 'account' END AS kind,
                  CASE WHEN usage_type IN ('compute', 'cloud services', 'serverless', 'storage') THEN NULL ELSE usage_type END AS usage_type,
                  CAST(sum(usage_in_currency) AS DOUBLE) AS billed
           FROM {_BILLED} x GROUP BY ALL),
uses AS (
  SELECT 'resource' AS kind, account_id, CAST(year(start_time) * 100 + month(start_time) AS INTEGER) AS month_key, name AS item,
         CAST(sum(coalesce(credits_used, 0)) AS DOUBLE) AS amount
  FROM {merged_metering(f"start_time <= {ts(_P.as_of)}")} m GROUP BY ALL
  UNION ALL
  SELECT 'database', account_id, {_MONTH}, CAST(database_id AS VARCHAR),
         CAST(sum(coalesce(average_database_bytes, 0) + coalesce(average_failsafe_bytes, 0)) AS DOUBLE)
  FROM (SELECT DISTINCT * FROM storage_usage_daily WHERE usage_date <= {date(_P.as_of_date)}) s GROUP BY ALL),
shares AS (SELECT *, amount / sum(amount) OVER (PARTITION BY kind, account_id, month_key) AS share,
                  sum(amount) OVER (PARTITION BY kind, account_id, month_key) AS total FROM uses)
SELECT b.account_id, b.month_key, b.kind, CASE WHEN b.kind = 'account' THEN b.usage_type ELSE s.item END AS item,
       b.billed * CASE WHEN s.kind IS NULL THEN 1 ELSE s.share END AS cost, b.kind <> 'account' AND s.kind IS NULL AS unallocated
FROM b LEFT JOIN shares s ON s.kind = b.kind AND s.account_id = b.account_id AND s.month_key = b.month_key AND s.total <> 0
"""
