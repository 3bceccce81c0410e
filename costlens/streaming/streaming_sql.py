"""DuckDB statements of the streaming jobs' final tables after all input is read."""

from costlens.functions.dates import Period
from costlens.functions.sql_text import date, merged_metering, ts
from costlens.operators.batches_sql import HANDLE_REPORT_BATCHES
from costlens.operators.compute_sql import CREDIT_TREND

INCREMENTAL_DAILY_USAGE = f"""
SELECT account_id, name, CAST(start_time AS DATE) AS usage_date,
       CAST(sum(coalesce(credits_used, 0)) AS DECIMAL(38,6)) AS credits_used,
       count(*) AS row_count, max(start_time) AS last_start_time
FROM {merged_metering()} m
GROUP BY 1, 2, 3
"""

STREAMING_ACCOUNT_MTD = CREDIT_TREND

STREAMING_REQUEST_STATUS = HANDLE_REPORT_BATCHES

_MARCH = Period.of("2024-03-31 23:59:59.999999")

STREAMING_BUDGET_ALERTS = f"""
WITH b AS (SELECT CASE WHEN account_id IS NULL THEN 'organization' ELSE 'account' END AS scope,
                  coalesce(account_id, organization_name) AS target, budget_id, monthly_amount,
                  row_number() OVER (PARTITION BY account_id IS NULL, coalesce(account_id, organization_name)
                                     ORDER BY valid_from DESC, budget_id DESC) AS age
           FROM budgets WHERE valid_from <= {date(_MARCH.as_of_date)}),
limits AS (SELECT * FROM b WHERE age = 1 AND monthly_amount IS NOT NULL),
members AS (SELECT *, target AS account_id FROM limits WHERE scope = 'account'
            UNION ALL SELECT l.*, a.account_id
            FROM limits l JOIN (SELECT DISTINCT organization_name, account_id FROM accounts) a ON a.organization_name = l.target
            WHERE scope = 'organization'),
newest AS (SELECT account_id, max(usage_date) AS d FROM currency_usage_daily
           WHERE usage_date <= {date(_MARCH.as_of_date)} GROUP BY 1),
rates AS (SELECT n.account_id, CASE WHEN max(c.service_level) = 'Standard' THEN 2.0 ELSE 3.7 END AS rate
          FROM newest n JOIN currency_usage_daily c ON c.account_id = n.account_id AND c.usage_date = n.d GROUP BY 1),
versions AS (SELECT account_id, service_type, entity_id, start_time, inserted_at, coalesce(max(credits_used), 0) AS credits
             FROM metering_history
             WHERE start_time BETWEEN {ts(_MARCH.month_start_ts)} AND {ts(_MARCH.as_of)} AND inserted_at IS NOT NULL GROUP BY ALL),
changes AS (SELECT account_id, inserted_at,
                   credits - coalesce(lag(credits) OVER (PARTITION BY account_id, service_type, entity_id, start_time
                                                         ORDER BY inserted_at), 0) AS more FROM versions),
costs AS (SELECT m.scope, m.target, m.budget_id, m.monthly_amount, c.inserted_at,
                 sum(c.more * r.rate) OVER (PARTITION BY m.scope, m.target ORDER BY c.inserted_at) AS cost
          FROM members m JOIN rates r USING (account_id) JOIN changes c USING (account_id))
SELECT scope, target, budget_id, monthly_amount, min(inserted_at) AS alerted_at,
       CAST(round(arg_min(cost, inserted_at), 2) AS DECIMAL(38,2)) AS cost
FROM costs WHERE cost > monthly_amount GROUP BY 1, 2, 3, 4
"""
