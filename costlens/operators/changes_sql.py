"""DuckDB statement of the change log of all metering deliveries."""

METERING_CHANGE_LOG = """
WITH loads AS (SELECT DISTINCT account_id, service_type, entity_id, start_time, CAST(inserted_at AS DATE) AS load_date
               FROM metering_history),
states AS (
  SELECT l.*, (SELECT m FROM metering_history m
               WHERE m.account_id = l.account_id AND m.service_type = l.service_type AND m.entity_id = l.entity_id
                 AND m.start_time = l.start_time AND CAST(m.inserted_at AS DATE) <= l.load_date
               ORDER BY m.inserted_at DESC, m.credits_used DESC NULLS LAST, m.credits_used_compute DESC NULLS LAST,
                 m.credits_used_cloud_services DESC NULLS LAST, m.end_time DESC NULLS LAST, m.name DESC NULLS LAST LIMIT 1) AS now
  FROM loads l),
steps AS (
  SELECT *, lag(now) OVER (PARTITION BY account_id, service_type, entity_id, start_time ORDER BY load_date) AS old FROM states),
changed AS (
  SELECT load_date, account_id, CAST(start_time AS DATE) AS usage_date, old IS NULL AS is_new,
         coalesce(now.credits_used, 0) - coalesce(old.credits_used, 0) AS more
  FROM steps
  WHERE old IS NULL OR (now.credits_used, now.credits_used_compute, now.credits_used_cloud_services, now.end_time, now.name)
        IS DISTINCT FROM (old.credits_used, old.credits_used_compute, old.credits_used_cloud_services, old.end_time, old.name)),
days AS (
  SELECT load_date, account_id, usage_date, count(*) FILTER (is_new) AS added, count(*) FILTER (NOT is_new) AS restated,
         sum(more) AS more
  FROM changed GROUP BY ALL),
summed AS (SELECT *, sum(more) OVER (PARTITION BY account_id, usage_date ORDER BY load_date) AS total FROM days)
SELECT load_date, account_id, usage_date, added, restated, CAST(total - more AS DECIMAL(38,6)) AS credits_before,
       CAST(total AS DECIMAL(38,6)) AS credits_after
FROM summed
"""
