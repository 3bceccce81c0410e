"""DuckDB statements of what the ingestion jobs store for one export folder."""

INGEST_METERING_HISTORY = """
SELECT *, CAST(start_time AS DATE) AS usage_date FROM metering_history
WHERE account_id IS NOT NULL AND service_type IS NOT NULL AND start_time IS NOT NULL AND end_time IS NOT NULL
  AND entity_id IS NOT NULL AND inserted_at IS NOT NULL AND end_time > start_time
  AND coalesce(credits_used_compute >= 0, true) AND coalesce(credits_used_cloud_services >= 0, true)
  AND coalesce(credits_used >= 0, true)
"""

INGEST_STORAGE_USAGE = """
SELECT DISTINCT * FROM storage_usage_daily
WHERE account_id IS NOT NULL AND usage_date IS NOT NULL AND database_id IS NOT NULL
  AND average_database_bytes IS NOT NULL AND average_database_bytes >= 0
  AND coalesce(average_failsafe_bytes >= 0, true)
"""

INGEST_CURRENCY_USAGE = """
SELECT DISTINCT * FROM currency_usage_daily
WHERE account_id IS NOT NULL AND usage_date IS NOT NULL AND usage_type IS NOT NULL AND usage_in_currency IS NOT NULL
"""
