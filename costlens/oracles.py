"""DuckDB SQL that states what each query returns, for cross-checking the Spark jobs.

The SQL reads views named after the exports (``metering_history``,
``storage_usage_daily``, ``currency_usage_daily``, ``accounts``,
``report_requests``) and uses the default parameters of each job.  The
statements live beside the operators they check.
"""

from costlens.operators import (
    as_written_sql,
    batches_sql,
    changes_sql,
    compute_sql,
    day_series_sql,
    history_sql,
    reports_sql,
    spend_sql,
    statements_sql,
    storage_sql,
    usage_sql,
)
from costlens.plans import refresh_sql
from costlens.sources import ingest_sql
from costlens.streaming import streaming_sql

ORACLE_SQL: dict[str, str] = {
    "merge_metering_history": compute_sql.MERGE_METERING_HISTORY,
    "metering_change_log": changes_sql.METERING_CHANGE_LOG,
    "monthly_credits": compute_sql.MONTHLY_CREDITS,
    "monthly_credits_by_resource": compute_sql.MONTHLY_CREDITS_BY_RESOURCE,
    "resource_run_rate_forecast": compute_sql.RESOURCE_RUN_RATE_FORECAST,
    "credit_trend": compute_sql.CREDIT_TREND,
    "credit_trend_by_resource": compute_sql.CREDIT_TREND_BY_RESOURCE,
    "latest_service_level": compute_sql.LATEST_SERVICE_LEVEL,
    "credit_rate": compute_sql.CREDIT_RATE,
    "organization_credit_rate": compute_sql.ORGANIZATION_CREDIT_RATE,
    "account_trend": compute_sql.ACCOUNT_TREND,
    "resource_trend": compute_sql.RESOURCE_TREND,
    "new_resource_trend": compute_sql.NEW_RESOURCE_TREND,
    "storage_forecast": storage_sql.STORAGE_FORECAST,
    "storage_prior_month": storage_sql.STORAGE_PRIOR_MONTH,
    "storage_trend": storage_sql.STORAGE_TREND,
    "storage_by_database_trend": storage_sql.STORAGE_BY_DATABASE_TREND,
    "spend_mtd": spend_sql.SPEND_MTD,
    "spend_forecast": spend_sql.SPEND_FORECAST,
    "spend_prior_period": spend_sql.SPEND_PRIOR_PERIOD,
    "spend_trend": spend_sql.SPEND_TREND,
    "organization_spend_trend": spend_sql.ORGANIZATION_SPEND_TREND,
    "spend_trailing_month": spend_sql.SPEND_TRAILING_MONTH,
    "spend_by_usage_type_monthly": spend_sql.SPEND_BY_USAGE_TYPE_MONTHLY,
    "active_accounts": reports_sql.ACTIVE_ACCOUNTS,
    "account_report": reports_sql.ACCOUNT_REPORT,
    "resource_report": reports_sql.RESOURCE_REPORT,
    "format_trend": reports_sql.FORMAT_TREND,
    "report_feed": reports_sql.REPORT_FEED,
    "digest_lines": reports_sql.DIGEST_LINES,
    "digest": reports_sql.DIGEST,
    "ingest_report_requests": batches_sql.INGEST_REPORT_REQUESTS,
    "metering_quality_audit": usage_sql.METERING_QUALITY_AUDIT,
    "metering_daily_rollup": usage_sql.METERING_DAILY_ROLLUP,
    "service_type_monthly_credits": usage_sql.SERVICE_TYPE_MONTHLY_CREDITS,
    "cloud_services_share": usage_sql.CLOUD_SERVICES_SHARE,
    "storage_daily_totals": usage_sql.STORAGE_DAILY_TOTALS,
    "metering_billing_reconciliation": usage_sql.METERING_BILLING_RECONCILIATION,
    "service_level_history": usage_sql.SERVICE_LEVEL_HISTORY,
    "organization_monthly_rollup": usage_sql.ORGANIZATION_MONTHLY_ROLLUP,
    "hourly_usage_profile": usage_sql.HOURLY_USAGE_PROFILE,
    "idle_resources": usage_sql.IDLE_RESOURCES,
    "top_resources_by_forecast": usage_sql.TOP_RESOURCES_BY_FORECAST,
    "cost_change_attribution": usage_sql.COST_CHANGE_ATTRIBUTION,
    "monthly_cost_history": usage_sql.MONTHLY_COST_HISTORY,
    "late_arrival_audit": usage_sql.LATE_ARRIVAL_AUDIT,
    "resource_name_changes": usage_sql.RESOURCE_NAME_CHANGES,
    "resource_activity_sessions": usage_sql.RESOURCE_ACTIVITY_SESSIONS,
    "approx_heavy_resources": usage_sql.APPROX_HEAVY_RESOURCES,
    "account_trend_as_written": as_written_sql.ACCOUNT_TREND_AS_WRITTEN,
    "credit_trend_as_written": as_written_sql.CREDIT_TREND_AS_WRITTEN,
    "storage_trend_as_written": as_written_sql.STORAGE_TREND_AS_WRITTEN,
    "spend_trend_as_written": as_written_sql.SPEND_TREND_AS_WRITTEN,
    "daily_snapshots": history_sql.DAILY_SNAPSHOTS,
    "ingest_metering_history": ingest_sql.INGEST_METERING_HISTORY,
    "ingest_storage_usage": ingest_sql.INGEST_STORAGE_USAGE,
    "ingest_currency_usage": ingest_sql.INGEST_CURRENCY_USAGE,
    "incremental_daily_usage": streaming_sql.INCREMENTAL_DAILY_USAGE,
    "streaming_account_mtd": streaming_sql.STREAMING_ACCOUNT_MTD,
    "refresh_trend_reports": refresh_sql.REFRESH_TREND_REPORTS,
    "batch_status": batches_sql.BATCH_STATUS,
    "decode_batches": batches_sql.DECODE_BATCHES,
    "resource_trend_as_written": as_written_sql.RESOURCE_TREND_AS_WRITTEN,
    "new_resource_trend_as_written": as_written_sql.NEW_RESOURCE_TREND_AS_WRITTEN,
    "account_report_as_written": as_written_sql.ACCOUNT_REPORT_AS_WRITTEN,
    "resource_report_as_written": as_written_sql.RESOURCE_REPORT_AS_WRITTEN,
    "draft_usage_reports": reports_sql.DRAFT_USAGE_REPORTS,
    "resource_daily_snapshots": history_sql.RESOURCE_DAILY_SNAPSHOTS,
    "forecast_accuracy_backtest": history_sql.FORECAST_ACCURACY_BACKTEST,
    "account_first_seen": reports_sql.ACCOUNT_FIRST_SEEN,
    "cost_spike_alerts": usage_sql.COST_SPIKE_ALERTS,
    "webhook_payloads": reports_sql.WEBHOOK_PAYLOADS,
    "notify_resource_report": reports_sql.NOTIFY_RESOURCE_REPORT,
    "notify_account_report": reports_sql.NOTIFY_ACCOUNT_REPORT,
    "handle_report_batches": batches_sql.HANDLE_REPORT_BATCHES,
    "streaming_request_status": streaming_sql.STREAMING_REQUEST_STATUS,
    "cost_explorer_cube": statements_sql.COST_EXPLORER_CUBE,
    "chargeback_statement": statements_sql.CHARGEBACK_STATEMENT,
    "missing_usage_days": day_series_sql.MISSING_USAGE_DAYS,
    "usage_level_shifts": day_series_sql.USAGE_LEVEL_SHIFTS,
    "streaming_budget_alerts": streaming_sql.STREAMING_BUDGET_ALERTS,
}
