"""Batch jobs over a folder of usage exports.

Each function takes a SparkSession and the folder holding the exports
(``metering_history.parquet``, ``storage_usage_daily.parquet``, ...) and
returns a lazy DataFrame; nothing runs until the caller acts on it.  These are
the entry points a scheduler or notebook calls; the column logic lives in
:mod:`costlens.operators`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from costlens.functions.dates import DEFAULT_AS_OF
from costlens.operators import (
    allocation, approx, as_written, audit, batches, budgets, compute, day_series, digest, forecasting, history, merge, pricing,
    reports, revisions, spend, statements, storage, usage,
)
from costlens.sources.tables import UsageTables, read_table


def _t(spark: SparkSession, data_dir: str) -> UsageTables:
    return UsageTables.load(spark, data_dir)


# --- metering -----------------------------------------------------------------

def merge_metering_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per metering interval (re-deliveries once, restatements replace)."""
    return merge.merge_metering(_t(spark, data_dir).metering)


def monthly_credits(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Compute, cloud-services and total credits per account and calendar month."""
    return compute.monthly_credits(_t(spark, data_dir).metering, as_of)


def monthly_credits_by_resource(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Monthly credits per account and resource name."""
    return compute.monthly_credits_by_resource(_t(spark, data_dir).metering, as_of)


def resource_run_rate_forecast(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Month-to-date credits per resource and the run-rate month-end forecast."""
    return compute.resource_run_rate_forecast(_t(spark, data_dir).metering, as_of)


def credit_trend(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Unpriced account trend in credits."""
    return compute.credit_trend(_t(spark, data_dir).metering, as_of)


def credit_trend_by_resource(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Unpriced trend per resource used this month or last."""
    return compute.credit_trend_by_resource(_t(spark, data_dir).metering, as_of)


# --- pricing and priced compute ---------------------------------------------------

def latest_service_level(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Each account's service level on its newest billing day."""
    return pricing.latest_service_level(_t(spark, data_dir).billing, as_of)


def credit_rate(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Price per credit per account."""
    return pricing.credit_rate(_t(spark, data_dir).billing, as_of)


def organization_credit_rate(spark, data_dir, as_of=DEFAULT_AS_OF):
    """One price per credit per organization, from its newest billing row."""
    t = _t(spark, data_dir)
    return pricing.organization_credit_rate(t.accounts, t.billing, as_of)


def account_trend(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Priced month-to-date cost, forecast, prior month and change per account."""
    t = _t(spark, data_dir)
    return compute.account_trend(t.metering, t.billing, as_of)


def resource_trend(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Priced trend of resources with prior-month credits."""
    t = _t(spark, data_dir)
    return compute.resource_trend(t.metering, t.billing, as_of)


def new_resource_trend(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Priced rows of resources new this month."""
    t = _t(spark, data_dir)
    return compute.new_resource_trend(t.metering, t.billing, as_of)


# --- storage -------------------------------------------------------------------

def storage_forecast(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Month-to-date byte-days per account and the run-rate forecast."""
    return storage.storage_forecast(_t(spark, data_dir).storage, as_of)


def storage_prior_month(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Prior calendar month byte-days per account."""
    return storage.storage_prior_month(_t(spark, data_dir).storage, as_of)


def storage_trend(spark, data_dir, as_of=DEFAULT_AS_OF):
    """The storage report row per account, in GiB-days."""
    return storage.storage_trend(_t(spark, data_dir).storage, as_of)


def storage_by_database_trend(spark, data_dir, as_of=DEFAULT_AS_OF):
    """The storage trend per database."""
    return storage.storage_by_database_trend(_t(spark, data_dir).storage, as_of)


# --- billed spend --------------------------------------------------------------

def spend_mtd(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Billed spend month-to-date per account."""
    return spend.spend_mtd(_t(spark, data_dir).billing, as_of)


def spend_forecast(spark, data_dir, as_of=DEFAULT_AS_OF, days=30):
    """Month-end spend forecast per account from the trailing daily average."""
    return spend.spend_forecast(_t(spark, data_dir).billing, as_of, days)


def spend_prior_period(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Prior calendar month spend per account."""
    return spend.spend_prior_period(_t(spark, data_dir).billing, as_of)


def spend_trend(spark, data_dir, as_of=DEFAULT_AS_OF):
    """The Total Usage report row per account."""
    return spend.spend_trend(_t(spark, data_dir).billing, as_of)


def organization_spend_trend(spark, data_dir, as_of=DEFAULT_AS_OF):
    """The Total Usage row per organization."""
    return spend.organization_spend_trend(_t(spark, data_dir).billing, as_of)


def spend_trailing_month(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Spend over the calendar month ending at as_of."""
    return spend.spend_trailing_month(_t(spark, data_dir).billing, as_of)


def spend_by_usage_type_monthly(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Billed spend per account, month and usage type."""
    return spend.spend_by_usage_type_monthly(_t(spark, data_dir).billing, as_of)


# --- reports and digests ---------------------------------------------------------

def active_accounts(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Every account seen in any input up to as_of."""
    t = _t(spark, data_dir)
    return reports.active_accounts(t.metering, t.storage, t.billing, as_of)


def account_report(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Format 1 report."""
    t = _t(spark, data_dir)
    return reports.account_report(t.metering, t.storage, t.billing, as_of)


def resource_report(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Format 2 report."""
    t = _t(spark, data_dir)
    return reports.resource_report(t.metering, t.storage, t.billing, as_of)


def _report(t: UsageTables, as_of, report: str) -> DataFrame:
    if report == "account":
        return reports.account_report(t.metering, t.storage, t.billing, as_of)
    if report == "resource":
        return reports.resource_report(t.metering, t.storage, t.billing, as_of)
    raise ValueError(f"unknown report {report!r}; expected 'account' or 'resource'")


def format_trend(spark, data_dir, as_of=DEFAULT_AS_OF, report="resource"):
    """Display text of a report."""
    return reports.format_trend(_report(_t(spark, data_dir), as_of, report))


def report_feed(spark, data_dir, as_of=DEFAULT_AS_OF, report="resource"):
    """Ordered (label, forecast, change) rows per account for the digest."""
    return reports.report_feed(_report(_t(spark, data_dir), as_of, report))


def digest_lines(spark, data_dir, as_of=DEFAULT_AS_OF, report="resource"):
    """Fixed-width chat lines of the report feed."""
    return digest.digest_lines(report_feed(spark, data_dir, as_of, report))


def account_digests(t: UsageTables, as_of, report: str) -> DataFrame:
    feed = reports.report_feed(_report(t, as_of, report))
    return digest.digest(digest.digest_lines(feed))


def digest_text(spark, data_dir, as_of=DEFAULT_AS_OF, report="resource"):
    """One chat digest per active account."""
    return account_digests(_t(spark, data_dir), as_of, report)


def webhook_payloads(spark, data_dir, as_of=DEFAULT_AS_OF, report="resource"):
    """Slack and Teams payloads of each account's digest."""
    return digest.webhook_payloads(account_digests(_t(spark, data_dir), as_of, report))


# --- request batches ----------------------------------------------------------------

def ingest_report_requests(spark, data_dir):
    """Requests once each, retried deliveries dropped."""
    return batches.first_deliveries(_t(spark, data_dir).requests)


def decode_batches(spark, data_dir):
    """One row per decoded batch row."""
    return batches.decode_batches(ingest_report_requests(spark, data_dir))


def batch_status(spark, data_dir):
    """200 or 400 per request, with the first failure reason."""
    return batches.batch_status(ingest_report_requests(spark, data_dir))


def handle_report_batches(spark, data_dir):
    """Status, digest and payloads per request, as the chat renderer produces them."""
    return batches.handle_report_batches(ingest_report_requests(spark, data_dir))


# --- breakdowns and audits ----------------------------------------------------------

def metering_quality_audit(spark, data_dir):
    """How dirty the raw metering delivery is, per account and day."""
    return audit.metering_quality_audit(_t(spark, data_dir).metering)


def metering_daily_rollup(spark, data_dir):
    """Daily credits per account, service type and entity from merged metering."""
    return usage.metering_daily_rollup(merge.merge_metering(_t(spark, data_dir).metering))


def service_type_monthly_credits(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Credits per account, month and service type."""
    return usage.service_type_monthly_credits(_t(spark, data_dir).metering, as_of)


def cloud_services_share(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Cloud-services share of monthly credits."""
    return usage.cloud_services_share(_t(spark, data_dir).metering, as_of)


def storage_daily_totals(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Daily stored GiB per account."""
    return usage.storage_daily_totals(_t(spark, data_dir).storage, as_of)


def metering_billing_reconciliation(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Metered credits against billed compute units and amounts."""
    t = _t(spark, data_dir)
    return usage.metering_billing_reconciliation(t.metering, t.billing, as_of)


def service_level_history(spark, data_dir):
    """Periods on one service level per account."""
    return usage.service_level_history(_t(spark, data_dir).billing)


def organization_monthly_rollup(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Monthly credits, storage and spend per organization."""
    t = _t(spark, data_dir)
    return usage.organization_monthly_rollup(t.accounts, t.metering, t.storage, t.billing, as_of)


def hourly_usage_profile(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Credits by hour of day over the prior month."""
    return usage.hourly_usage_profile(_t(spark, data_dir).metering, as_of)


def idle_resources(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Resources used last month and idle so far this month."""
    return usage.idle_resources(_t(spark, data_dir).metering, as_of)


def top_resources_by_forecast(spark, data_dir, as_of=DEFAULT_AS_OF, k=5):
    """The k resources per account with the largest forecast cost."""
    t = _t(spark, data_dir)
    return usage.top_resources_by_forecast(t.metering, t.billing, as_of, k)


def cost_change_attribution(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Each resource's share of its account's credit change."""
    return usage.cost_change_attribution(_t(spark, data_dir).metering, as_of)


def monthly_cost_history(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Closed-month compute cost at the rate in force at each month's end."""
    t = _t(spark, data_dir)
    return usage.monthly_cost_history(t.metering, t.billing, as_of)


def late_arrival_audit(spark, data_dir):
    """Rows per account that arrive behind a 62-day event-time watermark."""
    return audit.late_arrival_audit(_t(spark, data_dir).metering)


def resource_name_changes(spark, data_dir):
    """Entities with several names or sharing a name with another entity."""
    return audit.resource_name_changes(merge.merge_metering(_t(spark, data_dir).metering))


def resource_activity_sessions(spark, data_dir):
    """Continuous activity sessions per metered entity."""
    return audit.resource_activity_sessions(merge.merge_metering(audit.by_entity(_t(spark, data_dir).metering)))


def approx_distinct_resources(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Approximate distinct resources and names per account and month."""
    return approx.approx_distinct_resources(_t(spark, data_dir).metering, as_of)


def approx_hourly_credit_percentiles(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Approximate hourly credit percentiles per resource and month."""
    return approx.approx_hourly_credit_percentiles(_t(spark, data_dir).metering, as_of)


def approx_heavy_resources(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Resources using at least 1% of a month's credits."""
    return approx.approx_heavy_resources(_t(spark, data_dir).metering, as_of)


# --- legacy-compatible arithmetic ----------------------------------------------

def account_trend_as_written(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Account row under the legacy rules, for every listed account."""
    t = _t(spark, data_dir)
    return as_written.account_trend_as_written(t.accounts, t.metering, t.billing, as_of)


def credit_trend_as_written(spark, data_dir, as_of=DEFAULT_AS_OF):
    """The unpriced legacy account row."""
    return as_written.credit_trend_as_written(_t(spark, data_dir).metering, as_of)


def resource_trend_as_written(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Resource rows under the legacy rules: newest month against oldest."""
    t = _t(spark, data_dir)
    return as_written.resource_trend_as_written(t.accounts, t.metering, t.billing, as_of)


def new_resource_trend_as_written(spark, data_dir, as_of=DEFAULT_AS_OF):
    """New-resource rows under the legacy rules."""
    t = _t(spark, data_dir)
    return as_written.new_resource_trend_as_written(t.accounts, t.metering, t.billing, as_of)


def storage_trend_as_written(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Storage row under the legacy rules."""
    return as_written.storage_trend_as_written(_t(spark, data_dir).storage, as_of)


def spend_trend_as_written(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Organization-wide total row under the legacy rules."""
    return as_written.spend_trend_as_written(_t(spark, data_dir).billing, as_of)


def account_report_as_written(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Format 1 with the legacy numbers."""
    t = _t(spark, data_dir)
    return as_written.account_report_as_written(t.accounts, t.metering, t.storage, t.billing, as_of)


def resource_report_as_written(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Format 2 with the legacy numbers."""
    t = _t(spark, data_dir)
    return as_written.resource_report_as_written(t.accounts, t.metering, t.storage, t.billing, as_of)


def format_trend_as_written(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Format 2 text in the legacy fixed-width masks."""
    return as_written.format_trend_as_written(resource_report_as_written(spark, data_dir, as_of))


def report_feed_as_written(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Feed sorted by padded forecast text, as the legacy feed does."""
    return as_written.report_feed_as_written(format_trend_as_written(spark, data_dir, as_of))


def draft_usage_reports_as_written(spark, data_dir, as_of=DEFAULT_AS_OF):
    """The draft script's two unpriced reports as display text."""
    t = _t(spark, data_dir)
    return as_written.draft_usage_reports_as_written(t.accounts, t.metering, t.storage, t.billing, as_of)


def notify_resource_report_as_written(spark, data_dir, as_of=DEFAULT_AS_OF):
    """The legacy daily notification end to end, as chat payloads."""
    t = _t(spark, data_dir)
    return as_written.notify_resource_report_as_written(t.accounts, t.metering, t.storage, t.billing, as_of)


def draft_usage_reports(spark, data_dir, as_of=DEFAULT_AS_OF):
    """The unpriced Format 1 and Format 2 reports with a trailing-month total."""
    t = _t(spark, data_dir)
    return reports.draft_usage_reports(t.metering, t.storage, t.billing, as_of)


def forecast_accuracy_backtest(spark, data_dir, first_month="2023-03", last_month="2024-02"):
    """Daily run-rate forecast error against each month's actual total."""
    return history.forecast_accuracy_backtest(_t(spark, data_dir).metering, first_month, last_month)


def learned_month_end_forecast(spark, data_dir, as_of=DEFAULT_AS_OF, training_months=None):
    """Month-end credits from each account's learned within-month spending curve."""
    return forecasting.learned_month_end_forecast(_t(spark, data_dir).metering, as_of, training_months)


def usage_anomaly_detection(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Account-days whose credits depart from the same weekday of previous weeks."""
    return forecasting.usage_anomaly_detection(_t(spark, data_dir).metering, as_of)


def weekly_seasonal_forecast(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Month-end credits from a trend and weekday pattern fitted by backfitting."""
    return forecasting.weekly_seasonal_forecast(_t(spark, data_dir).metering, as_of)


def account_first_seen(spark, data_dir):
    """Each account's first metering start and first storage and billing dates."""
    t = _t(spark, data_dir)
    return reports.account_first_seen(t.metering, t.storage, t.billing)


def cost_spike_alerts(spark, data_dir, as_of=DEFAULT_AS_OF, threshold_pct=25.0):
    """Accounts and resources whose forecast cost exceeds last month's by the threshold."""
    t = _t(spark, data_dir)
    return usage.cost_spike_alerts(t.metering, t.billing, as_of, threshold_pct)


def storage_growth_outliers(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Databases that grow against the prior month, fastest first per account."""
    return storage.storage_growth_outliers(_t(spark, data_dir).storage, as_of)


def budget_threshold_alerts(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Accounts and organizations whose forecast cost exceeds their budget."""
    t = _t(spark, data_dir)
    return budgets.budget_threshold_alerts(read_table(spark, data_dir, "budgets"), t.accounts, t.metering, t.billing, as_of)


def billed_cost_by_resource(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Billed compute money per month, shared among the resources that used the credits."""
    t = _t(spark, data_dir)
    return allocation.billed_cost_by_resource(t.metering, t.billing, as_of)


def report_revision_audit(spark, data_dir, start="2023-03-01", end="2024-03-31"):
    """Each day's account trend as first published and as it computes today."""
    return revisions.report_revision_audit(_t(spark, data_dir).metering, start, end)


def forecast_error_range(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Month-end credit forecast with the range that past forecasts support."""
    return history.forecast_error_range(_t(spark, data_dir).metering, as_of)


def digest_delivery_audit(spark, data_dir):
    """Days on which an account got its digest, a failed one or none."""
    t = _t(spark, data_dir)
    return audit.digest_delivery_audit(t.requests, t.accounts)


def cost_explorer_cube(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Billed cost per month with every subtotal by organization, account, region and usage type."""
    return statements.cost_explorer_cube(_t(spark, data_dir).billing, as_of)


def chargeback_statement(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Every billed amount of a month, charged to the resource or database behind it."""
    t = _t(spark, data_dir)
    return statements.chargeback_statement(t.metering, t.storage, t.billing, as_of)


def missing_usage_days(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Runs of days without storage or billing rows."""
    t = _t(spark, data_dir)
    return day_series.missing_usage_days(t.storage, t.billing, as_of)


def usage_level_shifts(spark, data_dir, as_of=DEFAULT_AS_OF, min_days=7):
    """The day since when each resource has used more or less credits a day."""
    return day_series.usage_level_shifts(_t(spark, data_dir).metering, as_of, min_days)
