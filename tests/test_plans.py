"""Physical plans: time bounds reach the scan, no Python runs per row, nothing funnels into one task."""

import pytest

from conftest import sf_dir
from costlens.operators import audit
from costlens.plans import batch
from costlens.sources import ingest
from costlens.sources.tables import SCHEMAS, table_path

PURE_QUERIES = [
    "account_trend", "credit_trend_by_resource", "resource_trend", "storage_trend", "spend_trend",
    "account_report", "resource_report", "report_feed", "digest_lines", "handle_report_batches",
    "decode_batches", "metering_quality_audit", "monthly_credits_by_resource", "service_level_history",
    "top_resources_by_forecast", "resource_activity_sessions", "approx_distinct_resources",
    "approx_hourly_credit_percentiles", "account_trend_as_written", "resource_report_as_written",
    "forecast_accuracy_backtest", "learned_month_end_forecast", "usage_anomaly_detection",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PURE_QUERIES)
def test_no_python_and_no_single_partition(spark, name):
    plan = plan_of(getattr(batch, name)(spark, sf_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan, f"{name}: {node}"
    assert "SinglePartition" not in plan, name


def test_trend_time_bounds_are_pushed_to_the_scan(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = plan_of(batch.account_trend(spark, sf_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(start_time), GreaterThanOrEqual(start_time,2024-02-01T00:00)" in plan
    assert "LessThanOrEqual(start_time,2024-03-10T12:00)" in plan


def test_spend_reads_only_needed_columns(spark):
    plan = plan_of(batch.spend_mtd(spark, sf_dir("sf0.001")))
    assert "usage_type" in plan  # identical-row removal compares every column of the window rows
    assert "PushedFilters: [IsNotNull(usage_date), GreaterThanOrEqual(usage_date" in plan


def test_rate_table_is_joined_after_aggregation(spark):
    plan = plan_of(batch.account_trend(spark, sf_dir("sf0.001")))
    join_at = min(i for i in (plan.find("BroadcastHashJoin"), plan.find("SortMergeJoin")) if i >= 0)
    assert "HashAggregate" in plan[join_at:]


def test_sessions_shuffle_and_sort_once(spark):
    plan = plan_of(batch.resource_activity_sessions(spark, sf_dir("sf0.001")))
    assert plan.count("Exchange") == 1 and "Sort" not in plan.split("Exchange")[1]
    assert "HashAggregate" not in plan


def test_session_of_rows_without_start(spark):
    # Rows made up for the test: one without start before a session of two hours, and a gap.
    rows = spark.sql("""select 'A' as account_id, 'PIPE' as service_type, 1L as entity_id, to_timestamp_ntz(s) as start_time,
        to_timestamp_ntz(e) as end_time, cast(c as decimal(18,6)) as credits_used from values
        (null, '2024-01-01 01:00:00', 1), ('2024-01-01 01:00:00', '2024-01-01 02:00:00', 2),
        ('2024-01-01 02:00:00', '2024-01-01 03:00:00', null), ('2024-01-01 05:00:00', '2024-01-01 06:00:00', 4) as t(s, e, c)""")
    got = audit.resource_activity_sessions(rows).orderBy("session_start").collect()
    assert [(r.session_start.hour, r.session_end.hour, r.intervals, int(r.credits_used)) for r in got] == [(1, 3, 3, 3), (5, 6, 1, 4)]


def test_storage_repeats_are_dropped_after_rows_are_dealt_out(spark):
    rows = spark.read.schema(SCHEMAS["storage_usage_daily"]).parquet(table_path(sf_dir("sf0.001"), "storage_usage_daily"))
    key = ["usage_date", "database_id"]
    plan = plan_of(ingest.distinct_by_day(rows, key, key))
    assert plan.count("Exchange") == 1 and "Sort" not in plan.split("Exchange")[1]
