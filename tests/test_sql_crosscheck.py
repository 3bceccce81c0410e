"""Each query with a DuckDB statement returns exactly the rows that statement states."""

import pytest

from conftest import assert_same_rows, duck_views, sf_dir, spark_rows
from costlens.oracles import ORACLE_SQL
from costlens.plans import batch, refresh
from costlens.streaming import budget_stream, metering_stream, requests_stream

JOB = {name: getattr(batch, name, None) or getattr(refresh, name, None) for name in ORACLE_SQL}
JOB["digest"] = batch.digest_text
JOB["merge_metering_history"] = refresh.merge_metering_files
JOB["metering_daily_rollup"] = refresh.metering_daily_rollup
JOB["ingest_report_requests"] = requests_stream.ingest_report_requests_stream
JOB["streaming_request_status"] = requests_stream.streaming_request_status
JOB["incremental_daily_usage"] = metering_stream.incremental_daily_usage
JOB["streaming_account_mtd"] = metering_stream.streaming_account_mtd
JOB["streaming_budget_alerts"] = budget_stream.streaming_budget_alerts


STATEFUL = {"ingest_metering_history", "ingest_storage_usage", "ingest_currency_usage", "incremental_daily_usage",
            "streaming_account_mtd", "refresh_trend_reports", "daily_snapshots", "resource_daily_snapshots",
            "merge_metering_history", "metering_change_log", "metering_daily_rollup", "ingest_report_requests", "notify_resource_report",
            "notify_account_report", "streaming_request_status", "streaming_budget_alerts"}


FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def ducks():
    cons = {f: duck_views(sf_dir(f)) for f in FOLDERS}
    yield cons
    for con in cons.values():
        con.close()


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_sql(spark, ducks, name, folder, tmp_path):
    job = JOB[name]
    assert job is not None, name
    duck = ducks[folder]
    data = sf_dir(folder)
    df = job(spark, data, warehouse=str(tmp_path)) if name in STATEFUL else job(spark, data)
    expected = duck.execute(ORACLE_SQL[name]).fetchall()
    cols = [d[0] for d in duck.description]
    assert cols == df.columns
    assert_same_rows(spark_rows(df), expected)
