"""Stored tables: merges touch only their days, readers never see a mix, and derived tables follow changes."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from conftest import assert_same_rows, spark_rows
from costlens.operators import history, reports
from costlens.operators.changes import change_log, changes_of_merge, merge_deliveries
from costlens.operators.merge import METERING_COLUMNS, merge_metering
from costlens.plans import refresh
from costlens.sources import day_tables, ingest
from costlens.sources.tables import METERING_HISTORY, UsageTables
from fixtures import metering_rows, tables, ts


def restated(name, start, credits, inserted):
    """One interval of account A1 as delivered at ``inserted``."""
    row = list(metering_rows(rows=[(name, start, credits, 0, credits)])[0])
    return tuple(row[:-1] + [ts(inserted)])


def test_a_merge_reads_and_writes_only_its_days(spark, tmp_path):
    table = str(tmp_path / "merged")
    first = spark.createDataFrame(metering_rows(), METERING_HISTORY)
    ingest.merge_into_metering_table(spark, first, table)
    before = day_tables.read_days(spark, table, METERING_HISTORY)
    old_rows, sources = spark_rows(merge_metering(first)), day_tables.day_sources(spark, table)
    late = spark.createDataFrame([restated("WH_A", "2024-03-01 08:00:00", 9, "2024-04-01 00:00:00")], METERING_HISTORY)
    ingest.merge_into_metering_table(spark, late, table)

    # A reader that began before the merge still sees the old rows, a new one the new rows.
    assert_same_rows(spark_rows(before.select(*METERING_COLUMNS)), old_rows)
    now = day_tables.read_days(spark, table, METERING_HISTORY).select(*METERING_COLUMNS)
    assert_same_rows(spark_rows(now), spark_rows(merge_metering(first.unionByName(late))))
    after = day_tables.day_sources(spark, table)
    assert {day for day in after if after[day] != sources.get(day)} == {"2024-03-01"}

    day = day_tables.read_days(spark, table, METERING_HISTORY, [dt.date(2024, 3, 1)])
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "usage_date" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert all("usage_date=2024-03-01" in f for f in day.inputFiles())


def test_a_write_that_dies_stays_invisible(spark, tmp_path):
    table = str(tmp_path / "t")
    rows = spark.sql("select 1 as x, date'2024-01-01' as usage_date union all select 2, null")
    day_tables.write_days(rows, table)
    broken = spark.sql("select raise_error('stopped') as x, date'2024-01-01' as usage_date")
    with pytest.raises(Exception, match="stopped"):
        day_tables.write_days(broken, table, [dt.date(2024, 1, 1)])
    os.makedirs(tmp_path / "t" / "versions" / "version=1")       # a list that was never finished
    read = lambda days=None: {tuple(r) for r in day_tables.read_days(spark, table, rows.schema, days).collect()}
    assert read() == {(1, dt.date(2024, 1, 1)), (2, None)} and read([None]) == {(2, None)} and read([]) == set()
    day_tables.write_days(rows.where("x = 2"), table, [None, dt.date(2024, 1, 1)])
    assert read() == {(2, None)} and len(day_tables.superseded_folders(spark, table)) == 1


def test_change_log_by_hand(spark):
    # Deliveries made up for the test: a restatement, a repeat, an older version that comes late, and a new interval.
    stored = spark.createDataFrame([restated("WH_A", "2024-03-01 08:00:00", 4, "2024-03-01 10:00:00")], METERING_HISTORY)
    incoming = [restated("WH_A", "2024-03-01 08:00:00", 4, "2024-03-02 10:00:00"), restated("WH_A", "2024-03-01 08:00:00", 6, "2024-03-03 10:00:00"),
                restated("WH_A", "2024-03-01 08:00:00", 5, "2024-02-28 10:00:00"), restated("WH_A", "2024-03-01 09:00:00", 1, "2024-03-03 11:00:00")]
    got = change_log(stored, spark.createDataFrame(incoming, METERING_HISTORY)).collect()
    assert [tuple(r) for r in got] == [(dt.date(2024, 3, 3), "A1", dt.date(2024, 3, 1), 1, 1, Decimal(4), Decimal(7))]


def test_a_merge_moves_rows_once_and_logs_the_same_changes(spark):
    # Deliveries made up for the test: restated, repeated, older and new versions, two of them in one load.
    versions = [(4, "2024-03-01 10:00:00"), (4, "2024-03-02 10:00:00"), (6, "2024-03-03 10:00:00"), (7, "2024-03-03 12:00:00"), (5, "2024-02-28 10:00:00")]
    rows = [restated("WH_A", f"2024-03-0{day} 0{hour}:00:00", credits, inserted)
            for day in (1, 2) for hour in (7, 8) for credits, inserted in versions[hour - 7:]]
    incoming = spark.createDataFrame(rows + rows[:2], METERING_HISTORY)
    stored = spark.createDataFrame([rows[0], restated("WH_A", "2024-03-05 08:00:00", 3, "2024-03-05 10:00:00")], METERING_HISTORY)
    merged = merge_deliveries(stored, incoming)
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Sort" not in plan.split("Exchange")[1]
    assert_same_rows(spark_rows(merged.select(*METERING_COLUMNS)), spark_rows(merge_metering(stored.unionByName(incoming), force=True)))
    assert_same_rows(spark_rows(changes_of_merge(merged)), spark_rows(change_log(stored, incoming)))


def test_reports_and_snapshots_follow_restatements(spark, tmp_path, monkeypatch):
    landing, wh = tmp_path / "exports", str(tmp_path / "wh")
    accounts, metering, storage, billing = tables(spark)
    for name, rows in (("accounts", accounts), ("metering_history", metering), ("storage_usage_daily", storage), ("currency_usage_daily", billing)):
        rows.write.parquet(str(landing / f"{name}.parquet"))
    spark.createDataFrame([], "request_id string, account_id string, received_at timestamp_ntz, body string").write.parquet(
        str(landing / "report_requests.parquet"))
    ranges, original = [], history.daily_snapshots
    monkeypatch.setattr(history, "daily_snapshots", lambda m, b, first, last: ranges.append((str(first), str(last))) or original(m, b, first, last))

    def check():
        t = UsageTables.load(spark, str(landing))
        for as_of in ("2024-03-10 12:00:00", "2024-03-10 08:00:00"):
            got = refresh.refresh_trend_reports(spark, str(landing), as_of, wh).drop("as_of_date")
            want = reports.account_report(t.metering, t.storage, t.billing, as_of)
            assert_same_rows(spark_rows(got.where("report = 'account'").drop("report")), spark_rows(want))
            want = reports.resource_report(t.metering, t.storage, t.billing, as_of)
            assert_same_rows(spark_rows(got.where("report = 'resource'").drop("report")), spark_rows(want))
        got = refresh.daily_snapshots(spark, str(landing), "2024-02-27", "2024-03-04", wh)
        assert_same_rows(spark_rows(got), spark_rows(original(t.metering, t.billing, "2024-02-27", "2024-03-04")))

    check()
    late = [restated("WH_A", "2024-03-01 08:00:00", 9, "2024-04-01 00:00:00"), restated("WH_Z", "2024-03-03 08:00:00", 2, "2024-04-01 00:00:00")]
    spark.createDataFrame(late[1:], METERING_HISTORY).write.mode("append").parquet(str(landing / "metering_history.parquet"))
    check()
    # Only the dates from the late row on are computed again, and none when nothing is new.
    assert ranges[0] == ("2024-02-27", "2024-03-04") and ranges[1] == ("2024-03-03", "2024-03-04")
    assert refresh.metering_change_log(spark, str(landing), wh).where("load_date = '2024-04-01'").count() == 1
