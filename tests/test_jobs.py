"""Persistent jobs: restart-safe streams, idempotent ingestion and refresh."""

import os

import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from conftest import assert_same_rows, sf_dir, spark_rows
from costlens.operators import batches
from costlens.operators.merge import merge_metering
from costlens.plans import refresh
from costlens.sources import ingest
from costlens.sources.tables import UsageTables, table_path
from costlens.streaming import metering_stream, requests_stream


def _split(src: str, dst: str, order: str, parts: int) -> list[str]:
    """Write the rows of ``src`` in ``order`` as ``parts`` files; returns their paths."""
    table = pq.read_table(src).sort_by(order)
    os.makedirs(dst, exist_ok=True)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dst, f"part-{i}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def test_request_stream_survives_restart_and_replay(spark, tmp_path):
    src = table_path(sf_dir("sf0.001"), "report_requests")
    staging = str(tmp_path / "staging")
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    parts = _split(src, staging, "received_at", 3)
    for p in parts[:2]:
        os.link(p, os.path.join(landing, os.path.basename(p)))
    wh = str(tmp_path / "wh")
    requests_stream.streaming_request_status(spark, "unused", wh, max_files_per_trigger=1, location=landing)
    os.link(parts[2], os.path.join(landing, "part-2.parquet"))
    os.link(parts[0], os.path.join(landing, "replayed-0.parquet"))
    out = requests_stream.streaming_request_status(spark, "unused", wh, max_files_per_trigger=1, location=landing)
    expected = batches.handle_report_batches(batches.first_deliveries(UsageTables.load(spark, sf_dir("sf0.001")).requests))
    assert out.count() == out.select("request_id").distinct().count()
    assert_same_rows(spark_rows(out), spark_rows(expected))


def test_daily_usage_stream_equals_batch_after_restart(spark, tmp_path):
    src = table_path(sf_dir("sf0.001"), "metering_history")
    staging = str(tmp_path / "staging")
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    parts = _split(src, staging, "inserted_at", 3)
    os.link(parts[0], os.path.join(landing, "part-0.parquet"))
    wh = str(tmp_path / "wh")
    metering_stream.incremental_daily_usage(spark, "unused", wh, max_files_per_trigger=1, location=landing)
    for p in parts[1:]:
        os.link(p, os.path.join(landing, os.path.basename(p)))
    out = metering_stream.incremental_daily_usage(spark, "unused", wh, max_files_per_trigger=1, location=landing)
    merged = merge_metering(UsageTables.load(spark, sf_dir("sf0.001")).metering)
    expected = metering_stream.daily_usage(merged.withColumn("usage_date", F.to_date("start_time")))
    assert_same_rows(spark_rows(out), spark_rows(expected))


def test_ingest_twice_adds_nothing(spark, tmp_path):
    wh = str(tmp_path / "wh")
    first = refresh.ingest_metering_history(spark, sf_dir("sf0.001"), wh).count()
    second = refresh.ingest_metering_history(spark, sf_dir("sf0.001"), wh).count()
    raw = UsageTables.load(spark, sf_dir("sf0.001")).metering.count()
    bad = spark.read.parquet(os.path.join(wh, "quarantine", "metering_history")).count()
    assert first == second and first + bad == raw


def test_ingest_replaces_the_rows_of_a_rewritten_file(spark, tmp_path):
    landing, wh = tmp_path / "landing", str(tmp_path / "wh")
    folder = landing / "metering_history.parquet"
    table = pq.read_table(table_path(sf_dir("odd"), "metering_history")).sort_by("start_time")
    folder.mkdir(parents=True)

    def load(first, second):
        for name, part in (("a", first), ("b", second)):
            if part is not None:
                pq.write_table(part, folder / f"{name}.parquet")
        good = refresh.ingest_metering_history(spark, str(landing), wh)
        bad = ingest.quarantine(spark, wh, "metering_history").select(*table.column_names)
        assert_same_rows(spark_rows(good.select(*table.column_names).unionByName(bad)),
                         spark_rows(spark.read.parquet(str(folder)).select(*table.column_names)))
        seen = {r[0]: r[1] for r in good.groupBy("account_id").agg(F.min("start_time")).collect()}
        assert {r["account_id"]: r["first_metering"] for r in ingest.first_seen_table(spark, wh).collect()} == seen

    load(table.slice(0, 300), table.slice(300, 200))
    load(table.slice(0, 400), None)      # rows added
    load(table.slice(200, 50), None)     # whole days gone
    load(None, table.slice(0, 0))        # nothing left in the file


def test_refresh_replaces_only_its_date(spark, tmp_path):
    wh = str(tmp_path / "wh")
    a = refresh.refresh_trend_reports(spark, sf_dir("sf0.001"), "2024-03-10 12:00:00", wh).count()
    b = refresh.refresh_trend_reports(spark, sf_dir("sf0.001"), "2024-02-10 12:00:00", wh).count()
    again = refresh.refresh_trend_reports(spark, sf_dir("sf0.001"), "2024-03-10 12:00:00", wh).count()
    stored = refresh.stored_reports(spark, wh)
    assert again == a
    assert stored.count() == a + b


def test_set_based_history_equals_daily_refresh(spark):
    import datetime as dt

    from costlens.functions.dates import end_of_day
    from costlens.operators.report_history import report_history

    t = UsageTables.load(spark, sf_dir("sf0.001"))
    dates = [dt.date(2024, 1, 1), dt.date(2024, 2, 29), dt.date(2024, 3, 10)]
    history = report_history(t.metering, t.storage, t.billing, dates)
    expected = None
    for d in dates:
        one = refresh.both_reports(t, end_of_day(d))
        expected = one if expected is None else expected.unionByName(one)
    assert history.exceptAll(expected).count() == 0
    assert expected.exceptAll(history).count() == 0


def test_backfill_resumes_and_a_later_one_starts_anew(spark, tmp_path, monkeypatch):
    wh, folder = str(tmp_path / "wh"), sf_dir("sf0.001")
    dates = []
    original = refresh.report_history

    def stop_at_second(metering, storage, billing, chunk):
        dates.extend(chunk)
        if len(dates) == 2:
            raise RuntimeError("stopped")
        return original(metering, storage, billing, chunk)

    monkeypatch.setattr(refresh, "report_history", stop_at_second)
    backfill = lambda: refresh.report_history_backfill(spark, folder, "2024-03-09", "2024-03-11", wh, dates_per_job=1)
    with pytest.raises(RuntimeError):
        backfill()
    first = {tuple(r) for r in backfill().collect()}
    assert [d.day for d in dates] == [9, 10, 10, 11]
    refresh.refresh_trend_reports(spark, folder, "2024-03-10 12:00:00", wh)
    assert {tuple(r) for r in backfill().collect()} == first


def test_reports_from_maintained_tables_equal_reports_from_exports(spark, tmp_path):
    wh = str(tmp_path / "wh")
    folder = sf_dir("sf0.001")
    refresh.ingest_metering_history(spark, folder, wh)
    refresh.ingest_storage_usage(spark, folder, wh)
    refresh.ingest_currency_usage(spark, folder, wh)
    refresh.merge_metering_files(spark, folder, wh)
    maintained = UsageTables.from_warehouse(spark, wh, folder)
    assert maintained.first_seen is not None
    from costlens.operators.merge import is_merged

    assert is_merged(maintained.metering)
    exports = UsageTables.load(spark, folder)
    for as_of in ("2024-03-10 12:00:00", "2023-06-01 00:00:00"):
        a = refresh.both_reports(maintained, as_of)
        b = refresh.both_reports(exports, as_of)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_daily_rollup_incremental_loads_equal_batch(spark, tmp_path):
    from costlens.operators.usage import metering_daily_rollup

    src = table_path(sf_dir("sf0.001"), "metering_history")
    parts = _split(src, str(tmp_path / "staging"), "inserted_at", 2)
    landing = tmp_path / "landing"
    folder = landing / "metering_history.parquet"
    os.makedirs(folder)
    wh = str(tmp_path / "wh")
    os.link(parts[0], folder / "part-0.parquet")
    ingest.refresh_daily_rollup(spark, str(landing), wh)
    os.link(parts[1], folder / "part-1.parquet")
    out = ingest.refresh_daily_rollup(spark, str(landing), wh)
    expected = metering_daily_rollup(merge_metering(UsageTables.load(spark, sf_dir("sf0.001")).metering))
    assert_same_rows(spark_rows(out), spark_rows(expected.select(*out.columns)))


def test_account_mtd_stream_equals_batch_after_restart(spark, tmp_path):
    from costlens.operators.compute import credit_trend

    src = table_path(sf_dir("sf0.001"), "metering_history")
    parts = _split(src, str(tmp_path / "staging"), "inserted_at", 3)
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    os.link(parts[0], os.path.join(landing, "part-0.parquet"))
    wh = str(tmp_path / "wh")
    metering_stream.streaming_account_mtd(spark, "unused", warehouse=wh, max_files_per_trigger=1, location=landing)
    for p in parts[1:]:
        os.link(p, os.path.join(landing, os.path.basename(p)))
    out = metering_stream.streaming_account_mtd(spark, "unused", warehouse=wh, max_files_per_trigger=1,
                                                location=landing)
    expected = credit_trend(UsageTables.load(spark, sf_dir("sf0.001")).metering)
    assert_same_rows(spark_rows(out), spark_rows(expected))
