"""Incremental maintenance of daily usage and month-to-date trends from the metering stream.

Each micro-batch is merged into a persistent merged-metering table
(:func:`costlens.sources.ingest.merge_into_metering_table`): only the days the
batch touches are re-read, re-merged and overwritten.  Derived tables are then
recomputed for exactly those days (or accounts) and upserted.  Every step is
idempotent, so a micro-batch replayed after a failure or restart changes
nothing, and the stream's checkpoint makes restarts resume where they stopped.

The stream declares a 62-day event-time watermark on ``start_time`` so that
progress reports show how far event time has advanced.  No stateful operator
drops rows behind it: a row arriving months late is merged into its day like
any other, which is how the batch table repairs what a windowed stream would
lose.  :func:`costlens.operators.audit.late_arrival_audit` counts such rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.functions.dates import DEFAULT_AS_OF, Period
from costlens.operators.compute import period_credits, trend_columns
from costlens.operators.daily import DAILY_COLUMNS, DAILY_SCHEMA, daily_usage
from costlens.sources.day_tables import read_days, refresh_derived
from costlens.sources.ingest import merge_into_metering_table
from costlens.sources.storage_paths import default_warehouse, latest_version
from costlens.sources.tables import METERING_HISTORY
from costlens.streaming.sources import read_export_stream

WATERMARK = "62 days"
MTD_SCHEMA = ("account_id string, mtd decimal(38,2), forecast decimal(38,2), prior_month decimal(38,2), "
              "change_pct decimal(38,1)")


def metering_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None,
                    location: str | None = None) -> DataFrame:
    """The metering export as a stream with the event-time watermark declared."""
    stream = read_export_stream(spark, data_dir, "metering_history", max_files_per_trigger, location)
    return stream.withColumn("event_time", F.col("start_time").cast("timestamp")).withWatermark("event_time", WATERMARK)


def run_to_completion(stream: DataFrame, handler, checkpoint: str, trigger_once: bool = True):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if trigger_once:
        query.awaitTermination()
    return query


def incremental_daily_usage(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                            max_files_per_trigger: int | None = None, location: str | None = None) -> DataFrame:
    """Keep daily usage per account, resource name and day current from the metering stream.

    Runs the stream until all available input is processed and returns the
    daily table.  Rerunning, or restarting after a stop, resumes from the
    stream checkpoint.
    """
    warehouse = warehouse or default_warehouse(spark, data_dir)
    base = os.path.join(warehouse, "streams", "daily_usage")
    merged_table = os.path.join(base, "metering_merged")
    daily_table = os.path.join(base, "daily_usage")

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_into_metering_table(batch.sparkSession, batch, merged_table)
        refresh_derived(batch.sparkSession, merged_table, daily_table, METERING_HISTORY, daily_usage)

    run_to_completion(metering_stream(spark, data_dir, max_files_per_trigger, location), apply, os.path.join(base, "_checkpoint"))
    return read_days(spark, daily_table, DAILY_SCHEMA).select(*DAILY_COLUMNS)


def streaming_account_mtd(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, warehouse: str | None = None,
                          max_files_per_trigger: int | None = None, location: str | None = None) -> DataFrame:
    """Month-to-date credits, forecast, prior month and change per account, kept current from the stream.

    For each micro-batch, the accounts with rows in the reporting window are
    recomputed from the merged table (reading only the window's day
    partitions) and upserted into a new version of the result table (one
    folder per micro-batch; the latest complete version is the result).
    """
    p = Period.of(as_of)
    warehouse = warehouse or default_warehouse(spark, data_dir)
    base = os.path.join(warehouse, "streams", f"account_mtd_{p.as_of:%Y%m%dT%H%M%S}")
    merged_table = os.path.join(base, "metering_merged")
    result_table = os.path.join(base, "account_mtd")
    columns = ["account_id", "mtd", "forecast", "prior_month", "change_pct"]

    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        merge_into_metering_table(session, batch, merged_table)
        in_window = (F.col("start_time") >= F.lit(p.prior_start_ts.isoformat(sep=" ")).cast("timestamp_ntz")) & (
            F.col("start_time") <= F.lit(p.as_of.isoformat(sep=" ")).cast("timestamp_ntz")
        )
        changed = batch.where(in_window).select("account_id").distinct()
        window_rows = read_days(session, merged_table, METERING_HISTORY).where(
            F.col("usage_date").between(F.lit(p.prior_start), F.lit(p.as_of_date))
        ).where(in_window).join(changed, "account_id", "left_semi")
        sums = period_credits(window_rows, p, ["account_id"])
        fresh = sums.select("account_id", *trend_columns(F.col("cur_credits"), F.col("prior_credits"), p))
        previous = latest_version(session, result_table, before=batch_id)
        if previous is not None:
            kept = session.read.parquet(previous).join(changed, "account_id", "left_anti")
            combined = kept.unionByName(fresh)
        else:
            combined = fresh
        # Each batch writes a complete new version from the ones before it; a
        # batch replayed after a failure rewrites only its own version, which it
        # never reads, so no stored row is ever lost mid-write.
        combined.select(*columns).write.mode("overwrite").parquet(os.path.join(result_table, f"batch_id={batch_id}"))

    run_to_completion(metering_stream(spark, data_dir, max_files_per_trigger, location), apply, os.path.join(base, "_checkpoint"))
    latest = latest_version(spark, result_table)
    if latest is None:
        return spark.createDataFrame([], MTD_SCHEMA)
    return spark.read.parquet(latest).select(*columns)
