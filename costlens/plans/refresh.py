"""Scheduled jobs that persist results: daily refresh, notifications, backfill, ingestion.

Tables are Parquet folders under a warehouse path, partitioned by date.  A
rerun for a date replaces only that date's partition (dynamic partition
overwrite), so the daily refresh, its backfill and the notification outbox
are idempotent.  The stored report is registered as a temporary view so it
can be read back by name.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costlens.functions.dates import DEFAULT_AS_OF, Period, date_spine, ts_lit
from costlens.operators import as_written, corrections, digest, history, reports
from costlens.operators.daily import DAILY_COLUMNS, DAILY_SCHEMA, as_metering, daily_usage
from costlens.operators.report_history import report_history
from costlens.sources import ingest
from costlens.sources.day_tables import day_sources, read_days, refresh_derived, stale_days, write_days
from costlens.sources.storage_paths import default_warehouse, path_exists
from costlens.sources.tables import METERING_HISTORY, UsageTables

NAMESPACE = "usage_reports"
REPORTS_TABLE = "trend_reports"
OUTBOX_TABLE = "chat_outbox"
REPORT_VIEW = "trend_reports"

REPORT_SCHEMA = T.StructType([
    T.StructField("as_of_date", T.DateType()),
    T.StructField("report", T.StringType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("section", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("mtd", T.DecimalType(38, 3)),
    T.StructField("forecast", T.DecimalType(38, 3)),
    T.StructField("prior_month", T.DecimalType(38, 3)),
    T.StructField("change_pct", T.DecimalType(38, 1)),
])
REPORT_COLUMNS = [f.name for f in REPORT_SCHEMA.fields]


def namespace_path(warehouse: str) -> str:
    return os.path.join(warehouse, NAMESPACE)


def reports_path(warehouse: str) -> str:
    return os.path.join(namespace_path(warehouse), REPORTS_TABLE)


def both_reports(tables: UsageTables, as_of) -> DataFrame:
    """Format 1 and Format 2 rows for one ``as_of``, tagged with the report and its date."""
    p = Period.of(as_of)
    account = reports.account_report(tables.metering, tables.storage, tables.billing, as_of,
                                     first_seen=tables.first_seen)
    resource = reports.resource_report(tables.metering, tables.storage, tables.billing, as_of,
                                       first_seen=tables.first_seen)
    tagged = account.withColumn("report", F.lit("account")).unionByName(resource.withColumn("report", F.lit("resource")))
    return tagged.withColumn("as_of_date", F.lit(p.as_of_date)).select(*REPORT_COLUMNS)


def write_report_partition(rows: DataFrame, warehouse: str) -> None:
    """Replace the ``as_of_date`` partitions present in ``rows``; other dates stay untouched."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("as_of_date").parquet(reports_path(warehouse)))


def stored_reports(spark: SparkSession, warehouse: str) -> DataFrame:
    """The stored reports, registered and read back by name."""
    spark.read.schema(REPORT_SCHEMA).parquet(reports_path(warehouse)).select(*REPORT_COLUMNS) \
        .createOrReplaceTempView(REPORT_VIEW)
    return spark.table(REPORT_VIEW)


def update_daily_usage(spark: SparkSession, data_dir: str, warehouse: str) -> DataFrame:
    """Merge new metering files, sum the days that they change anew, and return the daily sums."""
    ingest.merge_metering_files(spark, data_dir, warehouse)
    table = os.path.join(warehouse, "daily_usage")
    refresh_derived(spark, ingest.merged_table(warehouse), table, METERING_HISTORY, daily_usage)
    return read_days(spark, table, DAILY_SCHEMA).select(*DAILY_COLUMNS)


def current_usage(spark: SparkSession, data_dir: str, warehouse: str, as_of) -> UsageTables:
    """The exports, with metering taken from the maintained daily sums.

    Restated and late rows count, since their days are summed anew.  Only the day
    of ``as_of`` itself, which may be reported in part, is read hour by hour.
    """
    daily, p = update_daily_usage(spark, data_dir, warehouse), Period.of(as_of)
    today = read_days(spark, ingest.merged_table(warehouse), METERING_HISTORY, [p.as_of_date]).where(F.col("start_time") <= ts_lit(p.as_of))
    earlier = daily.where(F.col("usage_date") < F.lit(p.as_of_date))
    tables = UsageTables.load(spark, data_dir)
    tables.metering = as_metering(earlier.unionByName(daily_usage(today)))
    return tables


def refresh_trend_reports(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                          warehouse: str | None = None) -> DataFrame:
    """Bring both reports up to date for ``as_of`` and replace that date's stored rows; returns them.

    Metering comes from the maintained daily sums (:func:`current_usage`).
    """
    warehouse = warehouse or default_warehouse(spark, data_dir)
    tables = current_usage(spark, data_dir, warehouse, as_of)
    write_report_partition(both_reports(tables, as_of), warehouse)
    day = Period.of(as_of).as_of_date
    return stored_reports(spark, warehouse).where(F.col("as_of_date") == F.lit(day))


def _stored_report_as_input(stored: DataFrame, report: str) -> DataFrame:
    return stored.where(F.col("report") == report).select(*reports.REPORT_COLUMNS)


def notify(spark: SparkSession, data_dir: str, report: str, as_of=DEFAULT_AS_OF,
           warehouse: str | None = None) -> DataFrame:
    """Refresh, render each active account's digest from the stored report and queue chat payloads.

    Payload rows go to an outbox table partitioned by date and report; a rerun
    replaces that partition.  Nothing is sent over the network.
    """
    warehouse = warehouse or default_warehouse(spark, data_dir)
    stored = refresh_trend_reports(spark, data_dir, as_of, warehouse)
    feed = reports.report_feed(_stored_report_as_input(stored, report))
    payloads = digest.webhook_payloads(digest.digest(digest.digest_lines(feed)))
    day = Period.of(as_of).as_of_date
    outbox = os.path.join(namespace_path(warehouse), OUTBOX_TABLE)
    (payloads.withColumn("as_of_date", F.lit(day)).withColumn("report", F.lit(report))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("as_of_date", "report").parquet(outbox))
    queued = spark.read.parquet(outbox).where((F.col("as_of_date") == F.lit(day)) & (F.col("report") == report))
    return queued.select("account_id", "channel", "payload")


def corrected_digest_outbox(spark: SparkSession, data_dir: str, start="2024-03-01", end="2024-03-10", days: int = 3,
                            warehouse: str | None = None) -> DataFrame:
    """Queue each account's Format 1 digest, and again when late or restated metering changes what it was told.

    Every run date covers its own report date and the ``days`` before it.  The outbox
    remembers what was queued, so repeating a run queues nothing.  Nothing is sent
    over the network.
    """
    warehouse = warehouse or default_warehouse(spark, data_dir)
    ingest.merge_metering_files(spark, data_dir, warehouse)
    tables, outbox = UsageTables.load(spark, data_dir), os.path.join(namespace_path(warehouse), "corrected_digests")
    # The outbox is kept by report date.
    by_report = lambda rows: rows.withColumnRenamed("report_date", "usage_date")
    stored = lambda: read_days(spark, outbox, by_report(spark.createDataFrame([], corrections.OUTBOX_SCHEMA)).schema).withColumnRenamed(
        "usage_date", "report_date").select(*corrections.OUTBOX_COLUMNS)
    candidates = corrections.digests_by_run(
        ingest.metering_changes(spark, warehouse), tables.storage, tables.billing, start, end, days)
    write_days(by_report(corrections.changed_payloads(candidates, stored())), outbox)
    runs = date_spine(start, end)
    return stored().where(F.col("run_date").between(F.lit(runs[0]), F.lit(runs[-1])))


def notify_resource_report(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                           warehouse: str | None = None) -> DataFrame:
    """Daily notification with the Format 2 (resource) digest."""
    return notify(spark, data_dir, "resource", as_of, warehouse)


def notify_account_report(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                          warehouse: str | None = None) -> DataFrame:
    """Daily notification with the Format 1 (account) digest."""
    return notify(spark, data_dir, "account", as_of, warehouse)


def report_history_backfill(spark: SparkSession, data_dir: str, start="2024-03-01", end="2024-03-31",
                            warehouse: str | None = None, dates_per_job: int = 31) -> DataFrame:
    """Rebuild the stored reports for every date of a range, as of the end of each day.

    Dates are computed set-based (:func:`costlens.operators.report_history.report_history`),
    ``dates_per_job`` at a time, and written into the daily refresh's table by
    dynamic partition overwrite.  After each job its dates are logged; a stopped
    backfill resumes with the dates not yet logged.  A finished one is logged
    with a NULL date, and the next call for the range computes every date anew.
    """
    warehouse = warehouse or default_warehouse(spark, data_dir)
    tables = UsageTables.load(spark, data_dir)
    log = os.path.join(namespace_path(warehouse), "_backfills")
    schema = "range string, run int, as_of_date date"
    days = date_spine(start, end)
    name = f"{days[0]}/{days[-1]}"
    logged = spark.read.schema(schema).parquet(log).where(F.col("range") == name) if path_exists(spark, log) else None
    run = 0 if logged is None else logged.where("as_of_date is null").count()
    done = set() if logged is None else {r[0] for r in logged.where(F.col("run") == run).select("as_of_date").collect()}
    todo = [d for d in days if d not in done]
    for i in range(0, len(todo), dates_per_job):
        chunk = todo[i:i + dates_per_job]
        rows = report_history(tables.metering, tables.storage, tables.billing, chunk)
        write_report_partition(rows, warehouse)
        spark.createDataFrame([(name, run, d) for d in chunk], schema).write.mode("append").parquet(log)
    spark.createDataFrame([(name, run, None)], schema).write.mode("append").parquet(log)
    first, last = days[0], days[-1]
    return stored_reports(spark, warehouse).where(F.col("as_of_date").between(F.lit(first), F.lit(last)))


def ingest_metering_history(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Validated append of the metering export files found in ``data_dir``."""
    return ingest.ingest_metering_history(spark, data_dir, warehouse or default_warehouse(spark, data_dir))


def ingest_storage_usage(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Validated upsert of the storage export files found in ``data_dir``."""
    return ingest.ingest_storage_usage(spark, data_dir, warehouse or default_warehouse(spark, data_dir))


def ingest_currency_usage(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Validated day replacement of the billing export files found in ``data_dir``."""
    return ingest.ingest_currency_usage(spark, data_dir, warehouse or default_warehouse(spark, data_dir))


def _billing_version(spark: SparkSession, data_dir: str) -> str:
    """A value that changes whenever a billing file is added or rewritten."""
    files = ingest.landing_files(spark, data_dir, "currency_usage_daily")
    return str(files.agg(F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()[0])


def _snapshots(spark: SparkSession, data_dir: str, start, end, warehouse: str | None, name: str, compute) -> DataFrame:
    """The stored snapshots of a range, after computing anew those whose inputs changed.

    A snapshot depends on the metering of its month so far and of the month before,
    and on billing.  Those dates whose inputs are as they were stay untouched.
    """
    warehouse = warehouse or default_warehouse(spark, data_dir)
    daily = update_daily_usage(spark, data_dir, warehouse)
    table = os.path.join(namespace_path(warehouse), name)
    usage, billing = day_sources(spark, ingest.merged_table(warehouse)), _billing_version(spark, data_dir)
    days = date_spine(start, end)
    sources = {}
    for day in days:
        first = str(Period.of(day).prior_start)
        used = sorted((d, loads) for d, loads in usage.items() if first <= d <= str(day))
        sources[str(day)] = hashlib.sha256(repr((used, billing)).encode()).hexdigest()
    stale = sorted(set(stale_days(spark, table, sources)) & set(days))
    billed = UsageTables.load(spark, data_dir).billing
    rows = compute(as_metering(daily), billed, *((stale[0], stale[-1]) if stale else (start, start)))
    stored = rows.withColumnRenamed("snapshot_date", "usage_date")
    if stale:
        write_days(stored.where(F.col("usage_date").isin(stale)), table, stale, sources)
    return read_days(spark, table, stored.schema, days).withColumnRenamed("usage_date", "snapshot_date").select(*rows.columns)


def daily_snapshots(spark: SparkSession, data_dir: str, start="2024-01-01", end="2024-03-31",
                    warehouse: str | None = None) -> DataFrame:
    """Backfill the account trend as of the end of every date in the range; only dates whose inputs changed are computed."""
    return _snapshots(spark, data_dir, start, end, warehouse, "account_trend_snapshots", history.daily_snapshots)


def resource_daily_snapshots(spark: SparkSession, data_dir: str, start="2024-03-01", end="2024-03-31",
                             warehouse: str | None = None) -> DataFrame:
    """Backfill the resource trend as of the end of every date in the range; only dates whose inputs changed are computed."""
    return _snapshots(spark, data_dir, start, end, warehouse, "resource_trend_snapshots", history.resource_daily_snapshots)


def merge_metering_files(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Merge the metering export files of ``data_dir`` into the persistent merged table."""
    return ingest.merge_metering_files(spark, data_dir, warehouse or default_warehouse(spark, data_dir))


def metering_change_log(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Merge new metering files and return which account-days each load changed, and by how much."""
    warehouse = warehouse or default_warehouse(spark, data_dir)
    ingest.merge_metering_files(spark, data_dir, warehouse)
    return ingest.metering_changes(spark, warehouse)


def metering_daily_rollup(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Keep the daily rollup of merged metering current, recomputing only touched days."""
    return ingest.refresh_daily_rollup(spark, data_dir, warehouse or default_warehouse(spark, data_dir))


def notify_account_report_as_written(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                                     warehouse: str | None = None) -> DataFrame:
    """The legacy Format 1 notification: store the legacy report, render it and queue chat payloads.

    Both tables are partitioned by date and a rerun replaces its date.  Nothing
    is sent over the network.
    """
    folder = namespace_path(warehouse or default_warehouse(spark, data_dir))
    tables, day = UsageTables.load(spark, data_dir), Period.of(as_of).as_of_date

    def stored(rows: DataFrame, name: str) -> DataFrame:
        path = os.path.join(folder, name)
        (rows.withColumn("as_of_date", F.lit(day)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("as_of_date").parquet(path))
        return spark.read.parquet(path).where(F.col("as_of_date") == F.lit(day)).drop("as_of_date")

    report = stored(as_written.account_report_as_written(
        tables.accounts, tables.metering, tables.storage, tables.billing, as_of), "legacy_account_report")
    digests = as_written.digests_as_written(report)
    per_channel = digests.select(
        "account_id", F.explode(F.array(*map(F.lit, digest.CHANNELS))).alias("channel"), F.col("text").alias("digest"))
    return stored(per_channel.withColumn("payload", digest.payload(F.col("digest"), F.col("channel"))), "legacy_chat_outbox")
