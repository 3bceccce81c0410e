"""Load raw export files into validated tables kept by day.

Each loader opens only the landing files that its table has not loaded yet, reads
them with the declared schema, and splits their rows into good ones and a
quarantine (with the first failing rule as reason).  The list of loaded files is
part of the table (:mod:`costlens.sources.day_tables`), so reruns add nothing:

* metering rows are appended; where a loaded file was rewritten, its rows replace
  the older ones, and only the days that it held are rewritten;
* storage upserts one row per (database, day) and billing replaces the loaded days
  of the loaded accounts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.operators.changes import CHANGE_SCHEMA, changes_of_merge, merge_deliveries
from costlens.operators.merge import METERING_COLUMNS, is_merged
from costlens.sources.day_tables import exists, read_beside, read_days, refresh_derived, write_days
from costlens.sources.storage_paths import path_exists, shared_root
from costlens.sources.tables import SCHEMAS, table_path

SOURCE_FILE = "_source_file"
SOURCE_VERSION = "_source_version"
LOADED_FILES = f"{SOURCE_FILE} string, {SOURCE_VERSION} string, usage_date date"


def _with_source(df: DataFrame) -> DataFrame:
    version = F.concat_ws(" ", "_metadata.file_size", F.unix_micros("_metadata.file_modification_time"))
    return df.withColumns({SOURCE_FILE: F.col("_metadata.file_path"), SOURCE_VERSION: version})


def read_landing(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    """Landing files of one export with the declared schema, their file path and version."""
    return _with_source(spark.read.schema(SCHEMAS[name]).parquet(table_path(landing_dir, name)))


def landing_files(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    """Path and version of every landing file, those without rows included; contents are not read."""
    files = spark.read.format("binaryFile").load(table_path(landing_dir, name))
    return _with_source(files).select(SOURCE_FILE, SOURCE_VERSION)


def new_deliveries(spark: SparkSession, landing_dir: str, name: str, table: str) -> tuple[DataFrame, DataFrame]:
    """Rows of the landing files that ``table`` has not loaded in their present version, and those files.

    The files carry a flag ``changed``, true where an older version was loaded.  Files loaded before are not opened.
    """
    loaded = read_beside(spark, table, "files", LOADED_FILES).groupBy(SOURCE_FILE).agg(
        F.max_by(SOURCE_VERSION, "load_number").alias("loaded"))
    files = landing_files(spark, landing_dir, name).join(loaded, SOURCE_FILE, "left").where(
        ~F.col("loaded").eqNullSafe(F.col(SOURCE_VERSION)))
    found = [tuple(r) for r in files.select(SOURCE_FILE, SOURCE_VERSION, F.col("loaded").isNotNull()).collect()]
    rows = read_landing(spark, landing_dir, name)
    if not found or not loaded.isEmpty():
        rows = rows.where(F.col(SOURCE_FILE).isin([f[0] for f in found]))
    return rows, spark.createDataFrame(found, f"{SOURCE_FILE} string, {SOURCE_VERSION} string, changed boolean")


def _file_log(rows: DataFrame, files: DataFrame) -> DataFrame:
    """The files to note as loaded, with the days of their rows."""
    source = [SOURCE_FILE, SOURCE_VERSION]
    return files.drop("changed").join(rows.select(*source, "usage_date").distinct(), source, "left")


def _days(rows: DataFrame) -> list:
    """The distinct days of some rows: few, however many rows there are."""
    return [r[0] for r in rows.select("usage_date").distinct().collect()]


def first_failure(checks: list[tuple[Column, str]]) -> Column:
    """The reason of the first failing check, NULL when the row is good."""
    expr = None
    for failed, reason in checks:
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr


def _any_null(cols: list[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def _any_negative(cols: list[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.coalesce(F.col(c) < 0, F.lit(False))
    return cond


def metering_reason() -> Column:
    required = ["account_id", "service_type", "start_time", "end_time", "entity_id", "inserted_at"]
    credits = ["credits_used_compute", "credits_used_cloud_services", "credits_used"]
    return first_failure([
        (_any_null(required), "missing_field"),
        (~(F.col("end_time") > F.col("start_time")), "bad_interval"),
        (_any_negative(credits), "negative_credits"),
    ])


def storage_reason() -> Column:
    return first_failure([
        (_any_null(["account_id", "usage_date", "database_id", "average_database_bytes"]), "missing_field"),
        (_any_negative(["average_database_bytes", "average_failsafe_bytes"]), "negative_bytes"),
    ])


def billing_reason() -> Column:
    return first_failure([
        (_any_null(["account_id", "usage_date", "usage_type", "usage_in_currency"]), "missing_field"),
    ])


def _changes(spark: SparkSession, rows: DataFrame, files: DataFrame, table: str) -> tuple[DataFrame, bool]:
    """What to write to ``table``: the rows of new files to append or, if a loaded file has changed, the whole new table."""
    if not path_exists(spark, table):
        return rows, False
    stored = spark.read.schema(rows.schema).parquet(table)
    loaded = stored.select(SOURCE_FILE, SOURCE_VERSION).distinct()
    same_file = loaded.withColumnRenamed(SOURCE_VERSION, "loaded").join(files, SOURCE_FILE)
    changed = same_file.where(~F.col("loaded").eqNullSafe(F.col(SOURCE_VERSION))).select(SOURCE_FILE).distinct()
    if changed.isEmpty():
        return rows.join(loaded, [SOURCE_FILE, SOURCE_VERSION], "left_anti"), False
    shared_root(spark)
    kept = stored.join(changed, SOURCE_FILE, "left_anti")
    new = rows.join(kept.select(SOURCE_FILE).distinct(), SOURCE_FILE, "left_anti")
    # The table is read and replaced: materialize first.
    return kept.unionByName(new).checkpoint(eager=True), True


def _write(rows: DataFrame, whole: bool, table: str, *partitions: str) -> None:
    writer = rows.write.mode("overwrite" if whole else "append").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partitions).parquet(table)


def ingest_metering_history(spark: SparkSession, landing_dir: str, warehouse: str) -> DataFrame:
    """Store good metering rows by ``usage_date`` and quarantine bad ones; files already loaded are skipped unless they changed."""
    table = os.path.join(warehouse, "metering_history")
    bad_path = os.path.join(warehouse, "quarantine", "metering_history")
    rows, files = new_deliveries(spark, landing_dir, "metering_history", table)
    rows = rows.withColumn("reason", metering_reason())
    good = rows.where(F.col("reason").isNull()).drop("reason").withColumn("usage_date", F.to_date("start_time"))
    if not files.isEmpty():
        # The table notes the files last: after a failure all steps run again, and the first ones change nothing then.
        _write(*_changes(spark, rows.where(F.col("reason").isNotNull()), files, bad_path), bad_path)
        changed = files.where("changed").select(SOURCE_FILE)
        log, stale = _file_log(good, files), []
        if changed.isEmpty():
            update_first_seen(spark, warehouse, metering=good)
        else:
            loaded = read_beside(spark, table, "files", LOADED_FILES).join(changed, SOURCE_FILE, "left_semi")
            stale = _days(loaded.where("usage_date is not null"))
            kept = lambda days=None: read_days(spark, table, good.schema, days).join(changed, SOURCE_FILE, "left_anti")
            update_first_seen(spark, warehouse, metering=kept().unionByName(good), all_metering=True)
            good = kept(stale).unionByName(good)
        write_days(good, table, stale, files=log)
    columns = [f.name for f in SCHEMAS["metering_history"].fields] + ["usage_date"]
    return read_days(spark, table, good.schema).select(*columns)


def distinct_by_day(rows: DataFrame, keys: list[str], unique: list[str] | None) -> DataFrame:
    """Drop repeats by ``unique`` from rows dealt out by ranges of ``keys``, the day first.

    Rows move before they are compared, so a task sorts its range only, never all rows of a file.
    """
    return rows.repartitionByRange(*keys).dropDuplicates(unique)


def _upsert_days(spark: SparkSession, incoming: DataFrame, table: str, replace_keys: list[str], unique: list[str] | None,
                 log: DataFrame) -> None:
    """Replace, within the days of ``incoming``, stored rows matching ``replace_keys``; repeats by ``unique`` collapse."""
    days, rows = _days(incoming), incoming
    if exists(spark, table):
        replaced = incoming.select(*replace_keys).distinct()
        rows = read_days(spark, table, incoming.schema, days).join(replaced, replace_keys, "left_anti").unionByName(incoming)
    write_days(distinct_by_day(rows, replace_keys, unique), table, days, placed=True, files=log)


def _ingest_daily(spark: SparkSession, landing_dir: str, warehouse: str, name: str, reason: Column, keys: list[str],
                  unique: list[str] | None, first_seen: str) -> DataFrame:
    table, bad_path = os.path.join(warehouse, name), os.path.join(warehouse, "quarantine", name)
    rows, files = new_deliveries(spark, landing_dir, name, table)
    columns = [f.name for f in SCHEMAS[name].fields]
    if not files.isEmpty():
        rows = rows.withColumn("reason", reason)
        passed = rows.where(F.col("reason").isNull())
        good = passed.select(*columns)
        _write(*_changes(spark, rows.where(F.col("reason").isNotNull()), files, bad_path), bad_path)
        update_first_seen(spark, warehouse, **{first_seen: good})
        _upsert_days(spark, good, table, keys, unique, _file_log(passed, files))
    return read_days(spark, table, SCHEMAS[name]).select(*columns)


def ingest_storage_usage(spark: SparkSession, landing_dir: str, warehouse: str) -> DataFrame:
    """Upsert one row per (database, day); bad rows go to the quarantine."""
    key = ["usage_date", "database_id"]
    return _ingest_daily(spark, landing_dir, warehouse, "storage_usage_daily", storage_reason(), key, key, "storage")


def ingest_currency_usage(spark: SparkSession, landing_dir: str, warehouse: str) -> DataFrame:
    """Replace the loaded days of the loaded accounts with the distinct good rows."""
    return _ingest_daily(spark, landing_dir, warehouse, "currency_usage_daily", billing_reason(),
                         ["usage_date", "account_id"], None, "billing")


def quarantine(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """Quarantined rows of one export with their reasons."""
    return spark.read.parquet(os.path.join(warehouse, "quarantine", name))


def merge_into_metering_table(spark: SparkSession, new_rows: DataFrame, table: str, log_changes: bool = False,
                              **beside: DataFrame) -> None:
    """Merge raw metering rows into the persistent merged table, kept by ``usage_date``.

    Only the days of the new rows are read, merged with them and written anew; a
    later ``inserted_at`` replaces the stored version and re-delivered rows
    collapse, so merging the same rows twice changes nothing.  With
    ``log_changes`` the table also notes which account-days changed and by how
    much; tables in ``beside`` are stored with the merge.
    """
    incoming = new_rows.select(*METERING_COLUMNS)
    if is_merged(incoming):
        incoming = incoming.withMetadata("inserted_at", {})
    days = _days(incoming.select(F.to_date("start_time").alias("usage_date")))
    stored = read_days(spark, table, SCHEMAS["metering_history"], days).select(*METERING_COLUMNS)
    merged = merge_deliveries(stored, incoming)
    if log_changes:
        beside["changes"] = changes_of_merge
    else:
        merged = merged.drop("was_stored", "others")
    write_days(merged, table, days, placed=True, **beside)


def merged_table(warehouse: str) -> str:
    return os.path.join(warehouse, "metering_merged")


def merge_metering_files(spark: SparkSession, landing_dir: str, warehouse: str) -> DataFrame:
    """Merge metering export files that were not merged yet into the persistent merged table."""
    table = merged_table(warehouse)
    rows, files = new_deliveries(spark, landing_dir, "metering_history", table)
    if not files.isEmpty():
        noted = files.select(SOURCE_FILE, SOURCE_VERSION, F.lit(None).cast("date").alias("usage_date"))
        merge_into_metering_table(spark, rows, table, log_changes=True, files=noted)
    return read_days(spark, table, SCHEMAS["metering_history"]).select(*METERING_COLUMNS)


def metering_changes(spark: SparkSession, warehouse: str) -> DataFrame:
    """Which account-days each load of metering changed, and by how much, over all merges."""
    return read_beside(spark, merged_table(warehouse), "changes", CHANGE_SCHEMA).drop("load_number")


def update_first_seen(spark: SparkSession, warehouse: str, metering: DataFrame | None = None,
                      storage: DataFrame | None = None, billing: DataFrame | None = None,
                      all_metering: bool = False) -> None:
    """Fold newly loaded rows into the account first-seen table (one row per account).

    Only the new rows are aggregated; the stored table is small, so it is
    re-merged whole, checkpointed and rewritten.  With ``all_metering`` the
    metering rows are all there are, and stored metering dates are forgotten.
    """
    from costlens.operators.reports import FIRST_SEEN_COLUMNS

    shared_root(spark)
    table = os.path.join(warehouse, "account_first_seen")
    parts = []
    if metering is not None:
        parts.append(metering.groupBy("account_id").agg(F.min("start_time").alias("first_metering")))
    if storage is not None:
        parts.append(storage.groupBy("account_id").agg(F.min("usage_date").alias("first_storage")))
    if billing is not None:
        parts.append(billing.groupBy("account_id").agg(F.min("usage_date").alias("first_billing")))
    blank = {"first_metering": "timestamp_ntz", "first_storage": "date", "first_billing": "date"}
    rows = None
    for part in parts:
        filled = part.select("account_id", *[
            (F.col(c) if c in part.columns else F.lit(None).cast(t)).alias(c) for c, t in blank.items()
        ])
        rows = filled if rows is None else rows.unionByName(filled)
    if rows is None:
        return
    if path_exists(spark, table):
        stored = spark.read.parquet(table).select(*FIRST_SEEN_COLUMNS)
        if all_metering:
            stored = stored.withColumn("first_metering", F.lit(None).cast("timestamp_ntz")).where(
                "first_storage is not null or first_billing is not null")
        rows = rows.unionByName(stored)
    merged = rows.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        *[F.min(c).alias(c) for c in blank]
    ).checkpoint(eager=True)
    merged.select(*FIRST_SEEN_COLUMNS).write.mode("overwrite").parquet(table)


def first_seen_table(spark: SparkSession, warehouse: str) -> DataFrame | None:
    """The maintained first-seen table, or None before the first load."""
    table = os.path.join(warehouse, "account_first_seen")
    return spark.read.parquet(table) if path_exists(spark, table) else None


def refresh_daily_rollup(spark: SparkSession, landing_dir: str, warehouse: str) -> DataFrame:
    """Merge new metering files, then recompute the daily rollup only for the days they touch."""
    from costlens.operators.usage import metering_daily_rollup

    merge_metering_files(spark, landing_dir, warehouse)
    rollup = os.path.join(warehouse, "metering_daily_rollup")
    refresh_derived(spark, merged_table(warehouse), rollup, SCHEMAS["metering_history"], metering_daily_rollup)
    schema = ("account_id string, service_type string, entity_id long, usage_date date, name string, "
              "credits_used_compute decimal(38,6), credits_used_cloud_services decimal(38,6), credits_used decimal(38,6), hours long")
    return read_days(spark, rollup, schema).select(*[c.split()[0] for c in schema.split(", ")])
