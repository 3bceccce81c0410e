"""Corrected digests: what each account would be told now about days that it was told about before.

Late and restated metering changes the figures of past days.  The log of changes
(:mod:`costlens.operators.changes`) says what was known about every account-day
after each load, so the digests that any earlier run would have sent follow from
that small table, for all runs at once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlens.functions.dates import date_spine
from costlens.operators.daily import as_metering
from costlens.operators.digest import digest, digest_lines, webhook_payloads
from costlens.operators.report_history import account_report_history
from costlens.operators.reports import REPORT_COLUMNS, report_feed

OUTBOX_SCHEMA = "run_date date, report_date date, account_id string, channel string, correction boolean, payload string"
OUTBOX_COLUMNS = [c.split()[0] for c in OUTBOX_SCHEMA.split(", ")]


def _per_run(rows: DataFrame, runs: list[dt.date]) -> DataFrame:
    """Daily rows once for every run, with the run in front of the account."""
    return rows.withColumn("run", F.explode(F.array(*map(F.lit, runs)))).withColumn(
        "account_id", F.concat_ws("|", F.col("run").cast("string"), "account_id")).drop("run")


def digests_by_run(changes: DataFrame, storage: DataFrame, billing: DataFrame, start, end, days: int) -> DataFrame:
    """The chat payloads that a run on each date makes for that date and the ``days`` before it, but none before ``start``.

    ``changes`` is the change log.  A run knows the metering loaded by the end of its
    date; storage and billing count as they are.
    """
    runs = date_spine(start, end)
    loads = Window.partitionBy("account_id", "usage_date").orderBy("load_date")
    known = changes.withColumn("until", F.date_sub(F.lead("load_date").over(loads), 1)).withColumn(
        "run", F.explode(F.array(*map(F.lit, runs)))).where(
        (F.col("load_date") <= F.col("run")) & (F.col("until").isNull() | (F.col("run") <= F.col("until"))))
    metering = as_metering(known.select(
        F.concat_ws("|", F.col("run").cast("string"), "account_id").alias("account_id"), F.lit(None).cast("string").alias("name"),
        F.col("credits_after").alias("credits_used"), F.col("usage_date").cast("timestamp_ntz").alias("last_start_time")))
    # Format 1 needs only each day's bytes and service level, so these are reduced before they are repeated per run.
    stored = storage.groupBy("account_id", "database_id", "usage_date").agg(F.max("average_database_bytes").alias("b")).groupBy(
        "account_id", "usage_date").agg(F.sum("b").alias("average_database_bytes")).withColumn("database_id", F.lit(0))
    levels = billing.groupBy("account_id", "usage_date").agg(F.max("service_level").alias("service_level"))
    named = lambda rows: rows.where(F.col("account_id").isNotNull())
    report = account_report_history(metering, _per_run(named(stored), runs), _per_run(named(levels), runs), runs)

    run, date = F.substring("account_id", 1, 10).cast("date"), F.col("as_of_date")
    wanted = report.where((date <= run) & (date >= F.date_sub(run, days)))
    label = F.when(F.col("section") == "compute", F.expr("substring(label, 12)")).otherwise(F.col("label"))
    keyed = wanted.withColumn("label", label).withColumn("account_id", F.concat_ws("|", date.cast("string"), "account_id"))
    payloads = webhook_payloads(digest(digest_lines(report_feed(keyed.select(*REPORT_COLUMNS)))))
    return payloads.select(
        F.substring("account_id", 12, 10).cast("date").alias("run_date"), F.substring("account_id", 1, 10).cast("date").alias("report_date"),
        F.expr("substring(account_id, 23)").alias("account_id"), "channel", "payload")


def changed_payloads(candidates: DataFrame, queued: DataFrame) -> DataFrame:
    """The candidates that differ from what was queued last for their report date, account and channel.

    ``queued`` is the outbox so far; what later runs queued does not count for an earlier one.
    """
    seen = queued.select("run_date", "report_date", "account_id", "channel", "payload", F.lit(0).alias("new"))
    order = Window.partitionBy("report_date", "account_id", "channel").orderBy("run_date", "new")
    told = F.lag("payload").over(order)
    both = seen.unionByName(candidates.withColumn("new", F.lit(1))).withColumn("told", told)
    return both.where((F.col("new") == 1) & ~F.col("payload").eqNullSafe(F.col("told"))).withColumn(
        "correction", F.col("told").isNotNull()).select(*OUTBOX_COLUMNS)
