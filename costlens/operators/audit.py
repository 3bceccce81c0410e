"""Audits of the raw metering delivery and of resource identity.

These explain why the merged view differs from the raw export: repeated and
restated rows, late arrivals, renamed resources and activity sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlens.functions.numbers import CREDIT_TYPE, zero_if_null
from costlens.operators import batches
from costlens.operators.merge import MERGE_KEY, METERING_COLUMNS

LATE_AFTER_HOURS = 24
VERY_LATE_AFTER_DAYS = 62
WATERMARK_DAYS = 62


def metering_quality_audit(raw: DataFrame) -> DataFrame:
    """Per account and day of start_time: raw, repeated, restated, late, very late and NULL-credit rows.

    Three aggregates, each partial before its shuffle: identical rows collapse
    to one row with a copy count, interval keys to one row with a version
    count, then account-days.  A group of copies holding a third of all rows
    is a single row per map task before anything moves.
    """
    rows = raw.withColumn("usage_date", F.to_date("start_time"))
    late = F.col("inserted_at") > F.col("end_time") + F.expr(f"INTERVAL {LATE_AFTER_HOURS} HOURS")
    very_late = F.col("inserted_at") > F.col("end_time") + F.expr(f"INTERVAL {VERY_LATE_AFTER_DAYS} DAYS")
    null_credit = F.col("credits_used").isNull() | F.col("credits_used_cloud_services").isNull()
    distinct_rows = rows.groupBy("usage_date", *METERING_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    flagged = distinct_rows.select(
        "account_id", "usage_date", *[c for c in MERGE_KEY if c != "account_id"], "copies",
        F.when(late, F.col("copies")).otherwise(0).alias("late"),
        F.when(very_late, F.col("copies")).otherwise(0).alias("very_late"),
        F.when(null_credit, F.col("copies")).otherwise(0).alias("null_credit"),
    )
    per_key = flagged.groupBy("account_id", "usage_date", *[c for c in MERGE_KEY if c != "account_id"]).agg(
        F.sum("copies").alias("raw"),
        F.count(F.lit(1)).alias("versions"),
        F.sum("late").alias("late"),
        F.sum("very_late").alias("very_late"),
        F.sum("null_credit").alias("null_credit"),
    )
    out = per_key.groupBy("account_id", "usage_date").agg(
        F.sum("raw").alias("raw_rows"),
        F.sum(F.col("raw") - F.col("versions")).alias("repeated_rows"),
        F.count(F.when(F.col("versions") >= 2, F.lit(1))).alias("restated_keys"),
        F.sum("late").alias("late_rows"),
        F.sum("very_late").alias("very_late_rows"),
        F.sum("null_credit").alias("null_credit_rows"),
    )
    return out.select(
        "account_id", "usage_date",
        *[F.col(c).cast("bigint").alias(c) for c in
          ("raw_rows", "repeated_rows", "restated_keys", "late_rows", "very_late_rows", "null_credit_rows")],
    )


def arrival_high_water(raw: DataFrame) -> DataFrame:
    """Per distinct ``inserted_at``: the greatest start_time among rows delivered strictly earlier.

    A distributed exclusive prefix maximum.  Delivery times are bucketed by
    hour; within a bucket a window over the bucket's distinct delivery times
    gives the local prefix, and a small table of per-bucket maxima (one row per
    hour of the delivery span) gives the prefix of all earlier buckets.
    """
    per_time = raw.groupBy("inserted_at").agg(F.max("start_time").alias("m")).withColumn(
        "bucket", F.date_format("inserted_at", "yyyy-MM-dd HH")
    )
    within = Window.partitionBy("bucket").orderBy("inserted_at").rowsBetween(Window.unboundedPreceding, -1)
    local = per_time.withColumn("local_prior", F.max("m").over(within))
    buckets = per_time.groupBy("bucket").agg(F.max("m").alias("bm"))
    # One row per hour of the delivery span: a bounded table ordered globally.
    earlier = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    bucket_prior = buckets.select("bucket", F.max("bm").over(earlier).alias("bucket_prior"))
    joined = local.join(bucket_prior, "bucket", "inner")
    return joined.select("inserted_at", F.greatest("local_prior", "bucket_prior").alias("high_water"))


def late_arrival_audit(raw: DataFrame, watermark_days: int = WATERMARK_DAYS) -> DataFrame:
    """Per account: rows that arrive behind an event-time watermark and would be dropped by a naive stream.

    The watermark for a row is the greatest start_time delivered strictly
    before it, minus ``watermark_days``.  Rows are first collapsed per
    (account, delivery time, start time) with their counts, credits and
    largest delay, so a bulk delivery sharing one ``inserted_at`` shrinks
    before the join with the per-delivery watermarks; adaptive execution
    splits what remains of a hot delivery time across tasks.
    """
    marks = arrival_high_water(raw)
    delay = F.greatest(F.lit(0), F.timestamp_diff("DAY", F.col("end_time"), F.col("inserted_at")))
    collapsed = raw.groupBy("account_id", "inserted_at", "start_time").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(zero_if_null(F.col("credits_used"))).alias("credits"),
        F.max(delay).alias("delay"),
    )
    rows = collapsed.join(marks, "inserted_at", "left")
    behind = F.col("start_time") < F.col("high_water") - F.expr(f"INTERVAL {watermark_days} DAYS")
    behind = F.coalesce(behind, F.lit(False))
    out = rows.groupBy("account_id").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(behind, F.col("n")).otherwise(F.lit(0))).alias("behind_watermark"),
        F.sum(F.when(behind, F.col("credits")).otherwise(F.lit(0))).alias("behind_credits"),
        F.max("delay").alias("max_delay_days"),
    )
    return out.select(
        "account_id",
        F.col("row_count").cast("bigint").alias("row_count"),
        F.col("behind_watermark").cast("bigint").alias("behind_watermark"),
        F.col("behind_credits").cast(CREDIT_TYPE).alias("behind_credits"),
        F.col("max_delay_days").cast("int").alias("max_delay_days"),
    )


def resource_name_changes(merged: DataFrame) -> DataFrame:
    """Entities seen under several names (NULL counts as one) or sharing a name with another entity."""
    entity = ["account_id", "service_type", "entity_id"]
    per_name = merged.groupBy(*entity, "name").agg(
        F.min("start_time").alias("first_start"), F.max("start_time").alias("last_start")
    )
    # Entities per (account, name): a shared name has two or more entities.
    sharing = per_name.where(F.col("name").isNotNull()).groupBy("account_id", "name").agg(
        F.countDistinct("entity_id").alias("entities_with_name")
    )
    flagged = per_name.join(sharing, ["account_id", "name"], "left")
    out = flagged.groupBy(*entity).agg(
        F.count(F.lit(1)).alias("name_count"),
        F.array_sort(F.collect_set("name")).alias("names"),
        F.max(F.col("name").isNull()).alias("null_name"),
        F.min("first_start").alias("first_start"),
        F.max("last_start").alias("last_start"),
        F.max(F.coalesce(F.col("entities_with_name") >= 2, F.lit(False))).alias("shared_name"),
    )
    return out.where((F.col("name_count") >= 2) | F.col("shared_name")).select(
        *entity, "names", "null_name", "first_start", "last_start", "shared_name"
    )


ENTITY = ["account_id", "service_type", "entity_id"]


def by_entity(metering: DataFrame) -> DataFrame:
    """The same rows with each entity's together, so that merging them and finding sessions shuffles and sorts only once.

    Without it every task first sorts all rows that it reads, and its memory grows with the files.
    """
    return metering.repartition(*ENTITY)


def resource_activity_sessions(merged: DataFrame) -> DataFrame:
    """Continuous runs of metered intervals per entity: a row continues a session when it starts at the previous end.

    Each window holds one entity's intervals (at most one per hour of history).  A session's length
    and credits are the differences between running totals at its first row and at the next session's,
    so no table of sessions has to fit in a task's memory.
    """
    w = Window.partitionBy(*ENTITY).orderBy("start_time")
    whole, so_far = (w.rowsBetween(Window.unboundedPreceding, last) for last in (Window.unboundedFollowing, -1))
    credits = zero_if_null(F.col("credits_used"))
    rows = merged.select(
        *ENTITY, "start_time", F.lag("end_time").over(w).alias("previous_end"), F.lead("start_time").over(w).alias("next_start"),
        F.row_number().over(w).alias("place"), F.sum(credits).over(so_far).alias("before"),
        F.last("end_time").over(whole).alias("last_end"), F.count(F.lit(1)).over(whole).alias("rows"),
        F.sum(credits).over(whole).alias("total"))
    firsts = rows.where(F.coalesce(F.col("previous_end") != F.col("start_time"), F.lit(True)))
    following = F.lead(F.struct("place", "previous_end", "before")).over(w)
    sessions = firsts.withColumn("next", F.coalesce(following, F.struct(
        (F.col("rows") + 1).cast("int").alias("place"), F.col("last_end").alias("previous_end"), F.col("total").alias("before"))))
    intervals = F.col("next.place") - F.col("place")
    # A row without start comes first in its entity and says nothing about when a session starts or ends.
    timed = F.col("start_time").isNotNull() | (intervals > 1)
    return sessions.select(
        *ENTITY, F.when(timed, F.coalesce("start_time", "next_start")).alias("session_start"),
        F.when(timed, F.col("next.previous_end")).alias("session_end"), intervals.cast("bigint").alias("intervals"),
        (F.col("next.before") - zero_if_null(F.col("before"))).cast(CREDIT_TYPE).alias("credits_used"))


def digest_delivery_audit(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per day and account: rendered and failed digest requests, the day's outcome and the last good day.

    Accounts count on every day they existed, so a day without any request shows
    as ``missing``.  Requests without an account form one group of their own.
    """
    received = batches.first_deliveries(requests)
    statuses = batches.handler_status(received)
    per_day = received.select("request_id", "account_id", F.to_date("received_at").alias("day")).join(
        statuses, "request_id").groupBy("day", "account_id").agg(
        F.count_if(F.col("status") == batches.OK).alias("ok"), F.count_if(F.col("status") != batches.OK).alias("failed"))
    first, last = received.agg(F.min(F.to_date("received_at")), F.max(F.to_date("received_at"))).first()
    opened = F.greatest(F.to_date("created_on"), F.lit(first).cast("date"))
    closed = F.least(F.to_date("deleted_on"), F.lit(last).cast("date"))      # a NULL deletion does not count
    none = F.lit(0).cast("long")
    existing = accounts.where(F.lit(first is not None) & (opened <= closed)).select(
        F.explode(F.sequence(opened, closed)).alias("day"), "account_id", none.alias("ok"), none.alias("failed"))
    days = existing.unionByName(per_day).groupBy("day", "account_id").agg(F.sum("ok").alias("ok"), F.sum("failed").alias("failed"))
    so_far = Window.partitionBy("account_id").orderBy("day")
    outcome = F.when(F.col("ok") > 0, "ok").when(F.col("failed") > 0, "failed").otherwise("missing")
    return days.select("day", "account_id", "ok", "failed", outcome.alias("outcome"),
                       F.max(F.when(F.col("ok") > 0, F.col("day"))).over(so_far).alias("last_ok"))
