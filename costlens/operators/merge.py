"""Resolve raw metering deliveries into one current row per metering interval.

The export re-delivers rows (identical copies) and restates intervals (a new
row for the same interval with a later ``inserted_at``).  Every credit figure
downstream is computed from the *merged* view produced here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MERGE_KEY = ["account_id", "service_type", "entity_id", "start_time"]

# Version order: the latest delivery wins; among equal delivery times the
# greatest (credits_used, compute, cloud services, end_time, name), NULL lowest.
VERSION_ORDER = [
    "inserted_at",
    "credits_used",
    "credits_used_compute",
    "credits_used_cloud_services",
    "end_time",
    "name",
]

METERING_COLUMNS = [
    "account_id",
    "service_type",
    "start_time",
    "end_time",
    "entity_id",
    "name",
    "credits_used_compute",
    "credits_used_cloud_services",
    "credits_used",
    "inserted_at",
]


# Column metadata on ``inserted_at`` that marks a DataFrame as already merged.
# It survives filters, projections and a Parquet round trip, so reports read
# from a maintained merged table skip the merge shuffle.
MERGED_FLAG = "costlens.merged"


def is_merged(df: DataFrame) -> bool:
    return "inserted_at" in df.columns and bool(df.schema["inserted_at"].metadata.get(MERGED_FLAG, False))


def mark_merged(df: DataFrame) -> DataFrame:
    return df.withMetadata("inserted_at", {MERGED_FLAG: True})


def merge_metering(raw: DataFrame, force: bool = False) -> DataFrame:
    """Keep, per (account, service type, entity, start time), the winning version.

    One shuffle on the interval key.  Struct ``max`` compares field by field
    with NULL lowest, which is exactly the version order; the partial
    aggregate before the shuffle collapses repeats map-side.  Keys are hourly
    intervals, so even an account holding a third of all rows spreads over
    many keys and no task receives a hot group.

    Input already marked as merged (see :func:`mark_merged`) is returned as
    is, unless ``force`` is set (as it must be for a union of merged and new
    rows).  Filtering ``raw`` on ``start_time`` before or after this call is
    equivalent, because ``start_time`` is part of the key; filter first so the
    bound reaches the Parquet scan.
    """
    if is_merged(raw) and not force:
        return raw.select(*METERING_COLUMNS)
    winner = F.max(F.struct(*[F.col(c) for c in VERSION_ORDER])).alias("v")
    merged = raw.groupBy(*MERGE_KEY).agg(winner)
    return mark_merged(merged.select(
        *[F.col(c) if c in MERGE_KEY else F.col(f"v.{c}").alias(c) for c in METERING_COLUMNS]
    ))


# Winning credits without sorting: (inserted_at, credits_used) packed into one
# exact decimal whose ``max`` is the version order on those two fields.
_INSERTED_SHIFT = 10 ** 16   # microseconds since 1970, made positive for years after 1653
_CREDIT_SPAN = 10 ** 19      # room for credits_used * 10^6 shifted by 10^18 (|credits| < 10^12)
_CREDIT_SHIFT = 10 ** 18 + 1


def _big(value: int, precision: int = 38):
    return F.lit(str(value)).cast(f"decimal({precision},0)")


def _version_code(df: DataFrame):
    # Microseconds since 1970 from wall-clock fields, so no time zone is involved.
    t = F.col("inserted_at")
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("decimal(20,0)")
    seconds = (days * _big(86400, 5) + (F.hour(t) * 3600 + F.minute(t) * 60).cast("decimal(20,0)"))
    micros = (seconds * _big(10 ** 6, 7) + F.date_part(F.lit("SECOND"), t) * _big(10 ** 6, 7)).cast("decimal(38,0)")
    inserted = F.coalesce(micros + _big(_INSERTED_SHIFT), _big(0))
    scaled = (F.col("credits_used") * _big(10 ** 6, 7)).cast("decimal(38,0)")
    credit = F.coalesce(scaled + _big(_CREDIT_SHIFT), _big(0))
    return (inserted.cast("decimal(18,0)") * _big(_CREDIT_SPAN, 20) + credit.cast("decimal(20,0)")).cast("decimal(38,0)")


def winning_credits(raw: DataFrame) -> DataFrame:
    """The merged ``credits_used`` per interval key, by hash aggregation.

    The latest delivery wins and, among equal delivery times, the greatest
    ``credits_used`` (NULL lowest) -- the first two fields of the version
    order, which is all a consumer of ``credits_used`` alone needs.  Unlike
    :func:`merge_metering` this needs no sort: the two fields are packed into
    one exact decimal whose ``max`` is partially aggregated before the shuffle.
    """
    if is_merged(raw):
        return raw.select(*MERGE_KEY, "credits_used")
    best = raw.groupBy(*MERGE_KEY).agg(F.max(_version_code(raw)).alias("code"))
    credit = F.col("code") % _big(_CREDIT_SPAN, 20)
    value = ((credit - _big(_CREDIT_SHIFT, 20)).cast("decimal(20,0)") / _big(10 ** 6, 7)).cast("decimal(18,6)")
    return best.select(*MERGE_KEY, F.when(credit == 0, F.lit(None).cast("decimal(18,6)")).otherwise(value)
                       .alias("credits_used"))
