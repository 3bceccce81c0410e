"""Daily usage per resource: the small table that daily reports start from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.functions.numbers import zero_if_null
from costlens.operators.merge import METERING_COLUMNS, mark_merged

DAILY_SCHEMA = ("account_id string, name string, usage_date date, credits_used decimal(38,6), row_count long, "
                "last_start_time timestamp_ntz")
DAILY_COLUMNS = [c.split()[0] for c in DAILY_SCHEMA.split(", ")]


def daily_usage(merged: DataFrame) -> DataFrame:
    """Credit sum, row count and last start per account, resource name and day of merged rows."""
    out = merged.groupBy("account_id", "name", F.to_date("start_time").alias("usage_date")).agg(
        F.sum(zero_if_null(F.col("credits_used"))).cast("decimal(38,6)").alias("credits_used"),
        F.count(F.lit(1)).alias("row_count"),
        F.max("start_time").alias("last_start_time"),
    )
    return out.select(*DAILY_COLUMNS)


def as_metering(daily: DataFrame) -> DataFrame:
    """Daily sums in the shape of merged metering, one row per account, resource name and day.

    Any report that sums ``credits_used`` over whole days, or up to the day's last
    row, gives the same result from these rows as from the hourly ones.
    """
    filled = {"start_time": F.col("last_start_time"), "credits_used": F.col("credits_used").cast("decimal(18,6)")}
    types = {"service_type": "string", "end_time": "timestamp_ntz", "entity_id": "long", "credits_used_compute": "decimal(18,6)",
             "credits_used_cloud_services": "decimal(18,6)", "inserted_at": "timestamp_ntz"}
    return mark_merged(daily.select(*[
        filled[c].alias(c) if c in filled else F.lit(None).cast(types[c]).alias(c) if c in types else F.col(c)
        for c in METERING_COLUMNS]))
