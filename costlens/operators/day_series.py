"""Usage as one value per day: days that were not delivered, and days on which usage changed its level."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlens.functions.dates import DEFAULT_AS_OF, Period, ts_lit
from costlens.operators.merge import winning_credits

RESOURCE = ["account_id", "service_type", "entity_id"]
SAME_GAIN = 1 - 1e-12     # gains closer than this differ only by rounding


def missing_usage_days(storage: DataFrame, billing: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Runs of days without a row, per database in storage and per account in billing.

    A series is expected to have a row on every day from its first one through
    ``as_of``; a database that was dropped, only through its last row.
    ``still_open`` marks a run that has lasted to the end.  A day with value 0 is delivered.
    """
    last = F.lit(Period.of(as_of).as_of_date)
    series = ["source", "account_id", "database_id"]
    delivered = storage.select(
        F.lit("storage").alias("source"), "account_id", "database_id", "usage_date", F.col("deleted").isNotNull().alias("dropped")
    ).unionByName(billing.select(
        F.lit("billing").alias("source"), "account_id", F.lit(None).cast("bigint").alias("database_id"), "usage_date",
        F.lit(False).alias("dropped")))
    # One row per series and day before the window, however many rows a day has.
    days = delivered.where(F.col("usage_date") <= last).groupBy(*series, "usage_date").agg(F.max("dropped").alias("dropped"))
    following = F.lead("usage_date").over(Window.partitionBy(*series).orderBy("usage_date"))
    end = F.when(F.col("dropped"), F.date_add("usage_date", 1)).otherwise(F.date_add(last, 1))
    missing = (F.datediff("until", "usage_date") - 1).alias("days")
    return (
        days.withColumn("following", following).withColumn("until", F.coalesce("following", end))
        .select(*series, F.date_add("usage_date", 1).alias("gap_start"), F.date_sub("until", 1).alias("gap_end"), missing,
                F.col("following").isNull().alias("still_open"))
        .where("days > 0")
    )


def usage_level_shifts(metering: DataFrame, as_of=DEFAULT_AS_OF, min_days: int = 7) -> DataFrame:
    """The day since when each resource has used more or less credits a day than before.

    The day splits the resource's daily credits, idle days counting as 0, into two
    parts of ``min_days`` or more whose means differ most: the split that takes away
    the most squared error, the earliest one of equals.  ``explained`` is the share
    of the squared error that it takes away.  Resources without such a day have no row.

    Only days with usage pass the shuffle.  Sums up to a day hold until the next such
    day, so the splits between are made in place, after the resource's rows have met.
    """
    day = Period.of(as_of).as_of_date
    hours = winning_credits(metering.where(F.col("start_time") < ts_lit(Period.of(day).as_of)))
    daily = hours.groupBy(*RESOURCE, F.to_date("start_time").alias("day")).agg(
        F.sum(F.coalesce("credits_used", F.lit(0))).cast("decimal(28,6)").alias("credits"))
    whole = Window.partitionBy(*RESOURCE)
    in_order = whole.orderBy("day")
    count = lambda name: F.col(name).cast("decimal(6,0)")
    sums = daily.select(
        *RESOURCE, "day", "credits",
        F.min("day").over(whole).alias("first_day"),
        F.count("*").over(whole).alias("used_days"),
        F.sum("credits").over(whole).cast("decimal(28,6)").alias("total"),
        F.sum("credits").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("decimal(28,6)").alias("before"),
        F.coalesce(F.lead("day").over(in_order), F.lit(day)).alias("next_day"),
    ).withColumn("n", F.datediff(F.lit(day), "first_day"))
    mean = F.col("total").cast("double") / F.col("n")
    away = F.sum(F.pow(F.col("credits").cast("double") - mean, 2)).over(whole)
    sums = sums.withColumn("error", away + (F.col("n") - F.col("used_days")) * mean * mean)

    earliest = F.greatest(F.date_add("day", 1), F.date_add("first_day", min_days))
    latest = F.least("next_day", F.date_sub(F.lit(day), min_days))
    splits = (
        sums.withColumn("from_day", earliest).withColumn("to_day", latest).where("from_day <= to_day")
        .withColumn("shift_date", F.explode(F.sequence("from_day", "to_day")))
        .withColumn("n1", F.datediff("shift_date", "first_day")).withColumn("n2", F.col("n") - F.col("n1"))
        # Exact, so that equal means give 0 and not a remainder of rounding.
        .withColumn("apart", count("n") * F.col("before") - count("n1") * F.col("total")).where("apart <> 0")
        .withColumn("gain", F.pow(F.col("apart").cast("double"), 2) / (F.col("n").cast("double") * F.col("n1") * F.col("n2")))
    )
    best = splits.withColumn("best", F.max("gain").over(whole)).where(F.col("gain") >= F.col("best") * SAME_GAIN)
    at_first = lambda value, name: F.min_by(value, "shift_date").alias(name)
    return best.groupBy(*RESOURCE).agg(
        F.min("shift_date").alias("shift_date"),
        at_first(F.col("before").cast("double") / F.col("n1"), "level_before"),
        at_first((F.col("total") - F.col("before")).cast("double") / F.col("n2"), "level_after"),
        at_first(F.col("gain") / F.col("error"), "explained"),
    )
