"""What late and restated metering did to figures that were already published."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlens.functions.dates import end_of_day, parse_date, ts_lit
from costlens.functions.numbers import round_div, round_half_away, zero_if_null
from costlens.operators.history import running_sums
from costlens.operators.merge import MERGE_KEY, winning_credits

KEYS = ["account_id", "month"]
VALUES = ["first_credits", "first_rows", "now_credits", "now_rows"]
SUM_TYPE = "decimal(28,6)"


def _changes_by_day(metering: DataFrame) -> DataFrame:
    """Per account, usage month and day: how much the credits known by that day's end changed."""
    interval = [F.col(c) for c in MERGE_KEY]
    known = metering.where("inserted_at is not null").groupBy(
        *interval, F.greatest(F.to_date("start_time"), F.to_date("inserted_at")).alias("day")
    ).agg(F.max(F.struct("inserted_at", "credits_used"))["credits_used"].alias("credits"))
    before = F.lag(zero_if_null(F.col("credits"))).over(Window.partitionBy(*interval).orderBy("day"))
    return known.select(
        "account_id", F.trunc("start_time", "month").alias("month"), "day",
        (zero_if_null(F.col("credits")) - zero_if_null(before)).alias("credits"),
        F.when(before.isNull(), 1).otherwise(0).alias("rows"),
    ).groupBy(*KEYS, "day").agg(F.sum("credits").cast(SUM_TYPE).alias("credits"), F.sum("rows").alias("rows"))


def report_revision_audit(metering: DataFrame, start="2023-03-01", end="2024-03-31") -> DataFrame:
    """Each day's account trend as first published and as it computes today.

    ``first_*`` uses only the rows delivered by the end of the report date,
    ``now_*`` all of them.  No date reruns the report: every interval counts
    from the day its version became known, a newer version adds the difference,
    and running sums per account and usage month give both sides for all dates.
    """
    first, last = parse_date(start), parse_date(end)
    earliest = (first.replace(day=1) - dt.timedelta(days=1)).replace(day=1)
    rows = metering.where((F.col("start_time") >= ts_lit(dt.datetime.combine(earliest, dt.time())))
                          & (F.col("start_time") <= ts_lit(end_of_day(last))))
    now = winning_credits(rows).groupBy(
        "account_id", F.trunc("start_time", "month").alias("month"), F.to_date("start_time").alias("day")
    ).agg(F.sum(zero_if_null(F.col("credits_used"))).cast(SUM_TYPE).alias("credits"), F.count(F.lit(1)).alias("rows"))
    none = [F.lit(0).cast(SUM_TYPE), F.lit(0).cast("long")]
    sides = _changes_by_day(rows).select(*KEYS, "day", "credits", "rows", *none).toDF(*KEYS, "day", *VALUES).unionByName(
        now.select(*KEYS, "day", *none, "credits", "rows").toDF(*KEYS, "day", *VALUES))
    # A usage month shows in the reports of that month and of the next one.
    spine = now.select(*KEYS).distinct().select(*KEYS, F.explode(F.sequence(
        "month", F.last_day(F.add_months("month", 1)))).alias("snapshot_date")).where(
        F.col("snapshot_date").between(F.lit(first), F.lit(last)))
    sums = running_sums(sides, spine, KEYS, VALUES, partition_by_month=False)
    current = F.trunc("snapshot_date", "month") == F.col("month")
    zero = F.lit(0).cast(SUM_TYPE)
    dates = sums.groupBy("snapshot_date", "account_id").agg(
        F.sum(F.col("first_rows") + F.col("now_rows")).alias("rows"),
        *[F.sum(F.when(current if period == "mtd" else ~current, F.col(f"{side}_credits")).otherwise(zero))
          .cast(SUM_TYPE).alias(f"{side}_{period}") for side in ("first", "now") for period in ("mtd", "prior")],
    ).where("rows > 0")
    d = F.dayofmonth("snapshot_date").cast("decimal(4,0)")
    n = F.dayofmonth(F.last_day("snapshot_date")).cast("decimal(4,0)")
    shown = {"mtd": lambda side: round_half_away(F.col(f"{side}_mtd"), 2),
             "forecast": lambda side: round_div(F.col(f"{side}_mtd") * n, d, 2),
             "prior": lambda side: round_half_away(F.col(f"{side}_prior"), 2)}
    return dates.select(F.col("snapshot_date").alias("report_date"), "account_id", *[
        figure(side).alias(f"{side}_{name}") for name, figure in shown.items() for side in ("first", "now")])
