"""Billed money sliced for its readers: subtotals to explore and statements to charge teams by."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlens.functions.dates import DEFAULT_AS_OF, Period
from costlens.functions.numbers import month_key, round_half_away
from costlens.operators.allocation import COMPUTE_USAGE_TYPES, billed_cost_by_resource

SLICES = ["organization_name", "account_id", "region", "usage_type"]


def _billed_until(billing: DataFrame, as_of) -> DataFrame:
    """Billed rows up to ``as_of``, identical repeats once, with their month."""
    rows = billing.where(F.col("usage_date") <= F.lit(Period.of(as_of).as_of_date)).dropDuplicates()
    return rows.withColumn("month_key", month_key(F.col("usage_date")))


def cost_explorer_cube(billing: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Billed cost per currency and month with every subtotal over :data:`SLICES`.

    A dimension that a subtotal leaves out is NULL.  ``prior_cost`` is the same
    subtotal one calendar month before, NULL if nothing was billed then.

    Rows are summed at the finest level first, so the sixteen groupings are made
    from one row per account, usage type and month instead of from daily rows.
    """
    keys = ["currency", "month_key"]
    finest = _billed_until(billing, as_of).groupBy(*keys, *SLICES).agg(F.sum("usage_in_currency").alias("amount"))
    groupings = [[*keys, *kept] for size in range(len(SLICES) + 1) for kept in combinations(SLICES, size)]
    sums = finest.groupingSets(groupings, *keys, *SLICES).agg(
        # Tells a dimension left out from one whose stored value is NULL.
        F.grouping_id().alias("grouping"),
        round_half_away(F.sum("amount"), 2).alias("cost"),
        F.count_distinct("account_id").alias("accounts"),
    )
    months = Window.partitionBy("grouping", "currency", *SLICES).orderBy("month_key")
    month_before = F.col("month_key") - F.when(F.col("month_key") % 100 == 1, 89).otherwise(1)
    prior = F.when(F.lag("month_key").over(months) == month_before, F.lag("cost").over(months))
    return sums.select(*keys, *SLICES, "cost", prior.alias("prior_cost"), "accounts")


def _database_lines(storage: DataFrame, billed: DataFrame, as_of) -> DataFrame:
    """Each account's monthly storage bill, shared among its databases by the bytes they held."""
    keys = ["account_id", "month_key"]
    held = F.coalesce("average_database_bytes", F.lit(0)) + F.coalesce("average_failsafe_bytes", F.lit(0))
    databases = (
        storage.where(F.col("usage_date") <= F.lit(Period.of(as_of).as_of_date)).dropDuplicates()
        .groupBy("account_id", month_key(F.col("usage_date")).alias("month_key"), "database_id")
        .agg(F.sum(held).cast("double").alias("bytes"))
    )
    months = billed.join(databases.groupBy(*keys).agg(F.sum("bytes").alias("total")), keys, "left")
    has_bytes = F.coalesce(F.col("total") != 0, F.lit(False))
    shared = months.where(has_bytes).join(databases, keys).select(
        *keys, F.col("database_id").cast("string").alias("item"), (F.col("cost") * F.col("bytes") / F.col("total")).alias("cost"),
        F.lit(False).alias("unallocated"))
    return shared.unionByName(months.where(~has_bytes).select(
        *keys, F.lit(None).cast("string").alias("item"), "cost", F.lit(True).alias("unallocated")))


def chargeback_statement(metering: DataFrame, storage: DataFrame, billing: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every billed amount of a month, charged to the resource or database behind it.

    Compute money goes to ``resource`` lines by credits, storage money to
    ``database`` lines by bytes, and whatever has neither stays with the account,
    one ``account`` line per usage type.  The lines of an account and month add up
    to what it was billed; money without any use to share it by is ``unallocated``.
    """
    columns = ["account_id", "month_key", "kind", "item", "cost", "unallocated"]
    resources = billed_cost_by_resource(metering, billing, as_of).withColumnRenamed("name", "item")
    is_compute = F.coalesce(F.col("usage_type").isin(*COMPUTE_USAGE_TYPES), F.lit(False))
    other = (
        _billed_until(billing, as_of).where(~is_compute)
        .groupBy("account_id", "month_key", "usage_type").agg(F.sum("usage_in_currency").cast("double").alias("cost"))
    )
    databases = _database_lines(storage, other.where("usage_type = 'storage'").drop("usage_type"), as_of)
    rest = other.where("usage_type is distinct from 'storage'").withColumnRenamed("usage_type", "item").withColumn(
        "unallocated", F.lit(False))
    lines = [("resource", resources), ("database", databases), ("account", rest)]
    first, second, third = (part.withColumn("kind", F.lit(kind)).select(*columns) for kind, part in lines)
    return first.unionByName(second).unionByName(third)
