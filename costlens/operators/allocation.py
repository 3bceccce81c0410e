"""Billed compute money spread over the resources that used the credits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.functions.dates import DEFAULT_AS_OF, Period
from costlens.functions.numbers import CREDIT_TYPE, month_key
from costlens.operators.compute import monthly_credits_by_resource

COMPUTE_USAGE_TYPES = ("compute", "cloud services", "serverless")


def billed_cost_by_resource(metering: DataFrame, billing: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each account's billed compute money per month, shared among its resources by credits used.

    The costs of an account and month add up to what was billed.  A billed month
    without credits gives one ``unallocated`` row that carries the whole amount.
    """
    keys = ["account_id", "month_key"]
    billed = (
        billing.where((F.col("usage_date") <= F.lit(Period.of(as_of).as_of_date)) & F.col("usage_type").isin(*COMPUTE_USAGE_TYPES))
        .dropDuplicates().groupBy("account_id", month_key(F.col("usage_date")).alias("month_key"))
        .agg(F.sum("usage_in_currency").cast("double").alias("billed"))
    )
    used = monthly_credits_by_resource(metering, as_of).select(*keys, "name", "credits_used")
    months = billed.join(used.groupBy(*keys).agg(F.sum("credits_used").alias("total")), keys, "left")
    has_use = F.coalesce(F.col("total") != 0, F.lit(False))
    share = F.col("credits_used").cast("double") / F.col("total").cast("double")
    shared = months.where(has_use).join(used, keys).select(
        *keys, "name", "credits_used", (F.col("billed") * share).alias("cost"), F.lit(False).alias("unallocated"))
    return shared.unionByName(months.where(~has_use).select(
        *keys, F.lit(None).cast("string").alias("name"), F.lit(0).cast(CREDIT_TYPE).alias("credits_used"),
        F.col("billed").alias("cost"), F.lit(True).alias("unallocated")))
