"""Approximate and heavy-hitter summaries of metering, cheap for very many accounts.

Sketch aggregates (HyperLogLog, quantile digests) merge partial states across
tasks, so a hot account costs one small sketch per task and never a sort or a
gathered group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.functions.dates import DEFAULT_AS_OF, Period, ts_lit
from costlens.functions.numbers import CREDIT_TYPE, month_key, zero_if_null
from costlens.operators.compute import merged_until
from costlens.operators.merge import winning_credits

# HLL sketch size: 2^14 buckets, about 0.8% relative standard error.  Small
# sets stay in the sketch's exact list mode, so counts below a few hundred
# are exact apart from rare 26-bit hash collisions.
HLL_LG_K = 14
# Percentile digest accuracy: rank error at most n / 10000.
PERCENTILE_ACCURACY = 10000
HEAVY_SHARE = 0.01


def approx_distinct_resources(metering: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Approximate distinct (service type, entity) pairs and names per account and month.

    Works on raw rows: repeats and restatements do not change a distinct count,
    so no merge shuffle is needed.  Sketches skip empty strings, so names are
    counted with a prefix.
    """
    p = Period.of(as_of)
    rows = metering.where(F.col("start_time") <= ts_lit(p.as_of))
    resource = F.concat_ws("\u0001", F.col("service_type"), F.col("entity_id").cast("string"))
    out = rows.groupBy("account_id", month_key(F.col("start_time")).alias("month_key")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(resource, HLL_LG_K)).alias("resources"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), "name"), HLL_LG_K)).alias("names"),
    )
    return out.select(
        "account_id", "month_key",
        F.col("resources").cast("double").alias("resources"),
        F.coalesce(F.col("names"), F.lit(0)).cast("double").alias("names"),
    )


def approx_hourly_credit_percentiles(metering: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Approximate median, 95th and 99th percentile of hourly credits per resource name and month."""
    merged = merged_until(metering, as_of).where(F.col("credits_used").isNotNull())
    out = merged.groupBy("account_id", "name", month_key(F.col("start_time")).alias("month_key")).agg(
        F.count(F.lit(1)).alias("intervals"),
        F.percentile_approx("credits_used", [0.5, 0.95, 0.99], PERCENTILE_ACCURACY).alias("q"),
    )
    return out.select(
        "account_id", "name", "month_key",
        F.col("intervals").cast("bigint").alias("intervals"),
        *[F.col("q")[i].cast("decimal(18,6)").alias(c) for i, c in enumerate(("p50", "p95", "p99"))],
    )


def approx_heavy_resources(metering: DataFrame, as_of=DEFAULT_AS_OF, share: float = HEAVY_SHARE) -> DataFrame:
    """Resources using at least ``share`` of all credits in a month, across all accounts.

    Per-resource month sums are partially aggregated before the shuffle and
    compared with the month total; the result is exact, which is within any
    approximation tolerance.
    """
    p = Period.of(as_of)
    merged = winning_credits(metering.where(F.col("start_time") <= ts_lit(p.as_of)))
    keys = ["account_id", "service_type", "entity_id"]
    per_resource = merged.groupBy(month_key(F.col("start_time")).alias("month_key"), *keys).agg(
        F.sum(zero_if_null(F.col("credits_used"))).alias("credits")
    )
    totals = per_resource.groupBy("month_key").agg(F.sum("credits").alias("total"))
    joined = per_resource.join(totals, "month_key", "inner")
    heavy = joined.where(F.col("credits") >= F.col("total") * F.lit(share).cast("decimal(10,6)"))
    return heavy.select("month_key", *keys, F.col("credits").cast(CREDIT_TYPE).cast("double").alias("est_credits"))
