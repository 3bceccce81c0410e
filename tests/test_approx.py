"""Sketch-based summaries stay within their stated error of exact answers."""

import math

from pyspark.sql import functions as F

from conftest import sf_dir
from costlens.functions.dates import DEFAULT_AS_OF, Period, ts_lit
from costlens.functions.numbers import month_key
from costlens.operators import approx
from costlens.operators.compute import merged_until
from costlens.sources.tables import UsageTables


def test_distinct_counts_within_tolerance(spark):
    for folder in ("sf0.01", "odd"):
        metering = UsageTables.load(spark, sf_dir(folder)).metering
        rows = metering.where(F.col("start_time") <= ts_lit(Period.of(DEFAULT_AS_OF).as_of))
        exact = rows.groupBy("account_id", month_key(F.col("start_time")).alias("month_key")).agg(
            F.countDistinct("service_type", "entity_id").alias("r"), F.countDistinct("name").alias("n")
        )
        got = approx.approx_distinct_resources(metering).join(exact, ["account_id", "month_key"], "full_outer")
        for row in got.collect():
            for est, true in ((row["resources"], row["r"]), (row["names"], row["n"])):
                assert est is not None and true is not None
                if true < 100:
                    assert est == true
                else:
                    assert abs(est - true) <= 0.05 * true


def test_percentiles_rank_within_tolerance(spark):
    metering = UsageTables.load(spark, sf_dir("sf0.01")).metering
    merged = merged_until(metering, DEFAULT_AS_OF).where(F.col("credits_used").isNotNull())
    values = merged.groupBy("account_id", "name", month_key(F.col("start_time")).alias("month_key")).agg(
        F.sort_array(F.collect_list("credits_used")).alias("v")
    )
    got = approx.approx_hourly_credit_percentiles(metering).join(values, ["account_id", "name", "month_key"])
    for row in got.collect():
        v = row["v"]
        n = len(v)
        assert row["intervals"] == n
        for p, est in ((0.5, row["p50"]), (0.95, row["p95"]), (0.99, row["p99"])):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == est]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9
        assert row["p50"] <= row["p95"] <= row["p99"]
