"""Positions within groups equal those of a window, and one large group spreads over tasks."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from costlens.operators.ranking import with_positions


def test_positions_equal_a_window(spark):
    source = random.Random(7)
    rows = [(source.choice(["hot"] * 8 + ["a", "b", None]), source.choice([None, *range(400)]), n) for n in range(4_000)]
    data = spark.createDataFrame(rows, "g string, x int, n int")
    order = [F.col("x").desc_nulls_last(), F.col("n")]
    by_group = Window.partitionBy("g")
    expected = data.withColumn("at", F.row_number().over(by_group.orderBy(*order)) - 1).withColumn("of", F.count("*").over(by_group))
    got = with_positions(data, "g", order, "at", "of")
    assert {tuple(r) for r in got.collect()} == {tuple(r) for r in expected.collect()}
    assert with_positions(data.limit(0), "g", order, "at").count() == 0


def test_equal_rows_get_different_positions(spark):
    same = spark.createDataFrame([("g", 1)] * 500, "g string, x int")
    assert {r["at"] for r in with_positions(same, "g", [F.col("x")], "at").collect()} == set(range(500))
