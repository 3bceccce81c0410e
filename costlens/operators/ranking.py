"""Positions of rows within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.sources.storage_paths import shared_root


def with_positions(rows: DataFrame, group: str, order: Sequence[Column], position: str, size: str | None = None) -> DataFrame:
    """``rows`` with their ``position`` within ``group``, from 0 by ``order``, and the group's ``size`` if named.

    A window would take each group into one task.  Here rows are dealt by ranges of
    group and order, numbered where they lie and shifted by what the ranges before
    hold, so a group that has most rows spreads over tasks like any other.  Equal rows
    are told apart by where they came from.  The dealt rows are checkpointed, since the
    numbers hold for that dealing only.
    """
    shared_root(rows.sparkSession)
    by = [F.col(group), *order, F.col("_tie")]
    placed = (
        rows.withColumn("_tie", F.monotonically_increasing_id()).repartitionByRange(*by).sortWithinPartitions(*by)
        .withColumn("_row", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_row", 33)).drop("_tie").checkpoint()
    )
    # One row per range and group in it: as many as there are ranges and groups together.
    whole = Window.partitionBy("_group")
    ranges = placed.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_range")).agg(
        F.min("_row").alias("first"), F.count("*").alias("n"))
    shifts = ranges.select("_group", "_range", (F.sum("n").over(whole.orderBy("_range")) - F.col("n") - F.col("first")).alias("_shift"),
                           F.sum("n").over(whole).alias("_size"))
    found = placed.join(shifts, (F.col("_part") == F.col("_range")) & F.col(group).eqNullSafe(F.col("_group"))).withColumn(
        position, F.col("_row") + F.col("_shift"))
    return (found.withColumn(size, F.col("_size")) if size else found).drop("_row", "_part", "_range", "_group", "_shift", "_size")
