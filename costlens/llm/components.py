"""Connected components of a large graph, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TASK_EDGES = 10_000      # edges that a task reads at least, where there are as many


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the smallest node around it."""
    ends = edges.select(F.inline(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))))
    least = ends.groupBy("u").agg(F.min("v").alias("m"))
    larger = edges.select(F.col("v").alias("u"), F.col("u").alias("v"))
    return larger.join(least, "u").select(F.col("v").alias("u"), F.least("u", "m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie every node and its smaller neighbours to the smallest of them."""
    least = F.min("v").over(Window.partitionBy("u"))
    return edges.withColumn("m", least).select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))


def _state(edges: DataFrame) -> tuple:
    """The number of edges and a checksum of them."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable id for every linked node: ``id, component_id``.

    ``links`` holds two integer columns.  The smallest node of a component maps
    to itself only implicitly: nodes absent from the result are their own
    component.  Each step is checkpointed, so the lineage stays short.
    """
    a, b = links.columns
    edges = links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint()
    state = _state(edges)
    while state[0]:
        # There are far fewer edges than rows that they come from, so they need fewer tasks.
        edges = edges.coalesce(1 + state[0] // TASK_EDGES)
        edges = _small_star(_large_star(edges)).distinct().checkpoint()
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component_id"))
