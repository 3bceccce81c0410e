"""Approximate nearest neighbours by cosine, along several shifted Hilbert curves.

Each curve orders all vectors by the Hilbert key of a few random projections,
moved by a random shift, so that vectors parted by a cell border on one curve
are neighbours on another.  The orderings are range-partitioned.  A query looks
at a window of keys around its own on every curve; what the windows bring is
merged and ranked by the exact cosine.

Queries travel to the partitions in blocks of bounded size.  The window is a
share of the table: clustered embeddings need little of it, while vectors spread
evenly over many dimensions have no short list of likely neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costlens.llm.hilbert import hilbert_keys
from costlens.sources.storage_paths import shared_root

CURVES = 4
PROJECTED, BITS = 3, 10
WINDOW = 0.5           # share of all vectors that a window spans
LEAST_WINDOW = 20      # times k: vectors that a window spans at least
SAMPLE = 10_000        # vectors that tell how keys are spread
QUERIES = 20_000       # queries sent to the partitions at once
STEP = 400             # queries scored at once in a task
ROUNDING = 1e-9        # by which rough scores may be off; all candidates so near to the k-th are ranked exactly


class Curves:
    """Random projections and shifts of the orderings, the same for the same seed."""

    def __init__(self, dims: int, curves: int, seed: int = 7):
        random = np.random.default_rng(seed)
        width = min(PROJECTED, dims)
        self.axes = [np.linalg.qr(random.normal(size=(dims, width)))[0] for _ in range(curves)]
        self.shifts = [random.random(width) for _ in range(curves)]
        self.reach = 4 / np.sqrt(dims)      # projections of unit vectors rarely lie beyond

    def keys(self, unit: np.ndarray, curve: int) -> np.ndarray:
        places = (unit @ self.axes[curve] / self.reach + 1 + self.shifts[curve]) / 3
        return hilbert_keys((places * (1 << BITS)).clip(0, (1 << BITS) - 1).astype(np.int64), BITS)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _stack(column) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def _place(curves: Curves):
    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                unit = _unit(_stack(frame["vector"]))
                for curve in range(len(curves.axes)):
                    yield frame.assign(curve=curve, key=curves.keys(unit, curve))

    return place


def _search(shared, k: int):
    def best(ids: np.ndarray, vectors: np.ndarray, near: np.ndarray, own: int, query: np.ndarray) -> pd.DataFrame:
        near = near[ids[near] != own]
        size = np.sqrt((query * query).sum())
        scores = (vectors[near] * query).sum(1) / (np.sqrt((vectors[near] ** 2).sum(1)) * size)
        order = np.lexsort((ids[near], -scores))[:k]
        return ids[near][order], scores[order]

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        queries, vectors, low, high = shared.value
        units = _unit(vectors)
        for frame in frames:
            for curve, rows in frame.groupby("curve"):
                ids, points, keys = rows["vec_id"].to_numpy(), _stack(rows["vector"]), rows["key"].to_numpy()
                unit, out = _unit(points), []
                asked = np.flatnonzero((low[curve] <= keys.max()) & (high[curve] >= keys.min()))
                for start in range(0, len(asked), STEP):
                    some = asked[start:start + STEP]
                    scores = units[some] @ unit.T
                    scores[(keys < low[curve][some, None]) | (keys > high[curve][some, None])] = -np.inf
                    last = len(ids) - min(k + 1, len(ids))      # one more than k, as the query may find itself
                    bound = np.partition(scores, last, axis=1)[:, last] - ROUNDING
                    for row, query in enumerate(some):
                        inside = np.flatnonzero((scores[row] >= bound[row]) & (scores[row] > -np.inf))
                        found, exact = best(ids, points, inside, queries[query], vectors[query])
                        out.append(pd.DataFrame({"query_id": queries[query], "vec_id": found, "score": exact}))
                if out:
                    yield pd.concat(out)

    return search


def nearest(spark: SparkSession, vectors: DataFrame, asked: DataFrame, k: int = 5, curves: int = CURVES,
            window: float = WINDOW) -> DataFrame:
    """The ``k`` nearest found for each query: ``query_id, rank, vec_id, score``.

    ``vectors`` and ``asked`` need ``vec_id`` and ``embedding``.  ``score`` is
    the cosine in double precision; ties go to the smaller ``vec_id``, and a
    query is never its own neighbour.  Vectors that are null, zero, of another
    length than most, or that hold nulls or non-finite values take no part.
    """
    shared_root(spark)
    number = F.col("embedding").cast("array<double>")
    usable = (
        F.forall(number, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        & F.exists(number, lambda v: v != 0)
    )
    valid = lambda df: df.where(F.col("vec_id").isNotNull() & usable).select(F.col("vec_id").cast("long").alias("vec_id"), number.alias("vector"))
    result = "query_id long, rank int, vec_id long, score double"
    sizes = valid(vectors).groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    if sizes is None:
        return spark.createDataFrame([], result)
    dims = sizes["dims"]
    # Of equal vectors only the first k + 1 can be among anyone's k nearest.
    copies = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    points = valid(vectors).where(F.size("vector") == dims).withColumn("copy", copies).where(F.col("copy") <= k + 1).drop("copy").checkpoint()
    total = points.count()
    orders = Curves(dims, curves)
    sample = _unit(np.array([r["vector"] for r in points.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).collect()]))
    spread = [np.sort(orders.keys(sample, curve)) for curve in range(curves)]
    half = max(window, LEAST_WINDOW * k / total) / 2
    placed = points.mapInPandas(_place(orders), "vec_id long, vector array<double>, curve int, key long").repartitionByRange("curve", "key")

    queries = valid(asked).where(F.size("vector") == dims)
    blocks, found = -(-queries.count() // QUERIES), []
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).collect()
        if not rows:
            continue
        ids, sought = np.array([r["vec_id"] for r in rows]), np.array([r["vector"] for r in rows])
        unit, low, high = _unit(sought), [], []
        for curve, known in enumerate(spread):
            at = np.searchsorted(known, orders.keys(unit, curve)) / len(known)
            # A window at the end of a curve is as wide as any other.
            first = np.clip(at - half, 0, max(0, 1 - 2 * half))
            ends = np.concatenate([[np.iinfo(np.int64).min], known[1:-1], [np.iinfo(np.int64).max]]) if len(known) > 1 else None
            where = lambda share: np.clip((share * (len(known) - 1)).round().astype(int), 0, len(known) - 1)
            low.append(ends[where(first)] if ends is not None else np.full(len(at), np.iinfo(np.int64).min))
            high.append(ends[where(first + 2 * half)] if ends is not None else np.full(len(at), np.iinfo(np.int64).max))
        shared = spark.sparkContext.broadcast((ids, sought, low, high))
        found.append(placed.mapInPandas(_search(shared, k), "query_id long, vec_id long, score double"))
    if not found:
        return spark.createDataFrame([], result)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (
        reduce(DataFrame.unionByName, found).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        .withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )
