"""Clusters of 64-component vectors around centroids, with exact integer distances by bit counting.

Components become whole numbers.  A vector is then stored as bit-planes: one
64-bit word holds the same binary digit of all components.  The dot product of two
vectors is the sum, over all pairs of planes, of the bits that both planes have in
common, each pair weighted by its power of two, and squared distances follow from
dot products without rounding.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.sources.storage_paths import shared_root

SIZE = 64
SCALE = 256
LARGEST = 1 << 27                # distances of larger components would not fit in a long
ROWS = 4_096                     # vectors compared with all centroids at once
_PLACES = np.arange(SIZE, dtype=np.uint64)


def to_planes(numbers: np.ndarray, planes: int) -> np.ndarray:
    """Bit-planes, lowest first, of rows of 64 whole numbers in two's complement."""
    digits = numbers.astype(np.int64).view(np.uint64)[:, None, :] >> np.arange(planes, dtype=np.uint64)[None, :, None]
    return np.bitwise_or.reduce((digits & np.uint64(1)) << _PLACES, axis=2)


def from_planes(planes: np.ndarray) -> np.ndarray:
    """The whole numbers that :func:`to_planes` packed."""
    bits = (planes[:, :, None] >> _PLACES & np.uint64(1)).astype(np.int64)
    return np.einsum("vpc,p->vc", bits, _weights(planes.shape[1]))


def _weights(planes: int) -> np.ndarray:
    """The worth of each plane; the highest one holds the sign."""
    worth = np.int64(1) << np.arange(planes, dtype=np.int64)
    worth[-1] = -worth[-1]
    return worth


def dot_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact dot products of each vector of ``a`` with the one of ``b``, or with one for all, given as planes."""
    worth = _weights(a.shape[1])
    out = np.zeros(len(a), np.int64)
    for i in range(a.shape[1]):
        for j in range(b.shape[1]):
            out += worth[i] * worth[j] * np.bitwise_count(a[:, i] & b[:, j]).astype(np.int64)
    return out


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the first one on ties, and the squared distance."""
    own = dot_products(vectors, vectors)
    norms = dot_products(centroids, centroids)
    away = np.stack([own + norms[k] - 2 * dot_products(vectors, centroids[k:k + 1]) for k in range(len(centroids))])
    cluster = away.argmin(axis=0)
    return cluster, away[cluster, np.arange(len(vectors))]


def _unpack(column: pd.Series, planes: int) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint64).reshape(-1, planes)


def _pack(planes: int):
    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                packed = to_planes(np.stack(frame["numbers"].tolist()), planes)
                yield pd.DataFrame({"vec_id": frame["vec_id"], "planes": [p.tobytes() for p in packed]})

    return pack


def _sums(centroids: np.ndarray):
    """Per task, the sum and the number of the vectors that fall to each centroid."""
    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals, counts = np.zeros((len(centroids), SIZE), np.int64), np.zeros(len(centroids), np.int64)
        for frame in frames:
            for start in range(0, len(frame), ROWS):
                vectors = _unpack(frame["planes"].iloc[start:start + ROWS], centroids.shape[1])
                cluster, _ = nearest(vectors, centroids)
                np.add.at(totals, cluster, from_planes(vectors))
                counts += np.bincount(cluster, minlength=len(centroids))
        used = np.flatnonzero(counts)
        yield pd.DataFrame({"cluster": np.repeat(used, SIZE), "component": np.tile(np.arange(SIZE), len(used)),
                            "total": totals[used].ravel(), "count": np.repeat(counts[used], SIZE)})

    return add


def _assigned(centroids: np.ndarray):
    def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), ROWS):
                part = frame.iloc[start:start + ROWS]
                cluster, distance = nearest(_unpack(part["planes"], centroids.shape[1]), centroids)
                yield pd.DataFrame({"vec_id": part["vec_id"].to_numpy(), "cluster": cluster, "distance": distance})

    return assign


def cluster_vectors(spark: SparkSession, vectors: DataFrame, clusters: int, rounds: int, seed: int = 0) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` for each usable vector.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.  A
    component x counts as floor(256 * x).  Vectors that are null, have other than 64
    components, or hold null, non-finite or huge ones (524,288 or more in size) are
    left out.  The centroids start as the vectors whose ``seed:vec_id`` has the
    smallest SHA-256, null ids last; with fewer vectors than ``clusters`` there are
    fewer centroids.  Each of ``rounds`` assigns every vector to the nearest centroid,
    the one of smaller number on ties, and moves each centroid to the rounded-down
    mean of its vectors; one without vectors stays.  ``distance`` is squared, the
    inertias are its sums.  Repeated vectors count each time.  No usable vector, no rows.
    """
    shared_root(spark)
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    fits = F.forall("embedding", lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x.cast("double") * SCALE) < LARGEST), F.lit(False)))
    usable = vectors.where((F.size("embedding") == SIZE) & fits).select(
        F.col("vec_id").cast("string").alias("vec_id"), whole.cast("array<int>").alias("numbers"))
    low, high = usable.agg(F.min(F.array_min("numbers")), F.max(F.array_max("numbers"))).first()
    planes = 1 + max(int(low or 0).bit_length(), int(high or 0).bit_length())
    packed = usable.mapInPandas(_pack(planes), "vec_id string, planes binary").checkpoint()

    chosen = packed.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), "vec_id"), 256).asc_nulls_last(), "planes").limit(clusters)
    centroids = np.array([np.frombuffer(r["planes"], np.uint64) for r in chosen.collect()], np.uint64).reshape(-1, planes)
    numbers = from_planes(centroids)
    for _ in range(rounds if len(centroids) else 0):
        sums = packed.select("planes").mapInPandas(_sums(centroids), "cluster int, component int, total long, count long")
        exact = [F.sum(F.col(c).cast("decimal(20,0)")).alias(c) for c in ("total", "count")]
        for row in sums.groupBy("cluster", "component").agg(*exact).collect():
            numbers[row["cluster"], row["component"]] = int(row["total"]) // int(row["count"])
        centroids = to_planes(numbers, planes)

    hashes = [hashlib.sha256(",".join(map(str, row)).encode()).hexdigest() for row in numbers.tolist()]
    named = spark.createDataFrame(list(enumerate(hashes)), "cluster int, centroid_sha256 string")
    schema = "vec_id string, cluster int, distance long"
    found = (packed if hashes else packed.limit(0)).mapInPandas(_assigned(centroids), schema).checkpoint()
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()
    total = sum(row["cluster_inertia"] for row in inertia)
    known = spark.createDataFrame([tuple(row) for row in inertia], "cluster int, cluster_inertia long").join(named, "cluster")
    return found.join(F.broadcast(known), "cluster").select(
        F.col("vec_id").cast("long").alias("vec_id"), "cluster", "distance", "cluster_inertia",
        F.lit(total).cast("long").alias("inertia"), "centroid_sha256")
