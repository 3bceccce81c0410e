"""A manifest of a dataset: hash trees kept as logs of nodes in completion order.

Rows are leaves, one tree per group, and every eight consecutive nodes of a level
have one parent, the hash of their digests; the groups' roots are the leaves of
one more tree.  The log of a tree lists its nodes in postorder: a parent follows
its last child at once.  Where a node stands follows from the sizes of the
complete subtrees before it, so the siblings that prove a row are read by computed
positions, and rows added at the end leave completed nodes where they are.

Builders take aligned blocks of 512 leaves.  Each writes one segment of the log,
and the tops of the blocks are the leaves of the next pass, until one node is left
of every tree.  No task holds more than one block, however large a group is.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as S

from costlens.operators.ranking import with_positions
from costlens.sources.storage_paths import shared_root

ARITY = 8
HEIGHT = 3                       # levels that a builder adds
BLOCK = ARITY ** HEIGHT
DIGEST = 64                      # hexadecimal characters
SEGMENT = "tree string, block long, size int, height int, leaves long, log string, top string"


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 over the columns, each as ``bytes:value``, or ``-`` if null, so that no two rows share an encoding."""
    parts = []
    for column in columns:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def position(leaf: int, height: int) -> int:
    """Where the node that ``leaf`` completes at ``height`` stands in the log; leaves have height 0.

    Before a leaf stand all earlier leaves and every parent that they completed.
    """
    before, full = leaf, leaf // ARITY
    while full:
        before, full = before + full, full // ARITY
    return before + height


def tree_height(leaves: int) -> int:
    """Levels above the leaves until one node is left."""
    height = 0
    while ARITY ** height < leaves:
        height += 1
    return height


def build_segment(digests: list[str], height: int) -> str:
    """The log of one block: its nodes in completion order, with ``height`` levels above the leaves."""
    log, waiting, last = [], [[] for _ in range(height + 1)], len(digests) - 1
    for leaf, digest in enumerate(digests):
        log.append(digest)
        waiting[0].append(digest)
        for level in range(height):
            if len(waiting[level]) < ARITY and leaf < last:
                break
            digest = hashlib.sha256("".join(waiting[level]).encode()).hexdigest()
            waiting[level] = []
            waiting[level + 1].append(digest)
            log.append(digest)
    return "".join(log)


@lru_cache(maxsize=64)
def _siblings(leaves: int, height: int) -> list[list[tuple[list[int], list[int]]]]:
    """For each leaf and level, the log positions of the siblings to the left and to the right."""
    out = []
    for leaf in range(leaves):
        levels = []
        for level in range(height):
            size = ARITY ** level
            own, count = leaf // size, -(-leaves // size)
            first = own // ARITY * ARITY
            at = [position(min((node + 1) * size, leaves) - 1, level) for node in range(first, min(first + ARITY, count))]
            levels.append((at[:own - first], at[own - first + 1:]))
        out.append(levels)
    return out


def segment_paths(log: str, leaves: int, height: int) -> list[str]:
    """Each leaf's siblings up to the segment's top: levels joined by ``/``, with ``*`` where the node itself belongs."""
    nodes = [log[i:i + DIGEST] for i in range(0, len(log), DIGEST)]
    join = lambda places: "".join([nodes[i] for i in places])
    return ["/".join([f"{join(left)}*{join(right)}" for left, right in levels]) for levels in _siblings(leaves, height)]


def siblings_of(path: Column) -> Column:
    """The digests of a path, from the leaf to the root and from left to right, without its marks."""
    return F.translate(path, "*/", "")


def fold(digest: Column, path: Column) -> Column:
    """The root that follows from a leaf's ``digest`` and the siblings in ``path``."""
    levels = F.filter(F.split(path, "/"), lambda level: level != "")
    return F.aggregate(levels, digest, lambda node, level: F.sha2(F.replace(level, F.lit("*"), node), 256))


def _build(block: pd.DataFrame) -> pd.DataFrame:
    block = block.sort_values("at")
    first = block.iloc[0]
    # A tree of one block ends at its root; the blocks of a larger one all rise to the same height.
    height = tree_height(len(block)) if first["leaves"] <= BLOCK else HEIGHT
    log = build_segment(block["digest"].tolist(), height)
    return pd.DataFrame([(first["tree"], first["at"] // BLOCK, len(block), height, first["leaves"], log, log[-DIGEST:])],
                        columns=["tree", "block", "size", "height", "leaves", "log", "top"])


def _block() -> Column:
    return F.floor(F.col("at") / BLOCK).cast("long").alias("block")


def _write_log(nodes: DataFrame, folder: str) -> None:
    """Write the segments of every pass over ``nodes`` (``tree, at, leaves, digest``) to ``folder/pass=N``."""
    number = 0
    while True:
        target = f"{folder}/pass={number}"
        nodes.select("tree", "at", "leaves", "digest", _block()).groupBy("tree", "block").applyInPandas(
            _build, SEGMENT).write.parquet(target)
        rest = nodes.sparkSession.read.schema(SEGMENT).parquet(target).where(F.col("leaves") > BLOCK)
        if rest.isEmpty():
            return
        nodes = rest.select("tree", F.col("block").alias("at"), F.ceil(F.col("leaves") / BLOCK).alias("leaves"),
                            F.col("top").alias("digest"))
        number += 1


def _with_paths(nodes: DataFrame, segments: DataFrame) -> DataFrame:
    """``nodes`` with the ``path`` from each to the root, read from its block's segment and continued by ``above``, and their ``subroot``."""

    def read(members: pa.Table, found: pa.Table) -> pa.Table:
        paths, subroot = [], None
        if members.num_rows:
            segment = found.to_pylist()[0]
            own = segment_paths(segment["log"], segment["size"], segment["height"])
            first = segment["block"] * BLOCK
            paths = ["/".join(filter(None, (own[at - first], segment["above"]))) for at in members["at"].to_pylist()]
            subroot = segment["subroot"]
        return members.append_column("path", pa.array(paths, pa.string())).append_column(
            "subroot", pa.array([subroot] * len(paths), pa.string()))

    members = nodes.withColumn("_block", _block())
    schema = S.StructType([*members.schema.fields, S.StructField("path", S.StringType()), S.StructField("subroot", S.StringType())])
    log = segments.select("tree", "block", "size", "height", "log", "above", "subroot").withColumn("_block", F.col("block"))
    return members.groupBy("tree", "_block").cogroup(log.groupBy("tree", "_block")).applyInArrow(read, schema).drop("_block")


def _paths(spark: SparkSession, folder: str, nodes: DataFrame, tops: DataFrame) -> DataFrame:
    """``nodes`` with their ``path``; ``tops`` gives, for each ``tree``, its ``subroot`` and what lies ``above`` that."""
    last = spark.read.schema("leaves long, pass int").parquet(folder).agg(F.max("pass")).first()[0]
    segments = None
    for number in range(last, -1, -1):
        made = spark.read.schema(SEGMENT).parquet(f"{folder}/pass={number}")
        ended = made.where(F.col("leaves") <= BLOCK).join(tops, "tree")
        if segments is not None:
            inner = _with_paths(made.where(F.col("leaves") > BLOCK).withColumn("at", F.col("block")), segments)
            ended = ended.unionByName(inner.withColumnRenamed("path", "above").drop("at"))
        segments = ended
    return _with_paths(nodes, segments)


def write_manifest(spark: SparkSession, rows: DataFrame, folder: str, group: str, order: list[str]) -> None:
    """Write the hash trees of ``rows`` to the new ``folder``.

    ``rows`` carries each row's ``digest`` (see :func:`row_digest`); its other
    columns are stored beside it.  Every value of ``group`` has its own tree, null
    included, with leaves ascending by ``order``, nulls first.  Groups come in the
    order of their UTF-8 bytes, null first.  Equal rows are separate leaves.  An
    empty table gives a manifest without rows.  Columns called ``tree``, ``at``,
    ``leaves``, ``path``, ``subroot`` or ``root`` are left out.
    """
    shared_root(spark)
    named = rows.drop("tree", "at", "leaves", "path", "subroot", "root").withColumn(
        "tree", F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")))
    with_positions(named.checkpoint(), "tree", [F.col(c) for c in order], "at", "leaves").write.parquet(f"{folder}/rows")
    _write_log(spark.read.parquet(f"{folder}/rows"), f"{folder}/groups")
    ended = spark.read.schema(SEGMENT).parquet(f"{folder}/groups").where(F.col("leaves") <= BLOCK)
    subroots = ended.select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("top").alias("digest"))
    with_positions(subroots, "tree", [F.col("name")], "at", "leaves").write.parquet(f"{folder}/subroots")
    _write_log(spark.read.parquet(f"{folder}/subroots"), f"{folder}/all")


def read_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of a manifest with ``path``, their siblings up to the ``root``, and the ``subroot`` of their group."""
    rows = spark.read.parquet(f"{folder}/rows")
    last = spark.read.schema(SEGMENT).parquet(f"{folder}/all").where(F.col("leaves") <= BLOCK).select("top").first()
    if last is None:
        return rows.drop("tree", "at", "leaves").withColumns({c: F.lit(None).cast("string") for c in ("path", "subroot", "root")})
    whole = spark.createDataFrame([("", "", "")], "tree string, above string, subroot string")
    subroots = _paths(spark, f"{folder}/all", spark.read.parquet(f"{folder}/subroots"), whole).select(
        F.col("name").alias("tree"), F.col("path").alias("above"), F.col("digest").alias("subroot")).checkpoint()
    return _paths(spark, f"{folder}/groups", rows, subroots).drop("tree", "at", "leaves").withColumn("root", F.lit(last[0]))
