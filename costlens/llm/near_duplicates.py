"""Near-duplicate documents by circulant MinHash and exact Jaccard verification.

A document is the set of its distinct word shingles.  One permutation scatters
the shingles over a circle of 2**32 places, a second one, circularly shifted by
k, ranks them for coordinate k of the signature.  Documents that agree on a
whole band of coordinates meet in a bucket.

Documents with equal sets are one class and only its first document goes on.
Within a bucket every document is compared with the first one only.  Where
buckets still hold several components afterwards, the documents outside the
largest one are compared with all others there, in blocks, so no link between
components is missed.  Every link rests on the full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.llm import text as T
from costlens.llm.components import connected_components
from costlens.sources.storage_paths import shared_root

BAND_ROWS = 6
MISSED = 1e-6            # chance that a pair exactly at the threshold shares no bucket
CHUNK_BYTES = 6_000_000
BLOCK = 1 << 16          # shingles ranked at once, small enough for the processor's cache
PER_SLOT = 500           # comparisons with one document that share a task
ASKED, OTHERS = 250, 1000  # documents on the two sides of a block of comparisons


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of ``size`` lower-cased consecutive words; a shorter text is one shingle."""
    words = T.word_hashes(text.lower().split()) if text else np.empty(0, np.uint64)
    return np.unique(T.ngram_hashes(words, min(size, len(words)))) if len(words) else words


def _scatter(x: np.ndarray, spare: np.ndarray) -> np.ndarray:
    """A permutation of the 32-bit values, in place."""
    for shift, factor in ((16, 0x7FEB352D), (15, 0x846CA68B)):
        np.right_shift(x, np.uint32(shift), out=spare)
        np.bitwise_xor(x, spare, out=x)
        np.multiply(x, np.uint32(factor), out=x)
    np.right_shift(x, np.uint32(16), out=spare)
    return np.bitwise_xor(x, spare, out=x)


def signatures(sets: list[np.ndarray], coordinates: int) -> np.ndarray:
    """Circulant MinHash: one column per non-empty set, one row per shift."""
    out = np.empty((coordinates, len(sets)), np.uint32)
    start = 0
    while start < len(sets):
        end, size = start, 0
        while end < len(sets) and (end == start or size + len(sets[end]) <= BLOCK):
            size += len(sets[end])
            end += 1
        places = (np.concatenate(sets[start:end]) >> np.uint64(32)).astype(np.uint32)
        spare, ranks = np.empty_like(places), np.empty_like(places)
        _scatter(places, spare)
        firsts = np.cumsum([0, *map(len, sets[start:end - 1])])
        for k in range(coordinates):
            np.add(places, np.uint32(k), out=ranks)
            out[k, start:end] = np.minimum.reduceat(_scatter(ranks, spare), firsts)
        start = end
    return out


def _profiles(size: int, bands: int):
    def profile(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in T.slices(frames, "text", CHUNK_BYTES):
            sets = [shingle_set(text, size) for text in frame["text"]]
            full = [i for i, s in enumerate(sets) if len(s)]
            marks = signatures([sets[i] for i in full], bands * BAND_ROWS)
            keys = np.empty((len(full), bands), np.uint64)
            for band in range(bands):
                key = np.full(len(full), band + 1, np.uint64)
                for row in marks[band * BAND_ROWS:(band + 1) * BAND_ROWS]:
                    key = T.mix(key ^ row)
                keys[:, band] = key
            out = pd.DataFrame({"doc_id": frame["doc_id"], "n_shingles": [len(s) for s in sets]})
            for name, factor in (("f1", 0xA24BAED4963EE407), ("f2", 0x9FB21C651E98DF25)):
                out[name] = T.signed(np.array([T.mix(s, factor).sum(dtype=np.uint64) for s in sets], np.uint64))
            where = {i: at for at, i in enumerate(full)}
            signed = keys.view(np.int64)
            out["bands"] = [signed[where[i]] if i in where else [] for i in range(len(out))]
            yield out

    return profile


def _sets(size: int):
    def build(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in T.slices(frames, "text", CHUNK_BYTES):
            yield pd.DataFrame({"id": frame["id"], "shingles": [shingle_set(t, size).tobytes() for t in frame["text"]]})

    return build


def _linked(percent: int):
    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in T.slices(frames, "a_set", CHUNK_BYTES):
            keep = []
            for a, b in zip(frame["a_set"], frame["b_set"]):
                a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
                low, high = sorted((len(a), len(b)))
                shared = 0
                if 100 * low >= percent * high:
                    shared = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield frame.loc[keep, ["a", "b"]]

    return compare


def _verified(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets are similar enough.

    The sets of a much-compared document ``b`` are copied to as many slots as
    its number of partners calls for, which spreads its comparisons over tasks.
    """
    slots = pairs.groupBy("b").agg(F.ceil(F.count("*") / PER_SLOT).cast("int").alias("slots"))
    left = (
        pairs.join(slots, "b").withColumn("slot", F.pmod(F.xxhash64("a"), "slots").cast("int")).drop("slots")
        .join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("a_set")), "a")
    )
    right = (
        slots.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("b_set")), "b")
        .withColumn("slot", F.explode(F.sequence(F.lit(0), F.col("slots") - 1))).drop("slots")
    )
    return left.join(right, ["b", "slot"]).select("a", "b", "a_set", "b_set").mapInPandas(_linked(percent), "a long, b long")


def _links_in_block(percent: int):
    def compare(block: pd.DataFrame) -> pd.DataFrame:
        others, asked = block[~block["asks"]], block[block["asks"]]
        out = []
        if len(others) and len(asked):
            sizes = others["shingles"].map(len).to_numpy() // 8
            terms, places = np.unique(np.frombuffer(b"".join(others["shingles"]), np.uint64), return_inverse=True)
            firsts = np.cumsum(sizes) - sizes
            groups, ids = others["component_id"].to_numpy(), others["id"].to_numpy()
            for a, group, shingles in zip(asked["id"], asked["component_id"], asked["shingles"]):
                own = np.frombuffer(shingles, np.uint64)
                shared = np.add.reduceat(np.isin(terms, own).astype(np.int32)[places], firsts)
                linked = np.flatnonzero((100 * shared >= percent * (sizes + len(own) - shared)) & (groups != group))
                # One link per component says all that the components need.
                out += [(a, ids[linked[at]]) for at in np.unique(groups[linked], return_index=True)[1]]
        return pd.DataFrame(out, columns=["a", "b"])

    return compare


def _links_across(members: DataFrame, sets: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """Links between components that met in a bucket, found by comparing blocks of full sets.

    Components that share buckets form a neighbourhood.  Its documents outside
    the largest component are compared with all of its documents, in blocks of
    bounded size on both sides; only links leave a block.
    """
    grouped = members.where("n > 2").join(found.withColumnRenamed("id", "a"), "a", "left").select(
        "bucket", F.col("a").alias("id"), F.coalesce("component_id", "a").alias("component_id"))
    low = grouped.groupBy("bucket").agg(F.min("component_id").alias("low"), F.max("component_id").alias("high"))
    mixed = grouped.join(low.where("low < high").drop("high"), "bucket").select("id", "component_id", "low").distinct().checkpoint()
    near = connected_components(mixed.select("component_id", "low"))
    rows = (
        mixed.select("id", "component_id").distinct()
        .join(near.toDF("component_id", "area"), "component_id", "left")
        .withColumn("area", F.coalesce("area", "component_id"))
    )
    largest = rows.groupBy("area", "component_id").agg(F.count("*").alias("n")).groupBy("area").agg(
        F.max(F.struct("n", "component_id"))["component_id"].alias("main"), F.sum("n").alias("n"), F.max("n").alias("most"))
    blocks = largest.select("area", "main", F.ceil((F.col("n") - F.col("most")) / ASKED).cast("int").alias("across"),
                            F.ceil(F.col("n") / OTHERS).cast("int").alias("down"))
    rows = rows.join(blocks, "area").join(sets, "id")
    place = lambda n: F.pmod(F.xxhash64("id"), n).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    others = rows.withColumn("y", place("down")).withColumn("x", every("across")).withColumn("asks", F.lit(False))
    asked = rows.where("component_id <> main").withColumn("x", place("across")).withColumn("y", every("down")).withColumn(
        "asks", F.lit(True))
    columns = ["area", "x", "y", "asks", "id", "component_id", "shingles"]
    return others.select(*columns).unionByName(asked.select(*columns)).groupBy("area", "x", "y").applyInPandas(
        _links_in_block(percent), "a long, b long")


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The group of near-duplicates of each document: ``doc_id, n_shingles, component_id, kept``.

    Two documents are linked when 100 * |shared shingles| >= ``percent`` * |all
    their shingles|; ``component_id`` is the smallest document id reachable over
    links, and the document that bears it is ``kept``.  Letter case counts only
    outside A-Z.  A text of fewer words than a shingle is one shingle; null,
    empty and blank texts have none and are linked with nothing.  ``docs`` needs
    a unique, non-null ``doc_id`` and ``text``; other columns are ignored.
    """
    shared_root(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    bands = math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** BAND_ROWS))
    profiles = docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInPandas(
        _profiles(shingle_words, bands),
        "doc_id long, n_shingles long, f1 long, f2 long, bands array<long>",
    ).checkpoint()

    same = ["f1", "f2", "n_shingles"]
    classes = profiles.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("id"))
    firsts = profiles.join(classes.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
    places = firsts.select(F.explode("bands").alias("bucket"), F.col("doc_id").alias("a"))
    buckets = places.groupBy("bucket").agg(F.min("a").alias("b"), F.count("*").alias("n")).where("n > 1")
    members = places.join(buckets, "bucket").checkpoint()

    pairs = members.where("a <> b").select("a", "b").distinct().checkpoint()
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = (
        docs.select(F.col("doc_id").alias("id"), F.col("text").cast("binary").alias("text"))
        .join(wanted, "id", "left_semi").mapInPandas(_sets(shingle_words), "id long, shingles binary").checkpoint()
    )
    links = _verified(sets, pairs, percent).checkpoint()
    found = connected_components(links)
    more = _links_across(members, sets, found, percent).checkpoint()
    if not more.isEmpty():
        found = connected_components(links.unionByName(more))

    classes = classes.join(found, "id", "left").select(*same, F.coalesce("component_id", "id").alias("component_id"))
    return (
        profiles.select("doc_id", *same).join(classes, same, "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )
