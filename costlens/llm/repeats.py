"""Removal of passages that repeat across or within documents.

Every run of ``window`` consecutive words counts as a passage.  Its first
occurrence (smallest document, then smallest position) stays, and every word
covered by a later occurrence goes.

1. Each partition counts the occurrences of its windows' anchors in a count-min
   sketch.  A window's anchor is the smallest hash among the shorter n-grams it
   holds, so equal windows have equal anchors and only a fraction of all
   positions is counted.  Partition sketches are merged block by block.
2. Only windows whose anchor is estimated to occur twice or more are grouped
   exactly.  The sketch can only overestimate, so no repeat is lost; a full
   sketch costs shuffle, not correctness.

Within a task each repeated window is reduced to its first occurrence before
the shuffle, so a passage shared by a third of all documents sends one row per
task.

A document is told by its id and a mark made of its text.  A row delivered twice
is therefore one document, not a repeat of itself, and texts that share an id or
have none are cut each in its own places.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costlens.llm import text as T

ANCHOR = 8                # words per anchor n-gram (at most half a window is used for shorter windows)
CELL_BITS = 27            # counters per sketch row: 2**27 one-bit answers are 16 MB
BLOCK_BITS = 17
CHUNK_BYTES = 12_000_000  # text handled at once in a task
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_ROWS = (0xA24BAED4963EE407, 0x9FB21C651E98DF25)
_NO_ID = (1 << 63) - 1    # documents without an id come last


def _sliding(x: np.ndarray, width: int, best) -> np.ndarray:
    """``best`` (minimum or maximum) over every ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        x = best(x[:-step], x[step:])
        done += step
    return x


def _anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Each window's anchor, and the anchor n-grams that occur (one entry per position)."""
    size = min(ANCHOR, max(1, window // 2))
    grams = T.mix(T.ngram_hashes(words, size))
    width = window - size + 1
    least = _sliding(grams, width, np.minimum)
    padded = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
    return least, grams[_sliding(padded, width, np.maximum) == grams]


def _cells(hashes: np.ndarray, row: int) -> np.ndarray:
    return (T.mix(hashes, _ROWS[row]) >> np.uint64(64 - CELL_BITS)).astype(np.uint32)


def _partition_sketch(window: int):
    def sketch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in T.slices(frames, "text", CHUNK_BYTES):
            found = [np.empty(0, np.uint64)]
            for text in frame["text"]:
                words = T.spaced_words(text)
                if len(words) >= window:
                    found.append(_anchors(T.word_hashes(words), window)[1])
            hashes, out = np.concatenate(found), []
            for row in range(len(_ROWS)):
                cells, counts = np.unique(_cells(hashes, row), return_counts=True)
                blocks = cells >> np.uint32(BLOCK_BITS)
                packed = (cells & np.uint32((1 << BLOCK_BITS) - 1)) << np.uint32(1) | (counts > 1)
                starts = np.flatnonzero(np.diff(blocks, prepend=np.uint32(0xFFFFFFFF)))
                for start, end in zip(starts, [*starts[1:], len(cells)]):
                    out.append((row << 16 | int(blocks[start]), packed[start:end].astype("<u4").tobytes()))
            yield pd.DataFrame(out, columns=["block", "cells"])

    return sketch


def _merge_sketches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add partition sketches; rows stream by and only one small array per block is held."""
    once: dict[int, np.ndarray] = {}
    twice: dict[int, np.ndarray] = {}
    for frame in frames:
        for block, packed in zip(frame["block"], frame["cells"]):
            if block not in once:
                once[block], twice[block] = np.zeros(1 << BLOCK_BITS, bool), np.zeros(1 << BLOCK_BITS, bool)
            values = np.frombuffer(packed, "<u4")
            cells = values >> np.uint32(1)
            twice[block][cells] |= once[block][cells] | (values & np.uint32(1)).astype(bool)
            once[block][cells] = True
    for block, seen in twice.items():
        if seen.any():
            yield pd.DataFrame([(block, np.packbits(seen).tobytes())], columns=["block", "repeated"])


def repeated_cells(docs: DataFrame, window: int) -> np.ndarray:
    """The merged sketch as bits: which counters of each row reached two (fixed size, 32 MB)."""
    blocks = (
        docs.select(F.col("text").cast("binary").alias("text"))
        .mapInPandas(_partition_sketch(window), "block int, cells binary")
        .repartition("block")
        .mapInPandas(_merge_sketches, "block int, repeated binary")
    )
    bits = np.zeros((len(_ROWS), 1 << (CELL_BITS - 3)), np.uint8)
    size = 1 << (BLOCK_BITS - 3)
    for block, repeated in blocks.toLocalIterator():
        at = (block & 0xFFFF) * size
        bits[block >> 16, at:at + size] = np.frombuffer(repeated, np.uint8)
    return bits


def _identified(docs: DataFrame, *others: str) -> DataFrame:
    """``doc, mark, text`` and ``others``: ids without nulls, and what tells texts of one id apart."""
    mark = F.xxhash64(F.col("text").cast("binary"))
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc"),
        # Few texts share an id, so half of the hash does for them and keeps the shuffle small.
        F.when(F.col("doc_id").cast("long").isNull(), mark).otherwise(mark.bitwiseAND(F.lit(0xFFFFFFFF))).alias("mark"),
        F.col("text").cast("binary").alias("text"), *others)


def _runs(docs: np.ndarray, marks: np.ndarray, starts: np.ndarray, window: int) -> pd.DataFrame:
    """Covered word ranges of sorted window positions, adjoining ones joined."""
    new = np.ones(len(docs), bool)
    new[1:] = (docs[1:] != docs[:-1]) | (marks[1:] != marks[:-1]) | (starts[1:] > starts[:-1] + window)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(docs)) - 1
    return pd.DataFrame({"doc": docs[first], "mark": marks[first], "first": starts[first], "last": starts[last] + window})


def _suspects(window: int, sketch):
    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = sketch.value

        def repeated(hashes: np.ndarray) -> np.ndarray:
            out = np.ones(len(hashes), bool)
            for row in range(len(_ROWS)):
                cells = _cells(hashes, row)
                out &= (bits[row][cells >> np.uint32(3)] >> (7 - (cells & np.uint32(7))).astype(np.uint8) & 1).astype(bool)
            return out

        for frame in T.slices(frames, "text", CHUNK_BYTES):
            a, b, ids, marks, at = [], [], [], [], []
            for doc, mark, text in zip(frame["doc"], frame["mark"], frame["text"]):
                words = T.spaced_words(text)
                if len(words) < window:
                    continue
                hashes = T.word_hashes(words)
                keep = np.flatnonzero(repeated(_anchors(hashes, window)[0]))
                if len(keep):
                    a.append(T.ngram_hashes(hashes, window)[keep])
                    b.append(T.ngram_hashes(hashes, window, 0xC2B2AE3D27D4EB4F)[keep])
                    ids.append(np.full(len(keep), doc, np.int64))
                    marks.append(np.full(len(keep), mark, np.int64))
                    at.append(keep)
            if not a:
                continue
            a, b, ids, marks, at = map(np.concatenate, (a, b, ids, marks, at))
            order = np.lexsort((at, marks, ids, b, a))
            a, b, ids, marks, at = a[order], b[order], ids[order], marks[order], at[order]
            del order
            new = np.ones(len(a), bool)
            new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
            firsts = np.flatnonzero(new)
            for part in np.array_split(firsts, len(firsts) // 200_000 + 1):
                yield pd.DataFrame({"a": T.signed(a[part]), "b": T.signed(b[part]), "doc": ids[part], "mark": marks[part],
                                    "first": at[part], "last": 0})
            del a, b
            first = firsts[np.cumsum(new) - 1]
            later = (ids != ids[first]) | (marks != marks[first]) | (at != at[first])
            if not later.any():
                continue
            ids, marks, at = ids[later], marks[later], at[later]
            order = np.lexsort((at, marks, ids))
            runs = _runs(ids[order], marks[order], at[order], window)
            yield runs.assign(a=runs["doc"], b=runs["first"])[["a", "b", "doc", "mark", "first", "last"]]

    return find


def repeated_ranges(spark: SparkSession, docs: DataFrame, window: int = 20) -> DataFrame:
    """Word ranges covered by later occurrences: ``doc, mark, ranges`` (array of ``first, last``; last exclusive).

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Texts of
    fewer than ``window`` words have no ranges.
    """
    sketch = spark.sparkContext.broadcast(repeated_cells(docs, window))
    suspects = _identified(docs).mapInPandas(
        _suspects(window, sketch), "a long, b long, doc long, mark long, first int, last int")
    # One row per task and passage at most; a run already known to repeat carries its end in "last".
    # Equal places share a rank, so a row delivered twice does not come after itself.
    place = F.rank().over(Window.partitionBy("a", "b", F.col("last") > 0).orderBy("doc", "mark", "first"))
    return (
        suspects.withColumn("place", place)
        .where("last > 0 or place > 1")
        .groupBy("doc", "mark")
        .agg(F.collect_list(F.struct("first", F.when(F.col("last") > 0, F.col("last"))
                                     .otherwise(F.col("first") + window).alias("last"))).alias("ranges"))
    )


def _kept(n_words: int, ranges) -> np.ndarray:
    """Which words lie outside all ranges."""
    change = np.zeros(n_words + 1, np.int32)
    spans = np.array([(r["first"], r["last"]) for r in ranges], np.int64)
    np.add.at(change, spans[:, 0], 1)
    np.add.at(change, spans[:, 1], -1)
    return np.cumsum(change[:-1]) == 0


def _cut(text: bytes, kept: np.ndarray) -> bytes:
    """The text of every run of kept words as it stands, runs parted by a line break."""
    places = [m.span() for m in _WORD.finditer(text)]
    edges = np.flatnonzero(np.diff(np.concatenate([[0], kept.astype(np.int8), [0]])))
    return b"\n".join(text[places[first][0]:places[last - 1][1]] for first, last in zip(edges[::2], edges[1::2]))


def _strip(with_text: bool, others: list[str]):
    def strip(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in T.slices(frames, "text", CHUNK_BYTES):
            rows = []
            for text, ranges in zip(frame["text"], frame["ranges"]):
                left = words = T.spaced_words(text)
                rest = text
                if ranges is not None and len(ranges):
                    kept = _kept(len(words), ranges)
                    left = list(compress(words, kept))
                    rest = _cut(text, kept) if with_text else None
                rows.append((len(words), len(words) - len(left), hashlib.sha256(b" ".join(left)).hexdigest(), rest if with_text else None))
            out = pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_sha256", "kept_text"])
            out = pd.concat([frame[["doc", "named"]], out, frame[others]], axis=1)
            yield out if with_text else out.drop(columns="kept_text")

    return strip


def remove_repeats(spark: SparkSession, docs: DataFrame, window: int = 20, with_text: bool = True,
                   others: tuple[str, ...] = ()) -> DataFrame:
    """Each document with its repeated passages cut out.

    Returns ``doc_id, n_words, n_removed, kept_sha256`` (hash of the kept words
    joined by one space) and, unless ``with_text`` is false, ``kept_text``: what
    is left, with its white space, and a line break wherever a passage was cut
    out.  ``others`` names string columns of ``docs`` to return as they are.

    Of several rows with the same ``doc_id`` and text one is returned.  Documents
    with a null ``doc_id`` come after all others.  A null text counts as no words
    and stays null; an empty table gives an empty result.
    """
    ranges = repeated_ranges(spark, docs, window)
    texts = _identified(docs, F.col("doc_id").cast("long").isNotNull().alias("named"), *others)
    # Row numbers pick one of equal rows without sorting the texts again after the join.
    row = F.min("row").over(Window.partitionBy("doc", "mark"))
    joined = (
        texts.withColumn("row", F.monotonically_increasing_id()).join(ranges, ["doc", "mark"], "left")
        .withColumn("least", row).where("row = least").drop("row", "least", "mark")
    )
    schema = "doc long, named boolean, n_words long, n_removed long, kept_sha256 string" + ", kept_text binary" * with_text
    left = joined.mapInPandas(_strip(with_text, list(others)), schema + "".join(f", `{name}` string" for name in others))
    return left.select(
        F.when(F.col("named"), F.col("doc")).alias("doc_id"), "n_words", "n_removed", "kept_sha256",
        *[F.col("kept_text").cast("string").alias("kept_text")] * with_text, *others)
