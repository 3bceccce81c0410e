"""Benchmark passages inside training documents, found through a positional inverted index.

The index is split by document: each row covers some megabytes of text and
holds, for every term, the positions where it stands.  A benchmark item is cut
into windows of consecutive words.  For each window the terms' position lists
are shifted by the term's place in the window and intersected, beginning with
the terms that are rarest in the whole corpus.  With ``slop`` above 0 a term may
stand that many words off its place, which gives proximity matches.

Documents never leave their index row.  Benchmark items travel to the index in
blocks of bounded size, so the benchmark may be of any size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.llm import text as T
from costlens.sources.storage_paths import shared_root

SHARD_BYTES = 8_000_000      # text per index row, or one longer document
BLOCK_BYTES = 4_000_000      # benchmark text searched for at once
GAP = 64                     # unused positions between documents, which no match may bridge
CANDIDATES = 2_000_000       # places checked at once
_MATCHES = "doc_id long, item int, first int, last int"


def _postings(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in T.slices(frames, "text", SHARD_BYTES):
        hashes = [T.word_hashes(T.plain_words(text)) for text in frame["text"]]
        sizes = np.array([len(h) for h in hashes], np.int64)
        firsts = np.cumsum([0, *(sizes[:-1] + GAP)])
        words = np.concatenate(hashes)
        positions = np.arange(len(words)) + np.repeat(np.arange(len(sizes)) * GAP, sizes)
        order = np.argsort(words, kind="stable")
        terms, counts = np.unique(words[order], return_counts=True)
        yield pd.DataFrame({
            "doc_ids": [frame["doc_id"].to_numpy(np.int64)], "n_words": [sizes], "firsts": [firsts],
            "terms": [terms.tobytes()], "counts": [counts.astype("<i4").tobytes()],
            "positions": [positions[order].astype("<i4").tobytes()],
        })


def build_index(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Store the token postings of all documents (``doc_id``, ``text``) in the shared checkpoint folder.

    Words are lower-cased runs of ASCII digits and letters and of all non-ASCII
    characters.  Null texts have no words.  Rows without ``doc_id`` are left out.
    """
    shared_root(spark)
    return docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")
    ).mapInPandas(
        _postings, "doc_ids array<long>, n_words array<long>, firsts array<long>, terms binary, counts binary, positions binary"
    ).checkpoint()


class Phrases:
    """Distinct windows of some items, as word hashes padded with zeros, and the items that hold each."""

    def __init__(self, texts: list[bytes | None], window: int):
        rows, owners = [np.zeros((0, window), np.uint64)], [np.zeros(0, np.int64)]
        for item, text in enumerate(texts):
            words = T.word_hashes(T.plain_words(text))
            if len(words):
                width = min(window, len(words))
                found = np.lib.stride_tricks.sliding_window_view(words, width)
                rows.append(np.pad(found, ((0, 0), (0, window - width))))
                owners.append(np.full(len(found), item))
        self.words, which = np.unique(np.concatenate(rows), axis=0, return_inverse=True)
        pairs = np.unique(np.stack([which.ravel(), np.concatenate(owners)], 1), axis=0)
        self.items = pairs[:, 1]
        self.item_start = np.searchsorted(pairs[:, 0], np.arange(len(self.words) + 1))
        self.length = (self.words != 0).sum(1)
        self.terms = np.unique(self.words[self.words != 0])
        self.order = np.zeros(self.words.shape, np.int64)

    def rarest_first(self, counts: np.ndarray) -> None:
        """Order each window's places by how often their terms occur in the corpus."""
        often = np.full(self.words.shape, np.iinfo(np.int64).max)
        real = self.words != 0
        often[real] = counts[np.searchsorted(self.terms, self.words[real])]
        self.order = np.argsort(often, axis=1, kind="stable")


def _count_terms(shared):
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wanted = shared.value
        total = np.zeros(len(wanted), np.int64)
        for frame in frames:
            for terms, counts in zip(frame["terms"], frame["counts"]):
                terms, counts = np.frombuffer(terms, np.uint64), np.frombuffer(counts, "<i4")
                if len(terms):
                    at = np.minimum(np.searchsorted(terms, wanted), len(terms) - 1)
                    total += np.where(terms[at] == wanted, counts[at], 0)
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"term": seen, "n": total[seen]})

    return count


def _places(phrases: Phrases, terms: np.ndarray, counts: np.ndarray, positions: np.ndarray, slop: int):
    """Windows and the index positions at which they begin, in bounded steps."""
    at = np.minimum(np.searchsorted(terms, phrases.words), len(terms) - 1)
    here = np.flatnonzero(((terms[at] == phrases.words) | (phrases.words == 0)).all(1))
    if not len(here):
        return
    lists = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
    keys = np.repeat(np.arange(len(terms)) << 32, counts) | positions
    places = phrases.order[here, 0]
    rare = at[here, places]
    ends = np.cumsum(counts[rare], dtype=np.int64)
    start = 0
    while start < len(here):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + CANDIDATES, "right")))
        size = counts[rare[start:end]]
        which = np.repeat(np.arange(start, end), size)
        inside = np.arange(len(which)) - np.repeat(np.cumsum(size) - size, size)
        begins = positions[lists[rare[which]] + inside].astype(np.int64) - places[which]
        for rank in range(1, phrases.words.shape[1]):
            place = phrases.order[here[which], rank]
            probe = (at[here[which], place] << 32) + begins + place
            found = np.searchsorted(keys, probe - slop)
            good = (found < len(keys)) & (keys[np.minimum(found, len(keys) - 1)] <= probe + slop)
            good |= rank >= phrases.length[here[which]]
            which, begins = which[good], begins[good]
            if not len(which):
                break
        yield here[which], begins
        start = end


def _search(shared, slop: int):
    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        phrases = shared.value
        for frame in frames:
            for row in frame.itertuples():
                terms = np.frombuffer(row.terms, np.uint64)
                if not len(terms):
                    continue
                counts, positions = np.frombuffer(row.counts, "<i4"), np.frombuffer(row.positions, "<i4")
                for which, begins in _places(phrases, terms, counts, positions, slop):
                    middle = begins + phrases.order[which, 0]   # surely inside the document
                    doc = np.searchsorted(row.firsts, middle, "right") - 1
                    first = np.maximum(begins - row.firsts[doc], 0)
                    last = np.minimum(begins - row.firsts[doc] + phrases.length[which], row.n_words[doc])
                    owners = phrases.item_start[which + 1] - phrases.item_start[which]
                    many = np.repeat(np.arange(len(which)), owners)
                    inside = np.arange(len(many)) - np.repeat(np.cumsum(owners) - owners, owners)
                    item = phrases.items[phrases.item_start[which[many]] + inside]
                    doc, first, last = doc[many], first[many], last[many]
                    order = np.lexsort((first, item, doc))
                    doc, item, first, last = doc[order], item[order], first[order], last[order]
                    new = np.ones(len(doc), bool)   # windows that touch or overlap become one range
                    new[1:] = (doc[1:] != doc[:-1]) | (item[1:] != item[:-1]) | (first[1:] > last[:-1])
                    head = np.flatnonzero(new)
                    tail = np.append(head[1:], len(doc))[:len(head)] - 1
                    yield pd.DataFrame({"doc_id": np.asarray(row.doc_ids)[doc[head]], "item": item[head],
                                        "first": first[head], "last": last[tail]})

    return search


def find_passages(spark: SparkSession, index: DataFrame, items: DataFrame, window: int = 10, slop: int = 0) -> DataFrame:
    """Where windows of ``items`` (``item_id``, ``text``) occur: ``doc_id, item_id, first, last``.

    Each row is a range of words (from 0, ``last`` exclusive) covered by
    occurrences of one item's windows.  An item of fewer words than ``window``
    is one window; null texts and texts without words match nothing.
    """
    if slop < 0 or slop and window + 2 * slop > GAP:
        raise ValueError(f"slop must not be negative, and window + 2 * slop not above {GAP}")
    items = items.where("text is not null").select(
        "item_id", F.col("text").cast("binary").alias("text"), F.sha2(F.col("text").cast("binary"), 256).alias("key"))
    # Each text is searched for once, however many items repeat it.
    texts = items.select("key", "text").dropDuplicates(["key"])
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks, found = -(-size // BLOCK_BYTES), []
    for block in range(blocks):
        rows = texts.where(F.pmod(F.xxhash64("key"), F.lit(blocks)) == block).collect()
        phrases = Phrases([bytes(r["text"]) for r in rows], window)
        counts = np.zeros(len(phrases.terms), np.int64)
        terms = spark.sparkContext.broadcast(phrases.terms)
        for term, n in (index.select("terms", "counts").mapInPandas(_count_terms(terms), "term int, n long")
                        .groupBy("term").agg(F.sum("n")).toLocalIterator()):
            counts[term] = n
        phrases.rarest_first(counts)
        keys = spark.createDataFrame([(i, r["key"]) for i, r in enumerate(rows)], "item int, key string")
        matches = index.mapInPandas(_search(spark.sparkContext.broadcast(phrases), slop), _MATCHES)
        found.append(matches.join(F.broadcast(keys), "item").select("doc_id", "key", "first", "last"))
    if not found:
        return spark.createDataFrame([], "doc_id long, item_id string, first int, last int")
    return reduce(DataFrame.unionByName, found).join(items.select("item_id", "key"), "key").select("doc_id", "item_id", "first", "last")


def contamination(spark: SparkSession, docs: DataFrame, items: DataFrame, window: int = 10, slop: int = 0) -> DataFrame:
    """Per document, the words inside any benchmark window and the items they come from.

    Returns ``doc_id, n_words, n_hit, item_ids`` (distinct, sorted as strings).
    A document without matches has 0 hits and no items.  Rows without ``doc_id``
    are searched too; of rows that share an id each counts the hits of all.
    """
    nameless = docs.where("doc_id is null")
    if not nameless.isEmpty():
        keyed = nameless.select(T.document_key().alias("doc_id"), "text")
        found = contamination(spark, keyed, items, window, slop).withColumn("doc_id", F.lit(None).cast("long"))
        return contamination(spark, docs.where("doc_id is not null"), items, window, slop).unionByName(found)
    index = build_index(spark, docs)
    passages = find_passages(spark, index, items, window, slop)
    covered = F.aggregate(
        F.array_sort(F.collect_list(F.struct("first", "last"))),
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("total")),
        lambda a, r: F.struct(
            F.greatest(a["end"], r["last"]).alias("end"),
            (a["total"] + F.greatest(F.lit(0), r["last"] - F.greatest(a["end"], r["first"]))).alias("total")),
        lambda a: a["total"],
    )
    hits = passages.groupBy("doc_id").agg(
        covered.alias("n_hit"), F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    words = index.select(F.explode(F.arrays_zip("doc_ids", "n_words")).alias("d")).select(
        F.col("d.doc_ids").alias("doc_id"), F.col("d.n_words").alias("n_words"))
    return words.join(hits, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))
