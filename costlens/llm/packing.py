"""Packing of tokenized documents into training sequences with minimum bin slack.

Every document gives as many full sequences as its length allows, and one rest.
Rests are packed a few thousand at a time, inside the task that tokenized them:
the longest one opens a sequence, and a subset-sum search over the multiset of
remaining lengths, held as the bits of one integer, picks the rests that fill it
closest to capacity.  What still gapes is filled by cutting a rest, so only the
last sequence of a task is short; it is cut at powers of two, which need no
padding.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.llm import text as T
from costlens.llm.tokens import ByteLevelEncoder

POOL = 4_000             # rests packed together
CHUNK_BYTES = 4_000_000


def closest_fill(lengths: dict[int, int], room: int) -> list[int]:
    """The lengths, from a multiset ``{length: count}``, whose sum is the largest one up to ``room``."""
    every = (1 << (room + 1)) - 1
    sums, steps = 1, []
    for length in sorted((n for n in lengths if n <= room), reverse=True):
        left, take = min(lengths[length], room // length), 1
        while left and not sums >> room & 1:
            take = min(take, left)      # 1, 2, 4 ... copies at once reach every count
            steps.append((length, take, sums))
            sums |= sums << (length * take) & every
            left -= take
            take *= 2
        if sums >> room & 1:
            break
    total, chosen = sums.bit_length() - 1, []
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen += [length] * take
            total -= length * take
    return chosen


def pack_rests(rests: list[tuple], capacity: int) -> Iterator[list[tuple]]:
    """Sequences of pieces ``(document, start, ids)`` holding every id of ``rests`` once, without padding."""
    by_length = defaultdict(list)
    for rest in rests:
        if rest[2]:
            by_length[len(rest[2]) // 4].append(rest)
    counts = {n: len(pieces) for n, pieces in by_length.items()}

    def take(length: int) -> tuple:
        counts[length] -= 1
        if not counts[length]:
            del counts[length]
        return by_length[length].pop()

    while counts:
        sequence = [take(max(counts))]
        room = capacity - len(sequence[0][2]) // 4
        for length in closest_fill(counts, room) if room else ():
            sequence.append(take(length))
            room -= length
        if room and counts:     # nothing fits exactly: cut the longest rest
            doc, start, ids = take(max(counts))
            sequence.append((doc, start, ids[:4 * room]))
            rest = (doc, start + room, ids[4 * room:])
            by_length[len(rest[2]) // 4].append(rest)
            counts[len(rest[2]) // 4] = counts.get(len(rest[2]) // 4, 0) + 1
            room = 0
        if not room:
            yield sequence
            continue
        left = capacity - room   # the last one: part it at powers of two
        while left:
            size = 1 << (left.bit_length() - 1)
            left -= size
            part = []
            while size:
                doc, start, ids = sequence.pop()
                cut = min(size, len(ids) // 4)
                part.append((doc, start, ids[:4 * cut]))
                size -= cut
                if len(ids) > 4 * cut:
                    sequence.append((doc, start + cut, ids[4 * cut:]))
            yield part


def _pack(tokenizer, end: bytes, capacity: int, with_ids: bool):
    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = ByteLevelEncoder.of(tokenizer.value)
        number = TaskContext.get().partitionId() << 33
        pool, rows = [], []

        def place(sequence: list[tuple]) -> None:
            nonlocal number
            offset = 0
            for doc, start, ids in sequence:
                length = len(ids) // 4
                rows.append((doc[0], start, length, zlib.crc32(ids), doc[1], number, offset, ids if with_ids else None))
                offset += length
            number += 1

        def drain() -> pd.DataFrame:
            out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"])
            rows.clear()
            return out if with_ids else out.drop(columns="ids")

        for frame in T.slices(frames, "text", CHUNK_BYTES):
            for doc_id, ids in zip(frame["doc_id"], encoder.encode_batch(frame["text"].tolist())):
                ids += end
                count = len(ids) // 4
                doc = (doc_id, count)
                full = count // capacity * capacity
                for start in range(0, full, capacity):
                    place([(doc, start, ids[4 * start:4 * (start + capacity)])])
                pool.append((doc, full, ids[4 * full:]))
            if len(pool) >= POOL:
                for sequence in pack_rests(pool[:POOL], capacity):
                    place(sequence)
                del pool[:POOL]
            yield drain()
        for sequence in pack_rests(pool, capacity):
            place(sequence)
        yield drain()

    return pack


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = 1024,
                   with_ids: bool = True) -> DataFrame:
    """Cut and pack all documents (``doc_id``, ``text``) into sequences of at most ``capacity`` ids.

    ``tokenizer`` is the content of a byte-level ``tokenizers`` file; each document ends in
    ``end_id``.  Returns one row per piece: ``doc_id, start`` (ids of its
    document before it), ``length, ids_crc32, doc_tokens, sequence_id, offset``
    (its place in the sequence) and, if asked for, ``ids`` (little-endian
    unsigned 32-bit).  Null and empty texts are the end id alone.
    Rows with a repeated or null ``doc_id`` are packed like all others.
    """
    schema = "doc_id string, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    shared = spark.sparkContext.broadcast(tokenizer)
    # Ids travel as text: beside a null, numbers would become inexact.
    pieces = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.make_valid_utf8("text").alias("text")).mapInPandas(
        _pack(shared, end_id.to_bytes(4, "little"), capacity, with_ids), schema + (", ids binary" if with_ids else ""))
    return pieces.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))
