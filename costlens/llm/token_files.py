"""Token files: each shard of token ids as one compressed wavelet matrix.

A wavelet matrix stores the highest bit of all ids, reorders the ids by that bit,
stores the next bit, and so on.  Counting set bits before a place then answers
which id stands at a position, how often an id occurs before it, and where its
n-th occurrence is, without unpacking the file.

A shard is self-contained bytes: a header and one compressed frame for the
document lengths and for every bit-plane.  Spark writes the shards, so they land
in any file system, and a repeated task replaces what a lost one wrote.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costlens.llm import text as T
from costlens.llm.tokens import fastest_encoder

MAGIC = b"WVM1"
SHARD_TOKENS = 4_000_000     # tokens per shard, or one longer document
CHUNK_BYTES = 4_000_000
BLOCK = 1 << 15              # ids reordered at a time, so that they stay in the processor's cache
NO_ID = -(1 << 63)           # stands for a missing document id in a file


class WaveletMatrix:
    """Token ids as bit-planes with rank and select."""

    def __init__(self, size: int, planes: list[np.ndarray]):
        self.size, self.planes = size, planes          # packed bits, highest plane first

    @classmethod
    def build(cls, ids: np.ndarray) -> "WaveletMatrix":
        bits = max(1, int(ids.max()).bit_length()) if len(ids) else 1
        ids, planes = ids.astype(np.uint16 if bits <= 16 else np.uint32), []
        for bit in range(bits - 1, -1, -1):
            plane, below, zeros, above = np.empty(-(-len(ids) // 8), np.uint8), np.empty_like(ids), 0, []
            for start in range(0, len(ids), BLOCK):
                part = ids[start:start + BLOCK]
                ones = part & ids.dtype.type(1 << bit) != 0
                plane[start // 8:(start + BLOCK) // 8] = np.packbits(ones)
                low = part.take(np.flatnonzero(~ones))
                below[zeros:zeros + len(low)] = low
                zeros += len(low)
                above.append(part.take(np.flatnonzero(ones)))
            if above:
                np.concatenate(above, out=below[zeros:])
            planes.append(plane)
            ids = below
        return cls(size=len(ids), planes=planes)

    @cached_property
    def _ranks(self) -> list[np.ndarray]:
        """Set bits before each byte of each plane."""
        return [np.concatenate([[0], np.cumsum(np.bitwise_count(p), dtype=np.int64)]) for p in self.planes]

    def _ones(self, level: int, place: int) -> int:
        byte, rest = divmod(place, 8)
        partial = int(self.planes[level][byte]) >> (8 - rest) if rest else 0
        return int(self._ranks[level][byte]) + partial.bit_count()

    def _zeros_total(self, level: int) -> int:
        return self.size - int(self._ranks[level][-1])

    def __getitem__(self, place: int) -> int:
        """The id at a position."""
        if not 0 <= place < self.size:
            raise IndexError(place)
        value = 0
        for level in range(len(self.planes)):
            one = int(self.planes[level][place >> 3]) >> (7 - (place & 7)) & 1
            ones = self._ones(level, place)
            place = self._zeros_total(level) + ones if one else place - ones
            value = value << 1 | one
        return value

    def _span(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of an id before ``end`` lie after the last plane."""
        if token >> len(self.planes):
            return 0, 0
        start = 0
        for level in range(len(self.planes)):
            low, high = self._ones(level, start), self._ones(level, end)
            if token >> (len(self.planes) - 1 - level) & 1:
                start, end = self._zeros_total(level) + low, self._zeros_total(level) + high
            else:
                start, end = start - low, end - high
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of an id before position ``end`` (by default in all)."""
        start, stop = self._span(token, self.size if end is None else end)
        return stop - start

    def select(self, token: int, n: int) -> int:
        """The position of the n-th occurrence of an id, from 0."""
        start, stop = self._span(token, self.size)
        if not 0 <= n < stop - start:
            raise IndexError(n)
        place = start + n
        for level in range(len(self.planes) - 1, -1, -1):
            zeros = self._zeros_total(level)
            one = place >= zeros
            wanted = place - zeros if one else place
            before = self._ranks[level] if one else np.arange(len(self._ranks[level])) * 8 - self._ranks[level]
            byte = int(np.searchsorted(before, wanted, "right")) - 1
            bits = np.flatnonzero(np.unpackbits(self.planes[level][byte:byte + 1]) == one)
            place = byte * 8 + int(bits[wanted - int(before[byte])])
        return place

    def decode(self) -> np.ndarray:
        """All ids in order."""
        ids = np.zeros(self.size, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level in range(len(self.planes) - 1, -1, -1):
            zero, one, above = 0, self.size - int(np.bitwise_count(self.planes[level]).sum(dtype=np.int64)), np.empty_like(ids)
            value = ids.dtype.type(1 << (len(self.planes) - 1 - level))
            for start in range(0, self.size, BLOCK):
                part = above[start:start + BLOCK]
                ones = np.unpackbits(self.planes[level][start // 8:(start + BLOCK) // 8], count=len(part)).view(bool)
                high = np.flatnonzero(ones)
                part[np.flatnonzero(~ones)] = ids[zero:zero + len(part) - len(high)]
                part[high] = ids[one:one + len(high)] | value
                zero, one = zero + len(part) - len(high), one + len(high)
            ids = above
        return ids.astype(np.uint32)


def write_shard(doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """One self-contained token file."""
    matrix, pack = WaveletMatrix.build(ids), zstandard.ZstdCompressor(level=1).compress
    frames = [pack(doc_ids.astype("<i8").tobytes()), pack(lengths.astype("<i8").tobytes()), *(pack(p.tobytes()) for p in matrix.planes)]
    return MAGIC + struct.pack("<QI", matrix.size, len(frames)) + struct.pack(f"<{len(frames)}Q", *map(len, frames)) + b"".join(frames)


def read_shard(content: bytes) -> tuple[np.ndarray, np.ndarray, WaveletMatrix]:
    """Document ids, their token counts and the tokens of one token file."""
    if content[:4] != MAGIC:
        raise ValueError("not a token file")
    size, count = struct.unpack_from("<QI", content, 4)
    sizes = struct.unpack_from(f"<{count}Q", content, 16)
    at, frames, unpack = 16 + 8 * count, [], zstandard.ZstdDecompressor().decompress
    for length in sizes:
        frames.append(unpack(content[at:at + length]))
        at += length
    return (np.frombuffer(frames[0], "<i8"), np.frombuffer(frames[1], "<i8"),
            WaveletMatrix(size, [np.frombuffer(f, np.uint8) for f in frames[2:]]))


def _shards(encoders: type, tokenizer, end: bytes):
    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, docs, held, size = encoders.of(tokenizer.value), [], [], 0
        number = TaskContext.get().partitionId() << 32       # shards ascend with the documents

        def shard() -> pd.DataFrame:
            nonlocal number
            number += 1
            lengths = np.array([len(h) // 4 for h in held], np.int64)
            content = write_shard(np.array(docs, np.int64), lengths, np.frombuffer(b"".join(held), "<u4"))
            return pd.DataFrame({"shard": [number], "n_tokens": [int(lengths.sum())], "content": [content]})

        for frame in T.slices(frames, "text", CHUNK_BYTES):
            for doc_id, ids in zip(frame["doc_id"], encoder.encode_batch(frame["text"].tolist())):
                docs.append(doc_id)
                held.append(ids + end)
                size += len(held[-1]) // 4
                if size >= SHARD_TOKENS:
                    yield shard()
                    docs, held, size = [], [], 0
        if docs:
            yield shard()

    return write


def write_token_files(spark: SparkSession, docs: DataFrame, tokenizer: str, path: str, end_id: int = 1) -> None:
    """Tokenize all documents (``doc_id``, ``text``) in ascending id order and write their shards to ``path``.

    Each document ends in ``end_id``; null and empty texts are that id alone.
    Rows without ``doc_id`` come first.  Repeated ids are separate documents.
    """
    shared = spark.sparkContext.broadcast(tokenizer)
    ordered = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text").repartitionByRange(
        "doc_id").sortWithinPartitions("doc_id").withColumn("text", F.make_valid_utf8("text"))
    # The shards are compressed already.
    ordered.mapInPandas(_shards(fastest_encoder(tokenizer), shared, end_id.to_bytes(4, "little")), "shard long, n_tokens long, content binary").write.option(
        "compression", "uncompressed").parquet(path)


def _documents(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for shard, content in zip(frame["shard"], frame["content"]):
            docs, lengths, matrix = read_shard(content)
            raw, ends = memoryview(matrix.decode().tobytes()), np.cumsum(lengths)
            yield pd.DataFrame({
                "shard": shard, "doc_id": docs, "before": ends - lengths, "n_tokens": lengths,
                "ids_crc32": [zlib.crc32(raw[4 * (e - n):4 * e]) for e, n in zip(ends.tolist(), lengths.tolist())],
            })


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents found in token files: ``doc_id, start`` (ids before it in all files), ``n_tokens, ids_crc32``."""
    files = spark.read.parquet(path)
    # One small row per shard, so a single window orders them all.
    starts = files.select("shard", (F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")).alias("at"))
    docs = files.select("shard", "content").mapInPandas(
        _documents, "shard long, doc_id long, before long, n_tokens long, ids_crc32 long")
    return docs.join(starts, "shard").select(F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), (F.col("at") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
