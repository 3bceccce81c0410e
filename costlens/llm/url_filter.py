"""Verdicts on page addresses from a list of allowed and blocked hosts and folders.

A rule such as ``example.com/de/`` names a host and the beginning of a path.  It
fits every address on that host or a subdomain of it whose path begins so; of
several fitting rules the longest decides.

A blocked Bloom filter of all listed rules, each key in one 64-bit block, tells
in place which rules an address may match.  Only those possible hits are joined
with the list, which removes the false positives, so the filter's size affects
speed and never results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.llm.text import mix

KEYS_PER_BLOCK = 4               # 16 bits a key
MOST_BLOCKS = 1 << 22            # 32 MB, the most that is sent to the executors
BITS_PER_KEY = 5

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in small letters; empty if there is no ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _CAPITALS, _SMALL)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty if there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _places(keys: list[str], blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each key and the bits that it sets there."""
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(k.encode("utf-8", "surrogatepass")) for k in keys), np.uint64, len(keys))
    masks, bits = np.zeros(len(keys), np.uint64), mix(hashes)
    for _ in range(BITS_PER_KEY):
        masks |= np.uint64(1) << (bits & np.uint64(63))
        bits >>= np.uint64(6)
    return (hashes % np.uint64(blocks)).astype(np.int64), masks


def bloom_filter(listed: DataFrame, column: str) -> np.ndarray:
    """The filter of all values of ``column``: one 64-bit block per array element.

    Every task sets the bits of its own keys, and Spark combines the blocks.  At
    most ``MOST_BLOCKS`` blocks reach the driver, however long the list is.
    """
    wanted = max(1, listed.count() // KEYS_PER_BLOCK)
    blocks = min(MOST_BLOCKS, 1 << (wanted - 1).bit_length())

    def bits(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            block, mask = _places(frame["key"].tolist(), blocks)
            yield pd.DataFrame({"block": block, "mask": mask.view(np.int64)})

    found = (
        listed.select(F.col(column).alias("key")).where("key is not null").mapInPandas(bits, "block long, mask long")
        .groupBy("block").agg(F.bit_or("mask").alias("mask")).toPandas()
    )
    words = np.zeros(blocks, np.int64)
    words[found["block"].to_numpy(np.int64)] = found["mask"].to_numpy(np.int64)
    return words.view(np.uint64)


def _keys(host: str, path: str, lengths: list[int]) -> list[str]:
    """Every rule that could fit: the host and all domains above it, with each listed length of the path."""
    if not host:
        return []
    labels = host.split(".")
    starts = [path[:n] for n in lengths if n <= len(path)]
    return [".".join(labels[i:]) + start for i in range(len(labels)) for start in starts]


def judge_urls(spark: SparkSession, pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` holds ``rule`` (a host, then the beginning of a path, or nothing)
    and ``verdict``.  The longest fitting rule decides; an address that fits none
    gets ``otherwise`` and a null rule.  So do null and empty addresses and those
    without ``://``, whose host and path are empty.  Capital letters in a rule's
    host count as small ones.  Of rules listed twice with different verdicts the
    smallest verdict holds; null rules are ignored.  Repeated pages are judged one
    by one.  Existing columns with the names of the new ones are replaced.
    """
    host = F.translate(F.substring_index("rule", "/", 1), _CAPITALS, _SMALL)
    listed = rules.where("rule is not null").select(
        F.concat(host, F.expr("substring(rule, length(substring_index(rule, '/', 1)) + 1)")).alias("_rule"), "verdict",
    ).groupBy("_rule").agg(F.min("verdict").alias("_verdict"))
    words = spark.sparkContext.broadcast(bloom_filter(listed, "_rule"))
    # Distinct path lengths: at most as many as the longest address has characters.
    cut = F.length("_rule") - F.length(F.substring_index("_rule", "/", 1))
    lengths = sorted(r[0] for r in listed.select(cut).distinct().collect())

    @F.pandas_udf("array<string>")
    def possible(hosts: pd.Series, paths: pd.Series) -> pd.Series:
        keys = [_keys(h, p, lengths) for h, p in zip(hosts, paths)]
        flat = [k for own in keys for k in own]
        block, mask = _places(flat, len(words.value))
        hit = (words.value[block] & mask) == mask
        out, at = [], 0
        for own in keys:
            out.append([k for k, h in zip(own, hit[at:at + len(own)]) if h])
            at += len(own)
        return pd.Series(out, dtype=object)

    plain = pages.drop("host", "path", "rule", "verdict")
    probed = plain.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))}).withColumn(
        "_possible", possible("host", "path"))
    hits = probed.where(F.size("_possible") > 0)
    # Equal addresses are looked up once; a popular domain is joined as often as it has different addresses.
    longest = F.max(F.struct(F.length("_rule").alias("n"), F.col("_rule").alias("rule"), F.col("_verdict").alias("verdict")))
    decided = (
        hits.select("host", "path", F.explode("_possible").alias("_rule")).distinct()
        .join(listed, "_rule").groupBy("host", "path").agg(longest.alias("_best"))
    )
    judged = hits.join(decided, ["host", "path"], "left").select(
        *plain.columns, "host", "path", F.col("_best.rule").alias("rule"),
        F.coalesce("_best.verdict", F.lit(otherwise)).alias("verdict"))
    passed = probed.where(F.size("_possible") == 0).select(
        *plain.columns, "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(otherwise).alias("verdict"))
    return judged.unionByName(passed)
