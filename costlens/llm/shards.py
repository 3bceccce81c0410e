"""Constant-time placement of rows on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table of prime
size.  The shards take turns claiming their next free slot until the table is
full, so each gets an equal part and adding or removing a shard moves few slots.
Rows hash to a slot; the table is small, of fixed size, and broadcast.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SLOTS = 65_537  # a prime; at least a hundred times the number of shards keeps parts even


def fill_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """For each slot the number of the shard that claimed it.  ``slots`` must be prime."""
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shard names must be distinct, and at least one is needed")
    if len(shards) > slots:
        raise ValueError("more shards than slots")
    hashes = [int.from_bytes(hashlib.sha256(name.encode()).digest()[:16], "big") for name in shards]
    at = [h % slots for h in hashes]
    step = [(h >> 64) % (slots - 1) + 1 for h in hashes]
    table, free = [-1] * slots, slots
    while True:
        for shard in range(len(shards)):
            slot = at[shard]
            while table[slot] >= 0:
                slot = (slot + step[shard]) % slots
            table[slot] = shard
            at[shard] = (slot + step[shard]) % slots
            free -= 1
            if not free:
                return table


def lookup_table(spark: SparkSession, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """The filled table as ``slot, shard`` (shard names)."""
    numbers = F.split(F.lit(",".join(map(str, fill_table(shards, slots)))), ",")
    names = F.array(*map(F.lit, shards))
    return spark.range(1).select(F.posexplode(numbers).alias("slot", "number")).select(
        "slot", F.element_at(names, F.col("number").cast("int") + 1).alias("shard"))


def assign_shards(rows: DataFrame, table: DataFrame, *keys: str | Column, slots: int = SLOTS) -> DataFrame:
    """``rows`` with a column ``shard`` chosen by the hash of ``keys``; no row is shuffled.

    Equal keys share a shard, so choose keys that identify rows where one value
    could dominate.  Null keys hash like any other value.  An existing column
    ``shard`` is replaced.
    """
    found = table.select(F.col("slot").alias("_slot"), F.col("shard").alias("_shard"))
    return (
        rows.withColumn("_slot", F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int"))
        .join(F.broadcast(found), "_slot").withColumn("shard", F.col("_shard")).drop("_slot", "_shard")
    )
