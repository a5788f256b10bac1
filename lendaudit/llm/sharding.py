"""Stable sharding by a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table of prime
size.  The shards take turns, each claiming its most preferred free slot, until
the table is full.  All shards thus hold nearly equally many slots, and when a shard is
added or removed, few keys outside it move.  A row's shard is read from the slot
that its key hashes to, through a broadcast of the table, which has a fixed size.

Rows with equal keys share a shard; so do all with a null key.  Where single
keys hold very many rows, give more key columns to spread them.  Input columns
stay as they are; where one has the name of a new column, the new one gets ``_`` at its end.
"""

from __future__ import annotations

from zlib import crc32

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A prime; at 64 shards, each gets about 1024 slots.
SLOTS = 65_537


def lookup_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """For each slot, the number of the shard that claimed it; ``slots`` must be prime."""
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError("shard names must be distinct, and no more than the slots")
    place = [crc32(f"start {name}".encode()) % slots for name in shards]
    step = [crc32(f"step {name}".encode()) % (slots - 1) + 1 for name in shards]
    table, free = [-1] * slots, slots
    while True:
        for shard in range(len(shards)):
            while table[place[shard]] >= 0:
                place[shard] = (place[shard] + step[shard]) % slots
            table[place[shard]] = shard
            free -= 1
            if not free:
                return table


def place(rows: DataFrame, keys: list[str], shards: list[str], slot: str = "slot", shard: str = "shard", slots: int = SLOTS) -> DataFrame:
    """``rows`` with two more columns: the ``slot`` of their keys and the name of the ``shard`` that holds it."""
    table = rows.sparkSession.createDataFrame(
        [(i, shards[s]) for i, s in enumerate(lookup_table(shards, slots))], "s long, name string")
    taken = {c.lower() for c in rows.columns}
    while slot.lower() in taken:
        slot += "_"
    while shard.lower() in taken:
        shard += "_"
    return (rows.select(F.struct("*").alias("row"), F.pmod(F.xxhash64(*[F.col(f"`{k}`") for k in keys]), F.lit(slots)).alias("s"))
            .join(F.broadcast(table), "s")
            .select(*[F.col("row").getField(c).alias(c) for c in rows.columns], F.col("s").alias(slot), F.col("name").alias(shard)))
