"""Even and stable placement of rows on shards by a lookup table.

Each shard walks the slots of a table of prime size in an order of its own. The shards take
turns to claim the next free slot, so all get equally many, and a change of the shards moves
few slots. A row's key picks a slot, which names its shard.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Slots of the table; a prime, and at least a hundred times the number of shards.
SLOTS = 65537


def lookup_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """For each slot the index of its shard. Shards need distinct names; their order doesn't matter."""
    if not shards or len(set(shards)) < len(shards) or slots < len(shards) or any(slots % i == 0 for i in range(2, int(slots**0.5) + 1)):
        raise ValueError("distinct shards and a prime number of slots, no fewer than shards, are needed")
    walks = []
    for i in sorted(range(len(shards)), key=shards.__getitem__):
        digest = hashlib.sha256(shards[i].encode()).digest()
        walks.append([i, int.from_bytes(digest[:8], "big") % slots, int.from_bytes(digest[8:16], "big") % (slots - 1) + 1])
    table, free = [-1] * slots, slots
    while free:
        for walk in walks[:free]:
            i, slot, step = walk
            while table[slot] >= 0:
                slot = (slot + step) % slots
            table[slot], walk[1] = i, (slot + step) % slots
            free -= 1
    return table


def place(spark: SparkSession, rows: DataFrame, key: Column, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """Add the columns ``shard_slot`` and ``shard``, the name of each row's shard; they replace columns of these names.

    Equal keys share a shard; rows with a null key do, too. The table has ``slots`` rows
    whatever the size of the data, so it is broadcast.
    """
    table = spark.createDataFrame([(slot, shards[i]) for slot, i in enumerate(lookup_table(shards, slots))], "shard_slot int, shard string")
    others = [c for c in rows.columns if c.lower() not in ("shard", "shard_slot")]
    keyed = rows.select(*others, F.pmod(F.xxhash64(key), F.lit(slots)).cast("int").alias("shard_slot"))
    return keyed.join(F.broadcast(table), "shard_slot").select(*keyed.columns, "shard")
