"""Placement of rows on shards through a permutation-filled lookup table.

Every shard prefers the slots of a prime-sized table in its own order, a permutation that
follows from its name. The shards take turns, each claiming the next free slot it prefers,
until all slots are taken. Shards then own almost equally many slots, and a shard that
joins or leaves changes the owner of few others. A row is placed by hashing its key to a
slot, one lookup whatever the number of shards.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLOTS = 65_537  # prime, and a few hundred times the usual number of shards


def claim_slots(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """Owner of every slot, as a position in ``shards``.

    ``slots`` must be prime, so that any step reaches every slot, and at least the number
    of shards. Names must differ. Their order does not matter for who owns what.
    """
    if not shards or len(set(shards)) != len(shards) or len(shards) > slots:
        raise ValueError("shards must be distinct names, at least one and no more than slots")
    if slots < 2 or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError("slots must be prime")
    turns = sorted(range(len(shards)), key=lambda i: shards[i])
    at = [zlib.crc32(f"start/{name}".encode()) % slots for name in shards]
    step = [zlib.crc32(f"step/{name}".encode()) % (slots - 1) + 1 for name in shards]
    owner, free = [-1] * slots, slots
    while free:
        for shard in turns[:free]:
            while owner[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % slots
            owner[at[shard]] = shard
            free -= 1
    return owner


def slot_table(spark: SparkSession, shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """``(slot, shard)``: the lookup table as a DataFrame of ``slots`` rows."""
    names = F.array(*[F.lit(name) for name in shards])
    owners = F.split(F.lit(",".join(map(str, claim_slots(shards, slots)))), ",")
    return spark.range(1).select(F.posexplode(owners).alias("slot", "owner")).select(
        "slot", F.get(names, F.col("owner").cast("int")).alias("shard")
    )


def place(rows: DataFrame, shards: Sequence[str], key_col: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """``(key, slot, shard)``: the shard of every row, by its key.

    Rows with equal keys go to the same shard; null keys count as equal. The lookup table
    has ``slots`` rows, so it is broadcast and no row is shuffled.
    """
    keyed = rows.select(
        F.col(key_col), F.pmod(F.xxhash64(F.col(key_col).cast("string")), F.lit(slots)).cast("int").alias("slot")
    )
    return keyed.join(F.broadcast(slot_table(rows.sparkSession, shards, slots)), "slot").select(key_col, "slot", "shard")
