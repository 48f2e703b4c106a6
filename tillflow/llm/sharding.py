"""Placement of rows on shards through a permutation-filled lookup table.

Every shard has its own preference order over the slots of a prime-sized
table.  The shards take turns claiming their most preferred free slot, so
each owns an equal share, and removing a shard moves few rows between the
others.  A row is placed by hashing its key to a slot: one lookup in a
broadcast table whose size is fixed by the parameter, not by the data.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Slots of the lookup table; a prime at least a hundred times the number of shards keeps shares within 1 %.
SLOTS = 65_537


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n ** 0.5) + 1))


def lookup_table(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """Index of the owning shard for each slot."""
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shards must be distinct names, at least one")
    if not _is_prime(slots) or slots < len(shards):
        raise ValueError("slots must be a prime no smaller than the number of shards")
    position, step = [], []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        position.append(int.from_bytes(digest[:8], "big") % slots)
        step.append(int.from_bytes(digest[8:16], "big") % (slots - 1) + 1)
    owner = [-1] * slots
    for turn in range(slots):
        k = turn % len(shards)
        while owner[position[k]] >= 0:
            position[k] = (position[k] + step[k]) % slots
        owner[position[k]] = k
    return owner


def assign_shards(rows: DataFrame, shards: Sequence[str], key: str = "doc_id", instead: str = "text",
                  slots: int = SLOTS) -> DataFrame:
    """``rows`` with columns ``slot`` and ``shard`` added (replacing any of these names).

    Equal keys share a shard.  Rows without a key are spread by the column ``instead``, so they don't all land
    on one shard; with that null too they share one slot.  Repeated rows are each placed.
    """
    table = rows.sparkSession.createDataFrame(
        [(slot, shards[k]) for slot, k in enumerate(lookup_table(shards, slots))], "slot int, shard string")
    hashed = F.xxhash64(F.col(key), F.when(F.col(key).isNull(), F.col(instead)))
    placed = rows.drop("shard").withColumn("slot", F.pmod(hashed, F.lit(slots)).cast("int"))
    return placed.join(F.broadcast(table), "slot").select(*placed.columns, "shard")


def write_shards(rows: DataFrame, path: str) -> None:
    """Writes placed rows as Parquet, one folder per shard; a large shard is written by many tasks."""
    rows.write.partitionBy("shard").parquet(path)
