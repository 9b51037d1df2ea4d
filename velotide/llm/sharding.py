"""Stable placement of rows on shards through a permutation-filled lookup table.

Each shard has its own order of preference over the slots of a prime-sized
table. Shards take turns claiming their next free slot until the table is full,
so shares differ by at most one slot, and adding or removing a shard moves few
slots besides its own. A row's key hashes to a slot, which names its shard. Rows
with equal keys share a shard; null keys are placed by the hash of null.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 65_537  # prime; a hundred times the number of shards or more keeps shares even


def lookup_table(shards: Sequence[str], slots: int = SLOTS) -> np.ndarray:
    """The place in ``shards`` of the shard that owns each slot."""
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError("shards must be one or more different names, no more than there are slots")
    if slots < 2 or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError("the number of slots must be prime")
    offset = [xxhash.xxh64_intdigest(name, 1) % slots for name in shards]
    skip = [xxhash.xxh64_intdigest(name, 2) % (slots - 1) + 1 for name in shards]
    owner = np.full(slots, -1, np.int32)
    tried = [0] * len(shards)
    free = slots
    while free:
        for k in range(len(shards)):
            while owner[slot := (offset[k] + tried[k] * skip[k]) % slots] >= 0:
                tried[k] += 1
            owner[slot] = k
            free -= 1
            if not free:
                break
    return owner


def place(rows: DataFrame, keys: Sequence[str], shards: Sequence[str], slots: int = SLOTS,
          into: str = "shard") -> DataFrame:
    """The rows with the name of their shard in a new last column.

    A column of that name is replaced. The table is broadcast; its size is fixed
    by ``slots``.
    """
    owner = lookup_table(shards, slots)
    table = rows.sparkSession.createDataFrame(
        [(slot, shards[k]) for slot, k in enumerate(owner.tolist())], "__slot int, __shard string")
    kept = [F.col(f"`{name}`") for name in rows.columns if name.lower() != into.lower()]
    slot = F.pmod(F.xxhash64(*(F.col(key) for key in keys)), F.lit(slots)).cast("int")
    return (rows.withColumn("__slot", slot).join(F.broadcast(table), "__slot")
            .select(*kept, F.col("__shard").alias(into)))
