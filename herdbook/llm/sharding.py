"""Placement of documents on shards through a lookup table that the shards fill by their own preference orders.

Every shard has a permutation of the slots of a prime-sized table, derived from its name. Shards take turns claiming
the next free slot of their permutation until the table is full. Shares differ by at most one slot, and when a shard
is added or removed few documents move between the others. (Known as Maglev hashing.)
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdbook.llm.tables import fresh_name

#: Number of slots; a prime well above 100 times the number of shards. It bounds the table sent to executors.
SLOTS = 65537


def fill_slots(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """For every slot, the index of the shard that claimed it."""
    if not 0 < len(shards) <= slots or len(set(shards)) < len(shards):
        raise ValueError("shards must be distinct, at least one, and no more than the slots")
    if slots < 2 or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError("the number of slots must be a prime")
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    place = [int.from_bytes(d[:8], "big") % slots for d in digests]
    step = [int.from_bytes(d[8:16], "big") % (slots - 1) + 1 for d in digests]
    owner, free = [-1] * slots, slots
    while free:
        for shard in range(min(len(shards), free)):
            while owner[place[shard]] >= 0:
                place[shard] = (place[shard] + step[shard]) % slots
            owner[place[shard]] = shard
            free -= 1
    return owner


def slot_table(spark: SparkSession, shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """The filled table as ``(slot, shard)`` rows."""
    names = list(shards)
    return spark.createDataFrame(pd.DataFrame({"slot": range(slots), "shard": [names[i] for i in fill_slots(names, slots)]}),
                                 "slot long, shard string")


def assign_shards(docs: DataFrame, shards: Sequence[str], key: str = "doc_id", slots: int = SLOTS,
                  shard_column: str = "shard") -> DataFrame:
    """Add the shard of every document: its key's hash names a slot, the table names the shard.

    The table has ``slots`` rows whatever the corpus, so it is sent to every executor and no document is shuffled.
    Rows with equal keys, null included, go to the same shard. A column already named ``shard_column`` is replaced.
    """
    slot, shard = fresh_name("slot"), fresh_name("shard")
    table = slot_table(docs.sparkSession, shards, slots).toDF(slot, shard)
    placed = docs.withColumn(slot, F.pmod(F.xxhash64(F.col(key)), F.lit(slots))).join(F.broadcast(table), slot, "left")
    return placed.withColumn(shard_column, F.col(shard)).drop(slot, shard)
