"""Assign documents to shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table of prime size. The shards take
turns: each claims the first free slot in its order until the table is full. So every shard owns the
same number of slots, give or take one, and when the number of shards changes most slots keep their
owner. A document's hash picks a slot; the broadcast table names the shard in constant time, without a
shuffle.
"""

from __future__ import annotations

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A prime well above 100 times the usual number of shards; also the bound on the broadcast rows.
SLOTS = 65537


def slot_owners(shards: int, slots: int = SLOTS) -> list[int]:
    """The shard that owns each slot; ``slots`` must be a prime larger than ``shards``."""
    if not 0 < shards < slots:
        raise ValueError(f"{shards} shards don't fit a table of {slots} slots")
    digest = lambda shard, seed: xxhash.xxh64_intdigest(f"shard-{shard}", seed)
    place = [digest(s, 1) % slots for s in range(shards)]
    step = [digest(s, 2) % (slots - 1) + 1 for s in range(shards)]
    owners = [-1] * slots
    for turn in range(slots):
        shard = turn % shards
        while owners[place[shard]] >= 0:
            place[shard] = (place[shard] + step[shard]) % slots
        owners[place[shard]] = shard
    return owners


def slot_table(spark: SparkSession, shards: int, slots: int = SLOTS) -> DataFrame:
    return spark.createDataFrame(list(enumerate(slot_owners(shards, slots))), "_slot int, _shard int")


def sharded(docs: DataFrame, shards: int = 128, key: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """All rows and columns plus ``shard`` (0 to ``shards`` - 1).

    Rows with equal keys share a shard; a null key is a key like any other. A column that is already
    called ``shard`` is replaced.
    """
    slot = F.pmod(F.xxhash64(F.lit("slot"), docs[key].cast("string")), F.lit(slots)).cast("int")
    placed = docs.select(slot.alias("_slot"), F.struct(*[docs[c] for c in docs.columns if c != "shard"]).alias("_row"))
    return placed.join(F.broadcast(slot_table(docs.sparkSession, shards, slots)), "_slot").select(
        "_row.*", F.col("_shard").alias("shard"))
