"""Place rows on shards by a lookup table that changes little when shards come or go.

The table has a prime number of slots. Every shard has its own order of
preference over all slots, and the shards take turns claiming the first slot in
their order that is still free. So all get nearly equal numbers of slots, and
without one shard the others keep nearly all of theirs.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Slots of the table, a prime. Shares differ by about the number of shards over this.
SLOTS = 65_537
SHARDS = tuple(f"shard-{i:03d}" for i in range(64))


def claimed_slots(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """The position of the shard that owns each slot. ``slots`` must be prime and bounds the work."""
    if len(set(shards)) != len(shards) or not 0 < len(shards) <= slots:
        raise ValueError("shards need distinct names, one at least and no more than slots")
    seeds = [int.from_bytes(hashlib.blake2b(s.encode(), digest_size=16).digest()) for s in shards]
    # A step below a prime reaches every slot.
    wanted, step = [s % slots for s in seeds], [(s >> 64) % (slots - 1) + 1 for s in seeds]
    owner, free = [-1] * slots, slots
    while free:
        for shard in range(len(shards)):
            while owner[wanted[shard]] >= 0:
                wanted[shard] = (wanted[shard] + step[shard]) % slots
            owner[wanted[shard]] = shard
            free -= 1
            if not free:
                break
    return owner


def lookup_table(spark: SparkSession, shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """``(slot, shard)`` of every slot."""
    owners = F.from_json(F.lit(json.dumps(claimed_slots(shards, slots))), "array<int>")
    names = F.from_json(F.lit(json.dumps(list(shards))), "array<string>")
    table = spark.range(1).select(F.posexplode(owners).alias("slot", "owner"))
    return table.select(F.col("slot").cast("long").alias("slot"), F.element_at(names, F.col("owner") + 1).alias("shard"))


def place(rows: DataFrame, key: Column, shards: Sequence[str] = SHARDS, slots: int = SLOTS) -> DataFrame:
    """Add ``slot`` and ``shard`` to every row, by a hash of ``key``; existing columns of these names are replaced.

    Equal keys share a shard. The table is broadcast, so no row moves. Rows with
    a null key all go to one shard; give them another key to spread them.
    """
    slotted = rows.drop("shard").withColumn("slot", F.pmod(F.xxhash64(key), F.lit(slots)))
    return slotted.join(F.broadcast(lookup_table(rows.sparkSession, shards, slots)), "slot")


def place_documents(docs: DataFrame, shards: Sequence[str] = SHARDS, slots: int = SLOTS) -> DataFrame:
    """``(doc_id, slot, shard)`` of each row of ``docs(doc_id, text, ...)``; a row without an id goes by its text."""
    key = F.coalesce(F.col("doc_id").cast("string"), F.sha2("text", 256))
    return place(docs.select("doc_id", key.alias("_key")), F.col("_key"), shards, slots).select("doc_id", "slot", "shard")
