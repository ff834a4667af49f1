"""Placement of documents on shards through a permutation-filled lookup table.

Every shard has its own preference order over the slots of a table of prime size. Shards take turns, each claiming
its most preferred free slot, until the table is full. All shards get equally many slots (one more or less), and
when a shard joins or leaves, nearly all other slots keep their owner.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intentlake.sources.tables import load

SLOTS = 65_537
SHARDS = tuple(f"shard-{i:03d}" for i in range(64))


def fill_slots(shards: tuple[str, ...], slots: int = SLOTS) -> list[int]:
    """The number of the owning shard for each slot; ``slots`` is a prime above the number of shards."""
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("shards must be named, each once")
    if slots < len(shards) or any(slots % d == 0 for d in range(2, int(slots ** 0.5) + 1)):
        raise ValueError("the number of slots must be a prime and no smaller than the number of shards")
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


def assign_shards(rows: DataFrame, shards: tuple[str, ...] = SHARDS, doc_id: str = "doc_id", text: str = "text",
                  slots: int = SLOTS) -> DataFrame:
    """Add ``slot`` and ``shard`` to every row.

    The slot is a hash of the id, so copies of an id stay together; rows without an id are spread by their text.
    Columns named ``slot`` or ``shard`` are replaced. The table has a fixed size and is broadcast.
    """
    owners = F.from_json(F.lit(json.dumps(fill_slots(shards, slots))), "array<int>")
    names = F.from_json(F.lit(json.dumps(list(shards))), "array<string>")
    table = rows.sparkSession.range(slots).select(
        F.col("id").cast("int").alias("slot"), F.get(names, F.get(owners, F.col("id").cast("int"))).alias("shard"))
    key = F.xxhash64(F.coalesce(F.col(doc_id).cast("string"), F.col(text)))
    placed = rows.drop("slot", "shard").withColumn("slot", F.pmod(key, F.lit(slots)).cast("int"))
    return placed.join(F.broadcast(table), "slot")


def write_shards(rows: DataFrame, path: str, **options) -> None:
    """Write the rows to one folder for each shard."""
    assign_shards(rows, **options).write.partitionBy("shard").parquet(path)


def shard_placement(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard of every document."""
    return assign_shards(load(spark, base_dir, "documents")).select("doc_id", "slot", "shard")
