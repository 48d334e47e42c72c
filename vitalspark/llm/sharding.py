"""Place keys on shards through a permutation-filled lookup table.

Each shard prefers the table's slots in an order of its own: a start and a step from hashes
of its name. Shards take turns claiming their next free slot until the prime-sized table is
full, so every shard gets the same number of slots (or one more), and adding or removing a
shard leaves most slots where they were. The table is small and of fixed size; it is broadcast,
and a row finds its shard with one hash and one look at the table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Slots of the lookup table: a prime well over a hundred times the usual number of shards.
SLOTS = 65537


def lookup_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The shard (its index in ``shards``) of every slot. ``slots`` must be a prime that is no
    less than the number of shards; names must differ."""
    if not shards or len(set(shards)) != len(shards) or slots < len(shards):
        raise ValueError("shards must be distinct names, no more than there are slots")
    if slots < 2 or any(slots % i == 0 for i in range(2, int(slots ** 0.5) + 1)):
        raise ValueError(f"{slots} slots: the number must be a prime")
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    place = [int.from_bytes(d[:8], "big") % slots for d in digests]
    step = [int.from_bytes(d[8:16], "big") % (slots - 1) + 1 for d in digests]
    table, left = [-1] * slots, slots
    # Turns follow the names, so the order in which a caller lists the shards is of no effect.
    turns = sorted(range(len(shards)), key=shards.__getitem__)
    while True:
        for shard in turns:
            while table[place[shard]] >= 0:
                place[shard] = (place[shard] + step[shard]) % slots
            table[place[shard]] = shard
            left -= 1
            if not left:
                return table


def place(rows: DataFrame, key: Column, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """``rows`` with ``slot`` and ``shard`` (a name of ``shards``) for their ``key``.

    Equal keys, NULL among them, go to the same shard; no row is moved or lost. Columns of
    these two names are replaced.
    """
    table = rows.sparkSession.createDataFrame(
        [(slot, shards[shard]) for slot, shard in enumerate(lookup_table(shards, slots))], "_slot long, _shard string")
    own = [F.col(f"`{c}`") for c in rows.columns if c.lower() not in ("slot", "shard")]
    placed = rows.select(F.struct(*own).alias("row"), F.pmod(F.xxhash64(key), F.lit(slots)).alias("slot"))
    return placed.join(F.broadcast(table), F.col("slot") == F.col("_slot")) \
        .select("row.*", "slot", F.col("_shard").alias("shard"))


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 64) -> DataFrame:
    """The shard of every document, placed by its id, with the size of its text in bytes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return place(docs, F.col("doc_id"), [f"shard-{i:04d}" for i in range(shards)]) \
        .select("doc_id", "slot", "shard", F.coalesce(F.octet_length("text"), F.lit(0)).alias("n_bytes"))
