"""Shards by a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table whose
size is prime.  The shards take turns, each claiming its next free slot, until
the table is full.  A document's key picks a slot.  Shares stay within one slot
of each other, and adding or removing a shard moves few documents.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A prime; more than a hundred slots per shard keep the shares even.
TABLE_SIZE = 65_537


def fill_table(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """The position in ``shards`` of each slot's owner.

    ``size`` must be prime and at least the number of shards; names must differ."""
    if not 0 < len(set(shards)) == len(shards) <= size:
        raise ValueError("shards need distinct names and at least one slot each")
    if size < 2 or any(size % n == 0 for n in range(2, int(size ** 0.5) + 1)):
        raise ValueError("the table size must be prime")
    hashes = [hashlib.sha256(name.encode()).digest() for name in shards]
    at = [int.from_bytes(h[:8]) % size for h in hashes]
    step = [int.from_bytes(h[8:16]) % (size - 1) + 1 for h in hashes]
    owner, free = [-1] * size, size
    while True:
        for i in range(len(shards)):
            while owner[at[i]] >= 0:
                at[i] = (at[i] + step[i]) % size
            owner[at[i]] = i
            free -= 1
            if not free:
                return owner


def with_shard(docs: DataFrame, shards: list[str], key: str = "doc_id", size: int = TABLE_SIZE) -> DataFrame:
    """``docs`` with two more columns: its ``slot`` and the name of its ``shard``.

    Equal keys share a shard, null keys too.  Columns of these names are replaced."""
    rows = list(enumerate(shards[i] for i in fill_table(shards, size)))
    table = docs.sparkSession.createDataFrame(rows, "slot int, shard string")
    keyed = docs.drop("slot", "shard").withColumn("slot", F.pmod(F.xxhash64(docs[key]), F.lit(size)).cast("int"))
    # One short row per slot: the table's size is a parameter, not that of the corpus.
    return keyed.join(F.broadcast(table), "slot").select(*keyed.columns, "shard")


def write_shards(docs: DataFrame, folder: str, shards: list[str], key: str = "doc_id") -> None:
    """Write ``docs`` as Parquet with one folder per shard."""
    with_shard(docs, shards, key).drop("slot").write.partitionBy("shard").parquet(folder)
