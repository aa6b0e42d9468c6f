"""Constant-time placement of documents on shards with a permutation-filled table.

Every shard has its own order of preference over the slots of a table of
prime size. Shards take turns, each claiming its next free slot, until the
table is full, so shares differ by at most one slot. A document's hash picks
a slot. When a shard is added or removed, few documents move.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 65_537  # prime, so that every step length visits all slots


def _number(name: str, use: str) -> int:
    return int.from_bytes(hashlib.blake2b(f"{use}:{name}".encode(), digest_size=8).digest(), "big")


def lookup_table(shards: list[str], slots: int = SLOTS) -> list[str]:
    """The shard of each slot; ``slots`` must be prime and exceed the shards."""
    if not shards or len(set(shards)) != len(shards) or len(shards) > slots:
        raise ValueError("give between 1 and `slots` different shard names")
    at = [_number(s, "offset") % slots for s in shards]
    step = [_number(s, "step") % (slots - 1) + 1 for s in shards]
    table: list[str | None] = [None] * slots
    free = slots
    while free:
        for i, shard in enumerate(shards[:free]):
            while table[at[i]] is not None:
                at[i] = (at[i] + step[i]) % slots
            table[at[i]] = shard
            free -= 1
    return table


def assign_shards(docs: DataFrame, shards: list[str], id_col: str = "doc_id",
                  text_col: str = "text", slots: int = SLOTS) -> DataFrame:
    """``docs`` with a column ``shard`` (replacing one of that name).

    The table has a fixed number of rows and is broadcast, so documents are
    placed where they lie, without a shuffle. Rows with equal ids share a
    shard. A null id is placed by its text, so many of them still spread.
    """
    table = docs.sparkSession.createDataFrame(
        list(enumerate(lookup_table(shards, slots))), "`__slot` int, `__shard` string")
    key = F.xxhash64(id_col, F.when(F.col(id_col).isNull(), F.col(text_col)))
    slot = F.pmod(key, F.lit(slots)).cast("int")
    others = [c for c in docs.columns if c != "shard"]
    return docs.withColumn("__slot", slot).join(F.broadcast(table), "__slot") \
        .select(*others, F.col("__shard").alias("shard"))
