"""Placement of keys on shards by a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table of prime
size.  The shards take turns, each claiming the first slot of its order that is
still free, until the table is full: they own equally many slots, give or take
one, and when a shard leaves or joins, most slots keep their owner.  A key
belongs to the owner of the slot it hashes to, so placing it takes one hash and
one lookup in a table whose size does not depend on the data.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
import xxhash

from tessera.sources.tables import load_table

# A prime over a hundred times the number of shards keeps their shares within 1 %.
TABLE_SIZE = 65_537


def shard_table(shards: Sequence[str], size: int = TABLE_SIZE) -> np.ndarray:
    """The owner (index in ``shards``) of each slot.  ``size`` has to be prime,
    so that every step from an offset visits all slots."""
    if len(set(shards)) != len(shards) or not 0 < len(shards) <= size:
        raise ValueError("shards must be distinct, and from one to as many as slots")
    if size < 2 or any(size % d == 0 for d in range(2, int(size ** 0.5) + 1)):
        raise ValueError("the table's size must be prime")
    at = [xxhash.xxh3_64_intdigest(s.encode(), seed=1) % size for s in shards]
    step = [xxhash.xxh3_64_intdigest(s.encode(), seed=2) % (size - 1) + 1 for s in shards]
    owner = np.full(size, -1, np.int32)
    claimed = 0
    while True:
        for i in range(len(shards)):
            while owner[at[i]] >= 0:
                at[i] = (at[i] + step[i]) % size
            owner[at[i]] = i
            claimed += 1
            if claimed == size:
                return owner


def slot_of(keys: Sequence[Column | str], size: int = TABLE_SIZE) -> Column:
    """The slot that a row's key columns hash to."""
    return F.pmod(F.xxhash64(*keys), F.lit(size)).cast("int")


def place(spark: SparkSession, df: DataFrame, keys: Sequence[str], shards: Sequence[str],
          size: int = TABLE_SIZE, into: str = "shard") -> DataFrame:
    """Add the shard of each row's key, as column ``into``.

    Rows with equal keys share a shard; a null key is a key like any other.  The
    lookup table has ``size`` rows of a few bytes and is broadcast; all columns
    of ``df`` stay as they are, unless one is called ``into``: that is an error.
    """
    if into in df.columns:
        raise ValueError(f"there is a column {into} already")
    owners = [(slot, shards[i]) for slot, i in enumerate(shard_table(shards, size).tolist())]
    table = spark.createDataFrame(owners, f"__slot int, `{into}` string")
    return (df.withColumn("__at", slot_of(keys, size))
            .join(F.broadcast(table), F.col("__at") == F.col("__slot"))
            .drop("__at", "__slot"))


def write_shards(df: DataFrame, path: str, shard: str = "shard") -> None:
    """Write one folder per shard; large shards are split over several tasks."""
    df.hint("rebalance", shard).write.partitionBy(shard).parquet(path)


def document_shards(spark: SparkSession, data_dir: str, n_shards: int = 256) -> DataFrame:
    """The shard of every document, with its size in characters, by doc_id."""
    docs = load_table(spark, data_dir, "documents").select(
        "doc_id", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"))
    return place(spark, docs, ["doc_id"], [f"shard-{i:05d}" for i in range(n_shards)])
