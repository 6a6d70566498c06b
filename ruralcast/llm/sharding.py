"""Even and stable placement of rows on shards through a permutation-filled look-up table.

Every shard has its own order of preference over the slots of a table of prime
size. The shards take turns, each claiming the free slot it likes best, until
the table is full. A row's hash picks a slot, and so a shard, in constant time.
When shards come or go, few slots change hands.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A prime of some hundred slots for each of a few hundred shards: their shares differ by under a percent.
TABLE_SLOTS = 65_537


def lookup_table(shards: Sequence[str] | Mapping[str, int], slots: int = TABLE_SLOTS) -> list[int]:
    """The number of the shard that owns each slot.

    With a mapping, a shard of weight w claims w slots in each turn. ``slots``
    must be prime, so that every step visits all slots, and exceed the weights' sum.
    """
    weights = dict(shards) if isinstance(shards, Mapping) else dict.fromkeys(shards, 1)
    if not weights or min(weights.values()) < 1 or sum(weights.values()) > slots:
        raise ValueError("shards need positive weights that sum up to at most the number of slots")
    owner, free = [-1] * slots, slots
    hashes = [(xxhash.xxh64_intdigest(s, 1), xxhash.xxh64_intdigest(s, 2)) for s in weights]
    at, step = [a % slots for a, _ in hashes], [b % (slots - 1) + 1 for _, b in hashes]
    while True:
        for k, turns in enumerate(weights.values()):
            for _ in range(turns):
                while owner[at[k]] >= 0:
                    at[k] = (at[k] + step[k]) % slots
                owner[at[k]] = k
                free -= 1
                if not free:
                    return owner


def place(rows: DataFrame, key: Column, shards: Sequence[str] | Mapping[str, int], slots: int = TABLE_SLOTS) -> DataFrame:
    """``rows`` with the columns ``slot`` and ``shard``.

    Rows with equal keys share a shard; so do all with a NULL key. The table has a
    fixed number of slots and is broadcast; no row is moved. Columns of these two
    names are replaced.
    """
    names = list(shards)
    table = rows.sparkSession.createDataFrame([(i, names[k]) for i, k in enumerate(lookup_table(shards, slots))], "slot int, shard string")
    keyed = rows.drop("slot", "shard").withColumn("slot", F.pmod(F.xxhash64(key), F.lit(slots)).cast("int"))
    return keyed.join(F.broadcast(table), "slot", "left").select(*[c for c in keyed.columns], "shard")


def document_shards(spark: SparkSession, source_dir: str, shards: int = 256) -> DataFrame:
    """The shard of every document, by its id."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", F.octet_length("text").alias("n_bytes"))
    return place(docs, F.col("doc_id"), [f"shard-{i:05d}" for i in range(shards)])
