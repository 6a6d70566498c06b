"""Keyed results of a streaming aggregate as a parquet table that survives any stop.

A streaming aggregate in update mode emits, per micro-batch, the new complete
value of every key it touched; the state store holds the running result. Each
batch is written to a folder of its own, named by its number, and never touches
another's. After a stop, Spark repeats the unfinished batch under the same
number, which replaces only that batch's folder. Readers take each key's row
from the newest batch that has one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "_from_batch"


def append_batch(updates: DataFrame, path: str, batch_id: int) -> None:
    """Write the keys that a batch has changed; repeating the batch replaces what it wrote before."""
    updates.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(f"{path}/batch-{batch_id:012d}")


def newest_rows(spark: SparkSession, path: str, keys: list[str], columns: list[str]) -> DataFrame:
    """The current row of every key, over all batches written under ``path``."""
    rows = spark.read.option("recursiveFileLookup", "true").parquet(path)
    values = [c for c in columns if c not in keys]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH).alias("newest"))
    return newest.select(*keys, "newest.*").select(*columns)
