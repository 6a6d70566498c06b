"""Continuous maintenance of current contracts and series observations from arriving files.

Both feeds are read with ``readStream`` from a folder of parquet files, in any
order and any split into files. The per-key winner (highest revision then
latest delivery for a contract; latest request for an observation) is an
associative ``max`` over a struct, kept by a streaming aggregate in Spark's
state store, so late or repeated rows resolve exactly as in the batch jobs.
Progress lives in a checkpoint folder: a stop and a restart resume from it
without losing or double-counting a row.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from ruralcast.functions.labels import normalize_small_label_column
from ruralcast.plans.contracts import CURRENT_COLUMNS, latest_rows
from ruralcast.plans.series import OBSERVATION_COLUMNS, latest_observations, observation_candidates, payload_rejects
from ruralcast.session import ship_package, work_dir
from ruralcast.sources.raw import RAW_SCHEMAS
from ruralcast.streaming.upsert import append_batch, newest_rows


def _stream(spark: SparkSession, folder: str, table: str, glob: str | None, files_per_batch: int | None) -> DataFrame:
    """Files of ``table`` as they arrive; ``folder`` may be a pattern that stands for a single file or a folder of parts."""
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def stream_paths(spark: SparkSession, name: str, folder: str, glob: str | None) -> tuple[str, str]:
    """Checkpoint and table folders for one feed, under the shared work folder."""
    tag = hashlib.sha1(f"{folder}|{glob}".encode()).hexdigest()[:12]
    base = f"{work_dir(spark)}/streams/{name}-{tag}"
    return f"{base}/checkpoint", f"{base}/table"


def _run(query) -> None:
    """Wait for an ``availableNow`` query to process every available file, then surface any failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def contracts_stream(spark: SparkSession, folder: str, glob: str | None = "*.parquet",
                     files_per_batch: int | None = 1, paths: tuple[str, str] | None = None) -> DataFrame:
    """Maintain the current-contracts table from contract files arriving in ``folder``.

    Runs until every file now available is processed and returns the table;
    the next call resumes from the checkpoint with the files added since.
    """
    ship_package(spark)
    checkpoint, table = paths or stream_paths(spark, "current_contracts", folder, glob)
    feed = _stream(spark, folder, "credit_contracts", glob, files_per_batch)
    current = latest_rows(feed)

    def merge(batch: DataFrame, batch_id: int) -> None:
        append_batch(normalize_small_label_column(batch, "product").select(*CURRENT_COLUMNS), table, batch_id)

    q = (current.writeStream.outputMode("update").foreachBatch(merge)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _run(q)
    return newest_rows(spark, table, ["contract_id"], CURRENT_COLUMNS)


def observations_stream(spark: SparkSession, folder: str, glob: str | None = "*.parquet",
                        files_per_batch: int | None = 1, paths: tuple[str, str] | None = None) -> DataFrame:
    """Maintain the series-observations table, and its rejects, from API responses arriving in ``folder``.

    Rejects go to a file sink beside the table, which Spark writes exactly
    once per batch; the observations table is returned.
    """
    ship_package(spark)
    checkpoint, table = paths or stream_paths(spark, "series_observations", folder, glob)
    feed = _stream(spark, folder, "series_payloads", glob, files_per_batch)
    best = latest_observations(observation_candidates(feed))

    def merge(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch.select(*OBSERVATION_COLUMNS), table, batch_id)

    q1 = (best.writeStream.outputMode("update").foreachBatch(merge)
          .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    rejects_feed = _stream(spark, folder, "series_payloads", glob, files_per_batch)
    q2 = (payload_rejects(rejects_feed).writeStream.format("parquet").outputMode("append")
          .option("checkpointLocation", checkpoint + "-rejects").option("path", table + "-rejects")
          .trigger(availableNow=True).start())
    _run(q1)
    _run(q2)
    return newest_rows(spark, table, ["series_id", "obs_date"], OBSERVATION_COLUMNS)


def stream_rejects(spark: SparkSession, table: str) -> DataFrame:
    """The side output of rejected responses and elements written beside an observations table."""
    return spark.read.parquet(table + "-rejects")


# ---------------------------------------------------------------------------
# Jobs over a folder of raw tables
# ---------------------------------------------------------------------------

def contracts_stream_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current contracts maintained by a streaming upsert of the contract feed."""
    return contracts_stream(spark, f"{source_dir}/credit_contracts.parque[t]", glob=None, files_per_batch=64)


def series_observations_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Series observations maintained by a streaming upsert of the API responses."""
    return observations_stream(spark, f"{source_dir}/series_payloads.parque[t]", glob=None, files_per_batch=64)

