"""Lines that many documents share, found through levelled sorted runs of line hashes.

Documents arrive in batches. The line hashes of a batch, sorted and counted by
document, become a run; before that, hashes that the runs already hold often
enough are taken out by a merge join, so boilerplate is settled once and later
batches don't carry it along. As soon as a level has ``RUNS_PER_LEVEL`` runs
they are merged into one run of the next level, so a hash is rewritten only
about as often as there are levels, and few runs are open at any time.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ruralcast.session import shuffles_freed, work_dir, write_step

RUNS_PER_LEVEL = 4
#: Lines with more than this share of all counts are looked up in every task; so at most as many can exist.
HOT_LINES = 100_000
_HASH = ["line_hash", "line_check"]
_SPACE, _UPPER = " \t\n\x0b\x0c\r", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_key(line: Column) -> Column:
    """What makes lines equal: their text without outer ASCII whitespace, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(_SPACE)), _UPPER, _UPPER.lower())


def _hashes(text: Column, names: list[str]) -> list[Column]:
    """128 bits of hash, so that different texts do not meet by chance however many there are."""
    return [F.xxhash64(F.lit(i), text).alias(name) for i, name in enumerate(names)]


def _lines(text_col: str) -> Column:
    return F.split(F.coalesce(F.col(text_col), F.lit("")), "\n", -1)


class LineRuns:
    """Sorted runs of line hashes in the shared work folder, each with the number of documents that have the line."""

    def __init__(self, spark: SparkSession, min_docs: int):
        self.spark, self.min_docs = spark, min_docs
        self.levels: list[list[DataFrame]] = [[]]

    def _open_runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def _write(self, lines: DataFrame) -> DataFrame:
        return write_step(lines.select(*_HASH, "n_docs").sortWithinPartitions(*_HASH), "line-run")

    def add(self, batch: DataFrame) -> None:
        """Add the counted line hashes of a batch, but for those that are common already."""
        common = [run.where(F.col("n_docs") >= self.min_docs).select(*_HASH) for run in self._open_runs()]
        if common:
            batch = batch.join(reduce(DataFrame.unionByName, common).hint("merge"), _HASH, "left_anti")
        self.levels[0].append(self._write(batch))
        for depth, level in enumerate(self.levels):
            if len(level) == RUNS_PER_LEVEL:
                if depth + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[depth + 1].append(self._write(_merged(level)))
                level.clear()

    def common_lines(self) -> DataFrame:
        """Hashes of the lines that at least ``min_docs`` documents have, with a lower bound of their number."""
        runs = self._open_runs()
        return write_step(_merged(runs).where(F.col("n_docs") >= self.min_docs), "common-lines")


def _merged(runs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, runs).groupBy(*_HASH).agg(F.sum("n_docs").alias("n_docs"))


def _counted_batches(docs: DataFrame, batches: int, min_chars: int, id_col: str, text_col: str) -> DataFrame:
    """Line hashes with the number of documents that have them, in a folder for each batch of documents."""
    keys = F.array_distinct(F.filter(F.transform(_lines(text_col), line_key), lambda k: F.char_length(k) >= min_chars))
    dealt = F.pmod(F.xxhash64(F.lit("batch"), F.col(id_col), F.col(text_col)), F.lit(batches)).cast("int")
    counted = (docs.select(dealt.alias("batch"), F.explode(keys).alias("key"))
               .select("batch", *_hashes(F.col("key"), _HASH)).groupBy("batch", *_HASH).agg(F.count("*").alias("n_docs")))
    path = f"{work_dir(docs.sparkSession)}/steps/line-batches-{uuid.uuid4().hex}"
    with shuffles_freed(docs.sparkSession):
        counted.write.partitionBy("batch").option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.schema(counted.schema).parquet(path)


def drop_common_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, batches: int = 8, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Take the lines that at least ``min_docs`` documents have out of every document.

    Lines end at a line feed and are equal when :func:`line_key` is. Those whose
    key has fewer than ``min_chars`` characters always stay. Returns one row per
    input row: ``id_col``, ``text_col`` (the other lines in order, joined by a line
    feed), ``n_lines`` (before) and ``n_dropped``. Every row counts as a document,
    also when it repeats another or its id is NULL. A NULL or empty text is one
    empty line. Other columns are ignored. ``batches`` only sets how the work is
    cut, not the result.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    counted = _counted_batches(docs, batches, min_chars, "id", "text")
    runs = LineRuns(docs.sparkSession, min_docs)
    for batch in range(batches):
        runs.add(counted.where(F.col("batch") == batch))
    common = runs.common_lines()
    total = counted.agg(F.sum("n_docs")).first()[0] or 0

    # Hot lines are few, whatever the input; joining them by shuffle would gather all their copies in one task.
    hot = F.col("n_docs") * HOT_LINES > total
    whole = ["text_hash", "text_check"]
    lines = docs.select("id", *_hashes(F.coalesce("text", F.lit("")), whole), F.posexplode(_lines("text")).alias("at", "line")) \
        .select("id", *whole, "at", *_hashes(line_key(F.col("line")), _HASH))
    lines = lines.join(F.broadcast(common.where(hot).select(*_HASH, F.lit(True).alias("hot"))), _HASH, "left") \
        .withColumn("line_hash", F.when(F.col("hot"), F.xxhash64("text_hash", "id", "at")).otherwise(F.col("line_hash")))
    found = lines.join(common.where(~hot).select(*_HASH, F.lit(True).alias("cold")), _HASH, "left").where("hot or cold")
    dropped = found.groupBy("id", *whole).agg(F.collect_set("at").alias("dropped")).withColumnRenamed("id", "own_id")

    texts = docs.select("id", *_hashes(F.coalesce("text", F.lit("")), [f"own_{c}" for c in whole]), _lines("text").alias("lines"))
    same = F.col("id").eqNullSafe(F.col("own_id")) & reduce(lambda a, b: a & b, [F.col(c) == F.col(f"own_{c}") for c in whole])
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    return texts.join(dropped, same, "left").select(
        F.col("id").alias(id_col),
        F.when(F.col("dropped").isNull(), F.array_join("lines", "\n"))
        .otherwise(F.array_join(F.transform(kept, lambda i: F.col("lines")[i]), "\n")).alias(text_col),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))


def common_line_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them share, as counts and digests."""
    cleaned = drop_common_lines(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
