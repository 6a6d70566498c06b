"""Comparing all rows of a group with each other in pieces of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def block_pairs(rows: DataFrame, keys: list[str], row_id: str, capacity: int) -> DataFrame:
    """Deal the rows of each group into cells so that any two rows of it meet in a cell.

    A group of up to ``capacity`` rows is one cell. A larger one is cut into
    blocks by a hash of ``row_id``, with a cell for each pair of blocks, so no
    task ever holds more than about two blocks, however large a group is. Adds
    the columns ``cell_a``, ``cell_b`` (blocks of the cell, a <= b) and ``block``
    (of the row). Groups of one row are left out, as nothing can meet there.

    Spark keeps the rows of a group together after the count, and would compare
    all its cells in one task: call :func:`spread` before grouping by cell.
    """
    sizes = rows.groupBy(*keys).agg(F.count("*").alias("group_rows"))
    large = sizes.where(F.col("group_rows") > 1).withColumn("blocks", F.ceil(F.col("group_rows") / capacity).cast("int"))
    dealt = (rows.join(large.drop("group_rows"), keys)
             .withColumn("block", F.pmod(F.xxhash64(F.lit("block"), F.col(row_id)), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    return (dealt.withColumn("cell_a", F.least("block", "other")).withColumn("cell_b", F.greatest("block", "other"))
            .drop("other", "blocks"))


def spread(cells: DataFrame, keys: list[str]) -> DataFrame:
    """Deal the cells of :func:`block_pairs` to tasks one by one, those of the same group too."""
    return cells.repartition(*keys, "cell_a", "cell_b")
