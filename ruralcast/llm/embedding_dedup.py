"""Near-duplicate embeddings, found with a forest of random-projection trees.

Each tree halves the vectors again and again along random directions. Vectors
close to a cut go to both sides, so near neighbours are rarely parted, and a
pair that one tree does part meets in the leaves of another. Vectors are
compared within leaves only; pairs above the threshold are verified by their
exact cosine and joined into components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ruralcast.llm.blocks import block_pairs, spread
from ruralcast.llm.graph import block_components, connected_components
from ruralcast.llm.vectors import dense_rows, packed_rows, unpacked_rows
from ruralcast.session import ship_package, write_step

#: Vectors that the trees are grown on. All vectors are then sent down the trees.
SAMPLE_ROWS = 20_000
#: Most rows that are compared with each other in one piece; larger leaves are compared block by block.
BLOCK_ROWS = 2048


class Tree:
    """One random-projection tree: node n has the children 2n + 1 and 2n + 2."""

    def __init__(self, sample: np.ndarray, leaf_rows: int, overlap: float, rng: np.random.Generator):
        self.overlap = overlap
        self.cuts: dict[int, tuple[np.ndarray, float]] = {}
        todo = [(0, sample)]
        while todo:
            node, rows = todo.pop()
            if len(rows) <= leaf_rows or node > 1 << 40:
                continue
            way = rng.standard_normal(rows.shape[1])
            way /= np.linalg.norm(way)
            along = rows @ way
            cut = float(np.quantile(along, rng.uniform(0.4, 0.6)))
            left, right = along <= cut, along > cut
            if left.all() or right.all():  # nothing but copies here
                continue
            self.cuts[node] = way, cut
            todo += [(2 * node + 1, rows[left]), (2 * node + 2, rows[right])]

    def leaves(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and leaf numbers; a row near a cut has several leaves."""
        found, todo = [], [(0, np.arange(len(rows)))]
        while todo:
            node, own = todo.pop()
            if not len(own):
                continue
            if node not in self.cuts:
                found.append((own, np.full(len(own), node)))
                continue
            way, cut = self.cuts[node]
            along = rows[own] @ way - cut
            todo += [(2 * node + 1, own[along <= self.overlap]), (2 * node + 2, own[along > -self.overlap])]
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def _usable(vectors: DataFrame, id_col: str, vector_col: str, group_col: str) -> DataFrame:
    """``(id, part, digest, vector)`` of the vectors that can be compared; a part holds one group and length."""
    def batches(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in tables:
            for size, (rows, matrix) in dense_rows(t.column(2)).items():
                long = np.abs(matrix).max(axis=1) > 0
                rows, matrix = rows[long], matrix[long]
                matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)  # so that no square overflows
                matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
                at = pa.array(rows)
                yield pa.record_batch([t.column(0).take(at), t.column(1).take(at), pa.array(np.full(len(rows), size)),
                                       packed_rows(matrix)], ["id", "label", "size", "vector"])

    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(group_col).cast("string").alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector")).where("id is not null and label is not null")
    return (rows.mapInArrow(batches, "id long, label string, size long, vector binary")
            .select("id", F.struct("label", "size").alias("part"), F.unhex(F.sha1("vector")).alias("digest"), "vector"))


def _grown(distinct: DataFrame, trees: int, leaf_rows: int, overlap: float, seed: int) -> dict[int, list[Tree]]:
    """Trees for each vector length, grown on a sample of at most SAMPLE_ROWS vectors."""
    n = distinct.count()
    sample = distinct.select(F.col("part.size").alias("size"), "vector").orderBy(F.xxhash64("digest")).limit(SAMPLE_ROWS).collect()
    rng, forest = np.random.default_rng(seed), {}
    for size in sorted({r["size"] for r in sample}):
        own = np.array([np.frombuffer(r["vector"]) for r in sample if r["size"] == size])
        leaf = max(8, math.ceil(leaf_rows * len(sample) / max(n, 1)))
        forest[size] = [Tree(own, leaf, overlap / math.sqrt(size), rng) for _ in range(trees)]
    return forest


def near_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", group_col: str = "label",
                    threshold: float = 0.93, trees: int = 10, leaf_rows: int = 4000, overlap: float = 0.16,
                    seed: int = 42) -> DataFrame:
    """Link vectors of the same group with a cosine of at least ``threshold`` and find the components.

    Returns one row per input row: ``(<id_col>, n_links, component_id, kept)``.
    ``n_links`` counts the other vectors that are linked directly, copies
    included; ``component_id`` is the smallest id that can be reached; ``kept``
    marks the row that bears it. Vectors that are NULL, empty or zero, hold NULL
    or non-finite components, or have a NULL group link with nothing, nor do
    vectors of different length. Ids are expected to be unique; rows that share
    one count as separate vectors of the same component.

    ``leaf_rows`` is the size of leaf aimed at over all groups; ``overlap`` is the
    distance from a cut within which a vector goes to both sides, as a share of the
    spread that random unit vectors of that length have along a line, so that longer
    vectors get no more leaves. Copies are collapsed first. Direct links are counted exactly, within
    components, once the forest has found what belongs together.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    usable = write_step(_usable(vectors, id_col, vector_col, group_col), "vectors")
    distinct = write_step(usable.groupBy("part", "digest").agg(
        F.min("id").alias("rep"), F.count("*").alias("copies"), F.first("vector").alias("vector")), "distinct_vectors")
    forest = spark.sparkContext.broadcast(_grown(distinct, trees, leaf_rows, overlap, seed))

    def placed(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in tables:
            sizes = t.column(1).to_numpy(zero_copy_only=False)
            for size in np.unique(sizes).tolist():
                own = np.flatnonzero(sizes == size)
                matrix = unpacked_rows(t.column(2).take(pa.array(own)), "f8")
                for k, tree in enumerate(forest.value.get(size, [])):
                    rows, leaves = tree.leaves(matrix)
                    yield pa.record_batch([t.column(0).take(pa.array(own[rows])), pa.array(leaves * trees + k)], ["row", "leaf"])

    def linked(cell: pa.Table) -> pa.Table:
        matrix, ids = unpacked_rows(cell["vector"], "f8"), cell["rep"].to_numpy()
        root = block_components(matrix @ matrix.T >= threshold)
        moved = root != np.arange(len(root))
        return pa.table({"u": ids[moved], "v": ids[root[moved]]})

    def counted(cell: pa.Table) -> pa.Table:
        matrix, block, copies = unpacked_rows(cell["vector"], "f8"), cell["block"].to_numpy(), cell["copies"].to_numpy()
        near = matrix @ matrix.T >= threshold
        if cell["cell_a"][0].as_py() != cell["cell_b"][0].as_py():
            near &= block[:, None] != block[None, :]  # pairs inside a block are counted in the block's own cell
        np.fill_diagonal(near, False)
        return pa.table({"rep": cell["rep"], "part": cell["part"], "links": near @ copies})

    leaves = distinct.select(F.struct("part", "rep").alias("row"), F.col("part.size").alias("size"), "vector") \
        .mapInArrow(placed, "row struct<part: struct<label: string, size: long>, rep: long>, leaf long") \
        .select("row.part", "row.rep", "leaf")
    cells = block_pairs(leaves, ["part", "leaf"], "rep", BLOCK_ROWS).join(distinct.select("part", "rep", "vector"), ["part", "rep"])
    links = cells.select("part", "leaf", "cell_a", "cell_b", "rep", "vector") \
        .groupBy("part", "leaf", "cell_a", "cell_b").applyInArrow(linked, "u long, v long").distinct()
    groups = write_step(connected_components(links), "components")

    named = distinct.join(groups.withColumnRenamed("id", "rep"), "rep", "left") \
        .withColumn("component", F.coalesce("component", "rep"))
    cells = block_pairs(named, ["part", "component"], "rep", BLOCK_ROWS)
    partial = spread(cells.select("part", "component", "cell_a", "cell_b", "block", "rep", "copies", "vector"), ["part", "component"]) \
        .groupBy("part", "component", "cell_a", "cell_b") \
        .applyInArrow(counted, "rep long, part struct<label: string, size: long>, links long")
    totals = partial.groupBy("part", "rep").agg(F.sum("links").alias("links"))
    found = named.drop("vector").join(totals, ["part", "rep"], "left").select(
        "part", "digest", "component", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    by_id = usable.drop("vector").join(found, ["part", "digest"]).groupBy("id") \
        .agg(F.max("n_links").alias("n_links"), F.min("component").alias("component"))
    return vectors.select(F.col(id_col).alias("id")).join(by_id, "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "id").cast("long").alias("component_id"),
        F.coalesce(F.col("component") == F.col("id"), F.lit(True)).alias("kept"))


def vector_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and components of all embeddings with equal labels and a cosine of 0.93 or more."""
    return near_duplicates(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
