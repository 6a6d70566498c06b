"""Exact top-k search by inner product over vectors grouped by length.

By the Cauchy-Schwarz inequality a vector p can only score above t for a query
q if the cosine between them reaches t / (|q| |p|). Vectors are sorted by length
and cut into buckets; each query starts from a score that k vectors are known
to reach, which gives it a cosine threshold of its own in every bucket. A
threshold above 1 skips the bucket, a high one is tested coordinate by
coordinate, a low one only cuts off the shorter vectors. What is left is
verified by its exact product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ruralcast.llm.vectors import dense_rows, packed_rows, unpacked_rows
from ruralcast.session import ship_package, write_step

BUCKET_ROWS = 4096
QUERY_ROWS = 1024
#: Local cosine threshold from which coordinates are tested, and how many of them.
STEEP_COSINE = 0.6
FOCUS = 4
_EXACT = 2.0 ** 53


def scores(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact integer inner products; in floating point where no sum can lose a digit."""
    most = np.abs(queries).max(initial=0).astype(float) * np.abs(rows).max(initial=0) * max(queries.shape[1], 1)
    if most < _EXACT:
        return (queries.astype(float) @ rows.T.astype(float)).astype(np.int64)
    return queries @ rows.T


def _candidates(query: np.ndarray, size: float, rows: np.ndarray, sizes: np.ndarray, least: float) -> np.ndarray:
    """Rows of a bucket whose coordinates allow a product of ``least``, for a high cosine threshold.

    With unit vectors x and y and a cosine of at least c > 0, y_f is at least
    c x_f - sqrt((1 - c^2)(1 - x_f^2)) for x_f >= 0; below 0 the same holds mirrored.
    """
    need = np.minimum(least / (size * sizes), 1)
    x = query / size
    keep = np.arange(len(rows))
    for f in np.argsort(-np.abs(x))[:FOCUS]:
        slack = np.sqrt((1 - need[keep] ** 2) * (1 - x[f] ** 2)) + 1e-9
        keep = keep[np.sign(x[f]) * rows[keep, f] / sizes[keep] >= need[keep] * abs(x[f]) - slack]
    return keep


def _best(found: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to the smaller id."""
    if len(found) > k:
        edge = np.partition(found, len(found) - k)[len(found) - k]
        some = np.flatnonzero(found >= edge)
    else:
        some = np.arange(len(found))
    return some[np.lexsort((ids[some], -found[some]))][:k]


def search(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
           scale: int = 64) -> DataFrame:
    """The ``k`` rows with the highest inner product for every row that ``is_query`` selects.

    Components become floor(scale * x), so that products are whole numbers and
    ties are exact: they go to the smaller id. A query is never its own result.
    Vectors that are NULL or empty, or hold NULL or non-finite components, take
    no part; neither do rows with a NULL id. Only vectors of equal length are
    compared. Returns ``(query_id, rank, <id_col>, score)``, fewer than ``k``
    rows where there are fewer vectors. Scores are expected to fit a BIGINT.
    """
    spark = vectors.sparkSession
    ship_package(spark)

    def whole(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in tables:
            for size, (rows, matrix) in dense_rows(t.column(2)).items():
                units = np.floor(matrix * scale)
                at = pa.array(rows)
                yield pa.record_batch([t.column(0).take(at), t.column(1).take(at), pa.array(np.full(len(rows), size)),
                                       pa.array(np.linalg.norm(units, axis=1)), packed_rows(units.astype("<i8"))],
                                      ["id", "asks", "size", "norm", "vector"])

    rows = write_step(vectors.select(F.col(id_col).cast("long").alias("id"), F.coalesce(is_query, F.lit(False)).alias("asks"),
                                     F.col(vector_col).cast("array<double>").alias("vector")).where("id is not null")
                      .mapInArrow(whole, "id long, asks boolean, size long, norm double, vector binary"), "whole_vectors")

    def packs(most: int):
        """Cut sorted rows into packs of at most ``most`` rows and one vector length."""
        def batches(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for t in tables:
                sizes = t["size"].to_numpy(zero_copy_only=False)
                for size in np.unique(sizes).tolist():
                    own = np.flatnonzero(sizes == size)
                    for i in range(0, len(own), most):
                        part = t.take(pa.array(own[i:i + most]))
                        norms = part["norm"].to_numpy(zero_copy_only=False)
                        yield pa.record_batch([pa.array([size]), pa.array([norms.max()]), pa.array([norms.min()]),
                                               pa.array([part["id"].to_numpy(zero_copy_only=False).tobytes()]),
                                               pa.array([b"".join(part["vector"].to_pylist())])],
                                              ["size", "longest", "shortest", "ids", "vectors"])
        return batches

    pack = "size long, longest double, shortest double, ids binary, vectors binary"
    parts = max(1, -(-rows.count() // (8 * BUCKET_ROWS)))
    buckets = write_step(rows.repartitionByRange(parts, F.desc("norm"), "id").sortWithinPartitions(F.desc("norm"), "id")
                         .mapInArrow(packs(BUCKET_ROWS), pack)
                         .withColumn("bucket", F.monotonically_increasing_id()), "length_buckets")
    asked = rows.where("asks").repartition(max(1, parts // 4), "id").mapInArrow(packs(QUERY_ROWS), pack) \
        .select("size", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))
    # The first bucket of a length, a bounded set of its longest vectors, gives every query its first threshold.
    heads = {r["size"]: (np.frombuffer(r["ids"], "<i8"), np.frombuffer(r["vectors"], "<i8").reshape(-1, r["size"]))
             for r in buckets.groupBy("size").agg(F.min_by(F.struct("ids", "vectors"), "bucket").alias("head"))
             .select("size", "head.*").collect()}
    first = spark.sparkContext.broadcast(heads)

    def thresholds(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in tables:
            for size, ids, blob in zip(*(t.column(c).to_pylist() for c in range(3))):
                queries, own = np.frombuffer(blob, "<i8").reshape(-1, size), np.frombuffer(ids, "<i8")
                head_ids, head = first.value[size]
                known = scores(queries, head).astype(float)
                known[own[:, None] == head_ids[None, :]] = -np.inf
                least = np.partition(known, len(head) - k, axis=1)[:, len(head) - k] if len(head) > k else \
                    np.full(len(queries), -np.inf)
                lengths = np.linalg.norm(queries.astype(float), axis=1)
                # Below this length no vector can reach the least score of any query here.
                reach = float(np.where(least > 0, least / np.maximum(lengths, 1e-300), 0).min(initial=np.inf)) * (1 - 1e-9)
                yield pa.record_batch([pa.array([size]), pa.array([ids]), pa.array([blob]), pa.array([least.tobytes()]),
                                       pa.array([reach])], ["size", "query_ids", "queries", "least", "reach"])

    def matched(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in tables:
            for n in range(t.num_rows):
                r = {c: t[c][n].as_py() for c in t.schema.names}
                rows_, ids = np.frombuffer(r["vectors"], "<i8").reshape(-1, r["size"]), np.frombuffer(r["ids"], "<i8")
                queries, own = np.frombuffer(r["queries"], "<i8").reshape(-1, r["size"]), np.frombuffer(r["query_ids"], "<i8")
                least, sizes = np.frombuffer(r["least"]), np.linalg.norm(rows_.astype(float), axis=1)
                lengths = np.linalg.norm(queries.astype(float), axis=1)
                local = np.where(lengths * sizes[0] > 0, least / np.maximum(lengths * sizes[0], 1e-300), np.sign(least))
                out: list[tuple[int, np.ndarray, np.ndarray]] = []
                flat = np.flatnonzero(local < STEEP_COSINE)
                if len(flat):
                    # Rows are in order of length: all that could matter to these queries are a prefix.
                    reach = np.where(least[flat] > 0, least[flat] / np.maximum(lengths[flat], 1e-300), 0).min() * (1 - 1e-9)
                    near = int(np.searchsorted(-sizes, -reach, side="right"))
                    product = scores(queries[flat], rows_[:near])
                    out += [(q, product[i], ids[:near]) for i, q in enumerate(flat.tolist())]
                for q in np.flatnonzero((local >= STEEP_COSINE) & (local <= 1 + 1e-9)).tolist():
                    keep = _candidates(queries[q].astype(float), lengths[q], rows_, np.maximum(sizes, 1e-300), least[q])
                    out.append((q, scores(queries[q:q + 1], rows_[keep])[0], ids[keep]))
                for q, product, names in out:
                    fine = (product >= least[q]) & (names != own[q])
                    product, names = product[fine], names[fine]
                    top = _best(product, names, k)
                    if len(top):
                        yield pa.record_batch([pa.array(np.full(len(top), own[q])), pa.array(names[top]), pa.array(product[top])],
                                              ["query_id", "id", "score"])

    asked = write_step(asked.mapInArrow(thresholds, "size long, query_ids binary, queries binary, least binary, reach double"),
                       "queries")
    # Every pack of queries lists the buckets it can reach, then fetches them by their number.
    index = buckets.groupBy("size").agg(F.collect_list(F.struct("bucket", "longest")).alias("index"))
    wanted = asked.join(index, "size").withColumn("bucket", F.explode(F.transform(
        F.filter("index", lambda b: b["longest"] >= F.col("reach")), lambda b: b["bucket"]))).drop("index", "reach")
    found = wanted.join(buckets.select("bucket", "ids", "vectors"), "bucket") \
        .select("size", "query_ids", "queries", "least", "ids", "vectors") \
        .mapInArrow(matched, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", F.col("id").alias(id_col), "score")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 highest inner products of every twentieth embedding with all others."""
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    return search(vectors, F.col("vec_id") % 20 == 0)
