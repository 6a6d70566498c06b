"""Hard negatives: rows of another label that score close to, but below, an anchor's positives.

Candidates are dealt into cover trees of bounded size. In a tree every vector x
gets one more coordinate, sqrt(M^2 - |x|^2) with M the greatest length there, so
that all lie on one sphere and the nearest to a query has the highest inner
product. Centres are added farthest first; those further apart than a radius
form its level, and each node knows how far its members reach. A centre's
product plus or minus that reach, times the query's length, bounds the products
of all members. The search opens the node with the highest bound first, skips
nodes outside the wanted window of scores, and computes members of leaves exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ruralcast.llm.inner_product_search import scores
from ruralcast.llm.vectors import dense_rows, packed_rows, unpacked_rows
from ruralcast.session import ship_package, write_step

#: Bytes of the vectors in a tree, members of a leaf on average, and queries that travel together.
TREE_BYTES = 4_000_000
LEAF_ROWS = 64
QUERY_ROWS = 512
_ANY = 1 << 62


class CoverTree(NamedTuple):
    """Nodes in order of level; node 0 is the root. Members of the leaves are consecutive rows of ``order``."""
    order: np.ndarray   # row numbers
    centre: np.ndarray  # row number of each node's centre
    reach: np.ndarray   # greatest distance of a member to the centre
    first: np.ndarray   # first child node, or first member of a leaf
    last: np.ndarray    # end of the children or members
    leaf: np.ndarray    # whether the node is a leaf


def cover_tree(rows: np.ndarray) -> CoverTree:
    """Cover tree of vectors augmented to equal length."""
    square = np.einsum("ij,ij->i", rows, rows)
    points = np.column_stack([rows, np.sqrt(np.maximum(square.max() - square, 0))])
    centres, gaps, away = [0], [np.inf], []
    near, owner = np.full(len(points), np.inf), np.zeros(len(points), int)
    while True:  # farthest-first traversal: each new centre is as far as possible from those before
        away.append(np.linalg.norm(points - points[centres[-1]], axis=1))
        closer = away[-1] < near
        near[closer], owner[closer] = away[-1][closer], len(centres) - 1
        far = int(near.argmax())
        if len(centres) * LEAF_ROWS >= len(points) or near[far] == 0:
            break
        centres.append(far)
        gaps.append(near[far])
    away, gaps = np.array(away), np.array(gaps)

    # Level by level from the leaves: nodes of a level are the centres that lie further apart than its radius.
    radius, levels = 0.0, [(np.arange(len(centres)), owner)]
    while len(levels[-1][0]) > 1:
        own, members = levels[-1]
        radius = max(2 * radius, gaps[own].min() * 2)
        upper = own[gaps[own] > radius]
        parent = np.zeros(len(centres), int)
        parent[own] = upper[away[np.ix_(upper, [centres[c] for c in own])].argmin(axis=0)]
        levels.append((upper, parent[members]))

    levels.reverse()
    order = np.lexsort([members for _, members in levels][::-1])
    nodes = []
    for depth, (own, members) in enumerate(levels):
        in_order = members[order]
        starts = np.flatnonzero(np.diff(in_order, prepend=-1))
        nodes.append((in_order[starts], starts, np.append(starts[1:], len(order)),
                      np.maximum.reduceat(away[in_order, order], starts)))
    centre, reach, first, last, leaf, base = [], [], [], [], [], 0
    for depth, (own, starts, ends, most) in enumerate(nodes):
        base += len(own)
        centre.append(np.array(centres)[own])
        reach.append(most)
        bottom = depth + 1 == len(nodes)
        leaf.append(np.full(len(own), bottom))
        below = None if bottom else nodes[depth + 1][1]
        first.append(starts if bottom else base + np.searchsorted(below, starts))
        last.append(ends if bottom else base + np.searchsorted(below, ends))
    return CoverTree(order, *(np.concatenate(x) for x in (centre, reach, first, last, leaf)))


class Queries(NamedTuple):
    """Queries of one pack; each wants rows with a score from ``low`` to ``high``."""
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray


def descend(tree: CoverTree, rows: np.ndarray, ids: np.ndarray, labels: np.ndarray, asked: Queries, k: int,
            same_label: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best of a tree's rows (given in leaf order) for each query: query numbers, ids and scores.

    All queries go down together, but each is only compared with leaves that its
    own window and its ``k`` best so far leave open.
    """
    at = asked.vectors.astype(float) @ rows[tree.centre].T.astype(float)
    margin = np.linalg.norm(asked.vectors.astype(float), axis=1)[:, None] * tree.reach * (1 + 1e-9) + np.abs(at) * 1e-12 + 1e-6
    bound = np.minimum(at + margin, asked.high[:, None])
    inside = (at + margin >= asked.low[:, None]) & (at - margin <= asked.high[:, None])
    best = np.full((len(at), k), -_ANY)
    open_, found = [(0.0, 0)], [(np.empty(0, np.int64),) * 3]
    while open_:
        node = heapq.heappop(open_)[1]
        active = np.flatnonzero(inside[:, node] & (bound[:, node] >= best[:, 0]))
        if not len(active):
            continue
        a, b = int(tree.first[node]), int(tree.last[node])
        if not tree.leaf[node]:
            for child, top in zip(range(a, b), bound[active, a:b].max(axis=0).tolist()):
                heapq.heappush(open_, (-top, child))
            continue
        score = scores(asked.vectors[active], rows[a:b])
        fine = (score >= asked.low[active, None]) & (score <= asked.high[active, None]) & (score >= best[active, :1]) \
            & ((labels[a:b] == asked.labels[active, None]) == same_label) & (ids[a:b] != asked.ids[active, None])
        some = np.flatnonzero(fine.any(axis=1))
        both = np.concatenate([best[active[some]], np.where(fine[some], score[some], -_ANY)], axis=1)
        best[active[some]] = np.sort(np.partition(both, -k, axis=1)[:, -k:], axis=1)
        query, member = np.nonzero(fine)
        found.append((active[query], ids[a:b][member], score[query, member]))
    query, own, score = (np.concatenate(x) for x in zip(*found))
    fine = score >= best[query, 0]
    query, own, score = query[fine], own[fine], score[fine]
    order = np.lexsort((own, -score, query))
    query, own, score = query[order], own[order], score[order]
    top = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[top], own[top], score[top]


_TREE = ["size", "ids", "labels", "vectors", "centre", "reach", "first", "last", "leaf"]


def _grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A tree for each ``TREE_BYTES`` of vectors of equal length."""
    for batch in batches:
        sizes = batch["size"].to_numpy(zero_copy_only=False)
        for size in np.unique(sizes).tolist():
            own = np.flatnonzero(sizes == size)
            most = max(LEAF_ROWS, TREE_BYTES // (8 * size))
            for i in range(0, len(own), most):
                part = batch.take(pa.array(own[i:i + most]))
                rows = unpacked_rows(part["vector"], "<i8")
                tree = cover_tree(rows.astype(float))
                ids, labels = (part[c].to_numpy(zero_copy_only=False)[tree.order] for c in ("id", "label"))
                place = np.argsort(tree.order)
                values = [size, ids.astype("<i8"), labels.astype("<i8"), rows[tree.order], place[tree.centre].astype("<i8"),
                          tree.reach, tree.first.astype("<i8"), tree.last.astype("<i8"), tree.leaf]
                yield pa.record_batch([pa.array([v if v is size else v.tobytes()]) for v in values], _TREE)


_PACK = ["size", "ids", "labels", "vectors", "positives", "lows", "highs", "totals"]


def _packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Queries of equal vector length, ``QUERY_ROWS`` to a row."""
    columns = ["id", "label", "vector", "positive_id", "low", "high", "positive_score"]
    for batch in batches:
        sizes = batch["size"].to_numpy(zero_copy_only=False)
        for size in np.unique(sizes).tolist():
            own = np.flatnonzero(sizes == size)
            for i in range(0, len(own), QUERY_ROWS):
                part = batch.take(pa.array(own[i:i + QUERY_ROWS]))
                yield pa.record_batch([pa.array([size])] + [pa.array([
                    b"".join(part[c].to_pylist()) if c == "vector" else part[c].to_numpy(zero_copy_only=False).astype("<i8").tobytes()])
                    for c in columns], _PACK)


def _best_matches(queries: DataFrame, trees: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best rows over all trees for each query, numbered by ``rank``.

    Every pack of queries meets every tree of its vector length. Tasks read both
    from their files, so neither is copied to the driver or multiplied in a shuffle.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, np.ndarray] = {}  # by pack, the k best scores in the trees that this task has searched
        for batch in batches:
            for n in range(batch.num_rows):
                r = {c: batch[c][n].as_py() for c in batch.schema.names}
                size = r["size"]
                ids, labels = (np.frombuffer(r[c], "<i8") for c in ("ids", "labels"))
                tree = CoverTree(np.arange(len(ids)), np.frombuffer(r["centre"], "<i8"), np.frombuffer(r["reach"]),
                                 np.frombuffer(r["first"], "<i8"), np.frombuffer(r["last"], "<i8"), np.frombuffer(r["leaf"], bool))
                rows, asked = (np.frombuffer(r[c], "<i8").reshape(-1, size) for c in ("vectors", "q_vectors"))
                own = [np.frombuffer(r[f"q_{c}"], "<i8") for c in ("ids", "labels", "lows", "highs", "positives", "totals")]
                known = best.get(r["pack"], np.full((len(asked), k), -_ANY))
                low = np.maximum(own[2], known.min(axis=1))
                query, found, score = descend(tree, rows, ids, labels, Queries(own[0], own[1], asked, low, own[3]), k, same_label)
                new = np.full((len(asked), k), -_ANY)
                new[query, np.arange(len(query)) - np.searchsorted(query, query)] = score
                best[r["pack"]] = np.partition(np.concatenate([known, new], axis=1), k, axis=1)[:, k:]
                if len(query):
                    yield pa.record_batch([pa.array(c) for c in (own[0][query], own[4][query], own[5][query], found, score)],
                                          ["anchor_id", "positive_id", "positive_score", "id", "score"])

    queries = write_step(queries, "queries")
    packs = write_step(queries.repartition(max(1, -(-queries.count() // (2 * QUERY_ROWS))), "id", "positive_id").mapInArrow(_packs, "size long, " + ", ".join(f"{c} binary" for c in _PACK[1:]))
                       .withColumn("pack", F.monotonically_increasing_id()), "query-packs")
    asked = packs.select(F.col("size").alias("q_size"), "pack", *[F.col(c).alias(f"q_{c}") for c in _PACK[1:]])
    found = trees.join(asked.hint("shuffle_replicate_nl"), F.col("size") == F.col("q_size")) \
        .mapInArrow(search, "anchor_id long, positive_id long, positive_score long, id long, score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least_percent: int = 30,
         most_percent: int = 90, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding",
         label_col: str = "label") -> DataFrame:
    """The hardest negatives for every anchor that ``is_anchor`` selects and each of its best positives.

    Components become floor(scale * x), so that products are whole numbers and
    ties are exact: they go to the smaller id. Positives are the ``positives``
    other rows of the anchor's label with the highest product. Negatives have
    another label and a product from ``least_percent`` to ``most_percent`` of the
    positive's; the ``negatives`` highest are returned, fewer if there are fewer.
    So a positive with a product below zero has none.

    Rows with a NULL id, label or vector, an empty vector or a NULL or
    non-finite component take no part. Of rows that share an id one does, the
    greatest. Only vectors of equal length are compared; products are expected to
    fit a BIGINT. Other columns are ignored. Returns ``(anchor_id, positive_id,
    rank, negative_id, positive_score, negative_score)``.
    """
    spark = vectors.sparkSession
    ship_package(spark)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, (at, matrix) in dense_rows(batch.column(3)).items():
                units = np.floor(matrix * scale).astype("<i8")
                yield pa.record_batch([*(batch.column(c).take(pa.array(at)) for c in range(3)), pa.array(np.full(len(at), size)),
                                       pa.array(np.einsum("ij,ij->i", units.astype(float), units)), packed_rows(units)],
                                      ["id", "label", "asks", "size", "square", "vector"])

    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                          F.coalesce(is_anchor, F.lit(False)).alias("asks"), F.col(vector_col).cast("array<double>").alias("vector")) \
        .where("id is not null and label is not null") \
        .mapInArrow(whole, "id long, label long, asks boolean, size long, square double, vector binary")
    rest = ["size", "square", "vector", "label", "asks"]
    rows = write_step(rows.groupBy("id").agg(F.max(F.struct(*rest)).alias("row")).select("id", "row.*"), "labelled-vectors")
    # Vectors of similar length share a tree, which keeps the added coordinate small.
    parts = max(1, -(-(rows.agg(F.sum("size")).first()[0] or 0) * 8 // TREE_BYTES))
    trees = write_step(rows.repartitionByRange(parts, "size", F.desc("square"), "id").sortWithinPartitions("size", F.desc("square"), "id")
                       .mapInArrow(_grow, "size long, " + ", ".join(f"{c} binary" for c in _TREE[1:])), "cover-trees")

    anchors = rows.where("asks").select("id", "label", "size", "vector")
    anywhere = anchors.select("*", F.lit(0).cast("long").alias("positive_id"), F.lit(-_ANY).alias("low"), F.lit(_ANY).alias("high"),
                              F.lit(0).cast("long").alias("positive_score"))
    best = write_step(_best_matches(anywhere, trees, positives, True)
                      .select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    total = F.col("positive_score")
    # Files of vectors can be far smaller than the vectors, so Spark must not judge by them what it may broadcast.
    windows = anchors.join(best.withColumnRenamed("anchor_id", "id").hint("merge"), "id").select(
        "id", "label", "size", "vector", "positive_id", F.ceil(total * least_percent / 100).alias("low"),
        F.floor(total * most_percent / 100).alias("high"), "positive_score").where("low <= high")
    return _best_matches(windows, trees, negatives, False).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
