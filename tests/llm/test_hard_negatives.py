"""Hard-negative mining against brute force, with odd vectors among the rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ruralcast.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, id string, rank string, size int"


def _rows(n=400, width=6):
    rng = np.random.default_rng(7)
    centres = rng.standard_normal((8, width))
    rows = [(i, (np.round(centres[i % 8] * (1 + i % 3) + rng.normal(0, 0.4, width), 1)).tolist(), i % 5, "x", None, 1) for i in range(n)]
    rows += [(n + i, rows[i][1], rows[i][2], "x", "y", 2) for i in range(40)]  # ties
    return rows + [(900, None, 1, "x", "y", 1), (901, [], 1, "x", "y", 1), (902, [0.0] * width, 1, "x", "y", 1), (903, rows[0][1], None, "x", "y", 1),
                   (904, [float("inf")] + [1.0] * (width - 1), 1, "x", "y", 1), (905, [None] * width, 2, "x", "y", 1), (910, [1.0, 2.0], 1, "x", "y", 1),
                   (911, [1.0, 1.5], 1, "x", "y", 1), (912, [1.0, 1.0], 2, "x", "y", 1), (None, rows[0][1], 1, "x", "y", 1)]


def _brute_force(rows, step):
    fine = [(i, np.floor(256 * np.array(e, float)).astype(int), label) for i, e, label, *_ in rows
            if i is not None and label is not None and e and None not in e and np.isfinite(e).all()]
    found = set()
    for a, x, label in fine:
        if a % step:
            continue
        scored = sorted((-int(x @ y), i, other) for i, y, other in fine if i != a and len(y) == len(x))
        for p, positive in [(-s, i) for s, i, other in scored if other == label][:5]:
            inside = [(-s, i) for s, i, other in scored if other != label and 30 * p <= -100 * s <= 90 * p][:10]
            found |= {(a, positive, n, i, p, s) for n, (s, i) in enumerate(inside, 1)}
    return found


@pytest.mark.parametrize("tree_bytes", [4_000_000, 3000])
def test_negatives_match_brute_force(spark, monkeypatch, tree_bytes):
    monkeypatch.setattr(hard_negatives, "TREE_BYTES", tree_bytes)
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 10)
    monkeypatch.setattr(hard_negatives, "QUERY_ROWS", 9)
    rows = _rows()
    found = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    expected = _brute_force(rows, 10)
    assert len(found) == len(expected) > 500 and {tuple(r) for r in found} == expected


def test_nodes_of_a_tree_reach_all_their_members(monkeypatch):
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 16)
    rows = np.random.default_rng(2).integers(-50, 50, (700, 5)).astype(float)
    tree = hard_negatives.cover_tree(np.concatenate([rows, rows[:100]]))
    every = np.concatenate([rows, rows[:100]])
    square = (every ** 2).sum(axis=1)
    points = np.column_stack([every, np.sqrt(square.max() - square)])

    def members(node):
        span = range(tree.first[node], tree.last[node])
        return [tree.order[i] for i in span] if tree.leaf[node] else [m for child in span for m in members(child)]

    assert sorted(members(0)) == list(range(800)) and tree.leaf.sum() > 20 and not tree.leaf[0]
    for node in range(len(tree.centre)):
        own = members(node)
        assert own and np.linalg.norm(points[own] - points[tree.centre[node]], axis=1).max() == pytest.approx(tree.reach[node])


def test_repeated_ids_and_empty_tables(spark):
    vectors = spark.createDataFrame([(0, [1.0, 0.0], 1), (0, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [0.5, 0.0], 2),
                                     (2, [0.5, 0.0], 2)], "vec_id long, embedding array<double>, label int")
    found = hard_negatives.mine(vectors, F.col("vec_id") == 0)
    assert [tuple(r) for r in found.collect()] == [(0, 1, 1, 2, 65536, 32768)]
    assert hard_negatives.mine(vectors.limit(0), F.lit(True)).count() == 0
    assert hard_negatives.mine(vectors, F.lit(False)).count() == 0


def test_vectors_are_not_broadcast(spark, capsys):
    hard_negatives.mine(spark.createDataFrame(_rows(), SCHEMA), F.col("vec_id") % 10 == 0).explain()
    plan = capsys.readouterr().out
    assert "MapInArrow" in plan and "Broadcast" not in plan
