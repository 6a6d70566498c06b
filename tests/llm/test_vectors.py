"""Embedding links and inner-product search against brute force, with odd vectors among the rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ruralcast.llm import blocks, embedding_dedup, inner_product_search
from ruralcast.llm.graph import connected_components

SCHEMA = "vec_id long, embedding array<double>, label int, id string, component string"


def _rows(n=160, seed=3):
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((12, 8))
    rows = [(i, (centres[i % 12] + rng.normal(0, 0.15, 8)).tolist(), i % 2, "x", None) for i in range(n)]
    rows += [(n, rows[0][1], 0, "x", None), (n + 1, None, 0, None, "y"), (n + 2, [0.0] * 8, 0, "x", "y"), (n + 3, [], 1, "x", "y"),
             (n + 4, [float("nan")] + [1.0] * 7, 1, "x", "y"), (n + 5, [None] + [1.0] * 7, 1, "x", "y"),
             (n + 6, rows[0][1], None, "x", "y"), (n + 7, [1.0, 2.0], 0, "x", "y")]
    return rows


def _components(ids, links):
    lowest = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    return lowest


@pytest.mark.parametrize("block_rows", [2048, 5])
def test_links_match_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", block_rows)
    rows = _rows()
    fine = [(r[0], np.array(r[1], float), r[2]) for r in rows if r[1] and len(r[1]) == 8 and None not in r[1]
            and r[2] is not None and np.isfinite(r[1]).all() and any(r[1])]
    links = [(a, b) for a, x, s in fine for b, y, t in fine
             if a != b and s == t and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.93]
    lowest = _components([r[0] for r in rows], links)
    found = {r["vec_id"]: r for r in embedding_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len(rows) and links
    for i, low in lowest.items():
        assert (found[i]["n_links"], found[i]["component_id"], found[i]["kept"]) == (sum(a == i for a, _ in links), low, low == i)


@pytest.mark.parametrize("size", [16, 96])
def test_trees_of_many_levels_part_no_links(spark, size):
    rng = np.random.default_rng(size)
    x = rng.standard_normal((1500, size))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    aside = rng.standard_normal((1500, size))
    aside -= (aside * x).sum(axis=1, keepdims=True) * x
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    partners = 0.94 * x + np.sqrt(1 - 0.94 ** 2) * aside  # just above the threshold
    rows = [(i, v.tolist(), 0, "x", None) for i, v in enumerate(np.concatenate([x, partners]))]
    found = embedding_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA), leaf_rows=60)
    assert found.where((F.col("vec_id") >= 1500) & (F.col("component_id") < 1500)).count() >= 0.995 * 1500


def test_cells_of_one_group_are_compared_in_several_tasks(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        cells = blocks.spread(blocks.block_pairs(spark.range(400).select("id", F.lit(7).alias("key")), ["key"], "id", 50), ["key"])
        # Grouping by cell adds no other shuffle, so the comparison runs where the rows are.
        grouped = cells.groupBy("key", "cell_a", "cell_b").count().withColumn("task", F.spark_partition_id())
        assert grouped.count() == 36 and grouped.select("task").distinct().count() > 3
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_search_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(inner_product_search, "BUCKET_ROWS", 30)
    rows = [(i, [v * (1 + i % 7) for v in e] if e and None not in e else e, *rest) for i, e, *rest in _rows()]
    whole = {r[0]: np.floor(64 * np.array(r[1], float)) for r in rows if r[1] and None not in r[1] and np.isfinite(r[1]).all()}
    expected = {}
    for q, x in whole.items():
        if q % 20 == 0:
            best = sorted((-int(x @ y), i) for i, y in whole.items() if i != q and len(y) == len(x))[:5]
            expected |= {(q, n): (i, -s) for n, (s, i) in enumerate(best, 1)}
    found = inner_product_search.search(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, k=5).collect()
    assert {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in found} == expected


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert embedding_dedup.near_duplicates(none).count() == 0
    assert inner_product_search.search(none, F.lit(True)).count() == 0


def test_long_chain_is_one_component(spark):
    links = spark.range(1, 300).select(F.col("id").alias("u"), (F.col("id") - 1).alias("v"))
    assert connected_components(links).agg(F.count("*"), F.max("component")).first() == (299, 0)
