"""Audit queries agree with the jobs they audit; edge cases of constant series, payloads, replaced tables and streams."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ruralcast.catalog import replace_table
from ruralcast.operators import sarima, series as ops
from ruralcast.plans import contracts, series
from ruralcast.sources.payloads import is_json_array
from ruralcast.streaming.upsert import append_batch, newest_rows


def test_gaps_are_the_empty_month_starts(spark, data_dir):
    source = str(data_dir / "sf0.001")
    gaps = {tuple(r) for r in series.series_gaps(spark, source).select("series_id", "Date_event").collect()}
    empty = series.series_month_start(spark, source).where("value is null")
    date = next(c for c in empty.columns if c in ("Date_event", "obs_date", "date"))
    assert gaps == {tuple(r) for r in empty.select("series_id", date).collect()}


def test_last_revision_is_current(spark, data_dir, out_dir):
    source = str(data_dir / "sf0.001")
    history = contracts.contract_revision_history(spark, source)
    current = contracts.current_contracts(spark, source, out_dir)
    last = history.where("is_current").select("contract_id", "revision", "loaded_at")
    copies = history.groupBy("contract_id").agg(F.sum("n_copies").alias("n_deliveries"))
    expected = current.select("contract_id", "revision", "loaded_at", "n_deliveries")
    assert last.join(copies, "contract_id").exceptAll(expected).count() == 0 and last.count() == current.count()


@pytest.mark.parametrize("copies, shuffles", [(2, 1), (9000, 2)])
def test_history_is_shuffled_once_unless_one_delivery_fills_the_feed(spark, copies, shuffles):
    rest = {"municipality_id": "int", "signed_on": "date", "product": "string", "program": "string", "purpose": "string",
            "amount": "decimal(18,2)", "rate_pct": "double", "status": "string", "remarks": "string"}
    one = spark.range(20000).selectExpr("nullif(id, 0) contract_id", "1 revision", "timestamp_seconds(id) loaded_at")
    more = spark.range(copies).selectExpr("7L contract_id", "cast(null as int) revision", "timestamp_seconds(5) loaded_at")
    feed = one.union(more).withColumns({c: F.lit(None).cast(kind) for c, kind in rest.items()})
    history = contracts.revision_history(feed)
    found = {tuple(r) for r in history.where("contract_id is null or contract_id = 7")
             .select("contract_id", "seq", "revision", "is_current", "n_copies").collect()}
    assert found == {(None, 1, 1, True, 1), (7, 1, None, False, copies), (7, 2, 1, True, 1)} and history.count() == 20001
    plan = contracts.revision_history(feed)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == shuffles


def test_constant_fractions_have_no_autocorrelation(spark):
    arrays = ops.with_centred(spark.createDataFrame([([-0.12] * 36,)], "y array<double>"))
    assert arrays.select(ops.acf_array(F.col("_c"), F.col("_den"), 3).alias("a")).first()["a"] is None


@pytest.mark.parametrize("text, whole", [('\n [{"a": 1}] ', True), ("[1] x", False), ("[1] [2]", False), ("[1], [2]", False),
                                         ("[1", False), ('{"a": 1}', False), (None, False), ("[]", True)])
def test_payloads_are_whole_arrays(spark, text, whole):
    assert spark.createDataFrame([(text,)], "payload string").select(is_json_array()).first()[0] is whole


def test_returned_rows_outlive_their_table(spark, out_dir):
    first = replace_table(spark.range(5).toDF("n"), "replaced", out_dir)
    replace_table(spark.range(9).toDF("n"), "replaced", out_dir)
    assert first.count() == 5 and spark.table("replaced").count() == 9


def test_repeated_batches_replace_only_themselves(spark, out_dir):
    path = f"{out_dir}/batches"
    rows = lambda *r: spark.createDataFrame(r, "k long, v string")
    append_batch(rows((1, "half"),), path, 0)
    append_batch(rows((1, "a"), (2, "b")), path, 0)  # the batch is repeated after a stop
    append_batch(rows((2, "c"), (3, None)), path, 1)
    assert {tuple(r) for r in newest_rows(spark, path, ["k"], ["k", "v"]).collect()} == {(1, "a"), (2, "c"), (3, None)}


def test_several_starts_reach_the_highest_hill():
    import numpy as np
    rng = np.random.default_rng(0)
    y = rng.standard_normal((10, 36))
    spec = sarima.parse_spec("SARIMA(1, 0, 1)(1, 0, 0, 12)")
    starts = sarima.starting_points(spec, y)
    assert all(1 < len(s) <= sarima.STARTS for s in starts)
    found = np.array([sarima.climb(spec, np.tile(own, (len(s), 1)), s)[1].max() for own, s in zip(y, starts)])
    grid = [sarima.innovations(spec, np.tile([a, b, c], (10, 1)), y).loglik
            for a in (-0.7, 0.0, 0.7) for b in (-0.7, 0.0, 0.7) for c in (-0.5, 0.0, 0.5)]
    assert (found >= np.max(grid, axis=0) - 1e-9).all()
