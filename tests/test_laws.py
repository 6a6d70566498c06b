"""Laws of the operators: invariances, idempotence and independence from batch splits."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from ruralcast.operators.cleaning import clamp_outliers, iqr_fences, quartiles, zscore
from ruralcast.plans.contracts import current_contract_rows, merge_deliveries
from ruralcast.plans.series import observations
from ruralcast.sources.raw import read_raw
from tests.compare import frames_match


def _frame(spark):
    rng = np.random.default_rng(4)
    rows = [("a" if i % 2 else "b", i, float(v)) for i, v in enumerate(rng.normal(10, 3, size=60))]
    rows.append(("a", 99, None))
    return spark.createDataFrame(rows, "k string, id int, x double")


def test_zscores_ignore_shift_and_positive_scale(spark):
    df = _frame(spark)
    base = zscore(df, ["x"], ["k"]).toPandas()
    moved = zscore(df.withColumn("x", F.col("x") * 4.0 + 123.0), ["x"], ["k"]).toPandas()
    ok, why = frames_match(base, moved, tol=0.0100001)
    assert ok, why


def test_clamping_twice_changes_nothing(spark):
    z = zscore(_frame(spark), ["x"], ["k"])
    fences = iqr_fences(quartiles(z, ["x"], ["k"]), ["k"])
    once = clamp_outliers(z, fences, ["x"], ["k"])
    twice = clamp_outliers(once, fences, ["x"], ["k"])
    ok, why = frames_match(once.toPandas(), twice.toPandas())
    assert ok, why


def test_current_contracts_do_not_depend_on_loads_or_order(spark, data_dir):
    feed = read_raw(spark, str(data_dir / "sf0.001"), "credit_contracts")
    whole = current_contract_rows(feed).toPandas()
    first, second, third = feed.randomSplit([1.0, 1.0, 1.0], seed=3)
    merged = merge_deliveries(merge_deliveries(current_contract_rows(first), second), third).toPandas()
    ok, why = frames_match(merged[whole.columns.tolist()], whole)
    assert ok, why
    shuffled = current_contract_rows(feed.repartition(7).orderBy(F.rand(1))).toPandas()
    ok, why = frames_match(shuffled, whole)
    assert ok, why


def test_observations_do_not_depend_on_partitioning(spark, data_dir):
    feed = read_raw(spark, str(data_dir / "sf0.001"), "series_payloads")
    a = observations(feed).toPandas()
    b = observations(feed.repartition(5)).toPandas()
    ok, why = frames_match(a, b)
    assert ok, why
