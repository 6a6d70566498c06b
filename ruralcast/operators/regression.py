"""Pearson correlation matrices and least-squares fits, per key.

Both reduce the rows to sufficient statistics before anything is shuffled: sums
of products for every pair of measures, and the covariance matrix of target and
features for a fit. Only these statistics, one small row per key, reach the
per-key solve, which runs with NumPy in a ``mapInPandas`` over that small table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ruralcast.session import ship_package
from ruralcast.operators.keys import drop_key_columns, join_on_keys, with_key_columns


def _pair_sums(values: np.ndarray) -> dict[str, np.ndarray]:
    """For rows of measures (NaN: missing), what each two measures x and y add up to where both are there."""
    there = ~np.isnan(values)
    v, mask = np.where(there, values, 0.0), there.astype(float)
    low = np.stack([np.where(there, values, np.inf)[rows].min(axis=0, initial=np.inf) for rows in there.T], axis=1)
    high = np.stack([np.where(there, values, -np.inf)[rows].max(axis=0, initial=-np.inf) for rows in there.T], axis=1)
    x, xx = v.T @ mask, (v * v).T @ mask
    return {"n": mask.T @ mask, "x": x, "y": x.T, "xx": xx, "yy": xx.T, "xy": v.T @ v,
            "x_low": low, "y_low": low.T, "x_high": high, "y_high": high.T}


def correlation_long(df: DataFrame, cols: list[str], keys: list[str], scale: int = 2) -> DataFrame:
    """Pearson r of every ordered pair of ``cols`` per key, over rows where both are non-NULL.

    NULL when fewer than two such rows or when either measure is constant on
    them. Values that are not finite count as NULL. Rows stay as wide as they are:
    the rows of a key in a batch are reduced to one matrix product, and only these
    sums are spread to the ``c (c + 1) / 2`` unordered pairs and added up; the
    mirror half is copied, so r(a, b) = r(b, a). Measures are taken as distances
    from the key's mean, so large values with a small spread lose no digits.
    """
    ship_package(df.sparkSession)
    d, k = with_key_columns(df, keys)
    values = [f"_x{i}" for i in range(len(cols))]
    rows = d.select(*k, *[F.when(F.abs(F.col(c).cast("double")) < float("inf"), F.col(c).cast("double")).alias(v)
                          for c, v in zip(cols, values)])
    means = rows.groupBy(*k).agg(*[F.avg(v).alias(f"_mean{v}") for v in values])
    centred = join_on_keys(rows, means, k).select(F.struct(*k).alias("key"), *[(F.col(v) - F.col(f"_mean{v}")).alias(v) for v in values])
    upper = np.triu_indices(len(cols))
    fields = list(_pair_sums(np.zeros((0, len(cols)))))

    def reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = list(pd.Series(range(batch.num_rows)).groupby([str(v) for v in batch.column(0).to_pylist()]).indices.values())
            matrix = np.stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns[1:]], axis=1)
            sums = [_pair_sums(matrix[at]) for at in own]
            yield pa.record_batch([batch.column(0).take(pa.array([at[0] for at in own], pa.int64())),
                                   *[pa.array([s[f][upper] for s in sums], pa.list_(pa.float64())) for f in fields]], ["key", *fields])

    schema = T.StructType([centred.schema["key"], *[T.StructField(f, T.ArrayType(T.DoubleType())) for f in fields]])
    partial = centred.mapInArrow(reduced, schema).select("key", F.posexplode(F.arrays_zip(*fields)).alias("pair", "s"))
    total = partial.groupBy("key", "pair").agg(
        *[(F.min if f.endswith("low") else F.max if f.endswith("high") else F.sum)(f"s.{f}").alias(f) for f in fields])
    n, x, y = F.col("n"), F.col("x"), F.col("y")
    r = (F.col("xy") - x * y / n) / F.sqrt((F.col("xx") - x * x / n) * (F.col("yy") - y * y / n))
    defined = (n >= 2) & (F.col("x_low") < F.col("x_high")) & (F.col("y_low") < F.col("y_high"))
    a, b = (F.array(*[F.lit(cols[i]) for i in side])[F.col("pair")] for side in upper)
    found = total.select("key", a.alias("a"), b.alias("b"), F.when(defined, F.round(r, scale)).alias("corr"))
    sides = F.array_distinct(F.array(F.struct(F.col("a").alias("var_a"), F.col("b").alias("var_b")),
                                     F.struct(F.col("b").alias("var_a"), F.col("a").alias("var_b"))))
    return drop_key_columns(found.select("key.*", "corr", F.inline(sides)).select(*k, "var_a", "var_b", "corr"))


def correlation_square(long: DataFrame, cols: list[str], keys: list[str]) -> DataFrame:
    """The long correlation table pivoted to one row per key and measure, one column per measure."""
    sq = long.groupBy(*keys, F.col("var_a").alias("variable")).pivot("var_b", cols).agg(F.first("corr"))
    return sq.select(*keys, "variable", *cols)


def _fit_schema(keys_schema: list[T.StructField], k: int) -> T.StructType:
    return T.StructType(keys_schema + [
        T.StructField("n", T.LongType()),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("coefficients", T.ArrayType(T.DoubleType())),
        T.StructField("status", T.StringType()),
    ])


def _solve(row, k: int, min_rows: int):
    n = int(row["n"])
    if n < min_rows:
        return n, None, None, "too_short"
    cxx = np.empty((k, k))
    cxy = np.empty(k)
    for i in range(k):
        cxy[i] = row[f"cxy{i}"]
        for j in range(k):
            cxx[i, j] = row[f"cxx{min(i, j)}_{max(i, j)}"]
    d = np.sqrt(np.clip(np.diag(cxx), 0, None))
    if np.any(d <= 1e-12 * max(1.0, float(np.max(np.abs(cxx))))):
        return n, None, None, "singular"
    corr = cxx / np.outer(d, d)
    eig = np.linalg.eigvalsh(corr)
    if eig.min() <= 1e-10 * max(1.0, eig.max()):
        return n, None, None, "singular"
    beta = np.linalg.solve(cxx, cxy)
    means = np.array([row[f"mx{i}"] for i in range(k)])
    intercept = float(row["my"] - means @ beta)
    return n, intercept, [float(b) for b in beta], "ok"


def ols_fit(df: DataFrame, target: str, features: list[str], keys: list[str], min_rows: int = 5) -> DataFrame:
    """Least squares with an intercept and no penalty, per key, on rows with target and features non-NULL.

    Returns ``keys, n, intercept, coefficients (feature order), status``, where
    status is 'too_short' below ``min_rows`` rows, 'singular' when the columns
    1, features are linearly dependent on the rows used, else 'ok'.
    """
    ship_package(df.sparkSession)
    d, k_cols = with_key_columns(df, keys)
    used = d
    for c in [target] + features:
        used = used.filter(F.col(c).isNotNull())
    k = len(features)
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(target).alias("my")]
    aggs += [F.avg(f).alias(f"mx{i}") for i, f in enumerate(features)]
    aggs += [F.covar_pop(f, target).alias(f"cxy{i}") for i, f in enumerate(features)]
    aggs += [F.covar_pop(features[i], features[j]).alias(f"cxx{i}_{j}") for i in range(k) for j in range(i, k)]
    stats = used.groupBy(*k_cols).agg(*aggs)
    key_fields = [stats.schema[c] for c in k_cols]
    schema = _fit_schema(key_fields, k)

    def solve(batches):
        for pdf in batches:
            rows = []
            for _, r in pdf.iterrows():
                n, b0, b, status = _solve(r, k, min_rows)
                rows.append({**{c: r[c] for c in k_cols}, "n": n, "intercept": b0, "coefficients": b,
                             "status": status})
            yield pd.DataFrame(rows, columns=[f.name for f in schema.fields])

    fits = stats.mapInPandas(solve, schema)
    if keys:
        all_keys = d.select(*k_cols).distinct()
        fits = join_on_keys(all_keys, fits, k_cols, "left").select(
            *k_cols, F.coalesce("n", F.lit(0).cast("bigint")).alias("n"), "intercept", "coefficients",
            F.coalesce("status", F.lit("too_short")).alias("status"))
    return drop_key_columns(fits)


def ols_predict(df: DataFrame, fits: DataFrame, target: str, features: list[str], keys: list[str],
                ids: list[str]) -> DataFrame:
    """Actual, predicted and residual for every row a fit with status 'ok' can score."""
    rows, k = with_key_columns(df, keys)
    ok, _ = with_key_columns(fits.filter(F.col("status") == "ok"), keys)
    for c in [target] + features:
        rows = rows.filter(F.col(c).isNotNull())
    j = join_on_keys(rows, ok.select(*k, "intercept", "coefficients"), k, "inner")
    pred = F.col("intercept")
    for i, f in enumerate(features):
        pred = pred + F.col("coefficients")[i] * F.col(f)
    return j.select(*keys, *ids, F.col(target).cast("double").alias("actual"), pred.alias("predicted")).withColumn(
        "residual", F.col("actual") - F.col("predicted"))


def error_metrics(scored: DataFrame, keys: list[str], scale: int | None = 2) -> DataFrame:
    """In-sample MAE, MSE (divisor n) and RMSE of residuals per key."""
    agg = scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs("residual")).alias("mae"),
        F.avg(F.col("residual") * F.col("residual")).alias("mse"))
    agg = agg.withColumn("rmse", F.sqrt("mse"))
    if scale is None:
        return agg
    return agg.select(*keys, "n", *[F.round(c, scale).alias(c) for c in ("mae", "mse", "rmse")])


def variance_inflation(df: DataFrame, features: list[str], keys: list[str]) -> DataFrame:
    """Per key and feature, ``vif`` = 1 / (1 - R²) of its least-squares fit on the other features, with an intercept.

    Only rows without NULLs in ``features`` count. The factors are the diagonal of
    the inverse correlation matrix, which column expressions find by elimination,
    one feature at a time. NULL where the features are linearly dependent.
    """
    d, k = with_key_columns(df.dropna(subset=features), keys)
    names = {(i, j): f"_m{i}_{j}" for i in range(len(features)) for j in range(len(features))}
    stats = d.groupBy(*k).agg(*[F.covar_pop(features[i], features[j]).alias(n) for (i, j), n in names.items() if i <= j])
    m = stats.select(*k, *[F.try_divide(names[min(i, j), max(i, j)], F.sqrt(F.col(names[i, i]) * F.col(names[j, j]))).alias(n)
                           for (i, j), n in names.items()])
    for p in range(len(features)):
        pivot = F.when(F.abs(names[p, p]) > 1e-10, F.col(names[p, p]))
        row = {j: F.col(names[p, j]) / pivot for j in range(len(features))}
        m = m.select(*k, *[(1 / pivot if i == j == p else row[j] if i == p else -F.col(n) / pivot if j == p
                            else F.col(n) - F.col(names[i, p]) * row[j]).alias(n) for (i, j), n in names.items()])
    factors = [F.when(F.col(names[i, i]) < 1, 1.0).otherwise(F.col(names[i, i])) for i in range(len(features))]  # less is rounding
    found = F.array(*[F.struct(F.lit(f).alias("feature"), v.alias("vif")) for f, v in zip(features, factors)])
    return drop_key_columns(m.select(*k, F.inline(found)))
