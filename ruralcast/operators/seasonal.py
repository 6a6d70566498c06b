"""Seasonal autoregressive predictions, forecasts and residual diagnostics as Spark expressions.

For the model ``(1 - φB)(1 - ΦB^12) y_t = ε_t`` the one-step prediction is
``φ y_{t-1} + Φ y_{t-12} - φΦ y_{t-13}`` once 13 earlier values exist, and
forecasts continue that recursion on their own output. Both are written as
higher-order functions over each series' ordered array, so coefficients may
be literals or per-series columns (fitted estimates) and nothing leaves the
JVM.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ruralcast.functions.numbers import chi2_1_sf, chi2_2_sf
from ruralcast.operators import sarima as sm
from ruralcast.session import ship_package

SEASON = 12


def _c(v) -> Column:
    return v if isinstance(v, Column) else F.lit(float(v))


def sar_predictions(y: Column, phi, sphi, first: int = SEASON + 2) -> Column:
    """Array of ``(t, prediction)`` structs for t = ``first``..n (1-based)."""
    phi, sphi = _c(phi), _c(sphi)
    n = F.size(y)

    def at(t):
        i = t - 1
        return F.struct(t.alias("t"), (phi * y[i - 1] + sphi * y[i - SEASON] - phi * sphi * y[i - SEASON - 1])
                        .alias("fitted"))
    return F.when(n >= first, F.transform(F.sequence(F.lit(first), n), at)).otherwise(
        F.array().cast("array<struct<t:int,fitted:double>>"))


def sar_forecast(y: Column, phi, sphi, steps: int = 6) -> Column:
    """Forecasts for the next ``steps`` periods, each later one built on the earlier forecasts."""
    phi, sphi = _c(phi), _c(sphi)

    def step(ext, _h):
        m = F.size(ext)
        nxt = phi * ext[m - 1] + sphi * ext[m - SEASON] - phi * sphi * ext[m - SEASON - 1]
        return F.concat(ext, F.array(nxt))

    ext = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), y, step)
    return F.when(F.size(y) >= SEASON + 1, F.slice(ext, F.size(y) + 1, steps))


def _sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda a, x: a + x)


DIAGNOSTIC_FIELDS = ["ljung_box", "lb_p_value", "jarque_bera", "jb_p_value", "skew", "kurt", "variance_ratio"]


def with_residual_diagnostics(df: DataFrame, e: str) -> DataFrame:
    """Add Ljung-Box (lag 1), Jarque-Bera, skewness, excess kurtosis and variance ratio of array ``e``.

    Skewness and kurtosis are population moments; the variance ratio divides
    the sum of squares of the last ``h = round(m / 3)`` residuals by that of the
    first ``h``. Constant residuals and zero denominators give NULLs. Each
    intermediate array is its own column, so it is computed once per row.
    """
    m = F.size(e)
    step1 = df.withColumn("_dm", m).withColumn("_dmean", _sum(F.col(e)) / F.col("_dm"))
    step2 = step1.withColumn("_dc", F.transform(e, lambda x: x - F.col("_dmean")))
    c = F.col("_dc")
    mm = F.col("_dm")
    step3 = step2.select(
        "*",
        (_sum(F.transform(c, lambda x: x * x)) / mm).alias("_m2"),
        (_sum(F.transform(c, lambda x: x * x * x)) / mm).alias("_m3"),
        (_sum(F.transform(c, lambda x: x * x * x * x)) / mm).alias("_m4"),
        _sum(F.transform(F.slice(c, 2, mm - 1), lambda x, i: x * c[i])).alias("_l1"),
        F.round(mm / F.lit(3.0)).cast("int").alias("_h"))
    sq = F.transform(e, lambda x: x * x)
    h = F.col("_h")
    step4 = step3.withColumn("_sq", sq)
    r1 = F.try_divide(F.col("_l1"), F.col("_m2") * mm)
    lb = mm * (mm + 2) * r1 * r1 / (mm - 1)
    skew = F.try_divide(F.col("_m3"), F.pow(F.col("_m2"), 1.5))
    kurt = F.try_divide(F.col("_m4"), F.col("_m2") * F.col("_m2")) - F.lit(3.0)
    jb = mm / F.lit(6.0) * (skew * skew + kurt * kurt / F.lit(4.0))
    ratio = F.try_divide(_sum(F.slice("_sq", mm - h + 1, h)), _sum(F.slice("_sq", 1, h)))
    const = F.col("_m2").isNull() | (F.col("_m2") <= 0) | (F.array_min(e) == F.array_max(e))
    nul = F.lit(None).cast("double")
    step5 = step4.select("*", F.when(const, nul).otherwise(lb).alias("ljung_box"),
                         F.when(const, nul).otherwise(jb).alias("jarque_bera"),
                         F.when(const, nul).otherwise(skew).alias("skew"),
                         F.when(const, nul).otherwise(kurt).alias("kurt"),
                         F.when(const | (h < 1), nul).otherwise(ratio).alias("variance_ratio"))
    out = step5.withColumn("lb_p_value", chi2_1_sf(F.col("ljung_box"))).withColumn(
        "jb_p_value", chi2_2_sf(F.col("jarque_bera")))
    out = out.withColumn("lb_p_value", F.when(F.col("ljung_box").isNotNull(), F.col("lb_p_value"))).withColumn(
        "jb_p_value", F.when(F.col("jarque_bera").isNotNull(), F.col("jb_p_value")))
    return out.drop("_dm", "_dmean", "_dc", "_m2", "_m3", "_m4", "_l1", "_h", "_sq")


# ---------------------------------------------------------------------------
# Maximum-likelihood fits of many series
# ---------------------------------------------------------------------------

_NUMBERS = T.ArrayType(T.DoubleType())
FIT_SCHEMA = T.StructType([
    T.StructField("loglik", T.DoubleType()), T.StructField("params", _NUMBERS), T.StructField("std_errors", _NUMBERS),
    T.StructField("sigma2", T.DoubleType()), T.StructField("errors", _NUMBERS), T.StructField("scale", _NUMBERS)])
#: Series that are evaluated together.
_CHUNK = 512


def _together(compute: Callable[[sm.Spec, list[int]], list], models: pd.Series, usable: pd.Series) -> list:
    """Results of ``compute`` for the usable rows, computed together for rows of one model and length; None for others.

    When a computation fails, its rows are halved until the one at fault is alone; that gets None.
    """
    out: list = [None] * len(models)
    sizes = usable[usable > 0]
    for (model, _), rows in sizes.groupby([models[sizes.index], sizes]).groups.items():
        waiting = [list(rows[i:i + _CHUNK]) for i in range(0, len(rows), _CHUNK)]
        while waiting:
            part = waiting.pop()
            try:
                for i, result in zip(part, compute(sm.parse_spec(model), part)):
                    out[i] = result
            except (ArithmeticError, ValueError, np.linalg.LinAlgError):
                if len(part) > 1:
                    waiting += [part[:len(part) // 2], part[len(part) // 2:]]
    return out


def _usable(y: np.ndarray | None) -> int:
    """Length of a series that can be fitted, else 0."""
    return len(y) if y is not None and len(y) and np.isfinite(y).all() and np.ptp(y) > 0 else 0


@F.pandas_udf(T.ArrayType(_NUMBERS))
def _starts(ys: pd.Series, models: pd.Series) -> pd.Series:
    def compute(spec, rows):
        return [p.tolist() for p in sm.starting_points(spec, np.stack(ys[rows]).astype(float))]
    return pd.Series(_together(compute, models, ys.map(_usable)))


def _climbs(ys: pd.Series, models: pd.Series, starts: pd.Series, with_std_errors: bool) -> pd.DataFrame:
    def compute(spec, rows):
        y = np.stack(ys[rows]).astype(float)
        params = sm.constrain(spec, sm.climb(spec, y, np.stack(starts[rows]))[0])
        inn = sm.innovations(spec, params, y)
        errors = sm.opg_std_errors(spec, params, y, inn.sigma2) if with_std_errors else np.full((len(y), spec.k + 1), np.nan)
        return [(ll, p.tolist(), [None if np.isnan(v) else v for v in se.tolist()], s2, e.tolist(), v.tolist()) if np.isfinite(ll) else None
                for ll, p, se, s2, e, v in zip(inn.loglik.tolist(), params, errors, inn.sigma2.tolist(), inn.errors, inn.scale)]
    sizes = ys.map(_usable).where(starts.notna(), 0)
    return pd.DataFrame([r or (None,) * 6 for r in _together(compute, models, sizes)],
                        columns=["loglik", "params", "std_errors", "sigma2", "errors", "scale"])


@F.pandas_udf(FIT_SCHEMA)
def _climb(ys: pd.Series, models: pd.Series, starts: pd.Series) -> pd.DataFrame:
    return _climbs(ys, models, starts, with_std_errors=False)


@F.pandas_udf(FIT_SCHEMA)
def _climb_with_errors(ys: pd.Series, models: pd.Series, starts: pd.Series) -> pd.DataFrame:
    return _climbs(ys, models, starts, with_std_errors=True)


def fit_models(arrays: DataFrame, keys: list[str], models: list[str], with_std_errors: bool = False,
               min_length: int = 1) -> DataFrame:
    """Fit every model of ``models`` to every series; one row per key and model.

    ``arrays`` holds ``keys``, ``periods`` and ``y`` (see ``series_arrays``). Each
    series and model gets a row per starting point. These rows are dealt over all
    cores, since climbing costs time whatever the size in bytes, and the
    highest point reached from any of them is the fit. A constant series, or one
    whose fit fails, gets status 'failed' and NULL results and never stops the others.
    """
    specs = [sm.parse_spec(m) for m in models]
    spark = arrays.sparkSession
    ship_package(spark)
    tasks = 2 * max(spark.sparkContext.defaultParallelism, 1)
    rows = arrays.select(*keys, "periods", "y", F.explode(F.array(*[F.lit(m) for m in models])).alias("model"))
    usable = F.when(F.size("y") >= min_length, F.col("y"))
    started = rows.repartition(tasks, *keys, "model").withColumn("starts", _starts(usable, "model"))
    single = started.select(*keys, "model", "periods", "y", F.explode_outer("starts").alias("start"))
    climbed = single.repartition(tasks, *keys, "model", "start").withColumn(
        "fit", (_climb_with_errors if with_std_errors else _climb)(usable, "model", "start"))
    best = climbed.groupBy(*keys, "model").agg(F.first("periods").alias("periods"), F.first("y").alias("y"),
                                               F.max_by("fit", "fit.loglik").alias("fit"))
    k = F.create_map(*[v for m, spec in zip(models, specs) for v in (F.lit(m), F.lit(spec.k + 1))])[F.col("model")]
    n, loglik = F.size("y"), F.col("fit.loglik")
    return best.select(
        *keys, "model", "periods", "y", n.alias("n"), *[F.col(f"fit.{c}").alias(c) for c in ("params", "std_errors", "sigma2", "loglik")],
        (F.lit(-2.0) * loglik + F.lit(2.0) * k).alias("aic"), (F.lit(-2.0) * loglik + k * F.log(n.cast("double"))).alias("bic"),
        F.when(loglik.isNotNull(), "ok").otherwise("failed").alias("status"), F.col("fit.errors").alias("errors"), F.col("fit.scale").alias("scale"))
