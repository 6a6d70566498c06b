"""Univariate series as ordered arrays, and their autocorrelation diagnostics.

A series is gathered into one ordered array per key (municipality, or state
and measure). Its length is bounded by the calendar (monthly panels of a few
years), never by the size of the fact tables: those are aggregated to months
first. ACF, its Bartlett bands and the Durbin-Levinson PACF are then written
with Spark's higher-order functions (``transform``, ``aggregate``), so they run
in the JVM inside whole-stage code, with no Python worker.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Z_975 = 1.959964  # two-sided 95% quantile of the standard normal


def series_arrays(df: DataFrame, keys: list[str], order: str, value: str, drop_nulls: bool = False) -> DataFrame:
    """One row per key with ``periods`` and ``y``: the values ordered by ``order``."""
    d = df.filter(F.col(value).isNotNull()) if drop_nulls else df
    agg = d.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(F.col(order).alias("o"),
                                                                    F.col(value).cast("double").alias("v")))).alias("_s"))
    return agg.select(*keys, F.col("_s.o").alias("periods"), F.col("_s.v").alias("y"))


def _sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda a, x: a + x)


def acf_array(c: Column, denom: Column, max_lag: Column | int) -> Column:
    """``[acf_0 .. acf_K]`` from the centred series ``c`` and its sum of squares; NULL when that is 0.

    ``c`` and ``denom`` should be columns of their own (see ``with_centred``),
    so that they are computed once per row and not once per lag.
    """
    n = F.size(c)
    k_max = F.lit(max_lag) if isinstance(max_lag, int) else max_lag

    def at_lag(k):
        prods = F.transform(F.slice(c, k + 1, n - k), lambda x, i: x * c[i])
        return F.try_divide(_sum(prods), denom)

    return F.when(denom > 0, F.transform(F.sequence(F.lit(0), k_max), at_lag))


def with_centred(arrays: DataFrame, y: str = "y") -> DataFrame:
    """Add ``_c``, the series minus its mean, and ``_den``, its sum of squares."""
    n = F.size(y)
    step = arrays.withColumn("_mean", _sum(F.col(y)) / n)
    step = step.withColumn("_c", F.transform(y, lambda x: x - F.col("_mean")))
    # The mean of equal fractions can be off by a rounding error, so a constant series is told by its extremes.
    squares = F.when(F.array_min(y) == F.array_max(y), F.lit(0.0)).otherwise(_sum(F.transform("_c", lambda x: x * x)))
    return step.withColumn("_den", squares).drop("_mean")


def bartlett_bands(acf: Column, n: Column) -> Column:
    """95% half-widths: 0 at lag 0, ``z * sqrt((1 + 2 * sum_{j<k} acf_j^2) / n)`` after."""
    def band(r, k):
        prev = F.slice(acf, 2, F.greatest(k - 1, F.lit(0)))
        s = _sum(F.transform(prev, lambda x: x * x))
        return F.when(k == 0, F.lit(0.0)).otherwise(F.lit(Z_975) * F.sqrt((F.lit(1.0) + F.lit(2.0) * s) / n))
    return F.transform(acf, band)


def pacf_array(acf: Column, max_lag: Column | int) -> Column:
    """``[pacf_1 .. pacf_K]`` by the Durbin-Levinson recursion on ``acf`` (lag 0 first)."""
    k_max = F.lit(max_lag) if isinstance(max_lag, int) else max_lag
    empty = F.array().cast("array<double>")
    init = F.struct(empty.alias("phi"), empty.alias("out"))

    def step(acc, k):
        phi = acc["phi"]
        num = acf[k] - _sum(F.transform(phi, lambda p, i: p * acf[k - 1 - i]))
        den = F.lit(1.0) - _sum(F.transform(phi, lambda p, i: p * acf[i + 1]))
        pkk = F.try_divide(num, den)

        def update(p_kk):
            new_phi = F.concat(F.transform(phi, lambda p, i: p - p_kk * phi[k - 2 - i]), F.array(p_kk))
            return F.struct(new_phi.alias("phi"), F.concat(acc["out"], F.array(p_kk)).alias("out"))

        return F.transform(F.array(pkk), update)[0]

    return F.when(acf.isNotNull(), F.aggregate(F.sequence(F.lit(1), k_max), init, step, lambda acc: acc["out"]))


def acf_table(arrays: DataFrame, keys: list[str], max_lag: int = 12) -> DataFrame:
    """Rows ``(keys, lag, acf, band)`` for lags 0..min(max_lag, n - 1); empty series give no rows."""
    n = F.size("y")
    k = F.least(F.lit(max_lag), n - 1)
    centred = with_centred(arrays.filter(n > 0).select(*keys, "y", n.alias("_n"), k.alias("_k")))
    with_acf = centred.select(*keys, "_n", "_k", acf_array(F.col("_c"), F.col("_den"), F.col("_k")).alias("_acf"))
    lags = with_acf.select(*keys, "_n", "_acf", F.explode(F.sequence(F.lit(0), F.col("_k"))).alias("lag"))
    acf = F.col("_acf")[F.col("lag")]
    bands = bartlett_bands(F.col("_acf"), F.col("_n"))
    return lags.select(*keys, F.col("lag").cast("int").alias("lag"), acf.alias("acf"),
                       F.when(acf.isNotNull(), bands[F.col("lag")]).alias("band"))


def pacf_table(arrays: DataFrame, keys: list[str], max_lag: int = 12) -> DataFrame:
    """Rows ``(keys, lag, pacf, band)`` for lags 1..min(max_lag, n div 2 - 1); shorter series give none."""
    n = F.size("y")
    k = F.least(F.lit(max_lag), F.floor(n / 2).cast("int") - 1)
    centred = with_centred(arrays.filter(k >= 1).select(*keys, "y", n.alias("_n"), k.alias("_k")))
    base = centred.select(*keys, "_n", "_k", acf_array(F.col("_c"), F.col("_den"), F.col("_k")).alias("_acf"))
    with_pacf = base.select(*keys, "_n", "_k", pacf_array(F.col("_acf"), F.col("_k")).alias("_p"))
    lags = with_pacf.select(*keys, "_n", "_p", F.explode(F.sequence(F.lit(1), F.col("_k"))).alias("lag"))
    p = F.col("_p")[F.col("lag") - 1]
    return lags.select(*keys, F.col("lag").cast("int").alias("lag"), p.alias("pacf"),
                       F.when(p.isNotNull(), F.lit(Z_975) / F.sqrt(F.col("_n").cast("double"))).alias("band"))


def mackinnon_p_value(tau: Column) -> Column:
    """Approximate p-value of a Dickey-Fuller statistic with a constant (MacKinnon 1994)."""
    from ruralcast.functions.numbers import norm_cdf
    low = norm_cdf(F.lit(2.1659) + F.lit(1.4412) * tau + F.lit(0.038269) * tau * tau)
    high = norm_cdf(F.lit(1.7339) + F.lit(0.93202) * tau - F.lit(0.12745) * tau * tau
                    - F.lit(0.010368) * tau * tau * tau)
    return (F.when(tau.isNull(), F.lit(None).cast("double"))
            .when(tau < F.lit(-18.83), F.lit(0.0))
            .when(tau > F.lit(2.74), F.lit(1.0))
            .when(tau <= F.lit(-1.61), low)
            .otherwise(high))


def adf_max_lag(n: int) -> int:
    """Largest lag tried by the Dickey-Fuller test: ``min(ceil(12 (n/100)^(1/4)), n div 2 - 2)``."""
    return min(math.ceil(12 * (n / 100) ** 0.25), n // 2 - 2)
