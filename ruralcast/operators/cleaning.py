"""Standardization and outlier handling for wide tables of measures, per key.

All statistics of all measures come from one grouped aggregate, whatever the
number of measures, and are joined back on the keys. Quartiles are exact
``percentile_disc`` values by default: it keeps a count per distinct value,
which stays small on two-place z-scores. Fences are computed in DECIMAL from
the two-place quartiles and rounded half away from zero, so ties such as
-0.965 always become -0.97.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ruralcast.operators.keys import drop_key_columns, join_on_keys, unpivot, with_key_columns


def column_moments(df: DataFrame, cols: list[str], keys: list[str]) -> DataFrame:
    """Per key and measure: count of non-NULL values, mean and sample standard deviation."""
    d, k = with_key_columns(df, keys)
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}")]
    wide = d.groupBy(*k).agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("variable"), F.col(f"n{i}").alias("n"), F.col(f"m{i}").alias("mean"),
                              F.col(f"s{i}").alias("sd")) for i, c in enumerate(cols)])
    return drop_key_columns(wide.select(*k, F.inline(rows)))


def zscore(df: DataFrame, cols: list[str], keys: list[str], scale: int = 2) -> DataFrame:
    """Replace each measure by ``round((x - mean) / sd, scale)`` within its key.

    NULL stays NULL, and a measure whose deviation is 0 or undefined is NULL
    on all the key's rows.
    """
    d, k = with_key_columns(df, keys)
    stats = d.groupBy(*k).agg(*[e for i, c in enumerate(cols) for e in (
        F.avg(F.col(c).cast("double")).alias(f"__m{i}"), F.stddev_samp(F.col(c).cast("double")).alias(f"__s{i}"))])
    j = join_on_keys(d, stats, k, "inner")
    z = {c: F.round(F.try_divide(F.col(c).cast("double") - F.col(f"__m{i}"), F.col(f"__s{i}")), scale)
         for i, c in enumerate(cols)}
    out = j.withColumns(z).select(*d.columns)
    return drop_key_columns(out)


def quartiles(df: DataFrame, cols: list[str], keys: list[str], exact: bool = True,
              relative_error: float = 0.01) -> DataFrame:
    """Per key and measure: first and third quartiles as observed values.

    Exact mode returns the smallest value with at least 25% (75%) of the
    values at or below it. Approximate mode uses Spark's quantile sketch with
    ten times the requested accuracy, so the rank error stays inside
    ``floor(relative_error * n)``.
    """
    d, k = with_key_columns(df, keys)
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        if exact:
            aggs += [F.expr(f"percentile_disc(0.25) WITHIN GROUP (ORDER BY CAST(`{c}` AS DOUBLE))").alias(f"a{i}"),
                     F.expr(f"percentile_disc(0.75) WITHIN GROUP (ORDER BY CAST(`{c}` AS DOUBLE))").alias(f"b{i}")]
        else:
            accuracy = int(round(10 / relative_error))
            q = F.percentile_approx(x, [0.25, 0.75], accuracy)
            aggs += [q[0].alias(f"a{i}"), q[1].alias(f"b{i}")]
    wide = d.groupBy(*k).agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("variable"), F.col(f"a{i}").alias("q1"), F.col(f"b{i}").alias("q3"))
                     for i, c in enumerate(cols)])
    return drop_key_columns(wide.select(*k, F.inline(rows)))


def iqr_fences(quart: DataFrame, keys: list[str], k: float = 1.5, scale: int = 2) -> DataFrame:
    """Fences ``Q1 - k*IQR`` and ``Q3 + k*IQR`` in DECIMAL, each rounded half away from zero."""
    q1 = F.col("q1").cast("decimal(20,2)")
    q3 = F.col("q3").cast("decimal(20,2)")
    iqr = q3 - q1
    kk = F.lit(Decimal(str(k)))
    return quart.select(
        *keys, "variable",
        F.col("q1").alias("Q1"), F.col("q3").alias("Q3"),
        F.round(iqr, scale).cast("double").alias("IQR"),
        F.round(q1 - kk * iqr, scale).cast("double").alias("Lower_limit"),
        F.round(q3 + kk * iqr, scale).cast("double").alias("Upper_limit"))


def flag_column(value: str = "value", lower: str = "Lower_limit", upper: str = "Upper_limit"):
    """'high' above the upper fence, 'low' below the lower one, 'inside' otherwise; NULL for NULL."""
    v = F.col(value)
    return (F.when(v.isNull(), F.lit(None).cast("string"))
            .when(v > F.col(upper), F.lit("high"))
            .when(v < F.col(lower), F.lit("low"))
            .otherwise(F.lit("inside")))


def clamp_column(value, lower, upper):
    """Clamp to ``[lower, upper]``: strict comparisons, upper first; NULL stays NULL."""
    return F.when(value > upper, upper).when(value < lower, lower).otherwise(value)


def flag_outliers(z: DataFrame, fences: DataFrame, cols: list[str], keys: list[str], ids: list[str]) -> DataFrame:
    """Every observation of ``cols`` beside its key's fences, flagged low, inside or high."""
    long = unpivot(z, keys + [c for c in ids if c not in keys], cols)
    f = fences.select(*keys, "variable", "Lower_limit", "Upper_limit")
    j = join_on_keys(long, f, keys + ["variable"], "left")
    return j.withColumn("flag", flag_column())


def clamp_outliers(z: DataFrame, fences: DataFrame, cols: list[str], keys: list[str]) -> DataFrame:
    """Clamp the chosen measures to their key's fences, once; other columns pass through."""
    d, k = with_key_columns(z, keys)
    f = fences if keys else fences.withColumn(k[0], F.lit(0))
    wide = f.filter(F.col("variable").isin(cols)).groupBy(*k).agg(*[e for i, c in enumerate(cols) for e in (
        F.max(F.when(F.col("variable") == c, F.col("Lower_limit"))).alias(f"__lo{i}"),
        F.max(F.when(F.col("variable") == c, F.col("Upper_limit"))).alias(f"__hi{i}"))])
    j = join_on_keys(d, wide, k, "left")
    clamped = {c: clamp_column(F.col(c), F.col(f"__lo{i}"), F.col(f"__hi{i}")) for i, c in enumerate(cols)}
    return drop_key_columns(j.withColumns(clamped).select(*d.columns))
