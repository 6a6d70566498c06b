"""Keyed joins and reshaping shared by the operators.

Operators take a ``keys`` list (state, municipality, series, ...) so one call
serves one series or a table of them. Statistics are computed with a grouped
aggregate, which Spark combines map-side before the shuffle, and are then
joined back on the keys; this stays balanced when one key holds a large share
of the rows, where a window partitioned by that key would put them all in one
task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NO_KEY = "__all__"


def with_key_columns(df: DataFrame, keys: list[str]) -> tuple[DataFrame, list[str]]:
    """Return ``df`` and a non-empty key list, adding a constant key when ``keys`` is empty."""
    if keys:
        return df, list(keys)
    return df.withColumn(_NO_KEY, F.lit(0)), [_NO_KEY]


def drop_key_columns(df: DataFrame) -> DataFrame:
    return df.drop(_NO_KEY) if _NO_KEY in df.columns else df


def join_on_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with NULL-safe equality, keeping one copy of each key column."""
    if not keys:
        raise ValueError("join_on_keys needs at least one key")
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"__r_{k}"]) for k in keys])
    joined = left.join(r, cond, how)
    return joined.drop(*[f"__r_{k}" for k in keys])


def unpivot(df: DataFrame, ids: list[str], cols: list[str], variable: str = "variable",
            value: str = "value") -> DataFrame:
    """One row per input row and column of ``cols``, NULL values kept."""
    pairs = F.array(*[F.struct(F.lit(c).alias(variable), F.col(c).cast("double").alias(value)) for c in cols])
    return df.select(*ids, F.inline(pairs))


def struct_fields(c: Column | str, names: list[str]) -> list[Column]:
    s = F.col(c) if isinstance(c, str) else c
    return [s[n].alias(n) for n in names]
