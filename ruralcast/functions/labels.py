"""Normalization of free-text labels such as financed products.

A label is trimmed of surrounding white space, brought to Unicode NFC and
lower-cased, so ``'Soja '``, ``'SOJA'`` and a decomposed ``'café'`` become
``'soja'`` and ``'café'``. Spark has no Unicode normalization, so NFC runs in
Python, but only on the rare labels that hold characters beyond Latin-1: any
text made only of code points up to U+00FF is already in NFC, and those rows
are normalized by JVM expressions without leaving the executor.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ruralcast.session import ship_package

_LATIN1_ONLY = r"^[\x00-\xff]*$"
_ASCII_SPACE = " \t\n\r\f\v"


def _normalize_text(v: str | None) -> str | None:
    if v is None:
        return None
    return unicodedata.normalize("NFC", v.strip(_ASCII_SPACE)).lower()


@F.pandas_udf(T.StringType())
def _normalize_udf(s: pd.Series) -> pd.Series:
    return s.map(_normalize_text)


def _jvm_normalize(c: Column) -> Column:
    return F.lower(F.regexp_replace(c, r"^[ \t\n\r\f\u000B]+|[ \t\n\r\f\u000B]+$", ""))


def normalize_label_column(df: DataFrame, column: str) -> DataFrame:
    """Replace ``column`` by its normalized label; NULL stays NULL.

    Latin-1 text is handled by JVM expressions. The Arrow-batched Python
    function gets NULL in its place, so only the other labels are sent to it and
    the rows are read once.
    """
    ship_package(df.sparkSession)
    c = F.col(column)
    other = _normalize_udf(F.when(~c.rlike(_LATIN1_ONLY), c))
    return df.withColumn(column, F.coalesce(other, _jvm_normalize(c)))


def normalize_small_label_column(df: DataFrame, column: str) -> DataFrame:
    """Normalize ``column`` on a frame that is already small, such as a pre-aggregate."""
    ship_package(df.sparkSession)
    return df.withColumn(column, _normalize_udf(F.col(column)))
