"""Declared schemas of the raw input tables, and their readers.

Every source is read with a declared ``StructType``: nothing is inferred, and
Catalyst prunes the parquet scan down to the columns a job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_SCHEMAS: dict[str, T.StructType] = {
    "credit_contracts": T.StructType([
        T.StructField("contract_id", T.LongType()),
        T.StructField("revision", T.IntegerType()),
        T.StructField("municipality_id", T.IntegerType()),
        T.StructField("signed_on", T.DateType()),
        T.StructField("product", T.StringType()),
        T.StructField("program", T.StringType()),
        T.StructField("purpose", T.StringType()),
        T.StructField("amount", T.DecimalType(18, 2)),
        T.StructField("rate_pct", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("remarks", T.StringType()),
    ]),
    "certificate_issues": T.StructType([
        T.StructField("issue_id", T.LongType()),
        T.StructField("issue_date", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("issuer", T.StringType()),
        T.StructField("certificates", T.LongType()),
        T.StructField("value", T.LongType()),
        T.StructField("registered_at", T.TimestampType()),
    ]),
    "series_catalog": T.StructType([
        T.StructField("series_id", T.LongType()),
        T.StructField("code", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("frequency", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("commodity", T.StringType()),
        T.StructField("measure", T.StringType()),
    ]),
    "series_payloads": T.StructType([
        T.StructField("fetch_id", T.LongType()),
        T.StructField("series_id", T.LongType()),
        T.StructField("window_start", T.StringType()),
        T.StructField("window_end", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("payload", T.StringType()),
    ]),
    "weather_monthly": T.StructType([
        T.StructField("station_id", T.LongType()),
        T.StructField("municipality_id", T.IntegerType()),
        T.StructField("state", T.StringType()),
        T.StructField("measured_on", T.StringType()),
        T.StructField("rain_days", T.DoubleType()),
        T.StructField("rain_total_mm", T.DoubleType()),
        T.StructField("pressure_hpa", T.DoubleType()),
        T.StructField("temp_mean_c", T.DoubleType()),
    ]),
    "indicator_sheets": T.StructType([
        T.StructField("sheet", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]),
    "municipalities": T.StructType([
        T.StructField("municipality_id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("area_km2", T.DoubleType()),
    ]),
}


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``<source_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


class RawSources:
    """The raw tables of one data set, read lazily by name."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __call__(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.source_dir, name)
