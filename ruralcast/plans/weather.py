"""Station weather readings averaged per state and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ruralcast.functions.dates import month_start, parse_dmy
from ruralcast.sources.raw import RawSources

# Station reading -> panel measure.
WEATHER_FIELDS = [("rain_days", "Days_rainfall"), ("rain_total_mm", "Total_rainfall"),
                  ("pressure_hpa", "Atmospheric_pressure"), ("temp_mean_c", "Temperature")]


def mean_weather(weather: DataFrame, keys: list[str]) -> DataFrame:
    """Mean readings per group and month over distinct rows; faulty readings are kept. No keys: the whole country."""
    rows = weather.dropDuplicates().withColumn("_d", parse_dmy("measured_on")).filter(F.col("_d").isNotNull())
    return rows.groupBy(*keys, month_start("_d").alias("Date_event")).agg(
        *[F.avg(src).alias(dst) for src, dst in WEATHER_FIELDS],
        F.countDistinct("station_id").alias("n_stations"))


def weather_state_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average station weather readings per state and month."""
    return mean_weather(RawSources(spark, source_dir)("weather_monthly"), ["state"])
