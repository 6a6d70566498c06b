"""Time-series diagnostics of the demand series and of the standardized panel's series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ruralcast.operators.adf import adf_struct
from ruralcast.operators.keys import unpivot
from ruralcast.operators.series import acf_table, mackinnon_p_value, pacf_table, series_arrays
from ruralcast.plans import contracts as con
from ruralcast.plans.cleaning import standardized_of
from ruralcast.plans.tables import PANEL_MEASURES
from ruralcast.session import ship_package
from ruralcast.sources.raw import RawSources

MUNICIPALITY = ["municipality_id"]
PANEL_SERIES = ["state", "variable"]


def demand_arrays(src: RawSources) -> DataFrame:
    """Each municipality's monthly contract counts as one ordered array."""
    return series_arrays(con.demand_calendar(src), MUNICIPALITY, "Date_event", "Qty_credit")


def long_series(std: DataFrame) -> DataFrame:
    """The panel as ``(state, variable, Date_event, t, value)``, t the month's position in its state."""
    t = F.row_number().over(Window.partitionBy("state").orderBy("Date_event"))
    numbered = std.withColumn("t", t.cast("int"))
    return unpivot(numbered, ["state", "Date_event", "t"], PANEL_MEASURES).select(
        "state", "variable", "Date_event", "t", "value")


def panel_arrays(src: RawSources) -> DataFrame:
    """Each state's measures as ordered arrays of their non-NULL values."""
    return series_arrays(long_series(standardized_of(src)), PANEL_SERIES, "Date_event", "value", drop_nulls=True)


def adf_rows(arrays: DataFrame, keys: list[str], min_length: int = 0) -> DataFrame:
    ship_package(arrays.sparkSession)
    s = adf_struct(F.col("y"))
    out = arrays.select(*keys, F.size("y").cast("int").alias("n"), s.alias("_a"))
    short = F.col("n") < min_length
    nul_i, nul_d = F.lit(None).cast("int"), F.lit(None).cast("double")
    return out.select(*keys, F.col("n").alias("n_obs"),
                      F.when(short, nul_i).otherwise(F.col("_a.used_lag")).alias("used_lag"),
                      F.when(short, nul_d).otherwise(F.col("_a.adf_stat")).alias("adf_stat"))


def with_verdict(adf: DataFrame, alpha: float = 0.05) -> DataFrame:
    p = mackinnon_p_value(F.col("adf_stat"))
    return adf.withColumn("p_value", p).withColumn(
        "stationary", F.when(F.col("p_value").isNotNull(), F.col("p_value") < F.lit(alpha)))


# ---------------------------------------------------------------------------
# Jobs over a folder of raw tables
# ---------------------------------------------------------------------------

def extract_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """The standardized panel as ordered long series, one per state and measure."""
    return long_series(standardized_of(RawSources(spark, source_dir)))


def acf(spark: SparkSession, source_dir: str) -> DataFrame:
    """Autocorrelation at lags 0..12 with Bartlett bands for every municipality demand series."""
    return acf_table(demand_arrays(RawSources(spark, source_dir)), MUNICIPALITY)


def pacf(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yule-Walker partial autocorrelation for every municipality demand series."""
    return pacf_table(demand_arrays(RawSources(spark, source_dir)), MUNICIPALITY)


def adf_test(spark: SparkSession, source_dir: str) -> DataFrame:
    """Augmented Dickey-Fuller statistic for every municipality demand series."""
    return adf_rows(demand_arrays(RawSources(spark, source_dir)), MUNICIPALITY)


def stationarity_verdict(spark: SparkSession, source_dir: str) -> DataFrame:
    """p-value of each demand series' Dickey-Fuller statistic and a verdict at the 5% level."""
    adf = adf_test(spark, source_dir)
    return with_verdict(adf).select("municipality_id", "adf_stat", "p_value", "stationary")


def panel_acf(spark: SparkSession, source_dir: str) -> DataFrame:
    """Autocorrelation with Bartlett bands for each state's standardized panel series."""
    return acf_table(panel_arrays(RawSources(spark, source_dir)), PANEL_SERIES)


def panel_pacf(spark: SparkSession, source_dir: str) -> DataFrame:
    """Partial autocorrelation with bands for each state's standardized panel series."""
    return pacf_table(panel_arrays(RawSources(spark, source_dir)), PANEL_SERIES)


def panel_stationarity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dickey-Fuller test and verdict for each state's standardized panel series."""
    adf = adf_rows(panel_arrays(RawSources(spark, source_dir)), PANEL_SERIES, min_length=8)
    adf = adf.withColumn("used_lag", F.when(F.col("adf_stat").isNotNull(), F.col("used_lag")))
    return with_verdict(adf).select(*PANEL_SERIES, "n_obs", "used_lag", "adf_stat", "p_value", "stationary")
