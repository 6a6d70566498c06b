"""The cleaning job: standardize the panel per state, fence and clamp outliers.

Also the same cleaning on the municipality demand series, which flags
abnormal months of contract counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ruralcast.catalog import replace_table
from ruralcast.operators.cleaning import (clamp_column, clamp_outliers, column_moments, flag_column, flag_outliers,
                                          iqr_fences, quartiles, zscore)
from ruralcast.plans import contracts as con
from ruralcast.plans.tables import PANEL_KEYS, PANEL_MEASURES, build_panel, demand_table, factor_table, macro_rows, \
    panel_rows
from ruralcast.session import table_root, work_dir
from ruralcast.sources.raw import RawSources

# The measures whose outliers are clamped to their fences; the other seven keep their z-scores.
CLAMPED_MEASURES = ["Qty_credit", "Value_credit", "Rate_credit", "Qty_cra", "Price_coffee", "Price_cotton",
                    "Total_rainfall", "Atmospheric_pressure", "Temperature", "Agri_pib", "Rate_igpm", "Price_dolar"]
FENCE_COLUMNS = ["state", "variable", "Q1", "Q3", "IQR", "Lower_limit", "Upper_limit"]


def panel_of(src: RawSources) -> DataFrame:
    """The indicator panel, computed without writing, its lineage cut by a checkpoint."""
    work_dir(src.spark)
    return panel_rows(demand_table(src), factor_table(src), macro_rows(src)).checkpoint()


def panel_fences(z: DataFrame, exact: bool = True) -> DataFrame:
    return iqr_fences(quartiles(z, PANEL_MEASURES, ["state"], exact=exact), ["state"]).select(*FENCE_COLUMNS)


def standardize(panel: DataFrame, root: str | None = None) -> DataFrame:
    """z-scores per state, clamped for the twelve chosen measures; writes panel and fences under ``root``."""
    z = zscore(panel, PANEL_MEASURES, ["state"])
    fences = panel_fences(z)
    if root:
        fences = replace_table(fences, "panel_fences", root)
    else:
        fences = fences.checkpoint()
    std = clamp_outliers(z, fences, CLAMPED_MEASURES, ["state"])
    return replace_table(std, "standardized_panel", root) if root else std


def standardized_of(src: RawSources) -> DataFrame:
    """The standardized panel computed from raw tables, its lineage cut by a checkpoint."""
    return standardize(panel_of(src)).checkpoint()


def refresh(src: RawSources, root: str) -> DataFrame:
    """Run ingest, table building, panel assembly and cleaning, replacing every table."""
    panel = build_panel(src, root)
    return standardize(panel, root)


def outlier_months(calendar: DataFrame) -> DataFrame:
    """Per municipality: z-scores of monthly counts, rounded IQR fences, flags and clamped values."""
    z = zscore(calendar.select("municipality_id", "Date_event", "Qty_credit",
                               F.col("Qty_credit").cast("double").alias("z")), ["z"], ["municipality_id"])
    fences = iqr_fences(quartiles(z, ["z"], ["municipality_id"]), ["municipality_id"])
    j = z.join(fences.select("municipality_id", F.col("Lower_limit").alias("lower"),
                             F.col("Upper_limit").alias("upper")), "municipality_id", "left")
    return j.select("municipality_id", "Date_event", "Qty_credit", "z", "lower", "upper",
                    flag_column("z", "lower", "upper").alias("flag"),
                    clamp_column(F.col("z"), F.col("lower"), F.col("upper")).alias("clamped"))


# ---------------------------------------------------------------------------
# Jobs over a folder of raw tables
# ---------------------------------------------------------------------------

def column_moments_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean and sample standard deviation of every panel measure per state."""
    return column_moments(panel_of(RawSources(spark, source_dir)), PANEL_MEASURES, ["state"])


def zscore_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every panel measure standardized within its state, rounded to two places."""
    return zscore(panel_of(RawSources(spark, source_dir)), PANEL_MEASURES, ["state"])


def _zscores(spark: SparkSession, source_dir: str) -> DataFrame:
    return zscore(panel_of(RawSources(spark, source_dir)), PANEL_MEASURES, ["state"])


def quartiles_exact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact first and third quartiles of every standardized measure per state."""
    return quartiles(_zscores(spark, source_dir), PANEL_MEASURES, ["state"], exact=True)


def quartiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quartiles of every standardized measure per state within one percent rank error."""
    return quartiles(_zscores(spark, source_dir), PANEL_MEASURES, ["state"], exact=False, relative_error=0.01)


def iqr_fences_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rounded interquartile-range fences of every standardized measure per state."""
    return panel_fences(_zscores(spark, source_dir), exact=True)


def iqr_fences_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fences from quartiles with one percent rank error."""
    return panel_fences(_zscores(spark, source_dir), exact=False)


def outlier_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every standardized observation beside its fences, marked low, inside or high."""
    z = _zscores(spark, source_dir).checkpoint()
    flags = flag_outliers(z, panel_fences(z), PANEL_MEASURES, ["state"], ["Date_event"])
    return flags.select(*PANEL_KEYS, "variable", "value", "Lower_limit", "Upper_limit", "flag")


def standardized_panel(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The cleaning job: writes the standardized panel and its fences."""
    src = RawSources(spark, source_dir)
    return standardize(panel_of(src), table_root(spark, out_dir))


def indicator_refresh(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Entry point: ingest, build, assemble and clean, replacing every table; safe to rerun."""
    return refresh(RawSources(spark, source_dir), table_root(spark, out_dir))


def demand_outlier_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Abnormal demand months per municipality, with the clamped series."""
    return outlier_months(con.demand_calendar(RawSources(spark, source_dir)))
