"""Cleaning, regression and forecasts for the whole country: one series per measure instead of one per state."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ruralcast.catalog import replace_table
from ruralcast.functions.dates import months_after
from ruralcast.operators.cleaning import clamp_outliers, iqr_fences, quartiles, zscore
from ruralcast.operators.regression import correlation_long, error_metrics, ols_fit, ols_predict
from ruralcast.operators.sarima import CANDIDATE_MODELS, DEFAULT_MODEL
from ruralcast.operators.seasonal import fit_models
from ruralcast.operators.series import acf_table, pacf_table, series_arrays
from ruralcast.plans.cleaning import CLAMPED_MEASURES, FENCE_COLUMNS
from ruralcast.plans.diagnostics import adf_rows, with_verdict
from ruralcast.plans.forecast import STEPS, fit_table, fitted_diagnostics, fitted_rows, forecast_rows, rank_models, score_rows, \
    summary_rows, timeline_rows
from ruralcast.plans.regression import MODELS
from ruralcast.plans.tables import PANEL_MEASURES, national_rows
from ruralcast.session import write_step
from ruralcast.sources.raw import RawSources


def standardize_country(panel: DataFrame, out_dir: str | None = None) -> DataFrame:
    """z-scores over all months, twelve measures clamped to their fences; writes both as named tables."""
    z = write_step(zscore(panel, PANEL_MEASURES, []), "national-zscores")
    fences = replace_table(iqr_fences(quartiles(z, PANEL_MEASURES, []), []).select(*FENCE_COLUMNS[1:]), "national_fences", out_dir, period=None)
    return replace_table(clamp_outliers(z, fences, CLAMPED_MEASURES, []).select("Date_event", *PANEL_MEASURES), "national_standardized_panel", out_dir)


def report_regressions(std: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Both fits with their errors; writes them, the scored months and the correlation matrix as named tables."""
    fits, scored = [], []
    for model, (target, features) in MODELS.items():
        fit = write_step(ols_fit(std, target, features, []), f"national-{model}")
        fits.append(fit.withColumn("model", F.lit(model)))
        scored.append(ols_predict(std, fit, target, features, [], ["Date_event"]).select(F.lit(model).alias("model"), "*"))
    rows = replace_table(reduce(DataFrame.unionByName, scored), "national_scored_rows", out_dir)
    replace_table(correlation_long(std, PANEL_MEASURES, []), "national_correlations", out_dir, period=None)
    models = std.sparkSession.createDataFrame([(m,) for m in MODELS], "model string")
    report = models.join(reduce(DataFrame.unionByName, fits), "model", "left").join(error_metrics(rows, ["model"]).drop("n"), "model", "left")
    return replace_table(report.select("model", F.coalesce("n", F.lit(0)).cast("long").alias("n"), F.coalesce("status", F.lit("too_short")).alias("status"),
                                       "intercept", "coefficients", "mae", "mse", "rmse"), "national_regressions", out_dir, period=None)


def report_forecast(std: DataFrame, out_dir: str | None = None, measure: str = "Qty_credit", min_length: int = 14) -> DataFrame:
    """Diagnose one standardized measure, compare the candidate models and forecast six months with the default one.

    Writes autocorrelations, candidate scores, the default model's summary and
    residual diagnostics, and the timeline as named tables. A series that is
    constant or shorter than ``min_length`` gets its six months without any figures.
    """
    key = ["variable"]
    values = std.select(F.lit(measure).alias("variable"), "Date_event", F.col(measure).alias("value"))
    arrays = write_step(series_arrays(values, key, "Date_event", "value", drop_nulls=True), "national-series")
    replace_table(acf_table(arrays, key).join(pacf_table(arrays, key).withColumnRenamed("band", "pacf_band"), key + ["lag"], "full"), "national_autocorrelation", out_dir)
    usable = arrays.where((F.size("y") >= min_length) & (F.array_min("y") < F.array_max("y")))
    fits = write_step(fit_models(usable, key, CANDIDATE_MODELS, with_std_errors=True), "national-fits")
    scores = replace_table(score_rows(fits, key), "national_model_scores", out_dir)
    default = fits.where(F.col("model") == DEFAULT_MODEL).withColumns({"phi": F.col("params")[0], "seasonal_phi": F.col("params")[1]})
    replace_table(summary_rows(default, key), "national_model_summary", out_dir)
    replace_table(fitted_diagnostics(default, key), "national_residual_diagnostics", out_dir)

    months = values.groupBy(*key).agg(F.max("Date_event").alias("last")).select(*key, F.posexplode(months_after(F.col("last"), STEPS)).alias("i", "Date_event"))
    steps = months.select(*key, (F.col("i") + 1).cast("int").alias("step"), "Date_event")
    ahead = forecast_rows(default.where("status = 'ok'"), key).drop("Date_event")
    future = write_step(steps.join(ahead, key + ["step"], "left"), "national-forecast")
    replace_table(timeline_rows(arrays, fitted_rows(default, key), future, key), "national_timeline", out_dir)
    best = rank_models(scores.where("status = 'ok'"), key).where("chosen").select(*key, F.col("model").alias("best_model"))
    verdict = with_verdict(adf_rows(usable, key)).select(*key, "stationary", "p_value")
    found = future.join(verdict, key, "left").join(best, key, "left").join(fit_table(default, key), key, "left")
    return replace_table(found.select("step", "Date_event", "stationary", "p_value", "best_model", "phi", "seasonal_phi", "sigma2", "loglik", "forecast"),
                         "national_forecast", out_dir)


# ---------------------------------------------------------------------------
# Jobs over a folder of raw tables
# ---------------------------------------------------------------------------

def national_standardized_panel(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The cleaning job for the whole country."""
    return standardize_country(write_step(national_rows(RawSources(spark, source_dir)), "national-panel"), out_dir)


def national_regression_report(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The regression job for the whole country."""
    return report_regressions(national_standardized_panel(spark, source_dir, out_dir), out_dir)


def national_forecast_report(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The time-series job for the whole country."""
    return report_forecast(national_standardized_panel(spark, source_dir, out_dir), out_dir)
