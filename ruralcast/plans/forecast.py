"""The time-series job: seasonal models of every demand series, their scores and forecasts.

Every municipality's demand series is fitted in parallel (see
``operators.seasonal.fit_models``); models, scores and forecasts are tables.
Forecasts always come from the default model ``(1,0,0)(1,0,0,12)``; the
candidate grid is ranked by AIC to report the best-fitting model beside them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ruralcast.catalog import replace_table
from ruralcast.functions.dates import months_after
from ruralcast.functions.numbers import norm_cdf
from ruralcast.operators import sarima as sm
from ruralcast.operators.keys import join_on_keys
from ruralcast.operators.seasonal import fit_models, sar_forecast, sar_predictions, with_residual_diagnostics
from ruralcast.plans.diagnostics import MUNICIPALITY, adf_rows, demand_arrays, long_series, with_verdict
from ruralcast.plans.cleaning import standardized_of
from ruralcast.operators.series import acf_table, pacf_table, series_arrays
from ruralcast.session import table_root
from ruralcast.sources.raw import RawSources

STEPS = 6
# Coefficients of the given-coefficient model used by the fixed-model reports.
FIXED_PHI = 0.5
FIXED_SEASONAL_PHI = 0.4


def default_fits(arrays: DataFrame, keys: list[str], min_length: int = 1) -> DataFrame:
    fits = fit_models(arrays, keys, [sm.DEFAULT_MODEL], min_length=min_length)
    return fits.withColumn("phi", F.col("params")[0]).withColumn("seasonal_phi", F.col("params")[1])


def fit_table(fits: DataFrame, keys: list[str]) -> DataFrame:
    ok = F.col("status") == "ok"
    return fits.select(*keys, F.when(ok, F.col("phi")).alias("phi"),
                       F.when(ok, F.col("seasonal_phi")).alias("seasonal_phi"),
                       "sigma2", "loglik", "aic", "bic", "status")


def fitted_rows(fits: DataFrame, keys: list[str]) -> DataFrame:
    """One row per period of each fitted series: actual, one-step prediction and residual."""
    ok = fits.filter(F.col("status") == "ok")
    z = ok.select(*keys, F.posexplode(F.arrays_zip("periods", "y", "errors")).alias("i", "r"))
    return z.select(*keys, F.col("r.periods").alias("Date_event"), (F.col("i") + 1).cast("int").alias("t"),
                    F.col("r.y").alias("actual"), (F.col("r.y") - F.col("r.errors")).alias("fitted"),
                    F.col("r.errors").alias("residual"))


def forecast_rows(fits: DataFrame, keys: list[str], steps: int = STEPS, phi=None, sphi=None) -> DataFrame:
    """``steps`` monthly forecasts per series by the seasonal AR recursion."""
    phi = F.col("phi") if phi is None else phi
    sphi = F.col("seasonal_phi") if sphi is None else sphi
    last = F.element_at("periods", -1)
    f = fits.select(*keys, F.arrays_zip(months_after(last, steps).alias("d"),
                                        sar_forecast(F.col("y"), phi, sphi, steps).alias("f")).alias("_z"))
    z = f.select(*keys, F.posexplode("_z").alias("i", "r"))
    return z.select(*keys, (F.col("i") + 1).cast("int").alias("step"), F.col("r.d").alias("Date_event"),
                    F.col("r.f").alias("forecast"))


def grid_scores(arrays: DataFrame, keys: list[str], models: list[str] = sm.CANDIDATE_MODELS) -> DataFrame:
    return score_rows(fit_models(arrays, keys, models), keys)


def score_rows(fits: DataFrame, keys: list[str]) -> DataFrame:
    """Likelihood, information criteria and one-step error of each fit."""
    rmse = F.sqrt(F.aggregate("errors", F.lit(0.0), lambda a, e: a + e * e) / F.col("n"))
    return fits.select(*keys, "model", "loglik", "aic", "bic", rmse.alias("rmse"), "status")


def rank_models(scores: DataFrame, keys: list[str]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(F.asc_nulls_last("aic"), F.asc("model"))
    r = F.row_number().over(w).cast("int")
    return scores.select(*keys, "model", "aic", r.alias("rank")).withColumn("chosen", F.col("rank") == 1)


def summary_rows(fits: DataFrame, keys: list[str], models: list[str] = sm.CANDIDATE_MODELS) -> DataFrame:
    """Per fitted model and coefficient: estimate, standard error, z, p-value and 95% interval."""
    names = F.create_map(*[v for m in models
                           for v in (F.lit(m), F.array(*[F.lit(p) for p in sm.parse_spec(m).param_names
                                                         + ["sigma2"]]))])
    ok = fits.filter(F.col("status") == "ok")
    est = F.concat(F.col("params"), F.array(F.col("sigma2")))
    k = F.size(est)
    ln = F.log(F.col("n").cast("double"))
    z = ok.select(*keys, "model", "n", "loglik",
                  (F.lit(-2.0) * F.col("loglik") + F.lit(2.0) * k * F.log(ln)).alias("hqic"),
                  F.posexplode(F.arrays_zip(names[F.col("model")].alias("param"), est.alias("coef"),
                                            F.col("std_errors").alias("std_err"))).alias("i", "r"))
    se = F.col("r.std_err")
    zz = F.try_divide(F.col("r.coef"), se)
    return z.select(*keys, "model", F.col("r.param").alias("param"), F.col("r.coef").alias("coef"),
                    se.alias("std_err"), zz.alias("z"),
                    (F.lit(2.0) * (F.lit(1.0) - norm_cdf(F.abs(zz)))).alias("p_value"),
                    (F.col("r.coef") - F.lit(1.959964) * se).alias("ci_lower"),
                    (F.col("r.coef") + F.lit(1.959964) * se).alias("ci_upper"),
                    "n", "loglik", "hqic")


def fitted_diagnostics(fits: DataFrame, keys: list[str]) -> DataFrame:
    """Residual diagnostics of each fitted model on its standardized residuals."""
    ok = fits.filter(F.col("status") == "ok")
    std = F.transform(F.arrays_zip("errors", "scale"),
                      lambda r: r["errors"] / F.sqrt(F.col("sigma2") * r["scale"]))
    d = with_residual_diagnostics(ok.select(*keys, "model", "n", std.alias("_std")), "_std")
    return d.select(*keys, "model", "n", "ljung_box", "lb_p_value", "jarque_bera", "jb_p_value",
                    F.col("variance_ratio").alias("heteroskedasticity"), "skew",
                    (F.col("kurt") + F.lit(3.0)).alias("kurtosis"))


def fixed_fitted_rows(arrays: DataFrame, keys: list[str], phi: float, sphi: float) -> DataFrame:
    p = arrays.select(*keys, "periods", "y", F.explode(sar_predictions(F.col("y"), phi, sphi)).alias("p"))
    t = F.col("p.t")
    actual = F.col("y")[t - 1]
    return p.select(*keys, F.col("periods")[t - 1].alias("Date_event"), t.cast("int").alias("t"),
                    actual.alias("actual"), F.col("p.fitted").alias("fitted"),
                    (actual - F.col("p.fitted")).alias("residual"))


def timeline_rows(arrays: DataFrame, fitted: DataFrame, future: DataFrame, keys: list[str]) -> DataFrame:
    """Each series' months in one table: those observed with their ``fitted`` values, then those of ``future``."""
    nothing = F.lit(None).cast("double")
    history = arrays.select(*keys, F.explode(F.arrays_zip("periods", "y")).alias("r")).select(
        *keys, F.col("r.periods").alias("Date_event"), F.col("r.y").alias("actual"))
    observed = history.join(fitted.select(*keys, "Date_event", "fitted"), keys + ["Date_event"], "left").select(
        *keys, "Date_event", F.lit("history").alias("kind"), "actual", "fitted", nothing.alias("forecast"))
    return observed.unionByName(future.select(
        *keys, "Date_event", F.lit("forecast").alias("kind"), nothing.alias("actual"), nothing.alias("fitted"), "forecast"))


def backtest_rows(arrays: DataFrame, keys: list[str], held_out: int = STEPS, season: int = 12) -> DataFrame:
    """Fit the default model without the last ``held_out`` months of each series, forecast these and measure the errors.

    ``naive_mae`` is the error of repeating the same months of the year before; it
    needs no fit. Series too short for the comparison have NULL there.
    """
    known = F.size("y") - held_out
    cut = arrays.where(known > 0).select(*keys, F.slice("periods", 1, known).alias("periods"), F.slice("y", 1, known).alias("y"),
                                         F.slice("y", known + 1, held_out).alias("held"),
                                         F.when(known >= season, F.slice("y", F.greatest(known - season, F.lit(0)) + 1, held_out)).alias("year_before"))

    def mean_error(guess: str, size: Callable[[Column], Column]) -> Column:
        return F.aggregate(F.zip_with("held", guess, lambda a, b: size(a - b)), F.lit(0.0), lambda s, e: s + e) / held_out

    fits = default_fits(cut.select(*keys, "periods", "y"), keys)
    tested = join_on_keys(cut.select(*keys, "held", "year_before"), fits.drop("periods"), keys).withColumn(
        "forecasts", F.when(F.col("status") == "ok", sar_forecast(F.col("y"), F.col("phi"), F.col("seasonal_phi"), held_out)))
    return tested.select(*keys, "status", "phi", "seasonal_phi", "sigma2", "loglik", "forecasts",
                         mean_error("forecasts", F.abs).alias("mae"), F.sqrt(mean_error("forecasts", lambda e: e * e)).alias("rmse"),
                         mean_error("year_before", F.abs).alias("naive_mae"))


# ---------------------------------------------------------------------------
# Jobs over a folder of raw tables
# ---------------------------------------------------------------------------

def _demand(spark: SparkSession, source_dir: str) -> DataFrame:
    arrays = demand_arrays(RawSources(spark, source_dir))
    return arrays.select(*MUNICIPALITY, "periods", F.transform("y", lambda v: v.cast("double")).alias("y"))


def _default(spark: SparkSession, source_dir: str) -> DataFrame:
    return default_fits(_demand(spark, source_dir), MUNICIPALITY).checkpoint()


def sarima_fit(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Maximum-likelihood fit of (1,0,0)(1,0,0,12) for every demand series; writes the model table."""
    table = fit_table(_default(spark, source_dir), MUNICIPALITY)
    return replace_table(table, "sarima_models", out_dir)


def sarima_fitted(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-step predictions and residuals of the fitted default model over each history."""
    return fitted_rows(_default(spark, source_dir), MUNICIPALITY)


def seasonal_forecast(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Six monthly forecasts per demand series from the fitted default model; writes them."""
    fits = _default(spark, source_dir).filter(F.col("status") == "ok")
    return replace_table(forecast_rows(fits, MUNICIPALITY), "seasonal_forecast", out_dir)


def sarima_grid(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Five candidate models per demand series, scored; writes the scores table."""
    scores = grid_scores(_demand(spark, source_dir), MUNICIPALITY)
    return replace_table(scores, "sarima_scores", out_dir)


def model_selection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Candidate models of each demand series ranked by AIC; rank 1 is chosen."""
    return rank_models(sarima_grid(spark, source_dir), MUNICIPALITY)


def model_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per fitted candidate model: coefficient table with standard errors, plus n, log-likelihood, HQIC."""
    fits = fit_models(_demand(spark, source_dir), MUNICIPALITY, sm.CANDIDATE_MODELS, with_std_errors=True).checkpoint()
    return summary_rows(fits, MUNICIPALITY, sm.CANDIDATE_MODELS)


def sarima_residual_diagnostics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ljung-Box, Jarque-Bera, heteroskedasticity, skewness and kurtosis per fitted candidate model."""
    fits = fit_models(_demand(spark, source_dir), MUNICIPALITY, sm.CANDIDATE_MODELS).checkpoint()
    return fitted_diagnostics(fits, MUNICIPALITY)


def forecast_report(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per demand series: stationarity verdict, AIC-best candidate and six default-model forecasts.

    Writes the diagnostics, candidate scores and forecast tables.
    """
    root = table_root(spark, out_dir)
    arrays = _demand(spark, source_dir).checkpoint()
    verdict = replace_table(with_verdict(adf_rows(arrays, MUNICIPALITY)), "stationarity", root)
    replace_table(acf_table(arrays, MUNICIPALITY), "demand_acf", root)
    replace_table(pacf_table(arrays, MUNICIPALITY), "demand_pacf", root)
    scores = replace_table(grid_scores(arrays, MUNICIPALITY), "sarima_scores", root)
    best = rank_models(scores, MUNICIPALITY).filter(F.col("rank") == 1).select(
        *MUNICIPALITY, F.col("model").alias("best_model"))
    fits = default_fits(arrays, MUNICIPALITY).checkpoint()
    fc = replace_table(forecast_rows(fits.filter(F.col("status") == "ok"), MUNICIPALITY), "seasonal_forecast", root)
    steps = arrays.select(*MUNICIPALITY, F.posexplode(months_after(F.element_at("periods", -1), STEPS))
                          .alias("i", "Date_event")).select(*MUNICIPALITY, (F.col("i") + 1).cast("int").alias("step"),
                                                            "Date_event")
    out = (steps.join(verdict.select(*MUNICIPALITY, "stationary", "p_value"), MUNICIPALITY, "left")
           .join(best, MUNICIPALITY, "left")
           .join(fc.select(*MUNICIPALITY, "step", "forecast"), MUNICIPALITY + ["step"], "left"))
    return out.select(*MUNICIPALITY, "step", "Date_event", "stationary", "p_value", "best_model", "forecast")


def panel_seasonal_forecast(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Default seasonal model fitted to each state's standardized Qty_credit, six forecasts in z units."""
    longs = long_series(standardized_of(RawSources(spark, source_dir))).filter(F.col("variable") == "Qty_credit")
    arrays = series_arrays(longs, ["state"], "Date_event", "value", drop_nulls=True)
    last = long_series_last(longs)
    fits = default_fits(arrays, ["state"], min_length=14).checkpoint()
    ok = F.col("status") == "ok"
    fc = forecast_rows(fits.filter(ok), ["state"])
    steps = last.select("state", F.posexplode(months_after(F.col("last_month"), STEPS)).alias("i", "Date_event")) \
        .select("state", (F.col("i") + 1).cast("int").alias("step"), "Date_event")
    est = fits.select("state", F.when(ok, F.col("phi")).alias("phi"),
                      F.when(ok, F.col("seasonal_phi")).alias("seasonal_phi"),
                      F.when(ok, F.col("loglik")).alias("loglik"))
    out = steps.join(est, "state", "left").join(fc.select("state", "step", "forecast"), ["state", "step"], "left")
    res = out.select("state", "step", "Date_event", "phi", "seasonal_phi", "loglik", "forecast")
    return replace_table(res, "panel_seasonal_forecast", out_dir)


def long_series_last(longs: DataFrame) -> DataFrame:
    """Each state's last panel month."""
    return longs.groupBy("state").agg(F.max("Date_event").alias("last_month"))


def sarima_fixed_fitted(spark: SparkSession, source_dir: str, phi: float = FIXED_PHI,
                        sphi: float = FIXED_SEASONAL_PHI) -> DataFrame:
    """One-step predictions and residuals of the seasonal AR model with given coefficients, t = 14..n."""
    return fixed_fitted_rows(_demand(spark, source_dir), MUNICIPALITY, phi, sphi)


def sarima_fixed_forecast(spark: SparkSession, source_dir: str, phi: float = FIXED_PHI,
                          sphi: float = FIXED_SEASONAL_PHI) -> DataFrame:
    """Six monthly forecasts of the seasonal AR model with given coefficients."""
    return forecast_rows(_demand(spark, source_dir), MUNICIPALITY, phi=F.lit(phi), sphi=F.lit(sphi))


def forecast_timeline(spark: SparkSession, source_dir: str, phi: float = FIXED_PHI,
                      sphi: float = FIXED_SEASONAL_PHI) -> DataFrame:
    """History, fit and forecast of every demand series on one monthly axis."""
    arrays = _demand(spark, source_dir)
    return timeline_rows(arrays, fixed_fitted_rows(arrays, MUNICIPALITY, phi, sphi),
                         forecast_rows(arrays, MUNICIPALITY, phi=F.lit(phi), sphi=F.lit(sphi)), MUNICIPALITY)


def forecast_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Errors of the default model's forecasts for the last six months, which its fit has not seen, per demand series."""
    return backtest_rows(_demand(spark, source_dir), MUNICIPALITY)


def residual_diagnostics_fixed(spark: SparkSession, source_dir: str, phi: float = FIXED_PHI,
                               sphi: float = FIXED_SEASONAL_PHI) -> DataFrame:
    """Ljung-Box, Jarque-Bera and variance-ratio diagnostics of the given-coefficient residuals."""
    arrays = _demand(spark, source_dir)
    preds = arrays.select(*MUNICIPALITY, "y", sar_predictions(F.col("y"), phi, sphi).alias("_p"))
    e = preds.select(*MUNICIPALITY, F.transform("_p", lambda p: F.col("y")[p["t"] - 1] - p["fitted"]).alias("_e"))
    d = with_residual_diagnostics(e, "_e")
    return d.select(*MUNICIPALITY, "ljung_box", "lb_p_value", "jarque_bera", "jb_p_value", "skew", "kurt",
                    "variance_ratio")
