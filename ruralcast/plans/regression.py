"""The regression job: correlation matrix and two least-squares fits per state on the standardized panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ruralcast.catalog import replace_table
from ruralcast.operators.cleaning import column_moments
from ruralcast.operators.keys import join_on_keys
from ruralcast.operators.regression import correlation_long, correlation_square, error_metrics, ols_fit, \
    ols_predict, variance_inflation
from ruralcast.plans.cleaning import panel_of, standardize, standardized_of
from ruralcast.plans.tables import PANEL_MEASURES
from ruralcast.session import table_root, write_step
from ruralcast.sources.raw import RawSources

# model -> (target, features); coefficient columns are named after the features.
MODELS = {
    "demand": ("Qty_credit", ["Value_credit", "Market_pib", "Rate_igpm"]),
    "value": ("Value_credit", ["Qty_credit", "Points_ice", "Rate_selic"]),
}


def fit_model(std: DataFrame, model: str) -> DataFrame:
    target, features = MODELS[model]
    return ols_fit(std, target, features, ["state"])


def flat_fit(fit: DataFrame, model: str) -> DataFrame:
    """A fit with one column per coefficient, named ``coef_<feature>``."""
    _, features = MODELS[model]
    coefs = [F.col("coefficients")[i].alias(f"coef_{f.lower()}") for i, f in enumerate(features)]
    return fit.select("state", "n", "intercept", *coefs, "status")


def scored_rows(std: DataFrame, fits: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for model, (target, features) in MODELS.items():
        p = ols_predict(std, fits[model], target, features, ["state"], ["Date_event"])
        parts.append(p.select("state", F.lit(model).alias("model"), "Date_event", "actual", "predicted", "residual"))
    return parts[0].unionByName(parts[1])


def model_table(fits: dict[str, DataFrame], metrics: DataFrame) -> DataFrame:
    rows = None
    for model, fit in fits.items():
        r = fit.select("state", F.lit(model).alias("model"), "n", "status", "intercept", "coefficients")
        rows = r if rows is None else rows.unionByName(r)
    j = rows.join(metrics.drop("n"), ["state", "model"], "left")
    ok = F.col("status") == "ok"
    return j.select("state", "model", "n", "status",
                    F.when(ok, F.col("intercept")).alias("intercept"),
                    F.when(ok, F.col("coefficients")).alias("coefficients"),
                    *[F.when(ok, F.col(c)).alias(c) for c in ("mae", "mse", "rmse")])


def collinearity(std: DataFrame, correlations: DataFrame, fits: dict[str, DataFrame]) -> DataFrame:
    """For each feature of both regressions: is it closer to another feature than to the target, and its variance inflation."""
    parts = []
    for model, (target, features) in MODELS.items():
        own = correlations.where(F.col("var_a").isin(features) & F.col("var_b").isin([target, *features]) & (F.col("var_a") != F.col("var_b")))
        by_feature = own.groupBy("state", F.col("var_a").alias("feature")).agg(
            F.max(F.when(F.col("var_b") == target, F.col("corr"))).alias("corr_target"),
            F.max(F.when(F.col("var_b") != target, F.abs("corr"))).alias("max_corr_feature"))
        factors = variance_inflation(std.where(F.col(target).isNotNull()), features, ["state"]).join(
            fits[model].where("status = 'ok'").select("state"), "state", "left_semi")
        parts.append(by_feature.join(factors, ["state", "feature"], "left").select(
            "state", F.lit(model).alias("model"), "feature", "corr_target", "max_corr_feature",
            (F.col("max_corr_feature") > F.abs("corr_target")).alias("collinear"), "vif"))
    return parts[0].unionByName(parts[1])


def shifted_predictions(std: DataFrame, fits: DataFrame, moments: DataFrame, measure: str = "Rate_selic",
                        shifts: tuple[float, ...] = (-1.0, 0.0, 1.0)) -> DataFrame:
    """The value regression at each state's latest complete month, with ``measure`` moved by ``shifts`` of its own unit.

    ``moments`` holds mean and deviation of the measures before standardizing:
    they turn a shift into standard units, and the prediction back into reais.
    """
    target, features = MODELS["value"]
    latest = std.dropna(subset=features).groupBy("state").agg(F.max(F.struct("Date_event", *features)).alias("at"))
    scale = moments.groupBy("state").agg(*[F.max(F.when(F.col("variable") == v, F.col(c))).alias(name) for v, c, name in (
        (measure, "sd", "measure_sd"), (target, "sd", "target_sd"), (target, "mean", "target_mean"))])
    rows = join_on_keys(join_on_keys(fits.where("status = 'ok'"), latest, ["state"]), scale, ["state"]) \
        .withColumn("shift", F.explode(F.array(*[F.lit(float(s)) for s in shifts])))
    predicted = F.col("intercept")
    for i, f in enumerate(features):
        value = F.col(f"at.{f}")
        predicted = predicted + F.col("coefficients")[i] * (value + F.col("shift") / F.col("measure_sd") if f == measure else value)
    return rows.select("state", "shift", F.col("at.Date_event").alias("Date_event"), predicted.alias("predicted_z"),
                       (predicted * F.col("target_sd") + F.col("target_mean")).alias("Value_credit"))


def _std(spark: SparkSession, source_dir: str) -> DataFrame:
    return standardized_of(RawSources(spark, source_dir))


def _fits(std: DataFrame) -> dict[str, DataFrame]:
    return {m: fit_model(std, m).checkpoint() for m in MODELS}


# ---------------------------------------------------------------------------
# Jobs over a folder of raw tables
# ---------------------------------------------------------------------------

def correlation_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson correlation of every pair of standardized panel measures per state, long form."""
    return correlation_long(_std(spark, source_dir), PANEL_MEASURES, ["state"])


def correlation_square_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The per-state correlation matrix in square form, as behind a heat map."""
    return correlation_square(correlation_matrix(spark, source_dir), PANEL_MEASURES, ["state"])


def demand_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per state, least squares of Qty_credit on Value_credit, Market_pib and Rate_igpm."""
    return flat_fit(fit_model(_std(spark, source_dir), "demand"), "demand")


def value_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per state, least squares of Value_credit on Qty_credit, Points_ice and Rate_selic."""
    return flat_fit(fit_model(_std(spark, source_dir), "value"), "value")


def ols_predict_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every panel row scored by both regressions: actual, predicted and residual."""
    std = _std(spark, source_dir)
    return scored_rows(std, _fits(std))


def regression_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """In-sample MAE, MSE and RMSE of both regressions per state."""
    return error_metrics(ols_predict_job(spark, source_dir), ["state", "model"])


def collinearity_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether the features of each regression are closer to each other than to the target, per state."""
    std = _std(spark, source_dir)
    return collinearity(std, write_step(correlation_long(std, PANEL_MEASURES, ["state"]), "correlations"), _fits(std))


def policy_rate_scenarios(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each state's credit value in reais if the policy rate were one point lower, unchanged or one point higher."""
    panel = panel_of(RawSources(spark, source_dir))
    std = standardize(panel).checkpoint()
    return shifted_predictions(std, fit_model(std, "value"), column_moments(panel, ["Value_credit", "Rate_selic"], ["state"]))


def regression_report(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The regression job: writes the model table, the scored rows and the correlation matrix."""
    root = table_root(spark, out_dir)
    std = _std(spark, source_dir)
    fits = _fits(std)
    replace_table(correlation_long(std, PANEL_MEASURES, ["state"]), "correlation_matrix", root)
    scored = replace_table(scored_rows(std, fits), "ols_predict", root)
    return replace_table(model_table(fits, error_metrics(scored, ["state", "model"])), "regression_models", root)
