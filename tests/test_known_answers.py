"""Operators on small invented inputs whose answers are known by hand or by NumPy."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ruralcast.functions.numbers import norm_cdf
from ruralcast.operators.cleaning import clamp_outliers, iqr_fences, quartiles, zscore
from ruralcast.operators.regression import correlation_long, error_metrics, ols_fit, ols_predict, variance_inflation
from ruralcast.operators.series import acf_table, mackinnon_p_value, pacf_table, series_arrays
from ruralcast.operators.seasonal import sar_forecast, sar_predictions, with_residual_diagnostics
from ruralcast.plans import national, regression
from ruralcast.plans.series import backfill_month_start_rows, month_start_samples


def test_zscore_quartiles_fences_and_clamp(spark):
    xs = [1, 2, 3, 4, 5, 6, 7, 40, None]
    df = spark.createDataFrame([(i, float(x) if x is not None else None) for i, x in enumerate(xs)], "id int, x double")
    z = zscore(df, ["x"], [])
    got = dict(z.select("id", "x").collect())
    assert [got[i] for i in range(8)] == [-0.58, -0.50, -0.43, -0.35, -0.27, -0.19, -0.12, 2.44]
    assert got[8] is None
    q = quartiles(z, ["x"], []).collect()[0]
    assert (q.q1, q.q3) == (-0.50, -0.19)
    f = iqr_fences(quartiles(z, ["x"], []), []).collect()[0]
    assert (f.IQR, f.Lower_limit, f.Upper_limit) == (0.31, -0.97, 0.28)
    clamped = dict(clamp_outliers(z, iqr_fences(quartiles(z, ["x"], []), []), ["x"], []).select("id", "x").collect())
    assert clamped[7] == 0.28 and clamped[8] is None and clamped[0] == -0.58


def test_zscore_is_null_for_a_constant_key(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("b", 1.0), ("b", 3.0)], "k string, x double")
    got = {(r.k, r.x) for r in zscore(df, ["x"], ["k"]).collect()}
    assert got == {("a", None), ("b", -0.71), ("b", 0.71)}


def test_correlations_pair_by_pair(spark):
    rng = np.random.default_rng(3)
    cols = [f"m{i}" for i in range(5)]
    rows = []
    for key in ("a", "b", None):
        values = rng.standard_normal((80, 5)) + 1e6 * (key == "b")  # large values with a small spread
        values[:, 1] += values[:, 0]
        values[:, 3] = 0.37  # constant
        values[rng.random((80, 5)) < 0.3] = np.nan
        values[2:, 4] = np.where(np.isnan(values[2:, 0]), values[2:, 4], np.nan)  # hardly ever beside m0
        rows += [(key, *[None if np.isnan(v) else float(v) for v in r]) for r in values]
    df = spark.createDataFrame(rows, "k string, " + ", ".join(f"{c} double" for c in cols))
    found = correlation_long(df.repartition(7), cols, ["k"], scale=6)
    got = {(r.k, r.var_a, r.var_b): r["corr"] for r in found.collect()}
    assert len(got) == found.count() == 3 * 25
    for (key, a, b), r in got.items():
        both = np.array([[row[1 + cols.index(c)] for c in (a, b)] for row in rows if row[0] == key], float)
        both = both[~np.isnan(both).any(axis=1)]
        if len(both) < 2 or np.ptp(both, axis=0).min() == 0:
            assert r is None
        else:
            assert r == pytest.approx(np.corrcoef(both.T)[0, 1], abs=2e-6)
        assert r == got[key, b, a]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate posexplode") < plan.index("MapInArrow")  # pairs are made of sums, not of rows


def test_approximate_quartiles_equal_exact_below_one_hundred_values(spark):
    rows = [(float(v),) for v in np.random.default_rng(3).normal(size=80).round(2)]
    df = spark.createDataFrame(rows, "x double").repartition(7)
    exact = quartiles(df, ["x"], [], exact=True).collect()[0]
    approx = quartiles(df, ["x"], [], exact=False).collect()[0]
    assert (exact.q1, exact.q3) == (approx.q1, approx.q3)


def test_correlation_skips_nulls_pairwise_and_is_null_for_constants(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, None, 5.0), (3.0, 7.0, 5.0), (None, 1.0, 5.0), (5.0, 4.0, 5.0)],
                               "a double, b double, c double")
    got = {(r.var_a, r.var_b): r.corr for r in correlation_long(df, ["a", "b", "c"], [], scale=6).collect()}
    assert got[("a", "b")] == pytest.approx(0.397360, abs=1e-6)
    assert got[("b", "a")] == got[("a", "b")]
    assert got[("a", "a")] == 1.0
    assert got[("a", "c")] is None and got[("c", "c")] is None
    assert len(got) == 9


def test_ols_known_fit_residuals_and_metrics(spark):
    rows = [(-1.0, -1.0, 3.0), (-1.0, 1.0, -5.0), (1.0, -1.0, 5.0), (1.0, 1.0, 1.0), (0.0, 0.0, 1.0)]
    df = spark.createDataFrame([("s", i, *r) for i, r in enumerate(rows)], "k string, id int, x1 double, x2 double, y double")
    fit = ols_fit(df, "y", ["x1", "x2"], ["k"]).collect()[0]
    assert fit.status == "ok" and fit.n == 5
    assert fit.intercept == pytest.approx(1.0) and fit.coefficients == pytest.approx([2.0, -3.0])
    scored = ols_predict(df, ols_fit(df, "y", ["x1", "x2"], ["k"]), "y", ["x1", "x2"], ["k"], ["id"])
    res = dict(scored.select("id", "residual").collect())
    assert [res[i] for i in range(5)] == pytest.approx([1, -1, -1, 1, 0], abs=1e-9)
    m = error_metrics(scored, ["k"], scale=None).collect()[0]
    assert (m.mae, m.mse, m.rmse) == pytest.approx((0.8, 0.8, 0.894427), abs=1e-6)


def test_ols_reports_short_and_singular_designs(spark):
    short = spark.createDataFrame([("a", 1.0, 2.0)] * 4, "k string, x double, y double")
    assert ols_fit(short, "y", ["x"], ["k"]).collect()[0].status == "too_short"
    rows = [("b", float(i), 2.0 * i, float(i % 3)) for i in range(8)]
    collinear = spark.createDataFrame(rows, "k string, x1 double, x2 double, y double")
    fit = ols_fit(collinear, "y", ["x1", "x2"], ["k"]).collect()[0]
    assert fit.status == "singular" and fit.coefficients is None


def test_acf_and_pacf_on_a_line(spark):
    df = spark.createDataFrame([("s", i, float(i)) for i in range(1, 9)], "k string, t int, y double")
    arrays = series_arrays(df, ["k"], "t", "y")
    acf = {r.lag: (r.acf, r.band) for r in acf_table(arrays, ["k"], 3).collect()}
    assert [acf[k][0] for k in (1, 2, 3)] == pytest.approx([0.625, 0.273810, -0.029762], abs=1e-6)
    assert acf[0] == (1.0, 0.0)
    assert acf[2][1] == pytest.approx(1.959964 * math.sqrt((1 + 2 * 0.625 ** 2) / 8))
    pacf = {r.lag: r.pacf for r in pacf_table(arrays, ["k"], 3).collect()}
    assert [pacf[k] for k in (1, 2, 3)] == pytest.approx([0.625, -0.191697, -0.194022], abs=1e-6)


def test_pacf_matches_a_toeplitz_solve(spark):
    y = np.random.default_rng(7).normal(size=36).cumsum()
    df = spark.createDataFrame([("s", i, float(v)) for i, v in enumerate(y)], "k string, t int, y double")
    got = {r.lag: r.pacf for r in pacf_table(series_arrays(df, ["k"], "t", "y"), ["k"]).collect()}
    c = y - y.mean()
    r = np.array([np.sum(c[k:] * c[:len(c) - k]) for k in range(13)]) / np.sum(c * c)
    for k in range(1, 13):
        toeplitz = np.array([[r[abs(i - j)] for j in range(k)] for i in range(k)])
        assert got[k] == pytest.approx(np.linalg.solve(toeplitz, r[1:k + 1])[-1], abs=1e-9)


def test_constant_series_give_null_acf(spark):
    df = spark.createDataFrame([("s", i, 2.0) for i in range(10)], "k string, t int, y double")
    rows = acf_table(series_arrays(df, ["k"], "t", "y"), ["k"]).collect()
    assert rows and all(r.acf is None and r.band is None for r in rows)


def test_dickey_fuller_p_values(spark):
    df = spark.createDataFrame([(-3.43,), (-2.86,), (-2.57,), (0.0,), (None,)], "tau double")
    got = [r.p for r in df.select(mackinnon_p_value(F.col("tau")).alias("p")).collect()]
    assert [round(p, 4) for p in got[:4]] == [0.0100, 0.0502, 0.0994, 0.9585]
    assert got[4] is None


def test_normal_distribution_function(spark):
    xs = [-8.0, -3.0, -1.0, 0.0, 0.5, 2.0, 6.0]
    got = [r.p for r in spark.createDataFrame([(x,) for x in xs], "x double")
           .select(norm_cdf(F.col("x")).alias("p")).collect()]
    want = [0.5 * math.erfc(-x / math.sqrt(2)) for x in xs]
    assert got == pytest.approx(want, abs=1e-13)


def test_fixed_seasonal_recursion(spark):
    df = spark.createDataFrame([([float(v) for v in range(1, 15)],)], "y array<double>")
    row = df.select(sar_predictions(F.col("y"), 0.5, 0.4).alias("p"),
                    sar_forecast(F.col("y"), 0.5, 0.4, 6).alias("f")).collect()[0]
    assert [(p.t, p.fitted) for p in row.p] == [(14, pytest.approx(7.1))]
    assert row.f == pytest.approx([7.8, 4.9, 3.65, 3.225, 3.2125, 3.40625])


def test_residual_diagnostics_against_numpy(spark):
    e = np.random.default_rng(11).normal(size=23)
    df = spark.createDataFrame([([float(v) for v in e],)], "e array<double>")
    d = with_residual_diagnostics(df, "e").collect()[0]
    c = e - e.mean()
    m = len(e)
    r1 = np.sum(c[1:] * c[:-1]) / np.sum(c * c)
    skew = np.mean(c ** 3) / np.mean(c ** 2) ** 1.5
    kurt = np.mean(c ** 4) / np.mean(c ** 2) ** 2 - 3
    assert d.ljung_box == pytest.approx(m * (m + 2) * r1 ** 2 / (m - 1))
    assert d.lb_p_value == pytest.approx(math.erfc(math.sqrt(d.ljung_box / 2)))
    assert d.skew == pytest.approx(skew) and d.kurt == pytest.approx(kurt)
    assert d.jarque_bera == pytest.approx(m / 6 * (skew ** 2 + kurt ** 2 / 4))
    assert d.variance_ratio == pytest.approx(np.sum(e[-8:] ** 2) / np.sum(e[:8] ** 2))


def test_backfill_takes_day_three_only_where_day_one_is_missing(spark):
    d = dt.date
    obs = [(1, d(2020, 1, 1), 1.0), (1, d(2020, 1, 3), 2.0), (1, d(2020, 2, 3), 3.0), (1, d(2020, 3, 2), 4.0),
           (1, d(2020, 3, 3), 5.0), (1, d(2020, 4, 2), 6.0), (1, d(2020, 5, 3), 7.0)]
    df = spark.createDataFrame(obs, "series_id long, obs_date date, value double")
    out = backfill_month_start_rows(df)
    added = {(r.obs_date, r.value) for r in out.filter("added").collect()}
    assert added == {(d(2020, 2, 1), 3.0), (d(2020, 3, 1), 5.0), (d(2020, 5, 1), 7.0)}
    assert out.filter("not added").count() == len(obs)
    again = backfill_month_start_rows(out.drop("added"))
    assert again.filter("added").count() == 0
    ids = spark.createDataFrame([(1,)], "series_id long")
    samples = {r.Date_event: (r.value, r.source_day) for r in month_start_samples(df, ids, d(2020, 1, 1), 5).collect()}
    assert samples == {d(2020, 1, 1): (1.0, 1), d(2020, 2, 1): (3.0, 3), d(2020, 3, 1): (5.0, 3),
                       d(2020, 4, 1): (None, None), d(2020, 5, 1): (7.0, 3)}


def test_variance_inflation_matches_least_squares(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(40, 4)) * [1, 100, 0.01, 5] + [0, 1e4, 3, 0]
    x[:, 3] += 4 * x[:, 0]
    rows = [("a", *map(float, r)) for r in x] + [("b", float(i), 2.0 * i, float(i % 3), 1.0 * (i % 2)) for i in range(9)] + [("a", None, 1.0, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "k string, p double, q double, r double, s double")
    got = {(r.k, r.feature): r.vif for r in variance_inflation(df, ["p", "q", "r", "s"], ["k"]).collect()}
    for i, name in enumerate("pqrs"):
        others = np.column_stack([np.ones(len(x)), np.delete(x, i, axis=1)])
        residuals = x[:, i] - others @ np.linalg.lstsq(others, x[:, i], rcond=None)[0]
        assert got["a", name] == pytest.approx(x[:, i].var() / residuals.var())
    assert all(got["b", name] is None for name in "pqrs")  # q is twice p


def test_collinearity_compares_features_with_the_target(spark):
    pairs = {("Value_credit", "Qty_credit"): 0.5, ("Value_credit", "Market_pib"): -0.6, ("Value_credit", "Rate_igpm"): None,
             ("Market_pib", "Qty_credit"): -0.6, ("Market_pib", "Value_credit"): -0.6, ("Market_pib", "Rate_igpm"): 0.1}
    long = spark.createDataFrame([("MT", a, b, r) for (a, b), r in pairs.items()], "state string, var_a string, var_b string, corr double")
    std = spark.createDataFrame([("MT", *[float((i * k) % 7) for k in (1, 2, 3, 4, 5, 6)]) for i in range(9)],
                                "state string, Qty_credit double, Value_credit double, Market_pib double, Rate_igpm double, "
                                "Points_ice double, Rate_selic double")
    fits = {m: spark.createDataFrame([("MT", "ok" if m == "demand" else "too_short")], "state string, status string") for m in regression.MODELS}
    rows = {r.feature: r for r in regression.collinearity(std, long, fits).where("model = 'demand'").collect()}
    assert (rows["Value_credit"].corr_target, rows["Value_credit"].max_corr_feature, rows["Value_credit"].collinear) == (0.5, 0.6, True)
    assert rows["Market_pib"].collinear is False and rows["Market_pib"].vif >= 1  # a tie


def test_national_report_names_short_and_good_fits(spark, out_dir):
    rng = np.random.default_rng(4)
    months = [(dt.date(2022 + i // 12, i % 12 + 1, 1), *[float(v) for v in rng.normal(size=19)]) for i in range(24)]
    names = [c for c in national.PANEL_MEASURES]
    panel = spark.createDataFrame([r[:1 + names.index("Rate_selic")] + (None,) + r[2 + names.index("Rate_selic"):] for r in months],
                                  "Date_event date, " + ", ".join(f"{c} double" for c in names))
    std = national.standardize_country(panel, out_dir)
    assert std.columns == panel.columns and std.count() == 24 and std.where("Rate_selic is not null").isEmpty()
    rows = {r.model: r for r in national.report_regressions(std, out_dir).collect()}
    assert (rows["value"].n, rows["value"].status, rows["value"].mae) == (0, "too_short", None)
    x = np.array(std.select("Value_credit", "Market_pib", "Rate_igpm", "Qty_credit").collect(), float)
    beta = np.linalg.lstsq(np.column_stack([np.ones(24), x[:, :3]]), x[:, 3], rcond=None)[0]
    assert (rows["demand"].n, rows["demand"].status) == (24, "ok")
    assert [rows["demand"].intercept, *rows["demand"].coefficients] == pytest.approx(beta.tolist())
    assert spark.table("national_correlations").count() == 361 and spark.table("national_scored_rows").count() == 24
