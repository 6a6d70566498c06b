"""Exact-likelihood seasonal ARMA estimation against independent NumPy computations."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ruralcast.operators import sarima as sm
from ruralcast.operators import seasonal
from ruralcast.operators.seasonal import fit_models


def _simulate_sar(phi, sphi, n, seed, burn=200):
    rng = np.random.default_rng(seed)
    e = rng.normal(size=n + burn)
    y = np.zeros(n + burn)
    for t in range(n + burn):
        y[t] = e[t] + (phi * y[t - 1] if t >= 1 else 0) + (sphi * y[t - 12] if t >= 12 else 0) \
            - (phi * sphi * y[t - 13] if t >= 13 else 0)
    return y[burn:]


def _dense_loglik(gamma_fn, y):
    n = len(y)
    cov = np.array([[gamma_fn(abs(i - j)) for j in range(n)] for i in range(n)])
    sign, logdet = np.linalg.slogdet(cov)
    return -0.5 * (n * np.log(2 * np.pi) + logdet + y @ np.linalg.solve(cov, y))


def test_ar1_autocovariances_and_likelihood():
    spec = sm.parse_spec("SARIMA(1, 0, 0)(0, 0, 0, 12)")
    phi = 0.6
    y = _simulate_sar(phi, 0.0, 30, 1)
    gamma = sm.autocovariances(np.array([[phi]]), np.array([[1.0]]), 5)[0]
    assert gamma == pytest.approx([phi ** k / (1 - phi ** 2) for k in range(5)])
    inn = sm.innovations(spec, np.array([[phi]]), y[None, :])
    s2 = inn.sigma2[0]
    want = _dense_loglik(lambda k: s2 * phi ** k / (1 - phi ** 2), y)
    assert inn.loglik[0] == pytest.approx(want, abs=1e-9)


def test_seasonal_model_likelihood_matches_a_dense_gaussian_density():
    spec = sm.parse_spec(sm.DEFAULT_MODEL)
    y = _simulate_sar(0.4, 0.5, 36, 2)
    params = np.array([[0.4, 0.5]])
    a, b = sm.arma_polys(spec, params)
    gamma = sm.autocovariances(a, b, 36)[0]
    inn = sm.innovations(spec, params, y[None, :])
    s2 = inn.sigma2[0]
    assert inn.loglik[0] == pytest.approx(_dense_loglik(lambda k: s2 * gamma[k], y), abs=1e-8)
    # from the 14th observation the prediction is the plain recursion
    fitted = y - inn.errors[0]
    for t in range(13, 36):
        assert fitted[t] == pytest.approx(0.4 * y[t - 1] + 0.5 * y[t - 12] - 0.2 * y[t - 13], abs=1e-9)


def test_arma_likelihood_with_moving_average_terms():
    spec = sm.parse_spec("SARIMA(1, 0, 1)(1, 0, 1, 12)")
    params = np.array([[0.3, 0.4, 0.2, -0.3]])
    a, b = sm.arma_polys(spec, params)
    # autocovariances from a long MA(inf) expansion
    psi = np.zeros(3000)
    psi[0] = 1.0
    for j in range(1, 3000):
        psi[j] = (b[0, j] if j < b.shape[1] else 0.0) + sum(a[0, i] * psi[j - 1 - i] for i in range(min(j, a.shape[1])))
    gamma = sm.autocovariances(a, b, 30)[0]
    assert gamma == pytest.approx([np.sum(psi[:3000 - k] * psi[k:]) for k in range(30)], abs=1e-9)


def _fits(spark, ys, models):
    rows = spark.createDataFrame([(i, [float(v) for v in y]) for i, y in enumerate(ys)], "id int, y array<double>")
    return {(r["id"], r["model"]): r for r in fit_models(rows.withColumn("periods", F.col("y")), ["id"], models).collect()}


def test_estimates_recover_parameters_and_reach_the_maximum(spark):
    spec = sm.parse_spec(sm.DEFAULT_MODEL)
    ys = np.array([_simulate_sar(0.5, 0.4, 240, s) for s in range(4)])
    fits = _fits(spark, ys, [sm.DEFAULT_MODEL])
    assert all(r["status"] == "ok" for r in fits.values())
    params = np.array([fits[i, sm.DEFAULT_MODEL]["params"] for i in range(4)])
    assert np.abs(params[:, 0].mean() - 0.5) < 0.1 and np.abs(params[:, 1].mean() - 0.4) < 0.15
    # no point of a fine grid is better than the estimate
    grid = np.linspace(-0.98, 0.98, 50)
    for b in range(2):
        pts = np.array([[p, q] for p in grid for q in grid])
        ll = sm.innovations(spec, pts, np.repeat(ys[b:b + 1], len(pts), axis=0)).loglik
        assert fits[b, sm.DEFAULT_MODEL]["loglik"] >= ll.max() - 1e-6


def test_maximum_on_the_edge_of_the_region(spark):
    """An over-differenced series has its best moving-average term at -1."""
    noise = np.random.default_rng(3).normal(size=61)
    fit = _fits(spark, [np.diff(noise)], ["SARIMA(0, 0, 1)(0, 0, 0, 12)"])[0, "SARIMA(0, 0, 1)(0, 0, 0, 12)"]
    spec = sm.parse_spec("SARIMA(0, 0, 1)(0, 0, 0, 12)")
    grid = np.linspace(-1 + 1e-9, 1 - 1e-9, 4001)[:, None]
    assert fit["loglik"] >= sm.innovations(spec, grid, np.repeat(np.diff(noise)[None, :], len(grid), axis=0)).loglik.max() - 1e-6


def test_a_series_that_raises_leaves_the_others_scored():
    def compute(spec, rows):
        if 3 in rows:
            raise np.linalg.LinAlgError("singular")
        return [f"{spec.p} {i}" for i in rows]
    models, sizes = pd.Series([sm.DEFAULT_MODEL] * 6), pd.Series([36, 36, 36, 36, 0, 24])
    assert seasonal._together(compute, models, sizes) == ["1 0", "1 1", "1 2", None, None, "1 5"]


def test_grid_of_candidates_on_spark_carries_on_past_failures(spark):
    rows = [(1, [float(v) for v in _simulate_sar(0.5, 0.3, 36, 5)]), (2, [3.0] * 36),
            (3, [float(v) for v in _simulate_sar(-0.2, 0.6, 36, 6)])]
    df = spark.createDataFrame(rows, "id int, y array<double>").withColumn("periods", F.col("y"))
    fits = fit_models(df, ["id"], sm.CANDIDATE_MODELS).collect()
    assert len(fits) == 15
    status = {(r.id, r.model): r.status for r in fits}
    assert all(status[(2, m)] == "failed" for m in sm.CANDIDATE_MODELS)
    assert all(status[(i, m)] == "ok" for i in (1, 3) for m in sm.CANDIDATE_MODELS)
    for r in fits:
        if r.status == "ok":
            k = sm.parse_spec(r.model).k + 1
            assert r.aic == pytest.approx(-2 * r.loglik + 2 * k)
            assert r.bic == pytest.approx(-2 * r.loglik + k * np.log(36))
