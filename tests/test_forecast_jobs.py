"""Held-out forecasts, scenarios of the policy rate and the national forecast, on small invented series."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from ruralcast.operators import sarima
from ruralcast.plans import forecast, national, regression

MONTHS = [date(2022 + m // 12, m % 12 + 1, 1) for m in range(36)]


def _arrays(spark, series):
    return spark.createDataFrame([(k, MONTHS[:len(y)], [float(v) for v in y]) for k, y in series.items()],
                                 "municipality_id int, periods array<date>, y array<double>")


def test_backtest_sees_no_held_out_month(spark):
    rng = np.random.default_rng(5)
    y = rng.poisson(20, 36) - 20
    changed = [*y[:30], *(y[30:] + 7)]
    rows = {r["municipality_id"]: r for r in forecast.backtest_rows(
        _arrays(spark, {1: y, 2: changed, 3: [4] * 30 + [1, 2, 3, 4, 5, 6], 4: y[:5]}), ["municipality_id"]).collect()}
    assert set(rows) == {1, 2, 3}  # nothing is left to fit in the last one
    a, b, constant = rows[1], rows[2], rows[3]
    assert a["status"] == "ok"
    assert all(a[c] == b[c] for c in ("phi", "seasonal_phi", "sigma2", "loglik", "forecasts"))
    known = [float(v) for v in y[:30]]
    for _ in range(6):
        known.append(a["phi"] * known[-1] + a["seasonal_phi"] * (known[-12] - a["phi"] * known[-13]))
    assert a["forecasts"] == pytest.approx(known[30:])
    for row, held in ((a, y[30:]), (b, y[30:] + 7)):
        errors = np.array(row["forecasts"]) - held
        assert row["mae"] == pytest.approx(np.abs(errors).mean()) and row["rmse"] == pytest.approx(np.sqrt((errors ** 2).mean()))
        assert row["naive_mae"] == pytest.approx(np.abs(y[18:24] - held).mean())
    assert constant["status"] == "failed" and constant["naive_mae"] == pytest.approx(np.mean([3, 2, 1, 0, 1, 2]))
    assert all(constant[c] is None for c in ("phi", "seasonal_phi", "sigma2", "loglik", "forecasts", "mae", "rmse"))


def test_scenarios_move_one_measure_in_its_own_unit(spark):
    std = spark.createDataFrame([("MT", MONTHS[0], 1.0, 1.0, 1.0), ("MT", MONTHS[1], 0.5, 2.0, -1.0), ("MT", MONTHS[2], 9.0, None, 9.0),
                                 ("GO", MONTHS[0], 1.0, 1.0, 1.0)], "state string, Date_event date, Qty_credit double, Points_ice double, Rate_selic double")
    fits = spark.createDataFrame([("MT", 0.25, [2.0, 1.0, -3.0], "ok"), ("GO", None, None, "singular")],
                                 "state string, intercept double, coefficients array<double>, status string")
    moments = spark.createDataFrame([("MT", "Rate_selic", 10.0, 4.0), ("MT", "Value_credit", 1000.0, 100.0)],
                                    "state string, variable string, mean double, sd double")
    got = {r["shift"]: tuple(r)[2:] for r in regression.shifted_predictions(std, fits, moments).collect()}
    assert got == {s: (MONTHS[1], 6.25 - 0.75 * s, 1625.0 - 75.0 * s) for s in (-1.0, 0.0, 1.0)}


def test_national_forecast_of_a_gappy_series(spark, out_dir):
    rng = np.random.default_rng(8)
    values = [float(v) for v in rng.standard_normal(36).round(2)]
    values[7] = values[35] = None  # the forecast still starts after the last month of the panel
    std = spark.createDataFrame(list(zip(MONTHS, values)), "Date_event date, Qty_credit double")
    rows = sorted(national.report_forecast(std.orderBy(F.desc("Date_event")), out_dir).collect())
    assert [(r["step"], r["Date_event"]) for r in rows] == [(h, date(2025, h, 1)) for h in range(1, 7)]
    y = [v for v in values if v is not None]
    for h, r in enumerate(rows):
        y.append(r["phi"] * y[-1] + r["seasonal_phi"] * (y[-12] - r["phi"] * y[-13]))
        assert r["forecast"] == pytest.approx(y[-1])
    scores = {r["model"]: r["aic"] for r in spark.table("national_model_scores").collect()}
    assert set(scores) == set(sarima.CANDIDATE_MODELS) and rows[0]["best_model"] == min(scores, key=lambda m: (scores[m], m))
    assert rows[0]["stationary"] == (rows[0]["p_value"] < 0.05)
    kinds = dict(spark.table("national_timeline").groupBy("kind").count().collect())
    assert kinds == {"history": 34, "forecast": 6}
    assert spark.table("national_model_summary").count() == 3 and spark.table("national_residual_diagnostics").count() == 1
    assert spark.table("national_autocorrelation").where("lag = 0 and acf = 1").count() == 1


@pytest.mark.parametrize("values", [[0.5] * 36, [1.0, 2.0, -1.0], [None] * 20])
def test_national_forecast_without_a_usable_series(spark, out_dir, values):
    std = spark.createDataFrame(list(zip(MONTHS, values)), "Date_event date, Qty_credit double")
    rows = national.report_forecast(std, out_dir).collect()
    assert len(rows) == 6 and all(v is None for r in rows for v in tuple(r)[2:])


def test_models_are_ranked_by_criterion_then_name(spark):
    scores = spark.createDataFrame([(1, "b", 5.0), (1, "a", 5.0), (1, "c", 4.0), (1, "d", None), (2, "a", None)], "k int, model string, aic double")
    got = {(r["k"], r["model"]): (r["rank"], r["chosen"]) for r in forecast.rank_models(scores, ["k"]).collect()}
    assert got == {(1, "c"): (1, True), (1, "a"): (2, False), (1, "b"): (3, False), (1, "d"): (4, False), (2, "a"): (1, True)}


def test_timeline_joins_history_fit_and_forecast(spark):
    arrays = _arrays(spark, {1: range(1, 15)})
    fitted = forecast.fixed_fitted_rows(arrays, ["municipality_id"], 0.5, 0.4)
    future = forecast.forecast_rows(arrays, ["municipality_id"], steps=1, phi=F.lit(0.5), sphi=F.lit(0.4))
    rows = sorted(forecast.timeline_rows(arrays, fitted, future, ["municipality_id"]).collect(), key=lambda r: r["Date_event"])
    assert [r["kind"] for r in rows] == ["history"] * 14 + ["forecast"]
    assert [r["actual"] for r in rows] == [*map(float, range(1, 15)), None]
    assert all(r["fitted"] is None for r in rows[:13]) and rows[13]["fitted"] == pytest.approx(0.5 * 13 + 0.4 * (2 - 0.5 * 1))
    assert rows[14]["Date_event"] == date(2023, 3, 1) and rows[14]["forecast"] == pytest.approx(0.5 * 14 + 0.4 * (3 - 0.5 * 2))
