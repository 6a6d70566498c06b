"""The state and macro tables and the panel, value by value, from raw rows made up for the test."""

from __future__ import annotations

import json
from collections import Counter
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ruralcast.operators.cleaning import flag_outliers
from ruralcast.plans import tables, vintages
from ruralcast.plans.diagnostics import long_series
from ruralcast.sources.raw import RAW_SCHEMAS, RawSources

JAN, FEB, MAR = (date(2022, m, 1) for m in (1, 2, 3))
LOADED = datetime(2024, 1, 1, tzinfo=timezone.utc)


def _contract(number, place, day, amount, revision=1, status="active"):
    return (number, revision, place, day, "soja", None, None, None if amount is None else Decimal(amount), 5.0, status, LOADED, None)


def _issue(number, day, state, count, value):
    return number, day, state, None, count, value, LOADED


def _response(number, series, values):
    return number, series, "01/01/2022", "31/12/2022", LOADED, 200, json.dumps([{"data": d, "valor": v} for d, v in values])


def _sheet(name, *lines):
    return [(name, i + 1, line) for i, line in enumerate(lines)]


RAW = {
    "municipalities": [(1, "A", "MT", None, None), (2, "B", "MT", None, None), (3, "C", "GO", None, None)],
    "credit_contracts": [
        _contract(1, 1, date(2022, 1, 9), "10.50"), _contract(1, 1, date(2022, 1, 9), "10.50"),  # delivered twice
        _contract(2, 2, date(2022, 1, 31), "1.00"), _contract(2, 2, date(2022, 1, 31), "4.00", revision=2),  # amended
        _contract(3, 1, date(2022, 2, 1), "7.00"), _contract(3, 1, date(2022, 2, 1), "7.00", revision=2, status="cancelled"),
        _contract(4, 3, date(2022, 3, 5), None), _contract(5, 3, date(2022, 3, 6), "2.25"),
        _contract(6, 9, date(2022, 3, 6), "99.00"), _contract(7, 1, date(2021, 12, 31), "99.00")],  # unknown place; before the period
    "certificate_issues": [
        _issue(1, "15/01/2022", "MT", 3, 100), _issue(1, "15/01/2022", "MT", 3, 100), _issue(2, "2022-01-20", "MT", 4, 50),
        _issue(3, "15/02/2022", "MT", 8, 80), _issue(4, "15/01/2022", None, 8, 80)],
    "series_catalog": [(1, None, None, "M", None, None, None, "Rate_credit"), (2, None, None, "D", None, None, None, "Rate_selic"),
                       (3, None, None, "D", None, None, None, "Price_dolar")],
    "series_payloads": [
        _response(1, 1, [("01/01/2022", "7.5"), ("01/02/2022", "8")]), _response(2, 2, [("01/01/2022", "9.25"), ("15/01/2022", "50")]),
        _response(3, 3, [("03/01/2022", "5.5"), ("02/02/2022", "6.5")])],
    "weather_monthly": [
        (1, 1, "MT", "01/01/2022", 4.0, 10.0, None, 20.0), (1, 1, "MT", "01/01/2022", 4.0, 10.0, None, 20.0),
        (2, 2, "MT", "01/01/2022", 8.0, 30.0, 950.0, None)],
    "indicator_sheets": [
        *_sheet("confidence/MT.csv", "Data,ICE_Agro", "01/01/2022,95", "01/01/2022,11", "01/02/2022,"), *_sheet("confidence/GO.csv", "Data,ICE_Agro", "01/03/2022,80"),
        *_sheet("commodities/MT.csv", "Data,Valor_Soja,Valor_Cafe,Valor_Algodao", "01/01/2022,100,200,300", "01/04/2022,1,2,3"),
        *_sheet("gdp/national.csv", "Data,PIB_Agro,PIB_mercado", "01/01/2022,40,400", "01/02/2022,41,410"),
        *_sheet("inflation/national.csv", "Data,IGPM_Preco,IGPM_Tx", "01/01/2022,1100,1.5")],
}


@pytest.fixture(scope="module")
def source(spark):
    made = {name: spark.createDataFrame(rows, RAW_SCHEMAS[name]) for name, rows in RAW.items()}
    return made.__getitem__


def _rows(df, keys):
    return {tuple(r)[:keys]: tuple(r)[keys:] for r in df.collect()}


def test_demand_table(source):
    assert _rows(tables.demand_table(source), 2) == {
        ("MT", JAN): (2.0, 14.5, 7.5, 7.0, 150.0),  # February's only contract was cancelled
        ("GO", MAR): (2.0, 2.25, None, None, None)}


def test_update_reads_each_load_once(spark, out_dir, monkeypatch):
    late = lambda row, at=datetime(2025, 2, 1, tzinfo=timezone.utc): (*row[:10], at, None)
    raw = RAW | {"municipalities": [*RAW["municipalities"], (4, "D", None, None, None)], "credit_contracts": [
        *RAW["credit_contracts"],
        late(_contract(1, 1, date(2022, 1, 9), "10.50", revision=2, status="cancelled")),
        late(_contract(2, 2, date(2022, 1, 31), "4.00", revision=3, status="cancelled")),  # January has no demand left
        late(_contract(8, 1, date(2022, 2, 3), None), None),  # neither amount nor load time
        late(_contract(9, 4, date(2022, 4, 3), "5.00")), late(_contract(9, 4, date(2022, 4, 3), "5.00")),  # in no known state
        late(_contract(10, 3, date(2022, 4, 3), "1.25"))]}
    folder = f"{out_dir}/late-demand"
    for name, rows in raw.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    written = []
    for f in ("write_step", "replace_table"):
        monkeypatch.setattr(vintages, f, lambda df, *a, _write=getattr(vintages, f), **k: written.append(df) or _write(df, *a, **k))
    report = vintages.credit_demand_update(spark, folder, out_dir, name="late_demand")
    assert _rows(report, 1) == {
        (JAN,): (1, 2, 0, Decimal("14.50"), None), (FEB,): (1, 0, 1, None, None), (date(2022, 4, 1),): (2, 0, 2, None, Decimal("6.25"))}
    assert _rows(spark.table("late_demand"), 2) == _rows(tables.demand_table(RawSources(spark, folder)), 2)
    reads = Counter(name for df in written for name in raw if any(f"/{name}.parquet/" in file for file in df.inputFiles()))
    assert (reads["credit_contracts"], reads["series_payloads"], reads["certificate_issues"]) == (2, 1, 1)


def test_factor_table(source):
    assert _rows(tables.factor_table(source), 2) == {
        ("MT", JAN): (95.0, 100.0, 200.0, 300.0, 6.0, 20.0, 950.0, 20.0),  # the first of two lines, and distinct readings
        ("MT", FEB): (None,) * 8, ("GO", MAR): (80.0, *[None] * 7)}


def test_macro_table_samples_rates_at_month_start(source):
    assert _rows(tables.macro_rows(source), 1) == {
        (JAN,): (40.0, 400.0, 1100.0, 1.5, 9.25, 5.5),  # the dollar rate has no 1 January: 3 January stands in
        (FEB,): (41.0, 410.0, None, None, None, None)}


def test_panel_keeps_the_months_of_demand(source):
    panel = tables.panel_rows(tables.demand_table(source), tables.factor_table(source), tables.macro_rows(source))
    assert _rows(panel, 2) == {
        ("MT", JAN): (2.0, 14.5, 7.5, 7.0, 150.0, 95.0, 100.0, 200.0, 300.0, 6.0, 20.0, 950.0, 20.0, 40.0, 400.0, 1100.0, 1.5, 9.25, 5.5),
        ("GO", MAR): (2.0, 2.25, None, None, None, 80.0, *[None] * 13)}


def test_outliers_are_flagged_beyond_their_own_fences(spark):
    z = spark.createDataFrame([("MT", JAN, 2.0), ("MT", FEB, 1.0), ("MT", MAR, -1.01), ("GO", JAN, 2.0), ("GO", FEB, None)], "state string, Date_event date, x double")
    fences = spark.createDataFrame([("MT", "x", -1.0, 1.0), ("GO", "x", -3.0, 3.0)], "state string, variable string, Lower_limit double, Upper_limit double")
    got = {(r["state"], r["Date_event"]): r["flag"] for r in flag_outliers(z, fences, ["x"], ["state"], ["Date_event"]).collect()}
    assert got == {("MT", JAN): "high", ("MT", FEB): "inside", ("MT", MAR): "low", ("GO", JAN): "inside", ("GO", FEB): None}


def test_series_number_the_months_of_their_state(spark):
    panel = spark.createDataFrame([("MT", MAR, 3.0), ("MT", JAN, None), ("GO", MAR, 5.0)], "state string, Date_event date, Qty_credit double") \
        .withColumns({m: F.lit(0.0) for m in tables.PANEL_MEASURES if m != "Qty_credit"})
    series = long_series(panel)
    assert series.count() == 3 * 19
    assert {tuple(r) for r in series.where("variable = 'Qty_credit'").drop("variable").collect()} == {
        ("MT", JAN, 1, None), ("MT", MAR, 2, 3.0), ("GO", MAR, 1, 5.0)}
