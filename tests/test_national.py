"""The national panel against the state tables, and late deliveries against one load of the whole feed."""

from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ruralcast.plans import certificates, contracts, tables, weather
from ruralcast.sources.raw import RAW_SCHEMAS


def test_national_panel_adds_up_the_states(spark, data_dir, out_dir):
    source = str(data_dir / "sf0.001")
    panel = {r["Date_event"]: r for r in tables.national_panel(spark, source, out_dir).collect()}
    states = tables.credit_demand_table(spark, source, out_dir).groupBy("Date_event").agg(
        F.sum("Qty_credit").alias("Qty_credit"), F.sum("Value_credit").alias("Value_credit"), F.max("Rate_credit").alias("Rate_credit"))
    rows = states.collect()
    assert len(rows) == len(panel) > 30
    for r in rows:
        own = panel[r["Date_event"]]
        assert own["Qty_credit"] == r["Qty_credit"] and own["Rate_credit"] == r["Rate_credit"]
        assert own["Value_credit"] == pytest.approx(r["Value_credit"])
    macro = {r["Date_event"]: r for r in tables.macro_table(spark, source, out_dir).collect()}
    assert all(r[c] == macro[d][c] for d, r in panel.items() if d in macro for c in tables.MACRO_MEASURES)


def test_groups_without_keys_cover_the_whole_country(spark):
    day = datetime(2022, 3, 5).date()
    issues = spark.createDataFrame([(day, "MT", 2, 10), (day, None, 3, 20), (None, "MT", 5, 40)],
                                   "issue_on date, state string, certificates long, value long")
    assert [tuple(r)[1:] for r in certificates.monthly_certificates(issues, []).collect()] == [(5.0, 30.0, 2)]
    assert [tuple(r)[2:] for r in certificates.monthly_certificates(issues, ["state"]).collect()] == [(2.0, 10.0, 1)]
    readings = spark.createDataFrame([(1, "MT", "01/03/2022", 4.0), (1, "MT", "01/03/2022", 4.0), (2, "GO", "01/03/2022", 8.0)],
                                     "station_id long, state string, measured_on string, rain_days double") \
        .withColumns({c: F.lit(1.0) for c in ("rain_total_mm", "pressure_hpa", "temp_mean_c")})
    row = weather.mean_weather(readings, []).first()
    assert (row["Days_rainfall"], row["n_stations"]) == (6.0, 2)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_late_deliveries_give_the_table_of_one_load(spark, data_dir, out_dir, folder):
    source = str(data_dir / folder)
    report = contracts.late_contract_merge(spark, source, out_dir)
    merged = spark.table("current_contracts")
    feed = spark.read.parquet(f"{source}/credit_contracts.parquet")
    whole = contracts.current_contract_rows(feed)
    assert merged.exceptAll(whole).isEmpty() and whole.exceptAll(merged).isEmpty()
    late = feed.filter(F.col("loaded_at") >= F.lit(datetime(2025, 1, 1, tzinfo=timezone.utc)))
    counts = late.groupBy("contract_id").agg(F.count("*").alias("n_later"))
    assert report.select("contract_id", "n_later").exceptAll(counts).isEmpty() and report.count() == counts.count()


def test_report_reads_the_former_table_once_and_the_merged_one_never(spark, out_dir, monkeypatch):
    at = lambda year, day: datetime(year, 3, day, tzinfo=timezone.utc)
    row = lambda number, revision, loaded_at, amount, status: (
        number, revision, 10, at(2022, 1).date(), "Soja", "p", "q", amount and Decimal(amount), 7.5, status, loaded_at, None)
    feed = spark.createDataFrame([  # deliveries made up for this test
        row(1, 1, at(2024, 1), 100, "active"), row(1, 2, at(2025, 1), None, "amended"),  # replaced
        row(2, 3, at(2024, 1), 200, "amended"), row(2, 1, at(2025, 1), 50, "active"), row(2, 1, at(2025, 1), 50, "active"),  # kept
        row(3, 1, at(2025, 2), 300, "active"), row(3, 2, None, 310, None),  # inserted
        row(4, 1, at(2024, 1), 400, "active"), row(4, 1, at(2024, 1), 400, "active"),  # not in the later load
        row(5, None, at(2024, 1), 500, "active"), row(5, None, None, 510, "active"),  # kept: rows without a load time are the oldest
        row(None, 1, at(2024, 1), 600, "active"), row(None, 1, at(2025, 1), 610, "active")],
        RAW_SCHEMAS["credit_contracts"])
    source = f"{out_dir}/deliveries"
    feed.write.parquet(f"{source}/credit_contracts.parquet")
    tables, steps = [], []
    replace, write = contracts.replace_table, contracts.write_step
    monkeypatch.setattr(contracts, "replace_table", lambda *a: tables.append(replace(*a)) or tables[-1])
    monkeypatch.setattr(contracts, "write_step", lambda df, name: steps.append(df) or write(df, name))
    report = contracts.late_contract_merge(spark, source, out_dir)
    assert {r["contract_id"]: tuple(r)[1:] for r in report.collect()} == {
        1: ("replaced", 1, 2, 100, None, "active", "amended", 1), 2: ("kept", 3, 3, 200, 200, "amended", "amended", 2),
        3: ("inserted", None, 2, None, 310, None, None, 2), 5: ("kept", None, None, 500, 500, "active", "active", 1),
        None: ("replaced", 1, 1, 600, 610, "active", "active", 1)}
    before, after = [set(t.inputFiles()) for t in tables]
    assert not set(report.inputFiles()) & (before | after)
    assert [bool(set(s.inputFiles()) & before) for s in steps] == [False, True]


def test_merge_report_names_what_happened(spark):
    kinds = "contract_id long, revision int, loaded_at int, amount decimal(18,2), status string, n_deliveries long"
    before = spark.createDataFrame([(1, 1, 5, None, "active", 1), (2, 2, 5, None, "amended", 1), (4, 1, 5, None, "active", 1)], kinds)
    newer = spark.createDataFrame([(1, 2, 9, None, "amended", 1), (2, 1, 9, None, "active", 2), (3, 1, 9, None, "active", 1),
                                   (None, 1, 9, None, "active", 1)], kinds)
    after = spark.createDataFrame([(1, 2, 9, None, "amended", 2), (2, 2, 5, None, "amended", 3), (3, 1, 9, None, "active", 1),
                                   (4, 1, 5, None, "active", 1), (None, 1, 9, None, "active", 1)], kinds)
    found = {r["contract_id"]: (r["action"], r["revision_before"], r["revision_after"], r["n_later"])
             for r in contracts.merge_report(before, newer, after).collect()}
    assert found == {1: ("replaced", 1, 2, 1), 2: ("kept", 2, 2, 2), 3: ("inserted", None, 1, 1), None: ("inserted", None, 1, 1)}
