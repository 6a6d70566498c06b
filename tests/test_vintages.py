"""Demand vintages against vintages computed from scratch, and updates of the stored table."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from ruralcast.plans import contracts, vintages
from ruralcast.plans.tables import demand_table
from ruralcast.sources.raw import RawSources, read_raw


def _same(a, b):
    return Counter(map(tuple, a.collect())) == Counter(map(tuple, b.collect()))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_vintages_match_the_feed_of_their_time(spark, data_dir, folder):
    if not (data_dir / folder).exists():
        pytest.skip(f"no {folder} among the test data")
    source = str(data_dir / folder)
    feed, places = read_raw(spark, source, "credit_contracts"), read_raw(spark, source, "municipalities")
    found = vintages.demand_vintages(spark, source).cache()
    for month, following in ((date(2022, 1, 1), "2022-02-01"), (date(2023, 6, 1), "2023-07-01"), (date(2024, 12, 1), "2025-01-01")):
        known = feed.where(F.col("loaded_at") < F.to_timestamp(F.lit(following)))
        expected = contracts.monthly_by_state(contracts.demand_contracts(known, places)) \
            .select("state", "Date_event", "Qty_credit", F.col("Value_credit").cast("decimal(28,2)").alias("Value_credit"))
        assert _same(found.where(F.col("vintage") == month).select(expected.columns), expected)
    latest = contracts.monthly_by_state(contracts.demand_contracts(feed, places)).select("state", "Date_event", F.col("Qty_credit").alias("n"))
    assert found.join(latest, ["state", "Date_event"], "left").where("Qty_latest != coalesce(n, 0)").isEmpty()


def test_a_contract_moves_when_it_is_amended(spark):
    at = lambda m, d=5: datetime(2022, m, d)
    rows = [(1, 1, 10, date(2022, 1, 3), 100, "active", at(1)), (1, 2, 20, date(2022, 1, 3), 150, "amended", at(3)),
            (1, 3, 20, date(2022, 1, 3), 150, "cancelled", at(5)), (2, 1, 10, date(2022, 1, 9), None, "active", at(2)),
            (2, 1, 10, date(2022, 1, 9), None, "active", at(2)), (3, 1, 99, date(2022, 1, 9), 5, "active", at(2))]
    feed = spark.createDataFrame(rows, "contract_id long, revision int, municipality_id int, signed_on date, amount int, "
                                       "status string, loaded_at timestamp")
    places = spark.createDataFrame([(10, "MT"), (20, "GO")], "municipality_id int, state string")
    latest = contracts.monthly_by_state(contracts.demand_contracts(feed, places))
    found = vintages.vintage_rows(vintages.demand_changes(feed, places), latest, date(2022, 6, 30)).collect()
    got = sorted((r["vintage"].month, r["state"], r["Qty_credit"], r["Value_credit"], r["Qty_latest"]) for r in found)
    assert got == [(1, "MT", 1, 100, 1), (2, "MT", 2, 100, 1), (3, "GO", 1, 150, 0), (3, "MT", 1, None, 1), (4, "GO", 1, 150, 0),
                   (4, "MT", 1, None, 1), (5, "MT", 1, None, 1), (6, "MT", 1, None, 1)]


def test_update_replaces_changed_months_alone(spark, data_dir, out_dir):
    source = str(data_dir / "sf0.001")
    report = {r["Date_event"]: r for r in vintages.credit_demand_update(spark, source, out_dir, datetime(2024, 9, 1), "demand_test").collect()}
    table = spark.table("demand_test")
    assert _same(table.select("state", "Date_event", "Qty_credit", "Value_credit"),
                 demand_table(RawSources(spark, source)).select("state", "Date_event", "Qty_credit", "Value_credit"))
    assert 0 < len(report) < 36 and date(2024, 12, 1) in report
    totals = {r["Date_event"]: r["n"] for r in table.groupBy("Date_event").agg(F.sum("Qty_credit").alias("n")).collect()}
    assert all(r["Qty_after"] == totals.get(d, 0) for d, r in report.items())
