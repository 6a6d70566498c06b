"""How monthly credit demand changes as contracts arrive late or are amended.

``demand_vintages`` shows what was known at each month end. Every contract is
reduced to its current row after each month in which something arrived; a change
of that row takes the contract out of one state and month and puts it into
another. Adding up these changes gives every vintage, so the feed is read once
and never copied per vintage.

``credit_demand_update`` brings the stored table up to date and writes only the
months that late deliveries changed.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ruralcast.catalog import replace_months, replace_table
from ruralcast.functions.dates import STUDY_END, STUDY_START, in_study_period, month_start
from ruralcast.plans import contracts as con
from ruralcast.plans.tables import DEMAND_MEASURES, PANEL_KEYS, demand_table, rate_and_certificates, state_demand
from ruralcast.session import bounded_broadcast, write_step
from ruralcast.sources.raw import RawSources


def demand_changes(contracts: DataFrame, municipalities: DataFrame, first: date = STUDY_START, last: date = STUDY_END) -> DataFrame:
    """By vintage, state and month: contracts that came minus those that went, with their amounts.

    ``n_amounts`` counts contracts with an amount in the same way.
    """
    places = bounded_broadcast(municipalities.select("municipality_id", "state").dropDuplicates(["municipality_id"]))
    in_utc = F.to_utc_timestamp("loaded_at", F.current_timezone())
    vintage = F.greatest(month_start(in_utc), F.lit(first.replace(day=1)))
    row = F.struct("revision", "loaded_at", "municipality_id", "signed_on", "amount", "status")
    latest = contracts.where(F.col("contract_id").isNotNull() & (vintage <= F.lit(last))) \
        .groupBy("contract_id", vintage.alias("vintage")).agg(F.max(row).alias("row"))
    # A contract has few months with deliveries, so these windows are short however uneven the feed is.
    so_far = Window.partitionBy("contract_id").orderBy("vintage")
    current = latest.select("contract_id", "vintage", F.max("row").over(so_far.rowsBetween(Window.unboundedPreceding, 0)).alias("now"))
    pairs = current.select("vintage", "now", F.lag("now").over(so_far).alias("before")).where(~F.col("now").eqNullSafe(F.col("before")))
    moves = pairs.select("vintage", F.inline(F.array(F.struct(F.lit(1).alias("sign"), F.col("now").alias("row")),
                                                     F.struct(F.lit(-1).alias("sign"), F.col("before").alias("row")))))
    counted = moves.where(F.col("row").isNotNull()).select("vintage", "sign", "row.*") \
        .where((F.col("status") != "cancelled") & in_study_period("signed_on")).join(places, "municipality_id")
    return counted.groupBy("vintage", "state", month_start("signed_on").alias("Date_event")).agg(
        F.sum("sign").alias("n"), F.sum(F.col("sign") * F.col("amount")).alias("amount"),
        F.sum(F.when(F.col("amount").isNotNull(), F.col("sign"))).alias("n_amounts"))


def vintage_rows(changes: DataFrame, latest: DataFrame, last: date = STUDY_END) -> DataFrame:
    """Demand per vintage, state and month from its changes, beside the ``latest`` monthly counts."""
    # Each change counts in its own and all later vintages, at most as many as the period has months.
    later = F.sequence("vintage", F.lit(last.replace(day=1)), F.expr("interval 1 month"))
    sums = changes.withColumn("vintage", F.explode(later)).groupBy("vintage", *PANEL_KEYS).agg(
        *[F.sum(c).alias(c) for c in ("n", "amount", "n_amounts")]).where("n > 0")
    return sums.join(latest.select(*PANEL_KEYS, F.col("Qty_credit").alias("latest")), PANEL_KEYS, "left").select(
        "vintage", *PANEL_KEYS, F.col("n").cast("long").alias("Qty_credit"),
        F.when(F.col("n_amounts") > 0, F.col("amount")).cast("decimal(28,2)").alias("Value_credit"),
        F.coalesce("latest", F.lit(0)).cast("long").alias("Qty_latest"))


def monthly_totals(demand: DataFrame, suffix: str) -> DataFrame:
    """Contracts and exact amounts of all states by month, from those of each state."""
    return demand.groupBy("Date_event").agg(F.sum("Qty_credit").alias(f"Qty_{suffix}"), F.sum("Value_credit").cast("decimal(28,2)").alias(f"Value_{suffix}"))


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """States and months whose row was added, removed or changed."""
    row = F.struct(*DEMAND_MEASURES)
    both = before.select(*PANEL_KEYS, row.alias("before")).unionByName(after.select(*PANEL_KEYS, row.alias("after")), allowMissingColumns=True)
    one = both.groupBy(*PANEL_KEYS).agg(F.max("before").alias("before"), F.max("after").alias("after"))
    return one.where(~F.col("before").eqNullSafe(F.col("after"))).select(*PANEL_KEYS)


def _loads(src: RawSources, early: Column) -> Callable[[str], DataFrame]:
    """The raw tables, with only the contract deliveries that ``early`` selects."""
    return lambda name: src(name).where(early) if name == "credit_contracts" else src(name)


# ---------------------------------------------------------------------------
# Jobs over a folder of raw tables
# ---------------------------------------------------------------------------

def demand_vintages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each state's monthly credit demand as it was known at every month end of the study period."""
    src = RawSources(spark, source_dir)
    latest = con.monthly_by_state(con.demand_contracts(src("credit_contracts"), src("municipalities")))
    return vintage_rows(demand_changes(src("credit_contracts"), src("municipalities")), latest)


def credit_demand_update(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                         first_load_end: datetime = con.FIRST_LOAD_END, name: str = "credit_demand") -> DataFrame:
    """Write the credit-demand table of the first load, then replace the months that later deliveries change.

    Returns the replaced months with their totals before and after.
    """
    src = RawSources(spark, source_dir)
    early = _loads(src, F.coalesce(F.col("loaded_at") < F.lit(first_load_end), F.lit(False)))
    # Each load is counted once, for the table and for the report; the other tables are the same for both.
    demand = {when: write_step(state_demand(load), f"demand-{when}") for when, load in (("before", early), ("after", src))}
    rate, certificates = rate_and_certificates(src)
    beside = write_step(rate, "credit-rate"), write_step(certificates, "certificates")
    before = replace_table(demand_table(early, demand["before"], beside), name, out_dir, by_month=True)
    after = write_step(demand_table(src, demand["after"], beside), "credit-demand-after")
    months = write_step(changed_rows(before, after).groupBy("Date_event").agg(F.count("*").alias("n_states")), "changed-months")
    totals = [monthly_totals(counted, when) for when, counted in demand.items()]
    report = write_step(months.join(totals[0], "Date_event", "left").join(totals[1], "Date_event", "left").select(
        "Date_event", "n_states", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("Qty_before", "Qty_after")],
        "Value_before", "Value_after"), "demand-update")
    emptied = [r["Date_event"] for r in months.join(after, "Date_event", "left_anti").select("Date_event").collect()]
    replace_months(after.join(months.select("Date_event"), "Date_event", "left_semi").select(after.columns), name, emptied)
    return report
