"""The three monthly source tables and the 19-measure indicator panel.

* credit demand, per state and month: contracts, the rural-credit rate series
  and certificate issues;
* productivity factors, per state and month: confidence index, commodity
  prices and weather;
* macroeconomics, per month: GDP, inflation, and the policy and dollar rates
  sampled at month start (never averaged).

Each is a left-join chain on the base table's keys. Every input is first
reduced to one row per key, so a join can never multiply base rows; the
reduced sides are small (states x months) and AQE broadcasts them from their
measured size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ruralcast.catalog import replace_table
from ruralcast.plans import certificates as cert
from ruralcast.plans import contracts as con
from ruralcast.plans import series as ser
from ruralcast.plans import sheets as sh
from ruralcast.plans import weather as wx
from ruralcast.session import table_root
from ruralcast.sources.raw import RawSources

DEMAND_MEASURES = ["Qty_credit", "Value_credit", "Rate_credit", "Qty_cra", "Price_cra"]
FACTOR_MEASURES = ["Points_ice", "Price_soy", "Price_coffee", "Price_cotton", "Days_rainfall", "Total_rainfall",
                   "Atmospheric_pressure", "Temperature"]
MACRO_MEASURES = ["Agri_pib", "Market_pib", "Price_igpm", "Rate_igpm", "Rate_selic", "Price_dolar"]
PANEL_MEASURES = DEMAND_MEASURES + FACTOR_MEASURES + MACRO_MEASURES
PANEL_KEYS = ["state", "Date_event"]


def left_join_all(base: DataFrame, others: list[tuple[DataFrame, list[str]]]) -> DataFrame:
    """Chain of left equi-joins that keeps the base table's keys and rows."""
    return reduce(lambda acc, o: acc.join(o[0], o[1], "left"), others, base)


def measure_values(obs: DataFrame, catalog: DataFrame, measure: str, date_col: str = "obs_date") -> DataFrame:
    """Per date, the value of the catalog series feeding ``measure`` (lowest series id if several)."""
    ids = ser.measure_series_ids(catalog, measure)
    vals = obs.join(ids, "series_id", "left_semi")
    return vals.groupBy(F.col(date_col).alias("Date_event")).agg(
        F.min(F.struct("series_id", "value"))["value"].alias(measure))


def credit_rate(src: RawSources) -> DataFrame:
    """The national rural-credit rate by month."""
    wanted = ser.measure_series_ids(src("series_catalog"), "Rate_credit")
    payloads = src("series_payloads").join(wanted, "series_id", "left_semi")  # the others need no parsing
    return measure_values(ser.observations(payloads), src("series_catalog"), "Rate_credit")


def state_demand(src: RawSources) -> DataFrame:
    """Count and exact total of demand contracts per state and month."""
    return con.monthly_by_state(con.demand_contracts(src("credit_contracts"), src("municipalities")))


def rate_and_certificates(src: RawSources) -> tuple[DataFrame, DataFrame]:
    """What stands beside the demand: the credit rate by month, and certificates per state and month."""
    certs = cert.monthly_certificates(cert.certificate_rows(src("certificate_issues")), ["state"]).drop("n_issues")
    return credit_rate(src), certs


def demand_table(src: RawSources, demand: DataFrame | None = None,
                 beside: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Credit demand per state and month with the credit rate and certificates.

    A job that has the results of :func:`state_demand` or :func:`rate_and_certificates`
    already passes them, so they are not computed again.
    """
    demand = state_demand(src) if demand is None else demand
    base = demand.select(
        "state", "Date_event", F.col("Qty_credit").cast("double").alias("Qty_credit"),
        F.col("Value_credit").cast("double").alias("Value_credit"))
    rate, certs = rate_and_certificates(src) if beside is None else beside
    out = left_join_all(base, [(rate, ["Date_event"]), (certs, PANEL_KEYS)])
    return out.select(*PANEL_KEYS, *DEMAND_MEASURES)


def factor_table(src: RawSources) -> DataFrame:
    sheets = src("indicator_sheets")
    base = sh.study_rows(sh.confidence_rows(sheets))
    prices = sh.commodity_rows(sheets)
    weather = wx.mean_weather(src("weather_monthly"), ["state"]).drop("n_stations")
    out = left_join_all(base, [(prices, PANEL_KEYS), (weather, PANEL_KEYS)])
    return out.select(*PANEL_KEYS, *FACTOR_MEASURES)


def macro_rows(src: RawSources) -> DataFrame:
    sheets = src("indicator_sheets")
    base = sh.study_rows(sh.gdp_rows(sheets))
    inflation = sh.inflation_rows(sheets)
    catalog = src("series_catalog")
    wanted = reduce(DataFrame.unionByName, [ser.measure_series_ids(catalog, m) for m in ("Rate_selic", "Price_dolar")])
    samples = ser.month_start_table(src, wanted)
    rates = [measure_values(samples.filter(F.col("value").isNotNull()), catalog, m, "Date_event")
             for m in ("Rate_selic", "Price_dolar")]
    out = left_join_all(base, [(inflation, ["Date_event"])] + [(r, ["Date_event"]) for r in rates])
    return out.select("Date_event", *MACRO_MEASURES)


def panel_rows(demand: DataFrame, factors: DataFrame, macro: DataFrame) -> DataFrame:
    """The demand table's rows with factor measures by state and month and macro measures by month."""
    out = left_join_all(demand, [(factors, PANEL_KEYS), (macro, ["Date_event"])])
    return out.select(*PANEL_KEYS, *PANEL_MEASURES)


def national_rows(src: RawSources) -> DataFrame:
    """The 19 measures for the whole country, one row per month with demand.

    Credit, certificates and weather are aggregated from their records; index
    and prices are plain means over the states that report them.
    """
    demand = con.demand_contracts(src("credit_contracts"), src("municipalities"))
    base = demand.groupBy("Date_event").agg(F.count(F.lit(1)).cast("double").alias("Qty_credit"),
                                            F.sum("amount").cast("double").alias("Value_credit"))
    certs = cert.monthly_certificates(cert.certificate_rows(src("certificate_issues")), []).drop("n_issues")
    sheets = src("indicator_sheets")
    index = sh.confidence_rows(sheets).groupBy("Date_event").agg(F.avg("Points_ice").alias("Points_ice"))
    prices = sh.commodity_rows(sheets).groupBy("Date_event").agg(
        *[F.avg(c).alias(c) for c in ("Price_soy", "Price_coffee", "Price_cotton")])
    weather = wx.mean_weather(src("weather_monthly"), []).drop("n_stations")
    monthly = [credit_rate(src), certs, index, prices, weather, macro_rows(src)]
    return left_join_all(base, [(m, ["Date_event"]) for m in monthly]).select("Date_event", *PANEL_MEASURES)


def build_panel(src: RawSources, root: str) -> DataFrame:
    """Write the three source tables, then the panel assembled from them."""
    demand = replace_table(demand_table(src), "credit_demand_table", root)
    factors = replace_table(factor_table(src), "product_factor_table", root)
    macro = replace_table(macro_rows(src), "macro_table", root)
    return replace_table(panel_rows(demand, factors, macro), "indicator_panel", root)


# ---------------------------------------------------------------------------
# Jobs over a folder of raw tables
# ---------------------------------------------------------------------------

def credit_demand_table(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and write the credit-demand table per state and month."""
    return replace_table(demand_table(RawSources(spark, source_dir)), "credit_demand_table", out_dir)


def product_factor_table(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and write the productivity-factor table per state and month."""
    return replace_table(factor_table(RawSources(spark, source_dir)), "product_factor_table", out_dir)


def macro_table(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and write the national macroeconomic table per month."""
    return replace_table(macro_rows(RawSources(spark, source_dir)), "macro_table", out_dir)


def indicator_panel(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Assemble and write the 19-measure monthly panel per state."""
    return build_panel(RawSources(spark, source_dir), table_root(spark, out_dir))


def national_panel(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Assemble and write the 19-measure monthly panel of the whole country."""
    return replace_table(national_rows(RawSources(spark, source_dir)), "national_panel", out_dir)
