"""Remote time series: validated observations, rejects, extents and month-start samples.

Several requests may cover the same series and dates; the latest request wins,
then the greatest fetch id, then the last element of the payload. That choice
is one grouped ``max`` over ``(requested_at, fetch_id, position, value)``: an
associative aggregate, so it is combined map-side and does not depend on how
responses are split into files or batches.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ruralcast.catalog import replace_table
from ruralcast.functions.dates import STUDY_END, STUDY_MONTHS, STUDY_START, in_study_period, month_sequence, month_start
from ruralcast.session import bounded_broadcast, write_step
from ruralcast.sources.payloads import is_json_array, is_ok_response, payload_elements
from ruralcast.sources.raw import RawSources
from ruralcast.sources.series_api import scan_series_api, store_responses

OBSERVATION_COLUMNS = ["series_id", "obs_date", "value", "fetch_id"]
REJECT_COLUMNS = ["fetch_id", "series_id", "position", "reason"]


def observation_candidates(payloads: DataFrame) -> DataFrame:
    """Usable elements: a real ``dd/MM/yyyy`` date and a plain decimal value."""
    elems = payload_elements(payloads, ["fetch_id", "series_id", "requested_at"])
    return elems.filter(F.col("obs_date").isNotNull() & F.col("value").isNotNull())


def latest_observations(candidates: DataFrame) -> DataFrame:
    """One observation per series and date, from the latest request."""
    best = F.max(F.struct("requested_at", "fetch_id", "position", "value")).alias("_b")
    agg = candidates.groupBy("series_id", "obs_date").agg(best)
    return agg.select("series_id", "obs_date", F.col("_b.value").alias("value"), F.col("_b.fetch_id").alias("fetch_id"))


def observations(payloads: DataFrame) -> DataFrame:
    return latest_observations(observation_candidates(payloads))


def payload_rejects(payloads: DataFrame) -> DataFrame:
    """Every unusable response and element, with its reason."""
    whole = payloads.select(
        "fetch_id", "series_id", F.lit(None).cast("int").alias("position"),
        F.when(~is_ok_response(), F.lit("http_error"))
         .when(~is_json_array(), F.lit("bad_json")).alias("reason"),
    ).filter(F.col("reason").isNotNull())
    elems = payload_elements(payloads, ["fetch_id", "series_id"])
    reasons = F.array(F.when(F.col("obs_date").isNull(), F.lit("bad_date")),
                      F.when(F.col("value").isNull(), F.lit("bad_value")))
    bad = elems.filter(F.col("obs_date").isNull() | F.col("value").isNull()).select(
        "fetch_id", "series_id", "position", F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason"))
    return whole.unionByName(bad)


def extents(obs: DataFrame) -> DataFrame:
    """Length, date range, value range and month count of every observed series."""
    return obs.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n_obs"), F.min("obs_date").alias("first_date"), F.max("obs_date").alias("last_date"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.countDistinct(month_start("obs_date")).alias("n_months"))


def daily_series_ids(catalog: DataFrame) -> DataFrame:
    return catalog.filter(F.col("frequency") == "D").select("series_id").distinct()


def _day_one_and_three(obs: DataFrame) -> DataFrame:
    """Per series and month: the day-1 and day-3 values, when observed."""
    day = F.dayofmonth("obs_date")
    return obs.filter(day.isin(1, 3)).groupBy("series_id", month_start("obs_date").alias("Date_event")).agg(
        F.max(F.when(day == 1, F.col("value"))).alias("v1"),
        F.max(F.when(day == 1, F.lit(True))).alias("has1"),
        F.max(F.when(day == 3, F.col("value"))).alias("v3"),
        F.max(F.when(day == 3, F.lit(True))).alias("has3"))


def backfill_month_start_rows(daily_obs: DataFrame) -> DataFrame:
    """All observations (``added`` false) plus a day-1 row copied from day 3 where day 1 is missing.

    Day 2 is never used, and a month without day 1 and day 3 gets no row.
    Applying it again adds nothing, since every month it touches then has day 1.
    """
    firsts = _day_one_and_three(daily_obs)
    added = firsts.filter(F.col("has1").isNull() & F.col("has3")).select(
        "series_id", F.col("Date_event").alias("obs_date"), F.col("v3").alias("value"), F.lit(True).alias("added"))
    kept = daily_obs.select("series_id", "obs_date", "value", F.lit(False).alias("added"))
    return kept.unionByName(added)


def month_start_samples(daily_obs: DataFrame, series_ids: DataFrame, first=STUDY_START,
                        months: int = STUDY_MONTHS) -> DataFrame:
    """Each daily series on every month start: day 1's value, else day 3's, else NULL."""
    firsts = _day_one_and_three(daily_obs)
    cal = series_ids.select("series_id", F.explode(month_sequence(first, months)).alias("Date_event"))
    j = cal.join(firsts, ["series_id", "Date_event"], "left")
    return j.select(
        "series_id", "Date_event",
        F.when(F.col("has1"), F.col("v1")).otherwise(F.col("v3")).alias("value"),
        F.when(F.col("has1"), F.lit(1)).when(F.col("has3"), F.lit(3)).cast("int").alias("source_day"))


def daily_observations(obs: DataFrame, catalog: DataFrame) -> DataFrame:
    return obs.join(bounded_broadcast(daily_series_ids(catalog)), "series_id", "left_semi")


def measure_series_ids(catalog: DataFrame, measure: str) -> DataFrame:
    """Ids of the catalog series that feed panel measure ``measure``."""
    return catalog.filter(F.col("measure") == measure).select("series_id").distinct()


# ---------------------------------------------------------------------------
# Jobs over a folder of raw tables
# ---------------------------------------------------------------------------

def series_observations(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Explode API payloads into validated observations, latest request winning, and write them."""
    obs = observations(RawSources(spark, source_dir)("series_payloads"))
    return replace_table(obs, "series_observations", out_dir)


def series_rejects(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """List every unusable API response and payload element and write them to quarantine."""
    rej = payload_rejects(RawSources(spark, source_dir)("series_payloads"))
    return replace_table(rej, "series_rejects", out_dir)


def series_extent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Length, date range and value range of every observed API series."""
    return extents(observations(RawSources(spark, source_dir)("series_payloads")))


def backfill_month_start(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily series with a month-start row backfilled from day 3 where day 1 is missing."""
    src = RawSources(spark, source_dir)
    return backfill_month_start_rows(daily_observations(observations(src("series_payloads")), src("series_catalog")))


def month_start_table(src: RawSources, wanted: DataFrame | None = None) -> DataFrame:
    """Month-start samples of every daily series, or of the ``series_id`` values in ``wanted`` alone."""
    catalog, payloads = src("series_catalog"), src("series_payloads")
    if wanted is not None:
        catalog, payloads = (t.join(wanted, "series_id", "left_semi") for t in (catalog, payloads))
    daily = daily_observations(observations(payloads), catalog)
    return month_start_samples(daily, daily_series_ids(catalog))


def series_month_start(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every daily series sampled at each month start of the study period."""
    return month_start_table(RawSources(spark, source_dir))


def missing_month_starts(daily_obs: DataFrame, series_ids: DataFrame) -> DataFrame:
    """Months of the study period in which a daily series has an observation neither on day 1 nor on day 3."""
    day = F.dayofmonth("obs_date")
    monthly = daily_obs.groupBy("series_id", month_start("obs_date").alias("Date_event")).agg(
        F.count("*").alias("n_obs"), F.min("obs_date").alias("first_date"), F.max(day.isin(1, 3)).alias("sampled"))
    months = series_ids.select("series_id", F.explode(month_sequence(STUDY_START, STUDY_MONTHS)).alias("Date_event"))
    return months.join(monthly, ["series_id", "Date_event"], "left").where(~F.coalesce("sampled", F.lit(False))) \
        .select("series_id", "Date_event", F.coalesce("n_obs", F.lit(0)).cast("long").alias("n_obs"), "first_date")


def series_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months that the month-start sampling of daily series has to leave empty."""
    src = RawSources(spark, source_dir)
    catalog = src("series_catalog")
    return missing_month_starts(daily_observations(observations(src("series_payloads")), catalog), daily_series_ids(catalog))


def fetch_report(responses: DataFrame, obs: DataFrame, series_ids: DataFrame, years: list[int]) -> DataFrame:
    """Per series and year: its requests, the usable ones, what they brought, and whether the year is complete."""
    usable = is_ok_response() & is_json_array()
    asked = responses.groupBy("series_id", "year").agg(
        F.count("*").alias("n_requests"), F.count_if(usable).alias("n_usable"), F.max(F.when(usable, F.col("requested_at"))).alias("last_usable_at"))
    brought = obs.groupBy("series_id", F.year("obs_date").alias("year")).agg(F.count("*").alias("n_obs"))
    every = series_ids.select("series_id", F.explode(F.array(*[F.lit(y) for y in years])).alias("year"))
    known = every.join(asked, ["series_id", "year"], "left").join(brought, ["series_id", "year"], "left")
    in_utc = F.to_utc_timestamp("last_usable_at", F.current_timezone())
    outcome = F.when(F.col("last_usable_at").isNull(), "missing").when(F.year(in_utc) <= F.col("year"), "partial").otherwise("complete")
    return known.select("series_id", "year", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_requests", "n_usable")],
                        "last_usable_at", F.coalesce("n_obs", F.lit(0)).cast("long").alias("n_obs"), outcome.alias("outcome"))


def fetch_series(spark: SparkSession, address: str, catalog: DataFrame, start: date = STUDY_START, end: date = STUDY_END,
                 out_dir: str | None = None) -> DataFrame:
    """Read every series of the catalog from the API at ``address`` and report which years have to be requested again.

    The observations become the named table ``fetched_observations``, in the order of their dates.
    """
    ids = catalog.select("series_id").where("series_id is not null").distinct()
    responses = write_step(scan_series_api(spark, address, [r["series_id"] for r in ids.collect()], start, end), "responses")
    found = observations(responses).where(in_study_period("obs_date", start, end))
    obs = replace_table(found, "fetched_observations", out_dir, period="obs_date")
    return fetch_report(responses, obs, ids, list(range(start.year, end.year + 1)))


def series_fetch_report(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The same over stored responses, which are read by series and year like the API itself."""
    src = RawSources(spark, source_dir)
    return fetch_series(spark, store_responses(src("series_payloads")), src("series_catalog"), out_dir=out_dir)
