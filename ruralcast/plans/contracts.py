"""The rural-credit contract feed: current rows, quarantine and monthly demand.

The feed delivers every revision of a contract, sometimes more than once. The
current row of a contract is its highest revision and, among those, its latest
delivery. It is found with one grouped ``max`` over a struct whose first fields
are ``(revision, loaded_at)``: an associative aggregate that Spark combines
map-side, so the shuffle by contract moves at most one row per contract and
partition, and merging the feed in any number of loads gives the same rows.

Demand contracts are the current rows that are not cancelled, were signed in
the study period and name a known municipality. They are counted and summed
per municipality and month, exactly, in DECIMAL. One municipality may hold a
large share of all contracts; grouped aggregates combine map-side, so that key
never lands whole in one task.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ruralcast.catalog import replace_table
from ruralcast.functions.dates import STUDY_MONTHS, STUDY_START, in_study_period, month_sequence, month_start
from ruralcast.functions.labels import normalize_label_column, normalize_small_label_column
from ruralcast.operators.keys import join_on_keys
from ruralcast.session import bounded_broadcast, table_root, write_step
from ruralcast.sources.raw import RawSources

CURRENT_COLUMNS = ["contract_id", "revision", "municipality_id", "signed_on", "product", "program", "purpose",
                   "amount", "rate_pct", "status", "loaded_at", "n_deliveries"]
_ORDER = ["revision", "loaded_at"]
# Deliveries from here on arrive after the first load of the contract feed.
FIRST_LOAD_END = datetime(2025, 1, 1, tzinfo=timezone.utc)
_CARRY = ["municipality_id", "signed_on", "product", "program", "purpose", "amount", "rate_pct", "status"]


def latest_rows(deliveries: DataFrame, carry: list[str] = _CARRY, count_col: str | None = None) -> DataFrame:
    """One row per ``contract_id``: highest revision, then latest ``loaded_at``.

    ``n_deliveries`` counts the input rows, or sums ``count_col`` when the
    input is itself a set of earlier results being merged.
    """
    best = F.max(F.struct(*[F.col(c) for c in _ORDER + carry])).alias("_best")
    n = F.sum(count_col) if count_col else F.count(F.lit(1))
    agg = deliveries.groupBy("contract_id").agg(best, n.cast("bigint").alias("n_deliveries"))
    return agg.select("contract_id", *[F.col("_best")[c].alias(c) for c in _ORDER + carry], "n_deliveries")


def current_contract_rows(contracts: DataFrame) -> DataFrame:
    """The current row of every contract, with its product label normalized and remarks dropped."""
    latest = latest_rows(contracts)
    return normalize_label_column(latest, "product").select(*CURRENT_COLUMNS)


def merge_deliveries(current: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Fold new deliveries into a current-contracts table (upsert by ``contract_id``)."""
    return merge_current(current, current_contract_rows(deliveries))


def merge_current(current: DataFrame, newer: DataFrame) -> DataFrame:
    """Merge the current contracts of two loads that share no delivery."""
    both = current.select(*CURRENT_COLUMNS).unionByName(newer)
    return latest_rows(both, count_col="n_deliveries").select(*CURRENT_COLUMNS)


def touched_contracts(before: DataFrame, newer: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The contracts of a later load: their rows before it, in it and after it, as :func:`merge_report` takes them.

    The table before the merge is read once and only for these columns; all
    that follows works on the contracts of the later load alone. The loads must
    share no delivery, so revision and load time always tell their rows apart.
    """
    columns = ["contract_id", *_ORDER, "amount", "status"]
    later = newer.select("contract_id").hint("merge")  # a later load grows with the feed, so it is never broadcast
    known = write_step(join_on_keys(before.select(*columns), later, ["contract_id"], "left_semi"), "touched-contracts")
    after = latest_rows(known.unionByName(newer.select(*columns)), carry=["amount", "status"])
    return known, newer, after


def merge_report(before: DataFrame, newer: DataFrame, after: DataFrame) -> DataFrame:
    """What each contract of a later load was before the merge and became by it.

    The three current-contracts tables are stacked and grouped once, so
    contracts without a number are reported like any other.
    """
    row = F.struct(*_ORDER, "amount", "status")
    states = (newer.select("contract_id", F.col("n_deliveries").alias("n_later"))
              .unionByName(before.select("contract_id", row.alias("before")), allowMissingColumns=True)
              .unionByName(after.select("contract_id", row.alias("after")), allowMissingColumns=True))
    one = states.groupBy("contract_id").agg(*[F.max(c).alias(c) for c in ("before", "after", "n_later")])
    same = F.lit(True)
    for c in _ORDER:
        same &= F.col("before")[c].eqNullSafe(F.col("after")[c])
    action = F.when(F.col("before").isNull(), "inserted").when(same, "kept").otherwise("replaced")
    return one.filter(F.col("n_later").isNotNull()).select(
        "contract_id", action.alias("action"),
        *[F.col(side)[c].alias(f"{c}_{side}") for c in ("revision", "amount", "status") for side in ("before", "after")],
        "n_later")


def _trimmed(c: str):
    return F.regexp_replace(F.col(c), r"^[ \t\n\r\f\u000B]+|[ \t\n\r\f\u000B]+$", "")


def delivery_rejects(contracts: DataFrame, municipalities: DataFrame) -> DataFrame:
    """One row per distinct delivery and failed check.

    Checks run on every row; only the failing ones are de-duplicated, so the
    shuffle carries the rejects and not the feed.
    """
    known = bounded_broadcast(municipalities.select("municipality_id").distinct()
                              .withColumn("_known", F.lit(True)))
    d = contracts.join(known, "municipality_id", "left")
    mun = F.col("municipality_id")
    reasons = F.array(
        F.when(mun.isNull(), F.lit("missing_municipality")),
        F.when(mun.isNotNull() & F.col("_known").isNull(), F.lit("unknown_municipality")),
        F.when(F.col("amount").isNull(), F.lit("missing_amount")),
        F.when(F.col("amount") < 0, F.lit("negative_amount")),
        F.when(~in_study_period("signed_on"), F.lit("outside_period")),
        F.when(F.col("product").isNull() | (_trimmed("product") == ""), F.lit("missing_product")),
        F.when(F.isnan("rate_pct") | (F.col("rate_pct") < 0), F.lit("bad_rate")),
    )
    failed = d.select("contract_id", "revision", "loaded_at",
                      F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason"))
    return failed.distinct()


def demand_contracts(contracts: DataFrame, municipalities: DataFrame, with_product: bool = False) -> DataFrame:
    """Current rows that are not cancelled, signed in the study period, in a known municipality.

    Returns ``municipality_id, state, Date_event, amount`` (and the raw
    ``product`` when asked).
    """
    carry = ["municipality_id", "signed_on", "amount", "status"] + (["product"] if with_product else [])
    cur = latest_rows(contracts.select("contract_id", *_ORDER, *carry), carry=carry)
    live = cur.filter((F.col("status") != "cancelled") & in_study_period("signed_on"))
    places = bounded_broadcast(municipalities.select("municipality_id", "state").dropDuplicates(["municipality_id"]))
    joined = live.join(places, "municipality_id", "inner")
    cols = ["municipality_id", "state", month_start("signed_on").alias("Date_event"), "amount"]
    return joined.select(*cols, *(["product"] if with_product else []))


def monthly_by_municipality(demand: DataFrame) -> DataFrame:
    """Count and exact total of demand contracts per municipality and month."""
    return demand.groupBy("municipality_id", "Date_event").agg(
        F.count(F.lit(1)).alias("Qty_credit"), F.sum("amount").alias("Value_credit"))


def monthly_by_state(demand: DataFrame) -> DataFrame:
    """Count and exact total of demand contracts per state and month."""
    return demand.groupBy("state", "Date_event").agg(
        F.count(F.lit(1)).alias("Qty_credit"), F.sum("amount").alias("Value_credit"))


def monthly_by_product(demand_with_product: DataFrame) -> DataFrame:
    """Count and exact total per state, normalized product and month.

    Contracts are first aggregated per raw product text, so label
    normalization runs once per distinct spelling and month, not per row;
    the spellings of one product are then added up.
    """
    pre = demand_with_product.groupBy("state", "product", "Date_event").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("v"))
    norm = normalize_small_label_column(pre, "product")
    return norm.groupBy("state", "product", "Date_event").agg(
        F.sum("n").cast("bigint").alias("Qty_credit"), F.sum("v").cast("decimal(28,2)").alias("Value_credit"))


def complete_months(monthly: DataFrame, key: str = "municipality_id", months: int = STUDY_MONTHS,
                    first=STUDY_START) -> DataFrame:
    """Every key with demand, on the full calendar; months without contracts get 0 and 0.00.

    Each key's months (at most one per calendar month) are gathered into a
    small map and the calendar is generated beside it: no join and no
    all-pairs product.
    """
    per_key = monthly.groupBy(key).agg(F.map_from_entries(F.collect_list(
        F.struct("Date_event", F.struct("Qty_credit", "Value_credit")))).alias("_m"))
    cal = per_key.select(key, "_m", F.explode(month_sequence(first, months)).alias("Date_event"))
    hit = F.element_at("_m", F.col("Date_event"))
    return cal.select(
        key, "Date_event",
        F.coalesce(hit["Qty_credit"], F.lit(0).cast("bigint")).alias("Qty_credit"),
        F.when(hit.isNull(), F.lit(0).cast("decimal(28,2)")).otherwise(hit["Value_credit"]).alias("Value_credit"),
    )


def demand_calendar(src: RawSources) -> DataFrame:
    """Demand series per municipality on the 36-month calendar."""
    demand = demand_contracts(src("credit_contracts"), src("municipalities"))
    return complete_months(monthly_by_municipality(demand))


# ---------------------------------------------------------------------------
# Jobs over a folder of raw tables
# ---------------------------------------------------------------------------

def current_contracts(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert the contract feed into one current row per contract and write that table."""
    src = RawSources(spark, source_dir)
    cur = current_contract_rows(src("credit_contracts"))
    return replace_table(cur, "current_contracts", out_dir)


def late_contract_merge(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                        first_load_end: datetime = FIRST_LOAD_END) -> DataFrame:
    """Merge deliveries from ``first_load_end`` on into the current-contracts table; report the contracts they touch.

    A rerun starts from the first load again, so a stop at any point neither
    loses a delivery nor counts one twice.
    """
    root = table_root(spark, out_dir)
    feed = RawSources(spark, source_dir)("credit_contracts")
    early = F.coalesce(F.col("loaded_at") < F.lit(first_load_end), F.lit(False))
    before = replace_table(current_contract_rows(feed.filter(early)), "current_contracts", root)
    newer = write_step(current_contract_rows(feed.filter(~early)), "late_contracts")
    replace_table(merge_current(before, newer), "current_contracts", root)
    return merge_report(*touched_contracts(before, newer))


def contract_rejects(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate every contract delivery and write the failed checks to a quarantine table."""
    src = RawSources(spark, source_dir)
    rej = delivery_rejects(src("credit_contracts"), src("municipalities"))
    return replace_table(rej, "contract_rejects", out_dir)


def monthly_credit_by_municipality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count and total the demand contracts per municipality and month."""
    src = RawSources(spark, source_dir)
    return monthly_by_municipality(demand_contracts(src("credit_contracts"), src("municipalities")))


def monthly_credit_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count and total the demand contracts per state, normalized product and month."""
    src = RawSources(spark, source_dir)
    demand = demand_contracts(src("credit_contracts"), src("municipalities"), with_product=True)
    return monthly_by_product(demand)


def complete_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Demand per municipality on the full 36-month calendar, empty months filled with zero."""
    return demand_calendar(RawSources(spark, source_dir))


def dealt_by_contract(contracts: DataFrame) -> DataFrame:
    """The feed with each contract in one partition, if no partition gets a quarter more rows than the mean.

    What is then grouped or numbered within contracts needs no further shuffle.
    A contract or delivery that fills much of the feed would overload one task;
    such a feed stays as it is, so that copies are combined before they are shuffled.
    """
    n = int(contracts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sizes = contracts.groupBy(F.pmod(F.hash("contract_id"), F.lit(n))).count()
    most, total = sizes.agg(F.max("count"), F.sum("count")).first()
    return contracts.repartition("contract_id") if total and most * n <= 1.25 * total else contracts


def revision_history(contracts: DataFrame) -> DataFrame:
    """Every distinct delivery of a contract, numbered by revision and load time, with the last marked as current.

    Deliveries equal in contract, revision and load time are copies and count as one.
    """
    keys = ["contract_id", "revision", "loaded_at"]
    rest = ["municipality_id", "signed_on", "product", "program", "purpose", "amount", "rate_pct", "status", "remarks"]
    distinct = dealt_by_contract(contracts).groupBy(*keys).agg(F.count("*").alias("n_copies"), F.first(F.struct(*rest)).alias("row"))
    in_order = Window.partitionBy("contract_id").orderBy("revision", "loaded_at")
    return distinct.select("contract_id", F.row_number().over(in_order).alias("seq"), "revision", "loaded_at",
                           F.lead("revision").over(in_order).isNull().alias("is_current"), "n_copies", "row.*")


def contract_revision_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """All deliveries of every contract in order, to audit which one counts as current."""
    return revision_history(RawSources(spark, source_dir)("credit_contracts"))
