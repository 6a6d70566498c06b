"""Agribusiness receivables certificates: deduplicated issues and monthly totals per state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ruralcast.functions.dates import in_study_period, month_start, parse_mixed_date
from ruralcast.sources.raw import RawSources

RECORD_COLUMNS = ["issue_id", "issue_on", "state", "issuer", "certificates", "value", "registered_at"]


def certificate_rows(issues: DataFrame) -> DataFrame:
    """One row per ``issue_id`` with the issue date parsed from ``dd/MM/yyyy`` or ISO text.

    Rows sharing an ``issue_id`` are copies, so any one of them stands for the
    issue; the de-duplication is a grouped aggregate combined map-side.
    """
    one = issues.groupBy("issue_id").agg(*[F.first(c).alias(c) for c in
                                           ["issue_date", "state", "issuer", "certificates", "value", "registered_at"]])
    return one.select("issue_id", parse_mixed_date("issue_date").alias("issue_on"),
                      "state", "issuer", "certificates", "value", "registered_at")


def monthly_certificates(records: DataFrame, keys: list[str]) -> DataFrame:
    """Exact totals of certificates and value per group and month of the study period.

    Issues with a NULL key are left out; without keys, every issue counts.
    """
    kept = records.dropna(subset=[*keys, "issue_on"]).filter(in_study_period("issue_on"))
    return kept.groupBy(*keys, month_start("issue_on").alias("Date_event")).agg(
        F.sum(F.col("certificates").cast("decimal(38,0)")).cast("double").alias("Qty_cra"),
        F.sum(F.col("value").cast("decimal(38,0)")).cast("double").alias("Price_cra"),
        F.count(F.lit(1)).alias("n_issues"),
    )


def certificate_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate certificate issues and parse their mixed-format issue dates."""
    return certificate_rows(RawSources(spark, source_dir)("certificate_issues"))


def certificate_monthly_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total certificate issues per state and month of the study period."""
    return monthly_certificates(certificate_records(spark, source_dir), ["state"])
