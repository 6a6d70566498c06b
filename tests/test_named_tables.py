"""Named tables: failed writes, date order, and months replaced one by one."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from ruralcast.catalog import replace_months, replace_table


def _rows(spark, n, months=12):
    return spark.range(n).select(F.add_months(F.lit(date(2023, 1, 1)), (F.col("id") % months).cast("int")).alias("Date_event"),
                                 F.col("id").alias("value"), F.lit("MT").alias("state"))


def _files(table):
    """The files of each month."""
    return {tuple(r) for r in table.select("Date_event", F.input_file_name()).distinct().collect()}


def test_failed_write_leaves_the_former_table(spark, out_dir):
    first = replace_table(_rows(spark, 50), "kept_table", out_dir)
    half = _rows(spark, 100).withColumn("value", F.when(F.col("value") > 90, F.raise_error(F.lit("stopped half-way")).cast("long"))
                                        .otherwise(F.col("value")))
    with pytest.raises(Exception, match="stopped half-way"):
        replace_table(half, "kept_table", out_dir)
    assert spark.table("kept_table").count() == 50
    replace_table(_rows(spark, 7).withColumn("more", F.lit(1)), "kept_table", out_dir)
    assert spark.table("kept_table").count() == 7 and "more" in spark.table("kept_table").columns
    assert first.count() == 50  # rows read before stay readable


def test_files_follow_each_other_in_time(spark, out_dir):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        table = replace_table(_rows(spark, 600, months=30), "ordered_table", out_dir)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    ranges = table.groupBy(F.input_file_name().alias("file")).agg(F.min("Date_event").alias("a"), F.max("Date_event").alias("b")) \
        .orderBy("file").collect()
    assert len(ranges) > 3
    assert all(x["b"] < y["a"] for x, y in zip(ranges, ranges[1:]))


def test_replaced_months_leave_the_others_untouched(spark, out_dir):
    table = replace_table(_rows(spark, 60), "monthly_table", out_dir, by_month=True)
    before = _files(table)
    march, may = date(2023, 3, 1), date(2023, 5, 1)
    new = spark.createDataFrame([(march, 1000, "GO")], table.schema)
    for _ in range(2):  # a second run changes nothing
        replace_months(new, "monthly_table", [may])
    after = spark.table("monthly_table")
    assert {f for f in before if f[0] not in (march, may)} == {f for f in _files(after) if f[0] != march}
    assert [tuple(r) for r in after.where(F.col("Date_event") == march).collect()] == [(march, 1000, "GO")]
    assert after.where(F.col("Date_event") == may).isEmpty() and after.count() == 51
    plan = after.where(F.col("Date_event") == march)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(Date_event" in plan


def test_failed_replacement_leaves_the_months(spark, out_dir):
    replace_table(_rows(spark, 60), "monthly_kept", out_dir, by_month=True)
    bad = _rows(spark, 300).withColumn("value", F.when(F.col("value") == 299, F.raise_error(F.lit("stopped")).cast("long")).otherwise(0))
    with pytest.raises(Exception, match="stopped"):
        replace_months(bad, "monthly_kept")
    assert spark.table("monthly_kept").agg(F.count("*"), F.sum("value")).first() == (60, sum(range(60)))
