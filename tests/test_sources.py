"""CSV folders and the series API against the stored tables. Files and responses are made up for the tests."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ruralcast.plans import series, sheets
from ruralcast.sources.csv_files import csv_lines, scan_csv, write_csv_files
from ruralcast.sources.raw import read_raw


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_typed_rows_of_a_folder(spark, tmp_path):
    folder = tmp_path / "prices é+1"
    (folder / "north").mkdir(parents=True)
    (folder / "north" / "a.csv").write_bytes("Data,Valor\n01/02/2022,1.5\n\n2022-03-01,n/d\n01/04/2022\n".encode())
    (folder / "b c.csv").write_bytes("﻿valor , DATA\r\n2,01/02/2022\r\n3,31/02/2022\r\n".encode())
    (folder / "c.csv").write_bytes(b"Data,Other\n01/02/2022,9\n")
    schema = T.StructType([T.StructField("Data", T.DateType()), T.StructField("Valor", T.DoubleType())])
    rows = {(r["sheet"], r["line_no"]): tuple(r)[:3] for r in scan_csv(spark, str(folder), schema).collect()}
    assert rows == {("north/a.csv", 2): (date(2022, 2, 1), 1.5, None), ("north/a.csv", 4): (date(2022, 3, 1), None, "bad_value"),
                    ("north/a.csv", 5): (date(2022, 4, 1), None, "field_count"), ("b c.csv", 2): (date(2022, 2, 1), 2.0, None),
                    ("b c.csv", 3): (None, 3.0, "bad_value"), ("c.csv", 2): (date(2022, 2, 1), None, "missing_column")}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_files_give_the_rows_of_the_stored_lines(spark, data_dir, tmp_path, out_dir, folder):
    if not (data_dir / folder).exists():
        pytest.skip(f"no {folder} among the test data")
    stored = read_raw(spark, str(data_dir / folder), "indicator_sheets").distinct()
    write_csv_files(stored, str(tmp_path)).collect()
    lines = csv_lines(spark, str(tmp_path)).withColumn("line_no", F.col("line_no").cast("int"))
    assert _same(sheets.records(lines), sheets.records(stored))
    assert _same(sheets.line_rejects(lines), sheets.line_rejects(stored))
    report = sheets.load_csv_tables(spark, str(tmp_path), out_dir)
    assert report.where("n_lines != n_rejected + n_repeated + n_loaded or n_repeated < 0").isEmpty()
    assert _same(spark.table("confidence_index"), sheets.confidence_rows(stored))
    assert _same(spark.table("gdp_monthly"), sheets.gdp_rows(stored))
    loaded = report.groupBy("target_table").agg(F.sum("n_loaded")).collect()
    assert {r[0]: r[1] for r in loaded} == {name: spark.table(name).count() for name in sheets.SHEET_TABLES}


def test_report_of_requests(spark):
    answers = spark.createDataFrame([(1, 2022, "2022-12-31 23:59:59", 200, "[]"), (1, 2022, "2023-05-01 00:00:00", 500, None),
                                     (1, 2023, "2024-01-01 00:00:00", 200, "[]"), (2, 2022, "2023-01-01 00:00:00", 200, "[{")],
                                    "series_id long, year int, at string, http_status int, payload string") \
        .withColumn("requested_at", F.to_timestamp("at"))
    obs = spark.createDataFrame([(1, date(2023, 3, 1))], "series_id long, obs_date date")
    ids = spark.createDataFrame([(1,), (2,)], "series_id long")
    found = {(r["series_id"], r["year"]): (r["n_requests"], r["n_usable"], r["n_obs"], r["outcome"])
             for r in series.fetch_report(answers, obs, ids, [2022, 2023]).collect()}
    assert found == {(1, 2022): (2, 1, 0, "partial"), (1, 2023): (1, 1, 1, "complete"), (2, 2022): (1, 0, 0, "missing"),
                     (2, 2023): (0, 0, 0, "missing")}
