"""Folders of headed CSV files, read as numbered lines so that no line is lost or silently changed.

Spark's own CSV reader takes columns by position and turns a bad field into
NULL. Indicator files differ in column order, line endings and byte-order marks,
and their bad lines have to be reported, so files are read as text and each line
is checked against the header of its own file. Fields are not quoted.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ruralcast.functions.dates import parse_mixed_date
from ruralcast.functions.numbers import parse_number
from ruralcast.session import ship_package, storage


def csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of all files below ``folder``: ``sheet`` (the file's path in it), ``line_no`` and ``line``.

    ``line_no`` is 1 for the header and grows along the file; it only has gaps
    in a file so large that several tasks read it. Lines end at a line feed.
    """
    text = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(folder)
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    inside = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", folder.rstrip("/")) + "/"
    lines = text.select(F.substring_index(path, inside, -1).alias("sheet"), F.monotonically_increasing_id().alias("id"),
                        F.col("value").alias("line"))
    first = lines.groupBy("sheet").agg(F.min("id").alias("first"))
    return lines.join(first, "sheet").select("sheet", (F.col("id") - F.col("first") + 1).alias("line_no"), "line")


def _typed(text: Column, kind: T.DataType) -> Column:
    if isinstance(kind, T.DateType):
        return parse_mixed_date(text)
    if isinstance(kind, T.StringType):
        return text
    return parse_number(text).cast(kind)


def scan_csv(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Typed rows of all CSV files below ``folder``.

    Columns of ``schema`` are found by header name, ignoring case and outer
    spaces; dates may be ``dd/MM/yyyy`` or ISO. ``problem`` is NULL for a clean
    line, 'field_count' where a line has more or fewer fields than its header,
    'missing_column' where the file lacks a column, else 'bad_value' where a
    field can't be read; what can't be read is NULL. ``sheet``, ``line_no`` and
    ``line`` tell where a row comes from. Empty lines are left out.
    """
    lines = csv_lines(spark, folder).withColumn("line", F.regexp_replace("line", "\r\\z", "")).where("line != ''")
    names = F.transform(F.split(F.regexp_replace("line", "^\ufeff", ""), ",", -1), lambda n: F.lower(F.trim(n)))
    headers = lines.where("line_no = 1").select("sheet", names.alias("names"))
    rows = lines.where("line_no > 1").join(headers, "sheet").withColumn("fields", F.split("line", ",", -1))
    texts = {f.name: F.get("fields", F.array_position("names", f.name.lower()).cast("int") - 1) for f in schema}
    unread = [_typed(texts[f.name], f.dataType).isNull() & (F.trim(texts[f.name]) != "") for f in schema]
    found = F.when(F.size("fields") != F.size("names"), "field_count") \
        .when(~F.forall(F.array(*[F.lit(f.name.lower()) for f in schema]), lambda n: F.array_contains("names", n)), "missing_column") \
        .when(F.exists(F.array(*unread), lambda bad: bad), "bad_value")
    return rows.select(*[_typed(texts[f.name], f.dataType).alias(f.name) for f in schema], found.alias("problem"), "sheet", "line_no", "line")


def write_csv_files(lines: DataFrame, folder: str) -> DataFrame:
    """Write numbered lines as files ``folder``/``sheet``; returns ``sheet`` and ``n_lines`` of each.

    One task writes one file, in the order of ``line_no``.
    """
    ship_package(lines.sparkSession)

    def write(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        store, root = storage(folder)
        name = f"{root}/{key[0].as_py()}"
        store.create_dir(name.rpartition("/")[0], recursive=True)
        with store.open_output_stream(name) as out:
            for line in rows.sort_by("line_no")["line"].to_pylist():
                out.write(line.encode() + b"\n")
        return pa.table({"sheet": [key[0].as_py()], "n_lines": [rows.num_rows]})

    return lines.select("sheet", "line_no", "line").groupBy("sheet").applyInArrow(write, "sheet string, n_lines long")
