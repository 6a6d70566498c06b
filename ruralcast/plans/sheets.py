"""Monthly indicator CSV sheets stored as raw lines: typed records, rejects and monthly tables.

Each sheet is a CSV file kept one line per row. Its first line is the header.
A data line is accepted when it has as many comma-separated fields as the
header and its first field is a real ``dd/MM/yyyy`` date. Headers are joined to
their lines by sheet; the number of sheets is small and is broadcast by AQE
from its measured size.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ruralcast.functions.dates import in_study_period, parse_dmy
from ruralcast.functions.numbers import parse_number
from ruralcast.catalog import replace_table
from ruralcast.session import work_dir, write_step
from ruralcast.sources.csv_files import csv_lines, write_csv_files
from ruralcast.sources.raw import RawSources

# Panel measures read from each kind of sheet: (header name, measure name).
CONFIDENCE_FIELDS = [("ICE_Agro", "Points_ice")]
COMMODITY_FIELDS = [("Valor_Soja", "Price_soy"), ("Valor_Cafe", "Price_coffee"), ("Valor_Algodao", "Price_cotton")]
GDP_FIELDS = [("PIB_Agro", "Agri_pib"), ("PIB_mercado", "Market_pib")]
INFLATION_FIELDS = [("IGPM_Preco", "Price_igpm"), ("IGPM_Tx", "Rate_igpm")]


def clean_lines(sheets: DataFrame) -> DataFrame:
    """Lines without their one trailing CR; lines then empty are dropped."""
    line = F.regexp_replace("line", "\r\\z", "")
    return sheets.select("sheet", "line_no", line.alias("line")).filter(F.col("line") != "")


def headers(lines: DataFrame) -> DataFrame:
    """Per sheet, the trimmed header names of line 1, without a leading byte-order mark."""
    text = F.regexp_replace("line", "^\ufeff", "")
    return lines.filter(F.col("line_no") == 1).select(
        "sheet", F.transform(F.split(text, ",", -1), lambda n: F.trim(n)).alias("names"))


def data_lines(sheets: DataFrame) -> DataFrame:
    """Every non-header line beside its sheet's header, split and checked."""
    lines = clean_lines(sheets)
    body = lines.filter(F.col("line_no") > 1).withColumn("fields", F.split("line", ",", -1))
    j = body.join(headers(lines), "sheet", "inner")
    return j.select(
        "sheet", "line_no", "line", "names", "fields",
        (F.size("fields") == F.size("names")).alias("count_ok"),
        parse_dmy(F.trim(F.col("fields")[0])).alias("period"))


def accepted_lines(sheets: DataFrame) -> DataFrame:
    return data_lines(sheets).filter(F.col("count_ok") & F.col("period").isNotNull())


def records(sheets: DataFrame) -> DataFrame:
    """One typed value per accepted line and non-date field."""
    acc = accepted_lines(sheets)
    pairs = acc.select("sheet", "line_no", "period", F.posexplode(F.arrays_zip("names", "fields")).alias("i", "p"))
    return pairs.filter(F.col("i") > 0).select(
        "sheet", "line_no", F.col("p.names").alias("field"), "period", parse_number(F.col("p.fields")).alias("value"))


def line_rejects(sheets: DataFrame) -> DataFrame:
    """Lines that cannot be loaded, or load with unreadable values, with each reason."""
    d = data_lines(sheets)
    rest = F.slice("fields", 2, F.greatest(F.size("fields") - 1, F.lit(0)))
    bad_value = F.exists(rest, lambda f: parse_number(f).isNull())
    reasons = F.array(
        F.when(~F.col("count_ok"), F.lit("field_count")),
        F.when(F.col("period").isNull(), F.lit("bad_date")),
        F.when(F.col("count_ok") & F.col("period").isNotNull() & bad_value, F.lit("bad_value")))
    return d.select("sheet", "line_no", F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason"), "line")


def loaded_months(sheets: DataFrame, kind: str, fields: list[tuple[str, str]]) -> DataFrame:
    """One row per sheet ``<kind>/<name>.csv`` and period.

    Each measure comes from the header column whose name matches ignoring
    case; where several accepted lines share a period, the lowest line wins.
    """
    acc = accepted_lines(sheets.filter(F.col("sheet").startswith(f"{kind}/")))
    lowered = F.transform("names", lambda n: F.lower(n))
    measures = []
    for header, measure in fields:
        idx = F.array_position(lowered, header.lower())
        measures.append(F.when(idx > 0, parse_number(F.element_at("fields", idx.cast("int")))).alias(measure))
    per_line = acc.select("sheet", "line_no", "period", *measures)
    names = [m for _, m in fields]
    best = per_line.groupBy("sheet", "period").agg(F.min(F.struct("line_no", *names)).alias("_b"))
    return best.select("sheet", F.col("period").alias("Date_event"), *[F.col(f"_b.{m}").alias(m) for m in names])


def monthly_sheet_table(sheets: DataFrame, kind: str, fields: list[tuple[str, str]], with_state: bool) -> DataFrame:
    """The months of all sheets of a kind, with the state that a sheet is named after if asked."""
    state = [F.regexp_extract("sheet", rf"^{kind}/(.*)\.csv$", 1).alias("state")] if with_state else []
    return loaded_months(sheets, kind, fields).select(*state, "Date_event", *[m for _, m in fields])


def confidence_rows(sheets: DataFrame) -> DataFrame:
    return monthly_sheet_table(sheets, "confidence", CONFIDENCE_FIELDS, True)


def commodity_rows(sheets: DataFrame) -> DataFrame:
    return monthly_sheet_table(sheets, "commodities", COMMODITY_FIELDS, True)


def gdp_rows(sheets: DataFrame) -> DataFrame:
    return monthly_sheet_table(sheets.filter(F.col("sheet") == "gdp/national.csv"), "gdp", GDP_FIELDS, False)


def inflation_rows(sheets: DataFrame) -> DataFrame:
    return monthly_sheet_table(sheets.filter(F.col("sheet") == "inflation/national.csv"), "inflation",
                               INFLATION_FIELDS, False)


# Named table -> (kind of sheet, its fields, pattern of the sheets that feed it, rows of the table).
SHEET_TABLES = {
    "confidence_index": ("confidence", CONFIDENCE_FIELDS, "confidence/%.csv", confidence_rows),
    "commodity_prices": ("commodities", COMMODITY_FIELDS, "commodities/%.csv", commodity_rows),
    "gdp_monthly": ("gdp", GDP_FIELDS, "gdp/national.csv", gdp_rows),
    "inflation_monthly": ("inflation", INFLATION_FIELDS, "inflation/national.csv", inflation_rows),
}


def load_report(lines: DataFrame) -> DataFrame:
    """For each sheet that feeds a table: how many of its lines were loaded, repeated or rejected, and what was loaded."""
    target, months = F.lit(None).cast("string"), []
    for name, (kind, fields, pattern, _) in SHEET_TABLES.items():
        target = F.when(F.col("sheet").like(pattern), name).otherwise(target)
        nulls = sum((F.col(m).isNull().cast("long") for _, m in fields), F.lit(0))
        months.append(loaded_months(lines.where(F.col("sheet").like(pattern)), kind, fields).select("sheet", "Date_event", nulls.alias("nulls")))
    loaded = reduce(DataFrame.unionByName, months).groupBy("sheet").agg(
        F.count("*").alias("n_loaded"), F.sum("nulls").alias("n_nulls"), F.min("Date_event").alias("first_date"),
        F.max("Date_event").alias("last_date"))
    good = F.col("count_ok") & F.col("period").isNotNull()
    read = data_lines(lines).groupBy("sheet").agg(F.count("*").alias("n_lines"), F.count_if(good).alias("n_accepted"))
    every = clean_lines(lines).select("sheet").distinct().withColumn("target_table", target).where("target_table is not null")
    count = {c: F.coalesce(c, F.lit(0)).cast("long") for c in ("n_lines", "n_accepted", "n_loaded", "n_nulls")}
    return every.join(read, "sheet", "left").join(loaded, "sheet", "left").select(
        "sheet", "target_table", count["n_lines"].alias("n_lines"), (count["n_lines"] - count["n_accepted"]).alias("n_rejected"),
        (count["n_accepted"] - count["n_loaded"]).alias("n_repeated"), count["n_loaded"].alias("n_loaded"),
        count["n_nulls"].alias("n_nulls"), "first_date", "last_date")


def study_rows(df: DataFrame) -> DataFrame:
    return df.filter(in_study_period("Date_event"))


# ---------------------------------------------------------------------------
# Jobs over a folder of raw tables
# ---------------------------------------------------------------------------

def _sheets(spark: SparkSession, source_dir: str) -> DataFrame:
    return RawSources(spark, source_dir)("indicator_sheets")


def sheet_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse the raw indicator CSV lines into typed values, one per line and field."""
    return records(_sheets(spark, source_dir))


def sheet_rejects(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the indicator CSV lines that cannot be loaded to a quarantine table."""
    return replace_table(line_rejects(_sheets(spark, source_dir)), "sheet_rejects", out_dir)


def confidence_index(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the confidence-index sheets as one monthly table per state."""
    return replace_table(confidence_rows(_sheets(spark, source_dir)), "confidence_index", out_dir)


def commodity_prices(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the commodity-price sheets as one monthly table per state."""
    return replace_table(commodity_rows(_sheets(spark, source_dir)), "commodity_prices", out_dir)


def gdp_monthly(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the national GDP sheet as a monthly table."""
    return replace_table(gdp_rows(_sheets(spark, source_dir)), "gdp_monthly", out_dir)


def inflation_monthly(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the national inflation sheet as a monthly table."""
    return replace_table(inflation_rows(_sheets(spark, source_dir)), "inflation_monthly", out_dir)


def load_csv_tables(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load the indicator CSV files below ``folder`` into four named tables, and report what became of each file.

    Lines that can't be loaded go to the table ``csv_rejects``. A name gives its
    former table until the new one is complete.
    """
    lines = write_step(csv_lines(spark, folder), "csv-lines")
    for name, (_, _, _, rows) in SHEET_TABLES.items():
        replace_table(rows(lines), name, out_dir)
    replace_table(line_rejects(lines), "csv_rejects", out_dir, period=None)
    return load_report(lines)


def csv_tables_load(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the stored sheets as CSV files and load the tables from these files."""
    folder = f"{work_dir(spark)}/csv/{uuid.uuid4().hex}"
    write_csv_files(_sheets(spark, source_dir), folder).collect()
    return load_csv_tables(spark, folder, out_dir)
