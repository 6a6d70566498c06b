"""Tables that jobs write, replace and read by name in the session's catalog.

A table is written once, to a new folder, in the order of its dates; then its
name is pointed at that folder in one step. Until then, and after a write that
fails or is stopped, the name gives the former rows. The name is a view, so
filters and columns reach the files, and rows read before a replacement stay
readable after it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ruralcast.session import shuffles_freed, table_root

_FOLDER = "ruralcast.folder"


def _quoted(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.replace("`", "").split("."))


def in_date_order(df: DataFrame, period: str = "Date_event") -> DataFrame:
    """Rows dealt to tasks by date and sorted there: the files written next follow each other in time.

    Each date is in one file only, so the least and greatest date that Parquet
    keeps for a file tell whether a query needs it.
    """
    return df.repartitionByRange(F.col(period)).sortWithinPartitions(*[c for c in (period, "state") if c in df.columns])


def replace_table(df: DataFrame, name: str, out_dir: str | None = None, period: str | None = "Date_event",
                  by_month: bool = False) -> DataFrame:
    """Write ``df`` as table ``name`` in place of the former one, and return the table.

    Rows are kept in the order of ``period``, if there is such a column. With ``by_month`` each value
    of ``period`` gets a folder of its own, so that :func:`replace_months` can
    replace it. Rows whose period is NULL are kept, too.
    """
    spark = df.sparkSession
    folder = f"{table_root(spark, out_dir)}/named/{name}-{uuid.uuid4().hex}"
    writer = (in_date_order(df, period) if period in df.columns else df).write
    with shuffles_freed(spark):
        (writer.partitionBy(period) if by_month else writer).parquet(folder)
    source = "SELECT * FROM " if not by_month else f"SELECT {', '.join(_quoted(c) for c in df.columns)} FROM "
    spark.sql(f"CREATE OR REPLACE VIEW {_quoted(name)} TBLPROPERTIES ('{_FOLDER}' = '{folder}') AS {source}parquet.`{folder}`")
    return spark.table(name)


def table_folder(spark: SparkSession, name: str) -> str:
    """The folder that ``name`` points at."""
    found = spark.sql(f"SHOW TBLPROPERTIES {_quoted(name)}").where(F.col("key") == _FOLDER).first()
    if found is None:
        raise ValueError(f"{name} was not written by replace_table")
    return found["value"]


def replace_months(rows: DataFrame, name: str, emptied: Iterable[date] = (), period: str = "Date_event") -> None:
    """Replace the months of ``rows`` in table ``name``, which was written by month; all others stay untouched.

    ``emptied`` lists months that have no rows any more. Spark writes the new
    files aside and swaps them in when all are complete, so a run that fails
    before leaves the table as it was; repeating a run changes nothing.
    """
    spark = rows.sparkSession
    folder = table_folder(spark, name)
    in_date_order(rows, period).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(period).parquet(folder)
    nothing = rows.drop(period).limit(0).coalesce(1)
    for month in emptied:
        nothing.write.mode("overwrite").parquet(f"{folder}/{period}={month.isoformat()}")
