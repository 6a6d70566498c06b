"""Date parsing and monthly calendars as Spark column expressions.

Parsing is strict: a text must have the exact digit layout of its format and
name a real calendar day, so ``31/02/2023``, ``1/2/2023`` and ``n/d`` give NULL
instead of an error, whatever the session's ANSI setting.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The study period of the indicator panels: 36 months, 2022-01 to 2024-12.
STUDY_START = dt.date(2022, 1, 1)
STUDY_END = dt.date(2024, 12, 31)
STUDY_MONTHS = 36

_DMY = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_dmy(c: Column | str) -> Column:
    """Date from ``dd/MM/yyyy`` text, NULL unless it is a real calendar day in that layout."""
    c = _col(c)
    return F.when(c.rlike(_DMY), F.try_to_date(c, "dd/MM/yyyy"))


def parse_iso(c: Column | str) -> Column:
    """Date from ``yyyy-MM-dd`` text, NULL unless it is a real calendar day in that layout."""
    c = _col(c)
    return F.when(c.rlike(_ISO), F.try_to_date(c, "yyyy-MM-dd"))


def parse_mixed_date(c: Column | str) -> Column:
    """Trimmed text read as ``dd/MM/yyyy``, else as ``yyyy-MM-dd``; NULL when neither fits."""
    t = F.trim(_col(c))
    return F.coalesce(parse_dmy(t), parse_iso(t))


def month_start(c: Column | str) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(_col(c), "MM")


def in_study_period(c: Column | str, start: dt.date = STUDY_START, end: dt.date = STUDY_END) -> Column:
    """True when the date lies in ``[start, end]``, both ends included."""
    return _col(c).between(F.lit(start), F.lit(end))


def month_sequence(first: Column | str | dt.date, months: int) -> Column:
    """Array of ``months`` consecutive month starts beginning at the month of ``first``."""
    start = F.lit(first) if isinstance(first, dt.date) else _col(first)
    return F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda i: F.add_months(month_start(start), i))


def months_after(last: Column | str, steps: int) -> Column:
    """Array of the ``steps`` month starts following the month of ``last``."""
    return F.transform(F.sequence(F.lit(1), F.lit(steps)), lambda h: F.add_months(month_start(last), h))
