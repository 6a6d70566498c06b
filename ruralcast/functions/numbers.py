"""Numeric column expressions: strict number parsing, rounding and probability functions.

Spark has no ``erf``. The normal distribution function here sums the series
``erf(z) = 2/sqrt(pi) * exp(-z^2) * sum_n 2^n z^(2n+1) / (1*3*...*(2n+1))``, whose
terms are all positive, inside one ``aggregate`` call. It runs in the JVM, in
whole-stage code, and is accurate to about 1e-15 in absolute terms.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER = r"^-?[0-9]+(\.[0-9]+)?\z"
_ERF_TERMS = 240  # enough for |z| <= 9; beyond, erf(z) is 1 to double precision
_ERF_LIMIT = 9.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: Column | str) -> Column:
    """Double from trimmed text of an optional minus sign, digits and an optional point and digits.

    Anything else (empty text, ``-``, ``n/d``, a decimal comma) gives NULL.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(_NUMBER), t.try_cast("double"))


def round_half_up(c: Column | str, scale: int) -> Column:
    """Round to ``scale`` places, halves away from zero (Spark's ``round``)."""
    return F.round(_col(c), scale)


def erf_abs(z: Column) -> Column:
    """``erf(|z|)`` by the positive series; exactly 1.0 beyond ``|z| = 9``."""
    a = F.abs(z)
    terms = F.aggregate(
        F.sequence(F.lit(1), F.lit(_ERF_TERMS)),
        F.struct(a.alias("t"), a.alias("s")),
        lambda acc, n: F.struct(
            (acc["t"] * F.lit(2.0) * a * a / (F.lit(2.0) * n + F.lit(1.0))).alias("t"),
            (acc["s"] + acc["t"] * F.lit(2.0) * a * a / (F.lit(2.0) * n + F.lit(1.0))).alias("s"),
        ),
        lambda acc: acc["s"],
    )
    series = F.lit(2.0 / math.sqrt(math.pi)) * F.exp(-a * a) * terms
    return F.when(a > F.lit(_ERF_LIMIT), F.lit(1.0)).otherwise(F.least(series, F.lit(1.0)))


def norm_cdf(c: Column | str) -> Column:
    """Standard normal distribution function N(x)."""
    x = _col(c)
    half = F.lit(0.5) * erf_abs(x / F.lit(math.sqrt(2.0)))
    return F.when(x.isNull(), F.lit(None).cast("double")).when(x >= 0, F.lit(0.5) + half).otherwise(F.lit(0.5) - half)


def chi2_1_sf(c: Column | str) -> Column:
    """Upper tail P(X > q) of the chi-squared distribution with one degree of freedom."""
    q = _col(c)
    return F.when(q <= 0, F.lit(1.0)).otherwise(F.lit(1.0) - erf_abs(F.sqrt(q / F.lit(2.0))))


def chi2_2_sf(c: Column | str) -> Column:
    """Upper tail P(X > q) of the chi-squared distribution with two degrees of freedom."""
    q = _col(c)
    return F.when(q <= 0, F.lit(1.0)).otherwise(F.exp(-q / F.lit(2.0)))
