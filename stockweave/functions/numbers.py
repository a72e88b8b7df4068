"""Numeric column expressions: exact decimal rounding, truthiness and lenient parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^27 + 1: splits a double into two halves whose products with small powers of ten are exact.
_SPLITTER = 134217729.0
# From 2^52 on, every double is already an integer.
_INTEGRAL = 4503599627370496.0

# Leading decimal number of a text, as a lenient JavaScript-style parser reads it:
# white space, optional sign, digits with an optional point and digits (or a point and
# digits), then an optional exponent.
LEADING_NUMBER = r"^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)"


def finite(c: Column) -> Column:
    """The value when it is a finite double, else NULL (NaN and infinities become NULL)."""
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None)).otherwise(c)


def truthy(c: Column) -> Column:
    """True when a number is present and neither zero nor NaN (never NULL).

    ``c`` appears once, so an expensive input is not evaluated repeatedly."""
    return F.coalesce(F.nanvl(c.cast("double"), F.lit(0.0)) != F.lit(0.0), F.lit(False))


def round_half_away(x: Column, places: int) -> Column:
    """Round to ``places`` decimals, half away from zero, judged on the exact binary value.

    A double such as 1.005 is stored a little below 1.005, so it rounds to 1.0; Spark's
    ``round`` would give 1.01. The product ``|x| * 10^places`` is formed in floating point and
    its rounding error recovered exactly with Dekker's split (1971); a product that lands on a
    half rounds up only if the exact product is not below it. NULL, NaN and infinities give NULL.
    """
    k = float(10 ** places)
    a = F.abs(x)
    p = a * F.lit(k)
    c = a * F.lit(_SPLITTER)
    hi = c - (c - a)
    err = (hi * F.lit(k) - p) + (a - hi) * F.lit(k)
    base = F.when(p >= F.lit(_INTEGRAL), p).otherwise(F.floor(p).cast("double"))
    frac = p - base
    up = (frac > F.lit(0.5)) | ((frac == F.lit(0.5)) & (err >= F.lit(0.0)))
    magnitude = F.when(up, base + F.lit(1.0)).otherwise(base) / F.lit(k)
    signed = F.when(x < 0, -magnitude).otherwise(magnitude) + F.lit(0.0)
    return F.when(x.isNull() | F.isnan(x) | (a == F.lit(float("inf"))), F.lit(None).cast("double")).otherwise(signed)


def lenient_number(text: Column) -> Column:
    """Read the leading decimal number of a text; junk, NaN, Infinity and zero give NULL.

    ``12.5abc`` gives 12.5, ``1,234`` gives 1 and ``-.5e1x`` gives -5.
    """
    head = F.regexp_extract(text, LEADING_NUMBER, 1)
    value = F.when(head != F.lit(""), head.try_cast("double"))
    value = finite(value)
    return F.when(value != 0, value)


def trunc_to_long(c: Column) -> Column:
    """Truncate a double toward zero into a bigint; NULL, NaN or out of range gives NULL."""
    return c.try_cast("bigint")
