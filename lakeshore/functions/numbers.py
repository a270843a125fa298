"""Exact decimal rounding of doubles and lenient integer reads."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeshore.functions import col_of

_SPLITTER = 134217729.0  # 2**27 + 1, splits a double into two 26-bit halves


def round_half_up_exact(x: Column | str, scale: int = 2, precision: int = 10) -> Column:
    """Round a double to ``decimal(precision, scale)`` from its exact binary value.

    A plain cast rounds the shortest decimal text of the double, so 1.005
    (stored as 1.00499999999999989...) would become 1.01.  Here the product
    ``|x| * 10**scale`` is kept as an exact sum of two doubles (Dekker's
    two-product), so ties are decided on the stored value: 1.005 gives 1.00.
    Halves round away from zero; a value that does not fit gives null.
    """
    x = col_of(x)
    m = float(10 ** scale)
    a = F.abs(x)
    p = a * m
    t = a * _SPLITTER
    hi = t - (t - a)
    lo = a - hi
    err = (hi * m - p) + lo * m
    whole = F.floor(p)
    frac = (p - whole) + err
    units = whole + F.when(frac >= 0.5, 1).otherwise(0)
    signed = F.when(x < 0, -units).otherwise(units)
    step = F.lit(Decimal(1).scaleb(-scale))
    rounded = (signed.cast("decimal(38,0)") * step).try_cast(f"decimal({precision},{scale})")
    # Values that cannot fit (and NaN) are null before any integer arithmetic could overflow.
    return F.when(a < float(10 ** (precision - scale)), rounded)


def int_or_null(c: Column | str, kind: str = "int") -> Column:
    """Integer text (surrounding white space ignored) to an integer; anything else gives null."""
    c = col_of(c)
    trimmed = F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
    return F.when(trimmed.rlike(r"^[+-]?\d+$"), trimmed.try_cast(kind))
