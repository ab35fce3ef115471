"""Numeric expressions: lenient parsing and exact rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def lenient_double(text: Column) -> Column:
    """A number cell read leniently: empty, ``NaN``, ``-`` or unreadable text gives null.

    Only plain decimal numbers are readable, with or without an exponent: a cast alone would
    also take the number formats of program code, such as ``12d`` or ``0x1p3``.
    """
    v = F.when(F.trim(text).rlike(PLAIN_NUMBER), F.trim(text).try_cast("double"))
    finite = ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    return F.when(finite, v)


def lenient_volume(text: Column) -> Column:
    """A volume cell truncated toward zero; empty or unreadable text gives 0."""
    v = lenient_double(text)
    # A double-to-bigint cast truncates toward zero; the guard keeps it from overflowing.
    return F.coalesce(F.when(F.abs(v) < 9.2e18, v.cast("bigint")), F.lit(0).cast("bigint"))


def to_cents_decimal(x: Column) -> Column:
    """decimal(10,2) rounded half away from zero from the value's shortest decimal form."""
    return x.try_cast("decimal(10,2)")


def div_half_even(num: Column, den: Column) -> Column:
    """Integer quotient ``num / den`` rounded half to even, computed exactly (``den`` > 0)."""
    q = F.floor(num / den).cast("bigint")
    # Use the exact integer remainder, not the floating quotient.
    q = F.when((q * den) > num, q - 1).otherwise(q)
    q = F.when(((q + 1) * den) <= num, q + 1).otherwise(q)
    twice_rem = (num - q * den) * 2
    up = (twice_rem > den) | ((twice_rem == den) & (F.pmod(q, F.lit(2)) == 1))
    return F.when(up, q + 1).otherwise(q)
