"""Numeric expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def parse_whole_int(text: Column) -> Column:
    """Text to int: spaces trimmed, read as a decimal, kept when whole and in range.

    '2019', ' 2019' and '2019.0' give 2019 and '0' gives 0; 'unknown', '' and
    '2019.5' give null, however small the fraction. Nothing raises.
    """
    dec = F.trim(text).try_cast("decimal(38,8)")
    fraction = F.trim(text).rlike(r"^[^eE]*\.\d*[1-9]\d*$")  # beyond the places that the decimal keeps
    whole = ~fraction & (dec == F.floor(dec)) & (dec >= F.lit(INT_MIN)) & (dec <= F.lit(INT_MAX))
    return F.when(whole, dec.cast("int"))


def int_div(a: Column, b: Column) -> Column:
    """Integral division truncating toward zero, as SQL integer division does.

    Remainders take the sign of the dividend, so ``a - a % b`` is the exact
    multiple of ``b`` toward zero. A zero divisor gives null.
    """
    a = a.cast("bigint")
    b = b.cast("bigint")
    return F.when(b != 0, ((a - a % b) / b).cast("bigint"))


def integer_percent(n: Column, prev: Column) -> Column:
    """100 * (n - prev) / prev in integer arithmetic: 3 to 1 gives -66, 3 to 4 gives 33."""
    return int_div(F.lit(100) * (n - prev), prev)


def real_percent(n: Column, prev: Column, places: int = 2) -> Column:
    """100 * (n - prev) / prev as a double, rounded half to even; null for a
    zero divisor."""
    return F.bround(F.try_divide(F.lit(100.0) * (n - prev), prev), places)
