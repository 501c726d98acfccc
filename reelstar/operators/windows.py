"""Row-to-row series over an ordered, small table (one row per period)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstar.functions.numbers import integer_percent, real_percent


def lag_previous(series: DataFrame, order: str, value: str, out: str) -> DataFrame:
    """Add ``out``, the previous row's ``value`` in ``order`` ascending with
    nulls last; the first row takes its own value.

    The window has no partition: use it on tables with one row per period.
    """
    w = Window.orderBy(F.asc_nulls_last(order))
    return series.withColumn(out, F.coalesce(F.lag(value).over(w), F.col(value)))


def percent_change(series: DataFrame, order: str, value: str, out: str, integer: bool = True) -> DataFrame:
    """Add ``out``: 100 * (value - previous) / previous, integer-truncated or
    real rounded to two places; the first row gives 0."""
    with_prev = lag_previous(series, order, value, "_prev")
    fn = integer_percent if integer else real_percent
    return with_prev.withColumn(out, fn(F.col(value), F.col("_prev"))).drop("_prev")
