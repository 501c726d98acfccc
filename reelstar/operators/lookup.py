"""Lookups from a natural key to an id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def last_by_key(dim: DataFrame, key: str, value: str, order: str, out: str) -> DataFrame:
    """One row per non-null key: the ``value`` of its row with the largest ``order``."""
    return (dim.where(F.col(key).isNotNull())
            .groupBy(key).agg(F.max_by(F.col(value), F.col(order)).alias(out)))


def lookup_last(df: DataFrame, key: str, dim: DataFrame, dim_key: str, value: str,
                order: str, out: str) -> DataFrame:
    """Left-join ``out`` from ``dim``: on a repeated key the last row wins.

    A miss and a null key give null; the lookup never adds or drops rows.
    """
    table = last_by_key(dim, dim_key, value, order, out).withColumnRenamed(dim_key, "_lk")
    return (df.join(table, df[key] == table["_lk"], "left").drop("_lk"))
