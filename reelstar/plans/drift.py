"""Dimension drift: how a new feed's members differ from a stored star.

An incremental load needs to know which members the feed adds and which
stored members it no longer produces. Members compare as exact text; a null
member compares equal to a null member.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstar.plans.star import first_items


def _drift(name: str, stored: DataFrame, fresh: DataFrame) -> DataFrame:
    s = stored.select(F.col("value")).distinct().withColumn("_s", F.lit(True))
    f = fresh.select(F.col("value")).distinct().withColumn("_f", F.lit(True))
    both = s.join(f, s["value"].eqNullSafe(f["value"]), "full").select(
        F.coalesce(s["value"], f["value"]).alias("value"), "_s", "_f")
    return both.where(F.col("_s").isNull() | F.col("_f").isNull()).select(
        F.lit(name).alias("dimension"), "value",
        F.when(F.col("_s").isNull(), F.lit("new_in_feed")).otherwise(F.lit("missing_from_feed")).alias("status"))


def dimension_drift(scanned: DataFrame, genres: DataFrame, countries: DataFrame, actors: DataFrame) -> DataFrame:
    """dimension, value and status ('new_in_feed' or 'missing_from_feed') for
    every member that only one side has: the feed's genre, country and actor
    items against the stored dimensions' names."""
    parts = [
        _drift("genre", genres.select(F.col("listed_in").alias("value")),
               first_items(scanned, "listed_in", "value")),
        _drift("country", countries.select(F.col("country").alias("value")),
               first_items(scanned, "country", "value")),
        _drift("actor", actors.select(F.col("full_name").alias("value")),
               first_items(scanned, "cast", "value", null_item="")),
    ]
    return reduce(DataFrame.unionByName, parts)
