"""Stored star tables: declared schemas, conforming and scanning."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared column types of the stored star.
STAR_SCHEMAS = {
    "dw_titles": T.StructType([
        T.StructField("show_id", T.LongType()), T.StructField("title", T.StringType()),
        T.StructField("type", T.StringType()), T.StructField("director", T.StringType()),
        T.StructField("release_year", T.IntegerType()), T.StructField("rating", T.StringType()),
        T.StructField("duration", T.StringType()), T.StructField("date_added", T.DateType()),
        T.StructField("description", T.StringType())]),
    "dw_actors": T.StructType([
        T.StructField("actor_id", T.LongType()), T.StructField("full_name", T.StringType()),
        T.StructField("first_name", T.StringType()), T.StructField("last_name", T.StringType()),
        T.StructField("gender", T.StringType())]),
    "dw_genres": T.StructType([
        T.StructField("listed_in_id", T.LongType()), T.StructField("listed_in", T.StringType())]),
    "dw_countries": T.StructType([
        T.StructField("country_id", T.LongType()), T.StructField("country", T.StringType())]),
    "dw_credits": T.StructType([
        T.StructField("id", T.LongType()), T.StructField("show_id", T.LongType()),
        T.StructField("actor_id", T.LongType()), T.StructField("listed_in_id", T.LongType()),
        T.StructField("country_id", T.LongType())]),
}

# Primary key of each stored table.
PRIMARY_KEYS = {"dw_titles": "show_id", "dw_actors": "actor_id", "dw_genres": "listed_in_id",
                "dw_countries": "country_id", "dw_credits": "id"}

# Declared text limits in characters; description has none.
LENGTH_LIMITS = {
    "dw_titles": {"title": 255, "type": 20, "director": 255, "rating": 10, "duration": 20},
    "dw_actors": {"full_name": 255, "first_name": 255, "last_name": 255, "gender": 255},
    "dw_genres": {"listed_in": 255},
    "dw_countries": {"country": 255},
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A whole stored table as it is: every row, stored values and types."""
    return spark.read.parquet(table_path(root, name))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by name with their declared types.

    Values that do not convert become null instead of failing; a declared
    column the input lacks is added as null.
    """
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)
