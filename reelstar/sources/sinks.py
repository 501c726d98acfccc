"""Writing tables: append, load once, schema evolution and keyed updates.

Parquet tables cannot be updated in place, so changes produce a DataFrame
that is written to a new location (a snapshot); nothing here deletes data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar.session import scratch_path


def holds_data(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a readable Parquet table with at least one row."""
    try:
        return len(spark.read.parquet(path).limit(1).take(1)) > 0
    except AnalysisException:
        return False


def write_once(spark: SparkSession, df: DataFrame, path: str) -> bool:
    """Store ``df`` at ``path`` only when the location holds no data yet.

    Returns True when it wrote. A location with data is left untouched, which
    makes a rerun a no-op; any other write failure propagates.
    """
    if holds_data(spark, path):
        return False
    df.write.mode("append").parquet(path)
    return True


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back, so that several readers don't repeat its work."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    """Append rows to a stored table without changing existing rows."""
    df.write.mode("append").parquet(path)


def table_rows(spark: SparkSession, tables: list[tuple[str, str]]) -> DataFrame:
    """table_name and row_count for each (name, location); counts come from
    the stored files at action time."""
    parts = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name, path in tables]
    return reduce(DataFrame.unionByName, parts)


def ensure_column(df: DataFrame, name: str, data_type: str = "string") -> DataFrame:
    """Add a nullable column of ``data_type`` unless ``df`` already has ``name``."""
    if name in df.columns:
        return df
    return df.withColumn(name, F.lit(None).cast(data_type))


def update_by_key(df: DataFrame, key: Column, updates: DataFrame, update_key: str,
                  column: str, value: str) -> DataFrame:
    """Set ``column`` from ``updates`` where ``key`` equals an update key.

    ``updates`` must hold at most one row per key. Other rows keep their
    value; row count and order of columns are unchanged.
    """
    cols = df.columns
    u = updates.select(F.col(update_key).alias("_uk"), F.col(value).alias("_uv"))
    joined = df.withColumn("_k", key).join(u, F.col("_k") == F.col("_uk"), "left")
    new = F.when(F.col("_uk").isNotNull(), F.col("_uv")).otherwise(F.col(column)).alias(column)
    return joined.select(*[new if c == column else F.col(c) for c in cols])
