"""Grouping operators: top rows, group-size filters, distinct counts, ranks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstar.session import checkpoint_root


def top_one(df: DataFrame, *order: Column) -> DataFrame:
    """The first row in ``order`` (a top-1, planned as TakeOrderedAndProject).

    Give a full tie-break in ``order``; no input rows give no output row.
    """
    return df.orderBy(*order).limit(1)


def count_rows(df: DataFrame, key: Column, name: str) -> DataFrame:
    """Rows per value of ``key`` (null is a group), as column ``name``."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def group_size_filter(df: DataFrame, key: str, min_rows: int = 2) -> DataFrame:
    """Every row whose non-null ``key`` occurs on at least ``min_rows`` rows.

    Group sizes are counted with a map-side combined aggregate and joined back,
    so a hot key never gathers its rows in one window partition.
    """
    sizes = (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
             .where(F.col("_n") >= min_rows).select(key))
    return df.join(sizes, key, "left_semi")


def count_distinct_having(df: DataFrame, group: str, value: str, out: str, more_than: int = 1) -> DataFrame:
    """``group`` and the number of distinct non-null ``value`` when it exceeds ``more_than``.

    Distinct pairs are formed first, so the count is an ordinary count that
    combines map-side.
    """
    pairs = df.where(F.col(group).isNotNull() & F.col(value).isNotNull()).select(group, value).distinct()
    return (pairs.groupBy(group).agg(F.count(F.lit(1)).alias(out)).where(F.col(out) > more_than))


def global_rank(df: DataFrame, order: list[Column], out: str, start: int = 1) -> DataFrame:
    """Add the 1-based position of each row in a total order, without a
    window over the whole table.

    A range-partitioned sort leaves each partition ordered; a row's position
    is its partition's offset (running sum of the small table of partition
    sizes) plus its index inside the partition. The sorted rows are stored once and
    both are taken from that copy, since a second sort may cut the rows elsewhere.
    """
    checkpoint_root(df.sparkSession)
    sorted_ = df.orderBy(*order).withColumn("_pid", F.spark_partition_id()) \
        .withColumn("_mid", F.monotonically_increasing_id())
    tagged = sorted_.checkpoint().withColumn("_idx", F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33))
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.select("_pid", F.coalesce(F.sum("_n").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    return (tagged.join(F.broadcast(starts), "_pid")
            .withColumn(out, (F.col("_off") + F.col("_idx") + F.lit(start)).cast("bigint"))
            .drop("_pid", "_mid", "_idx", "_off"))
