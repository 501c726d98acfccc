"""Dense keys and running offsets in a global order, without a global window.

A window over the whole table would move every row to one task. Instead Spark
samples the order columns and stores the rows in ranges of about equal size, whether
positions are dense, sparse or clustered. Each range is numbered by itself, and a
running sum over the small table of range totals gives it its offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstar.sources.sinks import staged

# monotonically_increasing_id holds the partition above these bits and the place in it below.
PLACE_BITS = 33


def in_ranges(df: DataFrame, order_cols: list[str], ranges: int | None = None) -> DataFrame:
    """``df`` with ``_at``, which rises with ``order_cols``: the number of a row's range, then its place in the range.

    The rows are stored, so every reader sees the same ranges. By default there is one range for each
    shuffle partition, and adaptive execution joins small ones.
    """
    ordered = df.repartitionByRange(*([ranges] if ranges else []), *order_cols).sortWithinPartitions(*order_cols)
    return staged(ordered.withColumn("_at", F.monotonically_increasing_id()), "ordered-rows")


def running_offsets(df: DataFrame, order_cols: list[str], weight: Column | None, out: str,
                    bucket: Column | None = None, ranges: int | None = None) -> DataFrame:
    return running_sums(df, order_cols, {out: weight}, bucket, ranges)


def running_sums(df: DataFrame, order_cols: list[str], weights: dict[str, Column | None],
                 bucket: Column | None = None, ranges: int | None = None) -> DataFrame:
    """Add ``out``: the sum of ``weight`` over all rows before this one.

    Rows are ordered by ``order_cols``, which must be unique. ``weight`` of
    None counts rows, so ``out`` becomes a 0-based dense position. ``bucket``
    must be non-decreasing in the order; by default rows are stored in measured ranges.

    The range totals are a map-side combined sum, ranked by a window over the table of
    totals, which has one row for each range. Positions in measured ranges need
    no further shuffle; other weights are summed by a window for each range.
    """
    measured = bucket is None
    if measured:
        df, order_cols, bucket = in_ranges(df, order_cols, ranges), ["_at"], F.shiftright("_at", PLACE_BITS)
    tagged = df.withColumn("_bk", bucket).withColumns(
        {f"_w{i}": F.lit(1).cast("bigint") if w is None else w.cast("bigint") for i, w in enumerate(weights.values())})
    totals = tagged.groupBy("_bk").agg(*(F.sum(f"_w{i}").alias(f"_bt{i}") for i in range(len(weights))))
    # One row for each range: a single ordered window over it is cheap.
    before = Window.orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("_bk", *(F.coalesce(F.sum(f"_bt{i}").over(before), F.lit(0)).alias(f"_bs{i}")
                                    for i in range(len(weights))))
    within = Window.partitionBy("_bk").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    out = tagged.join(starts, "_bk", "left")
    for i, (name, weight) in enumerate(weights.items()):
        place = (F.col("_at").bitwiseAND(F.lit((1 << PLACE_BITS) - 1)) if measured and weight is None
                 else F.coalesce(F.sum(f"_w{i}").over(within), F.lit(0)))
        out = out.withColumn(name, (F.col(f"_bs{i}") + place).cast("bigint"))
    return out.drop("_at", "_bk", *(f"{c}{i}" for c in ("_w", "_bs") for i in range(len(weights))))


def dense_ids(df: DataFrame, order_cols: list[str], out: str, start: int = 0,
              bucket: Column | None = None, ranges: int | None = None) -> DataFrame:
    """Dense ids ``start, start+1, ...`` in the order of ``order_cols`` (unique)."""
    ranked = running_offsets(df, order_cols, None, "_pos", bucket, ranges)
    return ranked.withColumn(out, (F.col("_pos") + F.lit(start)).cast("bigint")).drop("_pos")


def number_rows(df: DataFrame, key: str, out: str, start: int = 0, parts: int = 1024) -> DataFrame:
    """Dense numbers from ``start`` in no particular order, for rows with a unique ``key`` of any type."""
    return dense_ids(df, [key], out, start, bucket=F.pmod(F.xxhash64(key), F.lit(parts)))
