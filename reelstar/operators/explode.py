"""One row per list item, and first appearances of items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_list(df: DataFrame, list_col: Column, pos: str, item: str,
                 keep: list[str]) -> DataFrame:
    """One row per item with its 0-based position; a null list gives one row
    with position 0 and a null item."""
    return (df.select(*keep, F.posexplode_outer(list_col).alias(pos, item))
            .withColumn(pos, F.coalesce(F.col(pos), F.lit(0)).cast("int")))


# Moves a signed 64-bit row position to 0 and up, and makes room for a list position below it.
ROW_OFFSET, POSITIONS = 1 << 63, 1 << 32


def first_seen(items: DataFrame, value: str, row: str, pos: str,
               first_row: str, first_pos: str) -> DataFrame:
    """One row per distinct ``value`` (null is one value) with the row and
    list position of its first appearance.

    (row, pos) is packed into one decimal in the same order, so a plain ``min``
    finds the first appearance in a hash aggregate that combines map-side:
    a value held by a third of all rows is reduced inside each task before
    the shuffle. Any 64-bit row position and any list length fit.
    """
    packed = ((F.col(row).cast("decimal(20,0)") + F.expr(f"cast('{ROW_OFFSET}' as decimal(20,0))"))
              * F.expr(f"cast({POSITIONS} as decimal(10,0))") + F.col(pos).cast("decimal(10,0)"))
    firsts = items.groupBy(value).agg(F.min(packed).alias("_k"))
    return (firsts.withColumn("_p", F.expr(f"_k % {POSITIONS}").cast("bigint"))
            .select(value, F.expr(f"cast(cast((_k - _p) / {POSITIONS} as decimal(20,0)) - {ROW_OFFSET} as bigint)")
                    .alias(first_row), F.col("_p").cast("int").alias(first_pos)))
