"""Approximate aggregates: distinct counts, quantiles and frequent values.

All are mergeable sketches or map-side combined counts, so a group holding a
third of the rows is reduced inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, group: str, value: str, out: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null ``value`` per ``group`` (HyperLogLog++)."""
    return df.groupBy(group).agg(F.approx_count_distinct(value, rsd).cast("double").alias(out))


def approx_quantiles(df: DataFrame, group: str, value: str, qs: list[float], names: list[str],
                     accuracy: int = 10_000) -> DataFrame:
    """Exact row count ``n`` and approximate quantiles of ``value`` per group.

    Each quantile is a value of the group whose rank is within n / accuracy of
    the target rank.
    """
    q = F.percentile_approx(value, qs, accuracy)
    agg = df.groupBy(group).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(group, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def frequent_values(spark: SparkSession, df: DataFrame, value: str, min_share: float, out: str) -> DataFrame:
    """Values whose share of all rows is at least ``min_share``, with counts.

    Counts combine map-side and are exact, well inside any heavy-hitter error
    bound; the total is a scalar subquery over the grouped counts, so no row
    is sent to one task.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    return spark.sql(
        f"SELECT `{value}`, CAST(_n AS DOUBLE) AS `{out}` FROM {{c}} "
        f"WHERE _n >= {min_share!r} * (SELECT sum(_n) FROM {{c}})",
        c=counts,
    )
