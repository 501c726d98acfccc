"""Anti and semi joins with explicit null semantics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def anti_join(left: DataFrame, right: DataFrame, key: str, right_key: str | None = None) -> DataFrame:
    """Rows of ``left`` whose key equals no ``right`` key; a null key matches
    nothing, so it is kept. Only distinct right keys are shuffled."""
    rk = right_key or key
    keys = right.select(F.col(rk).alias("_rk")).where(F.col("_rk").isNotNull()).distinct()
    return left.join(keys, left[key] == keys["_rk"], "left_anti")


def orphans(child: DataFrame, key: str, parent: DataFrame, parent_key: str | None = None,
            nulls: str = "skip") -> DataFrame:
    """Child rows whose non-null ``key`` is absent from the parent.

    ``nulls='flag'`` also reports rows with a null key, as a row-by-row
    membership test would.
    """
    kept = child if nulls == "flag" else child.where(F.col(key).isNotNull())
    return anti_join(kept, parent, key, parent_key)


def anti_join_not_in(spark: SparkSession, left: DataFrame, right: DataFrame, key: str,
                     right_key: str | None = None) -> DataFrame:
    """Rows of ``left`` whose key is NOT IN the list of right keys, three-valued.

    A null anywhere in the list makes the test unknown for every row, so the
    result is empty; an empty list keeps every row. The null check is an
    uncorrelated subquery evaluated once, and the membership test an anti
    join against the distinct right keys (combined map-side, so a hot key
    costs one row per task), never a broadcast unless the keys are small.
    """
    rk = right_key or key
    return spark.sql(
        f"""
        SELECT l.* FROM {{l}} l
        WHERE NOT EXISTS (SELECT 1 FROM {{r}} r WHERE r.`{rk}` IS NULL)
          AND (l.`{key}` IS NOT NULL OR NOT EXISTS (SELECT 1 FROM {{r}} r2))
          AND NOT EXISTS (SELECT 1 FROM (SELECT DISTINCT `{rk}` FROM {{r}}) r3 WHERE r3.`{rk}` = l.`{key}`)
        """,
        l=left, r=right,
    )


def semi_join(left: DataFrame, right_keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``left`` whose key occurs in ``right_keys``, each kept as often
    as it is stored."""
    return left.join(right_keys.select(key).where(F.col(key).isNotNull()).distinct(), key, "left_semi")


# Members of one group that a task pairs with as many others.
BLOCK_MEMBERS = 512


def pairs_within(rows: DataFrame, group: str, member: str, low: str, high: str, block: int = BLOCK_MEMBERS) -> DataFrame:
    """``group`` with ``low`` < ``high`` for every two members of a group; ``rows`` are distinct and not null.

    A large group is dealt into blocks by hash, and each two blocks meet under a key of their own. So the
    pairs of one group spread over many tasks, and a member is sent once for each block, not for each pair.
    """
    large = rows.groupBy(group).agg(F.ceil(F.count("*") / block).cast("int").alias("_blocks")).where("_blocks > 1")
    blocks = F.coalesce("_blocks", F.lit(1))
    dealt = (rows.join(large, group, "left").withColumn("_blocks", blocks)
             .withColumn("_own", F.pmod(F.xxhash64(member), "_blocks").cast("int")))
    first = dealt.select(group, F.col(member).alias("_a"), F.col("_own").alias("_p"),
                         F.explode(F.sequence("_own", F.col("_blocks") - 1)).alias("_q"))
    second = dealt.select(group, F.col(member).alias("_b"), F.explode(F.sequence(F.lit(0), "_own")).alias("_p"),
                          F.col("_own").alias("_q"))
    return (first.join(second, [group, "_p", "_q"]).where("_p < _q OR _a < _b")
            .select(group, F.least("_a", "_b").alias(low), F.greatest("_a", "_b").alias(high)))
