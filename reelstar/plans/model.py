"""A female/male label model for cast names, learned from service labels.

Names the service labelled keep their label. Other names are predicted from
labelled names that share their first name (majority vote), backing off to
the last three letters of the first name and finally to the overall
majority. Fitting is a handful of grouped counts over labelled names only,
so it scales with the number of distinct names; ties go to 'female'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstar.functions.text import first_name
from reelstar.plans.enrich import lookup_fallback, name_keys
from reelstar.session import checkpoint_root

LABELS = ["female", "male"]


def training_labels(responses: DataFrame) -> DataFrame:
    """lookup_key and label, kept when the service's label is female or male."""
    return lookup_fallback(responses).where(F.col("label").isin(LABELS)).select("lookup_key", "label")


def _features(names: DataFrame) -> DataFrame:
    fn = first_name(F.col("full_name"))
    return names.withColumn("_fn", fn).withColumn("_sfx", F.lower(F.substring(fn, -3, 3)))


def _vote(labelled: DataFrame, key: str, out: str) -> DataFrame:
    counts = labelled.groupBy(key).agg(
        F.sum((F.col("label") == "female").cast("int")).alias("_f"),
        F.sum((F.col("label") == "male").cast("int")).alias("_m"))
    return counts.select(key, F.when(F.col("_f") >= F.col("_m"), F.lit("female"))
                         .otherwise(F.lit("male")).alias(out))


def fit_predict(names: DataFrame, training: DataFrame) -> DataFrame:
    """full_name and predicted for every name in ``names`` (column full_name)."""
    keyed = _features(name_keys(names))
    # Every vote and the final scoring read this table: store it once, so
    # names are folded once and the plan's lineage stops here.
    checkpoint_root(names.sparkSession)
    known = keyed.join(training, keyed["request_key"] == training["lookup_key"], "left").drop("lookup_key") \
        .checkpoint()
    labelled = known.where(F.col("label").isNotNull())
    by_first = _vote(labelled, "_fn", "_p1")
    by_suffix = _vote(labelled, "_sfx", "_p2")
    overall = _vote(labelled.withColumn("_all", F.lit(1)), "_all", "_p3")
    scored = known.join(by_first, "_fn", "left").join(by_suffix, "_sfx", "left")
    # The overall majority is one value: an uncorrelated scalar subquery.
    return names.sparkSession.sql(
        "SELECT full_name, coalesce(label, _p1, _p2, (SELECT first(_p3) FROM {o}), 'female') AS predicted "
        "FROM {s}", s=scored, o=overall)


def label_model(scanned_feed: DataFrame, responses: DataFrame) -> DataFrame:
    """Predict a label for every distinct non-empty cast name of the feed."""
    from reelstar.plans.star import split_field
    names = (split_field(scanned_feed, "cast", "pos", "full_name")
             .where(F.col("full_name").isNotNull() & (F.col("full_name") != ""))
             .select("full_name").distinct())
    return fit_predict(names, training_labels(responses))
