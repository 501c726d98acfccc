"""What a load may take in: lines and stored rows that fit the star's declarations, and values repaired before it."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar.functions.dates import parse_date
from reelstar.functions.numbers import parse_whole_int
from reelstar.functions.rules import VALID_RATINGS, VALID_TYPES, valid_duration, valid_rating
from reelstar.functions.text import split_list
from reelstar.sources.feed import conform_feed
from reelstar.sources.sinks import staged, write_once
from reelstar.sources.tables import LENGTH_LIMITS, PRIMARY_KEYS

TITLE_LIMITS = LENGTH_LIMITS["dw_titles"]
# Fields of several items: the limit is that of the member each item becomes.
ITEM_LIMITS = {"cast": LENGTH_LIMITS["dw_actors"]["full_name"], "country": LENGTH_LIMITS["dw_countries"]["country"],
               "listed_in": LENGTH_LIMITS["dw_genres"]["listed_in"]}


def _longest_item(field: str) -> Column:
    return F.array_max(F.transform(split_list(F.col(field)), F.length))


def misfits() -> Column:
    """The fields of a scanned line that don't fit their column: ``column_name``, ``fault`` and ``value`` of each. Nulls fit."""
    wrong = {"date_added": ("type", parse_date(F.col("date_added")).isNull()),
             "release_year": ("type", parse_whole_int(F.col("release_year")).isNull()),
             **{c: ("length", F.length(c) > limit) for c, limit in TITLE_LIMITS.items()},
             **{c: ("length", _longest_item(c) > limit) for c, limit in ITEM_LIMITS.items()}}
    return F.array_compact(F.array(*(
        F.when(F.col(c).isNotNull() & bad, F.struct(F.lit(c).alias("column_name"), F.lit(fault).alias("fault"), F.col(c).alias("value")))
        for c, (fault, bad) in wrong.items())))


def quarantine_unstorable_lines(spark: SparkSession, scanned: DataFrame, root: str) -> DataFrame:
    """Store the lines that fit, typed, as ``loaded`` and the others as they came, with their ``misfits``, as ``quarantined``.

    Returns one row for each misfitting field of the latter. Every line is in exactly one of the two tables.
    """
    judged, quarantined = scanned.withColumn("misfits", misfits()), os.path.join(root, "quarantined")
    write_once(spark, judged.where(F.size("misfits") > 0), quarantined)
    write_once(spark, conform_feed(judged.where(F.size("misfits") == 0)), os.path.join(root, "loaded"))
    return spark.read.parquet(quarantined).select("row_pos", F.inline("misfits"))


def _known(value: Column, codes: list[str]) -> Column:
    """The code that ``value`` spells in any ASCII case, or null."""
    return F.coalesce(*(F.when(value.rlike(rf"(?i)\A\Q{code}\E\z"), code) for code in codes))


def _known_duration(value: Column) -> Column:
    """The valid duration that ``value`` means, or null: units in any ASCII case, or hours and minutes as 1h30."""
    number, hours = F.substring_index(value, " ", 1), F.substring(value, 1, 1).try_cast("int")
    return (F.when(value.rlike(r"\A[0-9]+\z"), value)
            .when(value.rlike(r"(?i)\A[0-9]+ mins?\z"), F.concat(number, F.lit(" min")))
            .when(value.rlike(r"(?i)\A[0-9]+ season\z"), F.concat(number, F.lit(" Season")))
            .when(value.rlike(r"(?i)\A[0-9]+ seasons\z"), F.concat(number, F.lit(" Seasons")))
            .when(value.rlike(r"\A[0-9]h[0-5][0-9]\z"),
                  F.concat((hours * 60 + F.substring(value, 3, 2).try_cast("int")).cast("string"), F.lit(" min"))))


def repaired(scanned: DataFrame) -> DataFrame:
    """Lines with ``type``, ``rating`` and ``duration`` corrected where the right value is certain; all else stays as read.

    A duration that stands in the rating moves to its own field if that is null.
    """
    bare = {c: F.btrim(F.col(c), F.lit(" \t\r\n")) for c in ("type", "rating", "duration")}
    moves = (F.col("duration").isNull() & ~valid_rating(F.col("rating"))
             & valid_duration(bare["rating"]) & bare["rating"].contains(" "))
    return scanned.withColumns({
        "type": F.when(F.col("type").isin(VALID_TYPES), F.col("type")).otherwise(
            F.coalesce(_known(bare["type"], VALID_TYPES), "type")),
        "rating": F.when(valid_rating(F.col("rating")), F.col("rating")).when(moves, None).otherwise(
            F.coalesce(_known(bare["rating"], VALID_RATINGS), "rating")),
        "duration": F.when(valid_duration(F.col("duration")), F.col("duration")).when(moves, bare["rating"]).otherwise(
            F.coalesce(_known_duration(bare["duration"]), "duration"))})


def repair_feed_values(spark: SparkSession, scanned: DataFrame, root: str) -> DataFrame:
    """Store the whole feed with ``repaired`` values as ``repaired``, and each changed field as ``changes``; returns the latter."""
    fields = ["type", "rating", "duration"]
    both = repaired(scanned.withColumns({f"_{c}": F.col(c) for c in fields}))
    changes = both.select("row_pos", F.inline(F.array(*(F.struct(
        F.lit(c).alias("column_name"), F.col(f"_{c}").alias("old_value"), F.col(c).alias("new_value")) for c in fields))))
    write_once(spark, repaired(scanned), os.path.join(root, "repaired"))
    write_once(spark, changes.where(~F.col("old_value").eqNullSafe(F.col("new_value"))), os.path.join(root, "changes"))
    return spark.read.schema(changes.schema).parquet(os.path.join(root, "changes"))


def enforce_star_constraints(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Store the rows that keep the star's declarations as ``kept/<table>`` and all others, with their ``fault``, as ``set_aside/<table>``.

    Faults, of which a row has the first: ``length``, a text over its limit; ``reference``, a credit that points at
    a member no kept row holds (null points at none); ``key``, a row whose key another kept row has. Returns the
    rows set aside by table, key and fault. The given tables stay as they are.
    """
    ids, found = {}, []
    for name, key in sorted(PRIMARY_KEYS.items(), key=lambda item: item[0] == "dw_credits"):  # credits refer to the others
        too_long = reduce(Column.__or__, (F.coalesce(F.length(c) > most, F.lit(False))
                                          for c, most in LENGTH_LIMITS.get(name, {}).items()), F.lit(False))
        judged = tables[name].withColumn("fault", F.when(too_long, "length"))
        if name == "dw_credits":
            for column, known in ids.items():
                judged = judged.join(known.withColumn(f"_has_{column}", F.lit(True)), column, "left")
            lost = reduce(Column.__or__, (F.col(c).isNotNull() & F.col(f"_has_{c}").isNull() for c in ids))
            judged = judged.withColumn("fault", F.when(lost, "reference"))
        columns = tables[name].columns
        rows = staged(judged.select(*columns, "fault", F.monotonically_increasing_id().alias("_row")), "judged-rows")
        firsts = rows.where("fault IS NULL").groupBy(key).agg(F.min("_row").alias("_row")).select("_row")
        kept, aside = (os.path.join(root, part, name) for part in ("kept", "set_aside"))
        write_once(spark, rows.join(firsts, "_row", "left_semi").select(*columns), kept)
        write_once(spark, rows.join(firsts, "_row", "left_anti").select(
            *columns, F.coalesce("fault", F.lit("key")).alias("fault")), aside)
        ids[key] = spark.read.schema(tables[name].schema).parquet(kept).select(key).distinct()
        found.append(spark.read.parquet(aside).groupBy(F.col(key).cast("long").alias("key_value"), "fault").agg(
            F.count("*").alias("set_aside")).select(F.lit(name).alias("table_name"), "key_value", "fault", "set_aside"))
    return reduce(DataFrame.unionByName, found)
