"""Loading more into a star that is already stored.

The stored tables are never changed. What a load adds lies beside them, in a folder of its own for each load:
``<additions>/<table>/load=<n>``. A load first stores the lines that are new to it, then titles, members and credits,
each table once. Lines are known by ``row_pos``, so loading a feed again adds nothing, and a load that was
stopped is finished from its stored lines before another begins.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar.operators.keys import dense_ids
from reelstar.plans import star
from reelstar.sources.feed import CATALOG_FIELDS, conform_feed, in_file_order, read_csv_records, scan_feed
from reelstar.sources.sinks import holds_data, write_once
from reelstar.sources.tables import STAR_SCHEMAS

LINES, TITLES, CREDITS = "lines", "dw_titles", "dw_credits"
# Member tables: how a feed gives their rows, their key and their text.
MEMBERS = {
    "dw_genres": (star.dim_genre, "listed_in_id", "listed_in"),
    "dw_countries": (star.dim_country, "country_id", "country"),
    "dw_actors": (star.dim_actor, "actor_id", "full_name"),
}


def additions(spark: SparkSession, root: str, table: str, before: int | None = None) -> DataFrame | None:
    """What all loads (those with a number under ``before``) added to a table, or None before the first."""
    try:
        found = spark.read.parquet(os.path.join(root, table))
    except AnalysisException:
        return None
    return (found if before is None else found.where(F.col("load") < before)).drop("load")


def extended(spark: SparkSession, stored: dict[str, DataFrame], root: str, table: str, before: int | None = None) -> DataFrame:
    """A stored table together with what loads added to it."""
    added = additions(spark, root, table, before)
    return stored[table] if added is None else stored[table].unionByName(added, allowMissingColumns=True)


def _after(table: DataFrame, key: str, start: int) -> int:
    """The first free number of a key; ``start`` for an empty table."""
    last = table.agg(F.max(key)).first()[0]
    return start if last is None else last + 1


def _ids(table: DataFrame, key: str, value: str) -> DataFrame:
    """One id for each text, null included: the largest."""
    return table.groupBy(value).agg(F.max(key).alias(key))


def _finish_load(spark: SparkSession, stored: dict[str, DataFrame], root: str, load: int) -> None:
    def place(table: str) -> str:
        return os.path.join(root, table, f"load={load}")

    def before(table: str) -> DataFrame:
        return extended(spark, stored, root, table, load)

    lines = spark.read.parquet(place(LINES))
    first_title = _after(before(TITLES), "show_id", 0)
    write_once(spark, star.dim_title(lines).withColumn("show_id", F.col("show_id") + first_title), place(TITLES))
    lookups = {}
    for table, (build, key, value) in MEMBERS.items():
        old, new = before(table), build(lines)
        known = _ids(old, key, value).select(F.col(value).alias("_known"), F.lit(True).alias("_is_known"))
        unknown = new.join(known, F.col(value).eqNullSafe(F.col("_known")), "left").where("_is_known IS NULL")
        unknown = (dense_ids(unknown.withColumnRenamed(key, "_order"), ["_order"], key, _after(old, key, 1))
                   .select(*new.columns))
        for field in STAR_SCHEMAS[table]:  # such as a label that no service has given yet
            if field.name not in unknown.columns:
                unknown = unknown.withColumn(field.name, F.lit(None).cast(field.dataType))
        write_once(spark, unknown, place(table))
        lookups[table] = _ids(old.unionByName(spark.read.parquet(place(table)), allowMissingColumns=True), key, value)
    credits = star.fact_title(lines, lookups["dw_genres"], lookups["dw_countries"], lookups["dw_actors"])
    first_credit = _after(before(CREDITS), "id", 0)
    write_once(spark, credits.withColumns({"id": F.col("id") + first_credit, "show_id": F.col("show_id") + first_title}),
               place(CREDITS))


def extend_star(spark: SparkSession, scanned: DataFrame, stored: dict[str, DataFrame], root: str) -> DataFrame:
    """Add the lines of a feed that no load has added yet; returns all added credits.

    ``stored`` maps ``dw_titles``, ``dw_genres``, ``dw_countries``, ``dw_actors`` and ``dw_credits`` to their tables.
    A member whose exact text is known keeps its largest id; others are numbered on, as are titles and credits.
    """
    try:
        last = spark.read.parquet(os.path.join(root, LINES)).agg(F.max("load")).first()[0] or 0
    except AnalysisException:
        last = 0
    if last and not holds_data(spark, os.path.join(root, CREDITS, f"load={last}")):
        _finish_load(spark, stored, root, last)
    known = additions(spark, root, LINES)
    new = scanned if known is None else scanned.join(known.select("row_pos"), "row_pos", "left_anti")
    if not new.isEmpty():
        write_once(spark, new, os.path.join(root, LINES, f"load={last + 1}"))
        _finish_load(spark, stored, root, last + 1)
    added = additions(spark, root, CREDITS)
    return (stored[CREDITS].limit(0) if added is None else added).select(*star.FACT_COLUMNS)


def star_from_csv(spark: SparkSession, folder: str, locations: dict[str, str]) -> DataFrame:
    """Load a folder of delivered CSV files into a new star, at the ``locations`` that ``build_star`` takes and ``records``.

    All text is read once, into ``records``: a file that lacks a catalogue field fails that step, before anything is
    written. Records are ordered by ``source_file``, the file's path below ``folder``, then by place in the file.
    Returns them typed, with that file and ``show_id``, their place in this order.
    """
    below = f"{folder.split('://')[-1].rstrip('/')}/"
    name = F.substring("file_path", F.instr("file_path", below) + len(below), F.length("file_path"))
    write_once(spark, read_csv_records(spark, folder).withColumn("file_path", name), locations["records"])
    records = in_file_order(spark.read.parquet(locations["records"])).withColumnRenamed("file_path", "source_file")
    scanned = scan_feed(records, keep=["source_file"])
    star.build_star(spark, scanned.drop("source_file"), locations)
    typed = conform_feed(scanned, keep=["source_file"])
    return typed.select("source_file", F.col("row_pos").cast("bigint").alias("show_id"), *CATALOG_FIELDS)
