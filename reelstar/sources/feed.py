"""The raw catalogue feed: text fields as delivered, then typed.

A delivered line carries eleven catalogue fields, all text. Loading keeps them
character for character except that the usual missing-value tokens become
null, then gives the typed columns of the title dimension without ever
failing on a bad value.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstar.functions.dates import parse_date
from reelstar.functions.numbers import parse_whole_int
from reelstar.sources.sinks import staged

# The catalogue fields, in delivered order.
CATALOG_FIELDS = [
    "title", "type", "director", "cast", "country", "date_added",
    "release_year", "rating", "duration", "listed_in", "description",
]

# Whole-field values read as missing, the default missing-value tokens of the
# common CSV readers; matching is exact, so case and spaces count.
NA_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

FEED_TEXT_SCHEMA = T.StructType(
    [T.StructField("row_pos", T.LongType(), False)]
    + [T.StructField(c, T.StringType(), True) for c in CATALOG_FIELDS]
)


def null_if_token(col: Column, tokens: list[str] = NA_TOKENS) -> Column:
    """Null when the whole value is a missing-value token, else the value."""
    return F.when(col.isin(tokens), F.lit(None).cast("string")).otherwise(col)


def scan_feed(feed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """row_pos and the eleven catalogue fields as text, tokens turned to null.

    ``keep`` names extra columns (such as ``source_file``) carried through.
    """
    extra = [F.col(c) for c in (keep or [])]
    return feed.select(
        F.col("row_pos").cast("bigint").alias("row_pos"),
        *extra,
        *[null_if_token(F.col(c).cast("string")).alias(c) for c in CATALOG_FIELDS],
    )


def read_feed(spark: SparkSession, path: str, keep: list[str] | None = None) -> DataFrame:
    """Scan a feed stored as Parquet (one row per delivered line)."""
    return scan_feed(spark.read.parquet(path), keep)


# Most columns that a delivered CSV file may have.
MAX_COLUMNS = 60


def _fields_by_header():
    """Catalogue fields of CSV records by name, with the record's place in its file.

    Files arrive whole and in order, so the first record of each is its header. Executors get
    this function itself, not its name in this package, which they may lack.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, fields, place = None, [], 0
        for batch in batches:
            paths = batch.column(0)
            changes = pc.indices_nonzero(pc.not_equal(paths.slice(1), paths.slice(0, max(len(paths) - 1, 0)))).to_pylist()
            cuts = [0, *(c + 1 for c in changes), len(paths)]
            for first, end in zip(cuts, cuts[1:]):
                if first < end and (path := paths[first].as_py()) != file:
                    file, place = path, 0
                    names = [(c[first].as_py() or "").removeprefix("\ufeff") for c in batch.columns[1:]]
                    if missing := [f for f in CATALOG_FIELDS if f not in names]:
                        raise ValueError(f"{path} has no column {', '.join(missing)} among its first {MAX_COLUMNS}")
                    fields, first = [1 + names.index(f) for f in CATALOG_FIELDS], first + 1
                rows = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(range(place, place + len(rows)), pa.int64()), *(rows.column(k) for k in fields)],
                    ["file_path", "place", *CATALOG_FIELDS])
                place += len(rows)
    return run


def read_csv_records(spark: SparkSession, paths) -> DataFrame:
    """``file_path``, ``place`` in the file (from 0) and the catalogue fields of all records of delivered CSV files.

    Each file's own header says where its fields are; other columns are ignored. A file without one of the fields fails
    the job that reads it. Quoted fields may hold doubled quotes and line breaks, kept as they are.
    """
    raw = (spark.read.schema(", ".join(f"_{k} string" for k in range(MAX_COLUMNS)))
           .option("multiLine", True).option("quote", '"').option("escape", '"').option("emptyValue", "")
           .option("recursiveFileLookup", True).csv(paths))
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))).alias("file_path")
    fields = ", ".join(f"`{f}` string" for f in CATALOG_FIELDS)
    return raw.select(path, *raw.columns).mapInArrow(_fields_by_header(), f"file_path string, place long, {fields}")


def in_file_order(records: DataFrame, file: str = "file_path") -> DataFrame:
    """``records`` with ``row_pos``, their position by file name and place in the file. Only one row for each file is sorted."""
    sizes = records.groupBy(file).agg(F.count("*").alias("_n"))
    before = Window.orderBy(file).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(file, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    return records.join(starts, file).withColumn("row_pos", F.col("_start") + F.col("place")).drop("_start", "place")


def csv_layouts(spark: SparkSession, paths) -> list[tuple[str, list[str]]]:
    """Distinct header lines of delivered CSV files, each with its files.

    Spark applies the first file's header to every file of one read, by
    position, so files are grouped by their own header and each group is
    read on its own. The header is the first line of the split that starts
    each file; only one short row per layout reaches the driver.
    """
    lines = spark.read.text(paths).select(
        "value", F.col("_metadata.file_path").alias("_f"),
        F.col("_metadata.file_block_start").alias("_b"), F.monotonically_increasing_id().alias("_i"))
    heads = lines.where(F.col("_b") == 0).groupBy("_f").agg(F.min_by("value", "_i").alias("_h"))
    layouts = heads.groupBy("_h").agg(F.sort_array(F.collect_list("_f")).alias("_fs")).collect()
    return sorted((r["_h"], list(r["_fs"])) for r in layouts)


def read_feed_csv(spark: SparkSession, paths, multiline: bool = True,
                  order_column: str | None = None) -> DataFrame:
    """Read delivered CSV files with a header row into the scanned form.

    Quoted fields may hold doubled quotes and line breaks; ``multiline=False``
    lets Spark split large files when no field spans lines. Columns are picked
    by name in each file, so column order is free and extra columns are
    ignored. Every field is read as text. When the files carry no position
    column, ``row_pos`` follows file name, then position within the file.
    """
    if multiline and not order_column:
        return scan_feed(in_file_order(staged(read_csv_records(spark, paths), "csv-records")))
    reader = (spark.read.option("header", True).option("multiLine", multiline)
              .option("escape", '"').option("quote", '"')
              .option("inferSchema", False).option("emptyValue", "")
              .option("mode", "PERMISSIVE"))
    keep = CATALOG_FIELDS + ([order_column] if order_column else [])
    parts = []
    for _, files in csv_layouts(spark, paths):
        raw = reader.csv(files)
        cols = [F.col(c) if c in raw.columns else F.lit(None).cast("string").alias(c) for c in keep]
        parts.append(raw.select(*cols, F.col("_metadata.file_path").alias("_file"),
                                F.col("_metadata.file_block_start").alias("_block"),
                                F.monotonically_increasing_id().alias("_seq")))
    raw = parts[0]
    for part in parts[1:]:
        raw = raw.unionByName(part)
    if order_column:
        raw = raw.withColumn("row_pos", F.col(order_column).cast("bigint"))
    else:
        from reelstar.operators.keys import dense_ids
        # Each input split is one bucket: its rows are numbered in read order.
        raw = dense_ids(raw, ["_file", "_block", "_seq"], "row_pos", start=0,
                        bucket=F.struct(F.col("_file"), F.col("_block")))
    return scan_feed(raw)


def conform_feed(scanned: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed catalogue lines: release_year as int and date_added as date.

    Text fields pass through unchanged; a value that does not convert becomes
    null, never an error. Lengths are not checked here.
    """
    extra = [F.col(c) for c in (keep or [])]
    return scanned.select(
        "row_pos", *extra, "title", "type", "director", "cast", "country",
        parse_date(F.col("date_added")).alias("date_added"),
        parse_whole_int(F.col("release_year")).alias("release_year"),
        "rating", "duration", "listed_in", "description",
    )
