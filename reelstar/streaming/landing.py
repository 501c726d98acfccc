"""Land delivered catalogue files, typed, exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reelstar.sources.feed import CATALOG_FIELDS, conform_feed, scan_feed

# Columns of a delivered feed file.
DELIVERED_FEED_SCHEMA = T.StructType(
    [T.StructField("row_pos", T.LongType()), T.StructField("source_file", T.StringType()),
     T.StructField("ingested_at", T.TimestampType())]
    + [T.StructField(c, T.StringType()) for c in CATALOG_FIELDS])

LANDED_COLUMNS = ["row_pos", "source_file", "title", "type", "director", "cast", "country",
                  "date_added", "release_year", "rating", "duration", "listed_in", "description"]


def typed_lines(lines: DataFrame) -> DataFrame:
    """Delivered lines typed as the title dimension declares, source file kept."""
    return conform_feed(scan_feed(lines, keep=["source_file"]), keep=["source_file"]).select(*LANDED_COLUMNS)


def start_feed_landing(spark: SparkSession, source_dir: str, landed_dir: str, checkpoint_dir: str,
                       files_per_batch: int = 1000, available_now: bool = True) -> StreamingQuery:
    """Stream delivered files from ``source_dir`` into the ``landed_dir`` table.

    Each micro-batch takes up to ``files_per_batch`` new files, oldest first and
    each of them whole. Planning and committing a batch costs the same however
    few lines it brings, so it takes many. The file sink commits each batch in
    its own log, and the checkpoint records which files were taken, so a restart
    resumes after the last landed batch and no line is landed twice.
    """
    stream = (spark.readStream.schema(DELIVERED_FEED_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))
    writer = (typed_lines(stream).writeStream.format("parquet")
              .option("path", landed_dir).option("checkpointLocation", checkpoint_dir)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_landed(spark: SparkSession, landed_dir: str) -> DataFrame:
    """The landed table: only files committed by the sink's log are read."""
    return spark.read.parquet(landed_dir).select(*LANDED_COLUMNS)
