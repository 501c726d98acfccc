"""Count catalogue lines per month of their added date as the feed streams in.

A streaming aggregation keeps one running count per (year, month) in the
state store. There is no watermark, because a line may arrive years after
its date and must still count in its own month; the state is one row per
calendar month, so a few state partitions hold it. Each batch appends the months it changed
under its batch id, and readers take each month's value from its latest
batch, so a replayed batch rewrites the same totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelstar.functions.dates import parse_date
from reelstar.sources.feed import null_if_token
from reelstar.streaming.landing import DELIVERED_FEED_SCHEMA


def month_counts(lines: DataFrame) -> DataFrame:
    """year, month and titles over lines whose added date parses."""
    d = parse_date(null_if_token(F.col("date_added")))
    dated = lines.select(d.alias("_d")).where(F.col("_d").isNotNull())
    return (dated.groupBy(F.year("_d").cast("int").alias("year"), F.month("_d").cast("int").alias("month"))
            .agg(F.count(F.lit(1)).alias("titles")))


def _append_changes(table_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")) \
            .write.mode("append").partitionBy("batch_id").parquet(table_dir)
    return write


def start_month_counts(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                       files_per_batch: int = 1000, available_now: bool = True, state_partitions: int = 4) -> StreamingQuery:
    """Stream delivered files from ``source_dir``, oldest first, and count their lines per month.

    Every batch opens and stores each state partition, however few lines it brings, so a batch takes
    many files. ``state_partitions`` holds from the first start of a checkpoint on.
    """
    stream = (spark.readStream.schema(DELIVERED_FEED_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))
    writer = (month_counts(stream).writeStream.outputMode("update")
              .foreachBatch(_append_changes(table_dir)).option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    # The query takes the session's settings when it starts, and the state has a partition for each shuffle partition.
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", state_partitions)
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def current_month_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """year, month and titles: each month's total from its latest batch."""
    changes = spark.read.parquet(table_dir)
    return (changes.groupBy("year", "month")
            .agg(F.max_by("titles", "batch_id").cast("bigint").alias("titles")))
