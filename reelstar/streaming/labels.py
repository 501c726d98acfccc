"""Keep the current service label per lookup key while answers stream in.

The keyed table is merge-on-read: each micro-batch appends, per key, the
batch's latest answer under its batch id, and readers take the latest answer
per key over all batches. The merge picks the largest (fetched_at,
response_id), so the table does not depend on batch boundaries or arrival
order, and a batch replayed after a failure only adds copies of rows it
already wrote, which the merge ignores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reelstar.plans.enrich import label_or_fallback, latest_answers

RESPONSE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()), T.StructField("lookup_key", T.StringType()),
    T.StructField("status", T.IntegerType()), T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType())])


def _upsert(table_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        latest = latest_answers(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        latest.write.mode("append").partitionBy("batch_id").parquet(table_dir)
    return write


def start_label_upsert(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                       files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Stream answer files from ``source_dir`` and upsert the keyed label table."""
    stream = (spark.readStream.schema(RESPONSE_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))
    writer = (stream.writeStream.foreachBatch(_upsert(table_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _answers(spark: SparkSession, table_dir: str, base_dir: str | None) -> DataFrame:
    changes = spark.read.parquet(table_dir)
    if base_dir is None:
        return changes
    base = spark.read.parquet(base_dir)
    covered = base.agg(F.max("batch_id")).first()[0]
    if covered is not None:
        # batch_id is the partition column: older batches are pruned, not read.
        # The covered batch is read again, as it may have been half written when the base was made.
        changes = changes.where(F.col("batch_id") >= F.lit(covered))
    return base.unionByName(changes)


def current_labels(spark: SparkSession, table_dir: str, base_dir: str | None = None) -> DataFrame:
    """lookup_key, status, label and fetched_at of each key's current answer.

    With ``base_dir`` (a compaction of the table), only its newest batch
    and later ones are read besides it.
    """
    merged = latest_answers(_answers(spark, table_dir, base_dir))
    return merged.select("lookup_key", "status",
                         label_or_fallback(F.col("status"), F.col("body")).alias("label"), "fetched_at")


def compact_labels(spark: SparkSession, table_dir: str, out_dir: str, base_dir: str | None = None) -> str:
    """Write one answer per key, as of the newest batch read, to ``out_dir``.

    The result is a new base for ``current_labels``; the stream keeps
    appending to ``table_dir``, and nothing is removed. Returns ``out_dir``.
    """
    answers = _answers(spark, table_dir, base_dir)
    newest = answers.agg(F.max("batch_id")).first()[0]
    latest = latest_answers(answers).withColumn("batch_id", F.lit(newest).cast("bigint"))
    latest.write.mode("errorifexists").partitionBy("batch_id").parquet(out_dir)
    return out_dir
