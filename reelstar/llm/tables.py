"""Reading document tables, and storing intermediate results between jobs."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstar.session import scratch_path


def read_documents(spark: SparkSession, tables_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    What follows depends on files, not on the work before them: a lost
    executor costs a re-read, and several readers don't repeat the work.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_position(docs: DataFrame) -> DataFrame:
    """``docs`` with ``position``, each row's place from 0 in the order in which its table was written.

    Spark reads a table's files by size, so their rows come in another order. Rows that aren't read
    from files get rising positions as they come.
    """
    file, row = F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_at")
    try:
        placed = docs.select("*", file, row)
    except AnalysisException:
        return docs.withColumn("position", F.monotonically_increasing_id())
    # The number in a file's name rises with the order and gets longer past 99,999.
    files = docs.select(file).groupBy("_file").agg(F.count("*").alias("_n"))
    before = files.select(F.col("_file").alias("_named"), (
        F.sum("_n").over(Window.orderBy(F.length("_file"), "_file")) - F.col("_n")).alias("_before"))
    return (placed.join(F.broadcast(before), F.col("_file") == F.col("_named"))
            .select(*docs.columns, (F.col("_before") + F.col("_at")).alias("position")))
