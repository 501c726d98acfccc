"""From raw documents to token ids for training: judge, de-duplicate, trim, mix, encode.

Each stage takes (spark, docs, tables folder) and returns the documents it keeps, with their
columns. Its result is written as Parquet and read back for the next stage, so a lost
executor never sends a run back beyond one stage.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar.llm import byte_bpe, mixing, quality, repeats
from reelstar.llm.near_duplicates import near_duplicate_groups
from reelstar.llm.queries import multilingual_ranks
from reelstar.llm.tables import read_documents, stored, with_position


# Strings of 200 bytes, about 35 words: a passage of 50 short words is seldom shorter.
PASSAGES = replace(repeats.BYTES, length=200, gram=100)


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules accept; the rules are learned from the labelled ones among them."""
    rules = quality.learn_rules(quality.labelled_statistics(docs, read_documents(spark, tables_dir, "labels")))
    whole = docs.select(F.struct(*docs.columns).alias("_doc"), "text")
    # Not a filter: Spark would move it below the statistics and repeat them for each of its terms.
    return quality.judge(whole, rules).select(F.inline(F.when(F.col("kept"), F.array("_doc"))))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each group of near-duplicates, the one with the smallest id; rows without an id come last.

    Repeated rows are such a group too. Texts without words are alike only if their id and text are the same.
    """
    # Stored, so that a row has one number wherever it is read.
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    named = rows.select("_row", F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_hash"))
    first = F.min(F.struct(F.col("_id").isNull(), "_id", "_row"))["_row"].alias("_row")
    wordless = F.col("n_shingles") == 0
    kept = (near_duplicate_groups(rows, "_row").join(named, "_row")
            .groupBy(F.when(~wordless, F.col("component_id")), F.when(wordless, F.struct("_id", "_hash"))).agg(first))
    return rows.join(kept.select("_row"), "_row", "left_semi").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents without the passages that occur again. A character cut in half goes as a whole."""
    left = F.col("kept").cast("string")
    text = F.when(F.is_valid_utf8(left), left).otherwise(F.replace(F.make_valid_utf8(left), F.lit("�"), F.lit("")))
    whole = docs.select(F.struct(*docs.columns).alias("_doc"), "text")
    cut = repeats.without_repeats(whole.withColumn("doc_id", F.col("_doc.doc_id")), PASSAGES).withColumn("_text", text)
    new = {"text": F.col("_text"), "n_chars": F.length("_text").cast("long")}
    return cut.select(*(new.get(c, F.col("_doc")[c]).alias(c) for c in docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, in an order that holds the sources by their weights at every point."""
    whole = docs.select(F.struct(*docs.columns).alias("_doc"), "doc_id", "source")
    return mixing.mix(whole).orderBy("mix_slot", "mix_row").select("_doc.*")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, and its ``position`` in the mix: rows of a table have no order of their own."""
    placed = with_position(docs).select(F.struct("doc_id", "position").alias("_doc"), "text")
    return byte_bpe.encode(placed, multilingual_ranks(), "_doc").select(
        "_doc.*", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"))


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name)
    return STAGES[-1][1](spark, docs, tables_dir)
