"""Runnable document jobs: each takes a session and the folder that holds the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar.llm import (byte_bpe, fingerprints, hidden_markov, licenses, line_index, mixing, quality, repeats,
                          token_alignment)
from reelstar.llm import collocations as phrases
from reelstar.llm.near_duplicates import near_duplicate_groups
from reelstar.llm.tables import read_documents


def multilingual_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digest of every document, and the digest of what its tokens decode to."""
    tokens = byte_bpe.encode(read_documents(spark, tables_dir), multilingual_ranks(), digests=True)
    return byte_bpe.decode(tokens, multilingual_ranks()).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "ids_sha256",
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict of every document, by rules learned from the labelled ones."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    rules = quality.learn_rules(quality.labelled_statistics(docs, read_documents(spark, tables_dir, "labels")))
    return quality.judge(docs, rules).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                             "n_repeat_words", "base_failed", "kept", "rule")


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses that every document names, by phrase and by slightly edited notice."""
    found = licenses.scan(read_documents(spark, tables_dir))
    return found.withColumnsRenamed({"n_phrases": "n_base", "phrase_labels": "base_labels"})


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document in a mix where small sources come more often than their size gives."""
    return mixing.mix(read_documents(spark, tables_dir).select("doc_id", "source"))


def edit_likeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document before and after half its text is replaced by the next one's,
    and how like the document the edited text and the next document look."""
    docs = fingerprints.with_next(
        read_documents(spark, tables_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text")),
        ["text", "fingerprint"], prepare=fingerprints.with_fingerprint)
    n_chars = F.length("text")
    half = F.floor(n_chars / 2).cast("int")
    edited = docs.withColumn("n_chars", n_chars.cast("long")).withColumn("edited", F.concat(
        F.substring("text", F.lit(1), n_chars - half), F.substring("next_text", F.lit(1), half)))
    own = F.col("fingerprint")
    compared = fingerprints.with_fingerprint(edited, "edited", "edited_fingerprint").withColumns({
        "near_edited": fingerprints.likeness(own, F.col("edited_fingerprint")),
        "near_next": fingerprints.likeness(own, F.col("next_fingerprint"))})
    return compared.withColumns({c: fingerprints.as_text(F.col(c)) for c in ("fingerprint", "edited_fingerprint")}).select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        "near_edited", "near_next")


def _removed(column: str = "removed") -> Column:
    return F.aggregate(column, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur again."""
    docs = repeats.without_repeats(read_documents(spark, tables_dir).select("doc_id", "text"), repeats.BYTES)
    return docs.select("doc_id", F.col("n_units").alias("n_bytes"), _removed().alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def repeated_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 35-word runs that occur again."""
    docs = repeats.without_repeats(read_documents(spark, tables_dir).select("doc_id", "text"), repeats.WORDS)
    return docs.select("doc_id", F.col("n_units").alias("n_words"), _removed().alias("n_removed"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near-duplicates by two-word shingles of every document, and whether it stands for its group."""
    return near_duplicate_groups(read_documents(spark, tables_dir), shingle_words=2)


def text_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How probable every document is, by a model of the documents whose id hashes outside one class of seven."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return hidden_markov.score(read_documents(spark, tables_dir), held_out)


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the lines that a document with a smaller id holds too."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    return line_index.without_repeats(docs, line_index.insert(docs)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer match in every document, and how usual their links are."""
    byte_level, piece_level = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    docs = token_alignment.align(read_documents(spark, tables_dir).select("doc_id", "text"), byte_level, piece_level)
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    docs = token_alignment.with_pair_counts(docs.select("*", digest).drop("groups"), token_alignment.piece_count(piece_level))
    return docs.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.collocations(read_documents(spark, tables_dir))
