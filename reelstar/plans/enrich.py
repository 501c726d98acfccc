"""Actor enrichment from a name-labelling service.

The service is never called from a Spark plan: its answers arrive as a
response log (lookup_key, status, body, fetched_at). A key's answer is its
latest line; the label is the JSON string at data.FGNL.gender of a 200 answer,
and one space otherwise. Answers are stored once, one per key, before any
join uses them, so a retried task never sees a different answer.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar.functions.json import json_string_at
from reelstar.functions.text import request_key
from reelstar.operators.keys import number_rows
from reelstar.sources.sinks import ensure_column, update_by_key, write_once

# Label given when the service had no usable answer.
FALLBACK_LABEL = " "

ANSWER_COLUMNS = ["lookup_key", "status", "body", "fetched_at", "response_id"]


def latest_answers(responses: DataFrame) -> DataFrame:
    """One row per lookup_key: its line with the latest fetched_at, ties to the
    largest response_id. ``max_by`` combines map-side, so a key retried many
    times is reduced before the shuffle."""
    order = F.struct(F.col("fetched_at"), F.col("response_id"))
    best = F.max_by(F.struct(*[F.col(c) for c in ANSWER_COLUMNS[1:]]), order).alias("_a")
    return responses.groupBy("lookup_key").agg(best).select(
        "lookup_key", *[F.col(f"_a.{c}").alias(c) for c in ANSWER_COLUMNS[1:]])


def answer_label(status, body):
    """The service label on a 200 answer whose label is a JSON string, else null."""
    return F.when(status == 200, json_string_at(body))


def label_or_fallback(status, body):
    return F.coalesce(answer_label(status, body), F.lit(FALLBACK_LABEL))


def lookup_fallback(responses: DataFrame) -> DataFrame:
    """lookup_key, status and label per key: the service label, or one space."""
    a = latest_answers(responses)
    return a.select("lookup_key", "status", label_or_fallback(F.col("status"), F.col("body")).alias("label"))


def name_keys(actors: DataFrame) -> DataFrame:
    """full_name and request_key per distinct non-null name; the folding UDF
    runs once per distinct name, not once per row."""
    names = actors.select("full_name").where(F.col("full_name").isNotNull()).distinct()
    return names.select("full_name", request_key(F.col("full_name")).alias("request_key"))


def external_lookup(actors: DataFrame, responses: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """One stored answer per distinct actor request key that the log holds:
    request_key, status, body, fetched_at. Keys without a line are absent."""
    keys = (name_keys(actors) if keys is None else keys).select("request_key").distinct()
    answers = latest_answers(responses)
    return (keys.join(answers, keys["request_key"] == answers["lookup_key"], "inner")
            .select("request_key", "status", "body", "fetched_at"))


def store_answers(spark: SparkSession, answers: DataFrame, path: str) -> DataFrame:
    """Write the answers used, one per key, and read them back from storage."""
    write_once(spark, answers, path)
    return spark.read.parquet(path)


def enrich_actors(spark: SparkSession, actors: DataFrame, responses: DataFrame,
                  answers_path: str, out_path: str, keys_path: str | None = None) -> DataFrame:
    """Label every actor and write the labelled table as a new snapshot.

    Adds the gender column when the table lacks one; every label is
    recomputed from the stored answers, so a rerun overwrites nothing but
    produces the same labels. With ``keys_path`` the name-to-key table is
    stored once too, so names are folded once however often they are joined.
    """
    actors = ensure_column(actors, "gender")
    keys = name_keys(actors)
    if keys_path is not None:
        write_once(spark, keys, keys_path)
        keys = spark.read.parquet(keys_path)
    stored = store_answers(spark, external_lookup(actors, responses, keys), answers_path)
    labels = stored.select(F.col("request_key").alias("_rk"),
                           label_or_fallback(F.col("status"), F.col("body")).alias("label"))
    name_labels = keys.join(labels, keys["request_key"] == labels["_rk"], "inner").select("full_name", "label")
    labelled = (actors.join(name_labels, "full_name", "left")
                .select("actor_id", "full_name", "first_name", "last_name",
                        F.coalesce(F.col("label"), F.lit(FALLBACK_LABEL)).alias("gender")))
    write_once(spark, labelled, out_path)
    return spark.read.parquet(out_path)


def usable_updates(responses: DataFrame) -> DataFrame:
    """lookup_key and label for keys whose answer is a 200 with a string label."""
    a = latest_answers(responses)
    return (a.select("lookup_key", answer_label(F.col("status"), F.col("body")).alias("label"))
            .where(F.col("label").isNotNull()))


def keyed_update(spark: SparkSession, actors: DataFrame, responses: DataFrame, out_path: str) -> DataFrame:
    """Set gender where request_key(full_name) has a usable answer; write a new snapshot.

    Every other row, including rows with a null name, keeps its gender.
    """
    keys = name_keys(actors)
    updates = (keys.join(usable_updates(responses), keys["request_key"] == F.col("lookup_key"), "inner")
               .select("full_name", "label"))
    updated = update_by_key(actors, F.col("full_name"), updates, "full_name", "gender", "label")
    write_once(spark, updated, out_path)
    return spark.read.parquet(out_path)


def resolve_keys(keys: DataFrame, resolver: Callable[[pd.Series], pd.DataFrame],
                 partitions: int) -> DataFrame:
    """Ask a live service for each distinct key, ``partitions`` tasks at a time.

    ``resolver`` receives a batch of keys and returns a frame with columns
    status (int) and body (text), one row per key in the same order; it must
    be importable on the workers. The result must be stored before use,
    because Spark may retry a task and a live service may answer differently.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = resolver(batch["lookup_key"]).reset_index(drop=True)
            yield pd.DataFrame({"lookup_key": batch["lookup_key"].values,
                                "status": out["status"].astype("int32").values,
                                "body": out["body"].values,
                                "fetched_at": pd.Timestamp.now(tz="UTC")})
    distinct = keys.select(F.col(keys.columns[0]).alias("lookup_key")).distinct().repartition(partitions)
    return distinct.mapInPandas(run, "lookup_key string, status int, body string, fetched_at timestamp")


def label_new_actors(spark: SparkSession, actors: DataFrame, log: DataFrame,
                     ask: Callable[[DataFrame], DataFrame], root: str, parts: int = 1) -> DataFrame:
    """Label every actor from the answer log, after asking the service for the names that the log can't label.

    A request key is open when its latest log line is missing or gives no label. ``ask`` takes a table of open keys
    (``lookup_key``) and returns their ``status`` and ``body``; :func:`resolve_keys` with a resolver is one. Each open key is asked
    once, however many actors share it. Under ``root``, the answers are stored in ``parts`` steps before any is used.
    A stopped run that starts again asks only for the steps that it had not stored. They join the log as its newest
    lines, with new ids.

    Returns ``actor_id``, ``full_name``, ``asked`` and ``gender`` (one space without a label), stored as
    ``labelled_actors``.
    """
    def place(name: str) -> str:
        return os.path.join(root, name)

    write_once(spark, name_keys(actors), place("request_keys"))
    keys = spark.read.parquet(place("request_keys"))
    usable = usable_updates(log).select(F.col("lookup_key").alias("request_key"))
    # Stored with the numbers that their answers will get, so that a new start finds the same keys open.
    is_open = keys.select("request_key").distinct().join(usable, "request_key", "left_anti")
    first_id, last_time = log.agg(F.max("response_id"), F.max("fetched_at")).first()
    is_open = is_open.select(F.col("request_key").alias("lookup_key"), F.pmod(F.xxhash64("request_key"), F.lit(parts)).alias("part"))
    write_once(spark, number_rows(is_open, "lookup_key", "response_id", 1 + (first_id or 0)), place("open_keys"))
    is_open = spark.read.parquet(place("open_keys"))

    answers = log.select(*ANSWER_COLUMNS).limit(0)
    now = F.greatest(F.current_timestamp(), F.lit(last_time) + F.expr("INTERVAL 1 MICROSECOND")) if last_time else F.current_timestamp()
    for part in range(parts):
        asked = is_open.where(F.col("part") == part)
        got = ask(asked.select("lookup_key")).select("lookup_key", "status", "body", now.alias("fetched_at"))
        stored = store_answers(spark, got.join(asked.select("lookup_key", "response_id"), "lookup_key"), place(f"answers/part={part}"))
        answers = answers.unionByName(stored)
    labels = usable_updates(log.select(*ANSWER_COLUMNS).unionByName(answers))
    by_name = (keys.join(is_open.select(F.col("lookup_key").alias("request_key"), F.lit(True).alias("asked")), "request_key", "left")
               .join(labels.withColumnRenamed("lookup_key", "request_key"), "request_key", "left"))
    labelled = actors.select("actor_id", "full_name").join(by_name, "full_name", "left").select(
        "actor_id", "full_name", F.coalesce("asked", F.lit(False)).alias("asked"),
        F.coalesce("label", F.lit(FALLBACK_LABEL)).alias("gender"))
    write_once(spark, labelled, place("labelled_actors"))
    return spark.read.parquet(place("labelled_actors"))
