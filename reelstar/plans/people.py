"""One person behind all spellings of a name."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar.functions.text import fold_ascii
from reelstar.plans.star import dim_actor, fact_title
from reelstar.sources.sinks import staged, write_once


def spelling_key(name: Column) -> Column:
    """A name without accents, case and extra spaces. Hyphens, full stops and the order of words still count."""
    return F.trim(F.regexp_replace(F.lower(fold_ascii(name)), " +", " "))


def merge_spellings(actors: DataFrame) -> DataFrame:
    """``actor_id``, ``full_name`` and ``person_id``, the smallest id among the members whose names are spelt alike."""
    keyed = staged(actors.select("actor_id", "full_name", spelling_key(F.col("full_name")).alias("_key")), "actor-spellings")
    people = keyed.groupBy("_key").agg(F.min("actor_id").alias("person_id"))
    return keyed.join(people, keyed["_key"].eqNullSafe(people["_key"])).select("actor_id", "full_name", "person_id")


def merge_actor_spellings(spark: SparkSession, scanned: DataFrame, root: str) -> DataFrame:
    """Store the feed's actors with their ``person_id`` and the credit fact that points at persons, both under ``root``."""
    members = os.path.join(root, "actor_persons")
    write_once(spark, merge_spellings(dim_actor(scanned)), members)
    persons = spark.read.parquet(members)
    # A name's id in the fact is whatever the actor table says, so the person's id takes its place there.
    credits = fact_title(scanned, actors=persons.select(F.col("person_id").alias("actor_id"), "full_name"))
    write_once(spark, credits, os.path.join(root, "fact_title"))
    return persons
