"""The whole catalogue run: load a star, enrich actors, answer, check.

Every stage reads what the previous stage stored, so each table is computed
once and a failed run can be resumed: stores into locations that already
hold data are skipped.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar.plans import costars, quality, reports
from reelstar.plans.enrich import enrich_actors
from reelstar.plans.star import STAR_TABLES, build_star
from reelstar.sources.sinks import write_once


def business_questions(titles: DataFrame, actors: DataFrame, credits: DataFrame) -> DataFrame:
    """question and answer (a JSON object) for the five catalogue questions.

    The co-star question gives one row per qualifying name pair.
    """
    answers = {
        "top_first_name": reports.top_first_name(actors),
        "longest_release_gap": reports.longest_release_gap(titles),
        "busiest_month": reports.busiest_month(titles),
        "top_tv_growth_year": reports.top_tv_growth_year(titles),
        "frequent_costars": costars.frequent_costars(credits, actors),
    }
    parts = [df.select(F.lit(q).alias("question"), F.to_json(F.struct(*df.columns)).alias("answer"))
             for q, df in answers.items()]
    return reduce(DataFrame.unionByName, parts)


def run_catalog_jobs(spark: SparkSession, scanned_feed: DataFrame, responses: DataFrame,
                     out_root: str) -> DataFrame:
    """Load, enrich, answer and check; returns step, name and rows per stored output."""
    loc = {n: os.path.join(out_root, n) for n in STAR_TABLES}
    build_star(spark, scanned_feed, loc)
    dims = {n: spark.read.parquet(loc[n]) for n in STAR_TABLES}
    actors_path = os.path.join(out_root, "dim_actor_labelled")
    actors = enrich_actors(spark, dims["dim_actor"], responses,
                           os.path.join(out_root, "label_answers"), actors_path,
                           os.path.join(out_root, "actor_request_keys"))
    titles, credits = dims["dim_title"], dims["fact_title"]
    genres, countries = dims["dim_genre"], dims["dim_country"]
    outputs = {
        "business_questions": business_questions(titles, actors, credits),
        "invalid_data_report": quality.invalid_data_report(titles, credits, actors, genres, countries),
        "missing_data_report": quality.missing_data_report(titles, credits, actors, genres, countries),
    }
    for name, df in outputs.items():
        write_once(spark, df, os.path.join(out_root, name))
    steps = [("load", n, loc[n]) for n in STAR_TABLES] + [("enrich", "dim_actor_labelled", actors_path)] + [
        ("report", n, os.path.join(out_root, n)) for n in outputs]
    parts = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(step).alias("step"), F.lit(name).alias("name"), "rows")
             for step, name, path in steps]
    return reduce(DataFrame.unionByName, parts)
