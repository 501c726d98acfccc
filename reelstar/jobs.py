"""Runnable catalogue jobs: each takes a session and the folder holding the
tables (``title_feed``, ``label_responses`` and the stored ``dw_*`` star, one
Parquet table each) and returns a DataFrame.

Jobs that store tables write to new locations under the session's checkpoint
folder (``spark.checkpoint.dir``), never into the input folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar.functions.json import json_string_at
from reelstar.operators import approx
from reelstar.operators.joins import anti_join, anti_join_not_in
from reelstar.plans import (catalogue, costars, drift, enrich, extend, feed_views, intake, model, people, pipeline, quality,
                            reports, star)
from reelstar.functions.dates import year_gap
from reelstar.functions.text import first_name
from reelstar.session import scratch_path
from reelstar.sources.feed import conform_feed, read_feed, read_feed_csv
from reelstar.sources.tables import read_table

ANCHOR = (costars.ANCHOR_FIRST, costars.ANCHOR_LAST)


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_feed(spark, os.path.join(tables_dir, "title_feed.parquet"))


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _star(spark, tables_dir):
    return (_t(spark, tables_dir, "dw_titles"), _t(spark, tables_dir, "dw_credits"),
            _t(spark, tables_dir, "dw_actors"), _t(spark, tables_dir, "dw_genres"),
            _t(spark, tables_dir, "dw_countries"))


# ------------------------------------------------------------- feed scans


def csv_scan(spark, tables_dir):
    return _feed(spark, tables_dir)


def conform_schema(spark, tables_dir):
    return conform_feed(_feed(spark, tables_dir))


def table_scan(spark, tables_dir):
    return _t(spark, tables_dir, "dw_titles")


def filter_regex(spark, tables_dir):
    return feed_views.invalid_feed_durations(_feed(spark, tables_dir))


def filter_in_list(spark, tables_dir):
    return feed_views.invalid_feed_ratings(_feed(spark, tables_dir))


def top_one(spark, tables_dir):
    return feed_views.longest_description(_feed(spark, tables_dir))


def fill_null(spark, tables_dir):
    return feed_views.cast_or_empty(_feed(spark, tables_dir))


def split_explode(spark, tables_dir):
    return feed_views.country_items(_feed(spark, tables_dir))


def split_list(spark, tables_dir):
    return feed_views.genre_lists(_feed(spark, tables_dir))


def parse_date(spark, tables_dir):
    return feed_views.added_dates(_feed(spark, tables_dir))


def union_distinct(spark, tables_dir):
    return feed_views.all_country_names(_t(spark, tables_dir, "dw_countries"), _feed(spark, tables_dir))


def feed_duplicate_lines(spark, tables_dir):
    return feed_views.duplicate_lines(_feed(spark, tables_dir))


def title_relinks(spark, tables_dir):
    return feed_views.title_relinks(_feed(spark, tables_dir))


def late_lines_per_file(spark, tables_dir):
    feed = read_feed(spark, os.path.join(tables_dir, "title_feed.parquet"), keep=["source_file", "ingested_at"])
    return feed_views.late_lines_per_file(feed)


def feed_field_profile(spark, tables_dir):
    return feed_views.feed_field_profile(spark.read.parquet(os.path.join(tables_dir, "title_feed.parquet")))


def lookup_join(spark, tables_dir):
    return feed_views.title_lookup(_feed(spark, tables_dir))


def first_name_of_cast(spark, tables_dir):
    return feed_views.name_parts(_feed(spark, tables_dir)).select("full_name", "first_name")


def last_name_of_cast(spark, tables_dir):
    return feed_views.name_parts(_feed(spark, tables_dir)).select("full_name", "last_name")


def ascii_fold_names(spark, tables_dir):
    return feed_views.name_parts(_feed(spark, tables_dir)).select("full_name", "folded")


def request_keys(spark, tables_dir):
    return feed_views.name_parts(_feed(spark, tables_dir)).select("full_name", "request_key")


# ------------------------------------------------------------- star building


def surrogate_keys(spark, tables_dir):
    return star.surrogate_keys(_feed(spark, tables_dir))


def distinct_first_seen(spark, tables_dir):
    return star.distinct_first_seen_genres(_feed(spark, tables_dir))


def dim_title(spark, tables_dir):
    return star.dim_title(_feed(spark, tables_dir))


def dim_genre(spark, tables_dir):
    return star.dim_genre(_feed(spark, tables_dir))


def dim_country(spark, tables_dir):
    return star.dim_country(_feed(spark, tables_dir))


def dim_actor(spark, tables_dir):
    return star.dim_actor(_feed(spark, tables_dir))


def multi_explode(spark, tables_dir):
    return star.multi_explode(_feed(spark, tables_dir))


def fact_title(spark, tables_dir):
    return star.fact_title(_feed(spark, tables_dir))


def dimension_drift(spark, tables_dir):
    return drift.dimension_drift(_feed(spark, tables_dir), _t(spark, tables_dir, "dw_genres"),
                                 _t(spark, tables_dir, "dw_countries"), _t(spark, tables_dir, "dw_actors"))


def build_star(spark, tables_dir):
    root = scratch_path(spark, "star")
    locations = {n: os.path.join(root, n) for n in star.STAR_TABLES}
    return star.build_star(spark, _feed(spark, tables_dir), locations)


# ------------------------------------------------------------- enrichment


def _responses(spark, tables_dir):
    return _t(spark, tables_dir, "label_responses")


def json_path(spark, tables_dir):
    r = _responses(spark, tables_dir)
    return r.select("response_id", json_string_at(F.col("body")).alias("label"))


def lookup_fallback(spark, tables_dir):
    return enrich.lookup_fallback(_responses(spark, tables_dir))


def external_lookup(spark, tables_dir):
    actors = star.dim_actor(_feed(spark, tables_dir))
    answers = enrich.external_lookup(actors, _responses(spark, tables_dir))
    return enrich.store_answers(spark, answers, scratch_path(spark, "label_answers"))


def enrich_actors(spark, tables_dir):
    actors = star.dim_actor(_feed(spark, tables_dir))
    return enrich.enrich_actors(spark, actors, _responses(spark, tables_dir),
                                scratch_path(spark, "label_answers"), scratch_path(spark, "dim_actor_labelled"),
                                scratch_path(spark, "actor_request_keys"))


def keyed_update(spark, tables_dir):
    return enrich.keyed_update(spark, _t(spark, tables_dir, "dw_actors"), _responses(spark, tables_dir),
                               scratch_path(spark, "dw_actors_updated"))


def label_model(spark, tables_dir):
    return model.label_model(_feed(spark, tables_dir), _responses(spark, tables_dir))


# ------------------------------------------------------------- quality


def invalid_durations(spark, tables_dir):
    return quality.invalid_durations(_t(spark, tables_dir, "dw_titles"))


def invalid_ratings(spark, tables_dir):
    return quality.invalid_ratings(_t(spark, tables_dir, "dw_titles"))


def orphan_show_ids(spark, tables_dir):
    return quality.orphan_show_ids(_t(spark, tables_dir, "dw_credits"), _t(spark, tables_dir, "dw_titles"))


def orphan_actor_ids(spark, tables_dir):
    return quality.orphan_actor_ids(_t(spark, tables_dir, "dw_credits"), _t(spark, tables_dir, "dw_actors"))


def orphan_genre_ids(spark, tables_dir):
    return quality.orphan_genre_ids(_t(spark, tables_dir, "dw_credits"), _t(spark, tables_dir, "dw_genres"))


def orphan_country_ids(spark, tables_dir):
    return quality.orphan_country_ids(_t(spark, tables_dir, "dw_credits"), _t(spark, tables_dir, "dw_countries"))


def missing_actors(spark, tables_dir):
    return quality.missing_actors(_t(spark, tables_dir, "dw_actors"))


def missing_countries(spark, tables_dir):
    return quality.missing_countries(_t(spark, tables_dir, "dw_countries"))


def missing_genres(spark, tables_dir):
    return quality.missing_genres(_t(spark, tables_dir, "dw_genres"))


def missing_titles(spark, tables_dir):
    return quality.missing_titles(_t(spark, tables_dir, "dw_titles"))


def missing_fact_keys(spark, tables_dir):
    return quality.missing_fact_keys(_t(spark, tables_dir, "dw_credits"))


def _tables(spark, tables_dir):
    return {n: _t(spark, tables_dir, n) for n in
            ["dw_titles", "dw_actors", "dw_genres", "dw_countries", "dw_credits"]}


def primary_key_violations(spark, tables_dir):
    return quality.primary_key_violations(_tables(spark, tables_dir))


def length_violations(spark, tables_dir):
    return quality.length_violations(_tables(spark, tables_dir))


def invalid_data_report(spark, tables_dir):
    return quality.invalid_data_report(*_star(spark, tables_dir))


def missing_data_report(spark, tables_dir):
    return quality.missing_data_report(*_star(spark, tables_dir))


def quality_scorecard(spark, tables_dir):
    return quality.quality_scorecard(*_star(spark, tables_dir))


def anti_join_actors(spark, tables_dir):
    a = _t(spark, tables_dir, "dw_actors")
    return anti_join(a, _t(spark, tables_dir, "dw_credits"), "actor_id").select("actor_id", "full_name")


def anti_join_not_in_actors(spark, tables_dir):
    a = _t(spark, tables_dir, "dw_actors").select("actor_id", "full_name")
    return anti_join_not_in(spark, a, _t(spark, tables_dir, "dw_credits").select("actor_id"), "actor_id")


# ------------------------------------------------------------- reports


def _titles(spark, tables_dir):
    return _t(spark, tables_dir, "dw_titles")


def _actors(spark, tables_dir):
    return _t(spark, tables_dir, "dw_actors")


def _credits(spark, tables_dir):
    return _t(spark, tables_dir, "dw_credits")


def project_columns(spark, tables_dir):
    return reports.project_columns(_titles(spark, tables_dir))


def filter_compare(spark, tables_dir):
    return reports.filter_compare(_titles(spark, tables_dir))


def filter_nulls(spark, tables_dir):
    return reports.filter_nulls(_titles(spark, tables_dir))


def year_gap_per_title(spark, tables_dir):
    return reports.year_gaps(_titles(spark, tables_dir))


def extract_month(spark, tables_dir):
    return reports.added_months(_titles(spark, tables_dir))


def sort_rows(spark, tables_dir):
    return reports.sort_rows(_titles(spark, tables_dir))


def group_count(spark, tables_dir):
    return reports.group_count(_titles(spark, tables_dir))


def group_max(spark, tables_dir):
    return reports.group_max(_titles(spark, tables_dir))


def mode_value(spark, tables_dir):
    return reports.mode_month(_titles(spark, tables_dir))


def busiest_month(spark, tables_dir):
    return reports.busiest_month(_titles(spark, tables_dir))


def longest_release_gap(spark, tables_dir):
    return reports.longest_release_gap(_titles(spark, tables_dir))


def lag_previous(spark, tables_dir):
    return reports.lag_previous_tv(_titles(spark, tables_dir))


def percent_change_series(spark, tables_dir):
    return reports.tv_growth_series(_titles(spark, tables_dir))


def top_tv_growth_year(spark, tables_dir):
    return reports.top_tv_growth_year(_titles(spark, tables_dir))


def integer_percent(spark, tables_dir):
    return reports.movie_growth_series(_titles(spark, tables_dir))


def real_percent(spark, tables_dir):
    return reports.tv_growth_series(_titles(spark, tables_dir), integer=False, drop_nulls=True)


def distinct_rows(spark, tables_dir):
    return reports.distinct_name_pairs(_actors(spark, tables_dir))


def group_size_filter(spark, tables_dir):
    return reports.repeated_full_names(_actors(spark, tables_dir))


def first_match(spark, tables_dir):
    return reports.first_match(_actors(spark, tables_dir), *ANCHOR)


def top_first_name(spark, tables_dir):
    return reports.top_first_name(_actors(spark, tables_dir))


def inner_join(spark, tables_dir):
    return costars.inner_join_names(_credits(spark, tables_dir), _actors(spark, tables_dir))


def self_join(spark, tables_dir):
    return costars.shared_title_pairs(_credits(spark, tables_dir))


def semi_join(spark, tables_dir):
    return costars.credits_of_anchor_titles(_credits(spark, tables_dir), _actors(spark, tables_dir))


def count_distinct_having(spark, tables_dir):
    return costars.actors_on_several_titles(_credits(spark, tables_dir))


def costar_pair_counts(spark, tables_dir):
    return costars.costar_pair_counts(_credits(spark, tables_dir))


def frequent_costars(spark, tables_dir):
    return costars.frequent_costars(_credits(spark, tables_dir), _actors(spark, tables_dir))


def frequent_costars_anchor_label(spark, tables_dir):
    return costars.frequent_costars_anchor_label(_credits(spark, tables_dir), _actors(spark, tables_dir))


def costars_by_fact_rows(spark, tables_dir):
    return costars.costars_by_fact_rows(_credits(spark, tables_dir), _actors(spark, tables_dir))


def costar_distance(spark, tables_dir):
    return costars.costar_distance(_credits(spark, tables_dir), _actors(spark, tables_dir))


def actor_career_span(spark, tables_dir):
    return costars.actor_career_span(_credits(spark, tables_dir), _titles(spark, tables_dir))


def costar_components(spark, tables_dir):
    return costars.costar_components(_credits(spark, tables_dir))


def business_questions(spark, tables_dir):
    return pipeline.business_questions(_titles(spark, tables_dir), _actors(spark, tables_dir),
                                       _credits(spark, tables_dir))


def run_catalog_jobs(spark, tables_dir, csv=None):
    """``csv`` names a folder of delivered CSV files to load in place of ``title_feed``."""
    feed = read_feed_csv(spark, csv) if csv else _feed(spark, tables_dir)
    return pipeline.run_catalog_jobs(spark, feed, _responses(spark, tables_dir), scratch_path(spark, "catalog_run"))


# ------------------------------------------------------------- approximate


def approx_distinct_actors_per_country(spark, tables_dir):
    c = _credits(spark, tables_dir).where(F.col("actor_id").isNotNull())
    return approx.approx_distinct(c, "country_id", "actor_id", "actors_estimate")


def approx_release_gap_quantiles(spark, tables_dir):
    t = _titles(spark, tables_dir).where(F.col("date_added").isNotNull() & F.col("release_year").isNotNull())
    t = t.withColumn("gap", year_gap(F.col("date_added"), F.col("release_year")))
    q = approx.approx_quantiles(t, "type", "gap", [0.5, 0.9, 0.99], ["gap_p50", "gap_p90", "gap_p99"])
    return q.select("type", "n", *[F.col(c).cast("int").alias(c) for c in ["gap_p50", "gap_p90", "gap_p99"]])


def approx_first_name_share(spark, tables_dir):
    items = star.split_field(_feed(spark, tables_dir), "cast", "pos", "name")
    mentions = items.where(F.col("name").isNotNull() & (F.col("name") != "")) \
        .select(first_name(F.col("name")).alias("first_name"))
    return approx.frequent_values(spark, mentions, "first_name", 0.01, "mentions_estimate")




# ------------------------------------------------------------- loading more, and reading it back


def extend_star(spark, tables_dir):
    return extend.extend_star(spark, _feed(spark, tables_dir), _tables(spark, tables_dir), scratch_path(spark, "star_additions"))


def merge_actor_spellings(spark, tables_dir):
    return people.merge_actor_spellings(spark, _feed(spark, tables_dir), scratch_path(spark, "actor_persons"))


def quarantine_unstorable_lines(spark, tables_dir):
    return intake.quarantine_unstorable_lines(spark, _feed(spark, tables_dir), scratch_path(spark, "feed_intake"))


def readable_catalogue(spark, tables_dir):
    titles, credits, actors, genres, countries = _star(spark, tables_dir)
    return catalogue.readable_catalogue(titles, credits, genres, countries, actors)


def genre_country_counts(spark, tables_dir):
    _, credits, _, genres, countries = _star(spark, tables_dir)
    return catalogue.genre_country_counts(credits, genres, countries)


def related_titles(spark, tables_dir):
    return catalogue.related_titles(_credits(spark, tables_dir), _titles(spark, tables_dir))


def actress_share(spark, tables_dir):
    return catalogue.actress_share(_credits(spark, tables_dir), _titles(spark, tables_dir), _actors(spark, tables_dir))


def repair_feed_values(spark, tables_dir):
    return intake.repair_feed_values(spark, _feed(spark, tables_dir), scratch_path(spark, "repaired_feed"))


def enforce_star_constraints(spark, tables_dir):
    return intake.enforce_star_constraints(spark, _tables(spark, tables_dir), scratch_path(spark, "constrained_star"))
