"""Each query equals its SQL statement, run by DuckDB over the same tables."""

import pytest

from reelstar import jobs
from reelstar.plans import catalogue, costars, feed_views, quality, reports
from tests.conftest import bag, duck

CASES = {
    "mode_value": (jobs.mode_value, reports.MODE_MONTH_SQL),
    "busiest_month": (jobs.busiest_month, reports.BUSIEST_MONTH_SQL),
    "top_first_name": (jobs.top_first_name, reports.TOP_FIRST_NAME_SQL),
    "longest_release_gap": (jobs.longest_release_gap, reports.LONGEST_RELEASE_GAP_SQL),
    "lag_previous": (jobs.lag_previous, reports.LAG_PREVIOUS_SQL),
    "percent_change_series": (jobs.percent_change_series, reports.PERCENT_CHANGE_SERIES_SQL),
    "top_tv_growth_year": (jobs.top_tv_growth_year, reports.TOP_TV_GROWTH_YEAR_SQL),
    "integer_percent": (jobs.integer_percent, reports.INTEGER_PERCENT_SQL),
    "real_percent": (jobs.real_percent, reports.REAL_PERCENT_SQL),
    "group_count": (jobs.group_count, reports.GROUP_COUNT_SQL),
    "group_max": (jobs.group_max, reports.GROUP_MAX_SQL),
    "sort_rows": (jobs.sort_rows, reports.SORT_ROWS_SQL),
    "project_columns": (jobs.project_columns, reports.PROJECT_COLUMNS_SQL),
    "filter_compare": (jobs.filter_compare, reports.FILTER_COMPARE_SQL),
    "filter_nulls": (jobs.filter_nulls, reports.FILTER_NULLS_SQL),
    "year_gap": (jobs.year_gap_per_title, reports.YEAR_GAP_SQL),
    "extract_month": (jobs.extract_month, reports.EXTRACT_MONTH_SQL),
    "distinct_rows": (jobs.distinct_rows, reports.DISTINCT_ROWS_SQL),
    "group_size_filter": (jobs.group_size_filter, reports.GROUP_SIZE_FILTER_SQL),
    "first_match": (jobs.first_match, reports.FIRST_MATCH_SQL),
    "table_scan": (jobs.table_scan, reports.TABLE_SCAN_SQL),
    "frequent_costars": (jobs.frequent_costars, costars.FREQUENT_COSTARS_SQL),
    "costars_by_fact_rows": (jobs.costars_by_fact_rows, costars.COSTARS_BY_FACT_ROWS_SQL),
    "costar_pair_counts": (jobs.costar_pair_counts, costars.COSTAR_PAIR_COUNTS_SQL),
    "self_join": (jobs.self_join, costars.SELF_JOIN_SQL),
    "semi_join": (jobs.semi_join, costars.SEMI_JOIN_SQL),
    "inner_join": (jobs.inner_join, costars.INNER_JOIN_SQL),
    "count_distinct_having": (jobs.count_distinct_having, costars.COUNT_DISTINCT_HAVING_SQL),
    "actor_career_span": (jobs.actor_career_span, costars.ACTOR_CAREER_SPAN_SQL),
    "costar_distance": (jobs.costar_distance, costars.COSTAR_DISTANCE_SQL),
    "csv_scan": (jobs.csv_scan, feed_views.CSV_SCAN_SQL),
    "filter_regex": (jobs.filter_regex, feed_views.FILTER_REGEX_SQL),
    "filter_in_list": (jobs.filter_in_list, feed_views.FILTER_IN_LIST_SQL),
    "fill_null": (jobs.fill_null, feed_views.FILL_NULL_SQL),
    "top_one": (jobs.top_one, feed_views.TOP_ONE_SQL),
    "surrogate_keys": (jobs.surrogate_keys, feed_views.SURROGATE_KEYS_SQL),
    "lookup_join": (jobs.lookup_join, feed_views.LOOKUP_JOIN_SQL),
    "feed_duplicate_lines": (jobs.feed_duplicate_lines, feed_views.FEED_DUPLICATE_LINES_SQL),
    "split_explode": (jobs.split_explode, feed_views.SPLIT_EXPLODE_SQL),
    "split_list": (jobs.split_list, feed_views.SPLIT_LIST_SQL),
    "union_distinct": (jobs.union_distinct, feed_views.UNION_DISTINCT_SQL),
    "distinct_first_seen": (jobs.distinct_first_seen, feed_views.DISTINCT_FIRST_SEEN_SQL),
    "first_name": (jobs.first_name_of_cast, feed_views.FIRST_NAME_SQL),
    "last_name": (jobs.last_name_of_cast, feed_views.LAST_NAME_SQL),
    "invalid_durations": (jobs.invalid_durations, quality.INVALID_DURATIONS_SQL),
    "invalid_ratings": (jobs.invalid_ratings, quality.INVALID_RATINGS_SQL),
    "orphan_show_ids": (jobs.orphan_show_ids, quality.ORPHAN_SHOW_IDS_SQL),
    "orphan_actor_ids": (jobs.orphan_actor_ids, quality.ORPHAN_ACTOR_IDS_SQL),
    "orphan_genre_ids": (jobs.orphan_genre_ids, quality.ORPHAN_GENRE_IDS_SQL),
    "orphan_country_ids": (jobs.orphan_country_ids, quality.ORPHAN_COUNTRY_IDS_SQL),
    "missing_actors": (jobs.missing_actors, quality.MISSING_ACTORS_SQL),
    "missing_countries": (jobs.missing_countries, quality.MISSING_COUNTRIES_SQL),
    "missing_genres": (jobs.missing_genres, quality.MISSING_GENRES_SQL),
    "missing_titles": (jobs.missing_titles, quality.MISSING_TITLES_SQL),
    "missing_fact_keys": (jobs.missing_fact_keys, quality.MISSING_FACT_KEYS_SQL),
    "primary_key_violations": (jobs.primary_key_violations, quality.PRIMARY_KEY_VIOLATIONS_SQL),
    "length_violations": (jobs.length_violations, quality.LENGTH_VIOLATIONS_SQL),
    "invalid_data_report": (jobs.invalid_data_report, quality.INVALID_DATA_REPORT_SQL),
    "missing_data_report": (jobs.missing_data_report, quality.MISSING_DATA_REPORT_SQL),
    "quality_scorecard": (jobs.quality_scorecard, quality.QUALITY_SCORECARD_SQL),
    "genre_country_counts": (jobs.genre_country_counts, catalogue.GENRE_COUNTRY_COUNTS_SQL),
    "related_titles": (jobs.related_titles, catalogue.RELATED_TITLES_SQL),
    "actress_share": (jobs.actress_share, catalogue.ACTRESS_SHARE_SQL),
    "readable_catalogue": (jobs.readable_catalogue, catalogue.READABLE_CATALOGUE_SQL),
    "anti_join": (jobs.anti_join_actors, quality.ANTI_JOIN_SQL),
    "anti_join_not_in": (jobs.anti_join_not_in_actors, quality.ANTI_JOIN_NOT_IN_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, name, which):
    tables_dir = request.getfixturevalue(which)
    fn, sql = CASES[name]
    got = fn(spark, tables_dir).toPandas()
    want = duck(tables_dir).execute(sql).df()
    assert list(got.columns) == list(want.columns)
    assert bag(got) == bag(want)
