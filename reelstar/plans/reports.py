"""Business questions and the single-table building blocks they use.

Every function maps stored tables to a DataFrame. Where a question depends on
how nulls are grouped, the default follows the stored-query form (a null
group counts and sorts last) and a flag gives the script form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstar.functions.dates import month_of, year_gap
from reelstar.operators.aggregates import count_rows, global_rank, group_size_filter, top_one
from reelstar.operators.windows import lag_previous, percent_change

# ---------------------------------------------------------------- projections


def project_columns(titles: DataFrame) -> DataFrame:
    """show_id, title, kind (the type), year_added and has_director."""
    return titles.select("show_id", "title", F.col("type").alias("kind"),
                         F.year("date_added").cast("int").alias("year_added"),
                         F.col("director").isNotNull().alias("has_director"))


def filter_compare(titles: DataFrame) -> DataFrame:
    """TV shows not rated TV-MA, exact text; a null type or rating fails."""
    return (titles.where((F.col("type") == "TV Show") & (F.col("rating") != "TV-MA"))
            .select("show_id", "type", "rating"))


def filter_nulls(titles: DataFrame) -> DataFrame:
    """Titles whose added date and release year are both present."""
    return (titles.where(F.col("date_added").isNotNull() & F.col("release_year").isNotNull())
            .select("show_id", "title", "date_added", "release_year"))


def year_gaps(titles: DataFrame) -> DataFrame:
    """show_id and time_interval: year added minus release year (may be negative)."""
    return titles.select("show_id", year_gap(F.col("date_added"), F.col("release_year")).alias("time_interval"))


def added_months(titles: DataFrame) -> DataFrame:
    """show_id and month (1 to 12) of date_added."""
    return titles.select("show_id", month_of(F.col("date_added")).alias("month"))


def sort_rows(titles: DataFrame) -> DataFrame:
    """ord, show_id, release_year, title: newest release first, nulls last."""
    order = [F.desc_nulls_last("release_year"), F.asc("show_id"), F.asc_nulls_last("title")]
    ranked = global_rank(titles.select("show_id", "release_year", "title"), order, "ord")
    return ranked.select("ord", "show_id", "release_year", "title")


# ---------------------------------------------------------------- aggregates


def group_count(titles: DataFrame) -> DataFrame:
    """Stored rows per exact type; null is a group."""
    return count_rows(titles, F.col("type"), "titles")


def _movies_with_gap(titles: DataFrame) -> DataFrame:
    return (titles.where((F.col("type") == "Movie") & F.col("date_added").isNotNull()
                         & F.col("release_year").isNotNull())
            .withColumn("time_interval", year_gap(F.col("date_added"), F.col("release_year"))))


def group_max(titles: DataFrame) -> DataFrame:
    """Largest release-to-added gap per (show_id, title) of movies."""
    return (_movies_with_gap(titles).groupBy("show_id", "title")
            .agg(F.max("time_interval").cast("int").alias("time_interval")))


def longest_release_gap(titles: DataFrame) -> DataFrame:
    """The movie with the largest gap; ties to the smallest show_id, then title."""
    return top_one(_movies_with_gap(titles).select("show_id", "title", "time_interval"),
                   F.desc("time_interval"), F.asc("show_id"), F.asc_nulls_last("title"))


def month_counts(titles: DataFrame, drop_nulls: bool = False) -> DataFrame:
    rows = titles.where(F.col("date_added").isNotNull()) if drop_nulls else titles
    return count_rows(rows, month_of(F.col("date_added")).alias("month"), "num_releases")


def busiest_month(titles: DataFrame, drop_nulls: bool = False) -> DataFrame:
    """Month with the most titles added; the null group counts unless dropped."""
    return top_one(month_counts(titles, drop_nulls), F.desc("num_releases"), F.asc_nulls_last("month"))


def mode_month(titles: DataFrame) -> DataFrame:
    """The most frequent month of non-null added dates; ties to the smallest."""
    return busiest_month(titles, drop_nulls=True)


def distinct_name_pairs(actors: DataFrame) -> DataFrame:
    """Distinct (first_name, last_name) pairs; nulls compare equal."""
    return actors.select("first_name", "last_name").distinct()


def repeated_full_names(actors: DataFrame) -> DataFrame:
    """Actor rows whose non-null full name occurs on two or more rows."""
    return group_size_filter(actors, "full_name").select(*actors.columns)


def first_match(actors: DataFrame, first: str, last: str) -> DataFrame:
    """Smallest actor_id with exactly these names; no row when there is none."""
    hits = actors.where((F.col("first_name") == first) & (F.col("last_name") == last))
    return hits.agg(F.min("actor_id").alias("actor_id")).where(F.col("actor_id").isNotNull())


def top_first_name(actors: DataFrame) -> DataFrame:
    """Most common first name over actor rows; null can win and sorts last on ties."""
    counts = count_rows(actors, F.col("first_name"), "frequency")
    return top_one(counts, F.desc("frequency"), F.asc_nulls_last("first_name"))


# ---------------------------------------------------------------- series


def year_counts(titles: DataFrame, kind: str, name: str, drop_nulls: bool = False) -> DataFrame:
    rows = titles.where(F.col("type") == kind)
    if drop_nulls:
        rows = rows.where(F.col("release_year").isNotNull())
    return count_rows(rows, F.col("release_year").alias("year"), name)


def lag_previous_tv(titles: DataFrame) -> DataFrame:
    """year, num_tv_shows and prev_shows, the previous row's count."""
    series = year_counts(titles, "TV Show", "num_tv_shows")
    return lag_previous(series, "year", "num_tv_shows", "prev_shows").select(
        "year", "num_tv_shows", "prev_shows")


def tv_growth_series(titles: DataFrame, integer: bool = True, drop_nulls: bool = False) -> DataFrame:
    """year, num_tv_shows and percent_increase over the previous row."""
    series = year_counts(titles, "TV Show", "num_tv_shows", drop_nulls)
    return percent_change(series, "year", "num_tv_shows", "percent_increase", integer).select(
        "year", "num_tv_shows", "percent_increase")


def movie_growth_series(titles: DataFrame) -> DataFrame:
    """year, movies and percent_change in integer arithmetic."""
    series = year_counts(titles, "Movie", "movies")
    return percent_change(series, "year", "movies", "percent_change").select("year", "movies", "percent_change")


def top_tv_growth_year(titles: DataFrame, integer: bool = True, drop_nulls: bool = False) -> DataFrame:
    """The release year with the largest percentage rise in TV-show count."""
    series = tv_growth_series(titles, integer, drop_nulls)
    return top_one(series.select("year", "percent_increase"),
                   F.desc("percent_increase"), F.asc_nulls_last("year"))


# ---------------------------------------------------------------- the same results in SQL

MODE_MONTH_SQL = """
SELECT CAST(month(date_added) AS INTEGER) AS month, count(*) AS num_releases
FROM dw_titles WHERE date_added IS NOT NULL
GROUP BY 1 ORDER BY num_releases DESC, month ASC LIMIT 1
"""

BUSIEST_MONTH_SQL = """
SELECT CAST(month(date_added) AS INTEGER) AS month, count(*) AS num_releases
FROM dw_titles GROUP BY 1 ORDER BY num_releases DESC, month ASC NULLS LAST LIMIT 1
"""

TOP_FIRST_NAME_SQL = """
SELECT first_name, count(*) AS frequency FROM dw_actors
GROUP BY first_name ORDER BY frequency DESC, first_name ASC NULLS LAST LIMIT 1
"""

LONGEST_RELEASE_GAP_SQL = """
SELECT show_id, title, CAST(year(date_added) - release_year AS INTEGER) AS time_interval
FROM dw_titles
WHERE type = 'Movie' AND date_added IS NOT NULL AND release_year IS NOT NULL
ORDER BY time_interval DESC, show_id ASC, title ASC NULLS LAST LIMIT 1
"""

TV_YEAR_COUNTS_SQL = """
SELECT release_year AS year, count(*) AS n FROM dw_titles WHERE type = 'TV Show' GROUP BY 1
"""

LAG_PREVIOUS_SQL = f"""
WITH s AS ({TV_YEAR_COUNTS_SQL})
SELECT year, n AS num_tv_shows,
       coalesce(lag(n) OVER (ORDER BY year ASC NULLS LAST), n) AS prev_shows
FROM s
"""

PERCENT_CHANGE_SERIES_SQL = f"""
WITH s AS ({LAG_PREVIOUS_SQL})
SELECT year, num_tv_shows,
       CAST(trunc(100 * (num_tv_shows - prev_shows) / prev_shows::DOUBLE) AS BIGINT) AS percent_increase
FROM s
"""

TOP_TV_GROWTH_YEAR_SQL = f"""
SELECT year, percent_increase FROM ({PERCENT_CHANGE_SERIES_SQL}) t
ORDER BY percent_increase DESC, year ASC NULLS LAST LIMIT 1
"""

INTEGER_PERCENT_SQL = """
WITH s AS (SELECT release_year AS year, count(*) AS movies FROM dw_titles WHERE type = 'Movie' GROUP BY 1),
p AS (SELECT year, movies, coalesce(lag(movies) OVER (ORDER BY year ASC NULLS LAST), movies) AS prev FROM s)
SELECT year, movies, CAST(trunc(100 * (movies - prev) / prev::DOUBLE) AS BIGINT) AS percent_change FROM p
"""

REAL_PERCENT_SQL = """
WITH s AS (SELECT release_year AS year, count(*) AS n FROM dw_titles
           WHERE type = 'TV Show' AND release_year IS NOT NULL GROUP BY 1),
p AS (SELECT year, n, coalesce(lag(n) OVER (ORDER BY year), n) AS prev FROM s)
SELECT year, n AS num_tv_shows, round_even(100.0 * (n - prev) / prev, 2) AS percent_increase FROM p
"""

GROUP_COUNT_SQL = "SELECT type, count(*) AS titles FROM dw_titles GROUP BY type"

GROUP_MAX_SQL = """
SELECT show_id, title, CAST(max(year(date_added) - release_year) AS INTEGER) AS time_interval
FROM dw_titles WHERE type = 'Movie' AND date_added IS NOT NULL AND release_year IS NOT NULL
GROUP BY show_id, title
"""

SORT_ROWS_SQL = """
SELECT row_number() OVER (ORDER BY release_year DESC NULLS LAST, show_id ASC, title ASC NULLS LAST) AS ord,
       show_id, release_year, title
FROM dw_titles
"""

PROJECT_COLUMNS_SQL = """
SELECT show_id, title, type AS kind, CAST(year(date_added) AS INTEGER) AS year_added,
       director IS NOT NULL AS has_director FROM dw_titles
"""

FILTER_COMPARE_SQL = """
SELECT show_id, type, rating FROM dw_titles WHERE type = 'TV Show' AND rating <> 'TV-MA'
"""

FILTER_NULLS_SQL = """
SELECT show_id, title, date_added, release_year FROM dw_titles
WHERE date_added IS NOT NULL AND release_year IS NOT NULL
"""

YEAR_GAP_SQL = """
SELECT show_id, CAST(year(date_added) - release_year AS INTEGER) AS time_interval FROM dw_titles
"""

EXTRACT_MONTH_SQL = "SELECT show_id, CAST(month(date_added) AS INTEGER) AS month FROM dw_titles"

DISTINCT_ROWS_SQL = "SELECT DISTINCT first_name, last_name FROM dw_actors"

GROUP_SIZE_FILTER_SQL = """
SELECT a.* FROM dw_actors a
WHERE a.full_name IN (SELECT full_name FROM dw_actors WHERE full_name IS NOT NULL
                      GROUP BY full_name HAVING count(*) > 1)
"""

FIRST_MATCH_SQL = """
SELECT min(actor_id) AS actor_id FROM dw_actors
WHERE first_name = 'Marisol' AND last_name = 'Venkaro' HAVING min(actor_id) IS NOT NULL
"""

TABLE_SCAN_SQL = "SELECT * FROM dw_titles"
