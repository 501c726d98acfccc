"""Line-level views of the raw catalogue feed: scans, filters and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstar.functions.dates import parse_date
from reelstar.functions.rules import valid_duration, valid_rating
from reelstar.functions.text import fill_null, first_name, fold_ascii, last_name, request_key, split_list
from reelstar.operators.aggregates import top_one
from reelstar.operators.explode import explode_list
from reelstar.plans.star import cast_names, split_field, title_links
from reelstar.sources.feed import CATALOG_FIELDS, NA_TOKENS


def invalid_feed_durations(scanned: DataFrame) -> DataFrame:
    """row_pos and duration of lines whose duration is present but malformed."""
    return scanned.where(~valid_duration(F.col("duration"))).select("row_pos", "duration")


def invalid_feed_ratings(scanned: DataFrame) -> DataFrame:
    """row_pos and rating of lines whose rating is present but not a valid code."""
    return scanned.where(~valid_rating(F.col("rating"))).select("row_pos", "rating")


def longest_description(scanned: DataFrame) -> DataFrame:
    """row_pos and chars of the line with the longest description."""
    d = scanned.where(F.col("description").isNotNull()).select(
        "row_pos", F.length("description").cast("int").alias("chars"))
    return top_one(d, F.desc("chars"), F.asc("row_pos"))


def cast_or_empty(scanned: DataFrame) -> DataFrame:
    return scanned.select("row_pos", fill_null(F.col("cast")).alias("cast"))


def country_items(scanned: DataFrame) -> DataFrame:
    """row_pos, pos and country per item of the country list."""
    return explode_list(scanned, split_list(F.col("country")), "pos", "country", ["row_pos"])


def genre_lists(scanned: DataFrame) -> DataFrame:
    return scanned.select("row_pos", split_list(F.col("listed_in")).alias("genres"))


def added_dates(scanned: DataFrame) -> DataFrame:
    return scanned.select("row_pos", parse_date(F.col("date_added")).alias("date_added"))


def title_lookup(scanned: DataFrame) -> DataFrame:
    return title_links(scanned)


def all_country_names(stored_countries: DataFrame, scanned: DataFrame) -> DataFrame:
    """Every distinct country name in the stored dimension or the feed; null once."""
    feed = split_field(scanned, "country", "pos", "country").select("country")
    return stored_countries.select("country").unionByName(feed).distinct()


def duplicate_lines(scanned: DataFrame, broadcast_max_rows: int | None = None) -> DataFrame:
    """row_pos and first_row_pos for lines repeating an earlier line in every field.

    Lines are identified by a SHA-256 digest of their eleven fields (nulls
    encoded distinctly), so only (row_pos, digest) is shuffled, never the
    text; a group of copies holding a third of the feed is combined map-side.
    """
    digest = F.sha2(F.to_json(F.array(*[F.col(c) for c in CATALOG_FIELDS])), 256)
    keyed = scanned.select("row_pos", digest.alias("_d"))
    groups = (keyed.groupBy("_d").agg(F.min("row_pos").alias("first_row_pos"), F.count(F.lit(1)).alias("_n"))
              .where(F.col("_n") > 1).select("_d", "first_row_pos"))
    return (keyed.join(groups, "_d").where(F.col("row_pos") > F.col("first_row_pos"))
            .select("row_pos", "first_row_pos"))


def name_parts(scanned: DataFrame) -> DataFrame:
    """full_name with first_name, last_name, folded and request_key per distinct cast item."""
    names = cast_names(scanned)
    return names.select("full_name", first_name(F.col("full_name")).alias("first_name"),
                        last_name(F.col("full_name")).alias("last_name"),
                        fold_ascii(F.col("full_name")).alias("folded"),
                        request_key(F.col("full_name")).alias("request_key"))


# ---------------------------------------------------------------- the same results in SQL

def _scan_sql(col: str) -> str:
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)
    return f'CASE WHEN "{col}" IN ({tokens}) THEN NULL ELSE "{col}" END AS "{col}"'


CSV_SCAN_SQL = "SELECT row_pos, " + ", ".join(_scan_sql(c) for c in CATALOG_FIELDS) + " FROM title_feed"

FILTER_REGEX_SQL = f"""
SELECT row_pos, duration FROM ({CSV_SCAN_SQL}) f
WHERE duration IS NOT NULL AND NOT regexp_full_match(duration, '[0-9]+( min| Seasons?)?')
"""

FILTER_IN_LIST_SQL = f"""
SELECT row_pos, rating FROM ({CSV_SCAN_SQL}) f
WHERE rating IS NOT NULL AND rating NOT IN
  ('TV-Y', 'TV-Y7', 'TV-G', 'TV-PG', 'TV-14', 'TV-MA', 'G', 'PG', 'PG-13', 'R', 'NC-17', 'UR')
"""

FILL_NULL_SQL = f'SELECT row_pos, coalesce("cast", \'\') AS "cast" FROM ({CSV_SCAN_SQL}) f'

TOP_ONE_SQL = f"""
SELECT row_pos, CAST(length(description) AS INTEGER) AS chars FROM ({CSV_SCAN_SQL}) f
WHERE description IS NOT NULL ORDER BY chars DESC, row_pos ASC LIMIT 1
"""

SURROGATE_KEYS_SQL = "SELECT row_pos, row_number() OVER (ORDER BY row_pos) - 1 AS show_id FROM title_feed"

LOOKUP_JOIN_SQL = f"""
WITH f AS ({CSV_SCAN_SQL}),
k AS (SELECT row_pos, title, row_number() OVER (ORDER BY row_pos) - 1 AS show_id FROM f),
l AS (SELECT title, max(show_id) AS sid FROM k WHERE title IS NOT NULL GROUP BY title)
SELECT k.row_pos, l.sid AS show_id_by_title FROM k LEFT JOIN l ON k.title = l.title
"""

FEED_DUPLICATE_LINES_SQL = f"""
WITH f AS ({CSV_SCAN_SQL}),
g AS (SELECT row_pos, min(row_pos) OVER (PARTITION BY title, type, director, "cast", country,
        date_added, release_year, rating, duration, listed_in, description) AS first_row_pos FROM f)
SELECT row_pos, first_row_pos FROM g WHERE row_pos > first_row_pos
"""

SPLIT_EXPLODE_SQL = f"""
WITH f AS ({CSV_SCAN_SQL}),
l AS (SELECT row_pos, coalesce(string_split(country, ', '), [NULL]) AS items FROM f)
SELECT row_pos, CAST(i - 1 AS INTEGER) AS pos, items[i] AS country
FROM l, range(1, len(items) + 1) r(i)
"""

SPLIT_LIST_SQL = f"""
SELECT row_pos, string_split(listed_in, ', ') AS genres FROM ({CSV_SCAN_SQL}) f
"""

UNION_DISTINCT_SQL = f"""
WITH f AS ({CSV_SCAN_SQL}),
l AS (SELECT coalesce(string_split(country, ', '), [NULL]) AS items FROM f)
SELECT country FROM dw_countries
UNION
SELECT unnest(items) AS country FROM l
"""

DISTINCT_FIRST_SEEN_SQL = f"""
WITH f AS ({CSV_SCAN_SQL}),
l AS (SELECT row_pos, coalesce(string_split(listed_in, ', '), [NULL]) AS items FROM f),
e AS (SELECT row_pos, CAST(i - 1 AS INTEGER) AS pos, items[i] AS listed_in FROM l, range(1, len(items) + 1) r(i))
SELECT listed_in, arg_min(row_pos, (row_pos, pos)) AS first_row_pos, arg_min(pos, (row_pos, pos)) AS first_pos
FROM e GROUP BY listed_in
"""

FIRST_NAME_SQL = f"""
WITH f AS ({CSV_SCAN_SQL}),
l AS (SELECT coalesce(string_split(coalesce("cast", ''), ', '), ['']) AS items FROM f),
n AS (SELECT DISTINCT unnest(items) AS full_name FROM l)
SELECT full_name, split_part(full_name, ' ', 1) AS first_name FROM n
"""

LAST_NAME_SQL = f"""
WITH f AS ({CSV_SCAN_SQL}),
l AS (SELECT string_split(coalesce("cast", ''), ', ') AS items FROM f),
n AS (SELECT DISTINCT unnest(items) AS full_name FROM l)
SELECT full_name,
       CASE WHEN strpos(full_name, ' ') > 0
            THEN replace(substr(full_name, strpos(full_name, ' ') + 1), ' ', '') ELSE '' END AS last_name
FROM n
"""


# ---------------------------------------------------------------- feed monitoring

# Lines whose added date lies this many days or more before landing are late.
LATE_AFTER_DAYS = 45


def title_relinks(scanned: DataFrame) -> DataFrame:
    """row_pos, show_id, linked_show_id and title of lines whose credits the
    title lookup sends to another line (a later line with the same title).

    This sizes the cost of linking facts by title text: every such line's
    credits are counted under another title's id.
    """
    from reelstar.plans.star import numbered_titles
    ids = numbered_titles(scanned)
    return (ids.where(F.col("show_id_by_title").isNotNull() & (F.col("show_id_by_title") != F.col("show_id")))
            .select("row_pos", "show_id", F.col("show_id_by_title").alias("linked_show_id"), "title"))


def late_lines_per_file(scanned: DataFrame, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """source_file, lines, dated_lines, late_lines and late_share per delivered file.

    A line is late when its parsed added date lies ``days`` or more days before
    the day it landed; undated lines are not judged. Needs ``source_file`` and
    ``ingested_at`` kept on the scanned feed.
    """
    d = parse_date(F.col("date_added"))
    lag = F.datediff(F.to_date(F.col("ingested_at")), d)
    counted = scanned.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(d).alias("dated_lines"),
        F.sum(F.when(lag >= days, 1).otherwise(0)).cast("bigint").alias("late_lines"))
    share = F.when(F.col("dated_lines") > 0, F.col("late_lines") / F.col("dated_lines"))
    return counted.select("source_file", "lines", "dated_lines", "late_lines", F.round(share, 4).alias("late_share"))


def feed_field_profile(raw: DataFrame) -> DataFrame:
    """field, lines, missing, tokens and distinct_estimate per catalogue field.

    ``raw`` is the feed before scanning. ``missing`` counts nulls after the
    missing-value tokens are read as null; ``tokens`` counts the values that
    were such tokens. One pass: the fields are unpivoted into (field, value)
    rows and aggregated per field with map-side combining.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).cast("string").alias("value"))
                      for c in CATALOG_FIELDS])
    long = raw.select(F.explode(pairs).alias("_p")).select("_p.field", "_p.value")
    is_token = F.col("value").isin(NA_TOKENS)
    return long.groupBy("field").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(F.col("value").isNull() | is_token, 1).otherwise(0)).cast("bigint").alias("missing"),
        F.sum(F.when(is_token, 1).otherwise(0)).cast("bigint").alias("tokens"),
        F.approx_count_distinct(F.when(~is_token, F.col("value")), 0.01).cast("double").alias("distinct_estimate"))


TITLE_RELINKS_SQL = f"""
WITH f AS ({CSV_SCAN_SQL}),
k AS (SELECT row_pos, title, row_number() OVER (ORDER BY row_pos) - 1 AS show_id FROM f),
l AS (SELECT title, max(show_id) AS sid FROM k WHERE title IS NOT NULL GROUP BY title)
SELECT k.row_pos, k.show_id, l.sid AS linked_show_id, k.title FROM k JOIN l ON k.title = l.title
WHERE l.sid <> k.show_id
"""
