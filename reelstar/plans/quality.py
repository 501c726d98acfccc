"""Data-quality checks over a stored star.

Each check returns the offending rows. Reports stack checks; the scorecard
counts them. By default a null value is never reported as invalid or
orphaned (``nulls='skip'``); ``nulls='flag'`` reports it, as a row-by-row
script testing membership would.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstar.functions.rules import valid_duration, valid_rating
from reelstar.operators.joins import orphans
from reelstar.sources.tables import LENGTH_LIMITS, PRIMARY_KEYS


def _violations(df: DataFrame, key: str, column: str, valid, nulls: str) -> DataFrame:
    bad = ~valid(F.col(column))
    cond = F.coalesce(bad, F.lit(nulls == "flag"))
    return df.where(cond).select(key, column)


def invalid_durations(titles: DataFrame, nulls: str = "skip") -> DataFrame:
    """show_id and duration of titles whose duration is present but malformed."""
    return _violations(titles, "show_id", "duration", valid_duration, nulls)


def invalid_ratings(titles: DataFrame, nulls: str = "skip") -> DataFrame:
    """show_id and rating of titles whose rating is not one of the twelve codes."""
    return _violations(titles, "show_id", "rating", valid_rating, nulls)


def orphan_show_ids(credits: DataFrame, titles: DataFrame, nulls: str = "skip") -> DataFrame:
    return orphans(credits, "show_id", titles, nulls=nulls).select("id", "show_id")


def orphan_actor_ids(credits: DataFrame, actors: DataFrame, nulls: str = "skip") -> DataFrame:
    return orphans(credits, "actor_id", actors, nulls=nulls).select("id", "actor_id")


def orphan_genre_ids(credits: DataFrame, genres: DataFrame, nulls: str = "skip") -> DataFrame:
    return orphans(credits, "listed_in_id", genres, nulls=nulls).select("id", "listed_in_id")


def orphan_country_ids(credits: DataFrame, countries: DataFrame, nulls: str = "skip") -> DataFrame:
    return orphans(credits, "country_id", countries, nulls=nulls).select("id", "country_id")


def _any_null(cols: list[str]):
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def missing_actors(actors: DataFrame) -> DataFrame:
    """Actors with a null full, first or last name; '' is not missing."""
    return actors.where(_any_null(["full_name", "first_name", "last_name"])).select("actor_id", "full_name")


def missing_countries(countries: DataFrame) -> DataFrame:
    return countries.where(F.col("country").isNull()).select("country_id", "country")


def missing_genres(genres: DataFrame) -> DataFrame:
    return genres.where(F.col("listed_in").isNull()).select("listed_in_id", "listed_in")


def missing_titles(titles: DataFrame) -> DataFrame:
    """Titles missing a title, release year, rating, duration or added date."""
    cols = ["title", "release_year", "rating", "duration", "date_added"]
    return titles.where(_any_null(cols)).select("show_id", "title")


def missing_fact_keys(credits: DataFrame) -> DataFrame:
    """Credit rows with any null foreign key, all five columns."""
    cols = ["show_id", "actor_id", "listed_in_id", "country_id"]
    return credits.where(_any_null(cols)).select("id", *cols)


def primary_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """table_name, key_value and copies for every key held by two or more rows.

    Rows with a null key form one group that is reported whatever its size.
    Counting combines map-side, so a key held by a third of the rows costs no
    more than any other.
    """
    parts = []
    for name, df in tables.items():
        key = PRIMARY_KEYS[name]
        counted = df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("copies"))
        parts.append(counted.where((F.col("copies") > 1) | F.col("key_value").isNull())
                     .select(F.lit(name).alias("table_name"), F.col("key_value").cast("bigint"), "copies"))
    return reduce(DataFrame.unionByName, parts)


def length_violations(tables: dict[str, DataFrame], limits: dict | None = None) -> DataFrame:
    """table_name, column_name, key_value and length of every text value over
    its declared limit (Unicode characters). One pass per table."""
    limits = LENGTH_LIMITS if limits is None else limits
    parts = []
    for name, df in tables.items():
        cols = limits.get(name)
        if not cols:
            continue
        key = PRIMARY_KEYS[name]
        checks = F.array(*[F.struct(F.lit(c).alias("column_name"), F.length(F.col(c)).alias("length"),
                                    F.lit(n).alias("limit")) for c, n in cols.items()])
        exploded = df.select(F.col(key).alias("key_value"), F.explode(checks).alias("_c"))
        parts.append(exploded.where(F.col("_c.length") > F.col("_c.limit")).select(
            F.lit(name).alias("table_name"), F.col("_c.column_name").alias("column_name"),
            F.col("key_value").cast("bigint"), F.col("_c.length").cast("int").alias("length")))
    return reduce(DataFrame.unionByName, parts)


def _tag(df: DataFrame, check: str, row_id: str, bad: str | None = None) -> DataFrame:
    cols = [F.lit(check).alias("check"), F.col(row_id).cast("bigint").alias("row_id")]
    if bad is not None:
        cols.append(F.col(bad).cast("string").alias("bad_value"))
    return df.select(*cols)


def invalid_data_report(titles, credits, actors, genres, countries) -> DataFrame:
    """check, row_id and bad_value for every row the six invalid-value checks return."""
    parts = [
        _tag(invalid_durations(titles), "invalid_durations", "show_id", "duration"),
        _tag(invalid_ratings(titles), "invalid_ratings", "show_id", "rating"),
        _tag(orphan_show_ids(credits, titles), "orphan_show_ids", "id", "show_id"),
        _tag(orphan_actor_ids(credits, actors), "orphan_actor_ids", "id", "actor_id"),
        _tag(orphan_genre_ids(credits, genres), "orphan_genre_ids", "id", "listed_in_id"),
        _tag(orphan_country_ids(credits, countries), "orphan_country_ids", "id", "country_id"),
    ]
    return reduce(DataFrame.unionByName, parts)


def missing_data_report(titles, credits, actors, genres, countries) -> DataFrame:
    """check and row_id for every row the five missing-value checks return."""
    parts = [
        _tag(missing_actors(actors), "missing_actors", "actor_id"),
        _tag(missing_countries(countries), "missing_countries", "country_id"),
        _tag(missing_genres(genres), "missing_genres", "listed_in_id"),
        _tag(missing_titles(titles), "missing_titles", "show_id"),
        _tag(missing_fact_keys(credits), "missing_fact_keys", "id"),
    ]
    return reduce(DataFrame.unionByName, parts)


def quality_scorecard(titles, credits, actors, genres, countries) -> DataFrame:
    """check and rows for each of the thirteen checks, zero counts included."""
    tables = {"dw_titles": titles, "dw_actors": actors, "dw_genres": genres,
              "dw_countries": countries, "dw_credits": credits}
    checks = {
        "invalid_durations": invalid_durations(titles),
        "invalid_ratings": invalid_ratings(titles),
        "orphan_show_ids": orphan_show_ids(credits, titles),
        "orphan_actor_ids": orphan_actor_ids(credits, actors),
        "orphan_genre_ids": orphan_genre_ids(credits, genres),
        "orphan_country_ids": orphan_country_ids(credits, countries),
        "missing_actors": missing_actors(actors),
        "missing_countries": missing_countries(countries),
        "missing_genres": missing_genres(genres),
        "missing_titles": missing_titles(titles),
        "missing_fact_keys": missing_fact_keys(credits),
        "primary_key_violations": primary_key_violations(tables),
        "length_violations": length_violations(tables),
    }
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("check"), "rows")
             for name, df in checks.items()]
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- the same results in SQL

INVALID_DURATIONS_SQL = """
SELECT show_id, duration FROM dw_titles
WHERE duration IS NOT NULL AND NOT regexp_full_match(duration, '[0-9]+( min| Seasons?)?')
"""

INVALID_RATINGS_SQL = """
SELECT show_id, rating FROM dw_titles WHERE rating IS NOT NULL AND rating NOT IN
  ('TV-Y', 'TV-Y7', 'TV-G', 'TV-PG', 'TV-14', 'TV-MA', 'G', 'PG', 'PG-13', 'R', 'NC-17', 'UR')
"""

ORPHAN_SHOW_IDS_SQL = """
SELECT id, show_id FROM dw_credits c WHERE show_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dw_titles t WHERE t.show_id = c.show_id)
"""

ORPHAN_ACTOR_IDS_SQL = """
SELECT id, actor_id FROM dw_credits c WHERE actor_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dw_actors a WHERE a.actor_id = c.actor_id)
"""

ORPHAN_GENRE_IDS_SQL = """
SELECT id, listed_in_id FROM dw_credits c WHERE listed_in_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dw_genres g WHERE g.listed_in_id = c.listed_in_id)
"""

ORPHAN_COUNTRY_IDS_SQL = """
SELECT id, country_id FROM dw_credits c WHERE country_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dw_countries k WHERE k.country_id = c.country_id)
"""

MISSING_ACTORS_SQL = """
SELECT actor_id, full_name FROM dw_actors
WHERE full_name IS NULL OR first_name IS NULL OR last_name IS NULL
"""

MISSING_COUNTRIES_SQL = "SELECT country_id, country FROM dw_countries WHERE country IS NULL"

MISSING_GENRES_SQL = "SELECT listed_in_id, listed_in FROM dw_genres WHERE listed_in IS NULL"

MISSING_TITLES_SQL = """
SELECT show_id, title FROM dw_titles WHERE title IS NULL OR release_year IS NULL
  OR rating IS NULL OR duration IS NULL OR date_added IS NULL
"""

MISSING_FACT_KEYS_SQL = """
SELECT id, show_id, actor_id, listed_in_id, country_id FROM dw_credits
WHERE show_id IS NULL OR actor_id IS NULL OR listed_in_id IS NULL OR country_id IS NULL
"""

PRIMARY_KEY_VIOLATIONS_SQL = """
SELECT 'dw_titles' AS table_name, show_id AS key_value, count(*) AS copies FROM dw_titles
  GROUP BY show_id HAVING count(*) > 1 OR show_id IS NULL
UNION ALL SELECT 'dw_actors', actor_id, count(*) FROM dw_actors
  GROUP BY actor_id HAVING count(*) > 1 OR actor_id IS NULL
UNION ALL SELECT 'dw_genres', listed_in_id, count(*) FROM dw_genres
  GROUP BY listed_in_id HAVING count(*) > 1 OR listed_in_id IS NULL
UNION ALL SELECT 'dw_countries', country_id, count(*) FROM dw_countries
  GROUP BY country_id HAVING count(*) > 1 OR country_id IS NULL
UNION ALL SELECT 'dw_credits', id, count(*) FROM dw_credits
  GROUP BY id HAVING count(*) > 1 OR id IS NULL
"""


def _length_sql() -> str:
    parts = []
    for table, cols in LENGTH_LIMITS.items():
        key = PRIMARY_KEYS[table]
        for col, limit in cols.items():
            parts.append(
                f"SELECT '{table}' AS table_name, '{col}' AS column_name, {key} AS key_value, "
                f"CAST(length({col}) AS INTEGER) AS length FROM {table} WHERE length({col}) > {limit}")
    return "\nUNION ALL ".join(parts)


LENGTH_VIOLATIONS_SQL = _length_sql()

INVALID_DATA_REPORT_SQL = f"""
SELECT 'invalid_durations' AS "check", show_id AS row_id, duration AS bad_value FROM ({INVALID_DURATIONS_SQL}) a
UNION ALL SELECT 'invalid_ratings', show_id, rating FROM ({INVALID_RATINGS_SQL}) b
UNION ALL SELECT 'orphan_show_ids', id, CAST(show_id AS VARCHAR) FROM ({ORPHAN_SHOW_IDS_SQL}) c
UNION ALL SELECT 'orphan_actor_ids', id, CAST(actor_id AS VARCHAR) FROM ({ORPHAN_ACTOR_IDS_SQL}) d
UNION ALL SELECT 'orphan_genre_ids', id, CAST(listed_in_id AS VARCHAR) FROM ({ORPHAN_GENRE_IDS_SQL}) e
UNION ALL SELECT 'orphan_country_ids', id, CAST(country_id AS VARCHAR) FROM ({ORPHAN_COUNTRY_IDS_SQL}) f
"""

MISSING_DATA_REPORT_SQL = f"""
SELECT 'missing_actors' AS "check", actor_id AS row_id FROM ({MISSING_ACTORS_SQL}) a
UNION ALL SELECT 'missing_countries', country_id FROM ({MISSING_COUNTRIES_SQL}) b
UNION ALL SELECT 'missing_genres', listed_in_id FROM ({MISSING_GENRES_SQL}) c
UNION ALL SELECT 'missing_titles', show_id FROM ({MISSING_TITLES_SQL}) d
UNION ALL SELECT 'missing_fact_keys', id FROM ({MISSING_FACT_KEYS_SQL}) e
"""

_CHECK_SQL = {
    "invalid_durations": INVALID_DURATIONS_SQL, "invalid_ratings": INVALID_RATINGS_SQL,
    "orphan_show_ids": ORPHAN_SHOW_IDS_SQL, "orphan_actor_ids": ORPHAN_ACTOR_IDS_SQL,
    "orphan_genre_ids": ORPHAN_GENRE_IDS_SQL, "orphan_country_ids": ORPHAN_COUNTRY_IDS_SQL,
    "missing_actors": MISSING_ACTORS_SQL, "missing_countries": MISSING_COUNTRIES_SQL,
    "missing_genres": MISSING_GENRES_SQL, "missing_titles": MISSING_TITLES_SQL,
    "missing_fact_keys": MISSING_FACT_KEYS_SQL, "primary_key_violations": PRIMARY_KEY_VIOLATIONS_SQL,
    "length_violations": LENGTH_VIOLATIONS_SQL,
}

QUALITY_SCORECARD_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS \"check\", count(*) AS rows FROM ({sql}) q{i}"
    for i, (name, sql) in enumerate(_CHECK_SQL.items()))

ANTI_JOIN_SQL = """
SELECT actor_id, full_name FROM dw_actors a
WHERE NOT EXISTS (SELECT 1 FROM dw_credits c WHERE c.actor_id = a.actor_id)
"""

ANTI_JOIN_NOT_IN_SQL = """
SELECT actor_id, full_name FROM dw_actors WHERE actor_id NOT IN (SELECT actor_id FROM dw_credits)
"""
