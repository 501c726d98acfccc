"""Views of the stored star for readers: names in place of ids, related titles and shares."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstar.operators.joins import pairs_within
from reelstar.sources.sinks import staged
from reelstar.sources.tables import STAR_SCHEMAS

GENRE_COUNTRY_COUNTS_SQL = """
SELECT c.listed_in_id, c.country_id, min(g.listed_in) AS listed_in, min(k.country) AS country,
       count(DISTINCT c.show_id) AS titles
FROM (SELECT DISTINCT listed_in_id, country_id, show_id FROM dw_credits WHERE show_id IS NOT NULL) c
LEFT JOIN dw_genres g USING (listed_in_id) LEFT JOIN dw_countries k USING (country_id)
GROUP BY c.listed_in_id, c.country_id
"""

READABLE_CATALOGUE_SQL = """
WITH named AS (
  SELECT show_id, 'genres' AS kind, listed_in AS name FROM dw_credits JOIN dw_genres USING (listed_in_id)
  UNION SELECT show_id, 'countries', country FROM dw_credits JOIN dw_countries USING (country_id)
  UNION SELECT show_id, 'actors', full_name FROM dw_credits JOIN dw_actors USING (actor_id)),
lists AS (
  SELECT show_id, list(name ORDER BY name) FILTER (kind = 'genres') AS genres,
         list(name ORDER BY name) FILTER (kind = 'countries') AS countries,
         list(name ORDER BY name) FILTER (kind = 'actors') AS actors
  FROM named WHERE name IS NOT NULL GROUP BY show_id)
SELECT t.*, coalesce(genres, []) AS genres, coalesce(countries, []) AS countries, coalesce(actors, []) AS actors
FROM dw_titles t LEFT JOIN lists USING (show_id)
"""

RELATED_TITLES_SQL = """
WITH credits AS (SELECT * FROM dw_credits WHERE show_id IN (SELECT show_id FROM dw_titles)),
casts AS (SELECT DISTINCT show_id, actor_id FROM credits WHERE actor_id IS NOT NULL),
kinds AS (SELECT DISTINCT show_id, listed_in_id FROM credits WHERE listed_in_id IS NOT NULL),
actors AS (SELECT a.show_id, b.show_id AS related_id, count(*) AS shared_actors
           FROM casts a JOIN casts b ON a.actor_id = b.actor_id AND a.show_id <> b.show_id GROUP BY ALL),
genres AS (SELECT a.show_id, b.show_id AS related_id, count(*) AS shared_genres
           FROM kinds a JOIN kinds b USING (listed_in_id) GROUP BY ALL),
placed AS (
  SELECT show_id, related_id, shared_actors, coalesce(shared_genres, 0) AS shared_genres,
         row_number() OVER (PARTITION BY show_id ORDER BY shared_actors DESC, coalesce(shared_genres, 0) DESC, related_id) AS place
  FROM actors LEFT JOIN genres USING (show_id, related_id))
SELECT show_id, place::INT AS place, related_id, shared_actors, shared_genres FROM placed WHERE place <= 5
"""

ACTRESS_SHARE_SQL = """
WITH kinds AS (
  SELECT actor_id, CASE WHEN bool_or(gender = 'female') AND NOT bool_or(gender = 'male') THEN 'female'
                        WHEN bool_or(gender = 'male') AND NOT bool_or(gender = 'female') THEN 'male' END AS kind
  FROM dw_actors WHERE gender IS NOT NULL GROUP BY actor_id)
SELECT listed_in_id, release_year, count(DISTINCT actor_id) FILTER (kind = 'female') AS females,
       count(DISTINCT actor_id) FILTER (kind = 'male') AS males,
       count(DISTINCT actor_id) FILTER (kind IS NULL) AS unlabelled,
       females / nullif(females + males, 0) AS female_share
FROM dw_credits JOIN (SELECT DISTINCT show_id, release_year FROM dw_titles) USING (show_id) LEFT JOIN kinds USING (actor_id)
WHERE actor_id IS NOT NULL GROUP BY listed_in_id, release_year
"""


def readable_catalogue(titles: DataFrame, credits: DataFrame, genres: DataFrame, countries: DataFrame,
                       actors: DataFrame) -> DataFrame:
    """Every stored title row with the sorted names of its ``genres``, ``countries`` and ``actors``.

    Each name stands once. Null names, null ids and ids without a member add none; a title without names has empty lists.
    """
    lists = {"genres": (genres, "listed_in_id", "listed_in"), "countries": (countries, "country_id", "country"),
             "actors": (actors, "actor_id", "full_name")}
    names = reduce(DataFrame.unionByName, (
        dim.select(F.lit(kind).alias("kind"), F.col(key).alias("id"), F.col(name).alias("name")).where("name IS NOT NULL")
        for kind, (dim, key, name) in lists.items()))
    # A credit row stands for each combination of a title's ids: repeats go before anything is looked up.
    ids = credits.where("show_id IS NOT NULL").select("show_id", F.inline(F.array(*(
        F.struct(F.lit(kind).alias("kind"), F.col(key).alias("id")) for kind, (_, key, _) in lists.items())))).distinct()
    named = (ids.join(names.distinct(), ["kind", "id"]).groupBy("show_id")
             .agg(*(F.sort_array(F.collect_set(F.when(F.col("kind") == kind, F.col("name")))).alias(kind) for kind in lists)))
    columns = [f.name for f in STAR_SCHEMAS["dw_titles"]]
    return titles.join(named, "show_id", "left").select(
        *columns, *(F.coalesce(kind, F.array().cast("array<string>")).alias(kind) for kind in lists))


def genre_country_counts(credits: DataFrame, genres: DataFrame, countries: DataFrame) -> DataFrame:
    """Distinct titles of each pair of genre and country id that occurs, with the first name of both.

    Null is an id of its own. Repeated rows and the fact's row for each actor don't count twice.
    """
    pairs = credits.where("show_id IS NOT NULL").select("listed_in_id", "country_id", "show_id").distinct()
    counts = pairs.groupBy("listed_in_id", "country_id").agg(F.count("*").alias("titles"))
    return (counts.join(genres.groupBy("listed_in_id").agg(F.min("listed_in").alias("listed_in")), "listed_in_id", "left")
            .join(countries.groupBy("country_id").agg(F.min("country").alias("country")), "country_id", "left")
            .select("listed_in_id", "country_id", "listed_in", "country", "titles"))


def related_titles(credits: DataFrame, titles: DataFrame, most: int = 5) -> DataFrame:
    """For each stored title the ``most`` others that share the most actors with it, then the most genres, then the smallest id.

    Only titles with an actor in common are compared. Genres are compared only where shared actors leave the places open.
    """
    stored = credits.join(titles.select("show_id"), "show_id", "left_semi")
    casts = stored.where("actor_id IS NOT NULL").select("actor_id", "show_id").distinct()
    shared = pairs_within(casts, "actor_id", "show_id", "low", "high").groupBy("low", "high").agg(
        F.count("*").alias("shared_actors"))
    both = shared.select("shared_actors", F.inline(F.array(*(
        F.struct(F.col(a).alias("show_id"), F.col(b).alias("related_id")) for a, b in (("low", "high"), ("high", "low"))))))
    own = Window.partitionBy("show_id")
    near = both.withColumn("_rank", F.rank().over(own.orderBy(F.desc("shared_actors")))).where(F.col("_rank") <= most)
    genres = staged(stored.groupBy("show_id").agg(F.collect_set("listed_in_id").alias("_genres")), "title-genres")
    others = genres.select(F.col("show_id").alias("related_id"), F.col("_genres").alias("_others"))
    counted = near.join(genres, "show_id").join(others, "related_id").withColumn(
        "shared_genres", F.size(F.array_intersect("_genres", "_others")).cast("long"))
    order = own.orderBy(F.desc("shared_actors"), F.desc("shared_genres"), "related_id")
    return counted.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most).select(
        "show_id", "place", "related_id", "shared_actors", "shared_genres")


def actress_share(credits: DataFrame, titles: DataFrame, actors: DataFrame) -> DataFrame:
    """Distinct ``females``, ``males`` and ``unlabelled`` actors of each genre and release year, and the share of the first.

    An actor id that is stored as both, or as neither, counts as unlabelled. Null is a genre and a year of its own.
    """
    female, male = (F.coalesce(F.bool_or(F.col("gender") == g), F.lit(False)) for g in ("female", "male"))
    labels = actors.groupBy("actor_id").agg(F.when(female & ~male, "females").when(male & ~female, "males").alias("_label"))
    years = titles.select("show_id", "release_year").distinct()
    cast = credits.where("actor_id IS NOT NULL").select("show_id", "listed_in_id", "actor_id").distinct()
    seen = cast.join(years, "show_id").select("listed_in_id", "release_year", "actor_id").distinct()
    label = F.coalesce("_label", F.lit("unlabelled"))
    counts = seen.join(labels, "actor_id", "left").groupBy("listed_in_id", "release_year").agg(
        *(F.count_if(label == name).alias(name) for name in ("females", "males", "unlabelled")))
    return counts.withColumn("female_share", F.try_divide("females", F.col("females") + F.col("males")))
