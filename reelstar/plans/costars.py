"""Co-star questions over the stored credit fact.

A credit row repeats once per genre and country of its title, so title-level
questions first reduce the fact to distinct (show_id, actor_id) pairs. The
anchor's titles are found with a semi join rather than a scan per fact row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstar.operators.aggregates import count_distinct_having
from reelstar.operators.graph import bfs_hops, connected_components
from reelstar.operators.joins import pairs_within

# The anchor actor of the co-star questions.
ANCHOR_FIRST, ANCHOR_LAST = "Marisol", "Venkaro"


def title_actor_pairs(credits: DataFrame) -> DataFrame:
    """Distinct (show_id, actor_id) pairs with both non-null."""
    return (credits.where(F.col("show_id").isNotNull() & F.col("actor_id").isNotNull())
            .select("show_id", "actor_id").distinct())


def anchor_ids(actors: DataFrame, first: str = ANCHOR_FIRST, last: str = ANCHOR_LAST) -> DataFrame:
    return (actors.where((F.col("first_name") == first) & (F.col("last_name") == last))
            .select("actor_id").distinct())


def anchor_titles(credits: DataFrame, ids: DataFrame) -> DataFrame:
    """Distinct non-null show_id of the credits of the given actor ids."""
    return (credits.where(F.col("show_id").isNotNull()).join(ids, "actor_id", "left_semi")
            .select("show_id").distinct())


def inner_join_names(credits: DataFrame, actors: DataFrame) -> DataFrame:
    """Credit rows with the names and labels of every actor row of the same id."""
    a = actors.select("actor_id", "full_name", "gender").where(F.col("actor_id").isNotNull())
    return credits.join(a, "actor_id", "inner").select("id", "show_id", "actor_id", "full_name", "gender")


def shared_title_pairs(credits: DataFrame) -> DataFrame:
    """show_id, actor_a < actor_b for every pair of actors credited on a title."""
    return pairs_within(title_actor_pairs(credits), "show_id", "actor_id", "actor_a", "actor_b")


def costar_pair_counts(credits: DataFrame, min_shared: int = 2) -> DataFrame:
    """actor_a < actor_b and shared_titles for pairs sharing ``min_shared`` or more titles.

    Actors with fewer than ``min_shared`` titles can be in no such pair, so
    they are removed before any pair is formed.
    """
    p = title_actor_pairs(credits)
    busy = count_distinct_having(p, "actor_id", "show_id", "_n", more_than=min_shared - 1).select("actor_id")
    p = p.join(busy, "actor_id", "left_semi")
    pairs = pairs_within(p, "show_id", "actor_id", "actor_a", "actor_b")
    return (pairs.groupBy("actor_a", "actor_b").agg(F.count(F.lit(1)).alias("shared_titles"))
            .where(F.col("shared_titles") >= min_shared))


def credits_of_anchor_titles(credits: DataFrame, actors: DataFrame) -> DataFrame:
    """Every credit row of the titles the anchor appears in, as stored."""
    return credits.join(anchor_titles(credits, anchor_ids(actors)), "show_id", "left_semi") \
        .select("id", "show_id", "actor_id", "listed_in_id", "country_id")


def frequent_costars(credits: DataFrame, actors: DataFrame, label: str = "female") -> DataFrame:
    """Name pairs of co-stars labelled ``label`` who together share more than
    one distinct title with the anchor (the question as stated)."""
    anchors = anchor_ids(actors)
    pairs = title_actor_pairs(credits)
    titles = pairs.join(anchors, "actor_id", "left_semi").select("show_id").distinct()
    costars = (pairs.join(titles, "show_id", "left_semi")
               .join(anchors, "actor_id", "left_anti"))
    labelled = actors.where(F.col("gender") == label).select("actor_id").distinct()
    costars = costars.join(labelled, "actor_id", "left_semi")
    named = costars.join(actors.select("actor_id", "first_name", "last_name"), "actor_id")
    return (named.groupBy("first_name", "last_name").agg(F.count_distinct("show_id").alias("_n"))
            .where(F.col("_n") > 1).select("first_name", "last_name"))


def frequent_costars_anchor_label(credits: DataFrame, actors: DataFrame, label: str = "female") -> DataFrame:
    """Co-stars as the stored query computes them: the anchor's label is
    tested, and anyone sharing the anchor's first or last name is dropped.

    The query's fact-by-fact self join is reduced to a semi join on the titles
    of anchor rows with that label, which leaves each group's distinct-title
    count unchanged.
    """
    labelled_anchor = anchor_ids(actors.where(F.col("gender") == label))
    titles = anchor_titles(credits, labelled_anchor)
    c1 = credits.where(F.col("show_id").isNotNull()).join(titles, "show_id", "left_semi")
    a1 = actors.where((F.col("first_name") != ANCHOR_FIRST) & (F.col("last_name") != ANCHOR_LAST))
    joined = c1.join(a1.select("actor_id", "first_name", "last_name"), "actor_id")
    return (joined.groupBy("first_name", "last_name").agg(F.count_distinct("show_id").alias("_n"))
            .where(F.col("_n") > 1).select("first_name", "last_name"))


def costars_by_fact_rows(credits: DataFrame, actors: DataFrame, label: str = "female") -> DataFrame:
    """Co-stars as the row-by-row script computes them: on any anchor title
    with more than one matching (credit row, actor row) combination, every
    name pair among them qualifies.

    The anchor is the single smallest id with the anchor's names. Combination
    counts per title come from an aggregate joined back, not a window.
    """
    anchor = anchor_ids(actors).agg(F.min("actor_id").alias("actor_id")).where(F.col("actor_id").isNotNull())
    titles = anchor_titles(credits, anchor)
    rows = (credits.where(F.col("actor_id").isNotNull()).join(titles, "show_id", "left_semi")
            .join(anchor, "actor_id", "left_anti"))
    female = actors.where(F.col("gender") == label).select("actor_id", "first_name", "last_name")
    matched = rows.select("show_id", "actor_id").join(female, "actor_id")
    busy = (matched.groupBy("show_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
            .select("show_id"))
    return matched.join(busy, "show_id", "left_semi").select("first_name", "last_name").distinct()


def costar_distance(credits: DataFrame, actors: DataFrame) -> DataFrame:
    """actor_id and hops: fewest shared-title links from any anchor id."""
    sources = anchor_ids(actors)
    return bfs_hops(title_actor_pairs(credits), "actor_id", "show_id", sources)


def costar_components(credits: DataFrame) -> DataFrame:
    """actor_id and component (the smallest actor id it is linked to through
    any chain of shared titles) for every credited actor."""
    return connected_components(title_actor_pairs(credits), "actor_id", "show_id")


def actor_career_span(credits: DataFrame, titles: DataFrame) -> DataFrame:
    """actor_id, first_year, last_year and titles: the release-year range and
    the number of distinct titles of each credited actor.

    Credits are reduced to distinct (title, actor) pairs first, so fan-out and
    repeated rows count once; a title stored twice with different years
    contributes both years. Titles without a release year count as titles.
    """
    years = titles.where(F.col("show_id").isNotNull()).select("show_id", "release_year").distinct()
    pairs = title_actor_pairs(credits)
    return (pairs.join(years, "show_id", "left").groupBy("actor_id")
            .agg(F.min("release_year").alias("first_year"), F.max("release_year").alias("last_year"),
                 F.count_distinct("show_id").alias("titles")))


def actors_on_several_titles(credits: DataFrame) -> DataFrame:
    """actor_id and titles for actors credited on more than one distinct title."""
    return count_distinct_having(credits, "actor_id", "show_id", "titles")


# ---------------------------------------------------------------- the same results in SQL

FREQUENT_COSTARS_SQL = """
WITH p AS (SELECT DISTINCT show_id, actor_id FROM dw_credits
           WHERE show_id IS NOT NULL AND actor_id IS NOT NULL),
anchors AS (SELECT DISTINCT actor_id FROM dw_actors WHERE first_name = 'Marisol' AND last_name = 'Venkaro'),
t AS (SELECT DISTINCT show_id FROM p WHERE actor_id IN (SELECT actor_id FROM anchors)),
co AS (SELECT p.show_id, p.actor_id FROM p JOIN t USING (show_id)
       WHERE p.actor_id NOT IN (SELECT actor_id FROM anchors)
         AND p.actor_id IN (SELECT actor_id FROM dw_actors WHERE gender = 'female'))
SELECT a.first_name, a.last_name FROM co JOIN dw_actors a USING (actor_id)
GROUP BY a.first_name, a.last_name HAVING count(DISTINCT co.show_id) > 1
"""

COSTARS_BY_FACT_ROWS_SQL = """
WITH anchor AS (SELECT min(actor_id) AS actor_id FROM dw_actors
                WHERE first_name = 'Marisol' AND last_name = 'Venkaro'),
t AS (SELECT DISTINCT show_id FROM dw_credits WHERE show_id IS NOT NULL
      AND actor_id = (SELECT actor_id FROM anchor)),
m AS (SELECT c.show_id, a.first_name, a.last_name
      FROM dw_credits c JOIN t USING (show_id) JOIN dw_actors a ON a.actor_id = c.actor_id
      WHERE c.actor_id IS NOT NULL AND c.actor_id <> (SELECT actor_id FROM anchor) AND a.gender = 'female'),
busy AS (SELECT show_id FROM m GROUP BY show_id HAVING count(*) > 1)
SELECT DISTINCT first_name, last_name FROM m WHERE show_id IN (SELECT show_id FROM busy)
"""

COSTAR_PAIR_COUNTS_SQL = """
WITH p AS (SELECT DISTINCT show_id, actor_id FROM dw_credits
           WHERE show_id IS NOT NULL AND actor_id IS NOT NULL)
SELECT a.actor_id AS actor_a, b.actor_id AS actor_b, count(*) AS shared_titles
FROM p a JOIN p b ON a.show_id = b.show_id AND a.actor_id < b.actor_id
GROUP BY 1, 2 HAVING count(*) >= 2
"""

SELF_JOIN_SQL = """
WITH p AS (SELECT DISTINCT show_id, actor_id FROM dw_credits
           WHERE show_id IS NOT NULL AND actor_id IS NOT NULL)
SELECT a.show_id, a.actor_id AS actor_a, b.actor_id AS actor_b
FROM p a JOIN p b ON a.show_id = b.show_id AND a.actor_id < b.actor_id
"""

SEMI_JOIN_SQL = """
SELECT * FROM dw_credits WHERE show_id IN (
  SELECT show_id FROM dw_credits WHERE show_id IS NOT NULL AND actor_id IN (
    SELECT actor_id FROM dw_actors WHERE first_name = 'Marisol' AND last_name = 'Venkaro'))
"""

INNER_JOIN_SQL = """
SELECT c.id, c.show_id, c.actor_id, a.full_name, a.gender
FROM dw_credits c JOIN dw_actors a ON c.actor_id = a.actor_id
"""

ACTOR_CAREER_SPAN_SQL = """
WITH p AS (SELECT DISTINCT show_id, actor_id FROM dw_credits
           WHERE show_id IS NOT NULL AND actor_id IS NOT NULL),
y AS (SELECT DISTINCT show_id, release_year FROM dw_titles WHERE show_id IS NOT NULL)
SELECT p.actor_id, min(y.release_year) AS first_year, max(y.release_year) AS last_year,
       count(DISTINCT p.show_id) AS titles
FROM p LEFT JOIN y ON p.show_id = y.show_id GROUP BY p.actor_id
"""

COUNT_DISTINCT_HAVING_SQL = """
SELECT actor_id, count(DISTINCT show_id) AS titles FROM dw_credits
WHERE actor_id IS NOT NULL AND show_id IS NOT NULL
GROUP BY actor_id HAVING count(DISTINCT show_id) > 1
"""

COSTAR_DISTANCE_SQL = """
WITH RECURSIVE p AS (SELECT DISTINCT show_id, actor_id FROM dw_credits
                     WHERE show_id IS NOT NULL AND actor_id IS NOT NULL),
e AS (SELECT DISTINCT a.actor_id AS src, b.actor_id AS dst FROM p a JOIN p b
      ON a.show_id = b.show_id AND a.actor_id <> b.actor_id),
walk(actor_id, hops) AS (
  SELECT DISTINCT actor_id, 0 FROM dw_actors WHERE first_name = 'Marisol' AND last_name = 'Venkaro'
  UNION
  SELECT e.dst, w.hops + 1 FROM walk w JOIN e ON e.src = w.actor_id WHERE w.hops < 12
)
SELECT actor_id, CAST(min(hops) AS INTEGER) AS hops FROM walk GROUP BY actor_id
"""
