"""Ten made-up catalogue lines whose expected answers were worked out by hand."""

import pytest
from pyspark.sql import functions as F

from reelstar.plans import costars, quality, reports, star
from reelstar.sources.feed import FEED_TEXT_SCHEMA, scan_feed

# Invented titles and names for the test; the two forms of several checks differ on them.
LINES = [
    ("Alpha", "Movie", "Dee Ray", "Sam Stone, Ana Lima, Zoë de la Cruz", "Brazil, France", "March 1, 2019",
     "1990", "PG", "90 min", "Drama, Comedy", 'Says "hi", then leaves'),
    ("Beta", "Movie", None, "Sam Stone, Ana Lima, Bob Reed, Eve Stone", "Brazil", " March 15, 2020",
     "2018", "R", "101 min", "Drama", "b"),
    ("Gamma", "TV Show", None, "Sam Stone, Bob Reed, Eve Stone", None, "2021-07-04", "2015", "TV-MA",
     "2 Seasons", "Crime", "c"),
    ("Delta", "TV Show", None, None, "France", None, "2015", None, "1 Season", "Drama", "d"),
    ("Echo", "TV Show", None, "Mono", "France,", None, "2015", "NR", None, "Comedy", "e"),
    ("Alpha", "Movie", None, "Ana Reis", "Japan", None, "2001", "G", "1h30", None, "f"),
    ("Golf", "TV Show", None, "Bob Reed", "Japan", "N/A", "2018", "TV-14", "3", "Crime", "g"),
    ("Hotel", "TV Show", None, "Bob Reed", "Japan", "2020-03-09", "2018", "TV-14", "1 Season", "Crime", "h"),
    ("India", "TV Show", None, "Bob Reed", "Japan", "2020-07-09", "2018", "TV-14", "1 Season", "Crime", "i"),
    ("Juliet", "TV Show", None, "Bob Reed", "Japan", "2020-12-09", "2018", "TV-14", "1 Season", "Crime", "j"),
]
LABELS = {"Ana Lima": "female", "Zoë de la Cruz": "female", "Eve Stone": "female", "Ana Reis": "female",
          "Sam Stone": "male", "Bob Reed": "male"}


@pytest.fixture(scope="module")
def feed(spark):
    return scan_feed(spark.createDataFrame([(i,) + l for i, l in enumerate(LINES)], FEED_TEXT_SCHEMA))


@pytest.fixture(scope="module")
def built(spark, feed):
    titles = star.dim_title(feed)
    actors = star.dim_actor(feed)
    label = F.create_map(*[F.lit(x) for kv in LABELS.items() for x in kv])
    actors = actors.withColumn("gender", F.coalesce(label[F.col("full_name")], F.lit(" ")))
    return titles, actors, star.dim_genre(feed), star.dim_country(feed), star.fact_title(feed)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_dimensions(feed):
    assert rows(star.dim_genre(feed)) == sorted([(1, "Drama"), (2, "Comedy"), (3, "Crime"), (4, None)], key=repr)
    assert sorted(map(tuple, star.dim_country(feed).collect()), key=repr) == sorted(
        [(1, "Brazil"), (2, "France"), (3, None), (4, "France,"), (5, "Japan")], key=repr)
    actors = {r.actor_id: (r.full_name, r.first_name, r.last_name) for r in star.dim_actor(feed).collect()}
    assert actors == {1: ("Sam Stone", "Sam", "Stone"), 2: ("Ana Lima", "Ana", "Lima"),
                      3: ("Zoë de la Cruz", "Zoë", "delaCruz"), 4: ("Bob Reed", "Bob", "Reed"),
                      5: ("Eve Stone", "Eve", "Stone"), 6: ("", "", ""), 7: ("Mono", "Mono", ""),
                      8: ("Ana Reis", "Ana", "Reis")}


def test_fact(feed):
    fact = star.fact_title(feed)
    ids = sorted(r.id for r in fact.collect())
    assert ids == list(range(26))
    assert fact.where("show_id = 0").count() == 0
    assert fact.where("show_id = 5").count() == 13


def test_checks(built):
    titles, actors, genres, countries, fact = built
    assert [r.show_id for r in quality.invalid_durations(titles).collect()] == [5]
    assert sorted(r.show_id for r in quality.invalid_durations(titles, nulls="flag").collect()) == [4, 5]
    assert [r.show_id for r in quality.invalid_ratings(titles).collect()] == [4]
    assert sorted(r.show_id for r in quality.invalid_ratings(titles, nulls="flag").collect()) == [3, 4]
    assert quality.orphan_actor_ids(fact, actors).count() == 0
    assert [r.id for r in quality.orphan_actor_ids(fact, actors, nulls="flag").collect()] == [19]
    assert [r.id for r in quality.orphan_genre_ids(fact, genres, nulls="flag").collect()] == [21]
    assert sorted(r.id for r in quality.orphan_country_ids(fact, countries, nulls="flag").collect()) == [16, 17, 18]
    assert quality.missing_actors(actors).count() == 0
    assert [r.country_id for r in quality.missing_countries(countries).collect()] == [3]
    assert [r.listed_in_id for r in quality.missing_genres(genres).collect()] == [4]
    assert sorted(r.show_id for r in quality.missing_titles(titles).collect()) == [3, 4, 5, 6]
    assert sorted(r.id for r in quality.missing_fact_keys(fact).collect()) == [16, 17, 18, 19, 21]


def test_reports(built):
    titles, actors, genres, countries, fact = built
    assert tuple(reports.longest_release_gap(titles).first()) == (0, "Alpha", 29)
    assert tuple(reports.busiest_month(titles).first()) == (None, 4)
    assert tuple(reports.busiest_month(titles, drop_nulls=True).first()) == (3, 3)
    assert tuple(reports.top_tv_growth_year(titles).first()) == (2018, 33)
    assert tuple(reports.top_tv_growth_year(titles, integer=False, drop_nulls=True).first()) == (2018, 33.33)


def test_costar_forms_differ(built):
    titles, actors, genres, countries, fact = built
    anchor = actors.withColumn("first_name", F.when(F.col("full_name") == "Sam Stone", "Marisol")
                               .otherwise(F.col("first_name"))) \
        .withColumn("last_name", F.when(F.col("full_name") == "Sam Stone", "Venkaro").otherwise(F.col("last_name")))
    def names(df):
        return sorted(tuple(r) for r in df.collect())
    assert names(costars.frequent_costars(fact, anchor)) == [("Ana", "Lima"), ("Eve", "Stone")]
    assert names(costars.frequent_costars_anchor_label(fact, anchor)) == []
    female_anchor = anchor.withColumn("gender", F.when(F.col("first_name") == "Marisol", "female")
                                      .otherwise(F.col("gender")))
    # The anchor is renamed here, so Eve Stone no longer shares its last name and stays in.
    assert names(costars.frequent_costars_anchor_label(fact, female_anchor)) == [
        ("Ana", "Lima"), ("Bob", "Reed"), ("Eve", "Stone")]
    assert names(costars.costars_by_fact_rows(fact, anchor)) == [
        ("Ana", "Lima"), ("Ana", "Reis"), ("Eve", "Stone"), ("Zoë", "delaCruz")]


def test_percent_falls_truncate_toward_zero(spark):
    from reelstar.functions.numbers import integer_percent
    df = spark.createDataFrame([(1, 3), (4, 3), (0, 5)], "n long, p long")
    assert [r[0] for r in df.select(integer_percent(F.col("n"), F.col("p"))).collect()] == [-66, 33, -100]


def test_fact_linked_by_row_and_spaced_last_names(feed):
    by_row = star.fact_title(feed, link="row")
    assert by_row.where("show_id = 0").count() == 12
    assert by_row.where("show_id = 5").count() == 1
    assert sorted(r.id for r in by_row.collect()) == list(range(26))
    spaced = {r.full_name: r.last_name for r in star.dim_actor(feed, sep=" ").collect()}
    assert spaced["Zoë de la Cruz"] == "de la Cruz" and spaced["Mono"] == ""
