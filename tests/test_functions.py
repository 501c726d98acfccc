"""Column functions and small operators on rows built here, odd ones included."""

import datetime

from pyspark.sql import functions as F

from reelstar.functions.dates import parse_date
from reelstar.functions.json import json_string_at
from reelstar.functions.numbers import int_div, parse_whole_int, real_percent
from reelstar.functions.rules import valid_duration, valid_rating
from reelstar.functions.text import first_name, fold_ascii, last_name, request_key, split_list
from reelstar.operators.explode import first_seen
from reelstar.operators.keys import dense_ids


def one_col(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_date(spark):
    values = ["March 1, 2019", " March 15, 2020", "2021-07-04", "March 01, 2019", "march 1, 2019",
              "Mar 1, 2019", "February 30, 2021", "12/03/2020", "N/A", "", None, "2021-7-4", "2024-02-29 "]
    assert one_col(spark, values, parse_date) == [
        datetime.date(2019, 3, 1), datetime.date(2020, 3, 15), datetime.date(2021, 7, 4),
        datetime.date(2019, 3, 1), None, None, None, None, None, None, None, None, datetime.date(2024, 2, 29)]


def test_parse_whole_int(spark):
    values = ["2019", "2019.0", " 2019", "", "unknown", "0", None, "2019.5", "99999999999", "-7", "1e3"]
    assert one_col(spark, values, parse_whole_int) == [2019, 2019, 2019, None, None, 0, None, None, None, -7, 1000]


def test_names(spark):
    names = ["Ana de la Vey", "Bo  Tal", "Mono", "", " Bo Tal", "Zoë de la Cruz"]
    assert one_col(spark, names, first_name) == ["Ana", "Bo", "Mono", "", "", "Zoë"]
    assert one_col(spark, names, last_name) == ["delaVey", "Tal", "", "", "BoTal", "delaCruz"]


def test_split_list(spark):
    assert one_col(spark, ["A, B, ", "A,B", None, "A, A"], split_list) == [
        ["A", "B", ""], ["A,B"], None, ["A", "A"]]


def test_fold_and_request_key(spark):
    # Made-up names with accents, expansions and a Cyrillic one.
    names = ["Jürgen Weiß", "Søren Ærø", "Łukasz Đorđe", "François", "Ирина Котова", "Plain Name", "ﬁona"]
    folded = one_col(spark, names, fold_ascii)
    assert folded == ["Jurgen Weiss", "Soren AEro", "Lukasz Dorde", "Francois", "Ирина Котова",
                      "Plain Name", "fiona"]
    assert one_col(spark, folded, fold_ascii) == folded
    assert one_col(spark, ["Ana Lima", ""], request_key) == ["Ana+Lima", ""]


def test_json_string_at(spark):
    # Made-up service bodies, several deliberately broken.
    bodies = ['{"data": {"FGNL": {"gender": "female", "prob": 0.6}}}',
              '{"status": 0, "data": {"FGNL": {"prob": 0.5, "gender": "Male"}}}',
              '{"data": {"FGNL": {"gender": "female", "pr', '{"data": {"FGNL": {"gender": null}}}',
              '{"data": {"FGNL": {"gender": 3}}}', '{"data": {}}', "<html>502</html>", "", None]
    assert one_col(spark, bodies, json_string_at) == ["female", "Male", None, None, None, None, None, None, None]


def test_rules(spark):
    durations = ["90 min", "1 Season", "3 Seasons", "3", "1h30", "9 min\n", "90 mins", "2 seasons", None]
    assert one_col(spark, durations, valid_duration) == [True, True, True, True, False, False, False, False, None]
    assert one_col(spark, ["TV-MA", "tv-ma", "PG ", "NR", None], valid_rating) == [True, False, False, False, None]


def test_integer_and_real_percent(spark):
    df = spark.createDataFrame([(1, 3), (4, 3), (-200, 3), (5, 0)], "a long, b long")
    assert [r[0] for r in df.select(int_div(F.col("a"), F.col("b"))).collect()] == [0, 1, -66, None]
    assert [r[0] for r in df.select(real_percent(F.col("a"), F.col("b"))).collect()] == [-66.67, 33.33, -6766.67, None]


def test_first_seen_packs_row_then_position(spark):
    items = spark.createDataFrame([(5, 2, "x"), (5, 0, "x"), (3, 9, "y"), (7, 0, "x"), (3, 1, None), (2, 4, None)],
                                  "row_pos long, pos int, v string")
    got = {r.v: (r.r, r.p) for r in first_seen(items, "v", "row_pos", "pos", "r", "p").collect()}
    assert got == {"x": (5, 0), "y": (3, 9), None: (2, 4)}


def test_first_seen_takes_any_position(spark):
    items = spark.createDataFrame([(1, 1 << 24, "x"), (1 << 62, 3, "x"), (-5, 2, "y")], "row_pos long, pos int, v string")
    assert {tuple(r) for r in first_seen(items, "v", "row_pos", "pos", "r", "p").collect()} == {("x", 1, 1 << 24), ("y", -5, 2)}


def test_dense_ids_with_gaps(spark):
    df = spark.createDataFrame([(p,) for p in [10, 3, 1_000_000, 7, 2_500_000]], "row_pos long")
    got = {r.row_pos: r.k for r in dense_ids(df, ["row_pos"], "k", start=1, ranges=1000).collect()}
    assert got == {3: 1, 7: 2, 10: 3, 1_000_000: 4, 2_500_000: 5}


def test_not_in_is_three_valued(spark):
    from reelstar.operators.joins import anti_join, anti_join_not_in
    left = spark.createDataFrame([(1,), (2,), (None,)], "k long")

    def keys(df):
        return sorted((r.k for r in df.collect()), key=lambda v: (v is None, v))

    empty = spark.createDataFrame([], "k long")
    plain = spark.createDataFrame([(2,), (2,)], "k long")
    with_null = spark.createDataFrame([(2,), (None,)], "k long")
    assert keys(anti_join_not_in(spark, left, empty, "k")) == [1, 2, None]
    assert keys(anti_join_not_in(spark, left, plain, "k")) == [1]
    assert keys(anti_join_not_in(spark, left, with_null, "k")) == []
    assert keys(anti_join(left, with_null, "k")) == [1, None]


def test_conform_to_declared_schema(spark):
    from reelstar.sources.tables import STAR_SCHEMAS, conform
    df = spark.createDataFrame([("7", "x", "2019", "2021-07-04", "extra"), ("bad", None, "20x9", "nope", "e")],
                               "show_id string, title string, release_year string, date_added string, junk string")
    got = conform(df, STAR_SCHEMAS["dw_titles"])
    assert got.columns == [f.name for f in STAR_SCHEMAS["dw_titles"].fields]
    rows = [tuple(r) for r in got.select("show_id", "title", "release_year", "date_added", "rating").collect()]
    assert rows == [(7, "x", 2019, datetime.date(2021, 7, 4), None), (None, None, None, None, None)]


def test_lookup_last_wins_and_keeps_rows(spark):
    from reelstar.operators.lookup import lookup_last
    df = spark.createDataFrame([("a",), ("b",), (None,), ("a",)], "t string")
    dim = spark.createDataFrame([("a", 1, 10), ("a", 2, 30), ("b", 3, 20), (None, 4, 40)], "t string, id long, pos long")
    got = [(r.t, r.id_) for r in lookup_last(df, "t", dim, "t", "id", "pos", "id_").collect()]
    assert sorted(got, key=repr) == sorted([("a", 2), ("a", 2), ("b", 3), (None, None)], key=repr)
