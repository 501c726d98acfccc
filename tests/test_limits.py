"""Values at the edges of what the operators promise to take."""

from pyspark.sql import functions as F

from reelstar import jobs
from reelstar.functions.json import json_string_at
from reelstar.functions.numbers import parse_whole_int
from reelstar.operators.aggregates import global_rank
from reelstar.operators.explode import first_seen
from reelstar.sources.tables import read_table


def test_first_seen_takes_any_position(spark):
    rows = [("a", 2**63 - 1, 7), ("a", 2**45, 2**31 - 1), ("b", -2**63, 3), ("b", 0, 0), (None, -1, 1), (None, -1, 0)]
    got = first_seen(spark.createDataFrame(rows, "v string, r long, p long"), "v", "r", "p", "fr", "fp").collect()
    assert {tuple(r) for r in got} == {("a", 2**45, 2**31 - 1), ("b", -2**63, 3), (None, -1, 0)}


def test_ranks_are_dense_on_many_rows(spark):
    rows = spark.range(3_000_000).select(F.xxhash64("id").alias("h"), F.lit("x").alias("more"), "id")
    for reuse in ("true", "false"):
        spark.conf.set("spark.sql.exchange.reuse", reuse)
        got = global_rank(rows, [F.col("h"), F.col("id")], "rank").agg(
            F.min("rank"), F.max("rank"), F.count_distinct("rank")).first()
        assert tuple(got) == (1, 3_000_000, 3_000_000)
    spark.conf.unset("spark.sql.exchange.reuse")


def test_whole_numbers_only(spark):
    texts = ["2019.00000001", "2019.0000000000001", "2019.0", " 2019", "2019.", "2.019E3", "2019.5", "x", ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(parse_whole_int(F.col("t"))).collect()] == [None, None, 2019, 2019, 2019, 2019, None, None, None]


def test_text_after_json_gives_no_label(spark):
    good = '{"data": {"FGNL": {"gender": "female"}}}'
    bodies = [good, good + " \n", good + " oops", good + good, good + "," + good, good[:-1], "", None]
    df = spark.createDataFrame([(b,) for b in bodies], "b string")
    assert [r[0] for r in df.select(json_string_at(F.col("b"))).collect()] == ["female"] * 2 + [None] * 6


def test_anchor_label_costars_by_hand(spark, sf01):
    actors = read_table(spark, sf01, "dw_actors").collect()
    titles: dict = {}
    for r in read_table(spark, sf01, "dw_credits").collect():
        if r.show_id is not None:
            titles.setdefault(r.actor_id, set()).add(r.show_id)
    anchors = [a for a in actors if (a.first_name, a.last_name, a.gender) == ("Marisol", "Venkaro", "female")]
    on = set().union(*(titles.get(a.actor_id, set()) for a in anchors))
    shared: dict = {}
    for a in actors:
        if None not in (a.first_name, a.last_name) and a.first_name != "Marisol" and a.last_name != "Venkaro":
            shared.setdefault((a.first_name, a.last_name), set()).update(titles.get(a.actor_id, set()) & on)
    want = {name for name, both in shared.items() if len(both) > 1}
    assert {tuple(r) for r in jobs.frequent_costars_anchor_label(spark, sf01).collect()} == want
