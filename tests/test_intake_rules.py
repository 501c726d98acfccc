"""Repairs before a load, enforced declarations and pairs within large groups, against plain Python."""

import itertools
import re
from collections import Counter

from pyspark.sql import functions as F

from reelstar.functions.rules import VALID_RATINGS
from reelstar.operators.joins import pairs_within
from reelstar.operators.keys import in_ranges
from reelstar.plans import intake
from reelstar.sources.feed import read_feed
from reelstar.sources.tables import LENGTH_LIMITS, PRIMARY_KEYS, read_table

# Made-up values: type, rating and duration as read, then as repaired.
REPAIRS = [
    (("Movie", "PG", "90 min"), ("Movie", "PG", "90 min")),
    ((" movie\t", "tv-ma ", "90 MINS"), ("Movie", "TV-MA", "90 min")),
    (("TV SHOW", "nc-17\r\n", "2 seasons"), ("TV Show", "NC-17", "2 Seasons")),
    (("Film", " 74 min", None), ("Film", None, "74 min")),
    (("Movie", "74 min", "80 min"), ("Movie", "74 min", "80 min")),
    (("Movie", "74", None), ("Movie", "74", None)),
    (("Movie", "74 MIN", None), ("Movie", "74 MIN", None)),
    ((None, None, " 12\n"), (None, None, "12")),
    (("", "", ""), ("", "", "")),
    (("Movie", "G", "1h30"), ("Movie", "G", "90 min")),
    (("Movie", "G", "0h05"), ("Movie", "G", "5 min")),
    (("Movie", "G", "1h60"), ("Movie", "G", "1h60")),
    (("Movie", "G", "1H30"), ("Movie", "G", "1H30")),
    (("Movie", "G", "1 ſeason"), ("Movie", "G", "1 ſeason")),  # a long s, which only Unicode takes for an s
    (("Movie", "G", " 1  min "), ("Movie", "G", " 1  min ")),
]


def test_values_are_repaired_only_where_certain(spark, tmp_path):
    lines = spark.createDataFrame([(k, *old) for k, (old, _) in enumerate(REPAIRS)],
                                  "row_pos long, type string, rating string, duration string")
    changes = {(r.row_pos, r.column_name): (r.old_value, r.new_value)
               for r in intake.repair_feed_values(spark, lines, str(tmp_path)).collect()}
    assert changes == {(k, c): (a, b) for k, (old, new) in enumerate(REPAIRS)
                       for c, a, b in zip(("type", "rating", "duration"), old, new) if a != b}
    stored = spark.read.parquet(str(tmp_path / "repaired"))
    assert {r.row_pos: tuple(r)[1:] for r in stored.collect()} == {k: new for k, (_, new) in enumerate(REPAIRS)}
    assert intake.repair_feed_values(spark, stored, str(tmp_path / "again")).count() == 0


def test_repair_of_a_whole_feed(spark, odd, tmp_path):
    feed = read_feed(spark, f"{odd}/title_feed.parquet")
    changes = intake.repair_feed_values(spark, feed, str(tmp_path)).collect()
    for r in changes:
        assert r.new_value is None or (r.new_value in ("Movie", "TV Show", *VALID_RATINGS)
                                       or re.fullmatch(r"[0-9]+( min| Seasons?)?", r.new_value))
    assert spark.read.parquet(str(tmp_path / "repaired")).count() == feed.count()


def expected_faults(tables):
    """Rows set aside by table, key and fault, and the ids that stay."""
    found, ids = Counter(), {}
    for name in ["dw_titles", "dw_actors", "dw_genres", "dw_countries", "dw_credits"]:
        key, seen = PRIMARY_KEYS[name], set()
        for row in tables[name]:
            if any(row[c] is not None and len(row[c]) > n for c, n in LENGTH_LIMITS.get(name, {}).items()):
                found[name, row[key], "length"] += 1
            elif name == "dw_credits" and any(row[c] is not None and row[c] not in known for c, known in ids.items()):
                found[name, row[key], "reference"] += 1
            elif row[key] in seen:
                found[name, row[key], "key"] += 1
            else:
                seen.add(row[key])
        ids[key] = seen
    return found


def test_declarations_are_enforced(spark, odd, tmp_path):
    tables = {n: read_table(spark, odd, n) for n in PRIMARY_KEYS}
    long = tables["dw_genres"].limit(1).withColumn("listed_in", F.repeat(F.lit("é"), F.lit(256)))
    tables["dw_genres"] = tables["dw_genres"].unionByName(long.withColumn("listed_in_id", F.lit(-5).cast("long")))
    rows = {n: [r.asDict() for r in df.collect()] for n, df in tables.items()}
    got = intake.enforce_star_constraints(spark, tables, str(tmp_path)).collect()
    want = expected_faults(rows)
    assert {(r.table_name, r.key_value, r.fault): r.set_aside for r in got} == want and len(got) == len(want)
    kept = {n: spark.read.parquet(str(tmp_path / "kept" / n)) for n in tables}
    for name, df in tables.items():
        aside = spark.read.parquet(str(tmp_path / "set_aside" / name)).drop("fault")
        assert kept[name].unionByName(aside).exceptAll(df).isEmpty() and kept[name].count() + aside.count() == len(rows[name])
    assert intake.enforce_star_constraints(spark, kept, str(tmp_path / "again")).count() == 0


def test_pairs_of_a_large_group_spread(spark):
    members = [("large", k) for k in range(600)] + [("small", k) for k in (5, 3, 9)] + [("one", 1)]
    pairs = pairs_within(spark.createDataFrame(members, "g string, m long"), "g", "m", "a", "b", block=50)
    want = {("large", a, b) for a, b in itertools.combinations(range(600), 2)} | {("small", 3, 5), ("small", 3, 9), ("small", 5, 9)}
    with_task = pairs.withColumn("task", F.spark_partition_id()).collect()
    assert len(with_task) == len(want) and {(r.g, r.a, r.b) for r in with_task} == want


def test_ranges_follow_positions(spark):
    for positions in (range(8000), [k * 10**12 for k in range(8000)], [k if k % 2 else k + 10**15 for k in range(8000)]):
        rows = in_ranges(spark.createDataFrame([(p,) for p in positions], "p long"), ["p"], 8)
        sizes = [r["count"] for r in rows.groupBy(F.shiftright("_at", 33)).count().collect()]
        assert len(sizes) == 8 and max(sizes) < 2000
        assert [r.p for r in rows.orderBy("_at").collect()] == sorted(positions)
