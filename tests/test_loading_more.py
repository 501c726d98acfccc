"""Loading into a stored star, from CSV files and past a quarantine, against plain Python."""

import itertools
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from reelstar.__main__ import main
from reelstar.plans import extend, intake, people, star
from reelstar.sources.feed import CATALOG_FIELDS, read_feed
from reelstar.sources.sinks import holds_data
from reelstar.sources.tables import read_table
from tests import brute

STORED = ["dw_titles", "dw_genres", "dw_countries", "dw_actors", "dw_credits"]
FILLER = {"cast": ""}


def clean(v):
    return None if v is None or v != v else v


def expected_additions(feed, stored):
    """New members by table, and credits, from the rows of a feed and the frames of a stored star."""
    ids, added = {}, {}
    for table, key, name, field in (("dw_genres", "listed_in_id", "listed_in", "listed_in"),
                                    ("dw_countries", "country_id", "country", "country"),
                                    ("dw_actors", "actor_id", "full_name", "cast")):
        known = {}
        for k, v in zip(stored[table][key], stored[table][name]):
            known[clean(v)] = max(known.get(clean(v), k), k)
        number = itertools.count(1 + (max(stored[table][key]) if len(stored[table]) else 0))
        added[table] = {m: next(number) for m in brute.members(feed[field], FILLER.get(field)) if m not in known}
        ids[field] = known | added[table]
    show = 1 + max(stored["dw_titles"]["show_id"], default=-1)
    last = {t: show + k for k, t in enumerate(feed["title"]) if t is not None}
    credits = [(last.get(t), ids["cast"][a] if a is not None else None, ids["listed_in"][g] if g is not None else None,
                ids["country"][c] if c is not None else None)
               for t, gs, cs, names in zip(feed["title"], feed["listed_in"], feed["country"], feed["cast"])
               for g in brute.items(gs) for c in brute.items(cs) for a in brute.items(names)]
    first = 1 + max(stored["dw_credits"]["id"], default=-1)
    return added, [(first + k, *row) for k, row in enumerate(credits)]


@pytest.mark.parametrize("empty", [False, True])
def test_extend_star(spark, odd, tmp_path, empty):
    feed = read_feed(spark, os.path.join(odd, "title_feed.parquet"))
    stored = {t: read_table(spark, odd, t).limit(0 if empty else 1 << 30) for t in STORED}
    root = str(tmp_path / "added")
    added, credits = expected_additions(brute.scanned_feed(odd), {t: df.toPandas() for t, df in stored.items()})
    assert sorted(map(tuple, extend.extend_star(spark, feed, stored, root).collect())) == credits
    for table, (_, key, name) in extend.MEMBERS.items():
        assert {r[name]: r[key] for r in extend.additions(spark, root, table).collect()} == added[table]
    assert extend.additions(spark, root, "dw_titles").count() == feed.count()
    files = sorted(str(p) for p in tmp_path.rglob("*.parquet"))
    assert extend.extend_star(spark, feed, stored, root).count() == len(credits)
    assert sorted(str(p) for p in tmp_path.rglob("*.parquet")) == files  # loading again adds nothing


def test_extend_star_in_two_loads_and_after_a_stop(spark, odd, tmp_path, monkeypatch):
    feed = read_feed(spark, os.path.join(odd, "title_feed.parquet"))
    half = feed.approxQuantile("row_pos", [0.5], 0)[0]
    stored, root = {t: read_table(spark, odd, t) for t in STORED}, str(tmp_path / "added")
    with monkeypatch.context() as patch:
        patch.setattr(star, "fact_title", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):  # stops after the members, before the credits
            extend.extend_star(spark, feed.where(F.col("row_pos") <= half), stored, root)
    got = sorted(map(tuple, extend.extend_star(spark, feed, stored, root).collect()))
    lines, frames = brute.scanned_feed(odd), {t: df.toPandas() for t, df in stored.items()}
    _, first = expected_additions(lines[lines.row_pos <= half], frames)
    whole = {t: extend.extended(spark, stored, root, t, before=2).toPandas() for t in STORED}
    _, second = expected_additions(lines[lines.row_pos > half], whole)
    assert got == first + second
    assert len({row[0] for row in got}) == len(got)


# Made-up deliveries: columns in another order, unknown columns, quoted line breaks and a repeated record.
HEAD = CATALOG_FIELDS + ["extra"]


def write_csv(path, head, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    pd.DataFrame(rows, columns=CATALOG_FIELDS).assign(extra="x")[head].to_csv(path, index=False, lineterminator="\n")


def locations(root):
    return {n: str(root / n) for n in ["records", *star.STAR_TABLES]}


def test_star_from_csv(spark, tmp_path):
    row = ["A \"b\"", "Movie", None, "Zoë Tal, Bo Ek", "Peru", "March 1, 2019", "2018.0", "PG", "90 min", "Drama", "two\r\nlines,\n\nand +"]
    other = ["Ünder", "TV Show", "D", None, None, "x", "?", None, None, "Drama, Crime", " outer "]
    write_csv(tmp_path / "in" / "in" / "b +1.csv", HEAD, [row, other, row])
    write_csv(tmp_path / "in" / "a%20.csv", HEAD[::-1], [other])
    rows = extend.star_from_csv(spark, str(tmp_path / "in"), locations(tmp_path / "out")).orderBy("show_id").collect()
    assert [(r.source_file, r.show_id, r.title) for r in rows] == [
        ("a%20.csv", 0, "Ünder"), ("in/b +1.csv", 1, row[0]), ("in/b +1.csv", 2, "Ünder"), ("in/b +1.csv", 3, row[0])]
    assert (rows[1].description, rows[1].release_year, rows[0].release_year, rows[0].description) == (row[-1], 2018, None, " outer ")
    fact = spark.read.parquet(str(tmp_path / "out" / "fact_title"))
    assert sorted(tuple(r) for r in fact.select("id", "show_id", "actor_id").collect()) == [
        (0, 2, None), (1, 2, None), (2, 3, 2), (3, 3, 3), (4, 2, None), (5, 2, None), (6, 3, 2), (7, 3, 3)]


def test_csv_without_a_field_writes_nothing(spark, tmp_path):
    write_csv(tmp_path / "in" / "a.csv", HEAD, [["t"] * 11])
    write_csv(tmp_path / "in" / "b.csv", [c for c in HEAD if c != "cast"], [["t"] * 11])
    with pytest.raises(Exception, match="b.csv has no column cast"):
        extend.star_from_csv(spark, str(tmp_path / "in"), locations(tmp_path / "out"))
    assert not any(holds_data(spark, path) for path in locations(tmp_path / "out").values())
    assert not list(tmp_path.rglob("*.parquet"))


def test_quarantine(spark, odd, tmp_path):
    scanned = read_feed(spark, os.path.join(odd, "title_feed.parquet"))
    long = scanned.limit(3).select((F.col("row_pos") + 10**9).alias("row_pos"), *(
        F.repeat(F.lit("é"), 256 if c == "title" else 255).alias(c) if c in ("title", "director")
        else F.lit("ok, " + "n" * 256).alias(c) if c == "cast" else F.col(c) for c in CATALOG_FIELDS))
    scanned = scanned.unionByName(long)
    got = {(r.row_pos, r.column_name, r.fault, r.value) for r in
           intake.quarantine_unstorable_lines(spark, scanned, str(tmp_path)).collect()}
    expected = set()
    for r in scanned.collect():
        for c in CATALOG_FIELDS:
            v, limit = r[c], {"title": 255, "director": 255, "type": 20, "duration": 20, "rating": 10}.get(c, 255)
            if v is None or c == "description":
                continue
            if c in ("date_added", "release_year"):
                if (brute.parse_date if c == "date_added" else brute.parse_year)(v) is None:
                    expected.add((r.row_pos, c, "type", v))
            elif max(map(len, v.split(", ") if c in ("cast", "country", "listed_in") else [v])) > limit:
                expected.add((r.row_pos, c, "length", v))
    assert got == expected and {x[1] for x in got} >= {"title", "cast"}
    loaded, kept_out = (sorted(r.row_pos for r in spark.read.parquet(str(tmp_path / t)).collect()) for t in ("loaded", "quarantined"))
    assert sorted(loaded + kept_out) == sorted(r.row_pos for r in scanned.collect())
    assert set(kept_out) == {x[0] for x in got}


def test_merge_actor_spellings(spark, odd, tmp_path):
    made = spark.createDataFrame([(-3, "ZOË  Tal, Zoe-Tal"), (-2, " Zoe Tal, Tal Zoe, "), (-1, "Zoë Tal")], "row_pos long, cast string")
    feed = read_feed(spark, os.path.join(odd, "title_feed.parquet")).unionByName(made, allowMissingColumns=True)
    persons = {r.full_name: (r.actor_id, r.person_id) for r in people.merge_actor_spellings(spark, feed, str(tmp_path)).collect()}
    first = {}
    for name, (actor, _) in persons.items():
        key = " ".join(x for x in brute.fold(name).lower().split(" ") if x)
        first[key] = min(first.get(key, actor), actor)
    assert all(person == first[" ".join(x for x in brute.fold(n).lower().split(" ") if x)] for n, (_, person) in persons.items())
    assert persons["ZOË  Tal"] == (1, 1) and persons[" Zoe Tal"][1] == persons["Zoë Tal"][1] == 1
    assert persons["Zoe-Tal"][1] != 1 and persons["Tal Zoe"][1] != 1
    by_id = dict(persons.values()) | {None: None}
    plain = {r.id: by_id[r.actor_id] for r in star.fact_title(feed).collect()}
    assert {r.id: r.actor_id for r in spark.read.parquet(str(tmp_path / "fact_title")).collect()} == plain


def test_command_line_runs_on_csv_files(spark, odd, tmp_path):
    """Three made-up lines, with the sizes of the star worked out by hand."""
    lines = [["A", "Movie", None, "Bo Ek, Zoë Tal", "Peru, Chile", "March 1, 2019", "2018", "PG", "90 min", "Drama", "d"],
             ["B", "Movie", None, "Bo Ek", None, "2019-03-02", "2010", "XX", "9", "Drama, Crime", None],
             ["A", "TV Show", None, None, "Peru", None, "2011", None, "1 Season", "Crime", "d"]]
    write_csv(tmp_path / "in" / "a.csv", HEAD, lines)
    assert main(["run", odd, "--csv", str(tmp_path / "in"), "--out", str(tmp_path / "out")]) == 0
    rows = {r.name: r.rows for r in spark.read.parquet(str(tmp_path / "out")).collect()}
    assert {n: rows[n] for n in star.STAR_TABLES} == {"dim_title": 3, "dim_genre": 2, "dim_country": 3, "dim_actor": 3, "fact_title": 4 + 2 + 1}
    assert rows["dim_actor_labelled"] == 3
    assert rows["invalid_data_report"] == 1  # the rating XX
