"""Star construction against plain-Python versions of the same rules."""

import pytest
from pyspark.sql import functions as F

from reelstar import jobs
from reelstar.plans import star
from reelstar.sources.feed import read_feed
from tests import brute


@pytest.fixture(scope="module", params=["sf01", "odd"])
def case(request, spark):
    tables_dir = request.getfixturevalue(request.param)
    return tables_dir, brute.scanned_feed(tables_dir)


def test_conform_schema(spark, case):
    tables_dir, pdf = case
    got = {r.row_pos: (r.release_year, r.date_added) for r in jobs.conform_schema(spark, tables_dir).collect()}
    want = {r.row_pos: (brute.parse_year(r.release_year), brute.parse_date(r.date_added))
            for r in pdf.itertuples()}
    assert got == want


def test_parse_date_job(spark, case):
    tables_dir, pdf = case
    got = dict(jobs.parse_date(spark, tables_dir).select("row_pos", "date_added").collect())
    assert got == {r.row_pos: brute.parse_date(r.date_added) for r in pdf.itertuples()}


def test_dimensions_number_first_seen_items(spark, case):
    tables_dir, pdf = case
    for fn, col, key, val, null_item in [
        (jobs.dim_genre, "listed_in", "listed_in_id", "listed_in", None),
        (jobs.dim_country, "country", "country_id", "country", None),
        (jobs.dim_actor, "cast", "actor_id", "full_name", ""),
    ]:
        got = {r[val]: r[key] for r in fn(spark, tables_dir).collect()}
        assert got == brute.members(pdf[col], null_item)


def test_dim_actor_name_parts(spark, case):
    tables_dir, _ = case
    for r in jobs.dim_actor(spark, tables_dir).collect():
        assert r.first_name == brute.first_name(r.full_name)
        assert r.last_name == brute.last_name(r.full_name)


def test_dim_title_ids_are_dense_positions(spark, case):
    tables_dir, pdf = case
    got = jobs.dim_title(spark, tables_dir).orderBy("show_id").toPandas()
    assert list(got.show_id) == list(range(len(pdf)))
    assert list(got.title) == list(pdf.title.where(pdf.title.notna(), None))


def _expected_fact(pdf):
    genres = brute.members(pdf.listed_in)
    countries = brute.members(pdf.country)
    actors = brute.members(pdf["cast"], "")
    last = {t: i for i, t in enumerate(pdf.title) if t is not None}
    rows = []
    for r in pdf.itertuples():
        sid = last.get(r.title) if r.title is not None else None
        for g in brute.items(r.listed_in):
            for c in brute.items(r.country):
                for a in brute.items(r.cast):
                    rows.append((len(rows), sid, None if a is None else actors[a],
                                 None if g is None else genres[g], None if c is None else countries[c]))
    return rows


def test_fact_title(spark, case):
    tables_dir, pdf = case
    got = jobs.fact_title(spark, tables_dir).orderBy("id").collect()
    assert [tuple(r) for r in got] == _expected_fact(pdf)


def test_multi_explode_grain(spark, case):
    tables_dir, pdf = case
    want = sum(len(brute.items(r.listed_in)) * len(brute.items(r.country)) * len(brute.items(r.cast))
               for r in pdf.itertuples())
    df = jobs.multi_explode(spark, tables_dir)
    assert df.count() == want
    assert df.select("row_pos", "genre_pos", "country_pos", "actor_pos").distinct().count() == want


def test_keys_survive_repartitioning(spark, sf01):
    feed = read_feed(spark, f"{sf01}/title_feed.parquet")
    a = {tuple(r) for r in star.dim_actor(feed).collect()}
    b = {tuple(r) for r in star.dim_actor(feed.repartition(7, "title")).collect()}
    assert a == b
    ids = star.surrogate_keys(feed.repartition(5)).orderBy("row_pos").toPandas()
    assert list(ids.show_id) == list(range(len(ids)))


def test_small_buckets_give_the_same_keys(spark, sf01):
    from reelstar.operators.keys import dense_ids, running_offsets
    feed = read_feed(spark, f"{sf01}/title_feed.parquet").select("row_pos")
    a = dense_ids(feed, ["row_pos"], "k", ranges=1).orderBy("row_pos").toPandas()
    b = dense_ids(feed, ["row_pos"], "k", ranges=97).orderBy("row_pos").toPandas()
    assert list(a.k) == list(b.k) == list(range(len(a)))
    w = running_offsets(feed, ["row_pos"], F.col("row_pos") % 3, "s", ranges=50).orderBy("row_pos").toPandas()
    expect = (a.row_pos % 3).cumsum() - (a.row_pos % 3)
    assert list(w.s) == list(expect)


def test_name_functions(spark, case):
    tables_dir, pdf = case
    for r in jobs.ascii_fold_names(spark, tables_dir).collect():
        assert r.folded == brute.fold(r.full_name)
        assert brute.fold(r.folded) == r.folded
    for r in jobs.request_keys(spark, tables_dir).collect():
        assert r.request_key == brute.request_key(r.full_name)


def test_build_star_writes_once(spark, sf01, tmp_path):
    feed = read_feed(spark, f"{sf01}/title_feed.parquet")
    loc = {n: str(tmp_path / n) for n in star.STAR_TABLES}
    first = {r.table_name: r.row_count for r in star.build_star(spark, feed, loc).collect()}
    assert first["dim_title"] == feed.count()
    assert first["fact_title"] == jobs.fact_title(spark, sf01).count()
    assert first["dim_actor"] == jobs.dim_actor(spark, sf01).count()
    before = {n: sorted(map(tuple, spark.read.parquet(loc[n]).collect()), key=repr) for n in loc}
    second = {r.table_name: r.row_count for r in star.build_star(spark, feed, loc).collect()}
    assert first == second
    after = {n: sorted(map(tuple, spark.read.parquet(loc[n]).collect()), key=repr) for n in loc}
    assert before == after
