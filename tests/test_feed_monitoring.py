"""Feed monitoring views against plain Python, and properties of a fresh star."""

import datetime

import pandas as pd

from reelstar import jobs
from reelstar.plans import feed_views, quality, star
from reelstar.sources.feed import CATALOG_FIELDS, NA_TOKENS, read_feed
from tests import brute
from tests.conftest import bag, duck


def test_title_relinks(spark, odd):
    got = jobs.title_relinks(spark, odd).toPandas()
    want = duck(odd).execute(feed_views.TITLE_RELINKS_SQL).df()
    assert bag(got) == bag(want)


def test_late_lines_per_file(spark, odd):
    raw = pd.read_parquet(f"{odd}/title_feed.parquet")
    want = {}
    for r in raw.itertuples():
        d = brute.parse_date(None if r.date_added in NA_TOKENS else r.date_added)
        lines, dated, late = want.get(r.source_file, (0, 0, 0))
        is_late = d is not None and (r.ingested_at.date() - d) >= datetime.timedelta(days=45)
        want[r.source_file] = (lines + 1, dated + (d is not None), late + is_late)
    got = {r.source_file: (r.lines, r.dated_lines, r.late_lines) for r in jobs.late_lines_per_file(spark, odd).collect()}
    assert got == want


def test_feed_field_profile(spark, odd):
    raw = pd.read_parquet(f"{odd}/title_feed.parquet")
    got = {r.field: r for r in jobs.feed_field_profile(spark, odd).collect()}
    assert set(got) == set(CATALOG_FIELDS)
    for c in CATALOG_FIELDS:
        tokens = raw[c].isin(NA_TOKENS).sum()
        assert got[c].lines == len(raw)
        assert got[c].tokens == tokens
        assert got[c].missing == tokens + raw[c].isna().sum()
        exact = raw[c][~raw[c].isin(NA_TOKENS)].dropna().nunique()
        assert abs(got[c].distinct_estimate - exact) <= max(0.05 * exact, 2)


def test_fresh_star_has_no_orphans_or_repeated_keys(spark, sf01):
    feed = read_feed(spark, f"{sf01}/title_feed.parquet")
    titles, genres, countries, actors = (star.dim_title(feed), star.dim_genre(feed),
                                         star.dim_country(feed), star.dim_actor(feed))
    fact = star.fact_title(feed, genres, countries, actors)
    assert quality.orphan_show_ids(fact, titles).count() == 0
    assert quality.orphan_actor_ids(fact, actors).count() == 0
    assert quality.orphan_genre_ids(fact, genres).count() == 0
    assert quality.orphan_country_ids(fact, countries).count() == 0
    for df, key in [(titles, "show_id"), (genres, "listed_in_id"), (countries, "country_id"),
                    (actors, "actor_id"), (fact, "id")]:
        n = df.count()
        assert df.select(key).distinct().count() == n
        ids = sorted(r[0] for r in df.select(key).collect())
        assert ids == list(range(ids[0], ids[0] + n))


def test_costar_components_match_union_find(spark, odd):
    c = pd.read_parquet(f"{odd}/dw_credits.parquet").dropna(subset=["show_id", "actor_id"])
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_show = {}
    for r in c.itertuples():
        a = int(r.actor_id)
        find(a)
        if r.show_id in by_show:
            ra, rb = find(a), find(by_show[r.show_id])
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
        else:
            by_show[r.show_id] = a
    members = {}
    for a in parent:
        members.setdefault(find(a), []).append(a)
    want = {a: min(ms) for ms in members.values() for a in ms}
    got = {r.actor_id: r.component for r in jobs.costar_components(spark, odd).collect()}
    assert got == want


def test_dimension_drift(spark, odd):
    pdf = brute.scanned_feed(odd)
    stored = {
        "genre": set(pd.read_parquet(f"{odd}/dw_genres.parquet").listed_in.where(lambda s: s.notna(), None)),
        "country": set(pd.read_parquet(f"{odd}/dw_countries.parquet").country.where(lambda s: s.notna(), None)),
        "actor": set(pd.read_parquet(f"{odd}/dw_actors.parquet").full_name.where(lambda s: s.notna(), None)),
    }
    fresh = {"genre": set(brute.members(pdf.listed_in)), "country": set(brute.members(pdf.country)),
             "actor": set(brute.members(pdf["cast"], ""))}
    want = {(d, v, "new_in_feed") for d in fresh for v in fresh[d] - stored[d]} | \
           {(d, v, "missing_from_feed") for d in fresh for v in stored[d] - fresh[d]}
    got = [tuple(r) for r in jobs.dimension_drift(spark, odd).collect()]
    assert len(got) == len(set(got))
    assert set(got) == want
