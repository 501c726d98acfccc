"""Approximate aggregates within their error bounds, and the label model's accuracy."""

import math

import pandas as pd

from reelstar import jobs
from tests import brute


def test_approx_distinct_actors_per_country(spark, sf01):
    c = pd.read_parquet(f"{sf01}/dw_credits.parquet")
    c = c[c.actor_id.notna()]
    exact = c.groupby(c.country_id.fillna(-1))["actor_id"].nunique().to_dict()
    got = {(-1 if r.country_id is None else r.country_id): r.actors_estimate
           for r in jobs.approx_distinct_actors_per_country(spark, sf01).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= max(0.05 * n, 2)


def test_approx_release_gap_quantiles(spark, odd):
    t = pd.read_parquet(f"{odd}/dw_titles.parquet")
    t = t[t.date_added.notna() & t.release_year.notna()]
    t = t.assign(gap=pd.to_datetime(t.date_added).dt.year - t.release_year, type=t.type.fillna("<null>"))
    got = {("<null>" if r.type is None else r.type): r for r in jobs.approx_release_gap_quantiles(spark, odd).collect()}
    assert set(got) == set(t.type)
    for kind, grp in t.groupby("type"):
        gaps = sorted(grp.gap)
        n = len(gaps)
        r = got[kind]
        assert r.n == n
        for q, v in [(0.5, r.gap_p50), (0.9, r.gap_p90), (0.99, r.gap_p99)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, g in enumerate(gaps) if g == v]
            assert ranks and min(abs(x - target) for x in ranks) <= 0.01 * n + 1e-9


def test_approx_first_name_share(spark, sf01):
    pdf = brute.scanned_feed(sf01)
    names = [brute.first_name(i) for v in pdf["cast"] if v is not None for i in v.split(", ") if i != ""]
    total = len(names)
    counts = pd.Series(names).value_counts()
    got = {r.first_name: r.mentions_estimate for r in jobs.approx_first_name_share(spark, sf01).collect()}
    for name, n in counts.items():
        if n / total >= 0.012:
            assert name in got
        if n / total < 0.008:
            assert name not in got
    for name, est in got.items():
        assert abs(est - counts[name]) <= 0.001 * total


def test_label_model_accuracy(spark, sf01):
    pdf = brute.scanned_feed(sf01)
    labels = {k: v for k, v in brute.fallback_labels(sf01).items() if v in ("female", "male")}
    names = [n for n in brute.members(pdf["cast"], "") if n != ""]
    got = dict(jobs.label_model(spark, sf01).collect())
    assert set(got) == set(names)
    assert set(got.values()) <= {"female", "male"}
    known = [n for n in names if brute.request_key(n) in labels]
    assert sum(got[n] == labels[brute.request_key(n)] for n in known) >= 0.95 * len(known)
    by_first = {}
    for n in known:
        by_first.setdefault(brute.first_name(n), []).append(labels[brute.request_key(n)])
    judged = hits = 0
    for n in names:
        if brute.request_key(n) in labels:
            continue
        votes = by_first.get(brute.first_name(n), [])
        if len(votes) >= 5:
            f = votes.count("female")
            if f == len(votes) - f:
                continue
            judged += 1
            hits += got[n] == ("female" if f > len(votes) - f else "male")
    assert judged == 0 or hits >= 0.85 * judged
