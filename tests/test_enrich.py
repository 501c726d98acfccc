"""Service answers, labels and actor enrichment against plain Python."""

import pandas as pd
from pyspark.sql import functions as F

from reelstar import jobs
from reelstar.functions.json import json_string_at
from reelstar.plans import enrich
from tests import brute


def test_json_path(spark, odd):
    r = pd.read_parquet(f"{odd}/label_responses.parquet")
    want = {row.response_id: brute.json_label(row.body) for row in r.itertuples()}
    got = dict(jobs.json_path(spark, odd).collect())
    assert got == want


def test_text_after_the_json_object_gives_no_label(spark):
    body = '{"data": {"FGNL": {"gender": "female"}}}'
    rows = [(body + after, after == " ") for after in ["] [{}", "], [{}", '],"b":[{}', "," + body, "}", " x", " "]]
    got = spark.createDataFrame(rows, "body string, valid boolean").select("valid", json_string_at(F.col("body")).alias("label"))
    assert {(r.valid, r.label) for r in got.collect()} == {(True, "female"), (False, None)}


def test_lookup_fallback(spark, odd):
    got = {r.lookup_key: r.label for r in jobs.lookup_fallback(spark, odd).collect()}
    assert got == brute.fallback_labels(odd)


def test_external_lookup(spark, odd):
    pdf = brute.scanned_feed(odd)
    keys = {brute.request_key(n) for n in brute.members(pdf["cast"], "")}
    answers = brute.latest_answers(odd)
    want = {k: (int(answers.loc[k].status), answers.loc[k].body) for k in keys if k in answers.index}
    got = {r.request_key: (r.status, r.body) for r in jobs.external_lookup(spark, odd).collect()}
    assert got == want


def test_enrich_actors(spark, odd):
    pdf = brute.scanned_feed(odd)
    labels = brute.fallback_labels(odd)
    actors = brute.members(pdf["cast"], "")
    want = {i: labels.get(brute.request_key(n), " ") for n, i in actors.items()}
    got = {r.actor_id: r.gender for r in jobs.enrich_actors(spark, odd).collect()}
    assert got == want


def test_keyed_update(spark, odd):
    actors = pd.read_parquet(f"{odd}/dw_actors.parquet")
    answers = brute.latest_answers(odd)
    usable = {k: brute.json_label(row.body) for k, row in answers.iterrows()
              if row.status == 200 and brute.json_label(row.body) is not None}
    want = []
    for r in actors.itertuples():
        g = r.gender
        if r.full_name is not None and brute.request_key(r.full_name) in usable:
            g = usable[brute.request_key(r.full_name)]
        want.append((r.actor_id, r.full_name, r.first_name, r.last_name, g))
    got = [tuple(r) for r in jobs.keyed_update(spark, odd).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_resolve_keys_asks_once_per_distinct_key(spark):
    import pandas as pd

    from reelstar.plans.enrich import resolve_keys

    def stub(keys: pd.Series) -> pd.DataFrame:
        # A made-up service: even-length keys are labelled, the rest fail.
        ok = keys.str.len() % 2 == 0
        body = keys.map(lambda k: '{"data": {"FGNL": {"gender": "female"}}}')
        return pd.DataFrame({"status": ok.map({True: 200, False: 500}), "body": body.where(ok, None)})

    keys = spark.createDataFrame([("Ana+Lima",), ("Bo",), ("Ana+Lima",), ("Eve",), ("",)], "k string")
    got = resolve_keys(keys, stub, partitions=3).collect()
    assert sorted(r.lookup_key for r in got) == ["", "Ana+Lima", "Bo", "Eve"]
    assert {r.lookup_key: r.status for r in got} == {"Ana+Lima": 200, "Bo": 200, "Eve": 500, "": 200}


def test_label_new_actors(spark, tmp_path):
    """A made-up log and service: each open key is asked once, and a second run asks nothing."""
    label = '{"data": {"FGNL": {"gender": "%s"}}}'
    actors = spark.createDataFrame([(1, "Zoë Tal"), (2, "Zoe Tal"), (3, "Bo"), (4, "Eve"), (5, ""), (6, "Al Ek"), (7, None)],
                                   "actor_id long, full_name string")
    log = spark.createDataFrame([(1, "Bo", 200, label % "male", 1), (2, "Eve", 200, label % "female", 1), (9, "Eve", 500, None, 2),
                                 (3, "Other", 200, label % "male", 9)], "response_id long, lookup_key string, status int, body string, t long")
    log = log.withColumn("fetched_at", F.timestamp_seconds("t")).drop("t")
    asked = []

    def service(keys):
        asked.extend(r.lookup_key for r in keys.collect())
        answered = F.col("lookup_key").isin("Zoe+Tal", "Eve")
        return keys.select("lookup_key", F.when(answered, 200).otherwise(404).alias("status"),
                           F.when(answered, label % "unknown").alias("body"))

    for ask in (service, None):  # the second run has no service at all
        if ask is None:
            asked_before, ask = list(asked), lambda keys: keys.select("lookup_key", F.lit(200).alias("status"), F.lit(label % "new").alias("body"))
        got = {r.actor_id: (r.asked, r.gender) for r in enrich.label_new_actors(spark, actors, log, ask, str(tmp_path), parts=3).collect()}
        assert got == {1: (True, "unknown"), 2: (True, "unknown"), 3: (False, "male"), 4: (True, "unknown"), 5: (True, " "),
                       6: (True, " "), 7: (False, " ")}
    assert sorted(asked) == sorted(asked_before) == ["", "Al+Ek", "Eve", "Zoe+Tal"]
    answers = spark.read.parquet(str(tmp_path / "answers"))
    assert sorted(r.response_id for r in answers.collect()) == [10, 11, 12, 13]
    assert answers.agg(F.min("fetched_at")).first()[0] > log.agg(F.max("fetched_at")).first()[0]


def test_live_answers_label_new_actors(spark, tmp_path):
    def resolver(keys):
        return pd.DataFrame({"status": [200] * len(keys), "body": ['{"data": {"FGNL": {"gender": "male"}}}'] * len(keys)})

    actors = spark.createDataFrame([(1, "Bo"), (2, "Eve")], "actor_id long, full_name string")
    log = spark.createDataFrame([], "response_id long, lookup_key string, status int, body string, fetched_at timestamp")
    got = enrich.label_new_actors(spark, actors, log, lambda keys: enrich.resolve_keys(keys, resolver, 2), str(tmp_path))
    assert {tuple(r) for r in got.collect()} == {(1, "Bo", True, "male"), (2, "Eve", True, "male")}
