"""Streams deliver files in waves with restarts in between; the final tables
equal the batch computation over all the input."""

import os

import pytest
from pyspark.sql import functions as F

from reelstar.plans.enrich import lookup_fallback
from reelstar.sources.feed import conform_feed, read_feed
from reelstar.streaming.labels import current_labels, start_label_upsert
from reelstar.streaming.landing import LANDED_COLUMNS, read_landed, start_feed_landing
from reelstar.streaming.months import current_month_counts, month_counts, start_month_counts


def _deliver(df, column, landing, waves=3):
    """Split rows into ``waves`` ranges of ``column`` and yield after writing each."""
    ordered = sorted(r[0] for r in df.select(column).distinct().collect())
    step = max(1, len(ordered) // waves + 1)
    for i in range(0, len(ordered), step):
        chunk = ordered[i:i + step]
        df.where(F.col(column).isin(chunk)).repartition(2).write.mode("append").parquet(landing)
        yield


@pytest.fixture
def dirs(tmp_path):
    return str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")


def test_feed_landing_exactly_once(spark, sf01, dirs):
    landing, out, ckpt = dirs
    raw = spark.read.parquet(os.path.join(sf01, "title_feed.parquet"))
    for _ in _deliver(raw, "source_file", landing):
        start_feed_landing(spark, landing, out, ckpt).awaitTermination()
    start_feed_landing(spark, landing, out, ckpt).awaitTermination()
    got = read_landed(spark, out)
    want = conform_feed(read_feed(spark, os.path.join(sf01, "title_feed.parquet"), keep=["source_file"]),
                        keep=["source_file"]).select(*LANDED_COLUMNS)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_label_upsert_matches_batch(spark, odd, dirs):
    landing, out, ckpt = dirs
    raw = spark.read.parquet(os.path.join(odd, "label_responses.parquet"))
    by_day = raw.withColumn("_day", F.to_date("fetched_at"))
    for _ in _deliver(by_day, "_day", landing, waves=4):
        start_label_upsert(spark, landing.rstrip("/"), out, ckpt).awaitTermination()
    got = {r.lookup_key: (r.status, r.label) for r in current_labels(spark, out).collect()}
    want = {r.lookup_key: (r.status, r.label) for r in lookup_fallback(raw).collect()}
    assert got == want


def test_month_counts_include_late_lines(spark, sf01, dirs):
    landing, out, ckpt = dirs
    raw = spark.read.parquet(os.path.join(sf01, "title_feed.parquet"))
    for _ in _deliver(raw, "source_file", landing):
        start_month_counts(spark, landing, out, ckpt).awaitTermination()
    got = {(r.year, r.month): r.titles for r in current_month_counts(spark, out).collect()}
    want = {(r.year, r.month): r.titles for r in month_counts(raw).collect()}
    assert got == want


def test_label_compaction_then_more_batches(spark, odd, dirs, tmp_path):
    from reelstar.streaming.labels import compact_labels
    landing, out, ckpt = dirs
    raw = spark.read.parquet(os.path.join(odd, "label_responses.parquet"))
    by_day = raw.withColumn("_day", F.to_date("fetched_at"))
    base = None
    for i, _ in enumerate(_deliver(by_day, "_day", landing, waves=4)):
        start_label_upsert(spark, landing, out, ckpt).awaitTermination()
        if i == 1:
            base = compact_labels(spark, out, str(tmp_path / "base1"))
    got = {r.lookup_key: (r.status, r.label) for r in current_labels(spark, out, base).collect()}
    want = {r.lookup_key: (r.status, r.label) for r in lookup_fallback(raw).collect()}
    assert got == want
    again = compact_labels(spark, out, str(tmp_path / "base2"), base)
    assert {r.lookup_key: (r.status, r.label) for r in current_labels(spark, out, again).collect()} == want


def test_month_counts_take_many_files_a_batch_and_few_state_partitions(spark, sf01, dirs):
    landing, out, ckpt = dirs
    raw = spark.read.parquet(os.path.join(sf01, "title_feed.parquet"))
    shuffles = spark.conf.get("spark.sql.shuffle.partitions")
    for part in raw.randomSplit([1.0, 1.0], seed=1):
        part.repartition(30).write.mode("append").parquet(landing)
        start_month_counts(spark, landing, out, ckpt, state_partitions=2).awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == shuffles
    assert {r.batch_id for r in spark.read.parquet(out).select("batch_id").distinct().collect()} == {0, 1}
    assert len([p for p in os.listdir(os.path.join(ckpt, "state", "0")) if p.isdigit()]) == 2
    got = {(r.year, r.month): r.titles for r in current_month_counts(spark, out).collect()}
    assert got == {(r.year, r.month): r.titles for r in month_counts(raw).collect()}


def test_feed_landing_takes_many_files_a_batch(spark, sf01, dirs):
    landing, out, ckpt = dirs
    raw = spark.read.parquet(os.path.join(sf01, "title_feed.parquet"))
    for part in raw.randomSplit([1.0, 1.0], seed=1):
        part.repartition(30).write.mode("append").parquet(landing)
        start_feed_landing(spark, landing, out, ckpt).awaitTermination()
    assert {f for f in os.listdir(os.path.join(ckpt, "commits")) if f.isdigit()} == {"0", "1"}
    landed = read_landed(spark, out).select("row_pos", "source_file")
    assert sorted(landed.collect()) == sorted(raw.select("row_pos", "source_file").collect())
