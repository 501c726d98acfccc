import hashlib

from pyspark.sql import functions as F

from reelstar.llm import fingerprints as fp
from reelstar.llm.queries import edit_likeness


def test_sums_and_order(spark):
    rows = [("A b. C d.\nE f.", "E f.\nC d. A b.", "A b.", "C d. E f."), ("x", "x", None, "x"), ("", None, "", "")]
    docs = spark.createDataFrame(rows, "a string, b string, c string, d string")
    for name in "abcd":
        docs = fp.with_fingerprint(docs, name, "f" + name)
    got = docs.select(F.col("fa") == F.col("fb"), fp.plus(F.col("fc"), F.col("fd")) == F.col("fa"),
                      fp.minus(F.col("fa"), F.col("fc")) == F.col("fd"), fp.likeness(F.col("fa"), F.col("fb"))).collect()
    assert [tuple(r) for r in got] == [(True, True, True, 1.0)] * 3


def test_sentences_of_other_scripts(spark):
    texts = ["你好。再见！", "नमस्ते। फिर मिलेंगे।", "مرحبا؟ نعم۔", None, ""]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, t string").orderBy("k")
    assert [len(r[0]) for r in docs.select(fp.sentences(F.col("t"))).collect()] == [2, 2, 2, 0, 0]


def test_counts_wrap_without_spilling(spark):
    full = [fp.PLACES] * (21 * fp.HASHES) + [1]
    one = [fp.ONES] * (21 * fp.HASHES) + [1]
    a, b = (F.array(*map(F.lit, x)) for x in (full, one))
    assert spark.range(1).select(fp.plus(a, b)).first()[0][:-1] == [0] * (21 * fp.HASHES)
    assert spark.range(1).select(fp.minus(fp.plus(a, b), b)).first()[0] == full


def test_edited_texts(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").orderBy("doc_id").collect()
    got = {r.doc_id: r for r in edit_likeness(spark, sf01).collect()}
    assert len(got) == len(docs)
    closer = 0
    for k, r in enumerate(docs):
        text, following = r.text or "", docs[(k + 1) % len(docs)].text or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert got[r.doc_id].n_chars == len(text)
        assert got[r.doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        closer += got[r.doc_id].near_edited > got[r.doc_id].near_next
    assert closer > 0.85 * len(docs)


def test_neighbours_with_gaps_ties_and_nulls(spark):
    keys = [None, -5, 0, 0, 1, 10**15, 10**15 + 1, *range(20_000, 60_000, 3)]
    docs = spark.createDataFrame([(k,) for k in keys], "doc_id long").repartition(7)
    got = fp.with_next(docs, ["doc_id"]).select("doc_id", "next_doc_id").collect()
    order = sorted(keys, key=lambda k: (k is not None, k))
    assert sorted(map(tuple, got), key=str) == sorted(zip(order, order[1:] + order[:1]), key=str)
