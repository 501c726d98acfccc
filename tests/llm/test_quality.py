import re
from collections import Counter

from pyspark.sql import functions as F

from reelstar.llm import quality

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = [None, "", " \n\t", "one", "a b c a b c", "a a a a a", "x y\nx y\n\nz\nx y", "né # * | É! A?", "  a b",
         "a b c d " * 400, "w" * 5000]


def counted(text):
    text = text or ""
    words = WORDS.findall(text)
    runs = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    often = Counter(runs)
    covered = {k + j for k, r in enumerate(runs) if often[r] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if WORDS.search(x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def test_statistics_equal_plain_counts(spark, sf01):
    made = spark.createDataFrame([(-i, t) for i, t in enumerate(TEXTS, 1)], "doc_id long, text string")
    docs = made.union(spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text"))
    docs = docs.withColumn("n_words", F.lit("clashing name"))
    for r in quality.text_statistics(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counted(r.text)


def test_rules_separate_held_out_labels(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2)) == 0
    rules = quality.learn_rules(quality.labelled_statistics(docs, labels.where(~held_out)))
    judged = quality.judge(docs.join(labels.where(held_out), "doc_id"), rules).where("NOT base_failed")
    bad, good = (judged.where(f"quality = {q}") for q in (0, 1))
    assert good.where("NOT kept").count() <= 0.01 * good.count()
    assert bad.where("kept").count() <= 0.1 * bad.count()


def test_no_labels_reject_nothing(spark):
    docs = spark.createDataFrame([(1, "a " * 60), (None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    rules = quality.learn_rules(quality.labelled_statistics(docs, labels))
    assert rules == []
    assert {(r.doc_id, r.rule) for r in quality.judge(docs, rules).collect()} == {(1, None), (None, None)}


def test_filtering_by_verdict_computes_statistics_once(spark):
    docs = spark.createDataFrame([(i, f"w{i} " + " ".join(f"a{k}" for k in range(400 * i))) for i in range(3)],
                                 "doc_id long, text string")
    rules = [(quality.Condition("symbols_per_word", True, 0.5),), (quality.Condition("repeat_share", True, 0.4),)]
    kept = quality.judge(docs, rules).where("kept AND n_words > 10 AND rule IS NULL")
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("xxhash64") == 1
    assert {r.doc_id for r in kept.collect()} == {1, 2}
    assert quality.judge(docs.limit(0), rules).where("kept").count() == 0
