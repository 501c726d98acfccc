import re
from collections import Counter

import numpy as np
import xxhash

from reelstar.llm import collocations

SPLIT, WORD = re.compile(r"[.,;:!?\x0A-\x0D]"), re.compile(r"[^\x20\x09]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def plainly_mined(rows, min_count=10, top=2000):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in SPLIT.split((text or "").translate(LOWER)):
            words = WORD.findall(piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i:i + k])) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    often = {k: n for k, n in counts.items() if n >= min_count and len(k[1]) > 1}
    longer = Counter()
    for (lang, words), n in often.items():
        if len(words) == 3:
            for part in (words[:2], words[1:]):
                longer[lang, part] = max(longer[lang, part], n)
    found = {}
    for (lang, words), a in often.items():
        if 100 * longer[lang, words] < 50 * a:
            sides = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
            score, _, l, r = min((1000000 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(sides))
            found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return {(lang, rank, phrase.decode(), -a, l, r, totals[lang], -score) for lang, rows in found.items()
            for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top], 1)}


def test_equals_plain_mining(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    got = {tuple(r) for r in collocations.collocations(docs).collect()}
    assert got == plainly_mined((r.lang, r.text) for r in docs.select("lang", "text").collect())


def test_odd_texts(spark):
    rows = [(None, "A b\tC. a B c"), ("und", "a b  c,a b c"), ("x", None), ("x", ""), ("x", " .,\n"), ("é", "É é É é é"),
            ("x", "one two\x0bone two\x85one two"), ("x", "k " * 50_000), ("x", "z" * 5_000_000)] + [("x", "p q r s")] * 4
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "'clash' AS phrase", "1 AS n")
    for top in (3, 2000):
        got = {tuple(r) for r in collocations.collocations(docs, min_count=2, top=top).collect()}
        assert got == plainly_mined(rows, 2, top)
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_phrases_missing_from_the_sample_are_found(spark):
    # One text falls into one part of the sample: most phrases below are proposed by no sample.
    rows = [("x", f"left{i} right{i} end{i}. " * 12) for i in range(40)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    found = collocations.frequent_phrases(docs).where("words = 3")
    assert {(r.phrase, r.n) for r in found.collect()} == {(f"left{i} right{i} end{i}", 12) for i in range(40)}


def test_only_phrases_of_frequent_keys_are_counted_as_text(spark):
    rows = [("x", f"often said rare{i}. " * (1 + i % 2)) for i in range(30)]
    texts = spark.createDataFrame(rows, "lang string, text string").selectExpr("lang", "cast(text AS binary) AS text")
    keys = collocations._frequent_keys(texts, 10, range(1, 3), None)
    table = collocations._marked(np.zeros(1 << (collocations.TABLE_BITS - 6), np.uint64), keys)
    seed = xxhash.xxh64_intdigest("x", 42)
    counted = [(p, n) for phrases, times in collocations.phrase_counts(b"often said rare1. often said rare2", seed, 3, table)
               for p, n in zip(phrases.to_pylist(), times.tolist())]
    assert keys.count() == 3
    assert sorted(counted) == [(b"", 6), (b"often", 2), (b"often said", 2), (b"said", 2)]
