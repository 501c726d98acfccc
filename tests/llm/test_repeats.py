import random
from collections import defaultdict

import pytest

from reelstar.llm import repeats, suffix_array, suffix_tree


def plain_repeats(texts, length):
    places = defaultdict(list)
    for i, t in enumerate(texts):
        for at in range(len(t) - length + 1):
            places[t[at:at + length] if isinstance(t, bytes) else tuple(t[at:at + length])].append((i, at))
    return sorted(p for found in places.values() if len(found) > 1 for p in found)


def test_finders_equal_plain_search(monkeypatch):
    rng = random.Random(5)
    for _ in range(150):
        length, letters = rng.choice([1, 2, 3, 9]), rng.choice([b"a", b"ab", b"abcd", b"xy\xfe"])
        base = bytes(rng.choice(letters) for _ in range(60))
        texts = [bytes(rng.choice(letters) for _ in range(rng.randint(0, 30))) + base[rng.randint(0, 30):rng.randint(20, 60)]
                 for _ in range(rng.randint(1, 6))]
        found = suffix_array.repeated_starts(texts, length)
        assert sorted(zip(*(x.tolist() for x in found))) == plain_repeats(texts, length)
        monkeypatch.setattr(suffix_tree, "TREE_LEAVES", rng.choice([3, 10, 1000]))
        words = [b" ".join(t[k:k + 1] for k in range(len(t))) for t in texts]
        found = suffix_tree.repeated_starts(words, length)
        assert sorted(zip(*(x.tolist() for x in found))) == plain_repeats([w.split() for w in words], length)


@pytest.mark.parametrize("unit", [repeats.BYTES, repeats.WORDS], ids=["bytes", "words"])
@pytest.mark.parametrize("shared", [repeats.SHARED_SEGMENTS, 1])
def test_removal_equals_plain_search(spark, sf01, unit, shared):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").limit(500).collect()]
    passage = " ".join(f"w{k}é" for k in range(70))
    rows += [(-1, None), (-2, ""), (-3, "ab " * 700), (-4, passage), (-5, f"x {passage} y"), (-6, f"{passage}\n{passage}"),
             (-7, "same row " + " ".join(map(str, range(200)))), (-7, "same row " + " ".join(map(str, range(200))))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, kept string")
    got = defaultdict(list)
    for r in repeats.without_repeats(docs, unit, shared=shared).collect():
        got[r.doc_id].append((bytes(r.kept), r.n_units, [tuple(s) for s in r.removed]))
    parts = [unit.split((t or "").encode()) for _, t in rows]
    gone = defaultdict(set)
    for i, at in plain_repeats(parts, unit.length):
        gone[i].update(range(at, at + unit.length))
    assert sum(map(len, got.values())) == len(rows) and len(gone) > 20
    for i, (key, _) in enumerate(rows):
        p = parts[i]
        kept = unit.glue.join([p[k:k + 1] if isinstance(p, bytes) else p[k] for k in range(len(p)) if k not in gone[i]])
        runs = sum(k - 1 not in gone[i] for k in gone[i])
        assert all((k, n, len(s), sum(b - a for a, b in s)) == (kept, len(p), runs, len(gone[i])) for k, n, s in got[key])


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeats.without_repeats(docs, repeats.BYTES).collect() == []
