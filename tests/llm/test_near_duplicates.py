import random
import re

import pytest

from reelstar.llm.near_duplicates import components, largest_components, near_duplicate_groups


def shingles(text, length):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[k:k + length]) for k in range(max(1, len(words) - length + 1))} if words else set()


def plain_components(rows, length):
    sets = [(i, shingles(t, length)) for i, t in rows]
    root = {i: i for i, _ in rows}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for k, (i, x) in enumerate(sets):
        for j, y in sets[:k]:
            if x and y and 100 * min(len(x), len(y)) >= 80 * max(len(x), len(y)) and 100 * len(x & y) >= 80 * len(x | y):
                a, b = sorted((top(i), top(j)))
                root[b] = a
    return {i: (len(x), top(i)) for i, x in sets}


@pytest.mark.parametrize("length", [2, 5])
def test_groups_equal_plain_search(spark, sf01, length):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").collect()]
    rng = random.Random(2)
    base = [f"w{rng.randrange(500)}" for _ in range(120)]
    for k in range(150):  # one group with edits from none to many
        words = [w if rng.random() > k / 1000 else f"x{rng.randrange(900)}" for w in base]
        rows.append((5000 + k, " ".join(words)))
    rows += [(-1, None), (-2, " \n"), (-3, "Alone"), (-4, "aLONE"), (-5, "two words"), (-6, "É"), (-7, "é")]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=length).collect()
    want = plain_components(rows, length)
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_long_chains_end_in_one_component(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(200)] + [(500, 501), (7, 7)], "a long, b long")
    assert {tuple(r) for r in components(links).collect()} == {(k, 0) for k in range(1, 201)} | {(501, 500)}


def test_rows_without_id_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b"), (3, "a b"), (3, "a b")], "doc_id long, text string")
    got = sorted((tuple(r) for r in near_duplicate_groups(docs).collect()), key=str)
    assert got == [(3, 1, 3, True), (3, 1, 3, True), (None, 1, None, True)]
    assert near_duplicate_groups(docs.limit(0)).collect() == []


def test_related_texts_are_no_copies_by_default(spark):
    words = [f"w{k}" for k in range(200)]
    related = [f"x{k}" if k % 20 == 10 else w for k, w in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(related))], "doc_id long, text string")
    assert near_duplicate_groups(docs).where("kept").count() == 2
    assert near_duplicate_groups(docs, shingle_words=2).where("kept").count() == 1


def test_equally_large_components_are_settled_one_way(spark):
    rows = [(key, root) for key in range(50) for root in (key + 7, key + 3, key + 90)] + [(99, 1), (99, 1)]
    got = largest_components(spark.createDataFrame(rows, "key long, root long")).collect()
    assert {tuple(r) for r in got} == {(key, key + 3) for key in range(50)}
