import numpy as np

from reelstar.llm import cuckoo, line_index

SPACE = " \t\n\x0b\x0c\r"
LOWER = {c: c + 32 for c in range(65, 91)}


def plainly_kept(rows):
    """Text and dropped lines of each (doc_id, text)."""
    first = {}
    keys = [[x.strip(SPACE).translate(LOWER) for x in (text or "").split("\n")] for _, text in rows]
    for (doc_id, _), lines in zip(rows, keys):
        for key in lines:
            if doc_id is not None:
                first[key] = min(first.get(key, doc_id), doc_id)
    for (doc_id, text), lines in zip(rows, keys):
        kept = [x for x, key in zip((text or "").split("\n"), lines) if doc_id is None or len(key) < 10 or first[key] == doc_id]
        yield doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)


def indexed(docs, index):
    return sorted(((r.doc_id, r.kept, r.n_lines, r.n_dropped) for r in line_index.without_repeats(docs, index).collect()), key=repr)


LINES = ["Short", "  A longer line here\t", "a LONGER line here", "", "ÉCOLE normale É", "école normale é", "nine char", "ten chars.",
         "x" * 100_000, "\x85only a line\x85", "only a line"]
ROWS = [(k, "\n".join(LINES[k % 7:k % 7 + 4] * (1 + k % 2))) for k in range(60)] + [
    (None, "a longer line here"), (None, None), (100, None), (101, ""), (102, "\n\n"), (7, "ten chars.\r\na longer line here"),
    (103, "\n".join(LINES)), (104, "a longer line here\n" * 20_000)]


def test_equals_plain_dedup(spark, sf01):
    made = spark.createDataFrame(ROWS, "doc_id long, text string").selectExpr("*", "'clash' AS kept", "1 AS k1")
    for docs in (made, made.limit(0), spark.read.parquet(f"{sf01}/documents.parquet")):
        rows = [(r.doc_id, r.text) for r in docs.collect()]
        assert indexed(docs, line_index.insert(docs)) == sorted(plainly_kept(rows), key=repr)


def test_insertions_and_deletions(spark):
    """After every change the index answers as one built from what is there."""
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").where("doc_id IS NOT NULL")
    late, early, gone = docs.where("doc_id >= 20"), docs.where("doc_id < 20"), docs.where("doc_id % 3 = 0 OR doc_id < 5")
    index = line_index.insert(early, line_index.insert(late))
    assert indexed(docs, index) == sorted(plainly_kept([tuple(r) for r in docs.collect()]), key=repr)
    index = line_index.delete(index, gone.select("doc_id"))
    left = docs.join(gone, "doc_id", "left_anti")
    assert indexed(left, index) == sorted(plainly_kept([tuple(r) for r in left.collect()]), key=repr)
    fresh = line_index.insert(left)
    held = [sum(int((np.frombuffer(r.slots, np.uint16) > 0).sum()) for r in x.filters.collect()) for x in (index, fresh)]
    assert held[0] == held[1]
    index = line_index.insert(gone, index)
    assert indexed(docs, index) == sorted(plainly_kept([tuple(r) for r in docs.collect()]), key=repr)


def test_more_lines_than_the_filters_hold(spark, monkeypatch):
    monkeypatch.setattr(line_index, "SHARD_KEYS", 40)
    docs = spark.range(100).selectExpr("id AS doc_id", "concat('line number ', id, '\\nline number ', id % 90) AS text")
    index = line_index.insert(docs.where("doc_id % 2 = 0"))
    more = line_index.insert(docs.where("doc_id % 2 = 1"), index)
    assert more.shards > index.shards
    assert indexed(docs, more) == sorted(plainly_kept([tuple(r) for r in docs.collect()]), key=repr)


def test_filter_holds_what_it_was_given():
    draw = np.random.default_rng(3)
    home, prints = draw.integers(0, 1 << cuckoo.BUCKET_BITS, 400_000), draw.integers(1, 1 << 16, 400_000)
    home = np.minimum(home, cuckoo.other_bucket(home, prints))
    _, first = np.unique((home << 16) | prints, return_index=True)
    home, prints = home[first], prints[first]
    table, cut = cuckoo.empty(), 250_000
    cuckoo.add(table, home[:cut], prints[:cut])
    assert cuckoo.holds(table, home[:cut], prints[:cut]).all() and (table > 0).sum() == cut
    assert not cuckoo.holds(table, home[cut:], prints[cut:]).any()
    cuckoo.add(table, home[cut:], prints[cut:])
    assert cuckoo.holds(table, home, prints).all()
    cuckoo.remove(table, home[:cut], prints[:cut])
    assert (table > 0).sum() == len(home) - cut and cuckoo.holds(table, home[cut:], prints[cut:]).all()
    assert not cuckoo.holds(table, home[:cut], prints[:cut]).any()
