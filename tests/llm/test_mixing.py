import random
from collections import Counter

from reelstar.llm import mixing


def strays(weights, size):
    """How far any source gets from its share of the slots, in blocks, over the first ``size`` slots."""
    runs = mixing.phases(dict.fromkeys(weights, size), weights)
    slots = {r["k"]: [] for r in runs}
    for run in runs:
        for j in range(run["last"] - run["first"]):
            slot = run["start"] + mixing.slot_of(j, run["steps"])
            if slot >= size:
                break
            slots[run["k"]].append(slot)
    assert sorted(x for s in slots.values() for x in s) == list(range(size))
    total = sum(weights.values())
    return max(max(abs(j - slot * weights[s] / total), abs(j + 1 - (slot + 1) * weights[s] / total))
               for s, own in slots.items() for j, slot in enumerate(own))


def test_no_source_strays_a_block_from_its_share():
    for weights in ({0: 7, 1: 2, 2: 1}, {k: 1 + k * k for k in range(12)}, {0: 500, **{k: 5 for k in range(1, 101)}},
                    {0: 9500 ** 0.5, **{k: 1000 ** 0.5 for k in range(1, 20)}}, {0: 1 / 3, **{k: 2 / 2997 for k in range(1, 1000)}}):
        assert strays(weights, 100_000) < 1


def test_uneven_weights_stay_within_two_blocks():
    rng = random.Random(1)
    for _ in range(50):
        assert strays({k: rng.random() ** 6 + 1e-9 for k in range(rng.randrange(2, 40))}, 5_000) < 1.7


def test_sources_of_any_size_fill_every_slot_once():
    blocks = {k: k * k % 97 for k in range(60)}
    runs = mixing.phases(blocks, {k: n ** 0.5 or 1 for k, n in blocks.items()})
    slots = [r["start"] + mixing.slot_of(j, r["steps"]) for r in runs for j in range(r["last"] - r["first"])]
    assert sorted(slots) == list(range(sum(blocks.values())))


def test_every_row_once_and_shares_hold(spark):
    rows = [(i, "a" if i % 3 else None if i % 2 else "b", "x") for i in range(30_000)] + [(5, "a", "x"), (None, "c", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, mix_note string")
    got = mixing.mix(docs, {"a": 1, "b": 2, None: 1, "c": 0.001}, block_rows=4).collect()
    assert Counter((r.doc_id, r.source) for r in got) == Counter((i, s) for i, s, _ in rows)
    assert len({(r.mix_slot, r.mix_row) for r in got}) == len(rows)
    source = {r.mix_slot: r.source for r in got}
    assert sorted(source) == list(range(len(source)))
    early = Counter(source[k] for k in range(1, 2000))
    assert abs(early["b"] - 1000) < 15 and abs(early["a"] - 500) < 15 and abs(early[None] - 500) < 15


def test_empty_table(spark):
    assert mixing.mix(spark.createDataFrame([], "doc_id long, source string")).collect() == []
