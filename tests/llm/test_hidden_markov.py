import itertools
import math
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelstar.llm import hidden_markov as hmm


@pytest.fixture
def model():
    rng = np.random.default_rng(4)
    a, b, c = rng.random(3), rng.random((3, 3)), rng.random((5, 3))
    return hmm.Model(a / a.sum(), b / b.sum(axis=1, keepdims=True), c / c.sum(axis=0))


def paths(model, seq):
    for path in itertools.product(range(3), repeat=len(seq)):
        p = model.start[path[0]] * math.prod(model.emit[s, k] for s, k in zip(seq, path))
        yield path, p * math.prod(model.move[i, j] for i, j in zip(path, path[1:]))


def test_likelihood_and_counts_equal_sums_over_paths(model):
    sequences = [np.array(s) for s in ([0, 1, 2, 4], [3], [2, 2, 4], [1, 0, 3, 2, 4])]
    want = [math.log10(sum(p for _, p in paths(model, s))) for s in sequences]
    assert np.allclose(hmm.log_likelihoods(model, sequences), want)
    emitted, starts, moved = np.zeros((5, 3)), np.zeros(3), np.zeros((3, 3))
    for s in sequences:
        total = sum(p for _, p in paths(model, s))
        for path, p in paths(model, s):
            starts[path[0]] += p / total
            for symbol, k in zip(s, path):
                emitted[symbol, k] += p / total
            for i, j in zip(path, path[1:]):
                moved[i, j] += p / total
    found = np.zeros((5, 3))
    got = hmm.expected_counts(model, sequences, found)
    assert np.allclose(got[0], starts) and np.allclose(got[1], moved) and np.allclose(found, emitted)


def test_a_task_holds_few_tokens_values_at_once(model):
    texts = [np.arange(k % 900 + 100, dtype=np.int32) % 5 for k in range(2000)]  # 1.1 million tokens
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.list_(pa.int32()))], ["symbols"])
    tracemalloc.start()
    (got,) = hmm._training_round(model)([batch])
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 20e6
    emitted = [sum(got.column(f"s{k}")[s].as_py() for k in range(3)) for s in range(5)]
    assert np.allclose(emitted, np.bincount(np.concatenate(texts)), rtol=1e-5)


@pytest.mark.parametrize("symbol_words", [hmm.SYMBOL_WORDS, 300])
def test_scores_of_documents(spark, sf01, symbol_words):
    odd = [(-1, None), (-2, ""), (-3, "never seen wörd"), (-4, "É the THE")]
    docs = spark.createDataFrame(odd, "doc_id long, text string").union(
        spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text"))
    texts = dict(map(tuple, docs.collect()))
    tokens = {i: [*hmm.words_of(t), None] for i, t in texts.items()}
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in texts}
    c = Counter(w for i, t in tokens.items() if not held[i] for w in t)
    n = sum(c.values())
    got = hmm.score(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, symbol_words=symbol_words).collect()
    assert len(got) == len(texts)
    for r in got:
        t = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[r.doc_id], len(t), sum(c[w] > 0 for w in t), n)
        assert math.isclose(r.base_score, sum(math.log10((c[w] + 1) / (n + len(c) + 1)) for w in t), rel_tol=1e-9)
    unseen = [r for r in got if r.held_out]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert hmm.score(docs, F.lit(False)).collect() == []
