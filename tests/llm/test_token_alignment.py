import os
import re
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reelstar.llm import token_alignment as ta
from reelstar.llm.byte_bpe import byte_characters

A, B = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
PIECES = 32_000


def plainly_aligned(texts, by_group=False):
    """Groups and linked id pairs of each text, from whole texts and byte ranges."""
    a, b = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B)
    a.encode_special_tokens = True
    of = {c: i for i, c in enumerate(byte_characters())}
    for text in texts:
        sides = []
        for ids, name in ((a.encode(" " + (text or ""), add_special_tokens=False).ids, a.id_to_token),
                          (b.encode(text or ""), b.id_to_piece)):
            parts = [bytes(of[c] for c in name(i)) if name == a.id_to_token
                     else bytes([int(name(i)[3:5], 16)]) if re.fullmatch("<0x..>", name(i))
                     else name(i).replace("▁", " ").encode() for i in ids]
            sides.append((ids, list(accumulate(map(len, parts), initial=0)), b"".join(parts)))
        if not text or not sides[0][2] == sides[1][2] == (" " + text).encode():
            yield [], Counter()
            continue
        joint = sorted(set(sides[0][1]) & set(sides[1][1]))
        groups = [[[i for i, s in zip(ids, ends) if lo <= s < hi] for ids, ends, _ in sides] for lo, hi in zip(joint, joint[1:])]
        (x, p, _), (y, q, _) = sides
        yield groups, Counter((i, j) for g in groups for i in g[0] for j in g[1]) if by_group else Counter(
            (i, j) for k, i in enumerate(x) for m, j in enumerate(y) if max(p[k], q[m]) < min(p[k + 1], q[m + 1]))


TEXTS = [None, "", " ", "a", "  two  spaces ", "\n\tx\n y", "a▁b", "<s> </s> <unk> <0x0A> <|endoftext|>", "ﬁ Ａ é 😀 日本語。中文",
         "don't 's 12 345", "\x00\x1c x\x85 　y", "abc " * 200, "the cat the cat"]


@pytest.mark.parametrize("link_by", ["byte", "group"])
def test_equals_plain_alignment(spark, sf01, link_by):
    texts = TEXTS + [r.text[:2000] for r in spark.read.parquet(f"{sf01}/documents.parquet").limit(60).collect()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'clash' AS pairs")
    expected = dict(enumerate(plainly_aligned(texts, link_by == "group")))
    corpus = sum((links for _, links in expected.values()), Counter())
    best = Counter()
    for (_, b), n in corpus.items():
        best[b] = max(best[b], n)
    aligned = ta.align(docs, A, B, link_by=link_by)
    for r in aligned.collect():
        groups, links = expected[r.doc_id]
        assert r.groups == ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        assert Counter({divmod(p, PIECES): n for p, n in zip(r.pairs, r.times)}) == links
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (
            sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), links.total())
    for r in ta.with_pair_counts(aligned, PIECES).collect():
        links = expected[r.doc_id][1]
        assert r.count_sum == sum(n * corpus[p] for p, n in links.items())
        assert r.n_best == sum(n for p, n in links.items() if corpus[p] == best[p[1]])


def test_product_equals_dense_product(monkeypatch):
    monkeypatch.setattr(ta, "PRODUCT_ENTRIES", 7)
    draw = np.random.default_rng(5)
    for _ in range(50):
        dense = [draw.random(shape) < 0.3 for shape in ((6, 9), (9, 5))]
        a, b = (ta.Incidence(np.append(0, np.cumsum(d.sum(1))), np.nonzero(d)[1], d.shape[1]) for d in dense)
        got = np.zeros((6, 5), int)
        for row, column, value in ta.product(a, b):
            got[row, column] = value
        assert (got == dense[0].astype(int) @ dense[1].astype(int)).all()
        back = b.transposed().transposed()
        assert (back.starts == b.starts).all() and (back.columns == b.columns).all()


def test_long_and_missing_texts(spark):
    docs = spark.createDataFrame([(None, "word " * 200_000), (1, "z" * 300_000), (1, None)], "doc_id long, text string")
    got = ta.with_pair_counts(ta.align(docs, A, B), PIECES).collect()
    assert len(got) == 3 and {r.n_links > 0 for r in got if r.groups} == {True}
    assert ta.with_pair_counts(ta.align(docs.limit(0), A, B), PIECES).count() == 0
