import hashlib
import os

import pytest
import tiktoken

from reelstar.llm import byte_bpe
from reelstar.llm.queries import multilingual_ranks

TEXTS = [None, "", " ", "don't  stop\n\n x", "né 日本語 😀 ��", "<|endoftext|>", "a" * 3000, "\x1c\x00   b",
         "ab 12½ " * 500]


@pytest.fixture(scope="module")
def reference():
    ranks = byte_bpe._ranks(multilingual_ranks())
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_round_trip_and_ids(spark, reference):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, decoded string")
    tokens = byte_bpe.encode(docs, multilingual_ranks())
    got = {r.doc_id: r for r in byte_bpe.decode(tokens, multilingual_ranks()).collect()}
    for i, text in enumerate(TEXTS):
        assert got[i].token_ids == reference.encode_ordinary(text or "")
        assert got[i].decoded == (text or "").encode()


def test_documents_match(spark, sf01, reference):
    docs = spark.read.parquet(os.path.join(sf01, "documents.parquet"))
    got = dict(map(tuple, byte_bpe.encode(docs, multilingual_ranks()).collect()))
    assert all(got[r.doc_id] == reference.encode_ordinary(r.text or "") for r in docs.select("doc_id", "text").collect())


def test_split_characters(spark):
    ranks = multilingual_ranks()
    ids = byte_bpe.encode_text("😀", ranks).tolist()
    assert len(ids) > 1 and byte_bpe.decode_ids(ids[:1], ranks, "replace") == "�"
    docs = spark.createDataFrame([(1, "né 😀!")], "doc_id long, text string")
    row = byte_bpe.encode(docs, ranks, offsets=True).first()
    spans = list(zip(row.starts, row.ends))
    assert [(0, 2), (4, 5)] == [spans[0], spans[-1]] and sum(s[1] == 4 for s in spans) >= 2


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert byte_bpe.decode(byte_bpe.encode(docs, multilingual_ranks()), multilingual_ranks()).collect() == []


def test_digests_and_decoding_without_a_tokenizer(spark, reference):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    for row in byte_bpe.encode(docs, multilingual_ranks(), digests=True).collect():
        ids = reference.encode_ordinary(TEXTS[row.doc_id] or "")
        assert row.token_ids == ids
        assert row.ids_sha256 == hashlib.sha256(b"".join(i.to_bytes(4, "little") for i in ids)).hexdigest()
    byte_bpe._encoder.cache_clear()
    byte_bpe._token_bytes.cache_clear()
    assert byte_bpe.decode_ids(reference.encode_ordinary("né 日本"), multilingual_ranks()) == "né 日本".encode()
    assert byte_bpe._encoder.cache_info().currsize == 0
