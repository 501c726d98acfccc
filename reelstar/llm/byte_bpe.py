"""Byte-level BPE: texts to token ids and back, losslessly.

The tokenizers library merges characters, not bytes, so every byte is given a
printable character of its own. The merge list is rebuilt from a rank file:
each way to cut a token into two known tokens is a merge, in rank order.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# The split pattern that belongs to the rank files: merges never cross its matches.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Pieces whose ids a task remembers; words repeat, so most are encoded once.
REMEMBERED_PIECES = 1 << 19
# Tokens in one batch handed back to Spark.
BATCH_TOKENS = 1 << 20


@lru_cache(maxsize=2)
def _splitter(last: int):
    """The split pattern for the ``re`` module, which is faster but lacks
    Unicode classes: each class is spelled out as its ranges of characters up
    to ``last``. Ranges within the first 65,536 are several times as fast."""
    every, spelled = "".join(map(chr, chain(range(0xD800), range(0xE000, last + 1)))), SPLIT_PATTERN
    ranges = {name: "".join(f"{re.escape(run[0])}-{re.escape(run[-1])}" for run in regex.findall(name + "+", every))
              for name in (r"\p{L}", r"\p{N}", r"\s")}
    spelled = spelled.replace(r"[^\s\p{L}\p{N}]", f"[^{''.join(ranges.values())}]")
    for name, chars in ranges.items():
        spelled = spelled.replace(name, f"[{chars}]")
    return re.compile(spelled.replace(r"\S", f"[^{ranges[r'\s']}]"))


def split_text(text: str) -> list[str]:
    return _splitter(0x10FFFF if re.search("[\U00010000-\U0010FFFF]", text) else 0xFFFF).findall(text)


def byte_characters() -> list[str]:
    """A printable character for each byte: itself where it is one, else the next from 256 up."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


@lru_cache(maxsize=2)
def _ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def _encoder(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use the cores
    from tokenizers import Tokenizer, models, pre_tokenizers

    ranks, shown = _ranks(path), byte_characters()
    spell = {token: "".join(shown[b] for b in token) for token in ranks}
    merges = [(spell[token[:cut]], spell[token[cut:]])
              for token in sorted(ranks, key=ranks.get) for cut in range(1, len(token))
              if token[:cut] in ranks and token[cut:] in ranks]
    tokenizer = Tokenizer(models.BPE({spell[t]: r for t, r in ranks.items()}, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    return tokenizer


@lru_cache(maxsize=2)
def _token_bytes(path: str) -> dict[int, bytes]:
    """Bytes of each id. Decoding needs no tokenizer."""
    return {i: token for token, i in _ranks(path).items()}


@lru_cache(maxsize=2)
def _known_pieces(path: str) -> dict[str, bytes]:
    return {}


def encode_text(text: str | None, ranks: str) -> np.ndarray:
    """Token ids of one text. Each match of the split pattern is encoded by itself."""
    known, pieces = _known_pieces(ranks), split_text(text or "")
    if new := list({p for p in pieces if p not in known}):
        if len(known) > REMEMBERED_PIECES:
            known.clear()
            new = list(set(pieces))
        found = _encoder(ranks).encode_batch_fast(new, add_special_tokens=False)
        known.update((p, np.array(e.ids, np.int32).tobytes()) for p, e in zip(new, found))
    return np.frombuffer(b"".join(map(known.__getitem__, pieces)), np.int32)


def token_spans(text: str | None, ranks: str) -> np.ndarray:
    """First and end character of each token of :func:`encode_text`, one row a
    token; tokens that share a split character all span it."""
    pieces = split_text(text or "")
    found = _encoder(ranks).encode_batch(pieces, add_special_tokens=False)
    starts = np.cumsum([0, *map(len, pieces)])
    return np.concatenate([np.zeros((0, 2), np.int32),
                           *(np.array(e.offsets) + at for e, at in zip(found, starts))]).astype(np.int32)


def _lists(arrays) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(arrays)))


def encode(docs: DataFrame, ranks: str, doc_id: str = "doc_id", text: str = "text",
           offsets: bool = False, digests: bool = False) -> DataFrame:
    """``doc_id`` and ``token_ids`` of every row, in any order.

    ``ranks`` is the path of a rank file that every executor can open. With
    ``offsets``, ``starts`` and ``ends`` give each token's characters; tokens
    that share a split character all span it. With ``digests``, ``ids_sha256`` is the digest
    of the ids as little-endian 32-bit integers. A null or empty text has no
    tokens. Special tokens in a text are ordinary text. Other columns are left out.
    """
    ints = T.ArrayType(T.IntegerType(), False)
    names = ["token_ids", "starts", "ends"] if offsets else ["token_ids"]
    digest = [T.StructField("ids_sha256", T.StringType())] if digests else []
    schema = T.StructType([docs.schema[doc_id], *(T.StructField(n, ints) for n in names), *digest])

    def run(batches):
        for batch in batches:
            rows, size, first = [], 0, 0
            for k, value in enumerate(batch.column(1)):
                ids = encode_text(value.as_py(), ranks)
                rows.append((ids, *(token_spans(value.as_py(), ranks).T if offsets else ())))
                size += len(ids)
                if size > BATCH_TOKENS or k + 1 == len(batch):
                    hashed = [pa.array([hashlib.sha256(r[0].astype("<u4")).hexdigest() for r in rows])] if digests else []
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(first, len(rows)), *map(_lists, zip(*rows)), *hashed], schema.names)
                    rows, size, first = [], 0, k + 1

    return docs.select(doc_id, text).mapInArrow(run, schema)


def decode_ids(ids, ranks: str, errors: str | None = None) -> bytes | str:
    """Bytes of the ids; with ``errors``, text, where 'replace' marks a character
    that the ids hold only in part."""
    data = b"".join(map(_token_bytes(ranks).__getitem__, ids))
    return data if errors is None else data.decode("utf-8", errors)


def decode(tokens: DataFrame, ranks: str, token_ids: str = "token_ids", out: str = "decoded",
           errors: str | None = None) -> DataFrame:
    """``tokens`` with ``out``: the bytes of ``token_ids``, or with ``errors`` their text.

    No tokens give an empty value and null ids give null. An unknown id fails the job.
    """
    kind = T.BinaryType() if errors is None else T.StringType()
    schema = T.StructType([*(f for f in tokens.schema if f.name != out), T.StructField(out, kind)])
    kept = [f.name for f in schema][:-1]

    def run(batches):
        for batch in batches:
            found = [None if ids is None else decode_ids(ids, ranks, errors)
                     for ids in (x.as_py() for x in batch.column(token_ids))]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in kept), pa.array(found, pa.binary() if errors is None else pa.string())],
                [*kept, out])

    return tokens.mapInArrow(run, schema)
