"""Aligning the tokens that two tokenizers make of the same texts, byte by byte.

Tokens and the bytes that they cover form sparse incidence matrices, one for each tokenizer. The product of one with
the other's transpose links the tokens that overlap, with the number of bytes shared. Incidence with groups, the
shortest stretches that both tokenizers end together, links all tokens of one group in the same way.

Neither tokenizer merges across a single space between two other characters, so texts are cut there.
The pieces repeat, and a worker seldom aligns one twice.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstar.llm.byte_bpe import byte_characters
from reelstar.llm.tables import stored

CUT = re.compile(r"(?<=\S) (?=\S)")
# Pieces whose alignment a worker remembers, and bytes of new pieces that are aligned at once.
REMEMBERED_PIECES, BLOCK_BYTES = 1 << 19, 1 << 20
# Entries of a product that are held at once, and links in one batch handed back to Spark.
PRODUCT_ENTRIES, BATCH_LINKS = 1 << 22, 1 << 19
# Id pairs, of 17 bytes each, that are sent to every task. More of them are joined by shuffling.
BROADCAST_PAIRS = 1 << 21

COLUMNS = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<long>"


@dataclass(frozen=True)
class Incidence:
    """A sparse matrix of zeros and ones: the columns of row i stand from ``starts[i]`` to ``starts[i + 1]``."""

    starts: np.ndarray
    columns: np.ndarray
    width: int

    def transposed(self) -> Incidence:
        rows = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        ends = np.cumsum(np.bincount(self.columns, minlength=self.width))
        return Incidence(np.append(0, ends), rows[np.argsort(self.columns, kind="stable")], len(self.starts) - 1)


def product(left: Incidence, right: Incidence) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows, columns and values of the entries of left x right that aren't zero, a block of rows at a time.

    As Gustavson has it, a row of the product is the sum of those rows of ``right`` that the row of ``left`` names.
    """
    sizes = np.diff(right.starts)[left.columns]
    before = np.append(0, np.cumsum(sizes))[left.starts]
    row, rows = 0, len(left.starts) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(before, before[row] + PRODUCT_ENTRIES, "right")) - 1)
        named = slice(left.starts[row], left.starts[end])
        size, of = sizes[named], np.repeat(np.arange(row, end), np.diff(left.starts[row:end + 1]))
        skip = np.repeat(right.starts[left.columns[named]] - (np.cumsum(size) - size), size)
        entries = np.repeat(of, size) * right.width + right.columns[skip + np.arange(len(skip))]
        if (entries[1:] < entries[:-1]).any():
            entries.sort()
        first = np.flatnonzero(np.append(True, entries[1:] != entries[:-1])[:len(entries)])
        yield *np.divmod(entries[first], right.width), np.diff(np.append(first, len(entries)))
        row = end


def tokens_by_byte(sizes: np.ndarray) -> Incidence:
    """Which bytes each token covers, for tokens of these sizes that stand one after another."""
    ends = np.append(0, np.cumsum(sizes))
    return Incidence(ends, np.arange(ends[-1]), int(ends[-1]))


def _sizes(table: dict[int, bytes]) -> np.ndarray:
    """The number of bytes of each id."""
    return np.array([len(table.get(i, b"")) for i in range(max(table) + 1)])


@lru_cache(maxsize=2)
def _byte_level(path: str):
    """An encoder of texts that adds nothing to them, and the bytes of each id and their number."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use the cores
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    of = {c: b for b, c in enumerate(byte_characters())}
    table = {i: bytes(of[c] for c in t) if all(c in of for c in t) else t.encode() for t, i in tokenizer.get_vocab().items()}
    return lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)], table, _sizes(table)


@lru_cache(maxsize=2)
def _piece_level(path: str):
    """An encoder that adds a space before each text, the bytes of each id and their number, and whether texts may be
    cut at spaces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    table = {i: bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode()
             for i, p in enumerate(names)}
    cuttable = not any(re.search("[^▁]▁", p) for p in names)
    return lambda texts: model.encode(texts, num_threads=1), table, _sizes(table), cuttable


def piece_count(path: str) -> int:
    """The size of the piece tokenizer's vocabulary."""
    return len(_piece_level(path)[1])


@lru_cache(maxsize=2)
def _known_pieces(byte_level: str, piece_level: str, link_by: str) -> dict[str, tuple | None]:
    return {}


def _align(pieces: list[str], byte_level: str, piece_level: str, link_by: str) -> Iterator[tuple | None]:
    """For each piece its groups as text, the numbers of tokens, groups and links, and its id pairs with
    their links; None where the two tokenizers don't give back the same bytes."""
    (encode_a, bytes_a, sizes_a), (encode_b, bytes_b, sizes_b, _) = _byte_level(byte_level), _piece_level(piece_level)
    found, same = (encode_a([" " + p for p in pieces]), encode_b(pieces)), []
    for piece, a, b in zip(pieces, *found):
        whole = b" " + piece.encode()
        same.append(b"".join(map(bytes_a.get, a)) == whole == b"".join(map(bytes_b.get, b)))
    ids, sizes, owner = [], [], []
    for side, table in zip(found, (sizes_a, sizes_b)):
        kept = [x if ok else [] for x, ok in zip(side, same)]
        ids.append(np.array([i for x in kept for i in x], np.int64))
        sizes.append(table[ids[-1]])
        owner.append(np.repeat(np.arange(len(pieces)), [len(x) for x in kept]))
    ends = [np.cumsum(s) for s in sizes]
    joint = np.intersect1d(*ends, assume_unique=True)
    group = [np.searchsorted(joint, e) for e in ends]
    if link_by == "byte":
        a, b = map(tokens_by_byte, sizes)
    else:
        a, b = (Incidence(np.arange(len(g) + 1), g, len(joint)) for g in group)
    n_links, width = np.zeros(len(pieces), np.int64), len(bytes_b)
    keys, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for row, column, _ in product(a, b.transposed()):
        n_links += np.bincount(owner[0][row], minlength=len(pieces))
        key, n = np.unique((owner[0][row] * len(bytes_a) + ids[0][row]) * width + ids[1][column], return_counts=True)
        keys.append(key)
        counts.append(n)
    key, place = np.unique(np.concatenate(keys), return_inverse=True)
    times = np.bincount(place, np.concatenate(counts), len(key)).astype(np.int64)
    piece, pair = np.divmod(key, len(bytes_a) * width)
    cuts = np.searchsorted(piece, np.arange(len(pieces) + 1))

    # Tokens of both sides in one row: those of a group on the one side, then those on the other.
    place = (np.arange(len(ids[0])) + np.searchsorted(group[1], group[0]),
             np.arange(len(ids[1])) + np.searchsorted(group[0], group[1], "right"))
    shown = np.empty(len(ids[0]) + len(ids[1]), object)
    for at, side, of, mark in zip(place, ids, group, "|;"):
        last = np.append(of[1:] != of[:-1], True)[:len(of)]
        shown[at] = [f"{i}{mark if end else ','}" for i, end in zip(side.tolist(), last.tolist())]
    n_a, n_b = (np.bincount(o, minlength=len(pieces)) for o in owner)
    n_groups = np.bincount(owner[0][np.flatnonzero(np.isin(ends[0], joint, assume_unique=True))], minlength=len(pieces))
    numbers = np.stack([n_a, n_b, n_groups, n_links], 1).tobytes()
    shown, pair, times = shown.tolist(), pair.tobytes(), times.tobytes()
    at, cuts = np.append(0, np.cumsum(n_a + n_b)).tolist(), (8 * cuts).tolist()
    for k, ok in enumerate(same):
        yield ("".join(shown[at[k]:at[k + 1]])[:-1], numbers[32 * k:32 * k + 32], pair[cuts[k]:cuts[k + 1]],
               times[cuts[k]:cuts[k + 1]]) if ok else None


def _blocks(pieces: list[str]) -> Iterator[list[str]]:
    block, size = [], 0
    for piece in pieces:
        block.append(piece)
        size += len(piece) + 1
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def align(docs: DataFrame, byte_level: str, piece_level: str, text: str = "text", link_by: str = "byte") -> DataFrame:
    """``docs`` without ``text``, with how the tokens of a byte-level tokenizer (A, a ``tokenizers`` file) and of a
    piece tokenizer (B, a ``sentencepiece`` model) match. Both encode a space and the text.

    ``groups`` lists ids as ``a1,a2|b1;a3|b2,b3``: a group ends wherever tokens of both end. ``pairs`` holds each id
    pair with a link, as A's id times the size of B's vocabulary plus B's id, and ``times`` the pair's number of links.
    Tokens are linked when they share a byte or, with ``link_by="group"``, a group. Texts that are null, empty or not
    given back byte for byte by both have no tokens. Clashing columns of ``docs`` are replaced.
    """
    names = [c.split()[0] for c in COLUMNS.split(", ")]
    kept = docs.drop(*names)
    others = [c for c in kept.columns if c != text]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != text), COLUMNS])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _known_pieces(byte_level, piece_level, link_by)
        cuttable = _piece_level(piece_level)[3]

        def texts_together(column: pa.Array) -> Iterator[list[list[str]]]:
            """Pieces of each text, for as many texts as are looked up at once."""
            group, size = [], 0
            for value in (v.as_py() for v in column):
                group.append((CUT.split(value) if cuttable else [value]) if value else [])
                size += len(value or "")
                if size >= BLOCK_BYTES:
                    yield group
                    group, size = [], 0
            yield group

        def remember(group: list[list[str]]) -> None:
            if len(known) > REMEMBERED_PIECES:
                known.clear()
            for block in _blocks(list({p for pieces in group for p in pieces if p not in known})):
                known.update(zip(block, _align(block, byte_level, piece_level, link_by)))

        def aligned(pieces: list[str]) -> tuple:
            found = [known[p] for p in pieces]
            if not found or None in found:
                return np.zeros(4, np.int64), "", np.zeros(0, np.int64), np.zeros(0, np.int64)
            groups, numbers, pairs, times = zip(*found)
            pairs, place = np.unique(np.frombuffer(b"".join(pairs), np.int64), return_inverse=True)
            times = np.bincount(place, np.frombuffer(b"".join(times), np.int64)).astype(np.int64)
            return np.frombuffer(b"".join(numbers), np.int64).reshape(-1, 4).sum(0), ";".join(groups), pairs, times

        def packed(batch: pa.RecordBatch, rows: list[tuple]) -> pa.RecordBatch:
            numbers, groups, pairs, times = zip(*rows)
            ends = pa.array(np.append(0, np.cumsum([len(p) for p in pairs])), pa.int32())
            return pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in others), *map(pa.array, np.stack(numbers, 1)), pa.array(groups),
                 *(pa.ListArray.from_arrays(ends, pa.array(np.concatenate(x))) for x in (pairs, times))], [*others, *names])

        for batch in batches:
            rows, first, links = [], 0, 0
            for group in texts_together(batch.column(text)):
                remember(group)
                for pieces in group:
                    rows.append(aligned(pieces))
                    links += int(rows[-1][0][3])
                    if links >= BATCH_LINKS or first + len(rows) == batch.num_rows:
                        yield packed(batch.slice(first, len(rows)), rows)
                        rows, first, links = [], first + len(rows), 0

    return kept.mapInArrow(run, schema)


def pair_counts(aligned: DataFrame, pieces: int) -> DataFrame:
    """``pair``, its number of links ``count`` in all texts, and ``best``: no pair of the same B id, of ``pieces`` ids,
    has more. There are at most as many rows as vocabulary pairs, whatever the texts."""
    links = aligned.select(F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("times").alias("n"))))
    counts = stored(links.toDF("pair", "n").groupBy("pair").agg(F.sum("n").alias("count")), "token-pairs")
    of = (F.col("pair") % pieces).alias("_b")
    highest = counts.groupBy(of).agg(F.max("count").alias("_highest"))
    return counts.select("*", of).join(highest, "_b").select("pair", "count", (F.col("count") == F.col("_highest")).alias("best"))


def with_pair_counts(aligned: DataFrame, pieces: int) -> DataFrame:
    """``aligned`` (stored) with ``n_best``, its links whose id pair is the best of its B id in all texts, and
    ``count_sum``, the sum of the pairs' counts over its links."""
    rows = stored(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned-tokens")
    counts = stored(pair_counts(rows, pieces), "token-pair-counts")
    links = rows.select("_row", F.inline(F.arrays_zip("pairs", "times"))).toDF("_row", "pair", "n")
    sums = links.join(F.broadcast(counts) if counts.count() <= BROADCAST_PAIRS else counts, "pair").groupBy("_row").agg(
        F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum"))
    found = rows.drop("pairs", "times", "n_best", "count_sum").join(sums, "_row", "left").drop("_row")
    return found.fillna(0, ["n_best", "count_sum"])
