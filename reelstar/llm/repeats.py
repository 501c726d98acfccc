"""Removing long passages that occur more than once, within one document or across many.

Only places that share an anchor (see ``segments``) can hold the same passage, so
documents first give up short rows of anchors, and only segments whose
anchor comes again send their text. Segments with one anchor then meet in a task,
which finds the repeats among them. Equal segments send one text for all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstar.llm import suffix_array, suffix_tree
from reelstar.llm.segments import RollingHash, byte_symbols, mix, segments, word_symbols
from reelstar.llm.tables import stored

# Different segments of one anchor that may meet in a task. Beyond it, every
# window of these segments is dealt out by its own hash instead.
SHARED_SEGMENTS = 4000
# Bytes of segments searched at once.
BLOCK_BYTES = 1 << 21


@dataclass(frozen=True)
class Unit:
    """What passages are measured in, and how repeats among texts are found."""

    symbols: Callable[[bytes], np.ndarray]
    split: Callable[[bytes], bytes | list[bytes]]
    glue: bytes
    length: int
    gram: int
    find: Callable[[list[bytes], int], tuple[np.ndarray, np.ndarray]]

    def join(self, parts: bytes | list[bytes]) -> bytes:
        return parts if isinstance(parts, bytes) else self.glue.join(parts)


BYTES = Unit(byte_symbols, bytes, b"", 400, 200, suffix_array.repeated_starts)
WORDS = Unit(word_symbols, bytes.split, b" ", 35, 10, suffix_tree.repeated_starts)

SPANS = "_key long, first long, end long"


def merged(firsts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans that touch or overlap as one, in order."""
    if not len(firsts):
        return firsts, ends
    order = np.argsort(firsts, kind="stable")
    firsts, reach = firsts[order], np.maximum.accumulate(ends[order])
    new = np.append(True, firsts[1:] > reach[:-1])
    return firsts[new], reach[np.append(np.flatnonzero(new)[1:] - 1, len(reach) - 1)]


def _batch(names: list[str], *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)


def _combined(keys: np.ndarray, anchor: np.ndarray, first: np.ndarray, end: np.ndarray, digest: np.ndarray) -> pa.RecordBatch:
    """One batch's segments, of which equal ones are counted on the first of them.

    The others are known to repeat and need not meet it again, so they get anchors of their
    own. A text of one phrase over and over then doesn't send all its segments to one task.
    """
    order = np.argsort(digest, kind="stable")
    new = np.append(True, (digest[order[1:]] != digest[order[:-1]]) | (anchor[order[1:]] != anchor[order[:-1]]))
    heads = np.flatnonzero(new)
    times, again = np.full(len(order), 2), order[~new]
    times[order[heads]] = np.diff(np.append(heads, len(order)))
    anchor = anchor.copy()
    anchor[again] = mix(keys[again].astype(np.uint64) + mix(first[again].astype(np.uint64)))
    return _batch(["_key", "anchor", "digest", "first", "end", "times"], keys, anchor.view(np.int64),
                  digest.view(np.int64), first, end, times)


def _anchors(unit: Unit):
    def run(batches):
        for batch in batches:
            found, keys = [], []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows = segments(unit.symbols((text.as_py() or "").encode()), unit.length, unit.gram)
                if len(rows[0]):
                    found.append(rows)
                    keys.append(np.full(len(rows[0]), key))
            if found:
                yield _combined(np.concatenate(keys), *map(np.concatenate, zip(*found)))
    return run


def _cut_segments(unit: Unit):
    def run(batches):
        names = ["_key", "anchor", "first", "copies", "content"]
        for batch in batches:
            rows, size = [], 0
            for key, text, wanted in zip(*(batch.column(k) for k in range(3))):
                key, parts = key.as_py(), unit.split((text.as_py() or "").encode())
                for s in wanted.as_py():
                    content = unit.join(parts[s["first"]:s["end"]])
                    rows.append((key, s["anchor"], s["first"], s["copies"], content))
                    size += len(content)
                if size > BLOCK_BYTES:
                    yield _batch(names, *zip(*rows))
                    rows, size = [], 0
            if rows:
                yield _batch(names, *zip(*rows))
    return run


def _search_blocks(unit: Unit):
    """Repeats among segments that arrive in the order of their anchors."""
    def search(rows: list[tuple]) -> pa.RecordBatch:
        text, start = unit.find([r[4] for r in rows], unit.length)
        alone = np.array([r[3] == 1 for r in rows], bool)[text]  # copies are repeats as a whole already
        text, start = text[alone], start[alone]
        # One run of windows after another gives one span.
        new = np.append(True, (text[1:] != text[:-1]) | (start[1:] > start[:-1] + unit.length)) if len(text) else text
        heads = np.flatnonzero(new)
        tails = np.append(heads[1:] - 1, len(text) - 1) if len(text) else heads
        keys, offsets = (np.array([r[k] for r in rows], np.int64)[text[heads]] for k in (0, 2))
        return _batch(["_key", "first", "end"], keys, offsets + start[heads], offsets + start[tails] + unit.length)

    def run(batches):
        rows, size, anchor = [], 0, None
        for batch in batches:
            for row in zip(*(batch.column(k).to_pylist() for k in range(5))):
                if size > BLOCK_BYTES and row[1] != anchor:
                    yield search(rows)
                    rows, size = [], 0
                rows.append(row)
                size, anchor = size + len(row[4]), row[1]
        if rows:
            yield search(rows)
    return run


def _windows(unit: Unit):
    """Every window of the segments, as two hashes."""
    def run(batches):
        for batch in batches:
            for key, _, first, _, content in zip(*(batch.column(k).to_pylist() for k in range(5))):
                hashes = RollingHash(unit.symbols(content))
                at = np.arange(len(hashes.sums) - unit.length)
                half = at + unit.length // 2
                yield _batch(["_key", "first", "head", "tail"], np.full(len(at), key), at + first,
                             hashes.runs(at, half).view(np.int64), hashes.runs(half, at + unit.length).view(np.int64))
    return run


def repeated_spans(texts: DataFrame, unit: Unit, shared: int = SHARED_SEGMENTS) -> DataFrame:
    """``_key`` and ``_spans`` (first and end, in units, merged and in order) of what occurs again.

    ``texts`` holds ``_key`` and ``text``. Keys without repeats are left out.
    """
    anchors = texts.mapInArrow(_anchors(unit), "_key long, anchor long, digest long, first long, end long, times long")
    same = Window.partitionBy("anchor", "digest")
    met = (anchors.repartition("anchor")
           .withColumns({"copies": F.sum("times").over(same), "nth": F.row_number().over(same.orderBy("_key", "first"))})
           .withColumn("texts", F.sum(F.when(F.col("nth") == 1, 1).otherwise(0)).over(Window.partitionBy("anchor")))
           .where("copies > 1 OR texts > 1").drop("digest", "times"))
    met = stored(met, "repeat-segments")
    wanted = (met.where("nth = 1 AND texts > 1").withColumn("hot", F.col("texts") > shared)
              .groupBy("_key", "hot").agg(F.collect_list(F.struct("anchor", "first", "end", "copies")).alias("wanted")))
    schema = "_key long, anchor long, first long, copies long, content binary"

    def contents(hot: bool) -> DataFrame:
        return (texts.join(wanted.where(F.col("hot") == hot), "_key").select("_key", "text", "wanted")
                .mapInArrow(_cut_segments(unit), schema))

    found = [met.where("copies > 1").select("_key", "first", "end"),
             contents(False).repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_search_blocks(unit), SPANS)]
    if not met.where(F.col("texts") > shared).isEmpty():
        windows = contents(True).mapInArrow(_windows(unit), "_key long, first long, head long, tail long")
        found.append(windows.withColumn("n", F.count("*").over(Window.partitionBy("head", "tail"))).where("n > 1")
                     .select("_key", "first", (F.col("first") + unit.length).alias("end")))
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    return every.groupBy("_key").agg(F.collect_list(F.struct("first", "end")).alias("_spans"))


def _keep(data: bytes, spans: list[dict] | None, unit: Unit) -> tuple[bytes, int, list[dict]]:
    parts = unit.split(data)
    if not spans:
        return unit.join(parts), len(parts), []
    firsts, ends = merged(*(np.array([s[k] for s in spans], np.int64) for k in ("first", "end")))
    left = zip(np.append(0, ends).tolist(), np.append(firsts, len(parts)).tolist())
    kept = [x for a, b in left for x in ((parts[a:b],) if isinstance(parts, bytes) else parts[a:b])]
    return unit.glue.join(kept), len(parts), [{"first": a, "end": b} for a, b in zip(firsts.tolist(), ends.tolist())]


def without_repeats(docs: DataFrame, unit: Unit, doc_id: str = "doc_id", text: str = "text",
                    shared: int = SHARED_SEGMENTS) -> DataFrame:
    """``docs`` with ``kept`` (bytes of the text without repeats), ``n_units`` and ``removed`` (spans in units).

    A window of ``unit.length`` goes wherever it stands, the first place included, if it also
    starts anywhere else; this is judged on the texts as given. Byte windows may end inside
    a character. Words are kept with one space between. A null or empty text keeps nothing.
    A row given twice counts as two documents, so its long passages go from both.
    """
    keyed = docs.withColumn("_key", F.xxhash64(doc_id, text))
    # Rows that are equal in id and text share a key, and the spans found for it.
    spans = repeated_spans(keyed.select("_key", F.col(text).alias("text")), unit, shared)
    joined = keyed.join(spans, "_key", "left").drop("_key")
    names = [c for c in docs.columns if c not in ("kept", "n_units", "removed")]
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name in names)
    removed = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))

    def run(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_keep((t.as_py() or "").encode(), s.as_py(), unit)
                    for t, s in zip(batch.column(text), batch.column("_spans"))]
            kept, sizes, gone = zip(*rows) if rows else ((), (), ())
            yield _batch([*names, "kept", "n_units", "removed"], *(batch.column(n) for n in names),
                         pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()), pa.array(gone, removed))

    return joined.mapInArrow(run, f"{fields}, kept binary, n_units long, removed array<struct<first:long,end:long>>")
