"""Line dedup that follows a changing collection: documents come and go, and lines with them.

Lines are known by a 128-bit key of their text without outer white space and case. The index keeps, as tables:

- ``holders``: every key of every document, as long as the document stays;
- ``filters``: for each shard of the keys, a cuckoo filter of those held;
- ``repeats``: the exact reference counts. Only keys that a filter has seen before need one, which leaves out the
  many lines that occur once.

When a document is deleted, its references go, a line that it held first belongs to the next holder again, and
keys that nobody holds any more leave the filter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstar.llm import cuckoo
from reelstar.llm.tables import stored

SPACE = " \t\n\v\f\r"
KEY = ["k1", "k2"]
# Keys for each shard on average: a filter has room for more, as shards differ a little.
SHARD_KEYS = cuckoo.CAPACITY * 7 // 8


@dataclass(frozen=True)
class LineIndex:
    holders: DataFrame
    repeats: DataFrame
    filters: DataFrame
    shards: int


def line_key(line: str, min_chars: int) -> bytes | None:
    """The key of a line, or None where it is too short to count."""
    key = line.strip(SPACE)
    return xxhash.xxh3_128_digest(key.encode().lower()) if len(key) >= min_chars else None  # bytes lower A-Z only


def line_holders(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """``doc_id`` and the two halves of the key of each different line. Documents without an id hold none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [{line_key(x, min_chars) for x in text.split("\n")} - {None} for text in batch.column("text").to_pylist()]
            keys = np.frombuffer(b"".join(k for keys in found for k in keys), np.int64).reshape(-1, 2)
            ids = batch.column("doc_id").take(pa.array(np.repeat(np.arange(len(found)), [len(k) for k in found])))
            yield pa.RecordBatch.from_arrays([ids, *map(pa.array, keys.T.copy())], ["doc_id", *KEY])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, k1 long, k2 long")


def _spot(shards: int) -> list[Column]:
    """Where a key belongs: its shard, and its print and first bucket in the shard's filter."""
    print_ = F.shiftright("k2", 40).bitwiseAND(0xFFFF)
    print_ = F.when(print_ == 0, 1).otherwise(print_)
    mask = F.lit((1 << cuckoo.BUCKET_BITS) - 1)
    bucket = F.col("k2").bitwiseAND(mask)
    other = bucket.bitwiseXOR((print_ * cuckoo.SPREAD).bitwiseAND(mask))
    return [F.pmod("k1", F.lit(shards)).cast("int").alias("shard"), F.least(bucket, other).alias("home"),
            print_.cast("long").alias("print")]


def _once_a_batch(keys: DataFrame) -> DataFrame:
    """Keys with their count ``n`` within each batch, so that a line held by very many documents stays a few rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.Table.from_batches([batch]).group_by(KEY).aggregate([([], "count_all")])
            yield from found.select([*KEY, "count_all"]).rename_columns([*KEY, "n"]).to_batches()

    return keys.select(*KEY).mapInArrow(run, "k1 long, k2 long, n long")


_FOUND = "shard int, k1 long, k2 long, slots binary"


def _found(shard: int, keys: pa.Table, table: np.ndarray) -> pa.Table:
    """Rows of ``keys`` and one with the filter of their shard."""
    n = len(keys)
    return pa.table({"shard": pa.repeat(pa.scalar(shard, pa.int32()), n + 1),
                     **{k: pa.concat_arrays([*keys[k].chunks, pa.array([None], pa.int64())]) for k in KEY},
                     "slots": pa.array([None] * n + [table.tobytes()], pa.binary())})


def _filter_of(rows: pa.Table) -> np.ndarray:
    return cuckoo.from_bytes(rows["slots"][0].as_py()) if len(rows) else cuckoo.empty()


def _sight(key: tuple, new: pa.Table, filters: pa.Table) -> pa.Table:
    """Add the keys of one shard to its filter. Returns those that may have been held before or come twice."""
    table = _filter_of(filters)
    home, prints = new["home"].to_numpy(), new["print"].to_numpy()
    _, first, place = np.unique((home << 16) | prints, return_index=True, return_inverse=True)
    held = cuckoo.holds(table, home[first], prints[first])
    cuckoo.add(table, home[first][~held], prints[first][~held])
    again = held | (np.bincount(place, new["n"].to_numpy(), len(first)) > 1)
    return _found(key[0].as_py(), new.select(KEY).filter(pa.array(again[place])), table)


def _forget(key: tuple, gone: pa.Table, filters: pa.Table) -> pa.Table:
    table = _filter_of(filters)
    cuckoo.remove(table, gone["home"].to_numpy(), gone["print"].to_numpy())
    return _found(key[0].as_py(), pa.table({k: pa.chunked_array([], pa.int64()) for k in KEY}), table)


def _referenced(holders: DataFrame, keys: DataFrame) -> DataFrame:
    """The holders of ``keys``, each with the number ``refs`` of documents that hold the key and the ``first`` of them."""
    held = stored(holders.join(keys, KEY, "left_semi").distinct(), "line-references")
    return held.join(held.groupBy(*KEY).agg(F.count("*").alias("refs"), F.min("doc_id").alias("first")), KEY)


def insert(docs: DataFrame, index: LineIndex | None = None, min_chars: int = 10) -> LineIndex:
    """The index (a new one, if none is given) with the lines of ``docs`` added.

    Rows with the same ``doc_id`` are one document, also when they come later.
    """
    new = stored(line_holders(docs, min_chars), "line-holders")
    holders = index.holders.unionByName(new) if index else new
    shards, needed = index.shards if index else 0, holders.count() // SHARD_KEYS + 1
    if needed > shards:  # the filters can't grow, so all keys are sighted anew in more shards
        shards, new, index = 2 * needed if index else needed, holders, None
    found = _once_a_batch(new).select("*", *_spot(shards)).groupBy("shard")
    filters = index.filters if index else docs.sparkSession.createDataFrame([], "shard int, slots binary")
    found = stored(found.cogroup(filters.groupBy("shard")).applyInArrow(_sight, _FOUND), "sighted-lines")
    again = stored(found.where("slots IS NULL").select(*KEY).distinct(), "lines-seen-again")
    repeats = _referenced(holders, again)
    if index:
        repeats = repeats.unionByName(index.repeats.join(again, KEY, "left_anti"))
    return LineIndex(holders, stored(repeats, "line-repeats"), found.where("slots IS NOT NULL").select("shard", "slots"), shards)


def delete(index: LineIndex, doc_ids: DataFrame) -> LineIndex:
    """The index without the documents that the column ``doc_id`` names; unknown ones change nothing."""
    gone = stored(index.holders.join(doc_ids, "doc_id", "left_semi").select(*KEY).distinct(), "deleted-lines")
    holders = stored(index.holders.join(doc_ids, "doc_id", "left_anti"), "line-holders")
    repeats = index.repeats.join(gone, KEY, "left_anti").unionByName(
        _referenced(holders, gone).where("refs > 1"))
    # A place in a filter may stand for several keys: it is freed when none of them is held.
    spots = _spot(index.shards)
    free = gone.select(*spots).distinct().join(holders.select(*spots), ["shard", "home", "print"], "left_anti")
    found = free.groupBy("shard").cogroup(index.filters.groupBy("shard")).applyInArrow(_forget, _FOUND)
    return LineIndex(holders, stored(repeats, "line-repeats"), stored(found.select("shard", "slots"), "line-filters"), index.shards)


def without_repeats(docs: DataFrame, index: LineIndex, min_chars: int = 10) -> DataFrame:
    """``docs`` with ``kept``, their text without the lines that a document with a smaller id also holds, ``n_lines``
    before that and ``n_dropped``. All lines of the document that holds a key first stay, as do short lines.

    A null or empty text is one empty line. Texts without ``doc_id`` stay whole.
    """
    later = (index.repeats.where("refs > 1 AND doc_id <> first").groupBy("doc_id")
             .agg(F.collect_list(F.struct(*KEY)).alias("_later")))
    docs = docs.drop("kept", "n_lines", "n_dropped", "_later")
    joined = docs.join(stored(later, "lines-to-drop"), "doc_id", "left")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in joined.drop("_later").schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_lines, n_dropped = [], [], []
            for text, later in zip(batch.column("text").to_pylist(), batch.column("_later")):
                lines = (text or "").split("\n")
                n_lines.append(len(lines))
                if later.is_valid:
                    keys = np.stack([later.values.field(k).to_numpy() for k in KEY], 1).tobytes()
                    drop = {keys[at:at + 16] for at in range(0, len(keys), 16)}
                    lines = [x for x in lines if line_key(x, min_chars) not in drop]
                n_dropped.append(n_lines[-1] - len(lines))
                texts.append("\n".join(lines))
            others = [c for c in batch.schema.names if c != "_later"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(texts, pa.string()),
                                              pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
                                             [*others, "kept", "n_lines", "n_dropped"])

    return joined.mapInArrow(run, f"{schema}, kept string, n_lines long, n_dropped long")
