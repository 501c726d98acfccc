"""Phrase collocations: words that stand together more often than apart.

Phrases are mined by hashing and pruning. First every phrase is counted by a 64-bit key alone, level by
level: longer phrases only where both phrases that are one word shorter are frequent. Keys of frequent
phrases mark a table of bits. One more pass then counts, as text, the phrases that the table holds. Two
phrases that share a key or a bit only make that pass count more; the counts it returns are exact.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstar.llm.segments import BASE, mix
from reelstar.llm.tables import stored

# Lower case for A-Z; a full stop for every mark that ends a piece; a space for a tab.
_CHARS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\v\f\r\t", b"abcdefghijklmnopqrstuvwxyz......... ")
STOP, GAP = 46, 32
# Bytes of text counted at once. A cut falls between pieces, so it parts no phrase.
CHUNK = 1 << 20
# Texts taken from a batch at a time.
ROWS = 512
# Places of phrases whose keys are counted at once, before Spark adds the counts up.
PLACES = 1 << 21
# Bits of the table of frequent phrases, whatever the input. When it fills up, more phrases are
# counted than need be; the result stays the same.
TABLE_BITS = 27
# Ranges that each language is ranked in before its best phrases meet.
RANK_PARTS = 64

def _words(text: bytes) -> tuple[pa.Array, np.ndarray]:
    """Words of a text of ``_CHARS`` characters, and the number of the piece that holds each."""
    raw = np.frombuffer(text, np.uint8)
    inside = np.zeros(len(raw) + 2, np.int8)
    inside[1:-1] = (raw != GAP) & (raw != STOP)
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    offsets = np.zeros(len(starts) + 1, np.int32)
    np.cumsum(ends - starts, out=offsets[1:])
    letters = raw[inside[1:-1].view(bool)]
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    return words, np.searchsorted(np.flatnonzero(raw == STOP), starts)


def _word_keys(words: pa.Array, seed: int) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in words.to_pylist()), np.uint64, len(words))


def _longer(keys: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Keys of phrases with one more word each, from the keys of both."""
    return mix(keys * np.uint64(BASE) + words)


def phrase_keys(text: bytes, seed: int, lengths: range, table: np.ndarray | None) -> Iterator[np.ndarray]:
    """Keys of the phrases of each of ``lengths``, one for each place.

    With ``table``, only those whose two shorter parts it holds.
    """
    words, piece = _words(text)
    coded = words.dictionary_encode()
    keys = words = _word_keys(coded.dictionary, seed)[coded.indices.to_numpy()]
    for length in range(1, min(lengths.stop, len(words) + 1)):
        inside = piece[:len(words) - length + 1] == piece[length - 1:]
        if length > 1:
            if table is not None and length in lengths:
                held = _has(table, keys)
                inside &= held[:-1] & held[1:]
            keys = _longer(keys[:-1], words[length - 1:])
        if length in lengths:
            yield keys[inside]


def _has(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    bits = keys & np.uint64((1 << TABLE_BITS) - 1)
    return (table[bits >> np.uint64(6)] >> (bits & np.uint64(63))) & np.uint64(1) == 1


def phrase_counts(text: bytes, seed: int, longest: int, table: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Phrases of each length that ``table`` holds, with their counts. The number of all words comes first, for an empty phrase."""
    words, piece = _words(text)
    if not len(words):
        return
    yield pa.array([b""]), np.array([len(words)])
    coded = words.dictionary_encode()
    words, ids = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
    keys = word_keys = _word_keys(words, seed)
    phrases, last = words, np.arange(len(words))
    for length in range(1, longest + 1):
        if length > 1:
            at = np.flatnonzero((ids[:-1] >= 0) & (ids[1:] >= 0) & (piece[:1 - length] == piece[length - 1:]))
            pairs, place = np.unique(ids[at] * len(phrases) + ids[at + 1], return_inverse=True)
            first, second = np.divmod(pairs, max(1, len(phrases)))
            last, keys = last[second], _longer(keys[first], word_keys[last[second]])
            ids = np.full(len(ids) - 1, -1)
            ids[at] = place
        held = np.flatnonzero(_has(table, keys))
        if not len(held):
            return
        number = np.full(len(keys) + 1, -1)  # the place -1 stands for no phrase
        number[held] = np.arange(len(held))
        ids, last, keys = number[ids], last[held], keys[held]
        phrases = (words.take(pa.array(held)) if length == 1 else pc.binary_join_element_wise(
            phrases.take(pa.array(first[held])), words.take(pa.array(last)), b" "))
        yield phrases, np.bincount(ids[ids >= 0], minlength=len(held))


def _chunks(text: bytes) -> Iterator[bytes]:
    at = 0
    while at < len(text):
        end = text.find(b".", at + CHUNK)
        end = len(text) if end < 0 else end
        yield text[at:end]
        at = end


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, bytes]]:
    """Language, seed of its keys, and texts of that language, about a chunk at a time."""
    for batch in (b.slice(k, ROWS) for b in batches for k in range(0, b.num_rows, ROWS)):
        texts = defaultdict(list)
        for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
            texts[lang].append(text)
        for lang, parts in texts.items():
            seed = xxhash.xxh64_intdigest(lang, 42)
            for chunk in _chunks(b".".join(parts).translate(_CHARS)):
                yield lang, seed, chunk


def _frequent_keys(texts: DataFrame, min_count: int, lengths: range, table: np.ndarray | None) -> DataFrame:
    """``key`` of the phrases of ``lengths`` words found ``min_count`` times or more in a language; see :func:`phrase_keys`."""
    shared = texts.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            keys, times = np.unique(np.concatenate(found), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(times)], ["key", "n"])

        found, size = [], 0
        for _, seed, chunk in _texts(batches):
            for keys in phrase_keys(chunk, seed, lengths, shared.value):
                found.append(keys)
                size += len(keys)
            if size > PLACES:
                yield counted()
                found, size = [], 0
        if found:
            yield counted()

    # Most keys are rare, so adding them up before the shuffle would cost more than it saves.
    return (texts.mapInArrow(run, "key long, n long").repartition("key").groupBy("key").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= min_count))


def _counted(texts: DataFrame, min_count: int, longest: int, table: np.ndarray) -> DataFrame:
    """Phrases of ``table`` found ``min_count`` times or more, by language, and the number of all words of
    each language, as a row without a phrase."""
    shared = texts.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, seed, chunk in _texts(batches):
            for phrases, times in phrase_counts(chunk, seed, longest, shared.value):
                named = pc.binary_join_element_wise(pa.scalar(lang.encode()), phrases, b"\n")
                yield pa.RecordBatch.from_arrays([named.view(pa.string()), pa.array(times, pa.int64())], ["named", "n"])

    # One column for language and phrase, parted by the line break that no phrase holds, makes the shuffle smaller.
    phrase = F.substring_index("named", "\n", -1)
    return (texts.mapInArrow(run, "named string, n long").groupBy("named").agg(F.sum("n").alias("n"))
            .where((F.col("n") >= min_count) | F.col("named").endswith("\n"))
            .select(F.substring("named", F.lit(1), F.length("named") - F.length(phrase) - 1).alias("lang"),
                    F.nullif(phrase, F.lit("")).alias("phrase"), F.size(F.split(phrase, " ")).alias("words"), "n"))


def _marked(table: np.ndarray, keys: DataFrame) -> np.ndarray:
    """The table with a bit for each of ``keys``: at most 2^21 rows reach the driver, whatever the input."""
    bit = F.col("key").bitwiseAND((1 << TABLE_BITS) - 1)
    rows = (keys.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias("at"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(bit & 63 as int)))").alias("bits")).toArrow())
    more = table.copy()
    more[rows["at"].to_numpy()] |= rows["bits"].to_numpy().view(np.uint64)
    return more


def frequent_phrases(docs: DataFrame, min_count: int = 10, longest: int = 3) -> DataFrame:
    """``lang``, ``phrase``, ``words`` and exact count ``n`` of all phrases of up to ``longest`` words that the
    ``text`` of ``docs`` holds ``min_count`` times or more in a language.

    A-Z count as a-z. Phrases don't cross any of ``. , ; : ! ?`` or a line break, and their words are parted by one
    space. A null language is ``und``; null and empty texts hold no phrase. A row with a null phrase gives the
    number of all words of each language.
    """
    texts = docs.where(F.col("text").isNotNull()).select(
        F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    table = np.zeros(1 << (TABLE_BITS - 6), np.uint64)
    table = _marked(table, _frequent_keys(texts, min_count, range(1, min(longest, 2) + 1), None))
    for length in range(3, longest + 1):
        table = _marked(table, _frequent_keys(texts, min_count, range(length, length + 1), table))
    return stored(_counted(texts, min_count, longest, table), "phrase-counts")


def _scored(phrases: DataFrame) -> DataFrame:
    """Phrases of two words or more at their weakest cut: ``a``, ``l`` and ``r`` are the counts of the phrase and of
    the parts on both sides, and ``score`` is a million times a * a / (l * r), rounded down."""
    parts = F.split("phrase", " ")
    cuts = F.transform(F.sequence(F.lit(1), F.col("words") - 1), lambda k: F.struct(
        k.alias("k"), F.array_join(F.slice(parts, F.lit(1), k), " ").alias("left"),
        F.array_join(F.slice(parts, k + 1, F.col("words")), " ").alias("right")))
    cut = phrases.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), F.inline(cuts))
    for side, n in (("left", "l"), ("right", "r")):
        cut = cut.join(phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(n)), ["lang", side])
    # Decimals hold these products exactly, and ``div`` rounds down without a detour.
    score = F.expr("(cast(a as decimal(15)) * cast(a as decimal(15)) * 1000000)"
                   " div (cast(l as decimal(18)) * cast(r as decimal(18)))")
    return (cut.groupBy("lang", "phrase", "words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
            .select("lang", "phrase", "words", "a", "cut.l", "cut.r", "cut.score"))


def _inside_longer(phrases: DataFrame) -> DataFrame:
    """``lang``, ``phrase`` and the highest count ``longer`` of a longer phrase that holds it."""
    parts = F.split("phrase", " ")
    spans = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("words") - size + 1), lambda at: F.array_join(F.slice(parts, at, size), " "))))
    return (phrases.where("words > 2").select("lang", "n", F.explode(spans).alias("phrase"))
            .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))


def collocations(docs: DataFrame, min_count: int = 10, longest: int = 3, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much more often their words meet than chance has it.

    See :func:`frequent_phrases` for what counts as a phrase and :func:`_scored` for ``a``, ``l``, ``r`` and ``score``.
    ``n`` is the number of all words of the language. A phrase of which half or more stands inside one longer phrase
    is left to the longer one. Ties go to the more frequent phrase, then to the first in byte order.
    """
    phrases = frequent_phrases(docs, min_count, longest)
    totals = phrases.where("phrase IS NULL").select("lang", "n")
    phrases = phrases.where("phrase IS NOT NULL")
    kept = (_scored(phrases).join(_inside_longer(phrases), ["lang", "phrase"], "left")
            .where("longer IS NULL OR 100 * longer < 50 * a"))
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # A language may hold most phrases: each part of it first gives up its own best ones.
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))).orderBy(*best)
    ranked = (kept.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
              .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long"))
              .where(F.col("rank") <= top))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
