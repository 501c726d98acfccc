"""Document fingerprints that add up: a homomorphic hash of a text's sentences.

Each paragraph is cut into sentences and each sentence is hashed to a wide
vector of zeros and ones. A fingerprint is the sum of these vectors, each
place modulo 2^20. So the order of sentences doesn't matter, a
sentence is added or taken out without the rest of the text, and texts that share
sentences have vectors that point the same way.

Three places are packed into one long, 21 bits apart; the bit between them is
cleared after each sum, so no place runs over into the next.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ONES = 1 | 1 << 21 | 1 << 42
PLACES = ONES * ((1 << 20) - 1)
GUARDS = ONES << 20
HASHES = 2
# Rows of one range when neighbours are sought.
RANGE_ROWS = 5_000


# Line breaks and the marks that end a sentence in Latin, Chinese, Japanese, Hindi, Arabic and Urdu text.
SENTENCE_ENDS = r"[\n.!?。！？।؟۔]+"


def sentences(text: Column) -> Column:
    parts = F.split(F.coalesce(text, F.lit("")), SENTENCE_ENDS)
    return F.filter(F.transform(parts, lambda x: F.trim(x)), lambda x: x != "")


def of_hashes(hashes: list[Column], count: Column) -> Column:
    """The summed vector of arrays of sentence hashes; its last item counts the sentences."""

    def summed(hashed: Column, shift: int) -> Column:
        return F.aggregate(hashed, F.lit(0).cast("long"), lambda a, x: (
            a + F.shiftright(x, shift).bitwiseAND(F.lit(ONES))).bitwiseAND(F.lit(PLACES)))

    return F.array(*(summed(h, shift) for h in hashes for shift in range(21)), count.cast("long"))


def with_fingerprint(docs: DataFrame, text: str = "text", out: str = "fingerprint") -> DataFrame:
    """``docs`` with ``out``, an array of longs. A null text counts as empty."""
    names = [f"_hash{k}" for k in range(HASHES)]

    def hashed(k: int) -> Column:
        return F.transform("_sentences", lambda x: F.xxhash64(F.lit(k), x))

    return (docs.withColumn("_sentences", sentences(F.col(text)))
            .withColumns({n: hashed(k) for k, n in enumerate(names)})
            .withColumn(out, of_hashes([F.col(n) for n in names], F.size("_sentences"))).drop("_sentences", *names))


def _last(x: Column, i: Column) -> Column:
    return i == 21 * HASHES


def plus(a: Column, b: Column) -> Column:
    """Fingerprint of two texts together."""
    return F.transform(F.arrays_zip(a.alias("a"), b.alias("b")), lambda x, i: F.when(
        _last(x, i), x["a"] + x["b"]).otherwise((x["a"] + x["b"]).bitwiseAND(F.lit(PLACES))))


def minus(a: Column, b: Column) -> Column:
    """Fingerprint of what is left of ``a`` without the sentences of ``b``."""
    return F.transform(F.arrays_zip(a.alias("a"), b.alias("b")), lambda x, i: F.when(
        _last(x, i), x["a"] - x["b"]).otherwise((x["a"].bitwiseOR(F.lit(GUARDS)) - x["b"]).bitwiseAND(F.lit(PLACES))))


def as_text(fingerprint: Column) -> Column:
    return F.array_join(F.transform(fingerprint, lambda x: F.hex(x)), "-")


def _signed(fingerprint: Column) -> Column:
    """Each place's sentences with a one, less those with a zero."""
    count = F.element_at(fingerprint, -1)
    mask = F.lit((1 << 20) - 1)
    return F.flatten(F.transform(F.slice(fingerprint, 1, 21 * HASHES), lambda x: F.array(*(
        (2 * F.shiftright(x, shift).bitwiseAND(mask) - count).cast("double") for shift in (0, 21, 42)))))


def likeness(a: Column, b: Column) -> Column:
    """Cosine of two fingerprints, from 0 to 1: near the share of sentences in common.
    1 for equal ones, also of two texts without sentences; 0 if only one has any."""
    x, y = _signed(a), _signed(b)

    def dot(p: Column, q: Column) -> Column:
        return F.aggregate(F.zip_with(p, q, lambda u, v: u * v), F.lit(0.0), lambda s, v: s + v)

    return F.when(a == b, 1.0).otherwise(F.coalesce(
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.try_divide(dot(x, y), F.sqrt(dot(x, x) * dot(y, y))))), F.lit(0.0)))


def with_next(docs: DataFrame, names: list[str], key: str = "doc_id",
              prepare: Callable[[DataFrame], DataFrame] = lambda dealt: dealt) -> DataFrame:
    """``docs`` with, for each of ``names``, ``next_<name>``: its value in the row with the next
    larger ``key``; the last row's next is the first. ``prepare`` may add columns, and is
    applied once the rows have been dealt out, so that these aren't shuffled.

    The rows are cut into ranges of the key, and each range also gets the first row
    of the range after it. So neighbours meet with one shuffle and no task
    sees more than a range. Null keys come first; equal keys follow by hash of the row.
    """
    at = F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 62)))
    facts = docs.agg(F.count("*"), F.percentile_approx(at, [k / 64 for k in range(65)], 10_000)).first()
    bounds = sorted(set(facts[1] or [0]))
    parts = max(1, facts[0] // (64 * RANGE_ROWS))
    lower = F.array(*(F.lit(b).cast("long") for b in bounds))
    k = F.greatest(F.size(F.filter(lower, lambda b: b <= at)), F.lit(1))
    low, high = F.get(lower, k - 1), F.coalesce(F.get(lower, k), F.get(lower, k - 1) + 1)
    inside = F.least(F.lit(parts - 1), F.greatest(F.lit(0), F.floor((at - low) * parts / (high - low))))
    ranged = docs.withColumns({"_at": at, "_range": k * parts + inside, "_copy": F.lit(False)})
    firsts = ranged.groupBy("_range").agg(F.min("_at").alias("_first"))
    order = Window.orderBy("_range")  # one row for each range
    firsts = firsts.select("_first", F.coalesce(F.lag("_range").over(order), F.max("_range").over(
        Window.partitionBy())).alias("_before"))
    copies = ranged.join(firsts, F.col("_at") == F.col("_first")).select(
        *docs.columns, "_at", F.col("_before").alias("_range"), F.lit(True).alias("_copy"))
    dealt = prepare(ranged.unionByName(copies).repartition("_range"))
    following = Window.partitionBy("_range").orderBy("_copy", "_at", F.xxhash64(*docs.columns))
    return (dealt.withColumns({f"next_{name}": F.lead(name).over(following) for name in names})
            .where(~F.col("_copy")).drop("_at", "_range", "_copy"))
