"""Near-duplicates: documents whose shingles, runs of a few words, are mostly the same.

Each document's shingles give a signature of 60 places of 10 bits, in ten chunks.
Two signatures that differ in fewer than 20 places have a chunk with at
most one difference (pigeonhole), so filing each chunk six times, each time
without another of its places, brings all such pairs together. At the likeness asked for
a pair differs in 12 places on average and mostly shares several keys, so pairs beyond 19 are rarely missed either.

Large groups of copies never form all their pairs. Each key links its documents to
one of them first. Documents that share a key and are still apart are compared only where
they share one of their rarest shingles, early enough for the rest of both sets to be alike. Links are confirmed on the full shingle sets.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstar.llm.segments import RollingHash, mix, word_symbols
from reelstar.llm.tables import stored

CHUNKS, PLACES, BITS = 10, 6, 10
# Differing places of 60 beyond which a pair isn't checked: over four standard deviations from a likeness of 0.8.
FAR = 27
# Partners that each document is first checked against: the closest of those its keys name.
FIRST_PARTNERS = 2
# Pairs that are confirmed together, so that each of their texts is sent once.
PAIRS_TOGETHER = 20_000

_FACTORS, _SHIFTS = np.split(mix(np.arange(1, 2 * CHUNKS * PLACES + 1, dtype=np.uint64)), 2)
_TOP = sum(1 << (BITS * k + BITS - 1) for k in range(PLACES))
_LOW = sum(((1 << (BITS - 1)) - 1) << (BITS * k) for k in range(PLACES))


def shingle_set(text: str | None, length: int) -> np.ndarray:
    """Hashes of the distinct shingles of ``length`` words, sorted; a shorter text is one by itself."""
    words = word_symbols((text or "").encode().lower())
    return np.unique(RollingHash(words).grams(min(length, len(words))) if len(words) else words)


def signature(shingles: np.ndarray) -> np.ndarray:
    """One long for each chunk; each place holds ten bits of a minimum over the set."""
    least = np.full(CHUNKS * PLACES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 4096):
        hashed = (shingles[None, at:at + 4096] * (_FACTORS[:, None] | np.uint64(1)) + _SHIFTS[:, None]) >> np.uint64(16)
        least = np.minimum(least, hashed.min(axis=1))
    places = (least & np.uint64((1 << BITS) - 1)).reshape(CHUNKS, PLACES)
    return (places << (np.arange(PLACES, dtype=np.uint64) * np.uint64(BITS))).sum(axis=1).astype(np.int64)


def _signatures(length: int):
    def run(batches):
        for batch in batches:
            sets = [shingle_set(t.as_py(), length) for t in batch.column(1)]
            empty = np.zeros(CHUNKS, np.int64)
            digests = np.array([[s.sum(dtype=np.uint64), mix(s ^ np.uint64(BITS)).sum(dtype=np.uint64)] for s in sets],
                               np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(list(map(len, sets)), pa.int64()), pa.array(digests[:, 0]), pa.array(digests[:, 1]),
                 pa.array([signature(s) if len(s) else empty for s in sets], pa.list_(pa.int64()))],
                ["_id", "n_shingles", "_d1", "_d2", "_sign"])
    return run


def _differences(a: Column, b: Column) -> Column:
    """Places in which two chunks differ."""
    x = a.bitwiseXOR(b)
    return F.bit_count((x.bitwiseAND(F.lit(_LOW)) + F.lit(_LOW)).bitwiseOR(x).bitwiseAND(F.lit(_TOP)))


def _distance(a: str, b: str) -> Column:
    return sum((_differences(F.get(a, F.lit(k)), F.get(b, F.lit(k))) for k in range(1, CHUNKS)),
               _differences(F.get(a, F.lit(0)), F.get(b, F.lit(0))))


def _keys() -> Column:
    """Sixty keys: each chunk without each of its places."""
    return F.array(*(F.xxhash64(F.lit(k * PLACES + p), F.get("_sign", F.lit(k)).bitwiseAND(
        F.lit(~(((1 << BITS) - 1) << (BITS * p))))) for k in range(CHUNKS) for p in range(PLACES)))


@lru_cache(maxsize=64)
def _remembered_set(text: str, length: int) -> np.ndarray:
    return shingle_set(text, length)


def _alike(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
        return False
    common = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * common >= percent * (len(x) + len(y) - common)


def _confirm(percent: int, length: int):
    def run(batches):
        for batch in batches:
            held = [_alike(_remembered_set(x.as_py(), length), _remembered_set(y.as_py(), length), percent)
                    for x, y in zip(batch.column(2), batch.column(3))]
            yield batch.select(["a", "b"]).filter(pa.array(held, pa.bool_()))
    return run


def _confirm_groups(percent: int, length: int):
    """Links among rows that arrive group by group, the texts without ``partners`` first."""
    def run(batches):
        group, sets = None, {}
        for batch in batches:
            found = []
            for now, key, partners, text in zip(*(batch.column(k) for k in range(4))):
                if now.as_py() != group:
                    group, sets = now.as_py(), {}
                key, partners, shingles = key.as_py(), partners.as_py(), shingle_set(text.as_py(), length)
                if partners is None:
                    sets.setdefault(key, []).append(shingles)
                else:
                    found += [(a, key) for a in partners if any(_alike(x, shingles, percent) for x in sets[a])]
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])
    return run


def _links(pairs: DataFrame, texts: DataFrame, percent: int, length: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full sets are alike enough."""
    x, y = (texts.select(F.col("_id").alias(c), F.col("_text").alias(f"_{c}")) for c in "ab")
    return (pairs.select("a", "b").join(x, "a").join(y, "b").select("a", "b", "_a", "_b")
            .mapInArrow(_confirm(percent, length), "a long, b long"))


def _links_by_group(pairs: DataFrame, texts: DataFrame, percent: int, length: int) -> DataFrame:
    """As :func:`_links`, for pairs (a, b, root of b) where one text may have very many partners.

    The partners of one component meet in groups, split by the number of their pairs.
    """
    pairs = stored(pairs, "remaining-pairs")
    parts = pairs.groupBy("_rb").agg(F.ceil(F.count("*") / PAIRS_TOGETHER).alias("parts"))
    dealt = pairs.join(parts, "_rb").select("a", "b", F.xxhash64("_rb", F.pmod(F.xxhash64("b"), "parts")).alias("group"))
    wanted = (dealt.select("group", F.col("a").alias("_id"), F.lit(None).cast("array<long>").alias("partners")).distinct()
              .union(dealt.groupBy("group", F.col("b").alias("_id")).agg(F.collect_list("a").alias("partners"))))
    # A fixed number of tasks: few bytes can be many comparisons.
    tasks = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (wanted.join(texts, "_id").select("group", "_id", "partners", "_text").repartition(tasks, "group")
            .sortWithinPartitions("group", F.col("partners").isNotNull())
            .mapInArrow(_confirm_groups(percent, length), "a long, b long"))


def components(links: DataFrame) -> DataFrame:
    """``_id`` and ``root``, the smallest id it is linked to over any number of steps; ids that are a root are left out.

    Each round ties every node's larger neighbours, then its smaller ones, to the smallest of
    them. The rounds grow with the logarithm of the longest chain; only a count and a checksum come back from each.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(),
                   "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        edges = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = stored(edges.join(lowest, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
            .select("e.*").where("a <> b").distinct(), "links")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return edges.select(F.col("a").alias("_id"), F.col("b").alias("root"))
        before = now


def largest_components(placed: DataFrame) -> DataFrame:
    """``largest``, the most common root, of each key with several roots; of equally common ones the
    smallest, so that every evaluation finds the same."""
    return (placed.groupBy("key").agg(F.mode("root", True).alias("largest"), F.min("root").alias("r1"), F.max("root").alias("r2"))
            .where("r1 <> r2").select("key", "largest"))


def _shingle_rows(length: int):
    """Every shingle of every text, with a digest and the size of the text's set."""
    def run(batches):
        for batch in batches:
            for at, text in enumerate(batch.column(1)):
                shingles = shingle_set(text.as_py(), length)
                same = np.ones(len(shingles), np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(same * batch.column(0)[at].as_py()), pa.array(same * shingles.sum(dtype=np.uint64).astype(np.int64)),
                     pa.array(same * len(shingles)), pa.array(shingles.view(np.int64))], ["_id", "_set", "n", "key"])
    return run


def rare_shingles(texts: DataFrame, percent: int, length: int) -> DataFrame:
    """The rarest shingles (``key``) of each text, with ``n``, the size of its set, and ``left``, how many shingles of the
    set are as common or more so, itself included.

    Two sets that are alike enough share one of these: the rarest that they have in common. Edits
    mostly make shingles that few others have, so copies with many edits meet few of the others here.
    """
    rows = texts.mapInArrow(_shingle_rows(length), "_id long, _set long, n long, key long")
    holders = rows.groupBy("key").agg(F.count("*").alias("holders"))
    # Repeated rows hold equal shingles, which take one rank.
    rank = F.dense_rank().over(Window.partitionBy("_id", "_set").orderBy("holders", "key"))
    return (rows.join(holders, "key").withColumn("left", F.col("n") - rank + 1)
            .where(100 * F.col("left") >= percent * F.col("n")).select("_id", "key", "n", "left"))


def _of_divided_keys(rows: DataFrame, found: DataFrame) -> DataFrame:
    """The rows (key, _id) whose key lies in several components, with their ``root`` and the key's ``largest`` one."""
    placed = rows.join(found, "_id", "left").withColumn("root", F.coalesce("root", "_id"))
    return placed.join(largest_components(placed), "key")


def _possible_pairs(x: DataFrame, y: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b, root of b) from different components with a rare shingle in common that leaves room for enough others."""
    x = x.select("key", *(F.col(c).alias(f"{c}_a") for c in ("_id", "root", "n", "left")))
    common = F.least("left_a", "left")
    return (x.join(y, (x["key"] == y["key"]) & (F.col("root_a") != F.col("root"))
                   & (100 * common >= percent * (F.col("n_a") + F.col("n") - common)))
            .select(F.col("_id_a").alias("a"), F.col("_id").alias("b"), F.col("root").alias("_rb")).distinct())


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 80,
                          shingle_words: int = 5) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Documents are linked when their sets of ``shingle_words``-word shingles have ``percent`` of their union in
    common. Longer shingles tell copies from texts that are merely related. ``component_id`` is
    the smallest id reachable over links and ``kept`` marks the document that has it. Letters
    A-Z count as lower-case. A text without words is linked with nothing, and so is a row without an id
    (null ``component_id``, kept). Rows with one id count as one document.
    """
    named = docs.select(F.col(doc_id).cast("long").alias("_id"), F.col(text).alias("_text"))
    rows = stored(named.mapInArrow(_signatures(shingle_words), "_id long, n_shingles long, _d1 long, _d2 long, _sign array<long>"),
                  "signatures")
    # Equal sets are one class, known by its smallest id.
    classes = (rows.where("_id IS NOT NULL AND n_shingles > 0").groupBy("_d1", "_d2")
               .agg(F.min("_id").alias("_class"), F.any_value("_sign").alias("_sign")))
    classes = stored(classes, "shingle-classes")
    signs = classes.select("_class", "_sign")
    key = Window.partitionBy("key")
    filed = (signs.select("_class", F.explode(_keys()).alias("key"))
             .withColumns({"n": F.count("*").over(key),
                           "partner": F.min(F.struct(F.xxhash64("_class", "key").alias("h"), "_class")).over(key)["_class"]})
             .where("n > 1").drop("n"))
    filed = stored(filed, "signature-keys")
    wanted = filed.select(F.col("_class").alias("_id")).distinct()
    texts = stored(named.join(wanted, "_id", "left_semi"), "candidate-texts")

    a, b = (signs.select(F.col("_class").alias(c), F.col("_sign").alias(f"_{c}")) for c in "ab")
    near = (filed.where("partner <> _class").select(F.col("partner").alias("a"), F.col("_class").alias("b")).distinct()
            .join(a, "a").join(b, "b").withColumn("far", _distance("_a", "_b")).where(F.col("far") <= FAR)
            .withColumn("nth", F.row_number().over(Window.partitionBy("b").orderBy("far", "a")))
            .where(F.col("nth") <= FIRST_PARTNERS))
    links = stored(_links(near, texts, percent, shingle_words), "links")

    found = components(links)
    members = _of_divided_keys(filed.withColumnRenamed("_class", "_id"), found).select("_id").distinct()
    rare = stored(rare_shingles(texts.join(members, "_id", "left_semi"), percent, shingle_words), "rare-shingles")
    # First with the holder of each shingle that has the fewest rarer ones: unedited copies are near all others.
    apart = _of_divided_keys(rare, found)
    fewest = apart.groupBy("key").agg(F.max_by(F.struct("_id", "root", "n", "left"), F.struct(F.col("left") / F.col("n"), "_id")).alias("x"))
    near = _possible_pairs(fewest.select("key", "x.*"), apart, percent)
    links = stored(links.union(_links_by_group(near, texts, percent, shingle_words)), "links")
    # Then all that are still apart. The largest component needs no pairs of its own: the others are compared with it and each other.
    apart = _of_divided_keys(rare, components(links))
    outside = F.col("root") != F.col("largest")
    rest = _possible_pairs(apart.where(outside), apart.where(~outside), percent).union(
        _possible_pairs(apart.where(outside), apart.where(outside), percent).where("a < b"))
    links = links.union(_links_by_group(rest, texts, percent, shingle_words))
    found = components(links)

    roots = (classes.select("_d1", "_d2", "_class").join(found, F.col("_class") == F.col("_id"), "left")
             .select("_d1", "_d2", F.coalesce("root", "_class").alias("root")))
    linked = F.when(F.col("n_shingles") > 0, F.col("root")).otherwise(F.col("_id"))
    return (rows.join(roots, ["_d1", "_d2"], "left").withColumn("component_id", F.when(F.col("_id").isNotNull(), linked))
            .select(F.col("_id").cast(docs.schema[doc_id].dataType).alias(doc_id), "n_shingles", "component_id",
                    F.col("_id").eqNullSafe(F.col("component_id")).alias("kept")))
