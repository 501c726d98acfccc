"""A hidden Markov language model: latent states that carry topic and language.

Frequent words are symbols of their own. All others share one symbol, and within it
each has its smoothed share of the corpus. Baum-Welch counts are gathered in every
task and summed by Spark, so each training text counts in each round. The scaled
forward recursion then gives the exact likelihood of a whole text.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstar.llm.tables import stored

# Words with a symbol of their own, at most; this bounds the model that every task holds.
SYMBOL_WORDS = 1 << 17
STATES = 8
ROUNDS = 2
# The first model is fitted to so many texts; rounds over all training texts follow.
START_TEXTS, START_ROUNDS = 1500, 12
# In training, longer texts are cut into sequences of so many tokens. Scores take texts whole.
TRAINING_TOKENS = 1024
# Tokens that take their steps together; they bound what a task holds besides the model.
BATCH_TOKENS = 1 << 18
# Texts that are encoded at once.
ENCODED_ROWS = 1000


@dataclass
class Model:
    start: np.ndarray  # by state
    move: np.ndarray  # from state, to state
    emit: np.ndarray  # by symbol, state


def _flat(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of all sequences end to end, longest first, and where each begins."""
    order = np.argsort([-len(s) for s in sequences], kind="stable")
    sizes = np.array([len(sequences[k]) for k in order], np.int64)
    return np.concatenate([sequences[k] for k in order]), np.cumsum(sizes) - sizes, order


def _forward(model: Model, symbols: np.ndarray, begins: np.ndarray,
             ahead: np.ndarray | None = None) -> tuple[np.ndarray, list[int]]:
    """Scale of each token, and how many sequences take each step together. ``ahead``, if given, gains the scaled forward values."""
    sizes = np.diff(np.append(begins, len(symbols)))
    active = np.searchsorted(-sizes, -np.arange(sizes[0]), "left").tolist()  # sequences longer than each step
    scale = np.empty(len(symbols))
    now = np.broadcast_to(model.start, (len(begins), len(model.start)))
    for step, n in enumerate(active):
        at = begins[:n] + step
        now = (now[:n] if not step else now[:n] @ model.move) * model.emit[symbols[at]]
        scale[at] = total = now.sum(axis=1)
        now = now / total[:, None]
        if ahead is not None:
            ahead[at] = now
    return scale, active


def log_likelihoods(model: Model, sequences: list[np.ndarray]) -> np.ndarray:
    """log10 of each sequence's probability; every sequence has at least one symbol."""
    symbols, begins, order = _flat(sequences)
    scale = _forward(model, symbols, begins)[0]
    found = np.empty(len(sequences))
    found[order] = np.add.reduceat(np.log10(scale), begins)
    return found


def expected_counts(model: Model, sequences: list[np.ndarray], emitted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expected starts and moves between states; ``emitted`` gains the expected emissions."""
    symbols, begins, _ = _flat(sequences)
    ahead = np.empty((len(symbols), len(model.start)))
    scale, active = _forward(model, symbols, begins, ahead)
    moved, back = np.zeros_like(model.move), np.ones((0, len(model.start)))
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        at = begins[:n] + step
        full = np.ones((n, len(model.start)))
        if len(back):  # those that go on
            later = back * model.emit[symbols[at[:len(back)] + 1]] / scale[at[:len(back)] + 1][:, None]
            moved += model.move * (ahead[at[:len(back)]].T @ later)
            full[:len(back)] = later @ model.move.T
        back = full
        ahead[at] *= back
    for state in range(len(model.start)):
        emitted[:, state] += np.bincount(symbols, ahead[:, state], len(emitted))
    return ahead[begins].sum(axis=0), moved


def fitted(starts: np.ndarray, moved: np.ndarray, emitted: np.ndarray, extra: np.ndarray) -> Model:
    """The model of expected counts. Each symbol also counts ``extra`` times,
    shared out by the states' sizes, so a rare symbol says little about the state."""
    move = moved + 1.0
    emit = emitted + extra[:, None] * (emitted.sum(axis=0) + 1) / (emitted.sum() + len(starts))
    return Model((starts + 1) / (starts + 1).sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


def first_model(sequences: list[np.ndarray], shares: np.ndarray, states: int = STATES, seed: int = 1) -> Model:
    """Baum-Welch on a few texts, from states that last and differ at random."""
    rng = np.random.default_rng(seed)
    emit = shares[:, None] * rng.gamma(1.0, size=(len(shares), states)) + 1e-12
    move = np.full((states, states), 0.05 / states) + 0.95 * np.eye(states)
    model = Model(np.full(states, 1 / states), move, emit / emit.sum(axis=0))
    for _ in range(START_ROUNDS if sequences else 0):
        emitted = np.zeros_like(model.emit)
        model = fitted(*expected_counts(model, sequences, emitted), emitted, shares * sum(map(len, sequences)))
    return model


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` and ``n`` over all rows of ``texts``; each task sums up before the shuffle."""
    def run(batches):
        counts: Counter = Counter()

        def rows():
            found = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())],
                                               ["word", "n"])
            counts.clear()
            return found

        for batch in batches:
            for text in batch.column(0):
                counts.update(words_of(text.as_py()))
                if len(counts) > 500_000:
                    yield rows()
        yield rows()
    return texts.select("_text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, most: int) -> list[tuple[bytes, int]]:
    """The words above the lowest count that at most ``most`` words reach."""
    step = F.floor(F.log2("n") * 16)
    sizes = counts.groupBy(step.alias("step")).agg(F.count("*").alias("words")).orderBy(F.desc("step")).collect()
    total, lowest = 0, math.inf
    for r in sizes:  # a few hundred steps at any corpus size
        total += r.words
        if total > most:
            break
        lowest = r.step
    if lowest == math.inf:
        return []
    return sorted((bytes(r.word), r.n) for r in counts.where(step >= lowest).collect())


def _encoded(frequent: dict[bytes, int]):
    """Symbols of each text, and its rare words with how often they come."""
    rare, end = len(frequent), len(frequent) + 1

    def run(batches):
        for batch in (b.slice(at, ENCODED_ROWS) for b in batches for at in range(0, len(b), ENCODED_ROWS)):
            symbols, others = [], []
            for text in batch.column(2):
                words = words_of(text.as_py())
                found = [frequent.get(w, rare) for w in words]
                found.append(end)
                symbols.append(np.array(found, np.int32))
                others.append([{"word": w, "n": n} for w, n in
                               Counter(w for w, s in zip(words, found) if s == rare).items()])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(symbols, pa.list_(pa.int32())),
                 pa.array(others, pa.list_(pa.struct([("word", pa.binary()), ("n", pa.int64())])))],
                ["_row", "_held", "symbols", "rare"])
    return run


def _sequences(batch: pa.RecordBatch, k: int) -> list[np.ndarray]:
    column = batch.column(k)
    return np.split(column.flatten().to_numpy(zero_copy_only=False), np.cumsum(column.value_lengths().to_numpy())[:-1])


def _in_batches(sequences: list[np.ndarray]) -> list[np.ndarray]:
    """Places of the sequences, about BATCH_TOKENS at a time. Those of like length come together, so few take a step alone."""
    sizes = np.array([len(s) for s in sequences], np.int64)
    order = np.argsort(-sizes, kind="stable")
    cuts = np.flatnonzero(np.diff((np.cumsum(sizes[order]) - sizes[order]) // BATCH_TOKENS)) + 1
    return np.split(order, cuts) if len(order) else []


def _training_round(model: Model):
    """Expected counts of a task's texts: a row for each symbol, -1 - state for the
    moves from a state and -1 - states for the starts."""
    def run(batches):
        states = len(model.start)
        emitted, starts, moved = np.zeros_like(model.emit), np.zeros(states), np.zeros((states, states))
        for batch in batches:
            cut = [s[at:at + TRAINING_TOKENS] for s in _sequences(batch, 0) for at in range(0, len(s), TRAINING_TOKENS)]
            for part in _in_batches(cut):
                more = expected_counts(model, [cut[k] for k in part], emitted)
                starts += more[0]
                moved += more[1]
        seen = np.flatnonzero(emitted.sum(axis=1))
        rows = np.concatenate([emitted[seen], moved, starts[None]])
        names = np.concatenate([seen, -1 - np.arange(states + 1)])
        yield pa.RecordBatch.from_arrays(
            [pa.array(names), *(pa.array(rows[:, k].astype(np.float32)) for k in range(states))],
            ["symbol", *(f"s{k}" for k in range(states))])
    return run


def train(encoded: DataFrame, shares: np.ndarray, states: int = STATES, rounds: int = ROUNDS) -> Model:
    """Baum-Welch over ``encoded`` (column ``symbols``); the start is fitted to a few of its texts."""
    # Chosen by hash and cut before they leave their tasks: about START_TEXTS reach the driver, whatever the corpus.
    share = START_TEXTS / max(1, encoded.count())
    chosen = encoded.where(F.pmod(F.xxhash64("_row"), F.lit(1 << 30)) < share * (1 << 30)).select(
        "_row", F.slice("symbols", 1, TRAINING_TOKENS).alias("symbols")).dropDuplicates(["_row"])
    model = first_model([np.array(r.symbols) for r in sorted(chosen.collect())], shares, states)
    names = [f"s{k}" for k in range(states)]
    for _ in range(rounds):
        schema = "symbol long, " + ", ".join(f"{n} float" for n in names)
        sums = (encoded.select("symbols").mapInArrow(_training_round(model), schema).groupBy("symbol")
                .agg(*(F.sum(n).alias(n) for n in names)).toArrow())  # as large as the model, whatever the corpus
        symbol = sums.column("symbol").to_numpy()
        rows = np.stack([sums.column(n).to_numpy() for n in names], axis=1) if len(symbol) else np.zeros((0, states))
        counts = np.zeros((len(shares) + states + 1, states))
        counts[symbol] = rows  # negative numbers count from the end
        model = fitted(counts[-1 - states], counts[-1:-1 - states:-1], counts[:len(shares)], np.ones(len(shares)))
    return model


def score(docs: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text",
          symbol_words: int = SYMBOL_WORDS) -> DataFrame:
    """``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` of every row.

    Rows where ``held_out`` is true teach nothing. Tokens are white-space separated words with A-Z in lower case, and one end.
    ``base_score`` adds up the log10 of add-one smoothed word frequencies; ``score`` is the model's log10 probability
    of the text. Null and empty texts have one token, their end.
    """
    named = docs.select(F.struct(F.col(doc_id).alias("id"), F.xxhash64(text).alias("h")).alias("_key"),
                        F.coalesce(held_out, F.lit(False)).alias("_held"), F.col(text).alias("_text"))
    named = named.select(F.xxhash64("_key").alias("_row"), "_held", "_text", F.col("_key.id").alias("_id"))
    training = named.where(~F.col("_held"))
    counts = stored(word_counts(training), "word-counts")
    facts = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    ends = training.count()
    n_all, distinct = facts[0] + ends, facts[1] + (ends > 0)
    listed = frequent_words(counts, symbol_words)
    frequent = {w: k for k, (w, _) in enumerate(listed)}
    known = np.array([n for _, n in listed] + [0, ends], float)
    known[-2] = n_all - known.sum()
    shares = (known + 1) / (known + 1).sum()

    coded = stored(named.select("_row", "_held", "_text").mapInArrow(
        _encoded(frequent), "_row long, _held boolean, symbols array<int>, rare array<struct<word:binary,n:long>>"),
        "word-symbols")
    model = train(coded.where("NOT _held"), shares)
    plain = np.log10((known + 1) / (n_all + distinct + 1))
    taught = known > 0

    def run(batches):
        rare = len(frequent)
        for batch in batches:
            sequences = _sequences(batch, 1)
            found = np.empty(len(sequences))
            for part in _in_batches(sequences):
                found[part] = log_likelihoods(model, [sequences[k] for k in part])
            usual = [s[s != rare] for s in sequences]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sequences], pa.int64()),
                 pa.array([int(taught[s].sum()) for s in usual], pa.int64()),
                 pa.array([float(plain[s].sum()) for s in usual]), pa.array(found, pa.float64())],
                ["_row", "n_tokens", "_known", "_base", "_score"])

    scored = coded.select("_row", "symbols").mapInArrow(run, "_row long, n_tokens long, _known long, _base double, _score double")
    # Rare words look their counts up by a join, as no task could hold them all.
    rare_all = float(known[-2] + distinct - len(frequent) - (ends > 0) + 1)
    c = F.coalesce(F.col("c"), F.lit(0))
    others = (coded.select("_row", F.explode("rare").alias("r")).select("_row", "r.word", "r.n").distinct()
              .join(counts.withColumnRenamed("n", "c"), "word", "left")
              .groupBy("_row").agg(F.sum("n").alias("_n"), F.sum(F.when(c > 0, F.col("n")).otherwise(0)).alias("_rare_known"),
                                   F.sum(F.col("n") * F.log10(c + 1)).alias("_logs")))
    zero = [F.coalesce(x, F.lit(0)) for x in ("_n", "_rare_known", "_logs")]
    rows = scored.dropDuplicates(["_row"]).join(others, "_row", "left").select(
        "_row", "n_tokens", (F.col("_known") + zero[1]).alias("n_known"),
        (F.col("_base") + zero[2] - zero[0] * math.log10(n_all + distinct + 1)).alias("base_score"),
        (F.col("_score") + zero[2] - zero[0] * math.log10(rare_all)).alias("score"))
    return named.select("_row", "_held", "_id").join(rows, "_row").select(
        F.col("_id").alias(doc_id), F.col("_held").alias("held_out"), "n_tokens", "n_known",
        F.lit(n_all).cast("long").alias("train_tokens"), "base_score", "score")
