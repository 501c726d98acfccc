"""Quality rules: readable reject rules learned from labelled text statistics.

Sequential covering learns an ordered decision list. A rule grows one
threshold at a time by FOIL gain, is pruned on rows it has not seen, and the
rows it covers leave before the next rule is sought. The list becomes one
conditional expression, so documents are judged in the pass that reads them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstar.llm.tables import stored

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
# Labelled documents that rules are learned from, at most.
TRAINING_ROWS = 20_000
# What a rule may test: shares and means, so that length alone decides nothing.
FEATURES = {
    "chars_per_word": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "marks_per_word": "n_marks / n_words",
    "capital_share": "n_capitals / word_chars",
    "repeat_share": "n_repeat_words / n_words",
    "duplicate_lines": "n_dup_lines / n_lines",
}


STATISTICS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks"]


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with counts of the whole text: ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_lines`` and ``n_dup_lines`` (lines with a word; those equal to an
    earlier one), ``n_repeat_words`` (words inside three-word runs found twice
    or more), ``n_capitals`` and ``n_marks``. Existing columns of these names are
    replaced; a null text counts as empty.

    Runs are compared by 64-bit hash. Only texts with a repeated run sort
    their runs by hash to find the words they cover.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    run = F.transform(F.slice("_words", 1, F.greatest(F.size("_words") - 2, F.lit(0))), lambda w, i: F.xxhash64(
        w, F.get("_words", i + 1), F.get("_words", i + 2)))
    placed = F.sort_array(F.transform("_runs", lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    twice = F.sort_array(F.transform(F.filter("_placed", lambda x, i: (
        F.coalesce(F.get("_placed", i - 1)["h"] == x["h"], F.lit(False))
        | F.coalesce(F.get("_placed", i + 1)["h"] == x["h"], F.lit(False)))), lambda x: x["at"]))
    covered = F.aggregate("_twice", F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")), lambda a, at: F.struct(
        at.alias("last"), (a["n"] + F.least(F.lit(3), at - a["last"])).alias("n")), lambda a: a["n"])
    return (docs
            .withColumns({"_words": F.array_remove(F.split(t, SPACE), ""),
                          "_special": F.regexp_replace(t, r"[^#*$%&|<>!?\p{Lu}]+", ""),
                          "_lines": F.filter(F.split(t, "\n"), lambda x: x.rlike(WORD))})
            .withColumns({"_runs": run})
            .withColumns({"_placed": F.when(F.size(F.array_distinct("_runs")) < F.size("_runs"), placed)})
            .withColumns({"_twice": twice})
            .withColumns({
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                "n_symbols": F.regexp_count("_special", F.lit(r"[#*$%&|<>]")).cast("long"),
                "n_lines": F.size("_lines").cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long"),
                "n_capitals": F.regexp_count("_special", F.lit(r"\p{Lu}")).cast("long"),
                "n_marks": F.regexp_count("_special", F.lit("[!?]")).cast("long")})
            .drop("_words", "_special", "_lines", "_runs", "_placed", "_twice"))


def too_short_or_repetitive() -> Column:
    """Fewer than 50 words, or over half of them inside repeated three-word runs."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def feature_value(name: str) -> Column:
    """The feature as a column; 0 for a text without words."""
    return F.coalesce(F.try_divide(*map(F.col, FEATURES[name].split(" / "))), F.lit(0.0))


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = feature_value(self.feature)
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{FEATURES[self.feature]} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def covers(rule: Rule) -> Column:
    held = F.lit(True)
    for condition in rule:
        held = held & condition.column()
    return held


def rejects(rules: list[Rule]) -> Column:
    """The decision list as one conditional expression: the number of the first
    rule that covers a row, or null when none does."""
    found = F.lit(None).cast("int")
    for k in range(len(rules), 0, -1):
        found = F.when(covers(rules[k - 1]), k).otherwise(found)
    return found


def _counts(rows: DataFrame, cuts: dict[str, list[float]]) -> dict[str, list[tuple[int, int, int]]]:
    """Bad and good rows by feature and range between cuts: a few dozen rows, whatever the input."""
    def above(name: str) -> Column:
        held = F.expr(f"array({', '.join(f'{cut!r}D' for cut in cuts[name])})")
        return F.size(F.filter(held, lambda cut: feature_value(name) > cut)) if cuts[name] else F.lit(0)

    ranges = [F.struct(F.lit(name).alias("feature"), above(name).alias("range")) for name in cuts]
    table = (rows.select("bad", F.explode(F.array(*ranges)).alias("x")).groupBy("x.feature", "x.range")
             .agg(F.sum(F.col("bad").cast("int")).alias("bad"), F.count("*").alias("n")).collect())
    found: dict[str, list[tuple[int, int, int]]] = {name: [] for name in cuts}
    for r in table:
        found[r.feature].append((r.range, r.bad, r.n - r.bad))
    return found


def _best_condition(rows: DataFrame, cuts: dict[str, list[float]]) -> Condition | None:
    """The threshold with the highest FOIL gain."""
    best, gain = None, 1e-9
    for name, ranges in _counts(rows, cuts).items():
        bad, good = sum(r[1] for r in ranges), sum(r[2] for r in ranges)
        if not bad or not good:
            continue
        for k, cut in enumerate(cuts[name]):
            p, n = (sum(r[i] for r in ranges if r[0] > k) for i in (1, 2))
            for above, p, n in ((True, p, n), (False, bad - p, good - n)):
                now = p * (math.log(p / (p + n)) - math.log(bad / (bad + good))) if p else 0
                if now > gain:
                    best, gain = Condition(name, above, cut), now
    return best


def _pruned(rule: Rule, rows: DataFrame) -> tuple[Rule, float, int]:
    """The shortest prefix of the rule that is as precise on unseen rows, its precision and its hits."""
    prefixes = [rule[:k] for k in range(1, len(rule) + 1)]
    sums = rows.agg(*(F.sum(F.when(covers(p) & (F.col("bad") == bad), 1).otherwise(0))
                      for p in prefixes for bad in (True, False))).first()
    scores = [((sums[2 * k] or 0), (sums[2 * k + 1] or 0)) for k in range(len(prefixes))]
    precision = [p / (p + n) if p + n else 0.0 for p, n in scores]
    k = precision.index(max(precision))
    return prefixes[k], precision[k], scores[k][0]


def learn_rules(labelled: DataFrame, key: str = "doc_id", max_rules: int = 8, max_conditions: int = 3,
                min_precision: float = 0.97, min_hits: int = 5, steps: int = 24) -> list[Rule]:
    """Ordered reject rules from rows of :func:`text_statistics` with a boolean ``bad``.

    A third of the rows, chosen by a hash of ``key``, only prunes. Learning
    stops at the first rule that is less than ``min_precision`` precise there or
    hits fewer than ``min_hits`` bad rows. No bad rows give no rules.
    """
    rows = stored(labelled.where(F.col("bad").isNotNull())
                  .withColumn("_prune", F.pmod(F.xxhash64(F.col(key)), F.lit(3)) == 0), "quality-sample")
    parts = [k / steps for k in range(1, steps)]
    bad = rows.where("bad")
    found = [t.agg(*(F.percentile_approx(feature_value(f), parts) for f in FEATURES)).first()
             for t in (rows, bad)]
    values = [sorted({*(found[0][k] or []), *(found[1][k] or [])}) for k in range(len(FEATURES))]
    # Halfway between neighbouring values: a threshold clears both sides it parts.
    cuts = {f: [(x + y) / 2 for x, y in zip(v, v[1:])] for f, v in zip(FEATURES, values)}
    rules: list[Rule] = []
    while len(rules) < max_rules:
        left = rows.where(rejects(rules).isNull())
        grown: Rule = ()
        while len(grown) < max_conditions and (
                new := _best_condition(left.where(~F.col("_prune") & covers(grown)), cuts)):
            grown += (new,)
        if not grown:
            break
        rule, precision, hits = _pruned(grown, left.where("_prune"))
        if precision < min_precision or hits < min_hits:
            break
        rules.append(rule)
    return rules


def labelled_statistics(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """Statistics of at most ``rows`` labelled documents, chosen by a hash of their id."""
    sample = (labels.where(F.col("quality").isNotNull()).select("doc_id", (F.col("quality") == 0).alias("bad"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "bad").limit(rows))
    return text_statistics(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")).drop("text")


def judge(docs: DataFrame, rules: list[Rule], text: str = "text") -> DataFrame:
    """``docs`` with their statistics, ``base_failed``, ``rule`` (the first that rejects
    the text, else null) and ``kept``. A null or empty text has no words, so its base fails.
    """
    judged = (text_statistics(docs, text).withColumn("base_failed", too_short_or_repetitive())
              .withColumn("rule", rejects(rules))
              .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))
    found = [*STATISTICS, "base_failed", "rule", "kept"]
    # As the output of a generator, the verdict is ready before any filter on it. Spark would move a
    # filter below plain columns and compute the statistics again for each of its terms.
    return judged.select(*(F.col(f"`{c}`") for c in judged.columns if c not in found),
                         F.inline(F.array(F.struct(*found))))
