"""Mixing sources to target weights, block by block, at every point of the order.

The two lightest sources are merged into one sequence, which then counts as a source of
their joint weight, until one sequence is left. Each merge holds both sides within half a
block of their shares at any length, so nothing adds up over time. Through all merges a source stays
less than two blocks from its share, mostly less than one. A block's slot
follows from its number by arithmetic, one step for each merge.
"""

from __future__ import annotations

import heapq
import json
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Bound of the products in a merge's arithmetic, which are longs.
LARGEST = 1 << 61
# Rows that one task numbers at once.
RANGE_ROWS = 20_000


def merges(weights: dict[int, int]) -> dict[int, list[tuple[int, int, int]]]:
    """For each source, the merges from itself up to the whole: side (1 or 0), weight of that side, weight of both."""
    steps: dict[int, list[tuple[int, int, int]]] = {s: [] for s in weights}
    heap = [(w, s, [s]) for s, w in weights.items()]
    heapq.heapify(heap)
    while len(heap) > 1:
        (a, s, first), (b, _, second) = heapq.heappop(heap), heapq.heappop(heap)
        for side, own, members in ((1, a, first), (0, b, second)):
            for member in members:
                steps[member].append((side, own, a + b))
        heapq.heappush(heap, (a + b, s, first + second))
    return steps


def slot_of(block: int, steps: list[tuple[int, int, int]]) -> int:
    """Slot of a source's block. In a merge, the side 1 has had its share of any n slots, rounded to the nearest."""
    for side, own, both in steps:
        block = ((2 * block + 1) * both - side) // (2 * own)
    return block


def blocks_before(slot: int, steps: list[tuple[int, int, int]]) -> int:
    """Blocks of a source in the slots before ``slot``."""
    for side, own, both in reversed(steps):
        first = (2 * slot * (own if side else both - own) + both) // (2 * both)
        slot = first if side else slot - first
    return slot


def phases(blocks: dict[int, int], weights: dict[int, float]) -> list[dict]:
    """The order of all blocks, as runs of each source from one source's end to the next.

    After a source's last block the others share its slots by their weights.
    """
    left, done, start, found = {s: n for s, n in blocks.items() if n}, dict.fromkeys(blocks, 0), 0, []
    while left:
        total, scale = sum(weights[s] for s in left), LARGEST // (sum(left.values()) + len(left))
        steps = merges({s: max(1, round(weights[s] / total * scale)) for s in left})
        size = min(slot_of(n - 1, steps[s]) for s, n in left.items()) + 1
        for s in left:
            if n := blocks_before(size, steps[s]):
                found.append({"k": s, "first": done[s], "last": done[s] + n, "start": start, "steps": steps[s]})
                done[s] += n
        start += size
        left = {s: blocks[s] - done[s] for s in left if blocks[s] > done[s]}
    return found


def mix(docs: DataFrame, weights: dict[str | None, float] | None = None, block_rows: int = 16, source: str = "source",
        key: str = "doc_id", seed: int = 0) -> DataFrame:
    """Every row of ``docs`` with ``mix_block`` (its source's block), ``mix_slot`` (the block's place in
    the mix) and ``mix_row`` (its place in the block).

    Ordered by slot and row, any stretch holds the sources by ``weights`` as far as
    they last; later the rest share the room. No row is dropped or repeated. By default a source
    weighs the square root of its rows, so that small sources come more often; one that
    ``weights`` leaves out or gives no positive weight weighs 1. A null source is a source of its own. Rows
    of a source are shuffled by a hash of ``key``; rows with equal keys come in any order.
    """
    spark = docs.sparkSession
    total = docs.count()
    bits = max(0, math.ceil(math.log2(max(1, total) / RANGE_ROWS)))
    order = F.xxhash64(F.lit(seed), F.col(key))
    placed = docs.withColumns({"_order": order, "_range": F.pmod(F.shiftright(order, 63 - bits), F.lit(2 << bits))})
    ranges = placed.groupBy(F.col(source).alias("_source"), F.col("_range").alias("_r")).agg(F.count("*").alias("_n"))
    offsets = ranges.withColumn("_before", F.sum("_n").over(Window.partitionBy("_source").orderBy("_r")) - F.col("_n"))
    rows = {r["_source"]: r["n"] for r in ranges.groupBy("_source").agg(F.sum("_n").alias("n")).collect()}
    names = sorted(rows, key=lambda s: (s is not None, s))
    share = {s: math.sqrt(n) if weights is None else max(weights.get(s) or 0, 0) or 1 for s, n in rows.items()}
    plan = phases({k: -(-rows[s] // block_rows) for k, s in enumerate(names)},
                  {k: share[s] for k, s in enumerate(names)})
    runs = spark.range(1).select(F.inline(F.from_json(
        F.lit(json.dumps([p | {"source": names[p["k"]]} for p in plan])),
        "array<struct<source:string,first:long,last:long,start:long,steps:array<array<long>>>>")))
    within = F.row_number().over(Window.partitionBy(source, "_range").orderBy("_order", key)) - 1
    numbered = (placed.withColumn("_within", within)
                .join(offsets, F.col(source).eqNullSafe(F.col("_source")) & (F.col("_range") == F.col("_r")))
                .withColumn("_row", F.col("_before") + F.col("_within"))
                .withColumn("mix_block", F.floor(F.col("_row") / block_rows)))
    # One run for each source and each end of a source before its own: their number doesn't depend on that of the rows.
    runs = F.broadcast(runs.select(*(F.col(c).alias(f"_run_{c}") for c in runs.columns)))
    slot = F.aggregate("_run_steps", F.col("mix_block") - F.col("_run_first"), lambda block, step: F.call_function(
        "div", (2 * block + 1) * step[2] - step[0], 2 * step[1]))  # as slot_of
    return (numbered.join(runs, F.col(source).cast("string").eqNullSafe(F.col("_run_source"))
                          & (F.col("mix_block") >= F.col("_run_first")) & (F.col("mix_block") < F.col("_run_last")))
            .select(*docs.columns, "mix_block",
                    (F.col("_run_start") + slot).alias("mix_slot"),
                    (F.col("_row") % block_rows).alias("mix_row")))
