"""Interleave sources so that every stretch of the mix holds each source at its target weight.

Sources are cut into blocks of about equal text.  Block k of a source with weight w, a part of all
weights, may start at slot floor((k - 1) / w) and is due by slot ceil(k / w); in each slot the released
block that is due first runs.  This fair schedule keeps every source within one block of its weight at
any time, however many sources there are and however long the mix is.  A source that has run out leaves
its slots to the others.

Weights are rounded to whole slots of a cycle, and the schedule of one cycle serves all of them: its length
depends on the number of sources and the smallest weight, not on the amount of text.  Rows find their slots by joins.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping
from fractions import Fraction
from itertools import accumulate, pairwise
from math import inf

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_CHARS = 100_000
#: Rows that one task of the numbering takes, whatever source they are of.
PART_ROWS = 20_000
#: A cycle has at least the first number of slots, and up to the second if the smallest weight needs them.
CYCLE, LONGEST_CYCLE = 1 << 16, 1 << 20
#: Slots that a cycle has for each source on average, and for the smallest weight, if it can.
SLOTS_EACH = 16
#: Facts on so many sources at most are sent to every task; those on more are joined by a shuffle.
FEW_SOURCES = 4096
COLUMNS = ("block", "release_slot", "due_slot", "slot")
LAST_SLOT = (1 << 63) - 1


def target_weights(sources: DataFrame, evenness: float = 0.0) -> DataFrame:
    """Weights from (source, chars) between the sources' sizes (0), by which all sources end together,
    and equal shares (1), by which small sources end early."""
    return sources.select("source", F.pow(F.greatest("chars", F.lit(1)).cast("double"), 1 - evenness).alias("weight"))


def fair_slots(weights: Mapping[str, float], blocks: Mapping[str, int]) -> dict[str, np.ndarray]:
    """The slots of release, deadline and run, a row for each block, of the sources with a positive weight.

    Weights are taken as exact fractions, so that no rounding adds up over the blocks.
    """
    exact = {s: Fraction(weights[s]) for s, n in blocks.items() if n and 0 < weights.get(s, 0) < inf}
    unit = max((w.denominator for w in exact.values()), default=1)  # those of floats are powers of two
    names, parts = list(exact), [int(w * unit) for w in exact.values()]
    whole, left = sum(parts), [blocks[s] for s in names]
    rows = [np.empty((n, 3), np.int64) for n in left]
    # Next blocks of the sources: those released by their deadline, the others by their release.
    ready, later, slot = [], [(0, k, 0) for k in range(len(names))], 0
    while ready or later:
        if not ready:
            slot = max(slot, later[0][0])
        while later and later[0][0] <= slot:
            release, k, block = heapq.heappop(later)
            heapq.heappush(ready, (-(-(block + 1) * whole // parts[k]), k, block, release))
        due, k, block, release = heapq.heappop(ready)
        rows[k][block] = min(release, LAST_SLOT), min(due, LAST_SLOT), min(slot, LAST_SLOT)
        slot += 1
        if block + 1 < left[k]:
            heapq.heappush(later, ((block + 1) * whole // parts[k], k, block + 1))
    return dict(zip(names, rows, strict=True))


def cycle_shares(weights: Mapping[str, float]) -> dict[str, int]:
    """Slots of each source in one cycle: within one of its weight's part, and at least one."""
    exact = {s: Fraction(w) for s, w in sorted(weights.items()) if 0 < w < inf}
    if not exact:
        return {}
    whole = sum(exact.values())
    slots = max(CYCLE, min(LONGEST_CYCLE, int(SLOTS_EACH * whole / min(exact.values()))), SLOTS_EACH * len(exact))
    ends = [round(slots * end / whole) for end in accumulate(exact.values(), initial=Fraction(0))]
    return {s: max(1, end - start) for s, (start, end) in zip(exact, pairwise(ends), strict=True)}


def named(source: str) -> Column:
    """A name of the source that is never null."""
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, block_chars: int = BLOCK_CHARS, evenness: float = 0.0) -> DataFrame:
    """All rows of ``docs`` (doc_id, text, source) with their block and slots, ordered by slot.

    ``weights`` has a row (source, weight) for each source; without it they follow from the sources'
    sizes and ``evenness``, as in ``target_weights``.  A source that is read faster than its size says ends
    earlier, and the others fill the rest of the mix.  A null source is a source of its own; rows of sources without a positive weight come last, with null slots.
    No row is dropped or repeated.  Within a source, rows come in the order of a hash of doc_id.
    Columns of ``docs`` named like the new ones are replaced.  The sizes are read at once.
    """
    spark = docs.sparkSession
    own = [c for c in docs.columns if c not in COLUMNS]
    chars = F.coalesce(F.length("text"), F.lit(0)).cast("long")
    rows = docs.select(F.struct(*own).alias("row"), named("source").alias("name"), F.xxhash64("doc_id").alias("key"), chars.alias("chars"))
    sources = rows.groupBy("name").agg(F.ceil(F.count("*") / PART_ROWS).alias("parts"), F.sum("chars").alias("chars")).checkpoint()
    few = sources.count() <= FEW_SOURCES
    to_tasks = lambda facts: F.broadcast(facts) if few else facts

    sized = sources.select(F.col("name").alias("source"), "chars")
    weights = target_weights(sized, evenness) if weights is None else weights.select(named("source").alias("source"), "weight")
    given = weights.where("weight > 0").join(sized, "source", "left_semi").groupBy("source").agg(F.sum("weight").cast("double"))
    shares = cycle_shares(dict(map(tuple, given.collect())))
    slots = fair_slots(shares, shares)
    cycle = spark.createDataFrame([(s, *found.T.tolist()) for s, found in slots.items()], "name string, " + ", ".join(f"{c} array<long>" for c in COLUMNS[1:]))

    # Hash ranges of a source are numbered side by side; then each is moved behind those before it.
    rows = rows.join(to_tasks(sources.select("name", "parts")), "name").withColumn("part", F.pmod(F.shiftrightunsigned("key", 16), F.col("parts"))).drop("parts")
    before = Window.partitionBy("name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = rows.groupBy("name", "part").agg(F.sum("chars").alias("size"))
    ranges = ranges.select("name", "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("ahead"))
    within = Window.partitionBy("name", "part").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("done", F.coalesce(F.sum("chars").over(within), F.lit(0))).join(ranges, ["name", "part"])
    rows = rows.withColumn("block", F.floor((F.col("done") + F.col("ahead")) / block_chars)).join(to_tasks(cycle), "name", "left")

    share = F.size("slot")
    turn, earlier = (F.col("block") % share).cast("int"), F.floor(F.col("block") / share) * sum(shares.values())
    mixed = rows.select("row.*", "block", *[(F.get(c, turn) + earlier).alias(c) for c in COLUMNS[1:]], "key")
    return mixed.repartitionByRange(F.col("slot").asc_nulls_last(), F.col("key")).sortWithinPartitions(F.col("slot").asc_nulls_last(), "key").drop("key")
