"""Group documents whose word shingles are nearly the same.

A document is the set of its distinct shingles.  MinHash samples of each set are banded to find
candidates, and folded into an odd sketch: 256 parity bits, of which two sets differ in few if they
are alike.  Candidates whose sketches agree are confirmed on the full sets.

Equal sets become one node first.  In each band one member, chosen by hash, is then compared with the
others, a few times over, which joins most copies of a text at a cost that grows with their number and
not its square.  What a band still holds apart is compared pair by pair, so that no link between
candidates is lost.  There a larger odd sketch of the whole sets comes first: two sets differ in at least
as many shingles as their sketches do in bits, so it only drops pairs that can't be linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingdesk.llm.components import connected_components, settled
from filingdesk.llm.textarrays import BASE, Texts, flat, mixed, shingles, sliced

#: Two sets of similarity 0.8 share no band once in 20,000 times.
BANDS, ROWS = 25, 5
SAMPLES = BANDS * ROWS
SKETCH_BITS = 256
#: Sets of similarity 0.8 differ in 42 bits on average, and in more than this once in 100,000 times.
MOST_DIFFERENT = 75
WHOLE_BITS = 1024
STAR_ROUNDS, LEADERS = 2, 4
#: Texts are first looked up in a table of so many hash values, which is small enough to go to every task.
SLOTS = 1 << 20
_SEEDS = np.random.default_rng(11).integers(0, 1 << 32, (2, SAMPLES), dtype=np.uint64).astype(np.uint32)


def shingle_sets(texts: Texts, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.  With fewer words the whole sequence is one."""
    low = texts.lower()
    start, end = low.words()
    owner, words = low.owner(start), low.hashes(start, end)
    runs, first = shingles(words, owner, size)
    place = np.searchsorted(owner[first], np.arange(len(texts) + 1))
    begin = np.searchsorted(owner, np.arange(len(texts) + 1))
    sets = []
    for k in range(len(texts)):
        found = runs[place[k] : place[k + 1]]
        if not len(found) and begin[k] < begin[k + 1]:
            whole = np.zeros(1, np.uint64)
            for word in words[begin[k] : begin[k + 1]]:
                whole = mixed(whole * np.uint64(BASE) + word)
            found = whole
        found = np.sort(found)
        sets.append(found[np.concatenate([[True], found[1:] != found[:-1]])] if len(found) else found)
    return sets


def sketch(found: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """An id of the set, the keys of its bands, and its odd sketch as four long numbers."""
    low = (found >> np.uint64(32)).astype(np.uint32)
    samples = np.full(SAMPLES, 0xFFFFFFFF, np.uint32)
    for part in range(0, len(low), 1 << 14):
        samples = np.minimum(samples, (np.multiply.outer(_SEEDS[0] | np.uint32(1), low[part : part + (1 << 14)]) ^ _SEEDS[1][:, None]).min(axis=1))
    tagged = mixed(samples.astype(np.uint64) + (np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32)))
    parity = np.bincount((tagged >> np.uint64(56)).astype(np.int64), minlength=SKETCH_BITS) & 1
    bands = mixed(np.bitwise_xor.reduce((tagged * np.uint64(BASE)).reshape(BANDS, ROWS), axis=1) + np.arange(BANDS, dtype=np.uint64))
    return set_id(found), bands.view(np.int64), np.packbits(parity.astype(np.uint8)).view(np.int64)


def _sketched(docs: DataFrame, size: int) -> DataFrame:
    kinds = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_id", pa.int64()), ("bands", pa.list_(pa.int64())), ("bits", pa.list_(pa.int64()))])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, texts in sliced(flat(batch.column(1))):
                sets = shingle_sets(texts, size)
                made = [sketch(s) if len(s) else (None, None, None) for s in sets]
                columns = [pa.array([len(s) for s in sets], pa.int64()), *(pa.array([m[k] for m in made], kinds.field(k + 2).type) for k in range(3))]
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:last], *columns], schema=kinds)

    return docs.mapInArrow(rows, "doc_id long, n_shingles long, set_id long, bands array<long>, bits array<long>")


def _full_sets(docs: DataFrame, size: int) -> DataFrame:
    """Each set with its hashes and with its odd sketch."""
    kinds = pa.schema([("set_id", pa.int64()), ("found", pa.list_(pa.int64())), ("parity", pa.list_(pa.int64()))])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, texts in sliced(flat(batch.column(1))):
                sets = [s for s in shingle_sets(texts, size) if len(s)]
                yield pa.RecordBatch.from_arrays([pa.array([set_id(s) for s in sets], pa.int64()), pa.array([s.view(np.int64) for s in sets], kinds.field(1).type), pa.array([whole_sketch(s) for s in sets], kinds.field(2).type)], schema=kinds)

    return docs.mapInArrow(rows, "set_id long, found array<long>, parity array<long>")


def whole_sketch(found: np.ndarray) -> np.ndarray:
    odd = np.bincount((found % np.uint64(WHOLE_BITS)).astype(np.int64), minlength=WHOLE_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def set_id(found: np.ndarray) -> int:
    return int(mixed(np.add.reduce(mixed(found + np.uint64(1)), keepdims=True) + np.uint64(len(found))).view(np.int64)[0])


def _different(a: str, b: str, bits: int = SKETCH_BITS) -> Column:
    """In how many bits two sketches differ."""
    return reduce(add, [F.bit_count(F.get(a, F.lit(k)).bitwiseXOR(F.get(b, F.lit(k)))) for k in range(bits // 64)])


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row (doc_id, n_shingles, component_id, kept) for each row of ``docs`` (doc_id, text).

    Documents are linked if their sets of lower-cased ``size``-word shingles share ``percent`` percent of
    their union or more; ``component_id`` is the smallest doc_id reachable, and ``kept`` marks it.  A text
    without words, or null, is linked with nothing.  Repeated rows are copies of each other; those
    with one doc_id are all marked alike.  Other columns are ignored.
    """
    docs = docs.selectExpr("cast(doc_id as long) doc_id", "text")
    rows = _sketched(docs, size).checkpoint()
    nodes = rows.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.min_by(F.struct("bands", "bits"), "doc_id").alias("of"))
    nodes = nodes.select("set_id", "doc_id", "of.bands", "of.bits").checkpoint()
    bits = nodes.select("set_id", "bits")

    def sets_of(members: DataFrame) -> DataFrame:
        wanted = nodes.join(members.select("set_id").distinct(), "set_id", "left_semi").select("doc_id").distinct()
        slot = F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS)).alias("slot")
        some = docs.withColumn("slot", slot).join(F.broadcast(wanted.select(slot).distinct()), "slot", "left_semi")
        return _full_sets(some.select("doc_id", "text").join(wanted, "doc_id", "left_semi"), size)

    def confirmed(pairs: DataFrame, full: DataFrame) -> DataFrame:
        both = pairs.join(full.selectExpr("set_id a", "found x"), "a").join(full.selectExpr("set_id b", "found y"), "b")
        shared = both.select("a", "b", F.size(F.array_intersect("x", "y")).alias("n"), (F.size("x") + F.size("y")).alias("all"))
        return shared.where(100 * F.col("n") >= percent * (F.col("all") - F.col("n"))).select("a", "b").distinct()

    banded = nodes.select("set_id", F.explode("bands").alias("band"))
    full_bands = banded.groupBy("band").count().where("count > 1").select("band")
    shared = banded.join(full_bands, "band").checkpoint()

    def apart(roots: DataFrame) -> DataFrame:
        """The members of bands that hold several groups."""
        placed = shared.join(roots.toDF("set_id", "root"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
        several = placed.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("band")
        return placed.join(several, "band").select("band", "set_id", "root")

    links = nodes.selectExpr("set_id a", "set_id b").limit(0)
    roots = nodes.selectExpr("set_id node", "set_id root").limit(0)
    for turn in range(STAR_ROUNDS):
        members = apart(roots)
        order = F.xxhash64("set_id", F.pmod("band", F.lit(LEADERS)), F.lit(turn))
        leader = members.groupBy("band").agg(F.min_by(F.struct("set_id", "root"), order).alias("x")).selectExpr("band", "x.set_id a", "x.root other")
        stars = members.join(leader, "band").where("root <> other").select("a", F.col("set_id").alias("b")).distinct()
        stars = stars.join(bits.toDF("a", "x"), "a").join(bits.toDF("b", "y"), "b").withColumn("different", _different("x", "y")).where(F.col("different") <= MOST_DIFFERENT)
        nearest = stars.groupBy("b").agg(F.min_by("a", F.struct("different", "a")).alias("a")).select("a", "b")
        nearest = settled(nearest)
        links = settled(links.union(confirmed(nearest, sets_of(nearest.selectExpr("a set_id").union(nearest.select("b"))))))
        roots = connected_components(links)

    members = settled(apart(roots))
    full = sets_of(members).checkpoint()
    whole = full.select("set_id", "parity", F.size("found").alias("n")).dropDuplicates(["set_id"])
    rest = members.join(bits, "set_id").join(whole, "set_id")
    x, y = rest.toDF(*(f"{c}_x" for c in rest.columns)), rest.toDF(*(f"{c}_y" for c in rest.columns))
    near = (F.col("band_x") == F.col("band_y")) & (F.col("root_x") < F.col("root_y")) & (_different("bits_x", "bits_y") <= MOST_DIFFERENT)
    near &= (100 + percent) * _different("parity_x", "parity_y", WHOLE_BITS) <= (100 - percent) * (F.col("n_x") + F.col("n_y"))
    pairs = settled(x.join(y, near).selectExpr("set_id_x a", "set_id_y b").distinct())
    roots = connected_components(links.union(confirmed(pairs, full)))

    known = nodes.select("set_id", "doc_id").join(roots.toDF("set_id", "root"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    smallest = known.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = known.join(smallest, "root").select("set_id", "component_id")
    out = rows.select("doc_id", "n_shingles", "set_id").join(named, "set_id", "left")
    component = F.coalesce("component_id", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def keep_one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near copies of a document with a smaller doc_id, all columns kept.
    Of rows with one doc_id one stays; rows without a doc_id stay."""
    kept = near_duplicates(docs, size, percent).where("kept and doc_id is not null").select(F.col("doc_id").alias("kept_id")).distinct()
    there = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("kept_id")).join(kept, "kept_id")
    order = Window.partitionBy("kept_id").orderBy("kept_id")
    return there.withColumn("nth", F.row_number().over(order)).where("nth = 1").select("row.*").union(docs.where("doc_id is null"))
