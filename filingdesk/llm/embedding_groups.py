"""Group vectors that point almost the same way, within each label.

Spherical k-means on a bounded sample gives cells; every vector is sent to its few nearest cells, and
vectors are compared by blocked products with the others of a cell.  Near copies that share no cell are
missed, which a test measures.  Equal vectors are compared once, and a block returns for each vector its
number of links and one link to the group it belongs to, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingdesk.llm.components import connected_components


@dataclass(frozen=True)
class Cells:
    """``sample`` vectors at most are fitted on, to at most ``most`` cells (so many fit in a task's
    memory); a vector lies in its ``near`` nearest ones.  Blocks hold about ``block`` vectors."""

    sample: int = 20_000
    most: int = 4096
    near: int = 3
    rounds: int = 8
    block: int = 1024


def spherical_kmeans(vectors: np.ndarray, k: int, rounds: int) -> np.ndarray:
    """``k`` unit vectors; each becomes the direction of those nearest to it, and empty ones stay."""
    centres = vectors[np.random.default_rng(5).permutation(len(vectors))[:k]].copy()
    for _ in range(rounds):
        nearest = np.concatenate([(part @ centres.T).argmax(axis=1) for part in np.array_split(vectors, len(vectors) // 4096 + 1)])
        order = np.argsort(nearest, kind="stable")
        found, first = np.unique(nearest[order], return_index=True)
        sums = np.add.reduceat(vectors[order], first, axis=0)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres[found] = np.where(length > 0, sums / np.maximum(length, 1e-300), centres[found])
    return centres


def as_matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors from a column of lists of one length."""
    values = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def compare_block(ids: np.ndarray, side: np.ndarray, vectors: np.ndarray, copies: np.ndarray, cells: np.ndarray, cell: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each vector (its copies counted) and the smallest id of its group in this block.

    ``side`` is 0 or 1; with both sides present only pairs across them count, the others being compared
    elsewhere.  A pair that also shares a cell of a smaller number is counted there.
    """
    linked = vectors @ vectors.T >= least
    np.fill_diagonal(linked, False)
    if side.any() and not side.all():
        linked &= side[:, None] != side[None, :]
    counted = linked.copy()
    for a in range(cells.shape[1]):
        for b in range(cells.shape[1]):
            counted &= ~((cells[:, a, None] == cells[None, :, b]) & (cells[:, a, None] < cell))
    root = ids.copy()
    while True:
        least_id = np.minimum(root, np.where(linked, root[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (least_id == root).all():
            return counted @ copies, root
        root = least_id


def embedding_groups(vectors: DataFrame, least: float = 0.93, cells: Cells | None = None) -> DataFrame:
    """One row (vec_id, n_links, component_id, kept) for each row of ``vectors`` (vec_id, embedding, label).

    Vectors of one label and length are linked if their cosine is ``least`` or more.  Vectors that are
    null, empty or zero, or hold nulls, infinities or NaN, and those without a label, have no links and are their own group.  A repeated row
    counts as another vector.  ``component_id`` is the smallest vec_id reachable; ``kept`` marks it.
    """
    how = cells or Cells()
    values = F.col("embedding").cast("array<double>")
    sound = F.col("label").isNotNull() & F.exists("v", lambda x: x != 0) & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", values.alias("v"))
    rows = rows.withColumn("v", F.when(F.coalesce(sound, F.lit(False)), F.col("v")))
    rows = rows.withColumn("key", F.when(F.col("v").isNotNull(), F.struct("label", F.xxhash64("v").alias("x"), F.hash("v").alias("y"))))
    distinct = rows.where("key is not null").groupBy("key").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("v").alias("v")).checkpoint()

    sizes = distinct.groupBy(F.size("v").alias("d")).count().orderBy(F.desc("count"), "d").first()
    dimension, n = (sizes["d"], sizes["count"]) if sizes else (1, 0)
    k = max(1, min(how.most, math.isqrt(n)))
    sample = distinct.where(F.size("v") == dimension).orderBy(F.xxhash64("key"), "id").limit(how.sample).select("v").toArrow()["v"].combine_chunks()
    centres = distinct.sparkSession.sparkContext.broadcast(spherical_kmeans(as_matrix(sample), k, how.rounds) if n else np.ones((1, 1)))
    near = min(how.near, k)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.zeros((len(batch), near), np.int32)
            own = np.flatnonzero(pc.list_value_length(batch.column(3)).to_numpy(zero_copy_only=False) == dimension)
            if len(own):
                found[own] = np.sort(np.argpartition(-(as_matrix(batch.column(3).take(pa.array(own))) @ centres.value.T), near - 1, axis=1)[:, :near], axis=1)
            yield batch.append_column("cells", pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1) * near, pa.int32()), pa.array(found.ravel())))

    flat = distinct.select("id", "copies", F.col("key.label").cast("string").alias("label"), "v")
    placed = flat.mapInArrow(assigned, "id long, copies long, label string, v array<double>, cells array<int>").checkpoint()
    where = ["label", "d", "cell"]
    # Vectors of a length other than the usual one all lie in cell 0.
    placed = placed.withColumn("d", F.size("v")).withColumn("cell", F.explode(F.array_distinct("cells")))
    large = placed.groupBy(where).count().where("count > 1").withColumn("blocks", F.ceil(F.col("count") / how.block).cast("int")).drop("count")
    placed = placed.join(large, where).withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")).withColumn("side", (F.col("block") != F.col("low")).cast("int"))

    def compared(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        column = lambda name: table[name].combine_chunks()
        ids, side = column("id").to_numpy(), column("side").to_numpy()
        low, high = table["low"][0].as_py(), table["high"][0].as_py()
        if low != high and (side.all() or not side.any()):
            links, root = np.zeros(len(ids), np.int64), ids
        else:
            links, root = compare_block(ids, side, as_matrix(column("v")), column("copies").to_numpy(), column("cells").flatten().to_numpy().reshape(len(ids), -1), table["cell"][0].as_py(), least)
        some = (links > 0) | (root != ids)
        return pa.table({"id": ids[some], "n": links[some].astype(np.int64), "root": root[some]})

    found = placed.groupBy(*where, "low", "high").applyInArrow(compared, "id long, n long, root long").checkpoint()
    links = found.groupBy("id").agg(F.sum("n").alias("n"))
    roots = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    named = distinct.select("key", "id", "copies").join(links, "id", "left").join(roots.toDF("id", "root"), "id", "left")
    named = named.select("key", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "id").alias("component_id"))
    out = rows.select("vec_id", "key").join(named, "key", "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))
