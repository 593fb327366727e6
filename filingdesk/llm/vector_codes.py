"""Compress vectors to a few bytes: each part of a vector becomes the index of its nearest codebook entry.

Components are whole numbers, and so are all distances, so every cluster gives the same codebooks.
Dot products are taken by floating-point matrix products of limbs of 15 bits, whose sums stay below
2^53 and are exact, and put together again as 64-bit integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LIMB = 15
#: Scaled components further from zero count as this, so that distances fit in 64 bits.
LARGEST = 1 << 26
BATCH_ROWS = 1 << 12


def exact_products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """``x @ y`` for stacks of integer matrices with numbers below 2^30 and up to 2^22 columns."""
    total = np.zeros((*x.shape[:-1], y.shape[-1]), np.int64)
    mask = (1 << LIMB) - 1
    for i, a in enumerate((x & mask, x >> LIMB)):
        for j, b in enumerate((y & mask, y >> LIMB)):
            total += (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64) << (LIMB * (i + j))
    return total


def nearest(vectors: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parts (part, vector, position), the index of each part's nearest entry, and the squared distances.

    ``books`` is (part, entry, position).  Of entries at one distance the first is taken.
    """
    n, width = len(vectors), books.shape[0] * books.shape[2]
    parts = np.pad(vectors.astype(np.int64), ((0, 0), (0, width - vectors.shape[1]))).reshape(n, len(books), -1).transpose(1, 0, 2)
    apart = (books**2).sum(axis=2)[:, None, :] - 2 * exact_products(parts, books.transpose(0, 2, 1))
    code = apart.argmin(axis=2)
    return parts, code, np.take_along_axis(apart, code[:, :, None], 2)[:, :, 0] + (parts**2).sum(axis=2)


def _matrices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray]]:
    for first in range(0, len(column), BATCH_ROWS):
        some = column[first : first + BATCH_ROWS]
        yield first, first + len(some), some.flatten().to_numpy().reshape(len(some), -1)


@dataclass(frozen=True)
class CodedVectors:
    """``rows`` has vec_id, label, ``code`` (a byte for each part) and ``error``, the squared distance to the
    entries that stand for the vector; ``books`` has the entries as (part, entry, position)."""

    rows: DataFrame
    books: np.ndarray


def compress_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> CodedVectors:
    """Fit codebooks on all rows of ``vectors`` (vec_id, embedding, label) and code them.

    Vectors that are null or hold nulls, NaN or infinities are left out.  Components become the next
    whole number below ``scale`` times their value.  The codebooks start from the vectors with the smallest
    vec_ids; each round gives every entry the mean of its parts, rounded down, and entries without
    parts stay.  Vectors of another length than most have a null code and error.  A length that ``parts``
    doesn't divide is filled up with zeros.  Repeated rows count one by one; an empty table has no entries.
    """
    if not 0 < entries <= 256:
        raise ValueError(f"a byte holds the index of 1 to 256 entries, not of {entries}")
    sound = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)
    whole = lambda x: F.floor(F.greatest(F.least(x * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.col("embedding").cast("array<double>").alias("v"))
    rows = rows.where(F.col("v").isNotNull() & F.forall("v", sound)).withColumn("v", F.transform("v", whole)).checkpoint()

    usual = rows.groupBy(F.size("v").alias("size")).count().where("size > 0").orderBy(F.desc("count"), "size").first()
    length = usual["size"] if usual else 0
    coded = rows.where(F.size("v") == length)
    start = coded.orderBy(F.col("vec_id").asc_nulls_last(), "v").limit(entries).select("v").collect() if length else []
    width = -(-length // parts)
    books = np.zeros((len(start), parts * width), np.int64)
    books[:, :length] = np.array([r.v for r in start], np.int64).reshape(len(start), length)
    books = books.reshape(len(start), parts, width).transpose(1, 0, 2)

    def sums(entry: np.ndarray):
        """For each number of the codebooks the sum over its parts, and behind them the numbers of parts."""

        def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, count = np.zeros(entry.shape, np.int64), np.zeros(entry.shape[:2], np.int64)
            for batch in batches:
                for _, _, matrix in _matrices(batch.column(0)):
                    own, code, _ = nearest(matrix, entry)
                    for k in range(len(entry)):
                        np.add.at(total[k], code[k], own[k])
                        count[k] += np.bincount(code[k], minlength=entry.shape[1])
            flat = np.concatenate([total.ravel(), count.ravel()])
            some = np.flatnonzero(flat)
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(flat[some])], ["place", "total"])

        return summed

    for _ in range(rounds if len(start) else 0):
        found = coded.select("v").mapInArrow(sums(books), "place long, total long").groupBy("place").agg(F.sum("total")).collect()
        flat = np.zeros(books.size + books.shape[0] * books.shape[1], np.int64)
        for place, total in found:
            flat[place] = total
        count = flat[books.size :].reshape(*books.shape[:2], 1)
        books = np.where(count > 0, flat[: books.size].reshape(books.shape) // np.maximum(count, 1), books)

    def with_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, matrix in _matrices(batch.column(2)):
                _, code, apart = nearest(matrix, books)
                code = np.ascontiguousarray(code.T.astype(np.uint8))
                columns = [batch.column(0)[first:last], batch.column(1)[first:last], pa.array([c.tobytes() for c in code], pa.binary()), pa.array(apart.sum(axis=0))]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "code", "error"])

    label = rows.schema["label"].dataType.simpleString()
    out = coded.select("vec_id", "label", "v").mapInArrow(with_codes, f"vec_id long, label {label}, code binary, error long")
    other = rows.where(F.size("v") != length).selectExpr("vec_id", "label", "cast(null as binary) code", "cast(null as long) error")
    return CodedVectors(out.unionByName(other), books)
