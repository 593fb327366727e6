"""Score texts for toxicity with averaged subword vectors under a linear softmax.

Every run of 3 to 5 bytes inside a word, one white space before or after it included, is hashed to a
row of a table of vectors.  A text is the mean of its rows, and a softmax over that mean gives the
score.  Vectors and softmax are trained together, so a misspelt or inflected word that was never
seen still shares most of its rows with known ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filingdesk.llm.textarrays import LOWER, SPACES, Texts, between, flat, sliced

SIZES = (3, 4, 5)
BITS = 18
#: Means of a few rows among thousands are small; this brings them to the size of one.
SCALE = 100.0
#: The softmax starts from most texts being clean, so a text without known subwords is clean.
START = (2.0, -2.0)
FOLDED = np.where(SPACES, 32, LOWER).astype(np.uint32)
#: Texts that score this or more are toxic.
TOXIC_FROM = 0.3
SCHEMA = "doc_id long, score double"


def subwords(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size: which positions begin a subword, and the table row of each position."""
    shift = np.repeat(2 * np.arange(len(texts)) + 1, np.diff(texts.at))  # a space on both sides of each text
    data = np.full(len(texts.data) + 2 * len(texts), 32, np.uint32)
    data[np.arange(len(texts.data)) + shift] = FOLDED[texts.data]
    space = data == 32
    inner, hashed = ~space, data.copy()
    for size in range(2, SIZES[-1] + 1):
        if len(data) < size:
            return
        n = len(data) - size + 1
        hashed = (hashed[:n] * np.uint32(0x01000193)) ^ (data[size - 1 :] * np.uint32(0x9E3779B1))
        if size > 2:
            inner = inner[:n] & ~space[size - 2 : size - 2 + n] if size > 3 else ~space[1 : 1 + n]
        if size in SIZES:
            yield inner[:n], (hashed * np.uint32(0x85EBCA6B)) >> np.uint32(32 - BITS)


@dataclass(frozen=True)
class ToxicityModel:
    """``weights`` holds, for each row of the table, what its vector adds to the log odds."""

    weights: np.ndarray
    bias: float

    def score(self, texts: Texts) -> np.ndarray:
        """Chance of the label 1; a text without words gets what the bias says."""
        at = texts.at + 2 * np.arange(len(texts.at))
        total, count = np.zeros(len(texts)), np.zeros(len(texts))
        for inside, rows in subwords(texts):
            sums, seen = np.zeros(at[-1] + 1), np.zeros(at[-1] + 1, np.int64)
            np.cumsum(np.where(inside, self.weights[rows], 0), out=sums[1 : len(rows) + 1], dtype=np.float64)
            np.cumsum(inside, out=seen[1 : len(rows) + 1])
            sums[len(rows) + 1 :], seen[len(rows) + 1 :] = sums[len(rows)], seen[len(rows)]
            total += between(sums, at[:-1], at[1:])
            count += between(seen, at[:-1], at[1:])
        return 1 / (1 + np.exp(-np.clip(SCALE * total / np.maximum(count, 1) + self.bias, -30, 30)))


class _Batch:
    """The table rows that some texts touch, in the order of the table, and the share of each in each text.

    All batches stay in memory while training, so texts are numbered by a byte and rows by four."""

    def __init__(self, texts: Texts, labels: np.ndarray):
        n = len(texts)
        keys = [np.zeros(0, np.int64)]
        spaced = texts.at + 2 * np.arange(len(texts.at))
        for inside, rows in subwords(texts):
            keys.append(rows[inside] * np.int64(n) + np.searchsorted(spaced, np.flatnonzero(inside), "right") - 1)
        found, counts = np.unique(np.concatenate(keys), return_counts=True)
        owner = found % n
        self.owner = owner.astype(np.uint8)
        self.share = (counts * SCALE / np.maximum(np.bincount(owner, counts, n), 1)[owner]).astype(np.float32)
        touched, begin = np.unique(found // n, return_index=True)
        self.touched, self.begin = touched.astype(np.int32), begin.astype(np.int32)
        self.truth = np.eye(2, dtype=np.float32)[labels]

    def means(self, vectors: np.ndarray) -> np.ndarray:
        """The mean vector of each text."""
        sizes = np.diff(self.begin, append=len(self.owner))
        columns = [np.bincount(self.owner, np.repeat(v, sizes) * self.share, len(self.truth)) for v in vectors[self.touched].T]
        return np.stack(columns, axis=1).astype(np.float32)


def train(texts: Texts, labels: np.ndarray, size: int = 4, epochs: int = 8, batch: int = 50, rate: float = 0.1) -> ToxicityModel:
    """Fit vectors and softmax together by Adagrad on the cross-entropy; the same input gives the same model."""
    rng = np.random.default_rng(1)
    vectors = rng.normal(0, 0.01, (1 << BITS, size)).astype(np.float32)
    softmax, bias = rng.normal(0, 1, (size, 2)).astype(np.float32), np.array(START, np.float32)
    past = [np.full(1 << BITS, 1e-6, np.float32), np.full_like(softmax, 1e-6), np.full_like(bias, 1e-6)]
    batches = []
    for chosen in np.array_split(rng.permutation(len(texts)), max(1, len(texts) // batch)):
        parts = [texts.data[texts.at[k] : texts.at[k + 1]] for k in chosen]
        batches.append(_Batch(Texts(np.concatenate([texts.data[:0], *parts]), np.cumsum([0, *map(len, parts)])), labels[chosen]))
    for _ in range(epochs):
        for k in rng.permutation(len(batches)):
            b = batches[k]
            mean = b.means(vectors)
            logits = mean @ softmax + bias
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            wrong = (odds / odds.sum(axis=1, keepdims=True) - b.truth) / len(b.truth)
            if len(b.owner):
                back = (wrong @ softmax.T)[b.owner] * b.share[:, None]
                slope = np.add.reduceat(back, b.begin, axis=0)
                past[0][b.touched] += (slope**2).mean(axis=1)
                vectors[b.touched] -= rate * slope / np.sqrt(past[0][b.touched])[:, None]
            for i, (value, slope) in enumerate(((softmax, mean.T @ wrong), (bias, wrong.sum(axis=0))), 1):
                past[i] += slope**2
                value -= rate * slope / np.sqrt(past[i])
    way = softmax[:, 1] - softmax[:, 0]
    return ToxicityModel((vectors @ way).astype(np.float32), float(bias[1] - bias[0]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: tuple[int, int] = (5000, 1000), most_bytes: int = 24 << 20) -> ToxicityModel:
    """Train on labelled texts: ``labels`` has doc_id and toxic (0 or 1; other values are ignored).

    At most ``most[k]`` documents of label k are used, chosen by a hash of doc_id, and of these as many
    as have ``most_bytes`` of text together, so that the sample doesn't grow with the input.  One task trains on
    it and returns the weights.  Without labelled texts every text gets the same low score.
    """
    marked = labels.where("doc_id is not null and toxic in (0, 1)").selectExpr("cast(doc_id as long) doc_id", "cast(toxic as int) toxic").distinct()
    chosen = [marked.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most[k]) for k in (0, 1)]
    sample = docs.selectExpr("cast(doc_id as long) doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    # A window over the few rows of the sample, which brings them into one partition.
    so_far = F.sum(F.coalesce(F.octet_length("text"), F.lit(0))).over(Window.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic", "text"))
    sample = sample.withColumn("so_far", so_far).where(F.col("so_far") <= most_bytes).drop("so_far")

    def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b for b in batches if len(b)]
        if parts:
            table = pa.Table.from_batches(parts).sort_by([("doc_id", "ascending"), ("toxic", "ascending"), ("text", "ascending")])
            model = train(flat(table["text"].combine_chunks()), table["toxic"].to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array([model.weights.tobytes()], pa.binary()), pa.array([model.bias])], ["weights", "bias"])

    models = sample.select("doc_id", "toxic", "text").mapInArrow(trained, "weights binary, bias double").collect()
    if not models:
        return ToxicityModel(np.zeros(1 << BITS, np.float32), -3.0)
    return ToxicityModel(np.frombuffer(models[0].weights, np.float32), models[0].bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text); a null text is empty, repeated rows stay."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, texts in sliced(flat(batch.column(1))):
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:last], pa.array(shared.value.score(texts))], ["doc_id", "score"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(scored, SCHEMA)


def drop_toxic(docs: DataFrame, model: ToxicityModel, limit: float = TOXIC_FROM) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``limit``, with all their columns.  A null text is scored
    as an empty one; repeated rows all stay or all go."""
    shared, column = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(texts) for _, _, texts in sliced(flat(batch.column(column)))]
            yield batch.filter(pa.array(np.concatenate([np.zeros(0), *scores]) < limit))

    return docs.mapInArrow(clean, docs.schema)
