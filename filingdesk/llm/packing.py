"""Pack tokenised documents into training sequences of equal length and even cost.

Attention makes the cost of a piece grow with its length and the square of its length.  Documents
longer than a sequence are cut; what is left of them is placed in descending order, each piece into
the cheapest sequence that still has room.  Where no sequence has room for all of a piece, the piece
is cut, so that a window of many documents wastes less than one sequence.

Documents are packed where they are read: nothing is shuffled, and sequences keep the order of the
input's partitions, such as that of a mix of sources.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

#: How the vocabulary's makers split texts into pieces before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WINDOW_TOKENS = 1 << 21
#: Twice as many white space characters in a row, or more, are too many for the fast encoder's stack.
BLANK_CHARS = 1 << 16
SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def read_file(spark: SparkSession, path: str) -> str:
    if "://" in path:
        return spark.read.text(path, wholetext=True).first().value
    with open(path, encoding="utf-8") as file:
        return file.read()


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """The vocabulary file: a token in base 64 and its id on each line."""
    return {base64.b64decode(token): int(number) for token, number in (x.split() for x in read_file(spark, path).splitlines() if x)}


class Encoder:
    """Ids of texts as the tokenizer's definition gives them, where special tokens in a text keep their own ids.

    ``tiktoken`` gives the same ids several times faster, but knows no special tokens here and fails on
    very long white space; texts with either go to ``tokenizers``.
    """

    def __init__(self, ranks: dict[bytes, int], definition: str):
        self.fast = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.whole = Tokenizer.from_str(definition)
        self.special = [token["content"] for token in json.loads(definition)["added_tokens"]]

    def ids(self, text: str, end_id: int) -> np.ndarray:
        """The ids of a text, then ``end_id``."""
        blank = any(text[k : k + BLANK_CHARS].isspace() for k in range(0, len(text) - BLANK_CHARS + 1, BLANK_CHARS))
        if blank or any(token in text for token in self.special):
            ids = array("I", self.whole.encode(text, add_special_tokens=False).ids)
        else:
            ids = array("I", self.fast.encode_ordinary(text))
        ids.append(end_id)
        return np.frombuffer(ids, np.uint32)


def place(sizes: np.ndarray, length: int, linear: float) -> list[tuple[int, int, int, int, int]]:
    """Pack documents of these sizes: (document, start, length, sequence, offset) of each piece."""
    pieces, full = [], 0
    for k in np.flatnonzero(sizes >= length):
        for start in range(0, int(sizes[k]) - length + 1, length):
            pieces.append((int(k), start, length, full, 0))
            full += 1
    rest = sizes % length
    room = np.full(-(-int(rest.sum()) // length), length)
    cost = np.zeros(len(room))
    for k in np.argsort(-rest, kind="stable")[: np.count_nonzero(rest)]:
        left = int(rest[k])
        while left:
            fits = room >= left
            to = int(np.where(fits, cost, np.inf).argmin()) if fits.any() else int(room.argmax())
            size = min(left, int(room[to]))
            pieces.append((int(k), int(sizes[k]) - left, size, full + to, length - int(room[to])))
            room[to] -= size
            cost[to] += linear * size + float(size) ** 2
            left -= size
    return pieces


def pack_documents(docs: DataFrame, vocabulary: str, length: int = 1024, end_id: int = 0, linear: float = 4096.0, with_ids: bool = False) -> DataFrame:
    """One row for each piece of each row of ``docs`` (doc_id, text).

    A document's ids are those of its text and ``end_id``; a null text has ``end_id`` alone.  Each id
    lies in one piece, pieces lie in their sequence without gaps, and repeated rows are packed one by
    one.  ``linear`` is the cost of a token beside that of attention, in units of one pair of tokens.
    ``with_ids`` adds the ids of each piece as ``ids``.  ``vocabulary`` is the file of ranks; the
    tokenizer's definition lies beside it, with the ending ``.json``.
    """
    spark = docs.sparkSession
    files = spark.sparkContext.broadcast((read_ranks(spark, vocabulary), read_file(spark, os.path.splitext(vocabulary)[0] + ".json")))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(*files.value)
        task, done, waiting, tokens = TaskContext.get().partitionId() << 40, 0, [], 0

        def window() -> pa.RecordBatch:
            nonlocal done
            pieces = place(np.array([len(ids) for _, ids in waiting], np.int64), length, linear)
            parts = [waiting[k][1][start : start + size] for k, start, size, _, _ in pieces]
            which, start, size, sequence, offset = (np.array(c, np.int64) for c in zip(*pieces, strict=True))
            columns = [pa.array([waiting[k][0] for k in which], pa.int64()), start, size, np.array([zlib.crc32(p.tobytes()) for p in parts], np.int64), np.array([len(waiting[k][1]) for k in which], np.int64), sequence + (task + done), offset]
            if with_ids:
                columns.append(pa.ListArray.from_arrays(pa.array(np.cumsum([0, *size]), pa.int32()), np.concatenate(parts).astype(np.int32)))
            done += int(sequence.max()) + 1
            return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)

        for batch in batches:
            for number, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encoder.ids(text.as_py() or "", end_id)
                waiting.append((number, ids))
                tokens += len(ids)
                if tokens >= WINDOW_TOKENS:
                    yield window()
                    waiting, tokens = [], 0
        if waiting:
            yield window()

    schema = SCHEMA + ", ids array<int>" * with_ids
    names = [x.split()[0] for x in schema.split(", ")]
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(packed, schema)
