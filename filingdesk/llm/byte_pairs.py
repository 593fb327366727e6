"""Encode texts to the ids of a byte-level vocabulary, and decode ids to the exact bytes.

Long texts are cut where no match of the split pattern can lie across: before white space that
follows another character.  White space that runs on for very long is one match but for its last
character, which may belong to the next word; it is encoded as a whole, since searching it with the
pattern would need a stack as deep as the run is long.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from filingdesk.llm.packing import SPLIT, read_ranks

#: Texts are searched for words in parts of about so many characters.
PART_CHARS = 1 << 16
#: White space as the split pattern sees it.
BLANK = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CUT = re.compile(f"(?<=[^{BLANK}])[{BLANK}]")
BLANKS = re.compile(f"[{BLANK}]+")
#: Ids leave a task in batches of about so many.
BATCH_IDS = 1 << 20


class BytePairs:
    """The ids of a text are those of its words, each encoded by itself; no string is special."""

    def __init__(self, ranks: dict[bytes, int]):
        self.by_word = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.as_one = tiktoken.Encoding("whole", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={})

    def _parts(self, text: str) -> Iterator[list[int]]:
        done = 0
        while len(text) - done > PART_CHARS:
            run = BLANKS.match(text, done)
            if run and run.end() - done > PART_CHARS:
                end = run.end() - (run.end() < len(text))
                yield self.as_one.encode_ordinary(text[done:end])
            else:
                cut = CUT.search(text, done + PART_CHARS)
                # A very long run may begin inside the part; then the part ends before it.
                end = cut.start() if cut else len(text)
                for run in BLANKS.finditer(text, done + 1, end):
                    if run.end() - run.start() > PART_CHARS:
                        end = run.start()
                        break
                yield self.by_word.encode_ordinary(text[done:end])
            done = end
        yield self.by_word.encode_ordinary(text[done:])

    def encode(self, text: str) -> list[int]:
        return self.by_word.encode_ordinary(text) if len(text) <= PART_CHARS else list(chain.from_iterable(self._parts(text)))

    def decode(self, ids: list[int]) -> bytes:
        return self.by_word.decode_bytes(ids)


def encode_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """The ids of each row of ``docs`` (doc_id, text), as doc_id and ``ids``.

    ``vocabulary`` is a file of ranks.  A null text is empty and has no ids; repeated rows are encoded
    one by one, and other columns are ignored.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(docs.sparkSession, vocabulary))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = BytePairs(ranks.value)
        for batch in batches:
            first, size, parts = 0, [0], []
            for k, text in enumerate(batch.column(1), 1):
                parts.append(np.array(pairs.encode(text.as_py() or ""), np.int32))
                size.append(size[-1] + len(parts[-1]))
                if size[-1] >= BATCH_IDS or k == len(batch):
                    ids = pa.ListArray.from_arrays(pa.array(size, pa.int32()), pa.array(np.concatenate(parts)))
                    yield pa.RecordBatch.from_arrays([batch.column(0)[first:k], ids], ["doc_id", "ids"])
                    first, size, parts = k, [0], []

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(encoded, "doc_id long, ids array<int>")


def decode_ids(rows: DataFrame, vocabulary: str) -> DataFrame:
    """``rows`` (with ``ids``) and the bytes that the ids stand for, as ``decoded``.

    The bytes needn't be valid UTF-8, since ids may end inside a character.  Null ids stand for no
    bytes; an id that the vocabulary lacks fails.  A column named ``decoded`` is replaced.
    """
    rows = rows.drop("decoded")
    ranks, column = rows.sparkSession.sparkContext.broadcast(read_ranks(rows.sparkSession, vocabulary)), rows.columns.index("ids")

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = BytePairs(ranks.value)
        for batch in batches:
            yield batch.append_column("decoded", pa.array([pairs.decode(ids.as_py() or []) for ids in batch.column(column)], pa.binary()))

    return rows.mapInArrow(decoded, f"{rows._jdf.schema().toDDL()}, decoded binary")
