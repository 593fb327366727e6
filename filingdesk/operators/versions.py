"""The history of each filing over loads, numbered in one global order.

Rows are sorted over the whole cluster by filename and load order, so a filename with very many rows
lies in several tasks.  Each task numbers its own rows as they pass; what neighbouring tasks must know of
each other is one small row each: where a filename that goes on in the next task stands.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from filingdesk.schema import LATEST_ORDER, RAW_COLUMNS, RAW_SCHEMA


def _distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted rows without repeats, and which of them have another filename than the row before."""
    last = None
    for batch in batches:
        if not len(batch):
            continue
        rows = pa.Table.from_batches([batch])
        both = (rows if last is None else pa.concat_tables([last, rows])).combine_chunks()
        again, new_name = np.ones(len(both) - 1, bool), None
        for name in RAW_COLUMNS:
            column = both[name].combine_chunks()
            a, b = column[:-1], column[1:]
            equal = pc.or_(pc.fill_null(pc.equal(a, b), False), pc.and_(pc.is_null(a), pc.is_null(b)))
            again &= equal.to_numpy(zero_copy_only=False)
            if name == "filename":
                new_name = ~equal.to_numpy(zero_copy_only=False)
        if last is None:
            again, new_name = np.append(False, again), np.append(True, new_name)
        last = rows.slice(len(rows) - 1)
        if not again.all():
            yield rows.filter(pa.array(~again)), new_name[~again]


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For one task: its number, its first filename and load time, its last filename, how many versions of
    that it has, and whether it has no other."""
    first, last, count, single = None, None, 0, True
    for rows, new_name in _distinct(batches):
        if first is None:
            first = [rows[c][0] for c in ("part", "filename", "loaded_at")]
        starts = np.flatnonzero(new_name)
        single &= not len(starts) or (count == 0 and len(starts) == 1)
        count = len(rows) - starts[-1] if len(starts) else count + len(rows)
        last = rows["filename"][len(rows) - 1]
    if first is not None:
        values = [*first, last, pa.scalar(int(count), pa.int64()), pa.scalar(bool(single))]
        yield pa.RecordBatch.from_arrays([pa.array([v.as_py()], v.type) for v in values], ["part", "first", "loaded_at", "last", "count", "single"])


def _seams(ends: list[Row]) -> dict[int, tuple[int, bool, Any]]:
    """For each task how many versions of its first filename come before it, whether its last filename goes
    on after it, and when that next version was loaded."""
    seams, before, run = {}, None, 0
    for k, end in enumerate(ends):
        ahead = run if before == end.first else 0
        after = ends[k + 1] if k + 1 < len(ends) and ends[k + 1].first == end.last else None
        seams[end.part] = ahead, after is not None, after.loaded_at if after else None
        before, run = end.last, end["count"] + (ahead if end.single else 0)
    return seams


def filing_versions(raw: DataFrame) -> DataFrame:
    """Each filing's listed versions in load order, with validity intervals and the current flag.

    Identical rows count once, and rows without a filename have no history.  ``valid_to`` is the next
    version's load time.
    """
    order = [F.col(c).asc_nulls_first() for c in ["filename", *LATEST_ORDER]]
    named = raw.where(F.col("filename").isNotNull()).select(RAW_COLUMNS)
    ranged = named.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id()).checkpoint()
    # One row for each task.
    ends = ranged.mapInArrow(_ends, "part int, first string, loaded_at timestamp_ntz, last string, count long, single boolean")
    seams = _seams(sorted(ends.collect(), key=lambda end: end.part))

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, version, seam = None, 0, None

        def told(rows: pa.Table, numbers: np.ndarray, current: np.ndarray, then: pa.Array) -> Iterator[pa.RecordBatch]:
            """Rows with their version, and the load time of the next one unless they are current."""
            valid_to = pc.if_else(pa.array(current), pa.scalar(None, then.type), then)
            columns = {"version": pa.array(numbers.astype(np.int32)), "valid_to": valid_to, "is_current": pa.array(current)}
            for name, column in columns.items():
                rows = rows.append_column(name, column)
            yield from rows.drop_columns(["part"]).combine_chunks().to_batches()

        for rows, new_name in _distinct(batches):
            if seam is None:
                seam = seams[rows["part"][0].as_py()]
                version, new_name[0] = seam[0], seam[0] == 0
            place = np.arange(len(rows))
            start = np.maximum.accumulate(np.where(new_name, place, -1))
            numbers = np.where(start < 0, version + place + 1, place - start + 1)
            if held is not None:
                rows, numbers, new_name = pa.concat_tables([held, rows]), np.append(version, numbers), np.append(False, new_name)
            rows = rows.combine_chunks()
            version, held = int(numbers[-1]), rows.slice(len(rows) - 1)
            if len(rows) > 1:
                yield from told(rows.slice(0, len(rows) - 1), numbers[:-1], new_name[1:], rows["loaded_at"].combine_chunks()[1:])
        if held is not None:
            yield from told(held, np.array([version]), np.array([not seam[1]]), pa.array([seam[2]], held["loaded_at"].type))

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_SCHEMA)
    versions = ranged.mapInArrow(numbered, f"{fields}, version int, valid_to timestamp_ntz, is_current boolean")
    own = ["cik", "company_name", "form_type", "date_filed", "loaded_at", "index_file_date", "line_no"]
    return versions.select("filename", "version", *own, "valid_to", "is_current")


# The same history in DuckDB SQL, used by the tests.
FILING_VERSIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM filing_raw WHERE filename IS NOT NULL),
v AS (
  SELECT *, row_number() OVER w AS version, lead(loaded_at) OVER w AS valid_to,
         lead(1) OVER w IS NULL AS is_current
  FROM d
  WINDOW w AS (PARTITION BY filename ORDER BY loaded_at NULLS FIRST, index_file_date NULLS FIRST,
               line_no NULLS FIRST, cik NULLS FIRST, company_name NULLS FIRST,
               form_type NULLS FIRST, date_filed NULLS FIRST)
)
SELECT filename, CAST(version AS INTEGER) AS version, cik, company_name, form_type, date_filed,
       loaded_at, index_file_date, line_no, valid_to, is_current
FROM v
"""
