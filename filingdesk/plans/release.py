"""Publishing filings as files for readers without access to the tables: daily indexes and filers' histories."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingdesk.operators.histories import HISTORY_SCHEMA, PAGE_SIZE, filer_histories
from filingdesk.schema import RECORD_COLUMNS

CHECKSUM_SCHEMA = "index_file_date string, file string, rows long, bytes long, sha256 string"


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows, bytes and SHA-256 of each file, from its lines as they pass."""
    current, rows, size, digest = None, 0, 0, None

    def finished() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(schema.names, (*current, rows, size, digest.hexdigest()), strict=True))], schema)

    schema = pa.schema([("index_file_date", pa.string()), ("file", pa.string()), ("rows", pa.int64()), ("bytes", pa.int64()), ("sha256", pa.string())])
    for batch in batches:
        days, files, lines = (batch[c].to_pylist() for c in ("index_file_date", "file", "line"))
        for file, group in groupby(zip(days, files, lines, strict=True), key=lambda row: row[:2]):
            if file != current:
                if current:
                    yield finished()
                current, rows, size, digest = file, 0, 0, hashlib.sha256()
            text = [line for *_, line in group]
            data = ("\n".join(text) + "\n").encode()
            digest.update(data)
            rows, size = rows + len(text), size + len(data)
    if current:
        yield finished()


def release_index_files(spark: SparkSession, staging: DataFrame, location: str) -> DataFrame:
    """Write one plain index file for each index day of staging, and the list of their checksums, which is returned.

    A file has a line for each filing, its five fields joined by pipes and NULL as an empty field, in the order
    of the lines' bytes and each ended by a line feed.  It is the only file in the folder
    ``files/file=master.{day}`` of the new folder ``location``; the list lies beside them in ``checksums``, as JSON.
    One task writes a day's file from start to end; it sorts on disk, so its memory doesn't grow with the day.
    """
    line = F.concat_ws("|", *[F.coalesce(c, F.lit("")) for c in RECORD_COLUMNS])
    # Never NULL or empty, for Spark would put both into one folder.
    file = F.coalesce(F.concat(F.lit("master."), "index_file_date"), F.lit("master"))
    lines = staging.where("filename is not null").select("index_file_date", file.alias("file"), line.alias("line"))
    lines = lines.repartition("file").sortWithinPartitions("file", "line").checkpoint()
    plain = {"lineSep": "\n", "compression": "none", "encoding": "UTF-8", "maxRecordsPerFile": 0}
    lines.select("file", "line").write.partitionBy("file").options(**plain).text(f"{location}/files")
    lines.mapInArrow(_checksums, CHECKSUM_SCHEMA).coalesce(1).write.option("ignoreNullFields", "false").json(f"{location}/checksums")
    return spark.read.schema(CHECKSUM_SCHEMA).json(f"{location}/checksums")


def release_filer_histories(spark: SparkSession, staging: DataFrame, location: str, page_size: int = PAGE_SIZE) -> DataFrame:
    """Write every page of every filer's history as a JSON document, one on each line; returns the written pages."""
    filer_histories(staging, page_size).write.option("ignoreNullFields", "false").json(location)
    return spark.read.schema(HISTORY_SCHEMA).json(location)


def release_index_files_sql(staging_sql: str) -> str:
    """The list of checksums in DuckDB SQL, without the files' names, used by the tests."""
    line = " || '|' || ".join(f"coalesce({c}, '')" for c in RECORD_COLUMNS)
    return f"""
SELECT index_file_date, count(*) AS rows, CAST(sum(strlen(line) + 1) AS BIGINT) AS bytes, sha256(string_agg(line || chr(10), '' ORDER BY line)) AS sha256
FROM (SELECT index_file_date, {line} AS line FROM ({staging_sql}) WHERE filename IS NOT NULL) GROUP BY index_file_date
"""
