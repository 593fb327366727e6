"""Declared schemas and column lists of the filing tables.

Every read of the raw table passes ``RAW_SCHEMA`` so nothing is inferred: a path read without a
schema would turn ``index_file_date`` into an integer and lose leading zeros.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The five fields of an index line, in file order.
RECORD_COLUMNS = ["cik", "company_name", "form_type", "date_filed", "filename"]

# The seven published columns of a filing (raw and staging).
FILING_COLUMNS = RECORD_COLUMNS + ["loaded_at", "index_file_date"]

# Raw rows also keep their position in the day's file, to order rows within one load.
RAW_COLUMNS = FILING_COLUMNS + ["line_no"]

# Columns that decide which row of a filename is the latest, most significant first.  The first
# three say which load and which line came last; the rest only settle exact ties.
LATEST_ORDER = ["loaded_at", "index_file_date", "line_no", "cik", "company_name", "form_type", "date_filed"]

RAW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in RECORD_COLUMNS]
    + [
        T.StructField("loaded_at", T.TimestampNTZType(), True),
        T.StructField("index_file_date", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
    ]
)

FILING_SCHEMA = T.StructType([f for f in RAW_SCHEMA.fields if f.name in FILING_COLUMNS])

# Expected type of each published column, in Spark SQL spelling, for the schema check.
EXPECTED_TYPES = {
    "cik": "string",
    "company_name": "string",
    "form_type": "string",
    "date_filed": "string",
    "filename": "string",
    "loaded_at": "timestamp_ntz",
    "index_file_date": "string",
}

ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("archive_key", T.StringType(), True),
        T.StructField("index_file_date", T.StringType(), True),
        T.StructField("content", T.BinaryType(), True),
        T.StructField("archived_at", T.TimestampNTZType(), True),
    ]
)

LINES_SCHEMA = T.StructType(
    [
        T.StructField("source_key", T.StringType(), True),
        T.StructField("index_file_date", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("run_date", T.StringType(), True),
        T.StructField("end_date", T.StringType(), True),
        T.StructField("requested_at", T.TimestampNTZType(), True),
        T.StructField("requested_by", T.StringType(), True),
    ]
)

PAYLOADS_SCHEMA = T.StructType(
    [
        T.StructField("payload_id", T.LongType(), True),
        T.StructField("fetched_at", T.TimestampNTZType(), True),
        T.StructField("status", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

REFS_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in ("accession", "amends_accession", "index_file_date")])

DOWNLOADS_SCHEMA = T.StructType(
    [
        T.StructField("download_id", T.LongType(), True),
        T.StructField("archive_key", T.StringType(), True),
        T.StructField("index_file_date", T.StringType(), True),
        T.StructField("fetched_at", T.TimestampNTZType(), True),
        T.StructField("status", T.IntegerType(), True),
        T.StructField("content", T.BinaryType(), True),
    ]
)

# Every check reports in this shape, so reports of different checks can be unioned.
REPORT_SCHEMA = T.StructType(
    [
        T.StructField("check", T.StringType(), True),
        T.StructField("table", T.StringType(), True),
        T.StructField("column", T.StringType(), True),
        T.StructField("severity", T.StringType(), True),
        T.StructField("failures", T.LongType(), True),
        T.StructField("status", T.StringType(), True),
    ]
)
