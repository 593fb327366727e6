"""The raw filing table: create, scan, and replace whole days (idempotent loads).

The table is Parquet partitioned by ``index_file_date``.  A load replaces exactly the days it was
asked to load, so running a day again gives the same table apart from ``loaded_at``.  Plain
Parquet has no multi-partition transaction; with one writer per table, a failed load is repaired
by running the same days again.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filingdesk.schema import RAW_COLUMNS, RAW_SCHEMA
from filingdesk.session import fresh_name

# Physical column order of the table: the partition column comes last.
TABLE_ORDER = [c for c in RAW_COLUMNS if c != "index_file_date"] + ["index_file_date"]

_NAME = re.compile(r"\A[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?\Z")
# Partition values are written into SQL text, so they may not hold quotes or backslashes.
_DAY = re.compile(r"\A[^'\\\x00-\x1f]{1,64}\Z")


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read the Parquet table ``{folder}/{name}.parquet``, with a declared schema when given."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_raw(spark: SparkSession, folder: str) -> DataFrame:
    """The raw filing table as stored in a folder of Parquet tables."""
    return read_table(spark, folder, "filing_raw", RAW_SCHEMA).select(RAW_COLUMNS)


def checked_name(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain table name: {name!r}")
    return name


def checked_day(day: str) -> str:
    if not isinstance(day, str) or not _DAY.match(day):
        raise ValueError(f"not a usable index day: {day!r}")
    return day


def create_raw_table(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create the raw table with its declared schema if it does not exist; otherwise do nothing.

    Dynamic partition overwrite is a table option, so every insert with overwrite replaces only
    the days present in the inserted rows.  Registering the table over a location that already
    holds data (a table kept from an earlier session) picks up the stored days.
    """
    checked_name(name)
    where = f"LOCATION '{location}'" if location else ""
    if location and "'" in location:
        raise ValueError("location must not contain quotes")
    spark.sql(
        f"""
        CREATE TABLE IF NOT EXISTS {name} (
            cik STRING, company_name STRING, form_type STRING, date_filed STRING,
            filename STRING, loaded_at TIMESTAMP_NTZ, line_no BIGINT, index_file_date STRING)
        USING parquet
        PARTITIONED BY (index_file_date)
        {where}
        OPTIONS ('partitionOverwriteMode' = 'dynamic')
        """
    )
    if location:
        # A table registered over files written earlier sees their days only once recovered.
        try:
            spark.catalog.recoverPartitions(name)
        except Exception as err:
            if "does not exist" not in str(err) and "FileNotFound" not in str(err):
                raise


def register_raw_files(spark: SparkSession, name: str, location: str) -> None:
    """Name Parquet files of raw rows, as an earlier load left them, as a table, without copying them."""
    if "'" in location:
        raise ValueError("location must not contain quotes")
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_SCHEMA)
    spark.sql(f"CREATE TABLE {checked_name(name)} ({fields}) USING parquet LOCATION '{location}'")


def scan_raw(spark: SparkSession, name: str) -> DataFrame:
    """Scan the raw table by name, columns in their published order."""
    return spark.table(checked_name(name)).select(RAW_COLUMNS)


def append_raw(df: DataFrame, name: str) -> None:
    """Append rows to the raw table (used to seed it from an existing copy).

    Rows are range-partitioned by (day, line) first, so each task writes a few neighbouring days
    in line order, and a very large day is split over several tasks instead of one.  Filenames split a
    day without line numbers.
    """
    laid_out = df.select(TABLE_ORDER).repartitionByRange("index_file_date", "line_no", "filename")
    laid_out.write.insertInto(checked_name(name), overwrite=False)


def replace_days(spark: SparkSession, name: str, rows: DataFrame, days: Iterable[str]) -> set[str]:
    """Replace the rows of each requested day with ``rows`` of that day; other days stay.

    The new rows are written in one job by dynamic partition overwrite, which also records the
    set of days that received rows (bounded by the requested days).  A requested day that got no
    rows is then cleared with an empty partition overwrite, since a dynamic overwrite leaves days
    without new rows alone.  Returns the days that received rows.
    """
    checked_name(name)
    wanted = sorted({checked_day(d) for d in days})
    if not wanted:
        return set()
    written = Observation(f"written_{name.replace('.', '_')}")
    rows = rows.where(F.col("index_file_date").isin(wanted)).select(TABLE_ORDER)
    rows.observe(written, F.collect_set("index_file_date").alias("days")).write.insertInto(name, overwrite=True)
    filled = set(written.get["days"] or [])
    emptied = [d for d in wanted if d not in filled]
    if emptied:
        view = fresh_name("no_rows")
        spark.createDataFrame([], RAW_SCHEMA).select(TABLE_ORDER[:-1]).createOrReplaceTempView(view)
        try:
            for day in emptied:
                spark.sql(f"INSERT OVERWRITE {name} PARTITION (index_file_date = '{day}') SELECT * FROM {view}")
        finally:
            spark.catalog.dropTempView(view)
    return filled
