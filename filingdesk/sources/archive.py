"""The index archive: one stored object per key, grouped by index day.

An archive is a Parquet dataset ``(archive_key, content, archived_at)`` partitioned by
``index_file_date``.  Objects are stored byte for byte; a zero-byte object is stored as empty
content, so "archived but empty" stays distinct from "not archived".  A day's index may be stored
as several objects (segments), which together form that day's file in key order.
"""

from __future__ import annotations

import datetime as dt
import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from filingdesk.functions.clock import ntz
from filingdesk.functions.text import is_header, is_record, is_valid_utf8, lenient_utf8, pipe_parts, split_lines
from filingdesk.schema import ARCHIVE_SCHEMA

ARCHIVE_COLUMNS = ["archive_key", "index_file_date", "content", "archived_at"]

# The byte-order mark as stored at the start of a UTF-8 object.
UTF8_BOM_HEX = "EFBBBF"


def spread(archive: DataFrame) -> DataFrame:
    """Spread archived objects over the cluster's cores when the scan yields fewer partitions.

    Objects are few and large, and decoding and splitting them is CPU work, so a small archive
    stored in one file would otherwise be parsed by a single task.
    """
    cores = archive.sparkSession.sparkContext.defaultParallelism
    if archive.rdd.getNumPartitions() < cores:
        return archive.repartition(cores)
    return archive


def object_lines(content: str | Column = "content") -> Column:
    """The lines of an object after lenient UTF-8 decoding."""
    return split_lines(lenient_utf8(content))


def explode_lines(df: DataFrame, lines: str | Column, keep: list[str]) -> DataFrame:
    """One row per array element with its position; empty arrays give no rows.

    ``posexplode_outer`` plus a filter on the position is used instead of ``posexplode`` so that
    no "array is not empty" predicate gets pushed below the explode, where it would evaluate the
    whole decoding expression a second time.
    """
    arr = F.col(lines) if isinstance(lines, str) else lines
    exploded = df.select(*keep, F.posexplode_outer(arr).alias("_pos", "line"))
    return exploded.where(F.col("_pos").isNotNull())


def index_scan(archive: DataFrame) -> DataFrame:
    """One row per line of every object, numbered from 0 within the object.

    Decoding drops invalid bytes only; a byte-order mark stays in the first line; a final line
    break adds no empty line and a zero-byte object gives no rows.
    """
    exploded = explode_lines(archive, object_lines("content"), ["archive_key", "index_file_date"])
    return exploded.select("archive_key", "index_file_date", F.col("_pos").cast("long").alias("line_no"), "line")


def day_lines(archive: DataFrame) -> DataFrame:
    """Lines of each day's file, numbered from 0 across the day's objects in key order.

    The per-object offsets come from a window over one small row per object, joined back by key
    before the lines are exploded, so no day's content is ever gathered into one task.
    """
    sizes = archive.select("archive_key", "index_file_date", F.size(object_lines("content")).alias("n"))
    before = Window.partitionBy("index_file_date").orderBy("archive_key").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("archive_key", F.coalesce(F.sum("n").over(before), F.lit(0)).cast("long").alias("offset"))
    objects = archive.select("archive_key", "index_file_date", object_lines("content").alias("lines"))
    numbered = explode_lines(objects.join(offsets, "archive_key"), "lines", ["archive_key", "index_file_date", "offset"])
    return numbered.select("archive_key", "index_file_date", (F.col("offset") + F.col("_pos")).alias("line_no"), "line")


def archive_inventory(archive: DataFrame) -> DataFrame:
    """Audit of every object: size, encoding, lines, records, headers, rejects and byte-order mark.

    Lines are exploded and counted by an ordinary grouped aggregate, which stays in generated
    code; each task sends one partial row per object, so the shuffle is one small row per object.
    """
    per_object = archive.select(
        "archive_key",
        "index_file_date",
        F.length("content").cast("long").alias("bytes"),
        is_valid_utf8("content").alias("valid_utf8"),
        F.coalesce(F.substring("content", 1, 3) == F.unhex(F.lit(UTF8_BOM_HEX)), F.lit(False)).alias("has_bom"),
        object_lines("content").alias("lines"),
    )
    keep = ["archive_key", "index_file_date", "bytes", "valid_utf8", "has_bom"]
    exploded = per_object.select(*keep, F.explode_outer("lines").alias("line"))
    parts = pipe_parts("line")
    record = is_record(parts)
    header = record & is_header(parts)
    counted = exploded.groupBy("archive_key").agg(
        F.first("index_file_date").alias("index_file_date"),
        F.first("bytes").alias("bytes"),
        F.first("valid_utf8").alias("valid_utf8"),
        F.first("has_bom").alias("has_bom"),
        F.count("line").alias("lines"),
        F.count_if(record & ~header).alias("records"),
        F.count_if(header).alias("headers"),
    )
    return counted.select(
        "archive_key",
        "index_file_date",
        "bytes",
        "valid_utf8",
        "lines",
        "records",
        "headers",
        (F.col("lines") - F.col("records") - F.col("headers")).alias("rejects"),
        "has_bom",
    )


def read_archive(spark: SparkSession, location: str) -> DataFrame:
    """Read an archive written by ``archive_write``; an absent archive reads as empty."""
    try:
        return spark.read.schema(ARCHIVE_SCHEMA).parquet(location).where("archive_key is not null").select(ARCHIVE_COLUMNS)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], ARCHIVE_SCHEMA)


def archive_write(
    spark: SparkSession, payloads: DataFrame, location: str, archived_at: dt.datetime | str | None = None
) -> None:
    """Store payloads, one object per key; a key written again holds the bytes of the last write.

    Only the days present in ``payloads`` are rewritten, and those that hold one of its keys under
    another day, since a key has one object in the whole archive.  Objects of other keys of these days
    are carried over; they alone are checkpointed before the overwrite, so that it never reads the folder
    it replaces.  ``payloads`` may not be read from this archive.  A day that loses its last object keeps a
    row without a key, because an overwrite leaves days without new rows as they are.  A failed write
    raises and leaves the earlier objects in place.
    """
    new = payloads.select("archive_key", "index_file_date", "content", *(["archived_at"] if "archived_at" in payloads.columns else []))
    if "archived_at" not in new.columns or archived_at is not None:
        new = new.withColumn("archived_at", ntz(archived_at) if archived_at is not None else F.lit(None).cast("timestamp_ntz"))
    latest = Window.partitionBy("archive_key").orderBy(F.col("archived_at").desc_nulls_last(), F.col("content").desc())
    new = new.withColumn("_n", F.row_number().over(latest)).where("_n = 1").drop("_n").select(ARCHIVE_COLUMNS)
    old = read_archive(spark, location)
    keys = new.select("archive_key")
    written = new.select("index_file_date").distinct()
    left = old.join(keys, "archive_key", "left_semi").select("index_file_date").distinct().exceptAll(written).checkpoint()
    # One row per day, bounded by the calendar.
    days = F.broadcast(written.union(left))
    kept = old.join(days, "index_file_date", "left_semi").join(keys, "archive_key", "left_anti").select(ARCHIVE_COLUMNS).checkpoint()
    emptied = left.join(kept, "index_file_date", "left_anti").select(*[F.lit(None).cast(ARCHIVE_SCHEMA[c].dataType).alias(c) if c != "index_file_date" else c for c in ARCHIVE_COLUMNS])
    (
        kept.unionByName(new).unionByName(emptied).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("index_file_date")
        .parquet(location)
    )


def archive_presence(days: DataFrame, archive: DataFrame) -> DataFrame:
    """For each requested day (column ``index_file_date``): whether the archive holds it, and how
    many objects.  A zero-byte object counts as archived."""
    per_day = archive.groupBy("index_file_date").agg(F.count(F.lit(1)).alias("objects"))
    joined = days.select("index_file_date").distinct().join(per_day, "index_file_date", "left")
    objects = F.coalesce(F.col("objects"), F.lit(0)).cast("long")
    return joined.select("index_file_date", (objects > 0).alias("archived"), objects.alias("objects"))


# Day of an index file, from its name (``master.20240131.idx``) or its folder (``20240131/000001.idx``).
INDEX_FILE_DAY = r"([0-9]{8})(?:/[^/]*)?\.idx$"


def read_index_files(spark: SparkSession, path: str, day_pattern: str = INDEX_FILE_DAY) -> DataFrame:
    """Read index files stored as plain files (any folder depth) as archive-shaped rows.

    Uses the ``binaryFile`` source, so bytes arrive untouched (no byte-order mark stripping, no
    line handling) and go through the same lenient decoding and splitting as archived objects.
    The day comes from the path; it is NULL when the path carries none.  This source gives no row for
    a file of zero bytes, so the listing of the files, one short name each, adds those: an empty day
    is told apart from a missing one.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.idx")
        .option("recursiveFileLookup", "true")
        .load(path)
    )
    # Spark lists names as escaped addresses, and local ones with more slashes than in ``path``.
    names = [(re.sub("^file:/+", "file:/", unquote(name)),) for name in files.inputFiles()]
    found = files.select("path", "content", "modificationTime")
    listed = spark.createDataFrame(names, "path string").join(files.select("path"), "path", "left_anti")
    empty = listed.select("path", F.lit(b"").alias("content"), F.lit(None).cast("timestamp").alias("modificationTime"))
    day = F.regexp_extract("path", day_pattern, 1)
    return found.unionByName(empty).select(
        F.col("path").alias("archive_key"),
        F.when(day != "", day).alias("index_file_date"),
        "content",
        F.to_utc_timestamp("modificationTime", F.current_timezone()).cast("timestamp_ntz").alias("archived_at"),
    )
