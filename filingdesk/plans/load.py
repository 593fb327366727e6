"""Loading index files into the raw table, one whole day at a time.

A load replaces each requested day's rows and leaves every other day untouched, so it can be run
again after a failure or for a corrected file.  A requested day without an archived object stops
the load before anything changes; a day whose objects hold no records is cleared.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filingdesk.functions.clock import ntz
from filingdesk.operators.parse import parse_lines
from filingdesk.schema import RECORD_COLUMNS
from filingdesk.sources.archive import day_lines, read_index_files
from filingdesk.sources.bulk import read_bulk_history
from filingdesk.sources.manifest import valid_requested_days
from filingdesk.sources.tables import append_raw, replace_days, scan_raw


class MissingIndex(RuntimeError):
    """A requested day has no archived object."""


def archive_records(archive: DataFrame, loaded_at: dt.datetime | str | Column) -> DataFrame:
    """Raw rows parsed from archived objects, numbered across each day's objects in key order."""
    return parse_lines(day_lines(archive), loaded_at)


def archived_days(archive: DataFrame) -> list[str]:
    """Distinct days held by an archive (one small row per day reaches the driver)."""
    return sorted(r[0] for r in archive.select("index_file_date").distinct().collect())


def load_index(
    spark: SparkSession,
    table: str,
    archive: DataFrame,
    loaded_at: dt.datetime | str | Column,
    days: Iterable[str] | None = None,
) -> set[str]:
    """Load archived days into the raw table ``table``, replacing those days only.

    ``days`` defaults to every day of the archive.  Raises ``MissingIndex`` before any change when
    a requested day has no object.  Returns the days that received rows.
    """
    held = set(archived_days(archive))
    wanted = sorted(held if days is None else set(days))
    missing = [d for d in wanted if d not in held]
    if missing:
        raise MissingIndex(f"no archived index for: {', '.join(missing)}")
    chosen = archive.where(F.col("index_file_date").isin(wanted))
    return replace_days(spark, table, archive_records(chosen, loaded_at), wanted)


def load_idx_files(spark: SparkSession, table: str, path: str, loaded_at: dt.datetime | str | Column) -> set[str]:
    """Load all ``.idx`` files under the folder ``path`` into the raw table, replacing their days.

    A file's day is in its name or its folder's; files without one aren't loaded.  A day's files are one
    index, in the order of their paths, and a day whose files hold no records, or no bytes, is cleared.
    Returns the days that received rows.
    """
    return load_index(spark, table, read_index_files(spark, path).where(F.col("index_file_date").isNotNull()), loaded_at)


def load_bulk_history(spark: SparkSession, table: str, path: str, loaded_at: dt.datetime | str | Column) -> None:
    """Add the filings of the bulk archive's ZIP files under ``path`` that the raw table ``table`` doesn't have.

    A filing is there if any row has its filename; rows already in the table stay as they are.  A filing that
    the documents list in several ways gives a row for each.  New rows have no line number.  Loading the same files
    again adds nothing.
    """
    listed = read_bulk_history(spark, path).distinct()
    held = scan_raw(spark, table).select(F.col("filename").alias("held")).distinct()
    missing = listed.join(held, F.col("filename").eqNullSafe(F.col("held")), "left_anti")
    stamp = loaded_at if isinstance(loaded_at, Column) else ntz(loaded_at)
    append_raw(missing.select("*", stamp.alias("loaded_at"), F.lit(None).cast("long").alias("line_no")).checkpoint(), table)


def load_lines(
    spark: SparkSession,
    table: str,
    lines: DataFrame,
    loaded_at: dt.datetime | str | Column,
    extra_days: Iterable[str] = (),
) -> set[str]:
    """Load landed lines (``index_file_date``, ``line_no``, ``line``) into the raw table.

    Lines whose day is not 8 characters are not loaded.  Every landed day, plus ``extra_days``,
    is replaced: a day with no records ends up empty.  Returns the days that received rows.
    """
    landed = lines.where(F.length("index_file_date") == 8)
    days = {r[0] for r in landed.select("index_file_date").distinct().collect()} | set(extra_days)
    return replace_days(spark, table, parse_lines(landed, loaded_at), days)


def backfill_load_range(
    spark: SparkSession,
    table: str,
    archive: DataFrame,
    first: str,
    last: str,
    loaded_at: dt.datetime | str | Column,
) -> DataFrame:
    """Load every archived day from ``first`` to ``last`` (yyyyMMdd, inclusive) and report each
    calendar day: 'loaded', 'emptied' (objects but no records) or 'missing' (no object, left
    untouched), with the rows written."""
    calendar = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(first), "yyyyMMdd"), F.to_date(F.lit(last), "yyyyMMdd"))).alias("d")
    ).select(F.date_format("d", "yyyyMMdd").alias("index_file_date"))
    in_range = archive.join(F.broadcast(calendar), "index_file_date", "left_semi")
    days = archived_days(in_range)
    if days:
        load_index(spark, table, in_range, loaded_at, days)
    written = (
        scan_raw(spark, table).where(F.col("index_file_date").isin(days)).groupBy("index_file_date").agg(F.count(F.lit(1)).alias("n"))
        if days
        else spark.createDataFrame([], "index_file_date string, n long")
    )
    has_objects = F.col("index_file_date").isin(days) if days else F.lit(False)
    rows = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    status = F.when(~has_objects, "missing").when(rows > 0, "loaded").otherwise("emptied")
    return calendar.join(written, "index_file_date", "left").select("index_file_date", status.alias("status"), rows.alias("rows"))


def reload_diff(raw: DataFrame, archive: DataFrame, loaded_at: dt.datetime | str | Column = "1970-01-01 00:00:00") -> DataFrame:
    """Compare the filings of archived days with the raw rows a reload would replace.

    Per day and filename: 'added' (only in the archive), 'removed' (only in raw), 'changed' (both,
    but different sets of record tuples) or 'same'.  Tuples are compared NULL-safely.
    """
    fields = [c for c in RECORD_COLUMNS if c != "filename"]
    new = archive_records(archive, loaded_at).where(F.col("filename").isNotNull())
    # One row per archived day: bounded by the calendar, so broadcast rather than shuffle raw by day.
    days = archive.select("index_file_date").distinct()
    old = raw.join(F.broadcast(days), "index_file_date", "left_semi").where(F.col("filename").isNotNull())
    keys = ["index_file_date", "filename", *fields]
    n = new.select(keys).distinct().withColumn("in_new", F.lit(True))
    o = old.select(keys).distinct().withColumn("in_old", F.lit(True))
    cond = [n[k].eqNullSafe(o[k]) for k in keys]
    both = n.join(o, cond, "full_outer").select(
        F.coalesce(n["index_file_date"], o["index_file_date"]).alias("index_file_date"),
        F.coalesce(n["filename"], o["filename"]).alias("filename"),
        F.coalesce("in_new", F.lit(False)).alias("in_new"),
        F.coalesce("in_old", F.lit(False)).alias("in_old"),
    )
    per_name = both.groupBy("index_file_date", "filename").agg(
        F.bool_or("in_new").alias("any_new"),
        F.bool_or("in_old").alias("any_old"),
        F.bool_and(F.col("in_new") & F.col("in_old")).alias("all_shared"),
    )
    change = (
        F.when(~F.col("any_old"), "added")
        .when(~F.col("any_new"), "removed")
        .when(F.col("all_shared"), "same")
        .otherwise("changed")
    )
    return per_name.select("index_file_date", "filename", change.alias("change"))


def resume_backfill(requests: DataFrame, archive: DataFrame, raw: DataFrame) -> DataFrame:
    """For each valid requested day: 'fetch' (not archived), 'load' (archived but not loaded, or
    archived again after the last load) or 'done'."""
    days = valid_requested_days(requests)
    archived = archive.groupBy("index_file_date").agg(F.max("archived_at").alias("archived_at"), F.count(F.lit(1)).alias("objects"))
    # Aggregated per day before meeting the requested days, so a very large day never shuffles whole.
    loaded = raw.groupBy("index_file_date").agg(F.max("loaded_at").alias("loaded_at"), F.count(F.lit(1)).alias("rows"))
    joined = days.join(archived, "index_file_date", "left").join(loaded, "index_file_date", "left")
    step = (
        F.when(F.col("objects").isNull(), "fetch")
        .when(F.col("rows").isNull(), "load")
        .when(F.col("archived_at") > F.col("loaded_at"), "load")
        .otherwise("done")
    )
    return joined.select("index_file_date", step.alias("next_step"), "archived_at", "loaded_at")
