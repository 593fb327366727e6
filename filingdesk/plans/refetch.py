"""Fetching days again: the newest good download of each object replaces it, and its day is reloaded.

A source corrects its files after publishing them, and any attempt to fetch one again may fail.  So
only good downloads count, and what can't be fetched leaves the archive and the raw table as they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filingdesk.operators.dedup import latest_per_key
from filingdesk.plans.load import archived_days, load_index
from filingdesk.plans.staging import publish_staging_view
from filingdesk.sources.archive import archive_write, read_archive


def is_good() -> Column:
    """An attempt that brought the object; an object of zero bytes is one."""
    return F.coalesce(F.col("status") < 400, F.lit(False)) & F.col("content").isNotNull()


def newest_good(downloads: DataFrame) -> DataFrame:
    """The newest good download of each archive key; of two in the same second the one with the greater id."""
    return latest_per_key(downloads.where(is_good()), "archive_key", ["fetched_at", "download_id"])


def not_fetched(downloads: DataFrame) -> DataFrame:
    """Keys without any good download: their day, the number of attempts, and the last one's time and status."""
    last = F.max_by(F.struct("index_file_date", "fetched_at", "status"), F.struct("fetched_at", "download_id")).alias("last")
    keys = downloads.groupBy("archive_key").agg(F.count(F.lit(1)).alias("attempts"), F.bool_or(is_good()).alias("good"), last)
    return keys.where("not good").select("archive_key", "last.index_file_date", "attempts", F.col("last.fetched_at").alias("last_attempt"), F.col("last.status").alias("last_status"))


def refetch_days(
    spark: SparkSession,
    downloads: DataFrame,
    archive_location: str,
    table: str,
    view: str,
    loaded_at: dt.datetime | str | Column,
    report_location: str,
) -> set[str]:
    """Archive and load what ``downloads`` brought, and publish staging over the raw table ``table``.

    ``downloads`` has a row for every attempt (download_id, archive_key, index_file_date, fetched_at, status,
    content).  A day is loaded from all its archived objects, also from those that weren't fetched again.
    ``view`` is a lasting view of the catalog.  Keys that no attempt brought are written to the new
    folder ``report_location``.  The same downloads again change nothing but load times.  Returns the days
    that received rows.
    """
    fetched = newest_good(downloads).select("archive_key", "index_file_date", "content", F.col("fetched_at").alias("archived_at"))
    archive_write(spark, fetched, archive_location)
    not_fetched(downloads).write.parquet(report_location)
    # One row for each day reaches the driver.
    days = archived_days(fetched)
    filled = load_index(spark, table, read_archive(spark, archive_location), loaded_at, days)
    publish_staging_view(spark, table, view, temporary=False)
    return filled
