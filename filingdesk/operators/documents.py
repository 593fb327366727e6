"""Planning the download of the filings' documents within the website's limit of requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filingdesk.functions.order import placed_in_order
from filingdesk.functions.rules import FILENAME_PREFIX
from filingdesk.sources.manifest import BASE_URL

# The website's folder that filenames start from.
DOCUMENT_ROOT = BASE_URL.removesuffix("/edgar/daily-index")
REQUESTS_PER_SECOND = 10


def document_download_plan(raw: DataFrame, root: str = DOCUMENT_ROOT, per_second: int = REQUESTS_PER_SECOND) -> DataFrame:
    """One row per listed document: its address and the second of the run, from 0, in which to request it.

    Each second but the last has exactly ``per_second`` documents, in the order of their filenames, so the same
    filings always give the same plan.  Filenames outside the documents' folder, and NULL, name no document.
    """
    names = raw.where(F.col("filename").startswith(FILENAME_PREFIX)).select("filename").distinct()
    placed = placed_in_order(names, "filename")
    # One row for each task.
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = placed.groupBy("task").agg(F.count(F.lit(1)).alias("n")).select("task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    second = F.floor((F.col("before") + F.col("nth")) / per_second).cast("long")
    return placed.join(F.broadcast(tasks), "task").select("filename", F.concat(F.lit(f"{root}/"), "filename").alias("url"), second.alias("second"))


# The same plan in DuckDB SQL, used by the tests.
DOCUMENT_DOWNLOAD_PLAN_SQL = f"""
SELECT filename, '{DOCUMENT_ROOT}/' || filename AS url, (row_number() OVER (ORDER BY filename) - 1) // {REQUESTS_PER_SECOND} AS second
FROM (SELECT DISTINCT filename FROM filing_raw WHERE starts_with(filename, '{FILENAME_PREFIX}'))
"""
