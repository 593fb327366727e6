"""Every filer's filings, newest first, in pages of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filingdesk.functions.order import placed_in_order
from filingdesk.operators.marts import cik_number, written_day

PAGE_SIZE = 1000
LISTED = ["filename", "form_type", "company_name", "date_filed"]
HISTORY_SCHEMA = f"cik long, page int, pages int, filings array<struct<{', '.join(f'{c}: string' for c in LISTED)}>>"


def filer_histories(staging: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """One row per filer and page, with the page's filings from the newest to the oldest filing day.

    Filings without a real day come last, and those of one day are in the order of their filenames.  All
    filings without a filer's number form one history, with a NULL ``cik``.  A filer may have any number of
    filings: they are sorted over several tasks, which only share how many each of them has.
    """
    filings = staging.where("filename is not null").select(cik_number().alias("cik"), written_day("date_filed").alias("filed_on"), *LISTED)
    placed = placed_in_order(filings, F.col("cik").asc_nulls_first(), F.col("filed_on").desc_nulls_last(), F.col("filename"))
    parts = placed.groupBy("cik", "task").agg(F.count(F.lit(1)).alias("n"), F.min("nth").alias("first"))
    filer = Window.partitionBy("cik")
    earlier = filer.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ahead = F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")
    parts = parts.select(F.col("cik").alias("filer"), F.col("task").alias("part"), ahead.alias("ahead"), F.sum("n").over(filer).alias("total"))
    joined = placed.join(parts, F.col("cik").eqNullSafe(F.col("filer")) & (F.col("task") == F.col("part")))
    place = F.col("ahead") + F.col("nth")
    paged = joined.select("cik", (F.floor(place / page_size) + 1).cast("int").alias("page"), F.ceil(F.col("total") / page_size).cast("int").alias("pages"), F.struct(place.alias("place"), *LISTED).alias("filing"))
    pages = paged.groupBy("cik", "page", "pages").agg(F.sort_array(F.collect_list("filing")).alias("filings"))
    return pages.withColumn("filings", F.transform("filings", lambda f: F.struct(*[f[c].alias(c) for c in LISTED])))


def filer_histories_sql(staging_sql: str, page_size: int = PAGE_SIZE) -> str:
    """The same pages in DuckDB SQL, used by the tests."""
    listed = ", ".join(f"'{c}': {c}" for c in LISTED)
    return f"""
WITH s AS (
  SELECT *, CASE WHEN regexp_full_match(cik, '[0-9]{{1,10}}') THEN CAST(cik AS BIGINT) END AS filer,
         CASE WHEN regexp_full_match(date_filed, '[0-9]{{8}}') THEN try_strptime(date_filed, '%Y%m%d')
              WHEN regexp_full_match(date_filed, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime(date_filed, '%Y-%m-%d') END AS day
  FROM ({staging_sql}) WHERE filename IS NOT NULL),
p AS (SELECT *, row_number() OVER (PARTITION BY filer ORDER BY day DESC NULLS LAST, filename) - 1 AS place,
             count(*) OVER (PARTITION BY filer) AS total FROM s)
SELECT filer AS cik, CAST(place // {page_size} + 1 AS INTEGER) AS page, CAST(ceil(total / {page_size}) AS INTEGER) AS pages,
       list({{{listed}}} ORDER BY place) AS filings
FROM p GROUP BY ALL
"""
