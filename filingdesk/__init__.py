"""filingdesk: load, deduplicate, check and report daily indexes of regulatory filings on Spark.

The library is a set of plain functions from DataFrames to DataFrames, grouped by role:

* ``sources``   – scans and sinks: the raw filing table, the index archive, the download manifest
  and the fetcher.
* ``functions`` – column expressions: lenient UTF-8 decoding, line splitting, Unicode trimming and
  the row-level data-quality rules.
* ``operators`` – parsing, deduplication, aggregates, checks, sketches and JSON flattening.
* ``plans``     – composite jobs: loading and replacing days, backfills, gates, the daily run.
* ``streaming`` – Structured Streaming versions of the load, the staging upsert and the counters.
* ``catalog``   – every job bound to a folder of Parquet tables, as ``job(spark, folder)``.
"""

__version__ = "0.1.0"
