"""Repairing days of the raw table that were loaded more than once without clearing them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingdesk.schema import RAW_COLUMNS, RAW_SCHEMA
from filingdesk.sources.tables import replace_days, scan_raw


def with_surplus(raw: DataFrame) -> DataFrame:
    """Each distinct raw row with ``kept`` (0 or 1) and ``surplus``, how many of its copies are too many.

    A row stays once if its day's newest load wrote it, or if its load time is unknown.
    """
    # One row for each day.
    newest = F.broadcast(raw.groupBy(F.col("index_file_date").alias("day")).agg(F.max("loaded_at").alias("newest")))
    rows = raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).join(newest, F.col("index_file_date").eqNullSafe(F.col("day")), "left")
    kept = (F.col("loaded_at").isNull() | F.col("loaded_at").eqNullSafe(F.col("newest"))).cast("int")
    return rows.select(*RAW_COLUMNS, kept.alias("kept"), (F.col("copies") - kept).alias("surplus"))


def repair_double_loads(spark: SparkSession, table: str, location: str) -> list[str]:
    """Keep each day's newest load once in the raw table ``table``; returns the days that had surplus rows.

    Only those days are written again.  Before that, their rows are written to the new folder ``location``:
    under ``outcome=surplus`` what is taken out, as often as it was there, and under ``outcome=kept`` what
    stays, from which a replacement that failed can be done again.  A second repair changes nothing.
    """
    judged = with_surplus(scan_raw(spark, table)).checkpoint()
    # One row for each day reaches the driver.
    days = sorted(r[0] for r in judged.where("surplus > 0").select("index_file_date").distinct().collect())
    if not days:
        return []
    touched = judged.where(F.col("index_file_date").isin(days))
    outcomes = F.expr("concat(array_repeat('kept', kept), array_repeat('surplus', cast(surplus as int)))")
    touched.select(*RAW_COLUMNS, F.explode(outcomes).alias("outcome")).write.partitionBy("outcome").parquet(location)
    replace_days(spark, table, _written(spark, location, "kept"), days)
    return days


def _written(spark: SparkSession, location: str, outcome: str) -> DataFrame:
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_SCHEMA)
    return spark.read.schema(f"{fields}, outcome string").parquet(location).where(F.col("outcome") == outcome).select(RAW_COLUMNS)


def read_surplus(spark: SparkSession, location: str) -> DataFrame:
    """The rows that a repair took out."""
    return _written(spark, location, "surplus")


# The repaired table in DuckDB SQL, used by the tests.
REPAIRED_SQL = """
SELECT DISTINCT r.* FROM filing_raw r
JOIN (SELECT index_file_date, max(loaded_at) AS newest FROM filing_raw GROUP BY index_file_date) d USING (index_file_date)
WHERE loaded_at IS NULL OR loaded_at = newest
"""
