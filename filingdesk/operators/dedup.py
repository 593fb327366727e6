"""Latest row per filing, and staging.

Staging keeps, for every ``filename``, the row of the most recent load: greatest ``loaded_at``,
then ``index_file_date``, then ``line_no`` (NULL lowest), with the record fields settling exact
ties, so the result never depends on input order.  "Latest" means last loaded, not last filed:
reloading an old day makes its rows win.

The plan is ``row_number() = 1`` over a window partitioned by the key.  Spark places a partial
group limit before the shuffle, so each map task sends at most one row per key; a hot key, such as
the NULL filename group, is cut down before it reaches a single reducer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingdesk.functions.clock import ntz
from filingdesk.schema import FILING_COLUMNS, LATEST_ORDER


def latest_order(order: list[str] = LATEST_ORDER) -> list[Column]:
    """Sort keys that put the latest row first: each column descending, NULL last."""
    return [F.col(c).desc_nulls_last() for c in order]


def latest_per_key(df: DataFrame, key: str | list[str] = "filename", order: list[str] = LATEST_ORDER) -> DataFrame:
    """One row per key: the greatest by ``order`` (descending, NULL lowest).  NULL keys form one group."""
    keys = [key] if isinstance(key, str) else key
    w = Window.partitionBy(*keys).orderBy(*latest_order(order))
    return df.withColumn("_latest", F.row_number().over(w)).where(F.col("_latest") == 1).drop("_latest")


def staging_projection(raw: DataFrame) -> DataFrame:
    """The seven published columns, values unchanged (``cik`` is already text)."""
    return raw.select(F.col("cik").cast("string").alias("cik"), *FILING_COLUMNS[1:])


def build_staging(raw: DataFrame) -> DataFrame:
    """Staging: the latest raw row of each filename, seven published columns."""
    return staging_projection(latest_per_key(raw))


def staging_as_of(raw: DataFrame, as_of: dt.datetime | str | Column) -> DataFrame:
    """Staging as it stood at ``as_of``, from the rows loaded by then that the raw table still holds."""
    cut = as_of if isinstance(as_of, Column) else ntz(as_of)
    return build_staging(raw.where(F.col("loaded_at").isNotNull() & (F.col("loaded_at") <= cut)))


def staging_changes_between(raw: DataFrame, before: dt.datetime | str | Column, after: dt.datetime | str | Column) -> DataFrame:
    """Filings whose staging row differs between two moments: 'added', 'removed' or 'changed'.

    Both sides are staging as of their moment (rows loaded by then), compared per filename with
    NULL-safe equality on the seven columns; unchanged filings are left out.  The NULL filename
    group is one filing, as in staging.
    """
    old = staging_as_of(raw, before).alias("o")
    new = staging_as_of(raw, after).alias("n")
    joined = old.join(new, F.col("o.filename").eqNullSafe(F.col("n.filename")), "full_outer")
    in_old, in_new = F.col("o.loaded_at").isNotNull(), F.col("n.loaded_at").isNotNull()
    same = F.lit(True)
    for c in FILING_COLUMNS:
        same = same & F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}"))
    change = F.when(~in_old, "added").when(~in_new, "removed").when(~same, "changed")
    return joined.select(
        F.when(in_new, F.col("n.filename")).otherwise(F.col("o.filename")).alias("filename"),
        change.alias("change"),
        F.col("o.loaded_at").alias("old_loaded_at"),
        F.col("n.loaded_at").alias("new_loaded_at"),
        F.col("o.index_file_date").alias("old_index_file_date"),
        F.col("n.index_file_date").alias("new_index_file_date"),
    ).where(F.col("change").isNotNull())


# DuckDB statements that state the same results over the raw table, used by the tests.
LATEST_ORDER_SQL = ", ".join(f"{c} DESC NULLS LAST" for c in LATEST_ORDER)

STAGING_SQL = f"""
SELECT cik, company_name, form_type, date_filed, filename, loaded_at, index_file_date
FROM filing_raw
QUALIFY row_number() OVER (PARTITION BY filename ORDER BY {LATEST_ORDER_SQL}) = 1
"""

LATEST_PER_KEY_SQL = f"""
SELECT cik, company_name, form_type, date_filed, filename, loaded_at, index_file_date, line_no
FROM filing_raw
QUALIFY row_number() OVER (PARTITION BY filename ORDER BY {LATEST_ORDER_SQL}) = 1
"""

STAGING_PROJECTION_SQL = """
SELECT cik, company_name, form_type, date_filed, filename, loaded_at, index_file_date FROM filing_raw
"""

def staging_as_of_sql(as_of: str) -> str:
    return f"""
SELECT cik, company_name, form_type, date_filed, filename, loaded_at, index_file_date
FROM filing_raw
WHERE loaded_at IS NOT NULL AND loaded_at <= TIMESTAMP '{as_of}'
QUALIFY row_number() OVER (PARTITION BY filename ORDER BY {LATEST_ORDER_SQL}) = 1
"""


def staging_changes_between_sql(before: str, after: str) -> str:
    same = " AND ".join(f"o.{c} IS NOT DISTINCT FROM n.{c}" for c in FILING_COLUMNS)
    return f"""
WITH o AS ({staging_as_of_sql(before)}), n AS ({staging_as_of_sql(after)}),
j AS (
  SELECT CASE WHEN n.loaded_at IS NOT NULL THEN n.filename ELSE o.filename END AS filename,
         CASE WHEN o.loaded_at IS NULL THEN 'added' WHEN n.loaded_at IS NULL THEN 'removed'
              WHEN NOT ({same}) THEN 'changed' END AS change,
         o.loaded_at AS old_loaded_at, n.loaded_at AS new_loaded_at,
         o.index_file_date AS old_index_file_date, n.index_file_date AS new_index_file_date
  FROM o FULL OUTER JOIN n ON o.filename IS NOT DISTINCT FROM n.filename)
SELECT * FROM j WHERE change IS NOT NULL
"""
