"""Turn requested run days and ranges into a download manifest.

A day is *valid* when it is exactly 8 characters and characters 5-6 are a month 01-12; the year
and day are not checked, so 20240231 is valid (its download simply fails).  Nothing is trimmed.
A range expands to every calendar day when both ends are valid real dates and the end is not
before the start; any other range stands for its first day only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Root of the daily index files on the filings website.
BASE_URL = "https://www.sec.gov/Archives/edgar/daily-index"
# Archive key of a day's index: prefix + yyyyMMdd + suffix.
ARCHIVE_PREFIX = "edgar/raw/master_index/"
ARCHIVE_SUFFIX = ".idx"
INVALID = "invalid date"


def month_of(day: str | Column) -> Column:
    c = F.col(day) if isinstance(day, str) else day
    return F.when(F.substring(c, 5, 2).rlike(r"\A[0-9]{2}\z"), F.substring(c, 5, 2).cast("int"))


def is_valid_day(day: str | Column) -> Column:
    """Exactly 8 characters with a month 01-12 in characters 5-6."""
    c = F.col(day) if isinstance(day, str) else day
    m = month_of(c)
    return F.coalesce((F.length(c) == 8) & m.between(1, 12), F.lit(False))


def _as_date(day: Column) -> Column:
    return F.when(day.rlike(r"\A[0-9]{8}\z"), F.try_to_date(day, "yyyyMMdd"))


def requested_days(requests: DataFrame, start: str = "run_date", end: str = "end_date") -> DataFrame:
    """Distinct requested day strings (column ``index_file_date``), ranges expanded; NULL dropped."""
    s, e = F.col(start), F.col(end)
    lo, hi = _as_date(s), _as_date(e)
    expandable = e.isNotNull() & is_valid_day(s) & is_valid_day(e) & lo.isNotNull() & hi.isNotNull() & (hi >= lo)
    days = F.when(
        expandable, F.transform(F.sequence(lo, hi), lambda d: F.date_format(d, "yyyyMMdd"))
    ).otherwise(F.array(s))
    return requests.select(F.explode(days).alias("index_file_date")).where(F.col("index_file_date").isNotNull()).distinct()


def index_manifest(requests: DataFrame, base_url: str = BASE_URL) -> DataFrame:
    """One row per requested day: download URL and archive key, or an error for an invalid day."""
    days = requested_days(requests)
    d = F.col("index_file_date")
    valid = is_valid_day(d)
    quarter = F.floor((month_of(d) - 1) / 3).cast("int") + 1
    url = F.concat(F.lit(base_url.rstrip("/") + "/"), F.substring(d, 1, 4), F.lit("/QTR"), quarter.cast("string"), F.lit("/master."), d, F.lit(".idx"))
    return days.select(
        "index_file_date",
        F.when(valid, url).alias("url"),
        F.when(valid, F.concat(F.lit(ARCHIVE_PREFIX), d, F.lit(ARCHIVE_SUFFIX))).alias("archive_key"),
        F.when(~valid, F.lit(INVALID)).alias("error"),
    )


def valid_requested_days(requests: DataFrame) -> DataFrame:
    """The valid rows of the manifest: days that can be fetched, archived and loaded."""
    days = requested_days(requests)
    return days.where(is_valid_day("index_file_date"))


# --- DuckDB statements stating the same results over ``run_requests``, used by the tests -------

_VALID_SQL = "(length({c}) = 8 AND regexp_full_match(substr({c}, 5, 2), '[0-9]{{2}}') AND CAST(substr({c}, 5, 2) AS INTEGER) BETWEEN 1 AND 12)"
_DATE_SQL = "CASE WHEN regexp_full_match({c}, '[0-9]{{8}}') THEN try_strptime({c}, '%Y%m%d')::DATE END"

REQUESTED_DAYS_SQL = f"""
WITH q AS (
  SELECT run_date, end_date,
         end_date IS NOT NULL AND coalesce({_VALID_SQL.format(c="run_date")}, false) AND coalesce({_VALID_SQL.format(c="end_date")}, false)
         AND {_DATE_SQL.format(c="run_date")} IS NOT NULL AND {_DATE_SQL.format(c="end_date")} IS NOT NULL
         AND {_DATE_SQL.format(c="end_date")} >= {_DATE_SQL.format(c="run_date")} AS expand
  FROM run_requests),
days AS (
  SELECT run_date AS index_file_date FROM q WHERE NOT expand
  UNION ALL
  SELECT strftime(CAST(unnest(generate_series({_DATE_SQL.format(c="run_date")}, {_DATE_SQL.format(c="end_date")}, INTERVAL 1 DAY)) AS DATE), '%Y%m%d')
  FROM q WHERE expand)
SELECT DISTINCT index_file_date FROM days WHERE index_file_date IS NOT NULL
"""


def index_manifest_sql(base_url: str = BASE_URL) -> str:
    valid = _VALID_SQL.format(c="index_file_date")
    return f"""
WITH d AS ({REQUESTED_DAYS_SQL}),
v AS (SELECT index_file_date, coalesce({valid}, false) AS ok FROM d)
SELECT index_file_date,
  CASE WHEN ok THEN '{base_url.rstrip('/')}/' || substr(index_file_date, 1, 4) || '/QTR'
       || CAST((CAST(substr(index_file_date, 5, 2) AS INTEGER) - 1) // 3 + 1 AS VARCHAR)
       || '/master.' || index_file_date || '.idx' END AS url,
  CASE WHEN ok THEN '{ARCHIVE_PREFIX}' || index_file_date || '{ARCHIVE_SUFFIX}' END AS archive_key,
  CASE WHEN NOT ok THEN '{INVALID}' END AS error
FROM v
"""


VALID_DAYS_SQL = f"SELECT index_file_date FROM ({REQUESTED_DAYS_SQL}) WHERE coalesce({_VALID_SQL.format(c='index_file_date')}, false)"

ARCHIVE_PRESENCE_SQL = f"""
WITH d AS ({VALID_DAYS_SQL}),
a AS (SELECT index_file_date, count(*) AS n FROM index_archive GROUP BY index_file_date)
SELECT d.index_file_date, coalesce(n, 0) > 0 AS archived, CAST(coalesce(n, 0) AS BIGINT) AS objects
FROM d LEFT JOIN a USING (index_file_date)
"""

RESUME_BACKFILL_SQL = f"""
WITH d AS ({VALID_DAYS_SQL}),
a AS (SELECT index_file_date, max(archived_at) AS archived_at, count(*) AS objects FROM index_archive GROUP BY index_file_date),
r AS (SELECT index_file_date, max(loaded_at) AS loaded_at, count(*) AS n FROM filing_raw GROUP BY index_file_date)
SELECT d.index_file_date,
  CASE WHEN objects IS NULL THEN 'fetch' WHEN n IS NULL THEN 'load' WHEN archived_at > loaded_at THEN 'load' ELSE 'done' END AS next_step,
  archived_at, loaded_at
FROM d LEFT JOIN a USING (index_file_date) LEFT JOIN r USING (index_file_date)
"""
