"""Typed filing facts and a dimension of filers, for analysts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CIK_NUMBER = r"\A[0-9]{1,10}\z"
#: Dates are written with or without dashes.
DASHED_DAY = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
PLAIN_DAY = r"\A[0-9]{8}\z"
AMENDED = "/A"


def cik_number(c: str = "cik") -> Column:
    """A filer's number, from 1 to 10 digits with or without leading zeros."""
    return F.when(F.col(c).rlike(CIK_NUMBER), F.col(c)).cast("long")


def written_day(c: str) -> Column:
    """The date of a yyyyMMdd or yyyy-MM-dd text that is a real day, else NULL."""
    col = F.col(c)
    return F.when(col.rlike(PLAIN_DAY), F.try_to_date(col, "yyyyMMdd")).when(col.rlike(DASHED_DAY), F.try_to_date(col, "yyyy-MM-dd"))


def filer_dimension(staging: DataFrame) -> DataFrame:
    """One row per filer number: its name on the newest filing that has one, with its filings and first and
    last index day."""
    rows = staging.select(cik_number().alias("cik"), "company_name", "filename", written_day("index_file_date").alias("listed_on"))
    # NULL is the lowest value of a struct's field, so that undated rows name a filer only if no other does.
    newest = F.struct("listed_on", "filename", "company_name")
    named = F.max(F.when(F.trim("company_name") != "", newest)).alias("newest")
    filers = rows.where("cik is not null").groupBy("cik").agg(named, F.count("filename").alias("filings"), F.min("listed_on").alias("first_listed_on"), F.max("listed_on").alias("last_listed_on"))
    return filers.select("cik", F.col("newest.company_name").alias("filer_name"), "filings", "first_listed_on", "last_listed_on")


def filing_facts(staging: DataFrame, filers: DataFrame) -> DataFrame:
    """One row per staging filing with typed columns and its filer's present name."""
    form = F.upper("form_type")
    facts = staging.where("filename is not null").select(
        "filename",
        cik_number().alias("cik"),
        F.regexp_replace(form, rf"{AMENDED}\z", "").alias("base_form"),
        form.endswith(AMENDED).alias("is_amendment"),
        written_day("date_filed").alias("filed_on"),
        written_day("index_file_date").alias("listed_on"),
    )
    named = facts.join(filers.select("cik", "filer_name"), "cik", "left")
    return named.select("filename", "cik", "filer_name", "base_form", "is_amendment", "filed_on", "listed_on")


def filing_facts_sql(staging_sql: str) -> str:
    """The same facts in DuckDB SQL, used by the tests."""
    day = lambda c: (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{8}}') THEN CAST(try_strptime({c}, '%Y%m%d') AS DATE) "
        f"WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END"
    )
    return f"""
WITH s AS (
  SELECT *, CASE WHEN regexp_full_match(cik, '[0-9]{{1,10}}') THEN CAST(cik AS BIGINT) END AS n, {day("index_file_date")} AS listed_on
  FROM ({staging_sql})),
f AS (SELECT n, company_name AS filer_name FROM s WHERE n IS NOT NULL AND trim(company_name, ' ') <> ''
      QUALIFY row_number() OVER (PARTITION BY n ORDER BY listed_on DESC NULLS LAST, filename DESC NULLS LAST) = 1)
SELECT filename, s.n AS cik, filer_name, regexp_replace(upper(form_type), '/A$', '') AS base_form, upper(form_type) LIKE '%/A' AS is_amendment,
       {day("date_filed")} AS filed_on, listed_on
FROM s LEFT JOIN f ON s.n = f.n WHERE filename IS NOT NULL
"""
