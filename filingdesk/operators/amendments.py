"""Which filings belong together because one amends the other.

The extended index names amending and amended filings by accession number.  Numbers are written with
and without dashes and sometimes padded, so they are compared without dashes and surrounding spaces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingdesk.operators.aggregates import real_day


def accession_number(c: str | Column) -> Column:
    """An accession number without dashes and surrounding spaces."""
    return F.trim(F.replace(F.col(c) if isinstance(c, str) else c, F.lit("-"), F.lit("")))


def accession_of(filename: str | Column) -> Column:
    """The accession number of a filing: what follows the last slash, without a final ``.txt``."""
    return accession_number(F.regexp_replace(F.substring_index(filename, "/", -1), r"\.txt\z", ""))


def _least_around(edges: DataFrame) -> DataFrame:
    """For each node of (node, other) the least of itself and the others, as ``least``."""
    return edges.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))


def linked_groups(links: DataFrame) -> DataFrame:
    """``member`` and ``first``, the least member it reaches over links (``a``, ``b``) of text in any direction.

    Each round first ties the greater neighbours of every node to its least one, and then every node
    and its smaller neighbours to the least of these.  Both keep what is linked linked, and halve long
    chains, so the number of rounds grows with the logarithm of the longest one.  Only links that are
    still there are read again; nothing is gathered.  Members linked only with themselves have no row.
    """
    ties = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high > low").distinct().checkpoint()
    seen = None
    while True:
        around = ties.select(F.col("high").alias("node"), F.col("low").alias("other")).union(ties.select("low", "high"))
        greater = around.where("other > node").join(_least_around(around), "node")
        ties = greater.select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        down = ties.select(F.col("high").alias("node"), F.col("low").alias("other"))
        least = _least_around(down)
        smaller = down.join(least, "node").where("other > least").select(F.col("other").alias("high"), F.col("least").alias("low"))
        ties = smaller.union(least.select("node", "least")).distinct().checkpoint()
        state = ties.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == seen:
            return ties.select(F.col("high").alias("member"), F.col("low").alias("first")).union(ties.select("low", "low").distinct())
        seen = state


def amendment_families(refs: DataFrame) -> DataFrame:
    """The family of every accession number in ``refs`` (accession, amends_accession).

    A family is all that is linked over any number of amendments; it is named by its smallest number.
    Empty numbers and NULL link nothing and have no row; a number that is linked with none is a family.
    """
    named = refs.select(accession_number("accession").alias("a"), accession_number("amends_accession").alias("b"))
    whole = lambda c: F.col(c).isNotNull() & (F.col(c) != "")
    all_numbers = named.select(F.explode(F.array("a", "b")).alias("accession")).where(whole("accession")).distinct()
    groups = linked_groups(named.where(whole("a") & whole("b")))
    placed = all_numbers.join(groups, F.col("accession") == F.col("member"), "left").select("accession", F.coalesce("first", "accession").alias("family"))
    sizes = placed.groupBy("family").agg(F.count(F.lit(1)).alias("members"))
    return placed.join(sizes, "family").select("accession", "family", "members")


def amendment_chain_by_accession(staging: DataFrame, refs: DataFrame) -> DataFrame:
    """Each amending filing on staging with every filing that the index says it amends.

    The amended filing may be missing on staging; its columns are NULL then.  ``days_between`` needs two
    real filing dates.  Repeated pairs of numbers count once.
    """
    filings = staging.where(F.col("filename").isNotNull()).withColumn("accession", accession_of("filename"))
    pairs = refs.select(accession_number("accession").alias("accession"), accession_number("amends_accession").alias("amends_accession"))
    pairs = pairs.where("amends_accession <> ''").distinct()
    # One filing for each number, so that the second join adds no rows.
    first = F.min_by(F.struct("filename", "form_type", "date_filed"), "filename").alias("original")
    originals = filings.groupBy(F.col("accession").alias("amends_accession")).agg(first)
    linked = filings.join(pairs, "accession").join(originals, "amends_accession", "left")
    return linked.select(
        "filename",
        "cik",
        "form_type",
        "amends_accession",
        F.col("original.filename").alias("original_filename"),
        F.col("original.form_type").alias("original_form_type"),
        F.datediff(real_day("date_filed"), real_day(F.col("original.date_filed"))).alias("days_between"),
    )


# DuckDB statements that state the same results, used by the tests.
_NUMBER_SQL = "trim(replace({c}, '-', ''), ' ')"

AMENDMENT_FAMILIES_SQL = f"""
WITH RECURSIVE
n AS (SELECT {_NUMBER_SQL.format(c="accession")} AS a, {_NUMBER_SQL.format(c="amends_accession")} AS b FROM amendment_refs),
e AS (SELECT a, b FROM n WHERE a <> '' AND b <> '' UNION SELECT b, a FROM n WHERE a <> '' AND b <> ''),
every AS (SELECT a AS x FROM n WHERE a <> '' UNION SELECT b FROM n WHERE b <> ''),
reach AS (SELECT x, x AS y FROM every UNION SELECT reach.x, e.b FROM reach JOIN e ON reach.y = e.a)
SELECT x AS accession, min(y) AS family, count(*) AS members FROM reach GROUP BY x
"""


def amendment_chain_by_accession_sql(staging_sql: str) -> str:
    number = _NUMBER_SQL.format(c="regexp_replace(split_part(filename, '/', -1), '\\.txt$', '')")
    real = "CASE WHEN regexp_full_match({c}, '[0-9]{{8}}') THEN CAST(try_strptime({c}, '%Y%m%d') AS DATE) END"
    return f"""
WITH s AS (SELECT *, {number} AS accession FROM ({staging_sql}) WHERE filename IS NOT NULL),
p AS (SELECT DISTINCT {_NUMBER_SQL.format(c="accession")} AS accession, {_NUMBER_SQL.format(c="amends_accession")} AS amends FROM amendment_refs),
o AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY accession ORDER BY filename) = 1)
SELECT s.filename, s.cik, s.form_type, p.amends AS amends_accession, o.filename AS original_filename, o.form_type AS original_form_type,
  CAST({real.format(c="s.date_filed")} - {real.format(c="o.date_filed")} AS INTEGER) AS days_between
FROM s JOIN p USING (accession) LEFT JOIN o ON o.accession = p.amends WHERE p.amends <> ''
"""
