"""Data-quality checks on the raw and staging tables.

Every check returns report rows ``(check, table, column, severity, failures, status)``; gates
decide separately whether to stop a run, so a report is always available even when rules fail.
Row-level rules on one table are evaluated together in a single aggregate, then unpivoted into
one report row per rule; only the small report ever reaches the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filingdesk.functions import rules as R
from filingdesk.functions.rules import RowRule
from filingdesk.operators.aggregates import LOW_VOLUME_ROWS
from filingdesk.schema import EXPECTED_TYPES, FILING_COLUMNS

# How long the newest load may age before the table counts as stale.
FRESHNESS_DAYS = 7


def status_of(severity: str | Column, failures: Column) -> Column:
    """'pass' when nothing failed; otherwise 'warn' for warnings and 'fail' for errors.  An
    informational row always passes."""
    sev = F.lit(severity) if isinstance(severity, str) else severity
    return (
        F.when(sev == "info", F.lit("pass"))
        .when(failures == 0, F.lit("pass"))
        .when(sev == "warn", F.lit("warn"))
        .otherwise(F.lit("fail"))
    )


def _report(df: DataFrame, check: str | Column, table: str, column: str | None, severity: str, failures: Column) -> DataFrame:
    chk = F.lit(check) if isinstance(check, str) else check
    f = failures.cast("long")
    return df.select(
        chk.alias("check"),
        F.lit(table).alias("table"),
        F.lit(column).cast("string").alias("column"),
        F.lit(severity).alias("severity"),
        f.alias("failures"),
        status_of(severity, f).alias("status"),
    )


def _rule_report(df: DataFrame, table: str, rules: Sequence[RowRule], now: Column) -> DataFrame:
    """Evaluate many row rules in one pass over ``df``; one report row per rule."""
    counts = df.agg(*[F.count_if(r.fails(now)).alias(f"r{i}") for i, r in enumerate(rules)])
    stacked = counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(r.check).alias("check"), F.lit(r.column).alias("column"), F.col(f"r{i}").alias("failures"))
                    for i, r in enumerate(rules)
                ]
            )
        ).alias("r")
    )
    return stacked.select(
        F.col("r.check").alias("check"),
        F.lit(table).alias("table"),
        F.col("r.column").alias("column"),
        F.lit("error").alias("severity"),
        F.col("r.failures").cast("long").alias("failures"),
        status_of("error", F.col("r.failures")).alias("status"),
    )


def _now(now: dt.datetime | str | Column | None) -> Column:
    return R.clock(now if now is not None else dt.datetime(1970, 1, 1))


# --- Table-level checks on raw -------------------------------------------------------------


def check_schema(spark: SparkSession, df: DataFrame, expected: dict[str, str] = EXPECTED_TYPES) -> DataFrame:
    """One row per expected column: found, its actual type and whether it matches exactly.

    Order, nullability and extra columns do not matter.  This reads only the table's schema.
    """
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    rows = [(c, t, actual.get(c), c in actual, actual.get(c) == t) for c, t in expected.items()]
    return spark.createDataFrame(rows, "column string, expected_type string, actual_type string, found boolean, ok boolean")


def check_not_empty(raw: DataFrame) -> DataFrame:
    one = raw.select(F.lit(1)).limit(1)
    failures = F.when(one.select(F.count(F.lit(1))).scalar() == 0, 1).otherwise(0)
    return _report(raw.sparkSession.range(1), "not_empty", "raw", None, "error", failures)


def check_min_rows(raw: DataFrame, minimum: int = LOW_VOLUME_ROWS) -> DataFrame:
    counted = raw.agg(F.count(F.lit(1)).alias("n"))
    return _report(counted, "min_rows", "raw", None, "warn", F.when(F.col("n") < minimum, 1).otherwise(0))


def valid_run_days(requests: DataFrame, column: str = "run_date") -> DataFrame:
    """Distinct requested days that are exactly 8 ASCII digits (no trimming, no ranges)."""
    return requests.select(F.col(column).alias("run_date")).where(F.col("run_date").rlike(R.EIGHT_DIGITS)).distinct()


def check_partition_present(raw: DataFrame, run_days: DataFrame) -> DataFrame:
    """Per requested day (column ``run_date``): raw rows of that day and pass/fail."""
    # Count per day first: partial aggregation collapses even a very large day before any shuffle,
    # and the join then only meets one row per day.
    counts = raw.groupBy("index_file_date").agg(F.count(F.lit(1)).alias("rows"))
    joined = run_days.join(counts, run_days["run_date"] == counts["index_file_date"], "left")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("long")
    return joined.select("run_date", rows.alias("rows"), F.when(rows == 0, "fail").otherwise("pass").alias("status"))


def check_not_null(raw: DataFrame, staging: DataFrame) -> DataFrame:
    """NULL counts of the seven published columns of raw and of staging: fourteen rules."""
    now = _now(None)
    return _rule_report(raw, "raw", R.NOT_NULL_RULES, now).unionByName(_rule_report(staging, "staging", R.NOT_NULL_RULES, now))


def check_unique(target: DataFrame, table: str = "staging") -> DataFrame:
    """Distinct non-NULL filenames that occur in two or more rows of ``target``."""
    repeated = target.where(F.col("filename").isNotNull()).groupBy("filename").agg(F.count(F.lit(1)).alias("k"))
    failures = repeated.agg(F.count_if(F.col("k") > 1).alias("n"))
    return _report(failures, "unique", table, "filename", "error", F.col("n"))


def check_not_blank(staging: DataFrame) -> DataFrame:
    return _rule_report(staging, "staging", R.BLANK_RULES, _now(None))


def check_format(staging: DataFrame, name: str) -> DataFrame:
    """One of the format rules on staging: cik_digits, date_filed_format, filename_prefix or
    index_date_format."""
    rule = next(r for r in R.FORMAT_RULES if r.check == name)
    return _rule_report(staging, "staging", [rule], _now(None))


def check_not_future(staging: DataFrame, now: dt.datetime | str | Column) -> DataFrame:
    return _rule_report(staging, "staging", [R.NOT_FUTURE_RULE], _now(now))


@dataclass(frozen=True)
class ExpressionRule:
    """A declared rule: ``predicate`` must hold for every row where ``scope`` holds (SQL text)."""

    name: str
    predicate: str
    scope: str = "true"


def check_expression(staging: DataFrame, rules: Sequence[ExpressionRule]) -> DataFrame:
    """Rows where the scope is true and the predicate false; NULL scope or predicate passes."""
    counts = staging.agg(
        *[F.count_if(F.expr(f"({r.scope}) AND NOT ({r.predicate})")).alias(f"r{i}") for i, r in enumerate(rules)]
    )
    stacked = counts.select(
        F.explode(F.array(*[F.struct(F.lit(r.name).alias("check"), F.col(f"r{i}").alias("n")) for i, r in enumerate(rules)])).alias("r")
    )
    return stacked.select(
        F.col("r.check").alias("check"),
        F.lit("staging").alias("table"),
        F.lit("error").alias("severity"),
        F.col("r.n").cast("long").alias("failures"),
        status_of("error", F.col("r.n")).alias("status"),
    )


def check_fewer_rows(raw: DataFrame, staging: DataFrame, strict: bool = False) -> DataFrame:
    """Staging may not hold more rows than raw (or as many, when ``strict``)."""
    raw_rows = raw.select(F.count(F.lit(1))).scalar()
    counted = staging.agg(F.count(F.lit(1)).alias("staging_rows")).withColumn("raw_rows", raw_rows)
    worse = (F.col("staging_rows") >= F.col("raw_rows")) if strict else (F.col("staging_rows") > F.col("raw_rows"))
    failures = F.when(worse, 1).otherwise(0).cast("long")
    return counted.select(
        F.lit("fewer_rows").alias("check"),
        F.lit("staging").alias("table"),
        "raw_rows",
        "staging_rows",
        F.lit("error").alias("severity"),
        failures.alias("failures"),
        status_of("error", failures).alias("status"),
    )


def check_freshness(raw: DataFrame, now: dt.datetime | str | Column, days: int = FRESHNESS_DAYS) -> DataFrame:
    """Warn when the newest load is more than ``days`` days older than ``now``, or there is none."""
    newest = raw.agg(F.max("loaded_at").alias("newest"))
    stale = F.col("newest").isNull() | (F.col("newest") < _now(now) - F.make_dt_interval(F.lit(days)))
    failures = F.when(stale, 1).otherwise(0).cast("long")
    return newest.select(
        F.lit("freshness").alias("check"),
        F.lit("raw").alias("table"),
        F.lit("loaded_at").alias("column"),
        "newest",
        F.lit("warn").alias("severity"),
        failures.alias("failures"),
        status_of("warn", failures).alias("status"),
    )


# --- Rule suites ----------------------------------------------------------------------------


def run_checks(raw: DataFrame, staging: DataFrame, now: dt.datetime | str | Column, strict: bool = False) -> DataFrame:
    """The 23 declared rules: not-null on raw and staging (14), and on staging not-blank (2),
    unique, the four format rules, not-future and fewer-rows.

    Staging is computed once: every staging rule, the row count and the uniqueness test come from
    one aggregate grouped by filename, which reuses the window's partitioning (no new shuffle),
    followed by a one-row total.  Raw needs one aggregate and a row count.
    """
    clock = _now(now)
    staged_rules = [*R.NOT_NULL_RULES, *R.BLANK_RULES, *R.FORMAT_RULES, R.NOT_FUTURE_RULE]
    per_name = staging.groupBy("filename").agg(
        F.count(F.lit(1)).alias("k"), *[F.count_if(r.fails(clock)).alias(f"r{i}") for i, r in enumerate(staged_rules)]
    )
    totals = per_name.agg(
        F.sum("k").alias("staging_rows"),
        F.count_if(F.col("filename").isNotNull() & (F.col("k") > 1)).alias("repeated"),
        *[F.sum(f"r{i}").alias(f"r{i}") for i in range(len(staged_rules))],
    ).withColumn("raw_rows", raw.select(F.count(F.lit(1))).scalar())
    worse = (F.col("staging_rows") >= F.col("raw_rows")) if strict else (F.col("staging_rows") > F.col("raw_rows"))

    def entry(check: str, column: str | None, failures: Column) -> Column:
        return F.struct(
            F.lit(check).alias("check"),
            F.lit(column).cast("string").alias("column"),
            F.coalesce(failures, F.lit(0)).cast("long").alias("failures"),
        )

    entries = [
        *[entry(r.check, r.column, F.col(f"r{i}")) for i, r in enumerate(staged_rules)],
        entry("unique", "filename", F.col("repeated")),
        entry("fewer_rows", None, F.when(worse, 1).otherwise(0)),
    ]
    staged = totals.select(F.inline(F.array(*entries))).select(
        "check",
        F.lit("staging").alias("table"),
        "column",
        F.lit("error").alias("severity"),
        "failures",
        status_of("error", F.col("failures")).alias("status"),
    )
    return _rule_report(raw, "raw", R.NOT_NULL_RULES, clock).unionByName(staged)


def check_report_by_date(staging: DataFrame, now: dt.datetime | str | Column) -> DataFrame:
    """Failures of each row-level staging rule per index day, zero counts included."""
    clock = _now(now)
    rules = [*R.BLANK_RULES, R.FORMAT_RULES[0], R.FORMAT_RULES[1], R.FORMAT_RULES[2], R.NOT_FUTURE_RULE, R.FORMAT_RULES[3]]
    per_day = staging.groupBy("index_file_date").agg(*[F.count_if(r.fails(clock)).alias(f"r{i}") for i, r in enumerate(rules)])
    stacked = per_day.select(
        "index_file_date",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(r.check).alias("check"), F.lit(r.column).alias("column"), F.col(f"r{i}").cast("long").alias("failures"))
                    for i, r in enumerate(rules)
                ]
            )
        ).alias("r"),
    )
    return stacked.select("index_file_date", "r.check", "r.column", "r.failures")


def broken_rules(now: dt.datetime | str | Column) -> Column:
    """The labels of every staging rule a row breaks, in rule order."""
    clock = _now(now)
    labels = F.array(*[F.when(r.fails(clock), F.lit(r.label)) for r in R.staging_row_rules()])
    return F.filter(labels, lambda x: x.isNotNull())


def with_reasons(staging: DataFrame, now: dt.datetime | str | Column) -> DataFrame:
    return staging.select(*FILING_COLUMNS, broken_rules(now).alias("reasons"))


class GateFailed(AssertionError):
    """A gate found a failing error-severity check; the run stops here.

    ``report`` holds the gate's collected report rows, so a caller can still log or store it.
    """

    def __init__(self, message: str, report: list | None = None):
        super().__init__(message)
        self.report = report or []


# --- DuckDB statements stating the same reports, used by the tests ---------------------------

_STATUS = "CASE WHEN {f} = 0 THEN 'pass' ELSE 'fail' END"
_DIGITS_SQL = "({c} IS NOT NULL AND NOT regexp_full_match({c}, '[0-9]+'))"
_EIGHT_SQL = "({c} IS NOT NULL AND NOT regexp_full_match({c}, '[0-9]{{8}}'))"
_PREFIX_SQL = "({c} IS NOT NULL AND NOT starts_with({c}, 'edgar/data/'))"
_BLANK_SQL = "(trim({c}, ' ') = '')"


def _rule_sql(check: str, column: str, now: str) -> str:
    c = column
    return {
        "not_null": f"({c} IS NULL)",
        "not_blank": _BLANK_SQL.format(c=c),
        "cik_digits": _DIGITS_SQL.format(c=c),
        "date_filed_format": _EIGHT_SQL.format(c=c),
        "filename_prefix": _PREFIX_SQL.format(c=c),
        "index_date_format": _EIGHT_SQL.format(c=c),
        "not_future": f"({c} > TIMESTAMP '{now}')",
    }[check]


def rules_report_sql(source: str, table: str, rules: list[RowRule], now: str = "1970-01-01 00:00:00") -> str:
    parts = [
        f"SELECT '{r.check}' AS \"check\", '{table}' AS \"table\", '{r.column}' AS \"column\", 'error' AS severity, "
        f"CAST(count(*) FILTER (WHERE {_rule_sql(r.check, r.column, now)}) AS BIGINT) AS failures FROM {source}"
        for r in rules
    ]
    body = "\nUNION ALL\n".join(parts)
    return f"SELECT *, {_STATUS.format(f='failures')} AS status FROM ({body})"


def check_format_sql(staging_sql: str, name: str) -> str:
    rule = next(r for r in R.FORMAT_RULES if r.check == name)
    return f"WITH staging AS ({staging_sql})\n" + rules_report_sql("staging", "staging", [rule])


def check_not_null_sql(staging_sql: str) -> str:
    return (
        f"WITH staging AS ({staging_sql})\n"
        + rules_report_sql("filing_raw", "raw", R.NOT_NULL_RULES)
        + "\nUNION ALL\n"
        + rules_report_sql("staging", "staging", R.NOT_NULL_RULES)
    )


def check_not_blank_sql(staging_sql: str) -> str:
    return f"WITH staging AS ({staging_sql})\n" + rules_report_sql("staging", "staging", R.BLANK_RULES)


def check_not_future_sql(staging_sql: str, now: str) -> str:
    return f"WITH staging AS ({staging_sql})\n" + rules_report_sql("staging", "staging", [R.NOT_FUTURE_RULE], now)


def check_unique_sql(staging_sql: str) -> str:
    return f"""
WITH staging AS ({staging_sql}),
r AS (SELECT CAST(count(*) AS BIGINT) AS failures FROM (
  SELECT filename FROM staging WHERE filename IS NOT NULL GROUP BY filename HAVING count(*) > 1))
SELECT 'unique' AS "check", 'staging' AS "table", 'filename' AS "column", 'error' AS severity, failures,
       {_STATUS.format(f='failures')} AS status FROM r
"""


def check_fewer_rows_sql(staging_sql: str) -> str:
    return f"""
WITH staging AS ({staging_sql}),
r AS (SELECT (SELECT CAST(count(*) AS BIGINT) FROM filing_raw) AS raw_rows,
             (SELECT CAST(count(*) AS BIGINT) FROM staging) AS staging_rows)
SELECT 'fewer_rows' AS "check", 'staging' AS "table", raw_rows, staging_rows, 'error' AS severity,
       CAST(CASE WHEN staging_rows > raw_rows THEN 1 ELSE 0 END AS BIGINT) AS failures,
       CASE WHEN staging_rows > raw_rows THEN 'fail' ELSE 'pass' END AS status
FROM r
"""


def check_freshness_sql(now: str) -> str:
    return f"""
WITH r AS (SELECT max(loaded_at) AS newest FROM filing_raw),
f AS (SELECT newest, CAST(CASE WHEN newest IS NULL OR newest < TIMESTAMP '{now}' - INTERVAL 7 DAYS THEN 1 ELSE 0 END AS BIGINT) AS failures FROM r)
SELECT 'freshness' AS "check", 'raw' AS "table", 'loaded_at' AS "column", newest, 'warn' AS severity, failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'warn' END AS status FROM f
"""


CHECK_NOT_EMPTY_SQL = """
SELECT 'not_empty' AS "check", 'raw' AS "table", CAST(NULL AS VARCHAR) AS "column", 'error' AS severity,
       CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT) AS failures,
       CASE WHEN count(*) = 0 THEN 'fail' ELSE 'pass' END AS status
FROM filing_raw
"""

CHECK_MIN_ROWS_SQL = """
SELECT 'min_rows' AS "check", 'raw' AS "table", CAST(NULL AS VARCHAR) AS "column", 'warn' AS severity,
       CAST(CASE WHEN count(*) < 100 THEN 1 ELSE 0 END AS BIGINT) AS failures,
       CASE WHEN count(*) < 100 THEN 'warn' ELSE 'pass' END AS status
FROM filing_raw
"""

CHECK_PARTITION_PRESENT_SQL = """
WITH d AS (SELECT DISTINCT run_date FROM run_requests WHERE regexp_full_match(run_date, '[0-9]{8}')),
c AS (SELECT index_file_date, count(*) AS n FROM filing_raw GROUP BY index_file_date)
SELECT run_date, CAST(coalesce(n, 0) AS BIGINT) AS rows, CASE WHEN coalesce(n, 0) = 0 THEN 'fail' ELSE 'pass' END AS status
FROM d LEFT JOIN c ON c.index_file_date = d.run_date
"""

CHECK_SCHEMA_SQL = """
WITH expected(column_name, expected_type) AS (VALUES
  ('cik', 'string'), ('company_name', 'string'), ('form_type', 'string'), ('date_filed', 'string'),
  ('filename', 'string'), ('loaded_at', 'timestamp_ntz'), ('index_file_date', 'string')),
actual AS (
  SELECT column_name, CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                                       WHEN 'BIGINT' THEN 'bigint' ELSE lower(column_type) END AS actual_type
  FROM (DESCRIBE filing_raw))
SELECT e.column_name AS "column", expected_type, actual_type, actual_type IS NOT NULL AS found,
       coalesce(actual_type = expected_type, false) AS ok
FROM expected e LEFT JOIN actual a USING (column_name)
"""


def check_expression_sql(staging_sql: str, rules: Sequence[ExpressionRule]) -> str:
    parts = [
        f"SELECT '{r.name}' AS \"check\", 'staging' AS \"table\", 'error' AS severity, "
        f"CAST(count(*) FILTER (WHERE ({r.scope}) AND NOT ({r.predicate})) AS BIGINT) AS failures FROM staging"
        for r in rules
    ]
    return f"WITH staging AS ({staging_sql})\nSELECT *, {_STATUS.format(f='failures')} AS status FROM (" + "\nUNION ALL\n".join(parts) + ")"


def run_checks_sql(staging_sql: str, now: str) -> str:
    staged = [*R.NOT_NULL_RULES, *R.BLANK_RULES, *R.FORMAT_RULES, R.NOT_FUTURE_RULE]
    return f"""
WITH staging AS ({staging_sql}),
u AS (SELECT CAST(count(*) AS BIGINT) AS failures FROM (
  SELECT filename FROM staging WHERE filename IS NOT NULL GROUP BY filename HAVING count(*) > 1)),
fr AS (SELECT CAST(CASE WHEN (SELECT count(*) FROM staging) > (SELECT count(*) FROM filing_raw) THEN 1 ELSE 0 END AS BIGINT) AS failures)
{rules_report_sql("filing_raw", "raw", R.NOT_NULL_RULES, now)}
UNION ALL
{rules_report_sql("staging", "staging", staged, now)}
UNION ALL
SELECT 'unique', 'staging', 'filename', 'error', failures, {_STATUS.format(f='failures')} FROM u
UNION ALL
SELECT 'fewer_rows', 'staging', NULL, 'error', failures, {_STATUS.format(f='failures')} FROM fr
"""


def check_report_by_date_sql(staging_sql: str, now: str) -> str:
    rules = [*R.BLANK_RULES, R.FORMAT_RULES[0], R.FORMAT_RULES[1], R.FORMAT_RULES[2], R.NOT_FUTURE_RULE, R.FORMAT_RULES[3]]
    parts = [
        f"SELECT index_file_date, '{r.check}' AS \"check\", '{r.column}' AS \"column\", "
        f"CAST(count(*) FILTER (WHERE {_rule_sql(r.check, r.column, now)}) AS BIGINT) AS failures FROM staging GROUP BY index_file_date"
        for r in rules
    ]
    return f"WITH staging AS ({staging_sql})\n" + "\nUNION ALL\n".join(parts)


def quarantine_sql(staging_sql: str, now: str) -> str:
    labels = ", ".join(f"CASE WHEN {_rule_sql(r.check, r.column, now)} THEN '{r.label}' END" for r in R.staging_row_rules())
    return f"""
WITH staging AS ({staging_sql}),
j AS (SELECT *, list_filter([{labels}], lambda x: x IS NOT NULL) AS reasons FROM staging)
SELECT cik, company_name, form_type, date_filed, filename, loaded_at, index_file_date, reasons FROM j WHERE len(reasons) > 0
"""


def verify_report_sql(days: Sequence[str]) -> str:
    present = "".join(
        f"""
UNION ALL SELECT 'partition_present:{d}', 'raw', NULL, 'error',
  CAST(CASE WHEN count(*) FILTER (WHERE index_file_date = '{d}') = 0 THEN 1 ELSE 0 END AS BIGINT),
  CASE WHEN count(*) FILTER (WHERE index_file_date = '{d}') = 0 THEN 'fail' ELSE 'pass' END FROM filing_raw"""
        for d in sorted(set(days))
    )
    return f"""
SELECT 'not_empty' AS "check", 'raw' AS "table", CAST(NULL AS VARCHAR) AS "column", 'error' AS severity,
       CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT) AS failures,
       CASE WHEN count(*) = 0 THEN 'fail' ELSE 'pass' END AS status FROM filing_raw
UNION ALL SELECT 'min_rows', 'raw', NULL, 'warn', CAST(CASE WHEN count(*) < 100 THEN 1 ELSE 0 END AS BIGINT),
       CASE WHEN count(*) < 100 THEN 'warn' ELSE 'pass' END FROM filing_raw{present}
UNION ALL SELECT 'duplicate_count', 'raw', NULL, 'info', CAST(count(*) - count(DISTINCT filename) AS BIGINT), 'pass' FROM filing_raw
"""


def stream_check_counts_sql(now: str) -> str:
    rules = [*R.NOT_NULL_RULES, *R.BLANK_RULES, *R.FORMAT_RULES, R.NOT_FUTURE_RULE]
    return "\nUNION ALL\n".join(
        f"SELECT '{r.check}' AS \"check\", '{r.column}' AS \"column\", "
        f"CAST(count(*) FILTER (WHERE {_rule_sql(r.check, r.column, now)}) AS BIGINT) AS failures FROM filing_raw"
        for r in rules
    )
