"""Gates that stop a run: post-load verification, the rule suite and the smoke report.

Each gate first builds its report as a DataFrame (so callers can always keep it), then raises
``GateFailed`` when an error-severity row failed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingdesk.operators import aggregates as A
from filingdesk.operators import checks as C
from filingdesk.operators.dedup import staging_projection
from filingdesk.schema import EXPECTED_TYPES, REPORT_SCHEMA


def verify_report(raw: DataFrame, run_days: Iterable[str] = ()) -> DataFrame:
    """Post-load report: not_empty, min_rows, partition_present per run day and duplicate_count.

    The table-wide counts come from one aggregate; the per-day presence from the requested days
    joined to the row counts of just those days, so any number of run days costs one pass.
    """
    spark = raw.sparkSession
    days = sorted(set(run_days))
    counts = raw.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("filename").alias("names"))

    def row(check, severity: str, failures) -> F.Column:
        f = failures.cast("long")
        return F.struct(
            (F.lit(check) if isinstance(check, str) else check).alias("check"),
            F.lit("raw").alias("table"),
            F.lit(None).cast("string").alias("column"),
            F.lit(severity).alias("severity"),
            f.alias("failures"),
            C.status_of(severity, f).alias("status"),
        )

    table_rows = counts.select(
        F.inline(
            F.array(
                row("not_empty", "error", F.when(F.col("n") == 0, 1).otherwise(0)),
                row("min_rows", "warn", F.when(F.col("n") < A.LOW_VOLUME_ROWS, 1).otherwise(0)),
                row("duplicate_count", "info", F.col("n") - F.col("names")),
            )
        )
    )
    if not days:
        return table_rows
    wanted = spark.createDataFrame([(d,) for d in days], "run_date string")
    present = C.check_partition_present(raw, wanted)
    day_rows = present.select(
        F.inline(F.array(row(F.concat(F.lit("partition_present:"), F.col("run_date")), "error", F.when(F.col("rows") == 0, 1).otherwise(0))))
    )
    return table_rows.unionByName(day_rows)


def verify_post_load(raw: DataFrame, run_days: Iterable[str] = ()) -> DataFrame:
    """The post-load gate: returns the report, or raises when an error row failed."""
    report = verify_report(raw, run_days)
    rows = report.collect()
    failed = [r["check"] for r in rows if r["status"] == "fail"]
    if failed:
        raise C.GateFailed(f"post-load verification failed: {', '.join(failed)}", rows)
    return report.sparkSession.createDataFrame(rows, REPORT_SCHEMA)


def check_schema_gate(df: DataFrame) -> None:
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    wrong = [c for c, t in EXPECTED_TYPES.items() if actual.get(c) != t]
    if wrong:
        raise C.GateFailed(f"raw table schema mismatch in: {', '.join(wrong)}")


def smoke_report(spark: SparkSession, raw: DataFrame) -> DataFrame:
    """Schema check, one readable row, then the ten most frequent form types.

    Fails with ``GateFailed`` on a missing column, a wrong type, or when no row can be read.
    """
    check_schema_gate(raw)
    if not staging_projection(raw).limit(1).collect():
        raise C.GateFailed("raw table has no readable row")
    return A.top_form_types(raw)


def rule_gate(report: DataFrame) -> list:
    """Collect a (small) rule report and raise when any rule failed."""
    rows = report.collect()
    failed = [":".join(x for x in (r["check"], r["table"], r["column"]) if x) for r in rows if r["status"] == "fail"]
    if failed:
        raise C.GateFailed(f"data-quality rules failed: {', '.join(failed)}", rows)
    return rows
