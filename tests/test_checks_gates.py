"""Every check with one passing and one failing input, and the gates that stop a run."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from filingdesk.operators import checks as C
from filingdesk.operators.dedup import build_staging
from filingdesk.plans import gates
from filingdesk.schema import RAW_SCHEMA

T = dt.datetime(2024, 1, 31, 12)
GOOD = ("1", "A", "10-K", "20240131", "edgar/data/1/a.txt", T, "20240131", 1)


def raw_of(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def failures(report, check=None, column=None):
    rows = report.collect()
    return {(r["check"], r["column"]) if "column" in report.columns else r["check"]: r["failures"] for r in rows}


def test_not_empty_and_min_rows(spark):
    empty = raw_of(spark, [])
    assert C.check_not_empty(empty).collect()[0]["status"] == "fail"
    assert C.check_not_empty(raw_of(spark, [GOOD])).collect()[0]["status"] == "pass"
    assert C.check_min_rows(raw_of(spark, [GOOD])).collect()[0]["status"] == "warn"
    many = raw_of(spark, [GOOD[:4] + (f"edgar/data/1/{i}.txt",) + GOOD[5:] for i in range(100)])
    assert C.check_min_rows(many).collect()[0]["status"] == "pass"


def test_format_rules(spark):
    bad = [
        ("X1", "A", "4", "2024-01-31", "other/1.txt", T, "2024-01-31", 1),
        ("12\n", " ", "  ", "2024013", "EDGAR/data/2.txt", T, "20240131", 2),
        ("0001", "B", "4", "20240231", " edgar/data/3.txt", T, "20240131", 3),
        (None, None, None, None, None, None, "20240131", 4),
    ]
    staging = build_staging(raw_of(spark, [GOOD, *bad]))
    got = {name: C.check_format(staging, name).collect()[0]["failures"] for name in ("cik_digits", "date_filed_format", "filename_prefix", "index_date_format")}
    assert got == {"cik_digits": 2, "date_filed_format": 2, "filename_prefix": 3, "index_date_format": 1}
    blank = {r["column"]: r["failures"] for r in C.check_not_blank(staging).collect()}
    assert blank == {"company_name": 1, "form_type": 1}
    assert C.check_not_future(staging, T).collect()[0]["failures"] == 0
    assert C.check_not_future(staging, T - dt.timedelta(seconds=1)).collect()[0]["failures"] == 4


def test_not_future_ignores_session_zone(spark):
    staging = build_staging(raw_of(spark, [GOOD]))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert C.check_not_future(staging, T).collect()[0]["failures"] == 0
        assert C.check_not_future(staging, T - dt.timedelta(seconds=1)).collect()[0]["failures"] == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_unique_fewer_rows_freshness(spark):
    dup = raw_of(spark, [GOOD, GOOD, GOOD[:4] + (None,) + GOOD[5:], GOOD[:4] + (None,) + GOOD[5:]])
    assert C.check_unique(dup, "raw").collect()[0]["failures"] == 1
    assert C.check_unique(build_staging(dup)).collect()[0]["failures"] == 0
    one = raw_of(spark, [GOOD])
    assert C.check_fewer_rows(one, build_staging(one)).collect()[0]["status"] == "pass"
    assert C.check_fewer_rows(one, build_staging(one), strict=True).collect()[0]["status"] == "fail"
    assert C.check_freshness(one, T + dt.timedelta(days=7)).collect()[0]["status"] == "pass"
    assert C.check_freshness(one, T + dt.timedelta(days=7, seconds=1)).collect()[0]["status"] == "warn"
    assert C.check_freshness(raw_of(spark, []), T).collect()[0]["status"] == "warn"


def test_expression_rules(spark):
    staging = build_staging(raw_of(spark, [GOOD, ("2", "B", "X" * 11, "d", "f", T, "d", 1), ("3", "C", None, "d", "g", T, "d", 1)]))
    rules = [C.ExpressionRule("form_short", "length(form_type) <= 10", "form_type is not null"), C.ExpressionRule("cik_one", "cik = '1'")]
    got = {r["check"]: r["failures"] for r in C.check_expression(staging, rules).collect()}
    assert got == {"form_short": 1, "cik_one": 2}


def test_partition_present(spark):
    raw = raw_of(spark, [GOOD])
    requests = spark.createDataFrame([("20240131",), ("20240201",), (" 20240131",), ("2024-01-31",), (None,)], "run_date string")
    got = {r["run_date"]: (r["rows"], r["status"]) for r in C.check_partition_present(raw, C.valid_run_days(requests)).collect()}
    assert got == {"20240131": (1, "pass"), "20240201": (0, "fail")}


def test_quarantine_reasons(spark):
    row = ("X", "", "4", "20240131", "edgar/data/x", T + dt.timedelta(days=1), "20240131", 1)
    got = C.with_reasons(build_staging(raw_of(spark, [GOOD, row])), T).collect()
    reasons = {r["filename"]: list(r["reasons"]) for r in got}
    assert reasons["edgar/data/1/a.txt"] == []
    assert reasons["edgar/data/x"] == ["not_blank:company_name", "cik_digits", "not_future"]


def test_verify_gate(spark):
    two = raw_of(spark, [GOOD, GOOD[:4] + ("edgar/data/1/b.txt",) + GOOD[5:]])
    report = gates.verify_post_load(two, ["20240131"])
    assert {r["check"]: r["status"] for r in report.collect()}["min_rows"] == "warn"
    with pytest.raises(C.GateFailed):
        gates.verify_post_load(raw_of(spark, []))
    with pytest.raises(C.GateFailed) as failed:
        gates.verify_post_load(two, ["20240201"])
    assert {r["check"]: r["status"] for r in failed.value.report}["partition_present:20240201"] == "fail"


def test_smoke_gate(spark):
    three = raw_of(spark, [GOOD, GOOD[:2] + ("10-Q",) + GOOD[3:], GOOD])
    got = {r["form_type"]: r["c"] for r in gates.smoke_report(spark, three).collect()}
    assert got == {"10-K": 2, "10-Q": 1}
    with pytest.raises(C.GateFailed):
        gates.smoke_report(spark, three.drop("loaded_at"))
    with pytest.raises(C.GateFailed):
        gates.smoke_report(spark, three.withColumn("loaded_at", F.col("loaded_at").cast("timestamp")))
    with pytest.raises(C.GateFailed):
        gates.smoke_report(spark, raw_of(spark, []))


def test_rule_suite_has_23_rules(spark):
    raw = raw_of(spark, [GOOD])
    report = C.run_checks(raw, build_staging(raw), T).collect()
    assert len(report) == 23 and all(r["status"] == "pass" for r in report)


def test_quarantine_split_is_whole(spark, data_dir):
    from filingdesk.plans import staging as S
    from filingdesk.session import fresh_location

    raw = spark.read.parquet(f"{data_dir}/odd/filing_raw.parquet")
    staged = build_staging(raw)
    location = fresh_location(spark, "quarantine_test")
    S.split_quarantine(staged, "2024-04-01 00:00:00", location)
    clean, bad = S.read_clean(spark, location), S.read_quarantine(spark, location)
    assert clean.count() + bad.count() == staged.count()
    assert bad.where(F.size("reasons") == 0).count() == 0
    assert clean.join(bad, "filename", "inner").count() == 0
    assert C.run_checks(clean, clean, "2024-04-01 00:00:00").where("status = 'fail'").count() == 0


def test_schema_check_reports_missing_and_wrong_columns(spark):
    good = raw_of(spark, [GOOD])
    assert all(r["ok"] for r in C.check_schema(spark, good).collect())
    bad = good.drop("company_name").withColumn("loaded_at", F.col("loaded_at").cast("timestamp"))
    got = {r["column"]: (r["found"], r["actual_type"], r["ok"]) for r in C.check_schema(spark, bad).collect()}
    assert got["company_name"] == (False, None, False)
    assert got["loaded_at"] == (True, "timestamp", False)
    assert got["cik"] == (True, "string", True)
