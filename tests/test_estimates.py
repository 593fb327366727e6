"""Estimates stay within their stated error bounds against exact DuckDB answers."""

from __future__ import annotations

import math
import os

import pytest

from filingdesk import catalog
from filingdesk.operators.dedup import STAGING_SQL
from tests.oracle import duck


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_distinct_filers_within_bound(spark, folder):
    exact = dict(
        ((r[0],), (r[1], r[2]))
        for r in duck(folder).execute(
            f"WITH s AS ({STAGING_SQL}) SELECT form_type, count(DISTINCT cik), count(*) FROM s GROUP BY form_type"
        ).fetchall()
    )
    got = catalog.approx_distinct_filers(spark, folder).collect()
    assert len(got) == len(exact)
    for r in got:
        filers, rows = exact[(r["form_type"],)]
        assert r["exact_rows"] == rows
        assert abs(r["filers"] - filers) <= 0.05 * filers + 1


def test_duplicate_count_within_bound(spark, folder):
    rows, surplus = duck(folder).execute("SELECT count(*), count(*) - count(DISTINCT filename) FROM filing_raw").fetchone()
    got = catalog.approx_duplicate_count(spark, folder).collect()[0]
    assert got["rows"] == rows
    assert abs(got["surplus"] - surplus) <= 0.02 * rows


def test_top_filers_heavy_hitters(spark, folder):
    con = duck(folder)
    n = con.execute("SELECT count(*) FROM filing_raw").fetchone()[0]
    exact = dict(con.execute("SELECT cik, count(*) FROM filing_raw WHERE cik IS NOT NULL GROUP BY cik").fetchall())
    got = {r["cik"]: r["rows"] for r in catalog.approx_top_filers(spark, folder).collect()}
    for cik, c in exact.items():
        if c >= 0.01 * n:
            assert cik in got
        if c < 0.005 * n:
            assert cik not in got
    for cik, est in got.items():
        assert abs(est - exact[cik]) <= 0.005 * n
    assert "2999983" in got


def test_sampled_rates_within_bound(spark, folder):
    checks = {
        "cik_digits": "cik IS NOT NULL AND NOT regexp_full_match(cik, '[0-9]+')",
        "date_filed_format": "date_filed IS NOT NULL AND NOT regexp_full_match(date_filed, '[0-9]{8}')",
        "filename_prefix": "filename IS NOT NULL AND NOT starts_with(filename, 'edgar/data/')",
        "index_date_format": "index_file_date IS NOT NULL AND NOT regexp_full_match(index_file_date, '[0-9]{8}')",
    }
    con = duck(folder)
    got = catalog.sampled_check_rates(spark, folder).collect()
    assert {r["check"] for r in got} == set(checks)
    for r in got:
        p = con.execute(f"WITH s AS ({STAGING_SQL}) SELECT avg(CASE WHEN {checks[r['check']]} THEN 1.0 ELSE 0.0 END) FROM s").fetchone()[0]
        n = r["sampled"]
        if n == 0:
            assert r["rate"] == 0
            continue
        assert abs(r["rate"] - p) <= 3 * math.sqrt(p * (1 - p) / n) + 1 / n
    again = catalog.sampled_check_rates(spark, folder).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, got))
