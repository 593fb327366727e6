"""Every job that has a DuckDB statement gives the same rows as that statement."""

from __future__ import annotations

import os

import pytest

from filingdesk import catalog
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("name", sorted(catalog.DUCKDB_SQL))
def test_job_matches_duckdb_sql(spark, folder, name):
    job = getattr(catalog, name)
    assert_same(job(spark, folder), duck(folder), catalog.DUCKDB_SQL[name])
