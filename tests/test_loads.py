"""Loading and replacing days in the raw table, and deduplication across reloads."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from filingdesk.operators.dedup import build_staging
from filingdesk.plans import load
from filingdesk.plans.staging import publish_staging_view
from filingdesk.session import fresh_location, fresh_name
from filingdesk.sources.tables import create_raw_table, scan_raw

HEADER = b"CIK|Company Name|Form Type|Date Filed|Filename\n"


def archive_of(spark, objects):
    return spark.createDataFrame(
        [(f"edgar/raw/master_index/{d}/{i:06d}.idx", d, c) for i, (d, c) in enumerate(objects)],
        "archive_key string, index_file_date string, content binary",
    )


@pytest.fixture
def table(spark):
    name = fresh_name("raw_test")
    create_raw_table(spark, name, fresh_location(spark, "raw_test"))
    return name


def test_two_filings_load(spark, table):
    # Made-up index lines for the test, shaped like a real daily index.
    body = HEADER + (
        b"0002711004|Heron Quay Timber plc|20-F|2024-02-06|edgar/data/2711004/0002711004-24-000871.txt\n"
        b"0002711950|Larkspur Mutual Savings|8-K|2024-02-06|edgar/data/2711950/0002711950-24-000032.txt\n"
    )
    load.load_index(spark, table, archive_of(spark, [("20240206", body)]), dt.datetime(2024, 2, 6, 12))
    rows = scan_raw(spark, table).collect()
    assert len(rows) == 2
    assert sorted(r["form_type"] for r in rows) == ["20-F", "8-K"]
    assert {r["cik"] for r in rows} == {"0002711004", "0002711950"}
    assert scan_raw(spark, table).schema["index_file_date"].dataType.simpleString() == "string"


def test_loading_twice_replaces(spark, table):
    arch = archive_of(spark, [("20240131", b"71|Otter Rail|S-1|2024-01-30|p/71\n72|Finch Foods|424B2|2024-01-31|p/72\n73|Finch Foods|FWP|2024-01-31|p/73\n")])
    load.load_index(spark, table, arch, "2024-01-31 12:00:00")
    load.load_index(spark, table, arch, "2024-01-31 13:00:00")
    rows = scan_raw(spark, table).collect()
    assert len(rows) == 3 and {r["loaded_at"] for r in rows} == {dt.datetime(2024, 1, 31, 13)}


def test_reload_sequence(spark, table):
    view = fresh_name("stg")
    publish_staging_view(spark, table, view)

    def staged():
        return [r["company_name"] for r in spark.table(view).collect()]

    f = b"|4|20240101|same/file.txt"
    load.load_index(spark, table, archive_of(spark, [("20240101", b"1|A" + f + b"\n1|B" + f + b"\n")]), "2024-01-02 00:00:00")
    assert scan_raw(spark, table).count() == 2 and staged() == ["B"]
    load.load_index(spark, table, archive_of(spark, [("20240102", b"1|C" + f + b"\n")]), "2024-01-03 00:00:00")
    assert scan_raw(spark, table).count() == 3 and staged() == ["C"]
    load.load_index(spark, table, archive_of(spark, [("20240101", b"1|A" + f + b"\n1|B" + f + b"\n")]), "2024-01-04 00:00:00")
    assert scan_raw(spark, table).count() == 3 and staged() == ["B"]
    load.load_index(spark, table, archive_of(spark, [("20240101", HEADER)]), "2024-01-05 00:00:00")
    assert scan_raw(spark, table).count() == 1 and staged() == ["C"]
    with pytest.raises(load.MissingIndex):
        load.load_index(spark, table, archive_of(spark, [("20240101", HEADER)]), "2024-01-06 00:00:00", ["20240102"])
    assert scan_raw(spark, table).count() == 1 and staged() == ["C"]
    load.load_index(spark, table, archive_of(spark, [("20240102", b"")]), "2024-01-07 00:00:00")
    assert scan_raw(spark, table).count() == 0 and staged() == []


def test_other_days_untouched_and_rerun_stable(spark, table, data_dir):
    raw = spark.read.parquet(f"{data_dir}/sf0.001/filing_raw.parquet")
    from filingdesk.sources.tables import append_raw

    append_raw(raw, table)
    arch = spark.read.parquet(f"{data_dir}/sf0.001/index_archive.parquet")
    days = sorted(r[0] for r in arch.select("index_file_date").distinct().collect())
    load.load_index(spark, table, arch, "2024-04-01 00:00:00")
    first = scan_raw(spark, table)
    outside = first.where(~F.col("index_file_date").isin(days))
    assert outside.exceptAll(raw.where(~F.col("index_file_date").isin(days))).count() == 0
    assert raw.where(~F.col("index_file_date").isin(days)).exceptAll(outside).count() == 0
    snapshot = first.drop("loaded_at").collect()
    load.load_index(spark, table, arch, "2024-04-02 00:00:00")
    again = scan_raw(spark, table).drop("loaded_at").collect()
    assert sorted(map(tuple, snapshot), key=repr) == sorted(map(tuple, again), key=repr)


def test_backfill_statuses(spark, table):
    arch = archive_of(spark, [("20240102", b"1|A|4|d|f1\n"), ("20240103", b""), ("20240103", HEADER)])
    got = {r["index_file_date"]: (r["status"], r["rows"]) for r in load.backfill_load_range(spark, table, arch, "20240101", "20240104", "2024-01-05 00:00:00").collect()}
    assert got == {"20240101": ("missing", 0), "20240102": ("loaded", 1), "20240103": ("emptied", 0), "20240104": ("missing", 0)}


def test_staging_ignores_row_order(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/odd/filing_raw.parquet")
    a = build_staging(raw).collect()
    b = build_staging(raw.orderBy(F.rand(7)).repartition(5)).collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)


def test_versions_of_a_filename_in_many_tasks(spark, data_dir):
    """Half of the rows have one filename, some are repeated, and tasks hold a handful of rows each."""
    from filingdesk.operators.versions import FILING_VERSIONS_SQL, filing_versions
    from filingdesk.schema import RAW_COLUMNS
    from tests.oracle import duck, rows_of_spark, rows_of_sql

    raw = spark.read.parquet(f"{data_dir}/odd/filing_raw.parquet").select(RAW_COLUMNS)
    raw = raw.withColumn("filename", F.when(F.crc32(F.col("company_name").cast("binary")) % 2 == 0, "one").otherwise(F.col("filename")))
    raw = raw.union(raw.limit(60)).checkpoint()
    con = duck(f"{data_dir}/odd")
    con.register("rows", raw.toArrow())
    con.execute("CREATE OR REPLACE TEMP VIEW filing_raw AS SELECT * FROM rows")
    want = rows_of_sql(con, FILING_VERSIONS_SQL)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts, rows_a_batch in (("1", "7"), ("90", "10000"), ("40", "3")):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            spark.conf.set("spark.sql.adaptive.enabled", "false")
            spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows_a_batch)
            assert rows_of_spark(filing_versions(raw)) == want
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10000")


def test_table_persists_across_registrations(spark):
    location = fresh_location(spark, "persist") + "/parent/not/there/yet"
    first = fresh_name("raw_first")
    create_raw_table(spark, first, location)
    load.load_index(spark, first, archive_of(spark, [("20240131", b"1|A|10-K|2024-01-31|f1\n")]), "2024-01-31 12:00:00")
    again = fresh_name("raw_again")
    create_raw_table(spark, again, location)
    assert [r["filename"] for r in scan_raw(spark, again).collect()] == ["f1"]
