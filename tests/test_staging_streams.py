"""Materialised staging merges and streaming jobs: idempotent and restart-safe."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from filingdesk import catalog
from filingdesk.operators.dedup import build_staging
from filingdesk.plans import staging
from filingdesk.plans.load import load_lines
from filingdesk.schema import LINES_SCHEMA, RAW_SCHEMA
from filingdesk.session import fresh_location, fresh_name
from filingdesk.sources.tables import create_raw_table, scan_raw
from filingdesk.streaming import jobs


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_streams_read_tables_of_several_files(spark, data_dir, scratch):
    raw = spark.read.parquet(f"{data_dir}/sf0.001/filing_raw.parquet")
    raw.repartition(3).write.parquet(f"{scratch}/filing_raw.parquet")
    assert rows(catalog.stream_form_counts(spark, scratch)) == rows(catalog.form_type_counts(spark, scratch))


@pytest.mark.parametrize(
    ("table", "schema", "stream"),
    [("filing_raw", RAW_SCHEMA, catalog._raw_stream), ("index_lines", LINES_SCHEMA, catalog._lines_stream)],
)
def test_small_files_share_a_micro_batch(spark, scratch, table, schema, stream):
    columns = [F.lit(None).cast(f.dataType).alias(f.name) for f in schema]
    spark.range(20).repartition(5).select(*columns).write.parquet(f"{scratch}/{table}.parquet")
    sizes = []
    writer = stream(spark, scratch).writeStream.foreachBatch(lambda batch, _: sizes.append(batch.count()))
    writer.option("checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    assert sizes == [20]


def test_a_clean_table_has_an_empty_quarantine(spark, data_dir):
    location = fresh_location(spark, "clean_split")
    nothing = build_staging(spark.read.schema(RAW_SCHEMA).parquet(f"{data_dir}/sf0.001/filing_raw.parquet").limit(0))
    staging.split_quarantine(nothing, dt.datetime(2024, 4, 1), location)
    assert staging.read_quarantine(spark, location).count() == staging.read_clean(spark, location).count() == 0


def test_merge_equals_full_staging_and_is_idempotent(spark, data_dir):
    raw = spark.read.schema(RAW_SCHEMA).parquet(f"{data_dir}/odd/filing_raw.parquet").where(F.col("loaded_at").isNotNull())
    location = fresh_location(spark, "merge_test")
    cut = F.lit("2024-02-10 00:00:00").cast("timestamp_ntz")
    staging.materialize_staging(spark, raw.where(F.col("loaded_at") <= cut), location, buckets=8)
    later = raw.where(F.col("loaded_at") > cut)
    for batch in staging.month_batches(later):
        staging.merge_into_staging(spark, batch, location, buckets=8)
    once = rows(staging.read_staging_table(spark, location))
    assert once == rows(build_staging(raw))
    staging.merge_into_staging(spark, later, location, buckets=8)
    staging.merge_into_staging(spark, raw.where(F.col("loaded_at") <= cut), location)
    assert rows(staging.read_staging_table(spark, location)) == once
    with pytest.raises(ValueError, match="8 buckets, not 4"):
        staging.merge_into_staging(spark, later, location, buckets=4)
    with pytest.raises(FileExistsError):
        staging.materialize_staging(spark, raw, location)


def test_a_merge_writes_only_its_own_rows_until_a_bucket_lies_in_many_folders(spark, monkeypatch):
    monkeypatch.setattr(staging, "MOST_FOLDERS", 3)
    location = fresh_location(spark, "small_merges")
    # Filings 0 to 99, then five batches, each of which replaces one of them and adds another.
    raw = spark.range(100).select(F.lit(0).alias("load"), "id")
    later = [spark.createDataFrame([(k, k), (k, 100 + k)], "load int, id long") for k in range(1, 6)]

    def filings(df):
        stamp = F.lit("2024-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(F.col("load"))
        known = {"filename": F.col("id").cast("string"), "loaded_at": stamp, "line_no": F.col("id")}
        return df.select(*[known.get(f.name, F.lit("x")).alias(f.name) for f in RAW_SCHEMA])

    staging.materialize_staging(spark, filings(raw), location, buckets=1)
    written = []
    for batch in later:
        before = set(os.listdir(location))
        assert staging.merge_into_staging(spark, filings(batch), location) == 1
        (new,) = set(os.listdir(location)) - before
        written.append(spark.read.parquet(f"{location}/{new}").count())
    assert written == [2, 2, 103, 2, 2]
    everything = filings(raw)
    for batch in later:
        everything = everything.unionByName(filings(batch))
    assert rows(staging.read_staging_table(spark, location)) == rows(build_staging(everything))


def test_merges_and_their_reader_shuffle_rows_once_and_sort_them_afterwards(spark):
    known = {"filename": F.col("id").cast("string")}
    raw = spark.range(100).select(*[known.get(f.name, F.lit(None).cast(f.dataType)).alias(f.name) for f in RAW_SCHEMA])
    location = fresh_location(spark, "one_shuffle")
    staging.materialize_staging(spark, raw, location)
    staging.merge_into_staging(spark, raw, location)
    for df in (staging._latest_by_bucket(raw, 8), staging.read_staging_table(spark, location)):
        # A plan names the last step first.
        after, *before = df._jdf.queryExecution().executedPlan().toString().split("Exchange ")
        assert "Sort [" in after and len(before) == 1 and "Sort [" not in before[0]


def test_filenames_with_very_many_rows_are_reduced_before_the_buckets(spark, monkeypatch):
    monkeypatch.setattr(staging, "FREQUENT_ROWS", 50)
    # 100 rows without a filename, 100 of one filing, and 100 filings with one row.
    name = F.when(F.col("id") < 100, None).when(F.col("id") < 200, "often").otherwise(F.col("id").cast("string"))
    stamp = F.lit("2024-01-01 00:00:00").cast("timestamp_ntz")
    known = {"filename": name, "loaded_at": stamp, "line_no": F.col("id")}
    raw = spark.range(300).select(*[known.get(f.name, F.lit("x")).alias(f.name) for f in RAW_SCHEMA])
    assert len(staging._frequent(raw)) == 2
    location = fresh_location(spark, "frequent")
    staging.materialize_staging(spark, raw, location, buckets=3)
    stored = staging._stored(spark, staging._folders(spark, location))
    assert sorted(r.line_no for r in stored.collect()) == [99, 199, *range(200, 300)]


def test_a_failed_merge_leaves_the_staging_table_as_it_was(spark, data_dir):
    raw = spark.read.schema(RAW_SCHEMA).parquet(f"{data_dir}/odd/filing_raw.parquet")
    location = fresh_location(spark, "failed_merge")
    staging.materialize_staging(spark, raw, location, buckets=3)
    before = rows(staging.read_staging_table(spark, location))
    # Column values that fail while they are written, as those of a broken source would.
    broken = raw.withColumn("company_name", F.when(F.col("line_no") % 7 == 3, F.raise_error(F.lit("made-up failure"))).otherwise("new"))
    with pytest.raises(Exception, match="made-up failure"):
        staging.merge_into_staging(spark, broken.withColumn("loaded_at", F.lit("2050-01-01 00:00:00").cast("timestamp_ntz")), location)
    assert rows(staging.read_staging_table(spark, location)) == before


def _land(spark, folder, name, data):
    spark.createDataFrame(data, LINES_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


def test_stream_load_restart_neither_loses_nor_repeats(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    lines = [("f1", "20240102", i, f"{i}|A{i}|4|20240102|edgar/data/{i}.txt") for i in range(5)] + [("f1", "20240102", 9, "header-less junk")]
    _land(spark, landing, "part1", lines[:3])
    base, table = fresh_location(spark, "stream_test"), fresh_name("stream_test")
    create_raw_table(spark, table, f"{base}/raw")
    load_lines(spark, table, spark.createDataFrame([("20240102", 77, "7|There before|4|d|f")], "index_file_date string, line_no long, line string"), "2024-01-01 00:00:00")

    def run():
        stream = spark.readStream.schema(LINES_SCHEMA).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 1).parquet(landing)
        for q in jobs.stream_load_lines(stream, table, f"{base}/rejects", f"{base}/ck", available_now=True):
            q.awaitTermination()

    run()
    _land(spark, landing, "part2", lines[3:])
    run()
    run()
    got = scan_raw(spark, table)
    assert sorted(r["line_no"] for r in got.collect()) == [0, 1, 2, 3, 4, 77]
    assert all(r["loaded_at"] is not None for r in got.collect())
    assert [r["reason"] for r in spark.read.parquet(f"{base}/rejects").collect()] == ["no_pipe"]


def test_a_batch_that_is_run_again_adds_nothing(spark):
    table, batches = fresh_name("again"), fresh_location(spark, "again_batches")
    create_raw_table(spark, table, fresh_location(spark, "again"))
    lines = lambda n: spark.createDataFrame([("f", "20240102", n, f"{n}|A|4|d|f{n}"), ("f", "20240102", 50, "junk")], LINES_SCHEMA)
    load = jobs._load_once(table, batches)
    for batch_id in (0, 0, 1, 0, 1):
        load(lines(batch_id), batch_id)
    assert sorted(r.line_no for r in scan_raw(spark, table).collect()) == [0, 1]
    # Stopped between the record of the batch and its rows: they are added when it is run again.
    spark.range(1).select(jobs.batch_time_utc().alias("loaded_at")).write.parquet(f"{batches}/batch=2")
    load(lines(2), 2)
    load(lines(2), 2)
    assert sorted(r.line_no for r in scan_raw(spark, table).collect()) == [0, 1, 2]


def test_stream_counts_survive_restart(spark, scratch, data_dir):
    src = os.path.join(scratch, "raw_stream")
    raw = spark.read.schema(RAW_SCHEMA).parquet(f"{data_dir}/sf0.001/filing_raw.parquet")
    halves = raw.randomSplit([0.5, 0.5], seed=3)
    halves[0].write.parquet(os.path.join(src, "a"))
    base = fresh_location(spark, "stream_counts")

    def run():
        stream = spark.readStream.schema(RAW_SCHEMA).option("recursiveFileLookup", "true").parquet(src)
        jobs.stream_form_counts(stream, f"{base}/out", f"{base}/ck", available_now=True).awaitTermination()

    run()
    halves[1].write.parquet(os.path.join(src, "b"))
    run()
    got = {r["form_type"]: r["c"] for r in jobs.read_latest(spark, f"{base}/out").collect()}
    want = {r["form_type"]: r["count"] for r in raw.groupBy("form_type").count().collect()}
    assert got == want


def test_stream_upsert_ignores_late_smaller_rows(spark):
    t = dt.datetime(2024, 1, 2)
    newer = spark.createDataFrame([("1", "New", "4", "d", "f", t, "20240102", 1)], RAW_SCHEMA)
    older = spark.createDataFrame([("1", "Old", "4", "d", "f", t - dt.timedelta(days=1), "20240101", 9)], RAW_SCHEMA)
    location = fresh_location(spark, "upsert_test")
    staging.materialize_staging(spark, newer, location)
    staging.merge_into_staging(spark, older, location)
    assert [r["company_name"] for r in staging.read_staging_table(spark, location).collect()] == ["New"]


def test_stream_load_matches_the_parser(spark, data_dir):
    """Streamed landed lines give the parser's rows, NULL and odd days included."""
    from filingdesk import catalog
    from filingdesk.operators.parse import records_sql
    from tests.oracle import duck, rows_of_sql

    folder = f"{data_dir}/odd"
    got = catalog.stream_load_lines(spark, folder)
    assert got.where(F.col("loaded_at").isNull()).count() == 0
    want_sql = f"SELECT * EXCLUDE (loaded_at) FROM ({records_sql('2024-01-01 00:00:00')})"
    got_rows = sorted((tuple(r) for r in got.drop("loaded_at").collect()), key=repr)
    assert got_rows == sorted(rows_of_sql(duck(folder), want_sql), key=repr)


def test_stream_load_time_is_utc_in_any_session_zone(spark, scratch):
    from filingdesk.functions.clock import utc_now

    landing = os.path.join(scratch, "landing_tz")
    os.makedirs(landing)
    _land(spark, landing, "part1", [("f1", "20240102", 0, "1|A|4|20240102|edgar/data/1.txt")])
    base, table = fresh_location(spark, "stream_tz"), fresh_name("stream_tz")
    create_raw_table(spark, table, f"{base}/raw")
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        before = utc_now()
        stream = spark.readStream.schema(LINES_SCHEMA).option("recursiveFileLookup", "true").parquet(landing)
        for q in jobs.stream_load_lines(stream, table, f"{base}/rejects", f"{base}/ck", available_now=True):
            q.awaitTermination()
        after = utc_now()
        stamp = scan_raw(spark, table).collect()[0]["loaded_at"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before - dt.timedelta(seconds=1) <= stamp <= after + dt.timedelta(seconds=1)
