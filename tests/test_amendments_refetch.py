"""Families of amendments, fetching days again and loading plain index files."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from filingdesk.operators.amendments import amendment_families, linked_groups
from filingdesk.plans import load, refetch
from filingdesk.schema import DOWNLOADS_SCHEMA
from filingdesk.session import fresh_location, fresh_name
from filingdesk.sources.archive import archive_write, read_archive
from filingdesk.sources.tables import create_raw_table, scan_raw


def plain_families(refs):
    clean = lambda x: x.replace("-", "").strip(" ") if x else None
    pairs = [(clean(a), clean(b)) for a, b in refs]
    root = {x: x for pair in pairs for x in pair if x}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in pairs:
        if a and b:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    families = {x: find(x) for x in root}
    return {(x, f, list(families.values()).count(f)) for x, f in families.items()}


def test_families_match_a_plain_search(spark):
    rng = random.Random(1)
    number = lambda: f"{rng.randrange(60):010d}-24-{rng.randrange(3):06d}"
    refs = [(number(), rng.choice([number(), number().replace("-", ""), f" {number()} "])) for _ in range(90)]
    # Circles, a link with itself, repeated and reversed links, and numbers that are linked with none.
    refs += [("a", "b"), ("b", "c"), ("c", "a"), ("d", "d"), ("a", "b"), ("b", "a"), ("e", None), ("f", " "), ("-", "g"), (None, "h"), (None, None)]
    df = spark.createDataFrame(refs, "accession string, amends_accession string")
    rows = amendment_families(df).collect()
    assert {tuple(r) for r in rows} == plain_families(refs) and len(rows) == len({r.accession for r in rows})
    assert amendment_families(df.limit(0)).count() == 0


def test_long_chains_take_few_rounds(spark, monkeypatch):
    kind = type(spark.range(1))
    rounds, plain = [], kind.checkpoint
    monkeypatch.setattr(kind, "checkpoint", lambda self, *a, **k: rounds.append(1) or plain(self, *a, **k))
    # A chain of 3,000 amendments whose numbers ascend, which is the worst order for passing on the least.
    chain = spark.range(3000).select(F.format_string("%05d", "id").alias("a"), F.format_string("%05d", F.col("id") + 1).alias("b"))
    groups = linked_groups(chain)
    assert groups.groupBy("first").count().collect() == [("00000", 3001)]
    assert len(rounds) <= 16


def test_one_key_has_one_object_in_all_days(spark):
    location = fresh_location(spark, "moved_key")
    rows = lambda *r: spark.createDataFrame(r, "archive_key string, index_file_date string, content binary")
    held = lambda: {(r.archive_key, r.index_file_date, bytes(r.content)) for r in read_archive(spark, location).collect()}
    archive_write(spark, rows(("k/a", "20240131", b"one"), ("k/b", "20240201", b"two"), ("k/c", "20240201", b"three")), location)
    archive_write(spark, rows(("k/a", "20240202", b"ONE"), ("k/b", "20240202", b"TWO")), location)
    assert held() == {("k/a", "20240202", b"ONE"), ("k/b", "20240202", b"TWO"), ("k/c", "20240201", b"three")}
    archive_write(spark, rows(("k/d", "20240131", b"four")), location)
    assert held() == {("k/a", "20240202", b"ONE"), ("k/b", "20240202", b"TWO"), ("k/c", "20240201", b"three"), ("k/d", "20240131", b"four")}


@pytest.fixture
def table(spark):
    name = fresh_name("raw_refetch")
    create_raw_table(spark, name, fresh_location(spark, "raw_refetch"))
    return name


def test_only_good_downloads_replace_objects(spark, table):
    # Made-up attempts: (id, key, day, second of the attempt, status, content).
    line = lambda name: f"1|{name}|4|20240101|edgar/data/1/{name}.txt\n".encode()
    tries = [
        (1, "k/1/a", "20240101", 1, 200, line("first")),
        (2, "k/1/a", "20240101", 2, 200, line("corrected")),
        (3, "k/1/a", "20240101", 3, 503, b"<html>busy</html>"),
        (4, "k/1/a", "20240101", 4, None, None),
        (6, "k/1/b", "20240101", 5, 200, line("later id")),
        (5, "k/1/b", "20240101", 5, 200, line("same second")),
        (7, "k/2/a", "20240102", 1, 200, line("withdrawn")),
        (8, "k/2/a", "20240102", 2, 200, b""),
        (9, "k/3/a", "20240103", 1, 404, b"<html>none</html>"),
        (10, "k/3/a", "20240103", 2, None, None),
    ]
    seconds = F.make_timestamp_ntz(F.lit(2024), F.lit(1), F.lit(9), F.lit(0), F.lit(0), F.col("s"))
    raw = spark.createDataFrame(tries, "download_id long, archive_key string, index_file_date string, s int, status int, content binary")
    downloads = raw.withColumn("fetched_at", seconds).select(DOWNLOADS_SCHEMA.fieldNames())
    old = [(f"old/{d}", f"2024010{d}", line(f"old{d}")) for d in (1, 2, 3)]
    load.load_index(spark, table, spark.createDataFrame(old, "archive_key string, index_file_date string, content binary"), "2024-01-04 00:00:00")

    base, view = fresh_location(spark, "refetch"), fresh_name("stg")
    names = lambda: sorted((r.index_file_date, r.company_name) for r in scan_raw(spark, table).collect())
    expected = [("20240101", "corrected"), ("20240101", "later id"), ("20240103", "old3")]
    for turn in (1, 2):
        assert refetch.refetch_days(spark, downloads, f"{base}/archive", table, view, "2024-01-10 00:00:00", f"{base}/report{turn}") == {"20240101"}
        assert names() == expected
    archived = {r.archive_key: bytes(r.content) for r in read_archive(spark, f"{base}/archive").collect()}
    assert archived == {"k/1/a": line("corrected"), "k/1/b": line("later id"), "k/2/a": b""}
    missing = spark.read.parquet(f"{base}/report2").collect()
    assert [(r.archive_key, r.index_file_date, r.attempts, r.last_status) for r in missing] == [("k/3/a", "20240103", 2, None)]
    # The view lasts in the catalog and shows later loads.
    assert [r.isTemporary for r in spark.sql("show views").collect() if r.viewName == view] == [False]
    assert {r.company_name for r in spark.table(view).collect()} == {name for _, name in expected}


def test_refetched_tables_match_the_downloads(spark, data_dir):
    from filingdesk import catalog

    folder = f"{data_dir}/odd"
    after = catalog.refetch_days(spark, folder)
    downloads = spark.read.schema(DOWNLOADS_SCHEMA).parquet(f"{folder}/index_downloads.parquet")
    good = {}
    for r in downloads.collect():
        if r.status is not None and r.status < 400 and r.content is not None:
            good[r.archive_key] = max(good.get(r.archive_key, ()), (r.fetched_at, r.download_id, r.index_file_date, bytes(r.content)))
    days = {g[2] for g in good.values()}
    rows = [(k, g[2], g[3]) for k, g in good.items()]
    records = load.archive_records(spark.createDataFrame(rows, "archive_key string, index_file_date string, content binary"), catalog.LOAD_TIME)
    stays = catalog.read_raw(spark, folder).where(~F.col("index_file_date").isin(*days))
    assert sorted(map(tuple, after.collect()), key=repr) == sorted(map(tuple, records.unionByName(stays).collect()), key=repr)


def test_plain_files_load_whole_days(spark, table, tmp_path):
    for path, content in {
        "20240101/2.idx": b"2|B|4|d|f2\n",
        "20240101/10 a+%.idx": b"\xef\xbb\xbf1|A|4|d|f1\r\n1|\xffA2|4|d|f3",
        "20240102/1.idx": b"",
        "master.20240103.idx": b"CIK|Company Name|Form Type|Date Filed|Filename\n",
        "master.idx": b"9|Z|4|d|f9\n",
    }.items():
        (tmp_path / path).parent.mkdir(exist_ok=True)
        (tmp_path / path).write_bytes(content)
    old = [(f"old/{d}", f"2024010{d}", b"7|Old|4|d|f7\n") for d in (1, 2, 3, 4)]
    load.load_index(spark, table, spark.createDataFrame(old, "archive_key string, index_file_date string, content binary"), "2024-01-04 00:00:00")
    assert load.load_idx_files(spark, table, str(tmp_path), "2024-01-05 00:00:00") == {"20240101"}
    rows = scan_raw(spark, table).orderBy("index_file_date", "line_no").collect()
    assert [(r.index_file_date, r.company_name) for r in rows] == [("20240101", "A"), ("20240101", "A2"), ("20240101", "B"), ("20240104", "Old")]
