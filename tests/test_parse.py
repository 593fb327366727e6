"""The parser against a brute-force Python version of the same rules.

The Python side decodes with ``errors="ignore"``, splits with ``str.splitlines()`` and trims with
``str.strip()``, which are the semantics the Spark expressions reproduce natively.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from filingdesk.functions.text import WHITESPACE, lenient_utf8, split_lines, unicode_trim
from filingdesk.operators import parse
from filingdesk.sources.archive import archive_inventory, day_lines, index_scan

LOAD = dt.datetime(2024, 2, 1, 6, 0, 0)


def py_records(text: str):
    """Brute-force parse of one decoded file: (line_no, five fields) per record."""
    out = []
    for i, line in enumerate(text.splitlines()):
        parts = line.split("|")
        if len(parts) < 5:
            continue
        if parts[0].strip().lower() == "cik" and parts[1].strip().lower() == "company name":
            continue
        out.append((i, *[p.strip() for p in parts[:5]]))
    return out


def test_whitespace_is_python_isspace():
    assert sorted(WHITESPACE) == sorted(c for c in map(chr, range(0x110000)) if c.isspace())


# A made-up index file with the parser's edge cases; bytes such as \xe9 are deliberately invalid UTF-8.
EDGE_FILE = (
    b"Description: daily index\n"
    b"\n"
    b" cik | COMPANY NAME |x|y|z\n"
    b"-----\n"
    b"1|A|10-K|20240131\n"
    b" 2 |\tB\xc2\xa0|8-K|20240131|p/2 \r\n"
    b"3|C|4|20240131|p/3|extra\n"
    b"4|D|E Corp|4|20240131|p/4\n"
    b"||||\n"
    b"5|Caf\xe9|4|20240131|p/5\n"
    b'6|"F|4|20240131|p/6\n'
    b"CIK|Other|4|20240131|p/7\n"
    b"8|G|4|20240131|p/8\x0c9|H|4|20240131|p/9\n"
    b"\xef\xbb\xbfCIK|Company Name|Form Type|Date Filed|Filename\n"
    b"10|J\xe2\x80\xa8K|4|20240131|p/10"
)


def test_edge_file_matches_python(spark):
    archive = spark.createDataFrame([("k/20240131/0.idx", "20240131", EDGE_FILE)], "archive_key string, index_file_date string, content binary")
    got = parse.records(day_lines(archive), keep=["line_no"]).orderBy("line_no").collect()
    want = py_records(EDGE_FILE.decode("utf-8", errors="ignore"))
    assert [tuple(r) for r in got] == want
    companies = [r["company_name"] for r in got]
    assert "Caf" in companies and "" in companies and '"F' in companies
    assert "E Corp" in [r["form_type"] for r in got]
    assert any(r["cik"].startswith("﻿") for r in got)


byte_lines = st.lists(
    st.one_of(
        st.binary(max_size=30),
        st.lists(st.sampled_from([b"1", b"a", b" ", b"\t", b"\xa0", b"\xe9", b"|", b"CIK", b"company name", b"\xe2\x80\xa8", b"\r", b"\n", b"\x0c", b"\xc2\x85", b"\xef\xbb\xbf", b"\xf0\x9f\x98\x80", b"\xef\xbf\xbd", b"\xed\xa0\x80", b"\xc0\x80"]), max_size=12).map(b"".join),
    ),
    max_size=8,
)


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(chunks=byte_lines)
def test_decode_split_trim_match_python(spark, chunks):
    blob = b"\n".join(chunks)
    df = spark.createDataFrame([(blob,)], "content binary")
    row = df.select(lenient_utf8("content").alias("t"), split_lines(lenient_utf8("content")).alias("lines")).collect()[0]
    text = blob.decode("utf-8", errors="ignore")
    assert row["t"] == text
    assert list(row["lines"]) == text.splitlines()
    trimmed = spark.createDataFrame([(x,) for x in text.splitlines()] or [("",)], "s string").select(unicode_trim("s").alias("t")).collect()
    assert [r["t"] for r in trimmed] == [x.strip() for x in (text.splitlines() or [""])]
    archive = spark.createDataFrame([("k", "d", blob)], "archive_key string, index_file_date string, content binary")
    got = [tuple(r) for r in parse.records(day_lines(archive), keep=["line_no"]).orderBy("line_no").collect()]
    assert got == py_records(text)


def test_index_scan_and_inventory_match_python(spark, data_dir):
    archive = spark.read.parquet(f"{data_dir}/odd/index_archive.parquet")
    blobs = {r["archive_key"]: bytes(r["content"]) for r in archive.collect()}
    scanned = index_scan(archive).collect()
    by_key: dict[str, list] = {}
    for r in scanned:
        by_key.setdefault(r["archive_key"], []).append((r["line_no"], r["line"]))
    for key, blob in blobs.items():
        lines = blob.decode("utf-8", errors="ignore").splitlines()
        assert sorted(by_key.get(key, [])) == list(enumerate(lines))
    for r in archive_inventory(archive).collect():
        blob = blobs[r["archive_key"]]
        lines = blob.decode("utf-8", errors="ignore").splitlines()
        recs = py_records(blob.decode("utf-8", errors="ignore"))
        heads = [x for x in lines if len(x.split("|")) >= 5 and x.split("|")[0].strip().lower() == "cik" and x.split("|")[1].strip().lower() == "company name"]
        try:
            blob.decode("utf-8")
            valid = True
        except UnicodeDecodeError:
            valid = False
        assert (r["bytes"], r["valid_utf8"], r["lines"], r["records"], r["headers"], r["has_bom"]) == (
            len(blob), valid, len(lines), len(recs), len(heads), blob.startswith(b"\xef\xbb\xbf")
        )
        assert r["rejects"] == len(lines) - len(recs) - len(heads)


def test_day_numbering_runs_across_segments(spark):
    archive = spark.createDataFrame(
        [("d/1/b.idx", "20240102", b"2|B|4|d|f2\n3|C|4|d|f3\n"), ("d/1/a.idx", "20240102", b"1|A|4|d|f1"), ("d/2/a.idx", "20240103", b"x\n4|D|4|d|f4")],
        "archive_key string, index_file_date string, content binary",
    )
    got = sorted((r["index_file_date"], r["line_no"], r["cik"]) for r in parse.records(day_lines(archive)).collect())
    assert got == [("20240102", 0, "1"), ("20240102", 1, "2"), ("20240102", 2, "3"), ("20240103", 1, "4")]


def test_reject_reasons(spark):
    lines = spark.createDataFrame(
        [(i, x) for i, x in enumerate(["", "no pipes", "a|b", "a|b|c|d", " CIK |Company Name|x|y|z", "||||", "CIK|Other|a|b|c"])],
        "line_no long, line string",
    )
    got = {r["line_no"]: r["reason"] for r in parse.parse_rejects(lines).collect()}
    assert got == {0: "no_pipe", 1: "no_pipe", 2: "short", 3: "short", 4: "header"}


def test_parser_plan_stays_in_the_jvm(spark):
    lines = spark.createDataFrame([(0, "1|A|4|d|f")], "line_no long, line string").withColumn("index_file_date", F.lit("20240102"))
    plan = parse.parse_lines(lines, LOAD)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def py_day_records(objects):
    """Brute-force parse of archived objects: per day, objects in key order, lines numbered
    across the day's objects; returns (day, line_no, cik, company, form, date, filename)."""
    out = []
    by_day: dict[str, list] = {}
    for key, day, blob in objects:
        by_day.setdefault(day, []).append((key, blob))
    for day, objs in by_day.items():
        offset = 0
        for _, blob in sorted(objs):
            text = blob.decode("utf-8", errors="ignore")
            out += [(day, offset + i, *fields) for i, *fields in py_records(text)]
            offset += len(text.splitlines())
    return sorted(out, key=repr)


def test_archive_records_match_python(spark, data_dir):
    from filingdesk.plans.load import archive_records

    archive = spark.read.parquet(f"{data_dir}/odd/index_archive.parquet")
    objects = [(r["archive_key"], r["index_file_date"], bytes(r["content"])) for r in archive.collect()]
    got = archive_records(archive, LOAD).select("index_file_date", "line_no", "cik", "company_name", "form_type", "date_filed", "filename")
    assert sorted(map(tuple, got.collect()), key=repr) == py_day_records(objects)


def test_reload_diff_matches_python(spark, data_dir):
    from filingdesk.plans.load import reload_diff

    archive = spark.read.parquet(f"{data_dir}/sf0.001/index_archive.parquet")
    raw = spark.read.parquet(f"{data_dir}/sf0.001/filing_raw.parquet")
    objects = [(r["archive_key"], r["index_file_date"], bytes(r["content"])) for r in archive.collect()]
    days = {d for _, d, _ in objects}
    new: dict[tuple, set] = {}
    for day, _, cik, name, form, filed, filename in py_day_records(objects):
        new.setdefault((day, filename), set()).add((cik, name, form, filed))
    old: dict[tuple, set] = {}
    for r in raw.collect():
        if r["index_file_date"] in days and r["filename"] is not None:
            old.setdefault((r["index_file_date"], r["filename"]), set()).add((r["cik"], r["company_name"], r["form_type"], r["date_filed"]))
    want = {}
    for key in set(new) | set(old):
        if key not in old:
            want[key] = "added"
        elif key not in new:
            want[key] = "removed"
        else:
            want[key] = "same" if new[key] == old[key] else "changed"
    got = {(r["index_file_date"], r["filename"]): r["change"] for r in reload_diff(raw, archive).collect()}
    assert got == want


def test_archive_records_without_broadcast(spark, data_dir):
    """The same rows when the per-object offsets are joined by a shuffle, as on large archives."""
    from filingdesk.plans.load import archive_records

    archive = spark.read.parquet(f"{data_dir}/odd/index_archive.parquet")
    objects = [(r["archive_key"], r["index_file_date"], bytes(r["content"])) for r in archive.collect()]
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = archive_records(archive.repartition(3), LOAD).select(
            "index_file_date", "line_no", "cik", "company_name", "form_type", "date_filed", "filename"
        )
        plan = got._jdf.queryExecution().executedPlan().toString()
        rows = sorted(map(tuple, got.collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "BroadcastHashJoin" not in plan
    assert rows == py_day_records(objects)


def test_index_files_read_from_storage(spark, tmp_path):
    from filingdesk.sources.archive import read_index_files

    folder = tmp_path / "daily-index" / "2024" / "QTR1"
    folder.mkdir(parents=True)
    (folder / "master.20240131.idx").write_bytes(EDGE_FILE)
    (folder / "master.20240201.idx").write_bytes(b"\xef\xbb\xbfDaily index\r\n1|A|4|20240201|f/1\r\n")
    (folder / "notes.txt").write_bytes(b"1|A|4|x|ignored")
    files = read_index_files(spark, str(tmp_path / "daily-index"))
    assert sorted(r["index_file_date"] for r in files.collect()) == ["20240131", "20240201"]
    got = sorted(map(tuple, parse.records(day_lines(files), keep=["index_file_date", "line_no"]).collect()), key=repr)
    want = sorted(
        [("20240131", *r) for r in py_records(EDGE_FILE.decode("utf-8", "ignore"))] + [("20240201", 1, "1", "A", "4", "20240201", "f/1")],
        key=repr,
    )
    assert got == want


def test_load_index_job_output(spark, data_dir):
    """The whole loaded table: raw rows of other days unchanged, archived days re-parsed."""
    import datetime as dt

    from filingdesk import catalog
    from tests.oracle import duck, rows_of_sql

    folder = f"{data_dir}/odd"
    archive = spark.read.parquet(f"{folder}/index_archive.parquet")
    objects = [(r["archive_key"], r["index_file_date"], bytes(r["content"])) for r in archive.collect()]
    days = sorted({d for _, d, _ in objects})
    loaded_at = dt.datetime.fromisoformat(catalog.LOAD_TIME)
    kept = rows_of_sql(
        duck(folder),
        "SELECT cik, company_name, form_type, date_filed, filename, loaded_at, index_file_date, line_no FROM filing_raw "
        f"WHERE index_file_date NOT IN ({', '.join(repr(d) for d in days)})",
    )
    new = [(c, n, f, d, fn, loaded_at, day, no) for day, no, c, n, f, d, fn in py_day_records(objects)]
    got = catalog.load_index(spark, folder)
    assert got.schema["index_file_date"].dataType.simpleString() == "string"
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(kept + new, key=repr)


def test_backfill_job_statuses_match_python(spark, data_dir):
    import datetime as dt

    from filingdesk import catalog

    folder = f"{data_dir}/odd"
    archive = spark.read.parquet(f"{folder}/index_archive.parquet")
    objects = [(r["archive_key"], r["index_file_date"], bytes(r["content"])) for r in archive.collect()]
    counts: dict[str, int] = {}
    for day, *_ in py_day_records(objects):
        counts[day] = counts.get(day, 0) + 1
    first = dt.date.fromisoformat(f"{catalog.BACKFILL_FIRST[:4]}-{catalog.BACKFILL_FIRST[4:6]}-{catalog.BACKFILL_FIRST[6:]}")
    last = dt.date.fromisoformat(f"{catalog.BACKFILL_LAST[:4]}-{catalog.BACKFILL_LAST[4:6]}-{catalog.BACKFILL_LAST[6:]}")
    archived = {d for _, d, _ in objects}
    want = {}
    day = first
    while day <= last:
        key = day.strftime("%Y%m%d")
        n = counts.get(key, 0)
        want[key] = ("missing", 0) if key not in archived else (("loaded", n) if n else ("emptied", 0))
        day += dt.timedelta(days=1)
    got = {r["index_file_date"]: (r["status"], r["rows"]) for r in catalog.backfill_load_range(spark, folder).collect()}
    assert got == want
