"""Released files, filers' histories, download plans, merged files and the load of the bulk archive."""

from __future__ import annotations

import glob
import hashlib
import json
import os
import zipfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from filingdesk.operators.dedup import build_staging
from filingdesk.operators.documents import document_download_plan
from filingdesk.operators.histories import filer_histories
from filingdesk.plans import compaction
from filingdesk.plans.compaction import compact_raw_table, raw_table_files
from filingdesk.plans.load import load_bulk_history, load_lines
from filingdesk.plans.release import release_filer_histories, release_index_files
from filingdesk.schema import RAW_SCHEMA
from filingdesk.session import fresh_location, fresh_name
from filingdesk.sources.tables import TABLE_ORDER, append_raw, create_raw_table, scan_raw


def raw(spark, folder):
    return spark.read.schema(RAW_SCHEMA).parquet(f"{folder}/filing_raw.parquet")


def rows(df):
    return Counter(map(tuple, df.collect()))


def filings(spark, *listed):
    """Staging rows made up for a test, from (cik, date_filed, filename, index day)."""
    fields = "cik string, company_name string, form_type string, date_filed string, filename string, index_file_date string"
    return spark.createDataFrame([(c, None, "é|x", d, f, day) for c, d, f, day in listed], fields)


def test_checksums_are_those_of_the_written_files(spark, data_dir):
    location = fresh_location(spark, "release")
    made = filings(spark, ("2", "d", "b", None), ("10", "d", "a", None), ("1", "d", "two\nlines", ""), (None, None, "c", "2024/01"), ("1", "d", None, "x"))
    staged = build_staging(raw(spark, f"{data_dir}/odd")).select(made.columns).union(made)
    listed = release_index_files(spark, staged, location).collect()
    stored = {}
    for path in glob.glob(f"{location}/files/*/*.txt"):
        assert path.split("/")[-2] not in stored
        stored[path.split("/")[-2]] = open(path, "rb").read()
    assert len(stored) == len(listed) > 60
    assert sorted((r.bytes, r.sha256) for r in listed) == sorted((len(x), hashlib.sha256(x).hexdigest()) for x in stored.values())
    assert stored["file=master"] == "10||é|x|d|a\n2||é|x|d|b\n".encode()
    one = stored["file=master.20240214"].split(b"\n")
    assert one[-1] == b"" and one[:-1] == sorted(one[:-1]) and len(one) > 100
    assert release_index_files(spark, made.limit(0), fresh_location(spark, "release")).count() == 0


def test_a_large_history_is_paged_over_several_tasks(spark):
    many = [("007", f"202401{k % 28 + 1:02}", f"f{k:05}", "x") for k in range(5000)]
    odd = [("7", "2024-02-01", "first", "x"), ("7", "20240230", "last", "x"), ("X7", "", "", "x"), (None, None, "z", "x"), ("8", None, None, "x")]
    made = filings(spark, *many, *odd)
    pages = {(r.cik, r.page): r for r in filer_histories(made, 300).collect()}
    assert set(pages) == {(7, k) for k in range(1, 18)} | {(None, 1)}
    listed = [f.filename for k in range(1, 18) for f in pages[7, k].filings]
    newest_first = sorted(many, key=lambda f: (-int(f[1]), f[2]))
    assert listed == ["first", *[f[2] for f in newest_first], "last"]
    assert [len(pages[7, k].filings) for k in range(1, 18)] == [300] * 16 + [202]
    assert [f.filename for f in pages[None, 1].filings] == ["", "z"] and pages[None, 1].pages == 1
    written = release_filer_histories(spark, made, fresh_location(spark, "histories"), 300)
    assert {(r.cik, r.page): r for r in written.collect()} == pages


def test_each_second_but_the_last_is_full(spark):
    made = filings(spark, *[("1", "d", f"edgar/data/{k % 4321}", "x") for k in range(9000)], ("1", "d", "Edgar/data/1", "x"), ("1", "d", None, "x"))
    plan = document_download_plan(made, "http://host", 7).collect()
    assert {r.filename for r in plan} == {f"edgar/data/{k}" for k in range(4321)} and len(plan) == 4321
    assert all(r.url == f"http://host/{r.filename}" for r in plan)
    assert Counter(r.second for r in plan) == Counter(k // 7 for k in range(4321))
    assert document_download_plan(made.limit(0)).count() == 0


def scattered(spark, folder):
    name = fresh_name("scattered")
    create_raw_table(spark, name, fresh_location(spark, "scattered"))
    raw(spark, folder).select(TABLE_ORDER).repartition(5).write.insertInto(name)
    return name


@pytest.mark.parametrize("target", [128 << 20, 10_000])
def test_merged_days_keep_their_rows_and_take_later_loads(spark, data_dir, target):
    table = scattered(spark, f"{data_dir}/odd")
    before = rows(scan_raw(spark, table))
    assert compact_raw_table(spark, table, fresh_location(spark, "compact"), target)
    files = raw_table_files(spark, table).collect()
    assert all(f.files <= 1 + f.bytes // target for f in files) and sum(f.rows for f in files) == before.total()
    assert (max(f.files for f in files) > 1) == (target == 10_000)
    assert rows(scan_raw(spark, table)) == before
    assert compact_raw_table(spark, table, fresh_location(spark, "compact"), target) == set()
    assert sorted(raw_table_files(spark, table).collect()) == sorted(files)
    lines = spark.createDataFrame([("20240214", 1, "1|New|4|d|a new file")], "index_file_date string, line_no long, line string")
    load_lines(spark, table, lines, "2040-01-01 00:00:00")
    append_raw(scan_raw(spark, table).where("index_file_date = '20240102'").checkpoint(), table)
    after = Counter({r: n * (1 + (r[6] == "20240102")) for r, n in before.items() if r[6] != "20240214"})
    assert {r: n for r, n in rows(scan_raw(spark, table)).items() if r[4] != "a new file"} == after
    assert scan_raw(spark, table).where("index_file_date = '20240214'").count() == 1


def test_each_large_day_is_merged_by_a_task_of_its_own(spark, monkeypatch):
    monkeypatch.setattr(compaction, "TASK_BYTES", 0)
    table = fresh_name("many_days")
    create_raw_table(spark, table, fresh_location(spark, "many_days"))
    day = F.concat(F.lit("202401"), F.lpad((F.col("id") % 20).cast("string"), 2, "0"))
    known = {"index_file_date": day, "line_no": F.col("id")}
    made = spark.range(200).select(*[known.get(f.name, F.lit(None).cast(f.dataType)).alias(f.name) for f in RAW_SCHEMA])
    for _ in range(2):
        made.select(TABLE_ORDER).coalesce(1).write.insertInto(table)
    location = fresh_location(spark, "compact")
    assert len(compact_raw_table(spark, table, location)) == 20
    files = glob.glob(f"{location}/0/place=*/*.parquet")
    assert len(files) == len({os.path.basename(f).split("-")[1] for f in files}) == 20


def test_a_merge_that_fails_leaves_the_table_as_it_was(spark, data_dir):
    table = scattered(spark, f"{data_dir}/odd")
    before, location = rows(scan_raw(spark, table)), fresh_location(spark, "compact")
    os.makedirs(f"{location}/0")
    with pytest.raises(Exception, match="already exists"):
        compact_raw_table(spark, table, location)
    assert rows(scan_raw(spark, table)) == before


def test_the_bulk_archive_adds_only_missing_filings(spark, scratch):
    # Filings made up for the test.
    filing = lambda name, company="Çö": {"company_name": company, "form_type": "", "date_filed": "d", "filename": name, "index_file_date": "20240102"}
    documents = [
        {"cik": "1", "filings": [filing("held"), filing("new"), filing("new"), filing("new", "Other")]},
        {"cik": "", "filings": [filing("")]},
        {"cik": "3", "filings": []},
    ]
    for k, packed in enumerate((documents[:2], documents[2:], [])):
        with zipfile.ZipFile(f"{scratch}/{k}.zip", "w") as archive:
            archive.writestr("readme.txt", "no document")
            for n, document in enumerate(packed):
                archive.writestr(f"{n}.json", json.dumps(document))
    table = fresh_name("bulk")
    create_raw_table(spark, table, fresh_location(spark, "bulk"))
    append_raw(spark.createDataFrame([("9", None, None, None, "held", None, "20240103", 4)] * 2, RAW_SCHEMA), table)
    for _ in range(2):
        load_bulk_history(spark, table, scratch, "2024-04-01 06:00:00")
        found = [(r.cik, r.company_name, r.filename, r.line_no, str(r.loaded_at)) for r in scan_raw(spark, table).collect()]
        time = "2024-04-01 06:00:00"
        assert sorted(found, key=repr) == sorted([("9", None, "held", 4, "None")] * 2 + [("1", "Çö", "new", None, time), ("1", "Other", "new", None, time), ("", "Çö", "", None, time)], key=repr)
