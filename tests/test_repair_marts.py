"""Repairs of double loads, names with pipes, published marts and lasting views."""

from __future__ import annotations

from filingdesk.functions.text import WHITESPACE
from filingdesk.operators.dedup import build_staging
from filingdesk.operators.parse import recover_piped_names
from filingdesk.plans.load import load_lines
from filingdesk.plans.marts import build_filing_mart
from filingdesk.plans.repair import read_surplus, repair_double_loads
from filingdesk.plans.staging import publish_staging_view
from filingdesk.schema import RAW_SCHEMA
from filingdesk.session import fresh_location, fresh_name
from filingdesk.sources.archive import index_scan
from filingdesk.sources.tables import append_raw, create_raw_table, scan_raw


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def raw_copy(spark, folder):
    name = fresh_name("raw_copy")
    create_raw_table(spark, name, fresh_location(spark, "raw_copy"))
    append_raw(spark.read.schema(RAW_SCHEMA).parquet(f"{folder}/filing_raw.parquet"), name)
    return name


def test_a_repair_sets_surplus_rows_aside_and_a_second_changes_nothing(spark, data_dir):
    table = raw_copy(spark, f"{data_dir}/odd")
    before, location = rows(scan_raw(spark, table)), fresh_location(spark, "surplus")
    assert repair_double_loads(spark, table, location)
    after, surplus = rows(scan_raw(spark, table)), rows(read_surplus(spark, location))
    assert surplus and sorted(after + surplus, key=repr) == before
    assert {r[6] for r in after} == {r[6] for r in before}
    assert repair_double_loads(spark, table, fresh_location(spark, "surplus")) == []
    assert rows(scan_raw(spark, table)) == after


def plain_recovery(line):
    parts = line.split("|")
    trimmed = [x.strip(WHITESPACE) for x in parts]
    k = next((k for k in range(4, len(parts)) if trimmed[k].startswith("edgar/data/")), 0)
    if k < 5 or [x.lower() for x in trimmed[:2]] == ["cik", "company name"]:
        return None
    return trimmed[0], "|".join(parts[1 : k - 2]).strip(WHITESPACE), trimmed[k - 2], trimmed[k - 1], trimmed[k]


def test_names_keep_their_pipes(spark, data_dir):
    lines = [
        "1|A | B  Co|4|20240101|edgar/data/1.txt",
        "2| |x||y | 10-K | 20240102 |\tedgar/data/2.txt|edgar/data/3.txt|z",
        "3|Plain|4|20240101|edgar/data/4.txt|edgar/data/5.txt",
        "edgar/data/6|edgar/data/7|edgar/data/8|edgar/data/9|x|EDGAR/DATA/|edgar/data",
        " CIK |Company NAME|a|b|c|edgar/data/1",
        "5|||||edgar/data/10",
        "short|edgar/data/11",
    ]
    made = spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")
    archived = index_scan(spark.read.parquet(f"{data_dir}/sf0.001/index_archive.parquet"))
    for table, keep in ((made, ["line_no"]), (archived, ["archive_key", "line_no"])):
        found = {tuple(r)[: len(keep)]: tuple(r)[len(keep) :] for r in recover_piped_names(table, keep).collect()}
        expected = {tuple(r[c] for c in keep): plain_recovery(r.line) for r in table.collect()}
        assert found and found == {k: v for k, v in expected.items() if v}
    assert plain_recovery(lines[1]) == ("2", "|x||y", "10-K", "20240102", "edgar/data/2.txt")


def test_a_rebuilt_mart_keeps_its_names_and_one_name_for_each_filer(spark, data_dir):
    staging = build_staging(spark.read.schema(RAW_SCHEMA).parquet(f"{data_dir}/odd/filing_raw.parquet"))
    schema, location = fresh_name("marts"), fresh_location(spark, "marts")
    build_filing_mart(spark, staging.limit(3), schema, location)
    facts = build_filing_mart(spark, staging, schema, location)
    assert rows(spark.table(f"{schema}.filing_facts")) == rows(facts)
    filers = {r.cik: r.filer_name for r in spark.table(f"{schema}.filers").collect()}
    assert len(filers) == spark.table(f"{schema}.filers").count() and None not in filers
    assert {(r.cik, r.filer_name) for r in facts.collect() if r.cik is not None} <= set(filers.items())


def test_a_published_view_shows_later_loads(spark, data_dir):
    table, view = raw_copy(spark, f"{data_dir}/odd"), fresh_name("stg")
    publish_staging_view(spark, table, view, temporary=False)
    lines = spark.createDataFrame([("20240102", 1, "1|New|4|d|a new file")], "index_file_date string, line_no long, line string")
    load_lines(spark, table, lines, "2040-01-01 00:00:00")
    assert rows(spark.table(view)) == rows(build_staging(scan_raw(spark, table)))
    assert spark.table(view).where("filename = 'a new file'").count() == 1
