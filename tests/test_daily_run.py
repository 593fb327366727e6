"""The daily run end to end against a mirror folder, and fetch retry rounds."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from filingdesk import catalog
from filingdesk.plans import daily_run
from filingdesk.session import fresh_location, fresh_name
from filingdesk.sources.archive import read_archive
from filingdesk.schema import DOWNLOADS_SCHEMA
from filingdesk.sources.fetch import MirrorTransport, fetch_manifest, with_logged_answers
from filingdesk.sources.manifest import index_manifest
from filingdesk.sources.tables import create_raw_table, scan_raw

HEADER = "CIK|Company Name|Form Type|Date Filed|Filename\n"


def clean_day(day: str, n: int) -> bytes:
    """A made-up daily index that passes every rule."""
    lines = [f"{100 + i}|Filer {i}|{'4' if i % 3 else '10-K'}|{day}|edgar/data/{100 + i}/{day}-{i}.txt" for i in range(n)]
    return ("Description: made-up daily index\n\n" + HEADER + "-" * 20 + "\n" + "\n".join(lines) + "\n").encode()


@pytest.fixture
def mirror(tmp_path):
    folder = tmp_path / "site" / "2024" / "QTR1"
    folder.mkdir(parents=True)
    for day in ("20240102", "20240103"):
        (folder / f"master.{day}.idx").write_bytes(clean_day(day, 120))
    return str(tmp_path / "site")


def no_wait(seconds: float) -> None:
    return None


def new_table(spark):
    name = fresh_name("daily_raw")
    create_raw_table(spark, name, fresh_location(spark, "daily_raw"))
    return name


def test_clean_days_pass_every_gate(spark, mirror):
    table = new_table(spark)
    log = daily_run.daily_index_run(
        spark, ["20240102", "20240103"], fresh_location(spark, "archive"), table, fresh_name("stg"),
        MirrorTransport(mirror), "2024-01-04 06:00:00", "2024-01-05 00:00:00", sleep=no_wait,
    ).collect()
    assert [(r["name"], r["status"]) for r in log] == [
        ("manifest", "pass"), ("fetch", "pass"), ("load", "pass"), ("verify", "pass"),
        ("staging", "pass"), ("checks", "pass"), ("report", "pass"),
    ]
    assert log[-1]["detail"].startswith("4=160, 10-K=80")
    assert scan_raw(spark, table).count() == 240


def test_a_rerun_loads_a_corrected_file(spark, mirror):
    table, archive = new_table(spark), fresh_location(spark, "archive")
    for rows in (120, 130):
        with open(f"{mirror}/2024/QTR1/master.20240102.idx", "wb") as file:
            file.write(clean_day("20240102", rows))
        daily_run.daily_index_run(
            spark, ["20240102"], archive, table, fresh_name("stg"),
            MirrorTransport(mirror), "2024-01-04 06:00:00", "2024-01-05 00:00:00", sleep=no_wait,
        ).collect()
        assert scan_raw(spark, table).count() == rows


def test_failed_download_stops_after_archiving_the_rest(spark, mirror):
    table = new_table(spark)
    archive = fresh_location(spark, "archive")
    log = daily_run.daily_index_run(
        spark, ["20240102", "20240104"], archive, table, fresh_name("stg"), MirrorTransport(mirror), sleep=no_wait
    ).collect()
    assert [r["status"] for r in log] == ["pass", "fail", "skipped", "skipped", "skipped", "skipped", "skipped"]
    assert "20240104" in log[1]["detail"]
    assert [r["index_file_date"] for r in read_archive(spark, archive).collect()] == ["20240102"]
    assert scan_raw(spark, table).count() == 0


def test_invalid_day_raises_before_any_download(spark):
    calls = []

    def transport(url, headers, timeout):
        calls.append(url)
        return b""

    with pytest.raises(ValueError):
        daily_run.daily_index_run(spark, ["20241301"], fresh_location(spark, "a"), new_table(spark), fresh_name("stg"), transport, sleep=no_wait)
    assert calls == []


def test_retry_rounds_recover_a_flaky_day(spark, mirror, tmp_path):
    inner = MirrorTransport(mirror)
    counts = tmp_path / "calls"
    counts.mkdir()

    def flaky(url, headers, timeout):
        marker = counts / url.rsplit("/", 1)[-1]
        with open(marker, "a") as f:
            f.write(".")
        if url.endswith("20240103.idx") and marker.stat().st_size <= 5:
            raise ConnectionError("made-up transient failure")
        return inner(url, headers, timeout)

    requests = spark.createDataFrame([("20240102", "20240103")], "run_date string, end_date string")
    archive = fresh_location(spark, "archive")
    got = {r["index_file_date"]: (r["archived"], r["rounds"], r["attempts"]) for r in daily_run.fetch_retry_rounds(
        spark, index_manifest(requests), archive, flaky, rounds=3, round_pause_s=0, sleep=no_wait
    ).collect()}
    assert got == {"20240102": (True, 1, 1), "20240103": (True, 2, 6)}
    assert sorted(r["index_file_date"] for r in read_archive(spark, archive).where(F.length("content") > 0).collect()) == ["20240102", "20240103"]


def download_log(spark, answers):
    """A made-up log: (key, day, [(status, content), ...]), an attempt each minute."""
    attempts = [(key, day, *a) for key, day, given in answers for a in given]
    start = dt.datetime(2024, 1, 4)
    rows = [(k, key, day, start + dt.timedelta(minutes=k), status, content) for k, (key, day, status, content) in enumerate(attempts)]
    return spark.createDataFrame(rows[::-1], DOWNLOADS_SCHEMA)


def requested(spark, first, last):
    return index_manifest(spark.createDataFrame([(first, last)], "run_date string, end_date string"))


def test_logged_answers_are_asked_for_like_a_website(spark):
    log = download_log(spark, [
        ("a/20240102/1.idx", "20240102", [(503, b"busy"), (None, None), (200, b"one"), (200, b"corrected")]),
        ("a/20240102/2.idx", "20240102", [(200, b"")]),
        ("a/20240103/3.idx", "20240103", [(503, None)] * 5 + [(200, b"too late")]),
        ("a/20240109/4.idx", "20240109", [(200, b"not requested")]),
    ])
    rows = fetch_manifest(with_logged_answers(requested(spark, "20240102", "20240104"), log)).collect()
    found = {r.archive_key: (r.content, r.attempts, round(r.waited_s, 1), r.error is None) for r in rows}
    assert len(rows) == 4 and found == {
        "a/20240102/1.idx": (b"one", 3, 1.7, True),
        "a/20240102/2.idx": (b"", 1, 0.2, True),
        "a/20240103/3.idx": (None, 5, 12.5, False),
        "edgar/raw/master_index/20240104.idx": (None, 5, 12.5, False),
    }
    assert {r.url.split("/QTR1/")[1] for r in rows} == {"20240102/1.idx", "20240102/2.idx", "20240103/3.idx", "master.20240104.idx"}
    assert fetch_manifest(with_logged_answers(requested(spark, "20240102", None).limit(0), log)).count() == 0


def test_a_day_is_archived_once_all_its_objects_are(spark):
    log = download_log(spark, [
        ("a/1.idx", "20240102", [(200, b"first"), (200, b"never asked for")]),
        ("a/2.idx", "20240102", [(503, b""), (None, None), (200, b"second")]),
        ("a/3.idx", "20240103", [(200, b"third")]),
        ("a/4.idx", "20240103", [(404, b"")]),
    ])
    archive = fresh_location(spark, "archive")
    manifest = with_logged_answers(requested(spark, "20240102", "20240103"), log)
    rows = daily_run.fetch_retry_rounds(spark, manifest, archive, rounds=3, round_pause_s=0, attempts=1).collect()
    assert {tuple(r)[:4] for r in rows} == {("20240102", True, 3, 4), ("20240103", False, 3, 4)}
    assert {r.index_file_date for r in rows if r.last_error} == {"20240103"}
    assert {bytes(r.content) for r in read_archive(spark, archive).collect()} == {b"first", b"second", b"third"}
    # Days that are held under other keys aren't fetched again.
    again = daily_run.fetch_retry_rounds(spark, requested(spark, "20240102", "20240103"), archive, rounds=1).collect()
    assert {tuple(r)[:3] for r in again} == {("20240102", True, 0), ("20240103", True, 0)}


def test_the_daily_run_takes_a_log_of_downloads(spark):
    log = download_log(spark, [(f"a/{day}.idx", day, [(503, b""), (200, clean_day(day, 120))]) for day in ("20240102", "20240103")])
    table = new_table(spark)
    steps = daily_run.daily_index_run(
        spark, ["20240102", "20240103"], fresh_location(spark, "archive"), table, fresh_name("stg"),
        loaded_at="2024-01-04 06:00:00", now="2024-01-05 00:00:00", downloads=log,
    ).collect()
    assert [r.status for r in steps] == ["pass"] * 7 and scan_raw(spark, table).count() == 240


@pytest.mark.parametrize("part", ["sf0.001", "odd"])
def test_requested_days_bring_the_first_good_download(spark, data_dir, part):
    attempts = {}
    for r in spark.read.parquet(f"{data_dir}/{part}/index_downloads.parquet").collect():
        attempts.setdefault((r.index_file_date, r.archive_key), []).append((r.fetched_at, r.download_id, r.status, r.content))
    wanted = {r[0] for r in catalog.index_manifest(spark, f"{data_dir}/{part}").where("error IS NULL").select("index_file_date").collect()}
    expected = {}
    for (day, key), tried in attempts.items():
        if day in wanted:
            good = [k for k, (_, _, status, content) in enumerate(sorted(tried, key=lambda a: a[:2])[:5]) if status and status < 400 and content is not None]
            body = sorted(tried, key=lambda a: a[:2])[good[0]][3] if good else None
            expected[key] = (hashlib.sha256(body).hexdigest(), good[0] + 1) if good else (None, 5)
    rows = catalog.fetch_manifest(spark, f"{data_dir}/{part}").collect()
    logged = {day for day, _ in attempts}
    assert {r.archive_key: (r.sha256, r.attempts) for r in rows if r.index_file_date in logged} == expected
    assert {r.index_file_date for r in rows} == wanted and all(r.error for r in rows if r.index_file_date not in logged)
