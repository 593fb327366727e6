"""Archive writes, the manifest and the fetcher with fake transports."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from filingdesk.sources import fetch
from filingdesk.sources.archive import archive_presence, archive_write, read_archive
from filingdesk.sources.manifest import index_manifest
from filingdesk.session import fresh_location

FAKE_IDX = b"CIK|Company Name|Form Type|Date Filed|Filename\n1|A|10-K|20240131|f1\n"


def objects(spark, rows):
    return spark.createDataFrame(rows, "archive_key string, index_file_date string, content binary")


def test_archive_rewrite_replaces_only_its_key(spark):
    location = fresh_location(spark, "archive_test")
    archive_write(spark, objects(spark, [("k/a", "20240131", b"one"), ("k/b", "20240131", b""), ("k/c", "20240201", b"three")]), location, "2024-02-01 00:00:00")
    archive_write(spark, objects(spark, [("k/a", "20240131", b"ONE")]), location, "2024-02-02 00:00:00")
    got = {r["archive_key"]: bytes(r["content"]) for r in read_archive(spark, location).collect()}
    assert got == {"k/a": b"ONE", "k/b": b"", "k/c": b"three"}


def test_presence(spark):
    days = spark.createDataFrame([("20240131",), ("20240201",)], "index_file_date string")
    arch = objects(spark, [("k/a", "20240131", b"")])
    got = {r["index_file_date"]: (r["archived"], r["objects"]) for r in archive_presence(days, arch).collect()}
    assert got == {"20240131": (True, 1), "20240201": (False, 0)}


def test_manifest(spark):
    requests = spark.createDataFrame(
        [("20240131", None), ("202401", None), ("20241301", None), ("20240330", "20240402"), ("20240231", None), (None, None), ("20240105", "20240101")],
        "run_date string, end_date string",
    )
    got = {r["index_file_date"]: (r["url"], r["archive_key"], r["error"]) for r in index_manifest(requests).collect()}
    assert got["20240131"] == (
        "https://www.sec.gov/Archives/edgar/daily-index/2024/QTR1/master.20240131.idx",
        "edgar/raw/master_index/20240131.idx",
        None,
    )
    assert got["202401"][2] == "invalid date" and got["20241301"][2] == "invalid date"
    assert got["20240402"][0].endswith("/2024/QTR2/master.20240402.idx")
    assert {"20240330", "20240331", "20240401", "20240402"} <= set(got)
    assert got["20240231"][2] is None
    assert "20240101" not in got and "20240105" in got


class Recorder:
    """A fake transport that fails a given number of times, then returns the payload."""

    def __init__(self, failures, payload=FAKE_IDX):
        self.failures, self.payload, self.calls = failures, payload, []

    def __call__(self, url, headers, timeout):
        self.calls.append((url, dict(headers), timeout))
        if len(self.calls) <= self.failures:
            raise ConnectionError("made-up HTTP 500")
        return self.payload


def test_fetch_one_policy():
    ok = Recorder(0)
    sleeps = []
    content, attempts, error, _ = fetch.fetch_one("https://x/2024/QTR1/master.20240131.idx", ok, {"User-Agent": "ua"}, sleep=sleeps.append)
    assert (content, attempts, error) == (FAKE_IDX, 1, None)
    assert ok.calls[0][1]["User-Agent"] == "ua" and ok.calls[0][2] == 30.0
    assert sleeps == [0.2]
    flaky, sleeps = Recorder(2), []
    content, attempts, error, _ = fetch.fetch_one("u", flaky, {}, sleep=sleeps.append)
    assert (content, attempts) == (FAKE_IDX, 3) and sleeps == [0.5, 1.0, 0.2]
    down, sleeps = Recorder(99), []
    content, attempts, error, waited = fetch.fetch_one("u", down, {}, sleep=sleeps.append)
    assert content is None and attempts == 5 and "5 attempts" in error
    assert sleeps == [0.5, 1.0, 2.0, 4.0, 5.0] and waited == 12.5 and len(down.calls) == 5


def test_fetch_manifest_returns_errors_as_rows(spark, tmp_path):
    root = tmp_path / "site"
    (root / "2024" / "QTR1").mkdir(parents=True)
    (root / "2024" / "QTR1" / "master.20240131.idx").write_bytes(FAKE_IDX)
    requests = spark.createDataFrame([("20240131", None), ("20240201", None), ("2024013", None)], "run_date string, end_date string")
    rows = fetch.fetch_manifest(index_manifest(requests), fetch.MirrorTransport(str(root)), sleep=lambda s: None).collect()
    got = {r["index_file_date"]: (r["content"], r["attempts"], r["error"] is None) for r in rows}
    assert got == {"20240131": (bytearray(FAKE_IDX), 1, True), "20240201": (None, 5, False)}


def test_failed_archive_write_raises_and_keeps_objects(spark):
    location = fresh_location(spark, "archive_fail")
    archive_write(spark, objects(spark, [("k/a", "20240131", b"one")]), location, "2024-02-01 00:00:00")
    # The payload's bytes fail while being computed, as a broken fetch would.
    broken = objects(spark, [("k/a", "20240131", b"two")]).withColumn("content", F.raise_error(F.lit("made-up failure")).cast("binary"))
    with pytest.raises(Exception):
        archive_write(spark, broken, location, "2024-02-02 00:00:00")
    assert [bytes(r["content"]) for r in read_archive(spark, location).collect()] == [b"one"]


def py_manifest(requests):
    """Brute-force manifest: valid = 8 characters with month 01-12 in characters 5-6; a range
    expands when both ends are valid real dates in order; otherwise its first day stands alone."""
    import datetime as dt

    def valid(d):
        return d is not None and len(d) == 8 and d[4:6].isascii() and d[4:6].isdigit() and 1 <= int(d[4:6]) <= 12

    def real(d):
        try:
            return dt.datetime.strptime(d, "%Y%m%d").date() if d and d.isascii() and d.isdigit() and len(d) == 8 else None
        except ValueError:
            return None

    days = set()
    for start, end in requests:
        lo, hi = real(start), real(end)
        if end is not None and valid(start) and valid(end) and lo and hi and hi >= lo:
            days |= {(lo + dt.timedelta(days=i)).strftime("%Y%m%d") for i in range((hi - lo).days + 1)}
        elif start is not None:
            days.add(start)
    out = {}
    for d in days:
        if valid(d):
            q = (int(d[4:6]) - 1) // 3 + 1
            out[d] = (f"https://www.sec.gov/Archives/edgar/daily-index/{d[:4]}/QTR{q}/master.{d}.idx", f"edgar/raw/master_index/{d}.idx", None)
        else:
            out[d] = (None, None, "invalid date")
    return out


day_text = st.one_of(
    st.none(),
    st.builds(lambda y, m, d: f"{y:04d}{m:02d}{d:02d}", st.integers(2023, 2024), st.integers(0, 14), st.integers(0, 32)),
    st.sampled_from(["202401", "2024-01-31", " 20240131", "2024013", "abcd0115", "20240229", "20230229"]),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(requests=st.lists(st.tuples(day_text, st.one_of(st.none(), day_text)), max_size=6))
def test_manifest_matches_python(spark, requests):
    df = spark.createDataFrame(requests, "run_date string, end_date string")
    got = {r["index_file_date"]: (r["url"], r["archive_key"], r["error"]) for r in index_manifest(df).collect()}
    assert got == py_manifest(requests)
