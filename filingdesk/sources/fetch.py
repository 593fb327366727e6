"""Download daily index files: a manifest of URLs in, a table of payloads or errors out.

Requests run inside ``mapInPandas`` tasks, a few partitions wide, so the request rate stays
within the upstream limit (a pause after each success caps each partition at five requests a
second).  Each row is tried up to five times with capped exponential backoff; a row that still
fails comes back with its error instead of failing the job, so the successes can be archived.

The transport is injected: ``transport(url, headers, timeout) -> bytes`` raises on any failure.
``http_transport`` uses the standard library; ``MirrorTransport`` serves files from a folder laid
out like the website, for air-gapped runs and tests.  A log of earlier downloads can answer too, see
``with_logged_answers``: so a day is fetched again as it went then, or under another retry policy.  Because a lazy plan would repeat the
requests on every action or task retry, callers checkpoint the result once and read only that.
"""

from __future__ import annotations

import os
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filingdesk.sources.manifest import BASE_URL

# Upstream policy: identify the client, time out, retry, back off, and pause after a success.
USER_AGENT = "filingdesk/0.1 (contact: data-team@example.com)"
TIMEOUT_S = 30.0
ATTEMPTS = 5
PAUSE_AFTER_SUCCESS_S = 0.2
BACKOFF_BASE_S = 0.5
BACKOFF_CAP_S = 5.0
# Partitions fetching at once: two keep the total rate near the upstream limit of ten a second.
FETCH_PARTITIONS = 2

FETCH_SCHEMA = (
    "index_file_date string, url string, archive_key string, content binary, attempts int, error string, waited_s double"
)
FETCH_COLUMNS = [column.split()[0] for column in FETCH_SCHEMA.split(", ")]

Transport = Callable[[str, dict, float], bytes]


def backoff_s(attempt: int) -> float:
    """Sleep after failed attempt ``attempt`` (from 0): 0.5, 1, 2, 4, then 5 seconds."""
    return min(BACKOFF_CAP_S, BACKOFF_BASE_S * (2**attempt))


def http_transport(url: str, headers: dict, timeout: float) -> bytes:
    """GET ``url``; any HTTP error status or network failure raises."""
    request = urllib.request.Request(url, headers=headers)
    with urllib.request.urlopen(request, timeout=timeout) as response:
        return response.read()


class MirrorTransport:
    """Serve URLs under ``base_url`` from files under ``root`` with the same relative paths."""

    def __init__(self, root: str, base_url: str = BASE_URL):
        self.root = root.rstrip("/")
        self.base_url = base_url.rstrip("/")

    def __call__(self, url: str, headers: dict, timeout: float) -> bytes:
        if not url.startswith(self.base_url + "/"):
            raise ValueError(f"not under the mirrored site: {url}")
        path = os.path.join(self.root, url[len(self.base_url) + 1 :])
        with open(path, "rb") as f:
            return f.read()


class LoggedAnswers:
    """Answer one object's requests by its logged answers (status, content) in turn, then by none."""

    def __init__(self, answers: Iterable | None):
        self.left = iter(() if answers is None else answers)

    def __call__(self, url: str, headers: dict, timeout: float) -> bytes:
        answer = next(self.left, None)
        if answer is None or answer["status"] is None:
            raise TimeoutError("no answer")
        if answer["status"] >= 400 or answer["content"] is None:
            raise urllib.error.HTTPError(url, answer["status"], "as logged", None, None)
        return answer["content"]


def with_logged_answers(manifest: DataFrame, downloads: DataFrame, most: int = ATTEMPTS) -> DataFrame:
    """The manifest with a column ``answers``, from which ``fetch_manifest`` then takes every answer.

    ``downloads`` has a row for every earlier attempt (download_id, archive_key, index_file_date, fetched_at,
    status, content).  A day that was published as several objects gets a row for each.  ``most`` is the
    number of requests that will be made for an object; later answers are never asked for.  Days without
    logged attempts get no answers, so that fetching them fails.
    """
    turn = F.row_number().over(Window.partitionBy("archive_key").orderBy("fetched_at", "download_id"))
    asked = downloads.withColumn("turn", turn).where(F.col("turn") <= most)
    answers = F.array_sort(F.collect_list(F.struct("turn", "status", "content")))
    objects = asked.groupBy(F.col("archive_key").alias("object")).agg(F.max("index_file_date").alias("index_file_date"), answers.alias("answers"))
    site = F.regexp_replace("url", "[^/]*$", "")
    return manifest.join(objects, "index_file_date", "left").select(
        "index_file_date",
        F.when(F.col("object").isNull(), F.col("url")).otherwise(F.concat(site, F.substring_index("object", "/", -2))).alias("url"),
        F.coalesce("object", "archive_key").alias("archive_key"),
        "error",
        "answers",
    )


def fetch_one(
    url: str,
    transport: Transport,
    headers: dict,
    timeout: float = TIMEOUT_S,
    attempts: int = ATTEMPTS,
    sleep: Callable[[float], None] = time.sleep,
) -> tuple[bytes | None, int, str | None, float]:
    """Try one URL: returns (content, attempts used, last error, seconds slept)."""
    waited = 0.0
    error = None
    for attempt in range(attempts):
        try:
            content = transport(url, headers, timeout)
        except Exception as exc:
            error = f"{type(exc).__name__}: {exc}"
            pause = backoff_s(attempt)
            sleep(pause)
            waited += pause
            continue
        sleep(PAUSE_AFTER_SUCCESS_S)
        return bytes(content), attempt + 1, None, waited + PAUSE_AFTER_SUCCESS_S
    return None, attempts, f"failed after {attempts} attempts: {error}", waited


def fetch_manifest(
    manifest: DataFrame,
    transport: Transport = http_transport,
    user_agent: str = USER_AGENT,
    partitions: int = FETCH_PARTITIONS,
    attempts: int = ATTEMPTS,
    timeout: float = TIMEOUT_S,
    sleep: Callable[[float], None] = time.sleep,
) -> DataFrame:
    """Fetch every manifest row with a URL; one output row per input row, payload or error.

    Rows are returned one by one, so that a task holds one new payload at a time.  If the manifest has
    logged answers, no request is sent and no pause is waited for, though ``waited_s`` still counts them.
    """
    headers = {"User-Agent": user_agent}
    replayed = "answers" in manifest.columns

    def fetch_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                if replayed:
                    found = fetch_one(row.url, LoggedAnswers(row.answers), headers, timeout, attempts, lambda _: None)
                else:
                    found = fetch_one(row.url, transport, headers, timeout, attempts, sleep)
                yield pd.DataFrame([(row.index_file_date, row.url, row.archive_key, *found)], columns=FETCH_COLUMNS).astype({"attempts": "int32"})

    rows = manifest.where(F.col("url").isNotNull()).select("index_file_date", "url", "archive_key", *(["answers"] if replayed else []))
    return rows.repartition(partitions).mapInPandas(fetch_batches, FETCH_SCHEMA)
