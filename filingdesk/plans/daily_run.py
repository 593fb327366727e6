"""Fetching into the archive, retry rounds, and the daily run from download to report.

The daily run chains: manifest, fetch and archive, load, post-load verification, staging view,
rule checks and the form type report.  Each step is a distributed job; the driver only sees the
small reports it needs to decide whether to go on.  The run stops at the first failed gate and
keeps what earlier steps wrote, so running the same days again resumes the work.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingdesk.functions.clock import as_naive_utc, utc_now
from filingdesk.operators import aggregates as A
from filingdesk.operators import checks as C
from filingdesk.plans import gates
from filingdesk.plans.load import MissingIndex, load_index
from filingdesk.plans.staging import publish_staging_view
from filingdesk.sources.archive import archive_write, read_archive
from filingdesk.sources.fetch import ATTEMPTS, Transport, fetch_manifest, http_transport, with_logged_answers
from filingdesk.sources.manifest import index_manifest
from filingdesk.sources.tables import scan_raw

FETCH_REPORT = "index_file_date string, archive_key string, attempts int, error string, bytes long, waited_s double"


def not_archived(manifest: DataFrame, archive: DataFrame) -> DataFrame:
    """The manifest's objects that the archive lacks.  Days that it holds under other keys aren't missing."""
    held = archive.select("archive_key", "index_file_date")
    elsewhere = held.join(manifest, "archive_key", "left_anti").select("index_file_date").distinct()
    return manifest.join(held, "archive_key", "left_anti").join(elsewhere, "index_file_date", "left_anti")


def fetch_to_archive(
    spark: SparkSession,
    manifest: DataFrame,
    archive_location: str,
    transport: Transport = http_transport,
    fetched_at: dt.datetime | str | None = None,
    skip_archived: bool = True,
    sleep: Callable[[float], None] = time.sleep,
    attempts: int = ATTEMPTS,
) -> DataFrame:
    """Download the valid manifest rows (those not yet archived, by default) and archive every
    success, one object per row.  Returns one report row per object tried, failures included.

    The fetch result is checkpointed once, so no later action repeats a request.
    """
    todo = manifest.where(F.col("error").isNull())
    if skip_archived:
        todo = not_archived(todo, read_archive(spark, archive_location))
    fetched = fetch_manifest(todo, transport, sleep=sleep, attempts=attempts).checkpoint(eager=True)
    stamp = as_naive_utc(fetched_at) if fetched_at is not None else utc_now()
    ok = fetched.where(F.col("error").isNull()).select("archive_key", "index_file_date", "content")
    if ok.limit(1).count():
        archive_write(spark, ok, archive_location, stamp)
    return fetched.select(
        "index_file_date", "archive_key", "attempts", "error", F.length("content").cast("long").alias("bytes"), "waited_s"
    )


def fetch_retry_rounds(
    spark: SparkSession,
    manifest: DataFrame,
    archive_location: str,
    transport: Transport = http_transport,
    rounds: int = 3,
    round_pause_s: float = 60.0,
    sleep: Callable[[float], None] = time.sleep,
    fetched_at: dt.datetime | str | None = None,
    attempts: int = ATTEMPTS,
) -> DataFrame:
    """Fetch rounds over the objects still missing from the archive until all are archived or the
    rounds are spent.  One row per valid day: archived (all its objects are) or not, rounds tried,
    attempts made and the last round's error."""
    valid = manifest.where(F.col("error").isNull())
    reports: list[DataFrame] = []
    for round_no in range(1, rounds + 1):
        report = fetch_to_archive(spark, valid, archive_location, transport, fetched_at, True, sleep, attempts)
        reports.append(report.withColumn("round", F.lit(round_no)))
        if not report.where(F.col("error").isNotNull()).limit(1).count():
            break
        if "answers" in valid.columns:  # those of this round are used up
            valid = valid.withColumn("answers", F.slice("answers", attempts + 1, attempts * rounds))
        if round_no < rounds:
            sleep(round_pause_s)
    tried = reports[0]
    for r in reports[1:]:
        tried = tried.unionByName(r)
    per_day = tried.groupBy("index_file_date").agg(
        F.max("round").alias("rounds"),
        F.sum("attempts").cast("int").alias("attempts"),
        F.max_by("error", F.struct("round", F.col("error").isNotNull())).alias("last_error"),
    )
    missing = not_archived(valid, read_archive(spark, archive_location)).select("index_file_date", F.lit(False).alias("archived")).distinct()
    return (
        valid.select("index_file_date")
        .distinct()
        .join(per_day, "index_file_date", "left")
        .join(missing, "index_file_date", "left")
        .select(
            "index_file_date",
            F.coalesce("archived", F.lit(True)).alias("archived"),
            F.coalesce("rounds", F.lit(0)).alias("rounds"),
            F.coalesce("attempts", F.lit(0)).alias("attempts"),
            "last_error",
        )
    )


STEP_SCHEMA = "step int, name string, status string, detail string"


def daily_index_run(
    spark: SparkSession,
    days: Iterable[str],
    archive_location: str,
    raw_table: str,
    staging_view: str,
    transport: Transport = http_transport,
    loaded_at: dt.datetime | str | None = None,
    now: dt.datetime | str | None = None,
    sleep: Callable[[float], None] = time.sleep,
    skip_archived: bool = False,
    downloads: DataFrame | None = None,
) -> DataFrame:
    """Run the whole chain for ``days``; returns the step log (step, name, status, detail).

    Days are downloaded again on every run, so that corrected files replace earlier ones;
    ``skip_archived`` leaves out those that the archive holds.  With a log of earlier ``downloads`` the
    days are fetched from it, see ``with_logged_answers``.
    Invalid days raise ``ValueError`` before any download.  A failed gate marks its step
    'fail' and the remaining steps 'skipped'.
    """
    wanted = sorted(set(days))
    requests = spark.createDataFrame([(d, None) for d in wanted], "run_date string, end_date string")
    manifest = index_manifest(requests)
    invalid = [r[0] for r in manifest.where(F.col("error").isNotNull()).select("index_file_date").collect()]
    if invalid:
        raise ValueError(f"invalid run days: {', '.join(invalid)}")
    load_time = as_naive_utc(loaded_at) if loaded_at is not None else utc_now()
    clock = as_naive_utc(now) if now is not None else utc_now()
    log: list[tuple[int, str, str, str]] = [(1, "manifest", "pass", f"{len(wanted)} days")]

    def finish(status: str, name: str, detail: str) -> DataFrame:
        log.append((len(log) + 1, name, status, detail))
        names = ["manifest", "fetch", "load", "verify", "staging", "checks", "report"]
        for name_left in names[len(log) :]:
            log.append((len(log) + 1, name_left, "skipped", ""))
        return spark.createDataFrame(log, STEP_SCHEMA)

    if downloads is not None:
        manifest = with_logged_answers(manifest, downloads)
    fetched = fetch_to_archive(spark, manifest, archive_location, transport, clock, skip_archived, sleep).drop("waited_s").collect()
    failed = sorted({r["index_file_date"] for r in fetched if r["error"] is not None})
    if failed:
        return finish("fail", "fetch", f"not downloaded: {', '.join(failed)}")
    log.append((2, "fetch", "pass", f"{len(fetched)} downloaded"))

    try:
        filled = load_index(spark, raw_table, read_archive(spark, archive_location), load_time, wanted)
    except MissingIndex as err:
        return finish("fail", "load", str(err))
    log.append((3, "load", "pass", f"{len(filled)} days with rows, {len(wanted) - len(filled)} emptied"))

    raw = scan_raw(spark, raw_table)
    try:
        gates.verify_post_load(raw, wanted)
    except C.GateFailed as err:
        return finish("fail", "verify", str(err))
    log.append((4, "verify", "pass", ""))

    publish_staging_view(spark, raw_table, staging_view)
    log.append((5, "staging", "pass", staging_view))

    try:
        gates.rule_gate(C.run_checks(raw, spark.table(staging_view), clock))
    except C.GateFailed as err:
        return finish("fail", "checks", str(err))
    log.append((6, "checks", "pass", "23 rules"))

    top = A.top_form_types(raw).collect()
    log.append((7, "report", "pass", ", ".join(f"{r['form_type']}={r['c']}" for r in top)))
    return spark.createDataFrame(log, STEP_SCHEMA)
