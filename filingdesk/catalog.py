"""Every job of the library bound to a folder of Parquet tables, as ``job(spark, folder)``.

The folder holds ``filing_raw``, ``index_archive``, ``index_lines``, ``run_requests``,
``roster_payloads``, ``amendment_refs`` and ``index_downloads`` as ``{name}.parquet``.  Each function reads what it needs, runs the job with
the defaults below and returns a DataFrame.  Jobs that write (loads, archives, quarantine and
staging tables, streams) write to fresh folders under the session's shared root and return the
written table read back.

Clocks are pinned so that reruns give identical results: ``NOW`` is the check clock and
``LOAD_TIME`` the load time stamped on new rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingdesk.operators import aggregates as A
from filingdesk.operators import amendments, approx, documents, histories
from filingdesk.operators import checks as C
from filingdesk.operators import dedup as D
from filingdesk.operators import marts as facts
from filingdesk.operators import parse as P
from filingdesk.operators import roster, versions
from filingdesk.plans import daily_run, gates, load, marts, refetch, release, repair, staging
from filingdesk.schema import ARCHIVE_SCHEMA, DOWNLOADS_SCHEMA, LINES_SCHEMA, PAYLOADS_SCHEMA, RAW_SCHEMA, REFS_SCHEMA, REQUESTS_SCHEMA
from filingdesk.session import fresh_location, fresh_name
from filingdesk.sources import archive, fetch
from filingdesk.sources.archive import spread
from filingdesk.sources import manifest as M
from filingdesk.sources.tables import append_raw, create_raw_table, read_raw, read_table, register_raw_files, scan_raw
from filingdesk.streaming import jobs

# Clock used by the checks that compare load times with "now".
NOW = "2024-04-01 00:00:00"
# Load time stamped on rows written by the load jobs.
LOAD_TIME = "2024-04-01 06:00:00"
# The past moment reproduced by ``staging_as_of``.
AS_OF = "2024-02-15 00:00:00"
# Staging is materialised up to this load time, and later loads are merged in batches.
MERGE_CUT = "2024-02-15 00:00:00"
# Lateness threshold of ``late_listings``, in days.
LATE_DAYS = 5
# Example rules of ``check_expression``.
EXPRESSION_RULES = [
    C.ExpressionRule("form_short", "length(form_type) <= 10", "form_type is not null"),
    C.ExpressionRule("cik_short", "length(cik) <= 10", "cik is not null"),
    C.ExpressionRule("name_present", "company_name <> ''"),
]


def _staging(spark: SparkSession, folder: str) -> DataFrame:
    return D.build_staging(read_raw(spark, folder))


# --- Counts and rankings on raw -------------------------------------------------------------


def row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the raw table, repeats and NULLs included."""
    return A.row_count(read_raw(spark, folder))


def partition_count(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows per index day."""
    return A.partition_count(read_raw(spark, folder))


def duplicate_count(spark: SparkSession, folder: str) -> DataFrame:
    """Surplus raw rows over distinct filenames."""
    return A.duplicate_count(read_raw(spark, folder))


def form_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows per form type."""
    return A.form_type_counts(read_raw(spark, folder))


def top_form_types(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent raw form types."""
    return A.top_form_types(read_raw(spark, folder))


def top_form_types_per_date(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent raw form types of every index day."""
    return A.top_form_types_per_date(read_raw(spark, folder))


def relisted_filings(spark: SparkSession, folder: str) -> DataFrame:
    """Filenames listed under more than one index day."""
    return A.relisted_filings(read_raw(spark, folder))


def missing_index_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Weekdays inside the loaded range without raw rows."""
    return A.missing_index_dates(read_raw(spark, folder))


def low_volume_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Index days with fewer raw rows than the low-volume figure."""
    return A.low_volume_dates(read_raw(spark, folder))


def volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next-day filing forecast per form type from all index days, recent ones first."""
    return A.volume_forecast(read_raw(spark, folder))


def sample_row(spark: SparkSession, folder: str) -> DataFrame:
    """Any one raw row with the seven published columns."""
    return D.staging_projection(read_raw(spark, folder)).limit(1)


def staging_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows projected on the seven published columns."""
    return D.staging_projection(read_raw(spark, folder))


# --- Staging and history ---------------------------------------------------------------------


def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """The latest raw row of each filename, all eight raw columns."""
    return D.latest_per_key(read_raw(spark, folder))


def build_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Staging: the latest row of each filename, seven columns, published as a view over the raw table."""
    raw, view = fresh_name("filing_raw"), fresh_name("stg_filings")
    register_raw_files(spark, raw, f"{folder}/filing_raw.parquet")
    staging.publish_staging_view(spark, raw, view, temporary=False)
    return spark.table(view)


def staging_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Staging as it stood at ``AS_OF``."""
    return D.staging_as_of(read_raw(spark, folder), AS_OF)


def staging_changes_between(spark: SparkSession, folder: str) -> DataFrame:
    """Filings whose staging row changed between ``AS_OF`` and ``NOW``."""
    return D.staging_changes_between(read_raw(spark, folder), AS_OF, NOW)


def filing_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every filing's versions over loads with validity intervals."""
    return versions.filing_versions(read_raw(spark, folder))


def daily_form_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Staging filings per index day and form type."""
    return A.daily_form_activity(_staging(spark, folder))


def form_activity_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Staging filings per month and form type, with subtotals and a total."""
    return A.form_activity_rollup(_staging(spark, folder))


def filer_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per filer: filings, form types, first and last index day."""
    return A.filer_activity(_staging(spark, folder))


def top_filers(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty filers with the most staging filings."""
    return A.top_filers(_staging(spark, folder))


def late_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Staging filings listed more than ``LATE_DAYS`` days after filing."""
    return A.late_listings(_staging(spark, folder), LATE_DAYS)


def filer_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Filers with more than one company name on staging."""
    return A.filer_name_variants(_staging(spark, folder))


def amendment_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Amended filings per month and base form on staging."""
    return A.amendment_activity(_staging(spark, folder))


def form_amendment_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Each amended filing on staging linked to its latest earlier original."""
    return A.form_amendment_chain(_staging(spark, folder))


def filer_day_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Filer-days far above the filer's usual daily volume on staging."""
    return A.filer_day_spikes(_staging(spark, folder))


def _refs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "amendment_refs", REFS_SCHEMA)


def amendment_families(spark: SparkSession, folder: str) -> DataFrame:
    """Every accession number with the family of filings and amendments it belongs to."""
    return amendments.amendment_families(_refs(spark, folder))


def amendment_chain_by_accession(spark: SparkSession, folder: str) -> DataFrame:
    """Each amendment on staging with the filings that the extended index says it amends."""
    return amendments.amendment_chain_by_accession(_staging(spark, folder), _refs(spark, folder))


# --- Checks ----------------------------------------------------------------------------------


def check_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Expected columns and types of the raw table."""

    return C.check_schema(spark, read_table(spark, folder, "filing_raw"))


def check_not_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Fails when the raw table has no rows."""
    return C.check_not_empty(read_raw(spark, folder))


def check_min_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Warns when the raw table holds fewer than 100 rows."""
    return C.check_min_rows(read_raw(spark, folder))


def check_partition_present(spark: SparkSession, folder: str) -> DataFrame:
    """Each 8-digit requested run day against the raw table."""
    requests = read_table(spark, folder, "run_requests", REQUESTS_SCHEMA)
    return C.check_partition_present(read_raw(spark, folder), C.valid_run_days(requests))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts of the seven published columns on raw and staging."""
    raw = read_raw(spark, folder)
    return C.check_not_null(raw, D.build_staging(raw))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Filenames occurring more than once on staging."""
    return C.check_unique(_staging(spark, folder), "staging")


def check_not_blank(spark: SparkSession, folder: str) -> DataFrame:
    """Blank company names and form types on staging."""
    return C.check_not_blank(_staging(spark, folder))


def check_expression(spark: SparkSession, folder: str) -> DataFrame:
    """The example expression rules on staging."""
    return C.check_expression(_staging(spark, folder), EXPRESSION_RULES)


def check_cik_digits(spark: SparkSession, folder: str) -> DataFrame:
    """Staging ciks that are not all digits."""
    return C.check_format(_staging(spark, folder), "cik_digits")


def check_date_filed_format(spark: SparkSession, folder: str) -> DataFrame:
    """Staging filing dates that are not 8 digits."""
    return C.check_format(_staging(spark, folder), "date_filed_format")


def check_filename_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Staging filenames outside the archive prefix."""
    return C.check_format(_staging(spark, folder), "filename_prefix")


def check_index_date_format(spark: SparkSession, folder: str) -> DataFrame:
    """Staging index days that are not 8 digits."""
    return C.check_format(_staging(spark, folder), "index_date_format")


def check_not_future(spark: SparkSession, folder: str) -> DataFrame:
    """Staging rows loaded after ``NOW``."""
    return C.check_not_future(_staging(spark, folder), NOW)


def check_fewer_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Staging may not hold more rows than raw."""
    raw = read_raw(spark, folder)
    return C.check_fewer_rows(raw, D.build_staging(raw))


def check_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Warns when the newest load is over seven days older than ``NOW``."""
    return C.check_freshness(read_raw(spark, folder), NOW)


def run_checks(spark: SparkSession, folder: str) -> DataFrame:
    """The report of the 23 declared rules (the gate that stops a run is separate)."""
    raw = read_raw(spark, folder)
    return C.run_checks(raw, D.build_staging(raw), NOW)


def check_report_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Row-level rule failures per index day on staging."""
    return C.check_report_by_date(_staging(spark, folder), NOW)


def smoke_report(spark: SparkSession, folder: str) -> DataFrame:
    """Schema and readability gates on the raw table, then its ten most frequent form types."""


    return gates.smoke_report(spark, read_table(spark, folder, "filing_raw"))


# --- Landed lines: the parser step by step ----------------------------------------------------


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "index_lines", LINES_SCHEMA)


def record_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Landed lines with at least five pipe-separated fields."""

    return P.record_filter(_lines(spark, folder))


def split_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The first five fields of each record line, untrimmed."""

    return P.split_fields(_lines(spark, folder))


def drop_header(spark: SparkSession, folder: str) -> DataFrame:
    """Record lines without the header lines."""

    return P.drop_header(_lines(spark, folder))


def trim_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The five fields of each record line, trimmed of Unicode white space."""

    return P.trim_fields(_lines(spark, folder))


def stamp_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed landed records with load time ``LOAD_TIME`` and their file's day."""

    return P.parse_lines(_lines(spark, folder), LOAD_TIME)


def parse_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Landed lines the parser drops, with the reason, written to a quarantine table and read back."""
    location = fresh_location(spark, "parse_rejects")
    P.parse_rejects(_lines(spark, folder)).write.parquet(location)
    return spark.read.parquet(location)


# --- Archive and manifest -------------------------------------------------------------------


def _archive(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "index_archive", ARCHIVE_SCHEMA))


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "run_requests", REQUESTS_SCHEMA)


def index_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Numbered lines of every archived object."""

    return archive.index_scan(_archive(spark, folder))


def recover_piped_names(spark: SparkSession, folder: str) -> DataFrame:
    """Archived filings whose company name holds pipes, with all their fields put right."""
    lines = archive.index_scan(_archive(spark, folder))
    return P.recover_piped_names(lines, ["archive_key", "line_no", "index_file_date"])


def archive_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Size, encoding, lines, records, headers and rejects of every archived object."""

    return archive.archive_inventory(_archive(spark, folder))


def archive_write(spark: SparkSession, folder: str) -> DataFrame:
    """The archived objects written to a fresh archive and read back."""
    location = fresh_location(spark, "archive")
    archive.archive_write(spark, _archive(spark, folder), location)
    return archive.read_archive(spark, location).select("archive_key", "index_file_date", "content")


def index_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Download URLs and archive keys of the requested days."""

    return M.index_manifest(_requests(spark, folder))


def archive_presence(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each valid requested day is archived."""

    return archive.archive_presence(M.valid_requested_days(_requests(spark, folder)), _archive(spark, folder))


# --- Roster payloads --------------------------------------------------------------------------


def _payloads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "roster_payloads", PAYLOADS_SCHEMA)


def json_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """One row per payload and listed person, with the default roster for unusable payloads."""

    return roster.json_flatten(_payloads(spark, folder))


def roster_messages(spark: SparkSession, folder: str) -> DataFrame:
    """One greeting sentence per listed person."""

    return roster.roster_messages(_payloads(spark, folder))


# --- Raw table, loads and backfills ---------------------------------------------------------


def _seeded_raw_table(spark: SparkSession, folder: str, label: str) -> str:
    """A new raw table at a fresh location holding the folder's raw rows; returns its name."""
    name = fresh_name(label)
    create_raw_table(spark, name, fresh_location(spark, label))
    append_raw(read_raw(spark, folder), name)
    return name


def raw_table(spark: SparkSession, folder: str) -> DataFrame:
    """The raw table created (twice, which changes nothing), loaded and scanned by name."""
    name = fresh_name("filing_raw")
    location = fresh_location(spark, "filing_raw")
    create_raw_table(spark, name, location)
    create_raw_table(spark, name, location)
    append_raw(read_raw(spark, folder), name)
    return scan_raw(spark, name)


def load_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every archived day loaded into a copy of the raw table at ``LOAD_TIME``; the table read back."""
    name = _seeded_raw_table(spark, folder, "load_index")
    load.load_index(spark, name, _archive(spark, folder), LOAD_TIME)
    return scan_raw(spark, name)


def _downloads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "index_downloads", DOWNLOADS_SCHEMA)


def _logged_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid requested day, answered as the log of downloads has it."""
    valid = M.index_manifest(_requests(spark, folder)).where(F.col("error").isNull())
    return fetch.with_logged_answers(valid, _downloads(spark, folder))


def fetch_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """What fetching every requested object brings: its size and digest, or the error; attempts and seconds of waiting."""
    found = fetch.fetch_manifest(_logged_manifest(spark, folder))
    size = F.length("content").cast("long").alias("bytes")
    return found.select("index_file_date", "url", "archive_key", size, F.sha2("content", 256).alias("sha256"), "attempts", "waited_s", "error")


def fetch_to_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Requested days fetched into a new archive; the archive read back."""
    location = fresh_location(spark, "archive")
    daily_run.fetch_to_archive(spark, _logged_manifest(spark, folder), location, fetched_at=NOW)
    return archive.read_archive(spark, location)


def fetch_retry_rounds(spark: SparkSession, folder: str) -> DataFrame:
    """Requested days that the archive lacks, fetched in up to five rounds of one attempt for each object."""
    location = fresh_location(spark, "archive")
    archive.archive_write(spark, _archive(spark, folder), location)
    return daily_run.fetch_retry_rounds(spark, _logged_manifest(spark, folder), location, rounds=5, round_pause_s=0, fetched_at=NOW, attempts=1)


def daily_index_run(spark: SparkSession, folder: str) -> DataFrame:
    """The daily run over the requested days that the log has whole, into a copy of the raw table; its steps."""
    downloads = _downloads(spark, folder)
    requested = M.valid_requested_days(_requests(spark, folder)).join(downloads, "index_file_date", "left_semi")
    # One row for each day reaches the driver.
    days = [r[0] for r in requested.join(refetch.not_fetched(downloads), "index_file_date", "left_anti").distinct().collect()]
    table, location = _seeded_raw_table(spark, folder, "daily_run"), fresh_location(spark, "archive")
    return daily_run.daily_index_run(spark, days, location, table, fresh_name("stg_filings"), loaded_at=LOAD_TIME, now=NOW, downloads=downloads)


def refetch_days(spark: SparkSession, folder: str) -> DataFrame:
    """Every download archived and its days loaded into a copy of the raw table; the table read back."""
    name = _seeded_raw_table(spark, folder, "refetch_days")
    base = fresh_location(spark, "refetch_days")
    refetch.refetch_days(spark, _downloads(spark, folder), f"{base}/archive", name, fresh_name("stg_filings"), LOAD_TIME, f"{base}/not_fetched")
    return scan_raw(spark, name)


def repair_double_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Days loaded more than once repaired in a copy of the raw table; the table read back."""
    name = _seeded_raw_table(spark, folder, "repair")
    repair.repair_double_loads(spark, name, fresh_location(spark, "double_loads"))
    return scan_raw(spark, name)


def build_filing_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Filing facts and filers published in a schema of marts; the facts read back."""
    return marts.build_filing_mart(spark, _staging(spark, folder), "marts", fresh_location(spark, "marts"))


def filer_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Every filer's history on staging, written as JSON documents of up to 1000 filings and read back."""
    return release.release_filer_histories(spark, _staging(spark, folder), fresh_location(spark, "histories"))


def release_index_files(spark: SparkSession, folder: str) -> DataFrame:
    """Staging written as one plain index file per day; the written list of their sizes and checksums."""
    released = release.release_index_files(spark, _staging(spark, folder), fresh_location(spark, "release"))
    return released.select("index_file_date", "rows", "bytes", "sha256")


def document_download_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Address and second of request of every filing's document, ten in each second."""
    return documents.document_download_plan(read_raw(spark, folder))


def replace_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Landed lines loaded into a copy of the raw table, replacing their days; the table read back."""
    name = _seeded_raw_table(spark, folder, "replace_partition")
    load.load_lines(spark, name, _lines(spark, folder), LOAD_TIME)
    return scan_raw(spark, name)


# Range loaded by ``backfill_load_range``.
BACKFILL_FIRST = "20240311"
BACKFILL_LAST = "20240331"


def backfill_load_range(spark: SparkSession, folder: str) -> DataFrame:
    """Per calendar day of the backfill range: loaded, emptied or missing, with rows written."""

    name = _seeded_raw_table(spark, folder, "backfill")
    return load.backfill_load_range(spark, name, _archive(spark, folder), BACKFILL_FIRST, BACKFILL_LAST, LOAD_TIME)


def reload_diff(spark: SparkSession, folder: str) -> DataFrame:
    """What reloading the archived days would add, remove or change in the raw table."""

    return load.reload_diff(read_raw(spark, folder), _archive(spark, folder))


def resume_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Next step (fetch, load or done) of every valid requested day."""

    return load.resume_backfill(_requests(spark, folder), _archive(spark, folder), read_raw(spark, folder))


# --- Gates, views and quarantine ------------------------------------------------------------

# Run days checked by ``verify_post_load``: one loaded day and one holiday without an index.
VERIFY_DAYS = ("20240214", "20240115")


def verify_post_load(spark: SparkSession, folder: str) -> DataFrame:
    """The post-load report (the gate that raises is ``plans.gates.verify_post_load``)."""

    return gates.verify_report(read_raw(spark, folder), VERIFY_DAYS)


def staging_view(spark: SparkSession, folder: str) -> DataFrame:
    """Staging published as a lasting view over a raw table of the catalog, read through the view."""
    view = fresh_name("stg_filings")
    staging.publish_staging_view(spark, _seeded_raw_table(spark, folder, "filing_raw"), view, temporary=False)
    return spark.table(view)


def quarantine_bad_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Staging rows that break a rule, with every broken rule; clean rows go to a clean table."""
    location = fresh_location(spark, "quarantine")
    staging.split_quarantine(_staging(spark, folder), NOW, location)
    return staging.read_quarantine(spark, location)


# --- DuckDB statements stating the same results over the same tables (used by the tests) -----

_STAGING = D.STAGING_SQL

STAGING_MERGE_SQL = f"""
SELECT cik, company_name, form_type, date_filed, filename, loaded_at, index_file_date
FROM filing_raw WHERE loaded_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY filename ORDER BY {D.LATEST_ORDER_SQL}) = 1
"""

DUCKDB_SQL: dict[str, str] = {
    "row_count": A.ROW_COUNT_SQL,
    "partition_count": A.PARTITION_COUNT_SQL,
    "duplicate_count": A.DUPLICATE_COUNT_SQL,
    "form_type_counts": A.FORM_TYPE_COUNTS_SQL,
    "top_form_types": A.TOP_FORM_TYPES_SQL,
    "top_form_types_per_date": A.TOP_FORM_TYPES_PER_DATE_SQL,
    "relisted_filings": A.RELISTED_FILINGS_SQL,
    "missing_index_dates": A.MISSING_INDEX_DATES_SQL,
    "low_volume_dates": A.LOW_VOLUME_DATES_SQL,
    "staging_projection": D.STAGING_PROJECTION_SQL,
    "latest_per_key": D.LATEST_PER_KEY_SQL,
    "build_staging": D.STAGING_SQL,
    "staging_as_of": D.staging_as_of_sql(AS_OF),
    "filing_versions": versions.FILING_VERSIONS_SQL,
    "staging_changes_between": D.staging_changes_between_sql(AS_OF, NOW),
    "daily_form_activity": A.daily_form_activity_sql(_STAGING),
    "form_activity_rollup": A.form_activity_rollup_sql(_STAGING),
    "filer_activity": A.filer_activity_sql(_STAGING),
    "top_filers": A.top_filers_sql(_STAGING),
    "late_listings": A.late_listings_sql(_STAGING, LATE_DAYS),
    "filer_name_variants": A.filer_name_variants_sql(_STAGING),
    "amendment_activity": A.amendment_activity_sql(_STAGING),
    "filer_day_spikes": A.filer_day_spikes_sql(_STAGING),
    "form_amendment_chain": A.form_amendment_chain_sql(_STAGING),
    "amendment_families": amendments.AMENDMENT_FAMILIES_SQL,
    "amendment_chain_by_accession": amendments.amendment_chain_by_accession_sql(_STAGING),
    "repair_double_loads": repair.REPAIRED_SQL,
    "build_filing_mart": facts.filing_facts_sql(_STAGING),
    "filer_histories": histories.filer_histories_sql(_STAGING),
    "release_index_files": release.release_index_files_sql(_STAGING),
    "document_download_plan": documents.DOCUMENT_DOWNLOAD_PLAN_SQL,
    "json_flatten": roster.json_flatten_sql(),
    "volume_forecast": A.volume_forecast_sql(),
    "archive_write": "SELECT archive_key, index_file_date, content FROM index_archive",
    "roster_messages": roster.roster_messages_sql(),
    "check_schema": C.CHECK_SCHEMA_SQL,
    "check_not_empty": C.CHECK_NOT_EMPTY_SQL,
    "check_min_rows": C.CHECK_MIN_ROWS_SQL,
    "check_partition_present": C.CHECK_PARTITION_PRESENT_SQL,
    "check_not_null": C.check_not_null_sql(_STAGING),
    "check_unique": C.check_unique_sql(_STAGING),
    "check_not_blank": C.check_not_blank_sql(_STAGING),
    "check_expression": C.check_expression_sql(_STAGING, EXPRESSION_RULES),
    "check_cik_digits": C.check_format_sql(_STAGING, "cik_digits"),
    "check_date_filed_format": C.check_format_sql(_STAGING, "date_filed_format"),
    "check_filename_prefix": C.check_format_sql(_STAGING, "filename_prefix"),
    "check_index_date_format": C.check_format_sql(_STAGING, "index_date_format"),
    "check_not_future": C.check_not_future_sql(_STAGING, NOW),
    "check_fewer_rows": C.check_fewer_rows_sql(_STAGING),
    "check_freshness": C.check_freshness_sql(NOW),
    "run_checks": C.run_checks_sql(_STAGING, NOW),
    "check_report_by_date": C.check_report_by_date_sql(_STAGING, NOW),
    "quarantine_bad_rows": C.quarantine_sql(_STAGING, NOW),
    "verify_post_load": C.verify_report_sql(VERIFY_DAYS),
    "staging_view": D.STAGING_SQL,
    "record_filter": P.RECORD_FILTER_SQL,
    "split_fields": P.SPLIT_FIELDS_SQL,
    "drop_header": P.DROP_HEADER_SQL,
    "trim_fields": P.TRIM_FIELDS_SQL,
    "stamp_lineage": P.records_sql(LOAD_TIME),
    "parse_rejects": P.PARSE_REJECTS_SQL,
    "replace_partition": P.replace_partition_sql(LOAD_TIME),
    "raw_table": "SELECT * FROM filing_raw",
    "index_manifest": M.index_manifest_sql(),
    "archive_presence": M.ARCHIVE_PRESENCE_SQL,
    "resume_backfill": M.RESUME_BACKFILL_SQL,
    "staging_merge": STAGING_MERGE_SQL,
    "stream_staging_upsert": D.STAGING_SQL,
    "stream_form_counts": A.FORM_TYPE_COUNTS_SQL,
    "stream_check_counts": C.stream_check_counts_sql(NOW),
}


# --- Materialised staging and streams -------------------------------------------------------


def staging_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Staging materialised up to ``MERGE_CUT``, then later loads merged month by month (the last
    month twice, which changes nothing); the table read back."""

    raw = read_raw(spark, folder).where(F.col("loaded_at").isNotNull())
    location = fresh_location(spark, "staging_table")
    staging.materialize_staging(spark, raw.where(F.col("loaded_at") <= F.lit(MERGE_CUT).cast("timestamp_ntz")), location)
    later = raw.where(F.col("loaded_at") > F.lit(MERGE_CUT).cast("timestamp_ntz"))
    batches = staging.month_batches(later)
    for batch in batches + batches[-1:]:
        staging.merge_into_staging(spark, batch, location)
    return staging.read_staging_table(spark, location)


# A micro-batch takes files of up to so many bytes in all, so small files share one.  Each batch has fixed costs:
# state is stored, results are written, keys are sampled.
STREAM_BATCH = 1 << 30


def _raw_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The raw table as a stream of its files; a pattern finds both a single file and a folder of parts."""
    return (
        spark.readStream.schema(RAW_SCHEMA)
        .option("maxBytesPerTrigger", STREAM_BATCH)
        .parquet(f"{folder}/filing_raw.parque[t]")
    )


def _lines_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The landed lines as a stream of the table's files."""
    return (
        spark.readStream.schema(LINES_SCHEMA)
        .option("maxBytesPerTrigger", STREAM_BATCH)
        .parquet(f"{folder}/index_lines.parque[t]")
    )


def _run(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()


def stream_load_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed lines streamed into a new raw table (rejects to a quarantine sink); the table read back."""
    base, name = fresh_location(spark, "stream_load"), fresh_name("stream_load")
    create_raw_table(spark, name, f"{base}/raw")
    _run(jobs.stream_load_lines(_lines_stream(spark, folder), name, f"{base}/rejects", f"{base}/_checkpoints", available_now=True))
    return scan_raw(spark, name)


def stream_staging_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Staging kept current from the raw table read as a stream; the table read back."""
    base = fresh_location(spark, "stream_staging")
    raw = read_raw(spark, folder)
    staging.materialize_staging(spark, raw.limit(0), f"{base}/staging", staging.buckets_for(raw.count()))
    _run(jobs.stream_staging_upsert(_raw_stream(spark, folder), f"{base}/staging", f"{base}/_checkpoints", available_now=True))
    return staging.read_staging_table(spark, f"{base}/staging")


def stream_form_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running form type counts over the raw table read as a stream; the final counts."""
    base = fresh_location(spark, "stream_forms")
    _run(jobs.stream_form_counts(_raw_stream(spark, folder), f"{base}/counts", f"{base}/_checkpoints", available_now=True))
    return jobs.read_latest(spark, f"{base}/counts")


def stream_check_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running rule failure counts over the raw table read as a stream; the final counts."""
    base = fresh_location(spark, "stream_checks")
    _run(jobs.stream_check_counts(_raw_stream(spark, folder), NOW, f"{base}/counts", f"{base}/_checkpoints", available_now=True))
    return jobs.read_latest(spark, f"{base}/counts")


# --- Estimates ------------------------------------------------------------------------------

# Sampling parameters of ``sampled_check_rates``.
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 17


def approx_distinct_filers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct filers per form type on staging."""

    return approx.approx_distinct_filers(_staging(spark, folder))


def approx_duplicate_count(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated surplus raw rows over distinct filenames."""

    return approx.approx_duplicate_count(read_raw(spark, folder))


def approx_top_filers(spark: SparkSession, folder: str) -> DataFrame:
    """Filers holding at least one percent of raw rows, with estimated counts."""

    return approx.approx_top_filers(read_raw(spark, folder))


def sampled_check_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Format rule failure rates estimated from a one percent sample of staging."""

    return approx.sampled_check_rates(read_raw(spark, folder), SAMPLE_FRACTION, SAMPLE_SEED)
