"""Publishing staging: as a view over the raw table, as a materialised table kept by upserts,
and split into clean and quarantined rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from filingdesk.operators.checks import with_reasons
from filingdesk.operators.dedup import LATEST_ORDER_SQL, latest_per_key
from filingdesk.schema import FILING_COLUMNS, RAW_COLUMNS, RAW_SCHEMA
from filingdesk.session import fresh_name
from filingdesk.sources.tables import checked_name


def publish_staging_view(spark: SparkSession, raw_table: str, view: str, temporary: bool = True) -> None:
    """Create or replace ``view`` as the staging query over ``raw_table``.

    The view is a query, not a copy: later loads into the raw table show on the next read.
    """
    cols = ", ".join(FILING_COLUMNS)
    kind = "TEMPORARY VIEW" if temporary else "VIEW"
    spark.sql(
        f"""
        CREATE OR REPLACE {kind} {checked_name(view)} AS
        SELECT {cols} FROM (
            SELECT *, row_number() OVER (PARTITION BY filename ORDER BY {LATEST_ORDER_SQL}) AS latest
            FROM {checked_name(raw_table)}
        ) WHERE latest = 1
        """
    )


def split_quarantine(staging: DataFrame, now: dt.datetime | str | Column, location: str) -> None:
    """Write staging once, as two tables under a new ``location``: ``outcome=clean`` holds rows
    that break no rule and ``outcome=quarantine`` the others, with the rules each one breaks."""
    judged = with_reasons(staging, now).withColumn(
        "outcome", F.when(F.size("reasons") > 0, "quarantine").otherwise("clean")
    )
    judged.write.mode("errorifexists").partitionBy("outcome").parquet(location)


def _read_split(spark: SparkSession, location: str) -> DataFrame:
    """Both outcomes; the schema is declared because either may have no rows and so no files."""
    columns = ", ".join(f"{c} {RAW_SCHEMA[c].dataType.simpleString()}" for c in FILING_COLUMNS)
    return spark.read.schema(f"{columns}, reasons array<string>, outcome string").parquet(location)


def read_quarantine(spark: SparkSession, location: str) -> DataFrame:
    return _read_split(spark, location).where("outcome = 'quarantine'").select(*FILING_COLUMNS, "reasons")


def read_clean(spark: SparkSession, location: str) -> DataFrame:
    return _read_split(spark, location).where("outcome = 'clean'").select(*FILING_COLUMNS)


# --- Materialised staging kept by upserts ---------------------------------------------------
#
# Rows lie in buckets by a hash of their filename.  A merge writes its own rows to a new folder, beside those
# that the buckets have already, and then adds one file to the log, which says in which folders each bucket
# lies now.  Readers take the latest row of each filename.  Until that file is there, they see the table as
# it was, and nothing that they read is ever replaced.

# A bucket of so many rows takes about 100 MB; small tables have some buckets too, which are written side by side.
BUCKET_ROWS, LEAST_BUCKETS = 1_000_000, 8
# A bucket that lies in so many folders is written anew, in one, by the next merge.
MOST_FOLDERS = 16
# A filename with so many rows in one merge is reduced before rows are dealt to buckets, so that no bucket gets them all.
FREQUENT_ROWS = 100_000
# ``whole``: the folder stands for all that the bucket had before.
LOG_SCHEMA = "version long, buckets int, bucket int, folder string, whole boolean"


def buckets_for(rows: int) -> int:
    """How many buckets a staging table of so many rows should have."""
    return rows // BUCKET_ROWS + LEAST_BUCKETS


def _log(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(LOG_SCHEMA).parquet(f"{location}/log")


def stored_buckets(spark: SparkSession, location: str) -> int:
    """The number of buckets that the table was made with."""
    return _log(spark, location).agg(F.max("buckets")).first()[0]


def _frequent(rows: DataFrame) -> list[int]:
    """Hashes of the filenames with very many rows, a missing filename included; a thousand at most reach the driver."""
    top = rows.select(F.xxhash64("filename").alias("name")).agg(F.expr("approx_top_k(name, 1000, 10000)")).first()[0]
    return [name for name, count in top or [] if count >= FREQUENT_ROWS]


def _latest_by_bucket(rows: DataFrame, buckets: int) -> DataFrame:
    """The latest row of each filename with its bucket, one task for each bucket.

    Rows are shuffled once, unsorted, and sorted in their bucket.
    """
    frequent = _frequent(rows)
    if frequent:
        often = F.xxhash64("filename").isin(frequent)
        rows = rows.where(~often).unionByName(latest_per_key(rows.where(often)))
    placed = rows.withColumn("bucket", F.pmod(F.xxhash64("filename"), F.lit(buckets)).cast("int"))
    return latest_per_key(placed.repartitionById(buckets, "bucket"), ["bucket", "filename"])


def _commit(spark: SparkSession, rows: DataFrame, location: str, buckets: int, version: int, whole: set[int]) -> int:
    """Write the latest row of each filename, then log their buckets in one file; returns how many there are.

    ``whole`` are the buckets of which these are all rows.
    """
    folder = fresh_name(f"rows-{version}")
    _latest_by_bucket(rows, buckets).write.partitionBy("bucket").parquet(f"{location}/{folder}")
    # One small row for each bucket reaches the driver.
    written = [r[0] for r in spark.read.schema("bucket int").parquet(f"{location}/{folder}").distinct().collect()]
    if written or version == 0:
        entries = [(version, buckets, b, folder, b in whole) for b in sorted(written)] or [(version, buckets, None, None, None)]
        spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{location}/log")
    return len(written)


def materialize_staging(spark: SparkSession, raw: DataFrame, location: str, buckets: int | None = None) -> None:
    """Write staging (with ``line_no``, needed to order later merges) as a table at a new location.

    ``buckets`` follows from the number of rows unless given; a table that starts small and will grow
    should be given more.  It is stored with the table.
    """
    buckets = buckets or buckets_for(raw.count())
    if _exists(spark, location):
        raise FileExistsError(f"there is a staging table at {location}")
    _commit(spark, raw.select(RAW_COLUMNS), location, buckets, 0, set(range(buckets)))


def _exists(spark: SparkSession, location: str) -> bool:
    try:
        return bool(_log(spark, location).take(1))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return False


def _folders(spark: SparkSession, location: str) -> dict[int, list[str]]:
    """The folders in which each bucket lies now; one small row for each of them reaches the driver."""
    # Logs written before merges could add folders have no ``whole``: each of their folders stands for its bucket.
    log = _log(spark, location).where("bucket is not null").withColumn("whole", F.coalesce("whole", F.lit(True)))
    start = log.where("whole").groupBy("bucket").agg(F.max("version").alias("start"))
    current = log.join(start, "bucket", "left").where("start is null or version >= start")
    lists = current.groupBy("bucket").agg(F.collect_list("folder").alias("folders"))
    return {r.bucket: [f"{location}/{f}/bucket={r.bucket}" for f in r.folders] for r in lists.collect()}


def _stored(spark: SparkSession, folders: dict[int, list[str]]) -> DataFrame:
    """All rows of these buckets, replaced ones included."""
    paths = [path for of_bucket in folders.values() for path in of_bucket]
    return spark.read.schema(RAW_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], RAW_SCHEMA)


def read_staging_table(spark: SparkSession, location: str) -> DataFrame:
    """The staging table as the last finished merge left it."""
    folders = _folders(spark, location)
    rows = _stored(spark, folders)
    if any(len(of_bucket) > 1 for of_bucket in folders.values()):
        # A filename has one row in a folder at most, so there is little to reduce before the shuffle.
        rows = latest_per_key(rows.repartition(rows.count() // (2 * BUCKET_ROWS) + LEAST_BUCKETS, "filename"))
    return rows.select(*FILING_COLUMNS)


def merge_into_staging(spark: SparkSession, batch: DataFrame, location: str, buckets: int | None = None) -> int:
    """Upsert a batch of raw rows into the materialised staging table.

    Per filename, a batch row replaces the stored row only when it is greater in the staging order, so
    merging the same batch again changes nothing and late rows with a smaller key never win.  The batch
    is reduced to one row per filename and written beside the stored rows, so that a merge takes time by
    the size of its batch; only buckets that lie in ``MOST_FOLDERS`` folders are read and written anew.
    There may be one merge at a time.  ``buckets``, if given, must be the number that the table was made
    with.  Returns the number of buckets written.
    """
    known = _log(spark, location).agg(F.max("buckets").alias("buckets"), F.max("version").alias("version")).first()
    if buckets not in (None, known.buckets):
        raise ValueError(f"the staging table has {known.buckets} buckets, not {buckets}")
    full = {b: paths for b, paths in _folders(spark, location).items() if len(paths) >= MOST_FOLDERS}
    rows = batch.select(RAW_COLUMNS)
    if full:
        rows = rows.unionByName(_stored(spark, full).select(RAW_COLUMNS))
    return _commit(spark, rows, location, known.buckets, known.version + 1, set(full))


def month_batches(raw: DataFrame) -> list[DataFrame]:
    """Split raw rows into batches by the month of their load time, oldest first (one small row
    per month reaches the driver)."""
    month = F.date_format("loaded_at", "yyyyMM")
    months = sorted(r[0] for r in raw.select(month.alias("m")).where(F.col("m").isNotNull()).distinct().collect())
    return [raw.where(month == m) for m in months]
