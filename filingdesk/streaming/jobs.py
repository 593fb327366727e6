"""Streaming versions of the load, the staging upsert and the counters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from filingdesk.functions import rules as R
from filingdesk.functions.clock import ntz
from filingdesk.operators.parse import parse_lines, parse_rejects
from filingdesk.plans.staging import merge_into_staging
from filingdesk.sources.tables import append_raw, scan_raw


def batch_time_utc() -> Column:
    """The micro-batch's processing time as a UTC TIMESTAMP_NTZ, whatever the session time zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    seconds = (F.unix_micros(F.current_timestamp()) / F.lit(1_000_000)).cast("decimal(18,6)")
    return epoch + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def _load_once(table: str, batches: str):
    """Append a micro-batch of lines to the raw table ``table``, also when it is run again after a stop.

    The load time of a batch is written under ``batches`` before its rows.  All its rows carry it and no
    others do, so a batch that is run again first looks for them in the table.
    """

    def load(lines: DataFrame, batch_id: int) -> None:
        spark, record = lines.sparkSession, f"{batches}/batch={batch_id}"
        try:
            stamp = spark.read.schema("loaded_at timestamp_ntz").parquet(record).first()
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            stamp = None
        if stamp is None:
            spark.range(1).select(batch_time_utc().alias("loaded_at")).write.mode("append").parquet(record)
            stamp = spark.read.schema("loaded_at timestamp_ntz").parquet(record).first()
        elif scan_raw(spark, table).where(F.col("loaded_at") == F.lit(stamp.loaded_at)).take(1):
            return
        append_raw(parse_lines(lines, ntz(stamp.loaded_at)), table)

    return load


def stream_load_lines(
    lines: DataFrame,
    table: str,
    rejects_location: str,
    checkpoint_root: str,
    available_now: bool = False,
    interval: str = "1 minute",
) -> list[StreamingQuery]:
    """Parse landed lines into the raw table ``table`` of the catalog as they arrive; dropped lines go to a
    quarantine sink.

    Rows that the table already holds stay.  Each query has its own checkpoint, and a restart neither
    loses nor repeats a line.  Records are stamped with the time of their batch.
    """
    loads = _trigger(
        lines.writeStream.foreachBatch(_load_once(table, f"{checkpoint_root}/batches")).option("checkpointLocation", f"{checkpoint_root}/records"),
        available_now,
        interval,
    ).start()
    rejects = _trigger(
        parse_rejects(lines).writeStream.format("parquet")
        .option("path", rejects_location)
        .option("checkpointLocation", f"{checkpoint_root}/rejects")
        .outputMode("append"),
        available_now,
        interval,
    ).start()
    return [loads, rejects]


def stream_staging_upsert(
    raw: DataFrame,
    staging_location: str,
    checkpoint_root: str,
    available_now: bool = False,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Keep a materialised staging table current from the raw table read as a stream.

    Each micro-batch is merged with ``merge_into_staging``, which is idempotent, so a batch run
    again after a restart changes nothing.
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_into_staging(batch.sparkSession, batch, staging_location)

    writer = raw.writeStream.foreachBatch(upsert).option("checkpointLocation", f"{checkpoint_root}/staging")
    return _trigger(writer, available_now, interval).start()


def _write_each_batch(location: str, shape=None):
    """Write each complete-mode result to its own ``epoch=N`` folder under ``location``.

    A batch run again after a restart rewrites only its own epoch folder; nothing else under the
    location is ever replaced.  ``read_latest`` returns the newest epoch.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        out = shape(batch) if shape else batch
        out.write.mode("overwrite").parquet(f"{location}/epoch={batch_id}")

    return write


def read_latest(spark: SparkSession, location: str) -> DataFrame:
    """The newest complete result written by a running counter."""
    written = spark.read.parquet(location)
    newest = written.select(F.max("epoch")).scalar()
    return written.where(F.col("epoch") == newest).drop("epoch")


def stream_form_counts(
    raw: DataFrame, location: str, checkpoint_root: str, available_now: bool = False, interval: str = "1 minute"
) -> StreamingQuery:
    """Running count of raw rows per form type.  Counts live in the checkpointed state store;
    every batch rewrites the full result, so no row is ever dropped by a watermark."""
    counts = raw.groupBy("form_type").agg(F.count(F.lit(1)).alias("c"))
    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(_write_each_batch(location))
        .option("checkpointLocation", f"{checkpoint_root}/form_counts")
    )
    return _trigger(writer, available_now, interval).start()


def stream_rules() -> list[R.RowRule]:
    """The row-level rules counted on the raw stream, in reporting order."""
    return [*R.NOT_NULL_RULES, *R.BLANK_RULES, *R.FORMAT_RULES, R.NOT_FUTURE_RULE]


def stream_check_counts(
    raw: DataFrame,
    now: dt.datetime | str,
    location: str,
    checkpoint_root: str,
    available_now: bool = False,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Running failure counts of the row-level rules over every raw row streamed in."""
    clock = R.clock(now)
    rules = stream_rules()
    totals = raw.agg(*[F.count_if(r.fails(clock)).alias(f"r{i}") for i, r in enumerate(rules)])

    def unpivot(batch: DataFrame) -> DataFrame:
        pairs = F.array(
            *[F.struct(F.lit(r.check).alias("check"), F.lit(r.column).alias("column"), F.col(f"r{i}").alias("failures")) for i, r in enumerate(rules)]
        )
        return batch.select(F.inline(pairs)).select("check", "column", F.col("failures").cast("long"))

    writer = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(_write_each_batch(location, unpivot))
        .option("checkpointLocation", f"{checkpoint_root}/check_counts")
    )
    return _trigger(writer, available_now, interval).start()
