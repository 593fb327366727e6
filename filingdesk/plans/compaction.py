"""Merging the small files that repeated loads and streams leave in the raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from filingdesk.sources.tables import TABLE_ORDER, checked_day, checked_name

TARGET_BYTES = 128 << 20
# Days of up to so many bytes in all are written by one task.
TASK_BYTES = 4 << 20


def raw_table_files(spark: SparkSession, table: str) -> DataFrame:
    """For each day of the raw table its rows, the data files that hold them and their bytes; no column is read."""
    about = spark.table(checked_name(table)).select("index_file_date", "_metadata.file_path", "_metadata.file_size")
    files = about.groupBy("index_file_date", "file_path", "file_size").agg(F.count(F.lit(1)).alias("n"))
    return files.groupBy("index_file_date").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("files"), F.sum("file_size").alias("bytes"))


def _rewrite(spark: SparkSession, table: str, days: list[Row], folder: str, target: int) -> None:
    """Write these days to the new folder in fewer files, then let the table find each day there."""
    # A little above the target, because larger files compress better and may end up fewer than planned.
    plan, task, held = [], 0, 0
    for k, day in enumerate(days):
        files = 1 + day.bytes * 9 // (target * 10)
        # Small days share a task; every other file is sorted and written by a task of its own.
        if held and held + day.bytes > TASK_BYTES:
            task, held = task + 1, 0
        plan.append((day.index_file_date, k, files, task))
        task, held = task + files - 1, held + day.bytes
    places = F.broadcast(spark.createDataFrame(plan, "index_file_date string, place int, files long, task long"))
    rows = spark.table(table).select("*", F.col("_metadata.row_index").alias("nth")).where(F.col("index_file_date").isin([d.index_file_date for d in days]))
    dealt = rows.join(places, "index_file_date").withColumn("task", (F.col("task") + F.pmod("nth", "files")).cast("int"))
    dealt = dealt.repartitionById(task + 1, "task").sortWithinPartitions("place", "line_no")
    dealt.select(*TABLE_ORDER[:-1], "place").write.partitionBy("place").option("maxRecordsPerFile", 0).parquet(folder)
    written = {r.place: r["count"] for r in spark.read.parquet(folder).groupBy("place").count().collect()}
    if written != {k: day.rows for k, day in enumerate(days)}:
        raise RuntimeError(f"{table} changed while its days were merged; it keeps its files")
    for day, place, *_ in plan:
        spark.sql(f"ALTER TABLE {table} PARTITION (index_file_date = '{day}') SET LOCATION '{folder}/place={place}'")


def compact_raw_table(spark: SparkSession, table: str, location: str, target: int = TARGET_BYTES) -> set[str]:
    """Merge the files of each day that has more than one for every ``target`` bytes and one for the rest.

    Merged days are written to the new folder ``location``, and the catalog then points each day there, one
    after the other: readers, and a run that fails, see every day as it was or merged.  Earlier files stay for
    readers that still use them.  From then on the catalog, not the table's folder, tells where a day lies.
    No load may run meanwhile.  Returns the days written; compact days are left alone, so a second run writes none.
    """
    if "'" in location:
        raise ValueError("location must not contain quotes")
    merged: set[str] = set()
    crowded = F.col("files") > 1 + F.floor(F.col("bytes") / target)
    step = 0
    # Again only for days that shrank so much that fewer files are due; each time they get fewer.
    while days := raw_table_files(spark, table).where(crowded).collect():
        merged |= {checked_day(day.index_file_date) for day in days}
        _rewrite(spark, table, days, f"{location}/{step}", target)
        step += 1
    return merged
