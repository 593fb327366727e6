"""Places in an order over the whole cluster, without a window that gathers all rows in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ``monotonically_increasing_id`` holds the number of the task above these bits and counts rows below them.
_ROW_BITS = 33


def placed_in_order(rows: DataFrame, *order: Column | str) -> DataFrame:
    """Rows sorted over all tasks, with the number of their task (``task``) and their place in it from 0 (``nth``).

    Tasks are numbered in the order of the rows.  Rows that agree in all of ``order`` share a task.
    """
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("nth", F.monotonically_increasing_id())
    task = F.shiftright("nth", _ROW_BITS).alias("task")
    return ranged.select(*rows.columns, task, F.col("nth").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)).alias("nth")).checkpoint()
