"""Where jobs write their intermediate and output tables.

Jobs that must cut lineage or materialise a table write under the folder the cluster names in
``spark.checkpoint.dir``, a location every executor can reach.  Only a local session with no such
setting gets a folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables: ``spark.checkpoint.dir``, set only if unset locally."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="filingdesk-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_location(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared root for one run's output."""
    return f"{shared_root(spark)}/filingdesk/{label}-{uuid.uuid4().hex[:12]}"


def fresh_name(label: str) -> str:
    """A new table or view name, so concurrent runs never share catalog entries."""
    return f"{label}_{uuid.uuid4().hex[:12]}"
