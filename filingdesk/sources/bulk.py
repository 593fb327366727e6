"""The bulk archive of all filers' histories: ZIP files of JSON documents, one for each filer."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FILED = ["company_name", "form_type", "date_filed", "filename", "index_file_date"]
DOCUMENT_SCHEMA = f"cik string, filings array<struct<{', '.join(f'{c}: string' for c in FILED)}>>"
# Documents go on to Spark in batches of about so many bytes.
BATCH_BYTES = 8 << 20


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each JSON document in the ZIP files."""
    texts, size = [], 0
    for batch in batches:
        for content in batch["content"]:
            with zipfile.ZipFile(io.BytesIO(content.as_buffer())) as archive:
                for name in archive.namelist():
                    if name.endswith(".json"):
                        texts.append(archive.read(name).decode("utf-8-sig"))
                        size += len(texts[-1])
                        if size >= BATCH_BYTES:
                            yield pa.RecordBatch.from_pydict({"document": texts})
                            texts, size = [], 0
    if texts:
        yield pa.RecordBatch.from_pydict({"document": texts})


def read_bulk_history(spark: SparkSession, path: str) -> DataFrame:
    """One row per filing listed in the ZIP files under ``path``, texts as in the documents.

    A task unpacks whole ZIP files, one document at a time; Spark's source takes files of up to 2 GB.  A text
    that isn't JSON stops the read.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").option("recursiveFileLookup", "true").load(path)
    documents = files.select("content").mapInArrow(_documents, "document string")
    read = documents.select(F.from_json("document", DOCUMENT_SCHEMA, {"mode": "FAILFAST"}).alias("d"))
    return read.select("d.cik", F.explode("d.filings").alias("f")).select("cik", *[f"f.{c}" for c in FILED])
