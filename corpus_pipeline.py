"""From raw documents to packed training sequences, in stages that each write their result.

``STAGES`` lists the stages; each takes the session, the documents that its predecessor left, and the
folder of the tables, and returns a table with the columns of documents, the last one packed pieces.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingdesk.llm.jobs import EVENNESS, read, vocabulary
from filingdesk.llm.near_duplicates import keep_one_of_each
from filingdesk.llm.packing import pack_documents
from filingdesk.llm.secret_scan import mask_secrets
from filingdesk.llm.source_mixing import mix_sources
from filingdesk.llm.toxicity import drop_toxic, fit_toxicity
from filingdesk.session import shared_root


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a model trained on the labelled ones calls toxic."""
    return drop_toxic(docs, fit_toxicity(read(spark, folder, "documents"), read(spark, folder, "labels")))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares most five-word shingles."""
    return keep_one_of_each(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask credentials in the texts; no document is dropped."""
    masked = mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def in_mixed_order(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Interleave the sources, small ones more often than their size says.  The order of the rows in the
    written files is the mix."""
    return mix_sources(docs, evenness=EVENNESS).select(*docs.columns)


def as_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each piece and its place in a training sequence; sequences follow the mix.

    ``docs`` is read from files.  Spark may read them in any order, so rows are put back by the names of the
    files, which are numbered, and their places there."""
    place = ["_metadata.file_name", "_metadata.row_index"]
    ordered = docs.select("doc_id", "text", *place).repartitionByRange("file_name", "row_index").sortWithinPartitions("file_name", "row_index")
    return pack_documents(ordered, vocabulary(), with_ids=True)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_copies),
    ("secrets", without_secrets),
    ("mixing", in_mixed_order),
    ("packing", as_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents; each is written to a new shared folder and read again.

    Null texts count as empty ones and stay, repeated rows of one doc_id become one, rows without a doc_id
    stay, further columns are carried up to the packing, and an empty table gives no pieces."""
    docs, place = read(spark, folder, "documents"), f"{shared_root(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{place}/{name}")
        docs = spark.read.parquet(f"{place}/{name}")
    return docs
