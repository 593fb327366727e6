"""Jobs that prepare a corpus: each takes a session and the folder of its Parquet tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingdesk.llm.byte_pairs import decode_ids, encode_texts
from filingdesk.llm.embedding_groups import embedding_groups
from filingdesk.llm.line_rules import judge_lines
from filingdesk.llm.near_duplicates import near_duplicates
from filingdesk.llm.packing import pack_documents
from filingdesk.llm.personal_data import find_personal_data
from filingdesk.llm.repeated_spans import remove_repeated
from filingdesk.llm.secret_scan import scan_secrets
from filingdesk.llm.source_mixing import mix_sources
from filingdesk.llm.toxicity import TOXIC_FROM, fit_toxicity, score_toxicity
from filingdesk.llm.url_filter import filter_urls
from filingdesk.llm.vector_codes import compress_vectors

#: Documents whose hash has this remainder are never trained on, so that scores can be judged on them.
FOLDS, HELD_OUT = 4, 2
#: Small sources are read more often than their size says: their weight is the root of it.
EVENNESS = 0.5
#: Errors of so many labels at most are sent to every task; more are joined by a shuffle.
FEW_LABELS = 100_000
URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def vocabulary() -> str:
    """The ranks of the byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def held_out() -> F.Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == HELD_OUT


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps without the passages of earlier documents."""
    return remove_repeated(read(spark, folder, "documents"), with_text=False)


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors of one label that point almost the same way."""
    return embedding_groups(read(spark, folder, "embeddings"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, interleaved at weights halfway between the sources' sizes and equal shares."""
    return mix_sources(read(spark, folder, "documents"), evenness=EVENNESS)


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the line rules for each document."""
    return judge_lines(read(spark, folder, "documents"), with_text=False).drop("clean_text")


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document."""
    return scan_secrets(read(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the URL rules allow."""
    return filter_urls(read(spark, folder, "pages"), URL_RULES)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in each document."""
    return find_personal_data(read(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, by a model that never saw the labels of the held-out quarter."""
    docs = read(spark, folder, "documents")
    model = fit_toxicity(docs, read(spark, folder, "labels").where(~held_out()))
    return score_toxicity(docs, model).select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens."""
    return pack_documents(read(spark, folder, "documents"), vocabulary())


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their four-word shingles."""
    return near_duplicates(read(spark, folder, "documents"), size=4)


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """How many ids each document has, with digests of the ids and of the bytes that they decode to."""
    decoded = decode_ids(encode_texts(read(spark, folder, "documents"), vocabulary()), vocabulary())
    joined = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(joined.cast("binary"), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The code and error of each vector, the error of all vectors of its label, and a digest of the codebooks."""
    coded = compress_vectors(read(spark, folder, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, coded.books.ravel().tolist())).encode()).hexdigest()
    rows = coded.rows.withColumn("code", F.lower(F.hex("code"))).checkpoint()
    errors = rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")).checkpoint()
    if errors.count() <= FEW_LABELS:
        errors = F.broadcast(errors)
    return rows.join(errors, F.col("label").eqNullSafe(F.col("of"))).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
