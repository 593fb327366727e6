"""The whole pipeline on the small test tables."""

import os

import pytest

import corpus_pipeline
from filingdesk.llm.jobs import read


def test_pipeline_packs_what_it_keeps(spark, data_dir):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    folder = f"{data_dir}/sf0.001"
    toxic = {r.doc_id for r in read(spark, folder, "labels").where("toxic = 1").collect()}
    packed = {r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").distinct().collect()}
    documents = read(spark, folder, "documents").count()
    assert 0.7 * documents < len(packed) < documents
    # A few dozen labels train a weaker model than the thousands of a real corpus.
    assert len(packed & toxic) <= 0.3 * len(toxic)
