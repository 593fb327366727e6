"""Vectors, URLs, mixing, packing and toxicity on small made-up rows."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from filingdesk.llm.embedding_groups import embedding_groups
from filingdesk.llm.packing import pack_documents
from filingdesk.llm.source_mixing import cycle_shares, fair_slots, mix_sources
from filingdesk.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from filingdesk.llm.url_filter import filter_urls


def test_embedding_groups_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(60, 16))
    vectors = [(c + rng.normal(scale=0.1, size=16)).tolist() for c in centres for _ in range(5)]
    vectors += [vectors[0], vectors[0], None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0], [2.0, 4.0]]
    labels = [k % 2 if k < 150 else None if k < 155 else 3 for k in range(len(vectors))]
    labels[300] = labels[301] = labels[0]
    rows = embedding_groups(spark.createDataFrame([(k, v, x) for k, (v, x) in enumerate(zip(vectors, labels, strict=True))], "vec_id long, embedding array<double>, label int")).collect()
    sound = lambda v: bool(v) and None not in v and np.isfinite(v).all() and any(v)
    expected = {}
    for a, v in enumerate(vectors):
        near = lambda b: a != b and labels[a] is not None and labels[a] == labels[b] and sound(vectors[b]) and len(v) == len(vectors[b]) and np.dot(v, vectors[b]) >= 0.93 * np.linalg.norm(v) * np.linalg.norm(vectors[b])
        expected[a] = sum(map(near, range(len(vectors)))) if sound(v) else 0
    found = {r.vec_id: r.n_links for r in rows}
    assert all(found[k] <= n for k, n in expected.items())
    assert sum(found.values()) >= 0.9 * sum(expected.values())
    assert found[300] == expected[300] and found[308] == 1


def test_url_rules(spark):
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/")]
    urls = ["http://a.example.com/en/1", "https://WWW.example.com/en/", "http://example.com/en", "http://x.com", "http://notexample.com/en/?q", "mailto:a", None, "://"]
    rows = filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules, "block").orderBy("page_id").collect()
    assert [(r.rule, r.verdict) for r in rows] == [("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("com/", "allow"), (None, "block"), ("com/", "allow"), *[(None, "block")] * 3]
    assert (rows[1].host, rows[1].path, rows[5].host) == ("www.example.com", "/en/", "")


@pytest.mark.parametrize("weights", [{"a": 5.0, "b": 3.0, "c": 0.7, "": 0.2}, {"a": 300.0} | {f"s{k}": 1.0 for k in range(600)}])
def test_every_source_stays_within_one_block_of_its_weight(weights):
    whole, slots = sum(weights.values()), 5000
    found = fair_slots(weights, {s: int(w * slots / whole) + 2 for s, w in weights.items()})
    ran = {int(slot): s for s, rows in found.items() for _, _, slot in rows}
    assert len(ran) == sum(map(len, found.values()))
    assert all(release <= slot < due for rows in found.values() for release, due, slot in rows)
    seen = dict.fromkeys(weights, 0)
    for slot in range(slots):
        seen[ran[slot]] += 1
        assert all(abs(seen[s] - (slot + 1) * w / whole) < 1 for s, w in weights.items())


def test_one_cycle_serves_a_mix_of_any_length(spark):
    weights = {"=a": 0.7, "=b": 0.2, "=c": 0.1}
    shares = cycle_shares(weights)
    assert all(abs(shares[s] / sum(shares.values()) - w) < 1e-4 for s, w in weights.items())
    slots = np.sort(np.concatenate([rows[:, 2] for rows in fair_slots(shares, shares).values()]))
    assert (slots == np.arange(sum(shares.values()))).all()
    assert cycle_shares({"=a": 1.0, "=b": 1e-12, "=c": float("inf")})["=b"] == 1 and cycle_shares({}) == {}

    # 200,000 blocks of one character, three cycles long.
    docs = spark.range(200_000).selectExpr("id AS doc_id", "'x' AS text", "CASE WHEN id % 10 < 7 THEN 'a' WHEN id % 10 < 9 THEN 'b' ELSE 'c' END AS source")
    target = spark.createDataFrame([(s[1:], w) for s, w in weights.items()], "source string, weight double")
    mixed = mix_sources(docs, target, block_chars=1).select("source", "slot").toPandas()
    assert mixed["slot"].is_unique and len(mixed) == 200_000
    place = np.arange(1, 200_001)
    for s, w in weights.items():
        assert np.abs((mixed["source"] == s[1:]).cumsum() - place * w).max() < 4


def test_mixing_many_sources_follows_their_sizes(spark):
    rows = [(k, "x" * 100, "large" if k % 3 == 0 else f"small{k % 900}") for k in range(3600)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), block_chars=100).collect()
    large = [r.source == "large" for r in mixed]
    assert len(large) == 3600 and all(r.release_slot <= r.slot < r.due_slot for r in mixed)
    assert all(abs(sum(large[:k]) - k / 3) < 3 for k in range(0, 3600, 50))


def test_mixing_reads_small_sources_more_often_than_their_size(spark):
    rows = [(k, "x" * 100, "large" if k % 10 else "small") for k in range(1000)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), block_chars=100, evenness=0.5).collect()
    small = [r.source == "small" for r in mixed]
    # Weights are the roots of 100 and 900, so that a quarter of each stretch is small until it ends.
    assert len(small) == 1000 and sum(small) == 100
    assert all(abs(sum(small[:k]) - k / 4) < 3 for k in range(0, 400, 20))


def test_mixing_keeps_all_rows(spark):
    rows = [(k, "text " * (k % 9), "large" if k % 3 else None) for k in range(500)] + [(7, None, "small"), (7, None, "small")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(docs, block_chars=200)
    assert sorted(map(str, mixed.select(docs.columns).collect())) == sorted(map(str, docs.collect()))
    assert mixed.where("slot is null").count() == 0
    assert mix_sources(docs.limit(0)).count() == 0


def test_packing_is_whole_and_tight(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(4)
    texts = [None, "", "  two  spaces \n", "é <|endoftext|>", "<|endoftext|> a<|endoftext|>\n", "a" + " " * 1_000_000 + "b", *(" ".join(f"word{rng.randrange(99)}" for _ in range(rng.randrange(900))) for _ in range(60))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    pieces = pack_documents(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), with_ids=True).collect()
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for key, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == key), key=lambda p: p.start)
        assert sum((p.ids for p in own), []) == [*plain.encode(text or "", add_special_tokens=False).ids, 0]
    sequences = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert max(sequences.values()) <= 1024 and len(sequences) * 1024 - sum(sequences.values()) < 1024


def test_toxicity_knows_unseen_spellings(spark):
    rng = random.Random(6)
    # Made-up rude word with made-up endings; those of the scored texts were not trained on.
    text = lambda rude: " ".join([f"calm{rng.randrange(300)}" for _ in range(40)] + rude)
    rows = [(k, text([f"grumblefu{'abcdefgh'[k % 8]}"] if k % 2 else []), k % 2) for k in range(1500)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(None, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(1, None)], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels)
    new = spark.createDataFrame([(0, text(["grumblefuzz"])), (1, text([])), (2, None), (3, "")], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in score_toxicity(new, model).collect()}
    assert scores[0] > 0.5 > max(scores[1], scores[2], scores[3])
    assert {r.doc_id for r in drop_toxic(new, model).collect()} == {1, 2, 3}
