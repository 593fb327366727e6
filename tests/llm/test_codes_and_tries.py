"""Conversation tries, token ids and vector codes against plain versions on small made-up rows."""

import base64
import hashlib
import os
import random
import re

import numpy as np
import pytest
import tiktoken

from filingdesk.llm import conversation_trie as tries
from filingdesk.llm.byte_pairs import decode_ids, encode_texts
from filingdesk.llm.conversation_trie import conversation_trie
from filingdesk.llm.packing import SPLIT
from filingdesk.llm.vector_codes import compress_vectors, exact_products

TURNS = "conv_id long, turn long, role string, text string, depth int, key string"


def plain_trie(conversations):
    """The same nodes from all beginnings of all conversations; each has its turns as (role, text)."""
    members = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    rows = set()
    for path, convs in members.items():
        below = [p for p in members if p[: len(path)] == path]
        children = lambda p: [q for q in members if len(q) == len(p) + 1 and q[: len(p)] == p]
        saved = sum((len(members[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in below if p)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(path))
        parent = min(members[path[:-1]]) if path else None
        rows.add((min(convs), len(path), parent, len(convs), len(children(path)), sum(not children(p) for p in below), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("bits", [0, 2, 12])
def test_trie_matches_all_beginnings(spark, monkeypatch, bits):
    monkeypatch.setattr(tries, "BLOCK_BITS", bits)
    rng = random.Random(bits)
    # Made-up turns: few different ones, so that many conversations begin alike.
    say = lambda: (rng.choice(["user", "", "bot"]), rng.choice(["", "a b", "hello \t there  friend", "é"]))
    conversations = {k: [say() for _ in range(rng.randrange(5))] for k in range(90)} | {k: [("user", "a b")] * 3 for k in range(200, 260)}
    conversations |= {-5: [], 300: [("user", "a b")] * 40}
    rows = [(c, None if t == 0 else t, role or None, text or None, 1, "x") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    table = spark.createDataFrame([*rows, (None, 1, "user", "lost", 1, "x")], TURNS)
    nodes = conversation_trie(table, spark.createDataFrame([(c,) for c in conversations], "conv_id long")).collect()
    found = {(*r[:7], r.ends.hex()) for r in nodes}
    assert found == plain_trie(conversations) and len(nodes) == len(found)


def test_no_conversations_have_no_nodes(spark):
    assert conversation_trie(spark.createDataFrame([], TURNS)).count() == 0


def test_ids_are_those_of_the_library_and_decode_to_the_text(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(folder, "byte_bpe_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    plain = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(9)
    pieces = ["a", "I'll", "it's", " ", "  ", "\n", "\t", "é", "漢字", "　", "\x1c", "\x85", "12", "...", "🙂", "<|endoftext|>", "'"]
    texts = [None, "", " ", "<|endoftext|>", *("".join(rng.choices(pieces, k=n)) for n in (5, 50, 90_000, 200_000))]
    texts += ["word " * 20_000 + " " * 70_000 + "end", " " * 70_000, "x" * 150_000, "x" * 70_000 + "\n" * 140_000 + "y " * 40_000]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, decoded string")
    rows = decode_ids(encode_texts(docs, path), path).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert bytes(row.decoded) == text.encode()
        assert row.ids == plain.encode_ordinary(text)
    # Longer runs of white space than the library can search: the ids still decode to the text.
    long = "a" + " " * 1_500_000 + "b"
    row = decode_ids(encode_texts(spark.createDataFrame([(1, long)], "doc_id long, text string"), path), path).first()
    assert bytes(row.decoded) == long.encode() and len(row.ids) == 1_500_001
    assert encode_texts(docs.limit(0), path).count() == 0


def test_products_of_large_numbers_are_exact():
    rng = np.random.default_rng(3)
    x, y = rng.integers(-(1 << 28), 1 << 28, (2, 7, 5)), rng.integers(-(1 << 28), 1 << 28, (2, 5, 3))
    expected = [[[sum(int(a) * int(b) for a, b in zip(row, column, strict=True)) for column in y[k].T] for row in x[k]] for k in range(2)]
    assert exact_products(x, y).tolist() == expected


def plain_codes(vectors, parts, entries, rounds):
    """The same codes by comparing each part with each entry in Python's whole numbers."""
    whole = {k: [int(np.floor(4096 * x)) for x in v] for k, v in vectors.items()}
    width = len(next(iter(whole.values()))) // parts
    cut = {k: [tuple(v[p * width : (p + 1) * width]) for p in range(parts)] for k, v in whole.items()}
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    books = [[cut[k][p] for k in sorted(cut)[:entries]] for p in range(parts)]
    for turn in range(rounds + 1):
        codes = {k: [min(range(len(books[p])), key=lambda e: (apart(v[p], books[p][e]), e)) for p in range(parts)] for k, v in cut.items()}
        for p in range(parts if turn < rounds else 0):
            for e in range(len(books[p])):
                own = [cut[k][p] for k in cut if codes[k][p] == e]
                if own:
                    books[p][e] = tuple(sum(c) // len(own) for c in zip(*own, strict=True))
    return {k: (bytes(codes[k]), sum(apart(cut[k][p], books[p][codes[k][p]]) for p in range(parts))) for k in cut}, books


@pytest.mark.parametrize("size", [1.0, 5000.0])
def test_codes_match_plain_arithmetic(spark, size):
    rng = np.random.default_rng(4)
    vectors = {k: (rng.normal(size=8) * size).tolist() for k in range(60)}
    vectors |= {k: vectors[k % 7] for k in range(60, 80)}
    odd = [(90, None), (91, [None] * 8), (92, [float("nan")] * 8), (93, [float("inf")] * 8), (94, [1.0, 2.0]), (95, [])]
    rows = [(v, k, k % 3 or None, "x") for k, v in [*vectors.items(), *odd]]
    coded = compress_vectors(spark.createDataFrame(rows, "embedding array<double>, vec_id long, label int, code string"), parts=4, entries=5, rounds=3)
    expected, books = plain_codes(vectors, 4, 5, 3)
    found = {r.vec_id: (r.code and bytes(r.code), r.error) for r in coded.rows.collect()}
    assert found == expected | {94: (None, None), 95: (None, None)}
    assert coded.books.tolist() == [[list(e) for e in b] for b in books]


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5] * 9, 0), (1, [0.5] * 9, 0)], "vec_id long, embedding array<float>, label int")
    assert [bytes(r.code) for r in compress_vectors(table).rows.collect()] == [b"\0" * 8] * 2
    assert compress_vectors(table.limit(0)).rows.count() == 0
