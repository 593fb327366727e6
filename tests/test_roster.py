"""Roster flattening against a brute-force version using Python's json module."""

from __future__ import annotations

import json

from filingdesk.operators.roster import DEFAULT_GREETING, DEFAULT_NUMBER, DEFAULT_PEOPLE, json_flatten, roster_messages


def py_flatten(payload_id, status, body):
    try:
        doc = json.loads(body) if body is not None else None
    except ValueError:
        doc = None
    ok = status is not None and status < 400 and isinstance(doc, dict) and "number" in doc and "people" in doc and isinstance(doc["people"], list)
    if not ok:
        return [(payload_id, DEFAULT_NUMBER, i, c, n, True) for i, (c, n) in enumerate(DEFAULT_PEOPLE)]
    number = doc["number"]
    number = int(number) if isinstance(number, int) or (isinstance(number, str) and number.strip().lstrip("-").isdigit()) else None
    rows = []
    for i, p in enumerate(doc["people"]):
        p = p if isinstance(p, dict) else {}
        rows.append((payload_id, number, i, p.get("craft"), p.get("name"), False))
    return rows


# Made-up payloads for the test, covering each fallback case.
PAYLOADS = [
    (1, 200, '{"message": "success", "number": 2, "people": [{"craft": "A", "name": "Ann"}, {"craft": "B", "name": "Bo"}]}'),
    (2, 503, "<html><body>Service Unavailable</body></html>"),
    (3, 200, '{"number": 3, "people": [{"craft": "A"'),
    (4, 200, ""),
    (5, 200, None),
    (6, 200, '{"number": 1}'),
    (7, 200, '{"number": 1, "people": null}'),
    (8, 200, '{"number": 0, "people": []}'),
    (9, 200, '{"number": 9, "people": [{"craft": null, "name": "N\\u00e9e", "extra": 1}]}'),
    (10, 200, '{\n  "number": 1,\n  "people": [\n    {"name": "Pretty", "craft": "P"}\n  ]\n}'),
    (12, 200, '{"number": 2, "people": [{"craft": "A", "name": "Ann"}, 5, null, "x", "{\\"name\\": \\"no\\"}", [1]]}'),
    (13, 200, '{"number": 1, "people": []} junk'),
    (14, 200, '{"number": 1, "people": []}] , ['),
    (15, 200, '{"number": 1, "people": []}, {"a": 1}'),
    (16, 200, ' [{"number": 1, "people": []}] '),
    (11, 404, '{"number": 1, "people": [{"craft": "A", "name": "X"}]}'),
]


def test_json_flatten_matches_python(spark):
    df = spark.createDataFrame(PAYLOADS, "payload_id long, status int, body string")
    got = sorted(tuple(r) for r in json_flatten(df).collect())
    want = sorted(row for p in PAYLOADS for row in py_flatten(*p))
    assert got == want


def test_json_flatten_on_stored_payloads(spark, data_dir):
    df = spark.read.parquet(f"{data_dir}/odd/roster_payloads.parquet")
    got = sorted(tuple(r) for r in json_flatten(df).collect())
    want = sorted(row for r in df.collect() for row in py_flatten(r["payload_id"], r["status"], r["body"]))
    assert got == want


def test_messages(spark):
    df = spark.createDataFrame(PAYLOADS, "payload_id long, status int, body string")
    got = {(r["payload_id"], r["position"]): r["message"] for r in roster_messages(df).collect()}
    assert got[(1, 0)] == f"Ann is currently in space flying on the A! {DEFAULT_GREETING}"
    assert got[(9, 0)] == f"Née is currently in space flying on the None! {DEFAULT_GREETING}"
    assert got[(2, 11)] == f"Ye Guangfu is currently in space flying on the Tiangong! {DEFAULT_GREETING}"
    assert not any(k[0] == 8 for k in got)
