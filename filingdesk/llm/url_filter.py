"""Allow or block URLs by rules on hosts and paths; the longest fitting rule wins.

Rules lie in a trie over the labels of the host from the last to the first, then over the segments
of the path, so that one walk along a URL meets every rule that fits it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rule = tuple[str, str]
#: Rules travel to every task; a longer list should be joined instead.
MOST_RULES = 1_000_000
#: In a node, what lies under these keys: the rest of the trie for paths, and the rule that ends there.
PATHS, RULE = 0, 1


def build_trie(rules: Sequence[Rule]) -> dict:
    """``rules``: (verdict, prefix), such as ("block", "example.com/en/").  A prefix is a host and a
    path that ends with a slash; a later rule with the same prefix replaces an earlier one."""
    if len(rules) > MOST_RULES:
        raise ValueError(f"{len(rules)} rules are too many to send to every task; at most {MOST_RULES}")
    root: dict = {}
    for verdict, prefix in rules:
        host, slash, path = prefix.partition("/")
        if not host or not slash or path and not path.endswith("/"):
            raise ValueError(f"a rule is a host and a path that ends with a slash, not {prefix!r}")
        node = root
        for label in reversed(host.lower().split(".")):
            node = node.setdefault(label, {})
        node = node.setdefault(PATHS, {})
        for segment in path.split("/")[:-1]:
            node = node.setdefault(segment, {})
        node[RULE] = (prefix, verdict)
    return root


def longest_rule(trie: dict, host: str, path: str) -> tuple[str, str] | tuple[None, None]:
    """The fitting rule with the most host labels, and of those the one with the longest path."""
    best, node = (None, None), trie
    if not path.startswith("/"):
        return best
    segments = path.split("/")[1:-1]
    for label in reversed(host.split(".")):
        node = node.get(label)
        if node is None:
            break
        below = node.get(PATHS)
        if below:
            found = below.get(RULE)
            for segment in segments:
                below = below.get(segment)
                if below is None:
                    break
                found = below.get(RULE, found)
            best = found or best
    return best


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path; both are empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substr(url, instr(url, '://') + 3)"))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def filter_urls(pages: DataFrame, rules: Sequence[Rule], otherwise: str = "allow") -> DataFrame:
    """Host, path, rule and verdict of each row of ``pages`` (page_id, url).

    A URL without a fitting rule gets the verdict ``otherwise`` and a null rule, and so does a null
    URL.  Repeated rows are judged one by one; other columns are ignored.
    """
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    @F.pandas_udf("rule string, verdict string")
    def judged(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for host, path in parts:
            found = [longest_rule(trie.value, h, p) for h, p in zip(host, path, strict=True)]
            yield pd.DataFrame({"rule": [r for r, _ in found], "verdict": [v or otherwise for _, v in found]}, dtype=object)

    host, path = url_parts(F.col("url"))
    split = pages.select("page_id", "url").select("page_id", host.alias("host"), path.alias("path"))
    return split.withColumn("judged", judged("host", "path")).select("page_id", "host", "path", "judged.rule", "judged.verdict")
