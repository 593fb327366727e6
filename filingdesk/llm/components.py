"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Links are few beside the texts they come from, so each round reads them in fewer, fuller tasks.
LINKS_A_TASK = 10_000


def settled(rows: DataFrame) -> DataFrame:
    """Computed rows in as many partitions as they fill, so that what follows writes few small files."""
    rows = rows.checkpoint()
    return rows.coalesce(2 + rows.count() // LINKS_A_TASK)


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node it reaches, ``root``, from links (a, b) of long numbers.

    Each round links every larger neighbour of a node to the smallest one, then every node and its
    smaller neighbours to the smallest of these.  What remains in the end are stars around the roots,
    after a number of rounds that grows with the logarithm of the input.
    """
    edges = links.selectExpr("greatest(a, b) a", "least(a, b) b").where("a > b").distinct().checkpoint()
    tasks = 2 + edges.count() // LINKS_A_TASK
    edges = edges.coalesce(tasks)
    before = None
    while True:
        # Columns: a > b throughout.
        both = edges.union(edges.select("b", "a")).toDF("u", "v")
        least = both.groupBy("u").agg(F.min("v").alias("m")).selectExpr("u", "least(u, m) m")
        large = both.where("v > u").join(least, "u").selectExpr("v a", "m b").coalesce(tasks).distinct().coalesce(tasks)
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").selectExpr("b a", "m b").where("a > b").union(least.select("a", "m"))
        edges = small.coalesce(tasks).distinct().coalesce(tasks).checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.selectExpr("a node", "b root").union(edges.selectExpr("b", "b").distinct())
        before = now
