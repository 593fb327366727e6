"""Cheap estimates with stated error bounds: sketches and hash sampling.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``), a fixed-size partial aggregate.
* Heavy hitters use a frequent-items sketch (``approx_top_k``): one pass, map-side merged, with
  no shuffle of keys and bounded state however many filers exist.
* Sampling hashes ``filename`` with a seed, so each staging row is in or out independently of
  partitioning, and the sample is drawn *before* deduplication: only the sampled filenames'
  rows are shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingdesk.functions import rules as R
from filingdesk.operators.dedup import build_staging

# Relative standard error of the HyperLogLog++ sketches.
FILERS_RSD = 0.01
FILENAMES_RSD = 0.005
# Items tracked by the frequent-items sketch; its count error is a small fraction of the rows.
TRACKED_ITEMS = 10_000


def approx_distinct_filers(staging: DataFrame, rsd: float = FILERS_RSD) -> DataFrame:
    """Per form type: estimated distinct non-NULL ciks, and the exact row count."""
    return staging.groupBy("form_type").agg(
        F.approx_count_distinct("cik", rsd).alias("filers"), F.count(F.lit(1)).alias("exact_rows")
    )


def approx_duplicate_count(raw: DataFrame, rsd: float = FILENAMES_RSD) -> DataFrame:
    """Exact row count and estimated surplus rows over distinct non-NULL filenames."""
    totals = raw.agg(F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("filename", rsd).alias("names"))
    return totals.select("rows", F.greatest(F.col("rows") - F.col("names"), F.lit(0)).cast("long").alias("surplus"))


def approx_top_filers(raw: DataFrame, share: float = 0.01, tracked: int = TRACKED_ITEMS) -> DataFrame:
    """Every cik holding at least ``share`` of all rows, with its estimated row count.

    At most ``2 / share`` ciks can hold half the share, so the sketch keeps that many candidates;
    a candidate is reported when its estimate reaches three quarters of the share, which admits
    every true heavy hitter and no cik below half the share while the sketch error stays under a
    quarter of the share.
    """
    k = max(1, math.ceil(2 / share))
    summary = raw.where(F.col("cik").isNotNull()).agg(
        F.count(F.lit(1)).alias("n_cik"),
        F.expr(f"approx_top_k(cik, {k}, {tracked})").alias("top"),
    )
    total = raw.select(F.count(F.lit(1))).scalar()
    items = summary.select(F.inline("top")).toDF("cik", "rows")
    return items.where(F.col("rows") >= F.lit(0.75 * share) * total).select("cik", F.col("rows").cast("long"))


def sample_mask(fraction: float, seed: int, key: str = "filename"):
    """True for about ``fraction`` of the distinct values of ``key``, fixed by ``seed``."""
    unit = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 53)) / float(1 << 53)
    return unit < fraction


def sampled_check_rates(raw: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Failure rates of the four format rules on a Bernoulli sample of staging rows.

    Sampling by filename before deduplication is the same as sampling staging rows, since each
    staging row is one filename; the same seed gives the same sample.
    """
    sample = build_staging(raw.where(sample_mask(fraction, seed)))
    rules = R.FORMAT_RULES
    counts = sample.agg(F.count(F.lit(1)).alias("n"), *[F.count_if(r.fails(R.clock("1970-01-01"))).alias(f"r{i}") for i, r in enumerate(rules)])
    rows = F.array(*[F.struct(F.lit(r.check).alias("check"), F.col(f"r{i}").alias("bad")) for i, r in enumerate(rules)])
    stacked = counts.select("n", F.inline(rows))
    rate = F.when(F.col("n") > 0, F.col("bad") / F.col("n")).otherwise(F.lit(0.0))
    return stacked.select("check", F.col("n").cast("long").alias("sampled"), rate.cast("double").alias("rate"))
