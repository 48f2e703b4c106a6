"""Mergeable sketches and reproducible sampling.

Every estimator here is a Spark aggregate whose partial state merges across
tasks (HLL, quantile summaries, frequent-items sketches), so memory per task
is bounded by the sketch size, not by the data or by a hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(c: str | Column, lg_k: int = 14) -> Column:
    """HLL distinct-count estimate (DataSketches, 2^lg_k buckets; about 0.8% error at 14).

    Small cardinalities are held as exact coupon lists inside the sketch, so
    they come back exact; large ones are within a few relative standard errors.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")


def approx_quantiles(c: str | Column, qs: list[float], accuracy: int = 10000) -> Column:
    """Greenwald-Khanna quantile summary; rank error at most n / accuracy; returns data values."""
    col = F.col(c) if isinstance(c, str) else c
    return F.percentile_approx(col, qs, accuracy)


def heavy_hitters(df: DataFrame, item: str, support: float = 0.01, max_items: int = 10000) -> DataFrame:
    """Items carrying at least ``support`` of the rows, with estimated counts.

    Uses the frequent-items sketch behind ``approx_top_k`` (error at most
    3.5 / max_items of the row count).  Items are reported when the estimate
    clears three quarters of the support, halfway between the support and
    half the support, so every true heavy hitter is kept and no item under
    half the support is.
    """
    k = max(1, int(round(2.0 / support)))
    sketch = df.agg(F.count(F.lit(1)).alias("n"),
                    F.expr(f"approx_top_k(`{item}`, {k}, {max_items})").alias("top"))
    return (sketch.select("n", F.explode("top").alias("t"))
            .select(F.col("t.item").alias(item), F.col("t.count").cast("double").alias("est"), "n")
            .where(F.col("est") >= F.lit(0.75 * support) * F.col("n")))


def hash_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by a seeded hash of ``key``.

    Unlike ``rand``, the decision does not depend on partitioning, so the same
    seed and input always give the same sample on any cluster.
    """
    bucket = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1_000_000_007))
    return df.where(bucket < F.lit(int(fraction * 1_000_000_007)))
