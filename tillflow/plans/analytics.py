"""Estimates, market baskets, co-purchase clusters and revenue anomalies over current lines."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.operators.graph import connected_components
from tillflow.operators.sketches import approx_distinct, approx_quantiles, hash_sample, heavy_hitters
from tillflow.plans.sales import daily_revenue_series, is_sold


def approx_distinct_orders_by_state(cur: DataFrame) -> DataFrame:
    """Estimated distinct orders per state from mergeable HLL sketches."""
    return (cur.groupBy("Ship_State").agg(approx_distinct("Order_ID").alias("approx_orders"))
            .orderBy(F.col("approx_orders").desc(), "Ship_State"))


def approx_amount_quantiles_by_category(cur: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of sold line amounts per category (rank error <= n/accuracy)."""
    g = (cur.where(is_sold() & F.col("Amount").isNotNull()).groupBy("Category")
         .agg(F.count(F.lit(1)).alias("lines"),
              approx_quantiles("Amount", [0.5, 0.9, 0.99], accuracy).alias("_q")))
    return (g.select("Category", "lines", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                     F.col("_q")[2].alias("p99"))
            .orderBy(F.col("Category").asc_nulls_first()))


def approx_top_skus(cur: DataFrame, support: float = 0.01) -> DataFrame:
    """Heavy-hitter SKUs (at least ``support`` of sold lines) with estimated line counts."""
    hh = heavy_hitters(cur.where(is_sold()), "SKU", support)
    return (hh.select("SKU", F.col("est").alias("est_lines"), (F.col("est") / F.col("n")).alias("est_share"))
            .orderBy(F.col("est_lines").desc(), "SKU"))


def stratified_line_sample(cur: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of current lines, the same fraction within every state.

    Each line is kept independently with probability ``fraction`` (a seeded
    hash of its id), which samples every state at that rate without
    collecting the list of states or sizing strata on the driver.
    """
    return (hash_sample(cur, "id", fraction, seed).select("id", "Order_ID", "Ship_State", "Amount")
            .orderBy("id"))


# ---------------------------------------------------------------- market baskets

def baskets(cur: DataFrame) -> DataFrame:
    """(Order_ID, SKU): the distinct SKUs of each order's sold current lines."""
    return cur.where(is_sold()).select("Order_ID", "SKU").distinct()


def default_min_orders(n_baskets: int) -> int:
    return max(2, math.ceil(0.0005 * n_baskets))


def pair_counts(basket: DataFrame, min_orders: int | F.Column) -> tuple[DataFrame, DataFrame]:
    """(item counts, frequent pair counts) by A-Priori.

    A pair can only reach ``min_orders`` baskets if both SKUs do, so baskets
    are first reduced to frequent SKUs; pairs are then formed inside each
    order from those SKUs only.  The frequent-SKU set is at most
    (basket entries / min_orders) rows, a bound the optimizer may broadcast.
    """
    items = basket.groupBy("SKU").agg(F.count(F.lit(1)).alias("orders"))
    frequent = items.where(F.col("orders") >= min_orders).select("SKU")
    kept = basket.join(frequent, "SKU", "left_semi")
    a = kept.select("Order_ID", F.col("SKU").alias("sku_a"))
    b = kept.select("Order_ID", F.col("SKU").alias("sku_b"))
    pairs = (a.join(b, "Order_ID").where(F.col("sku_a") < F.col("sku_b"))
             .groupBy("sku_a", "sku_b").agg(F.count(F.lit(1)).alias("orders"))
             .where(F.col("orders") >= min_orders))
    return items, pairs


def frequent_sku_pairs(cur: DataFrame, min_orders: int | None = None) -> DataFrame:
    """SKU pairs bought together in at least ``min_orders`` orders, with their support."""
    basket = baskets(cur)
    t = basket.select(F.count_distinct("Order_ID")).scalar()
    threshold = F.lit(min_orders) if min_orders is not None else F.greatest(F.lit(2), F.ceil(t * F.lit(0.0005)))
    _, pairs = pair_counts(basket, threshold)
    return (pairs.select("sku_a", "sku_b", "orders", (F.col("orders") / t).cast("double").alias("support"))
            .orderBy(F.col("orders").desc(), "sku_a", "sku_b"))


def sku_association_rules(cur: DataFrame, min_orders: int | None = None) -> DataFrame:
    """Both directions of every frequent pair, with confidence and lift."""
    basket = baskets(cur)
    t = basket.select(F.count_distinct("Order_ID")).scalar()
    threshold = F.lit(min_orders) if min_orders is not None else F.greatest(F.lit(2), F.ceil(t * F.lit(0.0005)))
    items, pairs = pair_counts(basket, threshold)
    both = (pairs.select(F.col("sku_a").alias("antecedent"), F.col("sku_b").alias("consequent"), "orders")
            .unionByName(pairs.select(F.col("sku_b").alias("antecedent"), F.col("sku_a").alias("consequent"),
                                      "orders")))
    ant = items.select(F.col("SKU").alias("antecedent"), F.col("orders").alias("_na"))
    con = items.select(F.col("SKU").alias("consequent"), F.col("orders").alias("_nc"))
    r = both.join(ant, "antecedent").join(con, "consequent")
    conf = F.col("orders") / F.col("_na")
    return (r.select("antecedent", "consequent", "orders", conf.cast("double").alias("confidence"),
                     (conf / (F.col("_nc") / t)).cast("double").alias("lift"))
            .orderBy(F.col("lift").desc(), "antecedent", "consequent"))


def co_purchase_components(cur: DataFrame, min_orders: int = 2) -> DataFrame:
    """Connected product clusters of the graph linking SKUs bought together in >= ``min_orders`` orders."""
    basket = baskets(cur)
    _, pairs = pair_counts(basket, F.lit(min_orders))
    vertices = basket.select(F.col("SKU").alias("v")).distinct()
    comp = connected_components(vertices, pairs.select(F.col("sku_a").alias("src"), F.col("sku_b").alias("dst")))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return (comp.join(sizes, "component").select(F.col("v").alias("SKU"), "component", "component_size")
            .orderBy(F.col("component_size").desc(), "component", "SKU"))


# ---------------------------------------------------------------- anomalies

def revenue_anomaly_days(cur: DataFrame, lookback: int = 28, threshold: float = 3.0) -> DataFrame:
    """Days whose revenue is more than ``threshold`` population SDs from the previous ``lookback`` days.

    Runs over the gap-filled daily series (one row per calendar day), so the
    un-partitioned window holds days, not lines.
    """
    series = daily_revenue_series(cur).withColumn("_x", F.col("revenue").cast("double"))
    w = Window.orderBy("day")
    prev = w.rowsBetween(-lookback, -1)
    s = series.select("day", "revenue", "_x",
                      F.row_number().over(w).alias("_k"),
                      F.avg("_x").over(prev).alias("mean_28d"),
                      F.stddev_pop("_x").over(prev).alias("sd_28d"))
    z = (F.col("_x") - F.col("mean_28d")) / F.col("sd_28d")
    return (s.where((F.col("_k") > lookback) & (F.col("sd_28d") > 0))
            .select("day", "revenue", "mean_28d", "sd_28d", z.alias("z"))
            .where(F.abs(F.col("z")) > threshold)
            .orderBy("day"))
