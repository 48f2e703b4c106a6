"""The published sales reports over the gold star schema.

These reproduce the long-standing report arithmetic exactly, including its
join fan-out: the dimensions are not deduplicated, so a sold line is counted
once per dimension row of its SKU or order.  The totals are therefore NOT true
revenue; ``tillflow.plans.sales`` holds the uninflated counterparts.  The
joins are evaluated by ``fanout_join_totals`` from per-key aggregates, which
gives the same numbers as the row-level join at a fraction of the cost.

Every function takes gold tables (stored or derived) and returns a lazy
DataFrame sorted as published; ties are broken on the group keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.labels import majority_label, segment_label
from tillflow.functions.money import exact_money, round_money, to_decimal, to_usd
from tillflow.operators.fanout import fanout_join_totals, fanout_self_totals
from tillflow.plans.silver import gold_projection, to_silver
from tillflow.sources.tables import order_lines


def sold(fact: DataFrame) -> DataFrame:
    """Fact lines that sold: quantity above zero (NULL, zero and returns excluded)."""
    return fact.where(F.col("Quantity") > 0)


def known_country(shipments: DataFrame) -> DataFrame:
    """Shipments whose country is known (not the N/A sentinel)."""
    return shipments.where(F.col("Ship_Country") != "N/A")


def _product_sums() -> dict[str, F.Column]:
    return {"q": F.col("Quantity").cast("bigint"), "a": exact_money("Amount")}


def _revenue_sums() -> dict[str, F.Column]:
    return {"a": exact_money("Amount")}


def _product_report(t: DataFrame) -> DataFrame:
    return (t.select("SKU", "Style", "Category", F.col("q").alias("Total_Quantity_Sold"),
                     to_decimal("a").alias("Total_Revenue"), to_usd("a").alias("Total_Revenue_Dolar"))
            .orderBy(F.col("Total_Revenue").desc_nulls_last(), F.col("SKU").asc_nulls_first(),
                     F.col("Style").asc_nulls_first(), F.col("Category").asc_nulls_first()))


def _category_report(t: DataFrame) -> DataFrame:
    rounded = F.round(F.col("a"), 2)
    return (t.select("Category", F.col("q").alias("Total_Quantity_Sold"),
                     rounded.cast("double").alias("Total_Revenue"), to_usd(rounded).alias("Total_Revenue_Dolar"))
            .orderBy(F.col("Total_Revenue").desc_nulls_last(), F.col("Category").asc_nulls_first()))


def _region_report(t: DataFrame) -> DataFrame:
    return t.orderBy(F.col("Total_Shipments").desc(), F.col("Ship_Country").asc_nulls_first(),
                     F.col("Ship_State").asc_nulls_first(), F.col("Ship_Status").asc_nulls_first())


def _segment_report(t: DataFrame, dollars_from_rounded: bool) -> DataFrame:
    rounded = F.round(F.col("a"), 2)
    dollars = to_usd(rounded) if dollars_from_rounded else to_usd("a")
    return (t.select(segment_label("B2B").alias("B2B_BC2"), "Total_Orders",
                     rounded.cast("double").alias("Total_Revenue"), dollars.alias("Total_Revenue_Dolar"),
                     F.col("B2B").alias("_flag"))
            .orderBy(F.col("Total_Revenue").desc_nulls_last(), F.col("_flag").asc_nulls_first())
            .drop("_flag"))


def _state_report(t: DataFrame) -> DataFrame:
    return (t.select("Ship_State", "Total_Orders", round_money("a").alias("Total_Revenue"))
            .orderBy(F.col("Total_Revenue").desc_nulls_last(), F.col("Ship_State").asc_nulls_first()))


def sales_by_product(fact: DataFrame, items: DataFrame) -> DataFrame:
    """Units and revenue of sold lines per SKU, style and category, with fan-out."""
    return _product_report(fanout_join_totals(sold(fact), items, "SKU", ["SKU", "Style", "Category"], _product_sums()))


def sales_by_category(fact: DataFrame, items: DataFrame) -> DataFrame:
    """Units and revenue of sold lines per category, with fan-out; dollars from the rounded total."""
    return _category_report(fanout_join_totals(sold(fact), items, "SKU", ["Category"], _product_sums()))


def shipments_by_region(fact: DataFrame, shipments: DataFrame) -> DataFrame:
    """Joined rows per known country, state and service level (no quantity filter)."""
    return _region_report(fanout_join_totals(
        fact, known_country(shipments), "Order_ID", ["Ship_Country", "Ship_State", "Ship_Status"], {},
        pair_count="Total_Shipments"))


def _segment_totals(fact: DataFrame, orders: DataFrame) -> DataFrame:
    return fanout_join_totals(sold(fact), orders, "Order_ID", ["B2B"], _revenue_sums(), distinct_keys="Total_Orders")


def sales_by_segment(fact: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct orders and revenue per raw B2B flag, labelled B2B or B2C, with fan-out.

    Groups are the raw flag values, so 'True', 'TRUE' and NULL are separate
    rows that all carry the label 'B2B'.  Dollars come from the rounded total.
    """
    return _segment_report(_segment_totals(fact, orders), dollars_from_rounded=True)


def segment_revenue_usd(fact: DataFrame, orders: DataFrame) -> DataFrame:
    """Chart data: the segment report with dollars from the unrounded revenue sum."""
    return _segment_report(_segment_totals(fact, orders), dollars_from_rounded=False)


def sales_by_state(fact: DataFrame, shipments: DataFrame) -> DataFrame:
    """Joined row count and revenue of sold lines per destination state, with fan-out."""
    return _state_report(fanout_join_totals(sold(fact), shipments, "Order_ID", ["Ship_State"], _revenue_sums(),
                                            pair_count="Total_Orders"))


def service_level_counts(shipments: DataFrame) -> DataFrame:
    """Expedited and Standard row counts per state in one aggregation pass."""
    return (shipments.groupBy("Ship_State")
            .agg(F.count_if(F.col("Ship_Status") == "Expedited").alias("Expedited"),
                 F.count_if(F.col("Ship_Status") == "Standard").alias("Standard"))
            .withColumn("More_Common_Status", majority_label("Expedited", "Standard")))


def service_level_by_state(shipments: DataFrame) -> DataFrame:
    """Expedited and Standard shipment rows per state and the more common one."""
    return service_level_counts(shipments).orderBy(F.col("Expedited").desc(),
                                                   F.col("Ship_State").asc_nulls_first())


def top_states_by_volume(shipments: DataFrame, k: int = 10) -> DataFrame:
    """Chart data: service-level counts of the ``k`` busiest states.

    A top-k: Spark plans it as ``TakeOrderedAndProject``, keeping k rows per task.
    """
    t = service_level_counts(shipments)
    return (t.orderBy((F.col("Expedited") + F.col("Standard")).desc(),
                      F.col("Ship_State").asc_nulls_first())
            .limit(k))


# ---------------------------------------------------------------- jobs over a tables folder
#
# When the gold tables are not stored, the fact and every dimension are
# projections of the same silver rows, so each fan-out report is answered
# in a single scan with ``fanout_self_totals``; the functions above take
# stored gold tables and join their per-key aggregates.

def _silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return to_silver(order_lines(spark, tables_dir))


def gold_frames(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The five gold tables derived lazily from the landed order lines."""
    silver = _silver(spark, tables_dir)
    return {name: gold_projection(silver, name)
            for name in ("dim_orders", "dim_itens", "dim_shipments", "dim_delivery", "fact_transactions")}


def _sold_where() -> F.Column:
    return F.col("Quantity") > 0


def sales_by_product_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _product_report(fanout_self_totals(_silver(spark, tables_dir), "SKU", ["SKU", "Style", "Category"],
                                              _sold_where(), None, _product_sums()))


def sales_by_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _category_report(fanout_self_totals(_silver(spark, tables_dir), "SKU", ["Category"],
                                               _sold_where(), None, _product_sums()))


def shipments_by_region_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _region_report(fanout_self_totals(
        _silver(spark, tables_dir), "Order_ID", ["Ship_Country", "Ship_State", "Ship_Status"],
        None, F.col("Ship_Country") != "N/A", {}, pair_count="Total_Shipments"))


def _segment_self_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fanout_self_totals(_silver(spark, tables_dir), "Order_ID", ["B2B"], _sold_where(), None,
                              _revenue_sums(), distinct_keys="Total_Orders")


def sales_by_segment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _segment_report(_segment_self_totals(spark, tables_dir), dollars_from_rounded=True)


def segment_revenue_usd_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _segment_report(_segment_self_totals(spark, tables_dir), dollars_from_rounded=False)


def sales_by_state_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _state_report(fanout_self_totals(_silver(spark, tables_dir), "Order_ID", ["Ship_State"], _sold_where(),
                                            None, _revenue_sums(), pair_count="Total_Orders"))


def service_level_by_state_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return service_level_by_state(gold_frames(spark, tables_dir)["dim_shipments"])


def top_states_by_volume_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return top_states_by_volume(gold_frames(spark, tables_dir)["dim_shipments"], k)
