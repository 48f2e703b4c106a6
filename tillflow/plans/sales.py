"""Sales analytics over the current lines, without join fan-out.

A line counts once, in its newest delivered version (see
``tillflow.operators.versions``), so these totals are the true counterparts
of the published reports.  Each function takes the current lines in silver
form (``tillflow.plans.silver.current_silver``) and returns a lazy DataFrame;
the ``*_job`` wrappers read a tables folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions.labels import majority_label, segment_label
from tillflow.functions.money import MONEY, exact_money, exact_sum, to_usd
from tillflow.functions.time import week_start
from tillflow.plans.silver import current_silver
from tillflow.sources.tables import order_lines



def zero_money() -> F.Column:
    return F.lit(0).cast(MONEY)


def is_sold() -> F.Column:
    return F.col("Quantity") > 0


def revenue(where: F.Column | None = None) -> F.Column:
    """Exact decimal revenue, 0.00 when nothing is summed."""
    return F.coalesce(exact_sum("Amount", where), zero_money()).try_cast(MONEY)


def units(where: F.Column | None = None) -> F.Column:
    q = F.col("Quantity").cast("bigint")
    if where is not None:
        q = F.when(where, q)
    return F.coalesce(F.sum(q), F.lit(0).cast("bigint"))


def current_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_silver(order_lines(spark, tables_dir))


def true_sales_by_product(cur: DataFrame) -> DataFrame:
    return (cur.where(is_sold()).groupBy("SKU", "Style", "Category")
            .agg(F.count(F.lit(1)).alias("lines"), units().alias("units"), revenue().alias("revenue"))
            .withColumn("revenue_usd", to_usd("revenue"))
            .orderBy(F.col("revenue").desc(), F.col("SKU").asc_nulls_first(),
                     F.col("Style").asc_nulls_first(), F.col("Category").asc_nulls_first()))


def true_sales_by_category(cur: DataFrame) -> DataFrame:
    return (cur.where(is_sold()).groupBy("Category")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("Order_ID").alias("orders"),
                 units().alias("units"), revenue().alias("revenue"))
            .withColumn("revenue_usd", to_usd("revenue"))
            .orderBy(F.col("revenue").desc(), F.col("Category").asc_nulls_first()))


def true_sales_by_state(cur: DataFrame) -> DataFrame:
    return (cur.where(is_sold()).groupBy("Ship_State")
            .agg(F.count_distinct("Order_ID").alias("orders"), F.count(F.lit(1)).alias("lines"),
                 units().alias("units"), revenue().alias("revenue"))
            .orderBy(F.col("revenue").desc(), F.col("Ship_State").asc_nulls_first()))


def true_sales_by_segment(cur: DataFrame) -> DataFrame:
    return (cur.where(is_sold()).withColumn("segment", segment_label("B2B"))
            .groupBy("segment")
            .agg(F.count_distinct("Order_ID").alias("orders"), F.count(F.lit(1)).alias("lines"),
                 revenue().alias("revenue"))
            .withColumn("revenue_usd", to_usd("revenue"))
            .orderBy(F.col("revenue").desc(), "segment"))


def order_summary(cur: DataFrame) -> DataFrame:
    """One row per order: true line, unit and revenue totals from current lines.

    Order-level attributes come from the line with the greatest ``landed_at``
    (ties by the greatest numeric line id), chosen by ``max_by`` inside the
    same aggregation, so the plan has a single shuffle on ``Order_ID``.
    """
    pick = F.struct(F.col("landed_at"), F.col("id").try_cast("decimal(38,0)"))
    attrs = F.struct("Order_Date", "Order_Status", "Ship_State", "B2B")
    return (cur.groupBy("Order_ID")
            .agg(F.max_by(attrs, pick).alias("_a"),
                 F.count(F.lit(1)).alias("lines"),
                 units(is_sold()).alias("units"),
                 revenue(is_sold()).alias("revenue"))
            .select("Order_ID", F.col("_a.Order_Date").alias("order_date"),
                    F.col("_a.Order_Status").alias("status"), F.col("_a.Ship_State").alias("ship_state"),
                    F.col("_a.B2B").alias("b2b"), "lines", "units", "revenue"))


def daily_sales(cur: DataFrame) -> DataFrame:
    cancelled = F.when(F.col("Order_Status") == "Cancelled", F.col("Order_ID"))
    return (cur.where(F.col("Order_Date").isNotNull()).groupBy("Order_Date")
            .agg(F.count_distinct("Order_ID").alias("orders"),
                 F.count_if(is_sold()).alias("sold_lines"),
                 units(is_sold()).alias("units"),
                 revenue(is_sold()).alias("revenue"),
                 F.count_distinct(cancelled).alias("cancelled_orders"))
            .orderBy("Order_Date"))


def _sold_dated(cur: DataFrame) -> DataFrame:
    return cur.where(is_sold() & F.col("Order_Date").isNotNull())


def monthly_category_sales(cur: DataFrame) -> DataFrame:
    return (_sold_dated(cur).withColumn("month", F.trunc("Order_Date", "month"))
            .groupBy("month", "Category")
            .agg(F.count(F.lit(1)).alias("lines"), units().alias("units"), revenue().alias("revenue"))
            .orderBy("month", F.col("Category").asc_nulls_first()))


def weekly_revenue_growth(cur: DataFrame) -> DataFrame:
    """Week-over-week revenue growth per category.

    The previous week is found by an equi-join on ``(Category, week - 7)``
    rather than ``lag``, so a week without sales counts as 0.00 instead of
    silently comparing with an older week.  ``<=>`` keeps the NULL category.
    """
    weekly = (_sold_dated(cur).withColumn("week", week_start("Order_Date"))
              .groupBy("week", "Category").agg(revenue().alias("revenue")))
    prev = weekly.select(F.date_add("week", 7).alias("_week"), F.col("Category").alias("_cat"),
                         F.col("revenue").alias("_prev"))
    j = weekly.join(prev, (weekly["week"] == prev["_week"]) & weekly["Category"].eqNullSafe(prev["_cat"]),
                    "left")
    prev_rev = F.coalesce(F.col("_prev"), zero_money()).cast(MONEY)
    growth = F.when(prev_rev != 0, F.round((F.col("revenue") - prev_rev) / prev_rev * 100, 2))
    return (j.select("week", "Category", "revenue", prev_rev.alias("prev_revenue"),
                     growth.cast("double").alias("growth_pct"))
            .orderBy("week", F.col("Category").asc_nulls_first()))


def daily_revenue_series(cur: DataFrame) -> DataFrame:
    """Revenue of sold lines for every calendar day from the first to the last order date.

    Each day with sales also gives the days without any up to the next one, so
    the lines are read once; the window sees one row per day.
    """
    daily = _sold_dated(cur).groupBy(F.col("Order_Date").alias("day")).agg(revenue().alias("revenue"))
    last_empty = F.coalesce(F.date_sub(F.lead("day").over(Window.orderBy("day")), 1), "day")
    return (daily.withColumn("_last", last_empty)
            .select(F.posexplode(F.sequence("day", "_last")).alias("_n", "day"), "revenue")
            .select("day", F.when(F.col("_n") == 0, F.col("revenue")).otherwise(zero_money()).alias("revenue")))


def running_revenue_by_day(cur: DataFrame) -> DataFrame:
    """Daily revenue with the cumulative total and a trailing seven-day average.

    The window runs over the day series, one row per calendar day, so its
    single partition holds only a few thousand rows even for decades of data.
    """
    series = daily_revenue_series(cur)
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last7 = Window.orderBy("day").rowsBetween(-6, Window.currentRow)
    return (series.select(
        "day", "revenue",
        F.sum("revenue").over(upto).cast("decimal(22,2)").alias("cumulative_revenue"),
        F.round(F.sum("revenue").over(last7) / F.lit(7), 2).cast(MONEY).alias("avg_7d"))
        .orderBy("day"))


def status_breakdown(cur: DataFrame) -> DataFrame:
    return (cur.groupBy("Order_Status")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("Order_ID").alias("orders"),
                 units().alias("units"), revenue(is_sold()).alias("revenue"))
            .orderBy(F.col("lines").desc(), F.col("Order_Status").asc_nulls_first()))


def cancellation_rate_by_state(cur: DataFrame) -> DataFrame:
    return (cur.groupBy("Ship_State")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.col("Order_Status") == "Cancelled").alias("cancelled_lines"))
            .withColumn("cancel_rate", (F.col("cancelled_lines") / F.col("lines")).cast("double"))
            .orderBy(F.col("cancel_rate").desc(), F.col("Ship_State").asc_nulls_first()))


def fulfilment_channel_mix(cur: DataFrame) -> DataFrame:
    return (cur.where(is_sold()).groupBy("Fulfilment", "Sales_Channel", "Ship_Status")
            .agg(F.count_distinct("Order_ID").alias("orders"), F.count(F.lit(1)).alias("lines"),
                 units().alias("units"), revenue().alias("revenue"))
            .orderBy(F.col("revenue").desc(), "Fulfilment", "Sales_Channel", "Ship_Status"))


def size_mix_by_style(cur: DataFrame) -> DataFrame:
    per_size = cur.where(is_sold()).groupBy("Style", "Size").agg(units().alias("units"))
    style_total = F.sum("units").over(Window.partitionBy("Style"))
    return (per_size.withColumn("share", (F.col("units") / style_total).cast("double"))
            .orderBy(F.col("Style").asc_nulls_first(), F.col("units").desc(), F.col("Size").asc_nulls_first()))


def top_cities_per_state(cur: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` highest-revenue cities of each state (a per-group top-k report)."""
    per_city = (cur.where(is_sold()).groupBy("Ship_State", "Ship_City")
                .agg(revenue().alias("revenue"), F.count_distinct("Order_ID").alias("orders")))
    w = Window.partitionBy("Ship_State").orderBy(F.col("revenue").desc(), F.col("Ship_City").asc_nulls_first())
    return (per_city.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("Ship_State", "rank", "Ship_City", "revenue", "orders")
            .orderBy(F.col("Ship_State").asc_nulls_first(), "rank"))


def sku_rank_in_category(cur: DataFrame) -> DataFrame:
    per_sku = cur.where(is_sold()).groupBy("Category", "SKU").agg(revenue().alias("revenue"))
    by_cat = Window.partitionBy("Category")
    total = F.sum("revenue").over(by_cat)
    return (per_sku.select(
        "Category", "SKU", "revenue",
        F.rank().over(by_cat.orderBy(F.col("revenue").desc())).alias("rank"),
        F.when(total != 0, (F.col("revenue") / total).cast("double")).alias("share"))
        .orderBy(F.col("Category").asc_nulls_first(), "rank", "SKU"))


def revenue_rollup_state_city(cur: DataFrame) -> DataFrame:
    """State and city revenue with state subtotals and a grand total (``ROLLUP``)."""
    g = (cur.where(is_sold()).rollup("Ship_State", "Ship_City")
         .agg(revenue().alias("revenue"), F.count_distinct("Order_ID").alias("orders"),
              F.grouping_id().alias("_gid")))
    level = (F.when(F.col("_gid") == 0, F.lit("city")).when(F.col("_gid") == 1, F.lit("state"))
             .otherwise(F.lit("total")))
    return (g.select(level.alias("level"), "Ship_State", "Ship_City", "revenue", "orders")
            .orderBy(F.col("Ship_State").asc_nulls_last(), "level", F.col("Ship_City").asc_nulls_first()))


def category_size_cube(cur: DataFrame) -> DataFrame:
    """Units over every combination of category and size (``CUBE``)."""
    g = (cur.where(is_sold()).cube("Category", "Size")
         .agg(units().alias("units"), F.count(F.lit(1)).alias("lines"),
              F.grouping("Category").alias("_gc"), F.grouping("Size").alias("_gs")))
    return (g.select("Category", "Size", (F.col("_gc") == 0).alias("by_category"),
                     (F.col("_gs") == 0).alias("by_size"), "units", "lines")
            .orderBy(F.col("by_category").desc(), F.col("by_size").desc(),
                     F.col("Category").asc_nulls_first(), F.col("Size").asc_nulls_first()))


def promotion_ids(raw_col: str = "promotion_ids") -> F.Column:
    """Distinct, trimmed, non-empty promotion ids of a comma-separated list (empty for NULL)."""
    parts = F.transform(F.split(F.coalesce(F.col(raw_col), F.lit("")), ","), lambda x: F.trim(x))
    return F.array_distinct(F.filter(parts, lambda x: x != ""))


def promotion_usage(cur: DataFrame) -> DataFrame:
    """Per promotion id: lines, orders, units and revenue, a line counting fully for each of its ids."""
    exploded = cur.select("Order_ID", "Quantity", "Amount",
                          F.explode(promotion_ids()).alias("promotion_id"))
    return (exploded.groupBy("promotion_id")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("Order_ID").alias("orders"),
                 units(is_sold()).alias("sold_units"), revenue(is_sold()).alias("revenue"))
            .orderBy(F.col("lines").desc(), "promotion_id"))


def promo_vs_plain_by_category(cur: DataFrame) -> DataFrame:
    g = (cur.where(is_sold()).withColumn("has_promotion", F.size(promotion_ids()) > 0)
         .groupBy("Category", "has_promotion")
         .agg(F.count(F.lit(1)).alias("lines"), units().alias("units"), revenue().alias("revenue")))
    return (g.withColumn("avg_line_revenue", F.round(F.col("revenue") / F.col("lines"), 2).cast(MONEY))
            .orderBy(F.col("Category").asc_nulls_first(), "has_promotion"))


def basket_size_distribution(cur: DataFrame) -> DataFrame:
    per_order = cur.groupBy("Order_ID").agg(F.count_distinct("id").cast("int").alias("basket_lines"))
    dist = per_order.groupBy("basket_lines").agg(F.count(F.lit(1)).alias("orders"))
    return (dist.withColumn("share", (F.col("orders") / F.sum("orders").over(Window.partitionBy())).cast("double"))
            .orderBy("basket_lines"))


def b2b_share_by_state(cur: DataFrame) -> DataFrame:
    b2b = segment_label("B2B") == "B2B"
    g = (cur.where(is_sold()).groupBy("Ship_State")
         .agg(revenue().alias("revenue"), revenue(b2b).alias("b2b_revenue"),
              F.count_distinct("Order_ID").alias("orders"),
              F.count_distinct(F.when(b2b, F.col("Order_ID"))).alias("b2b_orders")))
    share = F.when(F.col("revenue") != 0, (F.col("b2b_revenue") / F.col("revenue")).cast("double"))
    return (g.select("Ship_State", "revenue", "b2b_revenue", share.alias("b2b_share"), "orders", "b2b_orders")
            .orderBy(F.col("revenue").desc(), "Ship_State"))


# Statuses that mean the shipment came back to the seller.
RETURNED_STATUSES = ["Shipped - Returned to Seller", "Shipped - Returning to Seller", "Shipped - Rejected by Buyer"]


def return_rate_by_category(cur: DataFrame) -> DataFrame:
    shipped = F.col("Order_Status").startswith("Shipped")
    returned = F.col("Order_Status").isin(RETURNED_STATUSES)
    g = (cur.where(shipped).groupBy("Category")
         .agg(F.count(F.lit(1)).alias("shipped_lines"), F.count_if(returned).alias("returned_lines")))
    return (g.withColumn("return_rate", (F.col("returned_lines") / F.col("shipped_lines")).cast("double"))
            .orderBy(F.col("return_rate").desc(), F.col("Category").asc_nulls_first()))


def service_level_by_state_orders(cur: DataFrame) -> DataFrame:
    g = (cur.groupBy("Ship_State")
         .agg(F.count_distinct(F.when(F.col("Ship_Status") == "Expedited", F.col("Order_ID"))).alias("Expedited"),
              F.count_distinct(F.when(F.col("Ship_Status") == "Standard", F.col("Order_ID"))).alias("Standard")))
    return (g.withColumn("More_Common_Status", majority_label("Expedited", "Standard"))
            .orderBy(F.col("Expedited").desc(), "Ship_State"))


# Statuses of a parcel that the courier holds and the buyer does not have yet.
IN_TRANSIT_STATUSES = ["Shipped", "Shipping", "Shipped - Picked Up", "Shipped - Out for Delivery"]


def courier_status_by_state(cur: DataFrame) -> DataFrame:
    """How the lines handed to the courier fared per state: delivered, in transit or neither."""
    handed = F.col("Delivery_Status") == "Shipped"
    g = cur.groupBy("Ship_State").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(handed).alias("courier_lines"),
        F.count_if(handed & (F.col("Order_Status") == "Shipped - Delivered to Buyer")).alias("delivered"),
        F.count_if(handed & F.col("Order_Status").isin(IN_TRANSIT_STATUSES)).alias("in_transit"))
    g = g.withColumn("undelivered", F.col("courier_lines") - F.col("delivered") - F.col("in_transit"))
    shares = [F.try_divide(F.col(c).cast("double"), F.col("courier_lines")).alias(f"{c}_share")
              for c in ("delivered", "in_transit", "undelivered")]
    return g.select("Ship_State", "lines", "courier_lines", *shares).orderBy("Ship_State")


def price_dispersion_by_sku(cur: DataFrame) -> DataFrame:
    g = (cur.where(is_sold() & (F.col("Amount") > 0)).groupBy("SKU")
         .agg(F.count(F.lit(1)).alias("lines"), F.min("Price").alias("min_price"),
              F.max("Price").alias("max_price"), F.avg("Price").alias("avg_price"),
              F.stddev_samp("Price").alias("stddev_price")))
    spread = (F.col("max_price") - F.col("min_price")) / F.col("max_price") * 100
    return g.withColumn("spread_pct", spread.cast("double")).orderBy(F.col("spread_pct").desc(), "SKU")


def postal_code_revenue(cur: DataFrame) -> DataFrame:
    code = F.regexp_replace(F.trim(F.col("Ship_Postal_Code")), r"\.0$", "")
    g = (cur.where(is_sold() & (F.col("Ship_Postal_Code") != "N/A"))
         .withColumn("postal_code", code)
         .where(F.col("postal_code").rlike(r"^[0-9]{6}\z"))
         .groupBy("postal_code")
         .agg(F.count_distinct("Order_ID").alias("orders"), F.count(F.lit(1)).alias("lines"),
              revenue().alias("revenue")))
    return g.orderBy(F.col("revenue").desc(), "postal_code")


def gold_dim_items_current(cur: DataFrame) -> DataFrame:
    """Deduplicated items dimension: one row per SKU with current attributes and last sold price."""
    pick = F.struct(F.col("landed_at"), F.col("id").try_cast("decimal(38,0)"))
    priced = is_sold() & (F.col("Amount") > 0)
    price_pick = F.when(priced, pick)
    g = (cur.groupBy("SKU")
         .agg(F.max_by(F.struct("Style", "Category", "Size", "ASIN"), pick).alias("_a"),
              F.count(F.lit(1)).alias("lines"),
              F.max_by(F.when(priced, F.col("Price")), price_pick).alias("last_price")))
    return g.select("SKU", "_a.Style", "_a.Category", "_a.Size", "_a.ASIN", "lines", "last_price").orderBy("SKU")


def sku_price_history(cur: DataFrame) -> DataFrame:
    """Validity periods of each SKU's lowest daily unit price (gaps-and-islands).

    A run is a maximal sequence of consecutive sales days with equal price;
    ``row_number`` minus the row number within (SKU, price) labels the runs.
    Windows are partitioned by SKU over the daily series, one row per SKU and
    sales day, so even the hottest SKU's partition is bounded by its days.
    """
    unit = F.round(exact_money("Amount") / F.col("Quantity"), 2).try_cast("decimal(12,2)")
    daily = (cur.where(is_sold() & (F.col("Amount") > 0) & F.col("Order_Date").isNotNull())
             .groupBy("SKU", "Order_Date").agg(F.min(unit).alias("unit_price")))
    by_sku = Window.partitionBy("SKU").orderBy("Order_Date")
    changed = F.coalesce(F.lag("unit_price").over(by_sku) != F.col("unit_price"), F.lit(True))
    runs = daily.withColumn("_run", F.sum(changed.cast("int")).over(
        by_sku.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (runs.groupBy("SKU", "_run")
            .agg(F.min("Order_Date").alias("valid_from"), F.max("Order_Date").alias("valid_to"),
                 F.first("unit_price").alias("unit_price"), F.count(F.lit(1)).cast("int").alias("days"))
            .select("SKU", "valid_from", "valid_to", "unit_price", "days")
            .orderBy("SKU", "valid_from"))
