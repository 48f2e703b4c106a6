"""Month-by-month reports: closed months against later knowledge, causes of change, warehouse costs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.money import MONEY
from tillflow.plans.sales import RETURNED_STATUSES, is_sold, revenue, units, zero_money
from tillflow.plans.silver import to_silver


def month_close_revenue(raw: DataFrame) -> DataFrame:
    """Each month's revenue as known at its end, 30 days later and now.

    A version of a line holds from its landing until the next one lands, so one ordered pass over the
    versions tells which of them counted at any moment.
    """
    versions = Window.partitionBy("index").orderBy("landed_at", "source_file")
    lines = to_silver(raw.withColumn("_replaced", F.lead("landed_at").over(versions)), keep=["landed_at", "_replaced"])
    lines = lines.where(is_sold() & F.col("Order_Date").isNotNull()).withColumn("month", F.trunc("Order_Date", "month").cast("date"))

    def known(days_after_close: int) -> Column:
        moment = F.unix_date(F.date_add(F.add_months("month", 1), days_after_close)).cast("bigint") * 86_400_000_000
        return (F.unix_micros("landed_at") < moment) & (F.col("_replaced").isNull() | (F.unix_micros("_replaced") >= moment))

    views = lines.select("month", "Amount", known(0).alias("_close"), known(30).alias("_later"), F.col("_replaced").isNull().alias("_now"))
    months = (views.where("_close or _later or _now").groupBy("month")
              .agg(revenue(F.col("_close")).alias("revenue_at_close"), revenue(F.col("_later")).alias("revenue_after_30_days"),
                   revenue(F.col("_now")).alias("revenue_now")))
    at_close = F.col("revenue_at_close").cast("double")
    change = F.when(at_close != 0, (F.col("revenue_now") - F.col("revenue_at_close")).cast("double") / at_close * 100)
    return months.withColumn("change_pct", change).orderBy("month")


def _share(amount: Column, part: Column, whole: Column) -> Column:
    """``amount * part / whole`` with 15 decimals."""
    return (amount * part.cast("decimal(12,0)")).try_cast("decimal(24,2)") / whole.cast("decimal(12,0)")


def _cents(amount: Column) -> Column:
    """Rounded half-up to two places; parts such as thirds, cut off after 15 decimals, are made whole first."""
    return F.round(F.round(amount, 10), 2).try_cast(MONEY)


def revenue_change_drivers(cur: DataFrame) -> DataFrame:
    """Month-over-month revenue change per category, split into effects of volume, price and product mix.

    Volume is what the change in units would have brought at the old average price, price what the products
    sold in both months cost more or less, and mix the rest, new and dropped products included.
    """
    sold = cur.where(is_sold() & F.col("Order_Date").isNotNull()).withColumn("month", F.trunc("Order_Date", "month").cast("date"))
    per_sku = sold.groupBy("month", "Category", "SKU").agg(revenue().alias("r"), units().alias("q"))
    # every month's figures are stated twice: as its own and as the next month's earlier ones
    sides = per_sku.select("Category", "SKU", F.explode(F.array(
        F.struct("month", "r", "q", F.lit(None).cast(MONEY).alias("r0"), F.lit(None).cast("bigint").alias("q0")),
        F.struct(F.add_months("month", 1).alias("month"), F.lit(None).cast(MONEY).alias("r"), F.lit(None).cast("bigint").alias("q"),
                 F.col("r").alias("r0"), F.col("q").alias("q0")))).alias("x")).select("Category", "SKU", "x.*")
    paired = sides.groupBy("month", "Category", "SKU").agg(*[F.max(c).alias(c) for c in ("r", "q", "r0", "q0")])
    price = F.col("r") - _share(F.col("r0"), F.col("q"), F.col("q0"))
    totals = (paired.groupBy("month", "Category")
              .agg(*[F.sum(c).alias(c.upper()) for c in ("r", "q", "r0", "q0")], F.sum(price).alias("_price"))
              .where("Q is not null and Q0 is not null"))
    return (totals.select("month", "Category", (F.col("R") - F.col("R0")).try_cast(MONEY).alias("revenue_change"),
                          _cents(_share(F.col("R0").try_cast(MONEY), F.col("Q") - F.col("Q0"), F.col("Q0"))).alias("volume_effect"),
                          F.coalesce(_cents(F.col("_price")), zero_money()).alias("price_effect"))
            .withColumn("mix_effect", (F.col("revenue_change") - F.col("volume_effect") - F.col("price_effect")).try_cast(MONEY))
            .orderBy("month", F.col("Category").asc_nulls_first()))


def warehouse_provider_cost(rates: DataFrame, cur: DataFrame) -> DataFrame:
    """What shipping and returns of each month would have cost with either warehouse provider.

    ``rates`` is the cleaned price comparison.  A price that a provider does not state makes the cost NULL, not free.
    """
    shipped = cur.where(is_sold() & F.col("Order_Date").isNotNull() & F.col("Order_Status").startswith("Shipped"))
    goods = (shipped.groupBy(F.trunc("Order_Date", "month").cast("date").alias("month"))
             .agg(units().alias("units"), F.count_distinct("Order_ID").alias("orders"),
                  units(F.col("Order_Status").isin(RETURNED_STATUSES)).alias("returned_units")))
    priced = {"outbound_cost": ("Outbound (Per Unit)", "units"), "pick_pack_cost": ("Pick & Pack (Per Order)", "orders"),
              "returns_cost": ("Returns Processing", "returned_units")}
    prices = rates.groupBy("provider").agg(*[
        F.min_by("price", F.when(F.col("service") == service, F.col("row_index"))).alias(f"_{cost}") for cost, (service, _) in priced.items()])
    each = goods.withColumn("provider", F.explode(F.array(F.lit("A"), F.lit("B")))).join(prices, "provider", "left")
    costs = each.select("month", "provider", "units", "orders", "returned_units", *[
        (F.col(amount) * F.col(f"_{cost}")).try_cast(MONEY).alias(cost) for cost, (_, amount) in priced.items()])
    return costs.withColumn("total_cost", sum((F.col(c) for c in priced), F.lit(0)).try_cast(MONEY)).orderBy("month", "provider")
