"""Sales totals per state, kept current by what each landing batch changes.

A restated line takes its old version out of the totals and puts the new one
in.  Orders are counted through their sold lines: an order enters a state's
count with its first sold line there and leaves with its last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions.money import ADDEND, MONEY, exact_money
from tillflow.plans.silver import to_silver
from tillflow.sources.batches import commit_run, pending, read_part

LINES = f"id string, Order_ID string, Ship_State string, lines int, units bigint, revenue {ADDEND}, landed_at timestamp, source_file string"
CHANGES = f"source_file string, landed_at timestamp, Ship_State string, orders bigint, lines bigint, units bigint, revenue {MONEY}"
BATCH = ["landed_at", "source_file"]


def line_values(raw: DataFrame) -> DataFrame:
    """What each landed version of a line adds to its state's totals, once per batch; an unsold line adds nothing.

    The rows are dealt out by line, as all later steps by line need them.
    """
    silver = to_silver(raw, keep=BATCH)
    sold = F.coalesce(F.col("Quantity") > 0, F.lit(False))
    return silver.select(
        "id", "Order_ID", "Ship_State", sold.cast("int").alias("lines"), F.when(sold, F.col("Quantity")).otherwise(0).cast("bigint").alias("units"),
        F.when(sold, F.coalesce(exact_money("Amount"), F.lit(0))).otherwise(0).cast(ADDEND).alias("revenue"), *BATCH).repartition("id").dropDuplicates(["id", *BATCH])


def changes_by_batch(values: DataFrame) -> DataFrame:
    """Per batch and state the change of its orders, lines, units and revenue, zero rows left out."""
    by_line = Window.partitionBy("id").orderBy(*BATCH)
    measures = ["lines", "units", "revenue"]
    was = values.withColumn("old", F.lag(F.struct("Order_ID", "Ship_State", *measures)).over(by_line))
    came = was.select(*BATCH, "Order_ID", "Ship_State", *measures)
    went = was.where("old is not null").select(*BATCH, "old.Order_ID", "old.Ship_State", *[(-F.col(f"old.{m}")).alias(m) for m in measures])
    moved = came.unionByName(went).repartition("Order_ID", "Ship_State").groupBy(*BATCH, "Order_ID", "Ship_State").agg(*[F.sum(m).alias(m) for m in measures])
    # sold lines of an order in a state, after each batch that touches them
    so_far = F.sum("lines").over(Window.partitionBy("Order_ID", "Ship_State").orderBy(*BATCH).rowsBetween(Window.unboundedPreceding, 0))
    counted = moved.withColumn("held", so_far).withColumn("orders", (F.col("held") > 0).cast("int") - (F.col("held") - F.col("lines") > 0).cast("int"))
    totals = counted.groupBy(*BATCH, "Ship_State").agg(*[F.sum(m).cast("bigint").alias(m) for m in ("orders", "lines", "units")], F.sum("revenue").cast(MONEY).alias("revenue"))
    return totals.where("orders != 0 or lines != 0 or units != 0 or revenue != 0").select("source_file", "landed_at", "Ship_State", "orders", "lines", "units", "revenue")


def _newest(lines: DataFrame) -> DataFrame:
    columns = lines.columns
    return lines.groupBy("id").agg(F.max_by(F.struct(*columns), F.struct(*BATCH)).alias("line")).select("line.*")


def state_changes(spark: SparkSession, store: str) -> DataFrame:
    """The log of changes, by batch and state."""
    return read_part(spark, store, "changes", CHANGES)


def state_totals(spark: SparkSession, store: str) -> DataFrame:
    """Orders, lines, units and revenue per state as of the last committed run."""
    sums = [F.sum(m).cast(kind).alias(m) for m, kind in (("orders", "bigint"), ("lines", "bigint"), ("units", "bigint"), ("revenue", MONEY))]
    return state_changes(spark, store).groupBy("Ship_State").agg(*sums).where("lines != 0")


def apply_changes(raw: DataFrame, store: str) -> DataFrame:
    """Apply every batch of ``raw`` not applied before, and return the log of changes.

    Of the stored lines only those of orders that the batches touch take part.  A version older than the stored one changes nothing, so batches may come in any
    order and end in the same totals; one applied twice changes nothing either.
    """
    spark = raw.sparkSession
    new = pending(raw, store)
    if new.isEmpty():
        return state_changes(spark, store)
    stored, values = _newest(read_part(spark, store, "lines", LINES)), line_values(new)
    at = stored.select("id", F.struct(*BATCH).alias("stored_at"))
    fresh = values.join(at, "id", "left").where(F.col("stored_at").isNull() | (F.struct(*BATCH) > F.col("stored_at"))).drop("stored_at")
    touched = fresh.select("id").distinct()
    orders = fresh.select("Order_ID").unionByName(stored.join(touched, "id", "left_semi").select("Order_ID")).distinct()
    before = stored.join(orders, "Order_ID", "left_semi").select(
        *[c for c in fresh.columns if c not in BATCH], F.lit("1900-01-01").cast("timestamp").alias("landed_at"), F.lit("").alias("source_file"))
    changes = changes_by_batch(fresh.unionByName(before)).where("source_file != ''")
    commit_run(new, store, {"lines": _newest(fresh), "changes": changes})
    return state_changes(spark, store)
