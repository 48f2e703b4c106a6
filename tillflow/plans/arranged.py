"""Stored layers arranged for how they are read: silver by order month, gold by join key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.plans.silver import gold_projection, to_silver
from tillflow.schemas import SILVER_COLUMNS, SILVER_SCHEMA
from tillflow.sources.batches import commit_run, pending, read_part
from tillflow.sources.catalog import new_run_id

MONTHLY = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SILVER_SCHEMA.fields) + ", source_file string, landed_at timestamp, month date"

#: Gold tables and the key each is bucketed by; the fact is stored once for either key.
BUCKETED = {"fact_by_order": ("fact_transactions", "Order_ID"), "fact_by_sku": ("fact_transactions", "SKU"), "dim_orders": ("dim_orders", "Order_ID"),
            "dim_shipments": ("dim_shipments", "Order_ID"), "dim_delivery": ("dim_delivery", "Order_ID"), "dim_itens": ("dim_itens", "SKU")}
BY_KEY = "sales_gold_by_key"


def add_by_month(raw: DataFrame, store: str) -> DataFrame:
    """Add every batch of ``raw`` not added before to silver, divided by order month, and return it.

    A run writes files for the months that its batches deliver and leaves all others as they are.  A month is dealt out to as many
    tasks as its rows need.
    """
    spark, new = raw.sparkSession, pending(raw, store)
    if not new.isEmpty():
        run = new_run_id()
        silver = to_silver(new, keep=["source_file", "landed_at"]).withColumn("month", F.trunc("Order_Date", "month"))
        silver.hint("rebalance", "month").write.partitionBy("month").parquet(f"{store}/silver/run_id={run}")
        commit_run(new, store, {"runs": spark.createDataFrame([(run,)], "run_id string")})
    return silver_by_month(spark, store)


def silver_by_month(spark: SparkSession, store: str) -> DataFrame:
    """Silver with lineage and ``month``, NULL for lines without a date; a filter on ``month`` reads that month's files only."""
    runs = read_part(spark, store, "runs", "run_id string")
    if runs.isEmpty():
        return spark.createDataFrame([], MONTHLY)
    return spark.read.schema(f"{MONTHLY}, run_id string").parquet(f"{store}/silver").join(runs, "run_id", "left_semi").drop("run_id")


def month_overview(silver: DataFrame) -> DataFrame:
    """Rows, batches and last landing of each stored month."""
    return silver.groupBy("month").agg(F.count("*").alias("rows"), F.count_distinct("source_file").alias("batches"), F.max("landed_at").alias("last_landed_at"))


def store_by_join_key(spark: SparkSession, silver: DataFrame, root: str, buckets: int = 64) -> DataFrame:
    """Store the gold tables bucketed and sorted by their join keys; returns the rows of each.

    Joins of a fact with a dimension on the key of both need no exchange.  ``buckets`` should let one bucket of
    the largest table fit a task; a table is replaced as a whole.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {BY_KEY}")
    run, counts = new_run_id(), []
    for name, (table, key) in BUCKETED.items():
        staged = f"{BY_KEY}.{name}_{run.replace('-', '_').lower()}"
        rows = gold_projection(silver.select(*SILVER_COLUMNS), table).repartition(buckets, key)
        rows.write.bucketBy(buckets, key).sortBy(key).option("path", f"{root}/{BY_KEY}/{name}/v-{run}").saveAsTable(staged)
        spark.sql(f"DROP TABLE IF EXISTS {BY_KEY}.{name}")  # external, so its files stay
        spark.sql(f"ALTER TABLE {staged} RENAME TO {BY_KEY}.{name}")
        counts.append((name, key, spark.table(f"{BY_KEY}.{name}").count()))
    return spark.createDataFrame(counts, "table_name string, join_key string, rows bigint")
