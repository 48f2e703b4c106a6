"""A star schema whose dimensions hold one row per key, so that joins count every line once.

The four tables are staged together, checked against one another, and only
then published.  The bare projections in ``sales_gold`` stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.money import MONEY
from tillflow.plans.sales import gold_dim_items_current, is_sold, revenue
from tillflow.schemas import GOLD_COMMENTS, GOLD_TABLES
from tillflow.sources.catalog import new_run_id, register_table

NAMESPACE = "sales_star"
KEYS = {"transactions": "Transaction_ID", "orders": "Order_ID", "shipments": "Order_ID", "items": "SKU"}


class BrokenLawError(RuntimeError):
    """The staged tables contradict one another; nothing was published."""


def _newest_of_order(current: DataFrame, table: str) -> DataFrame:
    columns = [dst for dst, _ in GOLD_TABLES[table]]
    newest = F.struct("landed_at", F.col("id").try_cast("decimal(38,0)"))
    return current.groupBy("Order_ID").agg(F.max_by(F.struct(*columns), newest).alias("line")).select("line.*")


def star_tables(current: DataFrame) -> dict[str, DataFrame]:
    """The four tables from the current lines in silver form."""
    fact = [F.col(src).alias(dst) for dst, src in GOLD_TABLES["fact_transactions"]]
    return {"transactions": current.select(*fact, "Delivery_Status"), "orders": _newest_of_order(current, "dim_orders"),
            "shipments": _newest_of_order(current, "dim_shipments"), "items": gold_dim_items_current(current)}


def join_proof(tables: dict[str, DataFrame]) -> list[tuple]:
    """(table_name, rows, distinct_keys, joined_rows, joined_revenue) per table, from joining it to the transactions."""
    out, fact = [], tables["transactions"]
    for name, table in tables.items():
        key = KEYS[name]
        joined = fact if name == "transactions" else fact.join(table.select(key), key)
        sizes = table.groupBy(key).count().agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
        out.append((name, *sizes, *joined.agg(F.count("*"), revenue(is_sold())).first()))
    return out


def publish_star(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Stage, check and publish the star schema; returns the proof.

    Raises ``BrokenLawError``, with all published tables as they were, unless every table has as many rows as keys
    and every join gives the same rows and revenue.
    """
    run, staged = new_run_id(), {}
    for name, table in tables.items():
        location = f"{root}/{NAMESPACE}/{name}/v-{run}"
        table.write.mode("errorifexists").parquet(location)
        staged[name] = location
    proof = join_proof({name: spark.read.parquet(location) for name, location in staged.items()})
    if any(rows != keys for _, rows, keys, *_ in proof) or len({joined for *_, joined in ((r[0], r[3:]) for r in proof)}) > 1:
        raise BrokenLawError(f"star schema not published: {proof}")
    for name, location in staged.items():
        register_table(spark, NAMESPACE, name, spark.read.parquet(location).schema, location, comments=GOLD_COMMENTS)
    return spark.createDataFrame(proof, f"table_name string, rows bigint, distinct_keys bigint, joined_rows bigint, joined_revenue {MONEY}")
