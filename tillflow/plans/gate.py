"""A gate before silver: batches in which a cleaned column has suddenly become empty are held back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.cleaning import SENTINEL
from tillflow.schemas import SILVER_COLUMNS
from tillflow.sources.catalog import replace_table

MIN_ROWS, MAX_RISE = 100, 0.2
PASSED, HELD, REPORT = "tb_amz_sales_report_passed", "tb_amz_sales_report_held", "tb_amz_sales_report_held_columns"


def batch_profile(silver: DataFrame, min_rows: int = MIN_ROWS, max_rise: float = MAX_RISE) -> DataFrame:
    """Per batch and silver column the share of empty cells, against all rows that landed before the batch.

    ``silver`` has all rows with ``source_file`` and ``landed_at``.  A column is suspect if its share exceeds the earlier one by more than
    ``max_rise`` in a batch of ``min_rows`` or more.  Earlier rows are added up per day first and then within the
    day, so that no task sees more than the batches of one day or a row per day.
    """
    empty = [F.count_if(F.col(c).isNull() | (F.col(c).cast("string") == SENTINEL)).alias(c) for c in SILVER_COLUMNS]
    batches = silver.groupBy("source_file").agg(F.max("landed_at").alias("landed_at"), F.count("*").alias("rows"), *empty)
    moment = F.unix_micros("landed_at")
    batches = batches.withColumn("moment", moment).withColumn("day", F.floor(moment / F.lit(86_400_000_000)))
    counted = ["rows", *SILVER_COLUMNS]
    days = batches.groupBy("day").agg(*[F.sum(c).alias(c) for c in counted])
    before_day = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("day", *[F.coalesce(F.sum(c).over(before_day), F.lit(0)).alias(f"before_{c}") for c in counted])
    within_day = Window.partitionBy("day").orderBy("moment").rangeBetween(Window.unboundedPreceding, -1)
    known = batches.join(days, "day").withColumns(
        {f"before_{c}": F.col(f"before_{c}") + F.coalesce(F.sum(c).over(within_day), F.lit(0)) for c in counted})
    columns = F.array(*[F.struct(F.lit(c).alias("column_name"), (F.col(c) / F.col("rows")).alias("empty_share"),
                                 F.try_divide(F.col(f"before_{c}"), F.col("before_rows")).alias("earlier_share")) for c in SILVER_COLUMNS])
    risen = (F.col("rows") >= min_rows) & (F.col("empty_share") - F.col("earlier_share") > max_rise)
    return known.select("source_file", "rows", F.inline(columns)).select(
        "source_file", "column_name", "rows", "empty_share", "earlier_share", F.coalesce(risen, F.lit(False)).alias("suspect"))


def gate_batches(silver: DataFrame, root: str, min_rows: int = MIN_ROWS, max_rise: float = MAX_RISE) -> DataFrame:
    """Store batches without a suspect column in silver, the others in a side table with a report, and return the profile."""
    spark = silver.sparkSession
    replace_table(spark, batch_profile(silver, min_rows, max_rise), "sales_silver", REPORT, root, allow_empty=True)
    profile = spark.table(f"sales_silver.{REPORT}")
    held = profile.where("suspect").select("source_file").distinct()
    replace_table(spark, silver.join(held, "source_file", "left_semi").select(silver.columns), "sales_silver", HELD, root, allow_empty=True)
    replace_table(spark, silver.join(held, "source_file", "left_anti").select(silver.columns), "sales_silver", PASSED, root, allow_empty=True)
    return profile
