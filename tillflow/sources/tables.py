"""Input tables of a load, stored as Parquet under one folder.

``order_lines_raw`` is the landed sales report with its lineage columns;
``landing_files`` lists the landing folder; the three ``*_raw`` sheets are
small side exports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def input_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table by name from ``tables_dir``."""
    return spark.read.parquet(input_path(tables_dir, name))


def order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "order_lines_raw")
