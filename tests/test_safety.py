"""Empty loads, late files, reruns, long chains and odd amounts must not lose or falsify data."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillflow.functions.cleaning import parse_amount, parse_date
from tillflow.functions.money import MONEY, exact_sum, to_usd
from tillflow.operators.graph import connected_components
from tillflow.schemas import GOLD_COMMENTS, GOLD_TABLES
from tillflow.sources.catalog import EmptyLoadError, current_export, parquet_export, replace_table


def test_retried_empty_load_leaves_the_table(spark, scratch):
    full, empty = spark.range(3), spark.range(0)
    replace_table(spark, full, "safety", "t", scratch)
    for _ in range(3):
        with pytest.raises(EmptyLoadError):
            replace_table(spark, empty, "safety", "t", scratch, reuse_key="same")
    assert spark.table("safety.t").count() == 3


def test_newest_export_is_current_whatever_its_key(spark, scratch):
    for rows, key in ((9, "z"), (10, "m"), (11, "a")):
        parquet_export(spark.range(rows), scratch, "x", reuse_key=key)
        assert spark.read.parquet(current_export(spark, scratch, "x")).count() == rows


def test_long_chain_is_one_component(spark):
    edges = spark.range(400).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    vertices = spark.range(402).select(F.col("id").alias("v"))
    assert {r[0]: r[1] for r in connected_components(vertices, edges).groupBy("component").count().collect()} == {0: 401, 401: 1}


def test_money_is_rounded_once_and_overflow_stays_in_its_group(spark):
    rows = spark.createDataFrame([("a", 0.005), ("a", 0.005), ("b", 1e20), ("c", 2.5)], "g string, x double")
    got = {r[0]: r[1] for r in rows.groupBy("g").agg(exact_sum("x").try_cast(MONEY)).collect()}
    assert got == {"a": Decimal("0.01"), "b": None, "c": Decimal("2.50")}
    assert spark.range(1).select(to_usd(F.lit("23026.19").cast("decimal(18,2)"))).first()[0] == 274.21


def test_trailing_line_break_is_not_a_date_or_amount(spark):
    row = spark.range(1).select(parse_date(F.lit("04-30-22\n")), parse_amount(F.lit("12.5\n"))).first()
    assert row[0] is None and row[1] is None


def test_every_gold_column_has_a_comment():
    assert {c for columns in GOLD_TABLES.values() for c, _ in columns} <= set(GOLD_COMMENTS)
