"""Versioned table replacement, Parquet exports and the id-keyed merge."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillflow.plans import jobs, upsert
from tillflow.plans.silver import to_silver
from tillflow.operators.versions import latest_line_version
from tillflow.sources.catalog import (
    EmptyLoadError,
    current_export,
    parquet_export,
    path_scan,
    replace_table,
    table_scan,
)
from tillflow.sources.tables import order_lines


def test_replace_is_not_append_and_empty_load_keeps_table(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    replace_table(spark, df, "t_ns", "t_tab", scratch)
    replace_table(spark, df, "t_ns", "t_tab", scratch)
    assert spark.table("t_ns.t_tab").count() == 2
    with pytest.raises(EmptyLoadError):
        replace_table(spark, df.where("k > 5"), "t_ns", "t_tab", scratch)
    assert spark.table("t_ns.t_tab").count() == 2
    with pytest.raises(ValueError):
        replace_table(spark, df, "t_ns", "t_tab", scratch, expected=df.select("k").schema)


def test_exports_replace(spark, scratch):
    df = spark.createDataFrame([(1,), (2,)], "k int")
    parquet_export(df, scratch, "x")
    p = parquet_export(df.where("k = 1"), scratch, "x")
    assert current_export(spark, scratch, "x") == p or current_export(spark, scratch, "x").endswith(p.split("/")[-1])
    assert spark.read.parquet(current_export(spark, scratch, "x")).count() == 1
    assert path_scan(spark, current_export(spark, scratch, "x")).count() == 1
    replace_table(spark, df, "t_ns", "t_scan", scratch)
    assert table_scan(spark, "t_ns.t_scan").count() == 2


def test_gold_publish_counts(spark, scratch):
    d = data_dir("sf0.001")
    n = order_lines(spark, d).count()
    out = jobs.gold_publish(spark, d, root=scratch).collect()
    assert len(out) == 10 and {r["rows"] for r in out} == {n}
    again = jobs.gold_publish(spark, d, root=scratch).collect()
    assert {r["rows"] for r in again} == {n}
    assert spark.table("sales_gold.fact_transactions").count() == n


def test_merge_upsert_in_batches_equals_latest_versions(spark, scratch):
    d = data_dir("odd")
    raw = order_lines(spark, d)
    files = [r[0] for r in raw.groupBy("source_file").agg(F.min("landed_at").alias("t"))
             .orderBy("t").collect()]
    store = f"{scratch}/merged"
    # apply newest batches first and one batch twice: order must not matter, reapplying is a no-op
    for chunk in [files[len(files) // 2:], files[: len(files) // 2], files[:1]]:
        upsert.merge_batches(spark, raw, store, batches=chunk)
    got = upsert.merged_silver(spark, store)
    want = to_silver(latest_line_version(raw), keep=["source_file", "landed_at"])
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_dedup_records_dropped_copies(spark, scratch):
    d = data_dir("odd")
    raw = order_lines(spark, d)
    out = jobs.deduplicate_exact_rows(spark, d, root=scratch)
    rec = spark.table("sales_bronze.tb_amz_sales_report_dropped_copies")
    assert rec.agg(F.sum("dropped_copies")).first()[0] == raw.count() - out.count()
    assert rec.agg(F.sum("rows")).first()[0] == raw.count()
