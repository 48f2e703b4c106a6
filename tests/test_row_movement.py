"""Steps by line move whole rows only where several rows of a line have to meet."""

from pyspark.sql import functions as F

from tillflow.operators import versions
from tillflow.plans import arranged, history, state_changes, upsert
from tillflow.schemas import BRONZE_SCHEMA
from tillflow.sources.batches import pending


def landed(spark, n, batch="a", day=1):
    """Made-up lines 0 to n - 1 of one month as they landed with ``batch``."""
    texts = {"index": F.col("id").cast("string"), "Order_ID": F.concat(F.lit("o"), "id"), "Date": F.lit("04-15-22"), "Qty": F.lit("1"), "Amount": F.lit("5.0"), "SKU": F.sha2(F.col("id").cast("string"), 256)}
    rows = spark.range(n).select(*[texts.get(c, F.lit(None).cast("string")).alias(c) for c in BRONZE_SCHEMA.fieldNames()])
    return rows.withColumns({"source_file": F.lit(batch), "landed_at": F.lit(f"2022-05-{day:02d}").cast("timestamp")})


def plan(capsys, df):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_lines_that_landed_once_are_kept_apart_from_copies(spark):
    rows = landed(spark, 1000).unionAll(landed(spark, 10)).unionAll(landed(spark, 5, "b"))
    single, repeated = versions.part_by_repeats(rows, rows.columns)
    assert (single.count(), repeated.count()) == (990 + 5, 20)
    assert versions.deduplicate_exact_rows(rows).count() == 1005


def test_newest_version_is_picked_among_restated_lines_only(spark):
    rows = landed(spark, 1000).unionAll(landed(spark, 7, "b", 2)).unionAll(landed(spark, 7, "b", 2))
    single, repeated = versions.part_by_repeats(rows, ["index"])
    assert (single.count(), repeated.count()) == (993, 21)
    assert {r[0]: r[1] for r in versions.latest_line_version(rows).groupBy("source_file").count().collect()} == {"a": 993, "b": 7}


def test_nothing_is_joined_with_a_store_that_is_still_empty(spark, scratch, capsys):
    assert "Join" not in plan(capsys, pending(landed(spark, 10), f"{scratch}/new"))
    assert "Join" not in plan(capsys, landed(spark, 10).join(upsert._read_part(spark, f"{scratch}/new", "applied", upsert.APPLIED_SCHEMA), "source_file", "left_anti"))


def test_history_ranks_restated_lines_only(spark, scratch, capsys):
    store = f"{scratch}/history"
    history.add_to_history(landed(spark, 100), store)
    found = history.add_to_history(landed(spark, 100).unionAll(landed(spark, 3, "b", 2).withColumn("Qty", F.lit("2"))), store)
    assert "BroadcastHashJoin" in plan(capsys, found)
    assert (found.count(), found.where("valid_to is null").count(), found.where("Quantity = 2").count()) == (103, 100, 3)


def test_changes_deal_out_lines_once(spark, capsys):
    changes = state_changes.changes_by_batch(state_changes.line_values(landed(spark, 10)))
    assert plan(capsys, changes).count("Exchange hashpartitioning(id") == 2  # what came and what went


def test_a_large_month_is_written_by_as_many_tasks_as_it_needs(spark, scratch):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "64k")
    try:
        silver = arranged.add_by_month(landed(spark, 40_000).repartition(40), f"{scratch}/months")
        assert silver.count() == 40_000 and len(silver.inputFiles()) > 12
    finally:
        spark.conf.unset(size)
