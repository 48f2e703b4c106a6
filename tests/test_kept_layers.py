"""Stored layers that grow batch by batch: what holds after any order of runs, reruns and stops."""

import datetime as dt
import decimal
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillflow.functions.money import to_usd
from tillflow.operators.versions import latest_line_version
from tillflow.plans import arranged, history, repair, sales, star, state_changes
from tillflow.plans.gate import batch_profile, gate_batches
from tillflow.plans.silver import to_silver
from tillflow.schemas import LANDED_SCHEMA, SILVER_COLUMNS
from tillflow.sources.batches import read_part
from tillflow.streaming import snapshot


def bag(df, columns=None):
    return Counter(tuple(r) for r in df.select(*(columns or df.columns)).collect())


@pytest.fixture(scope="module")
def raw(spark):
    return spark.read.parquet(f"{data_dir('odd')}/order_lines_raw.parquet")


@pytest.fixture(scope="module")
def moments(raw):
    return [r[0] for r in raw.select("landed_at").distinct().orderBy("landed_at").collect()]


def test_history_rebuilds_every_earlier_state(spark, raw, moments, scratch):
    cut = moments[len(moments) // 2]
    first = history.add_to_history(raw.where(F.col("landed_at") <= cut), scratch)
    closed = bag(first.where("valid_to is not null"))
    files = snapshot.committed_versions(spark, scratch, "applied")
    whole = history.add_to_history(raw, scratch)
    assert not closed - bag(whole)
    assert snapshot.committed_versions(spark, scratch, "applied")[:1] == files
    for moment in (moments[0], cut, moments[-1]):
        landed = latest_line_version(raw.where(F.col("landed_at") <= moment))
        assert bag(history.as_of(whole, moment)) == bag(to_silver(landed))
    assert bag(history.add_to_history(raw, scratch)) == bag(whole)
    assert len(snapshot.committed_versions(spark, scratch, "applied")) == 2


def test_history_refuses_batches_out_of_order(raw, moments, scratch):
    history.add_to_history(raw.where(F.col("landed_at") > moments[3]), scratch)
    with pytest.raises(ValueError, match="comes after"):
        history.add_to_history(raw, scratch)


def test_state_totals_are_the_same_in_any_order_of_batches(raw, scratch):
    batches = sorted(r[0] for r in raw.select("source_file").distinct().collect())
    random.Random(3).shuffle(batches)
    parts = [batches[:9], batches[9:20], batches[5:]]  # some are delivered twice
    for part in parts:
        state_changes.apply_changes(raw.where(F.col("source_file").isin(part)), scratch)
    columns = ["Ship_State", "orders", "lines", "units", "revenue"]
    want = bag(sales.true_sales_by_state(to_silver(latest_line_version(raw))), columns)
    assert bag(state_changes.state_totals(raw.sparkSession, scratch), columns) == want


def test_a_month_is_read_alone_and_others_stay(spark, raw, scratch):
    late = F.col("landed_at") > dt.datetime(2023, 7, 20)
    arranged.add_by_month(raw.where(~late), scratch)
    silver = arranged.add_by_month(raw, scratch)
    assert bag(silver, SILVER_COLUMNS) == bag(to_silver(raw))
    march = silver.where("month = date'2023-03-01'")
    plan = march._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "month" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert read_part(spark, scratch, "runs", "run_id string").count() == 2


def test_joins_on_stored_keys_need_no_exchange(spark, raw, scratch):
    arranged.store_by_join_key(spark, to_silver(raw), scratch, buckets=4)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for fact, dim, key in (("fact_by_order", "dim_shipments", "Order_ID"), ("fact_by_sku", "dim_itens", "SKU")):
            joined = spark.table(f"{arranged.BY_KEY}.{fact}").join(spark.table(f"{arranged.BY_KEY}.{dim}"), key)
            plan = joined._jdf.queryExecution().executedPlan().toString()
            assert "Join" in plan and "Exchange" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_a_broken_law_publishes_nothing(spark, raw, scratch):
    tables = star.star_tables(to_silver(latest_line_version(raw), keep=["landed_at"]))
    proof = star.publish_star(spark, tables, scratch).collect()
    assert all(r["rows"] == r.distinct_keys for r in proof) and len({(r.joined_rows, r.joined_revenue) for r in proof}) == 1
    published = bag(spark.table("sales_star.orders"))
    with pytest.raises(star.BrokenLawError):
        star.publish_star(spark, tables | {"orders": tables["orders"].unionByName(tables["orders"].limit(1))}, scratch)
    assert bag(spark.table("sales_star.orders")) == published


def test_repair_moves_each_row_once(spark, raw, scratch, monkeypatch):
    repair.store_split(spark, raw, scratch)
    waiting = spark.table(f"sales_silver.{repair.QUARANTINE}").count()
    replace, calls = repair.replace_table, []

    def stop_before_quarantine(*args, **kwargs):
        calls.append(args[3])
        if args[3] == repair.QUARANTINE:
            raise RuntimeError("stopped between the two tables")
        return replace(*args, **kwargs)

    monkeypatch.setattr(repair, "replace_table", stop_before_quarantine)
    with pytest.raises(RuntimeError):
        repair.move_repaired(spark, scratch)
    monkeypatch.setattr(repair, "replace_table", replace)
    for _ in range(2):
        repair.move_repaired(spark, scratch)
        left = spark.table(f"sales_silver.{repair.QUARANTINE}")
        assert left.count() < waiting and left.where("size(reasons) = 0").isEmpty()
        assert spark.table(f"sales_silver.{repair.SILVER}").count() + left.count() == raw.count()


def test_repaired_spellings(spark):
    landed = dt.datetime(2023, 7, 1)
    cases = {"6-9-23": dt.date(2023, 6, 9), " 2023-06-09 ": dt.date(2023, 6, 9), "7-2-23": None, "02-30-23": None, "N/A": None, "06/09/23": None, None: None}
    rows = spark.createDataFrame([(d, landed) for d in cases], "d string, at timestamp")
    assert [r[0] for r in rows.select(repair.repaired_date(F.col("d"), F.col("at"))).collect()] == list(cases.values())
    amounts = {"₹1299": 1299.0, "Rs  1,299.50": 1299.5, " 12 ": 12.0, "12 Rs": None, "free": None, None: None}
    rows = spark.createDataFrame([(a,) for a in amounts], "a string")
    assert [r[0] for r in rows.select(repair.repaired_amount(F.col("a"))).collect()] == list(amounts.values())


def test_gate_holds_only_the_emptied_batch(spark, scratch):
    """Made-up batches: the third has lost its states, the fourth too but is small, the fifth always had few."""
    def line(batch, k, state):
        row = dict.fromkeys(LANDED_SCHEMA.fieldNames()) | {"index": str(k), "Order_ID": f"o{k}", "SKU": "s", "ship_state": state, "source_file": f"b{batch}"}
        return tuple((row | {"landed_at": dt.datetime(2023, 1, 1 + batch // 2, batch)}).values())

    sizes = {0: (150, "GOA"), 1: (150, "GOA"), 2: (200, None), 3: (50, None), 4: (300, "GOA")}
    rows = [line(b, 1000 * b + k, state) for b, (n, state) in sizes.items() for k in range(n)]
    silver = to_silver(spark.createDataFrame(rows, LANDED_SCHEMA), keep=["source_file", "landed_at"])
    profile = {(r.source_file, r.column_name): r for r in gate_batches(silver, scratch).collect()}
    assert len(profile) == 5 * 22 and [k for k, r in profile.items() if r.suspect] == [("b2", "Ship_State")]
    assert profile["b0", "Ship_State"].earlier_share is None and profile["b3", "Ship_State"].earlier_share == 0.4
    assert profile["b4", "Ship_State"].earlier_share == pytest.approx(250 / 550)
    assert spark.table("sales_silver.tb_amz_sales_report_held").count() == 200
    assert spark.table("sales_silver.tb_amz_sales_report_passed").count() == 650
    assert batch_profile(silver.limit(0)).count() == 0


def test_dollars_come_from_the_sum_as_given(spark):
    cents = spark.range(1).select(F.lit(decimal.Decimal("0.4198")).alias("a"))
    assert cents.select(to_usd("a"), to_usd(F.round("a", 2))).first() == (0.0, 0.01)
