"""The eight-line golden case: fan-out, NULLs, ties and recodes, with hand-computed results."""

import pytest
from pyspark.sql import Row

from tillflow.plans import reports
from tillflow.plans.silver import gold_projection, to_silver
from tillflow.schemas import BRONZE_SCHEMA

# Invented order lines for the test; columns not listed are NULL.
GOLDEN = [
    dict(index="0", Order_ID="O1", Date="04-30-22", ship_service_level="Expedited", Style="S1", SKU="A",
         Category="kurta", Courier_Status="Shipped", Qty="2", Amount="1000.00", ship_state="rj", ship_country="IN",
         B2B="False"),
    dict(index="1", Order_ID="O1", Date="04-30-22", ship_service_level="Expedited", Style="S2", SKU="B",
         Category="Set", Courier_Status="Shipped", Qty="1", Amount="647.62", ship_state="rj", ship_country="IN",
         B2B="False"),
    dict(index="2", Order_ID="O2", Date="03-31-22", ship_service_level="Standard", Style="S1", SKU="A",
         Category="Kurta", Courier_Status="Shipped", Qty="1", Amount="450.00", ship_state="PB", ship_country="IN",
         B2B="True"),
    dict(index="3", Order_ID="O3", Date="05-01-22", ship_service_level="Expedited", Style="S1", SKU="A",
         Category="kurta", Courier_Status=None, Qty="0", Amount=None, ship_state="punjab", ship_country="IN",
         B2B="False"),
    dict(index="4", Order_ID="O4", Date="06-29-22", ship_service_level="Standard", Style="S2", SKU="B",
         Category="Set", Courier_Status="Cancelled", Qty="0", Amount="300.00", ship_state="NL", ship_country="IN",
         B2B="False"),
    dict(index="5", Order_ID="O5", Date="13-45-22", ship_service_level="Standard", Style="S3", SKU="C",
         Category="Blouse", Courier_Status="Unshipped", Qty="1", Amount=None, ship_state=None, ship_country=None,
         B2B="False"),
    dict(index="6", Order_ID="O6", Date="01-02-95", ship_service_level="Expedited", Style="S3", SKU="C",
         Category="Blouse", Courier_Status="Shipped", Qty=None, Amount="200.00", ship_state="ar", ship_country="IN",
         B2B="False"),
    dict(index="7", Order_ID="O7", Date="04-11-22", ship_service_level="Standard", Style="S4", SKU="D",
         Category="Set", Courier_Status="Shipped", Qty="3", Amount="100.00", ship_state="rajasthan",
         ship_country="IN", B2B=None),
]


@pytest.fixture(scope="module")
def gold(spark):
    rows = [tuple(r.get(c) for c in BRONZE_SCHEMA.fieldNames()) for r in GOLDEN]
    silver = to_silver(spark.createDataFrame(rows, BRONZE_SCHEMA))
    return {t: gold_projection(silver, t) for t in ("fact_transactions", "dim_itens", "dim_shipments", "dim_orders")}


def plain(df):
    return [tuple(float(v) if hasattr(v, "as_tuple") else v for v in r) for r in df.collect()]


def test_silver_prices_and_dates(spark, gold):
    silver = to_silver(spark.createDataFrame(
        [tuple(r.get(c) for c in BRONZE_SCHEMA.fieldNames()) for r in GOLDEN], BRONZE_SCHEMA))
    got = {r["id"]: r for r in silver.collect()}
    assert [round(got[str(i)]["Price"], 4) for i in range(8)] == [500, 647.62, 450, 0, 0, 0, 200, round(100 / 3, 4)]
    assert got["5"]["Order_Date"] is None
    assert str(got["6"]["Order_Date"]) == "2095-01-02"
    assert got["5"]["Ship_State"] == "N/A" and got["0"]["Ship_State"] == "RAJSHTHAN"


def test_sales_by_product(gold):
    got = plain(reports.sales_by_product(gold["fact_transactions"], gold["dim_itens"]))
    assert got == [("A", "S1", "KURTA", 9, 4350.0, 51.8), ("B", "S2", "SET", 2, 1295.24, 15.42),
                   ("D", "S4", "SET", 3, 100.0, 1.19), ("C", "S3", "BLOUSE", 2, 0.0, 0.0)]


def test_sales_by_category(gold):
    got = plain(reports.sales_by_category(gold["fact_transactions"], gold["dim_itens"]))
    assert got == [("KURTA", 9, 4350.0, 51.8), ("SET", 5, 1395.24, 16.62), ("BLOUSE", 2, 0.0, 0.0)]


def test_shipments_by_region(gold):
    got = plain(reports.shipments_by_region(gold["fact_transactions"], gold["dim_shipments"]))
    assert got == [("IN", "RAJSHTHAN", "Expedited", 4), ("IN", "ARUNACHAL PRADESH", "Expedited", 1),
                   ("IN", "NAGALAND", "Standard", 1), ("IN", "PUNJAB", "Expedited", 1),
                   ("IN", "PUNJAB", "Standard", 1), ("IN", "RAJASTHAN", "Standard", 1)]


@pytest.mark.parametrize("fn", [reports.sales_by_segment, reports.segment_revenue_usd])
def test_segments(gold, fn):
    got = plain(fn(gold["fact_transactions"], gold["dim_orders"]))
    assert got == [("B2C", 2, 3295.24, 39.24), ("B2B", 1, 450.0, 5.36), ("B2B", 1, 100.0, 1.19)]


def test_sales_by_state(gold):
    got = plain(reports.sales_by_state(gold["fact_transactions"], gold["dim_shipments"]))
    assert got == [("RAJSHTHAN", 4, 3295.24), ("PUNJAB", 1, 450.0), ("RAJASTHAN", 1, 100.0), ("N/A", 1, 0.0)]


def test_service_levels(gold):
    got = plain(reports.service_level_by_state(gold["dim_shipments"]))
    assert got == [("RAJSHTHAN", 2, 0, "Expedited"), ("ARUNACHAL PRADESH", 1, 0, "Expedited"),
                   ("PUNJAB", 1, 1, "Standard"), ("N/A", 0, 1, "Standard"), ("NAGALAND", 0, 1, "Standard"),
                   ("RAJASTHAN", 0, 1, "Standard")]
    top = plain(reports.top_states_by_volume(gold["dim_shipments"], k=2))
    assert top == [("PUNJAB", 1, 1, "Standard"), ("RAJSHTHAN", 2, 0, "Expedited")]


def test_rows_are_rows(gold):
    assert isinstance(gold["dim_itens"].first(), Row)


def test_single_scan_and_join_forms_agree(spark):
    """The one-table fan-out evaluation equals the two-table one on real rows."""
    from tests.conftest import data_dir
    from tillflow.plans import jobs

    d = data_dir("odd")
    g = reports.gold_frames(spark, d)
    pairs = [
        (jobs.sales_by_product(spark, d), reports.sales_by_product(g["fact_transactions"], g["dim_itens"])),
        (jobs.shipments_by_region(spark, d), reports.shipments_by_region(g["fact_transactions"], g["dim_shipments"])),
        (jobs.sales_by_segment(spark, d), reports.sales_by_segment(g["fact_transactions"], g["dim_orders"])),
        (jobs.sales_by_state(spark, d), reports.sales_by_state(g["fact_transactions"], g["dim_shipments"])),
    ]
    for one, two in pairs:
        assert one.collect() == two.collect()
