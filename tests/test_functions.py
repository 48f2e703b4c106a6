"""Cleaning rules on small hand-made values, including odd ones; same results with ANSI on and off."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillflow.functions import (
    parse_amount,
    parse_date,
    parse_quantity,
    recode_state,
    segment_label,
    to_usd,
    unit_price,
    utc_date,
    week_start,
)

DATES = [("04-30-22", dt.date(2022, 4, 30)), ("02-30-23", None), ("13-45-23", None), ("6-22-23", None),
         ("2023-01-10", None), ("06-31-23 ", None), ("N/A", None), ("01-01-99", dt.date(2099, 1, 1)), (None, None)]
QUANTITIES = [("1", 1), ("0", 0), (" 2", 2), ("1.0", 1), ("2.9", 2), ("-1", -1), ("+3", 3), ("one", None),
              (".5", None), ("", None), (None, None), ("99999999999", None)]
AMOUNTS = [("647.62", 647.62), ("599.0", 599.0), (None, 0.0), ("1,299.00", None), ("₹1299", None),
           ("NaN", None), ("1e3", None), (".5", 0.5), ("-12", -12.0)]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parsers(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        for fn, cases, typ in [(parse_date, DATES, "string"), (parse_quantity, QUANTITIES, "string"),
                               (parse_amount, AMOUNTS, "string")]:
            df = spark.createDataFrame([(c,) for c, _ in cases], f"v {typ}")
            got = [r[0] for r in df.select(fn("v")).collect()]
            assert got == [want for _, want in cases], fn.__name__
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_unit_price(spark):
    df = spark.createDataFrame([(100.0, 3), (50.0, 0), (None, 2), (80.0, None), (10.0, -2)], "a double, q int")
    got = [r[0] for r in df.select(unit_price("a", "q")).collect()]
    assert got[0] == pytest.approx(100 / 3) and got[1:] == [0.0, 0.0, 80.0, -5.0]


def test_recode_and_labels(spark):
    df = spark.createDataFrame([("RJ",), ("rj",), (" RJ",), ("PB",), ("KERALA",), (None,)], "s string")
    got = [r[0] for r in df.select(recode_state(F.upper("s"))).collect()]
    assert got == ["RAJSHTHAN", "RAJSHTHAN", " RJ", "PUNJAB", "KERALA", None]
    flags = spark.createDataFrame([("False",), ("false",), ("True",), (None,)], "b string")
    assert [r[0] for r in flags.select(segment_label("b")).collect()] == ["B2C", "B2B", "B2B", "B2B"]


def test_dollars_round_half_up(spark):
    df = spark.createDataFrame([("4350.00",), ("0.00",), ("1295.24",)], "a string")
    got = [r[0] for r in df.select(to_usd(F.col("a").cast("decimal(18,2)"))).collect()]
    assert got == [51.8, 0.0, 15.42]


def test_calendar_helpers_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.createDataFrame([(dt.datetime(2023, 1, 10, 20, 0, tzinfo=dt.timezone.utc),)], "t timestamp")
        assert df.select(utc_date("t")).first()[0] == dt.date(2023, 1, 10)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    d = spark.createDataFrame([(dt.date(2023, 1, 8),), (dt.date(2023, 1, 9),)], "d date")
    assert [r[0] for r in d.select(week_start("d")).collect()] == [dt.date(2023, 1, 2), dt.date(2023, 1, 9)]
