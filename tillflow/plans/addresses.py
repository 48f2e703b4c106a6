"""Destination states put right from postal codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.plans.sales import is_sold, revenue

#: Leading digits of a postal code that name its area.
AREA_DIGITS = 3


def with_repaired_state(cur: DataFrame) -> DataFrame:
    """``cur`` with ``repaired_state``: the state that most lines of the same postal area carry, or else the line's own.

    Lines without a state have no say in their area's.  There are at most a thousand areas, so their table is broadcast.
    """
    code = F.regexp_extract("Ship_Postal_Code", rf"\A([0-9]{{{AREA_DIGITS}}})[0-9]{{{6 - AREA_DIGITS}}}(\.0)?\z", 1)
    lines = cur.withColumn("_own", F.trim("Ship_State")).withColumn("_area", F.when(code != "", code))
    named = lines.where("_area is not null and _own != 'N/A'").groupBy("_area", "_own").agg(F.count("*").alias("n"))
    areas = named.groupBy("_area").agg(F.max_by("_own", "n").alias("_usual"), (F.max("n") * 2 > F.sum("n")).alias("_clear")).where("_clear")
    return (lines.join(F.broadcast(areas.select("_area", "_usual")), "_area", "left")
            .select(*cur.columns, F.coalesce("_usual", "_own").alias("repaired_state")))


def state_repairs(repaired: DataFrame) -> DataFrame:
    """Lines, orders and sold revenue of every pair of state as delivered and state as repaired."""
    return (repaired.groupBy("Ship_State", "repaired_state")
            .agg(F.count("*").alias("lines"), F.count_distinct("Order_ID").alias("orders"), revenue(is_sold()).alias("revenue"))
            .orderBy("repaired_state", F.col("lines").desc(), "Ship_State"))
