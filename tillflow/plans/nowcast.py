"""What recent weeks will have brought in once late and restated lines have landed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.money import MONEY
from tillflow.functions.time import week_start
from tillflow.plans.sales import is_sold, revenue, zero_money
from tillflow.plans.silver import to_silver

#: Weeks after its end for which a week's growth is followed; later growth is taken for none.
FOLLOWED = 8


def revenue_by_age(raw: DataFrame) -> DataFrame:
    """(week, known_0 ... known_8, now): each week's revenue as known so many weeks after its end, and as known now.

    A version of a line holds from its landing until the next one lands, so one ordered pass over the versions serves all ages.
    """
    versions = Window.partitionBy("index").orderBy("landed_at", "source_file")
    lines = to_silver(raw.withColumn("_replaced", F.lead("landed_at").over(versions)), keep=["landed_at", "_replaced"])
    lines = lines.where(is_sold() & F.col("Order_Date").isNotNull()).withColumn("week", week_start("Order_Date"))

    def known(age: int) -> Column:
        moment = F.unix_date(F.date_add("week", 7 * (age + 1))).cast("bigint") * 86_400_000_000
        return (F.unix_micros("landed_at") < moment) & (F.col("_replaced").isNull() | (F.unix_micros("_replaced") >= moment))

    return lines.groupBy("week").agg(*[revenue(known(age)).alias(f"known_{age}") for age in range(FOLLOWED + 1)],
                                     revenue(F.col("_replaced").isNull()).alias("now"))


def revenue_nowcast(raw: DataFrame, as_of: dt.date = dt.date(2023, 7, 3)) -> DataFrame:
    """The eight weeks before ``as_of``, a Monday: revenue known by then, where it is expected to end, and what is known now.

    A week is expected to grow as all earlier weeks together grew from the same age on.  What lands from ``as_of`` on changes ``revenue_now`` alone.
    """
    if as_of.weekday():
        raise ValueError(f"{as_of} is not a Monday")

    def growth(age: int) -> Column:
        ended = F.col("week") <= F.lit(as_of - dt.timedelta(weeks=age + 2))
        before, after = (F.sum(F.when(ended, F.col(f"known_{a}"))).cast("double") for a in (age, age + 1))
        return F.when(before != 0, after / before).otherwise(1.0)

    def week(age: int) -> Column:
        monday = F.lit(as_of - dt.timedelta(weeks=age + 1))

        def of_week(column: str) -> Column:
            return F.coalesce(F.sum(F.when(F.col("week") == monday, F.col(column))), zero_money()).cast(MONEY)

        expected = of_week(f"known_{age}").cast("double")
        for later in range(age, FOLLOWED):
            expected = expected * growth(later)
        return F.struct(monday.alias("week"), F.lit(age).alias("age"), of_week(f"known_{age}").alias("revenue_known"),
                        expected.alias("revenue_expected"), of_week("now").alias("revenue_now"))

    return revenue_by_age(raw).agg(F.array(*[week(age) for age in range(FOLLOWED)]).alias("weeks")).select(F.inline("weeks"))
