"""Small exported spreadsheets: the cash sheet and the warehouse rate comparison.

Both are fixed-size side files with a second header row and free text; they
are parsed with column expressions only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _as_amount(text: F.Column) -> F.Column:
    return F.when(text.rlike(_PLAIN_NUMBER), text.try_cast("decimal(12,2)")).cast("decimal(12,2)")


def expense_sheet_clean(raw: DataFrame) -> DataFrame:
    """Typed receipt and expense entries of the cash sheet.

    The second header (row 0), empty rows and the 'Total' row are dropped;
    each remaining row gives up to two entries (``stack`` unpivots them).
    """
    values = ["Recived_Amount", "Unnamed_1", "Expance", "Unnamed_3"]
    all_null = F.col(values[0]).isNull()
    for c in values[1:]:
        all_null = all_null & F.col(c).isNull()
    is_total = F.lower(F.trim(F.col("Recived_Amount"))).eqNullSafe(F.lit("total"))
    body = raw.where((F.col("index") != "0") & ~all_null & ~is_total)
    entries = body.select(
        F.col("index").try_cast("int").alias("row_index"),
        F.explode(F.array(
            F.struct(F.lit("receipt").alias("kind"), F.col("Recived_Amount").alias("d"), F.col("Unnamed_1").alias("a")),
            F.struct(F.lit("expense").alias("kind"), F.col("Expance").alias("d"), F.col("Unnamed_3").alias("a")),
        )).alias("e"))
    entries = entries.where(F.col("e.d").isNotNull())
    amount = _as_amount(F.regexp_replace(F.trim(F.col("e.a")), ",", ""))
    return (entries.select(F.col("e.kind").alias("kind"), "row_index", F.trim(F.col("e.d")).alias("description"),
                           amount.alias("amount"))
            .orderBy("kind", "row_index"))


def expense_totals_check(raw: DataFrame) -> DataFrame:
    """Receipt and expense sums against the sheet's own Total row; ``matches`` flags a mismatch."""
    entries = expense_sheet_clean(raw)
    sums = entries.groupBy("kind").agg(F.sum("amount").alias("computed"))
    total_row = raw.where(F.lower(F.trim(F.col("Recived_Amount"))) == "total")
    stated = total_row.select(F.explode(F.array(
        F.struct(F.lit("receipt").alias("kind"), F.col("Unnamed_1").alias("t")),
        F.struct(F.lit("expense").alias("kind"), F.col("Unnamed_3").alias("t")))).alias("s"))
    stated = stated.select(F.col("s.kind").alias("kind"),
                           _as_amount(F.regexp_replace(F.trim(F.col("s.t")), ",", "")).alias("stated"))
    return (sums.join(stated, "kind", "full")
            .withColumn("matches", F.col("computed").eqNullSafe(F.col("stated")))
            .orderBy("kind"))


def warehouse_rates_clean(raw: DataFrame) -> DataFrame:
    """One typed row per service and provider; prose prices keep their text with a NULL price."""
    body = raw.where(F.col("index") != "0")
    rows = body.select(
        F.col("index").try_cast("int").alias("row_index"),
        F.trim(F.col("Provider_A")).alias("service"),
        F.explode(F.array(
            F.struct(F.lit("A").alias("provider"), F.col("Unnamed_1").alias("cell")),
            F.struct(F.lit("B").alias("provider"), F.col("Provider_B").alias("cell")),
        )).alias("p"))
    stripped = F.regexp_replace(F.trim(F.col("p.cell")), r"^(₹|Rs)\s*", "")
    return (rows.select("row_index", F.col("p.provider").alias("provider"), "service",
                        _as_amount(stripped).alias("price"), F.col("p.cell").alias("price_text"))
            .orderBy("row_index", "provider"))
