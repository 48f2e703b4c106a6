"""Bronze-to-silver cleaning and the gold star-schema projections.

Silver is one ``select`` over bronze: a single projection that Catalyst fuses
into the scan's whole-stage code, with no shuffle.  Rows out equal rows in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.cleaning import (
    STATE_RECODES,
    fill_text,
    parse_amount,
    parse_date,
    parse_quantity,
    recode_state,
    unit_price,
    upper_text,
)
from tillflow.operators.versions import latest_line_version
from tillflow.schemas import GOLD_TABLES


def silver_columns(state_recodes: dict[str, str] | None = None) -> list:
    """The 22 silver column expressions over bronze's report columns."""
    quantity = parse_quantity("Qty")
    amount = parse_amount("Amount")
    return [
        F.col("index").alias("id"),
        F.col("Order_ID"),
        parse_date("Date").alias("Order_Date"),
        F.col("Status").alias("Order_Status"),
        F.col("Fulfilment"),
        F.col("Sales_Channel"),
        F.col("ship_service_level").alias("Ship_Status"),
        F.col("Style"),
        F.col("SKU"),
        upper_text("Category").alias("Category"),
        F.col("Size"),
        F.col("ASIN"),
        fill_text("Courier_Status").alias("Delivery_Status"),
        quantity.alias("Quantity"),
        fill_text("currency").alias("Currency"),
        amount.alias("Amount"),
        fill_text(upper_text("ship_city")).alias("Ship_City"),
        recode_state(fill_text(upper_text("ship_state")),
                     STATE_RECODES if state_recodes is None else state_recodes).alias("Ship_State"),
        fill_text("ship_postal_code").alias("Ship_Postal_Code"),
        fill_text("ship_country").alias("Ship_Country"),
        F.col("B2B"),
        unit_price(amount, quantity).alias("Price"),
    ]


def to_silver(bronze: DataFrame, keep: list[str] | None = None,
              state_recodes: dict[str, str] | None = None) -> DataFrame:
    """Clean and type bronze rows into the 22 silver columns.

    ``keep`` names extra bronze columns (for example ``source_file`` and
    ``landed_at``) to carry through after the silver columns.
    """
    extra = [F.col(c) for c in (keep or [])]
    return bronze.select(*silver_columns(state_recodes), *extra)


def current_silver(raw: DataFrame,
                   keep: tuple[str, ...] = ("source_file", "landed_at", "promotion_ids")) -> DataFrame:
    """Silver form of the current lines: the newest version of each line id."""
    return to_silver(latest_line_version(raw), keep=list(keep))


def gold_projection(silver: DataFrame, table: str) -> DataFrame:
    """One of the five gold tables: a bare projection of silver, not deduplicated."""
    return silver.select(*[F.col(src).alias(dst) for dst, src in GOLD_TABLES[table]])
