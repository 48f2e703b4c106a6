"""Repair of quarantined lines whose date or amount is merely written differently.

Silver and quarantine are two stored tables.  Repaired rows are added to
silver first and taken out of quarantine second; a run that stops in between
is simply repeated, since rows that silver has are not added again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.cleaning import parse_amount, unit_price
from tillflow.functions.time import utc_date
from tillflow.plans.quality import with_reasons
from tillflow.schemas import LINEAGE_COLUMNS, SILVER_COLUMNS
from tillflow.sources.catalog import replace_table

SILVER, QUARANTINE, REPORT = "tb_amz_sales_report_checked", "tb_amz_sales_report_waiting", "tb_amz_sales_report_repairs"
LINE = ["id", "source_file"]

SHORT_DATE = r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{2})\z"
LONG_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def repaired_date(text: Column, landed_at: Column) -> Column:
    """The day that ``text`` means as M-d-yy or yyyy-MM-dd, unless it lies after the landing; else NULL."""
    text = F.trim(text)
    year, month, day = (F.lpad(F.regexp_extract(text, SHORT_DATE, k), 2, "0") for k in (3, 1, 2))
    iso = F.when(text.rlike(SHORT_DATE), F.concat(F.lit("20"), year, F.lit("-"), month, F.lit("-"), day)).when(text.rlike(LONG_DATE), text)
    day = F.try_to_date(iso, "yyyy-MM-dd")
    return F.when(day <= utc_date(landed_at), day)


def repaired_amount(text: Column) -> Column:
    """The number that is left without a currency sign and thousands separators; NULL if it is none."""
    bare = F.regexp_replace(F.regexp_replace(F.trim(text), r"^(₹|Rs) *", ""), ",", "")
    return F.when(text.isNotNull(), parse_amount(bare))


def repair(quarantine: DataFrame) -> DataFrame:
    """Quarantined rows as repaired, with the reasons that this removed (``repaired``) and those that are left (``remaining``).

    ``quarantine`` has the silver columns, lineage, ``reasons`` and the texts ``raw_date`` and ``raw_amount``.
    """
    new = {"Order_Date": ("bad_date", repaired_date(F.col("raw_date"), F.col("landed_at"))), "Amount": ("bad_amount", repaired_amount(F.col("raw_amount")))}
    bad = {column: F.array_contains("reasons", reason) for column, (reason, _) in new.items()}
    repaired = F.array_sort(F.array_compact(F.array(*[F.when(bad[c] & value.isNotNull(), F.lit(reason)) for c, (reason, value) in new.items()])))
    return (quarantine.withColumns({c: F.when(bad[c], value).otherwise(F.col(c)) for c, (_, value) in new.items()} | {"repaired": repaired})
            .withColumns({"remaining": F.array_sort(F.array_except("reasons", "repaired")), "Price": unit_price("Amount", "Quantity")}))


def store_split(spark: SparkSession, raw: DataFrame, root: str) -> None:
    """Store valid lines as silver, and the others with their reasons and texts as quarantine."""
    texts = {"raw_date": F.col("Date"), "raw_amount": F.col("Amount")}
    tagged = with_reasons(raw.withColumns(texts), keep=list(texts))
    replace_table(spark, tagged.where("size(reasons) = 0").select(*SILVER_COLUMNS, *LINEAGE_COLUMNS), "sales_silver", SILVER, root, allow_empty=True)
    replace_table(spark, tagged.where("size(reasons) > 0"), "sales_silver", QUARANTINE, root, allow_empty=True)


def move_repaired(spark: SparkSession, root: str) -> DataFrame:
    """Move every row without remaining reasons from quarantine to silver.

    Returns one row for each line and batch that was in quarantine, with what could be repaired.  The other rows stay
    there, repaired as far as possible and with their remaining reasons only.
    """
    silver, quarantine = (spark.table(f"sales_silver.{t}") for t in (SILVER, QUARANTINE))
    replace_table(spark, repair(quarantine), "sales_silver", REPORT, root, allow_empty=True)
    found = spark.table(f"sales_silver.{REPORT}")
    added = found.where("size(remaining) = 0").join(silver.select(*LINE).distinct(), LINE, "left_anti").select(*silver.columns)
    replace_table(spark, silver.unionByName(added), "sales_silver", SILVER, root, allow_empty=True)
    waiting = found.where("size(remaining) > 0").withColumn("reasons", F.col("remaining")).select(*quarantine.columns)
    replace_table(spark, waiting, "sales_silver", QUARANTINE, root, allow_empty=True)
    return found.dropDuplicates(LINE).select(*LINE, "Order_Date", "Amount", "repaired", "remaining")
