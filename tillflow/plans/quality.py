"""Data-quality audits of a load: column profiles, quarantine, spellings, batch audits.

All run over the raw landed rows, repeats included, and reuse the silver
parsing rules so that "invalid" means exactly "silver would give NULL".
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.cleaning import (
    fill_text,
    parse_amount,
    parse_date,
    parse_quantity,
    recode_state,
    upper_text,
)
from tillflow.functions.time import utc_date
from tillflow.plans.silver import silver_columns, to_silver
from tillflow.schemas import REPORT_COLUMNS
from tillflow.sources.landing import SALES_BATCH_PREFIX


def data_quality_profile(raw: DataFrame) -> DataFrame:
    """Per report column: rows, NULLs, exact distinct values and values silver cannot parse.

    The table is unpivoted to (column, value) and aggregated per distinct
    value first, so the parsers run once per distinct value and the final
    aggregation per column sees pre-combined rows.  A skewed column (one
    value on most rows) collapses in the map-side partial aggregation.
    """
    long = raw.select(*REPORT_COLUMNS).unpivot([], REPORT_COLUMNS, "column_name", "value")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    v = F.col("value")
    invalid = (F.when(F.col("column_name") == "Date", v.isNotNull() & parse_date(v).isNull())
               .when(F.col("column_name") == "Qty", v.isNotNull() & parse_quantity(v).isNull())
               .when(F.col("column_name") == "Amount", v.isNotNull() & parse_amount(v).isNull())
               .otherwise(F.lit(False)))
    g = per_value.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(v.isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_count"),
        F.count(v).alias("distinct_count"),
        F.coalesce(F.sum(F.when(invalid, F.col("n"))), F.lit(0)).cast("bigint").alias("invalid_count"))
    order = F.array_position(F.array(*[F.lit(c) for c in REPORT_COLUMNS]), F.col("column_name"))
    return g.select("column_name", F.col("rows").cast("bigint").alias("rows"), "null_count", "distinct_count",
                    "invalid_count").orderBy(order)


QUARANTINE_REASONS = ["bad_date", "bad_quantity", "bad_amount", "no_address"]


def with_reasons(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Silver rows plus lineage and ``reasons``: the sorted validation failures of each row.

    ``keep`` names further columns of ``raw`` to carry through.
    """
    checks = raw.select(*silver_columns(), "source_file", "landed_at", *(keep or []),
                        F.col("Amount").alias("_raw_amount"), F.col("ship_country").alias("_raw_country"))
    reasons = F.array_compact(F.array(
        F.when(F.col("Order_Date").isNull(), F.lit("bad_date")),
        F.when(F.col("Quantity").isNull() | (F.col("Quantity") < 0), F.lit("bad_quantity")),
        F.when(F.col("_raw_amount").isNotNull() & F.col("Amount").isNull(), F.lit("bad_amount")),
        F.when(F.col("_raw_country").isNull(), F.lit("no_address"))))
    return (checks.withColumn("reasons", F.array_sort(F.array_distinct(reasons)))
            .drop("_raw_amount", "_raw_country"))


def split_quarantine(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean silver rows, quarantined rows); every input row lands in exactly one."""
    tagged = with_reasons(raw)
    bad = F.size("reasons") > 0
    clean = tagged.where(~bad).drop("reasons", "source_file", "landed_at")
    quarantine = tagged.where(bad).select("id", "Order_ID", "source_file", "landed_at", "reasons")
    return clean, quarantine


def state_spelling_audit(raw: DataFrame) -> DataFrame:
    """What each raw ship-state spelling becomes in silver, with volumes."""
    g = raw.groupBy(F.col("ship_state").alias("raw_state")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("Order_ID").alias("orders"))
    clean = recode_state(fill_text(upper_text("raw_state")))
    recoded = F.coalesce(clean != F.upper("raw_state"), F.lit(False))
    code = F.coalesce(F.trim("raw_state").rlike(r"^[A-Za-z]{2}\z"), F.lit(False))
    return (g.select("raw_state", clean.alias("cleaned_state"), "lines", "orders",
                     recoded.alias("recoded"), code.alias("looks_like_code"))
            .orderBy(F.col("lines").desc(), F.col("raw_state").asc_nulls_first()))


def city_name_variants(raw: DataFrame) -> DataFrame:
    """Raw city spellings grouped into normalised names per cleaned state."""
    rows = raw.where(F.col("ship_city").isNotNull()).withColumn("_raw_city", F.col("ship_city"))
    s = to_silver(rows, keep=["_raw_city"])
    city = F.regexp_replace(F.upper("_raw_city"), r"^[\s,.]+|[\s,.]+$", "")
    g = (s.select(F.col("Ship_State").alias("state"), city.alias("city"), "_raw_city")
         .where(F.col("city") != "")
         .groupBy("state", "city")
         .agg(F.count_distinct("_raw_city").alias("variants"), F.count(F.lit(1)).alias("lines")))
    return g.orderBy("state", F.col("lines").desc(), "city")


def load_audit_by_file(listing: DataFrame, raw: DataFrame, late_days: int = 7) -> DataFrame:
    """Per sales batch: rows, distinct lines, exact repeats, restatements and late lines.

    Everything is a partially aggregated ``groupBy``: rows collapse to one
    per (file, line id) before any shuffle, and each line's first landing is
    a per-id minimum, so no task ever holds all rows of a hot line id or
    file.  Rows equal in file and line id are exact repeats.  The listing (one row per file) is joined last so that batches
    without rows still appear.
    """
    mod = listing.select(F.col("path").alias("source_file"), utc_date("modified_at").alias("_mod_day"))
    order_date = parse_date("Date")
    per_line = (raw.join(mod, "source_file", "left")
                .groupBy("source_file", "index")
                .agg(F.count(F.lit(1)).alias("_n"), F.max("landed_at").alias("_landed"),
                     F.max(order_date.isNotNull() & (order_date < F.date_sub("_mod_day", late_days))).alias("_late")))
    first = raw.groupBy(F.col("index").alias("_ix")).agg(F.min("landed_at").alias("_first"))
    lines = per_line.join(first, per_line["index"] == first["_ix"], "inner")
    per_file = lines.groupBy("source_file").agg(
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.sum(F.col("_n") - 1).alias("exact_repeats"),
        F.count_if(F.col("_first") < F.col("_landed")).alias("restated_lines"),
        F.count_if(F.coalesce("_late", F.lit(False))).alias("late_lines"))
    batches = listing.where(F.col("path").startswith(SALES_BATCH_PREFIX) & F.col("path").endswith(".csv"))
    j = batches.join(per_file, batches["path"] == per_file["source_file"], "left")
    z = F.lit(0).cast("bigint")
    return (j.select("path", F.col("size_bytes").cast("bigint").alias("size_bytes"), "modified_at",
                     F.coalesce(F.col("rows").cast("bigint"), z).alias("rows"),
                     F.coalesce("distinct_lines", z).alias("distinct_lines"),
                     F.coalesce("exact_repeats", z).alias("exact_repeats"),
                     F.coalesce("restated_lines", z).alias("restated_lines"),
                     F.coalesce("late_lines", z).alias("late_lines"))
            .orderBy("modified_at", "path"))


LAG_BUCKETS = ["negative", "0", "1", "2-7", "8-30", "31+"]


def late_arrival_report(raw: DataFrame) -> DataFrame:
    """Lines and orders per bucket of days between order date and first landing."""
    first = raw.groupBy("index").agg(
        F.min_by(F.struct("Date", "Order_ID", "landed_at"), F.struct("landed_at", "source_file")).alias("_f"))
    d = first.select(F.col("_f.Order_ID").alias("Order_ID"), parse_date(F.col("_f.Date")).alias("od"),
                     utc_date(F.col("_f.landed_at")).alias("ld"), "index").where(F.col("od").isNotNull())
    lag = F.datediff("ld", "od")
    bucket = (F.when(lag < 0, "negative").when(lag == 0, "0").when(lag == 1, "1").when(lag <= 7, "2-7")
              .when(lag <= 30, "8-30").otherwise("31+"))
    g = d.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("lines"),
                                              F.count_distinct("Order_ID").alias("orders"))
    order = F.array_position(F.array(*[F.lit(b) for b in LAG_BUCKETS]), F.col("bucket"))
    return g.orderBy(order)


def restated_status_transitions(raw: DataFrame) -> DataFrame:
    """Status changes between consecutive delivered versions of each line."""
    versions = raw.groupBy("index", "landed_at").agg(
        F.max_by("Status", "source_file").alias("Status"))
    w = Window.partitionBy("index").orderBy("landed_at")
    pairs = (versions.select("index", F.lag("Status").over(w).alias("from_status"),
                             F.col("Status").alias("to_status"), F.row_number().over(w).alias("_k"))
             .where(F.col("_k") > 1))
    return (pairs.groupBy("from_status", "to_status")
            .agg(F.count(F.lit(1)).alias("transitions"), F.count_distinct("index").alias("lines"))
            .orderBy(F.col("transitions").desc(), F.col("from_status").asc_nulls_first(),
                     F.col("to_status").asc_nulls_first()))


def order_restatement_latency(raw: DataFrame) -> DataFrame:
    """Days from the first landing of order lines to the landing of their final status, per final status.

    A line's final status landed with its last change of status, so one ordered pass over its versions finds it.
    """
    versions = raw.select("index", "landed_at", "source_file", "Status").distinct()
    w = Window.partitionBy("index").orderBy("landed_at", "source_file")
    changed = (F.row_number().over(w) == 1) | ~F.col("Status").eqNullSafe(F.lag("Status").over(w))
    lines = (versions.withColumn("_changed_at", F.when(changed, F.col("landed_at")))
             .groupBy("index").agg(F.max_by("Status", F.struct("landed_at", "source_file")).alias("final_status"),
                                   F.min("landed_at").alias("first"), F.max("_changed_at").alias("last")))
    days = (F.unix_micros("last") - F.unix_micros("first")) / F.lit(86_400_000_000.0)
    late = F.when(days > 0, days)
    return (lines.groupBy("final_status")
            .agg(F.count(F.lit(1)).alias("lines"), F.count(late).alias("changed_lines"), F.avg(late).alias("avg_days"),
                 F.median(late).alias("median_days"), F.max(late).alias("max_days"))
            .orderBy(F.col("final_status").asc_nulls_first()))
