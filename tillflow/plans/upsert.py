"""Silver kept current by merging landing batches, keyed by line id.

Each merge run applies every batch not applied before: of the stored line and
the versions that the run brings, the newest one wins (greatest ``landed_at``,
then ``source_file``).  The merged rows
and the list of applied batches are committed together as one new version
(``tillflow.streaming.snapshot``), so reapplying a batch is a no-op, an
older batch never overwrites a newer line, and a stopped run leaves the
previous version in place for the restart to build on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators.versions import latest_line_version
from tillflow.plans.silver import to_silver
from tillflow.streaming import snapshot

MERGED_SCHEMA = (
    "id string, Order_ID string, Order_Date date, Order_Status string, Fulfilment string, "
    "Sales_Channel string, Ship_Status string, Style string, SKU string, Category string, Size string, "
    "ASIN string, Delivery_Status string, Quantity int, Currency string, Amount double, Ship_City string, "
    "Ship_State string, Ship_Postal_Code string, Ship_Country string, B2B string, Price double, "
    "source_file string, landed_at timestamp"
)
APPLIED_SCHEMA = "source_file string"


def merged_silver(spark: SparkSession, store: str) -> DataFrame:
    """The merged silver table as of the last committed merge."""
    return _read_part(spark, store, "silver", MERGED_SCHEMA)


def _read_part(spark: SparkSession, store: str, part: str, schema: str) -> DataFrame:
    _, folder = snapshot.latest(spark, store, "applied")
    if folder is None:
        return spark.createDataFrame([], schema).limit(0)  # known to be empty when a join with it is planned
    return spark.read.parquet(f"{folder}/{part}")


def merge_batches(spark: SparkSession, raw: DataFrame, store: str,
                  batches: list[str] | None = None) -> DataFrame:
    """Apply pending batches of ``raw`` (all, or only those named) to the merged silver table."""
    version, _ = snapshot.latest(spark, store, "applied")
    applied = _read_part(spark, store, "applied", APPLIED_SCHEMA)
    incoming = raw.join(applied, "source_file", "left_anti")
    if batches is not None:
        incoming = incoming.where(F.col("source_file").isin(batches))
    new_files = incoming.select("source_file").distinct()
    if new_files.limit(1).count() == 0:
        return _read_part(spark, store, "silver", MERGED_SCHEMA)
    stored = _read_part(spark, store, "silver", MERGED_SCHEMA)
    merged = latest_line_version(stored.unionByName(to_silver(incoming, keep=["source_file", "landed_at"])), key="id")
    snapshot.commit(store, version + 1, {"silver": merged, "applied": applied.unionByName(new_files)})
    return _read_part(spark, store, "silver", MERGED_SCHEMA)
