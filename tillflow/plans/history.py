"""Every version of each order line with the time for which it held.

The history is kept as a log of periods.  A batch adds the periods it opens
and, for each period it ends, a closed copy; rows already written are never
touched, and a period's closed copy counts from then on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.operators.versions import part_by_hashes, part_by_repeats
from tillflow.plans.silver import to_silver
from tillflow.schemas import SILVER_COLUMNS, SILVER_SCHEMA
from tillflow.sources.batches import APPLIED, commit_run, pending, read_part

PERIOD_SCHEMA = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SILVER_SCHEMA.fields) + ", valid_from timestamp, valid_to timestamp"


def line_periods(silver: DataFrame) -> DataFrame:
    """(silver columns, valid_from, valid_to) from all versions of each line, given with ``source_file`` and ``landed_at``.

    Consecutive versions that are equal in every silver column are one period.  A line that landed once is one period without
    more ado; of the others, copies and lesser files of one moment are dropped by an aggregation, so the window sees distinct landings only.
    """
    single, repeated = part_by_repeats(silver, ["id"])
    only = single.select(*SILVER_COLUMNS, F.col("landed_at").alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"))
    versions = repeated.groupBy("id", "landed_at").agg(F.max_by(F.struct(*SILVER_COLUMNS), "source_file").alias("line"))
    by_line = Window.partitionBy("id").orderBy("landed_at")
    changed = (F.row_number().over(by_line) == 1) | ~F.col("line").eqNullSafe(F.lag("line").over(by_line))
    periods = (versions.withColumn("changed", changed).where("changed")
               .select("line", F.col("landed_at").alias("valid_from"), F.lead("landed_at").over(by_line).alias("valid_to"))
               .select("line.*", "valid_from", "valid_to"))
    return only.unionByName(periods)


def line_history(spark: SparkSession, store: str) -> DataFrame:
    """The periods of every line as of the last committed run."""
    log = read_part(spark, store, "periods", PERIOD_SCHEMA)
    closed = log.where("valid_to is not null")
    period = ["id", "valid_from"]
    still, unsure = part_by_hashes(log.where("valid_to is null"), period, closed.select(F.xxhash64(*period).alias("hash")))
    return closed.unionByName(still).unionByName(unsure.join(closed.select(period), period, "left_anti").select(log.columns))


def as_of(history: DataFrame, moment) -> DataFrame:
    """The lines as they stood at ``moment``: the newest version of each that had landed by then."""
    at = F.lit(moment).cast("timestamp")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(*SILVER_COLUMNS)


def add_to_history(raw: DataFrame, store: str) -> DataFrame:
    """Add every batch of ``raw`` that is new to the history, and return it.

    Only lines that the new batches deliver are read from the history.  Batches must come in the order of landing: one that
    landed no later than a batch already added raises ValueError, since what it changed can no longer be told.
    """
    spark = raw.sparkSession
    new = pending(raw, store)
    first = new.agg(F.min("landed_at")).first()[0]
    if first is None:
        return line_history(spark, store)
    last = read_part(spark, store, "applied", APPLIED).agg(F.max("landed_at")).first()[0]
    if last is not None and first <= last:
        raise ValueError(f"a batch of {first} comes after one of {last} is in the history")
    silver = to_silver(new, keep=["source_file", "landed_at"])
    held = line_history(spark, store).where("valid_to is null").join(silver.select("id").distinct(), "id", "left_semi")
    before = held.select(*SILVER_COLUMNS, F.lit("").alias("source_file"), F.col("valid_from").alias("landed_at"))
    periods = line_periods(silver.unionByName(before))
    # a period that was open before, from a landing no later than the last one, and still is has nothing to add
    held_before = F.coalesce(F.col("valid_from") <= F.lit(last).cast("timestamp"), F.lit(False))
    added = periods.where(~held_before | F.col("valid_to").isNotNull())
    commit_run(new, store, {"periods": added})
    return line_history(spark, store)
