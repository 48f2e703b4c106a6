"""Tables that grow batch by batch, as a log of what each run added.

A run writes its parts to a folder of its own under ``store``; the last part,
the list of batches it applied, commits it.  Readers take committed runs only,
so a stopped run leaves nothing behind that counts, and a batch that is
delivered to a later run again is passed over.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.streaming import snapshot

APPLIED = "source_file string, landed_at timestamp"


def feed_store(root: str, name: str, tables_dir: str) -> str:
    """A folder for what is kept of one input feed, named by a hash of where the feed lies."""
    return f"{root}/{name}/feed-{hashlib.sha1(tables_dir.rstrip('/').encode()).hexdigest()[:16]}"


def read_part(spark: SparkSession, store: str, part: str, schema: str) -> DataFrame:
    """Rows that all committed runs have added to ``part``."""
    folders = [f"{folder}/{part}" for _, folder in snapshot.committed_versions(spark, store, "applied")]
    # the limit tells the planner that there are no rows, so that nothing is shuffled to be joined with them
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema).limit(0)


def pending(rows: DataFrame, store: str) -> DataFrame:
    """Those of the landed ``rows`` whose batch no committed run has applied."""
    applied = read_part(rows.sparkSession, store, "applied", APPLIED)
    return rows.join(applied.select("source_file").distinct(), "source_file", "left_anti")


def commit_run(rows: DataFrame, store: str, parts: dict[str, DataFrame]) -> None:
    """Write ``parts`` and record the batches of ``rows`` as applied."""
    run = snapshot.latest(rows.sparkSession, store, "applied")[0] + 1
    batches = rows.groupBy("source_file").agg(F.max("landed_at").alias("landed_at"))
    snapshot.commit(store, run, parts | {"applied": batches})
