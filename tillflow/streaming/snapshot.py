"""Keyed snapshots written by ``foreachBatch``, safe across stops and restarts.

Plain Parquet has no MERGE, so an upserted sink is kept as a log of changes:
micro-batch ``N`` writes only its own rows to ``<base>/v-<N>-<suffix>`` and its
``_SUCCESS`` marker is the commit.  Readers merge the changes since the last
complete version, which every so many batches one writes instead.  A micro-batch replayed after a restart sees that its
id is already committed and does nothing, so no change is applied twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def committed_versions(spark: SparkSession, base: str, part: str) -> list[tuple[int, str]]:
    """(batch id, folder) of every committed version, ascending."""
    p, fs, jvm = _fs(spark, base)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if not (st.isDirectory() and name.startswith("v-")):
            continue
        marker = jvm.org.apache.hadoop.fs.Path(st.getPath(), f"{part}/_SUCCESS")
        if fs.exists(marker):
            out.append((int(name.split("-")[1]), st.getPath().toString()))
    return sorted(out)


def latest(spark: SparkSession, base: str, part: str) -> tuple[int, str | None]:
    """Highest committed batch id (-1 when none) and its folder."""
    versions = committed_versions(spark, base, part)
    return versions[-1] if versions else (-1, None)


def read_latest(spark: SparkSession, base: str, part: str, schema: str) -> DataFrame:
    """The newest committed version of ``part``, or an empty frame of ``schema``."""
    _, folder = latest(spark, base, part)
    if folder is None:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{folder}/{part}")


def commit(base: str, batch_id: int, parts: dict[str, DataFrame]) -> str:
    """Write all parts of a new version; the last part's ``_SUCCESS`` commits it."""
    folder = f"{base}/v-{batch_id:012d}-{uuid.uuid4().hex[:8]}"
    names = list(parts)
    for name in names:
        parts[name].write.mode("errorifexists").parquet(f"{folder}/{name}")
    return folder


#: Every so many batches the changes are merged into a complete version.
COMPACT_EVERY = 50


def changes(spark: SparkSession, base: str, schema: str) -> DataFrame:
    """Rows of the last complete version and of all changes committed after it."""
    whole = committed_versions(spark, base, "whole")[-1:]
    later = [v for v in committed_versions(spark, base, "change") if not whole or v[0] > whole[0][0]]
    folders = [f"{folder}/whole" for _, folder in whole] + [f"{folder}/change" for _, folder in later]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def append(spark: SparkSession, base: str, batch_id: int, rows: DataFrame, schema: str, merge) -> None:
    """Commit a batch's changes once; a batch that is committed already does nothing.

    ``merge`` reduces rows of several batches to the current ones and is used when a complete version is due.
    """
    if batch_id <= max(latest(spark, base, "whole")[0], latest(spark, base, "change")[0]):
        return
    if (batch_id + 1) % COMPACT_EVERY:
        commit(base, batch_id, {"change": rows})
    else:
        commit(base, batch_id, {"whole": merge(changes(spark, base, schema).unionByName(rows))})
