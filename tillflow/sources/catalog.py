"""Catalog tables and Parquet exports with replace-by-version semantics.

Every write goes to a new version folder under the table's storage folder,
and only after the files are committed (and checked) does the catalog entry
switch to it.  A run that stops midway therefore never leaves a table
pointing at partial files, and nothing outside the new folder is deleted:
older versions stay until an operator removes them, as with a table log.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class EmptyLoadError(RuntimeError):
    """A load produced no rows; the target table was left unchanged."""


def new_run_id() -> str:
    """Sortable, unique id of one run: UTC time to microseconds plus a random suffix."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def storage_root(spark: SparkSession, root: str | None = None) -> str:
    """Folder holding the engine's tables: ``root`` if given, else under the catalog warehouse."""
    if root:
        return root.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/tillflow"


def _ddl_columns(schema: StructType, comments: dict[str, str] | None) -> str:
    parts = []
    for f in schema.fields:
        col = f"`{f.name}` {f.dataType.simpleString()}"
        if comments and f.name in comments:
            text = comments[f.name].replace("'", "\\'")
            col += f" COMMENT '{text}'"
        parts.append(col)
    return ", ".join(parts)


def _described(schema: StructType, comments: dict[str, str] | None = None) -> list[tuple]:
    return [(f.name, f.dataType.simpleString(), f.metadata.get("comment") or (comments or {}).get(f.name)) for f in schema.fields]


def register_table(spark: SparkSession, namespace: str, table: str, schema: StructType, location: str,
                   fmt: str = "parquet", comments: dict[str, str] | None = None) -> None:
    """Create the namespace if needed and (re)point ``namespace.table`` at ``location``.

    A table that has the same columns is switched in one step, so readers find either version.  Only a change of
    columns drops the entry first; dropping an external table never removes its files.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
    name = f"`{namespace}`.`{table}`"
    if spark.catalog.tableExists(name) and _described(spark.table(name).schema) == _described(schema, comments):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        spark.catalog.refreshTable(name)
        return
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE `{namespace}`.`{table}` ({_ddl_columns(schema, comments)}) "
              f"USING {fmt} LOCATION '{location}'")
    spark.catalog.refreshTable(f"`{namespace}`.`{table}`")


def check_schema(df: DataFrame, expected: StructType | None) -> None:
    """Fail before writing when the frame's columns or types differ from the table's."""
    if expected is None:
        return
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    want = [(f.name, f.dataType.simpleString()) for f in expected.fields]
    if got != want:
        raise ValueError(f"schema mismatch: got {got}, expected {want}")


def committed_version(spark: SparkSession, base: str, key: str) -> str | None:
    """A committed version folder ``<base>/v-<key>-*`` (one holding ``_SUCCESS``), if any."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(base)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return None
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if (st.isDirectory() and name.startswith(f"v-{key}-")
                and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))):
            return st.getPath().toString()
    return None


def _require_rows(spark: SparkSession, location: str, fmt: str, name: str, allow_empty: bool) -> None:
    if not allow_empty and spark.read.format(fmt).load(location).isEmpty():
        raise EmptyLoadError(f"{name}: load yielded zero rows; table left unchanged")


def replace_table(spark: SparkSession, df: DataFrame, namespace: str, table: str, root: str,
                  run_id: str | None = None, fmt: str = "parquet", expected: StructType | None = None,
                  comments: dict[str, str] | None = None, allow_empty: bool = False,
                  reuse_key: str | None = None) -> str:
    """Replace all rows of a catalog table with ``df``; returns the new version's location.

    The rows are written to ``<root>/<namespace>/<table>/v-<run_id>``; the row
    count is read back from the committed files (Parquet footers only), and an
    empty result raises ``EmptyLoadError`` without touching the catalog entry.
    With ``reuse_key`` (a fingerprint of the input) a committed version built
    from the same input is re-registered instead of being written again, so a
    restarted run resumes; a partial folder of a stopped attempt is ignored.
    """
    check_schema(df, expected)
    base = f"{root}/{namespace}/{table}"
    if reuse_key:
        done = committed_version(spark, base, reuse_key)
        if done is not None:
            _require_rows(spark, done, fmt, f"{namespace}.{table}", allow_empty)
            register_table(spark, namespace, table, df.schema, done, fmt, comments)
            return done
        run_id = f"{reuse_key}-{uuid.uuid4().hex[:8]}"
    run_id = run_id or new_run_id()
    location = f"{base}/v-{run_id}"
    df.write.format(fmt).mode("errorifexists").save(location)
    _require_rows(spark, location, fmt, f"{namespace}.{table}", allow_empty)
    register_table(spark, namespace, table, df.schema, location, fmt, comments)
    return location


def parquet_export(df: DataFrame, root: str, name: str, run_id: str | None = None,
                   reuse_key: str | None = None) -> str:
    """Write a plain Parquet copy under ``<root>/exports/<name>/v-<run_id>`` and return its path.

    The copy is then recorded as the current one, which ``current_export``
    returns, so a rerun replaces what readers see without deleting files.  With ``reuse_key``
    a committed copy of the same input is returned instead of written again.
    """
    if reuse_key:
        done = committed_version(df.sparkSession, f"{root}/exports/{name}", reuse_key)
        if done is not None:
            _record_export(df.sparkSession, root, name, done)
            return done
        run_id = f"{reuse_key}-{uuid.uuid4().hex[:8]}"
    run_id = run_id or new_run_id()
    path = f"{root}/exports/{name}/v-{run_id}"
    df.write.mode("errorifexists").parquet(path)
    _record_export(df.sparkSession, root, name, path)
    return path


def _record_export(spark: SparkSession, root: str, name: str, path: str) -> None:
    """Leaves an empty file named by the time and the version; the last one names the current version."""
    jvm = spark.sparkContext._jvm
    entry = jvm.org.apache.hadoop.fs.Path(f"{root}/exports/{name}/_current/{new_run_id()}@{path.rstrip('/').rsplit('/', 1)[-1]}")
    entry.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(entry).close()


def current_export(spark: SparkSession, root: str, name: str) -> str | None:
    """Path of the export of ``name`` that was published last."""
    jvm = spark.sparkContext._jvm
    base = f"{root}/exports/{name}"
    record = jvm.org.apache.hadoop.fs.Path(f"{base}/_current")
    fs = record.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(record):
        return None
    entries = sorted(st.getPath().getName() for st in fs.listStatus(record))
    return f"{base}/{entries[-1].split('@', 1)[1]}" if entries else None


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table by name."""
    return spark.table(name)


def path_scan(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a table by location, without the catalog."""
    return spark.read.format(fmt).load(path)
