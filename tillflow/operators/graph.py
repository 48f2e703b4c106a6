"""Connected components of an undirected graph held as an edge DataFrame.

Edges are rewired in alternating star steps: every vertex points its larger
neighbours, and then its smaller ones, at the smallest vertex it knows.  The
graph shrinks to one star per component within a number of rounds that grows
with the logarithm of its size, so long chains are no worse than dense
clusters, and the rounds go on until only stars are left.  Lineage is
cut with ``checkpoint()`` into the session's checkpoint folder
(``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ensure_checkpoint_dir(spark, fallback: str) -> str:
    """The reliable checkpoint folder: ``spark.checkpoint.dir`` when the cluster names one.

    Only when neither the session setting nor the context has a folder is
    ``fallback`` (a folder on the tables' shared storage) used.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    chosen = spark.conf.get("spark.checkpoint.dir", None) or fallback
    sc.setCheckpointDir(chosen)
    return chosen


def settle(table: DataFrame) -> DataFrame:
    """``table``, written to the checkpoint folder and read from there; the shuffle files behind it are released."""
    conf, name = table.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(name, None)
    conf.set(name, "true")
    try:
        return table.select("*").checkpoint()
    finally:
        conf.unset(name) if before is None else conf.set(name, before)


def _large_star(edges: DataFrame) -> DataFrame:
    """Every vertex links its larger neighbours to the smallest of itself and its neighbours."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Every vertex links itself and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    moved = down.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.withColumnRenamed("least", "b")).distinct()


def _unfinished(edges: DataFrame) -> DataFrame:
    """Vertices that keep ``edges`` from being one star per component: those that point at several others, or at one and are pointed at."""
    ends = edges.select(F.col("a").alias("v"), F.lit(1).alias("out"), F.lit(0).alias("in")).unionByName(
        edges.select(F.col("b").alias("v"), F.lit(0).alias("out"), F.lit(1).alias("in")))
    return ends.groupBy("v").agg(F.sum("out").alias("out"), F.max("in").alias("in")).where("out > 1 or (out = 1 and in = 1)")


def component_of(edges: DataFrame) -> DataFrame:
    """(v, component) for every vertex with an edge to another: the smallest vertex of its component.

    ``edges`` has columns ``src`` and ``dst`` of one orderable type; loops and null ends are passed over.
    """
    now = settle(edges.where("src != dst").select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b")).distinct())
    while not _unfinished(now).isEmpty():
        now = settle(_small_star(_large_star(now)))
    return (now.select(F.col("a").alias("v"), F.col("b").alias("component"))
            .unionByName(now.select(F.col("b").alias("v"), F.col("b").alias("component")).distinct()))


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(v, component) for every vertex ``v``; one without an edge is its own component."""
    linked = component_of(edges)
    return vertices.select("v").join(linked, "v", "left").select("v", F.coalesce("component", "v").alias("component"))
