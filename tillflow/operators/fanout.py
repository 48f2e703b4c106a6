"""Many-to-many equi-joins answered without materialising the joined rows.

The published dimensions are bare projections of the line table, so joining
the fact to a dimension on ``SKU`` or ``Order_ID`` pairs every fact row with
every dimension row of the same key.  A report over that join only needs, per
key, the fact totals and the dimension row counts:

    sum over joined rows of x  =  sum over keys k of  X(k) * N(k, g)

where ``X(k)`` is the fact sum of ``x`` for key ``k`` and ``N(k, g)`` the
number of dimension rows of key ``k`` in output group ``g`` (eager
aggregation, Yan and Larson, VLDB 1995).  Both inputs are aggregated before
the join, so the join sees one row per key on the fact side and one row per
(key, group) on the dimension side; a hot key costs one row, not n squared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fanout_join_totals(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    group_cols: list[str],
    fact_sums: dict[str, Column],
    pair_count: str | None = None,
    distinct_keys: str | None = None,
) -> DataFrame:
    """Aggregate the inner join ``fact JOIN dim USING (key)`` by ``group_cols``.

    ``fact_sums`` maps an output name to a fact-side column expression to be
    summed over joined rows (NULLs skipped; NULL when every joined value is
    NULL).  ``pair_count`` names an output column counting joined rows, and
    ``distinct_keys`` one counting distinct join keys per group.  NULL keys
    never match, as in an inner join.
    """
    fact_aggs = [F.sum(expr).alias(f"_x_{name}") for name, expr in fact_sums.items()]
    fact_side = (fact.where(F.col(key).isNotNull())
                 .groupBy(key)
                 .agg(F.count(F.lit(1)).alias("_m"), *fact_aggs))
    dim_keys = [key] + [c for c in group_cols if c != key]
    dim_side = (dim.where(F.col(key).isNotNull())
                .groupBy(*dim_keys)
                .agg(F.count(F.lit(1)).alias("_n")))
    joined = fact_side.join(dim_side, on=key, how="inner")
    outs = [F.sum(F.col(f"_x_{name}") * F.col("_n")).alias(name) for name in fact_sums]
    if pair_count:
        outs.append(F.sum(F.col("_m") * F.col("_n")).alias(pair_count))
    if distinct_keys:
        # one joined row per (key, group): counting rows counts distinct keys
        outs.append(F.count(F.lit(1)).alias(distinct_keys))
    return joined.groupBy(*group_cols).agg(*outs)


def fanout_self_totals(
    lines: DataFrame,
    key: str,
    group_cols: list[str],
    fact_where: Column | None,
    dim_where: Column | None,
    fact_sums: dict[str, Column],
    pair_count: str | None = None,
    distinct_keys: str | None = None,
) -> DataFrame:
    """``fanout_join_totals`` for a fact and a dimension that are projections of one table.

    One scan and one partial aggregation per (key, group) give both the
    dimension row counts and the fact partial sums; a window over the key,
    running on the aggregated rows only, spreads the key's fact totals to
    each of its groups.  No join and no second scan are needed.  The result
    equals the inner join of ``lines WHERE fact_where`` with
    ``lines WHERE dim_where`` on ``key``.
    """
    fw = F.lit(True) if fact_where is None else F.coalesce(fact_where, F.lit(False))
    dw = F.lit(True) if dim_where is None else F.coalesce(dim_where, F.lit(False))
    keys = [key] + [c for c in group_cols if c != key]
    per_group = (lines.where(F.col(key).isNotNull()).groupBy(*keys)
                 .agg(F.count_if(dw).alias("_n"), F.count_if(fw).alias("_m0"),
                      *[F.sum(F.when(fw, expr)).alias(f"_x0_{name}") for name, expr in fact_sums.items()]))
    by_key = Window.partitionBy(key)
    spread = per_group.select(
        *keys, "_n", F.sum("_m0").over(by_key).alias("_m"),
        *[F.sum(f"_x0_{name}").over(by_key).alias(f"_x_{name}") for name in fact_sums])
    joined = spread.where((F.col("_n") > 0) & (F.col("_m") > 0))
    outs = [F.sum(F.col(f"_x_{name}") * F.col("_n")).alias(name) for name in fact_sums]
    if pair_count:
        outs.append(F.sum(F.col("_m") * F.col("_n")).alias(pair_count))
    if distinct_keys:
        # one row per (key, group) remains, so counting rows counts distinct keys
        outs.append(F.count(F.lit(1)).alias(distinct_keys))
    return joined.groupBy(*group_cols).agg(*outs)
