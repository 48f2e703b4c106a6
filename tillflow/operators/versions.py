"""Versions of an order line.

A line id (``index``) can land several times: restated in a later batch or
repeated inside one batch.  The newest version is the row with the greatest
``landed_at``, ties broken by the greatest ``source_file``; rows equal in
``index`` and ``source_file`` are identical copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Hashes of keys fall into so many slots.  The marks of 64 slots are one short row, so all marks are a million rows at most.
SLOTS = 1 << 26


def part_by_hashes(rows: DataFrame, keys: list[str], hashes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those whose key has none of ``hashes`` (one column ``hash``, the xxhash64 of a key), and the others.

    The slots of the hashes are marked in a broadcast table of bounded size, so no row is shuffled.  Other keys may share a marked
    slot: rows of the first part are certain to have none of the hashes, rows of the second part need an exact look.
    """
    slot = F.pmod(F.col("hash"), F.lit(SLOTS))
    marks = hashes.select(slot.alias("slot")).groupBy(F.expr("slot div 64").alias("_word")).agg(F.expr("bit_or(shiftleft(1L, int(slot % 64)))").alias("_marks"))
    placed = rows.withColumn("_slot", F.pmod(F.xxhash64(*keys), F.lit(SLOTS))).withColumn("_word", F.expr("_slot div 64"))
    marked = placed.join(F.broadcast(marks), "_word", "left")
    hit = F.coalesce(F.expr("getbit(_marks, int(_slot % 64))") == 1, F.lit(False))
    return marked.where(~hit).select(rows.columns), marked.where(hit).select(rows.columns)


def part_by_repeats(rows: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those whose key no other row has, and the others, among which are a few of the first kind.

    Most lines land once.  Only hashes are shuffled to find the others, and what has to bring the rows of a key together need
    not move whole rows of the first part.
    """
    repeated = rows.select(F.xxhash64(*keys).alias("hash")).groupBy("hash").count().where("count > 1")
    return part_by_hashes(rows, keys, repeated)


def latest_line_version(raw: DataFrame, key: str = "index") -> DataFrame:
    """One row per line id: the version from the batch that landed last.

    Lines that landed once are passed on as they are; the versions of the others are ranked in a window.
    """
    single, repeated = part_by_repeats(raw, [key])
    w = Window.partitionBy(key).orderBy(F.col("landed_at").desc(), F.col("source_file").desc())
    newest = repeated.withColumn("_version_rank", F.row_number().over(w)).where(F.col("_version_rank") == 1).drop("_version_rank")
    return single.unionAll(newest)


def deduplicate_exact_rows(raw: DataFrame) -> DataFrame:
    """Keep one copy of every distinct whole row (NULL equal to NULL)."""
    single, repeated = part_by_repeats(raw, raw.columns)
    return single.unionAll(repeated.dropDuplicates())


def dropped_copies_by_file(raw: DataFrame) -> DataFrame:
    """Per landing batch, how many exact copies deduplication removes.

    Rows count as copies when 128 bits of hashes over all their values agree, so
    only the hashes and the file's path are shuffled, never whole rows.
    """
    cells = [*map(F.col, raw.columns), *map(F.isnull, raw.columns)]  # the hashes pass over NULL
    per_row = (raw.groupBy("source_file", F.xxhash64(*cells).alias("_h"), F.xxhash64(F.lit(1), *cells[::-1]).alias("_g"))
               .agg(F.count(F.lit(1)).alias("_n")))
    return (per_row.groupBy("source_file")
            .agg(F.sum(F.col("_n")).alias("rows"),
                 F.sum(F.col("_n") - 1).alias("dropped_copies"))
            .select("source_file", "rows", "dropped_copies"))
