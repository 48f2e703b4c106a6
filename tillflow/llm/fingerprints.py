"""Document fingerprints by winnowing.

Every run of a few words is hashed, and of each window of neighbouring
hashes the least is kept, the rightmost among equals, with its position.
Two texts that share as many words in a row as a run and a window cover are
then sure to share a kept hash, while most hashes are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.word_arrays import hashes_at

#: Words in a run, and hashes in a window: six shared words in a row are always found.
RUN = 3
WINDOW = 4
#: A kept value holds the upper bits of the hash and, below them, the position counted from the far end.  No text has
#: more words than these bits can count, since Spark can't hold an array of that many hashes (2 GB).
_POSITION_BITS = 28
_POSITIONS = (1 << _POSITION_BITS) - 1
#: Ranges of keys that rows are dealt into to find each row's next one; their first keys are held on the driver.
RANGES = 4096


def winnow(text: Column) -> Column:
    """Kept hashes of a text with their positions, packed into longs; empty for a null or blank text.

    Words are runs of visible characters.  A text of fewer words than a run has one hash, over all of them.
    """
    words = F.transform(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"\s+"), ""), lambda word: F.xxhash64(word))

    def of_words(hashes: Column) -> Column:
        return F.when(F.size(hashes) >= RUN, hashes_at(hashes, tuple(range(RUN)), RUN)).when(
            F.size(hashes) > 0, F.array(F.xxhash64(hashes))).otherwise(F.array().cast("array<bigint>"))

    def placed(hashes: Column) -> Column:
        return F.transform(hashes, lambda h, i: h.bitwiseAND(F.lit(~_POSITIONS)).bitwiseOR(F.lit(_POSITIONS) - i))

    def least(values: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0), F.size(values) - WINDOW), lambda i: F.least(*[F.get(values, i + k) for k in range(WINDOW)]))
        return F.when(F.size(values) >= WINDOW, F.array_distinct(windows)).when(
            F.size(values) > 0, F.array(F.array_min(values))).otherwise(values)

    # each step is bound once by a one-element transform, as a plain nesting would evaluate it at every use
    def then(value: Column, step) -> Column:
        return F.get(F.transform(F.array(value), step), F.lit(0))

    return then(then(then(words, of_words), placed), least)


def positions(kept: Column) -> Column:
    """Word positions of the kept hashes."""
    return F.transform(kept, lambda x: F.lit(_POSITIONS) - x.bitwiseAND(F.lit(_POSITIONS)))


def hashes(kept: Column) -> Column:
    """The distinct kept hashes without their positions."""
    return F.array_distinct(F.transform(kept, lambda x: F.shiftright(x, _POSITION_BITS)))


def likeness(one: Column, other: Column) -> Column:
    """Shared part of two sets of hashes, 0 to 1; two empty sets are alike."""
    shared = F.size(F.array_intersect(one, other))
    return F.when((F.size(one) == 0) & (F.size(other) == 0), 1.0).otherwise(shared / (F.size(one) + F.size(other) - shared))


def _range_of(key: Column, bounds: list[int]) -> Column:
    """How many of the ascending ``bounds`` are at most ``key``, by bisection."""
    held = F.split(F.lit(",".join(map(str, bounds))), ",").cast("array<bigint>")
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(bounds).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda n, step: F.when(F.get(held, n + step - 1) <= key, n + step).otherwise(n))


def with_next(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``rows`` with ``next_<column>`` taken from the row with the next larger key, and for the last from the first.

    Rows are dealt into at most RANGES ranges of keys that hold about as many rows each, however the keys are
    spread, and the first row of each range is lent to the range before it.  Rows without a key have no
    next row; those that share a key follow each other in any order.
    """
    nexts = [f"next_{c}" for c in columns]
    count = rows.agg(F.count(key)).first()[0]
    if not count:
        return rows.select("*", *[F.lit(None).cast(rows.schema[c].dataType).alias(n) for c, n in zip(columns, nexts)])
    ranges = min(RANGES, count // 16 + 1)
    shares = [k / ranges for k in range(1, ranges)]
    bounds = sorted(set(rows.agg(F.percentile_approx(key, shares, 4 * RANGES)).first()[0])) if shares else []
    keyed = rows.where(F.col(key).isNotNull()).withColumn("_range", _range_of(F.col(key), bounds) if bounds else F.lit(0))
    firsts = keyed.groupBy("_range").agg(F.min(key).alias("_first"))
    chain = firsts.select("_first", F.lag("_range").over(Window.orderBy("_range")).alias("_before"), F.max("_range").over(Window.partitionBy()).alias("_last"))
    chain = chain.select("_first", F.coalesce("_before", "_last").alias("_before"))
    lent = (rows.join(F.broadcast(chain), F.col(key) == F.col("_first")).dropDuplicates([key])
            .withColumn("_range", F.col("_before")).drop("_first", "_before").withColumn("_lent", F.lit(True)))
    both = keyed.withColumn("_lent", F.lit(False)).unionByName(lent)
    order = Window.partitionBy("_range").orderBy("_lent", key)
    led = both.select("*", *[F.lead(c).over(order).alias(n) for c, n in zip(columns, nexts)]).where(~F.col("_lent"))
    alone = rows.where(F.col(key).isNull())
    return led.drop("_range", "_lent").unionByName(alone, allowMissingColumns=True)


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, kept) for every row: its packed hashes and positions; other columns are ignored."""
    return docs.select(id_col, winnow(F.col(text_col)).alias("kept"))
