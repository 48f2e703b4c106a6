"""Benchmark passages in training documents, found by spaced-seed hashing.

A seed is a fixed mask over a few neighbouring words; only the words at its
marked positions are hashed, so a substituted word between them does not
hide a match.  Seeds of the documents are joined to those of the benchmark.
Every hit names a document, an item and how far they are shifted against
each other; the two are then compared word by word at that shift.  Items too
short for a mask are found by one hash over all their words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.word_arrays import hashes_at, word_hashes
from tillflow.operators.graph import ensure_checkpoint_dir, settle

#: Marked positions of the masks, each over SPAN words.
MASKS = ((0, 1, 3, 4, 7), (0, 2, 3, 6, 7))
SPAN = 8
#: An overlap is a stretch of this many words (a whole item, if shorter) of which this share is equal.
STRETCH = 13
LEAST_EQUAL = 0.8
#: Items of fewer words than this occur in texts by chance, and count only where they are the whole text.
LEAST_WITHIN = 4
#: Tables that hold no more values than this are broadcast (some 16 bytes a value); larger ones are joined by shuffling.
BROADCAST_VALUES = 1_000_000


def _small(table: DataFrame, values: int | None) -> DataFrame:
    return F.broadcast(table) if (values or 0) <= BROADCAST_VALUES else table


def _seeds(words: DataFrame, key: str) -> DataFrame:
    """(key, at, seed): one row per mask and position."""
    of_masks = F.flatten(F.array(*[hashes_at(F.col("words"), offsets, SPAN) for offsets in MASKS]))
    each = words.select(key, (F.size("words") - SPAN + 1).alias("positions"), F.posexplode(of_masks).alias("nth", "seed"))
    return each.select(key, (F.col("nth") % F.col("positions")).alias("at"), "seed")


def _whole_runs(words: DataFrame, key: str, lengths: list[int]) -> DataFrame:
    """(key, at, seed): every run of so many words, or of the whole text where fewer than LEAST_WITHIN are asked for."""
    def of_length(n: int) -> Column:
        runs = F.transform(hashes_at(F.col("words"), tuple(range(n)), n), lambda seed, at: F.struct(at.alias("at"), seed.alias("seed")))
        return runs if n >= LEAST_WITHIN else F.filter(runs, lambda _: F.size("words") == n)

    return words.select(key, F.inline(F.flatten(F.array(*map(of_length, lengths)))))


def find_overlaps(docs: DataFrame, benchmark: DataFrame, fallback_dir: str, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(id, item, start_word, equal_words, stretch_words): the best overlap of each document with each item it shares one with.

    Items of fewer words than the masks span must occur without a substitution, and those of fewer than LEAST_WITHIN be the
    whole text.  Null and wordless texts and items overlap with nothing.  Rows with a null id are reported together under it, as are rows that repeat an id; other
    columns are ignored.  ``fallback_dir`` takes checkpoints where the session names no folder for them.
    """
    ensure_checkpoint_dir(docs.sparkSession, fallback_dir)
    items = (benchmark.where(F.col(item_col).isNotNull())
             .select(F.col(item_col).alias("item"), word_hashes(F.col(item_text_col)).alias("words"))
             .where(F.size("words") > 0).distinct())
    size, count = items.agg(F.sum(F.size("words")), F.count("*")).first()
    lengths = sorted(r[0] for r in items.select(F.size("words")).where(F.size("words") < SPAN).distinct().collect())

    def item_seeds(found: DataFrame) -> DataFrame:
        return _small(found.select("seed", F.col("at").alias("item_at"), "item").distinct(), len(MASKS) * (size or 0))

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    words = texts.select("id", word_hashes(F.col("text")).alias("words"))
    matches = _seeds(words, "id").join(item_seeds(_seeds(items, "item")), "seed")
    if lengths:
        short = items.where(F.size("words") < SPAN).select("item", F.lit(0).alias("at"), F.xxhash64(F.col("words")).alias("seed"))
        matches = matches.unionByName(_whole_runs(words, "id", lengths).join(item_seeds(short), "seed"))
    hits = settle(matches
            .groupBy("id", "item", (F.col("at") - F.col("item_at")).alias("shift")).agg(F.count("*").alias("n"))
            .groupBy("id").agg(F.collect_list(F.struct("item", "shift")).alias("hits")))
    found = (texts.join(_small(hits.withColumnRenamed("id", "hit_id"), hits.agg(F.sum(F.size("hits") * 2 + 1)).first()[0]), F.col("id").eqNullSafe(F.col("hit_id")))
             .select("id", word_hashes(F.col("text")).alias("words"), "hits")
             .select("id", "words", F.inline("hits"))
             .join(_small(items.withColumnRenamed("words", "item_words"), (size or 0) + count), "item"))

    first = F.greatest(F.lit(0), -F.col("shift"))
    last = F.least(F.size("item_words"), F.size("words") - F.col("shift")) - 1
    equal = F.when(last >= first, F.transform(F.sequence(first, last), lambda i: F.when(
        F.get("item_words", i) == F.get("words", i + F.col("shift")), 1).otherwise(0)))
    stretch = F.least(F.lit(STRETCH), F.size("item_words"))
    windows = F.when(F.size("equal") >= F.col("stretch"), F.transform(
        F.sequence(F.lit(1), F.size("equal") - F.col("stretch") + 1),
        lambda i: F.struct(F.aggregate(F.slice("equal", i, F.col("stretch")), F.lit(0), lambda a, b: a + b).alias("equal_words"),
                           (F.lit(1) - i).alias("before"))))
    best = (found.select("id", "item", "shift", first.alias("first"), stretch.alias("stretch"), equal.alias("equal"))
            .withColumn("best", F.array_max(windows))
            .where(F.col("best.equal_words") >= F.ceil(F.col("stretch") * LEAST_EQUAL))
            .select("id", "item", F.struct(F.col("best.equal_words").alias("equal_words"),
                                           (F.col("first") + F.col("shift") - F.col("best.before")).alias("start_word"),
                                           F.col("stretch").alias("stretch_words")).alias("best"))
            .groupBy("id", "item").agg(F.max("best").alias("best")))
    return best.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "best.start_word", "best.equal_words", "best.stretch_words")
