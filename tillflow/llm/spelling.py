"""Spelling variants: which rarer words are one edit away from a more frequent one.

Two words differ by one edit only if at least one half of the first is found
whole in the second, moved by one place at most.  Each word therefore gives
its two outer chunks, of half its length, and is joined with the grams of
other words that lie where an edit can leave such a chunk.  The join itself
verifies each pair, so that only true neighbours leave it.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.operators.graph import ensure_checkpoint_dir, settle

LEAST_LENGTH, LEAST_COUNT = 5, 3
#: A word is taken for a variant of a near one that is at least so many times as frequent.
TIMES_AS_FREQUENT = 2

#: Runs of letters after A to Z have been lower-cased.
WORD = re.compile("[a-zÀ-ÿ]+")
#: A task counts up to so many distinct words before it passes their counts on.
_HELD = 500_000


def lower_ascii(text: str) -> str:
    return text.encode().lower().decode()


def _counted(batches):
    def passed(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    counts: Counter = Counter()
    for batch in batches:
        for text in batch.column("text"):
            counts.update(WORD.findall(lower_ascii(text.as_py() or "")))
            if len(counts) > _HELD:
                yield passed(counts)
                counts = Counter()
    yield passed(counts)


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, n) of the words that are long and frequent enough, over all texts; null texts have none."""
    counts = docs.select(F.col(text_col).alias("text")).mapInArrow(_counted, "word string, n bigint")
    return counts.where(F.length("word") >= LEAST_LENGTH).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


def _outer(word: str, length: Column, names: list[str]) -> Column:
    """Both ends of a word, each as long as half of ``length``, with the head and tail of what lies beside it."""
    half, quarter = F.floor(length / 2).cast("int"), F.floor(length / 4).cast("int")
    ends = [(F.left(word, half), F.substring(word, half + 1, F.length(word))), (F.right(word, half), F.left(word, F.length(word) - half))]
    return F.inline(F.array(*[
        F.struct(F.lit(side), chunk, F.left(rest, quarter), F.right(rest, quarter)).cast(f"struct<{','.join(f'{n}:{t}' for n, t in zip(names, ('int', 'string', 'string', 'string')))}>")
        for side, (chunk, rest) in enumerate(ends)]))


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n) for each ordered pair of ``words`` that differ by one inserted, deleted or replaced character."""
    size = F.length("word")
    chunks = words.select("word", "n", size.alias("length"), _outer("word", size, ["side", "chunk", "head", "tail"]))
    # the other word may be shorter or longer by one, so it gives its grams for three lengths
    grams = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.explode(F.sequence(size - 1, size + 1)).alias("for_length"))
    grams = grams.select("*", _outer("near", F.col("for_length"), ["near_side", "gram", "near_head", "near_tail"]))
    half = F.floor(F.col("length") / 2).cast("int")
    # one edit beside the chunk leaves the head or the tail there alike, which is quicker to see than the whole
    alike = ((F.col("head") == F.col("near_head")) | (F.col("tail") == F.col("near_tail"))) & (F.levenshtein("word", "near", 1) == 1)
    once = (F.col("side") == 0) | (F.left("word", half) != F.left("near", half))  # else both chunks find the pair
    place = (F.col("length") == F.col("for_length")) & (F.col("side") == F.col("near_side")) & (F.col("chunk") == F.col("gram"))
    return chunks.join(grams, place & once & alike).select("word", "n", "near", "near_n")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for each (word, form): the form that has none itself.  Each step doubles how far a word looks ahead."""
    roots = settle(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")))
    while not roots.where("moved").isEmpty():
        onward = roots.select(F.col("word").alias("via"), F.col("root").alias("next"))
        roots = settle(roots.join(onward, F.col("root") == F.col("via"), "left")
                       .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
    return roots.select("word", "root")


def spelling_variants(docs: DataFrame, fallback_dir: str, text_col: str = "text") -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of at least five letters that occurs three times or more.

    Letters are A to Z, lower-cased, and U+00C0 to U+00FF as they are.  ``form`` is the most frequent word one edit
    away (ties: the first in code-point order) if it is at least twice as frequent, ``form_n`` its count, both null
    otherwise; ``root`` is where following the forms ends, the word itself without one; ``n_near`` counts the words
    one edit away.  Repeated rows count as often as they occur, null and empty texts have no words, and other columns
    are ignored.  ``fallback_dir`` takes checkpoints where the session names no folder for them.
    """
    ensure_checkpoint_dir(docs.sparkSession, fallback_dir)
    words = settle(word_counts(docs, text_col))
    nearest = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    best_n = -F.col("best.col1")
    enough = best_n >= TIMES_AS_FREQUENT * F.col("n")
    listed = settle(words.join(nearest, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(enough, F.col("best.near")).alias("form"), F.when(enough, best_n).alias("form_n")))
    return (listed.join(_roots(listed.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
