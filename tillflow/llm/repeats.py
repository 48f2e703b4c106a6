"""Removal of long byte strings that occur earlier in the corpus.

Every window of a given length has an anchor: the short gram in it of the
least hash, the leftmost among equals.  Windows that follow one another with
the same anchor form a block, so equal windows lie in blocks that share a
gram, and blocks are some forty times fewer than windows.

Of equal blocks, all but the earliest are repeats as they stand.  Where
different blocks share a gram and half a window to one side of it, as at the
edges of a copied passage, their windows are compared one by one.  Equal members are ordered by a sort that can
spill, never gathered, and repeats within a task's own stretch of text are
settled before anything is shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.texts import runs, scramble, span_hashes, text_bytes
from tillflow.operators.graph import ensure_checkpoint_dir, settle

#: A repeat is at least this many bytes long.
LENGTH = 100
GRAM = 24
#: Longer runs of text are searched in pieces of this many windows; positions within a piece fit in 28 bits.
PIECE = 1 << 24
_INDEX = np.uint64((1 << 28) - 1)


def blocks(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """(text, start in the text, windows, hashes of the gram, the block, and the gram with what lies right and left of it).

    One of the two sides lies within any window, so blocks that differ in both have no window in common.  Where a
    piece ends, so does a block; its windows are then compared with those of the whole block it equals a part of.
    """
    found = []
    for begin in range(0, max(1, len(data)), PIECE):
        piece = data[begin:begin + PIECE + length - 1]
        text, at, *rest = _piece_blocks(piece, np.clip(offsets - begin, 0, len(piece)), length)
        found.append((text, at + np.maximum(begin - offsets[text], 0), *rest))
    return tuple(np.concatenate(column) for column in zip(*found))


def _piece_blocks(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    width = length - GRAM + 1
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(3)) + tuple(np.zeros(0, np.uint64) for _ in range(4))
    at = np.arange(len(data) - GRAM + 1)
    gram = span_hashes(data, at, at + GRAM)
    least, reach = (gram & ~_INDEX) | at.astype(np.uint64), 1
    while reach * 2 <= width:
        least, reach = np.minimum(least[:-reach], least[reach:]), reach * 2
    if reach < width:
        least = np.minimum(least[:len(least) - (width - reach)], least[width - reach:])
    anchor = (least & _INDEX).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(anchor)]
    inside = np.arange(len(anchor)) + length <= offsets[text + 1]
    first = inside.copy()
    first[1:] &= (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | ~inside[:-1]
    start = np.flatnonzero(first)
    total = np.concatenate([[0], np.cumsum(inside)])
    windows = np.diff(total[start], append=total[-1])
    whole = span_hashes(data, start, start + windows + length - 1)
    text, anchor, side = text[start], anchor[start], (length - GRAM) // 2
    right = span_hashes(data, anchor, np.minimum(anchor + GRAM + side, offsets[text + 1]))
    left = span_hashes(data, np.maximum(anchor - side, offsets[text]), anchor + GRAM)
    return text, start - offsets[text], windows, gram[anchor], scramble(whole + (anchor - start).astype(np.uint64)), right, left


def _keys(run: pa.RecordBatch, row: np.ndarray) -> dict[str, pa.Array]:
    """What names the text of each row: its id, and its version where different texts share ids."""
    return {c: run.column(c).take(pa.array(row)) for c in run.schema.names if c in ("id", "version")}


def _located(batches):
    """Blocks of all texts; one that repeats an earlier one of the same stretch is marked and given a gram of its own.

    A repeated row's blocks are the same blocks, not repeats.
    """
    for batch in batches:
        for run in runs(batch):
            text, at, windows, gram, block, *sides = blocks(*text_bytes(run.column("text")))
            keys = _keys(run, text)
            number = pc.fill_null(keys["id"], np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)
            version = keys["version"].to_numpy() if "version" in keys else np.zeros(len(text), np.int64)
            order = np.lexsort((at, version, number, block))
            leads = np.ones(len(text), bool)
            leads[1:] = block[order[1:]] != block[order[:-1]]
            leader = order[np.maximum.accumulate(np.where(leads, np.arange(len(text)), 0))]
            repeated = np.zeros(len(text), bool)
            repeated[order] = (at[order] != at[leader]) | (number[order] != number[leader]) | (version[order] != version[leader])
            gram = np.where(repeated, scramble((number ^ version).view(np.uint64) * np.uint64(31) + at.astype(np.uint64)), gram)
            yield pa.record_batch(keys | {
                "at": pa.array(at, pa.int64()), "windows": pa.array(windows, pa.int32()), "gram": pa.array(gram.view(np.int64)),
                "block": pa.array(block.view(np.int64)), "repeated": pa.array(repeated),
                **{name: pa.array(x.astype(np.uint32).view(np.int32)) for name, x in zip(("right", "left"), sides)}})


def _windows(batches):
    """One row per window of the listed blocks, hashed."""
    for batch in batches:
        for run in runs(batch):
            data, offsets = text_bytes(run.column("text"))
            listed = run.column("listed")
            each = listed.flatten()
            row = np.repeat(np.arange(len(run)), pc.list_value_length(listed).to_numpy(zero_copy_only=False))
            at, count = each.field("at").to_numpy(), each.field("windows").to_numpy()
            within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            row, at = np.repeat(row, count), np.repeat(at, count) + within
            hashed = span_hashes(data, offsets[row] + at, offsets[row] + at + LENGTH)
            yield pa.record_batch(_keys(run, row) | {"at": pa.array(at, pa.int64()), "window": pa.array(hashed.view(np.int64))})


def _kept(batches):
    """Merges the repeated spans of each text and cuts them out."""
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    for batch in batches:
        merged, kept = [], []
        for text, listed in zip(batch.column("text"), batch.column("listed")):
            data, spans, rest, done = text.as_py().encode(), [], [], 0
            for start, end in sorted((x["start"], x["end"]) for x in listed.as_py() or ()):
                if spans and start <= spans[-1]["end"]:
                    spans[-1]["end"] = max(end, spans[-1]["end"])
                else:
                    spans.append({"start": start, "end": end})
            for x in spans:
                rest.append(data[done:x["start"]])
                done = x["end"]
            merged.append(spans)
            kept.append(b"".join([*rest, data[done:]]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(merged, pa.list_(span)), pa.array(kept, pa.binary())], ["id", "removed", "kept"])


def remove_repeats(docs: DataFrame, fallback_dir: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, removed, kept) for every row: the spans removed from the UTF-8 bytes of its text, and the bytes left.

    A byte goes if a string of LENGTH bytes over it also starts earlier: in a text of a smaller id, or in the same
    text before it.  What counts is the text as given, not what is left of it.  ``id`` is a whole number; a null
    one comes before all others.  Different texts that share an id are told apart, in an order of their own; rows that
    repeat both id and text are one text, and each gets its result.
    Null texts are empty; other columns are ignored.  ``fallback_dir`` takes checkpoints where the session names
    no folder for them.
    """
    ensure_checkpoint_dir(docs.sparkSession, fallback_dir)
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # most tables have one text per id, and then nothing more needs to be shuffled to name it
    keys, key_types = ["id"], "id bigint"
    if not texts.groupBy("id").count().where("count > 1").isEmpty():
        texts = texts.withColumn("version", F.xxhash64("text"))
        keys, key_types = ["id", "version"], "id bigint, version bigint"
    located = texts.mapInArrow(_located, f"{key_types}, at bigint, windows int, gram bigint, block bigint, repeated boolean, right int, left int")

    def is_later(*equal: str) -> Column:
        # column by column, as a struct of them would be shuffled beside them
        in_order = Window.partitionBy(*equal).orderBy(*keys, "at")
        return F.array_contains(F.array(*[F.first(c).over(in_order).eqNullSafe(F.col(c)) for c in (*keys, "at")]), False)

    def differ(side: str) -> Column:
        return F.min("block").over(Window.partitionBy("gram", side)) != F.max("block").over(Window.partitionBy("gram", side))

    def with_listed(spans: DataFrame, column: str, how: str) -> DataFrame:
        listed = spans.groupBy(*keys).agg(F.collect_set(column).alias("listed")).withColumnsRenamed({k: f"of_{k}" for k in keys})
        same = [F.col(k).eqNullSafe(F.col(f"of_{k}")) for k in keys]
        return texts.join(listed, same, how).select(*keys, "text", "listed")

    ranked = settle(located.repartition("gram")
              .withColumn("later", is_later("gram", "block"))
              .withColumn("mixed", differ("right") | differ("left"))
              .withColumn("repeated", F.col("repeated") | F.col("later"))
              .where("repeated or mixed").select(*keys, "at", "windows", "repeated"))
    repeats = ranked.where("repeated").select(*keys, F.struct(F.col("at").alias("start"), (F.col("at") + F.col("windows") + LENGTH - 1).alias("end")).alias("span"))

    unsettled = with_listed(ranked.where("not repeated").select(*keys, F.struct("at", "windows").alias("block")), "block", "inner")
    windows = unsettled.mapInArrow(_windows, f"{key_types}, at bigint, window bigint")
    later = (windows.withColumn("later", is_later("window")).where("later")
             .select(*keys, F.struct(F.col("at").alias("start"), (F.col("at") + LENGTH).alias("end")).alias("span")))
    return (with_listed(repeats.unionByName(later), "span", "left").select("id", "text", "listed")
            .mapInArrow(_kept, "id bigint, removed array<struct<start:bigint,end:bigint>>, kept binary").withColumnRenamed("id", id_col))
