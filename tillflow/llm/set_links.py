"""Exact join of texts whose sets of shingles overlap by nine tenths or more, and the groups that such links form.

Sets are treated by size.  For a small one, every subset that a partner can
share is enumerated: two linked sets meet in their common part, and whatever
meets there is linked with the least of the group or with nothing, so no pairs
are formed.  Large sets have too many subsets.  They are cut into more parts
than two linked sets can differ in, so that one part at least is the same in
both; sets that this brings together, directly or through others, are counted
against one another by scanning the inverted list of each of their shingles.
The boundary is where the two ways cost the least on the given table.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.texts import bounds, grams, runs, scramble, span_hashes, text_bytes
from tillflow.operators.graph import component_of, ensure_checkpoint_dir, settle

RUN = 3
#: Linked sets share nine tenths of their union, so they differ in at most a ninth of what the smaller one holds.
SHARED, DIFFERING = 9, 10
#: Sizes that may be taken for small.
SMALLEST, LARGEST = 10, 30
#: Shingles that one task compares with as many others.
BLOCK_SHINGLES = 1 << 19

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_OTHER = np.uint64(0xA0761D6478BD642F)


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of the distinct runs of three words of each text, in order; a shorter text has one, of all its words."""
    data, offsets = text_bytes(column)
    starts, ends = bounds(~_SPACE[data], offsets)
    text = np.searchsorted(offsets, starts, "right") - 1
    hashes = span_hashes(_LOWER[data], starts, ends)
    counts = np.bincount(text, minlength=len(column))
    parts = [grams(hashes, text, RUN)]
    for n in range(1, RUN):
        short = counts[text] == n
        # marked by their length, so that they equal no longer run
        parts.append((grams(hashes[short], text[short], n)[0] + np.uint64(n), np.flatnonzero(counts == n)))
    hashes, text = (np.concatenate(x) for x in zip(*parts))
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    first = np.ones(len(text), bool)
    first[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return text[first], hashes[first]


def set_names(text: np.ndarray, hashes: np.ndarray, texts: int) -> list[bytes | None]:
    """16 bytes that are the same for equal sets only; None for an empty set."""
    sums = np.zeros((texts, 2), np.uint64)
    np.add.at(sums, text, np.stack([scramble(hashes), scramble(hashes ^ _OTHER)], axis=1))
    held = np.bincount(text, minlength=texts) > 0
    return [row.tobytes() if some else None for row, some in zip(sums, held)]


def size_classes(largest: int) -> np.ndarray:
    """Largest set size of each class; a set's partners are in its own class or the next."""
    sizes = [13]
    while sizes[-1] < largest:
        sizes.append(sizes[-1] * 3 // 2)
    return np.array(sizes)


def part_keys(text: np.ndarray, hashes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, key) for every part of every set; two linked sets have a key in common.

    A class has one part more than its sets can differ in, and some to spare for parts that are empty and so say
    nothing.  A set with more empty ones than that is cut anew in another way, until it has few enough; of two linked sets, the one that
    stops first is sure to meet the other there.
    """
    tops = size_classes(int(sizes.max(initial=0)))
    own = np.searchsorted(tops, sizes)
    large = np.flatnonzero(sizes >= SHARED)
    # a set also stands in the class below if a smaller partner can be there
    below = large[(own[large] > 0) & (SHARED * sizes[large] <= DIFFERING * tops[own[large] - 1])]
    owner, level = np.concatenate([large, below]), np.concatenate([own[large], own[below] - 1])
    first = np.cumsum(sizes) - sizes
    out, turn = [], 0
    while len(owner):
        most = tops[level] // SHARED
        spare = 1 + most // 16
        parts = most + 1 + spare
        begin = np.cumsum(parts) - parts
        entry = np.repeat(np.arange(len(owner)), sizes[owner])
        within = np.arange(len(entry)) - np.repeat(np.cumsum(sizes[owner]) - sizes[owner], sizes[owner])
        mixed = scramble(hashes[first[owner][entry] + within] + np.uint64(turn))
        part = begin[entry] + (mixed % parts[entry].astype(np.uint64)).astype(np.int64)
        keys = np.zeros(parts.sum(), np.uint64)
        np.add.at(keys, part, scramble(mixed))
        filled = np.bincount(part, minlength=len(keys)) > 0
        of = np.repeat(np.arange(len(owner)), parts)
        place = (np.arange(len(keys)) - begin[of]).astype(np.uint64) * np.uint64(64) + level[of].astype(np.uint64)
        out.append((owner[of][filled], scramble(keys + scramble(place))[filled]))
        again = np.bincount(of[~filled], minlength=len(owner)) > spare
        owner, level, turn = owner[again], level[again], turn + 1
    found, keys = (np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, int), np.zeros(0, np.uint64))
    order = np.argsort(found, kind="stable")
    return found[order], keys[order]


def _lists(owner: np.ndarray, values: np.ndarray, rows: int) -> pa.Array:
    """Values, ordered by owner, as one list for each row."""
    ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=rows))])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.view(np.int64)))


def _described(batches):
    for batch in batches:
        for run in runs(batch):
            text, hashes = shingle_sets(run.column("text"))
            sizes = np.bincount(text, minlength=len(run))
            few = (sizes < LARGEST)[text]
            yield pa.RecordBatch.from_arrays([
                run.column("id"), run.column("place"), pa.array(set_names(text, hashes, len(run)), pa.binary()), pa.array(sizes),
                _lists(text[few], hashes[few], len(run)), _lists(*part_keys(text, hashes, sizes), len(run))],
                ["id", "place", "content", "size", "few", "parts"])


def subsets(size: int) -> int:
    """How many subsets a set of ``size`` shares with possible partners."""
    return sum(comb(size, left_out) for left_out in range(size // DIFFERING + 1))


def cheapest_boundary(counts: dict[int, int]) -> int:
    """The size from which sets are large, by what enumerating and scanning cost for the given number of sets of each size."""
    def cost(boundary: int) -> int:
        small = sum(n * subsets(size) for size, n in counts.items() if size < boundary)
        return small + sum(n * (size + size // SHARED + 2) for size, n in counts.items() if DIFFERING * size >= SHARED * boundary)

    return min(range(SMALLEST, LARGEST + 1), key=cost)


def _enumerated(batches):
    """(key, left_out, shared, content) for every subset that a small set can share with a partner."""
    for batch in batches:
        rows = []
        for content, few in zip(batch.column("content").to_pylist(), batch.column("few")):
            hashes = few.values.to_numpy().view(np.uint64)
            each = np.stack([scramble(hashes), scramble(hashes ^ _OTHER)], axis=1)
            whole = each.sum(axis=0, dtype=np.uint64)
            for left_out in range(len(each) // DIFFERING + 1):
                for chosen in combinations(range(len(each)), left_out):
                    rows.append(((whole - each[list(chosen)].sum(axis=0, dtype=np.uint64)).tobytes(), left_out, len(each) - left_out, content))
        yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows) if rows else [()] * 4, (pa.binary(), pa.int32(), pa.int32(), pa.binary()))],
                                         ["key", "left_out", "shared", "content"])


def small_links(sets: DataFrame) -> DataFrame:
    """(src, dst) that connect all linked small sets.

    Of the sets that meet in a common part, the one with the least besides it is linked with every other that is
    linked with any, so it alone is looked at.
    """
    met = sets.select("content", "few").mapInArrow(_enumerated, "key binary, left_out int, shared int, content binary")
    least = met.groupBy("key").agg(F.min(F.struct("left_out", "content")).alias("least"), F.count("*").alias("n")).where("n > 1")
    return (met.join(least, "key").where((F.col("content") != F.col("least.content")) & (F.col("shared") >= SHARED * (F.col("left_out") + F.col("least.left_out"))))
            .select(F.col("content").alias("src"), F.col("least.content").alias("dst")))


def _met(batches):
    """Each key of a batch once, with one set that has it; further sets with the key are linked to that one here."""
    for batch in batches:
        parts = batch.column("parts")
        marks = np.repeat(batch.column("mark").to_numpy(), np.diff(parts.offsets.to_numpy()))
        keys, first, code = np.unique(parts.flatten().to_numpy(), return_index=True, return_inverse=True)
        more = marks != marks[first][code]
        pairs = np.unique(np.stack([marks[more], marks[first][code][more]]), axis=1)
        yield pa.RecordBatch.from_arrays([
            pa.array(np.concatenate([keys, pairs[0]])), pa.array(np.concatenate([marks[first], pairs[0]])),
            pa.concat_arrays([pa.nulls(len(keys), pa.int64()), pa.array(pairs[1])])], ["key", "mark", "met"])


def possible_groups(sets: DataFrame) -> DataFrame:
    """(mark, component) of the sets that share a part with another, directly or through others."""
    by_key = Window.partitionBy("key").orderBy("mark")
    met = (sets.select("mark", "parts").mapInArrow(_met, "key bigint, mark bigint, met bigint")
           .select("mark", F.coalesce("met", F.lag("mark").over(by_key)).alias("other")).where("mark != other"))
    return component_of(met.select(F.col("mark").alias("src"), F.col("other").alias("dst"))).withColumnRenamed("v", "mark")


def scan_lists(sizes: np.ndarray, shingles: np.ndarray, scanned: np.ndarray, share: tuple[int, int] = (SHARED, DIFFERING)) -> np.ndarray:
    """For each set the first of those that it is linked with, directly or through others.

    ``shingles`` has the sets end to end.  Only the sets in ``scanned`` are counted against all others.  Sets are
    linked if they share ``share[0] / share[1]`` of their union.
    """
    owner = np.repeat(np.arange(len(sizes)), sizes)
    _, code, counts = np.unique(shingles, return_inverse=True, return_counts=True)
    held = np.argsort(code, kind="stable")
    begins = np.cumsum(counts) - counts
    joint = counts[code] > 1  # a shingle of one set alone is shared with nobody
    first = np.concatenate([[0], np.cumsum(np.bincount(owner[joint], minlength=len(sizes)))])
    code, label = code[joint], np.arange(len(sizes))
    for k in scanned:
        mine = code[first[k]:first[k + 1]]
        lengths = counts[mine]
        entries = np.arange(lengths.sum()) + np.repeat(begins[mine] - np.cumsum(lengths) + lengths, lengths)
        shared = np.bincount(owner[held[entries]], minlength=len(sizes))
        linked = share[1] * shared >= share[0] * (sizes + sizes[k] - shared)
        linked[k] = True
        merged = np.unique(label[linked])
        if len(merged) > 1:
            label[np.isin(label, merged)] = merged[0]
    return label


def links_in_groups(rows: DataFrame, groups: DataFrame, shingled=shingle_sets, share: tuple[int, int] = (SHARED, DIFFERING)) -> DataFrame:
    """(src, dst) that connect all linked sets within groups of possible partners.

    ``rows`` has (place, text), and ``groups`` (mark, place, size, component).  A group with many shingles is dealt into
    blocks, and each task compares two of them.  ``shingled`` gives (text, hash) of the members of each text's set.
    """
    blocks = groups.groupBy("component").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    members = groups.join(blocks, "component").select("place", "component", "blocks", F.pmod(F.xxhash64("mark"), "blocks").cast("int").alias("block"))

    def with_shingles(batches):
        for batch in batches:
            for run in runs(batch):
                text, hashes = shingled(run.column("text"))
                names = pa.array(set_names(text, hashes, len(run)), pa.binary())
                yield pa.RecordBatch.from_arrays([run.column("component"), run.column("blocks"), run.column("block"), names, _lists(text, hashes, len(run))],
                                                 ["component", "blocks", "block", "content", "shingles"])

    def linked(table: pa.Table) -> pa.Table:
        shingles, content = table.column("shingles").combine_chunks(), table.column("content").combine_chunks()
        side = table.column("block").to_numpy()
        label = scan_lists(np.diff(shingles.offsets.to_numpy()), shingles.flatten().to_numpy(), np.flatnonzero(side == side.min()), share)
        moved = np.flatnonzero(label != np.arange(len(label)))
        return pa.table({"src": content.take(pa.array(moved)), "dst": content.take(pa.array(label[moved]))})

    held = rows.join(members, "place").select("text", "component", "blocks", "block").mapInArrow(
        with_shingles, "component bigint, blocks int, block int, content binary, shingles array<bigint>")
    dealt = held.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return (dealt.groupBy("component", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"))
            .applyInArrow(linked, "src binary, dst binary"))


def linked_sets(docs: DataFrame, fallback_dir: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id) for every row.

    Words are what stands between spaces, tabs and line ends, without regard to ASCII case.  ``n_shingles`` counts the
    distinct runs of three words, and ``component_id`` is the smallest id that links lead to, the row's own without any.
    Texts that are null or without words have no shingles and no links.  Rows that repeat an id, or have none, are
    kept and linked by their texts; other columns are ignored.  ``fallback_dir`` takes checkpoints where the session names no
    folder for them.
    """
    ensure_checkpoint_dir(docs.sparkSession, fallback_dir)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn("place", F.xxhash64("id", "text"))
    kind = rows.schema["id"].dataType.simpleString()
    described = settle(rows.mapInArrow(_described, f"id {kind}, place bigint, content binary, size bigint, few array<bigint>, parts array<bigint>"))
    sets = settle(described.where("content is not null").groupBy("content").agg(
        F.min("id").alias("least_id"), F.min("place").alias("place"), *[F.any_value(c).alias(c) for c in ("size", "few", "parts")])
        .withColumn("mark", F.xxhash64("content")))
    boundary = cheapest_boundary(dict(sets.where(F.col("size") <= LARGEST).groupBy("size").count().collect()))  # a row for each of few sizes
    large = sets.where(DIFFERING * F.col("size") >= SHARED * boundary)
    groups = large.select("mark", "place", "size").join(possible_groups(large), "mark")
    links = settle(small_links(sets.where(F.col("size") < boundary)).unionByName(links_in_groups(rows.select("place", "text"), groups)))
    named = sets.select("content", "least_id").join(component_of(links).withColumnRenamed("v", "content"), "content", "left").withColumn(
        "component", F.coalesce("component", "content"))
    least = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    joined = described.select("id", "content", "size").where("content is not null").join(named.join(least, "component").select("content", "component_id"), "content")
    return (joined.select("id", "size", "component_id").unionByName(described.where("content is null").select("id", "size", F.col("id").alias("component_id")))
            .toDF(id_col, "n_shingles", "component_id"))
