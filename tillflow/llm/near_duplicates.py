"""Near-duplicate texts by dart hashing.

A text is the multiset of its runs of five words.  Hashed darts are thrown at
the region of each run, as wide as the run's count, and the earliest dart in
each of a fixed number of coordinates makes the signature; two signatures
agree in a coordinate with the texts' weighted Jaccard similarity.  Only a
few hundred darts count, however long the text is.

Texts whose signatures agree in a whole band are compared by their signatures
inside the task that holds the band, which passes on no more links than there
are texts.  What those links hold together is a group of possible copies, and
within a group every text is compared with every other exactly, in blocks.
"""

from __future__ import annotations

from hashlib import md5
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.set_links import links_in_groups, set_names
from tillflow.llm.texts import grams, runs, scramble, text_bytes, words
from tillflow.operators.graph import component_of, ensure_checkpoint_dir, settle

RUN = 5
#: Texts are alike from this share of their runs on.
LEAST_SIMILARITY = (4, 5)
#: At the least similarity a pair shares no band with a chance of 7 in 100,000.
BANDS, ROWS = 24, 5
COORDINATES = BANDS * ROWS
#: Pairs whose signatures agree in fewer coordinates are not alike: at the least similarity, one in ten million has so few.
LEAST_AGREEING = int(0.6 * COORDINATES)
#: All texts of a band that holds more than this are taken for possible copies without a look at their signatures.
MOST_LOOKED_AT = 4096


def weighted_runs(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, hash, count) of the distinct runs of five words of each text, ordered by text and hash.

    A text of fewer words has one run, of all its words.
    """
    data, offsets = text_bytes(column)
    found = words(data, offsets)
    counts = np.bincount(found.text, minlength=len(column))
    parts = [grams(found.hashes, found.text, RUN)]
    for n in range(1, RUN):
        short = counts[found.text] == n
        parts.append(grams(found.hashes[short], found.text[short], n))
    hashes, text = (np.concatenate(x) for x in zip(*parts))
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    first = np.ones(len(text), bool)
    first[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(first)
    return text[first], hashes[first], np.diff(first, append=len(text))


def signatures(text: np.ndarray, hashes: np.ndarray, weights: np.ndarray, texts: int) -> np.ndarray:
    """(texts, COORDINATES) earliest dart of each coordinate, as its time in the upper and its name in the lower half.

    The region of an element is cut into strips of weight 1, on each of which darts land one after the other at
    random but fixed times and heights; a dart above the element's weight misses.  Times are searched up to a
    limit that lets a text of any total weight expect the same number of darts, and further where a coordinate
    is still empty.
    """
    out = np.full((texts, COORDINATES), np.iinfo(np.uint64).max, np.uint64)
    strips = np.ceil(weights).astype(np.int64)
    element = np.repeat(np.arange(len(text)), strips)
    strip = np.arange(len(element)) - np.repeat(np.cumsum(strips) - strips, strips)
    seed = scramble(hashes[element] + strip.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    owner, room = text[element], weights[element] - strip
    total = np.bincount(text, weights, minlength=texts)
    limit = COORDINATES * (np.log(COORDINATES) + 3) / np.maximum(total, 1e-9)
    todo = total > 0
    while todo.any():
        live = np.flatnonzero(todo[owner])
        dart, time = seed[live], np.zeros(len(live))
        while len(live):
            dart = scramble(dart + np.uint64(0x632BE59BD9B4E019))
            time = time - np.log(((dart >> np.uint64(11)).astype(np.float64) + 1) * 2.0 ** -53)
            near = time <= limit[owner[live]]
            live, dart, time = live[near], dart[near], time[near]
            name = scramble(dart)
            hit = (name >> np.uint64(40)) * 2.0 ** -24 < room[live]
            value = (time[hit].astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | (name[hit] & np.uint64(0xFFFFFFFF))
            place = owner[live[hit]] * COORDINATES + ((dart[hit] & np.uint64(0x7FF)) % np.uint64(COORDINATES)).astype(np.int64)
            np.minimum.at(out.reshape(-1), place, value)
        todo &= (out == np.iinfo(np.uint64).max).any(axis=1)
        limit = limit * 2
    return out


def sketches(column: pa.Array) -> tuple[pa.Array, pa.Array]:
    """For each text one key per band of its signature, none if it has no words, and one byte per coordinate."""
    text, hashes, counts = weighted_runs(column)
    signed = signatures(text, hashes, counts.astype(np.float64), len(column))
    marks = scramble(signed).astype(np.uint8)
    signed = signed.reshape(len(column), BANDS, ROWS)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(column), BANDS))
    for k in range(ROWS):
        keys = scramble(keys ^ signed[:, :, k])
    worded = np.bincount(text, minlength=len(column)) > 0
    ends = np.concatenate([[0], np.cumsum(worded * BANDS)])
    bands = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys[worded].reshape(-1).view(np.int64)))
    return bands, pa.array([row.tobytes() for row in marks], pa.binary())


def run_members(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of the members of each text's multiset: a run that occurs n times is n different members."""
    text, hashes, counts = weighted_runs(column)
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.repeat(text, counts), scramble(np.repeat(hashes, counts) + nth.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def _sketched(batches):
    for batch in batches:
        for run in runs(batch):
            text, hashes = run_members(run.column("text"))
            names = [name or md5(whole.as_py().encode()).digest() for name, whole in zip(set_names(text, hashes, len(run)), run.column("text"))]
            yield pa.RecordBatch.from_arrays([
                run.column("id"), run.column("place"), pa.array(names, pa.binary()), pa.array(np.bincount(text, minlength=len(run))),
                *sketches(run.column("text"))], ["id", "place", "content", "size", "bands", "marks"])


def agreeing(band: np.ndarray, signatures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that connect all rows of one band whose signatures agree enough; rows are ordered by band."""
    label, found = np.arange(len(band)), []
    near = np.arange(len(band))
    for step in range(1, len(band)):
        near = near[near + step < len(band)]
        near = near[band[near] == band[near + step]]
        if not len(near):
            break
        apart = near[label[near] != label[near + step]]
        alike = apart[(signatures[apart] == signatures[apart + step]).sum(axis=1) >= LEAST_AGREEING]
        for one in alike.tolist():
            ends = label[one], label[one + step]
            if ends[0] != ends[1]:
                found.append((one, one + step))
                low = np.searchsorted(band, band[one])
                held = label[low:np.searchsorted(band, band[one], "right")]
                held[held == max(ends)] = min(ends)
    pairs = np.array(found, int).reshape(-1, 2)
    return pairs[:, 0], pairs[:, 1]


def _likely(batches):
    """(src, dst) that connect the likely copies of each band; rows come ordered by band."""
    def links(src, dst):
        return pa.RecordBatch.from_arrays([pa.array(src, pa.int64()), pa.array(dst, pa.int64())], ["src", "dst"])

    band, mark, marks = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, COORDINATES), np.uint8)
    crowded = None  # a band of which all texts are linked with its first, and that one
    for batch in chain(batches, [None]):
        if batch is not None:
            band, mark = (np.concatenate([x, batch.column(c).to_numpy()]) for x, c in ((band, "band"), (mark, "mark")))
            marks = np.concatenate([marks, np.frombuffer(b"".join(batch.column("marks").to_pylist()), np.uint8).reshape(-1, COORDINATES)])
        end = 0
        while len(band):
            if crowded:
                same = band == crowded[0]
                yield links(mark[same], np.full(same.sum(), crowded[1]))
                over = same[-1]  # so that what is left ends with a whole band
                band, mark, marks = band[~same], mark[~same], marks[~same]
                if over or not len(band):
                    end = len(band)
                    break
            end = int(np.searchsorted(band, band[-1]))
            if len(band) - end <= MOST_LOOKED_AT:
                break
            crowded = (band[-1], mark[end])
        end = end if batch is not None else len(band)
        one, other = agreeing(band[:end], marks[:end])
        yield links(mark[one], mark[other])
        band, mark, marks = band[end:], mark[end:], marks[end:]


def possible_copies(sets: DataFrame) -> DataFrame:
    """(mark, component) of texts with a likely copy."""
    members = sets.select("mark", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    held = members.join(shared, "band").join(sets.select("mark", "marks"), "mark")
    likely = held.select("band", "mark", "marks").repartition("band").sortWithinPartitions("band").mapInArrow(_likely, "src bigint, dst bigint")
    return component_of(likely).withColumnRenamed("v", "mark")


def near_duplicates(docs: DataFrame, fallback_dir: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, class_id, class_size) for every row: rows linked by a similarity of 0.8 or more, directly or through others.

    ``class_id`` is the smallest id of the class and ``class_size`` its number of rows.  Equal texts are always of
    one class, even if they have no words; otherwise a text without words, null ones counting as empty, is like no
    other.  Rows that repeat an id, or have none, are kept and classed by their texts; other columns are ignored.
    ``fallback_dir`` takes checkpoints where the session names no folder for them.
    """
    ensure_checkpoint_dir(docs.sparkSession, fallback_dir)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn("place", F.xxhash64("id", "text"))
    kind = rows.schema["id"].dataType.simpleString()
    sketched = settle(rows.mapInArrow(_sketched, f"id {kind}, place bigint, content binary, size bigint, bands array<bigint>, marks binary"))
    sets = settle(sketched.groupBy("content").agg(F.min("id").alias("least_id"), F.count("*").alias("copies"), F.min("place").alias("place"),
                                                  *[F.any_value(c).alias(c) for c in ("size", "bands", "marks")]).withColumn("mark", F.xxhash64("content")))
    groups = sets.select("mark", "place", "size").join(possible_copies(sets), "mark")
    links = settle(links_in_groups(rows.select("place", "text"), groups, run_members, LEAST_SIMILARITY))
    named = sets.join(component_of(links).withColumnRenamed("v", "content"), "content", "left").select(
        "content", "least_id", "copies", F.coalesce("component", "content").alias("class"))
    sizes = named.groupBy("class").agg(F.min("least_id").alias("class_id"), F.sum("copies").alias("class_size"))
    by_content = named.join(sizes, "class").select("content", "class_id", "class_size")
    return sketched.select("id", "content").join(by_content, "content").select(F.col("id").alias(id_col), "class_id", "class_size")
