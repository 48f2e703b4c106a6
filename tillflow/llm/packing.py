"""Packing of documents into training sequences of a fixed length.

Documents keep their order and their tokens are laid end to end.  Dynamic
programming then chooses where to cut: at the end of a document for free, at
the end of a sentence for a small penalty, inside a long sentence for a
larger one.  The sum of padding and penalties is least over all choices.  As
padding is linear in the cut positions, the best predecessor of every cut is
the minimum of a sliding window, which a monotone queue yields in constant
time.

Each partition is packed on its own as a stream of about a megabyte of text
at a time; the sequence that is open at the end of one stretch is carried
into the next, so only the last sequence of a partition is left part-filled.
"""

from __future__ import annotations

import base64
from collections import deque

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.texts import runs

#: Penalties in tokens of padding: what avoiding such a cut is worth.
SENTENCE_CUT = 1
INNER_CUT = 6
#: A sentence longer than this may also be cut inside, at every so many tokens.
INNER_STEP = 16

#: How byte-level BPE vocabularies of this family split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


class Encoder:
    """Ids of whole texts by a ranks file of byte-level BPE, and where their sentences end."""

    def __init__(self, ranks_path: str):
        import tiktoken

        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._model = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})
        self._ends_sentence = np.zeros(len(ranks) + 1, bool)
        self._ends_sentence[[rank for token, rank in ranks.items() if token[-1:] in b".!?\n"]] = True

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(ids of all texts end to end, number of ids of each text, positions after which a sentence ends)."""
        own = [self._model.encode_to_numpy(x, allowed_special="all") for x in texts]
        ids = np.concatenate([np.zeros(0, np.uint32), *own])
        return ids, np.array([len(x) for x in own], np.int64), np.flatnonzero(self._ends_sentence[ids]) + 1


def choose_cuts(positions: np.ndarray, penalties: np.ndarray, length: int) -> list[int]:
    """Cuts of the least total padding plus penalties, the last position always among them.

    ``positions`` ascend from above 0 and lie at most ``length`` apart; a sequence lies between two cuts (or 0
    and the first) and holds at most ``length`` tokens.
    """
    at, extra = [0, *positions.tolist()], [0, *penalties.tolist()]
    before = [0] * len(at)
    worth = [0] * len(at)  # cost up to a cut plus its position: what the next sequence compares
    queue = deque([0])
    for j in range(1, len(at)):
        here = at[j]
        while at[queue[0]] < here - length:
            queue.popleft()
        before[j] = queue[0]
        worth[j] = mine = worth[queue[0]] + length + extra[j]
        while queue and worth[queue[-1]] >= mine:
            queue.pop()
        queue.append(j)
    cuts, j = [], len(at) - 1
    while j:
        cuts.append(at[j])
        j = before[j]
    return cuts[::-1]


def _candidates(doc_ends: np.ndarray, sentence_ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where a sequence may end, and the penalty of ending there."""
    natural = np.unique(np.concatenate([doc_ends, sentence_ends]))
    gaps = np.diff(natural, prepend=0)
    step = min(INNER_STEP, length)
    inner = [np.arange(natural[k] - gaps[k] + step, natural[k], step) for k in np.flatnonzero(gaps > step)]
    positions = np.unique(np.concatenate([natural, *inner]))
    penalties = np.full(len(positions), INNER_CUT)
    penalties[np.isin(positions, sentence_ends)] = SENTENCE_CUT
    penalties[np.isin(positions, doc_ends)] = 0
    return positions, penalties


class _Open:
    """Tokens of a partition that are not yet in a finished sequence, and the documents that they belong to."""

    def __init__(self, sequence_id: int, length: int):
        self.length, self.sequence_id = length, sequence_id
        self.ids, self.sentence_ends = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        self.doc, self.first, self.doc_tokens, self.ends = [], [], [], np.zeros(0, np.int64)

    def add(self, docs: list, ids: np.ndarray, sizes: np.ndarray, sentence_ends: np.ndarray) -> None:
        held = len(self.ids)
        self.ids = np.concatenate([self.ids, ids])
        self.sentence_ends = np.concatenate([self.sentence_ends, sentence_ends + held])
        self.doc += docs
        self.first += [0] * len(docs)
        self.doc_tokens += sizes.tolist()
        self.ends = np.concatenate([self.ends, np.cumsum(sizes) + held])

    def pieces(self, last: bool) -> dict[str, list]:
        """Pieces of all finished sequences; the last sequence stays open unless nothing follows."""
        out = {k: [] for k in ("id", "start", "doc_tokens", "sequence_id", "offset", "ids")}
        if not len(self.ids):
            return out
        cuts = choose_cuts(*_candidates(self.ends, self.sentence_ends, self.length), self.length)
        done = cuts[-1] if last else cuts[-2] if len(cuts) > 1 else 0
        bounds = np.unique(np.concatenate([[0], cuts, self.ends]))
        bounds = bounds[bounds <= done]
        owner = np.searchsorted(self.ends, bounds[:-1], "right").tolist()
        sequence = np.searchsorted(cuts, bounds[:-1], "right").tolist()
        sequence_starts, doc_starts = [0, *cuts], [0, *self.ends.tolist()]
        for a, b, k, s in zip(bounds[:-1].tolist(), bounds[1:].tolist(), owner, sequence):
            for name, value in zip(out, (self.doc[k], self.first[k] + a - doc_starts[k], self.doc_tokens[k],
                                         self.sequence_id + s, a - sequence_starts[s], self.ids[a:b].tobytes())):
                out[name].append(value)
        k = int(np.searchsorted(self.ends, done, "right"))
        if k < len(self.doc):
            self.first[k] += done - doc_starts[k]
        self.sequence_id += len(cuts) - (not last)
        self.ids, self.ends = self.ids[done:], self.ends[k:] - done
        self.sentence_ends = self.sentence_ends[self.sentence_ends > done] - done
        self.doc, self.first, self.doc_tokens = self.doc[k:], self.first[k:], self.doc_tokens[k:]
        return out


def pack_documents(docs: DataFrame, ranks_path: str, length: int = 1024, separator: int = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of documents in sequences of at most ``length`` tokens, by a BPE ranks file present on every executor.

    A document is its text's ids and then ``separator``; a null text is an empty one.  Returns per piece: the
    document's id, ``start`` (ids of the document before the piece), ``length``, ``doc_tokens``, ``sequence_id``,
    ``offset`` (in the sequence) and ``ids`` (binary, little-endian unsigned 32-bit).  Null ids and repeated rows
    are packed like any other; further columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def packed(batches):
        encoder = Encoder(ranks_path)
        open_part = _Open(TaskContext.get().partitionId() << 32, length)
        types = {"ids": pa.binary()}

        def finished(last: bool) -> pa.RecordBatch:
            out = open_part.pieces(last)
            return pa.RecordBatch.from_arrays([pa.array(v, types.get(k, pa.int64())) for k, v in out.items()], list(out))

        for batch in batches:
            types["id"] = batch.schema.field("id").type
            for run in runs(batch):
                ids, sizes, sentence_ends = encoder.encode(run.column("text").to_pylist())
                moved = np.arange(1, len(sizes) + 1)
                text_ends = np.cumsum(sizes)
                ids = np.insert(ids, text_ends, separator)
                # a position is pushed back by the separators of the texts that end before it
                sentence_ends = np.setdiff1d(sentence_ends, text_ends)
                sentence_ends = sentence_ends + np.searchsorted(text_ends, sentence_ends, "left")
                open_part.add(run.column("id").to_pylist(), ids.astype(np.uint32), np.diff(text_ends + moved, prepend=0), sentence_ends)
                yield finished(last=False)
        if "id" in types:
            yield finished(last=True)

    pieces = rows.mapInArrow(packed, f"id {kind}, start bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary")
    return pieces.select(F.col("id").alias(id_col), "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         "doc_tokens", "sequence_id", "offset", "ids")
