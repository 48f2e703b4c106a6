"""Array views of the texts in an Arrow batch.

The operators that need every word of every text work on the raw UTF-8
buffer with numpy: word bounds come from one pass over the bytes, and word
hashes from a running polynomial sum, so no Python string is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in runs of about this many bytes, which bounds memory; one longer text is a run of its own.
RUN_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def runs(batch: pa.RecordBatch, text_col: str = "text", run_bytes: int = RUN_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts a batch into row ranges of about ``run_bytes`` of text each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text_col)), 0).to_numpy(zero_copy_only=False)
    run_of = np.cumsum(sizes, dtype=np.int64) // run_bytes
    cuts = [0, *(np.flatnonzero(np.diff(run_of)) + 1).tolist(), len(sizes)]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes of all texts end to end, offsets of each text in them); a null is an empty text."""
    column = pc.fill_null(column, "").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    held = column.buffers()[2]
    data = np.frombuffer(held, np.uint8)[offsets[0]:offsets[-1]] if held else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def scramble(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that every bit depends on all of theirs (the splitmix64 finaliser)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int, held: dict = {}) -> np.ndarray:
    if base not in held or len(held[base]) < n:
        steps = np.full(max(n, RUN_BYTES * 2), base, np.uint64)
        steps[0] = 1
        held[base] = np.cumprod(steps, dtype=np.uint64)
    return held[base][:n]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of ``values[start:end]`` for each pair of bounds, the same wherever the span lies."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(values)), out=total[1:])
    return scramble((total[ends] - total[starts]) * _powers(_INVERSE, len(values) + 1)[starts])


class Words(NamedTuple):
    """Words of a run of texts: bounds in its bytes, the text each belongs to, and hashes."""

    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    hashes: np.ndarray


_LETTERS = np.zeros(256, bool)
_LETTERS[[*b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", *range(128, 256)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_VISIBLE = np.arange(256) > 32


def bounds(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values, none of which crosses from one text to the next."""
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(inside))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Runs of letters and digits, hashed without regard to ASCII case."""
    starts, ends = bounds(_LETTERS[data], offsets)
    text = np.searchsorted(offsets, starts, "right") - 1
    return Words(starts, ends, text, span_hashes(_LOWER[data], starts, ends))


def _shape_codes() -> np.ndarray:
    codes = np.arange(256, dtype=np.uint8)
    codes[[*b"abcdefghijklmnopqrstuvwxyz", *range(128, 256)]] = ord("a")
    codes[65:91] = ord("A")
    codes[48:58] = ord("0")
    return codes


_SHAPES = _shape_codes()


def shapes(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Runs of visible bytes, hashed by shape: kinds of characters in order, each repeated kind once (``Word,`` as ``Aa,``)."""
    starts, ends = bounds(_VISIBLE[data], offsets)
    kinds = _SHAPES[data]
    kept = np.ones(len(data), bool)
    kept[1:] = kinds[1:] != kinds[:-1]
    kept[starts] = True
    rank = np.concatenate([[0], np.cumsum(kept)])
    return Words(starts, ends, np.searchsorted(offsets, starts, "right") - 1,
                 span_hashes(kinds[kept], rank[starts], rank[ends]))


def grams(hashes: np.ndarray, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, text) of every run of ``n`` neighbours within one text."""
    count = max(0, len(hashes) - n + 1)
    mixed = np.zeros(count, np.uint64)
    for k in range(n):
        mixed = mixed * np.uint64(_BASE) + hashes[k:k + count]
    whole = text[:count] == text[n - 1:n - 1 + count]
    return scramble(mixed[whole]), text[:count][whole]
