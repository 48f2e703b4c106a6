"""Words of a text as arrays of hashes, by built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def word_hashes(text: Column) -> Column:
    """Hash of each run of letters and digits, without regard to case; an empty array for a null or wordless text."""
    found = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    return F.transform(found, lambda word: F.xxhash64(word))


def hashes_at(hashes: Column, offsets: tuple[int, ...], span: int) -> Column:
    """For every position with ``span`` elements from it on: the hash of those at ``offsets``; empty if there is none."""
    positions = F.when(F.size(hashes) >= span, F.sequence(F.lit(0), F.size(hashes) - span)).otherwise(F.array().cast("array<int>"))
    return F.transform(positions, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in offsets]))
