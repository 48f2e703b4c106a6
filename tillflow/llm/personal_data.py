"""Personal data in texts, by anchor expansion.

One Aho-Corasick pass finds the characters and words that personal data
cannot do without: at-signs, plus signs, digits, URL schemes and identifier
cues.  From each anchor a local parser grows the span to its boundaries and
validates it, so text without anchors costs nothing more.

Spans of one kind are found from left to right and never overlap.  A span
that fails its validation (an address part over 255, a wrong check digit, a
wrong number of digits) is dropped, and the search goes on behind it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds of spans in the order in which they are reported; the last two need a scheme or an identifier cue.
KINDS = ("email", "ip", "card", "phone", "url", "account")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_SCHEMES = ("http://", "https://", "ftp://")
_CUES = ("account", "iban", "passport", "token", "api_key", "password")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_URL_REST = re.compile(r"[^\s\"'<>]*[A-Za-z0-9/]")
_ACCOUNT = re.compile(r"(?: (?:number|no\.?|id))?\s{0,3}[:=#]\s{0,3}[\"']?([A-Za-z0-9_-]{8,})", re.IGNORECASE)


def passes_luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _anchors():
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for sign in "@+0123456789":
        automaton.add_word(sign, ("digit" if sign.isdigit() else sign, 1))
    for scheme in _SCHEMES:
        automaton.add_word(scheme, ("scheme", len(scheme)))
    for cue in _CUES:
        for written in (cue, cue.upper(), cue.capitalize()):
            automaton.add_word(written, ("cue", len(written)))
    automaton.make_automaton()
    return automaton


def _addresses(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    """Groups of four numbers in the dotted run ``text[start:end]``."""
    parts = text[start:end].split(".")
    for k in range(0, len(parts) - 3, 4):
        four = parts[k:k + 4]
        length = sum(map(len, four)) + 3
        if all(len(x.lstrip("0")) <= 3 and int(x[-3:]) <= 255 for x in four):
            yield start, start + length
        start += length + 1


def find_spans(text: str, anchors) -> list[tuple[int, int, int]]:
    """(kind as an index into KINDS, start, end) of every span, in that order; positions count code points."""
    found = []
    email_from = dotted_from = card_from = phone_from = account_from = 0
    for last, (anchor, length) in anchors.iter(text):
        at = last + 1 - length
        if anchor == "digit":
            if at >= dotted_from:
                dotted_from = _DOTTED.match(text, at).end()
                found += [(1, *span) for span in _addresses(text, at, dotted_from)]
            if at >= card_from and (m := _CARD.match(text, at)):
                card_from = m.end()
                digits = m[0].replace(" ", "").replace("-", "")
                if 16 <= len(digits) <= 19 and passes_luhn(digits):
                    found.append((2, at, card_from))
        elif anchor == "@":
            start = at
            while start > email_from and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (m := _DOMAIN.match(text, at)):
                email_from = m.end()
                found.append((0, start, email_from))
        elif anchor == "+":
            if at >= phone_from and (m := _PHONE.match(text, at)):
                phone_from = m.end()
                if 8 <= sum(map(str.isdigit, m[0])) <= 15:
                    found.append((3, at, phone_from))
        elif anchor == "scheme":
            if m := _URL_REST.match(text, last + 1):
                found.append((4, at, m.end()))
        elif at >= account_from and (m := _ACCOUNT.match(text, last + 1)) and any(map(str.isdigit, m[1])):
            account_from = m.end()
            found.append((5, m.start(1), account_from))
    return sorted(found)


def mask(text: str, spans: list[tuple[int, int, int]]) -> str:
    """``text`` with each span replaced by its kind in angle brackets; of overlapping spans the first names the whole."""
    out, end_of_last = [], 0
    for kind, start, end in sorted(spans, key=lambda x: (x[1], -x[2])):
        if start >= end_of_last:
            out += [text[end_of_last:start], f"<{KINDS[kind].upper()}>"]
        end_of_last = max(end_of_last, end)
    return "".join(out) + text[end_of_last:]


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, spans array of (kind, start, end), masked text) for every row of ``docs``.

    A null text has no spans and stays null; an empty one stays empty.  Null ids and repeated rows are kept as
    they are, and other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def searched(batches):
        anchors = _anchors()
        for batch in batches:
            spans, masked = [], []
            for value in batch.column("text"):
                text = value.as_py()
                own = find_spans(text, anchors) if text else []
                spans.append([{"kind": KINDS[k], "start": a, "end": b} for k, a, b in own])
                masked.append(mask(text, own) if own else text)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(spans, pa.list_(span)), pa.array(masked, pa.string())], ["id", "spans", "masked"])

    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(searched, f"id {kind}, spans array<struct<kind:string,start:bigint,end:bigint>>, masked string")
            .withColumnRenamed("id", id_col))


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in its texts replaced by the name of its kind; null texts and all other columns stay."""
    @F.pandas_udf("string")
    def masked(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        anchors = _anchors()
        for texts in batches:
            yield texts.map(lambda x: mask(x, find_spans(x, anchors)) if x else x)

    return docs.withColumn(text_col, masked(text_col))
