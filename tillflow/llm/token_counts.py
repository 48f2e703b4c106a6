"""Token counts of whole texts without producing the tokens.

In a sentencepiece BPE vocabulary no piece continues across a space that
follows another character, so a text falls into pre-tokens that are merged
independently.  The pieces of each distinct pre-token are counted once,
joined to the pre-token frequencies of each document, and summed.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Distinct pre-tokens whose counts a task remembers before it starts afresh (about 100 bytes each).
REMEMBERED = 1_000_000

_SPACE_RUN = re.compile(r"(?<=[^ ]) ")


def pre_tokens(text: str) -> list[str]:
    """Parts of ``text``, each to be tokenised as if it were a text of its own.

    A run of spaces belongs to the word after it, of which the tokeniser itself supplies the first space.
    """
    text = text.replace("▁", " ")  # the tokeniser's own sign for a space
    if "  " in text or text[:1] == " ":
        return _SPACE_RUN.split(text)
    return text.split(" ")


class PieceCounter:
    """Counts pieces per text, tokenising each distinct pre-token once."""

    def __init__(self, model_path: str):
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_file=model_path)
        self._pieces: dict[str, int] = {}

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        frequencies = Counter(pre_tokens(text))
        new = [x for x in frequencies if x not in self._pieces]
        if new:
            if len(self._pieces) > REMEMBERED:
                self._pieces.clear()
                new = list(frequencies)
            self._pieces.update(zip(new, map(len, self._model.encode(new, num_threads=1))))
            self._pieces[""] = 1  # what follows a final space is that space alone
        return sum(self._pieces[x] * n for x, n in frequencies.items())


def count_tokens(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens) for every row of ``docs``, by a sentencepiece model file present on every executor.

    A null or empty text has 0 bytes and 0 tokens; a null id stays null, repeated rows are each counted, and
    other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
                       F.col(text_col).alias("text"))

    def counted(batches):
        counter = PieceCounter(model_path)
        for batch in batches:
            tokens = [counter.count(x.as_py()) for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("n_bytes"), pa.array(tokens, pa.int64())],
                                             ["id", "n_bytes", "n_tokens"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(counted, f"id {kind}, n_bytes bigint, n_tokens bigint").withColumnRenamed("id", id_col)
