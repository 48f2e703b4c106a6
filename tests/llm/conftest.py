import os

import pytest

SCHEMA = "doc_id bigint, text string, id string, score double, slot int"


@pytest.fixture
def odd_docs(spark):
    """Made-up rows: null and empty texts, a null id, a repeated row, a long text, and columns with clashing names."""
    rows = [(1, None), (2, ""), (None, "no id here"), (4, "same row"), (4, "same row"), (5, "word " * 20_000), (6, "  \n"), (7, "Ünï  <|endoftext|> ▁ x")]
    return spark.createDataFrame([(i, text, "x", 1.0, 1) for i, text in rows], SCHEMA)


@pytest.fixture
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
