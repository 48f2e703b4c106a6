"""The fixed-schema CSV reader and the live landing listing, on small files written by the test."""

import os

from tillflow.operators.versions import dropped_copies_by_file
from tillflow.schemas import REPORT_COLUMNS

HEADER = ",".join(REPORT_COLUMNS)


def _row(**values):
    cells = []
    for c in REPORT_COLUMNS:
        cells.append(values.get(c, ""))
    return ",".join(cells)


def _write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("".join(line + "\n" for line in lines))


def _many_batches(scratch, n=40):
    """Made-up batches in dated folders: one line each, and an empty one."""
    paths = [f"landing/sales_report/2023/01/{k % 9 + 1:02}/batch-{k:03}.csv" for k in range(n)]
    for k, path in enumerate(paths):
        _write(f"{scratch}/{path}", [HEADER, _row(index=str(k), Order_ID=f"O-{k}")] if k else [])
    return paths


def test_dropped_copies_tell_null_places_apart_and_shuffle_no_rows(spark):
    raw = spark.createDataFrame([("a", None, "f"), (None, "a", "f"), ("a", None, "f"), (None, None, "g")], "x string, y string, source_file string")
    copies = dropped_copies_by_file(raw)
    assert {tuple(r) for r in copies.collect()} == {("f", 3, 1), ("g", 1, 0)}
    exchanges = [line for line in copies._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange" in line]
    assert exchanges and not any("x#" in line or "y#" in line for line in exchanges)
