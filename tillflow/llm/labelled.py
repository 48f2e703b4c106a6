"""A bounded, repeatable sample of labelled documents, on which the classifiers are fitted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(text, label) of at most ``most`` labelled documents, half of that from each class at most.

    Rows are taken in the order of a hash of their id, so a rerun takes the same ones.  Labels other than 0 and 1
    and null ids are passed over; an id that is labelled twice counts once, as the larger label.
    """
    marked = (labels.where(F.col(label).isin(0, 1) & F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).alias("_id")).agg(F.max(label).cast("double").alias("label")))
    halves = [marked.where(F.col("label") == k).orderBy(F.xxhash64("_id"), "_id").limit(most // 2) for k in (0, 1)]
    chosen = halves[0].unionByName(halves[1])
    return docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "_id").select("text", "label")
