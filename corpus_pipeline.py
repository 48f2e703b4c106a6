"""From raw documents to packed training sequences, in five stages.

Every stage takes all documents that the one before has kept.  The first
four return documents with the same columns; the last returns the pieces
that fill the training sequences.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.llm.decontamination import find_overlaps
from tillflow.llm.near_duplicates import near_duplicates
from tillflow.llm.packing import pack_documents
from tillflow.llm.personal_data import mask_personal_data
from tillflow.llm.token_counts import count_tokens
from tillflow.llm.toxicity import score_toxicity, train_toxicity
from tillflow.operators.graph import ensure_checkpoint_dir


#: Names a row by its id and text, so that rows without an id, or with another's, are judged by their own text.
KEY = "_key"
#: Carries the number of tokens of a document's first text through the stages.
TOKENS = "_tokens"


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumn(KEY, F.xxhash64("doc_id", "text"))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.join(rejected.select(KEY).distinct(), KEY, "left_anti").drop(KEY)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Rejects documents that a classifier fitted on the labelled ones takes for toxic; without labels, none."""
    model = train_toxicity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    keyed = _keyed(docs)
    return _without(keyed, score_toxicity(keyed, model, KEY).where("score >= 0.5"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each class of nearly equal texts, and one of rows that are repeated."""
    keyed = _keyed(docs)
    classes = near_duplicates(keyed, f"{tables_dir}/_checkpoints", KEY)
    kept = keyed.join(classes.where(f"{KEY} != class_id").select(KEY).distinct(), KEY, "left_anti")
    if not classes.groupBy(KEY).count().where("count > 1").isEmpty():
        kept = kept.dropDuplicates([KEY])
    return kept.drop(KEY)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Rejects documents that contain a benchmark passage."""
    keyed = _keyed(docs)
    return _without(keyed, find_overlaps(keyed, spark.read.parquet(f"{tables_dir}/benchmark.parquet"), f"{tables_dir}/_checkpoints", KEY))


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces personal data by the name of its kind."""
    masked = mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Lays the documents into training sequences of 1024 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", hide_personal_data),
    ("packing", pack),
]


def _kept_by_stages(spark: SparkSession, docs: DataFrame, tables_dir: str, stages: list) -> list[DataFrame]:
    """What each stage in turn keeps of ``docs``, written to a new folder beside the session's checkpoints."""
    folder = f"{ensure_checkpoint_dir(spark, f'{tables_dir}/_checkpoints')}/corpus-{uuid.uuid4().hex}"
    kept = []
    for name, stage in stages:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        kept.append(docs)
    return kept


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    return _kept_by_stages(spark, spark.read.parquet(f"{tables_dir}/documents.parquet"), tables_dir, STAGES)[-1]


def language_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and tokens of each language at the start (step 0) and after each stage that can drop documents.

    ``kept`` is the part of the language's documents that the stage has kept, null where none were left before; the
    shares are the language's parts of all documents and tokens at that step.  Documents without a language count as
    one more, null.  Tokens are those of the texts as they came, counted once and carried through the stages.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    whole = docs.select("text", F.struct(*docs.columns).alias("row"))
    counted = count_tokens(whole, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "row").select("row.*", F.col("n_tokens").alias(TOKENS))
    dropping = STAGES[:3]
    start = [("documents", lambda spark, docs, tables_dir: docs)]  # stored as well, so that tokens are counted once
    steps = _kept_by_stages(spark, counted, tables_dir, start + dropping)
    rows = reduce(DataFrame.unionAll, [kept.select("lang", TOKENS, F.lit(k).alias("step")) for k, kept in enumerate(steps)])
    totals = [F.struct(F.lit(k).alias("step"), F.lit(name).alias("stage"), F.count_if(F.col("step") == k).alias("documents"),
                       F.sum(F.when(F.col("step") == k, F.col(TOKENS)).otherwise(0)).alias("tokens")) for k, (name, _) in enumerate(start + dropping)]
    by_language = rows.groupBy("lang").agg(F.array(*totals).alias("steps")).select("lang", F.inline("steps"))
    before = F.lag("documents").over(Window.partitionBy("lang").orderBy("step"))
    step = Window.partitionBy("step")
    return by_language.select(
        "step", "stage", "lang", "documents", "tokens", F.try_divide("documents", before).alias("kept"),
        F.try_divide("documents", F.sum("documents").over(step)).alias("document_share"),
        F.try_divide("tokens", F.sum("tokens").over(step)).alias("token_share"))
