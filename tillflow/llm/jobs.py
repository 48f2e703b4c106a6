"""One entry point per corpus job: each reads the tables in ``tables_dir`` and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.decontamination import find_overlaps
from tillflow.llm.fingerprints import hashes, likeness, winnow, with_next
from tillflow.llm.near_duplicates import near_duplicates
from tillflow.llm.packing import pack_documents
from tillflow.llm.personal_data import KINDS, find_personal_data
from tillflow.llm.quality import score_quality, train_quality
from tillflow.llm.repeats import remove_repeats
from tillflow.llm.set_links import linked_sets
from tillflow.llm.sharding import assign_shards
from tillflow.llm.token_counts import count_tokens
from tillflow.llm.toxicity import score_toxicity, train_toxicity
from tillflow.llm.whitening import whiten

#: Context length above which a document is flagged as too long for one training sequence.
CONTEXT_TOKENS = 4096
SHARDS = tuple(f"shard-{k:03d}" for k in range(256))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def _fold(folds: int) -> Column:
    """The fold of a document, by which labelled rows are set aside for testing."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    counts = count_tokens(_documents(spark, tables_dir), _tokenizer("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document, with its size in bytes, for writing a balanced training set."""
    placed = assign_shards(_documents(spark, tables_dir), SHARDS)
    return placed.select("doc_id", "slot", "shard", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; fold 2 of 4 is never trained on."""
    docs, labels = _documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = train_quality(docs, labels.where(_fold(4) != 2))
    return score_quality(docs, model).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens, with a checksum of its ids."""
    pieces = pack_documents(_documents(spark, tables_dir), _tokenizer("byte_bpe_50k.tiktoken"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(_documents(spark, tables_dir))

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def of_kinds(*kinds: str) -> Column:
        return F.filter("spans", lambda x: x["kind"].isin(*kinds))

    counts = [F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS[:4]]
    base = of_kinds(*KINDS[:4])
    return found.select("doc_id", *counts, F.sha2(places(base), 256).alias("base_sha256"), places(F.col("spans")).alias("spans"))


def benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark passages, with the item and the place of the best overlap."""
    return find_overlaps(_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"), f"{tables_dir}/_checkpoints")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited text, to see how likeness falls with the shared part.

    The edited text has its second half replaced by the beginning of the next document.
    """
    text = F.coalesce("text", F.lit(""))
    docs = _documents(spark, tables_dir).select("doc_id", text.alias("text"), winnow(text).alias("kept"))
    pairs = with_next(docs, "doc_id", ["text", "kept"])
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.left("text", F.length("text") - half), F.left(F.coalesce("next_text", F.lit("")), half))
    # hashes are computed in a step of their own, so that each is computed once for its several uses
    marked = pairs.select("doc_id", F.length("text").cast("long").alias("n_chars"), edited.alias("edited"), "kept", "next_kept")
    marked = marked.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "kept", "next_kept", winnow(F.col("edited")).alias("edited_kept"))

    def digest(kept: str) -> Column:
        return F.lower(F.hex(F.xxhash64(kept)))

    return marked.select(
        "doc_id", "n_chars", "edited_sha256", digest("kept").alias("fingerprint"), digest("edited_kept").alias("edited_fingerprint"),
        likeness(hashes(F.col("kept")), hashes(F.col("edited_kept"))).alias("near_edited"),
        likeness(hashes(F.col("kept")), hashes(F.coalesce("next_kept", F.array().cast("array<bigint>")))).alias("near_next"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; fold 0 of 5 is never trained on."""
    docs, labels = _documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = train_toxicity(docs, labels.where(_fold(5) != 0))
    return score_toxicity(docs, model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of equal or nearly equal texts that every document belongs to."""
    return near_duplicates(_documents(spark, tables_dir), f"{tables_dir}/_checkpoints")


def repeated_substrings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, with a checksum of what is left."""
    left = remove_repeats(_documents(spark, tables_dir), f"{tables_dir}/_checkpoints")
    lengths = F.aggregate("removed", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    return left.select("doc_id", (F.octet_length("kept") + lengths).alias("n_bytes"), lengths.alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's uncorrelated components of unit variance; a deviation beyond the range of a long is null."""
    white = whiten(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), f"{tables_dir}/_checkpoints")
    return white.withColumn("deviation", F.col("deviation").try_cast("bigint"))


def overlapping_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of documents that share nine tenths of their three-word runs with one another, for every document."""
    return linked_sets(_documents(spark, tables_dir), f"{tables_dir}/_checkpoints")
