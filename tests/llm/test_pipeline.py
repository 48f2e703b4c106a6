"""Each stage of the corpus pipeline on rows with null ids, shared ids and repeats.  All texts are made up."""

import random
from collections import Counter

import pytest

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_operators import prose

RUDE = " frump dolt frump dolt "


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with labels and a benchmark, and the documents: a third are rude, and ids repeat or are missing."""
    folder, rng = str(tmp_path_factory.mktemp("tables")), random.Random(21)
    rows = [(k, prose(rng, 40) + (RUDE if k % 3 == 0 else " ") + prose(rng, 20)) for k in range(300)]
    item = prose(rng, 30)
    odd = [(None, prose(rng, 40) + RUDE * 3 + prose(rng, 20)), (None, prose(rng, 50)), (1, prose(rng, 50)), (1, rows[1][1]), (None, f"{prose(rng, 9)} {item}"), (400, None), (401, "")]
    spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(300)], "doc_id bigint, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.createDataFrame([(*r, "x", 1.0) for r in rows + odd], "doc_id bigint, text string, class_id string, score double")
    docs.write.parquet(f"{folder}/documents.parquet")
    return folder, spark.read.parquet(f"{folder}/documents.parquet"), odd


def bag(docs):
    return Counter((r.doc_id, r.text) for r in docs.collect())


def test_toxic_rows_go_even_without_an_id(spark, tables):
    folder, docs, odd = tables
    left = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert left.columns == docs.columns and sum(RUDE.strip() in (r.text or "") for r in left.collect()) <= 5
    assert bag(left)[odd[0]] == 0 and all(bag(left)[row] for row in odd[1:])


def test_one_of_each_class_stays(spark, tables):
    folder, docs, odd = tables
    before, after = bag(docs), bag(corpus_pipeline.drop_near_duplicates(spark, docs, folder))
    assert before[odd[3]] == 2 and after[odd[3]] == 1  # a repeated row
    assert after[odd[5]] + after[odd[6]] == 1          # null and empty texts are equal
    assert sum(after.values()) == sum(before.values()) - 2


def test_contaminated_rows_go_even_without_an_id(spark, tables):
    folder, docs, odd = tables
    assert bag(docs) - bag(corpus_pipeline.drop_contaminated(spark, docs, folder)) == Counter([odd[4]])


def test_all_stages_on_full_and_empty_tables(spark, tables, tmp_path):
    folder, docs, _ = tables
    assert corpus_pipeline.run(spark, folder).select("doc_id").distinct().count() > 150
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_language_shares_show_which_stage_drops_a_language(spark, tables, tmp_path):
    folder, docs, _ = tables
    lang = F.when(F.col("text").contains(RUDE.strip()), "rude").when(F.col("doc_id") % 2 == 0, "even")
    docs.withColumn("lang", lang).write.parquet(f"{tmp_path}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    shares = {(r.step, r.lang): r for r in corpus_pipeline.language_shares(spark, str(tmp_path)).collect()}
    assert len(shares) == 4 * 3
    assert {k: shares[0, k].documents for k in ("rude", "even", None)} == dict(docs.select(lang.alias("k")).groupBy("k").count().collect())
    assert shares[1, "rude"].kept < 0.1 and shares[1, "even"].kept > 0.9 and shares[1, None].kept > 0.9
    assert shares[3, None].documents == shares[2, None].documents - 1  # the one with a benchmark passage
    for step in range(4):
        rows = [r for r in shares.values() if r.step == step]
        assert sum(r.document_share for r in rows) == pytest.approx(1) and sum(r.token_share for r in rows) == pytest.approx(1)
        assert all(r.tokens >= r.documents - 2 for r in rows)
