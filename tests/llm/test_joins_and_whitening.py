"""Whitening, the set join and spelling variants against brute-force versions and on odd rows.  All texts are made up."""

import random
import re

import numpy as np

from tests.llm.test_operators import WORDS
from tillflow.llm import set_links
from tillflow.llm.set_links import linked_sets
from tillflow.llm.spelling import spelling_variants
from tillflow.llm.whitening import squared_sums, whiten


def test_whitened_vectors_equal_plain_numpy(spark):
    rng = np.random.default_rng(1)
    rows = (rng.normal(0, 1, (300, 6)) @ rng.normal(0, 1, (6, 6))).astype(np.float32)
    rows[7] = rows[3]
    odd = [(None, rows[0].tolist(), 1.0), (900, None, 1.0), (901, [1.0, None] * 3, 1.0), (902, [float("nan")] * 6, 1.0), (903, [float("inf")] * 6, 1.0), (904, [1.0], 1.0), (905, [], 1.0)]
    table = spark.createDataFrame([(k, x.tolist(), 1.0) for k, x in enumerate(rows)] + odd, "vec_id bigint, embedding array<float>, n double").repartition(4)
    got = whiten(table, "unused", components=4).toPandas()
    grid = np.floor(64 * rows.astype(float)).astype(int) + 1_000_000
    distinct = np.unique(grid, axis=0)
    n, centred = len(distinct), grid * len(distinct) - distinct.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    want = centred / n @ vectors[:, ::-1] / np.sqrt(values[::-1])
    assert len(got) == 301 * 4 and got.identity_error.max() < 1e-9
    for k in range(4):
        part = got[(got.component == k + 1) & got.vec_id.notna()].sort_values("vec_id")
        assert np.allclose(np.abs(part.whitened), np.abs(want[:, k]), atol=1e-7)
        assert (part.n == n).all() and np.allclose(part.explained, values[::-1][k] / values.sum())
        assert [int(x) for x in part.deviation] == (centred ** 2).sum(axis=1).tolist()


def test_whitening_without_variance_is_empty(spark):
    table = spark.createDataFrame([(k, [1.0, 2.0]) for k in range(5)], "vec_id bigint, embedding array<double>")
    assert whiten(table, "unused").count() == whiten(table.limit(0), "unused").count() == 0


def test_sums_of_large_values_are_exact():
    rows = np.array([[1 << 40, 3], [5, -(1 << 41)], [2, 2]])
    exact = [[int(x) for x in r] for r in rows]
    assert squared_sums(rows) == [sum(a * a for a, _ in exact), sum((a + b) ** 2 for a, b in exact), sum(b * b for _, b in exact)]


def test_linked_sets_equal_brute_force(spark, monkeypatch):
    """Copies of texts of many lengths, edited around the boundary of nine tenths; small blocks, so that groups are split."""
    monkeypatch.setattr(set_links, "BLOCK_SHINGLES", 500)
    rng, texts = random.Random(2), ["", None, " \n", "one", "One", "one two", "one\ttwo", "one two three"]
    for size in [*range(8, 45, 3), 60, 100, 250]:
        base = [rng.choice(WORDS) for _ in range(size)]
        for _ in range(9):
            changed = list(base)
            for _ in range(rng.randint(0, 1 + size // 30)):
                at = rng.randrange(len(changed))
                changed[at:at + rng.randint(0, 1)] = [rng.choice(WORDS)]
            texts.append(" ".join(changed[rng.randint(0, 1):]))
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[k:k + 3]) for k in range(max(1, len(words) - 2))} if words else set())
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 90 * len(sets[i] | sets[j]):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    docs = spark.createDataFrame([(k, t, 1, "x") for k, t in enumerate(texts)], "doc_id bigint, text string, component_id int, content string")
    for boundary in (None, 10, 30):
        if boundary:
            monkeypatch.setattr(set_links, "cheapest_boundary", lambda counts, b=boundary: b)
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in linked_sets(docs.repartition(4), "unused").collect()}
        assert got == {k: (len(s), label[k]) for k, s in enumerate(sets)}


def test_set_join_on_odd_rows(spark, odd_docs):
    got = linked_sets(odd_docs, "unused").collect()
    assert len(got) == 8 and sum(r.component_id == 4 for r in got) == 2
    assert linked_sets(odd_docs.limit(0), "unused").count() == 0


def test_spelling_variants_follow_to_the_root(spark, odd_docs):
    counts = {"kettle": 40, "kettel": 3, "ketle": 12, "kettl": 6, "ketl": 9, "ÀBRICOT": 6, "Àbricots": 3, "lantern": 3}
    text = " ".join(" ".join([w] * n) for w, n in counts.items())
    docs = spark.createDataFrame([(1, text, 5), (2, None, 5), (3, "", 5)], "doc_id bigint, text string, n int")
    got = {r.word: tuple(r)[1:] for r in spelling_variants(docs, "unused").collect()}
    assert got == {"kettle": (None, "kettle", 40, 2, None), "ketle": ("kettle", "kettle", 12, 1, 40), "kettl": ("kettle", "kettle", 6, 2, 40),
                   "kettel": ("kettl", "kettle", 3, 1, 6), "Àbricot": (None, "Àbricot", 6, 1, None), "Àbricots": ("Àbricot", "Àbricot", 3, 1, 6),
                   "lantern": (None, "lantern", 3, 0, None)}
    assert [r.word for r in spelling_variants(odd_docs, "unused").collect()] == []
    assert spelling_variants(odd_docs.limit(0), "unused").count() == 0
