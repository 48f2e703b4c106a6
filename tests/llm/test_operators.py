"""Operators against brute-force versions and on odd rows.  All texts, addresses and numbers here are made up."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tillflow.llm import near_duplicates, packing, personal_data, quality, repeats, toxicity
from tillflow.llm.decontamination import find_overlaps
from tillflow.llm.fingerprints import fingerprint_documents, hashes, positions, with_next
from tillflow.llm.sharding import assign_shards, lookup_table
from tillflow.llm.token_counts import count_tokens

WORDS = [a + b for a in "ka lo mi ner tu sho bra vel".split() for b in "dan fir gos hup jex kin lam".split()]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def test_token_counts_equal_the_tokenizer(spark, odd_docs, tokenizer_dir):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=f"{tokenizer_dir}/piece_bpe_32k.model")
    extra = spark.createDataFrame([(k, x) for k, x in enumerate([" a", "a ", "  a  b ", "a\n b", "▁a▁ b", "   "])], "doc_id bigint, text string")
    for docs in (odd_docs, extra):
        want = sorted(len(model.encode(r.text or "")) for r in docs.collect())
        assert sorted(r.n_tokens for r in count_tokens(docs, f"{tokenizer_dir}/piece_bpe_32k.model").collect()) == want


def test_shards_are_even_and_few_rows_move(odd_docs):
    names = [f"s{k}" for k in range(10)]
    before, after = lookup_table(names, 1009), lookup_table(names[:-1], 1009)
    assert max(map(before.count, range(10))) - min(map(before.count, range(10))) <= 1
    assert sum(a != b for a, b in zip(before, after) if a != 9) < 0.25 * 1009
    assert assign_shards(odd_docs, names).count() == odd_docs.count()
    with pytest.raises(ValueError):
        lookup_table(names, 1000)


def test_packing_restores_every_document(odd_docs, tokenizer_dir):
    encoder = packing.Encoder(f"{tokenizer_dir}/byte_bpe_50k.tiktoken")
    pieces = packing.pack_documents(odd_docs.coalesce(1), f"{tokenizer_dir}/byte_bpe_50k.tiktoken", length=64).collect()
    texts = [r.text or "" for r in odd_docs.coalesce(1).collect()]
    joined = np.frombuffer(b"".join(p.ids for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset))), "<u4")
    assert joined.tolist() == [i for t in texts for i in [*encoder.encode([t])[0].tolist(), 0]]
    fill = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == fill.get(p.sequence_id, 0)
        fill[p.sequence_id] = p.offset + p.length
    assert max(fill.values()) <= 64


def test_cuts_cost_the_least():
    rng = random.Random(1)
    for _ in range(30):
        at = np.cumsum([rng.randint(1, 5) for _ in range(9)])
        extra = np.array([rng.randint(0, 4) for _ in at])

        def cost(cuts):
            return sum(8 - (b - a) + extra[list(at).index(b)] for a, b in zip([0, *cuts], cuts))

        ways = [[int(x) for k, x in enumerate(at) if m >> k & 1] for m in range(1 << len(at))]
        ways = [w for w in ways if w and w[-1] == at[-1] and all(b - a <= 8 for a, b in zip([0, *w], w))]
        assert cost(packing.choose_cuts(at, extra, 8)) == min(map(cost, ways))


def test_personal_data_as_plain_patterns_find_it():
    rng, anchors = random.Random(2), personal_data._anchors()
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
    valid = [lambda x, d: True, lambda x, d: max(map(int, x.split("."))) <= 255,
             lambda x, d: 16 <= len(d) <= 19 and personal_data.passes_luhn(d), lambda x, d: 8 <= len(d) <= 15]
    parts = ["a", "@", ".", "b.c", "1", "25", "+", "-", " ", "300", "4111111111111111", "10.0.0.7", "é", "(", "x@y.zz"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(12))
        want = [(k, m.start(), m.end()) for k, p in enumerate(patterns) for m in re.finditer(p, text) if valid[k](m[0], re.sub("[^0-9]", "", m[0]))]
        assert [x for x in personal_data.find_spans(text, anchors) if x[0] < 4] == want, text


def test_masked_texts_keep_the_rest(odd_docs):
    assert personal_data.mask_personal_data(odd_docs).columns == odd_docs.columns
    anchors = personal_data._anchors()
    text = "to jo@ex.org, 10.0.0.7; é"
    assert personal_data.mask(text, personal_data.find_spans(text, anchors)) == "to <EMAIL>, <IP>; é"
    assert personal_data.find_personal_data(odd_docs).count() == 8


def test_repeats_equal_brute_force(spark, odd_docs):
    rng = random.Random(3)
    passage = prose(rng, 40)
    texts = [prose(rng, 30) + passage + prose(rng, k) for k in range(8)] + ["ab" * 300, passage[:99], passage[5:110], None]
    seen, want = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = set()
        for p in range(len(data) - 99):
            gone |= set(range(p, p + 100)) if data[p:p + 100] in seen else set()
            seen.add(data[p:p + 100])
        want[i] = bytes(b for k, b in enumerate(data) if k not in gone)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    assert {r.doc_id: bytes(r.kept) for r in repeats.remove_repeats(docs, "unused").collect()} == want
    assert repeats.remove_repeats(odd_docs, "unused").count() == 8


def test_pieces_of_a_long_text_cover_every_window_once(monkeypatch):
    texts = ["x" + "abcdefg" * 900, prose(random.Random(17), 700), "short", "abcdefg" * 500]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = np.cumsum([0, *map(len, texts)])

    def grams():
        return [((int(t), int(at) + k), int(gram)) for t, at, n, gram, *_ in zip(*repeats.blocks(data, offsets)) for k in range(n)]

    whole = grams()
    monkeypatch.setattr(repeats, "PIECE", 1000)
    assert grams() == whole
    assert [place for place, _ in whole] == [(t, p) for t, text in enumerate(texts) for p in range(len(text) - 99)]


def test_repeats_with_shared_and_missing_ids(spark):
    """Different texts under one id, or under none, lose only what they repeat."""
    rng = random.Random(16)
    passage = prose(rng, 60)
    rows = [(5, prose(rng, 40) + passage), (5, prose(rng, 90)), (5, passage + prose(rng, 20)), (None, prose(rng, 80)), (None, passage), (7, passage), (8, prose(rng, 50))]
    rows += [rows[1], rows[6]]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)
    got = repeats.remove_repeats(docs, "unused").collect()
    kept = sorted((r.doc_id or 0, bytes(r.kept).decode()) for r in got)
    whole = sorted((i or 0, t) for i, t in rows)
    assert len(got) == len(rows)
    for alone in (rows[1], rows[3], rows[4], rows[6], rows[7], rows[8]):
        assert kept.count((alone[0] or 0, alone[1])) == whole.count((alone[0] or 0, alone[1]))
    assert (7, "") in kept and sum(passage in text for _, text in kept) == 1


def test_near_duplicates_are_found_and_others_left(spark, odd_docs):
    rng = random.Random(4)
    base = prose(rng, 200)
    copies = [base.replace(" ", "  ", k) + f" end{k}" for k in range(12)]
    rows = [(k, t) for k, t in enumerate([*copies, *(prose(rng, 100) for _ in range(20)), "", None])]
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), "unused").collect()}
    assert [got[k] for k in range(12)] == [0] * 12
    assert [got[k] for k in range(12, 32)] == list(range(12, 32)) and got[32] == got[33] == 32
    assert near_duplicates.near_duplicates(odd_docs, "unused").count() == 8
    assert near_duplicates.near_duplicates(odd_docs.limit(0), "unused").count() == 0


def test_signatures_agree_as_often_as_texts_are_similar():
    rng = np.random.default_rng(5)
    names = rng.integers(1, 1 << 62, 300).astype(np.uint64)
    one, other = rng.random(300) * 3, rng.random(300) * 3
    order = np.argsort(names)
    agree = []
    for salt in range(20):
        h = np.tile(names[order] + np.uint64(salt), 2)
        s = near_duplicates.signatures(np.repeat([0, 1], 300), h, np.concatenate([one[order], other[order]]), 2)
        agree.append((s[0] == s[1]).mean())
    assert abs(np.mean(agree) - np.minimum(one, other).sum() / np.maximum(one, other).sum()) < 0.04


def test_benchmark_passages_are_found_despite_a_substitution(spark, odd_docs):
    rng = random.Random(6)
    items = [prose(rng, 30) for _ in range(5)]
    changed = items[1].split()
    changed[9] = changed[20] = "other"
    docs = [prose(rng, 50) + " " + items[0], " ".join(changed) + ". " + prose(rng, 9), prose(rng, 400), items[2].upper(), None]
    benchmark = spark.createDataFrame([*enumerate(items), (None, "x"), (9, None)], "item_id bigint, text string")
    found = find_overlaps(spark.createDataFrame(list(enumerate(docs)), "doc_id bigint, text string"), benchmark, "unused")
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(0, 0), (1, 1), (3, 2)]
    assert find_overlaps(odd_docs, benchmark, "unused").count() == 0


def test_short_benchmark_items_are_found_whole(spark):
    items = ["Who wrote the blue letter?", "seven is a number", "yes", "no idea", "", "who  WROTE the-blue letter"]
    texts = ["ask: who wrote the blue letter, then", "who wrote the red letter", "Seven is a number.", "yes", "well yes", "No idea!", "no idea at all", "", None]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    found = find_overlaps(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), benchmark, "unused").collect()
    assert sorted((r.doc_id, r.item_id, r.start_word, r.equal_words) for r in found) == [(0, 0, 1, 5), (0, 5, 1, 5), (2, 1, 0, 4), (3, 2, 0, 1), (5, 3, 0, 2)]


def test_overlaps_equal_brute_force(spark):
    """Every document and item that share eight words in a row, and so a seed, are compared at that shift in full."""
    rng = random.Random(18)
    items = [prose(rng, rng.choice([9, 13, 40])).split() for _ in range(12)]
    texts = []
    for k in range(60):
        part = list(items[k % 12])
        for _ in range(rng.randint(0, 8)):
            part[rng.randrange(len(part))] = rng.choice(WORDS)
        texts.append(prose(rng, rng.randint(0, 9)).split() + part + prose(rng, rng.randint(1, 9)).split())
    want = set()
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            for shift in range(-len(item) + 1, len(text)):
                equal = [text[k + shift] == item[k] for k in range(max(0, -shift), min(len(item), len(text) - shift))]
                n = min(13, len(item))
                seeded = any(all(equal[k + m] for m in mask) for mask in ((0, 1, 3, 4, 7), (0, 2, 3, 6, 7)) for k in range(len(equal) - 7))
                if seeded and any(5 * sum(equal[k:k + n]) >= 4 * n for k in range(len(equal) - n + 1)):
                    want.add((d, i))
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(items)], "item_id bigint, text string")
    assert {(r.doc_id, r.item_id) for r in find_overlaps(docs, benchmark, "unused").collect()} == want and 12 < len(want) < 60


def test_winnowing_keeps_a_hash_of_any_six_shared_words(spark, odd_docs):
    rng = random.Random(7)
    rows = [(k, f"{prose(rng, 20)} {'one two three four five six'} {prose(rng, 20)}") for k in range(10)]
    kept = fingerprint_documents(spark.createDataFrame(rows, "doc_id bigint, text string"))
    found = kept.select(hashes(kept.kept).alias("h"), positions(kept.kept).alias("p")).collect()
    assert set.intersection(*(set(r.h) for r in found)) and all(max(r.p) < 46 for r in found)
    assert fingerprint_documents(odd_docs).count() == 8


def test_next_row_by_key(spark):
    keys = sorted(random.Random(8).sample(range(10_000), 300)) + [1 << 50, (1 << 62) + 1, (1 << 62) + 2]  # nearly all lie together
    rows = with_next(spark.createDataFrame([(k, str(k)) for k in keys] + [(None, "none")], "k bigint, v string"), "k", ["v"])
    want = {k: str(n) for k, n in zip(keys, keys[1:] + keys[:1])} | {None: None}
    assert {r.k: r.next_v for r in rows.collect()} == want


def test_classifiers_on_held_out_rows(spark, odd_docs):
    rng = random.Random(9)
    rows = [(k, prose(rng, 40) + (" frump dolt " + prose(rng, 9) if k % 3 == 0 else " ") + prose(rng, 20), k % 3 == 0) for k in range(500)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id bigint, text string")
    labels = spark.createDataFrame([(r[0], int(r[2])) for r in rows if r[0] < 350], "doc_id bigint, mark int")
    for train, score in ((toxicity.train_toxicity, toxicity.score_toxicity), (quality.train_quality, quality.score_quality)):
        model = train(docs, labels, "mark")
        got = {r.doc_id: r.score for r in score(docs, model).collect()}
        assert sum((got[r[0]] >= 0.5) == r[2] for r in rows[350:]) >= 140
        assert all(0 <= r.score <= 1 for r in score(odd_docs, model).collect())
    with pytest.raises(ValueError):
        quality.train_quality(docs, labels.where("mark = 1"), "mark")


def test_similarity_counts_repeated_runs():
    a, b = "a b c d e " * 4, "a b c d e " * 2
    text, members = near_duplicates.run_members(pa.array([a, b, "x", a]))
    sets = [set(members[text == k]) for k in range(4)]
    assert len(sets[0] & sets[1]) / len(sets[0] | sets[1]) == pytest.approx(6 / 16)
    assert sets[0] == sets[3] and len(sets[2]) == 1 and not sets[0] & sets[2]


def test_near_duplicates_equal_brute_force(spark):
    """Classes over texts that differ in ever more words, so that many pairs lie on either side of the least similarity."""
    rng = random.Random(14)
    texts = ["", "!!!", None, "", "one two", "one  two."]
    for _ in range(12):
        base = prose(rng, rng.choice([30, 120, 400])).split()
        for _ in range(8):
            changed = list(base)
            for _ in range(rng.randint(0, len(base) // 20)):
                changed[rng.randrange(len(base))] = rng.choice(WORDS)
            texts.append(" ".join(changed))
    runs = []
    for text in texts:
        words = re.findall("[a-z]+", text or "")
        found = [tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))] if words else []
        runs.append({(run, found[:k].count(run)) for k, run in enumerate(found)})
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            same = (texts[i] or "") == (texts[j] or "")
            if same or runs[i] and runs[j] and 5 * len(runs[i] & runs[j]) >= 4 * len(runs[i] | runs[j]):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(5)
    got = near_duplicates.near_duplicates(docs, "unused").collect()
    assert {r.doc_id: r.class_id for r in got} == dict(enumerate(label))
    assert all(r.class_size == label.count(r.class_id) for r in got)


def test_crowded_bands_keep_every_link(monkeypatch):
    rng = np.random.default_rng(15)
    band = np.sort(rng.integers(0, 40, 600))
    signatures = rng.integers(0, 200, (12, near_duplicates.COORDINATES)).astype(np.uint8)[rng.integers(0, 12, 600)]
    rows = pa.table({"band": band, "mark": np.arange(600), "marks": pa.array([x.tobytes() for x in signatures], pa.binary())})

    def components(most):
        monkeypatch.setattr(near_duplicates, "MOST_LOOKED_AT", most)
        label = np.arange(600)
        for found in near_duplicates._likely(rows.to_batches(max_chunksize=50)):
            for a, b in zip(*(found.column(c).to_pylist() for c in ("src", "dst"))):
                label[label == max(label[a], label[b])] = min(label[a], label[b])
        return label

    exact, crowded = components(1000), components(8)
    for k in range(12):
        for b in range(40):
            alike = np.flatnonzero((signatures == signatures[np.flatnonzero(band == b)[0]]).all(axis=1) & (band == b))
            assert len(set(exact[alike])) == 1
    assert len(set(crowded)) <= len(set(exact)) and all(crowded[a] == crowded[b] for a, b in enumerate(exact))
