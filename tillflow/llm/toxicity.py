"""Toxicity scores by a bidirectional recurrent network with attention.

Each word enters as its own vector, if it is a frequent one, next to the mean
of its hashed character-triple vectors, so that rare spellings still resemble
known ones.  Gated recurrent units read a window of words in both directions, and
attention weighs their states into one value.  Overlapping windows cover a
whole text, whose score is that of its most toxic window: one insult in a
long text counts as much as in a short one.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.labelled import labelled_sample
from tillflow.llm.quality import fit_curve
from tillflow.llm.texts import runs, scramble, text_bytes, words

#: Words in a window, and how far one window starts behind the last.
WINDOW = 24
STRIDE = 12
#: Labelled documents that the model is fitted on at most, and how many characters of each; scores read whole texts.
SAMPLE, SAMPLE_CHARACTERS = 5_000, 20_000

#: A word has a vector of its own if it occurs in this share of the sampled texts; at most so many words do.
KNOWN_FROM = 0.004
KNOWN_WORDS = 4096

#: Logit that some window of a text labelled toxic must reach for the label to be believed.
DOUBT = 1.5

_TRIPLES, _DIM, _STATE = 1 << 12, 8, 8
_BLOCK = 2048
FIRST_PASSES, FIRST_STEPS = 2, 400


class Windows(NamedTuple):
    """Windows over a run of texts: distinct words as hashed inputs, and which of them each window holds."""

    word: np.ndarray     # (distinct words,) hash of each
    triples: np.ndarray  # rows of the character-triple vectors, word after word
    firsts: np.ndarray   # (distinct words,) where each word's triples begin
    steps: np.ndarray    # (WINDOW, windows) distinct word at each step; the last one stands for none
    text: np.ndarray     # (windows,) text that each window belongs to

    def part(self, chosen: np.ndarray) -> Windows:
        """Some of the windows, with no more words than they hold."""
        none = len(self.word) - 1
        used, code = np.unique(np.append(self.steps[:, chosen], none), return_inverse=True)
        counts = np.diff(self.firsts, append=len(self.triples))[used]
        firsts = np.cumsum(counts) - counts
        places = np.arange(counts.sum()) + np.repeat(self.firsts[used] - firsts, counts)
        return Windows(self.word[used], self.triples[places], firsts, code[:-1].reshape(WINDOW, -1), self.text[chosen])


def cut_windows(column: pa.Array) -> Windows:
    data, offsets = text_bytes(column)
    found = words(data, offsets)
    distinct, first, code = np.unique(found.hashes, return_index=True, return_inverse=True)
    lengths = found.ends[first] - found.starts[first]
    begins = np.concatenate([[0], np.cumsum(lengths)])
    within = np.arange(begins[-1]) - np.repeat(begins[:-1], lengths)
    at = within + np.repeat(found.starts[first], lengths)
    lower = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint64) if len(data) else np.zeros(0, np.uint64)
    before = np.where(within > 0, lower[at - 1], 0)
    after = np.where(within + 1 < np.repeat(lengths, lengths), lower[np.minimum(at + 1, max(len(lower) - 1, 0))], 0)
    triples = scramble((before << np.uint64(16)) | (lower[at] << np.uint64(8)) | after) % np.uint64(_TRIPLES)
    counts = np.bincount(found.text, minlength=len(column))
    windows = np.where(counts > 0, 1 + np.maximum(0, -(-(counts - WINDOW) // STRIDE)), 0)
    text = np.repeat(np.arange(len(column)), windows)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
    ends = np.cumsum(counts)
    steps = (ends - counts)[text] + nth * STRIDE + np.arange(WINDOW)[:, None]
    steps = np.where(steps < ends[text], np.append(code, 0)[np.minimum(steps, len(code))], len(distinct))
    return Windows(np.append(distinct, np.uint64(0)), np.append(triples, 0).astype(np.int32),
                   begins, steps.astype(np.int32), text.astype(np.int32))


def cut_sample(texts: pa.Array) -> Windows:
    """``cut_windows`` for many texts: they are cut in runs, so that only the windows are held for all of them."""
    parts, before = [], 0
    for run in runs(pa.RecordBatch.from_arrays([texts], ["text"])):
        part = cut_windows(run.column("text"))
        parts.append(part._replace(text=part.text + np.int32(before)))
        before += len(run)
    distinct, first, code = np.unique(np.concatenate([p.word[:-1] for p in parts]), return_index=True, return_inverse=True)
    # character triples of each distinct word, from the run where it occurs first
    counts = np.concatenate([np.diff(p.firsts) for p in parts])
    begins = np.cumsum(counts) - counts
    firsts = np.concatenate([[0], np.cumsum(counts[first])])
    places = np.arange(firsts[-1]) + np.repeat(begins[first] - firsts[:-1], counts[first])
    triples = np.concatenate([p.triples[:-1] for p in parts])[places]
    ends = np.cumsum([len(p.word) - 1 for p in parts])
    codes = [np.append(code[end - len(p.word) + 1:end], len(distinct)).astype(np.int32) for p, end in zip(parts, ends)]
    return Windows(np.append(distinct, np.uint64(0)), np.append(triples, np.int32(0)), firsts,
                   np.concatenate([c[p.steps] for p, c in zip(parts, codes)], axis=1), np.concatenate([p.text for p in parts]))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """The network's parameters with its forward and backward passes over blocks of windows."""

    def __init__(self, known: np.ndarray, seed: int = 0):
        self.known = known  # ascending hashes of the words with vectors of their own
        rng = np.random.default_rng(seed)

        def matrix(*shape: int, scale: float) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        self.p = {
            "word": matrix(len(known) + 1, _DIM, scale=0.1), "triple": matrix(_TRIPLES, _DIM, scale=0.1),
            "input": matrix(2 * _DIM, 6 * _STATE, scale=0.3), "bias": np.zeros(6 * _STATE, np.float32),
            "state": matrix(2, _STATE, 3 * _STATE, scale=0.3), "attention": matrix(2 * _STATE, scale=0.3),
            "output": matrix(2 * _STATE, scale=0.3), "shift": np.zeros(1, np.float32)}

    def rows(self, word: np.ndarray) -> np.ndarray:
        """Rows of the word vectors; all words without one share the last row."""
        at = np.searchsorted(self.known, word)
        return np.where(np.append(self.known, np.uint64(0))[at] == word, at, len(self.known))

    def inputs(self, w: Windows) -> tuple[np.ndarray, np.ndarray]:
        """(vector of each distinct word, its share in the units' gates)."""
        counts = np.diff(w.firsts, append=len(w.triples))
        characters = np.add.reduceat(self.p["triple"][w.triples], w.firsts) / counts[:, None]
        vectors = np.concatenate([self.p["word"][self.rows(w.word)], characters], axis=1).astype(np.float32)
        vectors[-1] = 0  # the step without a word
        return vectors, vectors @ self.p["input"] + self.p["bias"]

    def forward(self, gates: np.ndarray, steps: np.ndarray, kept: list | None = None):
        """Logit of each window; ``kept`` collects what the backward pass needs."""
        p, n, s = self.p, steps.shape[1], _STATE
        state = np.zeros((2, n, s), np.float32)
        states = np.empty((WINDOW, 2, n, s), np.float32)
        ahead, behind = gates[:, :3 * s], gates[:, 3 * s:]
        x = np.empty((2, n, 3 * s), np.float32)
        for t in range(WINDOW):
            x[0], x[1] = ahead[steps[t]], behind[steps[WINDOW - 1 - t]]
            a = state @ p["state"]
            zr = _sigmoid(x[:, :, :2 * s] + a[:, :, :2 * s])
            new = np.tanh(x[:, :, 2 * s:] + zr[:, :, s:] * a[:, :, 2 * s:])
            if kept is not None:
                kept.append((state, zr, new, a[:, :, 2 * s:]))
            state = new + zr[:, :, :s] * (state - new)
            states[t] = state
        # both directions side by side at each word
        both = np.concatenate([states[:, 0], states[::-1, 1]], axis=2)
        weights = both @ p["attention"]
        weights[steps == len(gates) - 1] = -1e9
        weights = np.exp(weights - weights.max(axis=0))
        weights /= weights.sum(axis=0)
        pooled = (weights[:, :, None] * both).sum(axis=0)
        if kept is not None:
            kept.append((both, weights, pooled))
        return pooled @ p["output"] + p["shift"][0]

    def gradients(self, w: Windows, labels: np.ndarray, importance: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the weighted log-loss of a block of windows."""
        p, s, steps, kept = self.p, _STATE, w.steps, []
        vectors, gates = self.inputs(w)
        wrong = (_sigmoid(self.forward(gates, steps, kept)) - labels) * importance / importance.sum()
        both, weights, pooled = kept.pop()
        g = {"output": wrong @ pooled, "shift": wrong.sum(keepdims=True), "state": np.zeros_like(p["state"])}
        to_pooled = wrong[:, None] * p["output"]
        to_weights = (both * to_pooled).sum(axis=2)
        to_logits = weights * (to_weights - (weights * to_weights).sum(axis=0))
        g["attention"] = np.einsum("tn,tns->s", to_logits, both)
        to_both = weights[:, :, None] * to_pooled + to_logits[:, :, None] * p["attention"]
        to_state = np.zeros((2, steps.shape[1], s), np.float32)
        to_gates = np.empty((WINDOW, 2, steps.shape[1], 3 * s), np.float32)
        for t in range(WINDOW - 1, -1, -1):
            old, zr, new, candidate = kept[t]
            z, r = zr[:, :, :s], zr[:, :, s:]
            to_state = to_state + np.stack([to_both[t, :, :s], to_both[WINDOW - 1 - t, :, s:]])
            to_new = to_state * (1 - z) * (1 - new * new)
            to_z = to_state * (old - new) * z * (1 - z)
            to_r = to_new * candidate * r * (1 - r)
            to_gates[t] = np.concatenate([to_z, to_r, to_new], axis=2)
            back = np.concatenate([to_z, to_r, to_new * r], axis=2)
            g["state"] += old.transpose(0, 2, 1) @ back
            to_state = to_state * z + back @ p["state"].transpose(0, 2, 1)
        rows = np.concatenate([to_gates[:, 0], to_gates[::-1, 1]], axis=2).reshape(-1, 6 * s)
        order = np.argsort(steps.ravel(), kind="stable")
        used, first = np.unique(steps.ravel()[order], return_index=True)
        to_gate = np.add.reduceat(rows[order], first)
        g["bias"], g["input"] = to_gate.sum(axis=0), vectors[used].T @ to_gate
        to_vector = to_gate @ p["input"].T
        real = used < len(gates) - 1
        used, to_vector = used[real], to_vector[real]
        g["word"], g["triple"] = np.zeros_like(p["word"]), np.zeros_like(p["triple"])
        np.add.at(g["word"], self.rows(w.word)[used], to_vector[:, :_DIM])
        counts = np.diff(w.firsts, append=len(w.triples))[used]
        places = np.repeat(w.firsts[used] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        np.add.at(g["triple"], w.triples[places], np.repeat(to_vector[:, _DIM:] / counts[:, None], counts, axis=0))
        return g

    def logits(self, w: Windows) -> np.ndarray:
        gates = self.inputs(w)[1]
        blocks = [self.forward(gates, w.steps[:, k:k + _BLOCK]) for k in range(0, w.steps.shape[1], _BLOCK)]
        return np.concatenate(blocks) if blocks else np.zeros(0, np.float32)

    def most(self, w: Windows, texts: int) -> np.ndarray:
        """The largest logit of each text; minus infinity for a text without words."""
        out = np.full(texts, -np.inf)
        np.maximum.at(out, w.text, self.logits(w))
        return out


class ToxicityModel(NamedTuple):
    network: Network
    slope: float
    shift: float

    def scores(self, column: pa.Array) -> np.ndarray:
        most = self.network.most(cut_windows(column), len(column))
        return _sigmoid(np.clip(self.slope * most + self.shift, -60, 60)) * np.isfinite(most)


def frequent_words(w: Windows) -> np.ndarray:
    """Ascending hashes of the words that occur in enough texts."""
    code = w.steps.ravel().astype(np.int64)
    pairs = np.unique(code * (w.text.max() + 1) + np.tile(w.text, WINDOW))
    texts = np.bincount(pairs // (w.text.max() + 1), minlength=len(w.word))[:-1]
    ranked = np.argsort(-texts, kind="stable")[:KNOWN_WORDS]
    return np.sort(w.word[ranked[texts[ranked] >= max(3, KNOWN_FROM * (w.text.max() + 1))]])


def fit_network(w: Windows, labels: np.ndarray, passes: int = 10, rate: float = 0.01, decay: float = 1e-3, seed: int = 0) -> Network:
    """Trains on windows under their text's label first, and then on the most toxic window of each text.

    In the second part, texts labelled toxic of which no window looks so by then are left out, half of them at
    most: such labels are often mistaken, and learning them by heart would make clean texts look toxic.
    """
    network, rng = Network(frequent_words(w), seed), np.random.default_rng(seed)
    mean = {k: np.zeros_like(v) for k, v in network.p.items()}
    square = {k: np.zeros_like(v) for k, v in network.p.items()}
    share = labels.mean()
    importance = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share)).astype(np.float32)
    counts = np.bincount(w.text, minlength=len(labels))
    step = 0
    first = max(FIRST_PASSES, FIRST_STEPS * 32 // min(len(w.text), 4 * len(labels)))
    for turn in range(first + passes):
        if turn < first:
            # a few windows of each text, so that long ones don't outweigh the rest
            chosen = np.flatnonzero(rng.random(len(w.text)) < 4 / np.maximum(counts[w.text], 4))
        else:
            logits = network.logits(w)
            order = np.lexsort((logits, w.text))
            chosen = order[np.flatnonzero(np.diff(w.text[order], append=-1))]
            toxic = labels[w.text[chosen]] == 1
            chosen = chosen[~toxic | (logits[chosen] >= min(DOUBT, np.median(logits[chosen[toxic]])))]
        chosen = rng.permutation(chosen)
        size = 256 if len(chosen) > 8192 else 32
        for k in range(0, len(chosen), size):
            part, step = chosen[k:k + size], step + 1
            gradients = network.gradients(w.part(part), labels[w.text[part]], importance[w.text[part]])
            for name, g in gradients.items():
                g = g + decay * network.p[name]
                mean[name] += 0.1 * (g - mean[name])
                square[name] += 0.01 * (g * g - square[name])
                network.p[name] -= (rate * (mean[name] / (1 - 0.9 ** step)) / (np.sqrt(square[name] / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
    return network


def train_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", most: int = SAMPLE, id_col: str = "doc_id",
                   text_col: str = "text") -> ToxicityModel | None:
    """Fits on at most ``most`` labelled documents; raises ValueError unless both classes occur among them.

    Without any labelled text there is no model.
    """
    sample = labelled_sample(docs, labels, label, most, id_col, text_col).where(F.length("text") > 0)
    sample = sample.withColumn("text", F.left("text", F.lit(SAMPLE_CHARACTERS))).toArrow().combine_chunks()
    if not len(sample):
        return None
    sample = sample.sort_by([("text", "ascending"), ("label", "ascending")])  # Spark returns rows in any order
    given = sample.column("label").to_numpy().astype(np.float32)
    if len(set(given)) < 2:
        raise ValueError("labelled documents of both classes are needed")
    test = np.arange(len(given)) % 5 == 0
    if len(set(given[test])) < 2 or len(set(given[~test])) < 2:
        test[:] = True
    texts = sample.column("text").combine_chunks()
    fitted = np.flatnonzero(~test) if not test.all() else np.arange(len(given))
    network = fit_network(cut_sample(texts.take(pa.array(fitted))), given[fitted])
    tried = np.flatnonzero(test)
    logits = network.most(cut_sample(texts.take(pa.array(tried))), len(tried))
    worded = np.isfinite(logits)
    truth = given[tried][worded]
    balance = np.where(truth == 1, 0.5 / max(truth.mean(), 1e-6), 0.5 / max(1 - truth.mean(), 1e-6))
    return ToxicityModel(network, *fit_curve(logits[worded], truth, balance))


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) for every row of ``docs``: the higher, the likelier toxic.

    Texts that are null or without words score 0, and so does every text without a model; null ids and repeated rows
    are kept, and other columns are ignored.
    """
    if model is None:
        return docs.select(id_col, F.lit(0.0).alias("score"))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def scored(batches):
        for batch in batches:
            for run in runs(batch):
                yield pa.RecordBatch.from_arrays([run.column("id"), pa.array(model.scores(run.column("text")))], ["id", "score"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(scored, f"id {kind}, score double").withColumnRenamed("id", id_col)
