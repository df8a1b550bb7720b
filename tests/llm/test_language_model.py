"""Gradients, probabilities and held-out likelihood of the recurrent model."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np

from tablesmith.llm import recurrent_model as model
from tablesmith.llm.language_model import document_likelihoods, score_documents

SHAPE = model.Shape(np.array([0, 2, 5, 9]), 3)


def weights(seed=0):
    rng = np.random.default_rng(seed)
    return {k: v.astype(np.float64) for k, v in model.new_weights(SHAPE, rng.random(12) * 9).items()}, rng


def test_gradient():
    w, rng = weights()
    inputs, targets, h = rng.integers(0, 13, (5, 3)), rng.integers(0, 12, (5, 3)), rng.normal(size=(3, model.HIDDEN))
    slopes, _, _ = model.window_gradient(w, SHAPE, inputs, targets, h)
    for name, values in w.items():
        at = (inputs[2, 1], 3) if name == "input" else tuple(s // 2 for s in values.shape)
        around = []
        for change in (1e-5, -2e-5):
            values[at] += change
            around.append(model.window_gradient(w, SHAPE, inputs, targets, h)[2])
        values[at] += 1e-5
        assert math.isclose((around[0] - around[1]) / 2e-5, slopes[name][at], rel_tol=1e-4, abs_tol=1e-7)


def test_probabilities_sum_to_one_and_state_is_carried():
    w, rng = weights(1)
    h = rng.normal(size=(1, model.HIDDEN))
    each = [model.log_likelihood(w, SHAPE, h, np.array([s]))[0][0] for s in range(12)]
    assert math.isclose(sum(np.exp(each)), 1, rel_tol=1e-6)
    lengths = np.array([3, 50, 1, 50, 17])
    symbols = rng.integers(0, 12, lengths.sum())
    together, ends = model.score(w, SHAPE, symbols, lengths), np.cumsum(lengths)
    for k, (a, b) in enumerate(zip(ends - lengths, ends)):
        state, last, total = np.zeros((1, model.HIDDEN)), SHAPE.start, 0.0
        for s in symbols[a:b]:
            state = model.read_symbol(w, w["input"][[last]], state)[0]
            total, last = total + model.log_likelihood(w, SHAPE, state, np.array([s]))[0][0], s
        assert math.isclose(total, together[k], rel_tol=1e-4)


def check(rows, texts):
    """Compare all columns but the model's score with a plain count."""
    words = lambda t: [*(t or "").encode().lower().split(), None]
    held = lambda i: zlib.crc32(b"" if i is None else str(i).encode()) % 5 == 1
    counts = Counter(w for i, t in texts if not held(i) for w in words(t))
    total = sum(counts.values())
    expected = []
    for i, t in texts:
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words(t))
        expected.append((-1 if i is None else i, held(i), len(words(t)), sum(counts[w] > 0 for w in words(t)), total, round(base, 4)))
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in rows) == sorted(expected)
    assert all(r.score < 0 for r in rows)


def test_odd_rows(spark):
    texts = [(1, "A b\xa0c É é"), (2, None), (3, ""), (None, "a"), (3, "a a"), (3, "a a"), (4, "w " * 30_000), (5, "new words"), (10, "x"), (11, "y z")]
    docs = spark.createDataFrame([(*t, "x") for t in texts], "doc_id long, text string, row string")
    check(score_documents(docs).collect(), texts)
    assert score_documents(docs.limit(0)).count() == 0


def test_model_beats_word_counts_on_held_out_documents(spark, sf001, monkeypatch):
    monkeypatch.setattr("tablesmith.llm.language_model.HEAD_WORDS", 20_000)
    rows = document_likelihoods(spark, sf001).collect()
    check(rows, [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()])
    held = [r for r in rows if r.held_out]
    gain = sum(r.score - r.base_score for r in held) / sum(r.n_tokens for r in held)
    assert gain > 0.05, gain


def test_model_does_not_depend_on_partitions(spark, sf0001, monkeypatch):
    monkeypatch.setattr("tablesmith.llm.language_model.SHARD_WORDS", 2_000)
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    few, many = ({r.doc_id: r for r in score_documents(docs.repartition(n)).collect()} for n in (1, 13))
    assert few.keys() == many.keys()
    assert all(math.isclose(few[i].score, many[i].score, rel_tol=1e-4) for i in few)
    assert any(abs(r.score - r.base_score) > 0.01 * abs(r.score) for r in few.values())
