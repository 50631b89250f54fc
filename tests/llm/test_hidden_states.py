"""The hidden Markov language model against sums over all paths and on held-out
texts. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from logkiln.llm.hidden_states import STRETCH, States, expected_counts, language_scores, log_likelihoods


def small_model(rng, states=3, symbols=5):
    return States.of(rng.random(states) * 9, rng.random((states, states)) * 9, rng.random((symbols, states)) * 9)


def paths(model, text):
    """(path, probability of path and text) of every sequence of states."""
    for path in product(range(len(model.first)), repeat=len(text)):
        p = model.first[path[0]] * model.emits[text[0], path[0]]
        for t in range(1, len(text)):
            p *= model.moves[path[t - 1], path[t]] * model.emits[text[t], path[t]]
        yield path, p


def test_likelihood_and_expected_counts_equal_sums_over_all_paths():
    rng = np.random.default_rng(4)
    model, texts = small_model(rng), [[1], [0, 4, 4, 2], [3, 3, 0], [2, 1, 0, 0, 4, 1]]
    symbols, sizes = np.concatenate(texts), np.array([len(t) for t in texts])
    assert np.allclose(log_likelihoods(model, symbols, sizes), [math.log10(sum(p for _, p in paths(model, t))) for t in texts])
    first, moves, emits = np.zeros(3), np.zeros((3, 3)), np.zeros((5, 3))
    for text in texts:
        whole = sum(p for _, p in paths(model, text))
        for path, p in paths(model, text):
            first[path[0]] += p / whole
            for t, state in enumerate(path):
                emits[text[t], state] += p / whole
                if t:
                    moves[path[t - 1], state] += p / whole
    a, b, distinct, e = expected_counts(model, symbols, sizes)
    assert distinct.tolist() == [0, 1, 2, 3, 4]
    assert np.allclose(a, first, atol=1e-5) and np.allclose(b, moves, atol=1e-5) and np.allclose(e, emits, atol=1e-5)


def test_every_token_of_a_long_text_is_expected_once():
    rng = np.random.default_rng(5)
    symbols = rng.integers(0, 5, 3 * STRETCH + 7)
    first, _, distinct, emits = expected_counts(small_model(rng), symbols, np.array([len(symbols) - 2, 2]))
    assert np.allclose(emits.sum(1), np.bincount(symbols)[distinct], rtol=1e-4) and abs(first.sum() - 2) < 1e-4


@pytest.fixture(scope="module")
def texts():
    """Texts in two made-up languages, odd texts and repeats."""
    rng = random.Random(1)
    languages = [["Ba" + x for x in "abcdefghij"], ["zu" + x for x in "klmnopqrst"]]
    made = [" ".join(rng.choices(languages[i % 2], k=rng.randint(5, 60))) for i in range(300)]
    return [None, "", " \t\n", "one", "é É 日本語 non breaking", "word " * 5000, *made, made[0], made[0]]


def test_counts_and_base_scores_equal_a_plain_version(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("block", F.lit("clash")).repartition(3)
    rows = language_scores(docs, "doc_id % 5 != 1").orderBy("doc_id").collect()
    words = [[*"".join(c.lower() if c < "\x7f" else c for c in t or "").encode().split(), b" "] for t in texts]
    counts = Counter(w for i, ws in enumerate(words) if i % 5 != 1 for w in ws)
    n, v = sum(counts.values()), len(counts)
    assert [(r.doc_id, r.n_tokens, r.n_known, r.train_tokens) for r in rows] == [
        (i, len(ws), sum(w in counts for w in ws), n) for i, ws in enumerate(words)]
    base = [sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in ws) for ws in words]
    assert np.allclose([r.base_score for r in rows], base)
    held_out = [r for r in rows if r.doc_id % 5 == 1 and r.doc_id > 5]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out) + 0.2 * sum(r.n_tokens for r in held_out)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    assert all(r.n_known == 0 and r.base_score == 0 and np.isfinite(r.score) for r in language_scores(docs, "false").collect())
    assert language_scores(docs.limit(0)).count() == 0
