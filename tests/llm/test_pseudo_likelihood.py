"""Pseudo-likelihood: held-out order beats shuffled words, and probabilities sum to one."""

from __future__ import annotations

import pickle
import random

import numpy as np
import pytest

from ledgerlens.llm.pseudo_likelihood import fit, fit_vocabulary, log_chances, score, train, word_key


def sentence(rng):
    """Made-up grammar: an article, a noun of its gender, a verb and an adverb."""
    gender = rng.randrange(2)
    return [("le", "la")[gender], f"{rng.choice('bcdfgk')}{('on', 'ine')[gender]}", rng.choice(["voit", "prend"]), rng.choice(["bien", "vite"])]


@pytest.fixture(scope="module")
def texts(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(w for _ in range(40) for w in sentence(rng))) for i in range(800)]
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(4)


@pytest.fixture(scope="module")
def model(texts):
    return fit(texts)


def test_order_matters_on_held_out_texts(spark, model):
    rng, rows = random.Random(2), []
    for i in range(100):
        words = [w for _ in range(20) for w in sentence(rng)]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(rng.sample(words, len(words))))]
    found = {r.doc_id: r.per_word for r in score(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert sum(found[2 * i] > found[2 * i + 1] for i in range(100)) >= 98


def test_training_goes_on_after_the_first_round(spark, texts, model):
    rng = random.Random(3)
    held_out = spark.createDataFrame([(i, " ".join(w for _ in range(20) for w in sentence(rng))) for i in range(100)], "doc_id long, text string")
    whole, once = (score(held_out, m).agg({"log_likelihood": "sum"}).first()[0] for m in (model, fit(texts, rounds=1)))
    assert whole > once + 100


def test_weights_sent_to_a_worker_train_alike_and_as_fast(model):
    paths, rng = model.vocabulary.tree.paths(), np.random.default_rng(6)
    around, target = rng.integers(len(paths[0]), size=(1000, 4)), rng.integers(len(paths[0]), size=1000)
    here = train(model.weights.astype(np.float32), paths, around, target, 1.0)
    sent = train(pickle.loads(pickle.dumps(model.weights.astype(np.float32))), paths, around, target, 1.0)
    assert np.array_equal(here, sent)
    assert sent.dtype is np.dtype(np.float32)  # NumPy adds in place quickly only with its own type object


def test_chances_sum_to_one(model):
    words, tree = model.vocabulary, model.vocabulary.tree
    rows = words.words.collect()
    around = np.random.default_rng(0).integers(len(words.totals), size=(50, 4))
    leaves = np.arange(1 << tree.depth)[:, None] >> np.arange(tree.depth)
    reached = 1 + np.flatnonzero(((tree.paths()[1][1:] != 0) | (leaves & 1 == 0)).all(axis=1))
    assert {r.group for r in rows} <= set(reached.tolist())
    whole = sum(np.exp(log_chances(model.weights, tree, around, np.full(50, g))) for g in reached)
    assert np.allclose(whole, 1, atol=1e-4)
    for group in {r.group for r in rows}:
        assert sum(r.n for r in rows if r.group == group) + 1 == words.totals[group]


def test_every_word_is_counted_and_classes_follow_context(spark):
    rng = random.Random(4)
    texts = [" ".join(f"{a} {b}{rng.randrange(70_000)} {c}" for _ in range(100) for a, b, c in [rng.choice([("the", "n", "is"), ("we", "v", "it")])])
             for _ in range(2000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    words = fit_vocabulary(docs.select(docs.text.cast("binary").alias("text")))
    distinct = {w for t in texts for w in t.split()}
    found = {r.key: r.group for r in words.words.collect()}
    assert len(distinct) > 100_000 and found.keys() == {word_key(w.encode()) for w in distinct}
    assert len(words.totals) > 129
    nouns, verbs = ({found[word_key(w.encode())] for w in distinct if w[0] == kind and w[1:].isdigit()} for kind in "nv")
    assert not nouns & verbs


def test_odd_rows(spark, model):
    rows = [(1, None, "x"), (2, " ", "x"), (3, "le bon", "x"), (3, "le bon", "x"), (None, "unseen " * 3000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, words string")
    found = score(docs, model).collect()
    assert sorted((r.doc_id or 0, r.words) for r in found) == [(0, 3000), (1, 0), (2, 0), (3, 2), (3, 2)]
    assert {r.per_word for r in found if r.words == 0} == {None}
    assert score(docs.limit(0), fit(docs.limit(0))).count() == 0
