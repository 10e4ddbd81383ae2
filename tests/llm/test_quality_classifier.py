"""The quality classifier on made-up texts: held-out accuracy, plain dot products and odd rows."""

from __future__ import annotations

import math
import random
import zlib

import numpy as np

from ledgerflow.llm import quality_classifier as classifier

DOCS = "doc_id long, text string, score string, label int"


def made_up(n):
    """Half prose, half words with marks stuck to them."""
    rng, rows = random.Random(3), []
    for i in range(n):
        words = ["".join(rng.choices("abcdeéfgh", k=rng.randint(2, 7))) for _ in range(rng.randint(5, 80))]
        if i % 2 == 0:
            words = [w + rng.choice(["%%", "$$$", ""]) for w in words] + ["%%"]
        rows.append((i, " ".join(words) + ".", "x", 0))
    return rows


def test_held_out_documents_are_told_apart(spark):
    rows = made_up(600) + [(1000, None, None, None), (1001, "", None, None), (None, "abc", None, None), (7, "abc", "", 1)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = [(i, i % 2, 0) for i in range(600) if i % 50] + [(50, 0, 0), (50, 1, 0), (None, 1, 0), (100, None, 0)]
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = classifier.score_documents(docs, labels).collect()
    assert len(got) == len(rows)
    tested = [r for r in got if r.held_out and r.doc_id is not None and r.doc_id < 600]
    assert len(tested) > 90 and all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in tested)
    good = [r.score for r in tested if r.doc_id % 2]
    bad = [r.score for r in tested if r.doc_id % 2 == 0]
    assert min(good) > max(bad) and min(good) > 0.5 > max(bad)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got)
    assert len({r.score for r in got if r.doc_id in (1000, 1001)}) == 1
    assert classifier.score_documents(docs.limit(0), labels).count() == 0
    assert {r.score for r in classifier.score_documents(docs, labels.limit(0)).collect()} == {0.5}


def test_scores_are_dot_products_of_the_features(spark):
    rng = np.random.default_rng(4)
    weights = rng.normal(size=classifier.FEATURES + 1)
    texts = ["One one two, three!", "x " * 5000, "$$$", "é" * 100]
    docs = spark.createDataFrame([(i, t, "", 0) for i, t in enumerate(texts)], DOCS)
    for r in classifier.quality_scores(docs, weights).collect():
        used, shares = classifier.text_features(r.text)
        plain = 1 / (1 + math.exp(-(weights[used] @ shares + weights[-1])))
        assert math.isclose(r.score, plain, rel_tol=1e-9)


def test_parts_of_a_long_text_give_the_features_of_the_whole():
    text = " ".join(random.Random(5).choices(["a", "bb", "ccc,", "a"], k=5000))
    whole = np.concatenate(list(classifier.hashed_ngrams(text)))
    parts = list(classifier.hashed_ngrams(text, 50))
    assert len(parts) > 100 and sorted(np.concatenate(parts)) == sorted(whole)


def test_updates_follow_the_regularised_leader():
    """After every text the weights minimise the sum of linear losses, proximal terms and penalties, found here by a grid."""
    model = classifier.FollowTheLeader(rate=0.7, absolute=0.05, squared=0.1)
    rng, used, slopes, terms, before = np.random.default_rng(6), np.array([3]), [], [], 0.0
    for _ in range(30):
        value, label = rng.uniform(0.5, 2), int(rng.random() < 0.7)
        weight, constant = model.weights(np.array([3]))[0], model.weights(np.array([classifier.FEATURES]))[0]
        slope = (1 / (1 + math.exp(-(weight * value + constant))) - label) * value
        after = math.sqrt(before**2 + slope**2)
        slopes.append(slope)
        terms.append(((after - before) / 0.7, weight))
        before = after
        model.learn(used, np.array([value]), label)
        grid = np.linspace(-5, 5, 20_001)
        loss = grid * sum(slopes) + sum(s / 2 * (grid - w) ** 2 for s, w in terms)
        loss += 0.05 * np.abs(grid) + (0.1 + 1 / 0.7) / 2 * grid**2
        assert abs(grid[loss.argmin()] - model.weights(used)[0]) < 1e-3
