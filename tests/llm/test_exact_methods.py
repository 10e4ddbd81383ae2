"""Decoding of page blocks and the law of the shards, against plain enumerations."""

from __future__ import annotations

import itertools
import math

import numpy as np

from ledgerflow.llm import main_text, sharding


def test_most_likely_labels_equal_the_best_of_all_labellings():
    rng = np.random.default_rng(3)
    for n in range(1, 9):
        scores, transitions = rng.normal(size=n), rng.normal(size=(2, 2))

        def total(labels):
            return sum(s for s, y in zip(scores, labels) if y) + sum(transitions[a, b] for a, b in zip(labels, labels[1:]))

        best = max(itertools.product((0, 1), repeat=n), key=total)
        assert tuple(main_text.most_likely_labels(scores, transitions)) == best


def test_rows_sent_to_a_shard_follow_the_hypergeometric_law():
    wanted, others, drawn, n = 6, 9, 5, 20_000
    rng = np.random.default_rng(7)
    seen = np.bincount([sharding.hypergeometric(rng, wanted, others, drawn) for _ in range(n)], minlength=drawn + 1)
    for k in range(drawn + 1):
        p = math.comb(wanted, k) * math.comb(others, drawn - k) / math.comb(wanted + others, drawn)
        assert abs(seen[k] - n * p) < 5 * math.sqrt(n * p * (1 - p))
