"""Whitening against a plain eigenvalue decomposition of small made-up vectors."""

from __future__ import annotations

import math

import numpy as np

from ledgerflow.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component string"


def plain_whitening(vectors, k):
    """The same in one piece of memory."""
    x = np.floor(256 * np.asarray(vectors, dtype=np.float32).astype(np.float64)).astype(np.int64)
    fitted = np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    centred = fitted - sums / n
    variances, directions = np.linalg.eigh(centred.T @ centred / n)
    variances, directions = variances[::-1], directions[:, ::-1]
    deviation = [sum((n * int(c) - int(s)) ** 2 for c, s in zip(row, sums)) for row in x]
    projected = (x - sums / n) @ directions[:, :k] / np.sqrt(variances[:k])
    return n, deviation, projected, variances[:k] / variances.sum()


def compare(spark, vectors, k=4, expected=None):
    rows = [(i, [float(c) for c in v], "x") for i, v in enumerate(vectors)]
    got = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(3), k).collect()
    kept = expected or k
    n, deviation, projected, explained = plain_whitening(vectors, kept)
    assert len(got) == len(vectors) * kept and len({r.identity_error for r in got}) == 1
    signs = {r.component: np.sign(r.whitened * projected[r.vec_id, r.component - 1]) for r in got if abs(r.whitened) > 0.1}
    for r in got:
        assert (r.n, r.deviation) == (n, deviation[r.vec_id]) and r.identity_error < 1e-9
        assert math.isclose(r.whitened * signs[r.component], projected[r.vec_id, r.component - 1], abs_tol=1e-6)
        assert math.isclose(r.explained, explained[r.component - 1], rel_tol=1e-9)


def test_components_equal_a_plain_decomposition(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(400, 12)) * np.geomspace(3, 0.05, 12) + 5
    compare(spark, np.concatenate([vectors, np.repeat(vectors[:1], 300, axis=0)]))


def test_directions_without_variance_are_left_out(spark):
    rng = np.random.default_rng(2)
    two = rng.integers(-50, 50, size=(200, 2)) / 4
    vectors = np.stack([two[:, 0], two[:, 1], two[:, 0] + two[:, 1], np.full(200, 1.5), two[:, 0]], axis=1)
    compare(spark, vectors, k=4, expected=2)


def test_odd_vectors_have_no_rows(spark):
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [1.0, None], [nan, 1.0], [1.0, inf], [1.0, 2.0, 3.0]]
    good = [[0.0, 0.0], [1.0, 0.5], [1.0, 0.5], [-3.0, 0.25]]
    rows = [(i, v, None) for i, v in enumerate(odd)] + [(None, good[0], None)] + [(i, v, None) for i, v in enumerate(good, 100)]
    got = whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.vec_id for r in got} == {None, 100, 101, 102, 103} and {r.n for r in got} == {3}
    assert len(got) == 10
    table = spark.createDataFrame(rows, SCHEMA)
    assert whitening.whiten(table.limit(0)).count() == 0
    assert whitening.whiten(table.filter("vec_id in (101, 102)")).count() == 0


def test_deviations_beyond_a_long_are_null(spark):
    far = [[0.0, 0.0], [2.0**23, 1.0], [-(2.0**23), 3.0], [1.0, 0.0]]
    got = {r.vec_id: r.deviation for r in whitening.whiten(spark.createDataFrame([(i, v, "") for i, v in enumerate(far)], SCHEMA)).collect()}
    _, expected, _, _ = plain_whitening(far, 2)
    assert got == {i: d if d < 2**63 else None for i, d in enumerate(expected)}
    assert None in got.values() and got[0] is not None
