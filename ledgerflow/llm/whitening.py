"""Whitening of embeddings: uncorrelated components of variance one, by shifted Cholesky QR.

The centred vectors form a tall matrix that stays spread over the cluster. Each pass multiplies its rows by the inverse
of the triangular factors found so far and adds up their Gram matrix, whose Cholesky factor is the next one. The first
factor is shifted, so that it exists however close to dependent the columns are. After a few passes the rows are
orthonormal, and the small product of the factors has the singular values and directions of the whole matrix.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import checkpointed

ROUND_OFF = np.finfo(np.float64).eps


class Fit(NamedTuple):
    """``n`` distinct vectors with column sums ``sums``; ``directions`` holds a component per row, ``variances`` theirs."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float


def whole_vectors(embeddings: DataFrame, grid: int = 256) -> DataFrame:
    """``vec_id`` and ``x``, the components in steps of 1 / ``grid`` rounded down, of all vectors without gaps.

    Null and empty vectors, vectors with null or non-finite components and those of another length than most are left out.
    """
    odd = lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))
    rows = embeddings.select("vec_id", F.col("embedding").alias("v")).filter("size(v) > 0").filter(~F.exists("v", odd))
    lengths = rows.groupBy(F.size("v").alias("length")).agg(F.count("*").alias("n"))
    common = lengths.orderBy(F.desc("n"), "length").first()
    rows = rows.filter(F.size("v") == (common["length"] if common else 0))
    return rows.select("vec_id", F.transform("v", lambda c: F.floor(c.cast("double") * grid)).alias("x"))


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.int64)


def gram_matrix(vectors: DataFrame, width: int, rows_of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of outer products of ``rows_of(x)``, ``width`` wide, over all ``vectors``; only sums reach the driver."""
    first, second = np.triu_indices(width)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = rows_of(_matrix(batch["x"]))
            total += rows.T @ rows
        yield pd.DataFrame({"i": first, "j": second, "value": total[first, second]})

    sums = vectors.select("x").mapInPandas(partial, "i int, j int, value double")
    out = np.zeros((width, width))
    for row in sums.groupBy("i", "j").agg(F.sum("value").alias("value")).collect():
        out[row["i"], row["j"]] = out[row["j"], row["i"]] = row["value"]
    return out


def fit_components(vectors: DataFrame, k: int, max_passes: int = 6) -> Fit | None:
    """The ``k`` directions of largest variance among the distinct ``x`` of ``vectors``; None without any variance."""
    fitted = checkpointed(vectors.select("x").distinct())
    totals = fitted.select(F.posexplode("x").alias("i", "value")).groupBy("i")
    totals = totals.agg(F.sum("value").alias("sum"), F.count("*").alias("n")).orderBy("i").collect()
    if not totals:
        return None
    n, sums, width = totals[0]["n"], np.array([row["sum"] for row in totals], dtype=np.int64), len(totals)

    centred = lambda x: (x * n - sums) / n
    factors: list[np.ndarray] = []

    def orthogonal_rows(x: np.ndarray) -> np.ndarray:
        rows = centred(x).T
        for factor in factors:
            rows = np.linalg.solve(factor.T, rows)
        return rows.T

    gram = gram_matrix(fitted, width, orthogonal_rows)
    total = float(np.trace(gram))
    if total == 0:
        return None
    for _ in range(max_passes):
        shift = 11 * ROUND_OFF * (n * width + width * (width + 1)) * np.linalg.norm(gram, 2)
        if not factors:
            factors.append(np.linalg.cholesky(gram + shift * np.eye(width)).T)
        elif np.abs(gram - np.eye(width)).max() > width * 10 * ROUND_OFF:
            try:
                factors.append(np.linalg.cholesky(gram).T)
            except np.linalg.LinAlgError:  # dependent columns: their rows fade out, and the last factor takes account of it
                factors.append(np.linalg.cholesky(gram + shift * np.eye(width)).T)
        else:
            break
        gram = gram_matrix(fitted, width, orthogonal_rows)
    # The last Gram matrix is the identity, but for directions without variance; its root is the last factor.
    values, vectors_of = np.linalg.eigh(gram)
    product = np.sqrt(np.maximum(values, 0))[:, None] * vectors_of.T
    for factor in reversed(factors):
        product = product @ factor
    _, singular, directions = np.linalg.svd(product)
    variances = singular**2 / n
    kept = np.flatnonzero(variances[:k] > variances[0] * width * 1e-12)
    return Fit(n, sums, directions[kept], variances[kept], total / n)


def whitened(vectors: DataFrame, fit: Fit) -> DataFrame:
    """A row per vector and component: ``vec_id``, ``component`` from 1, ``deviation``, ``whitened``.

    ``deviation`` is the exact squared distance from the mean, times n squared; null if it does not fit a long.
    """
    scaled, k = (fit.directions / np.sqrt(fit.variances)[:, None]).T, len(fit.variances)

    @F.pandas_udf("deviation long, whitened array<double>")
    def project(x: pd.Series) -> pd.DataFrame:
        distance = _matrix(x) * fit.n - fit.sums
        if float(np.abs(distance).max()) ** 2 * distance.shape[1] < 2**63:
            deviation = pd.Series((distance**2).sum(axis=1), dtype="Int64")
        else:
            exact = (distance.astype(object) ** 2).sum(axis=1)
            deviation = pd.Series([d if d < 2**63 else None for d in exact], dtype="Int64")
        return pd.DataFrame({"deviation": deviation, "whitened": list(distance / fit.n @ scaled)})

    rows = vectors.select("vec_id", project("x").alias("p")).select("vec_id", "p.deviation", F.posexplode("p.whitened"))
    return rows.select("vec_id", (F.col("pos") + 1).alias("component"), "deviation", F.col("col").alias("whitened"))


def whiten(embeddings: DataFrame, components: int = 4, grid: int = 256) -> DataFrame:
    """Project every vector of ``embeddings`` (vec_id, embedding) on the ``components`` directions of largest variance.

    Components are those of the distinct vectors, so copies do not weigh more, and are scaled to variance one. Returns
    vec_id, component, n (distinct vectors), deviation, whitened, explained (the component's share of all variance) and
    identity_error (the largest departure of the whitened covariance from the identity, measured over the distinct vectors).

    Vectors that are null, empty, of another length than most, or with null or non-finite components have no rows; repeated
    rows give repeated results. There are fewer components if the vectors vary in fewer directions, and no rows if they do
    not vary at all or the table is empty. Other columns are ignored.
    """
    vectors = checkpointed(whole_vectors(embeddings, grid))
    fit = fit_components(vectors, components)
    if fit is None:
        schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        return embeddings.sparkSession.createDataFrame([], schema)
    scaled = (fit.directions / np.sqrt(fit.variances)[:, None]).T
    covariance = gram_matrix(vectors.select("x").distinct(), len(fit.variances), lambda x: (x * fit.n - fit.sums) / fit.n @ scaled)
    error = float(np.abs(covariance / fit.n - np.eye(len(fit.variances))).max())
    explained = F.element_at(F.array(*[F.lit(float(v / fit.total_variance)) for v in fit.variances]), F.col("component"))
    rows = whitened(vectors, fit).withColumns({"n": F.lit(fit.n).cast("long"), "explained": explained, "identity_error": F.lit(error)})
    return rows.select("vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error")
