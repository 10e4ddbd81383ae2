"""Approximate nearest neighbours by a hierarchical k-means tree with best-bin-first search.

The tree is fitted on a bounded sample; every vector is then filed in its leaf. A query walks the tree through a
priority queue, always into the branch whose centre gives it the largest inner product, and so meets the leaves in
order of promise. How many leaves it visits is widened until queries with known answers reach the wanted recall.

Equal vectors are filed once, with the smallest ids that carry them. However often a vector is repeated, it costs one
comparison and cannot swell its leaf.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import checkpointed


class Tree(NamedTuple):
    """``centres[n]`` holds the centres of node n's branches and ``branches[n]`` where each leads: a node, or ~leaf."""

    centres: list[np.ndarray]
    branches: list[list[int]]
    n_leaves: int


def _k_means(points: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 10) -> np.ndarray:
    """The cluster of each point."""
    centres = points[rng.choice(len(points), k, replace=False)]
    for _ in range(rounds):
        nearest = (points @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        sizes = np.bincount(nearest, minlength=k)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return nearest


def grow_tree(sample: np.ndarray, leaf_points: int, branching: int = 16, seed: int = 3) -> Tree:
    """Split the sample by k-means, again and again, until no part has more than ``leaf_points`` points."""
    rng, tree, n_leaves = np.random.default_rng(seed), Tree([], [], 0), 0
    tree.centres.append(sample[:0])
    tree.branches.append([])
    waiting = [(0, np.arange(len(sample)))]
    while waiting:
        node, inside = waiting.pop()
        parts = _k_means(sample[inside], min(branching, math.ceil(len(inside) / leaf_points), len(inside)), rng)
        centres = []
        for part in np.unique(parts):
            members = inside[parts == part]
            centres.append(sample[members].mean(axis=0))
            if len(members) <= leaf_points or len(members) == len(inside):
                tree.branches[node].append(~n_leaves)
                n_leaves += 1
            else:
                tree.branches[node].append(len(tree.centres))
                waiting.append((len(tree.centres), members))
                tree.centres.append(sample[:0])
                tree.branches.append([])
        tree.centres[node] = np.array(centres)
    return tree._replace(n_leaves=n_leaves)


def file_vectors(tree: Tree, vectors: np.ndarray) -> np.ndarray:
    """The leaf of every vector: the nearest centre, level by level."""
    leaves, waiting = np.zeros(len(vectors), dtype=np.int32), [(0, np.arange(len(vectors)))]
    while waiting:
        node, inside = waiting.pop()
        centres = tree.centres[node]
        nearest = (vectors[inside] @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)
        for branch, to in enumerate(tree.branches[node]):
            members = inside[nearest == branch]
            if to < 0:
                leaves[members] = ~to
            elif len(members):
                waiting.append((to, members))
    return leaves


def leaves_by_promise(tree: Tree, query: np.ndarray, visits: int) -> list[int]:
    """The first ``visits`` leaves that a best-bin-first walk meets."""
    queue, found = [(0.0, 0)], []
    while queue and len(found) < visits:
        _, node = heapq.heappop(queue)
        if node < 0:
            found.append(~node)
            continue
        for score, to in zip((-(tree.centres[node] @ query)).tolist(), tree.branches[node]):
            heapq.heappush(queue, (score, to))
    return found


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """For each row, the columns of its ``k`` largest scores, in no order; among equal scores the first columns win."""
    if scores.shape[1] <= k:
        return np.tile(np.arange(scores.shape[1]), (len(scores), 1))
    best = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    last = np.take_along_axis(scores, best, axis=1).min(axis=1)
    for i in np.flatnonzero((scores >= last[:, None]).sum(axis=1) > k):
        above = np.flatnonzero(scores[i] > last[i])
        best[i] = np.concatenate([above, np.flatnonzero(scores[i] == last[i])[: k - len(above)]])
    return best


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """Rows whose vector is finite, not zero, and of the most common length, as ``vec_id`` and ``vector``."""
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    rows = embeddings.select("vec_id", F.col("embedding").alias("vector")).filter("vec_id is not null and size(vector) > 0")
    rows = rows.filter(~F.exists("vector", odd) & F.exists("vector", lambda x: x != 0))
    lengths = rows.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("n"))
    common = lengths.orderBy(F.desc("n"), "length").first()
    return rows.filter(F.size("vector") == (common["length"] if common else 0))


def drawn_rows(rows: DataFrame, key: str, n: int, wanted: int) -> pd.DataFrame:
    """About ``wanted`` of the ``n`` rows, or all if they are fewer, by a hash of ``key``; only these reach the driver."""
    share = F.pmod(F.xxhash64(key, F.lit(1)), F.lit(1 << 40)) < int(wanted / n * (1 << 40))
    return (rows if n <= wanted else rows.filter(share)).select(key, "vector").toPandas().sort_values(key, ignore_index=True)


def nearest_vectors(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.95,
    leaf_rows: int = 256,
    sample_rows: int = 50_000,
    calibration_queries: int = 200,
    block_rows: int = 4096,
) -> DataFrame:
    """Find, for each row of ``queries``, the ``k`` rows of ``embeddings`` with the largest inner product.

    Both hold ``vec_id`` and ``embedding``; a query never finds its own vec_id. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, the inner product in double precision; ties go to the smaller vec_id. Vectors that are null,
    zero, of another length than most, or with null or non-finite components take no part. Rows repeated with one vec_id
    count once. With fewer than ``k`` other vectors, all are returned that the visited leaves hold.

    The tree is fitted on about ``sample_rows`` vectors at most. Its leaves hold about ``leaf_rows`` vectors each, or more where
    the sample is too small for that many leaves. Neighbouring leaves are compared together, about ``block_rows`` vectors
    at a time, so a query gets one short list for all of them. The number of leaves visited is the smallest at which at most
    ``calibration_queries`` of the queries find ``recall`` of their true neighbours.
    """
    ids = usable_vectors(embeddings).distinct()
    few = Window.partitionBy("vector").orderBy("vec_id")
    ids = ids.withColumn("nth", F.row_number().over(few)).filter(F.col("nth") <= k + 1)
    vectors = ids.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    vectors = checkpointed(vectors.withColumn("row", F.get("ids", F.lit(0))))
    asked = usable_vectors(queries).distinct()
    asked = checkpointed(asked.join(asked.groupBy("vector").agg(F.min("vec_id").alias("query")), "vector"))
    sources = asked.filter("vec_id = query").select("query", "vector")

    n = vectors.count()
    schema = "query_id long, rank int, vec_id long, score double"
    if not n or not asked.head(1):
        return embeddings.sparkSession.createDataFrame([], schema)
    sample = drawn_rows(vectors, "row", n, sample_rows)["vector"]
    tree = grow_tree(_matrix(sample), max(8, round(leaf_rows * len(sample) / n)))

    @F.pandas_udf("int")
    def leaf_of(vector: pd.Series) -> pd.Series:
        return pd.Series(file_vectors(tree, _matrix(vector)))

    filed = checkpointed(vectors.withColumn("leaf", leaf_of("vector")))
    tests = drawn_rows(sources, "query", sources.count(), calibration_queries)
    visits = _visits_needed(filed, tree, tests, k, recall)
    shelf_leaves = max(1, round(block_rows * tree.n_leaves / n))

    @F.pandas_udf("array<int>")
    def to_visit(vector: pd.Series) -> pd.Series:
        return pd.Series([np.unique(np.array(leaves_by_promise(tree, q, visits)) // shelf_leaves) for q in _matrix(vector)])

    def compare(rows: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if not len(rows) or not len(asking):
            return pd.DataFrame({"query": [], "ids": [], "score": []})
        rows = rows.iloc[np.argsort(rows["ids"].str[0].to_numpy())]
        vectors, ids, out = _matrix(rows["vector"]).T, rows["ids"].to_numpy(), []
        for start in range(0, len(asking), 500):
            part = asking.iloc[start : start + 500]
            scores = _matrix(part["vector"]) @ vectors
            best = _best(scores, k + 1)
            found = {"ids": ids[best.ravel()], "score": np.take_along_axis(scores, best, axis=1).ravel()}
            out.append(pd.DataFrame({"query": np.repeat(part["query"].to_numpy(), best.shape[1]), **found}))
        return pd.concat(out)

    # Shelves hold neighbouring leaves. Both sides of a shelf are dealt into parts, and every part meets every other.
    shelved = filed.withColumn("shelf", F.floor(F.col("leaf") / shelf_leaves).cast("int"))
    asking = checkpointed(sources.withColumn("shelf", F.explode(to_visit("vector"))))
    parts = lambda rows, name: rows.groupBy("shelf").agg(F.ceil(F.count("*") / (2 * block_rows)).cast("int").alias(name))
    sizes = checkpointed(parts(shelved, "row_parts").join(parts(asking, "query_parts"), "shelf"))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    own = lambda column, n: F.pmod(F.xxhash64(column), F.col(n)).cast("int")
    rows = shelved.join(sizes, "shelf").withColumn("a", own("row", "row_parts")).withColumn("b", every("query_parts"))
    asking = asking.join(sizes, "shelf").withColumn("b", own("query", "query_parts")).withColumn("a", every("row_parts"))
    rows, asking = rows.select("shelf", "a", "b", "vector", "ids"), asking.select("shelf", "a", "b", "vector", "query")
    found = rows.groupBy("shelf", "a", "b").cogroup(asking.groupBy("shelf", "a", "b"))
    found = found.applyInPandas(compare, "query long, ids array<long>, score double")

    order = [F.desc("score"), "vec_id"]
    found = found.select("query", "score", F.explode("ids").alias("vec_id"))
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order)))
    found = checkpointed(found.filter(F.col("rank") <= k + 1).drop("rank"))
    found = asked.select(F.col("vec_id").alias("query_id"), "query").join(found, "query").filter("query_id != vec_id")
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order)))
    return found.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _visits_needed(filed: DataFrame, tree: Tree, tests: pd.DataFrame, k: int, recall: float) -> int:
    """The leaves to visit for the wanted recall, from the true neighbours of the test queries among all vectors."""
    questions, own = _matrix(tests["vector"]), tests["query"].to_numpy()

    def true_neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.sort_values("row")
            scores = questions @ _matrix(batch["vector"]).T
            scores[own[:, None] == batch["row"].to_numpy()[None, :]] = -np.inf
            best = _best(scores, k)
            yield pd.DataFrame(
                {
                    "test": np.repeat(np.arange(len(own)), best.shape[1]),
                    "row": batch["row"].to_numpy()[best.ravel()],
                    "leaf": batch["leaf"].to_numpy()[best.ravel()],
                    "score": np.take_along_axis(scores, best, axis=1).ravel(),
                }
            )

    true = filed.select("row", "vector", "leaf").mapInPandas(true_neighbours, "test int, row long, leaf int, score double")
    rank = F.row_number().over(Window.partitionBy("test").orderBy(F.desc("score"), "row"))
    true = true.filter("score > double('-inf')").withColumn("rank", rank).filter(F.col("rank") <= k).toPandas()
    needed = []
    for test, leaves in true.groupby("test")["leaf"]:
        place = {leaf: i + 1 for i, leaf in enumerate(leaves_by_promise(tree, questions[test], tree.n_leaves))}
        needed += [place[leaf] for leaf in leaves]
    return int(np.sort(needed)[math.ceil(recall * len(needed)) - 1]) if needed else 1


def neighbours_of_every_twentieth(embeddings: DataFrame) -> DataFrame:
    """The 20 nearest neighbours of every vector whose id is divisible by 20, among all vectors."""
    return nearest_vectors(embeddings, embeddings.filter("vec_id % 20 = 0"))
