"""Similarity join on word n-grams: Jaccard similarity with Bayesian candidate pruning.

1. Equal texts become one text; only different texts are compared.
2. Every text gets a MinHash signature. Texts that agree on a band of it are candidates.
3. Candidates are compared a few signature values at a time. A pair is dropped as soon as the posterior probability
   that its similarity reaches the threshold is below a tolerance.
4. The pairs left connect texts into groups. Inside a group all pairs are verified on their exact n-gram sets.

Large groups are compared in blocks, and what leaves a block is a row per text, never a row per pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.components import connected_components
from ledgerflow.session import checkpointed

BAND_VALUES = 4
N_BANDS = 24
N_VALUES = BAND_VALUES * N_BANDS
_rng = np.random.default_rng(11)
_FACTORS = _rng.integers(0, 2**64, N_VALUES, dtype=np.uint64) | np.uint64(1)
_TERMS = _rng.integers(0, 2**64, N_VALUES, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """Hashes of words, kept for reuse; the store starts anew when it gets large."""

    def __missing__(self, word: str) -> int:
        from xxhash import xxh3_64_intdigest

        if len(self) > 500_000:
            self.clear()
        value = self[word] = xxh3_64_intdigest(word)
        return value


def shingles(text: str, n: int, known: WordHashes) -> np.ndarray:
    """Hashes of the different ``n``-word shingles of a text; none for a text of fewer words."""
    words = text.split()
    if len(words) < n:
        return np.empty(0, dtype=np.uint64)
    hashed = np.fromiter(map(known.__getitem__, words), dtype=np.uint64, count=len(words))
    last = len(words) - n + 1
    out = hashed[:last].copy()
    for i in range(1, n):
        out *= _STEP
        out ^= out >> np.uint64(29)
        out += hashed[i : last + i]
    out *= _STEP
    out ^= out >> np.uint64(32)
    return np.unique(out)


def signature(hashes: np.ndarray) -> np.ndarray:
    """MinHash values of a shingle set, 16 bits each."""
    low = np.full(N_VALUES, 2**64 - 1, dtype=np.uint64)
    for start in range(0, len(hashes), 1024):
        part = hashes[start : start + 1024]
        np.minimum(low, (part[None, :] * _FACTORS[:, None] + _TERMS[:, None]).min(axis=1), out=low)
    return (low >> np.uint64(48)).astype("<u2")


def fewest_matches(threshold: float, tolerance: float, step: int) -> dict[int, int]:
    """For each number of values compared, the fewest matches with which a pair stays a candidate.

    With a uniform prior, m matches of n leave the similarity a beta distribution. The probability that it reaches
    the threshold equals that of at most m successes in n + 1 trials at the threshold.
    """
    fewest = {}
    for n in range(step, N_VALUES + 1, step):
        reached, m = 0.0, -1
        while reached < tolerance:
            m += 1
            reached += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        fewest[n] = m
    return fewest


def _survivors(values: np.ndarray, a: np.ndarray, b: np.ndarray, fewest: dict[int, int]) -> np.ndarray:
    """Positions of the pairs (a, b) that no comparison step drops."""
    left, matches, done = np.arange(len(a)), np.zeros(len(a), dtype=np.int32), 0
    for n, least in fewest.items():
        matches = matches + (values[a[left], done:n] == values[b[left], done:n]).sum(axis=1)
        stay = matches >= least
        left, matches, done = left[stay], matches[stay], n
    return left


def _linked_in_buckets(bucket: np.ndarray, values: np.ndarray, fewest: dict[int, int]) -> np.ndarray:
    """For rows sorted by bucket, a row each one is linked with: the lowest of its group of surviving pairs.

    Rows are compared with those one place on, then two, and so on. Pairs that are in one group already are skipped,
    so a bucket of alike texts needs few comparisons.
    """
    root = np.arange(len(bucket))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    starts = np.arange(len(bucket))
    distance = 1
    while len(starts := starts[starts + distance < len(bucket)]):
        starts = starts[bucket[starts] == bucket[starts + distance]]
        apart = starts[root[starts] != root[starts + distance]]
        for i in apart[_survivors(values, apart, apart + distance, fewest)]:
            x, y = find(i), find(i + distance)
            root[max(x, y)] = min(x, y)
        while (above := root[root]).tolist() != root.tolist():
            root[:] = above
        distance += 1
    return root


def exact_links(sets: list[np.ndarray], first: np.ndarray, second: np.ndarray, threshold: float) -> np.ndarray:
    """A matrix telling which sets of ``first`` reach the similarity with which of ``second`` (positions in ``sets``)."""
    sizes = np.array([len(s) for s in sets])
    members = np.repeat(np.arange(len(sets)), sizes)
    _, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[codes] > 1
    members, codes = members[shared], np.unique(codes[shared], return_inverse=True)[1]
    common = np.zeros((len(first), len(second)), dtype=np.float64)
    order = np.argsort(codes, kind="stable")
    members, codes = members[order], codes[order]
    for start in range(0, int(codes[-1]) + 1 if len(codes) else 0, 4096):
        a, b = np.searchsorted(codes, [start, start + 4096])
        has = np.zeros((len(sets), 4096), dtype=np.float32)
        has[members[a:b], codes[a:b] - start] = 1
        common += has[first] @ has[second].T
    union = sizes[first][:, None] + sizes[second][None, :] - common
    return common >= threshold * union - 1e-9


def _in_blocks(rows: DataFrame, group: str, block_rows: int) -> DataFrame:
    """Deal groups of more than ``block_rows`` rows (column ``n``) into parts; every pair of parts is a block.

    Adds ``part`` and the block (``low``, ``high``). A row goes to the blocks its part belongs to: one for a small group.
    """
    parts = F.ceil(F.col("n") / block_rows).cast("int")
    rows = rows.withColumns({"parts": parts, "part": F.pmod(F.xxhash64("text_id", F.lit(3)), parts).cast("int")})
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return rows.withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")}).drop("parts", "other")


def texts_in_blocks(keyed: DataFrame, members: DataFrame, block_rows: int) -> DataFrame:
    """The texts of ``members`` in the blocks of their groups, once each, however often a row of ``keyed`` is repeated.

    Repeats go before the join, so no task ever holds more than one copy of a text for each task that reads the input.
    """
    once = keyed.withColumnRenamed("doc_id", "text_id").dropDuplicates(["text_id", "text_key"])
    return _in_blocks(once.join(members, ["text_id", "text_key"]), "root", block_rows)


def similar_texts(
    docs: DataFrame, n_words: int = 5, threshold: float = 0.8, tolerance: float = 1e-6, block_rows: int = 2000
) -> DataFrame:
    """Find documents whose sets of ``n_words``-word shingles have a Jaccard similarity of ``threshold`` or more.

    Return a row per row of ``docs`` (doc_id, text) with

    * ``class_id``: the smallest doc_id among the documents it is connected with, over any number of links,
    * ``text_id``: the smallest doc_id with exactly this text,
    * ``n_links``: how many other texts are similar to this one.

    A null text counts as empty. Texts of fewer than ``n_words`` words match only equal texts. Texts that occur only
    with a null doc_id match nothing and have null ids. Texts under one repeated doc_id count as connected.
    """
    text = F.coalesce("text", F.lit(""))

    @F.pandas_udf("binary")
    def sign(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = WordHashes()
        for batch in batches:
            sets = [shingles(t, n_words, known) for t in batch]
            yield pd.Series([signature(s).tobytes() if len(s) else None for s in sets], dtype=object)

    keyed = docs.select("doc_id", text.alias("text"), F.md5(text).alias("text_key"))
    signed = checkpointed(keyed.select("doc_id", "text_key", sign("text").alias("signature")))
    texts = signed.groupBy("text_key").agg(F.min("doc_id").alias("text_id"), F.first("signature").alias("signature"))
    texts = checkpointed(texts)

    links = connected_components(_candidate_links(texts, threshold, tolerance, block_rows))
    sizes = links.groupBy("root").agg(F.count("*").alias("n"))
    members = links.join(sizes, "root").withColumnRenamed("node", "text_id")
    members = members.join(texts.select("text_id", "text_key"), "text_id")
    whole = texts_in_blocks(keyed, members, block_rows // 8)

    def verify(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates(["text_id", "text_key"]).sort_values("text_id", ignore_index=True)
        known = WordHashes()
        sets = [shingles(t, n_words, known) for t in rows["text"]]
        part, low, high = rows["part"].to_numpy(), rows["low"].iloc[0], rows["high"].iloc[0]
        first, second = np.flatnonzero(part == low), np.flatnonzero(part == high)
        links = np.zeros((len(rows), len(rows)), dtype=bool)
        if len(first) and len(second):
            links[np.ix_(first, second)] = exact_links(sets, first, second, threshold)
        links |= links.T
        np.fill_diagonal(links, False)
        root = np.arange(len(rows))
        while True:
            lower = np.minimum(root, np.where(links, root[None, :], len(rows)).min(axis=1))
            if (lower == root).all():
                break
            root = lower
        ids = rows["text_id"].to_numpy()
        return pd.DataFrame({"text_id": ids, "linked": ids[root], "n_links": links.sum(axis=1)})

    verified = whole.groupBy("root", "low", "high").applyInPandas(verify, "text_id long, linked long, n_links long")
    verified = checkpointed(verified)
    classes = connected_components(verified.select(F.col("text_id").alias("a"), F.col("linked").alias("b")))
    counts = verified.groupBy("text_id").agg(F.sum("n_links").alias("n_links"))
    found = counts.join(classes.withColumnRenamed("node", "text_id"), "text_id", "left")
    named = texts.select("text_key", "text_id").join(found, "text_id", "left").select(
        "text_key",
        "text_id",
        F.coalesce("root", "text_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )
    return signed.select("doc_id", "text_key").join(checkpointed(named), "text_key").select(
        "doc_id", "class_id", "text_id", "n_links"
    )


def _candidate_links(texts: DataFrame, threshold: float, tolerance: float, block_rows: int) -> DataFrame:
    """Edges (``a``, ``b``) that connect all pairs of texts which share a band and survive the pruning."""
    fewest = fewest_matches(threshold, tolerance, 16)

    @F.pandas_udf("array<long>")
    def band_keys(signatures: pd.Series) -> pd.Series:
        values = np.frombuffer(b"".join(signatures), dtype="<u8").reshape(len(signatures), N_BANDS)
        return pd.Series(list(((values + np.arange(N_BANDS, dtype=np.uint64)) * _STEP).view(np.int64)))

    signed = texts.filter("signature is not null and text_id is not null")
    banded = checkpointed(signed.select("text_id", F.explode(band_keys("signature")).alias("bucket")))
    shared = banded.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    rows = _in_blocks(banded.join(shared, "bucket"), "bucket", block_rows).join(
        signed.select("text_id", "signature"), "text_id"
    )
    rows = rows.select(F.xxhash64("bucket", "low", "high").alias("block"), "text_id", "signature")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def links(rows: pd.DataFrame) -> pd.DataFrame:
            values = np.frombuffer(b"".join(rows["signature"]), dtype="<u2").reshape(len(rows), N_VALUES)
            root = _linked_in_buckets(rows["block"].to_numpy(), values, fewest)
            ids = rows["text_id"].to_numpy()
            return pd.DataFrame({"a": ids, "b": ids[root]})[root != np.arange(len(rows))].drop_duplicates()

        waiting = None
        for batch in batches:
            if not len(batch):
                continue
            batch = batch if waiting is None else pd.concat([waiting, batch], ignore_index=True)
            last = batch["block"] == batch["block"].iloc[-1]
            waiting = batch[last]
            if not last.all():
                yield links(batch[~last])
        if waiting is not None:
            yield links(waiting)

    return rows.repartition("block").sortWithinPartitions("block").mapInPandas(compare, "a long, b long")


def one_of_each_class(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class of similar documents: the one with the smallest doc_id."""
    others = similar_texts(docs).filter("doc_id != class_id").select("doc_id").distinct()
    return docs.join(others, docs["doc_id"] == others["doc_id"], "left_anti").dropDuplicates(["doc_id", "text"])
