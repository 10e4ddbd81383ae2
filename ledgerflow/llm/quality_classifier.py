"""A quality classifier: logistic regression over hashed word n-grams, trained by follow-the-regularised-leader updates.

A text is a run of words and runs of marks; a token equal to the one before it counts as "again". Single tokens and pairs
of neighbours are hashed into a fixed number of features, and a text's features are their shares. The model learns from one
text after the other and keeps a step size of its own for each feature, so rare features move fast and common ones settle.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import checkpointed

FEATURES = 1 << 18
# Shares are small; this scale lets the weights stay near one.
SCALE = 20.0
# Words (any character beyond ASCII counts as a letter) and runs of marks.
_TOKEN = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^0-9A-Za-z\x80-\xff\s]+")
_AGAIN = 1


def hashed_ngrams(text: str, part_bytes: int = 1 << 23) -> Iterator[np.ndarray]:
    """The feature of every token and every pair of neighbours in ``text``, in parts, so a long text needs little memory."""
    text, start, last = text.encode(), 0, np.zeros(1, dtype=np.uint64)
    while start < len(text):
        end = text.find(b" ", start + part_bytes)
        end = len(text) if end < 0 else end
        tokens = _TOKEN.findall(text, start, end)
        start = end
        if not tokens:
            continue
        own = np.concatenate([last, np.fromiter(map(zlib.crc32, tokens), np.uint64, len(tokens))])
        last = own[-1:]
        words = np.where(own[1:] == own[:-1], np.uint64(_AGAIN), own[1:])
        pairs = (own[:-1] * np.uint64(0x9E3779B97F4A7C15) ^ words) + np.uint64(1)
        hashes = np.concatenate([words, pairs]) * np.uint64(0xBF58476D1CE4E5B9)
        yield (hashes >> np.uint64(46)).astype(np.int64)


def text_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of a text and their scaled shares."""
    parts = [np.unique(found, return_counts=True) for found in hashed_ngrams(text)]
    if not parts:
        return np.zeros(0, dtype=np.int64), np.zeros(0)
    used, place = np.unique(np.concatenate([found for found, _ in parts]), return_inverse=True)
    counts = np.bincount(place, weights=np.concatenate([n for _, n in parts]))
    return used, counts * (SCALE / counts.sum())


class FollowTheLeader:
    """Logistic regression that keeps, for each feature, the sum of its adjusted slopes and of their squares.

    The weights follow from these sums: they minimise all past losses, each taken as linear, plus the penalties.
    """

    def __init__(self, rate: float = 1.0, smoothing: float = 1.0, absolute: float = 0.02, squared: float = 0.02):
        self.rate, self.smoothing, self.absolute, self.squared = rate, smoothing, absolute, squared
        self.slopes, self.squares = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)

    def weights(self, used: np.ndarray) -> np.ndarray:
        slopes = self.slopes[used]
        pull = np.where(used == FEATURES, 0.0, self.absolute)
        strength = (self.smoothing + np.sqrt(self.squares[used])) / self.rate + self.squared
        return -np.sign(slopes) * np.maximum(np.abs(slopes) - pull, 0.0) / strength

    def learn(self, used: np.ndarray, values: np.ndarray, label: int) -> None:
        """Update the features of one text; the last feature is the constant."""
        used, values = np.append(used, FEATURES), np.append(values, 1.0)
        weights = self.weights(used)
        slope = (_likelihood(float(values @ weights)) - label) * values
        squares = self.squares[used]
        step = (np.sqrt(squares + slope**2) - np.sqrt(squares)) / self.rate
        self.slopes[used] += slope - step * weights
        self.squares[used] += slope**2


def _likelihood(score: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(score, -35.0, 35.0))))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, rounds: int = 4) -> np.ndarray:
    """Fit the weights to the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, quality: 0 or 1) mark.

    At most ``max_rows`` documents are used, drawn by a hash of their ids; ids marked both ways or not at all are left out.
    Features are found in parallel. One task then learns from a stream of ``rounds`` times the sample, in constant memory.
    """
    marked = labels.filter("quality in (0, 1) and doc_id is not null").groupBy("doc_id")
    marked = marked.agg(F.min("quality").alias("label"), F.max("quality").alias("other")).filter("label = other")
    draw = F.xxhash64("doc_id")
    sample = checkpointed(marked.select("doc_id", "label", draw.alias("draw")).orderBy("draw", "doc_id").limit(max_rows))

    @F.pandas_udf("used array<int>, shares array<double>")
    def features(text: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_features(t or "") for t in text], columns=["used", "shares"])

    once = F.row_number().over(Window.partitionBy("doc_id").orderBy("text_hash"))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(sample), "doc_id")
    texts = texts.select("doc_id", "draw", "label", F.xxhash64("text").alias("text_hash"), features("text").alias("f"))
    texts = checkpointed(texts).withColumn("nth", once).filter("nth = 1")

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = FollowTheLeader()
        for batch in batches:
            for used, shares, label in zip(batch["used"], batch["shares"], batch["label"]):
                model.learn(used, shares, label)
        weights = model.weights(np.arange(FEATURES + 1))
        used = np.flatnonzero(weights)
        yield pd.DataFrame({"feature": used, "weight": weights[used]})

    stream = texts.select(F.explode(F.sequence(F.lit(1), F.lit(rounds))).alias("round"), "draw", "doc_id", "label", "f.*")
    stream = stream.withColumn("place", F.xxhash64("draw", "round")).repartition(1).sortWithinPartitions("round", "place", "doc_id")
    weights = np.zeros(FEATURES + 1)
    for row in stream.mapInPandas(learn, "feature int, weight double").collect():
        weights[row["feature"]] = row["weight"]
    return weights


def quality_scores(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add ``score``, the likelihood (0 to 1) that a document is good, to every row of ``docs``, from its whole text alone.

    Null and empty texts get the score of a text without features; repeated rows get equal scores. An existing column
    ``score`` is replaced.
    """

    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        scores = []
        for t in text:
            total, n = 0.0, 0
            for found in hashed_ngrams(t or ""):
                total, n = total + weights[found].sum(), n + len(found)
            scores.append(_likelihood(weights[FEATURES] + SCALE * total / max(1, n)))
        return pd.Series(scores, dtype="float64")

    return docs.withColumn("score", score("text"))


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Score all ``docs`` (doc_id, text) with a model that never saw the labels of one document in five.

    Returns doc_id, ``held_out`` (the label was kept from the model), ``score`` and ``predicted`` (1 from ``threshold`` on).
    Documents fall into the held-out fifth by the CRC-32 of their id; a null id always does. An empty table gives no rows.
    Without labels every score is one half.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    weights = train(docs, labels.filter(~held_out))
    scored = quality_scores(docs.select("doc_id", "text"), weights)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
