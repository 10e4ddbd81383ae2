"""Sharding: a uniform shuffle of rows into shards of exact size, by a hypergeometric communication matrix.

How many rows of each input partition go to each shard in a uniform shuffle follows a multivariate hypergeometric
law. The matrix of these counts is drawn first, from the partition sizes alone. Every partition then permutes its rows
and deals them out by its row of the matrix, and every shard permutes what it gets. No row's place depends on where
it was stored, and shard sizes differ by one row at most.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import checkpointed


def hypergeometric(rng: np.random.Generator, wanted: int, others: int, drawn: int) -> int:
    """How many of ``drawn`` rows, taken without replacement, come from ``wanted`` rather than from ``others``.

    Inverts the distribution over 12 standard deviations around its mean. Works for totals far beyond 10^9.
    """
    low, high = max(0, drawn - others), min(drawn, wanted)
    total = wanted + others
    if low == high:
        return low
    mean = drawn * wanted / total
    spread = 12 * np.sqrt(mean * (others / total) * ((total - drawn) / max(total - 1, 1))) + 12
    low, high = max(low, int(mean - spread)), min(high, int(mean + spread) + 1)
    k = np.arange(low, high, dtype=np.float64)
    steps = np.log(wanted - k) + np.log(drawn - k) - np.log(k + 1) - np.log(others - drawn + k + 1)
    log_p = np.concatenate([[0.0], np.cumsum(steps)])
    cdf = np.cumsum(np.exp(log_p - log_p.max()))
    return low + int(np.searchsorted(cdf, rng.random() * cdf[-1], side="right"))


def communication_matrix(sizes: list[int], n_shards: int, seed: int) -> np.ndarray:
    """Rows that each partition sends to each shard: exact row and column sums, hypergeometric within them."""
    rng = np.random.default_rng(seed)
    total = sum(sizes)
    room = [total // n_shards + (s < total % n_shards) for s in range(n_shards)]
    matrix = np.zeros((len(sizes), n_shards), dtype=np.int64)
    for p, size in enumerate(sizes):
        left, others = size, sum(room)
        for s in range(n_shards):
            others -= room[s]
            matrix[p, s] = hypergeometric(rng, room[s], others, left)
            left -= matrix[p, s]
        room = [r - int(m) for r, m in zip(room, matrix[p])]
    return matrix


def shard_rows(rows: DataFrame, n_shards: int = 16, seed: int = 5, block_rows: int = 100_000) -> DataFrame:
    """Add ``shard`` (0 to ``n_shards`` - 1) and ``slot`` (its place there, gapless from 0) to every row of ``rows``.

    Pass only the columns the shards need: the rows are stored once so that their partitions stay the same, and
    exchanged once. A shard is ordered in blocks of about ``block_rows`` rows, so no task sorts a whole shard. Nulls,
    repeated rows and empty tables need no care, as places do not depend on values. The columns ``shard``, ``slot``
    and ``place`` of the input, if any, are replaced.
    """
    rows = rows.drop("shard", "slot", "place")
    rows = checkpointed(rows.withColumn("place", F.monotonically_increasing_id()))
    partition = F.shiftright("place", 33)
    sizes = rows.groupBy(partition.alias("partition")).agg((F.max("place") % 2**33 + 1).alias("n")).orderBy("partition").collect()
    matrix = communication_matrix([r["n"] for r in sizes], n_shards, seed)
    sent = [(r["partition"], line.tolist()) for r, line in zip(sizes, matrix)]
    spark = rows.sparkSession
    dealt = spark.createDataFrame(sent, "partition long, sent array<long>")

    @F.pandas_udf("int")
    def deal(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        @lru_cache(maxsize=4)
        def permuted(number: int, counts: tuple[int, ...]) -> np.ndarray:
            shards = np.repeat(np.arange(n_shards, dtype=np.int32), counts)
            return np.random.default_rng((seed, number)).permutation(shards)

        for place, counts in batches:
            place = place.to_numpy()
            number, row = place >> 33, place & (2**33 - 1)
            out = np.empty(len(place), dtype=np.int32)
            for p in np.unique(number):
                here = np.flatnonzero(number == p)
                out[here] = permuted(int(p), tuple(counts.iloc[here[0]]))[row[here]]
            yield pd.Series(out)

    n_blocks = max(1, round(sum(r["n"] for r in sizes) / n_shards / block_rows))
    key = F.xxhash64(F.lit(seed), "place")
    rows = rows.withColumn("partition", partition).join(dealt, "partition", "left").drop("partition")
    rows = rows.select("*", deal("place", "sent").alias("shard"), key.alias("key")).drop("sent")
    rows = checkpointed(rows.withColumn("block", F.pmod("key", F.lit(n_blocks)).cast("int")))
    blocks = rows.groupBy("shard", "block").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("block")) - F.col("n")
    blocks = blocks.select("shard", "block", before.alias("before"))
    rank = F.row_number().over(Window.partitionBy("shard", "block").orderBy("key", "place")) - 1
    rows = rows.withColumn("rank", rank).join(blocks, ["shard", "block"])
    return rows.withColumn("slot", F.col("before") + F.col("rank")).drop("block", "before", "rank", "key", "place")


def sharded_documents(docs: DataFrame) -> DataFrame:
    """Every document's shard and slot, with its size in bytes (one more for a separator) and its text's checksum."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shard_rows(rows).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
