"""Packing token sequences with minimum bin slack.

Documents are cut into full windows and one shorter rest. How rests combine into windows depends only on how many
there are of each length, so the plan is made from at most ``window`` counts, whatever the size of the corpus. For the
longest rest left, a subset-sum program over bit sets finds the lengths that fill its window closest to capacity, and
the pattern found is used as often as the counts allow. Rests then take their places by their rank among equals.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import checkpointed

END_ID = 1
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = "doc_id string, start long, length long, ids_crc32 long, doc_tokens long, part int, local_rank long"


@lru_cache(maxsize=2)
def byte_pair_encoder(tokenizer_file: str):
    """An encoder for a byte-level BPE tokenizer file (JSON); it gives the ids that ``tokenizers`` gives.

    The same merges run several times faster in ``tiktoken``. Token strings write each byte as one character:
    printable ones as themselves, the others from code point 256 on, in order.
    """
    import tiktoken

    with open(tokenizer_file, encoding="utf-8") as f:
        content = json.load(f)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    ranks = {
        bytes(byte_of[c] for c in token): number
        for token, number in content["model"]["vocab"].items()
        if token not in special
    }
    return tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def _full_tokenizer(tokenizer_file: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_file)


def token_ids(text: str, tokenizer_file: str) -> list[int]:
    """The ids of ``text``, without special tokens added.

    The fast encoder gives up on white space of a million characters and more; ``tokenizers`` reads such a text instead.
    """
    try:
        return byte_pair_encoder(tokenizer_file).encode(text, allowed_special="all")
    except ValueError:
        return _full_tokenizer(tokenizer_file).encode(text, add_special_tokens=False).ids


def cut_documents(docs: DataFrame, tokenizer_file: str, window: int) -> DataFrame:
    """Tokenize every text, end it with ``END_ID`` and cut it into pieces of at most ``window`` ids.

    ``local_rank`` counts pieces of equal length within the task that made them, ``part``.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(window + 1, dtype=np.int64)
        part = TaskContext.get().partitionId()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.array([*token_ids(text or "", tokenizer_file), END_ID], dtype="<u4")
                for start in range(0, len(ids), window):
                    piece = ids[start : start + window]
                    rows.append((doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids), part, seen[len(piece)]))
                    seen[len(piece)] += 1
            names = [c.split()[0] for c in PIECES.split(", ")]
            yield pd.DataFrame(rows, columns=names)

    # Ids travel as text: pandas would turn whole numbers beside a null into floats.
    pieces = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(cut, PIECES)
    return pieces.withColumn("doc_id", F.col("doc_id").cast("long"))


def fullest_subset(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The multiset of lengths, at most ``counts`` of each, whose sum comes closest to ``capacity`` from below.

    Bit s of ``reachable`` says that some multiset sums to s. Counts are added in powers of two, and walking the
    steps backwards tells how many of each length the best sum uses.
    """
    full, reachable, steps = (1 << (capacity + 1)) - 1, 1, []
    for length in sorted((x for x in counts if x <= capacity), reverse=True):
        left, chunk = min(counts[length], capacity // length), 1
        while left > 0:
            take = min(chunk, left)
            steps.append((length, take, reachable))
            reachable |= (reachable << (length * take)) & full
            left, chunk = left - take, chunk * 2
        if reachable >> capacity & 1:
            break
    best, used = reachable.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> best & 1:
            used[length] = used.get(length, 0) + take
            best -= length * take
    return used


def plan_windows(counts: dict[int, int], window: int) -> pd.DataFrame:
    """Where pieces go: for each length, from its piece number ``first`` on, ``each`` of them share a window.

    ``sequence`` is the first window of such a run and ``offset`` where the pieces begin in it.
    """
    counts, given, runs, sequence = dict(counts), dict.fromkeys(counts, 0), [], 0
    while counts:
        longest = max(counts)
        others = {x: n - (x == longest) for x, n in counts.items()}
        used = fullest_subset({x: n for x, n in others.items() if n}, window - longest)
        used[longest] = used.get(longest, 0) + 1
        times, offset = min(counts[x] // n for x, n in used.items()), 0
        for length, each in used.items():
            runs.append((length, given[length], each, sequence, offset))
            given[length] += each * times
            offset += each * length
            counts[length] -= each * times
            if not counts[length]:
                del counts[length]
        sequence += times
    plan = pd.DataFrame(runs, columns=["length", "first", "each", "sequence", "offset"], dtype="int64")
    return plan.sort_values(["length", "first"], ignore_index=True)


def pack_documents(docs: DataFrame, tokenizer_file: str, window: int = 2048) -> DataFrame:
    """Pack all ``docs`` (doc_id, text) into sequences of at most ``window`` ids; one row per piece.

    A piece says which ids of its document it holds (``start``, ``length``), with their checksum, and where they lie
    (``sequence_id``, ``offset``). Null and empty texts are documents of one id. Rows repeated in the input, or with a
    null doc_id, are packed each for itself. An empty table has no pieces. Other columns are ignored.
    """
    pieces = checkpointed(cut_documents(docs, tokenizer_file, window))
    by_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    by_part = checkpointed(by_part.withColumn("before", before))
    counts = {r["length"]: r["n"] for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = plan_windows(counts, window)
    # One sorted key for (length, piece number); there are at most a few runs for each of the ``window`` lengths.
    starts = (plan["length"].to_numpy() << 48) + plan["first"].to_numpy()

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        run = plan.iloc[np.searchsorted(starts, (length.to_numpy() << 48) + number.to_numpy(), side="right") - 1]
        nth = number.to_numpy() - run["first"].to_numpy()
        each = run["each"].to_numpy()
        return pd.DataFrame(
            {
                "sequence_id": run["sequence"].to_numpy() + nth // each,
                "offset": run["offset"].to_numpy() + nth % each * length.to_numpy(),
            }
        )

    placed = pieces.join(by_part.drop("n"), ["length", "part"]).withColumn(
        "place", place("length", F.col("before") + F.col("local_rank"))
    )
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "place.*")
