"""Phrases whose words go together more often than their parts would suggest, per language.

Texts are stored once as chunks of word numbers. Words that are frequent in the whole corpus are numbered anew by their
frequency, so the pairs of common words crowd into a few square tiles of the (first word, second word) plane. Crowded
tiles are counted by direct address, all others by sorting. Frequent pairs are then numbered by frequency in their turn
and counted together with the word that follows. Chunks only pre-count: Spark adds their counts up, so all are exact.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import checkpointed

# Bytes: capital letters become small ones, and every mark or line end that closes a piece becomes a full stop.
_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz" + b"." * 10)
TILE = 512
TILE_ROWS = 64
# Bits of the filter of frequent pairs: 16 MB, whatever the corpus holds.
FILTER_BITS = 1 << 27
CHUNKS = "chunk long, lang string, tokens binary, words array<binary>, counts array<long>"


def _slices(text: bytes, size: int = 1 << 23) -> Iterator[bytes]:
    """``text`` with folded letters and marks, in parts of about ``size`` bytes that end where a piece ends."""
    text, start = text.translate(_FOLD), 0
    while len(text) - start > size:
        end = text.find(b".", start + size) + 1
        if not end:
            break
        yield text[start:end]
        start = end
    yield text[start:]


def number_words(docs: DataFrame, chunk_words: int) -> DataFrame:
    """Chunks of about ``chunk_words`` words of one language: word numbers (0 ends a piece), the words and their counts."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        made, held, texts, numbers = 0, 0, {}, {}

        def chunks() -> Iterator[pd.DataFrame]:
            nonlocal made
            for lang, parts in texts.items():
                tokens = np.concatenate(parts)
                counts = np.bincount(tokens, minlength=len(numbers[lang]))[1:]
                row = ((TaskContext.get().partitionId() << 32) + made, lang, tokens.tobytes(), [*numbers[lang]][1:], counts)
                yield pd.DataFrame([row], columns=["chunk", "lang", "tokens", "words", "counts"])
                made += 1

        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                if lang not in texts:
                    texts[lang], numbers[lang] = [], defaultdict()
                    numbers[lang].default_factory = numbers[lang].__len__
                    numbers[lang][b"."]
                for part in _slices(text):
                    words = part.replace(b".", b" . ").split()
                    words.append(b".")
                    texts[lang].append(np.fromiter(map(numbers[lang].__getitem__, words), np.int32, len(words)))
                    held += len(words)
                if held > chunk_words:
                    yield from chunks()
                    held, texts, numbers = 0, {}, {}
        yield from chunks()

    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), text).mapInPandas(encode, CHUNKS)


def ranked(items: DataFrame, group: str, order: list[Column]) -> DataFrame:
    """Add ``rank``, from 0 within each ``group``, by ``order``; the rows are sorted in many tasks, not one per group."""
    position = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    rows = items.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    rows = checkpointed(rows.withColumns({"part": F.spark_partition_id(), "place": position}))
    sizes = rows.groupBy(group, "part").agg(F.min("place").alias("first"), F.count("*").alias("n_rows"))
    before = F.sum("n_rows").over(Window.partitionBy(group).orderBy("part")) - F.col("n_rows")
    sizes = sizes.select(group, "part", (before - F.col("first")).alias("shift"))
    return rows.join(sizes, [group, "part"]).withColumn("rank", F.col("place") + F.col("shift")).drop("part", "place", "shift")


def count_pairs(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of two columns of ranks, as ``first << 32 | second``, and how often each occurs.

    Tiles that hold at least one pair for every four cells are counted by direct address, the others sorted.
    """
    near = (first < TILE * TILE_ROWS) & (second < TILE * TILE_ROWS)
    tile = first[near] // TILE * TILE_ROWS + second[near] // TILE
    crowded = np.flatnonzero(np.bincount(tile, minlength=TILE_ROWS**2) * 4 >= TILE**2)
    number = np.full(TILE_ROWS**2, -1)
    number[crowded] = np.arange(len(crowded))
    dense = np.zeros(len(first), dtype=bool)
    dense[near] = number[tile] >= 0
    cell = number[tile[dense[near]]] * TILE**2 + first[dense] % TILE * TILE + second[dense] % TILE
    cells = np.bincount(cell, minlength=len(crowded) * TILE**2)
    used = np.flatnonzero(cells)
    at = crowded[used // TILE**2]
    codes = (at // TILE_ROWS * TILE + used % TILE**2 // TILE) << 32 | at % TILE_ROWS * TILE + used % TILE
    others, counts = np.unique(first[~dense] << 32 | second[~dense], return_counts=True)
    return np.concatenate([codes, others]), np.concatenate([cells[used], counts])


def _bit(lang: str, codes: np.ndarray) -> np.ndarray:
    """The filter bit of each pair."""
    mixed = (codes.astype(np.uint64) + np.uint64(zlib.crc32(lang.encode()))) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(37)).astype(np.int64)


def filter_of(pairs: DataFrame) -> np.ndarray:
    """A bit set that holds every pair of ``pairs`` and few others; its size is fixed."""

    @F.pandas_udf("long")
    def bit(lang: pd.Series, code: pd.Series) -> pd.Series:
        return code.groupby(lang).transform(lambda codes: _bit(lang[codes.index[0]], codes.to_numpy())) + 1

    bits = pairs.select(bit("lang", "code").alias("bit"))
    segments = bits.groupBy(F.bitmap_bucket_number("bit").alias("segment"))
    out = np.zeros((FILTER_BITS // 32768, 4096), dtype=np.uint8)
    for row in segments.agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).toLocalIterator():
        out[row["segment"] - 1] = np.frombuffer(row["bits"], dtype=np.uint8)
    return out.ravel()


def _rank_words(chunks: DataFrame, words: DataFrame) -> DataFrame:
    """The chunks with each word's rank in place of its number, and -1 for rare words and where a piece ends."""
    numbered = chunks.select(F.col("chunk").alias("of"), "lang", F.posexplode("words").alias("number", "word"))
    known = numbered.join(words.select("lang", "word", "rank"), ["lang", "word"]).select("of", "number", "rank")

    def recode(texts: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        out = []
        for chunk, lang, tokens in texts.itertuples(index=False):
            tokens = np.frombuffer(tokens, dtype=np.int32)
            rank = np.full(tokens.max() + 1, -1, dtype=np.int32)
            rank[known["number"].to_numpy() + 1] = known["rank"]
            out.append((lang, rank[tokens].tobytes()))
        return pd.DataFrame(out, columns=["lang", "ranks"])

    texts = chunks.select("chunk", "lang", "tokens")
    return texts.groupBy("chunk").cogroup(known.groupBy("of")).applyInPandas(recode, "lang string, ranks binary")


def _pair_counts(texts: DataFrame) -> DataFrame:
    """Occurrences of every pair of neighbouring frequent words: lang, code, n."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, ranks in batch.itertuples(index=False):
                ranks = np.frombuffer(ranks, dtype=np.int32).astype(np.int64)
                at = np.flatnonzero((ranks[:-1] >= 0) & (ranks[1:] >= 0))
                codes, counts = count_pairs(ranks[at], ranks[at + 1])
                yield pd.DataFrame({"lang": lang, "code": codes, "n": counts})

    return texts.mapInPandas(count, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))


def _triple_counts(texts: DataFrame, frequent: np.ndarray) -> DataFrame:
    """Occurrences of three neighbouring words that both pass the filter as pairs: lang, code (of the first two), last, n."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, ranks in batch.itertuples(index=False):
                ranks = np.frombuffer(ranks, dtype=np.int32).astype(np.int64)
                codes = ranks[:-1] << 32 | ranks[1:]
                bit = _bit(lang, codes)
                passes = (ranks[:-1] >= 0) & (ranks[1:] >= 0) & (frequent[bit >> 3] >> (bit & 7) & 1 == 1)
                at = np.flatnonzero(passes[:-1] & passes[1:])
                pairs, number, n = np.unique(codes[at], return_inverse=True, return_counts=True)
                by_count = np.argsort(-n, kind="stable")
                rank = np.empty(len(pairs), dtype=np.int64)
                rank[by_count] = np.arange(len(pairs))
                found, counts = count_pairs(rank[number], ranks[at + 2])
                code = pairs[by_count][found >> 32]
                yield pd.DataFrame({"lang": lang, "code": code, "last": found & 0xFFFFFFFF, "n": counts})

    found = texts.mapInPandas(count, "lang string, code long, last long, n long")
    return found.groupBy("lang", "code", "last").agg(F.sum("n").alias("n"))


def _score(a: str, left: str, right: str) -> Column:
    """Millionths of the joint count squared over the product of the parts' counts, rounded down, in exact arithmetic."""
    whole = lambda name: f"cast({name} as decimal(15, 0))"
    return F.expr(f"({whole(a)} * {whole(a)} * 1000000BD) div ({whole(left)} * {whole(right)})")


def collocations(
    docs: DataFrame, min_count: int = 10, top: int = 2000, absorbed_percent: int = 50, chunk_words: int = 1_000_000
) -> DataFrame:
    """The ``top`` phrases of two or three words of each language, best first, from all ``docs`` (lang, text).

    Only A to Z are put in lower case. A phrase lies within a piece of text, between marks (``.,;:!?``) or line ends, and
    must occur ``min_count`` times; overlapping occurrences all count. Its parts are those of the cut with the lowest
    score. A pair is left out if some phrase of three words holds it in ``absorbed_percent`` percent of its occurrences.
    Returns lang, rank (from 1), phrase, a (its count), l and r (the counts of its parts), n (all words of the language)
    and score. Ties go to the more frequent, then to the phrase that sorts first by its bytes.

    Null texts are empty, a null language is ``und``, repeated rows count each time, and an empty table gives no rows.
    Long texts are read in parts. Other columns are ignored.
    """
    chunks = checkpointed(number_words(docs, chunk_words))
    counted = chunks.select("lang", F.explode(F.arrays_zip("words", "counts")).alias("w")).select("lang", "w.*")
    counted = counted.groupBy("lang", F.col("words").alias("word")).agg(F.sum("counts").alias("n"))
    counted = checkpointed(counted)
    totals = counted.groupBy("lang").agg(F.sum("n").alias("total"))
    words = checkpointed(ranked(counted.filter(F.col("n") >= min_count), "lang", [F.desc("n"), F.col("word")]))

    texts = checkpointed(_rank_words(chunks, words))
    pairs = checkpointed(_pair_counts(texts).filter(F.col("n") >= min_count))
    triples = _triple_counts(texts, filter_of(pairs)).filter(F.col("n") >= min_count)

    word = lambda name: words.select("lang", F.col("rank").alias(name), F.struct("word", "n").alias(f"{name}_word"))
    pairs = pairs.withColumns({"i": F.shiftright("code", 32), "j": F.col("code").bitwiseAND(0xFFFFFFFF)})
    pairs = checkpointed(pairs.join(word("i"), ["lang", "i"]).join(word("j"), ["lang", "j"]))
    triples = triples.withColumn("tail", F.shiftleft(F.col("code").bitwiseAND(0xFFFFFFFF), 32).bitwiseOR(F.col("last")))
    heads = pairs.select("lang", "code", F.col("n").alias("head_n"), F.col("i_word").alias("w1"), F.col("j_word").alias("w2"))
    tails = pairs.select("lang", F.col("code").alias("tail"), F.col("n").alias("tail_n"), F.col("j_word").alias("w3"))
    triples = checkpointed(triples.join(heads, ["lang", "code"]).join(tails, ["lang", "tail"]))

    inside = triples.select("lang", "code", "n").union(triples.select("lang", "tail", "n"))
    inside = inside.groupBy("lang", "code").agg(F.max("n").alias("longer"))
    absorbed = F.coalesce(F.col("longer") * 100 >= F.col("n") * absorbed_percent, F.lit(False))
    text = lambda *parts: F.concat_ws(" ", *[F.col(f"{p}.word").cast("string") for p in parts]).alias("phrase")
    kept = pairs.join(inside, ["lang", "code"], "left").filter(~absorbed)
    kept = kept.select("lang", text("i_word", "j_word"), F.col("n").alias("a"), F.col("i_word.n").alias("l"), F.col("j_word.n").alias("r"))
    kept = kept.withColumn("score", _score("a", "l", "r"))
    early, late = _score("n", "w1.n", "tail_n"), _score("n", "head_n", "w3.n")
    cut = lambda left, right, score: F.struct(F.col(left).alias("l"), F.col(right).alias("r"), score.alias("score"))
    lowest = F.when(early <= late, cut("w1.n", "tail_n", early)).otherwise(cut("head_n", "w3.n", late))
    found = triples.select("lang", text("w1", "w2", "w3"), F.col("n").alias("a"), lowest.alias("cut"))
    found = kept.unionByName(found.select("lang", "phrase", "a", "cut.*"))

    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    found = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top).join(totals, "lang")
    return found.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
