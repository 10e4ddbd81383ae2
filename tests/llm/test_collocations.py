"""Phrase mining against a plain count of every phrase, on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from ledgerflow.llm import collocations


def plain_collocations(rows, min_count, top):
    """All steps in plain Python."""
    counts, out = {}, []
    for lang, text in rows:
        mine = counts.setdefault("und" if lang is None else lang, Counter())
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                mine.update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    for lang, found in counts.items():
        n = sum(c for p, c in found.items() if len(p) == 1)
        candidates = {p: c for p, c in found.items() if len(p) > 1 and c >= min_count}
        inside = {}
        for p, c in candidates.items():
            if len(p) == 3:
                for part in (p[:2], p[1:]):
                    inside[part] = max(inside.get(part, 0), c)
        scored = []
        for p, a in candidates.items():
            if len(p) == 2 and 100 * inside.get(p, 0) >= 50 * a:
                continue
            cuts = [(10**6 * a * a // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(out)


def made_up_texts(n, seed):
    rng = random.Random(seed)
    words = ["New", "york", "city", "the", "of", "THE", "é", "É", "a b", "x", "\x1f", "longish-word"]
    ends = [" ", " ", " ", " ", " ", "\t", ". ", ", ", "\r\n", "\v", "  ", ":", "?!"]
    langs = ["en", "en", "de", None, "und", ""]
    return [
        (rng.choice(langs), "".join(rng.choice(words) + rng.choice(ends) for _ in range(rng.randint(0, 60))))
        for _ in range(n)
    ]


def test_phrases_equal_a_plain_count(spark):
    rows = made_up_texts(300, 1) + [("en", None), (None, ""), ("fr", "aa " * 500), ("en", "new york city " * 40)] * 2
    docs = spark.createDataFrame([(lang, text, 1, "x") for lang, text in rows], "lang string, text string, n long, score string")
    for chunk_words in (50, 4_000_000):
        got = collocations.collocations(docs.repartition(5), min_count=4, top=60, chunk_words=chunk_words)
        assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert sorted(map(tuple, got.collect())) == plain_collocations(rows, 4, 60)
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_a_long_text_is_read_in_parts():
    text = b"One two, three. " * 1000
    parts = list(collocations._slices(text, 100))
    assert len(parts) > 50 and b"".join(parts) == text.lower().replace(b",", b".")
    assert all(part.endswith(b".") for part in parts[:-1])
    assert list(collocations._slices(b"a b " * 100, 10)) == [b"a b " * 100]


def test_tiles_count_as_a_plain_count_does():
    rng = np.random.default_rng(5)
    first = np.concatenate([rng.integers(0, 300, 200_000), rng.integers(0, 10**6, 5000), [3 * 10**9]])
    second = np.concatenate([rng.integers(500, 900, 200_000), rng.integers(0, 10**6, 5000), [7]])
    codes, counts = collocations.count_pairs(first, second)
    assert dict(zip(codes.tolist(), counts.tolist())) == Counter((first << 32 | second).tolist())
    assert len(codes) == len(set(codes.tolist()))


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 99_999_999_999_977, 123_456_789_012_345, 987_654_321_098_765
    row = spark.createDataFrame([(a, left, right)], "a long, l long, r long")
    assert row.select(collocations._score("a", "l", "r")).first()[0] == 10**6 * a * a // (left * right)
