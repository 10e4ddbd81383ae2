"""Secret scans, quality rules, line templates and similarity classes on small texts.

All texts, keys and tokens here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import time
import re
from collections import Counter

import pytest

from ledgerflow.llm import line_templates, mixing, near_duplicates, quality, secrets

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ODD = [None, "", " \n\t ", "ä" * 50_000, "one two three", "x\n" * 3_000]


def documents(spark, texts, lang="en"):
    rows = [(i, t, lang, "s", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed, n):
    rng = random.Random(seed)
    common = ["the", "of", "and", "to", "in", "is"]
    return " ".join(rng.choice(common) if rng.random() < 0.4 else f"w{''.join(rng.choices('abcdefgh', k=5))}" for _ in range(n))


def test_secret_spans_equal_a_plain_scan(spark):
    key = hashlib.sha1(b"made up").hexdigest()
    texts = ODD + [f'é token = "{key}" and API_KEY:short PASSWORD=secret=abcdefghijkl', "AKIA" + "B2" * 8, key * 2]
    got = {r.doc_id: r for r in secrets.secret_spans(documents(spark, texts)).collect()}
    assign = r"""((?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for i, text in enumerate(texts):
        text = text or ""
        spans = [(m.start(), 0, m.end()) for m in re.finditer(assign, text, re.I | re.A) if len(m[2]) >= 12]
        spans += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        spans += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 16]
        told = ",".join(f"{secrets.KINDS[k]}:{a}:{b}" for a, k, b in sorted(spans))
        assert got[i].base_sha256 == hashlib.sha256(told.encode()).hexdigest()
        assert (got[i].n_assign, got[i].n_access, got[i].n_hex) == tuple(sum(s[1] == k for s in spans) for k in range(3))


def test_random_tokens_are_found_and_words_are_not(spark):
    rng = random.Random(5)
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    texts = [f"see {''.join(rng.choices(alphabet, k=40))} here" for _ in range(100)]
    texts += [f"see {''.join(rng.choices(['tion', 'ment', 'ing', 'er', 'un'], k=14))} here" for _ in range(100)]
    found = [r.n_random for r in secrets.secret_spans(documents(spark, texts)).orderBy("doc_id").collect()]
    assert sum(found[:100]) >= 90
    assert sum(found[100:]) == 0


def test_random_keys_beside_announced_ones_are_found(spark):
    rng = random.Random(6)
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    texts = []
    for i in range(100):
        announced, other = hashlib.sha1(f"made up {i}".encode()).hexdigest(), "Z" + "".join(rng.choices(alphabet, k=41)) + "Z"
        texts.append(f"see {announced}/{other} or {other}/{announced}/short")
    found = [r.spans.split(",") for r in secrets.secret_spans(documents(spark, texts)).collect()]
    assert sum("random:44:88" in spans for spans in found) >= 90
    assert sum("random:92:136" in spans for spans in found) >= 90
    assert all({"hex:4:44", "hex:136:176"} <= set(spans) and len(spans) <= 4 for spans in found)


def test_text_statistics_equal_a_plain_count(spark):
    texts = ODD + ["a b c a b c d\n\na b c\na b c", "x y " * 100, prose(1, 300) + " # $5", "\v a\f\fb "]
    got = {r.doc_id: r for r in quality.quality_report(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        covered = {j + k for j, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert got[i].n_words == len(words)
        assert got[i].word_chars == sum(map(len, words))
        assert got[i].n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert got[i].n_dup_lines == len(lines) - len(set(lines))
        assert got[i].n_repeat_words == len(covered)
        assert got[i].base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_divergent_documents_are_rejected_and_prose_is_kept(spark):
    good = [prose(i, 200) for i in range(40)]
    tables = [" | ".join(f"cell{i}{j}" for j in range(200)) for i in range(3)]
    kept = [r.kept for r in quality.quality_report(documents(spark, good + tables)).orderBy("doc_id").collect()]
    assert kept == [True] * 40 + [False] * 3
    assert quality.good_documents(documents(spark, good + tables)).columns == ["doc_id", "text", "lang", "source", "n_chars"]


def test_repeated_templates_stay_in_their_first_document(spark):
    notice = "This page was last changed on {} by {} and may be copied under the usual licence terms"
    texts = [prose(i, 60) + "\n" + notice.format(i, name) for i, name in enumerate(["Ana", "Bo", "Cy"])]
    texts += ["short line\nof text", "short line\nof text", None, ""]
    rows = line_templates.drop_repeated_templates(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.dropped_lines for r in rows] == [0, 1, 1, 0, 2, 0, 0]
    assert [r.text for r in rows] == [texts[0], prose(1, 60), prose(2, 60), texts[3], "", None, ""]


def test_short_and_numeric_lines_are_dropped_only_where_they_recur_exactly(spark):
    numbers = "1 2 3 4 5 6 7 8 {} total"
    texts = [f"All rights reserved.\n\n{numbers.format(9)}\nPart 1", f"own\n\n All rights  reserved.\n{numbers.format(9)}\nPart 2"]
    texts.append(f"All rights returned.\n{numbers.format(10)}\nPart 1")
    rows = line_templates.drop_repeated_templates(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [texts[0], "own\n\nPart 2", f"All rights returned.\n{numbers.format(10)}"]


@pytest.mark.parametrize("block_rows", [2000, 8])
def test_similarity_classes_equal_all_pairs(spark, block_rows):
    rng, texts = random.Random(3), []
    for group in range(6):
        words = prose(group, 150).split()
        for _ in range(12):
            copy = list(words)
            for at in rng.sample(range(150), rng.choice([0, 1, 2, 4])):
                copy[at] = f"new{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    texts += [None, "", "a b", "a b", "a c"]
    rows = near_duplicates.similar_texts(documents(spark, texts), block_rows=block_rows).orderBy("doc_id").collect()
    first = {}
    for i, text in enumerate(texts):
        first.setdefault(text or "", i)
    sets = {i: {tuple(t.split()[k : k + 5]) for k in range(len(t.split()) - 4)} for t, i in first.items()}
    near = {i: {j for j in sets if i != j and sets[i] and 5 * len(sets[i] & sets[j]) >= 4 * len(sets[i] | sets[j])} for i in sets}
    for row in rows:
        own = first[texts[row.doc_id] or ""]
        group, grown = set(), {own}
        while grown:
            group |= grown
            grown = {j for i in grown for j in near[i]} - group
        assert (row.text_id, row.class_id, row.n_links) == (own, min(group), len(near[own]))


def test_repeated_rows_are_verified_once(spark):
    rows = [(1, "one text", "a")] * 500 + [(2, "another", "b"), (2, "more", "c"), (3, "alone", "d")]
    keyed = spark.createDataFrame(rows, "doc_id long, text string, text_key string").repartition(4)
    members = spark.createDataFrame([(1, "a", 1, 2), (2, "b", 1, 2)], "text_id long, text_key string, root long, n long")
    blocks = near_duplicates.texts_in_blocks(keyed, members, 2000).select("text_id", "text").collect()
    assert sorted(map(tuple, blocks)) == [(1, "one text"), (2, "another")]


def test_operators_take_empty_tables_and_unrelated_columns(spark):
    empty = documents(spark, [])
    assert secrets.secret_spans(empty).count() == 0
    assert quality.quality_report(empty).count() == 0
    assert line_templates.drop_repeated_templates(empty).count() == 0
    assert near_duplicates.similar_texts(empty).count() == 0
    clashing = "doc_id long, text string, lang string, n_words int, row int, spans string, node int, doc string, words int"
    rows = [(1, prose(1, 80), None, 1, 1, "", 1, "", 1)] * 2 + [(None, None, None, None, None, None, None, None, None)]
    odd = spark.createDataFrame(rows, clashing)
    assert secrets.secret_spans(odd).count() == 3
    assert quality.good_documents(odd).columns == odd.columns
    assert line_templates.documents_without_repeats(odd).count() == 3
    assert sorted(r.doc_id or 0 for r in near_duplicates.one_of_each_class(odd).collect()) == [0, 1]


def test_columns_of_any_name_are_kept(spark):
    names = ["doc_id", "text", "lang", "source", "a.b", "dropped_lines", "copy_no", "doc", "u", "kept", "class_id", "lines"]
    rows = spark.createDataFrame([(i, prose(i, 80), "en", "s", *[7] * 8) for i in range(4)], names)
    whole = [quality.good_documents, line_templates.documents_without_repeats, near_duplicates.one_of_each_class]
    for keep in [*whole, mixing.mixed_documents]:
        got = keep(rows)
        assert got.columns == names
        assert all(tuple(r)[4:] == (7,) * 8 for r in got.collect())
    assert line_templates.drop_repeated_templates(rows).columns.count("dropped_lines") == 1
    assert mixing.mix_sources(rows).columns.count("copy_no") == 1


def test_long_ids_stay_exact_beside_a_null(spark):
    line = prose(3, 60)
    ids = [2**60 + 1, 2**60 + 2, None]
    docs = spark.createDataFrame([(i, line, "en", "s", 1) for i in ids], SCHEMA).coalesce(1)
    known = set(ids)
    assert {r.doc_id for r in near_duplicates.similar_texts(docs).collect()} == known
    assert {r.class_id for r in near_duplicates.similar_texts(docs).collect()} == {2**60 + 1}
    dropped = {r.doc_id: r.dropped_lines for r in line_templates.drop_repeated_templates(docs).collect()}
    assert dropped == {None: 0, 2**60 + 1: 1, 2**60 + 2: 1}


def test_a_listing_of_many_hashes_is_scanned_in_linear_time(spark):
    """Made-up hashes, some of them announced, and tokens that announced secrets cut into stretches."""
    rng = random.Random(8)
    lines = [f"{rng.getrandbits(256):064x}" for _ in range(50_000)]
    start = time.monotonic()
    row = secrets.secret_spans(documents(spark, ["\n".join(lines)])).first()
    assert time.monotonic() - start < 60 and row.n_hex == 50_000
    assert row.spans == ",".join(f"hex:{65 * i}:{65 * i + 64}" for i in range(50_000))
