"""Mixing, sharding, archive, main text, packing, vector search and the pipeline on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
import time
import zlib

import numpy as np
import pytest
from ledgerflow.llm import main_text, mixing, packing, sharding, vector_search, warc
from tests.llm.test_text_operators import documents, prose

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_mixing_reaches_the_target_weights(spark):
    rows = [(i, f"t{i}", None, "big" if i < 2700 else "small", 1) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    mixed = mixing.mix_sources(docs, {"big": 1, "small": 3}).collect()
    share = sum(r.source == "small" for r in mixed) / len(mixed)
    assert abs(share - 0.75) < 0.05 and abs(len(mixed) - 3000) < 350
    assert len({(r.doc_id, r.copy_no) for r in mixed}) == len(mixed)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_poisson_counts_invert_the_distribution(spark):
    u = [0.0, 0.1353, 0.1354, 0.5, 0.9999999]
    rows = spark.createDataFrame([(x,) for x in u], "u double")
    got = [r[0] for r in rows.select(mixing.poisson_count(mixing.F.lit(2.0), rows.u)).collect()]
    at_most = [sum(math.exp(-2) * 2**j / math.factorial(j) for j in range(k + 1)) for k in range(30)]
    assert got == [next(k for k in range(30) if at_most[k] > x) for x in u]


def test_large_poisson_counts_follow_the_normal_law(spark):
    rates = [450.0, 1e4, 1e9]
    for rate in rates:
        rows = spark.createDataFrame([(x,) for x in (0.15865525, 0.5, 0.84134475)], "u double")
        low, middle, high = [r[0] for r in rows.select(mixing.poisson_count(mixing.F.lit(rate), rows.u)).collect()]
        assert abs(middle - rate) <= 1 and abs(high - low - 2 * math.sqrt(rate)) <= 2 + 1e-4 * math.sqrt(rate)


def test_copies_of_one_document_are_made_by_many_tasks(spark):
    rows = spark.createDataFrame([("a", 0.5, 25_000), ("b", 0.25, 3), ("c", 0.75, 0)], "doc string, u double, copies long")
    copies = mixing.exploded_copies(rows, 25_000.0).withColumn("task", mixing.F.spark_partition_id())
    found = sorted((r.doc, r.copy_no) for r in copies.collect())
    assert found == [("a", i) for i in range(25_000)] + [("b", i) for i in range(3)]
    assert copies.groupBy("task").count().agg({"count": "max"}).first()[0] < 15_000


def test_shards_are_exact_and_slots_gapless(spark):
    docs = documents(spark, [None, "", "é"] + [f"t{i}" for i in range(998)]).repartition(7)
    rows = sharding.sharded_documents(docs).collect()
    by_shard = {}
    for r in rows:
        by_shard.setdefault(r.shard, []).append(r.slot)
    assert sorted(map(len, by_shard.values())) == [62] * 7 + [63] * 9
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows}[2] == (3, zlib.crc32("é".encode()))
    matrix = sharding.communication_matrix([5, 0, 100, 17], 4, 1)
    assert matrix.sum(axis=1).tolist() == [5, 0, 100, 17] and sorted(matrix.sum(axis=0)) == [30, 30, 31, 31]


def test_archive_round_trip(spark, tmp_path):
    rows = [(1, "http://a", "<p>é"), (2, "b\r\nX: y", "<p>é"), (3, None, None), (4, "c", ""), (None, "d", "<p>é"), (5, "e", "z" * 10**6)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archive(pages, f"{tmp_path}/archive")
    stored = warc.read_archive(spark, f"{tmp_path}/archive")
    got = {r.page_id: r for r in stored.withColumn("record", warc.record_bytes()).collect()}
    assert spark.read.parquet(f"{tmp_path}/archive/payloads").count() == 3
    for page_id, _, html in rows:
        payload = (html or "").encode()
        assert bytes(got[page_id].payload) == payload
        assert got[page_id].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        head, _, block = bytes(got[page_id].record).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        assert int(fields["Content-Length"]) == len(block) - 4
    described = {r.page_id: (r.record_type, r.refers_to) for r in warc.archived_pages(pages).collect()}
    assert described == {1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None), None: ("response", None), 5: ("response", None)}


def page(i, main="article"):
    rng = random.Random(i)
    text = [" ".join(rng.choices(["sun", "rain", "wind", "cloud"], k=rng.randint(3, 40))) + "." for _ in range(4)]
    side = '<nav><ul><li><a href="/">Home</a><li><a href="/x">News</a></ul></nav><div class="ad">Buy this now.</div>'
    body = "".join(f"<p>{t.replace('rain', '<b>rain</b>')}" for t in text)
    end = "<div class='comments'><p>I like this very much, thank you.</div><footer>&copy; Site</footer>"
    return f"<title>T</title><script>a='<p>';</script>{side}<{main}>{body}</{main}>{end}", "\n".join(text)


def test_main_text_of_unseen_pages(spark):
    made = [page(i) for i in range(60)] + [page(i, "div") for i in range(60, 70)]
    rows = [(i, "u", html) for i, (html, _) in enumerate(made)] + [(100, None, None), (None, None, ""), (101, "u", "<p" * 1000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in main_text.extract_main_text(pages, training_pages=30).collect()}
    right = sum(got[i] == text for i, (_, text) in enumerate(made))
    assert right >= 65
    assert got[100] == "" and got[None] == ""


def test_packing_is_a_round_trip_with_little_padding(spark):
    texts = [None, "", "a<|endoftext|>b"] + [prose(i, random.Random(i).randint(1, 900)) for i in range(200)]
    rows = packing.pack_documents(documents(spark, texts), TOKENIZER, window=512).collect()
    from tokenizers import Tokenizer

    tokenizer, held = Tokenizer.from_file(TOKENIZER), {}
    for r in rows:
        held.setdefault(r.sequence_id, []).append((r.offset, r.length))
        ids = np.array([*tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 1], dtype="<u4")
        assert r.doc_tokens == len(ids)
        assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes())
    for pieces in held.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 512
    total = sum(r.length for r in rows)
    assert sum(n for n in {(r.doc_id): r.doc_tokens for r in rows}.values()) == total
    assert len(held) <= -(-total // 512) + 1


@pytest.mark.parametrize("counts, capacity, best", [({5: 2, 3: 1}, 11, 10), ({7: 9}, 6, 0), ({4: 3, 9: 1}, 12, 12), ({}, 5, 0)])
def test_fullest_subset(counts, capacity, best):
    used = packing.fullest_subset(counts, capacity)
    assert sum(x * n for x, n in used.items()) == best and all(n <= counts[x] for x, n in used.items())


def test_nearest_vectors_reach_the_recall(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(40, 16))
    vectors = (centres[rng.integers(0, 40, 3000)] + 0.3 * rng.normal(size=(3000, 16))).astype(np.float32)
    vectors[:900] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [None] * 16), (None, [1.0] * 16), (5080, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {}
    for r in vector_search.neighbours_of_every_twentieth(table).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    exact, found = vectors.astype(float) @ vectors.astype(float).T, 0
    assert sorted(got) == list(range(0, 3000, 20))
    for query, ids in got.items():
        scores = exact[query].copy()
        scores[query] = -np.inf
        best = np.lexsort((np.arange(3000), -np.round(scores, 9)))[:20]
        found += len(set(best) & set(ids))
        assert len(ids) == 20
    assert found >= 0.9 * 20 * len(got)


def test_equal_scores_go_to_the_smaller_ids(spark):
    ids = random.Random(4).sample(range(1, 10_000), 400)
    rows = [(i, [1.0, float(n)]) for n, i in enumerate(ids)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    asked = spark.createDataFrame([(0, [1.0, 0.0])], table.schema)
    got = vector_search.nearest_vectors(table, asked, k=5, recall=1.0, leaf_rows=500).orderBy("rank").collect()
    assert [r.vec_id for r in got] == sorted(ids)[:5]


def test_odd_markup_is_read_in_linear_time():
    """Made-up pages of about a megabyte, each of which could make a parser look at the same text again and again."""
    pages = ["<p" * 500_000, "if a <b and c " * 70_000, '<b a="' * 150_000 + ">", "<div>x" * 100_000, "<!--" * 250_000]
    start = time.process_time()
    blocks = [main_text.leaf_blocks(page) for page in pages]
    assert time.process_time() - start < 30
    assert [len(b) for b in blocks] == [1, 1, 0, 100_000, 0] and blocks[1][0][0] == ("if a <b and c " * 70_000).strip()
    quoted = "<p title='a > b' id=x>One<img alt=\"<p>\"> it's <b>two</b>"
    assert [text for text, _ in main_text.leaf_blocks(quoted)] == ["One it's two"]


def test_only_the_training_pages_reach_the_driver(spark):
    rows = [(i, "u", page(i)[0] + "<!--" + "x" * 20_000) for i in range(400)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(20)
    asked = []
    trained = main_text.train
    main_text.train = lambda sample: asked.extend(sample) or trained(sample)
    try:
        main_text.extract_main_text(pages.union(pages), training_pages=5)
    finally:
        main_text.train = trained
    assert len(asked) == len(set(asked)) == 5


def test_long_white_space_has_the_ids_of_the_tokenizer():
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(TOKENIZER)
    for text in ("one" + " " * 2_000_000 + "two", "\n" * 1_500_000 + "x", "a  b\t\n c", "x" * 100_000):
        assert packing.token_ids(text, TOKENIZER) == whole.encode(text, add_special_tokens=False).ids


def test_samples_are_bounded(spark):
    rows = spark.range(20_000).selectExpr("id as row", "array(double(id)) as vector")
    assert 800 < len(vector_search.drawn_rows(rows, "row", 20_000, 1000)) < 1200
    assert len(vector_search.drawn_rows(rows, "row", 20_000, 20_000)) == 20_000
