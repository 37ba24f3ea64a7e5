"""Search, classifier, archive, sharding and preference operators on small made-up tables."""

import base64
import hashlib
import math
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidemark.llm import quality
from tidemark.llm.nearest import nearest
from tidemark.llm.preferences import format_preferences
from tidemark.llm.sharding import permuted, shard_documents
from tidemark.llm.web_archive import original_records, read_records, write_archive

VECTORS = "vec_id long, embedding array<float>, score string"


def test_nearest_finds_what_brute_force_finds(spark):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(12, 16)) * 3
    good = [(centres[i % 12] + draw.normal(size=16)).astype(np.float32).tolist() for i in range(900)]
    good += [good[0]] * 60  # one very common vector
    odd = [None, [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0]]
    table = [(i, v, "x") for i, v in enumerate([*good, *odd])]
    got = defaultdict(list)
    for r in nearest(spark.createDataFrame(table, VECTORS), F.col("vec_id") % 20 == 0).collect():
        got[r.query_id].append((r.rank, r.vec_id, r.score))
    vectors, hits = np.array(good, float), 0
    assert sorted(got) == list(range(0, len(good), 20))
    for q, found in got.items():
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(len(good)), -scores.round(9))) if i != q][:20]
        assert [r for r, _, _ in sorted(found)] == list(range(1, 21))
        assert all(s == pytest.approx(scores[i]) for _, i, s in found)
        hits += len({i for _, i, _ in found} & set(best))
    assert hits >= 0.95 * 20 * len(got)


def test_nearest_with_fewer_rows_than_asked_for(spark):
    few = spark.createDataFrame([(1, [1.0, 0.0], ""), (2, [2.0, 0.0], ""), (3, [2.0, 0.0], "")], VECTORS)
    got = nearest(few, F.lit(True)).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in got] == [(1, 2), (1, 3), (2, 3), (2, 1), (3, 2), (3, 1)]
    assert nearest(few.limit(0), F.lit(True)).count() == 0


def test_attention_gradients_match_differences():
    draw = np.random.default_rng(2)
    bags = [draw.normal(size=(n, quality.FEATURES)) for n in (1, 3, 2)]
    labels, bounds, rows = np.array([1.0, 0.0, 1.0]), np.array([0, 1, 4, 6]), np.concatenate(bags)
    model = quality.fit(bags, labels, passes=1)

    def loss():
        p = model.score(rows, bounds)
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    for name, gradient in model.gradients(rows, bounds, labels).items():
        weight = model.weights[name]
        at = np.unravel_index(np.abs(gradient).argmax(), weight.shape)
        weight[at] += 1e-5
        above = loss()
        weight[at] -= 2e-5
        assert (above - loss()) / 2e-5 == pytest.approx(gradient[at], rel=1e-3, abs=1e-8), name
        weight[at] += 1e-5


def test_quality_on_texts_held_out(spark):
    draw = np.random.default_rng(8)
    word = lambda: "".join(draw.choice(list("abcdefgh"), draw.integers(2, 7)))
    plain = lambda: " ".join(word() for _ in range(draw.integers(5, 300))) + "."
    junk = lambda: " ".join(word().upper() + "!!" for _ in range(draw.integers(100, 300)))
    rows = [(i, plain() + (" " + junk() if i % 3 == 0 else ""), None) for i in range(600)] + [(600, None, None), (601, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(400)] + [(600, None), (None, 1)], "doc_id long, quality int")
    got = {r.doc_id: r.score for r in quality.score_quality(docs, quality.train(docs, labels)).collect()}
    assert len(got) == 602 and all(0 <= s <= 1 for s in got.values())
    assert np.mean([(got[i] >= 0.5) == (i % 3 != 0) for i in range(400, 600)]) > 0.95
    untrained = quality.train(docs, labels.limit(0))
    assert quality.score_quality(docs, untrained).where("score = 0.5").count() == 602


def test_features_of_texts_without_words():
    features, bounds = quality.passage_features(pa.array(["", None, " \n", "a " * 100, " b"]))
    assert np.diff(bounds).tolist() == [1, 1, 1, 2, 1] and not features[:3].any()


def test_archive_gives_back_every_record(spark, tmp_path):
    pages = [(1, "http://a/", "<p>é</p>"), (2, None, None), (3, "http://c/\r\nX: y", ""), (4, "http://d/", "<p>é</p>"), (5, "http://e/", "\r\n\r\nWARC/1.1\r\n"), (6, "http://f/", "<p>é</p>")]
    folder = str(tmp_path / "archive")
    write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    html = {i: (h or "").encode() for i, _, h in pages}
    last = {h: i for i, h in html.items()}
    for r in read_records(spark, folder).collect():
        own = html[r.page_id]
        first = last[own] == r.page_id
        assert (r.payload_bytes, r.payload_digest) == (len(own), base64.b32encode(hashlib.sha1(own).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if first else ("revisit", last[own]))
    records = original_records(spark, folder).collect()
    assert sorted(r.page_id for r in records) == [1, 2, 3, 4, 5, 6]
    for r in records:
        head, _, rest = bytes(r.record).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        block, end = rest[: int(fields["Content-Length"])], rest[int(fields["Content-Length"]) :]
        assert end == b"\r\n\r\n" and bytes(r.payload) == html[r.page_id]
        assert block.partition(b"\r\n\r\n")[2] == (html[r.page_id] if fields["WARC-Type"] == "response" else b"")
    assert len({bytes(r.record).split(b"\r\n")[2] for r in records}) == 6


def test_header_text_in_an_address_is_no_header(spark, tmp_path):
    url = "http://a/?WARC-Refers-To: <urn:page:5>\r\nWARC-Refers-To: <urn:page:6>\r\n"
    pages = spark.createDataFrame([(1, url, "a"), (2, url, "b"), (3, None, "b")], "page_id long, url string, html string")
    write_archive(pages, str(tmp_path / "a"))
    assert {r.page_id: r.refers_to for r in read_records(spark, str(tmp_path / "a")).collect()} == {1: None, 2: 3, 3: None}


def test_short_payloads_are_always_responses(spark, tmp_path):
    pages = spark.createDataFrame([(1, None, "ab"), (2, None, "ab"), (3, None, "abc"), (4, None, "abc")], "page_id long, url string, html string")
    write_archive(pages, str(tmp_path / "a"), least_bytes=3)
    assert [r.page_id for r in read_records(spark, str(tmp_path / "a")).where("record_type = 'revisit'").collect()] == [3]


@pytest.mark.parametrize("rows", [1, 2, 3, 5, 17, 100, 1009])
def test_permutation_covers_every_number_once(spark, rows):
    got = [r.at for r in spark.range(rows).select(permuted(F.col("id"), rows, 3).alias("at")).collect()]
    assert sorted(got) == list(range(rows))
    assert rows < 100 or got != sorted(got)


def test_shards_are_even_and_gapless(spark):
    texts = [(i, None if i % 50 == 0 else "é" * (i % 9), 1) for i in range(997)] + [(5, "again", 1)] * 6 + [(None, None, 1)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, shard int")
    got = shard_documents(docs).collect()
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(40)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} <= {math.floor(1004 / 40), math.ceil(1004 / 40)}
    assert sorted(got, key=str) == sorted(shard_documents(docs.repartition(7)).collect(), key=str)
    one = next(r for r in got if r.doc_id == 7)
    assert (one.size, one.text_crc32) == (30, zlib.crc32(("é" * 7).encode()))
    assert shard_documents(docs.limit(0)).count() == 0


def test_preferences_share_one_prompt(spark):
    """The turns are made up for the test."""
    ask, good, bad, more = ("user", "How?"), ("assistant", "So."), ("assistant", "No."), ("user", None)
    sides = {1: ([ask, good, more], [ask, bad]), 2: ([ask, good], [ask, good]), 3: ([good], []), 4: ([ask] * 600 + [good], [ask] * 600 + [bad])}
    rows = [(pair, side, i, role, text, "x") for pair, both in sides.items() for side, turns in zip(("chosen", "rejected"), both) for i, (role, text) in enumerate(turns)]
    rows += [rows[0], (None, "chosen", 0, "user", "x", "x"), (1, None, 0, "user", "x", "x")]
    got = defaultdict(list)
    for r in format_preferences(spark.createDataFrame(rows, "pair_id long, side string, turn int, role string, text string, prompt string")).orderBy("pair_id", "piece").collect():
        got[r.pair_id].append(r)
    assert sorted(got) == [1, 2, 3, 4] and [len(got[i]) for i in (1, 2, 3, 4)] == [1, 1, 1, 3]
    first = got[1][0]
    assert first.prompt == "<|user|>\nHow?<|end|>\n"
    assert first.chosen == "<|assistant|>\nSo.<|end|>\n<|user|>\n<|end|>\n" and first.rejected == "<|assistant|>\nNo.<|end|>\n"
    at, trained = 0, ""
    for run in first.chosen_mask:
        trained += first.chosen[at : at + run.length] if run.train else ""
        at += run.length
    assert at == len(first.chosen) and trained == "So.<|end|>\n"
    assert got[2][0].chosen == got[2][0].rejected == "" and got[3][0].rejected == "" and got[3][0].prompt == ""
    assert "".join(r.prompt for r in got[4]).count("How?") == 600 and "".join(r.rejected for r in got[4]) == first.rejected
