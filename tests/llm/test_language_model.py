"""The Pitman-Yor model: exact token figures, proper probabilities, seating and gain over word counts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import language_model as lm


def tokens(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", text), None]


def invented_texts(n=600):
    """Made-up texts in two vocabularies with many rare words, so that earlier words tell what may follow."""
    draw = random.Random(8)
    texts = []
    for i in range(n):
        side = draw.choice("xy")
        words = [draw.choice([f"The{side}", f"of{side}", f"{side}{int(draw.paretovariate(0.7)) % 9000}"]) for _ in range(draw.randint(1, 90))]
        texts.append(" ".join(words))
    return [*texts, None, "", " \n", "x1 " * 30_000, "é 語"]


def scores(spark, texts, learn="doc_id % 5 != 1"):
    table = spark.createDataFrame([(i, t, 0.5, b"") for i, t in enumerate(texts)], "doc_id long, text string, score double, words binary")
    return {r.doc_id: r for r in lm.score_texts(table.repartition(5), F.expr(learn)).collect()}


def test_token_figures_are_exact(spark, monkeypatch):
    # Small blocks and groups, and few words counted in the matrix, as in a large corpus.
    monkeypatch.setattr(lm, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(lm, "GROUP_TOKENS", 5_000)
    monkeypatch.setattr(lm, "FREQUENT_SHARE", 1 / 300)
    texts = invented_texts()
    got = scores(spark, texts)
    counts = Counter(w for i, t in enumerate(texts) if i % 5 != 1 for w in tokens(t))
    n, types = sum(counts.values()), len(counts)
    assert sorted(got) == list(range(len(texts)))
    for i, text in enumerate(texts):
        own, row = tokens(text), got[i]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (i % 5 == 1, len(own), sum(w in counts for w in own), n)
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (types + 1))) for w in own))
        assert row.score < 0
    held = [r for r in got.values() if r.held_out]
    assert sum(r.score for r in held) > 0.93 * sum(r.base_score for r in held)
    again = scores(spark, texts)
    assert all(again[i].score == pytest.approx(r.score) for i, r in got.items())


def test_each_context_spreads_a_probability_of_one():
    draw = np.random.default_rng(1)
    common, words = 3, 200
    matrix = draw.poisson(draw.pareto(0.8, (words, 1)) * draw.random(2 * common + 1))
    matrix[:5] += 1
    matrix = matrix[matrix.sum(axis=1) > 0]
    model = lm.Model(int(matrix.sum()), len(matrix), 1, np.arange(common, dtype=np.uint64), np.arange(len(matrix), dtype=np.uint64), matrix.sum(axis=1), matrix.sum(axis=0), matrix)
    model.seat_frequent(np.zeros(2 * common + 2))
    own, parent, root = model.values
    for context in range(2 * common + 1):
        known = model.chances(np.full(len(matrix), context), own[:, context], parent[:, context], root)
        unknown = model.chances(np.array([context]), np.zeros(1), np.zeros(1), np.zeros(1))
        assert known.min() > 0 and unknown[0] > 0
        assert known.sum() + unknown[0] == pytest.approx(1)


def test_rare_words_tell_what_follows(spark):
    # Made-up texts of 2,000 rare pairs: the second word follows from the first alone.
    draw = random.Random(3)
    texts = [" ".join(f"the key{i} lock{i}" for i in draw.choices(range(2_000), k=40)) for _ in range(1_000)]
    fitting = " ".join(f"the key{i} lock{i}" for i in range(40))
    mixed = " ".join(f"the key{i} lock{39 - i}" for i in range(40))
    got = scores(spark, [*texts, fitting, mixed], "doc_id < 1000")
    assert got[1000].base_score == pytest.approx(got[1001].base_score)
    assert got[1000].score > got[1001].score + 40


def test_probabilities_after_a_rare_word_add_up_to_one():
    chance = np.array([0.5, 0.2, 0.2, 0.1])
    followed = np.array([0, 7, 1, 0])
    assert lm.after_word(chance, followed, np.full(4, 8), np.full(4, 2)).sum() == pytest.approx(1)
    assert lm.after_word(chance, np.zeros(4), np.zeros(4), np.zeros(4)) == pytest.approx(chance)


def test_seating_follows_the_exact_distribution():
    guests, fresh, discount = 8, 1.5, 0.7
    # ways[t]: summed weights of all ways to seat the guests at t tables.
    ways = np.array([0.0, fresh] + [0.0] * guests)
    for n in range(1, guests):
        t = np.arange(len(ways))
        ways = np.where(t <= n, ways * (n - discount * t), 0) + fresh * np.concatenate([[0], ways[:-1]])
    draw, last = np.random.default_rng(0), None
    for _ in range(40):
        last = lm.seat(np.full(100_000, guests), np.full(100_000, fresh), discount, draw, last)
    drawn = last.tables
    assert np.bincount(drawn, minlength=len(ways)) / len(drawn) == pytest.approx(ways / ways.sum(), abs=0.01)


def test_without_training_texts_or_rows(spark):
    got = scores(spark, ["one two", None], "cast(null as boolean)")
    assert {(r.held_out, r.n_known, r.train_tokens, r.score, r.base_score) for r in got.values()} == {(True, 0, 0, 0.0, 0.0)}
    assert lm.score_texts(spark.createDataFrame([], "doc_id long, text string"), F.lit(True)).count() == 0
