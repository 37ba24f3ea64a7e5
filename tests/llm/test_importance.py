"""Importance resampling against a plain version that sorts all scores."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from tidemark.llm.importance import resample


def features(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    return len(words), [*words, *map(" ".join, zip(words, words[1:]))]


def expected(docs, target, percent, least_words, buckets=10_000, seed=7):
    """(doc_id, n_features, weight, score, rank) of all documents."""
    code = lambda f: zlib.crc32(f.encode()) % buckets
    corpus = Counter(code(f) for _, t in docs for f in features(t)[1])
    wished = Counter(code(f) for t in target for f in features(t)[1])
    s, t = sum(corpus.values()), sum(wished.values())
    rows, fit = [], []
    for i, text in docs:
        words, own = features(text)
        gains = [math.floor(1000 * math.log((wished[b] + 1) * (s + buckets) / ((corpus[b] + 1) * (t + buckets)))) for b in map(code, own)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows.append([i, len(own), weight, score, None])
        if words >= least_words:
            fit.append(rows[-1])
    for rank, row in enumerate(sorted(fit, key=lambda r: (-r[3], r[0], r[1]))[: len(fit) * percent // 100], 1):
        row[4] = rank
    return sorted(map(tuple, rows), key=str)


def invented_docs():
    """Made-up texts with words of all lengths and scripts."""
    draw = random.Random(5)
    words = ["the", "The", "a-b", "x" * 31, "y" * 32, "z" * 33, "w" * 300, "été", "語" * 40, "1,000", "don't", "q"]
    docs = [(i, draw.choice([" ", ". ", "\n"]).join(draw.choices(words, k=draw.randint(0, 60)))) for i in range(900)]
    return [*docs, (900, None), (901, ""), (902, "..."), (903, "long " * 40_000)]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_draw_equals_plain_version(spark):
    docs, target = invented_docs(), ["the q the q", "été", None, "y" * 32]
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, rank int, score string").repartition(7)
    wanted = spark.createDataFrame([(t, "x") for t in target], "text string, doc_id string")
    got = rows(resample(table, wanted))
    assert got == expected(docs, target, 25, 20)
    assert sum(r[4] is not None for r in got) > 100


def test_repeated_rows_and_ties(spark):
    docs = [(i % 5, "one two three") for i in range(40)]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    wanted = spark.createDataFrame([("two",)], "text string")
    for percent in (0, 1, 30, 55, 100):
        assert rows(resample(table, wanted, percent, 2)) == expected(docs, ["two"], percent, 2)


def test_nulls_and_empty_tables(spark):
    table = spark.createDataFrame([(None, "one two"), (1, "one two"), (2, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in resample(table, table.limit(0), 100, 1).collect()}
    assert (got[None].score, got[None].rank, got[1].rank, got[2].rank, got[2].n_features) == (None, None, 1, None, 0)
    assert resample(table.limit(0), table, 100, 1).count() == 0
