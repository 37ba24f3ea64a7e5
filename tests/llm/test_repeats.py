"""Periodic runs and collapsed texts against a brute-force search of all periods."""

import hashlib
import random
import re

import pytest

from tidemark.llm.repeats import collapse_repeats, repeat_report


def all_runs(words, least=24):
    """Every maximal stretch with smallest period q, at least ``least`` words and 3 q long."""
    found, n = {}, len(words)
    for q in range(1, n // 3 + 1):
        at = q
        while at < n:
            to = at
            while to < n and words[to] == words[to - q]:
                to += 1
            start, length = at - q, to - at + q
            if to > at and length >= max(least, 3 * q):
                found.setdefault((start, length), q)  # a longer period of the same stretch isn't its smallest
            at = to + 1
    return sorted((s, length, q) for (s, length), q in found.items())


def collapsed(words, runs):
    gone = {i for s, length, q in runs for i in range(s + q, s + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def invented_texts():
    """Made-up texts: periods of all sizes, nested and adjoining runs, near misses and odd white space."""
    draw = random.Random(3)
    texts = [None, "", " \t\n", "one", "a " * 23, "a " * 24, "a" + "\n\x0b a" * 40, "é ü 語 " * 9, "x " * 5000]
    for _ in range(400):
        text = []
        while draw.random() < 0.8:
            block = [draw.choice("abAB") for _ in range(draw.choice([1, 2, 3, 5, 7, 8, 9, 13, 16, 17, 33, 40]))]
            text += (block * 12)[: draw.randint(1, 6 * len(block))]
        texts.append(draw.choice([" ", "  ", "\n"]).join(text))
    return texts


@pytest.mark.parametrize("least", [24, 5])
def test_runs_equal_brute_force(spark, least):
    texts = [t for t in invented_texts() if len(t or "") < 3000]
    table = spark.createDataFrame([(i, t, [1], "x") for i, t in enumerate(texts)], "doc_id long, text string, runs array<int>, collapsed string")
    got = {r.doc_id: r for r in collapse_repeats(table, least).collect()}
    assert sorted(got) == list(range(len(texts)))
    several = 0
    for i, text in enumerate(texts):
        words = split(text)
        expected = all_runs(words, least)
        several += len(expected) > 1
        assert [tuple(r) for r in got[i].runs] == expected, text
        assert got[i].collapsed == collapsed(words, expected)
    assert several > 20


def test_report_names_the_strongest_run(spark):
    texts = invented_texts()
    table = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, texts[-1]])], "doc_id long, text string")
    got = {r.doc_id: r for r in repeat_report(table).collect()}
    for i, text in enumerate([*texts, texts[-1]]):
        words = split(text)
        runs = all_runs(words) if len(words) < 3000 else [(0, len(words), 1)]
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        row = got[i]
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *best)
        assert row.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert row.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(collapsed(words, runs).encode()).hexdigest()
    assert repeat_report(table.limit(0)).count() == 0
