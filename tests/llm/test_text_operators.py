"""Text operators against brute force, on small made-up texts with odd rows among them."""

import hashlib
import os
import pickle
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tidemark.llm.language import LanguageModel, drop_unknown_languages, identify_languages, train
from tidemark.llm import tokens
from tidemark.llm.mixing import mix, mix_plan
from tidemark.llm.near_dedup import drop_near_duplicates, near_duplicates
from tidemark.llm.packing import pack_documents
from tidemark.llm.words import shingle_hashes

SCHEMA = "doc_id long, text string, lang string, source string, kept string, component_id string"


def made_up_texts():
    """Invented texts: near and exact copies, repeats, empty, null and one long text."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcdefghij") for _ in range(draw.randint(1, 6)))
    texts = [None, "", " \n\t ", "one", "ONE", "one two", "one  two", "é à", "1234 !!"]
    for _ in range(12):
        base = [word() for _ in range(draw.choice([4, 40, 120]))]
        for _ in range(draw.choice([1, 3, 9])):
            copy = list(base)
            for _ in range(draw.randint(0, 3)):
                copy[draw.randrange(len(copy))] = word()
            texts.append(draw.choice([" ", "\n "]).join(copy))
    return [*texts, texts[-1], " ".join(word() for _ in range(30_000))]


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(6)
    found = [(i, text, ["en", "fr", None][i % 3], draw.choice(["a", "b", "é", None]), "x", "y") for i, text in enumerate(made_up_texts())]
    draw.shuffle(found)
    return found


@pytest.fixture(scope="module")
def docs(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs") / "t.parquet")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def no_docs(spark, docs, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("none") / "t.parquet")
    docs.limit(0).write.parquet(path)
    return spark.read.schema(docs.schema).parquet(path)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowest_reachable(nodes, links):
    least = {n: n for n in nodes}
    while True:
        before = dict(least)
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
        if least == before:
            return least


def test_shingles_are_those_of_the_words():
    texts = ["a b c d", "A  b\nc D", "a b", "b a", None, "", "a b c", "ab c d"]
    values, bounds = shingle_hashes(pa.array(texts), 3)
    sets = [frozenset(values[a:b].tolist()) for a, b in zip(bounds[:-1], bounds[1:])]
    assert [len(s) for s in sets] == [2, 2, 1, 1, 0, 0, 1, 1]
    assert sets[0] == sets[1] and sets[6] < sets[0] and sets[2] != sets[3] and sets[7] != sets[6]


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "u long, v long")).collect()}
    want = lowest_reachable({*range(41), *range(100, 130)}, [x for x in links if x[0] is not None])
    assert got == {n: c for n, c in want.items() if n != c}


def test_near_duplicates_match_all_pairs(docs, rows):
    sets = {}
    for i, text, *_ in rows:
        own = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(own[k : k + 3]) for k in range(len(own) - 2)} if len(own) > 2 else {tuple(own)} if own else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    want = lowest_reachable(sets, links)
    got = near_duplicates(docs, width=3, percent=85, bands=24, rows=6).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {i: (len(s), want[i], want[i] == i) for i, s in sets.items()}
    assert len(got) == len(rows) and len(set(want.values())) < len(rows) - 10


def test_exact_duplicates_even_when_digests_collide(docs, rows):
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    want = {i: (min(g), len(g), i == min(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    for digest in (lambda t: F.sha2(t, 256), lambda t: F.length(t).cast("string")):
        got = exact_duplicates(docs, digest=digest).collect()
        assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in got} == want
        assert len(got) == len(rows)


def test_language_of_texts_not_seen_before(spark):
    sample = {"ab": "abba baba abab bbaa " * 20, "cd": "cddc dcdc ccdd ddcd " * 20}
    model = LanguageModel(sample)
    got = model.predict(["baab abba", "DCCD, cddc!", "", None, "12 !!", "z", "ab" * 2000 + " cd"])
    assert got[0] == ["ab", "cd", "und", "und", "und", "ab", "ab"]
    assert all(0 <= s <= 1 for s in got[1])


def test_phrases_are_the_longest_known_ones_in_any_script():
    """One language has 26 letters, the other 6000; texts are cut by plain substring search to compare."""
    draw = np.random.default_rng(5)
    latin = "".join(draw.choice(list("abcdefghijklmnopqrstuvwxyz "), 3000))
    signs = "".join(chr(0x4E00 + int(c)) for c in draw.zipf(1.3, 9000) % 6000)
    samples = {"latin": latin, "signs": signs}
    model = LanguageModel(samples)
    assert len(pickle.dumps(model)) < 2_000_000
    texts = [latin[5:90] + signs[7:50], signs[100:220], "qq zz" + signs[::40][:90], "é" + latin[::9][:200], ""]

    def cut(text, known):
        count, phrase = 0, ""
        for c in text:
            if not phrase or phrase + c not in known:
                count, phrase = count + 1, ""
            phrase = phrase + c if c in known else ""
        return count

    one_gap = lambda text: re.sub(" +", " ", text).lstrip()
    expected = [[cut(one_gap(t), one_gap(samples[language])) for language in model.languages] for t in texts]
    assert model.phrases(*model.encode(texts)).tolist() == expected
    assert model.predict(texts)[0] == ["latin", "signs", "signs", "latin", "und"]


def test_languages_ignore_columns_named_like_their_results(spark):
    docs = spark.createDataFrame([(1, "some words", "x", "zz", 9), (2, "ogni parola", "y", None, 9)], "doc_id int, text string, lang string, lang_pred string, score int")
    got = identify_languages(docs, train(docs)).orderBy("doc_id").collect()
    assert [(r.doc_id, r.lang_pred) for r in got] == [(1, "x"), (2, "y")] and all(0.5 < r.score <= 1 for r in got)


def test_copies_and_common_openings_do_not_crowd_out_a_language(spark):
    # Made-up texts: one is there 300 times, and 300 more share its long opening.
    opening = "zzz yyy " * 30
    texts = [opening] * 300 + [opening + f"{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10 % 10]}{'uvw'[i // 100]} " * 100 for i in range(300)]
    docs = spark.createDataFrame([(t, "x") for t in texts] + [("other words", "y")], "text string, lang string")
    model = train(docs)
    words = {f"{a}{b}{c}" for a in "abcdefghij" for b in "klmnopqrst" for c in "uvw"}
    learnt = sum(model.phrases(*model.encode([w]))[0, 0] == 1 for w in words)
    assert model.languages == ["x", "y"] and learnt > 120


def test_texts_with_letters_stay_when_no_row_has_a_language(spark):
    # Made-up rows, none of them labelled.
    rows = [(1, "some words", None), (2, "É", None), (3, "12 !!", None), (4, "", None), (5, None, None), (6, "7 x", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in drop_unknown_languages(docs).collect()) == [1, 2, 6]


@pytest.mark.parametrize("text", ["abcabc xyz", "aaaa", "cab bac zzz abcab"])
def test_phrases_are_the_longest_that_the_sample_has(text):
    sample = "abcab cabba aab"
    model = LanguageModel({"x": sample})
    at = count = 0
    while at < len(text):
        size = 1
        while at + size < len(text) and text[at : at + size + 1] in sample:
            size += 1
        at, count = at + size, count + 1
    assert model.phrases(*model.encode([text])).tolist() == [[count]]


def test_mix_meets_targets_and_equals_its_plan(docs, rows):
    size = {i: len(words(t)) for i, t, *_ in rows}
    source = {r[0]: r[3] for r in rows}
    plan = mix_plan(docs).collect()
    taken, total, target = defaultdict(int), defaultdict(int), {}
    for r in plan:
        taken[source[r.doc_id]] += r.taken
        total[source[r.doc_id]] += r.size
        target[source[r.doc_id]] = r.target
        assert r.size == size[r.doc_id] and r.taken <= 2 * r.size
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    for s in total:
        largest = max(n for i, n in size.items() if source[i] == s)
        assert target[s] <= 2 * total[s] + 1e-6 and abs(taken[s] - target[s]) <= largest / 2 + 1
    mixed = mix(docs)
    assert mixed.columns == docs.columns
    counts = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert counts == {r.doc_id: r.times for r in plan if r.times}


def test_no_document_is_taken_more_than_twice(spark):
    """Made-up sources of which one is taken twice in full, with documents that have no words."""
    texts = [(i, "a b c", "large") for i in range(60)] + [(100 + i, "x" if i else "", "small") for i in range(12)] + [(200 + i, "", "small") for i in range(40)]
    counts = mix(spark.createDataFrame(texts, "doc_id long, text string, source string"), weights=(1, 5)).groupBy("doc_id", "source").count().collect()
    assert {r["count"] for r in counts if r.source == "small"} == {2}


def test_forgotten_words_are_tokenized_again(monkeypatch):
    monkeypatch.setattr(tokens, "KEPT_WORDS", 40)
    tokenizer = tokens.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for part in range(8):
        texts = [f"often word{i} and number{i * 7}" for i in range(part * 10, part * 10 + 15)]
        ids, starts = tokenizer.encode(pa.array(texts))
        for text, a, b in zip(texts, starts[:-1], starts[1:]):
            assert ids[a:b].tolist() == tokenizer.tokenizer.encode(text, add_special_tokens=False).ids
    assert len(tokenizer.words) < 100


def test_packing_keeps_every_token_once(docs, rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    got = pack_documents(docs, window=256).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text, *_ in rows:
        ids, at = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"), 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at : at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    for own in sequences.values():
        at = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 256
    assert sum(r.length for r in got) > 0.9 * 256 * len(sequences)


def test_empty_tables_give_empty_results(no_docs):
    for operator in (near_duplicates, exact_duplicates, mix_plan, mix, pack_documents, drop_near_duplicates, drop_exact_duplicates, drop_unknown_languages):
        assert operator(no_docs).count() == 0, operator.__name__
    assert identify_languages(no_docs, train(no_docs)).count() == 0


def test_repeated_rows_and_null_ids(spark, tmp_path):
    same = [(1, "some words that are here twice"), (1, "some words that are here twice"), (None, "some words that are here twice"), (None, None)]
    path = str(tmp_path / "t.parquet")
    spark.createDataFrame([(*r, None, None) for r in same], "doc_id long, text string, lang string, source string").write.parquet(path)
    docs = spark.read.parquet(path)
    assert drop_exact_duplicates(docs).count() == 2
    assert near_duplicates(docs).where("kept").count() == 4
    assert mix_plan(docs).count() == 4 and pack_documents(docs).count() == 4
    assert identify_languages(docs, train(docs)).where("lang_pred = 'und'").count() == 4
