"""Language identification by cross-parsing with suffix automata.

Each language's training text becomes a suffix automaton, which accepts every substring
of it. A text is cut, from left to right, into the longest phrases that a language's
automaton accepts. Text of the same language needs few, long phrases; the language that
needs the fewest wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tidemark.llm.shared import fold, slices

UNKNOWN = "und"
#: Texts are parsed in pieces of so many letters, side by side; a cut adds one phrase for every language alike.
PIECE = 256
GAP, STRANGE = 0, 1  # symbols: anything between words; a letter that no training text has


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """The automaton of all substrings: each state's next states by symbol; state 0 is the start."""
    follow, link, length, last = [{}], [-1], [0], 0
    for s in symbols:
        new = len(follow)
        follow.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and s not in follow[at]:
            follow[at][s] = new
            at = link[at]
        if at >= 0:
            to = follow[at][s]
            if length[to] == length[at] + 1:
                link[new] = to
            else:
                copy = len(follow)
                follow.append(dict(follow[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                while at >= 0 and follow[at].get(s) == to:
                    follow[at][s] = copy
                    at = link[at]
                link[to] = link[new] = copy
        last = new
    return follow


class SparseRows:
    """Rows with few filled cells each, laid over one another in one array.

    A row's cells start at an offset where all of them fall on free places, so memory grows
    with the filled cells and not with the alphabet. ``owner`` tells whose cell a place holds.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, height: int, width: int):
        """Cells in order of their rows; ``values`` are positive, since 0 stands for an empty cell."""
        filled = np.bincount(rows, minlength=height)
        room = 3 * len(rows) + 1
        while not self._place(rows, columns, values, filled, room, width):
            room *= 2

    def _place(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, filled: np.ndarray, room: int, width: int) -> bool:
        """Try offsets for the fullest rows first; false if some row finds no room."""
        draw = np.random.default_rng(0)
        self.offset = np.zeros(len(filled), np.int32)
        self.owner = np.full(room + width, -1, np.int32)
        self.value = np.zeros(room + width, np.int32)
        most = int(filled.max(initial=0))
        while most:
            least = most // 2 + 1
            left = np.flatnonzero((filled[rows] >= least) & (filled[rows] <= most))
            for _ in range(200):
                if not len(left):
                    break
                self.offset[rows[left]] = draw.integers(0, room, len(filled))[rows[left]]
                place = self.offset[rows[left]] + columns[left]
                free = self.owner[place] < 0
                first = np.zeros(len(left), bool)
                first[np.unique(place, return_index=True)[1]] = True
                clash = np.zeros(len(filled), bool)
                clash[rows[left[~(free & first)]]] = True
                fits = ~clash[rows[left]]
                self.owner[place[fits]] = rows[left[fits]]
                self.value[place[fits]] = values[left[fits]]
                left = left[~fits]
            if len(left):
                return False
            most = least - 1
        return True

    def get(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """The cells' values, 0 where a cell is empty."""
        place = self.offset[rows] + columns
        return np.where(self.owner[place] == rows, self.value[place], 0)


def have_letters(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which of the encoded texts have a letter."""
    if len(starts) < 2:
        return np.zeros(0, bool)
    return np.add.reduceat(np.append(symbols != GAP, False), starts[:-1]) * (np.diff(starts) > 0) > 0


class LanguageModel:
    """Automata of several languages over one alphabet, which parse many texts at once."""

    def __init__(self, samples: dict[str, str]):
        """``samples``: training text by language."""
        self.languages = sorted(samples)
        letters = sorted({c for text in samples.values() for c in text.lower() if c.isalpha()})
        self.symbol = {ord(c): i + 2 for i, c in enumerate(letters)}
        self.alphabet = len(letters) + 2
        # The start of an automaton is left only when a phrase begins, so starts have full rows of their own.
        self.first = np.zeros((len(samples), self.alphabet), np.int32)
        cells, size = [np.zeros((3, 0), np.int32)], 1
        for number, language in enumerate(self.languages):
            symbols, _ = self.encode([samples[language]])
            start, *others = suffix_automaton(symbols.tolist())
            # State k of an automaton is numbered size + k - 1 among all; 0 is "between phrases" and has no cells.
            self.first[number, list(start)] = np.array(list(start.values()), np.int32) + size - 1
            own = np.array([(state, symbol, to - 1) for state, row in enumerate(others) for symbol, to in row.items()], np.int32)
            cells.append(own.reshape(-1, 3).T + np.array([[size], [0], [size]], np.int32))
            size += len(others)
        self.follow = SparseRows(*np.concatenate(cells, axis=1), size, self.alphabet)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of all texts, each run of non-letters being one gap, and where each text starts."""
        lowered = [(t or "").lower() for t in texts]
        codes = np.frombuffer("".join(lowered).encode("utf-32-le", "replace"), np.uint32)
        starts = np.cumsum([0, *map(len, lowered)])
        kinds = np.full(int(codes.max()) + 1 if len(codes) else 1, GAP, np.int32)
        for c in np.flatnonzero(np.bincount(codes, minlength=1)).tolist():
            kinds[c] = self.symbol.get(c, STRANGE if chr(c).isalpha() else GAP)
        symbols = kinds[codes]
        keep = symbols != GAP
        keep[1:] |= symbols[:-1] != GAP
        firsts = starts[:-1][starts[:-1] < starts[1:]]
        keep[firsts] = symbols[firsts] != GAP
        kept = np.concatenate([[0], np.cumsum(keep)])
        return symbols[keep], kept[starts]

    def phrases(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Row per text, column per language: the number of longest phrases."""
        counts = np.diff(starts)
        pieces = -(-counts // PIECE)
        text = np.repeat(np.arange(len(counts)), pieces)
        number = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        begin = starts[:-1][text] + number * PIECE
        length = np.minimum(PIECE, starts[1:][text] - begin)
        order = np.argsort(-length, kind="stable")
        text, begin, length = text[order], begin[order], length[order]
        state = np.zeros((len(self.languages), len(text)), np.int32)
        found = np.zeros(state.shape, np.int32)
        active = np.searchsorted(-length, -np.arange(length[0] if len(length) else 0), side="left")
        for step, n in enumerate(active.tolist()):
            now = symbols[begin[:n] + step]
            to = self.follow.get(state[:, :n], now)
            ended = to == 0
            if ended.any():
                # A symbol that the language lacks is a phrase of its own.
                to = np.where(ended, self.first[:, now], to)
                found[:, :n] += ended
            state[:, :n] = to
        total = np.zeros((len(counts), len(self.languages)), np.int64)
        np.add.at(total, text, found.T)
        return total

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The language of each text and how sure that is, from 0 to 1; ties go to the first name."""
        symbols, starts = self.encode(texts)
        lettered = have_letters(symbols, starts)
        if not self.languages:
            return [UNKNOWN] * len(texts), [0.0] * len(texts)
        phrases = np.maximum(self.phrases(symbols, starts), 1)
        best = phrases.argmin(axis=1)
        weight = (phrases.min(axis=1, keepdims=True) / phrases) ** 4.0
        sure = np.where(lettered, 1 / weight.sum(axis=1), 0.0)
        return [self.languages[i] if ok else UNKNOWN for i, ok in zip(best, lettered)], sure.tolist()


def train(docs: DataFrame, texts_per_language: int = 200, letters_per_text: int = 200) -> LanguageModel:
    """Automata from a bounded sample: so many different texts of each ``lang``, and so much of each.

    Texts are drawn by a hash of the whole text, and copies count once. A text is read from a
    place that its hash chooses, so texts with one common opening still teach different words.
    Equal tables give equal models. Rows with a null ``lang`` or without a letter aren't used.
    """
    most = F.greatest(F.length("text") - letters_per_text, F.lit(0)) + 1
    excerpt = F.substring(F.col("text"), (F.pmod(F.xxhash64("text", F.lit("place")), most) + 1).cast("int"), F.lit(letters_per_text))
    opening = F.regexp_extract("text", rf"(?s)\p{{L}}.{{0,{letters_per_text - 1}}}", 0)
    draw = Window.partitionBy("lang").orderBy("drawn", "text")
    sample = (
        docs.where("lang is not null and text is not null")
        .select("lang", F.xxhash64("text").alias("drawn"), F.when(excerpt.rlike(r"\p{L}"), excerpt).otherwise(opening).alias("text"))
        .where("text != ''")
        .distinct()
        .withColumn("n", F.row_number().over(draw))
        .where(F.col("n") <= texts_per_language)
    )
    texts: dict[str, list[str]] = {}
    for row in sample.orderBy("lang", "n").collect():
        texts.setdefault(row.lang, []).append(row.text)
    return LanguageModel({language: " ".join(own) for language, own in texts.items()})


def _predict(model: LanguageModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                languages, scores = model.predict(batch.column("text").to_pylist())
                others = [batch.column(c) for c in batch.schema.names if c != "text"]
                names = [c for c in batch.schema.names if c != "text"]
                yield pa.RecordBatch.from_arrays([*others, pa.array(languages, pa.string()), pa.array(scores, pa.float64())], [*names, "lang_pred", "score"])

    return run


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) for every row, from its whole text alone.

    A text that is null, empty or without any letter is ``und`` with score 0, as is every
    text when the model has no language. Repeated rows each get their own result; other
    columns are ignored.
    """
    columns = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return columns.mapInArrow(_predict(model), "doc_id long, lang_pred string, score double")


def drop_unknown_languages(docs: DataFrame) -> DataFrame:
    """``docs`` without the texts that no language is found for: null, empty or without a letter.

    Languages are learnt from the rows' own ``lang``. If none can be learnt, as when ``lang``
    is null in every row, every text that has a letter stays.
    """
    model = train(docs)

    def known(texts: list[str | None]) -> list[bool]:
        if not model.languages:
            return have_letters(*model.encode(texts)).tolist()
        return [language != UNKNOWN for language in model.predict(texts)[0]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                yield batch.filter(pa.array(known(batch.column("text").to_pylist()), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learnt from three quarters of the labelled ones.

    Documents whose ``doc_id`` falls in fold 2 of 4 are held out of the training.
    """
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    model = train(docs.where(fold("doc_id", 4) != 2))
    return identify_languages(docs, model).select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")
