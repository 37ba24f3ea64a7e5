"""A hierarchical Pitman-Yor language model over a whole corpus, and every text's probability.

Tokens are words and one end per text. Every word is a context: a token's restaurant
belongs to the word right before it; its parent to the nearest common word before it,
however far; all parents share the root, which any word may enter and which keeps some
probability for words never seen. Customers are training tokens. Each table that they
fill in a common word's restaurant sends one customer to its parent, and how many tables
a word fills is sampled by Gibbs: the word's customers leave and are seated again, given
all others. In the many restaurants of rarer words, each word that follows fills one table,
and the parents count all its customers. So these restaurants need no sampling, only the
exact counts of the pairs.

Given how many tables each restaurant has in all, words don't depend on each other. So
words are dealt to groups, which seat their own and count what follows them. A block of texts sends each group the
words and contexts that it has, counted in advance, and gets their values back. Words so
frequent that they would fill a group are counted in one small matrix instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.shared import fold, shared_folder, slices
from tidemark.llm.words import word_hashes

END = np.uint64(1)
BLOCK_BYTES = 8 << 20
GROUP_TOKENS = 1_500_000
#: Shares of all training tokens from which a word is common, so that its restaurants are sampled (at most 250), or is counted in the matrix (at most 10,000).
CONTEXT_SHARE, FREQUENT_SHARE = 1 / 250, 1 / 10_000
#: Discounts and strengths of the root, the parents and the restaurants below them.
DISCOUNT, STRENGTH = (0.6, 0.7, 0.8), (1.0, 10.0, 10.0)
WARM_UP, SAMPLES = 4, 4

BLOCK_DDL = "block long, doc_id array<long>, learn binary, ends binary, words binary, counts binary, tokens binary, trained long"
PIECE_DDL = "part long, block long, words array<long>, sizes array<int>, contexts binary, counts binary, fans array<int>, next binary, times binary"
VALUE_DDL = "part long, block long, own binary, parent binary, root binary, seen binary, followed binary, kinds binary, tables array<double>"


def _names(ddl: str) -> list[str]:
    return [field.split()[0] for field in ddl.split(",")]


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def _flat(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False)


def _packed(values: np.ndarray) -> bytes:
    """Compressed numbers, all first bytes before all second ones, after their size."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return values.nbytes.to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _packs(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.array([_packed(values[a:b]) for a, b in pairwise(bounds.tolist())], pa.binary())


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *[_unpacked(data, kind) for data in column.to_pylist()]])


def _edges(pieces: pa.Table, sizes: str, by_word: np.ndarray) -> np.ndarray:
    """Where each piece starts among the entries of all, of which each word has as many as ``sizes`` says."""
    return np.concatenate([[0], np.cumsum(_flat(pieces[sizes]), dtype=np.int64)])[by_word]


@dataclass
class Block:
    """Some texts as numbers: ``tokens`` are places in ``words``, and ``ends`` where each text stops."""

    learn: np.ndarray
    ends: np.ndarray
    words: np.ndarray
    tokens: np.ndarray

    @staticmethod
    def read(row: dict) -> Block:
        ends = np.frombuffer(row["ends"], np.int64)
        words, back = np.unique(np.frombuffer(row["words"], np.uint64), return_inverse=True)
        return Block(np.frombuffer(row["learn"], bool), ends, words, back[_unpacked(row["tokens"], np.int32)].astype(np.int32))

    def trained(self) -> np.ndarray:
        """Which tokens the model learns from."""
        return np.repeat(self.learn, np.diff(self.ends, prepend=0))

    def contexts(self, common: np.ndarray) -> np.ndarray:
        """Every token's context: 0 without a common word before it, else that word's number, plus their count if it isn't adjacent."""
        rank = _place(common, self.words) + 1
        here, at = rank[self.tokens], np.arange(len(self.tokens))
        last = np.maximum.accumulate(np.where(here > 0, at, -1))
        before = np.concatenate([[-1], last[:-1]])
        found = before >= np.repeat(np.concatenate([[0], self.ends[:-1]]), np.diff(self.ends, prepend=0))
        return np.where(found, here[before] + len(common) * (before < at - 1), 0)

    def entries(self, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The block's different pairs of word and context, and which of them each token is."""
        width = 2 * len(common) + 1
        pairs, entry = np.unique(self.tokens.astype(np.int64) * width + self.contexts(common), return_inverse=True)
        return pairs // width, pairs % width, entry

    def pairs(self, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The block's different pairs of a word that isn't common and the token after it, and which of them each token ends, or -1."""
        before = np.concatenate([[0], self.tokens[:-1]]).astype(np.int64)
        after = _place(common, self.words)[before] < 0
        after[np.concatenate([[0], self.ends[:-1]])] = False
        pairs, found = np.unique(before[after] * len(self.words) + self.tokens[after], return_inverse=True)
        entry = np.full(len(self.tokens), -1)
        entry[after] = found
        return pairs // len(self.words), pairs % len(self.words), entry


def _place(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Place of each value in a sorted table, or -1."""
    if not len(table):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return np.where(table[at] == values, at, -1)


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for part in slices(batch, "text", BLOCK_BYTES):
            hashes, offsets = word_hashes(part.column("text"))
            ends = offsets[1:] + np.arange(1, len(offsets))
            inner = np.ones(ends[-1], bool)
            inner[ends - 1] = False
            tokens = np.full(ends[-1], END)
            tokens[inner] = hashes
            words, tokens, often = np.unique(tokens, return_inverse=True, return_counts=True)
            # Frequent words get small numbers, which take less room.
            order = np.argsort(-often, kind="stable")
            words, tokens = words[order], np.argsort(order)[tokens]
            learn = np.asarray(part.column("learn"))
            block = Block(learn, ends, words, tokens.astype(np.int32))
            counts = np.bincount(tokens[block.trained()], minlength=len(words))
            ids = _lists(part.column("doc_id"), np.array([0, len(part)]))
            row = [learn.tobytes(), ends.astype(np.int64).tobytes(), words.tobytes(), counts.astype(np.int64).tobytes(), _packed(block.tokens)]
            yield pa.RecordBatch.from_arrays([pa.array([number]), ids, *[pa.array([x], pa.binary()) for x in row], pa.array([int(counts.sum())])], _names(BLOCK_DDL))
            number += 1


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            counts = np.frombuffer(row["counts"], np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(row["words"], np.int64)[counts > 0]), pa.array(counts[counts > 0])], ["word", "n"])


# -- seating --------------------------------------------------------------------


@dataclass
class Parties:
    """How many tables each party of guests fills, and how likely that seating was among all drawn orders."""

    guests: np.ndarray
    tables: np.ndarray
    weight: np.ndarray


def seat(guests: np.ndarray, fresh: np.ndarray, discount: float, draw: np.random.Generator, last: Parties | None = None) -> Parties:
    """Seat each party anew, if a new table has weight ``fresh`` and a taken one its guests less the discount.

    Guests sit down one by one, and from the 16th on in groups that share one chance, so
    that the work grows with the logarithm of a party. That order favours some seatings.
    A Metropolis step makes up for it, so a party may keep its ``last`` seating.
    """
    tables, weights = np.minimum(guests, 1), np.zeros(len(guests))
    parties = np.flatnonzero((guests > 1) & (fresh > 0))
    parties = parties[np.argsort(-guests[parties], kind="stable")]
    size, fresh = guests[parties], fresh[parties]
    taken, weight, seated = np.ones(len(parties), np.int64), np.zeros(len(parties)), 1
    while live := int(np.searchsorted(-size, -seated)):
        group = np.minimum(size[:live] - seated, max(1, seated // 8))
        rest = fresh[:live] + seated - discount * taken[:live]
        taken[:live] += draw.binomial(group, fresh[:live] / rest)
        weight[:live] += group * np.log(rest)
        seated += max(1, seated // 8)
    if last is not None:
        stay = (last.guests[parties] == size) & (np.log(draw.random(len(parties))) >= weight - last.weight[parties])
        taken, weight = np.where(stay, last.tables[parties], taken), np.where(stay, last.weight[parties], weight)
    tables[parties], weights[parties] = taken, weight
    return Parties(guests, tables, weights)


@dataclass
class Seating:
    """Averages over the samples: what is left of each entry's customers in its restaurant and parent, each word's in the root, and tables by restaurant."""

    own: np.ndarray
    parent: np.ndarray
    root: np.ndarray
    tables: np.ndarray


def seat_words(word: np.ndarray, context: np.ndarray, counts: np.ndarray, words: int, common: int, guests: np.ndarray, others: np.ndarray, scale: float, seed: list[int]) -> Seating:
    """Seat the training tokens of some words in all restaurants.

    Entries are pairs of word and context with their counts. ``guests`` are all training
    tokens by context. Tables of words seated elsewhere are ``others``, or, where that isn't
    known yet, follow from these words by ``scale``. They only steer the sampling.
    """
    draw, width = np.random.default_rng(seed), common + 1
    adjacent = (context > 0) & (context <= common)
    place = word * width + np.where(context > common, context - common, context)
    parents, of = np.unique(place, return_inverse=True)
    lows, low_of = np.unique(place[adjacent], return_inverse=True)
    up, low_room, room, dish = np.searchsorted(parents, lows), lows % width, parents % width, parents // width
    low_guests = np.bincount(low_of, counts[adjacent], len(lows)).astype(np.int64)
    direct = np.bincount(of[~adjacent], counts[~adjacent], len(parents)).astype(np.int64)
    come = np.concatenate([guests[:1], guests[width:]])
    low_tables = np.minimum(low_guests, 1)
    customers = direct + np.bincount(up, low_tables, len(parents)).astype(np.int64)
    tables = np.minimum(customers, 1)
    low = high = None
    sums = [np.zeros(len(lows)), np.zeros(len(parents)), np.zeros(len(parents))]
    for sweep in range(WARM_UP + SAMPLES):
        low_all = np.bincount(low_room, low_tables, width) * scale + others[:width]
        all_tables = np.bincount(room, tables, width) * scale + others[width:]
        at_root = np.bincount(dish, tables, words)[dish]
        root = np.maximum(at_root - tables - DISCOUNT[0], 0) / (STRENGTH[0] + all_tables.sum())
        back = STRENGTH[1] + DISCOUNT[1] * all_tables[room]
        kept = np.maximum(customers[up] - low_tables - DISCOUNT[1] * tables[up], 0)
        chance = (kept + (back * root)[up]) / (STRENGTH[1] + come + low_all)[low_room]
        low = seat(low_guests, (STRENGTH[2] + DISCOUNT[2] * low_all[low_room]) * chance, DISCOUNT[2], draw, low)
        low_tables = low.tables
        customers = direct + np.bincount(up, low_tables, len(parents)).astype(np.int64)
        high = seat(customers, back * root, DISCOUNT[1], draw, high)
        tables = high.tables
        if sweep >= WARM_UP:
            for total, x in zip(sums, (low_tables, customers, tables)):
                total += x / SAMPLES
    low_tables, customers, tables = sums
    own = np.zeros(len(word))
    own[adjacent] = (low_guests - DISCOUNT[2] * low_tables)[low_of]
    by_room = np.concatenate([np.bincount(low_room, low_tables, width), np.bincount(room, tables, width)])
    return Seating(own, (customers - DISCOUNT[1] * tables)[of], np.bincount(dish, tables, words), by_room)


# -- pairs with rarer words -------------------------------------------------------


def count_followers(first: np.ndarray, follower: np.ndarray, times: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """How often each pair occurs in all blocks, and how many different tokens follow each word."""
    pairs, of = np.unique(first << 32 | follower, return_inverse=True)
    total = np.bincount(of, times, len(pairs)).astype(np.int64)
    return total[of], np.bincount(pairs[total > 0] >> 32, minlength=words)


def after_word(chance: np.ndarray, followed: np.ndarray, guests: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Probabilities in the restaurants of rarer words, from those of their parents (``chance``)."""
    own = np.maximum(followed - DISCOUNT[2], 0)
    return (own + (STRENGTH[2] + DISCOUNT[2] * kinds) * chance) / (STRENGTH[2] + guests)


# -- the model ------------------------------------------------------------------


@dataclass
class Model:
    """What all blocks need to know; its size doesn't follow the corpus."""

    tokens: int
    words: int
    groups: int
    common: np.ndarray
    frequent: np.ndarray
    frequent_counts: np.ndarray | None = None
    guests: np.ndarray | None = None
    matrix: np.ndarray | None = None
    values: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None
    tables: np.ndarray | None = None

    def pieces(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each block's words by group: the less frequent with their contexts and counts, all but the common with the tokens after them.

        Such a token is a frequent word's number, or 31 bits of its hash, which tell it from others after the same word.
        """
        for batch in batches:
            for row in batch.to_pylist():
                block = Block.read(row)
                word, context, entry = block.entries(self.common)
                counts = np.bincount(entry[block.trained()], minlength=len(word))
                first, follower, pair = block.pairs(self.common)
                times = np.bincount(pair[block.trained() & (pair >= 0)], minlength=len(first))
                place, sent = _place(self.frequent, block.words), _place(self.common, block.words) < 0
                mine = (place < 0)[word]
                names = np.where(place < 0, block.words.astype(np.uint32) | np.uint32(1 << 31), place).astype(np.uint32)
                words = block.words[sent]
                sizes, fans = (np.bincount(x, minlength=len(sent))[sent] for x in (word[mine], first))
                part = ((words >> np.uint64(32)) * np.uint64(self.groups) >> np.uint64(32)).astype(np.int64)
                cuts = np.concatenate([[0], np.flatnonzero(np.diff(part)) + 1, [len(part)]]) if len(part) else np.zeros(1, np.int64)
                edges, ends = (np.concatenate([[0], np.cumsum(x)])[cuts] for x in (sizes, fans))
                lists = [_lists(words.view(np.int64), cuts), _lists(sizes.astype(np.int32), cuts), _packs(context[mine].astype(np.int16), edges), _packs(counts[mine].astype(np.int32), edges)]
                after = [_lists(fans.astype(np.int32), cuts), _packs(names[follower], ends), _packs(times.astype(np.int32), ends)]
                yield pa.RecordBatch.from_arrays([pa.array(part[cuts[:-1]]), pa.array(np.full(len(cuts) - 1, row["block"])), *lists, *after], _names(PIECE_DDL))

    def seat_group(self, pieces: pa.Table) -> pa.Table:
        """Seat one group's words, and give every block the values of its entries."""
        sizes, context, counts = _flat(pieces["sizes"]), _joined(pieces["contexts"], np.int16).astype(np.int64), _joined(pieces["counts"], np.int32)
        words, same = np.unique(_flat(pieces["words"]), return_inverse=True)
        word = np.repeat(same, sizes)
        seen = np.bincount(word, counts, len(words)).astype(np.int64)
        known = max(1, np.count_nonzero(seen))
        part = pieces["part"][0].as_py()
        scale = max(1.0, (self.words - len(self.frequent)) / known)
        result = seat_words(word, context, counts, len(words), len(self.common), self.guests, np.zeros(2 * len(self.common) + 2), scale, [1, part])
        followed, kinds = count_followers(np.repeat(same, _flat(pieces["fans"])), _joined(pieces["next"], np.uint32), _joined(pieces["times"], np.int32), len(words))
        by_word = np.concatenate([[0], np.cumsum(pa.compute.list_value_length(pieces["words"]).to_numpy())])
        by_entry, by_pair = _edges(pieces, "sizes", by_word), _edges(pieces, "fans", by_word)
        tables = pa.array([result.tables] + [None] * (len(pieces) - 1), pa.list_(pa.float64()))
        values = [_packs(result.own.astype(np.float32), by_entry), _packs(result.parent.astype(np.float32), by_entry), _packs(result.root[same].astype(np.float32), by_word), _packs(seen[same], by_word)]
        return pa.Table.from_arrays([pieces["part"], pieces["block"], *values, _packs(followed, by_pair), _packs(kinds[same], by_word), tables], _names(VALUE_DDL))

    def count_frequent(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Training tokens by frequent word and context; the last line of the matrix counts all other words."""
        width = 2 * len(self.common) + 1
        total = np.zeros((len(self.frequent) + 1) * width, np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                block = Block.read(row)
                place = _place(self.frequent, block.words)[block.tokens]
                cell = np.where(place < 0, len(self.frequent), place) * width + block.contexts(self.common)
                total += np.bincount(cell[block.trained()], minlength=len(total))
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], ["cell", "n"])

    def seat_frequent(self, tables: np.ndarray) -> None:
        """Seat the frequent words last, when the tables of all others are known."""
        word, context = np.nonzero(self.matrix)
        result = seat_words(word, context, self.matrix[word, context], len(self.frequent), len(self.common), self.guests, tables, 1.0, [2])
        own, parent = np.zeros(self.matrix.shape), np.zeros(self.matrix.shape)
        own[word, context] = result.own
        # A parent's value holds for both its contexts, also for the one in which the word never stood.
        parent[word, context] = result.parent
        k = len(self.common)
        both = np.maximum(parent[:, 1 : k + 1], parent[:, k + 1 :])
        parent[:, 1 : k + 1] = parent[:, k + 1 :] = both
        self.values, self.tables = (own, parent, result.root), tables + result.tables

    def chances(self, context: np.ndarray, own: np.ndarray, parent: np.ndarray, root: np.ndarray) -> np.ndarray:
        """Predictive probabilities of words; a ``root`` of 0 stands for any word never seen."""
        width = len(self.common) + 1
        low_tables, tables = self.tables[:width], self.tables[width:]
        room = np.where(context >= width, context - width + 1, context)
        total = STRENGTH[0] + tables.sum()
        chance = np.where(root > 0, root - DISCOUNT[0], STRENGTH[0] + DISCOUNT[0] * self.words) / total
        come = np.concatenate([self.guests[:1], self.guests[width:]]) + low_tables
        chance = (parent + (STRENGTH[1] + DISCOUNT[1] * tables[room]) * chance) / (STRENGTH[1] + come[room])
        adjacent = (context > 0) & (context < width)
        below = (own + (STRENGTH[2] + DISCOUNT[2] * low_tables[room]) * chance) / (STRENGTH[2] + self.guests[: width][room])
        return np.where(adjacent, below, chance)

    def score(self, blocks: pa.Table, values: pa.Table) -> pa.Table:
        """Scores of all texts of one block, from the values that the groups sent back."""
        row = blocks.to_pylist()[0]
        block = Block.read(row)
        word, context, entry = block.entries(self.common)
        place = _place(self.frequent, block.words)
        rare = place < 0
        mine = rare[word]
        values = values.sort_by("part")
        root, seen = np.zeros(len(place)), np.zeros(len(place), np.int64)
        own, parent = np.zeros(len(word)), np.zeros(len(word))
        kinds, sent = np.zeros(len(place), np.int64), _place(self.common, block.words) < 0
        kinds[sent] = _joined(values["kinds"], np.int64)
        root[sent], seen[sent] = _joined(values["root"], np.float32), _joined(values["seen"], np.int64)
        own[mine], parent[mine] = _joined(values["own"], np.float32), _joined(values["parent"], np.float32)
        root[~rare], seen[~rare] = self.values[2][place[~rare]], self.frequent_counts[place[~rare]]
        own[~mine], parent[~mine] = (v[place[word[~mine]], context[~mine]] for v in self.values[:2])
        chance = self.chances(context, own, parent, root[word])[entry]
        first, _, pair = block.pairs(self.common)
        after, pair = pair >= 0, pair[pair >= 0]
        chance[after] = after_word(chance[after], _joined(values["followed"], np.int64)[pair], seen[first[pair]], kinds[first[pair]])
        logs = np.log10(chance)
        base = np.log10((seen + 0.5) / (self.tokens + 0.5 * (self.words + 1)))[block.tokens]
        starts = np.concatenate([[0], block.ends[:-1]])
        sums = [np.add.reduceat(x, starts) for x in ((seen > 0)[block.tokens].astype(np.int64), base, logs)]
        n = len(starts)
        return pa.table([pa.array(row["doc_id"], pa.int64()), ~block.learn, np.diff(block.ends, prepend=0), sums[0], np.full(n, self.tokens), *sums[1:]], _names(SCORE_DDL))


SCORE_DDL = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _written(df: DataFrame, name: str) -> DataFrame:
    path = shared_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Train on the documents that ``learn`` selects, and score every whole text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are left out. Words stand between
    ASCII white space, with ``A-Z`` as ``a-z``; every text has one more token, its end.
    Returns per row: ``doc_id``, ``held_out`` (not learned from), ``n_tokens``, ``n_known``
    (tokens that training has), ``train_tokens``, ``base_score`` (log10 probability by word
    counts alone, each plus a half) and ``score`` (by the model). A word that training lacks
    counts as "any unknown word" in both. Null and empty texts have one token. Where
    ``learn`` is null, as for a null id, the text is held out. Repeated rows count as often as they
    occur. Without training texts every token is unknown and scores 0 by the model.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce(learn, F.lit(False)).alias("learn"))
    blocks = _written(rows.mapInArrow(_encode, BLOCK_DDL), "blocks")
    tokens = blocks.agg(F.sum("trained")).first()[0] or 0
    counts = blocks.select("words", "counts").mapInArrow(_word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    frequent = F.collect_list(F.when(F.col("n") >= tokens * FREQUENT_SHARE, F.struct("word", "n")))
    words, found = counts.agg(F.count("*"), frequent).first()
    found = sorted((np.uint64(w % (1 << 64)), n) for w, n in found)
    common = np.array([w for w, n in found if n >= tokens * CONTEXT_SHARE], np.uint64)
    model = Model(tokens, words, -(-tokens // GROUP_TOKENS) or 1, common, np.array([w for w, _ in found], np.uint64), np.array([n for _, n in found], np.int64))

    width = 2 * len(common) + 1
    matrix = np.zeros((len(found) + 1) * width, np.int64)
    cells = blocks.mapInArrow(model.count_frequent, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    matrix[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    matrix = matrix.reshape(-1, width)
    model.guests, model.matrix = matrix.sum(axis=0), matrix[:-1]

    values = _written(blocks.mapInArrow(model.pieces, PIECE_DDL).groupBy("part").applyInArrow(lambda pieces: model.seat_group(pieces), VALUE_DDL), "values")
    tables = np.zeros(2 * len(common) + 2)
    for place, n in values.select(F.posexplode("tables").alias("place", "n")).groupBy("place").agg(F.sum("n")).collect():
        tables[place] = n
    model.seat_frequent(tables)
    return blocks.drop("counts", "trained").groupBy("block").cogroup(values.drop("tables").groupBy("block")).applyInArrow(lambda block, found: model.score(block, found), SCORE_DDL)


def scored_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Scores of the whole ``documents`` table by a model of four fifths of it."""
    return score_texts(spark.read.parquet(f"{tables}/documents.parquet"), fold("doc_id", 5) != 1)
