"""Pack documents into training sequences together with their lexical neighbours.

A long document first fills whole windows by itself. What is left of each document goes
to a shard with others that share vocabulary. Each shard has a BM25 inverted index; a
seed's unused neighbours, best first, fill its window, and the last may be cut to fit.
Document frequencies and the mean length come from the whole corpus.
"""

from __future__ import annotations

import math
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.shared import slices, stored
from tidemark.llm.tokens import ragged, word_tokenizer

END = 1
K1, B = 1.2, 0.75
#: Documents a shard holds, terms of a seed that are looked up, and free tokens that may stay padding.
SHARD_DOCUMENTS, QUERY_TERMS, SLACK = 4096, 32, 16
PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def ids_crc32(ids: np.ndarray) -> int:
    """CRC-32 of ids as little-endian unsigned 32-bit numbers."""
    return zlib.crc32(ids.astype("<u4").tobytes())


def _cut(path: str, window: int):
    """Whole windows of long documents, and the rest of each document with its ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(path)
        for whole in batches:
            for batch in slices(whole, "text"):
                ids, starts = tokenizer.encode(batch.column("text"))
                rows = []
                for doc, a, b in zip(batch.column("doc_id").to_pylist(), starts[:-1].tolist(), starts[1:].tolist()):
                    own = np.append(ids[a:b], np.array([END], ids.dtype))
                    topic = int((own[:-1].astype(np.uint32) * np.uint32(2654435761)).min()) if b > a else 0
                    full = len(own) // window * window
                    rows += [(doc, s, window, ids_crc32(own[s : s + window]), len(own), topic, None) for s in range(0, full, window)]
                    if full < len(own):
                        rows.append((doc, full, len(own) - full, None, len(own), topic, own[full:].tobytes()))
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "topic", "ids"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return run


def _frequencies(width: type, vocabulary: int):
    """In how many pieces each token occurs, summed within a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocabulary, np.int64)
        for batch in batches:
            for ids in batch.column("ids"):
                counts[np.unique(np.frombuffer(ids.as_py(), width))] += 1
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], ["token", "n"])

    return run


class Bm25Index:
    """An inverted index over the token ids of one shard's pieces."""

    def __init__(self, pieces: list[np.ndarray], idf: np.ndarray, mean_length: float):
        self.size = len(pieces)
        lengths = np.array([len(p) for p in pieces])
        owner = np.repeat(np.arange(self.size), lengths)
        token = np.concatenate(pieces).astype(np.int64)
        pairs, often = np.unique(owner * len(idf) + token, return_counts=True)
        self.owner, self.token = np.divmod(pairs, len(idf))
        length = 1 - B + B * lengths[self.owner] / mean_length
        self.weight = idf[self.token] * often * (K1 + 1) / (often + K1 * length)
        self.bounds = np.searchsorted(self.owner, np.arange(self.size + 1))
        order = np.argsort(self.token, kind="stable")
        self.posted, self.gain = self.owner[order], self.weight[order]
        self.lists = np.searchsorted(self.token[order], np.arange(len(idf) + 1))

    def scores(self, seed: int, terms: int = QUERY_TERMS) -> np.ndarray:
        """BM25 scores of all pieces for the seed's strongest terms."""
        a, b = self.bounds[seed], self.bounds[seed + 1]
        own, weight = self.token[a:b], self.weight[a:b]
        if len(own) > terms:
            own = own[np.argpartition(-weight, terms)[:terms]]
        at = ragged(self.lists[own], self.lists[own + 1] - self.lists[own])
        return np.bincount(self.posted[at], self.gain[at], self.size)


def fill_windows(pieces: list[np.ndarray], idf: np.ndarray, mean_length: float, window: int) -> list[tuple[int, int, int, int, int]]:
    """Windows from the pieces of one shard: (piece, start in it, length, window number, offset).

    Seeds come longest first. A neighbour that fits goes in whole. If more than ``SLACK``
    tokens stay free, the best neighbour left is cut, and its rest is dealt with later.
    """
    index = Bm25Index(pieces, idf, mean_length)
    left = np.array([len(p) for p in pieces])
    done = np.zeros(len(pieces), np.int64)
    found, number = [], 0
    for seed in np.argsort(-left, kind="stable").tolist():
        if not left[seed]:
            continue
        offset = 0

        def take(piece: int, tokens: int) -> None:
            nonlocal offset
            found.append((piece, int(done[piece]), tokens, number, offset))
            done[piece] += tokens
            left[piece] -= tokens
            offset += tokens

        take(seed, int(left[seed]))
        if window - offset > SLACK:
            unused = np.flatnonzero(left)
            near = unused[np.argsort(-index.scores(seed)[unused], kind="stable")]
            while window - offset > SLACK and len(near):
                fits = np.flatnonzero(left[near] <= window - offset)
                if not len(fits):
                    take(int(near[0]), window - offset)
                    break
                take(int(near[fits[0]]), int(left[near[fits[0]]]))
                near = np.delete(near, fits[0])
        number += 1
    return found


def _pack(width: type, idf: np.ndarray, mean_length: float, window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [batch for batch in batches if len(batch)]
        if not parts:
            return
        table = pa.Table.from_batches(parts).sort_by([("doc_id", "ascending"), ("start", "ascending"), ("length", "ascending")])
        sequence = TaskContext.get().partitionId() << 32
        docs, starts, totals, crcs = (table.column(c).to_pylist() for c in ("doc_id", "start", "doc_tokens", "ids_crc32"))
        ids = table.column("ids").to_pylist()
        rest = [i for i, own in enumerate(ids) if own is not None]
        rows = [(docs[i], starts[i], window, crcs[i], totals[i], sequence + k, 0) for k, i in enumerate(i for i, own in enumerate(ids) if own is None)]
        sequence += len(rows)
        pieces = [np.frombuffer(ids[i], width) for i in rest]
        for piece, a, n, number, offset in fill_windows(pieces, idf, mean_length, window) if pieces else ():
            i = rest[piece]
            rows.append((docs[i], starts[i] + a, n, ids_crc32(pieces[piece][a : a + n]), totals[i], sequence + number, offset))
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)

    return run


def pack_documents(docs: DataFrame, tokenizer: str | None = None, window: int = 2048) -> DataFrame:
    """Pack all texts into sequences of at most ``window`` tokens, related texts together.

    ``docs`` needs ``doc_id`` and ``text``. ``tokenizer`` is the file of one that drops white
    space; by default ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names. Every text
    is followed by the end token 1; a null or empty text has only that.

    Returns one row per piece: ``doc_id``, ``start`` (ids of its document before it),
    ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.
    Every id of every row is in one piece. Repeated rows are packed as often as they occur.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    loaded = word_tokenizer(path)
    width, vocabulary = loaded.width, loaded.tokenizer.get_vocab_size()
    columns = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pieces = stored(columns.mapInArrow(_cut(path, window), f"{PIECE}, topic long, ids binary"), "pieces")
    rest = pieces.where("ids is not null")
    count, tokens = rest.agg(F.count("*"), F.sum("length")).first()
    frequency = np.zeros(vocabulary)
    for token, n in rest.select("ids").mapInArrow(_frequencies(width, vocabulary), "token long, n long").groupBy("token").agg(F.sum("n")).collect():
        frequency[token] = n
    idf = np.log1p((count - frequency + 0.5) / (frequency + 0.5))
    shards = max(1, math.ceil(count / SHARD_DOCUMENTS))
    near = pieces.repartitionByRange(shards, "topic", "doc_id", "start")
    return near.mapInArrow(_pack(width, idf, (tokens or 0) / max(count, 1), window), f"{PIECE}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The whole ``documents`` table in sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{tables}/documents.parquet"))
