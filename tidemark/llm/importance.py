"""Draw the documents of a corpus that look most like a target text collection.

Words and word pairs are counted in hash buckets, in the corpus and in the target. A
document's weight is the mean log ratio of its buckets, and random noise of the Gumbel
distribution turns "the highest scores" into a draw without replacement in proportion to
the weights. The cutoff is found by counting jobs that narrow down the score, then the id.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.shared import slices, stored
from tidemark.llm.words import text_bytes

#: Each counting job tries so many thresholds at once, which narrows the range 16 times.
THRESHOLDS = 15
LONG_WORD = 32

# CRC-32 is linear: the code of a text is the exclusive or of what each byte adds at its
# distance from the end, and of the code of as many zero bytes.
_BYTES = np.frombuffer(bytes(range(256)), np.uint8)
_ZEROS = np.array([zlib.crc32(bytes(n)) for n in range(LONG_WORD + 1)], np.uint32)
_ADDS = np.array([[zlib.crc32(bytes([b]) + bytes(d)) ^ zlib.crc32(bytes(d + 1)) for b in range(256)] for d in range(LONG_WORD)], np.uint32)


def _shift_tables(steps: int) -> np.ndarray:
    """Per power of two, what each of a code's four bytes becomes when so many bytes follow it."""
    one = np.stack([np.array([zlib.crc32(b"\0", i << (8 * k)) ^ zlib.crc32(b"\0", 0) for i in range(256)], np.uint32) for k in range(4)])
    tables = [one]
    for _ in range(steps - 1):
        tables.append(_shifted(tables[-1], tables[-1].ravel()).reshape(4, 256))
    return np.stack(tables)


def _shifted(table: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return table[0][codes & 255] ^ table[1][(codes >> 8) & 255] ^ table[2][(codes >> 16) & 255] ^ table[3][codes >> 24]


_SHIFTS = _shift_tables(31)


def crc32_joined(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of texts put together, from the codes of both parts and the second's length in bytes."""
    first = first.copy()
    for k in range(int(length.max(initial=0)).bit_length()):
        on = np.flatnonzero(length >> k & 1)
        first[on] = _shifted(_SHIFTS[k], first[on])
    return first ^ second


def crc32_words(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of every word, given as places in an array of bytes."""
    codes = np.zeros(len(starts), np.uint32)
    short = np.flatnonzero(lengths <= LONG_WORD)
    if len(short):
        size = lengths[short]
        first = np.cumsum(size) - size
        within = np.arange(size.sum()) - np.repeat(first, size)
        adds = _ADDS[np.repeat(size, size) - 1 - within, data[np.repeat(starts[short], size) + within]]
        codes[short] = np.bitwise_xor.reduceat(adds, first) ^ _ZEROS[size]
    for i in np.flatnonzero(lengths > LONG_WORD):
        codes[i] = zlib.crc32(data[starts[i] : starts[i] + lengths[i]])
    return codes


_WORD_BYTE = np.zeros(256, bool)
_WORD_BYTE[ord("0") : ord("9") + 1] = _WORD_BYTE[ord("a") : ord("z") + 1] = _WORD_BYTE[0x80:] = True
_LOWER = _BYTES.copy()
_LOWER[ord("A") : ord("Z") + 1] = _BYTES[ord("a") : ord("z") + 1]


def word_features(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all words and word pairs, the text each belongs to, and each text's number of words.

    Words are runs of digits, ``a-z`` and characters beyond ASCII, after lower-casing
    ``A-Z``. A feature's bucket is the CRC-32 of its UTF-8 bytes modulo ``buckets``.
    """
    data, offsets = text_bytes(texts)
    data = _LOWER[data]
    inside = np.concatenate([[False], _WORD_BYTE[data], [False]])
    # A text's end also ends a word that the next text's first byte would carry on.
    change = inside[1:] != inside[:-1]
    edges = np.flatnonzero(change)
    starts, ends = edges[::2], edges[1::2]
    cuts = np.unique(offsets[1:-1])
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
    codes = crc32_words(data, starts, ends - starts)
    text = np.searchsorted(offsets, starts, side="right") - 1
    pair = np.flatnonzero(text[1:] == text[:-1])
    space = np.full(len(pair), zlib.crc32(b" "), np.uint32)
    before = crc32_joined(codes[pair], space, np.ones(len(pair), np.int64))
    pairs = crc32_joined(before, codes[pair + 1], (ends - starts)[pair + 1])
    return np.concatenate([codes, pairs]) % np.uint32(buckets), np.concatenate([text, text[pair]]), np.bincount(text, minlength=len(texts))


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket; the result has ``buckets`` numbers whatever the input."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                totals += np.bincount(word_features(part.column("text"), buckets)[0], minlength=buckets)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["bucket", "n"])

    found = texts.select(F.col("text").cast("string")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(buckets, np.int64)
    totals[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the log of how much likelier the target is to use it, floored; both smoothed by one."""
    s, t, buckets = float(corpus.sum()), float(target.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log((b + 1.0) * (s + buckets) / ((a + 1.0) * (t + buckets)))) for a, b in zip(corpus.tolist(), target.tolist())], np.int64)


def document_weights(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_features`` and ``weight``, the floored mean gain of its features."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found, text, words = word_features(part.column("text"), len(gains))
                n = np.bincount(text, minlength=len(part))
                total = np.zeros(len(part), np.int64)
                np.add.at(total, text, gains[found])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(words), pa.array(n), pa.array(total // np.maximum(n, 1))], ["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def gumbel_noise(seed: int) -> Column:
    """1000 times a reproducible draw from the Gumbel distribution for each ``doc_id``, floored."""
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def smallest_that_holds(rows: DataFrame, value: Column, wanted: int, low: int, high: int) -> int:
    """The smallest number ``x`` from ``low`` to ``high`` for which at least ``wanted`` rows have ``value <= x``.

    Every step is one counting job over all rows, for several thresholds at once.
    """
    while low < high:
        steps = sorted({low + (high - low) * k // (THRESHOLDS + 1) for k in range(1, THRESHOLDS + 1)} | {(low + high) // 2})
        counts = rows.agg(*[F.count_if(value <= F.lit(x)).alias(str(i)) for i, x in enumerate(steps)]).first()
        enough = [x for x, n in zip(steps, counts) if n >= wanted]
        short = [x for x, n in zip(steps, counts) if n < wanted]
        low, high = max([low, *[x + 1 for x in short]]), min([high, *enough])
    return low


def highest(scored: DataFrame, wanted: int) -> Column:
    """Which rows of a stored table have the ``wanted`` highest ``score``, ties to the smaller ``doc_id``."""
    if wanted <= 0:
        return F.lit(False)
    least, most = scored.agg(F.min(-F.col("score")), F.max(-F.col("score"))).first()
    score = -smallest_that_holds(scored, -F.col("score"), wanted, least, most)
    above, low, high = scored.agg(F.count_if(F.col("score") > score), F.min(F.when(F.col("score") == score, F.col("doc_id"))), F.max(F.when(F.col("score") == score, F.col("doc_id")))).first()
    last = smallest_that_holds(scored.where(F.col("score") == score), F.col("doc_id"), wanted - above, low, high)
    return (F.col("score") > score) | ((F.col("score") == score) & (F.col("doc_id") <= last))


def ranked(rows: DataFrame) -> DataFrame:
    """Add ``rank`` from 1 by falling ``score``, then ``doc_id``, without bringing the rows into one task.

    Ranges of the order go to tasks of their own, which number their rows; the sizes of the
    ranges before tell where each begins.
    """
    dealt = rows.repartitionByRange(F.desc("score"), F.asc("doc_id")).sortWithinPartitions(F.desc("score"), F.asc("doc_id"), "n_features")
    numbered = stored(dealt.withColumn("_place", F.monotonically_increasing_id()), "ranges").withColumn("_range", F.shiftright("_place", 33))
    sizes = sorted(numbered.groupBy("_range").count().collect())  # one line per range
    before = np.concatenate([[0], np.cumsum([n for _, n in sizes])]).tolist()
    begins = rows.sparkSession.createDataFrame([(r, b) for (r, _), b in zip(sizes, before)], "_range long, _before long")
    place = F.col("_before") + F.col("_place").bitwiseAND((1 << 33) - 1) + 1
    return numbered.join(F.broadcast(begins), "_range").withColumn("rank", place).drop("_range", "_place", "_before")


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, buckets: int = 10_000, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the documents, preferring those that look like ``target``.

    ``docs`` needs ``doc_id`` and ``text``, ``target`` needs ``text``; other columns are left out.
    Returns one row per row of ``docs``: ``doc_id``, ``n_features``, ``weight``, ``score`` and
    ``rank``, which is null for those not drawn. Only documents with ``least_words`` words
    take part, and ``percent`` counts those. Texts that are null or without words have no
    features and weight 0. Ties go to the smaller id, and among rows of one id to the one
    with fewer features. A null id has no score and is never drawn. An empty target draws by
    the corpus's own rarity: all buckets then count as equally likely in it.
    """
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    scored = stored(document_weights(docs, gains).withColumn("score", F.col("weight") + gumbel_noise(seed)), "scores")
    fit = (F.col("n_words") >= least_words) & F.col("doc_id").isNotNull()
    wanted = scored.where(fit).count() * percent // 100
    drawn = fit & highest(scored.where(fit), wanted)
    columns = ["doc_id", "n_features", "weight", "score"]
    # Rows of one id may tie at the cutoff; those behind it keep their place but aren't drawn.
    ranks = ranked(scored.where(drawn).select(*columns)).withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    return ranks.unionByName(scored.where(~F.coalesce(drawn, F.lit(False))).select(*columns).withColumn("rank", F.lit(None).cast("long")))


def resampled_documents(spark: SparkSession, tables: str) -> DataFrame:
    """A quarter of the ``documents`` table, drawn towards the texts of ``benchmark``."""
    return resample(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
