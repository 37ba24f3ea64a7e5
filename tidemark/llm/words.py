"""Word and shingle hashes of whole Arrow text columns, computed with numpy inside tasks.

A word is a run of bytes other than ASCII white space; ``A-Z`` counts as ``a-z``.
Null texts count as empty. Working memory follows ``CHUNK_BYTES`` and the column's
own size, never the length of one text squared or the like.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

WHITE_SPACE = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
CHUNK_BYTES = 1 << 16

_SPACE = np.zeros(256, dtype=bool)
_SPACE[list(WHITE_SPACE)] = True
_RANDOM = np.random.Generator(np.random.PCG64(20240303))
_BYTE = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE[_SPACE] = 0
_CASED = _BYTE.copy()
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD1342543DE82EF95)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text starts (one more at the end)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Positions of the first byte of every word."""
    solid = ~_SPACE[data]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    begins = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[begins] = solid[begins]
    return np.flatnonzero(first)


def word_hashes(texts: pa.Array, cased: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per word, and the index of each text's first word (one more at the end).

    ``cased`` tells ``A-Z`` from ``a-z``.
    """
    values = _CASED if cased else _BYTE
    data, offsets = text_bytes(texts)
    starts = word_starts(data, offsets)
    hashes = np.zeros(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(starts, starts[at] + CHUNK_BYTES)))
        low, high = starts[at], starts[to] if to < len(starts) else len(data)
        own = starts[at:to] - low
        lengths = np.diff(np.append(own, high - low))
        power = np.cumprod(np.full(int(lengths.max()), _BASE, np.uint64))
        place = np.arange(high - low) - np.repeat(own, lengths)
        hashes[at:to] = np.add.reduceat(values[data[low:high]] * power[place], own)
        at = to
    return mix(hashes), np.searchsorted(starts, offsets)


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash per run of ``width`` words, repeats included, and where each text's runs start.

    A text of fewer words gives one shingle, its whole sequence; one without words gives none.
    """
    words, offsets = word_hashes(texts)
    counts = np.diff(offsets)
    rolled = np.zeros(len(words), np.uint64)
    for k in range(width):
        if k < len(words):
            rolled[: len(words) - k] += words[k:] * (_STEP ** np.uint64(k + 1))
    runs = np.where(counts >= width, counts - width + 1, (counts > 0).astype(counts.dtype))
    to = np.concatenate([[0], np.cumsum(runs)])
    pick = np.arange(to[-1]) + np.repeat(offsets[:-1] - to[:-1], runs)
    out = rolled[pick]
    for i in np.flatnonzero((counts > 0) & (counts < width)):  # the whole sequence, tagged by its length
        own = words[offsets[i] : offsets[i + 1]]
        out[to[i]] = np.sum(own * (_STEP ** np.arange(1, len(own) + 1, dtype=np.uint64))) + np.uint64(len(own))
    return mix(out), to


def distinct_sets(values: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Each text's values sorted, without repeats."""
    return [np.unique(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]


def word_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Positions behind the last byte of every word."""
    solid = ~_SPACE[data]
    last = solid.copy()
    last[:-1] &= ~solid[1:]
    closes = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    last[closes] = solid[closes]
    return np.flatnonzero(last) + 1
