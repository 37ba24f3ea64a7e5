"""Find stretches of text that repeat with a period, and collapse them to one copy.

A text is read as diagonals: word ``i`` lies on diagonal ``lag`` when an equal word stands
``lag`` words earlier. Matches in a row lengthen their diagonal; when one breaks after
enough matches, it is a run of that period. Most diagonals never get that far, so only
those are kept whose last ``w`` words match too, and of these the nearest: inside a run of
period ``q`` the nearest equal stretch of ``w >= q`` words lies exactly ``q`` words earlier.
That finds every run, and each word has one active diagonal for each width
``w`` instead of one for each earlier occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.shared import slices
from tidemark.llm.words import mix, text_bytes, word_ends, word_hashes, word_starts

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
COLLAPSED_DDL = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def _nearest_lags(places: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distance from each place to the nearest earlier one with the same key (0: none), and which keys occur twice."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    lags, twice = np.zeros(len(places), np.int64), np.zeros(len(places), bool)
    later, earlier = order[1:][same], order[:-1][same]
    lags[later] = places[later] - places[earlier]
    twice[later] = twice[earlier] = True
    return lags, twice


def periodic_runs(words: np.ndarray, offsets: np.ndarray, least: int = 24) -> np.ndarray:
    """All runs of several texts: rows of first word, length and smallest period, by place and period.

    ``words`` holds a number per word and ``offsets`` where each text starts. A run has at
    least ``least`` words and three periods, and no neighbouring word extends it.
    """
    text = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(offsets))
    ends = np.repeat(offsets[1:], np.diff(offsets))
    keys = mix(words + mix(text + np.uint64(1)))  # equal only within one text
    places, width, found = np.arange(len(words)), 1, [np.zeros((0, 3), np.int64)]
    narrowest = 1 << (max(1, 2 * least // 3).bit_length() - 1)  # finds all periods up to itself
    while len(places):
        if width >= narrowest:
            lags, twice = _nearest_lags(places, keys)
            breaks = np.flatnonzero((np.diff(places) != 1) | (np.diff(lags) != 0)) + 1
            first = np.concatenate([[0], breaks])
            matches = np.diff(np.append(first, len(places)))
            period = lags[first]
            length = period + matches - 1 + width
            above = 0 if width == narrowest else width // 2
            good = (period > above) & (period <= width) & (length >= np.maximum(least, 3 * period))
            found.append(np.stack([places[first] - period, length, period], 1)[good])
            places, keys = places[twice], keys[twice]
        # A stretch twice as wide occurs twice only if both its halves do.
        behind = np.minimum(np.searchsorted(places, places + width), len(places) - 1)
        whole = (places[behind] == places + width) & (places + 2 * width <= ends[places])
        keys = mix(keys[whole] * np.uint64(3) + mix(keys[behind[whole]]))
        places, width = places[whole], width * 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _first_copies(runs: np.ndarray, words: int) -> np.ndarray:
    """Which words stay when every run keeps only its first period."""
    change = np.zeros(words + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change[:-1]) == 0


def _joined(texts: pa.Array, offsets: np.ndarray, keep: np.ndarray) -> pa.Array:
    """The kept words of every text with one space between them."""
    data, bounds = text_bytes(texts)
    starts, ends = word_starts(data, bounds), word_ends(data, bounds)
    lengths = ends - starts
    solid = np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
    stays, out = np.zeros(len(data), bool), data.copy()
    stays[solid] = np.repeat(keep, lengths)
    kept = np.flatnonzero(keep)
    text = np.searchsorted(offsets, kept, side="right")
    spaces = ends[kept[:-1][text[:-1] == text[1:]]]  # white space follows every word but a text's last
    stays[spaces], out[spaces] = True, ord(" ")
    sizes = np.concatenate([[0], np.cumsum(stays)])[bounds]
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(sizes.astype(np.int64)), pa.py_buffer(out[stays]))


def collapse_repeats(docs: DataFrame, least: int = 24) -> DataFrame:
    """Every document's periodic runs, and its text with each run cut to its first period.

    ``docs`` needs ``doc_id`` and ``text``; other columns are left out. A word is what stands
    between ASCII white space. Returns one row per row of ``docs``: ``doc_id``, ``runs`` (by
    start, then period: ``start`` counted in words from 0, ``length`` and smallest ``period``)
    and ``collapsed``, the words that stay with one space between them. A run has at least
    ``least`` words and three periods. Null and empty texts have no runs and collapse to an
    empty text. Words are compared by 64-bit hashes.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, offsets = word_hashes(part.column("text"), cased=True)
                runs = periodic_runs(words, offsets, least)
                collapsed = _joined(part.column("text"), offsets, _first_copies(runs, len(words)))
                bounds = np.searchsorted(runs[:, 0], offsets)
                starts = runs[:, 0] - offsets[np.searchsorted(offsets, runs[:, 0], side="right") - 1]
                rows = pa.StructArray.from_arrays([pa.array(starts), pa.array(runs[:, 1]), pa.array(runs[:, 2])], fields=list(RUN))
                runs = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), rows)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), runs, collapsed.cast(pa.string())], ["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(collapse, COLLAPSED_DDL)


def repeat_report(docs: DataFrame) -> DataFrame:
    """One line per document: its number of runs, the run with most periods, and digests of runs and collapsed text.

    The strongest run has the greatest ``length / period``; ties go to the smallest start, then
    period. Without runs its columns are null. ``runs_sha256`` covers a line
    ``start,length,period`` per run, ``collapsed_sha256`` the collapsed text.
    """
    # Exact comparison of two fractions, without dividing; the runs are sorted by start and period already.
    stronger = F.reduce("runs", F.col("runs")[0], lambda best, r: F.when(r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]))
    return (
        collapse_repeats(docs)
        .withColumn("best", F.when(F.size("runs") > 0, stronger))
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            *[F.col(f"best.{c}").alias(c) for c in ("start", "length", "period")],
            F.floor(F.col("best.length") * 1000 / F.col("best.period")).alias("exponent_milli"),
            F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )
