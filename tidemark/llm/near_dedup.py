"""Near-duplicate documents: MinHash banding, exact confirmation and connected components.

1. A task turns each text into its set of word shingles and keeps the minima of many
   universal hash functions over it, grouped into bands.
2. Texts with equal sets form one class, which its smallest id stands for.
3. Classes that share a band meet in a bucket. Buckets with the same members count once.
   A large bucket is dealt into tiles by hash, and every two tiles meet in a task.
4. There, the full sets of all members are compared. Only as many links come out as are
   needed to hold linked members together, never all pairs.
5. Alternating large-star and small-star steps turn the links into components.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.shared import only_ids, slices, stored, without_ids
from tidemark.llm.words import distinct_sets, shingle_hashes

#: Shingles that one tile of a bucket holds, with so many added per member for its overhead.
TILE_SHINGLES = 1_000_000
MEMBER_SHINGLES = 2_000
COLUMNS = 4096


def hash_functions(count: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Factors (odd) and summands of ``count`` universal hash functions."""
    draw = np.random.Generator(np.random.PCG64(seed))
    return draw.integers(0, 1 << 63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1), draw.integers(0, 1 << 63, count, dtype=np.uint64)


def band_keys(sets: list[np.ndarray], bands: int, rows: int) -> np.ndarray:
    """One 64-bit key per set and band, made of the minima of the band's hash functions."""
    factors, summands = hash_functions(bands * rows)
    keys = np.zeros((len(sets), bands), np.uint64)
    for low in range(0, len(sets), 64):  # a part small enough for the processor's cache
        part = sets[low : low + 64]
        values, starts = np.concatenate(part), np.cumsum([0, *map(len, part[:-1])])
        for k, (a, b) in enumerate(zip(factors, summands)):
            least = np.minimum.reduceat(a * values + b, starts) >> np.uint64(32)
            own = keys[low : low + 64, k // rows]
            own[:] = (own ^ least) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(k + 1)
            own ^= own >> np.uint64(29)
    return keys


def _sketch(width: int, bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                sets = distinct_sets(*shingle_hashes(batch.column("text"), width))
                some = [i for i, s in enumerate(sets) if len(s)]
                keys: list = [None] * len(sets)
                for i, own in zip(some, band_keys([sets[i] for i in some], bands, rows).view(np.int64) if some else []):
                    keys[i] = own
                marks = [hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(map(len, sets), pa.int64()), pa.array(marks, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "mark", "bands"],
                )

    return run


def _full_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                sets = distinct_sets(*shingle_hashes(batch.column("text"), width))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([s.tobytes() for s in sets], pa.binary())], ["doc_id", "shingles"])

    return run


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many values every two of the sets share, counted over blocks of values."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    column = np.cumsum(np.concatenate([[True], values[1:] != values[:-1]])) - 1
    often = np.bincount(column)[column] > 1  # a value of one set only adds nothing
    column, owner = column[often], owner[often]
    counts = np.zeros((len(sets), len(sets)), np.float32)
    if len(column):
        column = np.cumsum(np.concatenate([[0], np.diff(column) > 0]))
        cuts = np.searchsorted(column, np.arange(0, column[-1] + COLUMNS + 1, COLUMNS))
        for a, b in zip(cuts[:-1], cuts[1:]):
            if b > a:
                block = np.zeros((len(sets), COLUMNS), np.float32)
                block[owner[a:b], column[a:b] % COLUMNS] = 1
                counts += block @ block.T
    return np.rint(counts).astype(np.int64)


def spanning_links(ids: np.ndarray, linked: np.ndarray) -> list[tuple[int, int]]:
    """Fewest pairs of ids that hold together what the matrix ``linked`` joins."""
    left, found = set(range(len(ids))), []
    while left:
        todo = [left.pop()]
        while todo:
            at = todo.pop()
            for near in [j for j in np.flatnonzero(linked[at]).tolist() if j in left]:
                left.discard(near)
                todo.append(near)
                found.append((int(ids[at]), int(ids[near])))
    return found


def _compare(percent: int):
    def run(table: pa.Table) -> pa.Table:
        ids, first = np.unique(table.column("doc_id").to_numpy(), return_index=True)
        sets = [np.frombuffer(table.column("shingles")[int(i)].as_py(), np.uint64) for i in first]
        sizes = np.array([len(s) for s in sets])
        shared = shared_counts(sets)
        linked = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
        found = spanning_links(ids, linked)
        return pa.table({"u": pa.array([a for a, _ in found], pa.int64()), "v": pa.array([b for _, b in found], pa.int64())})

    return run


def _meetings(classes: DataFrame) -> DataFrame:
    """Which classes are to be compared in which task: ``doc_id``, ``bucket``, ``tiles``."""
    members = classes.where("n_shingles > 0").select("doc_id", "n_shingles", F.posexplode("bands").alias("band", "key"))
    buckets = (
        members.groupBy("band", "key")
        .agg(F.count("*").alias("n"), F.sum(F.xxhash64("doc_id").cast("decimal(38,0)")).alias("who"), F.sum(F.col("n_shingles") + MEMBER_SHINGLES).alias("weight"))
        .where("n > 1")
        .groupBy("n", "who", "weight")
        .agg(F.min(F.struct("band", "key")).alias("b"))
        .select("b.*", F.ceil(F.col("weight") / TILE_SHINGLES).cast("int").alias("parts"))
    )
    met = members.join(buckets, ["band", "key"]).withColumn("own", F.pmod(F.xxhash64("doc_id"), "parts").cast("int"))
    with_each = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    return met.withColumn("other", with_each).select("doc_id", F.xxhash64("band", "key").alias("bucket"), F.least("own", "other").alias("tile_a"), F.greatest("own", "other").alias("tile_b"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, bands: int = 28, rows: int = 5) -> DataFrame:
    """Link documents whose shingle sets are alike and give each the id of its component.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored. Words are
    runs of anything but ASCII white space, with A-Z lower-cased. Two documents are linked
    when 100 * shared shingles >= ``percent`` * shingles of either. The defaults find a
    pair of similarity 0.8 with a chance above 0.9999.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (smallest id
    reachable over links) and ``kept`` (whether that is its own). Documents without words
    or with a null text have no shingles and stay alone. Rows with one id count as one
    document that has the links of all. Rows with a null id are kept, unlinked, with a null
    ``component_id``.
    """
    columns = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = stored(columns.mapInArrow(_sketch(width, bands, rows), "doc_id long, n_shingles long, mark binary, bands array<long>"), "sketches")
    heads = sketches.where("doc_id is not null and mark is not null").groupBy("mark").agg(F.min("doc_id").alias("head"), F.min_by("bands", "doc_id").alias("bands"), F.min("n_shingles").alias("n_shingles"))
    meetings = stored(_meetings(heads.withColumnRenamed("head", "doc_id")), "meetings")
    sets = only_ids(columns, stored(meetings.select("doc_id").distinct(), "members"), "doc_id").mapInArrow(_full_sets(width), "doc_id long, shingles binary")
    links = meetings.join(sets, "doc_id").groupBy("bucket", "tile_a", "tile_b").applyInArrow(_compare(percent), "u long, v long")
    own = sketches.select("doc_id", "n_shingles", "mark")
    copies = own.where("doc_id is not null").join(heads.select("mark", "head"), "mark").select(F.col("doc_id").alias("u"), F.col("head").alias("v"))
    found = connected_components(links.unionByName(copies))
    return (
        own.join(found, own.doc_id == found.node, "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document, that of the smallest id, of each group of near-duplicates."""
    dropped = stored(near_duplicates(docs).where(~F.col("kept")).select("doc_id"), "dropped")
    return without_ids(docs, dropped, "doc_id").select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table: three-word shingles, similarity 0.85."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"), width=3, percent=85, bands=24, rows=6)
