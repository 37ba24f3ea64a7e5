"""Small helpers that several operators of this package share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources import fs

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = r"[\x20\x09-\x0D]+"
SLICE_BYTES = 1 << 20
BROADCAST_IDS = 500_000


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder name under ``spark.checkpoint.dir``, which all executors reach."""
    return f"{fs.scratch_root(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back: computed once, safe from lost executors."""
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of a batch that hold about ``most`` bytes of text each, or one longer text."""
    texts = batch.column(column)
    sizes = np.asarray(pa.compute.binary_length(texts).fill_null(0).cast(pa.int64()))
    part = np.cumsum(sizes) // most
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
    for a, b in zip(cuts[:-1], cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def only_ids(df: DataFrame, ids: DataFrame, column: str, most: int = BROADCAST_IDS) -> DataFrame:
    """Rows of ``df`` whose id is in ``ids`` (a stored table), which is broadcast up to ``most`` ids."""
    return df.join(F.broadcast(ids) if ids.count() <= most else ids, column, "left_semi")


def without_ids(df: DataFrame, ids: DataFrame, column: str, most: int = BROADCAST_IDS) -> DataFrame:
    """Rows of ``df`` whose id isn't in ``ids`` (a stored table), which is broadcast up to ``most`` ids."""
    return df.join(F.broadcast(ids) if ids.count() <= most else ids, column, "left_anti")


def fold(key: str, parts: int) -> Column:
    """The CRC-32 of a value's text modulo ``parts``, which sets rows aside for testing."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts
