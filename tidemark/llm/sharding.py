"""Reproducible shuffle and sharding by a Feistel permutation of global row numbers.

Every row gets its number in a fixed order. A keyed permutation of all numbers, which any
worker can compute by itself, gives the row's place in the shuffled table, and with it the
shard and the slot there. Only a row's id, size and checksum move between workers.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.shared import stored

#: Groups within which rows are numbered, and rounds of the permutation.
GROUPS, ROUNDS = 4096, 6


def _feistel(number: Column, high: int, low: int, key: int) -> Column:
    """One pass of a permutation of 0 ... high * low - 1: each half in turn is shifted by a hash of the other."""

    def step(halves: Column, turn: Column) -> Column:
        a, b = halves["a"], halves["b"]
        shifted_a = F.pmod(a + F.pmod(F.xxhash64(b, turn, F.lit(key)), F.lit(high)), F.lit(high))
        shifted_b = F.pmod(b + F.pmod(F.xxhash64(a, turn, F.lit(key)), F.lit(low)), F.lit(low))
        even = turn % 2 == 0
        return F.struct(F.when(even, shifted_a).otherwise(a).cast("long").alias("a"), F.when(even, b).otherwise(shifted_b).cast("long").alias("b"))

    start = F.struct(F.floor(number / low).cast("long").alias("a"), (number % low).cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step, lambda halves: halves["a"] * low + halves["b"])


def permuted(number: Column, rows: int, key: int) -> Column:
    """Where a permutation of 0 ... ``rows`` - 1, chosen by ``key``, puts a number.

    The permutation covers slightly more numbers than there are rows. A result beyond them
    is permuted again until it falls among them. A walk passes each number beyond at most
    once, which bounds its steps for small tables; for others, 64 steps outside are less
    likely than any fault of the machine, and would stop the job.
    """
    high = max(1, math.isqrt(max(rows - 1, 0)) + 1)
    low = max(1, -(-rows // high))
    most = min(high * low - rows, 64)
    at = _feistel(number, high, low, key)
    if most:
        walk = F.sequence(F.lit(1), F.lit(most))
        at = F.aggregate(walk, at, lambda now, _: F.when(now < rows, now).otherwise(_feistel(now, high, low, key)))
    return F.when(number.isNull(), None).otherwise(at)


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``number``, from 0 without gaps, which depends on the values in ``order`` alone.

    Rows are dealt into groups by a hash and numbered there, so no task sorts everything.
    """
    grouped = rows.withColumn("_group", F.pmod(F.xxhash64(*order), F.lit(GROUPS)))
    sizes = grouped.groupBy("_group").agg(F.count("*").alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_group")) - F.col("_size")
    place = F.row_number().over(Window.partitionBy("_group").orderBy(*order)) - 1
    return grouped.withColumn("_place", place).join(F.broadcast(sizes.select("_group", before.alias("_before"))), "_group").withColumn("number", F.col("_before") + F.col("_place")).drop("_group", "_place", "_before")


def shard_documents(docs: DataFrame, shards: int = 40, key: int = 1) -> DataFrame:
    """Shuffle documents into ``shards`` whose row counts differ by one at most.

    ``docs`` needs ``doc_id`` and ``text``. Returns per row: ``doc_id``, ``size`` (UTF-8 bytes of
    the text and 16 more), ``text_crc32``, ``shard`` and ``slot``, gapless from 0 in each
    shard. Null texts count as empty. Equal tables give equal shards; rows that are equal
    in all of this are interchangeable. With fewer rows than shards, the last stay empty.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")), "rows")
    at = permuted(F.col("number"), rows.count(), key)
    placed = numbered(rows, ["doc_id", "size", "text_crc32"]).withColumn("at", at)
    return placed.select("doc_id", "size", "text_crc32", (F.col("at") % shards).cast("int").alias("shard"), F.floor(F.col("at") / shards).cast("long").alias("slot"))


def sharded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The whole ``documents`` table in 40 shards of equal row counts."""
    placed = shard_documents(spark.read.parquet(f"{tables}/documents.parquet"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
