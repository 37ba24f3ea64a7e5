"""Mix the sources of a corpus to target weights, by hash thresholds instead of a sort.

Every document has a hash that doesn't depend on its size. A source whose target is 1.3
times its size gives each document once, and once more to those whose hash lies under a
threshold. The threshold comes from a histogram of sizes by hash: the last bin before the
budget runs out is found, and only that bin is divided further.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.shared import WORD, stored

#: Three histograms of 2**14 bins tell 2**42 hashes apart.
BIN_BITS, LEVELS = 14, 3
HASH_BITS = BIN_BITS * LEVELS


def word_count(text: str | Column = "text") -> Column:
    """Number of words between ASCII white space; 0 for null."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def document_hash(seed: int) -> Column:
    """A reproducible place of a document in its source, from 0 to 2**42 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - HASH_BITS)


def source_targets(totals: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add ``target`` to rows of ``source`` and ``source_size``.

    Targets are in proportion to the weights, which repeat over the sources by code point
    with null last. None exceeds ``most`` times its source; what is cut off is dealt out
    again by weight, until none is above. That is the same as one common level ``h`` with
    target = min(most * size, h * weight), and ``h`` is the largest level that any split of
    the sources into full and open ones gives.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * F.lit(float(most))
    before = Window.orderBy(F.col("cap") / F.col("weight"), "place").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    return (
        totals.withColumn("place", place)
        .withColumn("weight", weight)
        .withColumn("cap", cap)
        .withColumn("full", F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        .withColumn("passed", F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("level", (F.lit(float(share)) * F.sum("source_size").over(everything) - F.col("full")) / (F.sum("weight").over(everything) - F.col("passed")))
        .withColumn("target", F.least("cap", F.max("level").over(everything) * F.col("weight")))
        .select("source", "source_size", "target")
    )


def _same_source(a: DataFrame, b: DataFrame) -> Column:
    return a["source"].eqNullSafe(b["source"])


def source_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source, ``copies`` that every document gives and the ``threshold`` under which it gives one more.

    ``sizes`` has a row per document with ``source``, ``size`` and ``place``, its hash.
    """
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = stored(targets.withColumn("copies", copies.cast("int")), "targets")
    edge = plan.select("source", F.lit(0).cast("long").alias("bin"), (F.col("target") - F.col("copies") * F.col("source_size")).alias("budget"))
    for level in range(LEVELS):
        shift = HASH_BITS - BIN_BITS * (level + 1)
        edge = edge.select("source", "bin", "budget")
        inside = sizes.join(edge, _same_source(sizes, edge) & (F.shiftright("place", shift + BIN_BITS) == edge["bin"]))
        bins = inside.groupBy(sizes["source"], F.shiftright("place", shift).alias("bin")).agg(F.sum("size").alias("size"), F.first("budget").alias("budget"))
        upto = F.sum("size").over(Window.partitionBy("source").orderBy("bin"))
        # The first bin that the budget doesn't cover holds the threshold; if it covers all, the last does.
        last = F.struct((F.col("upto") <= F.col("budget")).alias("covered"), F.when(F.col("upto") <= F.col("budget"), -F.col("bin")).otherwise(F.col("bin")).alias("order"), "bin", (F.col("budget") - F.col("upto") + F.col("size")).alias("budget"), "size")
        edge = stored(bins.withColumn("upto", upto).groupBy("source").agg(F.min(last).alias("e")).select("source", "e.bin", "e.budget", "e.size"), "edges")
    # The last bin holds one document, or equal ones: it goes where the total comes nearer to the target.
    threshold = F.col("bin") + (F.col("budget") * 2 >= F.col("size")).cast("long")
    edge = edge.select("source", threshold.alias("threshold"))
    over = F.col("target") > F.col("copies") * F.col("source_size")
    threshold = F.coalesce(F.when(over, F.col("threshold")), F.lit(0))
    return plan.join(edge, _same_source(plan, edge), "left").select(plan["source"], "source_size", "target", "copies", threshold.alias("threshold"))


def _sizes(docs: DataFrame, seed: int) -> DataFrame:
    return stored(docs.select("doc_id", "source", word_count().alias("size"), document_hash(seed).alias("place")), "sizes")


def _times() -> Column:
    return F.col("copies") + (F.col("place") < F.col("threshold")).cast("int")


def mix_plan(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 1) -> DataFrame:
    """How often the mix takes each document, without moving any text.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. The mix holds ``share`` times all
    words. Returns per document: ``doc_id``, ``size`` in words, ``source_size``, ``target`` of
    its source, ``times`` and ``taken`` (words, repeats counted). Documents without a source
    are one source of their own. Documents without words count 0 wherever they land. Equal
    rows with one id are taken equally often. An empty table gives an empty result.
    """
    sizes = _sizes(docs, seed)
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = stored(source_thresholds(sizes, source_targets(totals, weights, share, most)), "plan")
    return sizes.join(plan, _same_source(sizes, plan)).select("doc_id", "size", "source_size", "target", _times().alias("times")).withColumn("taken", F.col("size") * F.col("times"))


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 1) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as ``mix_plan`` takes it, all columns kept."""
    sizes = _sizes(docs, seed)
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = stored(source_thresholds(sizes, source_targets(totals, weights, share, most)), "plan")
    plan = plan.select(F.struct("source", "copies", "threshold").alias("_plan"))
    times = F.col("_plan.copies") + (document_hash(seed) < F.col("_plan.threshold")).cast("int")
    taken = docs.join(plan, docs["source"].eqNullSafe(F.col("_plan.source")))
    return taken.withColumn("_copy", F.explode(F.array_repeat(F.lit(True), times))).drop("_plan", "_copy")


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The mix of the whole ``documents`` table: 1.5 times its words, sources weighing 5, 2, 1 in turn."""
    return mix_plan(spark.read.parquet(f"{tables}/documents.parquet"))
