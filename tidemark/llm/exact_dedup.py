"""Exact deduplication as a stateful stream.

The stream's state, which Spark keeps on disk in RocksDB and never lets expire, holds for
every digest the smallest id seen, where that row's content lies, and how many rows had
it. When a digest has more than one row, the rows' full texts are compared with the
content at that place, so a collision of digests can't remove a document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.shared import WHITE_SPACE, only_ids, shared_folder, stored, without_ids

#: State on disk, without space reserved in advance: there is a store for every partition.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalised(text: str | Column = "text") -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), WHITE_SPACE, " ")


def row_place() -> Column:
    """Where a row of a Parquet table lies: its file and its number there."""
    return F.concat_ws("#", "_metadata.file_path", F.col("_metadata.row_index").cast("string"))


def first_of_each(stream: DataFrame) -> DataFrame:
    """Keyed state over a stream of ``digest``, ``doc_id`` and ``place``.

    Per digest: ``keep_id`` (smallest id), ``keep_place`` (its content) and ``group_size``.
    There is no watermark, so no digest is ever forgotten.
    """
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "place"))
    return stream.groupBy("digest").agg(first.alias("first"), F.count("*").alias("group_size")).select("digest", F.col("first.doc_id").alias("keep_id"), F.col("first.place").alias("keep_place"), "group_size")


def run_stream(prints: DataFrame, checkpoint: str, target: str) -> None:
    """Bring the table of digests up to date with all that ``prints`` has to offer.

    ``prints`` is a stream. ``checkpoint`` keeps its position and state between runs, so a
    later run reads only new rows. ``target`` gets one folder per batch, written whole and
    again after a failure, with the digests that the batch touched.
    """
    spark = prints.sparkSession

    def write(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch={number}")

    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        first_of_each(prints).writeStream.outputMode("update").option("checkpointLocation", checkpoint).trigger(availableNow=True).foreachBatch(write).start().awaitTermination()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def newest(target: DataFrame) -> DataFrame:
    """The last state of every digest from the folders that ``run_stream`` wrote."""
    last = F.max_by(F.struct("keep_id", "keep_place", "group_size"), "batch")
    return target.groupBy("digest").agg(last.alias("s")).select("digest", "s.*")


def exact_duplicates(docs: DataFrame, place: Column | None = None, digest=lambda text: F.sha2(text, 256)) -> DataFrame:
    """Which documents have equal texts, white space aside, and which of them stays.

    ``docs`` needs ``doc_id`` and ``text`` and must be read from Parquet files, whose name and
    row tell where a text lies; else ``place`` must be a column that does. Returns one row
    per document: ``doc_id``, ``keep_id`` (smallest id of its group), ``group_size``,
    ``kept``, ``text_sha256`` (of the normalised text) and ``place``. Null and empty texts are equal.
    Of repeated rows with the smallest id one stays. A null id counts as the largest.
    """
    spark = docs.sparkSession
    place = row_place() if place is None else place
    raw = docs.select(F.col("doc_id").cast("long").alias("doc_id"), place.alias("place"), "text")
    whole = raw.withColumn("text", normalised())
    folder = shared_folder(spark, "exact-dedup")
    whole.select("doc_id", "place", digest(F.col("text")).alias("digest"), F.sha2("text", 256).alias("text_sha256")).write.parquet(f"{folder}/prints")
    prints = spark.read.parquet(f"{folder}/prints")
    run_stream(spark.readStream.schema(prints.schema).parquet(f"{folder}/prints"), f"{folder}/state", f"{folder}/digests")
    state = newest(spark.read.parquet(f"{folder}/digests"))
    found = stored(prints.join(state, "digest"), "duplicates")

    # Compare the bytes of every hit with those of the row that would stay.
    hits = stored(found.where("group_size > 1").select("place", "keep_place"), "hits")
    texts = only_ids(raw, hits.select("place"), "place").select("place", normalised().alias("text"))
    kept = only_ids(raw, hits.select(F.col("keep_place").alias("place")).distinct(), "place").select(F.col("place").alias("keep_place"), normalised().alias("kept_text"))
    differ = stored(texts.join(hits.where("place != keep_place"), "place").join(kept, "keep_place").where("text != kept_text").select("place", "keep_place", "text"), "collisions")
    groups = found.select("doc_id", "place", "keep_id", "keep_place", "group_size", "text_sha256")
    if not differ.isEmpty():
        groups = _regrouped(groups, differ)
    return groups.select("doc_id", "keep_id", "group_size", (F.col("place") == F.col("keep_place")).alias("kept"), "text_sha256", "place")


def _regrouped(groups: DataFrame, differ: DataFrame) -> DataFrame:
    """Groups in which rows of one digest but other texts are taken out and grouped by the text itself."""
    texts = differ.join(groups.select("place", "doc_id", "text_sha256"), "place")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "place"))
    own = texts.groupBy("text").agg(first.alias("first"), F.count("*").alias("group_size"))
    moved = texts.join(own, "text").select("doc_id", "place", F.col("first.doc_id").alias("keep_id"), F.col("first.place").alias("keep_place"), "group_size", "text_sha256")
    fewer = differ.groupBy("keep_place").agg(F.count("*").alias("gone"))
    rest = groups.join(differ.select("place"), "place", "left_anti").join(fewer, "keep_place", "left")
    return rest.select("doc_id", "place", "keep_id", "keep_place", (F.col("group_size") - F.coalesce("gone", F.lit(0))).alias("group_size"), "text_sha256").unionByName(moved)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` (read from Parquet files) with one row of each group of equal texts, all columns kept."""
    dropped = stored(exact_duplicates(docs).where(~F.col("kept")).select(F.col("place").alias("_place")), "dropped")
    return without_ids(docs.withColumn("_place", row_place()), dropped, "_place").select(*docs.columns)


def duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of equal texts in the whole ``documents`` table."""
    return exact_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
