"""Structured Streaming jobs: feed readers, incremental history, live aggregates, ingest.

Every job runs with ``trigger(availableNow=True)``: it processes what has
arrived, commits its checkpoint and stops, which is how a scheduled run resumes
where the previous one ended.  Sinks are written from ``foreachBatch`` so a
retried micro-batch replaces its own output instead of adding to it.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.functions.batch_ids import utc_text
from tidemark.functions.rules import DEFAULT_RULES, Rule, bad_row
from tidemark.operators import history as h
from tidemark.operators.history_fold import fold_commits, state_from_events
from tidemark.operators.loads import FEED_DDL
from tidemark.operators.profile import DEFAULT_THRESHOLD, batch_arrivals, rate
from tidemark.operators.validate import real_batches
from tidemark.sources import fs
from tidemark.sources.site import Site

FEED_COLUMNS = [c.strip().split(" ")[0] for c in FEED_DDL.split(",")]
# Feed rows per history bucket when a generation starts; at least 8 buckets.
ROWS_PER_BUCKET = 1_000_000
INDEX_DDL = "part string, bucket int, folder string, buckets int"
LOG_DDL = "source_batch string, inserts bigint, updates bigint, deletes bigint, logged_at timestamp"


def _run(stream: DataFrame, checkpoint: str, fn: Callable[[DataFrame, int], None], mode: str = "append") -> None:
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(fn)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def feed_stream(
    spark: SparkSession, feed_root: str, schema: StructType | None = None
) -> DataFrame:
    """The change feed as a stream, with its declared schema (``_commit_version`` stays bigint).

    Commit folders are moved into place whole and a micro-batch takes every new
    file, so it never holds part of a commit.  The schema is fixed when the stream starts; after a full
    load changes the table's columns, restart with the site's new feed schema.
    """
    schema = schema or StructType.fromDDL(FEED_DDL)
    return spark.readStream.schema(schema).parquet(feed_root).select(*schema.fieldNames())


def copy_feed(spark: SparkSession, feed_root: str, out: str, checkpoint: str) -> DataFrame:
    """Deliver every feed row exactly once to ``out``, resuming from ``checkpoint``.

    Each micro-batch replaces the folders of the commits it holds, so a retried
    micro-batch leaves one copy.
    """

    def write(batch: DataFrame, _epoch: int) -> None:
        (
            batch.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("_commit_version")
            .parquet(out)
        )

    _run(feed_stream(spark, feed_root), checkpoint, write)
    return spark.read.schema(FEED_DDL).parquet(out).select(*FEED_COLUMNS)


def _bucket(keys: Sequence[str], buckets: int):
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def _history_index(site: Site, root: str) -> list:
    """Where each stored bucket of history and state lies: the newest step's index."""
    steps = fs.list_dirs(site.spark, root)
    if not steps:
        return []
    return site.spark.read.schema(INDEX_DDL).parquet(f"{root}/{max(steps)}/index").collect()


def _read_buckets(site: Site, root: str, index: list, part: str, schema: StructType) -> DataFrame:
    folders = [f"{root}/{r['folder']}/{part}/_bucket={r['bucket']}" for r in index if r["part"] == part]
    if not folders:
        return site.spark.createDataFrame([], schema)
    return site.spark.read.schema(schema).parquet(*folders)


def update_history(
    site: Site,
    keys: Sequence[str] = ("id",),
    payload: Sequence[str] = ("name", "age"),
    buckets: int | None = None,
) -> dict[str, str]:
    """Fold the feed commits not yet processed into history and the operation log.

    History and a per-key state table are stored in hash buckets of the key.  A
    micro-batch folds its commits with ``fold_commits``: keys whose new events
    all come after their last event are updated from the state alone; keys
    with late events are recomputed from their own rows of the retained feed.

    Each micro-batch is one step folder ``e<epoch>``: the buckets it touched, its
    part of the log, its commits' batch times, and an index that says in which step
    each bucket was last written.  The folder is moved into place whole before the
    checkpoint advances, so history, state and log always agree, and a retried
    micro-batch finds its step and changes nothing.

    The number of buckets follows the feed's size when a generation starts, unless
    ``buckets`` gives it, and stays until the next full refresh.
    """
    spark = site.spark
    site.finish_load()
    paths = site.history_paths()
    root = paths["history"]
    if not site.feed_versions():
        # Nothing committed yet: history and log stay empty.
        return paths
    known = _history_index(site, root)
    if known and buckets not in (None, known[0]["buckets"]):
        raise ValueError(
            f"history of this generation uses {known[0]['buckets']} buckets, not {buckets}; "
            "start a full refresh to change it"
        )
    keys, payload = list(keys), list(payload)
    schema = site.feed_schema()
    types = {f.name: f.dataType.simpleString() for f in schema.fields}
    key_ddl = ", ".join(f"{c} {types[c]}" for c in keys)
    payload_ddl = ", ".join(f"{c} {types[c]}" for c in payload)
    schemas = {
        "versions": StructType.fromDDL(f"{key_ddl}, {payload_ddl}, {h.START} timestamp, {h.END} timestamp"),
        "state": StructType.fromDDL(
            f"{key_ddl}, last_seq timestamp, last_ends boolean, {payload_ddl}, open_start timestamp"
        ),
    }

    def fold(batch: DataFrame, epoch: int) -> None:
        step = f"e{epoch:010d}"
        if fs.exists(spark, f"{root}/{step}"):
            return
        # One pass over the commits gives their size, their batch times and their part of the log.
        counts = h.change_counts(batch).persist()
        size = counts.agg(F.max("_commit_version").alias("newest"), F.sum("n").alias("rows")).first()
        if not size["rows"]:
            counts.unpersist()
            return
        index = _history_index(site, root)
        count = index[0]["buckets"] if index else buckets or max(8, size["rows"] // ROWS_PER_BUCKET)
        staging = site.path("_staging", uuid.uuid4().hex)
        h.commit_batch_times(counts).coalesce(1).write.parquet(f"{staging}/commits")
        if index:
            touched = {r[0] for r in batch.select(_bucket(keys, count)).distinct().collect()}
            old = [r for r in index if r["bucket"] in touched]
            versions = _read_buckets(site, root, old, "versions", schemas["versions"])
            state = _read_buckets(site, root, old, "state", schemas["state"])
            commits = spark.read.parquet(f"{root}/*/commits", f"{staging}/commits")
            feed = site.feed(schema).filter(F.col("_commit_version") <= size["newest"])
            folded = fold_commits(batch, feed, versions, state, keys, payload, commits)
            new = {
                "versions": versions.join(folded.touched, keys, "left_anti").unionByName(folded.history),
                "state": state.join(folded.touched, keys, "left_anti").unionByName(folded.state),
            }
            cached = folded.cached
        else:
            # First step of this generation: every key is new, so the fold is a plain build.
            touched = set(range(count))
            commits = spark.read.parquet(f"{staging}/commits")
            events = h.classify_changes(batch, keys, payload, commits=commits).persist()
            new = {
                "versions": h.versions_from_events(events, keys, payload),
                "state": state_from_events(events, keys, payload),
            }
            cached = [events]
        # A touched bucket that is left without rows has no folder and drops out of the index.
        places = [tuple(r) for r in index if r["bucket"] not in touched]
        for part, rows in new.items():
            placed = rows.withColumn("_bucket", _bucket(keys, count)).repartition("_bucket")
            placed.write.partitionBy("_bucket").parquet(f"{staging}/{part}")
            for name in fs.list_dirs(spark, f"{staging}/{part}"):
                places.append((part, int(name.removeprefix("_bucket=")), step, count))
        spark.createDataFrame(places, INDEX_DDL).coalesce(1).write.parquet(f"{staging}/index")
        h.operation_log_from_counts(counts).coalesce(1).write.parquet(f"{staging}/log")
        fs.move(spark, staging, f"{root}/{step}")
        for df in [*cached, counts]:
            df.unpersist()

    _run(feed_stream(spark, site.feed_root, schema), paths["checkpoint"], fold)
    return paths


def read_history(site: Site, payload_ddl: str = "id bigint, name string, age bigint") -> DataFrame:
    root = site.history_paths()["history"]
    schema = StructType.fromDDL(f"{payload_ddl}, {h.START} timestamp, {h.END} timestamp")
    return _read_buckets(site, root, _history_index(site, root), "versions", schema)


def read_operation_log(site: Site) -> DataFrame:
    root = site.history_paths()["history"]
    if not fs.list_dirs(site.spark, root):
        return site.spark.createDataFrame([], LOG_DDL)
    return site.spark.read.schema(LOG_DDL).parquet(f"{root}/*/log")


def full_refresh(site: Site, **kwargs) -> dict[str, str]:
    """Rebuild history and the log from the first feed commit.

    A new generation of targets and checkpoint is started, so nothing from
    before the refresh is read or kept in the result.
    """
    nxt = site.history_generation() + 1
    fs.mkdirs(site.spark, site.history_paths(nxt)["history"])
    return update_history(site, **kwargs)


def operation_log_stream(spark: SparkSession, feed_root: str, out: str, checkpoint: str) -> DataFrame:
    """The operation log as a stateful streaming aggregate, rewritten whole every run."""
    log = (
        feed_stream(spark, feed_root)
        .groupBy("_commit_version", utc_text("batch_ts").alias("source_batch"))
        .agg(*h.log_counts(), F.max("_commit_timestamp").alias("logged_at"))
    )

    def rewrite(batch: DataFrame, _epoch: int) -> None:
        batch.drop("_commit_version").write.mode("overwrite").parquet(out)

    _run(log, checkpoint, rewrite, mode="complete")
    return spark.read.parquet(out)


def rule_error_stream(spark: SparkSession, quarantine_stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Error counts per rule and faulty column, kept current as records arrive."""
    counts = quarantine_stream.groupBy("rule_name", "faulty_column").agg(F.count(F.lit(1)).alias("error_count"))

    def rewrite(batch: DataFrame, _epoch: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    _run(counts, checkpoint, rewrite, mode="complete")
    return spark.read.parquet(out)


def landing_quality_stream(
    spark: SparkSession,
    landing_stream: DataFrame,
    out: str,
    checkpoint: str,
    rules: Sequence[Rule] = DEFAULT_RULES,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Per real batch: rows, bad rows, rate and verdict, maintained as landing rows stream in."""
    counts = (
        real_batches(landing_stream)
        .groupBy("batch_id")
        .agg(F.count(F.lit(1)).alias("total_rows"), F.count_if(bad_row(rules)).alias("bad_rows"))
    )

    def rewrite(batch: DataFrame, _epoch: int) -> None:
        r = rate(F.col("bad_rows"), F.col("total_rows"))
        batch.select(
            "batch_id", "total_rows", "bad_rows", r.alias("quarantine_rate"), (r > F.lit(threshold)).alias("rejected")
        ).write.mode("overwrite").parquet(out)

    _run(counts, checkpoint, rewrite, mode="complete")
    return spark.read.parquet(out)


def ingest_stream(
    site: Site,
    landing_stream: DataFrame,
    checkpoint: str,
    job_runs: DataFrame | None = None,
    rules: Sequence[Rule] = DEFAULT_RULES,
    threshold: float = DEFAULT_THRESHOLD,
) -> None:
    """Ingest landing folders as they arrive, in arrival order, resuming from ``checkpoint``.

    Each micro-batch is applied with ``apply_landing`` in arrival order; batches
    the site has already handled are skipped there, so a retried micro-batch
    neither reapplies nor requarantines anything.
    """
    from tidemark.operators.replay import ARRIVAL_ORDER
    from tidemark.plans.ingest import apply_landing

    def apply(batch: DataFrame, _epoch: int) -> None:
        apply_landing(site, batch, job_runs, ARRIVAL_ORDER, rules, threshold)

    _run(landing_stream, checkpoint, apply)


MARKER_DDL = "batch_id string, load_type string, arrived_at timestamp"


def announce_batches(spark: SparkSession, landing: DataFrame, markers: str) -> None:
    """Write a small marker file for every real batch of ``landing`` that has none in ``markers`` yet.

    A marker's file time is the batch's arrival, so that a stream takes them in that order.
    A lander that writes its own marker after each batch folder needs no such step.
    """
    arrivals = batch_arrivals(landing).orderBy("arrived_at", "batch_id")
    last = 0
    for row in arrivals.select("batch_id", "load_type", "arrived_at", F.unix_millis("arrived_at").alias("ms")).toJSON().collect():
        batch = json.loads(row)
        last = max(last + 1, batch.pop("ms"))  # equal times would leave the order open
        fs.write_text_once(spark, f"{markers}/{batch['batch_id']}.json", json.dumps(batch), last)


def ingest_announced(
    site: Site,
    zone,
    markers: str,
    checkpoint: str,
    job_runs: DataFrame | None = None,
    rules: Sequence[Rule] = DEFAULT_RULES,
    threshold: float = DEFAULT_THRESHOLD,
    after_batch: Callable[[str], None] | None = None,
) -> None:
    """Ingest announced batches in order of arrival, one per trigger, resuming from ``checkpoint``.

    Each trigger reads one marker and carries out one load, committed at the batch's arrival.
    So the job can be stopped after any trigger, and the site then holds exactly the
    batches so far.  A retried trigger finds its batch loaded and skips it.
    ``after_batch`` is called with the batch id at the end of each trigger.
    """
    from tidemark.plans.ingest import apply_batch

    spark = site.spark

    def take(marker: DataFrame, _epoch: int) -> None:
        for row in marker.collect():  # one line
            batch = zone.read_batch(row["load_type"], row["batch_id"])
            apply_batch(site, batch, row["batch_id"], row["load_type"], job_runs, rules, threshold, row["arrived_at"])
            if after_batch:
                after_batch(row["batch_id"])

    reader = spark.readStream.schema(MARKER_DDL).option("maxFilesPerTrigger", 1).option("maxFileAge", "36500d")
    _run(reader.json(markers), checkpoint, take)
