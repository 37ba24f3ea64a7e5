"""Change feed to SCD Type 2 history, and the reports built on that history.

A change feed row is a row image with ``_change_type`` (``insert``,
``update_preimage``, ``update_postimage``, ``delete``), ``_commit_version`` and
``_commit_timestamp``.  History orders events by the *batch time* of the commit
that caused them, not by commit order, so a batch committed late is still placed
where it belongs.

Plan shape: the per-commit batch time is a tiny frame (one row per commit) that
is broadcast after a size check; the feed is then hash-partitioned by key once
and every later step (net events, lag/lead, version grouping, per-key reports)
reuses that partitioning, so a history build costs one shuffle of the feed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidemark.functions.batch_ids import utc_text
from tidemark.functions.sizing import broadcast_if_small

UPSERT_TYPES = ("insert", "update_postimage")
START, END = "__START_AT", "__END_AT"

DEFAULT_KEYS: tuple[str, ...] = ("id",)
DEFAULT_PAYLOAD: tuple[str, ...] = ("name", "age")


def _is_upsert() -> Column:
    return F.col("_change_type").isin(*UPSERT_TYPES)


def commit_batch_times(feed: DataFrame, sequence_col: str = "batch_ts") -> DataFrame:
    """One row per commit: its batch time ``seq_at`` and commit timestamp.

    The batch time is the greatest ``sequence_col`` among the commit's inserts
    and post-images (the batch that caused it); a commit with none, such as a
    delete-only commit, falls back to its commit timestamp.
    """
    return feed.groupBy("_commit_version").agg(
        F.coalesce(
            F.max(F.when(_is_upsert(), F.col(sequence_col))),
            F.max("_commit_timestamp"),
        ).alias("seq_at"),
        F.max("_commit_timestamp").alias("_commit_timestamp"),
    )


def classify_changes(
    feed: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    payload: Sequence[str] = DEFAULT_PAYLOAD,
    sequence_col: str = "batch_ts",
    commits: DataFrame | None = None,
) -> DataFrame:
    """One net event per key and batch time, with ``ends_version`` marking deletes/pre-images.

    For each key and batch time the event of the highest commit wins; inside a
    commit an upsert beats an ending event.  The output is hash-partitioned by
    the keys.  When ``feed`` holds only some keys of its commits, ``commits`` must
    give the ``commit_batch_times`` of the whole commits.
    """
    keys, payload = list(keys), list(payload)
    if commits is None:
        commits = commit_batch_times(feed, sequence_col)
    commits = broadcast_if_small(commits.select("_commit_version", "seq_at"))
    events = (
        feed.select(*keys, *payload, "_change_type", "_commit_version")
        .join(commits, "_commit_version")
        .withColumn("ends_version", ~_is_upsert())
        .repartition(*keys)
    )
    # Order of preference: newest commit, then upsert over ending event, then
    # the payload itself so that equal-rank duplicates resolve deterministically.
    # The last event of a batch time counts; later windows over the key keep this order.
    in_order = Window.partitionBy(*keys).orderBy("seq_at", "_commit_version", F.desc("ends_version"), *payload)
    following = F.lead(F.struct("seq_at")).over(in_order)
    return (
        events.withColumn("following", following)
        .filter(F.col("following").isNull() | ~F.col("following.seq_at").eqNullSafe(F.col("seq_at")))
        .select(*keys, *payload, "seq_at", "_commit_version", "ends_version")
    )


def repeats_last(by_key: WindowSpec, tracked: Sequence[str]) -> Column:
    """True for an upsert after an upsert with equal ``tracked`` values."""
    prev_ends = F.lag("ends_version").over(by_key)
    same = F.lit(True)
    for c in tracked:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(by_key))
    return (~F.col("ends_version")) & prev_ends.isNotNull() & (~prev_ends) & same


def _versions_from_events(
    events: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    payload: Sequence[str],
) -> DataFrame:
    """SCD2 rows from net events that are already partitioned by key.

    An upsert whose previous event is an upsert with null-safe equal tracked
    columns opens nothing.  Every other upsert opens a version that ends at the
    next event that opened or ended something.  Untracked columns take the value
    of the last upsert inside the version.
    """
    keys, tracked, payload = list(keys), list(tracked), list(payload)
    by_key = Window.partitionBy(*keys).orderBy("seq_at")
    marked = events.withColumn("kept", ~repeats_last(by_key, tracked))
    untracked = [c for c in payload if c not in tracked]

    if untracked:
        grp = F.sum(F.col("kept").cast("int")).over(by_key.rowsBetween(Window.unboundedPreceding, 0))
        marked = marked.withColumn("grp", grp)
        in_version = Window.partitionBy(*keys, "grp").orderBy("seq_at").rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        for c in untracked:
            marked = marked.withColumn(c, F.last(c).over(in_version))

    kept = marked.filter("kept")
    next_event = F.lead("seq_at").over(Window.partitionBy(*keys).orderBy("seq_at"))
    return (
        kept.withColumn(END, next_event)
        .filter(~F.col("ends_version"))
        .select(*keys, *payload, F.col("seq_at").alias(START), END)
    )


def versions_from_events(
    events: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, payload: Sequence[str] = DEFAULT_PAYLOAD
) -> DataFrame:
    """SCD2 rows from ``classify_changes`` output, every payload column tracked."""
    return _versions_from_events(events, keys, payload, payload)


def scd2_history(
    feed: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    payload: Sequence[str] = DEFAULT_PAYLOAD,
    sequence_col: str = "batch_ts",
) -> DataFrame:
    """One row per version of a key: payload, ``__START_AT`` and ``__END_AT`` (null = open).

    Intervals are half-open and never overlap; an unchanged reload opens
    nothing; equal values after a delete open a new version after a gap.
    """
    events = classify_changes(feed, keys, payload, sequence_col)
    return _versions_from_events(events, keys, payload, payload)


def scd2_tracked_columns(
    feed: DataFrame,
    tracked: Sequence[str],
    keys: Sequence[str] = DEFAULT_KEYS,
    payload: Sequence[str] = DEFAULT_PAYLOAD,
    sequence_col: str = "batch_ts",
) -> DataFrame:
    """SCD2 where only ``tracked`` columns open versions; others ride along with their latest value."""
    events = classify_changes(feed, keys, payload, sequence_col)
    return _versions_from_events(events, keys, tracked, payload)


def table_from_feed(
    feed: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, columns: Sequence[str] = ("name", "age", "batch_ts")
) -> DataFrame:
    """The table a change feed leaves behind: per key, the row of the last commit touching it.

    A key whose last commit only ended its row (a delete) is gone.
    """
    keys = list(keys)
    last = F.max_by(
        F.struct(*[F.col(c) for c in columns], _is_upsert().alias("_alive")),
        F.struct(F.col("_commit_version"), _is_upsert()),
    )
    return (
        feed.groupBy(*keys)
        .agg(last.alias("r"))
        .filter(F.col("r._alive"))
        .select(*keys, *[F.col(f"r.{c}").alias(c) for c in columns])
    )


def active_versions(history: DataFrame) -> DataFrame:
    """Open versions: the current row of every live key."""
    return history.filter(F.col(END).isNull()).drop(END)


def closed_versions(history: DataFrame) -> DataFrame:
    """Versions ended by an update or a delete."""
    return history.filter(F.col(END).isNotNull())


def history_as_of(history: DataFrame, moment: Column) -> DataFrame:
    """The table as it stood at ``moment``: versions whose half-open interval holds it."""
    live = (F.col(START) <= moment) & (F.col(END).isNull() | (moment < F.col(END)))
    return history.filter(live).drop(START, END)


def version_churn(history: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Per key: number of versions, first start, end of the latest version, open or not."""
    latest = F.max_by(F.struct(F.col(END).alias("e"), F.col(END).isNull().alias("o")), F.col(START))
    return (
        history.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("versions"), F.min(START).alias("first_start"), latest.alias("l"))
        .select(*keys, "versions", "first_start", F.col("l.e").alias("last_end"), F.col("l.o").alias("is_open"))
    )


def returning_keys(history: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """One row per gap in a key's history: deleted at ``gap_start``, back at ``gap_end``."""
    w = Window.partitionBy(*keys).orderBy(START)
    return (
        history.withColumn("gap_start", F.lag(END).over(w))
        .filter(F.col("gap_start").isNotNull() & (F.col("gap_start") < F.col(START)))
        .select(*keys, "gap_start", F.col(START).alias("gap_end"))
    )


def deleted_keys(
    history: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, payload: Sequence[str] = DEFAULT_PAYLOAD
) -> DataFrame:
    """Keys with no open version: values of their latest version and when it ended."""
    latest = F.max_by(F.struct(*payload, END), F.col(START))
    return (
        history.groupBy(*keys)
        .agg(latest.alias("l"), F.count_if(F.col(END).isNull()).alias("open"))
        .filter(F.col("open") == 0)
        .select(*keys, *[F.col(f"l.{c}").alias(c) for c in payload], F.col(f"l.{END}").alias("deleted_at"))
    )


def log_counts() -> list[Column]:
    t = F.col("_change_type")
    return [
        F.count_if(t == "insert").alias("inserts"),
        F.count_if(t == "update_postimage").alias("updates"),
        F.count_if(t == "delete").alias("deletes"),
    ]


def operation_log(feed: DataFrame, group_col: str = "batch_ts") -> DataFrame:
    """Inserts, updates (post-images) and deletes per commit and source batch.

    ``source_batch`` is each row's own ``group_col`` as yyyyMMddHHmmss UTC, so a
    delete is credited to the batch that last wrote the row and a group of only
    pre-images is an all-zero row.  ``logged_at`` is the latest commit time.
    """
    return operation_log_from_counts(change_counts(feed, group_col), group_col)


def change_counts(feed: DataFrame, group_col: str = "batch_ts") -> DataFrame:
    """Rows ``n`` per commit, ``group_col`` and kind of change, with the latest commit time."""
    return feed.groupBy("_commit_version", group_col, "_change_type").agg(
        F.count(F.lit(1)).alias("n"), F.max("_commit_timestamp").alias("_commit_timestamp")
    )


def operation_log_from_counts(counts: DataFrame, group_col: str = "batch_ts") -> DataFrame:
    """The operation log of a feed, given its ``change_counts``: times become text per group, not per row."""
    number = lambda kind: F.sum(F.when(F.col("_change_type") == kind, F.col("n")).otherwise(0))
    return (
        counts.groupBy("_commit_version", utc_text(group_col).alias("source_batch"))
        .agg(
            number("insert").alias("inserts"),
            number("update_postimage").alias("updates"),
            number("delete").alias("deletes"),
            F.max("_commit_timestamp").alias("logged_at"),
        )
        .drop("_commit_version")
    )


def operation_log_by_commit(feed: DataFrame, sequence_col: str = "batch_ts") -> DataFrame:
    """One log row per commit, credited to the batch that caused it."""
    return feed.groupBy("_commit_version").agg(
        utc_text(
            F.coalesce(F.max(F.when(_is_upsert(), F.col(sequence_col))), F.max("_commit_timestamp"))
        ).alias("commit_batch"),
        *log_counts(),
        F.max("_commit_timestamp").alias("logged_at"),
    )


def noop_updates(
    feed: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, payload: Sequence[str] = DEFAULT_PAYLOAD
) -> DataFrame:
    """Per commit with update images: post-images, and keys whose images are all equal."""
    images = feed.filter(F.col("_change_type").isin("update_preimage", "update_postimage"))
    per_image = images.groupBy("_commit_version", *keys, *payload).agg(
        F.count_if(F.col("_change_type") == "update_postimage").alias("posts"),
        F.count_if(F.col("_change_type") == "update_preimage").alias("pres"),
    )
    per_key = per_image.groupBy("_commit_version", *keys).agg(
        F.count(F.lit(1)).alias("images"), F.sum("posts").alias("posts"), F.sum("pres").alias("pres")
    )
    return per_key.groupBy("_commit_version").agg(
        F.sum("posts").cast("bigint").alias("updates"),
        F.count_if((F.col("images") == 1) & (F.col("posts") > 0) & (F.col("pres") > 0)).alias("noop_updates"),
    )
