"""Replay of many landing batches as one declarative plan.

Applying batches one after another rewrites the current table once per batch.
Here the whole sequence is computed at once instead: every accepted row gets its
commit number (``ord``) and the commit that ends it (``end_ord``), the next
write of the same key or the next accepted full load, whichever comes first.
From those two numbers follow the final table, the table after any commit and
the change feed of every commit, with the same result as the sequential loads.

Cost: one shuffle of the accepted rows by key.  A key holds at most one row per
accepted batch (a batch repeating a key is refused), so no key grows with the
data.  The per-batch plan is one row per batch and is broadcast after a size
check.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.batch_ids import batch_time
from tidemark.functions.rules import DEFAULT_RULES, Rule
from tidemark.functions.sizing import broadcast_if_small
from tidemark.operators.profile import DEFAULT_THRESHOLD, batch_arrivals, batch_quality_trend
from tidemark.operators.validate import real_batches, valid_rows

BATCH_ORDER = "batch"
ARRIVAL_ORDER = "arrival"
GIVEN_ORDER = "given"


@dataclass
class Replay:
    """Lazy results of replaying landing batches onto a starting table."""

    plan: DataFrame  # one row per accepted batch: batch_id, load_type, ord, commit_ts, next_full
    rows: DataFrame  # every row ever stored, with ord and end_ord (null while alive)
    columns: list[str]
    #: Where full loads change the table's columns: those it has after each commit, from the one before the first.
    table_columns: dict[int, list[str]] | None = None

    def final(self) -> DataFrame:
        """The current table after the last batch."""
        columns = self.table_columns[max(self.table_columns)] if self.table_columns else self.columns
        return self.rows.filter(F.col("end_ord").isNull()).select(*columns)

    def feed_columns(self) -> list[tuple[list[str], list[int]]]:
        """Which commits have which columns in the feed: those of the table before or after them."""
        commits: dict[tuple[str, ...], list[int]] = {}
        for commit in sorted(self.table_columns)[1:]:
            both = {*self.table_columns[commit - 1], *self.table_columns[commit]}
            commits.setdefault(tuple(c for c in self.columns if c in both), []).append(commit)
        return [(list(columns), at) for columns, at in commits.items()]

    def state_after(self, ord_value) -> DataFrame:
        """The current table right after commit ``ord_value`` (``first_commit - 1`` is the start)."""
        k = F.lit(ord_value) if not hasattr(ord_value, "alias") else ord_value
        alive = (F.col("ord") <= k) & (F.col("end_ord").isNull() | (F.col("end_ord") > k))
        return self.rows.filter(alive).select(*self.columns)

    def feed(self) -> DataFrame:
        """The change feed: one commit per accepted batch.

        Every stored row yields its events in one pass over the key-partitioned
        rows: the event that ends it (a delete when a full load ends it, else a
        pre-image) and, for batch rows, the event that wrote it (an insert, or
        one post-image per old row it replaced).
        """
        commits = self.plan.select("ord", "commit_ts")
        fresh = F.col("is_full") | ~F.col("alive_prev")
        ended = F.col("end_ord").isNotNull()
        ending = F.when(F.col("end_ord") == F.col("nf"), F.lit("delete")).otherwise(F.lit("update_preimage"))
        starting = F.when(fresh, F.lit("insert")).otherwise(F.lit("update_postimage"))
        # A key the starting table holds twice is matched twice: one post-image per old row.
        copies = F.when(~F.col("is_batch"), F.lit(0)).when(fresh, F.lit(1)).otherwise(F.col("prev_g")).cast("int")
        # Event 0 of a row ends it, the others wrote it.
        events = F.sequence(F.when(ended, F.lit(0)).otherwise(F.lit(1)), copies)
        ends = F.col("event") == 0
        return (
            self.rows.filter(ended | (copies > 0))
            .select("*", F.explode(events).alias("event"))
            .select(
                *self.columns,
                F.when(ends, ending).otherwise(starting).alias("_change_type"),
                F.when(ends, F.col("end_ord")).otherwise(F.col("ord")).alias("ord"),
            )
            .join(commits, "ord")
            .select(
                *self.columns,
                "_change_type",
                F.col("ord").cast("bigint").alias("_commit_version"),
                F.col("commit_ts").alias("_commit_timestamp"),
            )
        )


def replay_plan(
    landing: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    threshold: float = DEFAULT_THRESHOLD,
    order: str = BATCH_ORDER,
    positions: dict[str, int] | None = None,
    first_commit: int = 1,
    verdicts: DataFrame | None = None,
) -> DataFrame:
    """Accepted real batches in application order with commit numbers.

    Batch order sorts by batch id; arrival order by first ``landed_at``, ties by
    batch id; given order by ``positions`` (batch id to rank).  Commits are
    numbered from ``first_commit``; ``next_full`` is the number of the next
    accepted full load.  ``verdicts`` may pass an already computed
    ``batch_quality_trend`` of ``landing``.
    """
    if verdicts is None:
        verdicts = batch_quality_trend(landing, threshold, rules)
    verdict = verdicts.filter(~F.col("refused"))
    if order == ARRIVAL_ORDER:
        verdict = verdict.join(batch_arrivals(landing).select("batch_id", "arrived_at"), "batch_id")
        sort_key = F.col("arrived_at")
        ts = F.col("arrived_at")
    elif order == BATCH_ORDER:
        sort_key = F.col("batch_id")
        ts = batch_time("batch_id")
    elif order == GIVEN_ORDER:
        ranks = F.create_map(*[x for b, p in (positions or {}).items() for x in (F.lit(b), F.lit(p))])
        sort_key = ranks[F.col("batch_id")]
        ts = batch_time("batch_id")
    else:
        raise ValueError(f"unknown order {order!r}")
    # The plan is one row per batch folder, so ordering it in one partition is cheap.
    w = Window.orderBy("sort_key", "batch_id")
    after = w.rowsBetween(1, Window.unboundedFollowing)
    full_ord = F.when(F.col("load_type") == "full", F.col("ord"))
    return (
        verdict.select("batch_id", "load_type", ts.alias("commit_ts"), sort_key.alias("sort_key"))
        .withColumn("ord", F.row_number().over(w) + F.lit(first_commit - 1))
        .withColumn("next_full", F.min(full_ord).over(after))
        .withColumn("first_full", F.min(full_ord).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        .select("batch_id", "load_type", "ord", "commit_ts", "next_full", "first_full")
    )


def replay(
    landing: DataFrame,
    start: DataFrame,
    keys: Sequence[str] = ("id",),
    rules: Sequence[Rule] = DEFAULT_RULES,
    threshold: float = DEFAULT_THRESHOLD,
    order: str = BATCH_ORDER,
    positions: dict[str, int] | None = None,
    first_commit: int = 1,
    verdicts: DataFrame | None = None,
    plan: DataFrame | None = None,
) -> Replay:
    """Replay every accepted real batch of ``landing`` onto ``start``.

    A batch is refused when its bad-row rate is above ``threshold`` or its valid
    rows repeat a key.  An accepted full batch replaces the table with its valid
    rows; an accepted partial batch upserts them.  ``plan`` may pass an already
    computed ``replay_plan``.
    """
    keys = list(keys)
    columns = list(start.columns)
    # The plan has one row per batch; it is fetched once, size-checked and broadcast.
    if plan is None:
        plan = replay_plan(landing, rules, threshold, order, positions, first_commit, verdicts)
        plan = broadcast_if_small(plan)
    before_first = plan.select(F.min("ord") - 1).scalar()
    small_plan = plan.select("batch_id", "ord", (F.col("load_type") == "full").alias("is_full"), "next_full")
    first_full = plan.select(F.min(F.when(F.col("load_type") == "full", F.col("ord")))).scalar()

    batch_rows = (
        valid_rows(real_batches(landing), rules)
        .join(small_plan, "batch_id")
        .select(
            *columns,
            "ord",
            "is_full",
            F.col("next_full").alias("nf"),
            F.lit(True).alias("is_batch"),
        )
    )
    start_rows = start.select(
        *columns, before_first.alias("ord"), F.lit(False).alias("is_full"), first_full.alias("nf"),
        F.lit(False).alias("is_batch"),
    )
    by_key = Window.partitionBy(*keys).orderBy("ord")
    same_ord = by_key.rangeBetween(Window.currentRow, Window.currentRow)
    # Of rows with the same commit only the last is followed by a greater one.
    following = F.max("next_row").over(same_ord)
    rows = (
        start_rows.unionByName(batch_rows)
        .repartition(*keys)
        .withColumn("next_row", F.lead("ord").over(by_key))
        .withColumn("g", F.count(F.lit(1)).over(same_ord))
        .withColumn("prev_ord", F.lag("ord").over(by_key))
        .withColumn("prev_nf", F.lag("nf").over(by_key))
        .withColumn("next_ord", F.nullif(following, F.col("ord")))
        .withColumn("prev_g", F.lag("g").over(by_key))
        .withColumn("end_ord", F.least("next_ord", "nf"))
        .drop("next_row")
        .withColumn(
            "alive_prev",
            F.col("prev_ord").isNotNull()
            & (F.col("prev_ord") < F.col("ord"))
            & (F.col("prev_nf").isNull() | (F.col("prev_nf") >= F.col("ord"))),
        )
    )
    return Replay(plan=plan, rows=rows, columns=columns)
