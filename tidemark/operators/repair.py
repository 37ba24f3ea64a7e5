"""Putting tables right after the fact: restore, judge again, follow up and compare."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.rules import DEFAULT_RULES, Rule, bad_row, regex_match
from tidemark.operators.history import UPSERT_TYPES
from tidemark.operators.replay import Replay
from tidemark.operators.reports import quarantine_payload_rows
from tidemark.operators.validate import annotate_errors, real_batches, valid_rows

# Letters and marks of any script, hyphen, apostrophe and ASCII white space.
WORLD_NAME_PATTERN = r"^[\p{L}\p{M}\-'\s]+$"
WORLD_RULES = (*DEFAULT_RULES[:3], regex_match("name_format", "name", WORLD_NAME_PATTERN))


def table_at(feed: DataFrame, commit: int, columns: Sequence[str], keys: Sequence[str] = ("id",)) -> DataFrame:
    """The table after ``commit``: per key, the distinct rows that its last commit wrote.

    Commit order decides, not batch time. One shuffle of the feed by key.
    """
    last = F.max("_commit_version").over(Window.partitionBy(*keys))
    newest = feed.filter(F.col("_commit_version") <= commit).withColumn("_last", last)
    written = newest.filter((F.col("_commit_version") == F.col("_last")) & F.col("_change_type").isin(*UPSERT_TYPES))
    return written.select(*columns).distinct()


def rows_passing_now(quarantine: DataFrame, current: DataFrame, rules: Sequence[Rule] = WORLD_RULES) -> DataFrame:
    """Quarantined people who pass ``rules``, ready to be upserted into ``current``.

    The latest record of a person counts; a person with two different latest rows is
    left out, and so is one whom ``current`` holds with the same or a newer batch time.
    """
    parsed = quarantine_payload_rows(quarantine).withColumnRenamed("quarantine_timestamp", "batch_ts")
    passing = valid_rows(parsed, rules)
    latest = (
        passing.groupBy("id", "batch_ts", "name", "age")
        .agg(F.lit(1).alias("one"))
        .groupBy("id", "batch_ts")
        .agg(F.count("*").alias("different"), F.first("name").alias("name"), F.first("age").alias("age"))
        .groupBy("id")
        .agg(F.max_by(F.struct("name", "age", "batch_ts", "different"), "batch_ts").alias("r"))
        .filter("r.different = 1")
        .select("id", "r.name", "r.age", "r.batch_ts")
    )
    stored = current.groupBy("id").agg(F.max("batch_ts").alias("stored_ts"))
    newer = latest.join(stored, "id").filter("stored_ts >= batch_ts").select("id")
    return latest.join(newer, "id", "left_anti")


def quarantine_repairs(landing: DataFrame, replayed: Replay, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Per batch and person with a bad row: the broken rules, the batch that repaired it,
    and whether a full load removed the person.

    ``replayed`` is the replay of ``landing`` in batch order. A repair is the first
    accepted batch, the same or a later one, that delivers a valid row.
    """
    real = real_batches(landing).filter("id is not null")
    bad = (
        annotate_errors(real.filter(bad_row(rules)), rules)
        .select("batch_id", "id", F.explode("_errors.name").alias("rule"))
        .groupBy("batch_id", "id")
        .agg(F.sort_array(F.collect_set("rule")).alias("rules"))
    )
    plan = replayed.plan.select("batch_id", "ord", (F.col("load_type") == "full").alias("is_full"))
    good = valid_rows(real, rules).join(plan, "batch_id", "left_semi").select("batch_id", "id").distinct()
    events = bad.unionByName(good.withColumn("good_id", F.col("batch_id")), allowMissingColumns=True)
    # Newest first, so the frame holds this batch and all later ones.
    onwards = Window.partitionBy("id").orderBy(F.desc("batch_id")).rangeBetween(Window.unboundedPreceding, 0)
    repaired = events.withColumn("repaired_by", F.min("good_id").over(onwards)).filter("rules is not null")
    ended = replayed.rows.filter("end_ord = nf").select("id", F.col("end_ord").alias("ord")).distinct()
    gone = ended.join(plan.filter("is_full"), "ord").select("id", "batch_id", F.lit(True).alias("ended"))
    delivered = F.col("repaired_by").eqNullSafe(F.col("batch_id"))
    return repaired.join(gone, ["id", "batch_id"], "left").select(
        "batch_id", "id", "rules", "repaired_by", (F.col("ended").isNotNull() & ~delivered).alias("removed")
    )


def table_drift(primary: DataFrame, replica: DataFrame, key: str = "id") -> DataFrame:
    """One row per key whose stored rows differ between two sites, with multiplicity.

    ``status`` is ``missing`` (only at the primary), ``extra`` (only at the replica) or ``stale``.
    """
    columns = primary.columns
    sides = primary.select(*columns, F.lit(1).alias("p"), F.lit(0).alias("r")).unionByName(
        replica.select(*columns, F.lit(0).alias("p"), F.lit(1).alias("r"))
    )
    rows = sides.groupBy(*columns).agg(F.sum("p").alias("p"), F.sum("r").alias("r"))
    per_key = rows.groupBy(key).agg(
        F.bool_or(F.col("p") != F.col("r")).alias("differs"),
        F.sum("p").alias("p"),
        F.sum("r").alias("r"),
        F.max(F.when(F.col("p") > 0, F.col("batch_ts"))).alias("primary_batch_ts"),
        F.max(F.when(F.col("r") > 0, F.col("batch_ts"))).alias("replica_batch_ts"),
    )
    status = F.when(F.col("r") == 0, "missing").when(F.col("p") == 0, "extra").otherwise("stale")
    return per_key.filter("differs").select(key, status.alias("status"), "primary_batch_ts", "replica_batch_ts")
