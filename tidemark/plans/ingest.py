"""Ingest, replica and history jobs over a site.

``apply_landing`` is the one load path: it validates and quarantines a set of
landing batches, gates them, publishes the clean rows, and commits every
accepted batch to the site's current table and change feed, in batch order,
arrival order or a given order.  A single scheduled run is the same call with a
one-batch landing frame.  Batches the site has already loaded are skipped, and
every published folder is replaced per batch, so any rerun is harmless.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.batch_ids import check_batch_id, is_batch_text
from tidemark.functions.rules import DEFAULT_RULES, Rule
from tidemark.functions.sizing import broadcast_if_small
from tidemark.operators import loads
from tidemark.operators.profile import DEFAULT_THRESHOLD, batch_quality_trend, quarantine_gate, rule_report
from tidemark.operators.quarantine import quarantine_records
from tidemark.operators.replay import BATCH_ORDER, GIVEN_ORDER, replay, replay_plan
from tidemark.operators.validate import real_batches, valid_rows
from tidemark.sources.site import APPLIED_DDL, Site

JOB_RUNS_DDL = (
    "run_id string, job_name string, site string, pipeline_id string, pipeline_name string, "
    "load_type string, batch_id string, started_at timestamp"
)
# What a landing frame says about a delivery; its other columns are the batch's own.
LANDING_COLUMNS = ("batch_id", "load_type", "landed_at")


class BatchRefusedError(RuntimeError):
    """A batch has too many bad rows or repeated keys, so the pipeline run ends."""


@dataclass
class IngestResult:
    """What one run did: a verdict per batch it handled and the commits it made."""

    verdicts: DataFrame
    committed: list[int]


def not_applied(site: Site, landing: DataFrame) -> DataFrame:
    """Rows of real batches that the site has not loaded; a refused batch may be delivered again."""
    done = site.applied().filter("status = 'applied'").select("batch_id")
    return real_batches(landing).join(broadcast_if_small(done), "batch_id", "left_anti")


def _load_published(
    site: Site, source: Site, plan: DataFrame, verdicts: DataFrame
) -> IngestResult:
    """Load the clean batches of ``plan`` as ``source`` has published them, one commit each.

    A single batch joins only its own keys with the current table, so a small one is
    broadcast and the table is not shuffled.  Several batches are replayed at once.
    """
    rows = plan.select("batch_id", "load_type", "ord").orderBy("ord").collect()
    handled = verdicts.join(plan.select("batch_id", F.col("ord").alias("commit_version")), "batch_id", "left").select(
        "batch_id",
        "load_type",
        F.when(F.col("refused"), "refused").otherwise("applied").alias("status"),
        F.col("commit_version").cast("bigint").alias("commit_version"),
    )
    if not rows:
        return IngestResult(handled, [])
    last = rows[-1]
    if len(rows) == 1:
        _load_one(site, source, last["batch_id"], last["load_type"], plan.select("commit_ts").first()[0], handled)
    else:
        old = site.current()
        clean = source.read_all_clean(old.schema).filter(F.col("batch_id").isin([r["batch_id"] for r in rows]))
        site.commit_replay(replay(clean, old, site.keys, (), plan=plan), handled, last["ord"], last["batch_id"])
    return IngestResult(handled, [r["ord"] for r in rows])


def _load_one(site: Site, source: Site, batch_id: str, load_type: str, when: datetime, handled: DataFrame) -> int:
    """Load one published batch as the site's next commit, made at ``when``."""
    commit, old = site.last_commit() + 1, site.current()
    new = source.read_clean(batch_id, own_schema=True)
    if load_type == "full":
        table, feed = new, loads.changes_from_full_load(old, new, commit, F.lit(when))
    else:
        table = loads.upsert(old, new, site.keys, check=False)
        feed = loads.changes_from_upsert(old, new, commit, F.lit(when), site.keys)
    site.commit_table(table, feed, handled, commit, batch_id)
    return commit


def apply_batch(
    site: Site,
    batch: DataFrame,
    batch_id: str,
    load_type: str,
    job_runs: DataFrame | None = None,
    rules: Sequence[Rule] = DEFAULT_RULES,
    threshold: float = DEFAULT_THRESHOLD,
    committed_at: datetime | None = None,
) -> IngestResult:
    """What ``apply_landing`` does, for the rows of one batch, with few Spark jobs.

    The commit is timed by the batch id unless ``committed_at`` is given.  A batch without
    rows is accepted, and one that the site has loaded is skipped.
    """
    spark = site.spark
    site.finish_load()
    if not site.applied().filter((F.col("batch_id") == batch_id) & (F.col("status") == "applied")).isEmpty():
        return IngestResult(spark.createDataFrame([], APPLIED_DDL), [])
    verdict = batch_quality_trend(batch, threshold, rules, site.keys[0]).first()
    columns = [c for c in batch.columns if c not in LANDING_COLUMNS]
    records = None
    if verdict and verdict["bad_rows"]:
        runs = job_runs if job_runs is not None else spark.createDataFrame([], JOB_RUNS_DDL)
        records = quarantine_records(batch, runs, rules, [c for c in columns if c != "batch_ts"])
    site.replace_quarantine(batch_id, records)
    if verdict and verdict["refused"]:
        site.withdraw_clean_batch(batch_id)
        return IngestResult(spark.createDataFrame([(batch_id, load_type, "refused", None)], APPLIED_DDL), [])
    site.publish_clean_batch(valid_rows(batch, rules).select(*columns), batch_id)
    handled = spark.createDataFrame([(batch_id, load_type, "applied", site.last_commit() + 1)], APPLIED_DDL)
    when = committed_at or check_batch_id(batch_id)
    return IngestResult(handled, [_load_one(site, site, batch_id, load_type, when, handled)])


def apply_landing(
    site: Site,
    landing: DataFrame,
    job_runs: DataFrame | None = None,
    order: str = BATCH_ORDER,
    rules: Sequence[Rule] = DEFAULT_RULES,
    threshold: float = DEFAULT_THRESHOLD,
    lineage_site: str = "primary",
    positions: dict[str, int] | None = None,
    trend: DataFrame | None = None,
) -> IngestResult:
    """Validate, quarantine, gate, publish and load the batches of ``landing``.

    Effects, in this order: quarantine records of every batch (refused ones
    included) go to the published quarantine folder and the cumulative table;
    the clean rows of every accepted batch are published; each accepted batch
    becomes one commit of the current table and the change feed.  Published
    folders are replaced per batch and the load is one folder move, so a run that
    stops anywhere can simply be started again, with the same batches or others.

    One batch keeps its own columns, and a full load gives them to the table;
    several batches at once take the columns of the current table.
    ``positions`` ranks the batches when they are loaded in a given order, and ``trend`` may
    pass the ``batch_quality_trend`` of those not loaded yet.
    """
    spark = site.spark
    site.finish_load()
    pending = not_applied(site, landing)
    # One quality line per batch, fetched once: it drives the gate and the load.
    if trend is None:
        trend = broadcast_if_small(batch_quality_trend(pending, threshold, rules, site.keys[0]))
    verdicts = trend.select("batch_id", "load_type", "refused")
    handled = verdicts.select("batch_id", "refused").collect()
    if not handled:
        return IngestResult(spark.createDataFrame([], APPLIED_DDL), [])
    accepted = [r["batch_id"] for r in handled if not r["refused"]]

    runs = job_runs if job_runs is not None else spark.createDataFrame([], JOB_RUNS_DDL)
    columns = [c for c in landing.columns if c not in LANDING_COLUMNS]
    if len(handled) > 1:
        columns = site.current().columns
    payload = [c for c in columns if c != "batch_ts"]
    site.blank_quarantine(verdicts)
    site.publish_quarantine(quarantine_records(pending, runs, rules, payload, lineage_site, keep_batch_id=True))
    ids = [r["batch_id"] for r in handled]
    site.append_quarantine(site.read_all_quarantine().filter(F.col("batch_id").isin(ids)))
    site.withdraw_clean(verdicts.filter("refused"))
    clean = valid_rows(pending, rules)
    if len(handled) > 1:
        fine = F.broadcast(verdicts.filter(~F.col("refused")))
        site.publish_clean(clean.join(fine, "batch_id", "left_semi").select(*columns, "batch_id"))
    elif accepted:
        site.publish_clean_batch(clean.select(*columns), accepted[0])

    first = site.last_commit() + 1
    plan = broadcast_if_small(replay_plan(pending, rules, threshold, order, positions, first, verdicts))
    return _load_published(site, site, plan, verdicts)


def run_newest_batch(
    site: Site,
    zone,
    load_type: str,
    job_runs: DataFrame | None = None,
    batch_id: str | None = None,
    rules: Sequence[Rule] = DEFAULT_RULES,
    threshold: float = DEFAULT_THRESHOLD,
) -> IngestResult:
    """The scheduled job: take the newest (or the named) batch under one root and ingest it.

    A partial load needs an existing current table.  A full batch without rows
    empties the table.  What each rule found in the batch is kept in the site's
    ``rule_report/batch_id=<id>``.
    """
    if load_type == "partial" and not site.has_current():
        raise FileNotFoundError("a partial load needs an existing current table")
    if not site.has_current():
        site.bootstrap(site.spark.createDataFrame([], site.schema))
    chosen = batch_id or zone.latest_batch_id(load_type)
    if not is_batch_text(chosen):
        raise ValueError(f"{chosen!r} is not a batch id")
    batch = zone.read_batch(load_type, chosen)
    result = apply_batch(site, batch, chosen, load_type, job_runs, rules, threshold)
    if not result.verdicts.isEmpty():
        site.write_rule_report(rule_report(batch, rules))
    return result


def replica_apply(
    replica: Site,
    primary: Site,
    batches: Sequence[tuple[str | None, str]],
) -> IngestResult:
    """Load published clean batches at a second site, without validating them again.

    ``batches`` are ``(batch id, load type)`` pairs in the order to apply; a
    blank id means the newest published batch.  Batches already applied are
    skipped, so a blank or repeated id never replays a batch twice.  Each batch's
    published quarantine records are appended once, original lineage kept.
    """
    replica.finish_load()
    published = primary.clean_ids()
    chosen: dict[str, str] = {}
    for batch_id, load_type in batches:
        bid = batch_id or (published[-1] if published else None)
        if bid not in published:
            raise FileNotFoundError(f"no published clean batch {batch_id!r}")
        chosen.setdefault(bid, load_type)
    ranked = [(b, load_type, False, i) for i, (b, load_type) in enumerate(chosen.items())]
    asked = replica.spark.createDataFrame(ranked, "batch_id string, load_type string, refused boolean, rank int")
    todo = broadcast_if_small(asked.join(replica.applied(), "batch_id", "left_anti"))
    ids = [r["batch_id"] for r in todo.select("batch_id").collect()]
    replica.append_quarantine(primary.read_all_quarantine().filter(F.col("batch_id").isin(ids)))
    positions = {b: i for i, b in enumerate(chosen)}
    first = replica.last_commit() + 1
    plan = broadcast_if_small(
        replay_plan(todo, order=GIVEN_ORDER, positions=positions, first_commit=first, verdicts=todo)
    )
    return _load_published(replica, primary, plan, todo)


def publish_landing(
    site: Site,
    landing: DataFrame,
    job_runs: DataFrame | None = None,
    rules: Sequence[Rule] = DEFAULT_RULES,
    threshold: float = DEFAULT_THRESHOLD,
    repeated_keys: bool = False,
) -> None:
    """Publish every real batch without loading any: quarantine folders for all, clean
    folders for those whose share of bad rows passes the gate.

    A batch that repeats a key can't be loaded, so it is left out too, unless
    ``repeated_keys`` says to publish it as it is.
    """
    spark = site.spark
    runs = job_runs if job_runs is not None else spark.createDataFrame([], JOB_RUNS_DDL)
    real = real_batches(landing)
    site.blank_quarantine(real)
    site.publish_quarantine(quarantine_records(real, runs, rules, keep_batch_id=True))
    if repeated_keys:
        gate = quarantine_gate(real, threshold, rules).select("batch_id", F.col("rejected").alias("refused"))
    else:
        gate = batch_quality_trend(real, threshold, rules).select("batch_id", "refused")
    gate = broadcast_if_small(gate)
    site.withdraw_clean(gate.filter("refused"))
    clean = valid_rows(real, rules).join(gate.filter("not refused"), "batch_id")
    columns = spark.createDataFrame([], site.schema).columns
    site.publish_clean(clean.select(*columns, "batch_id"))


def run_pipeline(
    site: Site,
    zone,
    load_type: str,
    job_runs: DataFrame | None = None,
    batch_id: str | None = None,
    reports_dir: str | None = None,
) -> DataFrame:
    """One scheduled pipeline run: load the newest batch, update history, then report.

    Several loads may be stacked before one history update; the history job
    picks up every commit not yet processed.  Returns the health scorecard.
    A refused batch stops the run with ``BatchRefusedError`` before history and reports.
    """
    from tidemark.operators import reports
    from tidemark.streaming import jobs as streams

    result = run_newest_batch(site, zone, load_type, job_runs, batch_id)
    refused = [r["batch_id"] for r in result.verdicts.filter("status = 'refused'").collect()]
    if refused:
        raise BatchRefusedError(f"batch {refused[0]} was refused; history and reports are unchanged")
    streams.update_history(site)
    history = streams.read_history(site)
    quarantine = site.quarantine_table()
    if reports_dir:
        reports.errors_by_rule(quarantine).write.mode("overwrite").parquet(f"{reports_dir}/errors_by_rule")
        reports.errors_by_run(quarantine).write.mode("overwrite").parquet(f"{reports_dir}/errors_by_run")
        reports.ordered_log(streams.read_operation_log(site)).write.mode("overwrite").parquet(
            f"{reports_dir}/operation_log"
        )
    return reports.health_scorecard(site.current(), history, quarantine)
