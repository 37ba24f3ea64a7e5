"""Quarantine records: one row per broken rule per bad row, stamped with lineage."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.batch_ids import batch_time
from tidemark.functions.rules import DEFAULT_RULES, Rule, bad_row
from tidemark.functions.sizing import broadcast_if_small
from tidemark.operators.validate import PERSON_COLUMNS, annotate_errors, payload_json, real_batches

QUARANTINE_DDL = (
    "rule_name string, error_message string, faulty_column string, row_payload string, "
    "quarantine_timestamp timestamp, pipeline_name string, pipeline_id string, "
    "run_id string, load_type string"
)
QUARANTINE_COLUMNS = [c.strip().split(" ")[0] for c in QUARANTINE_DDL.split(",")]
LINEAGE_COLUMNS = ("pipeline_name", "pipeline_id", "run_id")
MISSING = "N/A"


@dataclass(frozen=True)
class Lineage:
    """Job context stamped on quarantine records; unknown values become ``N/A``."""

    pipeline_name: str | None = None
    pipeline_id: str | None = None
    run_id: str | None = None

    def columns(self) -> list[Column]:
        return [
            F.lit(self.pipeline_name or MISSING).alias("pipeline_name"),
            F.lit(self.pipeline_id or MISSING).alias("pipeline_id"),
            F.lit(self.run_id or MISSING).alias("run_id"),
        ]


def lineage_by_batch(job_runs: DataFrame, site: str = "primary") -> DataFrame:
    """One row per batch: lineage of that site's latest run given the batch."""
    runs = job_runs.filter((F.col("site") == site) & F.col("batch_id").isNotNull())
    latest = F.max_by(F.struct(*LINEAGE_COLUMNS), F.col("started_at"))
    return runs.groupBy("batch_id").agg(latest.alias("l")).select("batch_id", "l.*")


def lineage_of_batch(job_runs: DataFrame, batch_id: str, site: str = "primary") -> Lineage:
    """Lineage of one batch, looked up on the driver (at most one row comes back)."""
    rows = lineage_by_batch(job_runs.filter(F.col("batch_id") == batch_id), site).collect()
    if not rows:
        return Lineage()
    r = rows[0]
    return Lineage(r["pipeline_name"], r["pipeline_id"], r["run_id"])


def explode_errors(invalid: DataFrame, columns: Sequence[str] = PERSON_COLUMNS) -> DataFrame:
    """One row per element of ``_errors``; keeps ``batch_id``/``load_type`` when present."""
    keep = [c for c in ("batch_id", "load_type") if c in invalid.columns]
    return invalid.select(
        *keep,
        payload_json(columns).alias("row_payload"),
        F.explode("_errors").alias("e"),
    ).select(
        *keep,
        F.col("e.name").alias("rule_name"),
        F.col("e.message").alias("error_message"),
        F.get(F.col("e.columns"), 0).alias("faulty_column"),
        "row_payload",
    )


def batch_quarantine_records(
    batch: DataFrame,
    batch_id: str | None,
    load_type: str | None,
    lineage: Lineage,
    rules: Sequence[Rule] = DEFAULT_RULES,
    columns: Sequence[str] = PERSON_COLUMNS,
    run_time: Column | None = None,
) -> DataFrame:
    """Quarantine records of one batch.

    The timestamp is the batch time; a run without a batch uses ``run_time``
    (default: now).  Load type defaults to ``unknown``.
    """
    bad = annotate_errors(batch.filter(bad_row(rules)), rules)
    ts = batch_time(F.lit(batch_id)) if batch_id else (run_time or F.current_timestamp())
    return explode_errors(bad.select(*columns, "_errors"), columns).select(
        "rule_name",
        "error_message",
        "faulty_column",
        "row_payload",
        ts.alias("quarantine_timestamp"),
        *lineage.columns(),
        F.lit(load_type or "unknown").alias("load_type"),
    )


def quarantine_records(
    landing: DataFrame,
    job_runs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    columns: Sequence[str] = PERSON_COLUMNS,
    site: str = "primary",
    keep_batch_id: bool = False,
) -> DataFrame:
    """Quarantine records of every real batch, refused ones included.

    The lineage frame has one row per batch, so it is broadcast after a size
    check: joining on ``batch_id`` by shuffle would send a whole batch (the full
    load is a tenth of all rows) to one task.
    """
    bad = annotate_errors(real_batches(landing).filter(bad_row(rules)), rules)
    recs = explode_errors(bad.select("batch_id", "load_type", *columns, "_errors"), columns)
    lineage = broadcast_if_small(lineage_by_batch(job_runs, site))
    return recs.join(lineage, "batch_id", "left").select(
        "rule_name",
        "error_message",
        "faulty_column",
        "row_payload",
        batch_time("batch_id").alias("quarantine_timestamp"),
        *[F.coalesce(F.col(c), F.lit(MISSING)).alias(c) for c in LINEAGE_COLUMNS],
        "load_type",
        *(["batch_id"] if keep_batch_id else []),
    )
