"""Scheduled jobs over a table folder: loads, end-to-end replays, replica jobs and streams.

Jobs that keep state (snapshots, feed, published batches, checkpoints) work in
a fresh run folder under the shared folder named by ``spark.checkpoint.dir``.
Each function returns the job's result as a DataFrame read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.batch_ids import batch_time, check_batch_id
from tidemark.operators import history as h
from tidemark.operators import loads, reports
from tidemark.operators.replay import ARRIVAL_ORDER, BATCH_ORDER, replay
from tidemark.plans import quality
from tidemark.operators.validate import one_batch, valid_rows
from tidemark.plans.ingest import apply_landing, publish_landing, replica_apply, run_newest_batch
from tidemark.sources import fs
from tidemark.sources.landing import TableLandingZone, land_batch, store_by_batch
from tidemark.sources.site import Site
from tidemark.sources.tables import read_optional_table, read_table
from tidemark.streaming import jobs as streams

CURRENT_COLUMNS = ["id", "name", "age", "batch_ts"]


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _site(spark: SparkSession, name: str) -> Site:
    return Site(spark, fs.new_run_dir(spark, name))


def _batch_valid(spark: SparkSession, tables_dir: str, batch_id: str) -> DataFrame:
    return valid_rows(one_batch(_t(spark, tables_dir, "landing"), batch_id)).select(*CURRENT_COLUMNS)


def _commit_time(batch_id: str):
    return batch_time(F.lit(batch_id))


# -- loads ----------------------------------------------------------------------


def _load_valid_rows(spark: SparkSession, tables_dir: str, batch_id: str, load_type: str) -> DataFrame:
    """Load one batch's valid rows whatever its share of bad rows; only repeated ids refuse it."""
    site = _site(spark, f"{load_type}-rows")
    site.bootstrap(_t(spark, tables_dir, "bronze_current"))
    rows = _batch_valid(spark, tables_dir, batch_id)
    loads.require_unique_keys(rows, site.keys)
    site.publish_clean_batch(rows, batch_id)
    replica_apply(site, site, [(batch_id, load_type)])
    return site.current()


def full_load(spark: SparkSession, tables_dir: str, batch_id: str = "20240304000000") -> DataFrame:
    """The current table after a full load of one batch's valid rows, stored as a new snapshot."""
    return _load_valid_rows(spark, tables_dir, batch_id, "full")


def upsert(spark: SparkSession, tables_dir: str, batch_id: str = "20240303060000") -> DataFrame:
    """The current table after upserting one batch's valid rows, stored as a new snapshot."""
    return _load_valid_rows(spark, tables_dir, batch_id, "partial")


def changes_from_full_load(spark: SparkSession, tables_dir: str, batch_id: str = "20240304000000") -> DataFrame:
    old = _t(spark, tables_dir, "bronze_current")
    new = loads.full_load(old, _batch_valid(spark, tables_dir, batch_id))
    return loads.changes_from_full_load(old, new, 1, _commit_time(batch_id))


def changes_from_upsert(spark: SparkSession, tables_dir: str, batch_id: str = "20240303060000") -> DataFrame:
    old = _t(spark, tables_dir, "bronze_current")
    source = _batch_valid(spark, tables_dir, batch_id)
    loads.require_unique_keys(source, ["id"])
    return loads.changes_from_upsert(old, source, 1, _commit_time(batch_id))


# -- whole-landing replays ------------------------------------------------------


def _replay(spark: SparkSession, tables_dir: str, order: str = BATCH_ORDER):
    return replay(_t(spark, tables_dir, "landing"), _t(spark, tables_dir, "bronze_current"), order=order)


def loaded_site(spark: SparkSession, tables_dir: str, name: str) -> Site:
    """A site started from ``bronze_current`` that has loaded every landing batch in batch order."""
    site = _site(spark, name)
    site.bootstrap(_t(spark, tables_dir, "bronze_current"))
    apply_landing(site, _t(spark, tables_dir, "landing"), _t(spark, tables_dir, "job_runs"), BATCH_ORDER)
    return site


def landing_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed that loading every landing batch in batch order leaves, one stored commit per batch."""
    return loaded_site(spark, tables_dir, "landing-feed").feed()


def landing_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SCD2 history of the table while every landing batch is loaded in batch order."""
    return h.scd2_history(loaded_site(spark, tables_dir, "landing-history").feed())


def landing_operation_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return h.operation_log(_replay(spark, tables_dir).feed())


def landing_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every landing batch in batch order into a site started from ``bronze_current``.

    Writes quarantine for every batch, clean folders for accepted ones, one feed
    commit per accepted batch and the tables they leave, then brings history and
    the operation log up to date.  Returns the final current table.
    """
    site = loaded_site(spark, tables_dir, "backfill")
    streams.update_history(site)
    return site.current()


def reconcile_current_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids where the arrival-order current table and batch-order open history disagree."""
    current = _replay(spark, tables_dir, ARRIVAL_ORDER).final()
    history = h.active_versions(h.scd2_history(_replay(spark, tables_dir).feed()))
    return reports.reconcile(current, history)


def replica_parity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows where a replica replaying the published clean batches differs from the primary."""
    primary = loaded_site(spark, tables_dir, "parity-primary")
    replica = _site(spark, "parity-replica")
    replica.bootstrap(_t(spark, tables_dir, "bronze_current"))
    loaded = primary.applied().filter("status = 'applied'").orderBy("batch_id")
    replica_apply(replica, primary, [(r["batch_id"], r["load_type"]) for r in loaded.collect()])
    return site_difference(primary, replica)


def site_difference(primary: Site, replica: Site) -> DataFrame:
    """Rows that only one of two sites has stored in its current table."""
    return reports.table_difference(primary.current(), replica.current(), "primary", "replica")


# -- scheduled site jobs --------------------------------------------------------


def _primary_job(spark: SparkSession, tables_dir: str, load_type: str) -> DataFrame:
    site = _site(spark, f"{load_type}-load")
    site.bootstrap(_t(spark, tables_dir, "bronze_current"))
    zone = TableLandingZone(_t(spark, tables_dir, "landing"))
    runs = _t(spark, tables_dir, "job_runs")
    run_newest_batch(site, zone, load_type, runs)
    # A rerun of the same batch changes nothing.
    run_newest_batch(site, zone, load_type, runs)
    streams.update_history(site)
    return site.current()


def full_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _primary_job(spark, tables_dir, "full")


def partial_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _primary_job(spark, tables_dir, "partial")


def publish_clean(spark: SparkSession, tables_dir: str, batch_id: str = "20240307060000") -> DataFrame:
    """Publish one batch's valid rows if its gate passes; written twice, one copy remains."""
    site = _site(spark, "publish")
    batch = one_batch(_t(spark, tables_dir, "landing"), batch_id)
    publish_landing(site, batch, repeated_keys=True)
    publish_landing(site, batch, repeated_keys=True)
    if not site.has_clean(batch_id):
        return spark.createDataFrame([], site.schema)
    return site.read_clean(batch_id)


def publish_quarantine(spark: SparkSession, tables_dir: str, batch_id: str = "20240305120000") -> DataFrame:
    site = _site(spark, "publish")
    batch = one_batch(_t(spark, tables_dir, "landing"), batch_id)
    publish_landing(site, batch, _t(spark, tables_dir, "job_runs"))
    publish_landing(site, batch, _t(spark, tables_dir, "job_runs"))
    return site.read_quarantine(batch_id)


def append_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cumulative quarantine table after adding every batch's records (each once)."""
    return quarantine_site(spark, tables_dir).quarantine_table()


def quarantine_site(spark: SparkSession, tables_dir: str) -> Site:
    """A site whose cumulative quarantine table holds ``quarantine_log`` and every batch's records."""
    site = _site(spark, "quarantine")
    initial = read_optional_table(spark, tables_dir, "quarantine_log")
    if initial is not None:
        site.append_quarantine(initial.withColumn("batch_id", F.lit("initial")))
    landing = _t(spark, tables_dir, "landing")
    runs = _t(spark, tables_dir, "job_runs")
    publish_landing(site, landing, runs)
    site.append_quarantine(site.read_all_quarantine())
    # Adding the same batches again replaces them instead of doubling.
    site.append_quarantine(site.read_all_quarantine())
    return site


def land_batch_job(spark: SparkSession, tables_dir: str, batch_id: str = "20240311000000") -> DataFrame:
    """Land ``bronze_current``'s rows as a new full batch folder and read it back."""
    check_batch_id(batch_id)
    root = fs.new_run_dir(spark, "landing") + "/full"
    rows = _t(spark, tables_dir, "bronze_current").select("id", "name", "age")
    return land_batch(rows, root, batch_id).select(*CURRENT_COLUMNS)


def _published(spark: SparkSession, tables_dir: str) -> Site:
    primary = _site(spark, "published")
    publish_landing(primary, _t(spark, tables_dir, "landing"), _t(spark, tables_dir, "job_runs"))
    return primary


def replica_batch_scan(spark: SparkSession, tables_dir: str, batch_id: str | None = None) -> DataFrame:
    """A published clean batch by id, or the newest when blank."""
    primary = _published(spark, tables_dir)
    return primary.read_clean(batch_id)


def replica_full_load_job(spark: SparkSession, tables_dir: str, batch_id: str = "20240304000000") -> DataFrame:
    primary = _published(spark, tables_dir)
    replica = _site(spark, "replica")
    replica.bootstrap(_t(spark, tables_dir, "bronze_current"))
    replica_apply(replica, primary, [(batch_id, "full")])
    replica_apply(replica, primary, [(batch_id, "full")])
    streams.update_history(replica)
    return replica.current()


def _primary_state_after(spark: SparkSession, tables_dir: str, batch_id: str, before: bool = False) -> DataFrame:
    rp = _replay(spark, tables_dir)
    plan = rp.plan.filter(F.col("batch_id") < batch_id if before else F.col("batch_id") <= batch_id)
    last = plan.agg(F.max("ord")).first()[0] or 0
    return rp.state_after(last)


def replica_partial_load_job(spark: SparkSession, tables_dir: str, batch_id: str = "20240304060000") -> DataFrame:
    primary = _published(spark, tables_dir)
    replica = _site(spark, "replica")
    replica.bootstrap(_primary_state_after(spark, tables_dir, "20240304000000"))
    replica_apply(replica, primary, [(batch_id, "partial")])
    streams.update_history(replica)
    return replica.current()


def replica_partial_catchup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the batches of the replica catch-up run in ascending order, then update history once."""
    runs = _t(spark, tables_dir, "job_runs").filter(F.col("job_name") == "replica_catchup")
    pairs = sorted((r[0], r[1]) for r in runs.select("batch_id", "load_type").collect())
    primary = _published(spark, tables_dir)
    replica = _site(spark, "replica")
    replica.bootstrap(_primary_state_after(spark, tables_dir, pairs[0][0], before=True))
    replica_apply(replica, primary, pairs)
    replica_apply(replica, primary, pairs)
    streams.update_history(replica)
    return replica.current()


def summary_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Health report: side listings are written under the run folder; returns the scorecard."""
    current = _t(spark, tables_dir, "bronze_current")
    history = h.scd2_history(_t(spark, tables_dir, "change_feed"))
    quarantine = read_optional_table(spark, tables_dir, "quarantine_log")
    q = quarantine if quarantine is not None else reports.empty_quarantine(spark)
    out = fs.new_run_dir(spark, "summary")
    reports.errors_by_rule(q).write.parquet(f"{out}/errors_by_rule")
    reports.errors_by_run(q).write.parquet(f"{out}/errors_by_run")
    reports.ordered_log(h.operation_log(_t(spark, tables_dir, "change_feed"))).write.parquet(f"{out}/operation_log")
    reports.ordered_current(current).write.parquet(f"{out}/current")
    reports.ordered_history(history).write.parquet(f"{out}/history")
    return reports.health_scorecard(current, history, quarantine)


# -- history and streams over the change feed -----------------------------------


def _feed_site(spark: SparkSession, tables_dir: str, name: str) -> Site:
    site = _site(spark, name)
    site.write_feed(_t(spark, tables_dir, "change_feed"))
    return site


def history_update_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    site = _feed_site(spark, tables_dir, "history")
    streams.update_history(site)
    streams.update_history(site)
    return streams.read_history(site)


def history_full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    site = _feed_site(spark, tables_dir, "history")
    streams.update_history(site)
    streams.full_refresh(site)
    streams.update_history(site)
    return streams.read_history(site)


def scd2_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    site = _feed_site(spark, tables_dir, "scd2-stream")
    streams.update_history(site)
    return streams.read_history(site)


def change_feed_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    site = _feed_site(spark, tables_dir, "feed-stream")
    out = site.path("delivered")
    ck = site.path("_checkpoints", "delivered")
    streams.copy_feed(spark, site.feed_root, out, ck)
    return streams.copy_feed(spark, site.feed_root, out, ck)


def operation_log_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    site = _feed_site(spark, tables_dir, "oplog-stream")
    out = site.path("oplog_stream")
    ck = site.path("_checkpoints", "oplog_stream")
    streams.operation_log_stream(spark, site.feed_root, out, ck)
    return streams.operation_log_stream(spark, site.feed_root, out, ck)


def _table_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    from tidemark.sources.tables import SCHEMAS

    path, reader = f"{tables_dir}/{name}.parquet", spark.readStream.schema(SCHEMAS[name])
    if fs.is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def landing_quality_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = fs.new_run_dir(spark, "quality-stream")
    return streams.landing_quality_stream(
        spark, _table_stream(spark, tables_dir, "landing"), f"{run}/out", f"{run}/_checkpoint"
    )


def quarantine_error_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = fs.new_run_dir(spark, "error-stream")
    return streams.rule_error_stream(
        spark, _table_stream(spark, tables_dir, "quarantine_log"), f"{run}/out", f"{run}/_checkpoint"
    )


def landing_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the landing batches as a stream in order of arrival, one per trigger, then go on from the checkpoint."""
    site = _site(spark, "stream-ingest")
    site.bootstrap(_t(spark, tables_dir, "bronze_current"))
    runs = _t(spark, tables_dir, "job_runs")
    zone = store_by_batch(_t(spark, tables_dir, "landing"), site.path("landing"))
    markers, checkpoint = site.path("arrivals"), site.path("_checkpoints", "ingest")
    streams.announce_batches(spark, zone.frame(), markers)
    for _ in range(2):
        streams.ingest_announced(site, zone, markers, checkpoint, runs)
    return site.current()


# Reference SQL (DuckDB dialect, tables registered as views under their names).
_NAME_OK = r"regexp_full_match(name, '[A-Za-z \t\n\x0B\f\r]+')"
_VALID = f"(id IS NOT NULL AND name IS NOT NULL AND age IS NOT NULL AND {_NAME_OK})"

FULL_LOAD_SQL = f"""
SELECT id, name, age, batch_ts FROM landing WHERE batch_id = '20240304000000' AND {_VALID}
"""

UPSERT_SQL = f"""
WITH src AS (SELECT id, name, age, batch_ts FROM landing WHERE batch_id = '20240303060000' AND {_VALID})
SELECT * FROM bronze_current b WHERE NOT EXISTS (SELECT 1 FROM src s WHERE s.id = b.id)
UNION ALL SELECT * FROM src
"""

CHANGES_FROM_FULL_LOAD_SQL = f"""
SELECT id, name, age, batch_ts, 'delete' AS _change_type, 1::BIGINT AS _commit_version,
       TIMESTAMPTZ '2024-03-04 00:00:00+00' AS _commit_timestamp FROM bronze_current
UNION ALL
SELECT id, name, age, batch_ts, 'insert', 1::BIGINT, TIMESTAMPTZ '2024-03-04 00:00:00+00'
FROM landing WHERE batch_id = '20240304000000' AND {_VALID}
"""

CHANGES_FROM_UPSERT_SQL = f"""
WITH src AS (SELECT id, name, age, batch_ts FROM landing WHERE batch_id = '20240303060000' AND {_VALID})
SELECT b.id, b.name, b.age, b.batch_ts, 'update_preimage' AS _change_type, 1::BIGINT AS _commit_version,
       TIMESTAMPTZ '2024-03-03 06:00:00+00' AS _commit_timestamp
FROM bronze_current b JOIN src s ON s.id = b.id
UNION ALL
SELECT s.id, s.name, s.age, s.batch_ts, 'update_postimage', 1::BIGINT, TIMESTAMPTZ '2024-03-03 06:00:00+00'
FROM bronze_current b JOIN src s ON s.id = b.id
UNION ALL
SELECT s.id, s.name, s.age, s.batch_ts, 'insert', 1::BIGINT, TIMESTAMPTZ '2024-03-03 06:00:00+00'
FROM src s WHERE NOT EXISTS (SELECT 1 FROM bronze_current b WHERE b.id = s.id)
"""

LAND_BATCH_SQL = "SELECT id, name, age, TIMESTAMPTZ '2024-03-11 00:00:00+00' AS batch_ts FROM bronze_current"

PUBLISH_CLEAN_SQL = f"""
SELECT id, name, age, batch_ts FROM landing WHERE batch_id = '20240307060000' AND {_VALID}
"""

CHANGE_FEED_STREAM_SQL = "SELECT * FROM change_feed"

PUBLISH_QUARANTINE_SQL = f"""
WITH r AS ({quality.QUARANTINE_RECORDS_SQL.replace("FROM e LEFT JOIN l USING (batch_id)", "FROM e LEFT JOIN l USING (batch_id) WHERE e.batch_id = '20240305120000'")})
SELECT * FROM r
"""

APPEND_QUARANTINE_SQL = f"""
SELECT * FROM quarantine_log
UNION ALL ({quality.QUARANTINE_RECORDS_SQL})
"""

_NEWEST = """
b AS (SELECT max(batch_id) AS bid FROM landing
      WHERE load_type = '{lt}' AND regexp_full_match(batch_id, '[0-9]{{14}}')),
ok AS (SELECT NOT t.refused AS accepted FROM t, b WHERE t.batch_id = b.bid),
src AS (SELECT l.id, l.name, l.age, l.batch_ts FROM landing l, b
        WHERE l.batch_id = b.bid AND l.load_type = '{lt}' AND {valid})"""

FULL_LOAD_JOB_SQL = f"""
WITH t AS ({quality.BATCH_QUALITY_TREND_SQL}), {_NEWEST.format(lt="full", valid=_VALID)}
SELECT src.* FROM src, ok WHERE ok.accepted
UNION ALL
SELECT bronze_current.* FROM bronze_current, ok WHERE NOT ok.accepted
"""

PARTIAL_LOAD_JOB_SQL = f"""
WITH t AS ({quality.BATCH_QUALITY_TREND_SQL}), {_NEWEST.format(lt="partial", valid=_VALID)}
SELECT bronze_current.* FROM bronze_current, ok
WHERE NOT ok.accepted OR NOT EXISTS (SELECT 1 FROM src WHERE src.id = bronze_current.id)
UNION ALL
SELECT src.* FROM src, ok WHERE ok.accepted
"""

NEWEST_PUBLISHED_BATCH_SQL = f"""
WITH t AS ({quality.BATCH_QUALITY_TREND_SQL}),
b AS (SELECT max(batch_id) AS bid FROM t WHERE NOT refused)
SELECT l.id, l.name, l.age, l.batch_ts FROM landing l, b WHERE l.batch_id = b.bid AND {_VALID}
"""
