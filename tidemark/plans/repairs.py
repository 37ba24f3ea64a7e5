"""Repair jobs: undo a load, load what passes a wider rule, trim the quarantine, compare sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.batch_ids import batch_time
from tidemark.operators import history as h
from tidemark.operators import loads, repair
from tidemark.operators.replay import replay
from tidemark.operators.validate import real_batches
from tidemark.plans import quality
from tidemark.plans.ingest import replica_apply
from tidemark.plans.jobs import loaded_site, quarantine_site
from tidemark.sources import fs
from tidemark.sources.site import APPLIED_DDL, Site
from tidemark.sources.tables import read_table


def restore_table_job(spark: SparkSession, tables_dir: str, commit: int = 98) -> DataFrame:
    """Put the current table back to its state after ``commit``, as one new commit."""
    feed = read_table(spark, tables_dir, "change_feed")
    site = Site(spark, fs.new_run_dir(spark, "restore"))
    site.write_feed(feed)
    site.bootstrap(h.table_from_feed(feed))
    old = site.current()
    restored = repair.table_at(site.feed(), commit, old.columns, site.keys)
    number = site.last_commit() + 1
    changes = loads.changes_from_full_load(old, restored, number, F.current_timestamp())
    site.commit_table(restored, changes, spark.createDataFrame([], APPLIED_DDL), number, "restored")
    return site.current()


def reprocess_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load quarantined people whose names pass now that names of any script are allowed."""
    site = Site(spark, fs.new_run_dir(spark, "reprocess"))
    site.bootstrap(read_table(spark, tables_dir, "bronze_current"))
    quarantine = read_table(spark, tables_dir, "quarantine_log")
    old = site.current()
    rows = repair.rows_passing_now(quarantine, old).select(*old.columns)
    number = site.last_commit() + 1
    changes = loads.changes_from_upsert(old, rows, number, F.current_timestamp(), site.keys)
    table = loads.upsert(old, rows, site.keys, check=False)
    site.commit_table(table, changes, spark.createDataFrame([], APPLIED_DDL), number, "reprocessed")
    return site.current()


def quarantine_retention(spark: SparkSession, tables_dir: str, days: int = 21) -> DataFrame:
    """The cumulative quarantine table without records older than ``days`` before the newest batch."""
    site = quarantine_site(spark, tables_dir)
    newest = real_batches(read_table(spark, tables_dir, "landing")).agg(F.max("batch_id").alias("b"))
    oldest = newest.select(batch_time("b") - F.make_interval(hours=F.lit(24 * days))).first()[0]
    if oldest is not None:
        site.trim_quarantine(oldest)
    return site.quarantine_table()


def quarantine_repairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of every person with a rejected row."""
    landing = read_table(spark, tables_dir, "landing")
    return repair.quarantine_repairs(landing, replay(landing, read_table(spark, tables_dir, "bronze_current")))


def replica_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People whose rows differ between the primary and a replica that made its logged runs only."""
    primary = loaded_site(spark, tables_dir, "drift-primary")
    replica = Site(spark, fs.new_run_dir(spark, "drift-replica"))
    replica.bootstrap(read_table(spark, tables_dir, "bronze_current"))
    runs = read_table(spark, tables_dir, "job_runs").filter("site = 'replica'")
    ordered = runs.orderBy("started_at", F.asc_nulls_last("batch_id")).select("batch_id", "load_type").collect()
    published = set(primary.clean_ids())
    known = [(r["batch_id"], r["load_type"]) for r in ordered if r["batch_id"] is None or r["batch_id"] in published]
    if published:
        replica_apply(replica, primary, known)
    return repair.table_drift(primary.current(), replica.current())


# Reference SQL (DuckDB dialect, tables registered as views under their names).
RESTORED_TABLE_SQL = """
SELECT DISTINCT id, name, age, batch_ts FROM (
    SELECT *, max(_commit_version) OVER (PARTITION BY id) AS last FROM change_feed WHERE _commit_version <= 98)
WHERE _commit_version = last AND _change_type IN ('insert', 'update_postimage')
"""

REPROCESSED_TABLE_SQL = r"""
WITH p AS (
    SELECT DISTINCT (row_payload->>'$.id')::BIGINT AS id, row_payload->>'$.name' AS name,
           (row_payload->>'$.age')::BIGINT AS age, quarantine_timestamp AS batch_ts FROM quarantine_log),
ok AS (SELECT * FROM p WHERE id IS NOT NULL AND age IS NOT NULL
       AND regexp_full_match(name, '[\p{L}\p{M}\-'' \t\n\x0B\f\r]+')),
latest AS (SELECT * FROM ok o WHERE batch_ts = (SELECT max(batch_ts) FROM ok WHERE ok.id = o.id)),
src AS (SELECT * FROM latest l WHERE (SELECT count(*) FROM latest m WHERE m.id = l.id) = 1
        AND NOT EXISTS (SELECT 1 FROM bronze_current b WHERE b.id = l.id AND b.batch_ts >= l.batch_ts))
SELECT * FROM bronze_current b WHERE NOT EXISTS (SELECT 1 FROM src WHERE src.id = b.id)
UNION ALL SELECT id, name, age, batch_ts FROM src
"""

RETAINED_QUARANTINE_SQL = f"""
SELECT q.* FROM (SELECT * FROM quarantine_log UNION ALL ({quality.QUARANTINE_RECORDS_SQL})) q
WHERE quarantine_timestamp >= (
    SELECT strptime(max(batch_id) || '+0000', '%Y%m%d%H%M%S%z') FROM landing
    WHERE regexp_full_match(batch_id, '[0-9]{{14}}')) - INTERVAL 504 HOUR
"""

QUARANTINE_REPAIRS_SQL = f"""
WITH t AS ({quality.BATCH_QUALITY_TREND_SQL}),
marked AS (
    SELECT batch_id, load_type, id, list_filter([
        CASE WHEN age IS NULL THEN 'age_not_null' END,
        CASE WHEN name IS NOT NULL AND NOT regexp_full_match(name, '[A-Za-z \\t\\n\\x0B\\f\\r]+') THEN 'name_format' END,
        CASE WHEN name IS NULL THEN 'name_not_null' END], lambda x: x IS NOT NULL) AS broken
    FROM landing WHERE regexp_full_match(batch_id, '[0-9]{{14}}') AND id IS NOT NULL),
bad AS (SELECT batch_id, id, list_sort(list_distinct(flatten(list(broken)))) AS rules
        FROM marked WHERE len(broken) > 0 GROUP BY ALL),
taken AS (SELECT batch_id, load_type FROM t WHERE NOT refused),
good AS (SELECT DISTINCT batch_id, id FROM marked JOIN taken USING (batch_id) WHERE len(broken) = 0
         UNION ALL SELECT DISTINCT '', id FROM bronze_current),
fulls AS (SELECT f.batch_id, coalesce(max(e.batch_id), '') AS previous
          FROM taken f LEFT JOIN taken e ON e.load_type = 'full' AND e.batch_id < f.batch_id
          WHERE f.load_type = 'full' GROUP BY ALL),
later AS (SELECT b.batch_id, b.id, min(g.batch_id) AS repaired_by
          FROM bad b JOIN good g ON g.id = b.id AND g.batch_id >= b.batch_id GROUP BY ALL),
held AS (SELECT DISTINCT b.batch_id, b.id FROM bad b JOIN fulls f USING (batch_id)
         JOIN good g ON g.id = b.id AND g.batch_id >= f.previous AND g.batch_id < b.batch_id)
SELECT b.batch_id, b.id, b.rules, l.repaired_by,
       h.id IS NOT NULL AND l.repaired_by IS DISTINCT FROM b.batch_id AS removed
FROM bad b LEFT JOIN later l ON l.batch_id = b.batch_id AND l.id = b.id
LEFT JOIN held h ON h.batch_id = b.batch_id AND h.id = b.id
"""
