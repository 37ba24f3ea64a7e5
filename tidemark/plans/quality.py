"""Landing-quality jobs over a table folder holding ``landing`` and ``job_runs``.

Each function takes ``(spark, tables_dir)`` plus keyword parameters and returns
a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import profile, quarantine, validate
from tidemark.sources.tables import read_table


def _landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing")


def annotate_errors(spark: SparkSession, tables_dir: str, batch_id: str = "20240305120000") -> DataFrame:
    """Every row of one batch with the list of rules it breaks."""
    batch = validate.one_batch(_landing(spark, tables_dir), batch_id)
    return validate.annotate_errors(batch.select("id", "name", "age", "batch_ts"))


def valid_rows(spark: SparkSession, tables_dir: str, batch_id: str = "20240308120000") -> DataFrame:
    """Rows of one batch that break no rule."""
    batch = validate.one_batch(_landing(spark, tables_dir), batch_id)
    return validate.valid_rows(batch).select("id", "name", "age", "batch_ts")


def rows_failing_rule(spark: SparkSession, tables_dir: str, rule_name: str = "name_format") -> DataFrame:
    """Rows of all real batches that break one named rule."""
    real = validate.real_batches(_landing(spark, tables_dir))
    return validate.rows_failing_rule(real, rule_name).select("batch_id", "id", "name", "age", "batch_ts")


def row_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON payload of every bad row of the real batches."""
    return validate.row_payload(_landing(spark, tables_dir))


def quarantine_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine records of every real batch, refused ones included, with primary lineage."""
    return quarantine.quarantine_records(_landing(spark, tables_dir), read_table(spark, tables_dir, "job_runs"))


def batch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.batch_counts(_landing(spark, tables_dir))


def quarantine_gate(spark: SparkSession, tables_dir: str, threshold: float = profile.DEFAULT_THRESHOLD) -> DataFrame:
    return profile.quarantine_gate(_landing(spark, tables_dir), threshold)


def rule_failure_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.rule_failure_stats(_landing(spark, tables_dir)).drop("rule_pos")


def rule_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.rule_report(_landing(spark, tables_dir))


def failing_value_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.failing_value_sample(_landing(spark, tables_dir)).select("batch_id", "rule_name", "value")


def top_failing_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.top_failing_values(_landing(spark, tables_dir)).select("batch_id", "rule_name", "value", "count")


def batch_quality_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.batch_quality_trend(_landing(spark, tables_dir))


def duplicate_keys_in_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.duplicate_keys_in_batch(_landing(spark, tables_dir))


def late_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.late_batches(_landing(spark, tables_dir))


def landing_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.landing_inventory(_landing(spark, tables_dir))


def approx_distinct_ids_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.approx_distinct_ids_per_batch(_landing(spark, tables_dir))


def approx_top_failing_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.approx_top_failing_names(_landing(spark, tables_dir))


def landing_scan(
    spark: SparkSession, tables_dir: str, load_type: str = "partial", batch_id: str = "20240306120000"
) -> DataFrame:
    """One batch by id from the root of its load type; a batch not under that root is an error."""
    from tidemark.sources.landing import TableLandingZone

    zone = TableLandingZone(_landing(spark, tables_dir))
    return zone.read_batch(load_type, batch_id).select("id", "name", "age", "batch_ts")


def latest_batch_scan(spark: SparkSession, tables_dir: str, load_type: str = "full") -> DataFrame:
    """Every row of the newest batch folder under one root, chosen by folder name."""
    from tidemark.sources.landing import TableLandingZone

    zone = TableLandingZone(_landing(spark, tables_dir))
    batch_id = zone.latest_batch_id(load_type)
    return zone.read_batch(load_type, batch_id).select(
        F.lit(batch_id).alias("batch_id"), "id", "name", "age", "batch_ts"
    )


# Reference SQL (DuckDB dialect, tables registered as views under their names).
# The name rule: ASCII letters and white space, spelled out since VT is white space.
_NAME_OK = r"regexp_full_match(name, '[A-Za-z \t\n\x0B\f\r]+')"
_BAD = f"(id IS NULL OR name IS NULL OR age IS NULL OR NOT {_NAME_OK})"
_REAL = "regexp_full_match(batch_id, '[0-9]{14}')"

BATCH_COUNTS_SQL = f"""
SELECT batch_id, count(*)::BIGINT AS total_rows,
       count(*) FILTER (WHERE NOT {_BAD})::BIGINT AS valid_rows,
       count(*) FILTER (WHERE {_BAD})::BIGINT AS quarantined_rows
FROM landing WHERE {_REAL} GROUP BY batch_id
"""

QUARANTINE_GATE_SQL = f"""
SELECT batch_id, coalesce(count(*) FILTER (WHERE {_BAD}) / count(*), 0.0)::DOUBLE AS quarantine_rate,
       coalesce(count(*) FILTER (WHERE {_BAD}) / count(*), 0.0) > 0.10 AS rejected
FROM landing WHERE {_REAL} GROUP BY batch_id
"""

VALID_ROWS_SQL = f"""
SELECT id, name, age, batch_ts FROM landing WHERE batch_id = '20240308120000' AND NOT {_BAD}
"""

ROWS_FAILING_NAME_FORMAT_SQL = f"""
SELECT batch_id, id, name, age, batch_ts FROM landing
WHERE {_REAL} AND name IS NOT NULL AND NOT {_NAME_OK}
"""

RULE_FAILURE_STATS_SQL = f"""
WITH b AS (
  SELECT batch_id, count(*) AS n,
         count(*) FILTER (WHERE id IS NULL) AS f0, count(*) FILTER (WHERE name IS NULL) AS f1,
         count(*) FILTER (WHERE age IS NULL) AS f2,
         count(*) FILTER (WHERE name IS NOT NULL AND NOT {_NAME_OK}) AS f3
  FROM landing WHERE {_REAL} GROUP BY batch_id),
r AS (
  SELECT batch_id, 'id_not_null' AS rule_name, 'id' AS column_name, n, f0 AS f FROM b UNION ALL
  SELECT batch_id, 'name_not_null', 'name', n, f1 FROM b UNION ALL
  SELECT batch_id, 'age_not_null', 'age', n, f2 FROM b UNION ALL
  SELECT batch_id, 'name_format', 'name', n, f3 FROM b)
SELECT batch_id, rule_name, column_name, n::BIGINT AS element_count, f::BIGINT AS unexpected_count,
       coalesce(round_even(100.0 * f / n, 4), 0.0)::DOUBLE AS unexpected_percent
FROM r
"""

DUPLICATE_KEYS_IN_BATCH_SQL = f"""
SELECT batch_id, id, count(*)::BIGINT AS copies,
       count(DISTINCT (name, age, batch_ts))::BIGINT AS distinct_rows
FROM landing WHERE {_REAL} AND NOT {_BAD}
GROUP BY batch_id, id HAVING count(*) > 1
"""

BATCH_QUALITY_TREND_SQL = f"""
WITH b AS (
  SELECT batch_id, min(load_type) AS load_type, count(*)::BIGINT AS total_rows,
         count(*) FILTER (WHERE {_BAD})::BIGINT AS bad_rows,
         sum((id IS NULL)::INT + (name IS NULL)::INT + (age IS NULL)::INT
             + (name IS NOT NULL AND NOT {_NAME_OK})::INT)::BIGINT AS errors
  FROM landing WHERE {_REAL} GROUP BY batch_id),
d AS (
  SELECT batch_id, count(*)::BIGINT AS repeated_ids FROM (
    SELECT batch_id, id FROM landing WHERE {_REAL} AND NOT {_BAD}
    GROUP BY batch_id, id HAVING count(*) > 1) GROUP BY batch_id)
SELECT b.batch_id, load_type, total_rows, bad_rows, errors,
       coalesce(bad_rows / total_rows, 0.0)::DOUBLE AS quarantine_rate,
       coalesce(repeated_ids, 0)::BIGINT AS repeated_ids,
       coalesce(bad_rows / total_rows, 0.0) > 0.10 OR coalesce(repeated_ids, 0) > 0 AS refused
FROM b LEFT JOIN d USING (batch_id)
"""

LATE_BATCHES_SQL = f"""
WITH a AS (SELECT batch_id, min(landed_at) AS arrived_at FROM landing WHERE {_REAL} GROUP BY batch_id)
SELECT x.batch_id, x.arrived_at, count(*)::BIGINT AS overtaken_by
FROM a x JOIN a y ON y.batch_id > x.batch_id AND y.arrived_at < x.arrived_at
GROUP BY x.batch_id, x.arrived_at
"""

LANDING_INVENTORY_SQL = """
WITH t AS (
  SELECT *, CASE WHEN regexp_full_match(batch_id, '[0-9]{14}')
                 THEN try_strptime(batch_id, '%Y%m%d%H%M%S') END AS bt FROM landing)
SELECT batch_id, load_type, min(bt) IS NOT NULL AS is_batch, min(bt) AS batch_time,
       count(*)::BIGINT AS rows, min(landed_at) AS first_landed_at,
       CASE WHEN min(bt) IS NOT NULL
            THEN count(*) FILTER (WHERE timezone('UTC', batch_ts) IS DISTINCT FROM bt) END::BIGINT AS stale_rows
FROM t GROUP BY batch_id, load_type
"""

ROW_PAYLOAD_SQL = f"""
SELECT batch_id, json_merge_patch('{{}}', json_object('id', id, 'name', name, 'age', age))::VARCHAR AS row_payload
FROM landing WHERE {_REAL} AND {_BAD}
"""

QUARANTINE_RECORDS_SQL = f"""
WITH bad AS (
  SELECT batch_id, load_type, id, name, age,
         json_merge_patch('{{}}', json_object('id', id, 'name', name, 'age', age))::VARCHAR AS row_payload
  FROM landing WHERE {_REAL} AND {_BAD}),
e AS (
  SELECT *, 'id_not_null' AS rule_name, 'Column ''id'' value is null' AS error_message, 'id' AS faulty_column
  FROM bad WHERE id IS NULL UNION ALL
  SELECT *, 'name_not_null', 'Column ''name'' value is null', 'name' FROM bad WHERE name IS NULL UNION ALL
  SELECT *, 'age_not_null', 'Column ''age'' value is null', 'age' FROM bad WHERE age IS NULL UNION ALL
  SELECT *, 'name_format',
         'Value ''' || name || ''' in column ''name'' does not match pattern ''^[A-Za-z\\s]+$''', 'name'
  FROM bad WHERE name IS NOT NULL AND NOT {_NAME_OK}),
l AS (
  SELECT batch_id, arg_max(pipeline_name, started_at) AS pipeline_name,
         arg_max(pipeline_id, started_at) AS pipeline_id, arg_max(run_id, started_at) AS run_id
  FROM job_runs WHERE site = 'primary' AND batch_id IS NOT NULL GROUP BY batch_id)
SELECT rule_name, error_message, faulty_column, row_payload,
       strptime(e.batch_id, '%Y%m%d%H%M%S') AS quarantine_timestamp,
       coalesce(l.pipeline_name, 'N/A') AS pipeline_name, coalesce(l.pipeline_id, 'N/A') AS pipeline_id,
       coalesce(l.run_id, 'N/A') AS run_id, e.load_type
FROM e LEFT JOIN l USING (batch_id)
"""

_ERROR_STRUCTS = r"""[
    CASE WHEN id IS NULL THEN {'name': 'id_not_null', 'message': 'Column ''id'' value is null',
                               'columns': ['id']} END,
    CASE WHEN name IS NULL THEN {'name': 'name_not_null', 'message': 'Column ''name'' value is null',
                                 'columns': ['name']} END,
    CASE WHEN age IS NULL THEN {'name': 'age_not_null', 'message': 'Column ''age'' value is null',
                                'columns': ['age']} END,
    CASE WHEN name IS NOT NULL AND NOT regexp_full_match(name, '[A-Za-z \t\n\x0B\f\r]+')
         THEN {'name': 'name_format',
               'message': 'Value ''' || name || ''' in column ''name'' does not match pattern ''^[A-Za-z\s]+$''',
               'columns': ['name']} END]"""

ANNOTATE_ERRORS_SQL = f"""
SELECT id, name, age, batch_ts, list_filter({_ERROR_STRUCTS}, lambda x: x IS NOT NULL) AS _errors
FROM landing WHERE batch_id = '20240305120000'
"""

LANDING_SCAN_SQL = """
SELECT id, name, age, batch_ts FROM landing WHERE load_type = 'partial' AND batch_id = '20240306120000'
"""

LATEST_FULL_BATCH_SCAN_SQL = """
SELECT batch_id, id, name, age, batch_ts FROM landing
WHERE load_type = 'full' AND batch_id = (
  SELECT max(batch_id) FROM landing WHERE load_type = 'full' AND regexp_full_match(batch_id, '[0-9]+'))
"""

LANDING_QUALITY_SQL = f"""
SELECT batch_id, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE {_BAD})::BIGINT AS bad_rows,
       coalesce(count(*) FILTER (WHERE {_BAD}) / count(*), 0.0)::DOUBLE AS quarantine_rate,
       coalesce(count(*) FILTER (WHERE {_BAD}) / count(*), 0.0) > 0.10 AS rejected
FROM landing WHERE {_REAL} GROUP BY batch_id
"""
