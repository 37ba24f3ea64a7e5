"""Health-report jobs over ``quarantine_log``, ``bronze_current`` and ``change_feed``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import history as h
from tidemark.operators import reports as r
from tidemark.sources.tables import read_optional_table, read_table


def _quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine table; a missing one reads as an empty table (no errors)."""
    q = read_optional_table(spark, tables_dir, "quarantine_log")
    return q if q is not None else r.empty_quarantine(spark)


def errors_by_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.errors_by_rule(_quarantine(spark, tables_dir))


def errors_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.errors_by_run(_quarantine(spark, tables_dir))


def distinct_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.distinct_rules(_quarantine(spark, tables_dir))


def errors_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.errors_by_batch(_quarantine(spark, tables_dir))


def quarantine_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.quarantine_dedup(_quarantine(spark, tables_dir))


def quarantine_reruns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.quarantine_reruns(_quarantine(spark, tables_dir))


def quarantine_payload_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.quarantine_payload_rows(_quarantine(spark, tables_dir))


def current_duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.current_duplicate_ids(read_table(spark, tables_dir, "bronze_current"))


def ordered_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.ordered_current(read_table(spark, tables_dir, "bronze_current"))


def health_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = read_table(spark, tables_dir, "bronze_current")
    history = h.scd2_history(read_table(spark, tables_dir, "change_feed"))
    quarantine = read_optional_table(spark, tables_dir, "quarantine_log")
    return r.health_scorecard(current, history, quarantine)


# Reference SQL (DuckDB dialect, tables registered as views under their names).
ERRORS_BY_RULE_SQL = """
SELECT rule_name, faulty_column, count(*)::BIGINT AS error_count
FROM quarantine_log GROUP BY rule_name, faulty_column
"""

ERRORS_BY_RUN_SQL = """
SELECT pipeline_name, run_id, count(*)::BIGINT AS total_errors,
       list_sort(list_distinct(list(rule_name))) AS rules_triggered,
       min(quarantine_timestamp) AS first_error_at
FROM quarantine_log GROUP BY pipeline_name, run_id
"""

DISTINCT_RULES_SQL = "SELECT count(DISTINCT rule_name)::BIGINT AS distinct_rules FROM quarantine_log"

ERRORS_BY_BATCH_SQL = """
SELECT quarantine_timestamp, load_type, rule_name, count(*)::BIGINT AS error_count
FROM quarantine_log GROUP BY ALL
"""

QUARANTINE_DEDUP_SQL = "SELECT DISTINCT * FROM quarantine_log"

QUARANTINE_RERUNS_SQL = """
SELECT run_id, count(*)::BIGINT AS records, count(DISTINCT q)::BIGINT AS distinct_records,
       (count(*) - count(DISTINCT q))::BIGINT AS surplus
FROM (SELECT run_id, quarantine_log AS q FROM quarantine_log)
GROUP BY run_id HAVING count(*) > count(DISTINCT q)
"""

QUARANTINE_PAYLOAD_ROWS_SQL = """
SELECT rule_name, quarantine_timestamp, run_id,
       (row_payload::JSON ->> 'id')::BIGINT AS id, row_payload::JSON ->> 'name' AS name,
       (row_payload::JSON ->> 'age')::BIGINT AS age
FROM quarantine_log
"""

CURRENT_DUPLICATE_IDS_SQL = """
SELECT id, count(*)::BIGINT AS copies, count(DISTINCT (name, age, batch_ts))::BIGINT AS distinct_versions
FROM bronze_current GROUP BY id HAVING count(*) > 1
"""

ORDERED_VIEWS_SQL = "SELECT id, name, age, batch_ts FROM bronze_current ORDER BY id"
