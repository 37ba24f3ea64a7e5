"""History and operation-log jobs over a table folder holding ``change_feed``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import history as h
from tidemark.operators import known_history
from tidemark.sources.tables import read_table


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "change_feed")


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return h.scd2_history(_feed(spark, tables_dir))


def classify_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return h.classify_changes(_feed(spark, tables_dir))


def scd2_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _history(spark, tables_dir)


def scd2_tracked_columns(spark: SparkSession, tables_dir: str, tracked: tuple[str, ...] = ("name",)) -> DataFrame:
    return h.scd2_tracked_columns(_feed(spark, tables_dir), tracked)


def active_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return h.active_versions(_history(spark, tables_dir))


def closed_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return h.closed_versions(_history(spark, tables_dir))


def history_as_of(spark: SparkSession, tables_dir: str, moment: str = "2024-02-20 03:00:00") -> DataFrame:
    """The table at ``moment`` (UTC wall-clock text)."""
    t = F.make_timestamp(*[F.lit(int(x)) for x in _split_moment(moment)], F.lit("UTC"))
    return h.history_as_of(_history(spark, tables_dir), t)


def _split_moment(moment: str) -> list[str]:
    date, time = moment.split(" ")
    return date.split("-") + time.split(":")


def history_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version with the commits after which it was believed, to trace late corrections."""
    return known_history.history_as_known(_feed(spark, tables_dir))


def version_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    return h.version_churn(_history(spark, tables_dir))


def returning_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return h.returning_keys(_history(spark, tables_dir))


def deleted_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return h.deleted_keys(_history(spark, tables_dir))


def noop_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return h.noop_updates(_feed(spark, tables_dir))


def operation_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return h.operation_log(_feed(spark, tables_dir))


def operation_log_by_commit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return h.operation_log_by_commit(_feed(spark, tables_dir))


# Reference SQL (DuckDB dialect, tables registered as views under their names).
_NET_EVENTS = """
c AS (
  SELECT _commit_version,
         coalesce(max(batch_ts) FILTER (WHERE _change_type IN ('insert', 'update_postimage')),
                  max(_commit_timestamp)) AS seq_at
  FROM change_feed GROUP BY _commit_version),
e AS (
  SELECT f.id, f.name, f.age, c.seq_at, f._commit_version,
         f._change_type IN ('delete', 'update_preimage') AS ends_version
  FROM change_feed f JOIN c USING (_commit_version)),
n AS (
  SELECT id, name, age, seq_at, _commit_version, ends_version FROM (
    SELECT *, row_number() OVER (PARTITION BY id, seq_at ORDER BY _commit_version DESC, ends_version,
                                 name DESC NULLS LAST, age DESC NULLS LAST) AS rn FROM e)
  WHERE rn = 1)"""

CLASSIFY_CHANGES_SQL = f"WITH {_NET_EVENTS} SELECT * FROM n"

SCD2_HISTORY_SQL = f"""
WITH {_NET_EVENTS},
k AS (
  SELECT *, NOT (NOT ends_version AND NOT coalesce(lag(ends_version) OVER w, true)
                 AND name IS NOT DISTINCT FROM lag(name) OVER w
                 AND age IS NOT DISTINCT FROM lag(age) OVER w) AS kept
  FROM n WINDOW w AS (PARTITION BY id ORDER BY seq_at)),
h AS (
  SELECT id, name, age, seq_at AS __START_AT,
         lead(seq_at) OVER (PARTITION BY id ORDER BY seq_at) AS __END_AT, ends_version
  FROM k WHERE kept)
SELECT id, name, age, __START_AT, __END_AT FROM h WHERE NOT ends_version
"""

SCD2_TRACKED_NAME_SQL = f"""
WITH {_NET_EVENTS},
k AS (
  SELECT *, NOT (NOT ends_version AND NOT coalesce(lag(ends_version) OVER w, true)
                 AND name IS NOT DISTINCT FROM lag(name) OVER w) AS kept
  FROM n WINDOW w AS (PARTITION BY id ORDER BY seq_at)),
g AS (SELECT *, sum(kept::INT) OVER (PARTITION BY id ORDER BY seq_at) AS grp FROM k),
a AS (SELECT *, last(age) OVER (PARTITION BY id, grp ORDER BY seq_at
                                ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS late_age FROM g),
h AS (
  SELECT id, name, late_age AS age, seq_at AS __START_AT,
         lead(seq_at) OVER (PARTITION BY id ORDER BY seq_at) AS __END_AT, ends_version
  FROM a WHERE kept)
SELECT id, name, age, __START_AT, __END_AT FROM h WHERE NOT ends_version
"""

_HIST = f"WITH hist AS ({SCD2_HISTORY_SQL})"

ACTIVE_VERSIONS_SQL = f"{_HIST} SELECT id, name, age, __START_AT FROM hist WHERE __END_AT IS NULL"

CLOSED_VERSIONS_SQL = f"{_HIST} SELECT * FROM hist WHERE __END_AT IS NOT NULL"

HISTORY_AS_OF_SQL = f"""{_HIST}
SELECT id, name, age FROM hist
WHERE __START_AT <= TIMESTAMPTZ '2024-02-20 03:00:00+00'
  AND (__END_AT IS NULL OR TIMESTAMPTZ '2024-02-20 03:00:00+00' < __END_AT)
"""

VERSION_CHURN_SQL = f"""{_HIST}
SELECT id, count(*)::BIGINT AS versions, min(__START_AT) AS first_start,
       arg_max_null(__END_AT, __START_AT) AS last_end, arg_max_null(__END_AT IS NULL, __START_AT) AS is_open
FROM hist GROUP BY id
"""

RETURNING_KEYS_SQL = f"""{_HIST}
SELECT id, gap_start, gap_end FROM (
  SELECT id, lag(__END_AT) OVER (PARTITION BY id ORDER BY __START_AT) AS gap_start, __START_AT AS gap_end
  FROM hist) WHERE gap_start < gap_end
"""

DELETED_KEYS_SQL = f"""{_HIST}
SELECT id, arg_max_null(name, __START_AT) AS name, arg_max_null(age, __START_AT) AS age,
       arg_max_null(__END_AT, __START_AT) AS deleted_at
FROM hist GROUP BY id HAVING count(*) FILTER (WHERE __END_AT IS NULL) = 0
"""

OPERATION_LOG_SQL = """
SELECT strftime(timezone('UTC', batch_ts), '%Y%m%d%H%M%S') AS source_batch,
       count(*) FILTER (WHERE _change_type = 'insert')::BIGINT AS inserts,
       count(*) FILTER (WHERE _change_type = 'update_postimage')::BIGINT AS updates,
       count(*) FILTER (WHERE _change_type = 'delete')::BIGINT AS deletes,
       max(_commit_timestamp) AS logged_at
FROM change_feed GROUP BY _commit_version, source_batch
"""

OPERATION_LOG_BY_COMMIT_SQL = """
SELECT _commit_version,
       strftime(timezone('UTC', coalesce(max(batch_ts) FILTER (WHERE _change_type IN ('insert', 'update_postimage')),
                                         max(_commit_timestamp))), '%Y%m%d%H%M%S') AS commit_batch,
       count(*) FILTER (WHERE _change_type = 'insert')::BIGINT AS inserts,
       count(*) FILTER (WHERE _change_type = 'update_postimage')::BIGINT AS updates,
       count(*) FILTER (WHERE _change_type = 'delete')::BIGINT AS deletes,
       max(_commit_timestamp) AS logged_at
FROM change_feed GROUP BY _commit_version
"""

NOOP_UPDATES_SQL = """
WITH k AS (
  SELECT _commit_version, id,
         count(DISTINCT (name, age)) AS images,
         count(*) FILTER (WHERE _change_type = 'update_postimage') AS posts,
         count(*) FILTER (WHERE _change_type = 'update_preimage') AS pres
  FROM change_feed WHERE _change_type IN ('update_preimage', 'update_postimage')
  GROUP BY _commit_version, id)
SELECT _commit_version, sum(posts)::BIGINT AS updates,
       count(*) FILTER (WHERE images = 1 AND posts > 0 AND pres > 0)::BIGINT AS noop_updates
FROM k GROUP BY _commit_version
"""
