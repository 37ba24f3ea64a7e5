"""Reading the named Parquet tables of a table folder, with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources import fs

from tidemark.operators.loads import FEED_DDL
from tidemark.operators.quarantine import QUARANTINE_DDL

# Declared schemas of the ingest tables; reading with them never infers types.
SCHEMAS = {
    "landing": (
        "batch_id string, load_type string, id bigint, name string, age bigint, "
        "batch_ts timestamp, landed_at timestamp"
    ),
    "bronze_current": "id bigint, name string, age bigint, batch_ts timestamp",
    "roster_landing": (
        "batch_id string, load_type string, id bigint, name string, age bigint, city string, "
        "birth_year bigint, phone string, batch_ts timestamp"
    ),
    "change_feed": FEED_DDL,
    "quarantine_log": QUARANTINE_DDL,
    "job_runs": (
        "run_id string, job_name string, site string, pipeline_id string, pipeline_name string, "
        "load_type string, batch_id string, started_at timestamp"
    ),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; known tables use their declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def table_exists(spark: SparkSession, tables_dir: str, name: str) -> bool:
    return fs.exists(spark, table_path(tables_dir, name))


def read_optional_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame | None:
    """The table, or None when it does not exist (a missing quarantine table means no errors)."""
    return read_table(spark, tables_dir, name) if table_exists(spark, tables_dir, name) else None
