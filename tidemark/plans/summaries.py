"""Questions answered from small summaries that are stored once per batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import forecast, frequent_names
from tidemark.operators.profile import batch_quality_trend
from tidemark.plans import quality
from tidemark.plans.jobs import quarantine_site
from tidemark.sources import fs
from tidemark.sources.tables import read_table


def load_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many people each landing batch will update, add and remove, known before any of them is loaded."""
    landing = read_table(spark, tables_dir, "landing")
    stored = fs.new_run_dir(spark, "forecast") + "/id_sketches"
    forecast.batch_id_sketches(landing).write.parquet(stored)
    return forecast.load_forecast(spark.read.parquet(stored), read_table(spark, tables_dir, "bronze_current"), batch_quality_trend(landing))


def failing_names_any_period(spark: SparkSession, tables_dir: str, days: int = 28) -> DataFrame:
    """For every day with a failed name: the names that failed most in the ``days`` up to it."""
    site = quarantine_site(spark, tables_dir)
    stored = site.path("name_summaries")
    frequent_names.name_summaries(site.quarantine_table()).write.parquet(stored)
    return frequent_names.frequent_names(frequent_names.trailing_periods(spark.read.parquet(stored), days), "day")


# Reference SQL (DuckDB dialect, tables registered as views under their names): exact figures,
# which the estimates equal while no table has more ids than a sketch samples.
LOAD_FORECAST_SQL = f"""
WITH t AS ({quality.BATCH_QUALITY_TREND_SQL}),
ids AS (SELECT DISTINCT batch_id, id FROM landing WHERE {quality._REAL} AND NOT {quality._BAD}),
f AS (SELECT t.batch_id, t.load_type, coalesce(max(e.batch_id), '') AS since
      FROM t LEFT JOIN t e ON e.batch_id < t.batch_id AND e.load_type = 'full' AND NOT e.refused GROUP BY ALL),
stored AS (SELECT '' AS batch_id, id FROM bronze_current
           UNION ALL SELECT batch_id, id FROM ids SEMI JOIN (FROM t WHERE NOT refused) USING (batch_id)),
held AS (SELECT DISTINCT f.batch_id, s.id FROM f JOIN stored s ON s.batch_id >= f.since AND s.batch_id < f.batch_id),
pairs AS (SELECT batch_id, ids.id IS NOT NULL AS sent, held.id IS NOT NULL AS had FROM ids FULL JOIN held USING (batch_id, id))
SELECT f.batch_id, f.load_type, count(*) FILTER (sent AND had)::DOUBLE AS updated_ids,
       count(*) FILTER (sent AND NOT had)::DOUBLE AS new_ids,
       (count(*) FILTER (had AND NOT sent) * (f.load_type = 'full')::INT)::DOUBLE AS removed_ids
FROM f LEFT JOIN pairs USING (batch_id) GROUP BY f.batch_id, f.load_type
"""
