"""Five batches derived from ``customer`` with controlled defects, loaded end to end."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tidemark.operators import history as h
from tidemark.operators import profile, reports
from tidemark.plans.ingest import apply_landing
from tidemark.sources.site import Site
from tidemark.streaming import jobs as streams

# Derives five batches from the customer table: nulls, names with digits, age changes.
DERIVE_SQL = """
SELECT CAST(date_format(batch_ts, 'yyyyMMddHHmmss') AS STRING) AS batch_id, load_type,
       CASE WHEN d IN (0, 4) THEN NULL ELSE k END AS id,
       CASE WHEN d IN (1, 4) THEN NULL
            WHEN d = 3 THEN c_name
            ELSE translate(c_name, '#0123456789', ' abcdefghij') END AS name,
       CAST(CASE WHEN d IN (2, 4) OR (b = 3 AND k % 20 = 0) THEN NULL
                 ELSE 18 + c_nationkey
                      + CASE WHEN b = 2 AND k % 2 = 0 THEN 1
                             WHEN b = 4 AND k % 7 = 0 THEN 2
                             WHEN b = 5 THEN 3 ELSE 0 END END AS BIGINT) AS age,
       batch_ts, batch_ts AS landed_at
FROM (SELECT c_custkey AS k, c_name, c_nationkey, b, load_type, batch_ts,
             (c_custkey + 7 * b) % 97 AS d
      FROM customer CROSS JOIN (VALUES
        (1, 'full',    TIMESTAMP '2024-01-01 00:00:00'),
        (2, 'partial', TIMESTAMP '2024-01-01 06:00:00'),
        (3, 'partial', TIMESTAMP '2024-01-01 12:00:00'),
        (4, 'full',    TIMESTAMP '2024-01-08 00:00:00'),
        (5, 'partial', TIMESTAMP '2024-01-08 06:00:00')) AS v(b, load_type, batch_ts)) AS x
WHERE (b = 1 AND k % 10 <> 9) OR (b = 2 AND k % 3 = 0) OR (b = 3 AND k % 5 = 0)
   OR (b = 4 AND k % 4 <> 0) OR (b = 5 AND (k % 8 = 0 OR k % 11 = 0))
"""

# Per scale: landing rows, errors per rule, current and open, closed, log rows.
TOTALS = {
    "sf0.001": (358, {"id_not_null": 7, "name_not_null": 8, "age_not_null": 15, "name_format": 1}, 128, 95, 8),
    "sf0.01": (3582, {"id_not_null": 75, "name_not_null": 73, "age_not_null": 146, "name_format": 35}, 1269, 964, 8),
}

# Per batch at sf0.01: rows, bad rows, errors, rejected, inserts, updates, deletes, current, closed.
BATCHES_SF001 = [
    (1350, 68, 96, False, 1282, 0, 0, 1282, 0),
    (500, 25, 35, False, 70, 405, 0, 1352, 226),
    (300, 86, 94, True, 0, 0, 0, 1352, 226),
    (1125, 57, 81, False, 1068, 0, 1352, 1068, 873),
    (307, 15, 23, False, 201, 91, 0, 1269, 964),
]


def derived(spark, tables):
    spark.read.parquet(os.path.join(tables, "customer.parquet")).createOrReplaceTempView("customer")
    return spark.sql(DERIVE_SQL)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_totals(spark, data_root, scale):
    landing = derived(spark, os.path.join(data_root, scale))
    rows, errors, current, closed, log_rows = TOTALS[scale]
    site = Site(spark, tempfile.mkdtemp(prefix="customer-"))
    site.bootstrap(spark.createDataFrame([], site.schema))
    apply_landing(site, landing)
    streams.update_history(site)
    assert landing.count() == rows
    by_rule = {r["rule_name"]: r["error_count"] for r in reports.errors_by_rule(site.quarantine_table()).collect()}
    assert by_rule == errors
    hist = streams.read_history(site)
    assert site.current().count() == current
    assert h.active_versions(hist).count() == current
    assert h.closed_versions(hist).count() == closed
    assert streams.read_operation_log(site).count() == log_rows


def test_per_batch_figures(spark, data_root):
    landing = derived(spark, os.path.join(data_root, "sf0.01"))
    trend = {r["batch_id"]: r for r in profile.batch_quality_trend(landing).collect()}
    ids = sorted(trend)
    site = Site(spark, tempfile.mkdtemp(prefix="customer-"))
    site.bootstrap(spark.createDataFrame([], site.schema))
    for bid, want in zip(ids, BATCHES_SF001):
        n, bad, errs, rejected, ins, upd, dele, current, closed = want
        t = trend[bid]
        assert (t["total_rows"], t["bad_rows"], t["errors"], t["refused"]) == (n, bad, errs, rejected)
        before = set(site.feed_versions())
        apply_landing(site, landing.filter(F.col("batch_id") == bid))
        new = set(site.feed_versions()) - before
        feed = site.feed().filter(F.col("_commit_version").isin(sorted(new)))
        got = feed.agg(
            F.count_if(F.col("_change_type") == "insert"),
            F.count_if(F.col("_change_type") == "update_postimage"),
            F.count_if(F.col("_change_type") == "delete"),
        ).first()
        assert tuple(got) == (ins, upd, dele), bid
        assert site.current().count() == current
        assert h.closed_versions(h.scd2_history(site.feed())).count() == closed
