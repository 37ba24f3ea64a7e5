"""Comparing sites by key; the rows are made up for the tests."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tidemark.operators.repair import table_drift
from tidemark.operators.replay import replay
from tidemark.plans.repairs import replica_drift
from tidemark.sources.site import CURRENT_DDL
from tidemark.sources.tables import read_table


def test_drift_names_each_kind_of_difference(spark):
    early, late = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    same, twice = (1, "Ann", 30, early), (2, "Bo", 30, early)
    primary = spark.createDataFrame([same, twice, twice, (3, "Cy", 30, late), (4, None, 30, late)], CURRENT_DDL)
    replica = spark.createDataFrame([same, twice, (4, "Di", 30, early), (5, "Ed", 30, early)], CURRENT_DDL)
    assert sorted(tuple(r) for r in table_drift(primary, replica).collect()) == [
        (2, "stale", early, early),
        (3, "missing", late, None),
        (4, "stale", late, early),
        (5, "extra", None, early),
    ]


def test_replica_drift_follows_the_logged_runs(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    landing, start = read_table(spark, tables, "landing"), read_table(spark, tables, "bronze_current")
    runs = read_table(spark, tables, "job_runs").filter("site = 'replica'").orderBy("started_at", "batch_id").collect()
    accepted = {r["batch_id"] for r in replay(landing, start).plan.collect()}
    table, done = {r["id"]: tuple(r) for r in start.collect()}, set()
    for run in runs:
        batch = run["batch_id"] or max(accepted)
        if batch not in accepted or batch in done:
            continue
        done.add(batch)
        good = landing.filter((F.col("batch_id") == batch) & F.col("name").rlike(r"\A[A-Za-z\s]+\z"))
        new = {r["id"]: tuple(r) for r in good.dropna(subset=["id", "age"]).select(*start.columns).collect()}
        table = new if run["load_type"] == "full" else table | new
    primary = {r["id"]: tuple(r) for r in replay(landing, start).final().collect()}
    want = {i for i in primary.keys() | table.keys() if primary.get(i) != table.get(i)}
    assert {r["id"] for r in replica_drift(spark, tables).collect()} == want
