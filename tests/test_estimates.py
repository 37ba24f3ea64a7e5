"""Approximate queries stay within their stated error bounds of the exact answers."""

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from tidemark.functions.rules import DEFAULT_RULES
from tidemark.operators import forecast, frequent_names, profile
from tidemark.operators.validate import real_batches
from tidemark.plans import summaries
from tidemark.sources.tables import read_table


def test_distinct_ids_within_five_percent(spark, data_root):
    landing = read_table(spark, os.path.join(data_root, "sf0.01"), "landing")
    est = {r[0]: r[1] for r in profile.approx_distinct_ids_per_batch(landing).collect()}
    exact = {
        r[0]: r[1]
        for r in real_batches(landing).groupBy("batch_id").agg(F.count_distinct("id")).collect()
    }
    assert est.keys() == exact.keys()
    for b, n in exact.items():
        assert abs(est[b] - n) <= 0.05 * n, b


def test_heavy_hitter_names_meet_the_bounds(spark, data_root):
    landing = read_table(spark, os.path.join(data_root, "sf0.01"), "landing")
    rule = DEFAULT_RULES[3]
    failing = real_batches(landing).filter(rule.failed())
    n = failing.count()
    exact = {r[0]: r[1] for r in failing.groupBy("name").count().collect()}
    got = {r[0]: r[1] for r in profile.approx_top_failing_names(landing).collect()}
    for name, c in exact.items():
        if c >= 0.001 * n:
            assert name in got
        if c < 0.0005 * n:
            assert name not in got
    for name, c in got.items():
        assert abs(c - exact[name]) <= 0.0005 * n


def test_forecasts_stay_close_when_ids_are_sampled(spark):
    """Made-up batches of more ids than their sketches sample."""
    spans = [("20240101000000", "partial", 50_000, 150_000), ("20240102000000", "full", 20_000, 120_000), ("20240103000000", "partial", 110_000, 160_000)]
    landing = None
    for batch_id, load_type, least, end in spans:
        rows = spark.range(least, end).select("id", F.lit("Ann").alias("name"), F.lit(30).alias("age"), F.lit(batch_id).alias("batch_id"), F.lit(load_type).alias("load_type"))
        landing = rows if landing is None else landing.unionByName(rows)
    verdicts = spark.createDataFrame([(b, t, False) for b, t, *_ in spans], "batch_id string, load_type string, refused boolean")
    got = forecast.load_forecast(forecast.batch_id_sketches(landing, bits=16), spark.range(100_000), verdicts, bits=16).collect()
    exact = {"20240101000000": (50_000, 50_000, 0), "20240102000000": (100_000, 0, 50_000), "20240103000000": (10_000, 40_000, 0)}
    assert len(got) == 3
    for r in got:
        size = sum(exact[r.batch_id][:2])
        for estimate, n in zip(r[2:], exact[r.batch_id]):
            assert abs(estimate - n) <= max(0.05 * n, 0.01 * size), r


def _check_names(got: dict, exact: Counter) -> None:
    n = sum(exact.values())
    for name, count in exact.items():
        assert name in got or count < 0.001 * n
        assert name not in got or count >= 0.0005 * n
    assert all(abs(count - exact[name]) <= 0.0005 * n for name, count in got.items())


def test_frequent_names_of_any_period_meet_the_bounds(spark):
    """Made-up quarantine records: a few names fail often, thousands once or twice."""
    start, records = dt.datetime(2024, 1, 1, 6, tzinfo=dt.timezone.utc), []
    for batch in range(12):
        when = start + dt.timedelta(days=3 * batch)
        names = [f"n{i % (40 + batch)}" for i in range(batch * 90)] + [f"x{batch % 2}-{i}" for i in range(9000)] + ["", " ", "É\"1"] * 9 + ["rare"] * 3
        records += [("name_format", when, name) for name in names] + [("age_not_null", when, "Ann")] * 50
    rows = spark.createDataFrame(records, "rule_name string, quarantine_timestamp timestamp, name string")
    quarantine = rows.select("rule_name", "quarantine_timestamp", F.lit("1").alias("run_id"), F.to_json(F.struct("name")).alias("row_payload"))
    stored = frequent_names.name_summaries(quarantine).cache()
    assert stored.count() == 12
    failed = [(when, name) for rule, when, name in records if rule == "name_format"]
    by_day: dict = {}
    for r in frequent_names.frequent_names(frequent_names.trailing_periods(stored), "day").collect():
        by_day.setdefault(r.day, {})[r["name"]] = r.count_estimate
    assert sorted(by_day) == sorted({when.date() for when, _ in failed})
    for day, got in by_day.items():
        _check_names(got, Counter(name for when, name in failed if day - dt.timedelta(days=27) <= when.date() <= day))
    some = stored.filter(F.col("quarantine_timestamp") >= F.lit(start + dt.timedelta(days=20)))
    got = {r["name"]: r.count_estimate for r in frequent_names.frequent_names(some).collect()}
    _check_names(got, Counter(name for when, name in failed if when >= start + dt.timedelta(days=20)))
    assert frequent_names.frequent_names(stored.limit(0)).count() == 0


def test_failing_names_cover_every_day_of_the_quarantine(spark, data_root):
    got = summaries.failing_names_any_period(spark, os.path.join(data_root, "sf0.001")).collect()
    assert len({(r.day, r["name"]) for r in got}) == len(got) > 0
    assert min(r.day for r in got) < dt.date(2024, 3, 1) and max(r.day for r in got) == dt.date(2024, 3, 10)
