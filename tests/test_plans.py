"""Plan shape: validation stays in one codegen stage with no shuffle and no Python."""

import os

import pytest
from pyspark.sql import functions as F

from tidemark.functions.rules import DEFAULT_RULES, not_null
from tidemark.operators import history as h
from tidemark.operators import validate
from tidemark.operators.profile import batch_quality_trend
from tidemark.plans.ingest import apply_landing, publish_landing
from tidemark.sources.site import Site
from tidemark.sources.tables import read_table


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_validation_has_no_shuffle_and_no_python(spark, data_root):
    landing = read_table(spark, os.path.join(data_root, "sf0.001"), "landing")
    for df in (validate.annotate_errors(landing), validate.valid_rows(landing)):
        text = plan_text(df)
        assert "Exchange" not in text
        assert "Python" not in text and "ArrowEval" not in text
        assert text.count("FileScan") == 1


def test_scan_count_does_not_grow_with_rules(spark, data_root):
    landing = read_table(spark, os.path.join(data_root, "sf0.001"), "landing")
    many = list(DEFAULT_RULES) + [not_null(f"extra_{i}", "batch_ts") for i in range(20)]
    assert plan_text(validate.annotate_errors(landing, many)).count("FileScan") == 1


def test_history_shuffles_the_feed_once_by_key(spark, data_root):
    feed = read_table(spark, os.path.join(data_root, "sf0.001"), "change_feed")
    text = plan_text(h.scd2_history(feed))
    assert text.count("Exchange hashpartitioning(id") == 1
    assert "Python" not in text


def test_column_pruning_reaches_the_scan(spark, data_root):
    landing = read_table(spark, os.path.join(data_root, "sf0.001"), "landing")
    df = validate.valid_rows(landing).select("id")
    scan = [line for line in plan_text(df).splitlines() if "FileScan" in line][0]
    assert "landed_at" not in scan


def test_only_the_batches_asked_for_are_read(spark, data_root, scratch_dir):
    landing = read_table(spark, os.path.join(data_root, "sf0.001"), "landing").filter("batch_id < '20240305000000'")
    site = Site(spark, scratch_dir)
    publish_landing(site, landing)
    wanted = site.clean_ids()[0]
    some = site.read_all_clean().filter(F.col("batch_id").isin([wanted]))
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        scan = [line for line in plan_text(some).splitlines() if "FileScan" in line][0]
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert wanted in scan.split("PartitionFilters")[1].split("PushedFilters")[0]


def test_replayed_commits_are_written_without_another_shuffle(spark, scratch_dir, monkeypatch):
    landing = spark.sql("""
        select format_string('2024030%d000000', b) as batch_id, 'partial' as load_type, id, 'Ann' as name, b as age,
               timestamp'2024-03-01' as batch_ts, timestamp'2024-03-01' as landed_at
        from (select explode(sequence(1L, 3L)) as b), (select id from range(50))""")
    site = Site(spark, f"{scratch_dir}/site")
    site.bootstrap(spark.createDataFrame([], site.schema))
    monkeypatch.setattr(type(landing), "repartitionByRange", lambda *_: pytest.fail("the feed is shuffled"))
    apply_landing(site, landing)
    assert [r["count"] for r in site.feed().groupBy("_commit_version").count().orderBy("_commit_version").collect()] == [50, 100, 100]


def test_quality_figures_count_ids_without_sorting_the_rows(spark, data_root):
    landing = read_table(spark, os.path.join(data_root, "sf0.001"), "landing")
    by_id = [line for line in plan_text(batch_quality_trend(landing)).splitlines() if ", id#" in line and "Aggregate(" in line]
    assert by_id and all("HashAggregate" in line for line in by_id)
