"""Streaming jobs resume from their checkpoints and equal the batch results."""

import os
import re
import tempfile
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tidemark.operators import history as h
from tidemark.operators import profile
from tidemark.operators.replay import ARRIVAL_ORDER, replay
from tidemark.plans import jobs
from tidemark.operators.validate import real_batches
from tidemark.sources.landing import TableLandingZone, store_by_batch
from tidemark.sources.site import Site
from tidemark.sources.tables import SCHEMAS, read_table
from tidemark.streaming import jobs as streams


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def new_site(spark):
    return Site(spark, tempfile.mkdtemp(prefix="stream-"))


def test_history_update_resumes_and_ignores_retries(spark, data_root):
    feed = read_table(spark, os.path.join(data_root, "sf0.001"), "change_feed")
    site = new_site(spark)
    site.write_feed(feed.filter(F.col("_commit_version") <= 40))
    streams.update_history(site)
    site.write_feed(feed.filter(F.col("_commit_version") > 40))
    # Rewriting commits already in place must not hand the stream new files.
    site.write_feed(feed.filter(F.col("_commit_version") <= 40))
    streams.update_history(site)
    streams.update_history(site)
    assert bag(streams.read_history(site)) == bag(h.scd2_history(feed))
    assert bag(streams.read_operation_log(site)) == bag(h.operation_log(feed))


def test_full_refresh_rebuilds_from_the_first_commit(spark, data_root):
    feed = read_table(spark, os.path.join(data_root, "sf0.001"), "change_feed")
    site = new_site(spark)
    site.write_feed(feed)
    streams.update_history(site)
    generation = site.history_generation()
    streams.full_refresh(site)
    assert site.history_generation() == generation + 1
    assert bag(streams.read_history(site)) == bag(h.scd2_history(feed))
    streams.update_history(site)
    assert bag(streams.read_operation_log(site)) == bag(h.operation_log(feed))


def test_operation_log_stream_never_inflates(spark, data_root):
    feed = read_table(spark, os.path.join(data_root, "sf0.001"), "change_feed")
    site = new_site(spark)
    out, ck = site.path("log"), site.path("_checkpoints", "log")
    site.write_feed(feed.filter(F.col("_commit_version") <= 60))
    streams.operation_log_stream(spark, site.feed_root, out, ck)
    site.write_feed(feed)
    streams.operation_log_stream(spark, site.feed_root, out, ck)
    got = streams.operation_log_stream(spark, site.feed_root, out, ck)
    assert bag(got) == bag(h.operation_log(feed))


def test_feed_copy_is_exactly_once(spark, data_root):
    feed = read_table(spark, os.path.join(data_root, "sf0.001"), "change_feed")
    site = new_site(spark)
    out, ck = site.path("copy"), site.path("_checkpoints", "copy")
    site.write_feed(feed.filter(F.col("_commit_version") <= 30))
    streams.copy_feed(spark, site.feed_root, out, ck)
    site.write_feed(feed)
    got = streams.copy_feed(spark, site.feed_root, out, ck)
    assert bag(got) == bag(feed)
    assert dict(got.dtypes)["_commit_version"] == "bigint"


def _stage(landing, stage, batch_ids):
    (
        landing.filter(F.col("batch_id").isin(batch_ids))
        .write.mode("append")
        .partitionBy("load_type", "batch_id")
        .parquet(stage)
    )


def test_stream_ingest_restarts_without_reapplying(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    landing = read_table(spark, tables, "landing")
    start = read_table(spark, tables, "bronze_current")
    arrivals = profile.batch_arrivals(landing).orderBy("arrived_at", "batch_id").collect()
    ids = [r["batch_id"] for r in arrivals]
    stage = tempfile.mkdtemp(prefix="landing-stage-") + "/landing"
    site = new_site(spark)
    site.bootstrap(start)
    ck = site.path("_checkpoints", "ingest")

    def stream():
        return spark.readStream.schema(SCHEMAS["landing"]).parquet(stage)

    _stage(landing, stage, ids[:12])
    streams.ingest_stream(site, stream(), ck)
    quarantined = site.quarantine_table().count()
    _stage(landing, stage, ids[12:])
    streams.ingest_stream(site, stream(), ck)
    streams.ingest_stream(site, stream(), ck)
    want = replay(landing, start, order=ARRIVAL_ORDER)
    assert bag(site.current()) == bag(want.final())
    assert site.quarantine_table().count() > quarantined
    applied = site.applied().groupBy("batch_id").count().filter("count > 1").count()
    assert applied == 0


def test_landing_quality_stream_equals_batch_counts(spark, data_root):
    tables = os.path.join(data_root, "odd")
    run = tempfile.mkdtemp(prefix="quality-")
    stream = spark.readStream.schema(SCHEMAS["landing"]).option("pathGlobFilter", "landing.parquet").parquet(tables)
    got = streams.landing_quality_stream(spark, stream, run + "/out", run + "/ck")
    landing = read_table(spark, tables, "landing")
    counts = profile.batch_counts(landing).join(profile.quarantine_gate(landing), "batch_id")
    want = counts.select("batch_id", "total_rows", F.col("quarantined_rows").alias("bad_rows"), "quarantine_rate", "rejected")
    assert bag(got.select(*want.columns)) == bag(want)


def test_bucket_count_is_fixed_per_generation(spark, data_root):
    feed = read_table(spark, os.path.join(data_root, "odd"), "change_feed")
    site = new_site(spark)
    site.write_feed(feed.filter(F.col("_commit_version") <= 5))
    streams.update_history(site, buckets=8)
    with pytest.raises(ValueError):
        streams.update_history(site, buckets=16)
    streams.full_refresh(site, buckets=16)
    assert bag(streams.read_history(site)) == bag(h.scd2_history(feed.filter(F.col("_commit_version") <= 5)))


def test_quality_stream_reads_a_table_stored_as_a_folder(spark, data_root, scratch_dir):
    tables = os.path.join(data_root, "sf0.001")
    read_table(spark, tables, "landing").repartition(3).write.parquet(f"{scratch_dir}/landing.parquet")
    assert bag(jobs.landing_quality_stream(spark, scratch_dir)) == bag(jobs.landing_quality_stream(spark, tables))


def test_a_stored_batch_is_read_from_its_own_folder(spark, scratch_dir):
    landing = spark.sql("""
        select batch_id, load_type, id, if(id = 3, null, 'Ann') as name, 30L as age, timestamp'2024-03-01' as batch_ts, timestamp'2024-03-02' as landed_at
        from values ('20240301000000', 'full'), ('20240302000000', 'partial'), ('_tmp', 'partial') as b(batch_id, load_type), (select id from range(5))""")
    zone = store_by_batch(landing, f"{scratch_dir}/landing")
    assert bag(zone.frame()) == bag(real_batches(landing))
    for load_type, batch_id in [tuple(r) for r in real_batches(landing).select("load_type", "batch_id").distinct().collect()]:
        batch = zone.read_batch(load_type, batch_id)
        assert bag(batch) == bag(TableLandingZone(landing).read_batch(load_type, batch_id))
        plan = batch._jdf.queryExecution().executedPlan().toString()
        filters = plan.split("PartitionFilters: [")[1].split("]")[0]
        assert re.search(r"load_type#\d+ = ", filters) and re.search(r"batch_id#\d+ = ", filters)


def test_one_batch_per_trigger_in_order_of_arrival(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    landing = read_table(spark, tables, "landing").filter("batch_id between '20240306000000' and '20240307000000'")
    start = read_table(spark, tables, "bronze_current")
    order = [r["batch_id"] for r in profile.batch_arrivals(landing).orderBy("arrived_at", "batch_id").collect()]
    assert order != sorted(order)
    site = new_site(spark)
    site.bootstrap(start)
    markers, ck, seen = site.path("arrivals"), site.path("_checkpoints", "ingest"), []

    def stop_after_third(batch_id):
        seen.append(batch_id)
        if len(seen) == 3:
            raise KeyError("stopped for the test")

    def ingest(after):
        streams.announce_batches(spark, landing, markers)
        streams.ingest_announced(site, TableLandingZone(landing), markers, ck, after_batch=after)

    with pytest.raises(StreamingQueryException):
        ingest(stop_after_third)
    assert seen == order[:3]
    so_far = replay(landing.filter(F.col("batch_id").isin(seen)), start, order=ARRIVAL_ORDER)
    assert bag(site.current()) == bag(so_far.final())
    # The stopped trigger is tried again and changes nothing; the others follow.
    ingest(seen.append)
    assert seen == order[:3] + order[2:]
    assert bag(site.current()) == bag(replay(landing, start, order=ARRIVAL_ORDER).final())
    triggers = [f for f in os.listdir(ck + "/commits") if f.isdigit()]
    assert len(triggers) == len(order) and site.feed_versions() == list(range(1, 1 + site.applied().filter("status = 'applied'").count()))
