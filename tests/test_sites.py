"""Landing zones, published batches and the second site."""

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidemark.operators.replay import replay
from tidemark.plans.ingest import publish_landing, replica_apply, run_newest_batch
from tidemark.sources.landing import FolderLandingZone, NoBatchError, TableLandingZone, land_batch
from tidemark.sources.site import Site
from tidemark.sources.tables import read_table


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def test_folder_zone_picks_newest_batch_folder(spark):
    root = tempfile.mkdtemp(prefix="zone-")
    rows = spark.createDataFrame([(1, "Ann", 30), (2, "Bo", 40)], "id bigint, name string, age bigint")
    land_batch(rows, f"{root}/partial", "20240101060000")
    land_batch(rows.limit(1), f"{root}/partial", "20240101120000")
    land_batch(rows, f"{root}/partial/_tmp", "20240101000000")
    rows.write.parquet(f"{root}/partial/manual_fix")
    zone = FolderLandingZone(spark, {"partial": f"{root}/partial", "full": f"{root}/full"})
    assert zone.latest_batch_id("partial") == "20240101120000"
    batch = zone.read_batch("partial", "20240101120000")
    assert batch.count() == 1
    first = batch.first()
    assert first["batch_id"] == "20240101120000" and first["load_type"] == "partial"
    assert first["batch_ts"] == dt.datetime(2024, 1, 1, 12, 0)
    with pytest.raises(NoBatchError):
        zone.latest_batch_id("full")
    with pytest.raises(NoBatchError):
        zone.read_batch("partial", "20240101180000")


def test_land_batch_checks_the_id(spark):
    rows = spark.createDataFrame([(1, "Ann", 30)], "id bigint, name string, age bigint")
    for bad in ("2024010106000", "20241301000000", "manual_fix"):
        with pytest.raises(ValueError):
            land_batch(rows, tempfile.mkdtemp(), bad)


def test_landing_scan_needs_the_right_root(spark, tables):
    zone = TableLandingZone(read_table(spark, tables, "landing"))
    with pytest.raises(NoBatchError):
        zone.read_batch("full", "20240306120000")
    assert zone.read_batch("partial", "20240306120000").count() > 0


def test_partial_load_needs_a_table(spark, tables):
    site = Site(spark, tempfile.mkdtemp(prefix="site-"))
    zone = TableLandingZone(read_table(spark, tables, "landing"))
    with pytest.raises(FileNotFoundError):
        run_newest_batch(site, zone, "partial")


def test_refused_batch_publishes_and_loads_nothing(spark, tables):
    landing = read_table(spark, tables, "landing")
    start = read_table(spark, tables, "bronze_current")
    site = Site(spark, tempfile.mkdtemp(prefix="site-"))
    site.bootstrap(start)
    zone = TableLandingZone(landing)
    result = run_newest_batch(site, zone, "partial", batch_id="20240305120000")
    assert result.committed == []
    assert not site.has_clean("20240305120000")
    assert site.read_quarantine("20240305120000").count() > 0
    assert bag(site.current()) == bag(start)


def test_replica_equals_primary_and_skips_repeats(spark, tables):
    landing = read_table(spark, tables, "landing")
    start = read_table(spark, tables, "bronze_current")
    primary = Site(spark, tempfile.mkdtemp(prefix="primary-"))
    publish_landing(primary, landing)
    published = primary.clean_ids()
    assert "20240305120000" not in published and "20240308180000" not in published
    types = dict(landing.select("batch_id", "load_type").distinct().collect())
    replica = Site(spark, tempfile.mkdtemp(prefix="replica-"))
    replica.bootstrap(start)
    half = len(published) // 2
    replica_apply(replica, primary, [(b, types[b]) for b in published[:half]])
    replica_apply(replica, primary, [(b, types[b]) for b in published])
    # A blank id means the newest published batch, already applied: nothing happens.
    again = replica_apply(replica, primary, [(None, "partial")])
    assert again.committed == []
    assert bag(replica.current()) == bag(replay(landing, start).final())
    assert replica.last_commit() == len(published)
    with pytest.raises(FileNotFoundError):
        replica_apply(replica, primary, [("20240305120000", "partial")])
    # The second site replays accepted batches only, so it never sees a refused batch's errors.
    records = primary.read_all_quarantine().filter(F.col("batch_id").isin(published)).count()
    assert replica.quarantine_table().count() == records


def test_missing_quarantine_folder_reads_empty(spark):
    site = Site(spark, tempfile.mkdtemp(prefix="site-"))
    assert site.read_quarantine("20240101000000").count() == 0
    assert site.quarantine_table().count() == 0
    with pytest.raises(FileNotFoundError):
        site.read_clean("20240101000000")


def test_pipeline_run_reports_a_consistent_scorecard(spark, tables):
    from tidemark.plans.ingest import run_pipeline

    site = Site(spark, tempfile.mkdtemp(prefix="site-"))
    site.bootstrap(read_table(spark, tables, "bronze_current"))
    zone = TableLandingZone(read_table(spark, tables, "landing"))
    out = tempfile.mkdtemp(prefix="reports-")
    card = {r["metric"]: r["value"] for r in run_pipeline(site, zone, "partial", reports_dir=out).collect()}
    assert len(card) == 5
    assert card["Bronze active records"] == site.current().count()
    assert card["Total quarantine errors"] == site.quarantine_table().count()
    assert spark.read.parquet(f"{out}/errors_by_rule").count() == card["Distinct rules triggered"]


def _stage_folders(landing, root, batch_ids):
    """Write landing rows as the lander does: one folder per batch under its load-type root."""
    # Folders are written in batch-id order, so arrival (file time) follows batch order.
    for row in sorted(landing.select("batch_id", "load_type").distinct().collect()):
        if row["batch_id"] in batch_ids:
            (
                landing.filter(F.col("batch_id") == row["batch_id"])
                .select("id", "name", "age", "batch_ts")
                .coalesce(1)
                .write.parquet(f"{root}/{row['load_type']}/{row['batch_id']}")
            )


def test_folder_zone_job_equals_table_zone_job(spark, tables):
    landing = read_table(spark, tables, "landing")
    start = read_table(spark, tables, "bronze_current")
    root = tempfile.mkdtemp(prefix="landing-")
    ids = [r[0] for r in landing.select("batch_id").distinct().collect()]
    _stage_folders(landing, root, ids)
    folder_zone = FolderLandingZone(spark, {"full": f"{root}/full", "partial": f"{root}/partial"})
    results = []
    for zone in (folder_zone, TableLandingZone(landing)):
        site = Site(spark, tempfile.mkdtemp(prefix="site-"))
        site.bootstrap(start)
        run_newest_batch(site, zone, "partial")
        results.append(bag(site.current()))
    assert results[0] == results[1]


def test_folder_stream_ingest_picks_up_new_folders(spark, tables):
    from tidemark.streaming.jobs import ingest_stream

    landing = read_table(spark, tables, "landing").filter(F.col("load_type") == "partial")
    start = read_table(spark, tables, "bronze_current")
    ids = sorted(r[0] for r in landing.select("batch_id").distinct().collect() if r[0].isdigit())
    root = tempfile.mkdtemp(prefix="landing-")
    zone = FolderLandingZone(spark, {"partial": f"{root}/partial"})
    site = Site(spark, tempfile.mkdtemp(prefix="site-"))
    site.bootstrap(start)
    ck = site.path("_checkpoints", "ingest")
    _stage_folders(landing, root, ids[:3])
    ingest_stream(site, zone.stream("partial"), ck)
    _stage_folders(landing, root, ids[3:6])
    ingest_stream(site, zone.stream("partial"), ck)
    staged = landing.filter(F.col("batch_id").isin(ids[:6]))
    want = replay(staged, start).final()
    assert bag(site.current()) == bag(want)
    assert sorted(r["batch_id"] for r in site.applied().collect()) == ids[:6]


def test_a_refused_batch_ends_the_pipeline_run(spark):
    from tidemark.plans.ingest import BatchRefusedError, run_pipeline

    when = dt.datetime(2024, 1, 1)
    rows = [("20240101000000", "full", i, "Ann" if i else "4nn", 30, when, when) for i in range(3)]
    ddl = "batch_id string, load_type string, id bigint, name string, age bigint, batch_ts timestamp, landed_at timestamp"
    site = Site(spark, tempfile.mkdtemp(prefix="site-"))
    with pytest.raises(BatchRefusedError):
        run_pipeline(site, TableLandingZone(spark.createDataFrame(rows, ddl)), "full")
    assert site.current().count() == 0 and site.history_generation() == 0


def test_a_corrected_batch_leaves_no_old_quarantine_records(spark):
    when = dt.datetime(2024, 1, 1)
    ddl = "batch_id string, load_type string, id bigint, name string, age bigint, batch_ts timestamp, landed_at timestamp"
    site = Site(spark, tempfile.mkdtemp(prefix="site-"))
    for first, errors in (("4nn", 1), ("Ann", 0)):
        rows = [("20240101000000", "full", i, "Ann" if i else first, 30, when, when) for i in range(20)]
        publish_landing(site, spark.createDataFrame(rows, ddl))
        assert site.read_quarantine("20240101000000").count() == errors
        assert site.read_clean("20240101000000").count() == 20 - errors
