"""Loads and history survive a stop between any two folder moves.

All rows, names and batches here are made up for the tests.
"""

import datetime as dt
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidemark.operators import history as h
from tidemark.operators import loads
from tidemark.operators.loads import FEED_DDL
from tidemark.plans.ingest import apply_landing, replica_apply, run_newest_batch
from tidemark.plans.jobs import site_difference
from tidemark.sources import fs
from tidemark.sources.landing import FolderLandingZone, land_batch
from tidemark.sources.site import Site
from tidemark.streaming import jobs as streams

LANDING_DDL = (
    "batch_id string, load_type string, id bigint, name string, age bigint, batch_ts timestamp, landed_at timestamp"
)
PEOPLE = "id bigint, name string, age bigint"


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def day(n):
    return dt.datetime(2024, 1, n)


def batch(spark, n, load_type, people):
    rows = [(f"202401{n:02}000000", load_type, i, name, 30, day(n), day(n)) for i, name in people]
    return spark.createDataFrame(rows, LANDING_DDL)


def new_site(spark):
    site = Site(spark, tempfile.mkdtemp(prefix="recovery-"))
    site.bootstrap(spark.createDataFrame([(1, "Ann", 30, day(1)), (2, "Bo", 30, day(1))], site.schema))
    return site


class Stopped(Exception):
    pass


def stop_at(monkeypatch, nth):
    """Let the run stop just before its ``nth`` folder move."""
    real, calls = fs.move, []

    def move(spark, src, dst):
        calls.append(dst)
        if len(calls) == nth:
            raise Stopped(dst)
        real(spark, src, dst)

    monkeypatch.setattr(fs, "move", move)


@pytest.mark.parametrize("nth", [1, 2])
def test_a_stopped_load_is_finished_or_repeated_once(spark, monkeypatch, nth):
    site = new_site(spark)
    second = batch(spark, 2, "partial", [(2, "Bob"), (3, "Cy")])
    third = batch(spark, 3, "full", [(3, "Cyd"), (4, "Di")])
    with monkeypatch.context() as patch:
        stop_at(patch, nth)
        with pytest.raises(Stopped):
            apply_landing(site, second)
    # A different batch comes next; then the stopped one is run again.
    apply_landing(site, third)
    again = apply_landing(site, second)
    assert bool(again.committed) == (nth == 1)
    names = {3: "Cyd", 4: "Di"} if nth == 2 else {2: "Bob", 3: "Cy", 4: "Di"}
    assert {r["id"]: r["name"] for r in site.current().collect()} == names
    assert site.feed_versions() == [1, 2]
    assert bag(h.table_from_feed(site.feed())) == bag(site.current())


def test_every_commit_of_a_backfill_can_be_read(spark):
    site = new_site(spark)
    parts = [batch(spark, 2, "partial", [(2, "Bob")]), batch(spark, 3, "full", [(3, "Cy")]), batch(spark, 4, "partial", [(4, "Di")])]
    apply_landing(site, parts[0].union(parts[1]).union(parts[2]))
    found = [sorted(r["name"] for r in site.table_after(n).collect()) for n in range(4)]
    assert found == [["Ann", "Bo"], ["Ann", "Bob"], ["Cy"], ["Cy", "Di"]]


def test_a_refused_batch_can_be_delivered_again(spark):
    site = new_site(spark)
    assert apply_landing(site, batch(spark, 2, "full", [(5, "Ed"), (6, "3d")])).committed == []
    assert site.quarantine_table().count() == 1
    assert apply_landing(site, batch(spark, 2, "full", [(5, "Ed"), (6, "Flo")])).committed == [1]
    assert site.quarantine_table().count() == 0 and site.current().count() == 2


def test_full_loads_change_columns_and_may_be_empty_at_both_sites(spark):
    root = tempfile.mkdtemp(prefix="zone-")
    zone = FolderLandingZone(spark, {"full": root})
    primary, replica = new_site(spark), new_site(spark)
    people = spark.createDataFrame([(1, "Ann", 30)], PEOPLE)
    for batch_id, rows in (
        ("20240102000000", people.withColumn("city", F.lit("Oslo"))),
        ("20240103000000", people.limit(0)),
    ):
        land_batch(rows, root, batch_id)
        run_newest_batch(primary, zone, "full")
        replica_apply(replica, primary, [(None, "full")])
        for site in (primary, replica):
            assert ("city" in site.current().columns) == ("city" in rows.columns)
            assert site.current().count() == rows.count()


def test_an_altered_replica_is_found(spark):
    primary, replica = new_site(spark), new_site(spark)
    assert site_difference(primary, replica).count() == 0
    apply_landing(replica, batch(spark, 2, "partial", [(2, "Bob")]))
    assert sorted((r["side"], r["name"]) for r in site_difference(primary, replica).collect()) == [
        ("primary", "Bo"),
        ("replica", "Bob"),
    ]


def test_a_small_batch_does_not_shuffle_the_table(spark):
    site = new_site(spark)
    rows = batch(spark, 2, "partial", [(2, "Bob")]).select("id", "name", "age", "batch_ts")
    site.publish_clean_batch(rows, "20240102000000")
    table = loads.upsert(site.current(), site.read_clean("20240102000000", own_schema=True), check=False)
    plan = table._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def change(person, n, kind, commit, stamp):
    return (person, "Ann", 30, day(n), kind, commit, day(stamp))


# A late upsert of a person whom a full load only deleted; the load's commit time is not its batch time.
LATE_AFTER_DELETE = [
    [change(1, 1, "insert", 1, 1), change(2, 1, "insert", 1, 1)],
    [change(1, 1, "delete", 2, 20), change(2, 1, "delete", 2, 20), change(2, 5, "insert", 2, 20)],
    [change(1, 3, "insert", 3, 21)],
]
# A batch delivered twice, the second time without person 1, whose only version then disappears.
ONLY_VERSION_GOES = [
    [change(1, 5, "insert", 1, 5), change(2, 5, "insert", 1, 5)],
    [change(1, 5, "delete", 2, 6), change(2, 5, "delete", 2, 6), change(2, 5, "insert", 2, 6)],
]


@pytest.mark.parametrize("commits", [LATE_AFTER_DELETE, ONLY_VERSION_GOES], ids=["late", "emptied"])
def test_history_by_steps_equals_history_at_once(spark, monkeypatch, commits):
    site = Site(spark, tempfile.mkdtemp(prefix="recovery-"))
    for rows in commits:
        site.write_feed(spark.createDataFrame(rows, FEED_DDL))
        # Each step is stopped before its only move, then tried again.
        with monkeypatch.context() as patch:
            stop_at(patch, 1)
            with pytest.raises(Exception, match="Stopped"):
                streams.update_history(site, buckets=64)
        streams.update_history(site, buckets=64)
    feed = spark.createDataFrame([r for rows in commits for r in rows], FEED_DDL)
    assert bag(streams.read_history(site)) == bag(h.scd2_history(feed))
    assert bag(streams.read_operation_log(site)) == bag(h.operation_log(feed))
