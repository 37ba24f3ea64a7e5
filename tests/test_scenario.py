"""Five deliveries of people made up for the test, loaded through a site; all figures are worked out by hand."""

import datetime as dt
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidemark.operators import history as h
from tidemark.operators import reports
from tidemark.plans.ingest import apply_landing
from tidemark.sources.site import Site
from tidemark.streaming import jobs as streams

DDL = "batch_id string, load_type string, id bigint, name string, age bigint, batch_ts timestamp, landed_at timestamp"
TIMES = [dt.datetime(2025, 6, 2) + dt.timedelta(hours=6 * i) for i in range(5)]


def crowd(first, count):
    return [(first + i, "Crowd", i) for i in range(count)]


DELIVERIES = [
    ("full", [(10, "Mara", 41), (11, "Tove", 19), (12, "Ilse", 33)]),
    ("partial", [(11, "Tove", 20), (13, "Nils", 52), (14, "Pi3t", 8), *crowd(1000, 10)]),
    ("partial", [(13, "Nils", 52), (15, "Runa", 27), (None, "Odda", 3), *crowd(2000, 8)]),
    ("full", [(10, "Mara", 42), (15, "Runa", 27), (16, None, 5), *crowd(2000, 10)]),
    ("partial", [(11, "Tove", 21)]),
]
#: Inserts, updates and deletes of each commit; open and closed versions after it.
EXPECTED = [(3, 0, 0, 3, 0), (11, 1, 0, 14, 1), (9, 1, 0, 23, 1), (12, 0, 23, 12, 15), (1, 0, 0, 13, 15)]


def delivery(spark, i):
    load_type, rows = DELIVERIES[i]
    return spark.createDataFrame([(TIMES[i].strftime("%Y%m%d%H%M%S"), load_type, *r, TIMES[i], TIMES[i]) for r in rows], DDL)


@pytest.fixture(scope="module")
def site(spark):
    """The first two deliveries one by one, with history in between, then the others at once."""
    s = Site(spark, tempfile.mkdtemp(prefix="scenario-"))
    s.bootstrap(spark.createDataFrame([], s.schema))
    apply_landing(s, delivery(spark, 0))
    apply_landing(s, delivery(spark, 1))
    streams.update_history(s)
    apply_landing(s, delivery(spark, 2).unionByName(delivery(spark, 3)).unionByName(delivery(spark, 4)))
    streams.update_history(s)
    return s


def test_commits_and_history(site):
    feed = site.feed()
    for commit, (inserts, updates, deletes, open_, closed) in enumerate(EXPECTED, start=1):
        kinds = Counter(r[0] for r in feed.filter(F.col("_commit_version") == commit).select("_change_type").collect())
        assert (kinds["insert"], kinds["update_postimage"], kinds["delete"]) == (inserts, updates, deletes), commit
        ends = [r[0] for r in h.scd2_history(feed.filter(F.col("_commit_version") <= commit)).select(h.END).collect()]
        assert (ends.count(None), len(ends) - ends.count(None)) == (open_, closed), commit
    assert site.current().count() == 13


def test_stored_history_equals_a_rebuild(site):
    stored = Counter(tuple(r) for r in streams.read_history(site).collect())
    assert stored == Counter(tuple(r) for r in h.scd2_history(site.feed()).collect())


def test_lives_of_single_people(site):
    def life(key):
        rows = streams.read_history(site).filter(F.col("id") == key).orderBy(h.START).collect()
        return [(r["age"], TIMES.index(r[h.START]), r[h.END] and TIMES.index(r[h.END])) for r in rows]

    assert life(10) == [(41, 0, 3), (42, 3, None)]
    assert life(11) == [(19, 0, 1), (20, 1, 3), (21, 4, None)]  # deleted by the full load, back in the next delivery
    assert life(13) == [(52, 1, 3)]  # delivered again unchanged
    assert life(15) == [(27, 2, None)]  # reloaded unchanged


def test_quarantine_and_scorecard(site):
    errors = site.quarantine_table()
    assert {r["rule_name"]: r["error_count"] for r in reports.errors_by_rule(errors).collect()} == {"name_format": 1, "id_not_null": 1, "name_not_null": 1}
    card = reports.health_scorecard(site.current(), streams.read_history(site), errors).collect()
    assert [r["value"] for r in card] == [13, 13, 15, 3, 3]


def test_loading_a_delivery_again_changes_nothing(site, spark):
    before = Counter(tuple(r) for r in site.current().collect())
    assert apply_landing(site, delivery(spark, 4)).committed == []
    assert Counter(tuple(r) for r in site.current().collect()) == before
