"""The one-plan replay equals loading the batches one at a time."""

import os
from collections import Counter

import pytest

import model
from tidemark.operators.replay import ARRIVAL_ORDER, BATCH_ORDER, replay
from tidemark.sources.tables import read_table


def _rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("order", [BATCH_ORDER, ARRIVAL_ORDER])
def test_replay_equals_sequential_loads(spark, data_root, folder, order):
    tables = os.path.join(data_root, folder)
    landing = read_table(spark, tables, "landing")
    start = read_table(spark, tables, "bronze_current")
    want_table, want_feed = model.replay(_rows(landing), _rows(start), order)

    rp = replay(landing, start, order=order)
    got_table = [tuple(r) for r in rp.final().collect()]
    got_feed = [
        (r["id"], r["name"], r["age"], r["batch_ts"], r["_change_type"], r["_commit_version"])
        for r in rp.feed().collect()
    ]
    assert Counter(got_table) == Counter(want_table)
    assert Counter(got_feed) == Counter(want_feed)


def test_state_after_each_commit_matches(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    landing = read_table(spark, tables, "landing")
    start = read_table(spark, tables, "bronze_current")
    rp = replay(landing, start)
    plan = rp.plan.orderBy("ord").collect()
    rows = _rows(landing)
    for p in plan[:6]:
        upto = [r for r in rows if r["batch_id"] <= p["batch_id"]]
        want, _ = model.replay(upto, _rows(start))
        got = [tuple(r) for r in rp.state_after(p["ord"]).collect()]
        assert Counter(got) == Counter(want), p["batch_id"]
