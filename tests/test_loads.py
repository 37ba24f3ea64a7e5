"""Full loads, upserts and the change feed they emit."""

import datetime as dt
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.operators import loads

DDL = "id bigint, name string, age bigint, batch_ts timestamp"
OLD = dt.datetime(2024, 2, 1)
NEW = dt.datetime(2024, 3, 1)


def frame(spark, rows):
    return spark.createDataFrame(rows, DDL)


def test_upsert_replaces_matched_keeps_others(spark):
    target = frame(spark, [(1, "A", 1, OLD), (1, "A2", 2, OLD), (2, "B", 2, OLD), (None, "N", 3, OLD)])
    source = frame(spark, [(1, "Z", 9, NEW), (3, "C", 3, NEW), (None, "M", 4, NEW)])
    got = Counter(tuple(r) for r in loads.upsert(target, source).collect())
    # Both stored copies of id 1 are replaced by the one source row; null ids never match.
    assert got == Counter(
        [(1, "Z", 9, NEW), (2, "B", 2, OLD), (3, "C", 3, NEW), (None, "N", 3, OLD), (None, "M", 4, NEW)]
    )


def test_repeated_source_key_is_refused(spark):
    target = frame(spark, [(1, "A", 1, OLD)])
    source = frame(spark, [(5, "A", 1, NEW), (5, "B", 2, NEW)])
    with pytest.raises(loads.DuplicateKeyError):
        loads.upsert(target, source)
    with pytest.raises(loads.DuplicateKeyError):
        loads.full_load(target, source)


def test_upsert_feed_pairs_every_old_copy(spark):
    target = frame(spark, [(1, "A", 1, OLD), (1, "A2", 2, OLD), (2, "B", 2, OLD)])
    source = frame(spark, [(1, "A", 1, NEW), (4, "D", 4, NEW)])
    feed = loads.changes_from_upsert(target, source, 3, F.lit(NEW).cast("timestamp"))
    got = Counter((r["id"], r["name"], r["_change_type"], r["_commit_version"]) for r in feed.collect())
    assert got == Counter(
        [
            (1, "A", "update_preimage", 3),
            (1, "A2", "update_preimage", 3),
            (1, "A", "update_postimage", 3),
            (1, "A", "update_postimage", 3),
            (4, "D", "insert", 3),
        ]
    )


def test_full_load_feed_deletes_everything_old(spark):
    old = frame(spark, [(1, "A", 1, OLD), (2, "B", 2, OLD)])
    new = frame(spark, [(1, "A", 1, NEW)])
    feed = loads.changes_from_full_load(old, new, 1, F.lit(NEW).cast("timestamp"))
    got = Counter((r["id"], r["_change_type"]) for r in feed.collect())
    assert got == Counter([(1, "delete"), (2, "delete"), (1, "insert")])


def _apply(old_rows, feed_rows):
    """Apply a feed to a snapshot the way a reader of the feed would."""
    table = Counter(old_rows)
    for r in feed_rows:
        image = (r["id"], r["name"], r["age"], r["batch_ts"])
        if r["_change_type"] in ("delete", "update_preimage"):
            table[image] -= 1
        else:
            table[image] += 1
    return +table


rows_strategy = st.lists(
    st.tuples(st.integers(0, 6), st.sampled_from(["A", "B", None]), st.sampled_from([1, 2, None])),
    max_size=8,
)


@settings(max_examples=6, deadline=None)
@given(old=rows_strategy, new=rows_strategy)
def test_feed_replays_to_the_new_snapshot(spark, old, new):
    # Keyed tables: a key stored twice is paired twice by design, so keys are unique here.
    old = list({k: (k, n, a) for k, n, a in old}.values())
    new = list({k: (k, n, a) for k, n, a in new}.values())
    old_df = frame(spark, [(*r, OLD) for r in old])
    new_df = frame(spark, [(*r, NEW) for r in new])
    ts = F.lit(NEW).cast("timestamp")
    for kind in ("full", "partial"):
        table = loads.full_load(old_df, new_df) if kind == "full" else loads.upsert(old_df, new_df)
        feed = (
            loads.changes_from_full_load(old_df, table, 1, ts)
            if kind == "full"
            else loads.changes_from_upsert(old_df, new_df, 1, ts)
        )
        want = Counter(tuple(r) for r in table.collect())
        assert _apply([tuple(r) for r in old_df.collect()], feed.collect()) == want


def test_table_difference_counts_copies(spark):
    from tidemark.operators.reports import table_difference

    a = frame(spark, [(1, "A", 1, OLD), (1, "A", 1, OLD), (2, None, None, OLD), (3, "C", 3, OLD)])
    b = frame(spark, [(1, "A", 1, OLD), (2, None, None, OLD), (4, "D", 4, OLD)])
    got = Counter(tuple(r) for r in table_difference(a, b, "left", "right").collect())
    assert got == Counter([("left", 1, "A", 1, OLD), ("left", 3, "C", 3, OLD), ("right", 4, "D", 4, OLD)])
    assert table_difference(a, a, "left", "right").count() == 0
