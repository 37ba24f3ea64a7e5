"""Row rules, validation split, payloads and the gate on small hand-built batches."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidemark.functions.rules import rule_by_name
from tidemark.functions.rules import NAME_PATTERN
from tidemark.operators import profile, quarantine, validate

DDL = "batch_id string, load_type string, id bigint, name string, age bigint, batch_ts timestamp, landed_at timestamp"
TS = dt.datetime(2024, 1, 1, 6, 0, 0)


def batch(spark, rows, batch_id="20240101060000", load_type="partial"):
    return spark.createDataFrame([(batch_id, load_type, *r, TS, TS) for r in rows], DDL)


def errors_of(spark, rows):
    df = validate.annotate_errors(batch(spark, rows))
    return [[e["name"] for e in r["_errors"]] for r in df.orderBy(F.monotonically_increasing_id()).collect()]


def test_name_rule_edges(spark):
    rows = [
        (1, "", 30),  # empty text fails the pattern, not the null rule
        (2, "José", 30),  # any non-ASCII letter fails
        (3, "O'Neil", 30),
        (4, " ", 30),  # one blank is letters-and-blanks: valid
        (5, "ann\tlee\x0b", 30),  # tab and vertical tab are white space
        (6, "Bob ", 30),  # a trailing line separator is not white space
        (7, None, 30),  # null name: only the null rule fires
        (None, None, None),  # all-null row: three errors
    ]
    assert errors_of(spark, rows) == [
        ["name_format"],
        ["name_format"],
        ["name_format"],
        [],
        [],
        ["name_format"],
        ["name_not_null"],
        ["id_not_null", "name_not_null", "age_not_null"],
    ]


def test_error_messages(spark):
    df = validate.annotate_errors(batch(spark, [(1, "B0b", None)]))
    errs = df.first()["_errors"]
    assert errs[0]["message"] == "Column 'age' value is null"
    assert errs[1]["message"] == f"Value 'B0b' in column 'name' does not match pattern '{NAME_PATTERN}'"
    assert errs[1]["columns"] == ["name"]


def test_split_is_a_partition_of_the_batch(spark):
    rows = [(1, "Ann", 20), (1, "Ann", 20), (2, None, 20), (None, "x1", None), (3, "Cy", 40)]
    df = batch(spark, rows)
    valid, invalid = validate.split_valid_invalid(df)
    assert valid.count() == 3 and invalid.count() == 2
    together = valid.unionByName(invalid.drop("_errors")).collect()
    assert Counter(tuple(r) for r in together) == Counter(tuple(r) for r in df.collect())


def test_payload_leaves_out_nulls(spark):
    df = batch(spark, [(None, None, None), (7, 'Qu"ote', None)])
    got = sorted(r["row_payload"] for r in validate.row_payload(df).collect())
    assert got == ['{"id":7,"name":"Qu\\"ote"}', "{}"]


def test_all_null_row_gives_three_records(spark):
    recs = quarantine.batch_quarantine_records(
        batch(spark, [(None, None, None)] + [(i, "Ok", 1) for i in range(10)]),
        "20240101060000",
        "partial",
        quarantine.Lineage("ingest", "1", "2"),
    )
    rows = recs.collect()
    assert [r["rule_name"] for r in rows] == ["id_not_null", "name_not_null", "age_not_null"]
    assert {r["row_payload"] for r in rows} == {"{}"}
    assert {r["run_id"] for r in rows} == {"2"}
    assert rows[0]["quarantine_timestamp"] == dt.datetime(2024, 1, 1, 6, 0)


def test_unknown_lineage_is_not_available(spark):
    recs = quarantine.batch_quarantine_records(
        batch(spark, [(None, "A", 1)]), "20240101060000", None, quarantine.Lineage()
    ).first()
    assert (recs["pipeline_name"], recs["pipeline_id"], recs["run_id"], recs["load_type"]) == (
        "N/A",
        "N/A",
        "N/A",
        "unknown",
    )


@pytest.mark.parametrize("bad,total,rejected", [(1, 10, False), (2, 19, True), (0, 5, False)])
def test_gate_threshold_is_strict(spark, bad, total, rejected):
    rows = [(i, "x1" if i < bad else "Good", 30) for i in range(total)]
    g = profile.quarantine_gate(batch(spark, rows)).first()
    assert g["rejected"] is rejected
    assert g["quarantine_rate"] == pytest.approx(bad / total)


def test_percent_rounds_half_to_even(spark):
    rows = [(i, "Good", None if i == 0 else 1) for i in range(128)]
    stats = {r["rule_name"]: r for r in profile.rule_failure_stats(batch(spark, rows)).collect()}
    assert stats["age_not_null"]["unexpected_percent"] == 0.7812
    assert stats["id_not_null"]["unexpected_count"] == 0
    assert stats["id_not_null"]["unexpected_percent"] == 0.0


def test_rule_report_lists_are_bounded(spark):
    rows = [(i, f"n{i % 7}", 1) for i in range(50)]
    rep = {r["check"]: r for r in profile.rule_report(batch(spark, rows)).collect()}
    fmt = rep["name_format"]
    assert fmt["unexpected_count"] == 50
    assert len(fmt["unexpected_list"]) == 20
    assert fmt["partial_unexpected_list"] == fmt["unexpected_list"][:5]
    assert [c["count"] for c in fmt["partial_unexpected_counts"]] == [8, 7, 7, 7, 7]
    assert rep["id_not_null"]["unexpected_list"] == []
    assert "name" in fmt["unexpected_index_query"]


def test_non_batch_folders_are_ignored(spark):
    df = batch(spark, [(1, "A", 1)], batch_id="_tmp").union(batch(spark, [(2, "B", 2)], batch_id="manual_fix"))
    assert profile.batch_counts(df).count() == 0


def test_report_text_selects_exactly_the_failing_rows(spark):
    names = ["Ann", "Bo  Li", "J0e", "", "O'Neil", "x\\y", None, "Zoë"]
    spark.createDataFrame([(n,) for n in names], "name string").createOrReplaceTempView("people")
    text = rule_by_name("name_format").description
    got = {r[0] for r in spark.sql(f"SELECT name FROM people WHERE {text}").collect()}
    assert got == {"J0e", "", "O'Neil", "x\\y", "Zoë"}
