"""Multiset comparison of Spark results with DuckDB reference SQL."""

import datetime as dt
import json
from collections import Counter

import duckdb

TABLES = ("landing", "bronze_current", "change_feed", "quarantine_log", "job_runs", "customer", "events")


def _norm(v, col=""):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 9)
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if col == "row_payload" and isinstance(v, str):
        return json.dumps(json.loads(v), sort_keys=True)
    return v


def rows_of(records, columns):
    return Counter(tuple(_norm(r[i], c) for i, c in enumerate(columns)) for r in records)


def duck(tables_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def assert_same(df, tables_dir, sql):
    cols, expected = duck(tables_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    got = rows_of(df.collect(), df.columns)
    want = rows_of(expected, cols)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
