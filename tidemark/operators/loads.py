"""Loads into the current table and the change feed each load produces.

The current table is last-applied-wins and keyed by business key.  A full load
replaces every row; an upsert replaces the rows of matched keys and adds the
new ones.  Null keys never match.  Both refuse a source that repeats a key,
since one target row would then have several candidate replacements.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEED_DDL = (
    "id bigint, name string, age bigint, batch_ts timestamp, _change_type string, "
    "_commit_version bigint, _commit_timestamp timestamp"
)


class DuplicateKeyError(ValueError):
    """The source of a load holds a key more than once."""


def has_duplicate_keys(source: DataFrame, keys: Sequence[str]) -> bool:
    """True when two source rows share a non-null key (stops at the first one found)."""
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    dup = (
        source.filter(present)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("c"))
        .filter(F.col("c") > 1)
    )
    return not dup.isEmpty()


def require_unique_keys(source: DataFrame, keys: Sequence[str]) -> None:
    if has_duplicate_keys(source, keys):
        raise DuplicateKeyError(f"source repeats a key on {list(keys)}; load refused")


def full_load(target: DataFrame | None, source: DataFrame, keys: Sequence[str] = ("id",), check: bool = True) -> DataFrame:
    """The new table is exactly the source; every old row goes, schema included."""
    if check:
        require_unique_keys(source, keys)
    return source


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str] = ("id",), check: bool = True) -> DataFrame:
    """Matched keys take the whole source row; new keys are added; other rows stay.

    Expressed as an anti join plus a union, so the batch side can be broadcast
    when small while a full outer join would shuffle both sides.  Columns follow
    the target's schema: missing source columns are an error, extra ones dropped.
    """
    if check:
        require_unique_keys(source, keys)
    missing = [c for c in target.columns if c not in source.columns]
    if missing:
        raise ValueError(f"upsert source lacks target columns {missing}")
    src = source.select(*target.columns)
    kept = target.join(src.select(*keys), list(keys), "left_anti")
    return kept.unionByName(src)


def _tag(df: DataFrame, change_type: str, version: Column, ts: Column) -> DataFrame:
    return df.select(
        "*",
        F.lit(change_type).alias("_change_type"),
        version.cast("bigint").alias("_commit_version"),
        ts.cast("timestamp").alias("_commit_timestamp"),
    )


def changes_from_full_load(old: DataFrame, new: DataFrame, version: int, commit_ts: Column) -> DataFrame:
    """A delete for every old row and an insert for every new row, surviving keys included.

    Columns are aligned by name; a column only one side has is null on the other,
    so a full load that changes the schema still yields one feed.
    """
    v = F.lit(version)
    return _tag(old, "delete", v, commit_ts).unionByName(
        _tag(new, "insert", v, commit_ts), allowMissingColumns=True
    )


def changes_from_upsert(
    old: DataFrame, source: DataFrame, version: int, commit_ts: Column, keys: Sequence[str] = ("id",)
) -> DataFrame:
    """Pre- and post-image for every old row whose key the source holds; insert for new keys.

    An id the old table holds twice gives two pairs; equal images still pair.
    """
    keys = list(keys)
    cols = old.columns
    src = source.select(*cols)
    payload = [c for c in cols if c not in keys]
    renamed = src.select(*keys, *[F.col(c).alias(f"__new_{c}") for c in payload])
    pairs = old.join(renamed, keys, "inner")
    pre = F.struct(*[F.col(c).alias(c) for c in cols], F.lit("update_preimage").alias("_change_type"))
    post = F.struct(
        *[(F.col(c) if c in keys else F.col(f"__new_{c}")).alias(c) for c in cols],
        F.lit("update_postimage").alias("_change_type"),
    )
    images = pairs.select(F.inline(F.array(pre, post)))
    matched = pairs.select(*keys).distinct()
    inserts = src.join(matched, keys, "left_anti").withColumn("_change_type", F.lit("insert"))
    return images.unionByName(inserts).select(
        "*",
        F.lit(version).cast("bigint").alias("_commit_version"),
        commit_ts.cast("timestamp").alias("_commit_timestamp"),
    )
