"""The folders one site keeps: current-table snapshots, change feed, published batches,
quarantine, history and operation log.

Layout under the site root (all Parquet):

* ``current/v<commit>_<batch id>/``: one folder per load, moved into place whole.
  It holds the ``table``, the ``batches`` applied so far, the commits that are new
  in the ``feed`` and, after a load of several batches, the ``versions`` from which
  the table after each of them can be read.  The newest folder is the current
  state; older ones serve time travel only and can be removed at any time.
* ``feed/_commit_version=<n>/``: the change feed, one folder per commit.  Folders
  come here from the load that made them; a load that was stopped before this
  last step is finished by the next run (``finish_load``).
* ``clean/batch_id=<id>/`` and ``quarantine/batch_id=<id>/``: the published
  batch, all a second site needs.  Rewrites replace only that batch's folder; the
  clean rows of a batch that is refused later move to ``withdrawn/``.
* ``quarantine_table/batch_id=<id>/``: the cumulative quarantine table, one
  folder per batch, so adding a batch twice replaces instead of doubling.
* ``history/g<n>/`` with its stream checkpoint under ``_checkpoints/g<n>/``:
  generation ``n`` of history and operation log; a full refresh starts the next.

This is an output convention, not a transaction log: it assumes one writer per
site and atomic folder rename.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.types import StructType

from tidemark.operators.loads import FEED_DDL
from tidemark.operators.quarantine import QUARANTINE_COLUMNS, QUARANTINE_DDL
from tidemark.operators.replay import Replay
from tidemark.sources import fs

CURRENT_DDL = "id bigint, name string, age bigint, batch_ts timestamp"
APPLIED_DDL = "batch_id string, load_type string, status string, commit_version bigint"
INITIAL = "initial"
FEED_META = ("_change_type", "_commit_version", "_commit_timestamp")


def _packed(df: DataFrame) -> DataFrameWriter:
    """A writer for files that are kept, which compresses them well."""
    return df.write.option("compression", "zstd")


def _snapshot_name(commit: int, batch_id: str) -> str:
    return f"v{commit:010d}_{batch_id}"


def _version_of(folder: str) -> int:
    return int(folder.removeprefix("_commit_version="))


def _parse_snapshot(name: str) -> tuple[int, str] | None:
    if not name.startswith("v") or "_" not in name:
        return None
    num, _, batch = name[1:].partition("_")
    return (int(num), batch) if num.isdigit() else None


class Site:
    """One site's tables, kept as folders under ``root``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str = CURRENT_DDL,
        keys: Sequence[str] = ("id",),
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.keys = list(keys)

    # -- paths -----------------------------------------------------------
    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    @property
    def feed_root(self) -> str:
        return self.path("feed")

    # -- current table -----------------------------------------------------
    def snapshots(self) -> list[tuple[int, str]]:
        """Snapshots as ``(commit, batch id)``, oldest first."""
        return sorted(filter(None, map(_parse_snapshot, fs.list_dirs(self.spark, self.path("current")))))

    def _snapshot_path(self, commit: int, batch_id: str, part: str) -> str:
        return self.path("current", _snapshot_name(commit, batch_id), part)

    def last_commit(self) -> int:
        snaps = self.snapshots()
        return snaps[-1][0] if snaps else -1

    def current(self) -> DataFrame:
        snaps = self.snapshots()
        if not snaps:
            raise FileNotFoundError(f"site {self.root} has no current table")
        return self.snapshot(*snaps[-1])

    def snapshot(self, commit: int, batch_id: str) -> DataFrame:
        """One snapshot, with the columns it was written with (a full load may change them)."""
        return self.spark.read.parquet(self._snapshot_path(commit, batch_id, "table"))

    def table_after(self, commit: int) -> DataFrame:
        """The current table as commit ``commit`` left it."""
        before = 0
        for last, batch_id in self.snapshots():
            if last == commit:
                return self.snapshot(last, batch_id)
            versions = self._snapshot_path(last, batch_id, "versions")
            if before < commit < last and fs.exists(self.spark, versions):
                rows = self.spark.read.parquet(versions)
                return Replay(None, rows, self._columns_after(commit, last, batch_id)).state_after(commit)
            before = last
        raise LookupError(f"no stored table for commit {commit}")

    def rows_after(self, commit: int) -> list[tuple[int, int]]:
        """Rows of the current table after ``commit``, the last before the newest load, and after each commit of that load."""
        last, batch_id = self.snapshots()[-1]
        versions = self._snapshot_path(last, batch_id, "versions")
        if last == commit or not fs.exists(self.spark, versions):
            return [(v, self.snapshot(v, b).count()) for v, b in self.snapshots() if v >= commit]
        rows = self.spark.read.parquet(versions)
        came = {r[0]: r[1] for r in rows.groupBy("ord").count().collect()}
        went = {r[0]: r[1] for r in rows.filter("end_ord is not null").groupBy("end_ord").count().collect()}
        change = [(v, came.get(v, 0) - went.get(v, 0)) for v in range(commit, last + 1)]
        return [(v, sum(n for _, n in change[: i + 1])) for i, (v, _) in enumerate(change)]

    def _columns_after(self, commit: int, last: int, batch_id: str) -> list[str]:
        """The table's columns after a commit of the load that ended with ``last``."""
        changed = self._snapshot_path(last, batch_id, "columns")
        if fs.exists(self.spark, changed):
            return self.spark.read.parquet(changed).filter(F.col("commit") == commit).first()["columns"]
        return self.snapshot(last, batch_id).columns

    def table_columns(self) -> DataFrame:
        """The current table's columns after each commit (``commit``, ``columns``), as far as loads are kept."""
        after: dict[int, list[str]] = {}
        for last, batch_id in self.snapshots():
            changed = self._snapshot_path(last, batch_id, "columns")
            if fs.exists(self.spark, changed):
                after |= {r["commit"]: r["columns"] for r in self.spark.read.parquet(changed).collect()}
            else:
                after[last] = self.snapshot(last, batch_id).columns
        return self.spark.createDataFrame(sorted(after.items()), "commit bigint, columns array<string>")

    def has_current(self) -> bool:
        return bool(self.snapshots())

    def bootstrap(self, table: DataFrame) -> None:
        """Start the site from an existing current table.

        Its snapshot takes the number of the newest feed commit already in place
        (0 with no feed), so the next load commits after it.
        """
        if self.has_current():
            return
        versions = self.feed_versions()
        none = self.spark.createDataFrame([], APPLIED_DDL)
        self._store_load(table, None, none, versions[-1] if versions else 0, INITIAL, None)

    def commit_table(self, table: DataFrame, feed: DataFrame, batches: DataFrame, commit: int, batch_id: str) -> None:
        """Make ``table`` the current table and add ``feed``, its one commit, to the change feed."""
        self._store_load(table, feed, batches, commit, batch_id, None)
        self.finish_load()

    def commit_replay(self, replayed: Replay, batches: DataFrame, commit: int, batch_id: str) -> None:
        """Store a replay of several batches: the final table and one feed commit per batch.

        The replayed rows are written once; table and feed are derived from them.
        """
        self._store_load(None, None, batches, commit, batch_id, replayed)
        self.finish_load()

    def _store_load(
        self,
        table: DataFrame | None,
        feed: DataFrame | None,
        batches: DataFrame,
        commit: int,
        batch_id: str,
        replayed: Replay | None,
    ) -> None:
        """Write all parts of a load to a staging folder, then move it into place in one step."""
        staging = self.path("_staging", uuid.uuid4().hex)
        if replayed is not None:
            _packed(replayed.rows).parquet(f"{staging}/versions")
            rows = self.spark.read.parquet(f"{staging}/versions")
            stored = Replay(replayed.plan, rows, replayed.columns, replayed.table_columns)
            table, feed = stored.final(), stored.feed()
            if stored.table_columns:
                after = self.spark.createDataFrame(list(stored.table_columns.items()), "commit bigint, columns array<string>")
                after.coalesce(1).write.parquet(f"{staging}/columns")
                for columns, commits in stored.feed_columns():
                    own = feed.filter(F.col("_commit_version").isin(commits)).select(*columns, *FEED_META)
                    _packed(own).mode("append").partitionBy("_commit_version").parquet(f"{staging}/feed")
                feed = None
        _packed(table).parquet(f"{staging}/table")
        if feed is not None and replayed is None:
            # One commit needs no clustering.
            _packed(feed.drop("_commit_version")).parquet(f"{staging}/feed/_commit_version={commit}")
        elif feed is not None:
            # Each task writes a part of the keys into every commit: the replayed rows needn't be shuffled again.
            _packed(feed).partitionBy("_commit_version").parquet(f"{staging}/feed")
        new = [tuple(r) for r in batches.select("batch_id", "load_type", "status", "commit_version").collect()]
        earlier = self.applied().filter(~F.col("batch_id").isin([r[0] for r in new]))
        earlier.unionByName(self.spark.createDataFrame(new, APPLIED_DDL)).coalesce(1).write.parquet(f"{staging}/batches")
        fs.move(self.spark, staging, self.path("current", _snapshot_name(commit, batch_id)))

    def finish_load(self) -> None:
        """Move the newest load's commits to the feed, if a stop has left any behind."""
        for last in self.snapshots()[-1:]:
            new = self._snapshot_path(*last, "feed")
            for name in sorted(fs.list_dirs(self.spark, new), key=_version_of):
                fs.move(self.spark, f"{new}/{name}", f"{self.feed_root}/{name}")

    # -- change feed -------------------------------------------------------
    def feed_versions(self) -> list[int]:
        return sorted(_version_of(name) for name in fs.list_dirs(self.spark, self.feed_root))

    def feed_schema(self) -> StructType:
        """The feed's columns: the union of every commit's columns, ``_commit_version`` bigint.

        After a full load that changes the table's columns, old commits read the new
        columns as null and new commits the dropped ones as null.
        """
        if not self.feed_versions():
            return StructType.fromDDL(FEED_DDL)
        merged = self.spark.read.option("mergeSchema", "true").parquet(self.feed_root).schema
        data = [f for f in merged.fields if f.name not in FEED_META]
        meta = StructType.fromDDL(FEED_DDL)
        return StructType(data + [meta[name] for name in FEED_META])

    def feed(self, schema: StructType | None = None) -> DataFrame:
        """The whole change feed, read with its declared schema."""
        schema = schema or self.feed_schema()
        if not self.feed_versions():
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.feed_root).select(*schema.fieldNames())

    def write_feed(self, feed: DataFrame) -> list[int]:
        """Add commits to the feed, one folder per ``_commit_version``.

        The commits are written in one job to a staging folder, then each commit
        folder is moved into place.  A commit already in place is kept as it is:
        a retried write must not give a stream new files to count twice.
        """
        staging = self.path("_staging", uuid.uuid4().hex)
        self._write_commits(feed, staging)
        existing = set(self.feed_versions())
        moved = []
        for name in sorted(fs.list_dirs(self.spark, staging), key=_version_of):
            if _version_of(name) not in existing:
                fs.move(self.spark, f"{staging}/{name}", f"{self.feed_root}/{name}")
                moved.append(_version_of(name))
        fs.remove_own(self.spark, staging)
        return moved

    def _write_commits(self, feed: DataFrame, path: str) -> None:
        # Range-partition by commit and key: each task then writes into one or two
        # commit folders, instead of every task writing a file into every commit.
        clustered = feed.repartitionByRange("_commit_version", *[k for k in self.keys if k in feed.columns])
        _packed(clustered).mode("append").partitionBy("_commit_version").parquet(path)

    # -- applied batches ---------------------------------------------------
    def applied(self) -> DataFrame:
        """One row per batch that the current table has taken in or refused."""
        snaps = self.snapshots()
        if not snaps:
            return self.spark.createDataFrame([], APPLIED_DDL)
        return self.spark.read.schema(APPLIED_DDL).parquet(self._snapshot_path(*snaps[-1], "batches"))

    # -- published batches ---------------------------------------------------
    def _write_partitions(self, df: DataFrame, root: str) -> None:
        """Replace exactly the ``batch_id`` folders present in ``df``."""
        (
            _packed(df).mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(root)
        )

    def _batch_folder(self, area: str, batch_id: str) -> str:
        return self.path(area, f"batch_id={batch_id}")

    def publish_clean(self, rows: DataFrame) -> None:
        """Write valid rows to ``clean/batch_id=<id>``, replacing earlier attempts."""
        self._write_partitions(rows, self.path("clean"))

    def publish_clean_batch(self, rows: DataFrame, batch_id: str) -> None:
        """Publish one batch with the columns that it has; one without rows gets a folder too."""
        _packed(rows).mode("overwrite").parquet(self._batch_folder("clean", batch_id))

    def withdraw_clean(self, batches: DataFrame) -> None:
        """Take back the clean rows published earlier for ``batches``, which are refused now."""
        for batch_id in self._among(batches, "clean"):
            self.withdraw_clean_batch(batch_id)

    def replace_quarantine(self, batch_id: str, records: DataFrame | None) -> None:
        """Publish one batch's records and add them to the cumulative table, in place of earlier ones; None: no record."""
        areas = ("quarantine", "quarantine_table")
        if records is None:
            for area in areas:
                if fs.exists(self.spark, self._batch_folder(area, batch_id)):
                    self._blank(area, batch_id)
            return
        records.select(*QUARANTINE_COLUMNS).write.mode("overwrite").parquet(self._batch_folder(areas[0], batch_id))
        self.read_quarantine(batch_id).write.mode("overwrite").parquet(self._batch_folder(areas[1], batch_id))

    def withdraw_clean_batch(self, batch_id: str) -> None:
        """Take back the clean rows published earlier for a batch that is refused now."""
        if self.has_clean(batch_id):
            aside = self.path("withdrawn", f"{batch_id}-{uuid.uuid4().hex[:12]}")
            fs.move(self.spark, self._batch_folder("clean", batch_id), aside)

    def _among(self, batches: DataFrame, area: str) -> list[str]:
        """The ids in ``batches`` that already have a folder in ``area``."""
        names = [n.split("=", 1)[1] for n in fs.list_dirs(self.spark, self.path(area)) if n.startswith("batch_id=")]
        if not names:
            return []
        there = self.spark.createDataFrame([(n,) for n in names], "batch_id string")
        return [r[0] for r in batches.join(F.broadcast(there), "batch_id").select("batch_id").distinct().collect()]

    def clean_ids(self) -> list[str]:
        return sorted(
            n.split("=", 1)[1] for n in fs.list_dirs(self.spark, self.path("clean")) if n.startswith("batch_id=")
        )

    def has_clean(self, batch_id: str) -> bool:
        return fs.exists(self.spark, self._batch_folder("clean", batch_id))

    def read_clean(self, batch_id: str | None = None, own_schema: bool = False) -> DataFrame:
        """Published clean rows of one batch (newest if blank); missing is an error."""
        if not batch_id:
            ids = self.clean_ids()
            if not ids:
                raise FileNotFoundError(f"no published clean batch under {self.path('clean')}")
            batch_id = ids[-1]
        if not self.has_clean(batch_id):
            raise FileNotFoundError(f"no published clean batch {batch_id!r}")
        folder = self._batch_folder("clean", batch_id)
        if own_schema:
            return self.spark.read.parquet(folder)
        return self.spark.read.schema(self.schema).parquet(folder)

    def read_all_clean(self, columns: StructType | None = None) -> DataFrame:
        """Every published clean batch with its ``batch_id``, in the given columns.

        Filter by literal ids to read only those batches' folders.
        """
        schema = StructType(list((columns or StructType.fromDDL(self.schema)).fields)).add("batch_id", "string")
        return self.spark.read.schema(schema).parquet(self.path("clean"))

    def publish_quarantine(self, records: DataFrame) -> None:
        """Write records to ``quarantine/batch_id=<id>``; a batch without records gets no folder."""
        self._write_partitions(records, self.path("quarantine"))

    def blank_quarantine(self, batches: DataFrame) -> None:
        """Before ``batches`` (``batch_id``) are published again, empty the folders they already have.

        A corrected batch without bad rows then leaves no records of its earlier attempt.
        """
        for area in ("quarantine", "quarantine_table"):
            for batch_id in self._among(batches, area):
                self._blank(area, batch_id)

    def _blank(self, area: str, batch_id: str) -> None:
        none = self.spark.createDataFrame([], QUARANTINE_DDL)
        none.write.mode("overwrite").parquet(self._batch_folder(area, batch_id))

    def read_quarantine(self, batch_id: str) -> DataFrame:
        """A batch's published quarantine records; none when its folder does not exist."""
        folder = self._batch_folder("quarantine", batch_id)
        if not fs.exists(self.spark, folder):
            return self.spark.createDataFrame([], QUARANTINE_DDL)
        return self.spark.read.schema(QUARANTINE_DDL).parquet(folder)

    def read_all_quarantine(self) -> DataFrame:
        if not fs.exists(self.spark, self.path("quarantine")):
            return self.spark.createDataFrame([], f"{QUARANTINE_DDL}, batch_id string")
        return self.spark.read.schema(f"{QUARANTINE_DDL}, batch_id string").parquet(self.path("quarantine"))

    def append_quarantine(self, records: DataFrame) -> None:
        """Add records to the cumulative table, once per ``batch_id`` (a rerun replaces)."""
        self._write_partitions(records.select(*QUARANTINE_COLUMNS, "batch_id"), self.path("quarantine_table"))

    def write_rule_report(self, report: DataFrame) -> None:
        """Keep what each rule found in a batch, under ``rule_report/batch_id=<id>``."""
        self._write_partitions(report, self.path("rule_report"))

    def quarantine_table(self) -> DataFrame:
        return self._stored_quarantine().select(*QUARANTINE_COLUMNS)

    def _stored_quarantine(self) -> DataFrame:
        schema = f"{QUARANTINE_DDL}, batch_id string"
        if not fs.exists(self.spark, self.path("quarantine_table")):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path("quarantine_table"))

    def trim_quarantine(self, oldest: datetime) -> None:
        """Remove records from before ``oldest`` from the cumulative table.

        Only batches with such records are rewritten.
        """
        stored = self._stored_quarantine()
        stays = F.coalesce(F.col("quarantine_timestamp") >= F.lit(oldest), F.lit(False))
        counts = stored.groupBy("batch_id").agg(F.count_if(stays).alias("kept"), F.count("*").alias("n"))
        changed = counts.filter("kept < n").select("batch_id", "kept").collect()
        partly = [r["batch_id"] for r in changed if r["kept"]]
        if partly:
            staging = self.path("_staging", uuid.uuid4().hex)
            stored.filter(F.col("batch_id").isin(partly) & stays).write.parquet(staging)
            self._write_partitions(self.spark.read.schema(stored.schema).parquet(staging), self.path("quarantine_table"))
            fs.remove_own(self.spark, staging)
        for row in changed:
            if not row["kept"]:
                self._blank("quarantine_table", row["batch_id"])

    # -- history generations -------------------------------------------------
    def history_generation(self) -> int:
        gens = [int(n[1:]) for n in fs.list_dirs(self.spark, self.path("history")) if n[1:].isdigit()]
        return max(gens) if gens else 0

    def history_paths(self, generation: int | None = None) -> dict[str, str]:
        g = self.history_generation() if generation is None else generation
        return {"history": self.path("history", f"g{g}"), "checkpoint": self.path("_checkpoints", f"g{g}", "history")}
