"""Landing zones: where batches arrive, one folder per batch under a root per load type.

Two layouts are supported behind one interface:

* ``FolderLandingZone``: the lander's own layout, ``<root>/<batch id>/`` with a
  root per load type.  Folders are listed through Hadoop's FileSystem; the batch
  id comes from the folder name and ``landed_at`` from the file's write time.
* ``TableLandingZone``: a landing table that already carries ``batch_id`` and
  ``load_type`` columns (for example one partitioned by both, where Spark prunes
  a batch read to its folder).

Both produce the same *landing frame*: ``batch_id, load_type``, the business
columns, ``batch_ts`` and ``landed_at``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.batch_ids import check_batch_id, is_batch_id, is_batch_text
from tidemark.sources import fs

LOAD_TYPES = ("full", "partial")
BATCH_DDL = "id bigint, name string, age bigint, batch_ts timestamp"


class NoBatchError(LookupError):
    """A landing root holds no batch folder, or not the one asked for."""


def _check_load_type(load_type: str) -> None:
    if load_type not in LOAD_TYPES:
        raise ValueError(f"load type must be one of {LOAD_TYPES}, got {load_type!r}")


class TableLandingZone:
    """A landing zone stored as one table with ``batch_id`` and ``load_type`` columns."""

    def __init__(self, landing: DataFrame):
        self.landing = landing

    def frame(self) -> DataFrame:
        return self.landing

    def latest_batch_id(self, load_type: str) -> str:
        """Greatest 14-digit folder name under the root; other names are never chosen."""
        _check_load_type(load_type)
        rows = self.landing.filter(F.col("load_type") == load_type)
        rows = rows.filter(is_batch_id("batch_id"))
        latest = rows.agg(F.max("batch_id")).first()[0]
        if latest is None:
            raise NoBatchError(f"no batch folder under the {load_type} root")
        return latest

    def batch_ids(self, load_type: str | None = None) -> DataFrame:
        rows = self.landing.filter(is_batch_id("batch_id"))
        if load_type is not None:
            rows = rows.filter(F.col("load_type") == load_type)
        return rows.select("batch_id", "load_type").distinct()

    def read_batch(self, load_type: str, batch_id: str) -> DataFrame:
        """Rows of one folder under one root; a missing folder is an error, not an empty frame."""
        _check_load_type(load_type)
        rows = self.landing.filter((F.col("load_type") == load_type) & (F.col("batch_id") == batch_id))
        if rows.isEmpty():
            raise NoBatchError(f"no batch {batch_id!r} under the {load_type} root")
        return rows


def store_by_batch(landing: DataFrame, path: str) -> TableLandingZone:
    """Store the real batches of a landing table in one folder each, so that taking in a batch reads no other."""
    rows = landing.filter(is_batch_id("batch_id"))
    rows.write.option("compression", "zstd").partitionBy("load_type", "batch_id").parquet(path)
    return TableLandingZone(landing.sparkSession.read.schema(landing.schema).parquet(path).select(*landing.columns))


class FolderLandingZone:
    """The lander's layout: ``<root>/<batch id>/*.parquet``, one root per load type."""

    def __init__(self, spark: SparkSession, roots: Mapping[str, str], schema: str = BATCH_DDL):
        for lt in roots:
            _check_load_type(lt)
        self.spark = spark
        self.roots = dict(roots)
        self.schema = schema

    def folders(self, load_type: str) -> list[str]:
        return fs.list_dirs(self.spark, self.roots[load_type])

    def latest_batch_id(self, load_type: str) -> str:
        _check_load_type(load_type)
        names = [n for n in self.folders(load_type) if is_batch_text(n)]
        if not names:
            raise NoBatchError(f"no batch folder under {self.roots[load_type]}")
        return max(names)

    def read_batch(self, load_type: str, batch_id: str) -> DataFrame:
        _check_load_type(load_type)
        path = f"{self.roots[load_type]}/{batch_id}"
        if not fs.exists(self.spark, path):
            raise NoBatchError(f"no batch {batch_id!r} under {self.roots[load_type]}")
        declared = self.spark.read.schema(self.schema).parquet(path)
        # A full load may bring other columns than the declared ones.
        own = load_type == "full" and declared.inputFiles()
        return self._landed(self.spark.read.parquet(path) if own else declared, load_type)

    def _read(self, path: str, load_type: str) -> DataFrame:
        return self._landed(self.spark.read.schema(self.schema).parquet(path), load_type)

    def _landed(self, df: DataFrame, load_type: str) -> DataFrame:
        folder = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2)
        return df.select(
            folder.alias("batch_id"),
            F.lit(load_type).alias("load_type"),
            *[F.col(c) for c in df.columns],
            F.col("_metadata.file_modification_time").alias("landed_at"),
        )

    def stream(self, load_type: str) -> DataFrame:
        """The folders of one root as a stream, oldest files first, as landing-frame rows.

        New batch folders are picked up as they are moved into place. A trigger takes
        every new file, so that no batch is divided between triggers. The batch id comes from the folder name and ``landed_at`` from the file's write time.
        """
        _check_load_type(load_type)
        df = self.spark.readStream.schema(self.schema).parquet(f"{self.roots[load_type]}/*")
        folder = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2)
        return df.select(
            folder.alias("batch_id"),
            F.lit(load_type).alias("load_type"),
            *[F.col(c) for c in df.columns],
            F.col("_metadata.file_modification_time").alias("landed_at"),
        )

    def frame(self) -> DataFrame:
        """Every folder of every root as one landing frame."""
        parts = [self._read(f"{root}/*", lt) for lt, root in self.roots.items() if self.folders(lt)]
        if not parts:
            raise NoBatchError("landing zone is empty")
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def land_batch(rows: DataFrame, root: str, batch_id: str, mode: str = "overwrite") -> DataFrame:
    """Stamp ``rows`` with the batch time and write them as folder ``<root>/<batch_id>``.

    The batch id must be 14 digits forming a valid UTC time.  Rewriting the same
    batch replaces the folder's earlier content.  Returns the folder read back.
    """
    when = check_batch_id(batch_id)
    parts = [F.lit(v) for v in (when.year, when.month, when.day, when.hour, when.minute, when.second)]
    stamped = rows.withColumn("batch_ts", F.make_timestamp(*parts, F.lit("UTC")))
    path = f"{root.rstrip('/')}/{batch_id}"
    stamped.write.mode(mode).parquet(path)
    return rows.sparkSession.read.schema(stamped.schema).parquet(path)
