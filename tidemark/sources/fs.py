"""Folder operations through Hadoop's FileSystem, so they work on any cluster store.

Only listing, existence checks, renames and removal of folders the caller made
in the same run; data itself is always read and written by Spark.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _path(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    p, fs = _path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    p, fs = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def mkdirs(spark: SparkSession, path: str) -> None:
    p, fs = _path(spark, path)
    fs.mkdirs(p)


def move(spark: SparkSession, src: str, dst: str) -> None:
    """Move a folder to a place not yet taken; atomic on HDFS-like stores."""
    ps, fs = _path(spark, src)
    pd, _ = _path(spark, dst)
    # A rename onto an existing folder would put the source inside it.
    if fs.exists(pd):
        raise FileExistsError(f"{dst} is already there")
    fs.mkdirs(pd.getParent())
    if not fs.rename(ps, pd):
        raise RuntimeError(f"could not move {src} to {dst}")


def write_text_once(spark: SparkSession, path: str, text: str, modified_ms: int) -> None:
    """Write a small text file, unless it is there, with a modification time of its own."""
    p, fs = _path(spark, path)
    if fs.exists(p):
        return
    # Readers skip names that start with an underscore, so they never see a half-written file.
    part = spark._jvm.org.apache.hadoop.fs.Path(p.getParent(), f"_{uuid.uuid4().hex}")
    out = fs.create(part)
    out.write(bytearray(text.encode()))
    out.close()
    fs.setTimes(part, modified_ms, -1)
    if not fs.rename(part, p):
        raise RuntimeError(f"could not write {path}")


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a staging folder this run created (never a caller's path)."""
    p, fs = _path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def scratch_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Where it is unset, a session in one process gets a temporary folder of its own;
    on a cluster the setting is required, as executors don't share local folders.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="tidemark-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run of a job."""
    return f"{scratch_root(spark)}/tidemark/{name}-{uuid.uuid4().hex[:12]}"
