"""Where persistent tables, checkpoints and streaming state live.

Everything a job writes goes under one shared folder that every executor can
reach.  By default that is the cluster's ``spark.checkpoint.dir``; a job can
also be given an explicit ``warehouse`` path.  A machine-local temporary
folder is used only when the session runs in local mode and no shared folder
is configured, which is the situation of unit tests.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

from costlens import __version__

# Default tables live under the library version, so a new release never
# resumes from state that an older release wrote.
LAYOUT_VERSION = f"v{__version__}"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (set for local sessions if unset)."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        _ensure_checkpoint_dir(spark, configured)
        return configured.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder reachable by all executors"
        )
    local = tempfile.mkdtemp(prefix="costlens-")
    spark.conf.set("spark.checkpoint.dir", local)
    _ensure_checkpoint_dir(spark, local)
    return local


def _ensure_checkpoint_dir(spark: SparkSession, path: str) -> None:
    """Make ``DataFrame.checkpoint()`` write under the shared folder."""
    try:
        sc = spark.sparkContext
    except Exception:
        return
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(path, "rdd-checkpoints"))


def default_warehouse(spark: SparkSession, source_dir: str) -> str:
    """A warehouse folder per source folder, so reruns on the same exports are idempotent."""
    source = source_dir if "://" in source_dir else os.path.abspath(source_dir)
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return os.path.join(shared_root(spark), "costlens-warehouse", LAYOUT_VERSION, tag)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the cluster's file system (Hadoop FileSystem, any scheme)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether a path is a single file, on any file system that Spark reads."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def sub_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none if it does not exist."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory()] if fs.exists(root) else []


def latest_version(spark: SparkSession, table: str, prefix: str = "batch_id=", before: int | None = None) -> str | None:
    """The highest-numbered complete version folder (with ``_SUCCESS``) under ``table``, below ``before`` if given."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(table)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    best = None
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix) and name[len(prefix):].isdigit():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                number = int(name[len(prefix):])
                if (before is None or number < before) and (best is None or number > best[0]):
                    best = (number, status.getPath().toString())
    return None if best is None else best[1]
