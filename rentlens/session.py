"""Where jobs keep the tables they write.

Jobs write under the folder the cluster names in ``spark.checkpoint.dir``
(a shared file system on a cluster), in a fresh sub-folder per run, so two
runs never overwrite each other and a retried task rewrites only its own
files.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "rentlens jobs write their tables under spark.checkpoint.dir; "
            "set it to a folder every executor can reach"
        )
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``."""
    stamp = time.strftime("%Y%m%d-%H%M%S", time.gmtime())
    return os.path.join(work_root(spark), "rentlens", job, f"{stamp}-{uuid.uuid4().hex[:8]}")


def file_status(spark: SparkSession, path: str):
    """The file system's entry for ``path``, or None when there is none."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return system.getFileStatus(where) if system.exists(where) else None


def new_version(folder: str) -> str:
    """A new sub-folder that sorts after all earlier ones. A table that each run
    replaces is written there, so that readers of the last version are not disturbed."""
    return os.path.join(folder, f"version={time.time_ns():020d}-{uuid.uuid4().hex[:8]}")


def complete_folders(spark: SparkSession, pattern: str) -> list[str]:
    """The folders that match ``pattern`` and were written to the end, sorted by path."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(pattern, "_SUCCESS"))
    system = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(entry.getPath().getParent().toString() for entry in system.globStatus(where))


def latest_version(spark: SparkSession, folder: str) -> str:
    """The newest complete version in ``folder``."""
    found = complete_folders(spark, os.path.join(folder, "version=*"))
    if not found:
        raise FileNotFoundError(f"{folder} holds no complete version")
    return found[-1]
