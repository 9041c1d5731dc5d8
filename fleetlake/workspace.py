"""Shared scratch space for jobs that write intermediate tables.

Jobs that need a written table (a merge staging area, a quarantine folder, a
lookup document) place it under the cluster's shared checkpoint folder, read
from the session (``spark.checkpoint.dir`` or the SparkContext's checkpoint
directory). Only a local session without either, as in tests, gets a fresh
local folder; on a cluster executors could not see each other's files there, so
that is an error.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, creating a local one only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.split("[")[0] == "local":
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="fleetlake-checkpoint-")
    sc.setCheckpointDir(local)
    return local


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared checkpoint folder for one job run."""
    return f"{checkpoint_root(spark)}/fleetlake/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """A new folder for the intermediate tables of one run, removed when the run is over."""
    folder = scratch_path(spark, name)
    try:
        yield folder
    finally:
        remove_folder(spark, folder)


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Removes a folder that ``scratch_path`` named in this run."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
