"""Spark session construction and shared storage locations.

Every job writes below one *lake root*.  On a cluster that root must live on
shared storage, so it is derived from ``spark.checkpoint.dir``, the folder the
cluster already names for lineage-cutting checkpoints.  A caller may also pass
an explicit lake path to any job.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "granary", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with UTC time, adaptive execution and zstd Parquet."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            # getCheckpointDir adds a per-application subfolder; use its parent.
            root = current.rstrip("/").rsplit("/", 1)[0]
    if not root and sc.master.startswith("local"):
        # A local session has one machine's disk as its only storage.
        root = tempfile.mkdtemp(prefix="granary-")
        sc.setCheckpointDir(root + "/checkpoints")
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ...) so jobs can stage tables and checkpoints there")
    return root.rstrip("/")


def new_lake(spark: SparkSession, label: str = "lake") -> str:
    """A fresh lake root below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/granary/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Give ``checkpoint()`` a folder: the configured one, if any."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(spark) + "/granary-checkpoints")


def run_concurrently(tasks: list[Callable[[], object]], max_workers: int = 8) -> list[object]:
    """Submit independent Spark actions from several threads so their jobs
    share the cluster instead of queueing one after another; the first
    failure is raised after all tasks finish."""
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
    return [f.result() for f in futures]
