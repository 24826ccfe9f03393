"""Session settings and the shared work folder.

The job keeps intermediate tables (checkpoints, staged partitions, streaming
state) in the folder that the cluster names in ``spark.checkpoint.dir``. A
local session without that setting gets a fresh temporary folder, so tests and
single-machine runs work unchanged.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the job relies on: UTC wall-clock dates, adaptive execution with
# skew handling, and partial aggregation everywhere (the Spark defaults).
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
    # The store has a folder per city. By default each folder is listed by a task of its own,
    # and a read of many cities waits for the driver to start them all.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "100",
}


def build_session(master: str | None = None, app_name: str = "stratus", **extra: str) -> SparkSession:
    """Create (or reuse) a session with the job's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_CONF, "spark.ui.enabled": "false", **extra}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_conf(spark)
    ensure_checkpoint_dir(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the operators assume and ship the package to executors."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    ship_package(spark)


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Keep all cores busy with small shuffles too, for writes that cost by the file and not by the byte.

    By default, adaptive execution puts up to a megabyte into one task, which
    may be thousands of files of a few rows each.
    """
    key = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    before = spark.conf.get(key)
    spark.conf.set(key, "1b")
    try:
        yield
    finally:
        spark.conf.set(key, before)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``stratus`` importable in Python workers (pandas UDFs, fetch tasks).

    The package is zipped once per application into a fresh temporary folder
    and added with ``addPyFile``, which distributes it to every executor.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    out = os.path.join(tempfile.mkdtemp(prefix="stratus-pkg-"), "stratus.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(out)
    _SHIPPED.add(app)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a local one only if none is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="stratus-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_root(spark: SparkSession) -> str:
    """Folder for tables this job writes, inside the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark)
    return base.rstrip("/") + "/stratus-work"


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never-used folder path for one run of ``label``."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def write_once(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a table in the shared work folder and read it back, for results that are used more than once."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
