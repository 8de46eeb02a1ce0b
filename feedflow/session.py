"""Session settings and the shared working folder for jobs that write."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: adaptive execution re-plans joins and partition counts
# from measured stage sizes, and the session time zone keeps dates stable. Listing a
# date-partitioned store starts one task per folder by default (up to 10,000); a
# moderate cap lists thousands of dates in a few tasks.
RECOMMENDED_CONF = {
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def local_session(app: str = "feedflow", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for development and tests (the web UI stays off)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Jobs that write (landing, export, the store, streaming checkpoints) put their
    files under it, so they survive the loss of an executor. Only a local session
    without the setting gets a fresh temporary folder of its own; a cluster session
    must name a shared folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base.rstrip("/")
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    if sc is not None:
        base = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
        if base:
            return base.rstrip("/")
        if sc.master.startswith("local"):
            base = tempfile.mkdtemp(prefix="feedflow-")
            sc.setCheckpointDir(base)
            return base
    raise ValueError("spark.checkpoint.dir is not set; name a shared folder for job output")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
