"""Session settings and run folders.

Jobs read the cluster's shared folder from ``spark.checkpoint.dir`` and keep
all tables they write under a fresh sub-folder of it, so concurrent or
repeated runs never share state by accident and every executor can reach the
files. Nothing is ever written to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on.

    Timestamps are zone-less UTC wall-clock times, so the session zone is UTC.
    Adaptive execution re-plans joins and partition counts from runtime sizes:
    it turns a join into a broadcast only when the measured side is small,
    and splits skewed shuffle partitions.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job tables."""
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_CONF} is not set; point it at a folder every executor can reach"
        )
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/aviolake-runs/{job}-{uuid.uuid4().hex[:12]}"


def existing_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The paths that match ``pattern`` (Hadoop glob syntax), in order of their names."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(str(f.getPath()) for f in found or [])


def new_namespace_prefix(base: str = "flights") -> str:
    """A catalog namespace prefix unique to one run."""
    return f"{base}_{uuid.uuid4().hex[:8]}"
