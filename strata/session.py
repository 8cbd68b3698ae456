"""Session settings and the shared working folder.

Jobs that write (bronze partitions, silver snapshots, dimension snapshots,
stream checkpoints) put their output under one shared root.  The root is the
folder the cluster names in ``spark.checkpoint.dir``; every run takes a fresh,
uniquely named sub-folder of it, so concurrent runs never collide and nothing
written by an earlier run is overwritten.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings every job relies on.  ANSI mode stays on (the Spark 4 default):
# every lenient parse goes through try_* functions instead.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.compression.codec": "snappy",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(app_name: str = "strata", master: str | None = None, shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings; ``master`` only for local runs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session-level settings the jobs rely on to an existing session."""
    for key in ("spark.sql.session.timeZone", "spark.sql.adaptive.enabled"):
        spark.conf.set(key, RECOMMENDED_CONF[key])
    return spark


_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output and checkpoints.

    Read from ``spark.checkpoint.dir``.  Only a local-mode session without the
    setting gets a fresh folder of its own (as in tests); a cluster session
    without it is an error, because a machine-local folder is not visible to
    the executors.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        root = _LOCAL_ROOTS.get(sc.applicationId)
    if not root:
        if not (sc.master or "").startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="strata-")
        _LOCAL_ROOTS[sc.applicationId] = root
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, uniquely named folder under the shared root for one run of ``name``."""
    return os.path.join(shared_root(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")
