"""Session settings and shared storage locations."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC calendar logic, adaptive execution with
# skew handling, Arrow transfer for the few pandas steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "txnrisk",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Calendar fields, dates and minute windows are defined in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Models, manifests, snapshots and stream checkpoints live below it, so any
    executor can read them and a lost executor loses nothing.
    """
    return ensure_checkpoint_dir(spark)


def storage_path(spark: SparkSession, *parts: str) -> str:
    """A path below the checkpoint root."""
    return "/".join([checkpoint_root(spark), *parts])


def fresh_storage_path(spark: SparkSession, prefix: str) -> str:
    """A new, unused folder below the checkpoint root for one run."""
    return storage_path(spark, f"{prefix}-{uuid.uuid4().hex[:12]}")


def local_path(path: str) -> str:
    """Strip a file: scheme so pandas and os can use a local path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists, on any Hadoop-supported filesystem."""
    if is_local_path(path):
        return os.path.exists(local_path(path))
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


_LOCAL_ROOTS: dict[str, str] = {}


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored artefacts, made ready for use.

    On a cluster it must be configured as ``spark.checkpoint.dir`` (a shared
    filesystem). Only when it is not configured and the session runs in local
    mode, as in tests and single-machine runs, a fresh folder under the system
    temporary directory is used for this application.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or _LOCAL_ROOTS.get(sc.applicationId)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        import tempfile
        root = tempfile.mkdtemp(prefix="txnrisk-")
        _LOCAL_ROOTS[sc.applicationId] = root
    root = root.rstrip("/")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{root}/checkpoints")
    return root
