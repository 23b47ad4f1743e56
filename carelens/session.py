"""Session construction and shared storage locations.

Jobs that materialise intermediate results or keep streaming state need a
folder every executor can reach. On a cluster that is the folder named by
``spark.checkpoint.dir``; it is read from the running session. Only a local
session without that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that suit every job in this package: adaptive execution re-plans
# joins and partition counts from runtime sizes, and skewed partitions are split.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "carelens",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def storage_root(spark: SparkSession) -> str:
    """The shared folder for materialised tables and streaming state.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). A local
    session with neither gets a new temporary folder, registered as its
    checkpoint folder; a cluster session without one is an error, because a
    machine-local folder is not visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="carelens-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused location under the shared folder for one run's output."""
    return f"{storage_root(spark)}/carelens/{name}-{uuid.uuid4().hex[:12]}"


def stable_path(spark: SparkSession, name: str, *keys: str) -> str:
    """A location that is the same on every run with the same keys.

    Incremental and streaming jobs keep their state here, so that a restart
    with the same inputs finds and resumes the earlier progress.
    """
    digest = hashlib.sha1("\x00".join(keys).encode()).hexdigest()[:12]
    return f"{storage_root(spark)}/carelens/{name}-{digest}"
