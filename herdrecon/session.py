"""Session settings and the shared work folder for state and checkpoints."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on. AQE re-plans joins at runtime (broadcast when a
# side turns out small, split skewed partitions such as the hot collection
# centre inspection) and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "herdrecon", **conf: str) -> SparkSession:
    """Create or reuse a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    State tables (queue, ledger, manifest), extracts and checkpoints go below
    it, so every executor can read what another one wrote and a lost
    executor's work can be recomputed from durable files. Only a session that
    runs in one local process may leave it unset; it gets a temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[[^]]*\])?", spark.sparkContext.master):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for state and checkpoints")
        root = tempfile.mkdtemp(prefix="herdrecon-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, never used location below the work folder.

    State is never overwritten in place: each new version of a table goes to
    a fresh path, so a reader of the old version is never disturbed.
    """
    return f"{work_root(spark)}/herdrecon/{name}-{uuid.uuid4().hex}"
