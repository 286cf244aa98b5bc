"""Session settings and the shared work folder.

Jobs that write (clean and quarantine tables, store snapshots, statistics)
place their output under a work root.  On a cluster that is the shared folder
named by ``spark.checkpoint.dir``; a local session without that setting gets a
fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job relies on: UTC clocks, adaptive execution for shuffle sizing,
# skew splitting and runtime broadcast decisions, dynamic partition overwrite
# for partitioned sinks.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "feedkeeper",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the jobs rely on to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        if key.startswith("spark.ui."):
            continue
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set locally if missing."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = sc.getConf().get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    if sc.master.startswith("local") and not sc.master.startswith("local-cluster"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="feedkeeper-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared work root."""
    root = spark.conf.get("feedkeeper.work.root", None) or checkpoint_root(spark).rstrip("/") + "/feedkeeper"
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"
