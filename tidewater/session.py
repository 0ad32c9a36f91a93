"""Session defaults and the shared work folder.

Jobs that write intermediate or final tables put them under the checkpoint folder the cluster names
in ``spark.checkpoint.dir``: a folder every executor can reach, and the only place where lineage is
cut. In local mode, when no folder is configured, a fresh temporary folder is used instead.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time, adaptive execution with skew-join splitting
# and partition coalescing, and no web UI.
DEFAULT_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "tidewater",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from ``spark.checkpoint.dir`` when needed.

    On a cluster the folder must be configured; in local mode a new temporary folder is taken
    when none is.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="tidewater-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint folder for one run of a job."""
    base = checkpoint_dir(spark)
    return os.path.join(base, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def table_path(data_dir: str, name: str) -> str:
    """Location of an input table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")
