"""Session helpers: a local session for scripts and tests, and the shared work folder.

Jobs that persist intermediate tables, checkpoints or stream state write under
the folder named by ``spark.checkpoint.dir``. On a cluster that setting must
name shared storage; only a local-mode session without it gets a fresh
temporary folder, so tests and laptops work without configuration.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
_LOCAL_WORK: dict[str, str] = {}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tesoro") -> SparkSession:
    """A local-mode session with AQE on, UTC time and the web UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir``. When it is unset and the session runs in
    local mode, a new temporary folder is made once per application (the
    setting itself cannot change on a running session); on a cluster an unset
    value is an error, since executors need shared storage.
    """
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if not value:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
        value = _LOCAL_WORK.setdefault(spark.sparkContext.applicationId, tempfile.mkdtemp(prefix="tesoro-work-"))
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(value, "rdd-checkpoints"))
    return value


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work folder for one run of a job."""
    return os.path.join(work_dir(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")
