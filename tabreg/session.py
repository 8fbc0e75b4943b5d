"""Session helpers: building a session and locating shared work folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app: str = "tabreg", shuffle_partitions: int = 8,
                  driver_memory: str | None = None) -> SparkSession:
    """A session with the settings the operators assume (UTC, AQE, no UI).

    In local mode every task runs inside the driver's JVM, so
    ``driver_memory`` sizes the whole engine; it only applies when this call
    starts the JVM. On a cluster it is set when the application is submitted.
    """
    builder = SparkSession.builder
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    return (
        builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    The context's checkpoint folder, which Spark makes from
    ``spark.checkpoint.dir``. It is set here, once, only where the session
    has none yet. Without that setting, a local-mode session gets a fresh
    folder of its own; a cluster session must name a shared folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        root = sc.getConf().get("spark.checkpoint.dir") or spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if not sc.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
            root = tempfile.mkdtemp(prefix="tabreg-")
        sc.setCheckpointDir(root)
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one output."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"
