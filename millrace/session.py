"""Session construction and the shared working folder for durable job state."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "millrace",
                  **conf: str) -> SparkSession:
    """A session configured the way the jobs expect: UTC, ANSI, adaptive execution, no UI.

    Extra settings (``conf``, e.g. ``{"spark.driver.memory": "16g"}``) are applied as given.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, state tables and job outputs.

    This is the folder named by ``spark.checkpoint.dir`` (or the context's checkpoint
    directory), which every executor can reach. Only on a ``local`` master, where the
    executors share the machine with the driver, is a new local folder used when neither
    is set; on a cluster that is an error.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get(CHECKPOINT_CONF, None)
        if not root:
            if not re.match(r"local(\[|$)", spark.sparkContext.master):
                raise ValueError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
            root = tempfile.mkdtemp(prefix="millrace-")
            spark.conf.set(CHECKPOINT_CONF, root)
        spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder path under the working root, unique to this call."""
    return f"{work_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def job_folders(spark: SparkSession, name: str, work: str | None = None) -> Callable[[str], str]:
    """Paths of a job's checkpoint, state and output, all inside one folder.

    A job that is called again with the same ``work`` folder goes on where it stopped; without
    one it starts anew in a fresh folder.
    """
    root = (work or fresh_dir(spark, name)).rstrip("/")
    return lambda part: f"{root}/{part}"
