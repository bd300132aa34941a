"""Session helpers: a tuned SparkSession and the shared work folder."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


def build_session(master: str = "local[*]", app: str = "tillflow",
                  shuffle_partitions: int = 8,
                  max_partition_bytes: str = "128m") -> SparkSession:
    """A session configured the way the jobs expect.

    UTC session time, adaptive execution with partition coalescing and
    skew-join splitting, and the UI off.  On a cluster pass the cluster master
    and size ``shuffle_partitions`` so one shuffle partition holds about
    128-256 MB of the largest shuffle (for 100 TB of raw log, tens of
    thousands); adaptive execution merges the small ones.  Scan splits follow
    ``max_partition_bytes``.
    """
    return (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.files.maxPartitionBytes", max_partition_bytes)
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "128m")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.maxPlanStringLength", str(1 << 20))
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that write tables or cut lineage put their output below it, so every
    executor sees the same files.  On a cluster the setting is required.  A
    local-mode session without it (a test or a laptop run) gets a fresh
    folder of its own, which is then also used as the checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillflow-"))
        root = spark.sparkContext.getCheckpointDir()
        log.warning("spark.checkpoint.dir unset; using %s for this local session", root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/tillflow/{name}-{uuid.uuid4().hex[:12]}"


def remove_work_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job made itself, wherever Spark keeps it."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
