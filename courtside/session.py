"""Session helpers: a local session for trying the jobs, and the shared work folder.

Jobs that write intermediate or output tables place them under the folder
the cluster names in ``spark.checkpoint.dir`` (a shared, fault-tolerant
file system on a cluster). Only a local session without that setting gets a
fresh folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(
    cores: int | str = "*", shuffle_partitions: int = 8, app: str = "courtside", memory: str = "8g"
) -> SparkSession:
    """A local session configured for the jobs (UTC, AQE on, no web UI).

    In local mode the driver JVM runs every task, so its heap is the memory
    all tasks share.
    """
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.driver.memory", memory)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and the session is local, a new folder is
    made and set as the checkpoint folder; on a cluster the setting is
    required, because a machine-local folder would not survive losing an
    executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    root = tempfile.mkdtemp(prefix="courtside-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of one job under the checkpoint root."""
    root = checkpoint_root(spark)
    path = f"{root}/courtside/{name}/{uuid.uuid4().hex}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def stored_folder(spark: SparkSession, name: str, source: str) -> str:
    """The folder of one job's lasting table for one source folder, the same in every run."""
    return f"{checkpoint_root(spark)}/courtside/{name}/{hashlib.sha256(source.encode()).hexdigest()[:16]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root
