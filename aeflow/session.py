"""Session helpers: a local session for tests and tools, and the shared work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "aeflow") -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE on, no UI)."""
    parts = shuffle_partitions or cores
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is read from the session (``spark.checkpoint.dir`` or a directory set on the
    context). Only a local session without one gets a fresh temporary folder; a
    cluster session must name a shared folder, because a machine-local folder is
    not visible to every executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="aeflow-ckpt-")
    sc.setCheckpointDir(folder)
    return folder


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once into the session's checkpoint folder, which is set if it was not."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def work_root(spark: SparkSession, data_dir: str | None = None) -> str:
    """Folder for the tables that jobs write, under the shared checkpoint folder.

    With ``data_dir`` the folder is specific to that input, so state such as a
    high-water mark never leaks from one dataset to another.
    """
    root = spark.conf.get("aeflow.store.dir", None) or f"{checkpoint_dir(spark)}/aeflow-store"
    if data_dir is None:
        return root
    tag = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    return f"{root}/{tag}"
