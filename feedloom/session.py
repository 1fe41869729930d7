"""Session helpers: where a run may write its intermediate tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Stages, quarantines and working tables go below it so that every executor can
    read them back after a task or executor is lost.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder all executors share"
        )
    return folder.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write below the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark) + "/rdd")


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run's stages, below the shared folder."""
    return f"{shared_folder(spark)}/feedloom/{label}-{uuid.uuid4().hex[:12]}"
