"""Where jobs write tables they read back: the cluster's shared checkpoint folder."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (never a machine-local one)."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return base.rstrip("/")


def table_dir(spark: SparkSession, name: str, root: str) -> str:
    """The lasting folder for a job's tables over the sources in `root`, the same for every run."""
    return f"{shared_dir(spark)}/starmart/{name}/{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:16]}"


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's written tables under the shared folder."""
    return f"{shared_dir(spark)}/starmart/{name}/{uuid.uuid4().hex}"
