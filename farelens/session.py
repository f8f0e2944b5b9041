"""Session helpers: the shared work folder and settings that suit the jobs at scale."""

from __future__ import annotations

import tempfile
import uuid

from pyspark import cloudpickle
from pyspark.sql import SparkSession

import farelens

# Ship this package's functions with each task, so executors need not have it installed.
cloudpickle.register_pickle_by_value(farelens)

# Settings the jobs are designed around. Adaptive execution re-plans joins and coalesces
# shuffle partitions at run time and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder where jobs write their tables and cut lineage: ``spark.checkpoint.dir``.

    Every executor has to reach that folder, so a cluster session without one gets an error. In a
    local session all tasks run in one process, and a new temporary folder serves.
    """
    context = spark.sparkContext
    root = context.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        if context.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder that the driver and every executor can reach")
        root = tempfile.mkdtemp(prefix="farelens-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return context.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/farelens/{job}/{uuid.uuid4().hex}"
