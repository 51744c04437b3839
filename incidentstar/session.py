"""Session helpers: where jobs keep the tables and checkpoints they write, and how they make small ones."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate and star tables below it, so every executor sees
    them; a machine-local folder would not survive the loss of a node. Only a
    local-mode session (one machine, nothing to share) without the setting gets
    a fresh temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by the cluster")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """A fresh, uniquely named folder below the work root."""
    return f"{work_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def few_rows(spark: SparkSession, rows: list[tuple], schema) -> DataFrame:
    """A DataFrame of a few rows in one partition.

    ``createDataFrame`` spreads a list over all cores, and each part is read by
    a Python worker of its own, which takes far longer than the rows.
    """
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 1), schema)
