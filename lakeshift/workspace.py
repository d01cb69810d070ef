"""Where jobs keep their tables, staging data and progress.

A job that writes tables needs a folder every executor can reach. The cluster
names one in ``spark.checkpoint.dir``; jobs create a fresh sub-folder there per
run so that two runs never share files. Only a local session without that
setting gets a private temporary folder (the way tests run).
"""

from __future__ import annotations

import re
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job data: the session's checkpoint directory."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        # The session names the folder; make reliable checkpoints use it too.
        sc.setCheckpointDir(configured)
        return (sc.getCheckpointDir() or configured).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="lakeshift-")
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


@dataclass(frozen=True)
class Workspace:
    """A fresh folder and catalog database for one job run."""

    spark: SparkSession
    root: str
    database: str

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"


def new_workspace(spark: SparkSession, name: str) -> Workspace:
    """Create a unique folder and database under the shared root."""
    tag = uuid.uuid4().hex[:10]
    safe = re.sub(r"[^a-z0-9_]", "_", name.lower())
    root = f"{shared_root(spark)}/{safe}-{tag}"
    database = f"{safe}_{tag}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{root}/_db'")
    return Workspace(spark, root, database)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
