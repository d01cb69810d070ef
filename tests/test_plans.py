"""Plan shapes: filters reach the scans, no Python runs in tasks, top-1 is limited early."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from lakeshift.plans import charge_loads
from lakeshift.workspace import new_workspace

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df) -> str:
    """The physical plan, with scan metadata (pushed filters, schema) printed in full."""
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)


def scans(text: str, table: str) -> list[str]:
    return [line for line in text.splitlines() if "FileScan" in line and f"{table}.parquet" in line]


def test_restated_table_prunes_partitions(spark):
    ws = new_workspace(spark, "plan_restate")
    charge_loads.restate(spark, data_dir("sf0.001"), ws, ["2024-01-15"])
    t = spark.table(ws.table("charge_log")).where(F.col("action_day") == "2024-01-10")
    text = plan(t)
    line = next(x for x in text.splitlines() if "FileScan" in x)
    assert "PartitionFilters: [" in line and "action_day" in line[line.index("PartitionFilters"):]
