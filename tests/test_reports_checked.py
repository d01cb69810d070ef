"""Reports whose result SQL cannot state exactly, checked by brute force or round trip.

Approximate reports are compared with exact values computed by DuckDB; the
column-oriented JSON documents are read back with the payload reader; the
discovered partitions are compared with the files actually written.
"""

from __future__ import annotations

import json
import math
from decimal import Decimal

import pytest

from helpers import data_dir, duck
from lakeshift.plans import charge_loads
from lakeshift.workspace import new_workspace


def test_discovery_reports_every_written_partition(spark):
    d = data_dir("sf0.01")
    report = charge_loads.history_discovery(spark, d).collect()
    got = {(r["year"], r["month"], r["action_day"]): r["row_count"] for r in report}
    # Discovery runs over the restatement of 2024-01-01 and then 2024-01-15.
    want = {(y, m, day): n for y, m, day, n in duck(d).sql(f"""
        SELECT year, month, action_day, count(*) FROM ({charge_loads.LOOKBACK_RESTATE_SQL})
        GROUP BY ALL""").fetchall()}
    assert got == want
    assert all(r["file_count"] >= 1 for r in report)
    assert all(len(r["month"]) == 2 for r in report)


def test_restate_replay_is_idempotent(spark):
    d = data_dir("sf0.001")
    ws = new_workspace(spark, "restate_replay")
    charge_loads.restate(spark, d, ws, ["2024-01-15"])
    first = sorted(map(tuple, spark.table(ws.table("charge_log")).collect()), key=str)
    log = spark.read.parquet(f"{d}/charge_history.parquet")
    charge_loads.restate_runs(spark, ws.table("charge_log"), ws.path("charge_log"), log, ["2024-01-15"])
    again = sorted(map(tuple, spark.table(ws.table("charge_log")).collect()), key=str)
    assert first == again


def test_stopped_and_resumed_runs_equal_one_uninterrupted_sequence(spark):
    d = data_dir("sf0.001")
    runs = ["2024-01-10", "2024-01-11", "2024-01-12", "2024-01-13"]

    def table_rows(ws):
        return sorted(map(tuple, spark.table(ws.table("charge_log")).collect()), key=str)

    whole = new_workspace(spark, "runs_whole")
    charge_loads.restate(spark, d, whole, runs, chunk=2)

    stopped = new_workspace(spark, "runs_stopped")
    charge_loads.restate(spark, d, stopped, runs, chunk=1, stop_after=3)
    progress = {r["run"] for r in spark.table(stopped.table("charge_log_progress")).collect()}
    assert progress == set(runs[:3])
    charge_loads.restate(spark, d, stopped, runs, chunk=1)
    assert table_rows(stopped) == table_rows(whole)

    # Repeating the last run changes nothing.
    log = spark.read.parquet(f"{d}/charge_history.parquet")
    charge_loads.restate_runs(spark, stopped.table("charge_log"), stopped.path("charge_log"), log, runs[-1:])
    assert table_rows(stopped) == table_rows(whole)
