"""Keyed table updates: upsert, table-wide upsert, delete by key, merge."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from lakeshift.operators.keyed import key_problems, latest_per_key, require_unique_keys
from lakeshift.workspace import new_workspace

SCHEMA = "day string, id bigint, v string, ts int"


def newest():
    return [F.col("ts").desc_nulls_last(), F.col("v").asc_nulls_last()]


def rows(spark, t, cols=("day", "id", "v", "ts")):
    return sorted(tuple(r) for r in spark.table(t.name).select(*cols).collect())


def files_of(path, part):
    local = path.split(":", 1)[1] if path.startswith("file:") else path
    return sorted(glob.glob(os.path.join(local, part, "*.parquet")))


def test_latest_per_key_keeps_one_row(spark):
    df = spark.createDataFrame([("d", 1, "a", 1), ("d", 1, "b", 2), ("d", 1, "c", 2), ("d", 2, "x", None)], SCHEMA)
    got = sorted(tuple(r) for r in latest_per_key(df, ["id"], newest()).collect())
    assert got == [("d", 1, "b", 2), ("d", 2, "x", None)]


def test_key_problems_reports_counts(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "id bigint")
    got = sorted(((r["id"] is not None, r["id"] or 0), r["n"]) for r in key_problems(df, ["id"]).collect())
    assert got == [((False, 0), 1), ((True, 1), 2)]
    with pytest.raises(ValueError):
        require_unique_keys(df, ["id"])


def test_create_table_as_makes_database_and_refuses_existing(spark):
    from lakeshift.sinks.tables import create_table_as

    ws = new_workspace(spark, "ctas")
    name = f"{ws.database}_new.orders_by_day"
    df = spark.createDataFrame([("01", 1, "a", 1), ("02", 2, "b", 1)], "day string, id bigint, v string, ts int")
    rep = create_table_as(spark, name, ws.path("orders_by_day"), df, ["day"])
    assert rep.rows == 2 and rep.written == [("01",), ("02",)]
    assert sorted(r["day"] for r in spark.table(name).collect()) == ["01", "02"]
    with pytest.raises(ValueError):
        create_table_as(spark, name, ws.path("orders_by_day"), df, ["day"])
