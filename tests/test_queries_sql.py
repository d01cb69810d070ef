"""Library queries equal the plain SQL stated beside them, run on DuckDB over the same tables.

Run on the smallest scale and on the small tables with NULLs, repeated rows
and repeated keys.
"""

from __future__ import annotations

import pytest

from helpers import assert_same, data_dir
from lakeshift.plans import (
    snapshot_loads,
)


def test_unloadable_base_codes_on_built_rows(spark, tmp_path):
    days = ["20240115", "2024-01-15", "", None, "20230230", " 20240115", "2024011", "20241301", "20240229"]
    rows = [(i, d, "D1", "HD1", None, None, None) for i, d in enumerate(days)]
    schema = ("base_code_id bigint, adj_day string, adjustment_day string, order_brand_code string, "
              "brand_code string, worker_id string, worker_option string")
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "base_code.parquet"))
    got = snapshot_loads.unloadable_base_codes(spark, str(tmp_path))
    assert_same(got, snapshot_loads.UNLOADABLE_BASE_CODES_SQL, str(tmp_path))
    reasons = {r["base_code_id"]: r["reason"] for r in got.collect()}
    assert reasons == {1: "NOT_COMPACT", 2: "EMPTY", 3: "NULL", 4: "NOT_A_DATE", 5: "NOT_COMPACT",
                       6: "NOT_COMPACT", 7: "NOT_A_DATE"}
