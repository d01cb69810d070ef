"""Nightly sales runs: resumed, repeated and stopped half-way they equal one full computation. Orders are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from lakeshift.plans import brand_sales as B
from lakeshift.sinks import tables as S
from lakeshift.workspace import new_workspace

ORDER = ("order_id bigint, brand_code string, order_amount decimal(18,2), ordered_at timestamp_ntz, "
         "created_at timestamp_ntz, updated_at timestamp_ntz")


def day(d: int, hour: int = 1) -> dt.datetime:
    return dt.datetime(2024, 1, d, hour)


@pytest.fixture(scope="module")
def orders(spark):
    rows = [
        (1, "A", 10, day(1), day(1), None),
        (1, "B", 12, day(2), day(1), day(3)),  # changes its brand and day
        (2, "A", 5, day(1), day(1), None),
        (3, "A", None, day(1, 16), day(2), None),  # already the next local day
        (4, "C", 7, day(2), day(2), None),
        (4, "C", 7, None, day(2), day(4)),  # loses its order time
        (5, "A", -3, day(1), day(5), None),  # late
    ]
    return spark.createDataFrame([(*r[:2], None if r[2] is None else Decimal(r[2]), *r[3:]) for r in rows], ORDER)


def rows(spark, ws) -> list[tuple]:
    return sorted(tuple(r) for r in spark.table(ws.table("brand_sales")).select(*B.SALES_COLUMNS).collect())


RUNS = [f"2024-01-0{d}" for d in range(2, 7)]
WANT = [("2024-01-01", "A", 2, 2), ("2024-01-02", "A", 1, 0), ("2024-01-02", "B", 1, 12)]


def test_resumed_and_repeated_runs_equal_a_full_computation(spark, orders):
    ws = new_workspace(spark, "sales_test")
    assert B.run_sales(spark, ws, orders, RUNS, stop_after=2) == RUNS[:2]
    assert B.run_sales(spark, ws, orders, RUNS) == RUNS[2:]
    assert rows(spark, ws) == WANT
    B.sales_run(spark, ws, orders, RUNS[-1], RUNS[-2])
    assert rows(spark, ws) == WANT


def test_a_run_that_stopped_between_its_two_tables_is_made_good(spark, orders, monkeypatch):
    ws = new_workspace(spark, "sales_stop_test")
    B.run_sales(spark, ws, orders, RUNS[:2])

    def stopped(*_, **__):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(B, "sales_of", stopped)
        with pytest.raises(RuntimeError):
            B.run_sales(spark, ws, orders, RUNS)  # the order table moved order 1 to another day
    B.run_sales(spark, ws, orders, RUNS)
    assert rows(spark, ws) == WANT


def test_untouched_days_keep_their_files(spark, orders):
    ws = new_workspace(spark, "sales_files_test")
    B.run_sales(spark, ws, orders, RUNS[:3])
    files = lambda: {r[0] for r in spark.read.parquet(ws.path("brand_sales")).where("sale_day = '2024-01-02'").selectExpr(
        "_metadata.file_path").distinct().collect()}
    before = files()
    assert before
    B.sales_run(spark, ws, orders.where("order_id = 5"), "2024-01-06", "2024-01-05")
    assert files() == before and S.existing_partitions(spark, ws.table("brand_sales"), ["sale_day"])
