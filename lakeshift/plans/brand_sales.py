"""Daily sales per brand, kept current by recomputing only the days that changed orders touch.

Each run brings the orders that reached the source since the run before it. They update a
table that holds every order's newest version by sales day. The days that this update
touches, those that orders leave included, are noted before it begins, and then only these
days' sales are computed again. A run that stopped anywhere finds its notes and does all
noted days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.functions import time as T
from lakeshift.operators.keyed import latest_per_key
from lakeshift.operators.upsert import KeyedTable, upsert
from lakeshift.plans.runs import run_in_order
from lakeshift.sinks import tables as S
from lakeshift.workspace import Workspace, new_workspace, read_table

UTC_OFFSET = 9
#: Orders without an order time are kept here, as a newer version may have none, and count nowhere.
NO_DAY = "none"
SALES_COLUMNS = ["sale_day", "brand_code", "n_orders", "total_amount"]


def newest_first() -> list[Column]:
    return [F.col(c).desc_nulls_last() for c in ("created_at", "updated_at", "order_amount", "ordered_at", "brand_code")]


def arrived(orders: DataFrame, after: str | None, before: str) -> DataFrame:
    """Orders whose update time, or creation time if they have none, lies in [``after``, ``before``), with their sales day."""
    time = F.coalesce("updated_at", "created_at")
    seen = orders.where(time < T.ntz(before))
    if after:
        seen = seen.where(time >= T.ntz(after))
    day = F.coalesce(T.date_text(T.local_date(F.col("ordered_at"), UTC_OFFSET)), F.lit(NO_DAY))
    return seen.select("order_id", "brand_code", "order_amount", "ordered_at", "created_at", "updated_at", day.alias("sale_day"))


def sales_of(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("sale_day") != NO_DAY).groupBy("sale_day", "brand_code").agg(
        F.count("*").alias("n_orders"), F.sum(F.coalesce("order_amount", F.lit(0).cast("decimal(18,2)"))).alias("total_amount"))


def sales_run(spark: SparkSession, ws: Workspace, orders: DataFrame, run: str, previous: str | None) -> int:
    """Take in what arrived before ``run`` and since ``previous``; returns the rows of sales written."""
    newest = KeyedTable(ws.table("newest_orders"), ws.path("newest_orders"), ("order_id",), ("sale_day",))
    notes = ws.path("touched_days")

    def note(touched: list[S.Spec]) -> None:
        spark.createDataFrame([(run, day) for (day,) in touched], "run string, sale_day string").write.mode(
            "append").partitionBy("run").parquet(notes)

    batch = latest_per_key(arrived(orders, previous, run), ["order_id"], newest_first()).checkpoint()
    if batch.isEmpty():
        return 0
    upsert(spark, newest, batch, newest_first(), newest_wins=True, table_wide_key=True, before_write=note)
    days = sorted(r[0] for r in spark.read.schema("sale_day string, run string").parquet(notes).where(
        F.col("run") == run).select("sale_day").distinct().collect())
    held = spark.table(newest.name).where(F.col("sale_day").isin(days))
    return S.write_partitions(spark, ws.table("brand_sales"), ws.path("brand_sales"), sales_of(held), ["sale_day"],
                              replace=[(day,) for day in days]).rows


def run_sales(spark: SparkSession, ws: Workspace, orders: DataFrame, runs: Sequence[str],
              stop_after: int | None = None) -> list[str]:
    """Do the ``runs`` that aren't done yet, each with its own progress row; returns them."""
    before = dict(zip(runs[1:], runs, strict=False))
    return run_in_order(spark, runs, lambda part: sales_run(spark, ws, orders, part[0], before.get(part[0])),
                        ws.table("brand_sales_progress"), ws.path("brand_sales_progress"), stop_after=stop_after)


def brand_sales_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales table after the nightly runs of January 2024."""
    ws = new_workspace(spark, "brand_sales")
    run_sales(spark, ws, read_table(spark, data_dir, "order_record"), T.day_range("2024-01-01", "2024-01-31"))
    return spark.table(ws.table("brand_sales")).select(*SALES_COLUMNS)


BRAND_SALES_DAILY_SQL = """
WITH newest AS (
  SELECT * FROM order_record WHERE coalesce(updated_at, created_at) < TIMESTAMP '2024-01-31 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY created_at DESC, updated_at DESC NULLS LAST,
    order_amount DESC NULLS LAST, ordered_at DESC NULLS LAST, brand_code DESC NULLS LAST) = 1
)
SELECT strftime(ordered_at + INTERVAL 9 HOUR, '%Y-%m-%d') AS sale_day, brand_code, count(*) AS n_orders,
       CAST(sum(coalesce(order_amount, 0)) AS DECIMAL(28,2)) AS total_amount
FROM newest WHERE ordered_at IS NOT NULL GROUP BY ALL
"""
