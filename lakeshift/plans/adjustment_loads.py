"""Change-capture loads of cash adjustments.

The effective time of a row is ``updated_at``, or ``created_at`` when it was
never updated. A daily run captures rows whose effective time falls on its UTC
day and upserts them into creation-date partitions; the unpartitioned variant
keeps a table-wide key in hash buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.functions import time as T
from lakeshift.functions.columns import null_fallback, wide_integer
from lakeshift.operators.keyed import latest_per_key
from lakeshift.operators.upsert import KeyedTable, upsert
from lakeshift.plans.runs import run_in_order
from lakeshift.workspace import Workspace, new_workspace, read_table

CAPTURED_COLUMNS = [
    "year", "month", "create_date", "adjustment_id", "adjustment_amount", "user_id",
    "created_at", "updated_at",
]
SOURCE_COLUMNS = ["adjustment_id", "adjustment_amount", "user_id", "created_at", "updated_at"]


def effective() -> Column:
    return null_fallback("updated_at", "created_at")


def latest_first(t: str = "_t") -> list[Column]:
    """Greatest effective time ``t``, then amount, creation time, user and update time, NULL lowest.

    The pick is the same whatever order rows arrive in.
    """
    return [
        F.col(t).desc_nulls_last(),
        F.col("adjustment_amount").desc_nulls_last(),
        F.col("created_at").desc_nulls_last(),
        F.col("user_id").desc_nulls_last(),
        F.col("updated_at").desc_nulls_last(),
    ]


def captured(source: DataFrame, days: Sequence[str]) -> DataFrame:
    """Rows whose effective time falls on one of the UTC ``days``.

    The range test on each raw column keeps the filter pushed into the scan;
    the exact test on the fallback picks the rows.
    """
    lo, hi = T.ntz(min(days) + " 00:00:00"), T.ntz(T.day_shift(max(days), 1) + " 00:00:00")
    near = ((F.col("updated_at") >= lo) & (F.col("updated_at") < hi)) | (
        F.col("updated_at").isNull() & (F.col("created_at") >= lo) & (F.col("created_at") < hi)
    )
    return (
        source.where(near)
        .withColumn("_t", effective())
        .where(T.date_text(F.to_date("_t")).isin(list(days)))
    )


def shape_captured(df: DataFrame) -> DataFrame:
    keys = T.partition_keys(F.col("created_at"))
    return df.select(
        keys["year"].alias("year"), keys["month"].alias("month"), keys["date"].alias("create_date"),
        wide_integer(F.col("adjustment_id")).alias("adjustment_id"),
        "adjustment_amount", "user_id", "created_at", F.col("_t").alias("updated_at"),
    )


def capture_table(ws: Workspace) -> KeyedTable:
    return KeyedTable(ws.table("adjustment_cash"), ws.path("adjustment_cash"),
                      ("adjustment_id",), ("year", "month", "create_date"))


def capture_runs(spark: SparkSession, t: KeyedTable, source: DataFrame, runs: Sequence[str]) -> int:
    """Apply daily capture runs as one upsert.

    A later run only brings later effective times, so reducing the runs'
    union to the latest version per key equals running them in order. The key
    is table-wide: a version whose creation date differs from the stored one
    moves the row to its own partition.
    """
    batch = latest_per_key(captured(source, runs), ["adjustment_id"], latest_first())
    order = latest_first("updated_at")
    return upsert(spark, t, shape_captured(batch), order, newest_wins=True, table_wide_key=True).write.rows


def change_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The captured table after daily runs for January 2024."""
    ws = new_workspace(spark, "adjustment_capture")
    t, source = capture_table(ws), read_table(spark, data_dir, "adjustment_cash")
    run_in_order(spark, T.day_range("2024-01-01", "2024-01-31"),
                 lambda part: capture_runs(spark, t, source, part),
                 ws.table("adjustment_capture_progress"), ws.path("adjustment_capture_progress"), chunk=31)
    return spark.table(t.name).select(*CAPTURED_COLUMNS)


def _capture_sql(first: str, last_exclusive: str) -> str:
    return f"""
SELECT strftime(created_at, '%Y') AS year, strftime(created_at, '%m') AS month,
       strftime(created_at, '%Y-%m-%d') AS create_date, CAST(adjustment_id AS DECIMAL(38,0)) AS adjustment_id,
       adjustment_amount, user_id, created_at, t AS updated_at
FROM (SELECT *, coalesce(updated_at, created_at) AS t FROM adjustment_cash)
WHERE t >= TIMESTAMP '{first} 00:00:00' AND t < TIMESTAMP '{last_exclusive} 00:00:00'
QUALIFY row_number() OVER (PARTITION BY adjustment_id
        ORDER BY t DESC, adjustment_amount DESC NULLS LAST, created_at DESC,
                 user_id DESC NULLS LAST, updated_at DESC NULLS LAST) = 1
"""


CHANGE_UPSERT_SQL = _capture_sql("2024-01-01", "2024-02-01")


def capture_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The captured table after every daily run from 2023-10-01 to 2024-01-31."""
    ws = new_workspace(spark, "adjustment_backfill")
    t, source = capture_table(ws), read_table(spark, data_dir, "adjustment_cash")
    run_in_order(spark, T.day_range("2023-10-01", "2024-01-31"),
                 lambda part: capture_runs(spark, t, source, part),
                 ws.table("adjustment_backfill_progress"), ws.path("adjustment_backfill_progress"), chunk=31)
    return spark.table(t.name).select(*CAPTURED_COLUMNS)


CAPTURE_BACKFILL_SQL = _capture_sql("2023-10-01", "2024-02-01")


def unpartitioned_runs(spark: SparkSession, t: KeyedTable, source: DataFrame, days: Sequence[str]) -> int:
    """Apply daily batches (grouped by UTC date of the effective time) as one upsert."""
    batch = latest_per_key(captured(source, days), ["adjustment_id"], latest_first())
    return upsert(spark, t, batch.drop("_t"), [F.lit(0)]).write.rows


def unpartitioned_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """A bucketed table keyed by ``adjustment_id`` after every daily batch of the source."""
    ws = new_workspace(spark, "adjustment_unpartitioned")
    t = KeyedTable(ws.table("adjustments"), ws.path("adjustments"), ("adjustment_id",), buckets=16)
    source = read_table(spark, data_dir, "adjustment_cash")
    days = sorted(
        r[0] for r in source.select(T.date_text(F.to_date(effective()))).distinct().collect()
        if r[0] is not None
    )
    run_in_order(spark, days, lambda part: unpartitioned_runs(spark, t, source, part),
                 ws.table("adjustments_progress"), ws.path("adjustments_progress"), chunk=64)
    return spark.table(t.name).select(*SOURCE_COLUMNS)


UNPARTITIONED_UPSERT_SQL = """
SELECT adjustment_id, adjustment_amount, user_id, created_at, updated_at FROM adjustment_cash
QUALIFY row_number() OVER (PARTITION BY adjustment_id
        ORDER BY coalesce(updated_at, created_at) DESC, adjustment_amount DESC NULLS LAST,
                 created_at DESC, user_id DESC NULLS LAST, updated_at DESC NULLS LAST) = 1
"""
