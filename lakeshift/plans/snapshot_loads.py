"""Whole-table copies, daily snapshots and one-day partition loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.functions import time as T
from lakeshift.functions.columns import lower_case_names, wide_integer
from lakeshift.sinks import tables as S
from lakeshift.workspace import new_workspace, read_table

SNAPSHOT_PARTITIONS = ("year", "month", "load_date")
BASE_CODE_PARTITIONS = ("year", "month", "adjustment_date")


def worker_full_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the worker table as one gzip Parquet file with lower-cased column names."""
    ws = new_workspace(spark, "worker_copy")
    source = lower_case_names(read_table(spark, data_dir, "worker_info"))
    S.replace_table(spark, ws.table("worker_info"), ws.path("worker_info"), source, files=1)
    return spark.table(ws.table("worker_info"))


WORKER_FULL_COPY_SQL = """
SELECT WORKER_ID AS worker_id, WORKER_NAME AS worker_name, PHONE_NUMBER AS phone_number,
       ORDERED_AT AS ordered_at, CREATED_AT AS created_at, UPDATED_AT AS updated_at
FROM worker_info
"""


def shape_snapshot(brands: DataFrame, load_date: str) -> DataFrame:
    keys = T.partition_keys(F.col("created_at"))
    return brands.select(
        keys["year"].alias("year"), keys["month"].alias("month"), F.lit(load_date).alias("load_date"),
        "hd_code",
        wide_integer(F.col("share_time")).alias("share_time"),
        wide_integer(F.col("call_rate")).alias("call_rate"),
        "status",
    )


def snapshot(spark: SparkSession, table: str, path: str, brands: DataFrame, load_date: str) -> S.WriteReport:
    """Store every row under ``load_date``; a re-run replaces only that date's partitions."""
    owned = None
    if S.table_exists(spark, table):
        owned = [s for s in S.existing_partitions(spark, table, SNAPSHOT_PARTITIONS) if s[2] == load_date]
    return S.write_partitions(spark, table, path, shape_snapshot(brands, load_date),
                              SNAPSHOT_PARTITIONS, replace=owned)


def brand_daily_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand share terms snapshotted under load dates 2024-01-14 and 2024-01-15."""
    ws = new_workspace(spark, "brand_snapshot")
    brands = read_table(spark, data_dir, "brand_share")
    for load_date in ["2024-01-14", "2024-01-15"]:
        snapshot(spark, ws.table("brand_share"), ws.path("brand_share"), brands, load_date)
    cols = ["year", "month", "load_date", "hd_code", "share_time", "call_rate", "status"]
    return spark.table(ws.table("brand_share")).select(*cols)


BRAND_DAILY_SNAPSHOT_SQL = """
SELECT strftime(created_at, '%Y') AS year, strftime(created_at, '%m') AS month, l AS load_date, hd_code,
       CAST(round(share_time, 0) AS DECIMAL(38,0)) AS share_time,
       CAST(round(call_rate, 0) AS DECIMAL(38,0)) AS call_rate, status
FROM brand_share, (VALUES ('2024-01-14'), ('2024-01-15')) v(l)
"""


def base_code_runs(spark: SparkSession, table: str, path: str, codes: DataFrame, days: Sequence[str]) -> S.WriteReport:
    """Load business days ``days`` into their own partitions; a day without rows keeps none."""
    keyed = {T.day_shift(d, 0).replace("-", ""): d for d in days}
    day = F.create_map(*[x for k, d in keyed.items() for x in (F.lit(k), F.lit(d))])[F.col("adj_day")]
    batch = codes.where(F.col("adj_day").isin(list(keyed))).select(
        F.substring(day, 1, 4).alias("year"), F.substring(day, 6, 2).alias("month"),
        day.alias("adjustment_date"),
        "adjustment_day", "order_brand_code", "brand_code", "worker_id", "worker_option",
    )
    return S.write_partitions(spark, table, path, batch, BASE_CODE_PARTITIONS,
                              replace=[(d[:4], d[5:7], d) for d in days])


def base_code_day_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base codes after day loads for 2024-01-13, -14, -15 and -14 again."""
    ws = new_workspace(spark, "base_code_load")
    codes = read_table(spark, data_dir, "base_code")
    for d in ["2024-01-13", "2024-01-14", "2024-01-15", "2024-01-14"]:
        base_code_runs(spark, ws.table("base_code"), ws.path("base_code"), codes, [d])
    cols = ["year", "month", "adjustment_date", "adjustment_day", "order_brand_code", "brand_code",
            "worker_id", "worker_option"]
    return spark.table(ws.table("base_code")).select(*cols)


BASE_CODE_DAY_LOAD_SQL = """
SELECT substr(d, 1, 4) AS year, substr(d, 6, 2) AS month, d AS adjustment_date, adjustment_day,
       order_brand_code, brand_code, worker_id, worker_option
FROM base_code JOIN (VALUES ('20240113', '2024-01-13'), ('20240114', '2024-01-14'), ('20240115', '2024-01-15'))
  v(k, d) ON adj_day = k
"""


def unloadable_base_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data test: base codes that no day load can ever select, with the reason.

    A day load matches ``adj_day`` against the run date written as
    ``yyyyMMdd`` exactly, so rows whose ``adj_day`` is NULL, empty, not eight
    digits (for example ``2023-10-22``) or eight digits that are not a
    calendar date are silently never loaded. Nothing is trimmed.
    """
    codes = read_table(spark, data_dir, "base_code")
    day = F.col("adj_day")
    parsed = F.try_to_timestamp(day, F.lit("yyyyMMdd"))
    real_date = parsed.isNotNull() & (T.compact_day(F.to_date(parsed)) == day)
    reason = (
        F.when(day.isNull(), "NULL")
        .when(day == "", "EMPTY")
        .when(~day.rlike("^[0-9]{8}$"), "NOT_COMPACT")
        .when(~real_date, "NOT_A_DATE")
    )
    return codes.select("base_code_id", "adj_day", reason.alias("reason")).where(F.col("reason").isNotNull())


UNLOADABLE_BASE_CODES_SQL = """
SELECT base_code_id, adj_day,
       CASE WHEN adj_day IS NULL THEN 'NULL'
            WHEN adj_day = '' THEN 'EMPTY'
            WHEN NOT regexp_full_match(adj_day, '[0-9]{8}') THEN 'NOT_COMPACT'
            WHEN try_strptime(adj_day, '%Y%m%d') IS NULL THEN 'NOT_A_DATE'
       END AS reason
FROM base_code
WHERE adj_day IS NULL OR adj_day = '' OR NOT regexp_full_match(adj_day, '[0-9]{8}')
   OR try_strptime(adj_day, '%Y%m%d') IS NULL
"""
