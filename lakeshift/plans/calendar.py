"""Batch windows taken from run dates and the calendar table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.functions import time as T
from lakeshift.workspace import read_table

RUN_DATE = "2024-01-15"


def window_bounds(calendar: DataFrame, run_date: str, offset_hours: int = 9) -> DataFrame:
    """The change-history window of ``run_date`` as a one-row table.

    The calendar is looked up as a scalar: one match gives the bounds, no match
    gives NULL bounds (so any window built from them selects nothing), and two
    matches fail the query.
    """
    cut = f"{24 - offset_hours:02d}:00:00"
    last = f"{23 - offset_hours:02d}:59:59"
    found = calendar.where(F.col("date") == run_date).agg(
        F.count(F.lit(1)).alias("n"), F.max("date").alias("d")
    )
    d = F.when(F.col("n") == 1, F.col("d")).when(
        F.col("n") > 1, F.raise_error(F.lit(f"run date {run_date} occurs more than once in the calendar"))
    )
    start_date = T.shift_date_text(d, -1)
    return found.select(
        start_date.alias("start_date"),
        d.cast("string").alias("end_date"),
        T.timestamp_at(start_date, cut).alias("start_datetime"),
        T.timestamp_at(d.cast("string"), last).alias("end_datetime"),
    )


def calendar_window_bounds(spark: SparkSession, data_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    """Window bounds of one run date looked up in ``day_calendar``."""
    return window_bounds(read_table(spark, data_dir, "day_calendar"), run_date)


CALENDAR_WINDOW_BOUNDS_SQL = """
SELECT strftime(CAST(d AS DATE) - INTERVAL 1 DAY, '%Y-%m-%d') AS start_date, d AS end_date,
       CAST(CAST(d AS DATE) - INTERVAL 1 DAY AS TIMESTAMP) + INTERVAL 15 HOUR AS start_datetime,
       CAST(CAST(d AS DATE) AS TIMESTAMP) + INTERVAL '14:59:59' AS end_datetime
FROM (SELECT CASE WHEN count(*) = 1 THEN max(date) END AS d FROM day_calendar WHERE date = '2024-01-15')
"""


def backfill_windows(
    spark: SparkSession,
    data_dir: str,
    first: str = "2023-10-01",
    last: str = "2024-01-31",
) -> DataFrame:
    """Windows of every run in a backfill range, one per distinct calendar day.

    Settings are the look-back restatement's: offset 9 hours, look-back 91 days,
    look-ahead 1 day, from 09:00:00 to 08:59:59.
    """
    runs = (
        read_table(spark, data_dir, "day_calendar")
        .where(F.col("date").between(first, last))
        .select(F.col("date").alias("run_date"))
        .distinct()
        .withColumn("_run_time", T.timestamp_at(F.col("run_date"), "00:00:00"))
    )
    out = T.batch_windows(runs, "_run_time", 9, 91, 1, "09:00:00", "08:59:59")
    return out.select("run_date", "base_date", "window_start", "window_end", "start_date", "end_date")


BACKFILL_WINDOWS_SQL = """
WITH r AS (SELECT DISTINCT date AS run_date FROM day_calendar WHERE date BETWEEN '2023-10-01' AND '2024-01-31'),
b AS (SELECT run_date, CAST(CAST(run_date AS TIMESTAMP) + INTERVAL 9 HOUR AS DATE) AS d FROM r)
SELECT run_date, strftime(d, '%Y-%m-%d') AS base_date,
       CAST(d - INTERVAL 91 DAY AS TIMESTAMP) + INTERVAL 9 HOUR AS window_start,
       CAST(d + INTERVAL 1 DAY AS TIMESTAMP) + INTERVAL '08:59:59' AS window_end,
       strftime(d - INTERVAL 91 DAY, '%Y-%m-%d') AS start_date,
       strftime(d + INTERVAL 1 DAY, '%Y-%m-%d') AS end_date
FROM b
"""
