"""Load jobs for the charge rules and their action log.

* Full copy of the current rules (the replica the change history reads).
* Look-back restatement of the log into UTC day partitions, one run or a
  rolling month of runs.
* Delete-by-key of rules deleted on a local day.
* The change history as an incremental table merged on ``charge_no``.
* Discovery of the restated files' partitions into the catalog.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.functions import time as T
from lakeshift.functions.columns import wide_integer
from lakeshift.operators.history import CHARGE_MODEL, calendar_counts, change_history, reduce_per_key
from lakeshift.operators.keyed import latest_per_key
from lakeshift.operators.upsert import KeyedTable, delete_keys, merge
from lakeshift.plans.charge_reports import merged_history_sql
from lakeshift.plans.runs import run_in_order
from lakeshift.sinks import tables as S
from lakeshift.sources.discovery import discover
from lakeshift.workspace import Workspace, new_workspace, read_table

LOG_PARTITIONS = ("year", "month", "action_day")
LOOKBACK_DAYS = 91
RESTATED_COLUMNS = [
    "year", "month", "action_day", "charge_no", "st_code", "dis_st", "dis_ed", "hour_st",
    "hour_ed", "sp_area", "charge", "in_usr_id", "add_charge", "work_day", "addr5_st",
    "addr5_ed", "area_seq", "action_name", "action_date",
]


# --- full copy -----------------------------------------------------------------

def full_copy(spark: SparkSession, source: DataFrame, ws: Workspace, name: str, files: int | None = None) -> DataFrame:
    """Replace a replica table with every row and column of ``source`` (gzip Parquet)."""
    S.replace_table(spark, ws.table(name), ws.path(name), source, files=files)
    return spark.table(ws.table(name))


def store_charge_full_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the current charge rules into the lake replica, replacing it."""
    ws = new_workspace(spark, "store_charge_copy")
    return full_copy(spark, read_table(spark, data_dir, "store_charge"), ws, "store_charge")


STORE_CHARGE_FULL_COPY_SQL = "SELECT * FROM store_charge"


# --- look-back restatement ----------------------------------------------------

def shape_log(log: DataFrame) -> DataFrame:
    """Restated log rows: UTC day keys first, wide-integer ids, no load columns."""
    keys = T.partition_keys(F.col("action_date"))
    return log.select(
        keys["year"].alias("year"), keys["month"].alias("month"), keys["date"].alias("action_day"),
        wide_integer(F.col("charge_no")).alias("charge_no"),
        *[c for c in RESTATED_COLUMNS[4:16]],
        wide_integer(F.col("area_seq")).alias("area_seq"),
        "action_name", "action_date",
    )


def _day_spec(day: str) -> S.Spec:
    return (day[:4], day[5:7], day)


def restate_runs(
    spark: SparkSession,
    table: str,
    path: str,
    log: DataFrame,
    runs: Sequence[str],
    lookback: int = LOOKBACK_DAYS,
    cutoff_hours: int = -4,
    count_days: bool = False,
) -> S.WriteReport:
    """Apply restatement runs ``runs`` (local dates, ascending) in one write.

    Run ``R`` sees log rows logged before ``R 00:00 UTC + cutoff_hours`` and
    replaces UTC action days ``R-lookback .. R``. Applying several runs equals
    running them in order: day ``d`` ends up with the rows of the last run whose
    window covers it, so each row is checked against that run's cut-off.

    ``count_days`` also counts the rows written into each window day during
    the write (one counter per day, evaluated on every row, so only on request).
    """
    runs = sorted(runs)
    first, last = T.day_shift(runs[0], -lookback), runs[-1]
    days = sorted({d for r in runs for d in T.day_range(T.day_shift(r, -lookback), r)})
    d = F.to_date("action_date")
    covering = F.array_max(F.filter(
        F.array(*[F.lit(r).cast("date") for r in runs]),
        lambda r: (r >= d) & (r <= F.date_add(d, lookback)),
    ))
    cutoff = F.timestamp_add("HOUR", F.lit(cutoff_hours), F.to_timestamp_ntz(covering.cast("string")))
    batch = (
        log.where((F.col("action_date") >= T.ntz(first + " 00:00:00"))
                  & (F.col("action_date") < T.ntz(T.day_shift(last, 1) + " 00:00:00")))
        .where(F.col("logged_at") < cutoff)
    )
    return S.write_partitions(
        spark, table, path, shape_log(batch), LOG_PARTITIONS,
        replace=[_day_spec(x) for x in days], count_by=("action_day", days) if count_days else None,
    )


def restate(spark: SparkSession, data_dir: str, ws: Workspace, runs: Sequence[str], chunk: int = 1,
            stop_after: int | None = None, count_days: bool = False) -> dict[str, S.WriteReport]:
    """Run the restatement for ``runs`` in order into ``ws``'s ``charge_log`` table."""
    log = read_table(spark, data_dir, "charge_history")
    reports: dict[str, S.WriteReport] = {}

    def apply(part: list[str]) -> int:
        rep = restate_runs(spark, ws.table("charge_log"), ws.path("charge_log"), log, part,
                           count_days=count_days)
        reports[part[-1]] = rep
        return rep.rows

    run_in_order(spark, runs, apply, ws.table("charge_log_progress"), ws.path("charge_log_progress"),
                 chunk=chunk, stop_after=stop_after)
    return reports


def _restated(spark: SparkSession, ws: Workspace) -> DataFrame:
    return spark.table(ws.table("charge_log")).select(*RESTATED_COLUMNS)


def lookback_restate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log table after restatement runs at 2024-01-01 and then 2024-01-15."""
    ws = new_workspace(spark, "charge_restate")
    restate(spark, data_dir, ws, ["2024-01-01", "2024-01-15"])
    return _restated(spark, ws)


LOOKBACK_RESTATE_SQL = """
WITH r AS (
  SELECT *, CAST(action_date AS DATE) AS d FROM charge_history WHERE action_date IS NOT NULL
), pick AS (
  SELECT *, CASE WHEN d BETWEEN DATE '2024-01-15' - INTERVAL 91 DAY AND DATE '2024-01-15' THEN DATE '2024-01-15'
                 WHEN d BETWEEN DATE '2024-01-01' - INTERVAL 91 DAY AND DATE '2024-01-01' THEN DATE '2024-01-01'
            END AS run FROM r
)
SELECT strftime(action_date, '%Y') AS year, strftime(action_date, '%m') AS month,
       strftime(action_date, '%Y-%m-%d') AS action_day, CAST(charge_no AS DECIMAL(38,0)) AS charge_no,
       st_code, dis_st, dis_ed, hour_st, hour_ed, sp_area, charge, in_usr_id, add_charge, work_day,
       addr5_st, addr5_ed, CAST(area_seq AS DECIMAL(38,0)) AS area_seq, action_name, action_date
FROM pick WHERE run IS NOT NULL AND logged_at < CAST(run AS TIMESTAMP) - INTERVAL 4 HOUR
"""


def restate_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log table after daily restatement runs for every day of January 2024."""
    ws = new_workspace(spark, "charge_restate_rolling")
    restate(spark, data_dir, ws, T.day_range("2024-01-01", "2024-01-31"), chunk=16)
    return _restated(spark, ws)


RESTATE_ROLLING_SQL = """
WITH r AS (
  SELECT *, CAST(action_date AS DATE) AS d FROM charge_history WHERE action_date IS NOT NULL
), pick AS (
  SELECT *, least(d + INTERVAL 91 DAY, DATE '2024-01-31') AS run FROM r
  WHERE d BETWEEN DATE '2024-01-01' - INTERVAL 91 DAY AND DATE '2024-01-31'
)
SELECT strftime(action_date, '%Y') AS year, strftime(action_date, '%m') AS month,
       strftime(action_date, '%Y-%m-%d') AS action_day, CAST(charge_no AS DECIMAL(38,0)) AS charge_no,
       st_code, dis_st, dis_ed, hour_st, hour_ed, sp_area, charge, in_usr_id, add_charge, work_day,
       addr5_st, addr5_ed, CAST(area_seq AS DECIMAL(38,0)) AS area_seq, action_name, action_date
FROM pick WHERE logged_at < CAST(run AS TIMESTAMP) - INTERVAL 4 HOUR
"""


def restate_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the 2024-01-15 restatement wrote into each day partition, counted while writing."""
    ws = new_workspace(spark, "charge_restate_counts")
    reports = restate(spark, data_dir, ws, ["2024-01-01", "2024-01-15"], count_days=True)
    counts = reports["2024-01-15"].per_partition
    rows = [(d, n) for d, n in sorted(counts.items()) if n > 0]
    return spark.createDataFrame(rows, "action_day string, rows_written bigint")


RESTATE_ROW_COUNTS_SQL = """
SELECT strftime(action_date, '%Y-%m-%d') AS action_day, count(*) AS rows_written
FROM charge_history
WHERE action_date >= TIMESTAMP '2023-10-16 00:00:00' AND action_date < TIMESTAMP '2024-01-16 00:00:00'
  AND logged_at < TIMESTAMP '2024-01-14 20:00:00'
GROUP BY 1
"""


def history_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover the restated log's partitions into a catalog table and report them."""
    ws = new_workspace(spark, "charge_discovery")
    restate(spark, data_dir, ws, ["2024-01-01", "2024-01-15"])
    result = discover(spark, ws.path("charge_log"), ws.table("charge_log_found"), list(LOG_PARTITIONS))
    return result.partitions


# --- delete by key ------------------------------------------------------------

def deleted_keys(log: DataFrame, day: str, offset_hours: int = 9) -> DataFrame:
    """Keys with an action containing ``DELETE`` (case-sensitive) on local ``day``."""
    lo, hi = T.local_day_bounds(day, day, offset_hours)
    return log.where(
        (F.col("action_date") >= T.ntz(lo)) & (F.col("action_date") < T.ntz(hi))
        & F.col("action_name").contains("DELETE")
    ).select("charge_no")


def rule_delete_by_key(spark: SparkSession, data_dir: str, day: str = "2024-01-15") -> DataFrame:
    """Remove from the bucketed rule replica every rule deleted on local ``day``."""
    ws = new_workspace(spark, "charge_rule_delete")
    t = KeyedTable(ws.table("store_charge"), ws.path("store_charge"), ("charge_no",), buckets=16)
    current = read_table(spark, data_dir, "store_charge")
    merge(spark, t, current)
    delete_keys(spark, t, deleted_keys(read_table(spark, data_dir, "charge_history"), day))
    return spark.table(t.name).select(*current.columns)


RULE_DELETE_BY_KEY_SQL = """
SELECT * FROM store_charge WHERE charge_no NOT IN (
  SELECT charge_no FROM charge_history
  WHERE action_date >= TIMESTAMP '2024-01-14 15:00:00' AND action_date < TIMESTAMP '2024-01-15 15:00:00'
    AND action_name LIKE '%DELETE%')
"""


# --- incremental change-history table ----------------------------------------

def history_table(ws: Workspace) -> KeyedTable:
    return KeyedTable(ws.table("charge_history_daily"), ws.path("charge_history_daily"),
                      ("charge_no",), ("in_date",))


def merge_history_runs(spark: SparkSession, data_dir: str, t: KeyedTable, runs: Sequence[str],
                       skip_failed: bool = False) -> int | tuple[int, list[str]]:
    """Merge the reduced histories of ``runs`` (in order) into ``t`` with one merge.

    Sequential whole-row merges compose: the final row of a key is the reduced
    row of the last run that touched it, so a chunk keeps, per key, the row of
    its latest run and merges once. The table must keep unique, non-NULL keys.

    A run date listed twice in the calendar fails. Alone it raises; with
    ``skip_failed`` (a backfill) it is left out of the chunk, changes nothing,
    and is returned as failed.
    """
    cal = read_table(spark, data_dir, "day_calendar")
    counts = calendar_counts(cal, runs)
    failed: list[str] = []
    if skip_failed:
        failed = [r for r in runs if counts.get(r, 0) > 1]
        runs = [r for r in runs if r not in failed]
    hist = change_history(read_table(spark, data_dir, "store_charge"),
                          read_table(spark, data_dir, "charge_history"), cal, runs, with_tiebreak=True,
                          calendar_hits=counts)
    reduced = reduce_per_key(hist)
    rank = F.array_position(F.array(*[F.lit(r) for r in runs]), F.col("in_date"))
    last = latest_per_key(reduced.withColumn("_run", rank), ["charge_no"], [F.col("_run").desc()])
    batch = last.select(*CHARGE_MODEL.output)
    rep = merge(spark, t, batch)
    check_keys(spark, t)
    return (rep.rows_in, failed) if skip_failed else rep.rows_in


def check_keys(spark: SparkSession, t: KeyedTable) -> None:
    """The unique and not-NULL data tests on the table key, in one grouped pass; fail the
    run if either finds rows."""
    k = t.key[0]
    per_key = spark.table(t.name).groupBy(k).agg(F.count(F.lit(1)).alias("n"))
    got = per_key.agg(
        F.coalesce(F.sum(F.when(F.col(k).isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.count_if(F.col(k).isNotNull() & (F.col("n") > 1)).alias("dups"),
    ).first()
    if got["nulls"] or got["dups"]:
        raise ValueError(f"{t.name}: {k} has NULLs ({got['nulls']}) or repeats ({got['dups']})")


def run_history_merges(spark: SparkSession, data_dir: str, ws: Workspace, runs: Sequence[str],
                       chunk: int = 1, stop_after: int | None = None) -> list[str]:
    t = history_table(ws)
    return run_in_order(
        spark, list(runs), lambda part: merge_history_runs(spark, data_dir, t, part, skip_failed=True),
        ws.table("charge_history_daily_progress"), ws.path("charge_history_daily_progress"),
        chunk=chunk, stop_after=stop_after,
    )


def change_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The incremental history after runs 2024-01-13, -14, -15 and -14 again."""
    ws = new_workspace(spark, "charge_history_merge")
    t = history_table(ws)
    for run in ["2024-01-13", "2024-01-14", "2024-01-15", "2024-01-14"]:
        merge_history_runs(spark, data_dir, t, [run])
    return spark.table(t.name).select(*CHARGE_MODEL.output)


CHANGE_HISTORY_BACKFILL_SQL = merged_history_sql(T.day_range("2023-11-01", "2023-11-30"))


def change_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The incremental history after daily runs over November 2023, resumable."""
    ws = new_workspace(spark, "charge_history_backfill")
    run_history_merges(spark, data_dir, ws, T.day_range("2023-11-01", "2023-11-30"), chunk=10)
    return spark.table(history_table(ws).name).select(*CHARGE_MODEL.output)

