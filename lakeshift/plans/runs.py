"""Run a sequence of daily job runs in order, resumably.

Progress is a small catalog table next to the target, one row per finished
run. A restart skips to the first unfinished run. Runs are applied in chunks:
each job states how a chunk of consecutive runs equals running them one after
another (for example, runs whose partitions are disjoint commute), so a
backfill of a hundred days is a handful of Spark jobs, not a hundred. Every
chunk is idempotent, so a chunk interrupted before its progress row is
written is simply applied again. A run that fails on its own input (for
example a run date listed twice in the calendar) changes nothing and is
recorded with status ``failed``; the sequence goes on, as a scheduler's next
daily run would.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from lakeshift.sinks.tables import qualified, table_exists


def finished_runs(spark: SparkSession, progress_table: str) -> set[str]:
    if not table_exists(spark, progress_table):
        return set()
    return {r["run"] for r in spark.table(progress_table).select("run").collect()}


def pending_runs(runs: Sequence[str], done: set[str]) -> list[str]:
    """Runs from the first unfinished one on, in order."""
    for i, r in enumerate(runs):
        if r not in done:
            return list(runs[i:])
    return []


def record_runs(spark: SparkSession, progress_table: str, path: str, runs: Sequence[str], rows: int,
                failed: Sequence[str] = ()) -> None:
    df = spark.createDataFrame(
        [(r, rows, "failed" if r in failed else "done") for r in runs],
        "run string, rows bigint, status string",
    ).withColumn("finished_at", F.localtimestamp())
    if not table_exists(spark, progress_table):
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {qualified(progress_table)} "
            f"(run string, rows bigint, status string, finished_at timestamp_ntz) "
            f"USING parquet LOCATION '{path}'"
        )
    df.write.insertInto(progress_table)


def run_in_order(
    spark: SparkSession,
    runs: Sequence[str],
    apply: Callable[[list[str]], int | tuple[int, list[str]]],
    progress_table: str,
    progress_path: str,
    chunk: int = 1,
    stop_after: int | None = None,
) -> list[str]:
    """Apply ``runs`` in order, ``chunk`` at a time, skipping finished runs.

    ``apply`` gets a list of consecutive runs and returns rows written, or
    ``(rows, failed_runs)`` when some runs of the chunk failed without effect.
    ``stop_after`` ends the sequence early after that many runs (as a stopped
    scheduler would), for resuming later. Returns the runs applied now.
    """
    todo = pending_runs(runs, finished_runs(spark, progress_table))
    if stop_after is not None:
        todo = todo[:stop_after]
    applied: list[str] = []
    for i in range(0, len(todo), max(1, chunk)):
        part = todo[i:i + max(1, chunk)]
        result = apply(part)
        rows, failed = result if isinstance(result, tuple) else (result, [])
        record_runs(spark, progress_table, progress_path, part, rows, failed)
        applied += part
    return applied
