"""The daily change history, produced continuously from a streamed action log.

Every micro-batch is appended (exactly once, by batch id) to the log seen so
far, partitioned by its day key so later reads prune. The stream's clock is
the latest ``logged_at`` seen. A local day closes once the clock, less a
grace period, has passed the day's end: its history is then computed from the
log seen so far and the current rules, and written into partition ``in_date``
of the output table. Closed days are recorded with the clock that closed them,
so a restart neither repeats nor skips a day; every micro-batch also records
its latest ``logged_at`` and earliest local day, so no batch rescans the log. A day that the calendar lists
twice is recorded as rejected and produces no rows; a day it lacks closes empty.

Rows may arrive after their day has closed. They are kept like all others, and
the closed days that can read them are computed again in the same micro-batch.

The seen log stays bounded in partitions: the per-micro-batch partitions of day
keys that no open day can read are merged, once per micro-batch that adds to them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeshift.functions import time as T
from lakeshift.operators.history import CHARGE_MODEL, calendar_counts, change_history
from lakeshift.sinks import tables as S
from lakeshift.streaming.loads import BATCH, MERGED, NEW, TIER, _run

DAY = "_day"
NO_DAY = "none"
SEEN = "seen"
SEEN_LAYOUT = [DAY, TIER, BATCH]


@dataclass(frozen=True)
class HistoryStreamTables:
    """Where the stream keeps the log seen so far, its output and its closed days."""

    log: str
    log_path: str
    out: str
    out_path: str
    closed: str
    closed_path: str


def _stream_state(spark: SparkSession, t: HistoryStreamTables):
    """The stream's clock, its last closed day and its earliest seen day, as one aggregate.

    The record table grows by a row per micro-batch, so it is summarised in
    Spark and only these three values reach the driver.
    """
    seen = F.col("status") == SEEN
    return spark.table(t.closed).agg(
        F.max("clock").alias("clock"),
        F.max(F.when(~seen, F.col("day"))).alias("last_closed"),
        F.min(F.when(seen, F.col("day"))).alias("first_seen"),
    ).first()


def _record(spark: SparkSession, t: HistoryStreamTables, rows: list[tuple[str, dt.datetime, str]]) -> None:
    df = spark.createDataFrame(
        [(d, c.isoformat(sep=" "), s) for d, c, s in rows], "day string, clock string, status string"
    ).withColumn("clock", F.col("clock").cast("timestamp_ntz"))
    if not S.table_exists(spark, t.closed):
        S.create_table(spark, t.closed, t.closed_path, df)
    df.write.insertInto(t.closed)


def _needed_from(state) -> str | None:
    """The smallest day key an open day can still read: a day's history reads the day keys
    of that day and the one before, and the first open day follows the last closed one."""
    return state["last_closed"] if state is not None else None


def _compact_seen_log(spark: SparkSession, t: HistoryStreamTables, needed: str | None, batch: str) -> None:
    """Merge the per-micro-batch partitions of every day key below ``needed``.

    They become one merged partition per day key, named after the running micro-batch,
    and are then cleared with one statement per day key. Earlier merged partitions
    are never rewritten.
    """
    if not needed:
        return
    days = sorted({
        d for d, tier, _ in S.existing_partitions(spark, t.log, SEEN_LAYOUT)
        if d != NO_DAY and d < needed and tier == NEW
    })
    if not days:
        return
    rows = (
        spark.table(t.log)
        .where(F.col(DAY).isin(days) & (F.col(TIER) == NEW))
        .withColumn(TIER, F.lit(MERGED))
        .withColumn(BATCH, F.lit(batch))
    )
    S.write_partitions(spark, t.log, t.log_path, rows, SEEN_LAYOUT)
    for d in days:
        S.clear_prefix(spark, t.log, SEEN_LAYOUT, (d, NEW))
    spark.catalog.refreshTable(t.log)


def _finish_compaction(spark: SparkSession, t: HistoryStreamTables, batch: str) -> list[str]:
    """The day keys that an earlier try of this micro-batch has merged, its own rows included.

    What that try had merged but not yet cleared is cleared now.
    """
    if not S.table_exists(spark, t.log):
        return []
    parts = S.existing_partitions(spark, t.log, SEEN_LAYOUT)
    merged = sorted({d for d, tier, b in parts if tier == MERGED and b == batch})
    for d in sorted({d for d, tier, _ in parts if tier == NEW} & set(merged)):
        S.clear_prefix(spark, t.log, SEEN_LAYOUT, (d, NEW))
    return merged


def _reopened_days(keys: list[str], last_closed: str | None) -> list[str]:
    """The closed days whose history can read rows with these day ``keys``."""
    if not last_closed:
        return []
    return sorted({d for key in keys for d in (key, T.day_shift(key, 1)) if d <= last_closed})


def change_history_stream(
    log_stream: DataFrame,
    current: DataFrame,
    calendar: DataFrame,
    tables: HistoryStreamTables,
    checkpoint: str,
    grace_hours: int = 0,
    available_now: bool = True,
) -> StreamingQuery:
    offset = CHARGE_MODEL.offset_hours

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        first_day = T.local_date(F.col(CHARGE_MODEL.action_time), offset)
        batch_clock, batch_first, batch_days = batch.agg(
            F.max(CHARGE_MODEL.logged_at), F.min(first_day), F.collect_set(CHARGE_MODEL.action_day)
        ).first()
        if batch_clock is None:
            return
        seen = batch.withColumn(DAY, F.coalesce(F.col(CHARGE_MODEL.action_day), F.lit(NO_DAY)))
        name = f"{batch_id:012d}"
        seen = seen.withColumn(TIER, F.lit(NEW)).withColumn(BATCH, F.lit(name))
        merged = _finish_compaction(spark, tables, name)
        if merged:
            seen = seen.where(~F.col(DAY).isin(merged))
        S.write_partitions(spark, tables.log, tables.log_path, seen, SEEN_LAYOUT)
        _record(spark, tables, [(batch_first.isoformat() if batch_first else None, batch_clock, SEEN)])

        state = _stream_state(spark, tables)
        clock = state["clock"]
        if state["last_closed"]:
            first = dt.date.fromisoformat(state["last_closed"]) + dt.timedelta(days=1)
        elif state["first_seen"]:
            first = dt.date.fromisoformat(state["first_seen"])
        else:
            return
        last_closable = (clock - dt.timedelta(hours=grace_hours) + dt.timedelta(hours=offset)).date() \
            - dt.timedelta(days=1)
        new = T.day_range(first.isoformat(), last_closable.isoformat()) if first <= last_closable else []
        days = _reopened_days(batch_days, state["last_closed"]) + new
        if not days:
            return
        counts = calendar_counts(calendar, days)
        good = [d for d in days if counts.get(d, 0) <= 1]
        keep = [d for d in good if counts.get(d) == 1]
        read = sorted({key for d in days for key in (T.day_shift(d, -1), d)})
        pruned = spark.table(tables.log).where(F.col(DAY).isin(read)).drop(BATCH, TIER, DAY)
        history = change_history(current, pruned, calendar, keep)
        S.write_partitions(spark, tables.out, tables.out_path, history, ["in_date"],
                           replace=[(d,) for d in good])
        if new:
            status = {d: "rejected" if counts.get(d, 0) > 1 else ("closed" if d in counts else "absent")
                      for d in new}
            _record(spark, tables, [(d, clock, status[d]) for d in new])
        _compact_seen_log(spark, tables, _needed_from(_stream_state(spark, tables)), name)

    writer = log_stream.writeStream.foreachBatch(apply)
    return _run(writer, checkpoint, available_now)
