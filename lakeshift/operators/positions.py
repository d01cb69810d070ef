"""Positions of rows within their groups, without gathering a group in one task.

A window ``row_number()`` over a group sorts the whole group in one task, so
a key holding a third of the rows would hold a third of the data in one
task. ``group_positions`` instead:

1. range-sorts all rows by group and order columns across every task (Spark
   samples the keys, so a hot group is split over many tasks, each holding a
   contiguous, sorted slice);
2. numbers the rows inside each task (``monotonically_increasing_id`` counts
   consecutively within a task) and pins that numbering with a reliable
   checkpoint;
3. counts rows per task and group, a small table with one row per group and
   task it spans, and takes each group's running offset across tasks;
4. joins the offsets back: position = offset + local number - the group's
   first local number in that task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TASK, LOCAL, FIRST, OFFSET = "_pos_task", "_pos_local", "_pos_first", "_pos_offset"


def group_positions(df: DataFrame, group_by: Sequence[str], order_by: Sequence[str],
                    name: str = "position") -> DataFrame:
    """``df`` with ``name``: the 0-based position of each row in its group under ``order_by``
    (ascending, NULL first). Rows equal in every ordering column take consecutive
    positions in an unspecified order."""
    keys = [F.col(c).asc_nulls_first() for c in [*group_by, *order_by]]
    task = F.spark_partition_id().cast("bigint")
    tagged = (
        df.orderBy(*keys)
        .withColumn(TASK, task)
        .withColumn(LOCAL, F.monotonically_increasing_id() - F.shiftleft(task, 33))
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy(TASK, *group_by).agg(
        F.count(F.lit(1)).alias("_n"), F.min(LOCAL).alias(FIRST)
    )
    running = Window.partitionBy(*group_by).orderBy(TASK)
    offsets = counts.select(
        F.col(TASK).alias("_o_task"), *[F.col(c).alias(f"_o_{c}") for c in group_by],
        FIRST, (F.sum("_n").over(running) - F.col("_n")).alias(OFFSET),
    )
    match = F.col(TASK) == F.col("_o_task")
    for c in group_by:
        match = match & F.col(c).eqNullSafe(F.col(f"_o_{c}"))
    joined = tagged.join(offsets, match, "inner")
    position = F.col(OFFSET) + F.col(LOCAL) - F.col(FIRST)
    return joined.select(*df.columns, position.alias(name))
