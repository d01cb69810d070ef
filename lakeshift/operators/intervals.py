"""Validity intervals of changing rows, and what is in force at many moments.

``with_next`` finds where each row's interval ends without gathering a key in one task.
``in_force`` aggregates, for every point in time, the intervals that hold it. It never pairs a
point with all intervals of its key: an interval is cut into whole days, whole hours and the
rest. Whole days and hours are aggregated once per key, and only the rest, at most two pieces
within an hour each, is compared with the points of that hour.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY, HOUR = 86_400_000_000, 3_600_000_000


def with_next(df: DataFrame, keys: Sequence[str], order: str, part: Column, name: str) -> DataFrame:
    """``df`` with ``name``: the next greater row's ``order`` within its key, NULL for the last.

    ``order`` is distinct within a key. ``part`` must not fall as ``order`` grows, such as its
    date. Rows are sorted within each key and part only; the first value of the next part
    comes from a table with one row for each key and part.
    """
    parted = df.withColumn("_part", part)
    later = Window.partitionBy(*keys).orderBy("_part")
    firsts = parted.groupBy(*keys, "_part").agg(F.min(order).alias("_first")).select(
        *keys, "_part", F.lead("_first").over(later).alias("_later"))
    inside = Window.partitionBy(*keys, "_part").orderBy(order)
    joined = parted.withColumn("_next", F.lead(order).over(inside)).join(firsts, [*keys, "_part"])
    return joined.select(*df.columns, F.coalesce("_next", "_later").alias(name))


def _whole_units(pieces: DataFrame, unit: int) -> tuple[DataFrame, DataFrame]:
    """The whole units that each piece covers, one row each, and what is left of the pieces."""
    first, last = F.ceil(F.col("_from") / unit), F.floor(F.col("_to") / unit)
    cut = pieces.withColumns({"_first": first, "_last": last})
    whole = cut.where("_last > _first").withColumn("_unit", F.explode(F.sequence(F.col("_first"), F.col("_last") - 1)))
    inner = F.array(F.struct(F.col("_from"), F.col("_to")))
    outer = F.array(F.struct(F.col("_from"), (F.col("_first") * unit).alias("_to")),
                    F.struct((F.col("_last") * unit).alias("_from"), F.col("_to")))
    rest = cut.withColumn("_rest", F.explode(F.when(F.col("_last") < F.col("_first"), inner).otherwise(outer)))
    kept = [c for c in pieces.columns if c not in ("_from", "_to")]
    return whole.select(*kept, "_unit"), rest.select(*kept, "_rest._from", "_rest._to").where("_from < _to")


def in_force(points: DataFrame, intervals: DataFrame, key: str, at: Column, begin: Column, end: Column,
             value: str) -> DataFrame:
    """``points`` with ``n``, ``low`` and ``high``: how many intervals of its ``key`` hold each point, and their values' range.

    Times are whole microseconds. An interval holds ``begin`` but not ``end``; one whose ``end`` is NULL never ends.
    Points are distinct rows. One held by nothing has ``n`` 0 and no range.
    """
    placed = points.withColumn("_at", at)
    span = placed.agg(F.min("_at"), F.max("_at")).first()
    low, high = (span[0] or 0), (span[1] or 0) + 1
    pieces = intervals.select(
        F.col(key).alias("_key"), F.col(value).alias("_value"), F.greatest(begin, F.lit(low)).alias("_from"),
        F.least(F.coalesce(end, F.lit(high)), F.lit(high)).alias("_to")).where("_from < _to")
    figures = [F.count("*").alias("n"), F.min("_value").alias("low"), F.max("_value").alias("high")]
    days, rest = _whole_units(pieces, DAY)
    hours, rest = _whole_units(rest, HOUR)
    rows = [placed.select(*points.columns, F.lit(0).cast("long").alias("n"), *(
        F.lit(None).cast(intervals.schema[value].dataType).alias(c) for c in ("low", "high")))]
    for unit, whole in ((DAY, days), (HOUR, hours)):
        held = whole.groupBy("_key", "_unit").agg(*figures)
        rows.append(placed.withColumn("_unit", F.floor(F.col("_at") / unit)).join(
            held, (F.col(key) == F.col("_key")) & (held["_unit"] == F.floor(F.col("_at") / unit))).select(
            *points.columns, "n", "low", "high"))
    near = rest.withColumn("_hour", F.floor(F.col("_from") / HOUR))
    rows.append(placed.join(near, (F.col(key) == F.col("_key")) & (F.floor(F.col("_at") / HOUR) == F.col("_hour"))
                            & (F.col("_at") >= F.col("_from")) & (F.col("_at") < F.col("_to"))).select(
        *points.columns, F.lit(1).cast("long").alias("n"), F.col("_value").alias("low"), F.col("_value").alias("high")))
    every = rows[0]
    for some in rows[1:]:
        every = every.unionByName(some)
    return every.groupBy(*points.columns).agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"))
