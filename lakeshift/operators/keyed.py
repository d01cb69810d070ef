"""Top-1 per key and batch key checks.

``latest_per_key`` is a ``row_number() = 1`` filter. Spark plans it as a
``WindowGroupLimit`` before and after the shuffle, so a hot key is cut to one
row per map task before it moves; one key holding a third of the rows does not
end up whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under ``order`` (for example ``desc_nulls_last``)."""
    rank = "__rank"
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) == 1).drop(rank)


def full_row_order(df: DataFrame, exclude: Sequence[str] = ()) -> list[Column]:
    """Every remaining column as a final tie-break, so the pick is deterministic."""
    return [F.col(f"`{c}`").asc_nulls_first() for c in df.columns if c not in exclude]


def key_problems(batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that are NULL or repeated in a batch, with their row counts."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return (
        batch.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"))
        .where((F.col("n") > 1) | any_null)
    )


def require_unique_keys(batch: DataFrame, keys: Sequence[str]) -> None:
    """Fail before writing when a key is NULL or repeated."""
    bad = key_problems(batch, keys).limit(5).collect()
    if bad:
        sample = ", ".join(str(tuple(r[k] for k in keys)) + f" x{r['n']}" for r in bad)
        raise ValueError(f"batch keys {list(keys)} are NULL or repeated: {sample}")
