"""Parameterised SQL over lake tables registered in the catalog.

Callers pass SQL text with named parameters (``:day``) and a database; the
values are bound by Spark, never formatted into the text, and the result
stays a distributed ``DataFrame`` for a sink to write.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from lakeshift.sinks.tables import q, qualified


def register_lake(spark: SparkSession, database: str, data_dir: str, tables: Sequence[str]) -> None:
    """Register ``<data_dir>/<name>.parquet`` files as tables of ``database`` (read only)."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {q(database)}")
    for name in tables:
        path = f"{data_dir.rstrip('/')}/{name}.parquet"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {qualified(database + '.' + name)} USING parquet LOCATION '{path}'"
        )


def lake_query(
    spark: SparkSession, sql: str, args: Mapping[str, object] | None = None, database: str | None = None
) -> DataFrame:
    """Run ``sql`` with bound ``args`` against ``database`` (the current one if omitted).

    The database is only current while Spark analyses the query; the returned
    plan is fully resolved and does not depend on it afterwards.
    """
    if database is None:
        return spark.sql(sql, args=dict(args or {}))
    before = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        return spark.sql(sql, args=dict(args or {}))
    finally:
        spark.catalog.setCurrentDatabase(before)
