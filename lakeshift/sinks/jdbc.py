"""Publish a query result into an existing database table, all rows or none.

Spark's JDBC writer commits per task, so a failure part-way would leave some
rows behind. ``append_atomic`` therefore writes the rows in parallel to a
fresh staging table, then publishes them with one ``INSERT ... SELECT`` in a
single database transaction opened on the Spark driver (only the statement
crosses, never rows), and drops the staging table whatever happens. Columns
are matched to the target by name, ignoring letter case, in any order.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from lakeshift.sources.jdbc import JdbcSource


def match_columns(source: Sequence[str], target: Sequence[str]) -> list[tuple[str, str]]:
    """Pairs ``(source name, target name)`` matched ignoring case; unmatched names fail."""
    by_lower: dict[str, str] = {}
    for t in target:
        if t.lower() in by_lower:
            raise ValueError(f"target columns {by_lower[t.lower()]!r} and {t!r} differ only in case")
        by_lower[t.lower()] = t
    missing = [c for c in source if c.lower() not in by_lower]
    if missing:
        raise ValueError(f"columns {missing} are not in the target table")
    return [(c, by_lower[c.lower()]) for c in source]


def publish_statement(target: str, staging: str, columns: Sequence[str]) -> str:
    cols = ", ".join(columns)
    return f"INSERT INTO {target} ({cols}) SELECT {cols} FROM {staging}"


def _connection(spark: SparkSession, src: JdbcSource):
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in src.properties.items():
        props.setProperty(k, str(v))
    if src.driver:
        jvm.java.lang.Class.forName(src.driver)
    return jvm.java.sql.DriverManager.getConnection(src.url, props)


def target_columns(spark: SparkSession, src: JdbcSource, table: str) -> list[str]:
    """Column names of the target, from the database's metadata (no rows are read)."""
    return spark.read.format("jdbc").options(**src.options(), dbtable=table).load().columns


def append_atomic(
    spark: SparkSession, df: DataFrame, src: JdbcSource, table: str,
    write_options: Mapping[str, str] | None = None,
) -> int:
    """Insert every row of ``df`` into ``table`` in one transaction; return rows inserted.

    On any failure the target is left exactly as it was and the error is raised.
    """
    pairs = match_columns(df.columns, target_columns(spark, src, table))
    staged = df.select(*[df[s].alias(t) for s, t in pairs])
    staging = f"{table}_stage_{uuid.uuid4().hex[:12]}"
    opts = {**src.options(), "dbtable": staging, **dict(write_options or {})}
    opts.pop("fetchsize", None)
    opts.pop("preferTimestampNTZ", None)
    try:
        staged.write.format("jdbc").options(**opts).mode("errorifexists").save()
        conn = _connection(spark, src)
        try:
            conn.setAutoCommit(False)
            stmt = conn.createStatement()
            try:
                inserted = stmt.executeUpdate(publish_statement(table, staging, [t for _, t in pairs]))
                conn.commit()
            except Exception:
                conn.rollback()
                raise
            finally:
                stmt.close()
        finally:
            conn.close()
        return int(inserted)
    finally:
        _drop_staging(spark, src, staging)


def _drop_staging(spark: SparkSession, src: JdbcSource, staging: str) -> None:
    """Drop the staging table; a failure here never hides the publish's own error."""
    try:
        conn = _connection(spark, src)
    except Exception:
        return
    try:
        stmt = conn.createStatement()
        try:
            stmt.executeUpdate(f"DROP TABLE {staging}")
        finally:
            stmt.close()
    except Exception:
        return
    finally:
        conn.close()
