"""Catalog tables over Parquet folders, and partition replacement.

A table is a folder of Hive-style partitions registered in the session
catalog. Partition columns are always strings in the catalog, so a month
``01`` stays ``01``. Replacing partitions writes with dynamic overwrite; a
partition that a job empties is cleared with a static ``INSERT OVERWRITE`` of
no rows and dropped from the catalog, so Spark itself removes its files.
"""

from __future__ import annotations

import urllib.parse
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakeshift.sinks.files import PARQUET_LAYOUT

Spec = tuple[str, ...]


def q(name: str) -> str:
    """Quote an identifier."""
    return "`" + name.replace("`", "``") + "`"


def qualified(table: str) -> str:
    return ".".join(q(p) for p in table.split("."))


def lit_sql(value: object) -> str:
    return "NULL" if value is None else "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass
class WriteReport:
    """What one write did: rows written, partitions written and dropped, per-day counts."""

    rows: int = 0
    written: list[Spec] = field(default_factory=list)
    dropped: list[Spec] = field(default_factory=list)
    per_partition: dict[str, int] = field(default_factory=dict)


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def create_table(
    spark: SparkSession, table: str, path: str, df: DataFrame, partition_by: Sequence[str] = ()
) -> None:
    """Register a Parquet table at ``path`` with ``df``'s schema (``CREATE TABLE ... LOCATION``)."""
    cols = ", ".join(
        f"{q(f.name)} {'string' if f.name in partition_by else f.dataType.simpleString()}"
        for f in df.schema.fields
    )
    parts = f" PARTITIONED BY ({', '.join(q(c) for c in partition_by)})" if partition_by else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {qualified(table)} ({cols}) USING parquet{parts} "
        f"LOCATION '{path}'"
    )


def add_partitions(spark: SparkSession, table: str, partition_by: Sequence[str], specs: Iterable[Spec]) -> None:
    specs = list(specs)
    for i in range(0, len(specs), 200):
        clause = " ".join(
            "PARTITION (" + ", ".join(f"{q(c)} = {lit_sql(v)}" for c, v in zip(partition_by, s)) + ")"
            for s in specs[i:i + 200]
        )
        spark.sql(f"ALTER TABLE {qualified(table)} ADD IF NOT EXISTS {clause}")


def clear_partitions(spark: SparkSession, table: str, partition_by: Sequence[str], specs: Iterable[Spec]) -> None:
    """Empty partitions and drop them from the catalog, through Spark SQL only."""
    schema = spark.table(table).schema
    data_cols = [f for f in schema.fields if f.name not in partition_by]
    nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS {q(f.name)}" for f in data_cols)
    for s in specs:
        spec = ", ".join(f"{q(c)} = {lit_sql(v)}" for c, v in zip(partition_by, s))
        spark.sql(
            f"INSERT OVERWRITE TABLE {qualified(table)} PARTITION ({spec}) "
            f"SELECT {nothing} FROM VALUES (1) AS v(_x) WHERE false"
        )
        spark.sql(f"ALTER TABLE {qualified(table)} DROP IF EXISTS PARTITION ({spec})")


def clear_prefix(spark: SparkSession, table: str, partition_by: Sequence[str], prefix: Spec) -> None:
    """Empty and drop, in one statement, every partition whose leading values are ``prefix``.

    A static ``INSERT OVERWRITE`` fixed on the leading partition columns, with
    the rest dynamic and no rows, removes all partitions under that prefix and
    drops them from the catalog.
    """
    if not 0 < len(prefix) < len(partition_by):
        raise ValueError("the prefix must fix some, but not all, partition columns")
    schema = spark.table(table).schema
    data_cols = [f for f in schema.fields if f.name not in partition_by]
    rest = list(partition_by)[len(prefix):]
    nothing = ", ".join(
        [f"CAST(NULL AS {f.dataType.simpleString()}) AS {q(f.name)}" for f in data_cols]
        + [f"CAST(NULL AS string) AS {q(c)}" for c in rest]
    )
    spec = ", ".join([f"{q(c)} = {lit_sql(v)}" for c, v in zip(partition_by, prefix)] + [q(c) for c in rest])
    mode_key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(mode_key)
    spark.conf.set(mode_key, "STATIC")
    try:
        spark.sql(
            f"INSERT OVERWRITE TABLE {qualified(table)} PARTITION ({spec}) "
            f"SELECT {nothing} FROM VALUES (1) AS v(_x) WHERE false"
        )
    finally:
        spark.conf.set(mode_key, before)


def partition_predicate(partition_by: Sequence[str], specs: Iterable[Spec]):
    """A filter on partition columns matching any of ``specs``; it prunes at planning time."""
    pred = F.lit(False)
    for s in specs:
        one = F.lit(True)
        for c, v in zip(partition_by, s):
            one = one & (F.col(c) == v)
        pred = pred | one
    return pred


def write_partitions(
    spark: SparkSession,
    table: str,
    path: str,
    df: DataFrame,
    partition_by: Sequence[str],
    replace: Iterable[Spec] | None = None,
    count_by: tuple[str, Sequence[str]] | None = None,
    compression: str = "gzip",
) -> WriteReport:
    """Replace the partitions present in ``df``; create and register the table if needed.

    ``replace`` lists partitions the job owns: those among them that receive
    no row are emptied and dropped. ``count_by=(column, values)`` also counts
    rows per listed value of ``column`` during the same write.

    Rows are rebalanced on the partition columns before writing, so each task
    writes few partitions (not one small file per task and partition); AQE
    splits a hot partition over several tasks and merges small ones.
    """
    metrics = [
        F.count(F.lit(1)).alias("rows"),
        F.collect_set(F.struct(*[F.col(c).cast("string") for c in partition_by])).alias("parts"),
    ]
    if count_by:
        col, values = count_by
        metrics += [F.count_if(F.col(col) == v).alias(f"n_{i}") for i, v in enumerate(values)]
    # Observe above the rebalance: an empty batch may be planned away below it.
    out = df.hint("rebalance", *partition_by) if partition_by else df
    obs = Observation("write")
    out = out.observe(obs, *metrics)
    if not table_exists(spark, table):
        create_table(spark, table, path, df, partition_by)
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(compression=compression, **PARQUET_LAYOUT)
        .partitionBy(*partition_by)
        .parquet(path)
    )
    got = obs.get
    written = sorted(tuple(r) for r in got["parts"] if None not in tuple(r))
    if len(written) != len(got["parts"]):
        raise ValueError(f"{table}: partition columns {list(partition_by)} hold NULL; "
                         "derive a non-NULL partition value before writing")
    add_partitions(spark, table, partition_by, written)
    dropped: list[Spec] = []
    if replace is not None:
        existing = set(existing_partitions(spark, table, partition_by))
        dropped = sorted((set(replace) - set(written)) & existing)
        clear_partitions(spark, table, partition_by, dropped)
    spark.catalog.refreshTable(table)
    report = WriteReport(int(got["rows"]), written, dropped)
    if count_by:
        report.per_partition = {v: int(got[f"n_{i}"]) for i, v in enumerate(count_by[1])}
    return report


def existing_partitions(spark: SparkSession, table: str, partition_by: Sequence[str]) -> list[Spec]:
    """Partition values registered for ``table`` (catalog metadata only)."""
    out = []
    for r in spark.sql(f"SHOW PARTITIONS {qualified(table)}").collect():
        kv = dict(p.split("=", 1) for p in r[0].split("/"))
        out.append(tuple(_unescape(kv[c]) for c in partition_by))
    return out


def _unescape(v: str) -> str:
    return urllib.parse.unquote(v)


def replace_table(spark: SparkSession, table: str, path: str, df: DataFrame, files: int | None = None,
                  compression: str = "gzip") -> int:
    """Replace an unpartitioned table's folder entirely and register it."""
    out = df.repartition(files) if files else df
    obs = Observation("replace")
    out = out.observe(obs, F.count(F.lit(1)).alias("rows"))
    out.write.mode("overwrite").options(compression=compression, **PARQUET_LAYOUT).parquet(path)
    if not table_exists(spark, table):
        create_table(spark, table, path, df)
    spark.catalog.refreshTable(table)
    return int(obs.get["rows"])


def create_table_as(
    spark: SparkSession, table: str, path: str, df: DataFrame, partition_by: Sequence[str] = (),
    compression: str = "gzip",
) -> WriteReport:
    """Materialise a query as a new ``database.table`` at ``path``, creating the database if
    needed; an existing table is an error (use ``write_partitions`` or a merge to update it)."""
    if "." in table:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {q(table.rsplit('.', 1)[0])}")
    if table_exists(spark, table):
        raise ValueError(f"table {table} already exists")
    if partition_by:
        return write_partitions(spark, table, path, df, partition_by, compression=compression)
    return WriteReport(replace_table(spark, table, path, df, compression=compression))


def add_columns(spark: SparkSession, table: str, columns: Mapping[str, str]) -> None:
    if columns:
        cols = ", ".join(f"{q(c)} {t}" for c, t in columns.items())
        spark.sql(f"ALTER TABLE {qualified(table)} ADD COLUMNS ({cols})")
        spark.catalog.refreshTable(table)
