"""Discover a Parquet folder tree's schema and partitions into the catalog.

Reads the file schemas (merged across files), reads partition values as
text exactly as the folder names hold them, creates the catalog table or adds
new columns and partitions to it, and reports rows and files per partition.
Only partition values and counts reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakeshift.sinks import tables as S


@dataclass
class Discovery:
    partitions: DataFrame
    created: bool = False
    added_columns: list[str] = field(default_factory=list)
    type_conflicts: list[str] = field(default_factory=list)
    new_partitions: list[S.Spec] = field(default_factory=list)


def file_schema(spark: SparkSession, path: str) -> tuple[StructType, list[str]]:
    """Merged schema of every file; conflicting types are reported, not guessed."""
    try:
        return spark.read.option("mergeSchema", "true").parquet(path).schema, []
    except PySparkException as e:
        first = spark.read.option("mergeSchema", "false").parquet(path).schema
        return first, [str(e).splitlines()[0]]


def discover(spark: SparkSession, path: str, table: str, partition_by: Sequence[str]) -> Discovery:
    merged, conflicts = file_schema(spark, path)
    data_fields = [f for f in merged.fields if f.name not in partition_by]
    schema = StructType(data_fields + [StructField(c, StringType()) for c in partition_by])
    df = spark.read.schema(schema).option("basePath", path).parquet(path)
    report = (
        df.select(*partition_by, F.col("_metadata.file_path").alias("_file"))
        .groupBy(*partition_by)
        .agg(F.count(F.lit(1)).alias("row_count"), F.countDistinct("_file").alias("file_count"))
    )
    found = sorted(tuple(r) for r in report.select(*partition_by).collect())

    created = not S.table_exists(spark, table)
    added: list[str] = []
    if created:
        S.create_table(spark, table, path, df, partition_by)
    else:
        have = set(spark.table(table).columns)
        new = {f.name: f.dataType.simpleString() for f in data_fields if f.name not in have}
        S.add_columns(spark, table, new)
        added = list(new)
    before = set(S.existing_partitions(spark, table, partition_by))
    S.add_partitions(spark, table, partition_by, found)
    spark.catalog.refreshTable(table)
    return Discovery(report, created, added if not created else [f.name for f in data_fields],
                     conflicts, sorted(set(found) - before))
