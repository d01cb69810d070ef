"""Load column-oriented JSON files, or one such text passed inline, into one dataset.

A text is ``{column: {row label: value}}`` or an array of records, whose labels are their
positions. Each text's form is found out for itself, and all files are read in one scan. Their
values are laid out as one row per cell first, so a very long file is put together by many
tasks, and the columns are those found over all files.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.functions.payload import parse_payload, typed_value
from lakeshift.sinks import files as K
from lakeshift.workspace import shared_root

CELLS = "array<struct<column:string,label:string,value:string>>"


@dataclass
class LoadReport:
    """Rows written, texts loaded, and texts that failed, which are listed in the ``failed`` dataset."""

    rows: int
    loaded: int
    failed: int


def _cells(body: Column) -> Column:
    """All values of a text with their column and row label; NULL if it has neither form."""
    def cell(column: Column, label: Column, value: Column) -> Column:
        return F.struct(column.alias("column"), label.alias("label"), value.alias("value"))

    none = F.array().cast(CELLS)
    columns = F.transform(F.map_entries(parse_payload(body)), lambda c: F.coalesce(F.transform(
        F.map_entries(c["value"]), lambda v: cell(c["key"], v["key"], v["value"])), none))
    records = parse_payload(body, "array<map<string, string>>")
    rows = F.transform(records, lambda r, i: F.transform(
        F.map_entries(r), lambda v: cell(v["key"], i.cast("string"), v["value"])))
    return F.when(F.ltrim(body).startswith("["), F.flatten(rows)).otherwise(F.flatten(columns))


def load_column_json(
    spark: SparkSession, dest: str, failed: str, types: Mapping[str, str], *,
    path: str | None = None, text: str | None = None,
) -> LoadReport:
    """Load the files at ``path`` (a file, folder or pattern), or else ``text``, into ``dest`` as gzip Parquet.

    Rows have ``file_name`` (NULL for inline text), ``row_label``, the columns of ``types``
    and then every other column found, as text. A value that is missing, JSON null or does
    not fit its type is NULL. Names that differ only in case are one column. ``{}`` and
    ``[]`` give no rows. A text in neither form adds none, stops no other, and is listed
    in ``failed``. Spark passes over files of no bytes, so they are neither loaded nor listed.
    """
    if (path is None) == (text is None):
        raise ValueError("give exactly one of path or text")
    shared_root(spark)
    if path is None:
        texts = spark.createDataFrame([(None, text)], "file_name string, body string")
    else:
        texts = spark.read.format("binaryFile").load(path).select(
            F.col("_metadata.file_name").alias("file_name"), F.col("content").cast("string").alias("body"))
    parsed = texts.select("file_name", _cells(F.col("body")).alias("cells")).checkpoint()
    cells = parsed.select("file_name", F.inline("cells"))

    columns = {name.lower(): (name, kind) for name, kind in types.items()}
    found = cells.groupBy(F.lower("column").alias("folded")).agg(F.min("column").alias("column")).orderBy("folded")
    for row in found.collect():  # as many rows as the dataset has columns
        columns.setdefault(row["folded"], (row["column"], "string"))
    values = [typed_value(F.max(F.when(F.lower("column") == folded, F.col("value"))), kind).alias(name)
              for folded, (name, kind) in columns.items()]
    rows = cells.groupBy("file_name", F.col("label").alias("row_label")).agg(*values)

    n_failed = K.write_parquet(parsed.where("cells IS NULL").select("file_name"), failed, "gzip")
    return LoadReport(K.write_parquet(rows, dest, "gzip"), parsed.count() - n_failed, n_failed)
