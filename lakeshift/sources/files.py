"""Readers for landed CSV, TSV and JSON files.

Header-less CSV is read as text with names given by position, then typed
(``functions.columns.cast_by_position``), so leading zeros survive and
decimals round from the exact text. Delimited files with a header get a
simple, explicit type rule instead of Spark's inference: a column is
``bigint`` when every non-empty value is an optional sign and digits, else
text. JSON is JSON Lines or one array of records, parsed strictly.
"""

from __future__ import annotations

import posixpath
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.functions.columns import lower_case_names

INTEGER_TEXT = r"^[+-]?[0-9]+$"
CSV_READ = {
    "header": "false", "quote": '"', "escape": '"', "multiLine": "true", "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or glob matches anything, asked through Spark's file listing."""
    try:
        spark.read.format("binaryFile").load(path).select("path").limit(1).collect()
        return True
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return False
        raise


def family_glob(key: str, extension: str = ".csv") -> tuple[str, str]:
    """Members of a dated family: objects sharing ``key`` up to its last ``_``.

    Returns the path pattern and the file-name filter. A name without ``_``
    would match every file in the folder, so it is rejected.
    """
    folder, name = posixpath.split(key)
    if "_" not in name:
        raise ValueError(f"file name {name!r} has no '_' to cut a family prefix at")
    stem = name[: name.rindex("_")]
    return f"{folder}/{stem}*", f"*{extension}"


def read_headerless_csv(
    spark: SparkSession, path: str, columns: Sequence[str], name_filter: str | None = None
) -> DataFrame:
    """Text columns named by position; quoted fields may hold commas, quotes and line breaks."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    reader = spark.read.schema(schema).options(**CSV_READ)
    if name_filter:
        reader = reader.option("pathGlobFilter", name_filter)
    return reader.csv(path)


def infer_integer_columns(df: DataFrame) -> DataFrame:
    """Cast text columns whose every non-empty value is an integer to ``bigint``.

    One aggregate pass decides all columns; empty text becomes NULL.
    """
    cleaned = df.select(*[F.when(F.col(f"`{c}`") == "", None).otherwise(F.col(f"`{c}`")).alias(c)
                          for c in df.columns])
    checks = cleaned.agg(*[
        F.bool_and(F.coalesce(F.col(f"`{c}`").rlike(INTEGER_TEXT), F.lit(True))).alias(f"c{i}")
        for i, c in enumerate(df.columns)
    ]).first()
    return cleaned.select(*[
        F.col(f"`{c}`").cast("bigint").alias(c) if checks[f"c{i}"] else F.col(f"`{c}`")
        for i, c in enumerate(df.columns)
    ])


def read_delimited(
    spark: SparkSession, path: str, sep: str = ",", infer: bool = True,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """A delimited file with a header row; names are lower-cased."""
    opts = {"header": "true", "sep": sep, "quote": '"', "escape": '"', "mode": "FAILFAST",
            "inferSchema": "false", **dict(options or {})}
    df = lower_case_names(spark.read.options(**opts).csv(path))
    if infer:
        return infer_integer_columns(df)
    return df.select(*[F.when(F.col(f"`{c}`") == "", None).otherwise(F.col(f"`{c}`")).alias(c)
                       for c in df.columns])


def read_json_records(
    spark: SparkSession, path: str, schema: str | None = None, options: Mapping[str, str] | None = None
) -> DataFrame:
    """JSON Lines, or an array of records over one or more lines; malformed content fails the read.

    The first line with content tells an array, unless ``options`` set ``multiLine``, so all
    files of one read must have the same form. JSON Lines stay splittable.
    """
    opts = dict(options or {})
    if "multiline" not in {name.lower() for name in opts}:
        first = spark.read.text(path).where(F.col("value").rlike(r"\S")).head()
        opts["multiLine"] = str(bool(first) and first["value"].lstrip("\ufeff \t\r").startswith("[")).lower()
    reader = spark.read.options(mode="FAILFAST", **opts)
    if schema:
        reader = reader.schema(schema)
    return lower_case_names(reader.json(path))


def read_by_extension(
    spark: SparkSession, path: str, extension: str | None = None, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Choose the reader from the file extension (or ``extension``)."""
    ext = (extension or posixpath.splitext(path)[1]).lstrip(".").lower()
    opts = dict(options or {})
    if ext == "csv":
        return read_delimited(spark, path, ",", infer=opts.pop("infer", "true") == "true", options=opts)
    if ext == "tsv":
        return read_delimited(spark, path, "\t", infer=opts.pop("infer", "true") == "true", options=opts)
    if ext == "json":
        return read_json_records(spark, path, opts.pop("schema", None), opts)
    raise ValueError(f"unsupported source extension {ext!r}")
