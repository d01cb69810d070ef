"""Parquet, CSV and JSON writers.

Lake tables are Parquet with a tuned layout (32 MiB row groups, 2 MiB pages,
8 MiB dictionary pages, dictionary encoding on). Exports accept Parquet, CSV
and JSON with codec ``none``, ``gzip`` or ``snappy`` and validate both before
anything is written. Row counts are taken with ``DataFrame.observe`` during
the write, never by a second pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

PARQUET_LAYOUT = {
    "parquet.block.size": str(32 * 1024 * 1024),
    "parquet.page.size": str(2 * 1024 * 1024),
    "parquet.dictionary.page.size": str(8 * 1024 * 1024),
    "parquet.enable.dictionary": "true",
}
EXPORT_FORMATS = ("parquet", "csv", "json")
EXPORT_CODECS = ("none", "gzip", "snappy")
NTZ_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
NTZ_ISO = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def check_export(fmt: str, codec: str) -> None:
    """Reject an unknown format or codec before any file is written."""
    if fmt not in EXPORT_FORMATS:
        raise ValueError(f"format must be one of {EXPORT_FORMATS}, got {fmt!r}")
    if codec not in EXPORT_CODECS:
        raise ValueError(f"codec must be one of {EXPORT_CODECS}, got {codec!r}")


def counted(df: DataFrame, name: str = "rows") -> tuple[DataFrame, Observation]:
    """Attach a row counter that fills in when the write runs."""
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def format_options(fmt: str, codec: str) -> dict[str, str]:
    opts = {"compression": codec}
    if fmt == "parquet":
        opts.update(PARQUET_LAYOUT)
    elif fmt == "csv":
        opts.update(header="false", quote='"', escape='"', timestampNTZFormat=NTZ_TEXT,
                    timestampFormat=NTZ_TEXT, lineSep="\n",
                    ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
    elif fmt == "json":
        opts.update(timestampNTZFormat=NTZ_ISO, timestampFormat=NTZ_ISO)
    return opts


def write_parquet(df: DataFrame, path: str, compression: str = "snappy", files: int | None = None) -> int:
    """Replace ``path`` with a Parquet dataset; ``files=1`` writes exactly one file.

    One file needs one writing task, but the plan above it keeps its parallelism:
    ``repartition(1)`` adds a shuffle instead of collapsing the scan.
    """
    check_export("parquet", compression)
    out = df.repartition(files) if files else df
    out, obs = counted(out)
    out.write.mode("overwrite").options(**format_options("parquet", compression)).parquet(path)
    return int(obs.get["rows"])


def export(df: DataFrame, path: str, fmt: str = "parquet", compression: str = "gzip") -> int:
    """Export a query result: Parquet, header-less CSV, or JSON Lines."""
    check_export(fmt, compression)
    out, obs = counted(df)
    out.write.mode("overwrite").format(fmt).options(**format_options(fmt, compression)).save(path)
    return int(obs.get["rows"])


def write_dataset(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    compression: str = "gzip",
    options: Mapping[str, object] | None = None,
) -> int:
    """Write a dataset; caller options (``partition_by``, ``mode``, writer options) win.

    The default mode is overwrite; ``mode="dynamic"`` replaces only the
    partitions present in ``df``.
    """
    check_export(fmt, compression)
    opts = dict(options or {})
    partition_by: Sequence[str] = opts.pop("partition_by", ()) or ()
    mode = str(opts.pop("mode", "overwrite"))
    writer_opts = {**format_options(fmt, compression), **{k: str(v) for k, v in opts.items()}}
    out, obs = counted(df)
    w = out.write.format(fmt).options(**writer_opts)
    if mode == "dynamic":
        w = w.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        w = w.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)
    return int(obs.get["rows"])
