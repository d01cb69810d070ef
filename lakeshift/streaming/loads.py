"""Continuous loads with Structured Streaming.

Each stream saves its progress in a checkpoint folder, so a restart resumes
after the last committed micro-batch. Writes inside ``foreachBatch`` are
idempotent, which makes the at-least-once replay of a batch exactly-once in
effect:

* appends carry the micro-batch id as the last partition level, so a
  replayed batch overwrites only its own files (dynamic overwrite); a key's
  per-batch partitions are merged into generations (see ``compact_batches``)
  so a long-running stream does not pile them up;
* upserts keep the newest row under a total order, so applying a batch twice
  changes nothing;
* file conversion uses Spark's file sink, whose commit log is exactly-once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeshift.functions.columns import typed_columns
from lakeshift.operators.upsert import KeyedTable, upsert
from lakeshift.plans.charge_loads import LOG_PARTITIONS, shape_log
from lakeshift.plans.order_loads import newest_encrypted, newest_first
from lakeshift.sinks import tables as S
from lakeshift.sources.files import CSV_READ

BATCH = "_batch"


def _run(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


TIER = "_tier"
NEW, MERGED = "b", "g"
COMPACT_AFTER = 8


def append_batches(table: str, path: str, partition_by: Sequence[str], compact_after: int | None = COMPACT_AFTER):
    """A ``foreachBatch`` function appending each micro-batch exactly once.

    Rows land in ``(*partition_by, _tier='b', _batch=<id>)``. With
    ``compact_after`` a key holding that many per-batch partitions has them
    merged into one ``_tier='g'`` generation (see ``compact_batches``).
    """
    layout = [*partition_by, TIER, BATCH]

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        out = batch.withColumn(TIER, F.lit(NEW)).withColumn(BATCH, F.lit(f"{batch_id:012d}"))
        S.write_partitions(spark, table, path, out, layout)
        if compact_after:
            compact_batches(spark, table, path, partition_by, batch_id, compact_after)

    return write


def compact_batches(spark: SparkSession, table: str, path: str, partition_by: Sequence[str],
                    running_id: int, min_parts: int) -> int:
    """Merge a key's per-batch partitions into one generation once it holds ``min_parts``.

    Returns the number of keys merged. Generations are never rewritten, so a
    late row never makes a whole key be rewritten. Crash-safe on replay of the
    running batch (the only batch Spark may replay): the generation is
    written first (an idempotent overwrite of the same rows), then the merge is
    recorded in ``<path>/_compactions``, then the key's per-batch partitions are
    cleared with one statement per key. A replay that finds its record skips
    the merge and clears again, which also removes its own re-appended rows,
    already part of the generation.
    """
    keys_of = len(partition_by)
    layout = [*partition_by, TIER, BATCH]
    record_path = f"{path.rstrip('/')}/_compactions"
    keys = _recorded_merge(spark, record_path, running_id)
    if keys is None:
        counts: dict[S.Spec, int] = {}
        for spec in S.existing_partitions(spark, table, layout):
            if spec[keys_of] == NEW:
                counts[spec[:keys_of]] = counts.get(spec[:keys_of], 0) + 1
        keys = sorted(k for k, n in counts.items() if n >= min_parts)
        if not keys:
            return 0
        rows = (
            spark.table(table)
            .where(S.partition_predicate(list(partition_by), keys) & (F.col(TIER) == NEW))
            .withColumn(TIER, F.lit(MERGED))
            .withColumn(BATCH, F.lit(f"{running_id:012d}"))
        )
        S.write_partitions(spark, table, path, rows, layout)
        spark.createDataFrame(
            [(running_id, list(k)) for k in keys], "batch_id bigint, spec array<string>"
        ).write.mode("append").parquet(record_path)
    for k in keys:
        S.clear_prefix(spark, table, layout, (*k, NEW))
    spark.catalog.refreshTable(table)
    return len(keys)


def _recorded_merge(spark: SparkSession, record_path: str, running_id: int) -> list[S.Spec] | None:
    """Keys that the running batch's compaction merged, if it recorded one before."""
    try:
        rows = (spark.read.schema("batch_id bigint, spec array<string>").parquet(record_path)
                .where(F.col("batch_id") == running_id).select("spec").collect())
    except AnalysisException:
        return None
    return sorted({tuple(r["spec"]) for r in rows}) or None


def log_stream_load(
    log_stream: DataFrame, table: str, path: str, checkpoint: str, available_now: bool = True,
    compact_after: int | None = COMPACT_AFTER,
) -> StreamingQuery:
    """Append the action log into UTC day partitions as it arrives; late rows go to old days."""
    shaped = shape_log(log_stream.where(F.col("action_date").isNotNull()))
    writer = shaped.writeStream.foreachBatch(append_batches(table, path, LOG_PARTITIONS, compact_after))
    return _run(writer, checkpoint, available_now)


def order_stream_upsert(
    order_stream: DataFrame, table: KeyedTable, key: Column, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Upsert each micro-batch of orders, encrypted, keeping the newest row per order id."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = newest_encrypted(batch.where(F.col("ordered_at").isNotNull()), key)
        upsert(spark, table, rows, newest_first(key), newest_wins=True, table_wide_key=True)

    writer = order_stream.writeStream.foreachBatch(apply)
    return _run(writer, checkpoint, available_now)


def csv_file_stream(
    spark: SparkSession, root: str, name_glob: str, columns: Sequence[str], types: Sequence[str],
    max_files: int = 100,
) -> DataFrame:
    """New header-less CSV files under ``root`` whose name matches ``name_glob``, typed by position.

    ``source_key`` is each row's object key relative to ``root``.
    """
    schema = ", ".join(f"`{c}` string" for c in columns)
    raw = (
        spark.readStream.schema(schema).options(**CSV_READ)
        .option("pathGlobFilter", name_glob).option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", max_files)
        .csv(root)
    )
    marker = root.split(":", 1)[-1].strip("/") + "/"
    path = F.col("_metadata.file_path")
    key = F.substr(path, F.instr(path, marker) + len(marker))
    return raw.select(key.alias("source_key"), *typed_columns(columns, types))


def file_stream_to_parquet(stream: DataFrame, dest: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append a stream to a Parquet folder with the exactly-once file sink (gzip)."""
    writer = stream.writeStream.format("parquet").option("path", dest).option("compression", "gzip")
    return _run(writer, checkpoint, available_now)
