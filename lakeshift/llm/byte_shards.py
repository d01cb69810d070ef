"""Contiguous shards of nearly equal byte size.

Documents are laid out in ``doc_id`` order. Each task sums the sizes it holds; the
running total of these few sums places every document on one global byte line,
which is cut at equal distances. Texts are reduced to a size and a checksum before
anything moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshift.workspace import read_table, shared_root


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` (position in the shard) of every row.

    A size is the text's UTF-8 length plus one; a NULL text has size 1. A document
    belongs to the shard in which its middle byte falls, so a shard misses its target
    by at most one document. Repeated rows each get a slot of their own.
    """
    shared_root(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    task = F.spark_partition_id()
    rows = (docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                        F.crc32(text).alias("text_crc32"))
            .orderBy("doc_id", "text_crc32", "size")
            .select("*", task.alias("task"), F.monotonically_increasing_id().alias("place"))
            .checkpoint())
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    totals = rows.groupBy("task").agg(F.sum("size").alias("task_bytes"), F.count("*").alias("task_rows"))
    offsets = totals.select(
        "task", F.coalesce(F.sum("task_bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("task_rows").over(before), F.lit(0)).alias("rows_before"),
        F.sum("task_bytes").over(everything).alias("all_bytes"))
    within = Window.partitionBy("task").orderBy("place")
    middle = F.col("bytes_before") + F.sum("size").over(within) - F.col("size") / 2
    placed = rows.join(offsets, "task").select(
        "doc_id", "size", "text_crc32",
        F.least(F.floor(middle * shards / F.col("all_bytes")), F.lit(shards - 1)).cast("int").alias("shard"),
        (F.col("rows_before") + F.row_number().over(within) - 1).alias("position"))
    first = placed.groupBy("shard").agg(F.min("position").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(  # one row per shard
        "doc_id", "size", "text_crc32", "shard", (F.col("position") - F.col("first")).alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document in one of 16 shards of nearly equal bytes."""
    placed = assign_shards(read_table(spark, data_dir, "documents"), 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
