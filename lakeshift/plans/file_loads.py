"""Jobs for landed files and API payloads.

* ``csv_to_parquet``: one header-less CSV, or a dated family of them, typed by
  position into one gzip Parquet file.
* ``ingest``: a CSV, TSV or JSON file (or inline payloads) into a dataset,
  with caller write options over the defaults.
* ``payload_ingest``: column-oriented JSON payloads into rows, with a
  quarantine of bodies that are not JSON objects.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lakeshift.functions.columns import cast_by_position, lower_case_names
from lakeshift.functions.payload import payload_rows
from lakeshift.sinks import files as K
from lakeshift.sources import files as R
from lakeshift.workspace import new_workspace, read_table

SETTLEMENT_COLUMNS = ["settle_id", "store_id", "settle_date", "gross_amount", "fee_rate", "net_amount", "memo"]
SETTLEMENT_TYPES = ["string", "string", "string", "decimal(12,2)", "decimal(5,4)", "decimal(12,3)", "string"]
PAYOUT_COLUMNS = ["payout_id", "worker_id", "payout_day", "amount", "bonus", "status"]
PAYOUT_TYPES = ["string", "string", "string", "bigint", "decimal(8,0)", "string"]
PAYLOAD_COLUMNS = {"settle_id": "bigint", "amount": "double", "store_id": "string", "0": "string"}
STORE_PROFILE_SCHEMA = "store_id string, name string, open boolean, rating double, tags array<string>"


def read_csv_input(spark: SparkSession, key: str, columns: Sequence[str], single_file: bool = True) -> DataFrame | None:
    """One CSV object, or every ``.csv`` of its dated family; ``None`` if a single file is missing."""
    if single_file:
        if not R.exists(spark, key):
            return None
        return R.read_headerless_csv(spark, key, columns)
    pattern, name_filter = R.family_glob(key)
    if not R.exists(spark, key):
        raise FileNotFoundError(f"family member {key} does not exist")
    return R.read_headerless_csv(spark, pattern, columns, name_filter)


def csv_to_parquet(
    spark: SparkSession, key: str, dest: str, columns: Sequence[str], types: Sequence[str],
    single_file: bool = True,
) -> int | None:
    """Convert CSV to one typed gzip Parquet file replacing ``dest``; returns rows (``None`` if skipped)."""
    df = read_csv_input(spark, key, columns, single_file)
    if df is None:
        return None
    return K.write_parquet(cast_by_position(df, types), dest, "gzip", files=1)


def ingest(
    spark: SparkSession,
    dest: str,
    data: DataFrame | None = None,
    data_path: str | None = None,
    source_extension: str | None = None,
    target_extension: str = "parquet",
    read_option: Mapping[str, str] | None = None,
    write_option: Mapping[str, object] | None = None,
    compression: str = "gzip",
) -> int:
    """Load exactly one of an inline ``data`` frame or a file at ``data_path`` into ``dest``.

    The input is parsed completely (a reliable checkpoint) before ``dest`` is
    touched, so invalid content fails the job and writes nothing.
    """
    if (data is None) == (data_path is None):
        raise ValueError("give exactly one of data or data_path")
    K.check_export(target_extension, compression)
    if data is not None:
        df = lower_case_names(data.toDF(*[str(c) for c in data.columns]))
    else:
        df = R.read_by_extension(spark, data_path, source_extension, read_option)
    df = df.checkpoint(eager=True)
    return K.write_dataset(df, dest, target_extension, compression, write_option)


@dataclass
class PayloadReport:
    valid: int
    quarantined: int
    rows: int


def payload_ingest_to(spark: SparkSession, payloads: DataFrame, dest: str, quarantine: str) -> PayloadReport:
    """Write payload rows and quarantined bodies as gzip Parquet; counts come from the writes."""
    rows, bad = payload_rows(payloads, "body", ["payload_id"], PAYLOAD_COLUMNS)
    n_rows = K.write_parquet(rows, dest, "gzip")
    n_bad = K.write_parquet(bad, quarantine, "gzip")
    n_all = payloads.count()
    return PayloadReport(n_all - n_bad, n_bad, n_rows)


def payload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of every valid payload in ``payload_inbox``, read back from the lake."""
    ws = new_workspace(spark, "payload_ingest")
    payload_ingest_to(spark, read_table(spark, data_dir, "payload_inbox"), ws.path("rows"), ws.path("quarantine"))
    return spark.read.parquet(ws.path("rows"))


PAYLOAD_INGEST_SQL = """
WITH p AS (
  SELECT payload_id, try_cast(body AS JSON) AS j FROM payload_inbox
), v AS (
  SELECT payload_id, j FROM p WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
    AND NOT EXISTS (SELECT 1 FROM (SELECT unnest(json_keys(j)) AS k) WHERE json_type(j, '$."' || k || '"') <> 'OBJECT')
), labels AS (
  SELECT DISTINCT payload_id, j, unnest(json_keys(j, '$."' || c || '"')) AS row_label
  FROM (SELECT payload_id, j, unnest(json_keys(j)) AS c FROM v)
)
SELECT payload_id, row_label,
       TRY_CAST(json_extract_string(j, '$."settle_id"."' || row_label || '"') AS BIGINT) AS settle_id,
       TRY_CAST(json_extract_string(j, '$."amount"."' || row_label || '"') AS DOUBLE) AS amount,
       json_extract_string(j, '$."store_id"."' || row_label || '"') AS store_id,
       json_extract_string(j, '$."0"."' || row_label || '"') AS "0"
FROM labels
"""
