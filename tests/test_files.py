"""File readers and writers on small files built by the test (all content is made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from lakeshift.functions.columns import typed_columns
from lakeshift.sinks.files import check_export, write_dataset
from lakeshift.sources.files import (
    family_glob,
    read_by_extension,
    read_headerless_csv,
    read_json_records,
)


def local(path) -> str:
    return f"file://{path}"


def test_family_glob_cuts_at_the_last_underscore():
    assert family_glob("t0/store_settlement/b000/store_settlement_2024-01-05.csv") == (
        "t0/store_settlement/b000/store_settlement*", "*.csv")
    with pytest.raises(ValueError):
        family_glob("t0/store_settlement/b000/settlement20240105.csv")


def test_headerless_csv_keeps_quotes_newlines_and_zeros(spark, tmp_path):
    body = ('000000000001,00000042,2024-01-05,2.675,0.1250,,"memo, with comma"\r\n'
            '000000000002,00000043,2024-01-05,2.665,0.1250,-3.005,"line one\nline two ""quoted"""\n'
            '000000000003,00000044,2024-01-06,0.125,0.0500,1.000,NULL\n')
    (tmp_path / "store_settlement_2024-01-05.csv").write_text(body, encoding="utf-8")
    (tmp_path / "store_settlement_2024-01-04.csv.bak").write_text("garbage,row\n", encoding="utf-8")
    cols = ["settle_id", "store_id", "settle_date", "gross_amount", "fee_rate", "net_amount", "memo"]
    types = ["string", "string", "string", "decimal(12,2)", "decimal(5,4)", "decimal(12,3)", "string"]
    raw = read_headerless_csv(spark, local(tmp_path / "store_settlement*"), cols, "*.csv")
    got = sorted(tuple(r) for r in raw.select(*typed_columns(cols, types)).collect())
    assert got == [
        ("000000000001", "00000042", "2024-01-05", Decimal("2.68"), Decimal("0.1250"), None, "memo, with comma"),
        ("000000000002", "00000043", "2024-01-05", Decimal("2.66"), Decimal("0.1250"), Decimal("-3.005"),
         'line one\nline two "quoted"'),
        ("000000000003", "00000044", "2024-01-06", Decimal("0.12"), Decimal("0.0500"), Decimal("1.000"), "NULL"),
    ]


def test_tsv_header_is_lower_cased_and_integers_inferred(spark, tmp_path):
    (tmp_path / "area_fee_2024-01-05.tsv").write_text(
        "AREA_CODE\tfee\tvalid_from\tnote\n01234\t3000\t2024-01-05\t\n99999\t\t2024-02-01\tfar\n",
        encoding="utf-8")
    df = read_by_extension(spark, local(tmp_path / "area_fee_2024-01-05.tsv"))
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["bigint", "bigint", "string", "string"]
    assert df.columns == ["area_code", "fee", "valid_from", "note"]
    assert sorted(tuple(r) for r in df.collect()) == [(1234, 3000, "2024-01-05", None),
                                                      (99999, None, "2024-02-01", "far")]


@pytest.mark.parametrize("body", [
    '{"store_id": "0001", "rating": 4.5, "tags": []}\n{"store_id": "0002", "rating": null, "tags": ["a"]}\n',
    '[{"store_id": "0001", "rating": 4.5, "tags": []}, {"store_id": "0002", "rating": null, "tags": ["a"]}]',
    '\n[\n  {"store_id": "0001", "rating": 4.5,\n   "tags": []},\n  {"store_id": "0002", "rating": null, "tags": ["a"]}\n]\n',
])
def test_json_lines_or_array_of_records(spark, tmp_path, body):
    path = tmp_path / "store_profile.json"
    path.write_text(body, encoding="utf-8")
    df = read_json_records(spark, local(path), "store_id string, rating double, tags array<string>")
    assert sorted(tuple(r) for r in df.collect()) == [("0001", 4.5, []), ("0002", None, ["a"])]


def test_cut_off_json_fails(spark, tmp_path):
    path = tmp_path / "store_profile.json"
    path.write_text('{"store_id": "0001", "rating": 4.', encoding="utf-8")
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_json_records(spark, local(path), "store_id string, rating double").collect()


def test_export_validates_before_writing(tmp_path):
    with pytest.raises(ValueError):
        check_export("parquet", "brotli")
    with pytest.raises(ValueError):
        check_export("xlsx", "gzip")


ORDERS = [
    (1, "ST1", "HD1", "010-0000-0000", Decimal("12.50"), 'addr, "quoted"\nsecond line',
     dt.datetime(2024, 1, 15, 1, 2, 3, 456789), dt.datetime(2024, 1, 15, 1, 3), None),
    (2, "ST2", "HD2", None, None, None, dt.datetime(2024, 1, 15, 23, 59, 59, 999999),
     dt.datetime(2024, 1, 16, 0, 0), dt.datetime(2024, 1, 17, 0, 0)),
]


def test_write_dataset_caller_options_win(spark, tmp_path):
    df = spark.createDataFrame([("01", "a"), ("02", "b")], "code string, valid_from string")
    out = local(tmp_path / "ds")
    opts = {"partition_by": ["valid_from"], "mode": "append"}
    write_dataset(df, out, "parquet", "gzip", opts)
    write_dataset(df.limit(1), out, "parquet", "gzip", opts)
    back = spark.read.schema("code string, valid_from string").parquet(out)
    assert sorted(tuple(r) for r in back.collect()) == [("01", "a"), ("01", "a"), ("02", "b")]
