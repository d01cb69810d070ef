"""Scalar functions: time keys and windows, casts and rounding, encryption, payloads."""

from __future__ import annotations

import base64
import datetime as dt
import json
import os
import subprocess
import sys
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lakeshift.functions import crypto
from lakeshift.functions import time as T
from lakeshift.functions.columns import (
    cast_by_position,
    lower_case_names,
    quantize_decimal,
    typed_columns,
    wide_integer,
)
from lakeshift.functions.payload import payload_rows, rows_to_column_json

# --- time -------------------------------------------------------------------------


def test_partition_keys_ignore_session_zone(spark):
    # 02:30 on 2024-03-10 does not exist in New York (the session zone); the key must not move.
    df = spark.createDataFrame(
        [(dt.datetime(2024, 3, 10, 2, 30),), (dt.datetime(2024, 1, 5, 23, 59, 59, 999999),)],
        "ts timestamp_ntz",
    )
    keys = T.partition_keys(F.col("ts"))
    parts = T.calendar_parts(F.col("ts"))
    rows = df.select(keys["year"], keys["month"], keys["date"], parts["hour"],
                     T.timestamp_text(F.col("ts"))).collect()
    assert [tuple(r) for r in rows] == [
        ("2024", "03", "2024-03-10", "02", "2024-03-10 02:30:00.000000"),
        ("2024", "01", "2024-01-05", "23", "2024-01-05 23:59:59.999999"),
    ]


def test_calendar_parts_with_offset(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 14, 20, 0, 0),)], "ts timestamp_ntz")
    p = T.calendar_parts(F.col("ts"), offset_hours=9)
    r = df.select(*[v.alias(k) for k, v in p.items()]).first().asDict()
    assert r == {
        "epoch_seconds": int(dt.datetime(2024, 1, 15, 5, tzinfo=dt.timezone.utc).timestamp()),
        "date": "2024-01-15", "year": "2024", "month": "01", "month_no_pad": "1",
        "day": "15", "day_no_pad": "15", "hour": "05",
    }


@pytest.mark.parametrize(
    "lookback, lookahead, start, end, want_start, want_end",
    [
        (1, 0, "09:00:00", "08:59:59", "2024-01-14 09:00:00", "2024-01-15 08:59:59"),
        (0, 1, "09:00:00", "08:59:59", "2024-01-15 09:00:00", "2024-01-16 08:59:59"),
        (91, 1, "09:00:00", "08:59:59", "2023-10-16 09:00:00", "2024-01-16 08:59:59"),
    ],
)
def test_batch_windows_of_a_run(spark, lookback, lookahead, start, end, want_start, want_end):
    runs = spark.createDataFrame([(dt.datetime(2024, 1, 14, 20, 0, 0),)], "run_time timestamp_ntz")
    r = T.batch_windows(runs, "run_time", 9, lookback, lookahead, start, end).first()
    assert r["base_date"] == "2024-01-15"
    assert r["window_start"] == dt.datetime.fromisoformat(want_start)
    assert r["window_end"] == dt.datetime.fromisoformat(want_end)


def test_default_window_spans_two_days(spark):
    runs = spark.createDataFrame([(dt.datetime(2024, 1, 14, 20, 0, 0),)], "run_time timestamp_ntz")
    r = T.batch_windows(runs, "run_time").first()
    assert (r["window_start"], r["window_end"]) == (
        dt.datetime(2024, 1, 14, 0, 0, 0), dt.datetime(2024, 1, 15, 23, 59, 59))


def test_consecutive_local_days_cover_each_time_once(spark):
    times = [dt.datetime(2024, 1, 14, 14, 59, 59, 999999), dt.datetime(2024, 1, 14, 15, 0, 0),
             dt.datetime(2024, 1, 15, 14, 59, 59, 500000), dt.datetime(2024, 1, 15, 15, 0, 0), None]
    df = spark.createDataFrame([(t,) for t in times], "ts timestamp_ntz")
    hits = []
    for day in ["2024-01-14", "2024-01-15", "2024-01-16"]:
        lo, hi = T.local_day_bounds(day, day, 9)
        hits += [r[0] for r in df.where(T.in_window(F.col("ts"), T.ntz(lo), T.ntz(hi))).collect()]
    assert sorted(hits) == sorted(t for t in times if t is not None)


def test_utc_from_zone_and_shift(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 15, 8, 30),)], "ts timestamp_ntz")
    r = df.select(T.utc_from_zone(F.col("ts"), "Asia/Seoul").alias("u"),
                  T.shift_date_text(F.lit("2024-03-01"), -1).alias("d")).first()
    assert r["u"] == dt.datetime(2024, 1, 14, 23, 30)
    assert r["d"] == "2024-02-29"


# --- columns ----------------------------------------------------------------------


def test_quantize_rounds_half_even_on_the_text(spark):
    df = spark.createDataFrame([("2.675",), ("2.665",), ("0.125",), ("-3.005",), (" 1.5 ",), (None,)], "t string")
    got = [r[0] for r in df.select(quantize_decimal(F.col("t"), 12, 2)).collect()]
    assert got == [Decimal("2.68"), Decimal("2.66"), Decimal("0.12"), Decimal("-3.00"), Decimal("1.50"), None]


def test_quantize_overflow_raises(spark):
    df = spark.createDataFrame([("123456.7",)], "t string")
    with pytest.raises(PySparkException):
        df.select(quantize_decimal(F.col("t"), 5, 2)).collect()


def test_wide_integer_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("2.50"),), (Decimal("-2.50"),), (Decimal("2.49"),), (None,)],
                               "a decimal(18,2)")
    got = [r[0] for r in df.select(wide_integer(F.col("a"))).collect()]
    assert got == [Decimal(3), Decimal(-3), Decimal(2), None]


def test_typed_columns_keep_leading_zeros_and_empty_is_null(spark):
    df = spark.createDataFrame([("000123", "", "7"), ("000456", "2.5", " 8 ")], "a string, b string, c string")
    out = df.select(*typed_columns(["a", "b", "c"], ["string", "decimal(5,1)", "bigint"])).collect()
    assert [tuple(r) for r in out] == [("000123", None, 7), ("000456", Decimal("2.5"), 8)]


def test_cast_by_position_short_list_leaves_rest(spark):
    df = spark.createDataFrame([("1", "x", "2.0")], "a string, b string, c string")
    out = cast_by_position(df, ["bigint"])
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["bigint", "string", "string"]
    with pytest.raises(ValueError):
        cast_by_position(df, ["bigint"] * 4)


def test_lower_case_names_rejects_clashes(spark):
    df = spark.createDataFrame([(1, 2)], "WORKER_ID int, Name int")
    assert lower_case_names(df).columns == ["worker_id", "name"]
    with pytest.raises(ValueError):
        lower_case_names(spark.createDataFrame([(1, 2)], "A int, a2 int").toDF("A", "a"))


# --- encryption -------------------------------------------------------------------

SECRET = b"k" * 31 + b"z"  # made-up key for the test


@pytest.fixture(scope="module")
def keys(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("keys")
    crypto.store_key(spark, f"{folder}/a", SECRET)
    crypto.store_key(spark, f"{folder}/b", b"o" * 32)  # made-up key for the test
    return crypto.stored_key(spark, f"{folder}/a"), crypto.stored_key(spark, f"{folder}/b")


def test_encrypt_round_trip_keeps_null_and_empty(spark, keys):
    long_text = "x" * 200
    df = spark.createDataFrame([("010-1234-5678",), ("",), (None,), (long_text,), ("한글 주소",)], "p string")
    enc = df.select(F.col("p"), crypto.encrypt(F.col("p"), keys[0]).alias("c"))
    rows = enc.select("p", "c", crypto.decrypt(F.col("c"), keys[0]).alias("d")).collect()
    for r in rows:
        assert r["d"] == r["p"]
        if r["p"] is not None:
            assert r["c"] != r["p"] and "\n" not in r["c"]
        else:
            assert r["c"] is None


def test_encryption_is_randomised_and_key_bound(spark, keys):
    df = spark.createDataFrame([("same",), ("same",)], "p string")
    c = df.select(crypto.encrypt(F.col("p"), keys[0]).alias("c"))
    texts = [r[0] for r in c.collect()]
    assert texts[0] != texts[1]
    assert [r[0] for r in c.select(crypto.try_decrypt(F.col("c"), keys[1])).collect()] == [None, None]
    with pytest.raises(PySparkException):
        c.select(crypto.decrypt(F.col("c"), keys[1])).collect()


def test_rekey(spark, keys):
    df = spark.createDataFrame([("a",), (None,)], "p string")
    c1 = df.select("p", crypto.encrypt(F.col("p"), keys[0]).alias("c"))
    c2 = c1.select("p", crypto.rekey(F.col("c"), keys[0], keys[1]).alias("c"))
    assert [(r[0], r[1]) for r in c2.select("p", crypto.decrypt(F.col("c"), keys[1])).collect()] == [
        ("a", "a"), (None, None)]


def test_bad_key_length(spark, tmp_path):
    with pytest.raises(ValueError):
        crypto.store_key(spark, f"{tmp_path}/short", b"short")


LOGGED_JOB = """
import sys
from pyspark.sql import SparkSession, functions as F
from lakeshift.functions import crypto
folder, key = sys.argv[1], bytes.fromhex(sys.argv[2])
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.eventLog.enabled", "true")
         .config("spark.eventLog.compress", "false").config("spark.eventLog.dir", folder + "/log").getOrCreate())
crypto.store_key(spark, folder + "/key", key)
df = spark.range(5).select(crypto.encrypt(F.col("id").cast("string"), crypto.stored_key(spark, folder + "/key")).alias("c"))
df.write.parquet(folder + "/out")
df.explain("extended")
spark.stop()
"""


def test_keys_stay_out_of_event_logs_and_plans(tmp_path):
    (tmp_path / "log").mkdir()
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    ran = subprocess.run([sys.executable, "-c", LOGGED_JOB, str(tmp_path), SECRET.hex()], capture_output=True, text=True,
                         env=os.environ | {"PYTHONPATH": root}, timeout=120, check=True)
    logs = [p.read_text() for p in (tmp_path / "log").rglob("*") if p.is_file() and not p.name.endswith(".crc")]
    assert any("subquery" in text.lower() for text in logs) and "subquery" in ran.stdout.lower()
    base64_text = base64.b64encode(SECRET).decode()
    for text in [*logs, ran.stdout]:
        assert SECRET.hex() not in text.lower() and SECRET.decode() not in text and base64_text not in text


# --- payloads ---------------------------------------------------------------------

PAYLOAD_COLUMNS = {"settle_id": "bigint", "amount": "decimal(12,2)", "store_id": "string", "0": "string"}


def test_payload_rows_and_quarantine(spark):
    bodies = [
        (1, json.dumps({"settle_id": {"1": 11, "0": 10}, "amount": {"0": 1.5}, "store_id": {"0": "S0", "1": "S1"}})),
        (2, "{}"),
        (3, '{"settle_id": {"0": 1'),  # made-up cut-off body
        (4, "[1, 2]"),
        (5, json.dumps({"0": {"0": "zero"}, "amount": {"0": None}})),
    ]
    df = spark.createDataFrame(bodies, "payload_id bigint, body string")
    rows, bad = payload_rows(df, "body", ["payload_id"], PAYLOAD_COLUMNS)
    got = sorted(tuple(r) for r in rows.collect())
    assert got == [
        (1, "0", 10, Decimal("1.50"), "S0", None),
        (1, "1", 11, None, "S1", None),
        (5, "0", None, None, None, "zero"),
    ]
    assert sorted(r["payload_id"] for r in bad.collect()) == [3, 4]


def test_column_json_round_trips_through_the_payload_reader(spark):
    data = [("A", 3, Decimal("1.25")), ("A", 1, None), ("A", 2, Decimal("-4.00")), ("B", 7, Decimal("0.50"))]
    df = spark.createDataFrame(data, "g string, id bigint, amount decimal(12,2)")
    docs = rows_to_column_json(df, ["g"], ["id"], {"id": F.col("id"), "amount": F.col("amount")})
    parsed = {r["g"]: (r["n_rows"], json.loads(r["doc"])) for r in docs.collect()}
    assert parsed["A"][0] == 3
    assert parsed["A"][1]["id"] == {"0": 1, "1": 2, "2": 3}
    back, bad = payload_rows(docs, "doc", ["g"], {"id": "bigint", "amount": "decimal(12,2)"})
    assert bad.count() == 0
    assert sorted((r["g"], r["id"], r["amount"]) for r in back.collect()) == sorted(data)


def test_bounded_column_json_keeps_group_labels(spark):
    data = [("A", i, Decimal(i) / 4) for i in (5, 3, 9, 1, 7)] + [("B", 2, None), (None, 4, Decimal("1.00"))]
    df = spark.createDataFrame(data, "g string, id bigint, amount decimal(12,2)")
    values = {"id": F.col("id"), "amount": F.col("amount")}
    whole = {r["g"]: json.loads(r["doc"]) for r in rows_to_column_json(df, ["g"], ["id"], values).collect()}
    parts = rows_to_column_json(df, ["g"], ["id"], values, rows_per_document=2).collect()
    assert max(r["n_rows"] for r in parts) <= 2
    assert sorted((r["g"] or "", r["part"]) for r in parts) == [("", 0), ("A", 0), ("A", 1), ("A", 2), ("B", 0)]
    joined: dict = {}
    for r in parts:
        doc = json.loads(r["doc"])
        for col, m in doc.items():
            joined.setdefault(r["g"], {}).setdefault(col, {}).update(m)
    assert joined == whole
    assert whole["A"]["id"] == {"0": 1, "1": 3, "2": 5, "3": 7, "4": 9}


def test_group_positions_match_a_window_rank(spark):
    from pyspark.sql import Window

    from lakeshift.operators.positions import group_positions

    # One hot group and many small ones, spread over many tasks.
    df = spark.range(0, 5000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 97).cast("string")).alias("g"),
        ((F.col("id") * 7919) % 5003).alias("k"),
    ).repartition(13)
    got = group_positions(df, ["g"], ["k"])
    want = df.withColumn("position", F.row_number().over(Window.partitionBy("g").orderBy("k")) - 1)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_numbers_keep_every_digit(spark):
    from lakeshift.functions.columns import quantize_decimal, wide_integer

    text = ["0.1250000000000000000001", "0.125", "0.125" + "0" * 40 + "1", "-3.005"]
    rows = spark.createDataFrame([(t,) for t in text], "t string").select(quantize_decimal(F.col("t"), 12, 2)).collect()
    assert [str(r[0]) for r in rows] == ["0.13", "0.12", "0.13", "-3.00"]
    wide = ["1" * 35, "0.4999996", "2.50", "-2.50"]
    rows = spark.createDataFrame([(t,) for t in wide], "t string").select(wide_integer(F.col("t"))).collect()
    assert [int(r[0]) for r in rows] == [int("1" * 35), 0, 3, -3]


def test_payloads_keep_null_columns_and_whole_numbers(spark):
    from lakeshift.functions.payload import payload_rows

    bodies = [(1, '{"id": {"0": "7.0"}, "x": null}'), (2, '{"id": {"0": "1"}} stray'),
              (3, '{"id": {"0": "1"}} x}'), (4, '{"id": {"0": "1"}} {"id": {"0": "2"}}'), (5, "")]  # made up for the test
    rows, bad = payload_rows(spark.createDataFrame(bodies, "p bigint, body string"), "body", ["p"], {"id": "bigint"})
    assert [tuple(r) for r in rows.collect()] == [(1, "0", 7)]
    assert sorted(r["p"] for r in bad.collect()) == [2, 3, 4, 5]
