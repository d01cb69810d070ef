"""Loading column-oriented JSON files. All contents are made up for the tests, broken ones included."""

from __future__ import annotations

import json

import pytest

from lakeshift.plans.column_json_loads import load_column_json

BODIES = {
    "1.json": json.dumps({"id": {"0": 7, "x": 8}, "name": {"0": "007", "y": None}, "0": {"0": "é"}}),
    "2.json": json.dumps([{"id": 1, "note": "a"}, {"Note": "b"}], indent=2),  # an array over several lines
    "3.json": "{}",
    "4.json": '{"id": {"0": 1',
    "5.json": '{"id": {"0": 1}} {"id": {"0": 2}}',
    "6.json": "",
    "7.json": "[1, 2]",
}
ROWS = {("1.json", "0", 7, "é", "007", None), ("1.json", "x", 8, None, None, None), ("1.json", "y", None, None, None, None),
        ("2.json", "0", 1, None, None, "a"), ("2.json", "1", None, None, None, "b")}


def test_files_of_both_forms_load_together(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for name, body in BODIES.items():
        (tmp_path / "in" / name).write_text(body, encoding="utf-8")
    out, failed = f"file://{tmp_path}/out", f"file://{tmp_path}/failed"
    report = load_column_json(spark, out, failed, {"id": "bigint"}, path=f"file://{tmp_path}/in")
    got = spark.read.parquet(out)
    assert [c.lower() for c in got.columns] == ["file_name", "row_label", "id", "0", "name", "note"]
    assert {tuple(r) for r in got.collect()} == ROWS and report.rows == len(ROWS)
    assert {r[0] for r in spark.read.parquet(failed).collect()} == {"4.json", "5.json", "7.json"}  # 6 is empty
    assert (report.loaded, report.failed) == (3, 3)


def test_inline_text_gives_the_same_rows(spark, tmp_path):
    out, failed = f"file://{tmp_path}/out", f"file://{tmp_path}/failed"
    load_column_json(spark, out, failed, {"id": "bigint"}, text=BODIES["2.json"])
    assert {tuple(r)[1:] for r in spark.read.parquet(out).collect()} == {("0", 1, "a"), ("1", None, "b")}
    for given in ({}, {"path": "x", "text": "{}"}):
        with pytest.raises(ValueError):
            load_column_json(spark, out, failed, {}, **given)
