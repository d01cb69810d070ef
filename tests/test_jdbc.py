"""Database reads and writes: the parts that need no database (options, predicates, column matching)."""

from __future__ import annotations

import datetime as dt

import pytest

from lakeshift.sinks.jdbc import match_columns, publish_statement
from lakeshift.sources.jdbc import JdbcSource, key_predicates, range_options, subquery


def test_source_options_fetch_ntz_and_session_init():
    src = JdbcSource("jdbc:example://db", "org.example.Driver", {"user": "u"}, session_init="SET x = 1")
    opts = src.options()
    assert opts["fetchsize"] == "1000" and opts["preferTimestampNTZ"] == "true"
    assert opts["sessionInitStatement"] == "SET x = 1" and opts["driver"] == "org.example.Driver"
    assert opts["user"] == "u"


def test_range_options_stride_timestamps():
    opts = range_options("action_date", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 31), 8)
    assert opts == {"partitionColumn": "action_date", "lowerBound": "2024-01-01 00:00:00",
                    "upperBound": "2024-01-31 00:00:00", "numPartitions": "8"}
    with pytest.raises(ValueError):
        range_options("x", 0, 1, 0)


def test_subquery_strips_semicolon():
    assert subquery("SELECT * FROM t;") == "(SELECT * FROM t) src"


def test_key_predicates_chunk_dedupe_and_quote():
    preds = key_predicates("id", [3, 1, 2, 3, None, 5], chunk=2)
    assert preds == ["id IN (1, 2)", "id IN (3, 5)"]
    assert key_predicates("name", ["o'k"]) == ["name IN ('o''k')"]
    assert key_predicates("id", [None]) == []


def test_match_columns_ignores_case_and_order():
    pairs = match_columns(["charge_no", "In_Date"], ["IN_DATE", "CHARGE_NO", "EXTRA"])
    assert pairs == [("charge_no", "CHARGE_NO"), ("In_Date", "IN_DATE")]
    with pytest.raises(ValueError):
        match_columns(["nope"], ["a"])
    with pytest.raises(ValueError):
        match_columns(["a"], ["a", "A"])


def test_publish_statement():
    assert publish_statement("t", "t_stage", ["a", "b"]) == "INSERT INTO t (a, b) SELECT a, b FROM t_stage"
