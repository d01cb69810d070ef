"""Intervals and what they hold against brute force, on made-up times."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from lakeshift.operators.intervals import DAY, HOUR, in_force, with_next


def test_next_value_crosses_parts_of_a_hot_key(spark):
    rng = random.Random(1)
    times = {0: rng.sample(range(4000), 900), 1: [5], 2: [3, 3999]}
    df = spark.createDataFrame([(k, t) for k, ts in times.items() for t in ts], "k int, t int")
    got = {(r.k, r.t): r.later for r in with_next(df, ["k"], "t", F.floor(F.col("t") / 100), "later").collect()}
    for k, ts in times.items():
        ordered = sorted(ts)
        assert [got[k, t] for t in ordered] == [*ordered[1:], None]


def test_intervals_in_force_equal_brute_force(spark):
    rng = random.Random(2)
    edge = lambda: rng.choice([rng.randrange(5 * DAY), rng.randrange(5) * DAY, rng.randrange(120) * HOUR])
    points = {(rng.choice("ab"), edge()) for _ in range(300)} | {("none", 7)}
    intervals = [(rng.choice("ab"), edge(), rng.choice([None, edge()]), rng.randrange(100)) for _ in range(200)]
    got = in_force(
        spark.createDataFrame(sorted(points), "st string, at long"),
        spark.createDataFrame(intervals, "st string, b long, e long, fee long"), "st", F.col("at"), F.col("b"), F.col("e"), "fee")
    assert "Cartesian" not in got._jdf.queryExecution().toString()
    assert "NestedLoop" not in got._jdf.queryExecution().toString()
    want = {}
    for st, at in points:
        fees = [fee for key, begin, end, fee in intervals if key == st and begin <= at and (end is None or at < end)]
        want[st, at] = (len(fees), min(fees, default=None), max(fees, default=None))
    assert {(r.st, r.at): (r.n, r.low, r.high) for r in got.collect()} == want


def test_no_points_give_no_rows(spark):
    points = spark.createDataFrame([], "st string, at long")
    intervals = spark.createDataFrame([("a", 1, None, 5)], "st string, b long, e long, fee long")
    assert in_force(points, intervals, "st", F.col("at"), F.col("b"), F.col("e"), "fee").count() == 0
