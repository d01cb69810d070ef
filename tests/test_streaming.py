"""Exactly-once appends with compaction, driven through the micro-batch function directly."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

from lakeshift.sinks.tables import clear_prefix, write_partitions
from lakeshift.streaming import history
from lakeshift.streaming.loads import BATCH, MERGED, NEW, TIER, append_batches
from lakeshift.workspace import new_workspace, shared_root

SCHEMA = "day string, v bigint"


def rows(spark, name):
    return Counter(tuple(r) for r in spark.table(name).select("day", "v").collect())


def tiers(spark, name):
    out = Counter()
    for r in spark.sql(f"SHOW PARTITIONS {name}").collect():
        kv = dict(p.split("=", 1) for p in r[0].split("/"))
        out[(kv["day"], kv[TIER])] += 1
    return out


def interim_copies(spark):
    """The folders of rows that checkpoints have put aside so far."""
    return set(Path(shared_root(spark).removeprefix("file:")).glob("rdd-*"))


def test_clear_prefix_removes_only_matching_partitions(spark):
    ws = new_workspace(spark, "clear_prefix")
    name, path = ws.table("t"), ws.path("t")
    df = spark.createDataFrame([("d1", "a", 1), ("d1", "b", 2), ("d2", "a", 3)], "day string, k string, v bigint")
    write_partitions(spark, name, path, df, ["day", "k"])
    clear_prefix(spark, name, ["day", "k"], ("d1",))
    assert sorted(tuple(r) for r in spark.table(name).select("day", "k", "v").collect()) == [("d2", "a", 3)]
    assert [r[0] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()] == ["day=d2/k=a"]


def test_batches_merge_into_generations_and_replays_stay_exactly_once(spark):
    ws = new_workspace(spark, "append_compact")
    name, path = ws.table("log"), ws.path("log")
    write = append_batches(name, path, ["day"], compact_after=3)
    batches = {
        0: [("d1", 1), ("d2", 2)],
        1: [("d1", 3)],
        2: [("d1", 4), ("d1", 4)],  # a repeat inside a batch stays repeated
        3: [("d2", 5)],
    }
    want = Counter()
    for i, data in batches.items():
        write(spark.createDataFrame(data, SCHEMA), i)
        want.update(data)
    assert rows(spark, name) == want
    # d1 reached three per-batch partitions at batch 2 and was merged; d2 has two.
    assert tiers(spark, name) == Counter({("d1", MERGED): 1, ("d2", NEW): 2})
    # Spark may replay the running batch: replaying batch 3, then batch 2 after its
    # merge was recorded, changes nothing.
    write(spark.createDataFrame(batches[3], SCHEMA), 3)
    assert rows(spark, name) == want
    write(spark.createDataFrame(batches[2], SCHEMA), 2)
    assert rows(spark, name) == want
    assert tiers(spark, name)[("d1", NEW)] == 0


def test_merging_batches_writes_their_rows_once(spark):
    ws = new_workspace(spark, "merge_once")
    write = append_batches(ws.table("log"), ws.path("log"), ["day"], compact_after=2)
    before = interim_copies(spark)
    write(spark.createDataFrame([("d1", 1), ("d2", 2)], SCHEMA), 0)
    write(spark.createDataFrame([("d1", 3)], SCHEMA), 1)
    assert interim_copies(spark) == before
    assert rows(spark, ws.table("log")) == Counter([("d1", 1), ("d2", 2), ("d1", 3)])
    assert tiers(spark, ws.table("log")) == Counter({("d1", MERGED): 1, ("d2", NEW): 1})


def test_merging_the_seen_log_writes_its_rows_once(spark):
    ws = new_workspace(spark, "seen_once")
    name, path = ws.table("seen"), ws.path("seen")
    df = spark.createDataFrame([("d1", NEW, "0", 1), ("d1", NEW, "1", 1), ("d2", NEW, "1", 2)],
                               f"{history.DAY} string, {TIER} string, {BATCH} string, v bigint")
    write_partitions(spark, name, path, df, history.SEEN_LAYOUT)
    before = interim_copies(spark)
    tables = history.HistoryStreamTables(name, path, "", "", "", "")
    history._compact_seen_log(spark, tables, "d2", "2")
    assert interim_copies(spark) == before
    found = Counter(tuple(r) for r in spark.table(name).select(history.DAY, TIER, BATCH, "v").collect())
    assert found == Counter({("d1", MERGED, "2", 1): 2, ("d2", NEW, "1", 2): 1})
