"""The prefix tree against a plain one, on made-up conversations that share openings."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from lakeshift.llm.prefix_trie import SlotTable, prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth string, a string"


def plain_tree(rows: list[tuple], alone: list[int]) -> dict:
    turns = defaultdict(list, {c: [] for c in alone})
    for conv_id, turn, role, text in rows:
        turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, all_turns in turns.items():
        path = tuple(t[2:] for t in sorted(all_turns))
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
            if depth:
                children[path[:depth - 1]].add(path[:depth])
    out, leaves, saved = {}, {}, {}
    for path in sorted(members, key=len, reverse=True):
        below, n = children[path], len(members[path])
        leaves[path] = sum(leaves[c] for c in below) or 1
        saved[path] = sum(saved[c] for c in below) + (n - 1) * (len(path[-1][1].split()) if path else 0)
        parent = min(members[path[:-1]]) if path else None
        out[min(members[path]), len(path)] = (parent, n, len(below), leaves[path], saved[path])
    return out


def made_up_turns() -> list[tuple]:
    rng = random.Random(2)
    said = ["", "hello", "hello there", "what is it?", "a b  c\nd", None]
    rows = []
    for conv_id in range(60):
        start = None if conv_id % 7 == 0 else 0
        rows += [(conv_id, t or start, rng.choice(["user", None]), rng.choice(said[:3] if t < 3 else said))
                 for t in range(rng.choice([1, 2, 4, 9]))]
    copied = [(conv_id, t, "user", f"turn {t}") for conv_id in (70, 71, 72) for t in range(25)]
    return rows + copied + copied[:1]  # a repeated row is a turn of its own


@pytest.mark.parametrize(("segment", "shard_turns"), [(4096, 200_000), (4, 40)])
def test_equals_a_plain_tree_whatever_the_shards(spark, segment, shard_turns):
    rows = made_up_turns()
    turns = spark.createDataFrame([(*r, "x", "y") for r in rows] + [(None, 0, "user", "lost", "x", "y")], TURNS)
    trie = prefix_trie(turns, spark.createDataFrame([(90,), (3,)], "conv_id long"), segment=segment, shard_turns=shard_turns)
    nodes = trie.nodes.collect()
    figures = ["parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    assert {(r.conv_id, r.depth): tuple(r[f] for f in figures) for r in nodes} == plain_tree(rows, [90, 3])
    depth = {tuple(r.node): r.depth for r in nodes}
    ends = {r.conv_id: depth[tuple(r.node)] for r in trie.ends.collect()}
    assert (ends[90], ends[71]) == (0, 25) and ends[70] == 26
    assert len(ends) == 64


def test_empty_tables_have_no_nodes(spark):
    turns = spark.createDataFrame([], TURNS)
    trie = prefix_trie(turns, turns.select("conv_id"))
    assert trie.nodes.count() == trie.ends.count() == 0


def test_slots_are_distinct_gapless_and_known_only_for_keys():
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, 40, 5000), rng.integers(0, 40, 5000)
    table = SlotTable(a, b)
    slots = table.find(a, b)
    assert {(x, y): s for x, y, s in zip(a, b, slots, strict=True)}.keys() == set(zip(a, b, strict=True))
    assert sorted(set(slots)) == list(range(table.size)) and table.size == len(set(zip(a, b, strict=True)))
    assert (table.find(a + 40, b) == -1).all()
