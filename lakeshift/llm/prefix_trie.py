"""The prefix tree of conversations: which openings they share, and what sharing them saves.

A node is a distinct sequence of first turns, known by a digest of 128 bits. Conversations
are dealt to shards of bounded size. A shard enumerates its distinct digests, gives each a
slot by a minimal perfect hash, scatters the counts into flat arrays and adds them up along
the array of parent slots, deepest nodes first. Spark then merges the shards' nodes by
digest. What counts once for a node, however many shards know it, is counted with the
node's smallest conversation. A long conversation is cut into segments, which may lie in
several shards.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshift.llm.text import SPACED_WORD
from lakeshift.operators.positions import group_positions

NODE = "a long, b long, parent_a long, parent_b long, depth long, n_words long, conv_id long"


class SlotTable:
    """A minimal perfect hash of keys of 128 bits: slots 0 to ``size`` - 1, one for each distinct key.

    Keys are hashed into twice as many cells. Cells that hold one distinct key give it the
    next slot; the keys of the others are hashed again, into a table of their own.
    """

    def __init__(self, a: np.ndarray, b: np.ndarray):
        self.tables: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.size = 0
        while len(a):
            cell = self._cell(a, b, 2 * len(a), len(self.tables))
            held = np.full(2 * len(a), -1)
            held[cell] = np.arange(len(a))
            other = (a[held[cell]] != a) | (b[held[cell]] != b)
            held[cell[other]] = -1
            used = held >= 0
            slot = np.where(used, self.size + np.cumsum(used) - 1, -1)
            self.tables.append((slot, np.where(used, a[held], 0), np.where(used, b[held], 0)))
            self.size += int(used.sum())
            again = ~used[cell]
            a, b = a[again], b[again]

    @staticmethod
    def _cell(a: np.ndarray, b: np.ndarray, cells: int, turn: int) -> np.ndarray:
        mixed = (a.view(np.uint64) ^ np.uint64(turn)) * np.uint64(0x9E3779B97F4A7C15) + b.view(np.uint64)
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        return ((mixed >> np.uint64(16)) % np.uint64(cells)).astype(np.int64)

    def find(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The slot of each key, -1 for one that is not in the table."""
        found = np.full(len(a), -1)
        for turn, (slot, x, y) in enumerate(self.tables):
            cell = self._cell(a, b, len(slot), turn)
            found = np.where((slot[cell] >= 0) & (x[cell] == a) & (y[cell] == b), slot[cell], found)
        return found


def _subtree_sums(values: list[str], segment: int) -> Callable[[pa.Table], pa.Table]:
    """A shard's nodes, each with its smallest conversation and the sums of ``values`` over its subtree.

    Sums end where a segment begins, as another shard may have the one before it.
    """
    def add_up(shard: pa.Table) -> pa.Table:
        column = {name: shard.column(name).to_numpy() for name in shard.column_names}
        table = SlotTable(column["a"], column["b"])
        slot = table.find(column["a"], column["b"])
        row = np.zeros(table.size, np.int64)
        row[slot] = np.arange(len(slot))
        node = {name: column[name][row] for name in ("a", "b", "parent_a", "parent_b", "depth", "n_words")}
        node["conv_id"] = column["conv_id"][row]
        np.minimum.at(node["conv_id"], slot, column["conv_id"])
        parent = np.where(node["depth"] % segment > 0, table.find(node["parent_a"], node["parent_b"]), -1)
        deepest = np.argsort(-node["depth"], kind="stable")
        levels = np.split(deepest, np.flatnonzero(np.diff(node["depth"][deepest])) + 1)
        for name in values:
            total = node[name] = np.zeros(table.size, np.int64)
            np.add.at(total, slot, column[name])
            for level in levels:
                inner = level[parent[level] >= 0]
                np.add.at(total, parent[inner], total[inner])
        return pa.table(node)

    return add_up


def _paths(turns: DataFrame, conversations: DataFrame, segment: int) -> DataFrame:
    """Every conversation's nodes from the root on, with ``last`` for the end of a segment."""
    text, role = (F.coalesce(c, F.lit("")) for c in ("text", "role"))
    known = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.regexp_count(text, F.lit(SPACED_WORD)).cast("long").alias("n_words"),
        F.xxhash64(F.lit(1), role, text).alias("x"), F.xxhash64(F.lit(2), text, role).alias("y"))
    depth = F.col("position") + 1
    placed = group_positions(known, ["conv_id"], ["turn", "x", "y"]).select(
        "conv_id", depth.alias("depth"), "n_words", F.xxhash64(depth, "x").alias("x"), F.xxhash64(depth, "y").alias("y"))
    none = F.lit(0).cast("long")
    roots = conversations.where("conv_id IS NOT NULL").select("conv_id").union(known.select("conv_id")).distinct().select(
        "conv_id", none.alias("depth"), none.alias("n_words"), none.alias("x"), none.alias("y"))
    rows = roots.unionByName(placed).withColumn("segment", F.floor(F.col("depth") / segment))
    # Digests of a prefix combine those of its turns, so a segment needs only the sum of those before it.
    order = Window.partitionBy("conv_id").orderBy("segment")
    before = rows.groupBy("conv_id", "segment").agg(
        F.count("*").alias("n"), F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y")).where(F.col("n") == segment).select(
        "conv_id", (F.col("segment") + 1).alias("segment"), F.bit_xor("x").over(order).alias("x0"),
        F.bit_xor("y").over(order).alias("y0"))
    inside = Window.partitionBy("conv_id", "segment").orderBy("depth")
    summed = rows.withColumns({"a": F.bit_xor("x").over(inside), "b": F.bit_xor("y").over(inside),
                               "last": F.lead("depth").over(inside).isNull()}).join(before, ["conv_id", "segment"], "left")
    a, b = (F.col(c).bitwiseXOR(F.coalesce(c0, F.lit(0))) for c, c0 in (("a", "x0"), ("b", "y0")))
    return summed.select("conv_id", "segment", "depth", "n_words", "last", a.alias("a"), b.alias("b"),
                         a.bitwiseXOR(F.col("x")).alias("parent_a"), b.bitwiseXOR(F.col("y")).alias("parent_b"))


def _merged(paths: DataFrame, shard: Column, values: list[str], segment: int) -> DataFrame:
    """All nodes, by digest, with the sums of ``values`` over their subtrees."""
    schema = ", ".join([NODE, *(f"{v} long" for v in values)])
    parts = paths.select(*(c.split()[0] for c in NODE.split(", ")), *values, shard.alias("shard")).groupBy(
        "shard").applyInArrow(_subtree_sums(values, segment), schema)
    return parts.groupBy("a", "b").agg(
        *(F.min(c).alias(c) for c in ("parent_a", "parent_b", "depth", "n_words", "conv_id")),
        *(F.sum(v).alias(v) for v in values))


@dataclass(frozen=True)
class PrefixTrie:
    """``nodes``, one row each, and ``ends``: every ``conv_id`` with the ``node`` of its last turn."""

    nodes: DataFrame
    ends: DataFrame


def prefix_trie(turns: DataFrame, conversations: DataFrame, *, segment: int = 4096, shard_turns: int = 200_000) -> PrefixTrie:
    """The prefix tree of ``turns``: whole-number ``conv_id``, ``turn``, ``role`` and ``text``.

    ``conversations`` names those that may have no turn; a ``conv_id`` may be in either or
    both. Turns go by ``turn``, NULL first; those that tie go by their content. NULL roles
    and texts are empty ones. Rows without a ``conv_id`` are left out. Repeated rows are
    turns of their own. Empty tables give an empty tree. Other columns are ignored.

    A node has a key ``node``, the ``conv_id`` of its smallest member, ``depth``,
    ``parent_conv_id`` (NULL for the root), ``n_convs`` members, ``n_children``,
    ``n_leaves`` (nodes without children in its subtree, itself included) and
    ``saved_tokens``: the words of each node's last turn in the subtree, for every member but one.

    A shard holds about ``shard_turns`` turns, in segments of at most ``segment``; neither changes the result.
    """
    paths = _paths(turns, conversations, segment).checkpoint()
    shards = math.ceil(paths.count() / shard_turns) or 1
    shard = F.pmod(F.xxhash64("conv_id", "segment"), F.lit(shards))
    nodes = _merged(paths.withColumn("n_convs", F.col("last").cast("long")), shard, ["n_convs"], segment).checkpoint()
    children = nodes.where("depth > 0").groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(
        F.count("*").alias("n_children"))
    nodes = nodes.join(children, ["a", "b"], "left").fillna(0, "n_children").checkpoint()

    # Each node's own figures stand with its smallest member, at its depth.
    own = nodes.select("conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                       ((F.col("n_convs") - 1) * F.col("n_words")).alias("saved_tokens"))
    figures = ["n_leaves", "saved_tokens"]
    weighed = paths.join(own, ["conv_id", "depth"], "left").fillna(0, figures)
    # The end of a segment also carries what lies in the later ones of its conversation.
    backwards = Window.partitionBy("conv_id").orderBy(F.desc("segment"))
    later = weighed.where("segment > 0").groupBy("conv_id", "segment").agg(*(F.sum(f).alias(f) for f in figures)).select(
        "conv_id", (F.col("segment") - 1).alias("segment"), F.lit(True).alias("last"),
        *(F.sum(f).over(backwards).alias(f"later_{f}") for f in figures))
    carried = weighed.join(later, ["conv_id", "segment", "last"], "left").withColumns(
        {f: F.col(f) + F.coalesce(f"later_{f}", F.lit(0)) for f in figures})
    sums = _merged(carried, shard, figures, segment).select("a", "b", *figures)

    # A parent may have very many children, so each part of them asks for its smallest member once.
    part = F.pmod(F.xxhash64("a", "b"), F.lit(shards)).alias("part")
    up = nodes.where("depth > 0").select("a", "b", "parent_a", "parent_b", part)
    asked = up.select("part", "parent_a", "parent_b").distinct().join(nodes.select(
        F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id")),
        ["parent_a", "parent_b"])
    parents = up.join(asked, ["part", "parent_a", "parent_b"]).select("a", "b", "parent_conv_id")
    key = F.struct("a", "b")
    ends = paths.groupBy("conv_id").agg(F.max_by(key, "depth").alias("node"))
    return PrefixTrie(nodes.join(sums, ["a", "b"]).join(parents, ["a", "b"], "left").select(
        key.alias("node"), "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *figures), ends)
