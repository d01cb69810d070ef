"""Stretches of words that repeat with a fixed period, and texts without those repeats.

A text's words are compressed again and again: first each block of equal neighbours
becomes one symbol, then pairs of neighbours do. The levels form a run-length grammar in
which equal stretches are compressed alike, but for their ends, so the longest common
extension of two places is found by climbing and descending the levels, one step on each.

A run of period q with ``least`` periods covers, on the grid of all multiples of q, a place
whose word recurs at every following period. Those places are few, over all periods the
grids have n log n of them, and the grammar gives the exact ends of the run at each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Bytes of text whose words are looked at together.
BYTES_EACH = 4_000_000
#: Places of the grids that are looked at together.
PLACES_EACH = 1 << 20
RUNS = "array<struct<start:long,length:long,period:long>>"


@dataclass
class _Level:
    """One level's symbols, each one's place on the next, and where the next one's symbols begin here."""

    symbols: np.ndarray
    parent: np.ndarray
    first: np.ndarray
    blocks: bool

    def starts(self, x: np.ndarray) -> np.ndarray:
        return self.first[self.parent[x]] == x


class Grammar:
    """The levels of ``words``, whose last must occur nowhere else."""

    def __init__(self, words: np.ndarray):
        self.levels: list[_Level] = []
        symbols, blocks = np.unique(words, return_inverse=True)[1], True
        rng = np.random.default_rng(1)
        while len(symbols) > 1:
            joins = np.zeros(len(symbols), bool)  # whether a symbol is joined to the one before it
            if blocks:
                joins[1:] = symbols[1:] == symbols[:-1]
            else:
                left = rng.random(symbols.max() + 1) < 0.5
                joins[1:] = left[symbols[:-1]] & ~left[symbols[1:]]
            first = np.append(np.flatnonzero(~joins), len(symbols))
            size = np.diff(first)
            last = size if blocks else np.where(size > 1, symbols[first[1:] - 1] + 1, 0)
            names = np.unique(symbols[first[:-1]] * (last.max() + 1) + last, return_inverse=True)[1]
            self.levels.append(_Level(symbols, np.cumsum(~joins) - 1, first, blocks))
            symbols, blocks = names, not blocks

    @staticmethod
    def _step(level: _Level, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """How many symbols from ``x`` and ``y`` on are equal, up to the end of a block."""
        same = level.symbols[x] == level.symbols[y]
        if not level.blocks:
            return same.astype(np.int64)
        left = [level.first[level.parent[k] + 1] - k for k in (x, y)]
        return np.where(same, np.minimum(*left), 0)

    def extend(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """How many words from each of ``x`` on equal those from ``y`` on; no ``x`` equals its ``y``."""
        a, b, top = x.copy(), y.copy(), np.zeros(len(x), np.int64)
        live = np.arange(len(x))
        for number, level in enumerate(self.levels):
            i, j = a[live], b[live]
            step = np.where(level.starts(i) & level.starts(j), 0, self._step(level, i, j))
            i, j = i + step, j + step
            up = level.starts(i) & level.starts(j) & (level.symbols[i] == level.symbols[j])
            a[live], b[live] = np.where(up, level.parent[i], i), np.where(up, level.parent[j], j)
            top[live[~up]] = number
            live = live[up]
            if not len(live):
                break
        for number in range(top.max(initial=0), 0, -1):
            live, level = np.flatnonzero(top >= number), self.levels[number - 1]
            i, j = level.first[a[live]], level.first[b[live]]
            step = self._step(level, i, j)
            a[live], b[live] = i + step, j + step
        return a - x


def _grid(words: np.ndarray, longest: int, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places, by period, whose word recurs at each of the following periods, and whose next word recurs once."""
    last = min(longest, len(words) - 1) // least
    period = 1
    while period <= last:
        more = max(1, PLACES_EACH * period // len(words))
        periods = np.arange(period, min(last, period + more) + 1)
        counts = np.maximum(0, (len(words) - (least - 1) * periods - 1) // periods + 1)
        q = np.repeat(periods, counts)
        at = (np.arange(len(q)) - np.repeat(np.cumsum(counts) - counts, counts)) * q
        for ahead in range(1, least):
            same = words[at] == words[at + ahead * q]
            q, at = q[same], at[same]
        if least > 2:  # the next place of a run of two periods may lie behind it
            same = words[at + 1] == words[at + 1 + q]
            q, at = q[same], at[same]
        yield at, q
        period = int(periods[-1]) + 1


def maximal_runs(words: np.ndarray, longest: int, least: int, shortest: int) -> np.ndarray:
    """Start, end and smallest period of every run of ``words``, sorted.

    A run has ``least`` periods and ``shortest`` words or more. The first and the last word
    must occur nowhere else, and so must one between any two texts of at most ``longest`` words.
    """
    found = [np.zeros((0, 3), np.int64)]
    both = None
    for at, q in _grid(words, longest, least):
        while len(at):
            both = both or (Grammar(words), Grammar(words[::-1]))
            # Of places one period apart the first is enough, as far as its run reaches.
            head = np.append(True, (q[1:] != q[:-1]) | (at[1:] != at[:-1] + q[1:]))
            x, p = at[head], q[head]
            end = x + p + both[0].extend(x, x + p)
            start = x - both[1].extend(len(words) - x, len(words) - x - p)
            whole = end - start >= np.maximum(shortest, least * p)
            found.append(np.stack([start, end, p], 1)[whole])
            rest = ~head & (at + q >= end[np.cumsum(head) - 1])
            at, q = at[rest], q[rest]
    runs = np.unique(np.concatenate(found), axis=0)
    # A run of period q is one of 2q, 3q and so on as well, with the same ends.
    return runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(1))[:len(runs)]]


def _texts(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """The words of each text, for some texts at a time."""
    some, size = [], 0
    for text in texts.cast(pa.binary()):
        value = text.as_py() or b""
        some.append(value.split())  # bytes are split at ASCII white space only
        size += len(value)
        if size >= BYTES_EACH:
            yield some
            some, size = [], 0
    if some:
        yield some


def _joined(sizes: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``words`` with a number that occurs nowhere else before each text and at the end, and those numbers' places."""
    begins = np.append(0, np.cumsum(sizes + 1))
    flat = np.zeros(begins[-1] + 1, np.int64)
    flat[begins] = -1 - np.arange(len(begins))
    flat[flat == 0] = words
    return flat, begins


def _runs_by_text(texts: list[list[bytes]], least: int, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """All runs, with starts and ends counted from the first word of the run's text, and the text of each."""
    sizes = np.array([len(words) for words in texts])
    known = np.flatnonzero(sizes >= max(least, shortest))
    if not len(known):
        return np.zeros((0, 3), np.int64), known
    words = pa.array([word for k in known for word in texts[k]], pa.binary()).dictionary_encode().indices.to_numpy()
    flat, begins = _joined(sizes[known], words)
    # Most texts repeat nothing; only the others need a grammar.
    held = np.unique(np.concatenate([
        np.searchsorted(begins, at, "right") - 1 for at, _ in _grid(flat, int(sizes.max()), least)]))
    words = words[np.repeat(np.isin(np.arange(len(known)), held), sizes[known])]
    known = known[held]
    flat, begins = _joined(sizes[known], words)
    runs = maximal_runs(flat, int(sizes[known].max(initial=0)), least, shortest)
    place = np.searchsorted(begins, runs[:, 0], "right") - 1
    runs[:, :2] -= begins[place, None] + 1
    return runs, known[place]


def collapse_runs(docs: DataFrame, *, least: int = 4, shortest: int = 6) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and ``text`` without the repeats, for every row of ``docs``.

    A run is a stretch of words with a smallest period q, of ``least`` times q (2 or more)
    and ``shortest`` words at least, that no neighbouring word extends. ``runs`` are sorted
    by start and period. ``text`` keeps the first q words of each run and every word in no
    run, joined by one space. Words are what ASCII white space separates. A NULL or empty
    text has no words and no runs and becomes empty. Repeated rows are all returned. Other
    columns are ignored. Memory is bounded by the longest text.
    """
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in _texts(batch.column(1)):
                runs, owner = _runs_by_text(texts, least, shortest)
                out = [b" ".join(words) for words in texts]
                for k in np.unique(owner):
                    change = np.zeros(len(texts[k]) + 1, np.int64)
                    start, end, period = runs[owner == k].T
                    np.add.at(change, start + period, 1)
                    np.add.at(change, end, -1)
                    out[k] = b" ".join(compress(texts[k], np.cumsum(change[:-1]) == 0))
                offsets = np.searchsorted(owner, np.arange(len(texts) + 1)).astype("int32")
                fields = [runs[:, 0], runs[:, 1] - runs[:, 0], runs[:, 2]]
                listed = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(
                    [pa.array(f) for f in fields], ["start", "length", "period"]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, len(texts)), pa.array([len(words) for words in texts], pa.int64()),
                     listed, pa.array(out, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "runs", "text"])
                done += len(texts)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(collapse, f"doc_id {kind}, n_words long, runs {RUNS}, text string")
