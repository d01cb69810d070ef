"""Hashed word features and the scoring of texts with a linear model over them."""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

BITS = 18
WORD = re.compile(r"\w+")
#: Longer forms of words are cut into parts of ``PART`` characters, each half covered by the next.
LONGEST_SHAPE, PART = 40, 8


def word_features(word: str) -> list[int]:
    """Hashed features of a lower-cased word: the word itself and its first four and five letters."""
    parts = {"=" + word, "4" + word[:4], "5" + word[:5]}
    return [zlib.crc32(p.encode()) & ((1 << BITS) - 1) for p in sorted(parts)]


def words_of(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


def shapes_of(text: str | None) -> set[str]:
    """Forms of a text's words: letters become ``a`` or ``A``, digits ``0``, and runs one character."""
    words = (text or "").split()
    runs = set(words)
    return {s for r in runs for s in _shapes(r)} | {f"repeat{min(9, int(10 * len(runs) / max(1, len(words))))}"}


def _shapes(run: str) -> list[str]:
    """The form of a run without white space; a long one, as of text written without spaces, in overlapping parts."""
    out, last = [], ""
    for c in run:
        c = ("A" if c.isupper() else "a") if c.isalpha() else "0" if c.isdigit() else c
        if c != last:
            out.append(c)
            last = c
    shape = "".join(out)
    if len(shape) <= LONGEST_SHAPE:
        return [shape]
    return [shape[k:k + PART] for k in range(0, len(shape) - PART // 2, PART // 2)]


def features(docs: DataFrame, parts: Callable[[str | None], set[str]], extra: str) -> DataFrame:
    """``doc_id``, the column ``extra`` and the distinct hashed ``features`` of each text."""
    kind = dict(docs.dtypes)[extra]

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = [np.unique([f for w in parts(t) for f in word_features(w)]).astype("int32") for t in b["text"]]
            yield pd.DataFrame({"doc_id": b["doc_id"], extra: b[extra], "features": rows})

    return docs.select("doc_id", extra, "text").mapInPandas(hashed, f"doc_id long, {extra} {kind}, features array<int>")


class Rows:
    """Sparse binary rows, for products with a weight vector in either direction."""

    def __init__(self, rows: list):
        self.n = len(rows)
        self.index = np.concatenate([np.asarray(r, np.int64) for r in rows]) if rows else np.zeros(0, np.int64)
        self.row = np.repeat(np.arange(self.n), [len(r) for r in rows])

    def scores(self, w: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, w[self.index], self.n) + w[-1]

    def gradient(self, g: np.ndarray) -> np.ndarray:
        out = np.bincount(self.index, g[self.row], (1 << BITS) + 1)
        out[-1] = g.sum()
        return out


def descend(gradient: Callable[[np.ndarray], np.ndarray], allowed: np.ndarray, *, start: float = 0.0,
            steps: int = 150, rate: float = 0.1, shrink: float = 0.002) -> np.ndarray:
    """Adam steps, each followed by shrinking weights towards zero, so that idle features stay at zero.

    The last weight is the intercept, which starts at ``start`` and is not shrunk.
    """
    w = np.zeros((1 << BITS) + 1)
    w[-1] = start
    m, v = np.zeros_like(w), np.zeros_like(w)
    for k in range(1, steps + 1):
        g = gradient(w) * allowed
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        w -= rate * (m / (1 - 0.9**k)) / (np.sqrt(v / (1 - 0.99**k)) + 1e-4)
        w[:-1] = np.sign(w[:-1]) * np.maximum(np.abs(w[:-1]) - shrink, 0)
    return w


def score(docs: DataFrame, weights: np.ndarray, parts: Callable[[str | None], set[str]]) -> DataFrame:
    """``doc_id`` and ``score`` between 0 and 1 of every text; a NULL text scores as an empty one."""
    model = docs.sparkSession.sparkContext.broadcast(weights)

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        w = model.value
        known: dict[str, float] = {}
        for b in batches:
            out = []
            for text in b["text"]:
                if len(known) > 300_000:
                    known.clear()
                total = w[-1]
                for word in parts(text):
                    x = known.get(word)
                    if x is None:
                        x = known[word] = float(w[word_features(word)].sum())
                    total += x
                out.append(total)
            yield pd.DataFrame({"doc_id": b["doc_id"], "score": 1 / (1 + np.exp(-np.clip(out, -30, 30)))})

    return docs.select("doc_id", "text").mapInPandas(scored, "doc_id long, score double")
