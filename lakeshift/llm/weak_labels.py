"""Text quality learned without labels, from heuristics that overlap and disagree.

Simple heuristics vote on every document. Expectation-maximisation finds how accurate
each is from how often they agree, using the counts of vote patterns over the whole
corpus. The resulting probabilities label a sample, on which a linear model over hashed
word shapes is trained; it then scores every text.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.llm.linear import BITS, Rows, descend, features, score, shapes_of
from lakeshift.workspace import read_table


def votes(text: Column) -> dict[str, Column]:
    """Each heuristic's vote on a text: 1 for good, 0 for bad, -1 for no opinion."""
    text = F.coalesce(text, F.lit(""))
    length = F.length(text)

    def share(pattern: str) -> Column:
        return (length - F.length(F.regexp_replace(text, pattern, ""))) / F.greatest(length, F.lit(1))

    def vote(measure: Column, good: float, bad: float) -> Column:
        return F.when(measure <= good, 1).when(measure >= bad, 0).otherwise(-1)

    words = F.split(text, r"\s+")
    return {
        "symbols": vote(share(r"[#*$%&|<>]+"), 0.01, 0.04),
        "capitals": vote(share(r"[A-Z]+"), 0.1, 0.3),
        "punctuation": vote(share(r"[^\p{L}\p{N}\s]+"), 0.06, 0.12),
        "repetition": vote(1 - F.size(F.array_distinct(words)) / F.size(words), 0.6, 0.85),
        "sentences": F.when(length < 20, 0).when(text.rlike(r"\p{Ll}[.!?](\s|$)"), 1).otherwise(0),
    }


def label_model(patterns: np.ndarray, counts: np.ndarray, *, rounds: int = 200) -> np.ndarray:
    """The probability that texts with each vote pattern are good, by expectation-maximisation.

    Votes are taken as independent given the true quality. Heuristics start as mostly
    right, which settles which of the two classes is the good one.
    """
    cast = patterns >= 0
    right = np.full((2, patterns.shape[1]), 0.8)  # chance of a right vote on bad and on good texts
    prior = 0.8
    good = np.full(len(patterns), prior)
    for _ in range(rounds):
        like = [np.where(cast, np.where(patterns == y, right[y], 1 - right[y]), 1.0).prod(axis=1) for y in (0, 1)]
        good = prior * like[1] / (prior * like[1] + (1 - prior) * like[0])
        prior = float(np.clip((good * counts).sum() / max(counts.sum(), 1), 0.01, 0.99))
        for y, p in ((0, 1 - good), (1, good)):
            mass = (p * counts)[:, None] * cast
            right[y] = np.clip((((patterns == y) * mass).sum(axis=0) + 4) / (mass.sum(axis=0) + 5), 0.05, 0.999)
    return good


def train(rows: list, good: np.ndarray) -> np.ndarray:
    """Logistic regression of soft labels on hashed features that occur in at least three rows."""
    x = Rows(rows)
    allowed = np.append(np.bincount(x.index, minlength=(1 << BITS) + 1)[:-1] >= 3, True).astype(float)

    def gradient(w: np.ndarray) -> np.ndarray:
        return x.gradient(1 / (1 + np.exp(-np.clip(x.scores(w), -30, 30))) - good) / max(x.n, 1)

    return descend(gradient, allowed, start=1.0, steps=150 if x.n else 0)


def fit(docs: DataFrame, *, sample_rows: int = 12000) -> np.ndarray:
    """Fit the label model on all texts' votes, and the scorer on at most ``sample_rows`` of them."""
    names = list(votes(F.col("text")))
    ballots = docs.select("doc_id", "text", F.array(*votes(F.col("text")).values()).alias("ballot"))
    table = ballots.groupBy("ballot").count().collect()  # at most 3 to the power of the number of heuristics
    if not table:
        return train([], np.zeros(0))
    chance = label_model(np.array([r["ballot"] for r in table]).reshape(-1, len(names)), np.array([r["count"] for r in table]))
    good = {tuple(r["ballot"]): float(p) for r, p in zip(table, chance, strict=True)}
    chosen = docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id")).limit(sample_rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "doc_id", "text", F.array(*votes(F.col("text")).values()).alias("ballot"))
    rows = sorted(features(sample, shapes_of, "ballot").collect(), key=lambda r: (r["doc_id"], tuple(r["ballot"])))
    return train([r["features"] for r in rows], np.array([good.get(tuple(r["ballot"]), 0.5) for r in rows]))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality; those from 0.5 on are kept."""
    docs = read_table(spark, data_dir, "documents")
    return score(docs, fit(docs), shapes_of).select("doc_id", "score", (F.col("score") >= 0.5).alias("kept"))
