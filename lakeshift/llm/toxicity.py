"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Unlabelled text holds toxic documents too. Non-negative positive-unlabelled learning
allows for that: the risk on unlabelled rows is corrected by the share of toxic
documents expected among them, and never lets the corrected part fall below zero.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.llm.linear import BITS, Rows, descend, features, score, words_of
from lakeshift.workspace import read_table

#: A feature is learned from so many toxic rows on.
LEAST_ROWS = 4


def held_out(doc_id: Column) -> Column:
    """One document in five, by a checksum of its id, is never learned from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def learn(positive: list, unlabelled: list, prior: float, *, least_rows: int = LEAST_ROWS) -> np.ndarray:
    """Minimise the non-negative positive-unlabelled risk with the logistic loss.

    Features must occur in ``least_rows`` positive rows. Without positive or
    unlabelled rows every text scores close to the prior.
    """
    prior = float(np.clip(prior, 0.001, 0.999))
    start = float(np.log(prior / (1 - prior)))
    p, u = Rows(positive), Rows(unlabelled)
    seen = np.bincount(p.index, minlength=(1 << BITS) + 1) >= least_rows
    allowed = np.append(seen[:-1], True).astype(float)
    if not p.n or not u.n:
        return descend(lambda w: np.zeros_like(w), allowed, start=start, steps=0)

    def gradient(w: np.ndarray) -> np.ndarray:
        zp, zu = (np.clip(x.scores(w), -30, 30) for x in (p, u))
        # Slopes and values of log(1 + exp(z)), the loss of calling a row toxic when it is not.
        dp, du = p.gradient(1 / (1 + np.exp(-zp))) / p.n, u.gradient(1 / (1 + np.exp(-zu))) / u.n
        if np.log1p(np.exp(zu)).mean() < prior * np.log1p(np.exp(zp)).mean():
            return prior * dp - du  # the corrected risk fell below zero: step back
        return du - prior * p_sum

    p_sum = p.gradient(np.ones(p.n)) / p.n
    return descend(gradient, allowed, start=start)


def _only(rows: DataFrame, kept: np.ndarray) -> DataFrame:
    """The same rows with those ``features`` alone that ``kept`` marks."""
    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            held = kept[lists.flatten().to_numpy()]
            row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            ends = np.append(0, np.cumsum(np.bincount(row[held], minlength=len(lists))))
            some = pa.ListArray.from_arrays(ends.astype("int32"), lists.flatten().filter(pa.array(held)))
            yield pa.RecordBatch.from_arrays([batch.column(0), some], ["doc_id", "features"])

    return rows.select("doc_id", "features").mapInArrow(select, "doc_id long, features array<int>")


def _gather(rows: DataFrame) -> list[np.ndarray]:
    """The features of all rows, by ``doc_id``, as Arrow brings them."""
    table = rows.select("doc_id", "features").toArrow()
    lists = table.column("features").combine_chunks()
    ends = np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
    flat = lists.flatten().to_numpy()
    return [flat[ends[k]:ends[k + 1]] for k in np.argsort(table.column("doc_id").to_numpy(), kind="stable")]


def fit(docs: DataFrame, labels: DataFrame, *, positive_rows: int = 4000, unlabelled_rows: int = 12000) -> np.ndarray:
    """Learn from at most so many toxic and so many unlabelled documents, none of them held out.

    Rows are chosen by a hash of their id. The prior is the toxic share of the labelled rows.
    """
    order = F.xxhash64("doc_id")
    known = labels.where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id")))
    prior = known.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    toxic = known.where("toxic = 1").select("doc_id").distinct().orderBy(order).limit(positive_rows)
    some = docs.where(~held_out(F.col("doc_id"))).select("doc_id").distinct().orderBy(order).limit(unlabelled_rows)
    labelled, unlabelled = (features(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), words_of, "positive")
                            for chosen in (toxic.withColumn("positive", F.lit(True)), some.withColumn("positive", F.lit(False))))
    positive = _gather(labelled)
    # Only features of several toxic texts are learned, so no others are sent.
    held = np.zeros(1 << BITS, np.int64)
    for row in positive:
        held[row] += 1
    return learn(positive, _gather(_only(unlabelled, held >= LEAST_ROWS)), prior)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; those from 0.5 on are predicted to be toxic."""
    docs = read_table(spark, data_dir, "documents")
    scored = score(docs, fit(docs, read_table(spark, data_dir, "labels")), words_of)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
