"""Quality rules: a decision list learned from labelled text statistics.

Every document gets a handful of counts, computed inside its own row. A list of
rules such as "symbols per word > 0.4 and mean word length > 6" is learned by
sequential covering from a bounded sample of labelled documents, and is applied
to the whole corpus as one ordered ``CASE WHEN`` expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.llm.text import SPACED_WORD, find_all
from lakeshift.workspace import read_table

#: Characters that count as symbols.
SYMBOLS = "#*$%&|<>"
#: Ratios that the learned rules may test, from the counts of ``text_statistics``; NULL for a text without words.
FEATURES = {
    "symbols_per_word": lambda s: F.try_divide(s["n_symbols"], s["n_words"]),
    "duplicate_line_share": lambda s: F.try_divide(s["n_dup_lines"], s["n_lines"]),
    "repeated_word_share": lambda s: F.try_divide(s["n_repeat_words"], s["n_words"]),
    "mean_word_length": lambda s: F.try_divide(s["word_chars"], s["n_words"]),
    "capital_share": lambda s: F.try_divide(s["n_capitals"], s["word_chars"]),
}


def text_statistics(docs: DataFrame, *kept: Column) -> DataFrame:
    """The columns ``kept`` of each row, and a struct ``stats`` of counts of its ``text``.

    ``n_words`` and ``word_chars`` count words and the characters in them,
    ``n_symbols`` the characters of ``SYMBOLS``, ``n_capitals`` the letters A to
    Z, ``n_lines`` lines holding a word, ``n_dup_lines`` those equal to an
    earlier line, and ``n_repeat_words`` words inside three-word windows that
    occur at least twice in the text. A NULL text counts as empty.

    For the last count, each window of a text that repeats any becomes one long:
    its hash in the upper bits, its position in as many lower bits as the text
    needs. Sorting these puts equal windows side by side, so no window is ever
    compared with all the others.
    """
    text = F.coalesce("text", F.lit(""))

    def left(pattern: str) -> Column:
        return F.length(F.regexp_replace(text, pattern, "")).cast("long")

    def same(x: Column, y: Column) -> Column:
        return F.coalesce(x.bitwiseOR(F.col("mask")) == y.bitwiseOR(F.col("mask")), F.lit(False))

    names = []

    def step(df: DataFrame, **new: Column) -> DataFrame:
        names.extend(k for k in new if k.startswith("n_") or k == "word_chars")
        return df.select("kept", *(n for n in names if n not in new), *(c.alias(k) for k, c in new.items()))

    words, windows, placed, starts = (F.col(c) for c in ("words", "windows", "placed", "starts"))
    df = docs.select(F.struct(*kept).alias("kept"), find_all(text, SPACED_WORD).alias("words"),
                     F.filter(F.split(text, "\n"), lambda x: x.rlike(SPACED_WORD)).alias("lines"),
                     left(f"[^{SYMBOLS}]+").alias("n_symbols"), left(r"[^A-Z]+").alias("n_capitals"))
    names += ["n_symbols", "n_capitals"]
    df = step(df, n_words=F.size(words).cast("long"),
              word_chars=F.length(F.array_join(words, "")).cast("long"),
              n_lines=F.size("lines").cast("long"),
              n_dup_lines=(F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
              windows=F.slice(F.transform(words, lambda x, i: F.xxhash64(
                  x, F.get(words, i + 1), F.get(words, i + 2))), F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))))
    df = step(df, mask=F.expr("shiftleft(1L, length(bin(n_words))) - 1"),
              windows=F.when(F.size(F.array_distinct(windows)) < F.size(windows), windows).otherwise(
                  F.array().cast("array<bigint>")))
    df = step(df, mask=F.col("mask"), placed=F.sort_array(F.transform(
        windows, lambda x, i: x.bitwiseOR(F.col("mask")) - F.col("mask") + i)))
    df = step(df, starts=F.sort_array(F.transform(
        F.filter(placed, lambda x, i: same(x, F.get(placed, i - 1)) | same(x, F.get(placed, i + 1))),
        lambda x: x.bitwiseAND(F.col("mask")))))
    df = step(df, n_repeat_words=F.aggregate(
        F.transform(starts, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - x, F.lit(3)))),
        F.lit(0).cast("long"), lambda total, x: total + x))
    # A generator keeps later filters on the counts from being copied into every step above.
    return df.select("kept", F.explode(F.array(F.struct(*names))).alias("stats")).select("kept.*", "stats")


@dataclass(frozen=True)
class Condition:
    """``feature > threshold``, or ``feature <= threshold`` when not ``above``."""

    feature: str
    above: bool
    threshold: float

    def column(self, stats: Column) -> Column:
        value = F.coalesce(FEATURES[self.feature](stats), F.lit(0.0))
        return value > self.threshold if self.above else value <= self.threshold

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        v = values[self.feature]
        return v > self.threshold if self.above else v <= self.threshold


Rule = tuple[Condition, ...]


def _covered(rule: Rule, values: dict[str, np.ndarray], n: int) -> np.ndarray:
    hit = np.ones(n, bool)
    for condition in rule:
        hit &= condition.holds(values)
    return hit


def _best_condition(values: dict[str, np.ndarray], bad: np.ndarray) -> Condition | None:
    """The condition of highest information gain; among equal ones, that with the widest gap at its cut."""
    p, n = bad.sum(), (~bad).sum()
    best, worth = None, (1e-9, 0.0)
    for name, v in values.items():
        order = np.argsort(v, kind="stable")
        x, y = v[order], bad[order]
        cuts = np.flatnonzero(x[1:] > x[:-1])
        gaps = (x[cuts + 1] - x[cuts]) / (x[-1] - x[0]) if len(cuts) else x[:0]
        p_below, n_below = np.cumsum(y)[cuts], np.cumsum(~y)[cuts]
        for above in (True, False):
            p1, n1 = (p - p_below, n - n_below) if above else (p_below, n_below)
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = np.where(p1 > 0, p1 * (np.log2(p1 / (p1 + n1)) - np.log2(p / (p + n))), 0.0)
            for k in np.lexsort((gaps, gain.round(9)))[-1:]:
                if (gain[k].round(9), gaps[k]) > worth:
                    worth = (gain[k].round(9), gaps[k])
                    best = Condition(name, above, float((x[cuts[k]] + x[cuts[k] + 1]) / 2))
    return best


def _grow(values: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    """Add conditions until only bad rows are covered or none separates them further."""
    rule: Rule = ()
    inside = np.ones(len(bad), bool)
    while (~bad & inside).any() and (bad & inside).any():
        best = _best_condition({k: v[inside] for k, v in values.items()}, bad[inside])
        if best is None:
            break
        rule += (best,)
        inside &= best.holds(values)
    return rule


def _prune(rule: Rule, values: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    """Drop the last conditions as long as held-back rows are separated no worse."""
    def worth(r: Rule) -> float:
        hit = _covered(r, values, len(bad))
        p, n = (bad & hit).sum(), (~bad & hit).sum()
        return (p - n) / (p + n) if p + n else -1.0

    return max((rule[:k] for k in range(len(rule), 0, -1)), key=worth, default=())


def learn_rules(values: dict[str, np.ndarray], bad: np.ndarray, *, min_precision: float = 0.97,
                min_rows: int = 5, max_rules: int = 24) -> list[Rule]:
    """Sequential covering: grow a rule, prune it on held-back rows, remove what it covers.

    A rule is kept only if at least ``min_rows`` bad rows match it and the share of
    bad rows among its matches is at least ``min_precision``. Without bad or good
    rows the list is empty.
    """
    rules: list[Rule] = []
    n = len(bad)
    left = np.ones(n, bool)
    held_back = np.arange(n) % 3 == 2
    while len(rules) < max_rules and (bad & left).sum() >= min_rows and (~bad).any():
        grow, prune = left & ~held_back, left & held_back
        rule = _grow({k: v[grow] for k, v in values.items()}, bad[grow])
        rule = _prune(rule, {k: v[prune] for k, v in values.items()}, bad[prune])
        hit = _covered(rule, values, n) & left
        if not rule or (bad & hit).sum() < min_rows or (bad & hit).sum() < min_precision * hit.sum():
            break
        rules.append(rule)
        left &= ~hit
    return rules


def rejected_by(rules: list[Rule], stats: Column) -> Column:
    """The decision list as one ordered conditional: the number of the first rule that holds, or NULL."""
    out = None
    for number, rule in enumerate(rules, 1):
        holds = F.lit(True)
        for condition in rule:
            holds = holds & condition.column(stats)
        out = F.when(holds, number) if out is None else out.when(holds, number)
    return F.lit(None).cast("int") if out is None else out.cast("int")


def base_failed(stats: Column) -> Column:
    """Fewer than 50 words, or more than half of them inside repeated windows."""
    return (stats["n_words"] < 50) | (100 * stats["n_repeat_words"] > 50 * stats["n_words"])


def fit_rules(docs: DataFrame, labels: DataFrame, *, sample_rows: int = 6000) -> list[Rule]:
    """Learn the rules from at most ``sample_rows`` documents labelled with ``quality`` 0 or 1.

    Only documents that pass the base test are used, since the rules judge no others.
    Rows are chosen by a hash of their id, so the choice is repeatable and unbiased.
    """
    chosen = (labels.where(F.col("quality").isNotNull()).select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "quality").limit(sample_rows))
    stats = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    stats = text_statistics(stats, F.xxhash64("doc_id").alias("order"), F.col("quality"))
    ratios = [F.coalesce(ratio(F.col("stats")), F.lit(0.0)).alias(name) for name, ratio in FEATURES.items()]
    rows = stats.select("order", "quality", *ratios, base_failed(F.col("stats")).alias("failed")).collect()
    rows = sorted(r for r in rows if not r["failed"])
    values = {name: np.array([r[name] for r in rows], float) for name in FEATURES}
    return learn_rules(values, np.array([r["quality"] == 0 for r in rows], bool))


def judge(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per document: its counts, the rule that rejects it and the verdict.

    NULL and empty texts have no words and fail the base test. Repeated rows are
    judged one by one. Other columns of ``docs`` are ignored.
    """
    stats = F.col("stats")
    judged = text_statistics(docs, F.col("doc_id")).select(
        "doc_id", "stats", base_failed(stats).alias("base_failed"), rejected_by(rules, stats).alias("rule"))
    return judged.select(
        "doc_id", "stats.n_words", "stats.word_chars", "stats.n_symbols", "stats.n_dup_lines", "stats.n_repeat_words",
        "base_failed", (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"), "rule")


def keep_good(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """The documents that pass the base test and that no rule rejects, with all their columns."""
    judged = text_statistics(docs, F.struct("*").alias("row"))
    passed = ~base_failed(F.col("stats")) & rejected_by(rules, F.col("stats")).isNull()
    return judged.select("row", passed.alias("passed")).where("passed").select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document with rules learned from the labelled ones."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    return judge(docs, fit_rules(docs, labels))
