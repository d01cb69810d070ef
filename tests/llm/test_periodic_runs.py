"""Periodic runs against brute force, on made-up texts of few distinct words."""

from __future__ import annotations

import random

import pytest

from lakeshift.llm.periodic_runs import collapse_runs


def brute_runs(words: list[str], least: int, shortest: int) -> list[tuple[int, int, int]]:
    found = {}
    for q in range(1, len(words) // least + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(shortest, least * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted((*run, q) for run, q in found.items())


def made_up_texts() -> list[str | None]:
    rng = random.Random(4)
    texts = [None, "", " \n\t", "a", "a a a a a", "a a a a a a", "x " + "a b c " * 4 + "a b x", "é " * 7,
             "a b " * 30_000 + "c", " ".join("aaaaaa"), "tick tock\n" * 5]
    for _ in range(150):
        n = rng.choice([6, 8, 20, 60])
        words = [rng.choice("ab" + "cdefgh" * rng.randint(0, 1)) for _ in range(n)]
        start, period = rng.randrange(n), rng.randint(1, max(1, n // 4))
        texts.append(" ".join(words[i] if i < start else words[start + (i - start) % min(period, n - start)] for i in range(n)))
    return texts


@pytest.mark.parametrize(("least", "shortest"), [(4, 6), (2, 2), (3, 10)])
def test_runs_and_collapsed_texts_equal_brute_force(spark, least, shortest):
    texts = made_up_texts()
    docs = spark.createDataFrame([(k, "x", t) for k, t in enumerate(texts)], "doc_id int, runs string, text string").repartition(3)
    got = {r.doc_id: r for r in collapse_runs(docs, least=least, shortest=shortest).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        words = [w for w in (text or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
        want = brute_runs(words, least, shortest) if len(words) < 1000 else [(0, 60_000, 2)]
        assert [tuple(r) for r in got[k].runs] == want, text
        repeats = {i for start, length, period in want for i in range(start + period, start + length)}
        assert got[k].text == " ".join(w for i, w in enumerate(words) if i not in repeats)
        assert got[k].n_words == len(words)


def test_an_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a a a a a a")] * 2, "doc_id long, text string")
    assert [r.text for r in collapse_runs(docs).collect()] == ["a", "a"]
    assert collapse_runs(docs.where("doc_id > 1")).count() == 0
