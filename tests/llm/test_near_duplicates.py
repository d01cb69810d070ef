"""Near duplicates among rows whose ids repeat or are missing. All texts are made up for the tests."""

from __future__ import annotations

import random

from lakeshift.llm import near_duplicates


def text(word: str) -> str:
    return " ".join(f"{word}{k}" for k in range(200))


def test_rows_with_repeated_or_missing_ids_keep_their_texts(spark):
    rows = [(1, text("a")), (1, text("b")), (1, text("b")), (2, text("b") + " more"), (None, text("c")), (None, text("d")),
            (None, text("a")), (3, None), (3, None), (None, None), (4, text("e")), (5, text("e"))]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, source string").repartition(3)
    kept = near_duplicates.keep_one(docs)
    assert kept.columns == docs.columns
    found = sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str)
    assert found == sorted([rows[k] for k in (0, 1, 4, 5, 7, 8, 9, 10)], key=str)

    classes = near_duplicates.classify(docs).collect()
    assert len(classes) == len(rows)
    sizes: dict[int, list[int]] = {}
    for r in classes:
        sizes.setdefault(r["class_id"], []).append(r["class_size"])
    assert all(len(s) == s[0] for s in sizes.values()) and sorted(map(len, sizes.values())) == [1, 1, 1, 1, 1, 2, 2, 3]
    assert {r["class_id"] for r in classes if r["doc_id"] in (4, 5)} == {4}


def test_unlike_copies_of_one_text_are_compared_without_a_row_for_each_pair(spark, monkeypatch):
    rng = random.Random(4)
    base = text("w").split()
    rows = []
    for k in range(300):  # each with up to 40 words of its own
        words = list(base)
        for at in rng.sample(range(len(words)), k % 41):
            words[at] = f"x{rng.randrange(1 << 40)}"
        rows.append((k, " ".join(words)))
    compared = []
    verify = near_duplicates._similar
    monkeypatch.setattr(
        near_duplicates, "_similar", lambda pairs, *rest: compared.append(pairs.count()) or verify(pairs, *rest))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.classify(docs).collect()}
    assert sum(compared[1:]) <= len(rows)  # after the first of each band

    held = [{tuple(t.split()[i:i + 5]) for i in range(196)} for _, t in rows]
    like = [(a, b) for a in range(300) for b in range(a) if len(held[a] & held[b]) >= 0.83 * len(held[a] | held[b])]
    assert like and all(found[a] == found[b] for a, b in like)
    unlike = [a for a in range(300) if all(len(held[a] & x) < 0.77 * len(held[a] | x) for b, x in enumerate(held) if a != b)]
    assert unlike and all(found[a] == a for a in unlike)


def test_unlike_texts_of_one_band_leave_no_row_for_each_pair(spark, monkeypatch):
    rng = random.Random(8)
    base = [f"w{k}" for k in range(200)]
    rows = []
    for k in range(400):  # made up: each replaces a stretch of its own, which half of the texts share with one other
        words, at = list(base), rng.randrange(180)
        own = random.Random(k // 2 if k % 4 < 2 else k)
        words[at:at + 20] = [f"x{own.randrange(1 << 40)}" for _ in range(20)]
        rows.append((k, " ".join(words)))
    put_aside = []
    store = near_duplicates._stored
    monkeypatch.setattr(near_duplicates, "_stored", lambda some: put_aside.append(some.count()) or store(some))
    near_duplicates.classify(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert max(put_aside) <= near_duplicates.BANDS * 2 * len(rows)
