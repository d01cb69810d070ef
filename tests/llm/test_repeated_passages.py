"""Repeated passages against brute force, on made-up texts that copy from each other."""

from __future__ import annotations

import random

import numpy as np

from lakeshift.llm import repeated_passages
from lakeshift.llm.repeated_passages import RunLengthIndex, merge_spans, remove_repeats

NONE = np.iinfo(np.int64).max


def brute_kept(rows: list[tuple[int, str | None]], reach: int) -> list[tuple[int, bytes]]:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first = {}
    for doc_id, data in texts:
        for i in range(len(data) - reach + 1):
            if doc_id is not None:
                first[data[i:i + reach]] = min(doc_id, first.get(data[i:i + reach], doc_id))
    out = []
    for doc_id, data in texts:
        gone = {j for i in range(len(data) - reach + 1) if doc_id is not None and first[data[i:i + reach]] < doc_id
                for j in range(i, i + reach)}
        out.append((doc_id, bytes(b for i, b in enumerate(data) if i not in gone)))
    return out


def made_up_rows() -> list[tuple[int | None, str | None]]:
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdé") for _ in range(rng.randint(1, 7))) for _ in range(60)]
    line = " ".join(rng.choice(words) for _ in range(30))
    rows = [(0, None), (1, ""), (2, "short"), (3, "a" * 300), (4, "b" + "a" * 120 + "b"), (None, line), (5, "\0" * 90), (6, "\0" * 60)]
    for doc_id in range(7, 150):
        own = " ".join(rng.choice(words) for _ in range(rng.choice([3, 40, 200])))
        if doc_id % 2:  # a part of an earlier text, altered in one place
            source = rng.choice(rows)[1] or line
            at = rng.randrange(len(source) + 1)
            own = own[:50] + source[at:at + rng.randint(20, 200)] + "!" + source[at + 60:at + 150] + own[50:]
        rows.append((doc_id, own + (line if doc_id % 3 == 0 else "")))
    rng.shuffle(rows)
    return rows + rows[:3] + [(9, line + " of another row")]  # repeated rows, and an id with two texts


def test_what_is_kept_equals_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, begins string, anchor int").repartition(5)
    for reach in (50, 33):
        got = remove_repeats(docs, reach=reach).collect()
        key = lambda r: (r[0] is not None, r[0] or 0, r[1])
        assert sorted(((r.doc_id, bytes(r.kept)) for r in got), key=key) == sorted(brute_kept(rows, reach), key=key)
        assert all(r.n_bytes - len(r.kept) == sum(r.ends) - sum(r.begins) for r in got)


def test_spans_leave_a_group_of_anchors_together(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "GROUP", 3600)  # about 20 groups
    line = " ".join(f"word{k}" for k in range(300))
    docs = spark.createDataFrame([(k, f"{k} {line}") for k in range(400)], "doc_id long, text string")
    put_aside = []
    checkpoint = type(docs).checkpoint
    monkeypatch.setattr(type(docs), "checkpoint", lambda rows, *a: put_aside.append(checkpoint(rows, *a)) or put_aside[-1])
    kept = {r.doc_id: len(r.kept) for r in remove_repeats(docs).collect()}
    assert kept[0] == len(line) + 2 and all(kept[k] <= 4 for k in range(1, 400))
    assert sum(rows.count() for rows in put_aside) < 2000  # fewer than a row for each text and group


def test_an_empty_table_gives_none(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_the_index_finds_the_first_document_of_every_stretch():
    rng = random.Random(6)
    for _ in range(60):
        sources = [bytes(rng.choice(b"ab\0\xff") for _ in range(90)) for _ in range(2)]
        pieces = []
        for _ in range(rng.randint(1, 12)):
            at = rng.randrange(30)
            piece = bytearray(rng.choice(sources)[at:at + rng.randint(30, 84)])
            piece[rng.randrange(len(piece))] = rng.choice(b"az")
            pieces.append(bytes(piece))
        documents = np.array([rng.randrange(6) for _ in pieces])
        patterns = [*pieces, b"never seen" + pieces[0], b"z" * 60]
        for pattern, found in zip(patterns, RunLengthIndex(pieces, documents, 32).first_documents(patterns), strict=True):
            stretches = [pattern[i:i + 32] for i in range(len(pattern))]
            assert list(found) == [min((d for p, d in zip(pieces, documents, strict=True) if len(s) == 32 and s in p), default=NONE)
                                   for s in stretches]


def test_spans_that_touch_are_one():
    begins, ends = merge_spans(np.array([9, 0, 3, 20]), np.array([12, 5, 9, 21]))
    assert list(zip(begins, ends, strict=True)) == [(0, 12), (20, 21)]
