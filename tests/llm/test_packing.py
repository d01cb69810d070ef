"""The search for fillings, on lengths where a plain greedy choice is not enough."""

from __future__ import annotations

from collections import Counter

from lakeshift.llm import packing


def bins(counts: dict[int, int], capacity: int) -> int:
    used, out = Counter(), packing.solve(counts, capacity)
    for filling, times in out:
        assert sum(filling) <= capacity
        for size in filling:
            used[size] += times
    assert used == Counter(counts)
    return sum(times for _, times in out)


def test_many_short_pieces_fill_whole_sequences(spark):
    assert bins({1: 5000}, 4096) == 2
    assert bins({4000: 3, 4: 3000, 1: 2000}, 4096) == 7
    empty = spark.range(5000).selectExpr("id doc_id", "CAST(NULL AS string) text")
    assert packing.pack_documents(empty).select("sequence_id").distinct().count() == 2


def test_fillings_are_reconsidered():
    assert bins({18: 10, 11: 50, 4: 40}, 30) == 30
    # Best fit needs one sequence more for each of these.
    assert bins({17: 2, 16: 1, 15: 1, 14: 1, 12: 2, 11: 2, 10: 1, 7: 1, 5: 1, 2: 1}, 30) == 5
    assert bins({31: 1, 25: 1, 23: 1, 16: 1, 14: 1, 13: 1, 11: 1, 6: 1, 5: 1, 4: 1}, 50) == 3
