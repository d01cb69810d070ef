"""Forms of words. All texts are made up for the tests."""

from __future__ import annotations

from lakeshift.llm.linear import shapes_of


def test_text_without_spaces_counts_to_its_end():
    start = "文字,字。" * 30
    assert shapes_of(start + "#$%&*|<>#$%&") - shapes_of(start)
    assert shapes_of("Word, 12") == {"Aa,", "0", "repeat9"}
    assert "a" in shapes_of("a" * 100)
