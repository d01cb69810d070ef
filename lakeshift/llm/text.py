"""Small expressions shared by the corpus jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words of a text as runs of characters other than ASCII white space.
SPACED_WORD = r"[^\x20\x09-\x0D]+"
#: What lies between terms: ASCII characters that are neither letters nor digits.
BETWEEN_TERMS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def find_all(text: Column, pattern: str, group: int = 0) -> Column:
    """Every leftmost, non-overlapping match of ``pattern`` as an array of strings."""
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(group))


def terms(text: Column) -> Column:
    """The text's runs of ASCII letters, digits and characters beyond ASCII, in order."""
    return F.array_remove(F.split(text, BETWEEN_TERMS), "")
