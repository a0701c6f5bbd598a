"""Hashes of runs of words as built-in expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def joined(left: Column, right: Column, step: int) -> Column:
    """Hash of each ``left`` element with the ``right`` element ``step`` places on; the last ones lack a partner."""
    return F.zip_with(left, F.slice(right, step + 1, 1 << 30), lambda a, b: F.xxhash64(a, b))


def run_hashes(words: Column, size: int, whole_if_short: bool) -> Column:
    """A hash for each run of ``size`` (5 or 8) words.

    A shorter array has one hash for all its words if ``whole_if_short``, else none; an empty one has none.
    """
    last = {5: lambda four, one: joined(four, one, 4), 8: lambda four, one: joined(four, four, 4)}[size]
    least = F.lit(1 if whole_if_short else 0)
    return let(F.transform(words, lambda w: F.xxhash64(w)), lambda one: let(joined(one, one, 1), lambda two: let(joined(two, two, 2), lambda four:
        F.slice(last(four, one), F.lit(1), F.greatest(F.size(one) - (size - 1), least)))))
