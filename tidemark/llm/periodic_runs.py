"""Finds periodic runs of words in texts, such as a sentence that loops until the end.

A run with period p is a maximal pair: the same words at two places p apart, with different words before both and
after both. Pairs come from the tree of longest common prefixes (LCP) of a text's suffixes, built from the deepest
interval up. Each interval keeps its places by the word to their left. When two intervals merge, places with
different left words form maximal pairs as long as the common prefix, so that those whose distance meets the length
limits are the runs, without any extension. Only places whose next words occur again are in the tree.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from functools import cmp_to_key

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.exact_words import hash_words, join_words, run_hashes, split_words
from tidemark.llm.workers import prepare_workers

LEAST_WORDS = 24
LEAST_PERIODS = 3

RUN = "struct<start:long,length:long,period:long>"


class Interval:
    """The places in a text that share a prefix: all in order, and by left word."""

    def __init__(self, place: int, left: int):
        self.places, self.by_left = [place], {left: [place]}

    def near(self, place: int, left: int, reach: int, left_words: np.ndarray) -> Iterator[int]:
        """The places at most ``reach`` away whose left word is not ``left``.

        If ``reach`` is at most half the shared prefix, these places are evenly spaced and all but the first have
        the same left word. So the left words of the outermost two are all there are.
        """
        first, stop = bisect_left(self.places, place - reach), bisect_right(self.places, place + reach)
        if first < stop:
            for word in {left_words[self.places[first]], left_words[self.places[stop - 1]]} - {left}:
                same = self.by_left[word]
                yield from same[bisect_left(same, place - reach):bisect_right(same, place + reach)]

    def add(self, other: "Interval") -> None:
        """Takes in the places of a smaller interval."""
        merge(self.places, other.places)
        for word, places in other.by_left.items():
            merge(self.by_left.setdefault(word, []), places)


def merge(into: list[int], places: list[int]) -> None:
    """Adds sorted ``places`` to a sorted list."""
    if 16 * len(places) < len(into):
        for place in places:
            insort(into, place)
    else:
        into += places
        into.sort()


def suffix_order(words: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``places`` in the order of their suffixes, and the common prefix of each with the one before (0 first).

    Prefixes of doubled length are ranked until all differ; the ranks then give the common prefixes.
    """
    n = len(words)
    ranked = lambda values: np.append(np.unique(values, return_inverse=True)[1] + 1, 0).astype(np.int32)
    ranks = [ranked(words)]
    while len(np.unique(ranks[-1][places])) < len(places):
        later = ranks[-1][np.minimum(np.arange(n) + (1 << len(ranks) - 1), n)]
        ranks.append(ranked(ranks[-1][:n].astype(np.int64) * (n + 1) + later))
    order = places[np.argsort(ranks[-1][places], kind="stable")]
    common = np.zeros(len(order), np.int64)
    for power in range(len(ranks) - 1, -1, -1):
        a, b = np.minimum(order[:-1] + common[1:], n), np.minimum(order[1:] + common[1:], n)
        common[1:] += (1 << power) * (ranks[power][a] == ranks[power][b])
    return order, common


def find_runs(words: np.ndarray, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of each run in a text's word hashes, by start, then period.

    A run has at least ``least_words`` words and ``least_periods`` (3 or more) periods, and goes on as far as the
    period does.
    """
    # A pair at distance d shares at least this many words: the run without one period.
    shortest = min(max(least_words - d, (least_periods - 1) * d) for d in range(1, least_words + 1))
    grams = run_hashes(words, shortest)
    _, group, count = np.unique(grams, return_inverse=True, return_counts=True)
    places = np.flatnonzero(count[group] > 1)
    if not len(places):
        return []
    order, common = suffix_order(words, places)
    left_words = np.concatenate([[-1], np.unique(words, return_inverse=True)[1][:-1]]).tolist()
    order, found = order.tolist(), {}
    interval = [Interval(place, left_words[place]) for place in order]
    first, last = list(range(len(order))), list(range(len(order)))  # of the interval that begins or ends at an index
    deep = np.flatnonzero(common >= shortest)
    for at in deep[np.argsort(-common[deep], kind="stable")].tolist():
        low, high, shared = first[at - 1], last[at], int(common[at])
        large, small = interval[low], interval[at]
        if len(large.places) < len(small.places):
            large, small = small, large
        for left, places in small.by_left.items():
            for place in places:
                for other in large.near(place, left, shared // (least_periods - 1), left_words):
                    start, period = min(place, other), abs(place - other)
                    if shared + period >= least_words:
                        span = (start, shared + period)
                        found[span] = min(period, found.get(span, period))
        large.add(small)
        interval[low], first[high], last[low] = large, low, high
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def strongest(runs: list[tuple[int, int, int]]) -> tuple[int, int, int] | None:
    """The run with the most periods; of equal ones that with the smallest start, then period."""
    ahead = lambda a, b: b[1] * a[2] - a[1] * b[2] or a[0] - b[0] or a[2] - b[2]
    return min(runs, key=cmp_to_key(ahead), default=None)


def collapse_runs(docs: DataFrame, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS, key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """``doc_id``, ``runs``, ``strongest`` (the run with the most periods) and ``collapsed`` for each row.

    ``collapsed`` is the text without the words that a run repeats: of each run the first period stays, unless
    another run repeats it. Words are joined by one space. A NULL or empty text has no runs and collapses to an
    empty one. Every row is judged by itself, repeated ones and those without an id too.
    """
    prepare_workers(docs.sparkSession)

    def collapse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"].array, batch["text"]):
                words = split_words(text)
                runs = find_runs(hash_words(words), least_words, least_periods)
                if runs:
                    edges = np.zeros(len(words) + 1, np.int64)
                    for start, length, period in runs:
                        edges[start + period] += 1
                        edges[start + length] -= 1
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                named = [dict(zip(("start", "length", "period"), run)) for run in (*runs, *filter(None, [strongest(runs)]))]
                rows.append((doc, named[:len(runs)], named[-1] if runs else None, join_words(words)))
            yield pd.DataFrame(rows, columns=["doc_id", "runs", "strongest", "collapsed"]).astype({"doc_id": "Int64"})

    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInPandas(collapse, f"doc_id long, runs array<{RUN}>, strongest {RUN}, collapsed string")


def run_digests(collapsed: DataFrame) -> DataFrame:
    """Numbers and digests of what ``collapse_runs`` returned."""
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return collapsed.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "strongest.*",
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
