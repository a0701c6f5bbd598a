"""Repeated passages and periodic runs against plain Python."""

import hashlib
import random
import re
from collections import Counter

import numpy as np

from tidemark.llm import periodic_runs, repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _kept(texts, least):
    """Each text's remaining words, by counting every window."""
    words = [WORD.findall(t or "") for t in texts]
    windows = [[tuple(w[i:i + least]) for i in range(len(w) - least + 1)] for w in words]
    seen = Counter(x for own in windows for x in own)
    kept = []
    for w, own in zip(words, windows):
        gone = {i + j for i, x in enumerate(own) if seen[x] > 1 for j in range(least)}
        kept.append([v for i, v in enumerate(w) if i not in gone])
    return words, kept


def test_repeats_equal_brute_force(spark):
    # Made-up texts: passages copied whole or in part, periodic texts, exact copies, odd white space and long words.
    rng = random.Random(5)
    invent = lambda n, size=500: [rng.choice("abcXé") * rng.randrange(1, 4) + str(rng.randrange(size)) for _ in range(n)]
    passages = [invent(n) for n in (12, 20, 30, 34, 35, 36, 50, 120)]
    texts = [None, "", " \x0b ", "one", "a " * 34, "a " * 35, "b " * 36, "c d " * 200, "x\xa0y\x1cz " * 40, "q" * 70 + " " + "r" * 70]
    for _ in range(300):
        words = invent(rng.randrange(60))
        for _ in range(rng.randrange(4)):
            passage = rng.choice(passages)
            start = rng.randrange(len(passage))
            words += passage[start * rng.randrange(2):] + invent(rng.randrange(40), 3)
        texts.append(rng.choice([" ", "\n", "\t \r"]).join(words))
    texts += texts[20:40]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, row string").repartition(5)
    for least, anchor in ((35, 12), (20, 20), (5, 2)):
        found = repeated_passages.remove_repeats(table, least, anchor).orderBy("doc_id").collect()
        words, kept = _kept(texts, least)
        assert [(r["n_words"], r["n_removed"], r["kept"]) for r in found] == [(len(w), len(w) - len(k), " ".join(k)) for w, k in zip(words, kept)]


def test_repeats_of_repeated_rows_and_rows_without_an_id(spark):
    long = " ".join(map(str, range(40)))  # made up
    rows = [(1, long), (1, long), (None, long + " end"), (None, None), (2, "alone " + " ".join(map(str, range(50, 90))))]
    found = repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["n_words"], r["n_removed"]) for r in found) == [(0, 0, 0), (0, 41, 40), (1, 40, 40), (1, 40, 40), (2, 41, 0)]
    assert repeated_passages.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def _runs(words, least_words, periods):
    """All runs by trying every period; only the smallest period of a stretch counts."""
    found = {}
    for period in range(1, len(words) // periods + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            if stop - start + period >= max(least_words, periods * period):
                found.setdefault((start, stop - start + period), period)
            start = stop + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force():
    rng = random.Random(7)
    for i in range(3_000):
        letters, words = rng.choice([1, 2, 3, 30]), []
        while len(words) < rng.choice([5, 60, 300]):
            piece = [rng.randrange(letters) for _ in range(rng.randrange(1, 20))]
            words += (piece * rng.randrange(1, 12))[:rng.randrange(1, 150)]
        for least, periods in ((24, 3), (6, 3), (10, 4)):
            found = periodic_runs.find_runs(np.array(words, np.uint64), least, periods)
            assert found == _runs(words, least, periods), (words, least, periods)


def test_long_periodic_texts_take_linear_time():
    for piece in ([1], [1, 2, 1, 3, 1], list(range(700))):
        words = np.array([9] + piece * (200_000 // len(piece)) + [8], np.uint64)
        assert periodic_runs.find_runs(words) == [(1, len(words) - 2, len(piece))]
    line = list(range(20))
    often = np.array([w for i in range(8_000) for w in [*line, 100 + i]], np.uint64)  # a common line, each time with another word before it
    assert periodic_runs.find_runs(often) == []


def test_runs_are_collapsed(spark):
    # Made-up texts with odd white space.
    texts = [None, "", " \n", "a b", "x  " + "la\n" * 30 + "end", "one two three " * 9, "one two three " * 7 + "one two"]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "b " * 24, "x")], "doc_id long, text string, runs string")
    found = {r["doc_id"]: r for r in periodic_runs.collapse_runs(table).collect()}
    assert {i: r["collapsed"] for i, r in found.items()} == {
        0: "", 1: "", 2: "", 3: "a b", 4: "x la end", 5: "one two three", 6: texts[6], None: "b"}
    assert tuple(found[4]["strongest"]) == (1, 30, 1) and found[6]["strongest"] is None and [tuple(r) for r in found[5]["runs"]] == [(0, 27, 3)]
    digests = {r["doc_id"]: r for r in periodic_runs.run_digests(periodic_runs.collapse_runs(table)).collect()}
    assert digests[5]["exponent_milli"] == 9_000 and digests[5]["runs_sha256"] == hashlib.sha256(b"0,27,3\n").hexdigest()
    assert digests[1]["runs_sha256"] == digests[1]["collapsed_sha256"] == hashlib.sha256(b"").hexdigest() and digests[1]["start"] is None
