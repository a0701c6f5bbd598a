"""Removes word passages that occur more than once in a corpus, by seed and extend.

Of the k-grams inside every window of the least length, the one with the smallest hash is its anchor, so equal
windows have equal anchors. The windows that share one anchor occurrence form a seed, which is its match when
extended as far as that anchor reaches on both sides. Seeds are joined on their anchors. Two that agree in full
are repeats as a whole. Where seeds of one anchor differ, as at the edges of a copied passage, each distinct one
is extended by one window at a time, and a window counts if another seed of the anchor reaches it too.
Overlapping repeats merge into maximal ones.

Groups are only counted, never paired or gathered, so an anchor may occur in any number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.exact_words import hash_words, join_words, run_hashes, split_words
from tidemark.llm.words import mixed
from tidemark.llm.workers import prepare_workers
from tidemark.session import run_dir

LEAST_WORDS = 35
ANCHOR_WORDS = 12
PLACE_BITS = 30  # a text has fewer words than this many bits can number

SEEDS = "row long, place int, windows int, anchor long, context long"
WINDOWS = "row long, place int, anchor long, window long, times int"


def find_anchors(words: np.ndarray, least: int, anchor_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window and number of windows of each seed, and the hash of its anchor.

    The anchor of a window is its k-gram with the smallest hash, the first of equal ones.
    """
    grams, reach = run_hashes(words, anchor_words), least - anchor_words + 1
    low = np.uint64((1 << PLACE_BITS) - 1)
    best, covered = (grams & ~low) | np.arange(len(grams), dtype=np.uint64), 1
    while covered < reach:
        step = min(covered, reach - covered)
        best, covered = np.minimum(best[:-step], best[step:]), covered + step
    starts = np.flatnonzero(np.concatenate([[True], best[1:] != best[:-1]]))
    return starts, np.diff(starts, append=len(best)), grams[(best[starts] & low).astype(np.int64)]


def describe_seeds(texts: DataFrame, least: int, anchor_words: int) -> DataFrame:
    """The seeds of every text (``row``, ``text``), with a hash of all words that their windows cover."""

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for row, text in zip(batch["row"], batch["text"]):
                words = hash_words(split_words(text))
                if len(words) >= least:
                    starts, sizes, anchors = find_anchors(words, least, anchor_words)
                    windows = run_hashes(words, least)
                    place = (np.arange(len(windows)) - np.repeat(starts, sizes)).astype(np.uint64)
                    contexts = np.add.reduceat(mixed(windows + mixed(place)), starts)
                    found.append((np.full(len(starts), row), starts, sizes, anchors.view(np.int64), contexts.view(np.int64)))
            if found:
                yield pd.DataFrame(dict(zip(("row", "place", "windows", "anchor", "context"), map(np.concatenate, zip(*found)))))

    return texts.mapInPandas(describe, SEEDS)


def extend_seeds(texts: DataFrame, least: int) -> DataFrame:
    """One row per window of the listed ``seeds`` of each text."""

    def extend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for row, text, seeds in zip(batch["row"], batch["text"], batch["seeds"]):
                hashes = run_hashes(hash_words(split_words(text)), least).view(np.int64)
                place, windows, anchor, times = (np.array([s[c] for s in seeds]) for c in ("place", "windows", "anchor", "times"))
                at = np.repeat(place - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
                found.append((np.full(len(at), row), at, np.repeat(anchor, windows), hashes[at], np.repeat(times, windows)))
            if found:
                yield pd.DataFrame(dict(zip(("row", "place", "anchor", "window", "times"), map(np.concatenate, zip(*found)))))

    return texts.mapInPandas(extend, WINDOWS)


def repeated_spans(texts: DataFrame, least: int, anchor_words: int, path: str) -> DataFrame:
    """``row``, ``start`` and ``stop`` (word numbers) of stretches made of repeated windows; they may overlap."""
    spark = texts.sparkSession
    describe_seeds(texts, least, anchor_words).write.parquet(f"{path}/seeds")
    seeds = spark.read.parquet(f"{path}/seeds")
    seeds.join(seeds.groupBy("anchor").count().filter("count > 1").select("anchor"), "anchor").write.parquet(f"{path}/shared")
    shared = spark.read.parquet(f"{path}/shared")
    shared.groupBy("anchor", "context").agg(F.min(F.struct("row", "place", "windows")).alias("first"), F.count("*").alias("times")).write.parquet(f"{path}/distinct")
    distinct = spark.read.parquet(f"{path}/distinct")
    whole = shared.join(distinct.filter("times > 1").select("anchor", "context"), ["anchor", "context"])

    differing = distinct.groupBy("anchor").count().filter("count > 1").select("anchor")
    seed = F.struct("first.place", "first.windows", "anchor", F.least("times", F.lit(2)).cast("int").alias("times"))
    listed = distinct.join(differing, "anchor").groupBy("first.row").agg(F.collect_list(seed).alias("seeds"))
    extend_seeds(texts.join(listed, "row"), least).write.parquet(f"{path}/windows")
    windows = spark.read.parquet(f"{path}/windows")
    again = windows.groupBy("anchor", "window").agg(F.sum("times").alias("all")).filter("all > 1").select("anchor", "window")
    parts = windows.filter("times = 1").join(again, ["anchor", "window"])
    return whole.select("row", F.col("place").alias("start"), (F.col("place") + F.col("windows") + (least - 1)).alias("stop")).unionByName(
        parts.select("row", F.col("place").alias("start"), (F.col("place") + least).alias("stop")))


def cut_spans(text: Column, spans: Column) -> Column:
    """``struct<n_words, n_removed, kept>`` of a text without the words in ``spans``."""

    @F.pandas_udf("n_words long, n_removed long, kept string")
    def cut(values: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, gone in zip(values, spans):
            words = split_words(text)
            edges = np.zeros(len(words) + 1, np.int64)
            if gone is not None:
                np.add.at(edges, [s["start"] for s in gone], 1)
                np.add.at(edges, [s["stop"] for s in gone], -1)
            stays = np.cumsum(edges[:-1]) == 0
            kept = [words[i] for i in np.flatnonzero(stays)] if gone is not None else words
            rows.append((len(words), len(words) - len(kept), join_words(kept)))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])

    return cut(text, spans)


def remove_repeats(docs: DataFrame, least: int = LEAST_WORDS, anchor_words: int = ANCHOR_WORDS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (the remaining words with one space between) for each row.

    A word goes if one of the ``least`` consecutive words around it that form a window starts anywhere else too, in
    the same text or another. Every copy goes, the first one included; windows are judged on the texts as given.
    NULL texts have no words. Repeated rows are copies of each other, and rows without an id are judged like others.
    """
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "repeated_passages")
    prepare_workers(spark)
    # Rows with the same id and text have the same repeats, so that a hash of both leads repeats back to their rows.
    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text")).withColumn("row", F.xxhash64("doc_id", "text"))
    spans = repeated_spans(rows.select("row", "text"), least, anchor_words, path)
    spans.groupBy("row").agg(F.collect_set(F.struct("start", "stop")).alias("spans")).write.parquet(f"{path}/spans")
    cut = rows.join(spark.read.parquet(f"{path}/spans"), "row", "left").select("doc_id", cut_spans(F.col("text"), F.col("spans")).alias("cut"))
    return cut.select("doc_id", "cut.*")


def run_unrepeated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of all documents without the passages of 35 words or more that occur again."""
    cut = remove_repeats(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
