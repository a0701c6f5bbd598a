"""Quality selection by importance resampling.

Two generative models over hashed words and word pairs, one of good documents and one of the whole raw
corpus, give each document an importance weight: the mean log-ratio of its n-grams under the two, scaled to
a document of ``NOMINAL_NGRAMS``, so that length does not decide. Gumbel noise is added and the k documents
with the largest sums are kept, which samples k documents without replacement in proportion to the weights.
k is the number of documents that weigh at least as much as nearly all good documents the model has not seen.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.words import mixed, word_hashes
from tidemark.llm.workers import prepare_workers
from tidemark.session import run_dir

BUCKET_BITS = 18
SMOOTHING = 0.1
NOMINAL_NGRAMS = 200
LABELLED_ROWS = 50_000
GOOD_LOST = 0.001
BINS, FEW = 4_096, 50_000


def ngram_buckets(text: str | None) -> np.ndarray:
    """Buckets of the text's words and of its pairs of neighbouring words."""
    words = word_hashes(text)
    pairs = words[:-1] * np.uint64(3) + words[1:]
    return (mixed(np.concatenate([words, pairs])) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def good_documents(labels: DataFrame, rows: int = LABELLED_ROWS) -> DataFrame:
    """``label_id`` and ``fitted`` of documents labelled good and not toxic; about ``rows`` of them at most.

    The sample is spread by a hash of the id, and a fifth of it is not fitted but sets the cut. A document
    with several labels is good only if all say so.
    """
    ids = labels.filter("doc_id is not null").groupBy(F.col("doc_id").alias("label_id")).agg(
        F.min("quality").alias("quality"), F.max("toxic").alias("toxic")).filter("quality = 1 and coalesce(toxic, 0) = 0")
    part = min(1.0, rows / max(1, ids.count()))
    spread = F.pmod(F.xxhash64("label_id"), F.lit(1_000_000))
    return ids.filter(spread < part * 1_000_000).select("label_id", (F.pmod(F.xxhash64("label_id", F.lit("fold")), F.lit(5)) > 0).alias("fitted"))


def fit_log_ratio(docs: DataFrame, text: str, fitted: Column) -> np.ndarray:
    """log p(bucket | fitted documents) - log p(bucket | all documents), from counts over all documents.

    A task sends one row per bucket it has seen; the driver receives the finished table of 2^18 buckets.
    """
    prepare_workers(docs.sparkSession)
    size = 1 << BUCKET_BITS

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        raw, good = np.zeros(size, np.int64), np.zeros(size, np.int64)
        for batch in batches:
            for chosen, total in ((batch["text"][batch["fitted"]], good), (batch["text"], raw)):
                for start in range(0, len(chosen), 200):
                    found = [ngram_buckets(v) for v in chosen.iloc[start:start + 200]]
                    total += np.bincount(np.concatenate(found), minlength=size)
        seen = np.flatnonzero(raw)
        yield pd.DataFrame({"bucket": seen, "raw": raw[seen], "good": good[seen]})

    rows = docs.select(F.col(text).alias("text"), F.coalesce(fitted, F.lit(False)).alias("fitted"))
    table = (rows.mapInPandas(counts, "bucket int, raw long, good long").groupBy("bucket")
             .agg(F.sum("raw").alias("raw"), F.sum("good").alias("good")).toPandas())
    raw, good = np.full(size, SMOOTHING), np.full(size, SMOOTHING)
    raw[table["bucket"]] += table["raw"]
    good[table["bucket"]] += table["good"]
    return (np.log(good / good.sum()) - np.log(raw / raw.sum())).astype(np.float32)


def with_log_weight(docs: DataFrame, log_ratio: np.ndarray, text: str = "text", out: str = "log_weight") -> DataFrame:
    """``docs`` with the log importance weight of each whole text; minus infinity for a text without words."""
    prepare_workers(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(log_ratio)

    @F.pandas_udf("double")
    def weight(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for values in batches:
            found = (ngram_buckets(v) for v in values)
            yield pd.Series([NOMINAL_NGRAMS * float(shared.value[b].mean()) if len(b) else -math.inf for b in found], dtype=float)

    return docs.withColumn(out, weight(F.col(text)))


def gumbel_noise(*keys: str) -> Column:
    """Standard Gumbel noise that depends on the row's values alone, so a repeated task draws it again."""
    uniform = (F.shiftrightunsigned(F.xxhash64(*keys, F.lit("gumbel")), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(-F.log(uniform))


def kth_largest(values: DataFrame, column: str, k: int) -> float:
    """The k-th largest value, by counting in ever finer bins; the driver sees bin counts and few values."""
    part = values.filter(F.col(column) > -math.inf)
    if k <= 0:
        return math.inf
    while True:
        low, high = part.agg(F.min(column), F.max(column)).first()
        if low is None:
            return -math.inf
        if low == high:
            return low
        cell = F.least(F.floor((F.col(column) - low) / (high - low) * BINS), F.lit(BINS - 1))
        bins = sorted(part.groupBy(cell.alias("cell")).count().collect(), key=lambda r: -r["cell"])
        for r in bins:
            if r["count"] >= k:
                break
            k -= r["count"]
        else:
            return -math.inf
        part = part.filter(cell == r["cell"])
        if r["count"] <= FEW:
            return sorted((x[0] for x in part.select(column).collect()), reverse=True)[k - 1]


def select_good(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that the resampling keeps, with ``log_weight`` added.

    Texts without words are never kept. Rows that tie with the last one kept are kept too, and so are exact
    repeats of a kept row. Without a good label nothing can be judged, and every row with words is kept.
    """
    good = F.broadcast(good_documents(labels))
    marked = docs.select(F.col(key).alias("label_id"), F.col(text).alias("text")).join(good, "label_id", "left")
    log_ratio = fit_log_ratio(marked, "text", F.col("fitted"))
    path = run_dir(docs.sparkSession, "resampling_weights")
    with_log_weight(marked, log_ratio).select("fitted", "log_weight", (F.col("log_weight") + gumbel_noise("label_id", "text")).alias("drawn")).write.parquet(path)
    weights = docs.sparkSession.read.parquet(path)
    least = weights.filter("not fitted").agg(F.percentile_approx("log_weight", GOOD_LOST, 100_000)).first()[0]
    k = weights.filter(F.col("log_weight") >= (-math.inf if least is None else least)).filter(F.col("log_weight") > -math.inf).count()
    cut = kth_largest(weights, "drawn", k)
    drawn = F.col("log_weight") + gumbel_noise(key, text)
    return with_log_weight(docs, log_ratio).filter((drawn >= cut) & (F.col("log_weight") > -math.inf))


def run_quality_sample(spark: SparkSession, root: str) -> DataFrame:
    """The documents that the importance resampling keeps, with their weights."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return select_good(docs, spark.read.parquet(f"{root}/labels.parquet")).select("doc_id", "log_weight")
