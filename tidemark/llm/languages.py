"""Language identification of whole, possibly multilingual texts.

Each language is a generative model of hashed letter n-grams. A text's language proportions are estimated
by expectation maximisation over its pieces, for the best one, two, ... languages, and the set with the
highest likelihood less a penalty per language is kept. The text's language is the largest of that set.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.workers import prepare_workers

NGRAM_BYTES = 4
BUCKETS = 1 << 16
SMOOTHING = 0.5
PIECE_BYTES = 64
ROUNDS = 12
UNDETERMINED = "und"
HELD_OUT_FOLD, FOLDS = 0, 5
LEAST_FIT = 0.3  # texts in a learned language have 0.37 or more, those in others 0.26 or less


def ngram_buckets(text: str) -> np.ndarray:
    """The bucket of the ``NGRAM_BYTES`` UTF-8 bytes that start at each byte of the lower-cased text."""
    raw = np.frombuffer(b" " + text.lower().encode("utf-8", "replace") + b"   ", np.uint8).astype(np.uint32)
    code = raw[:-3] | raw[1:-2] << 8 | raw[2:-1] << 16 | raw[3:] << 24
    return (code * np.uint32(2654435769)) >> np.uint32(16)


def language_counts(labelled: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """``lang``, ``bucket`` and ``n``: n-gram counts over all rows that have a text and a language.

    Each task adds up its own counts, so the shuffle carries at most languages x buckets rows per task.
    """
    prepare_workers(labelled.sparkSession)

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, value in zip(batch["lang"], batch["text"]):
                totals.setdefault(name, np.zeros(BUCKETS, np.int64))
                totals[name] += np.bincount(ngram_buckets(value), minlength=BUCKETS)
        for name, total in totals.items():
            seen = np.flatnonzero(total)
            yield pd.DataFrame({"lang": name, "bucket": seen, "n": total[seen]})

    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    return rows.mapInPandas(counts, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang") -> tuple[list[str], np.ndarray]:
    """Language names in order and the log-probability of each n-gram bucket (rows) in each language (columns).

    The driver receives the finished model: one number per language and bucket, however large the corpus.
    """
    counts = language_counts(labelled, text, lang).toPandas()
    names = sorted(counts["lang"].unique())
    table = np.full((BUCKETS, len(names)), SMOOTHING)
    table[counts["bucket"].to_numpy(int), np.searchsorted(names, counts["lang"].to_numpy(str)) if names else []] += counts["n"].to_numpy(float)
    return names, np.log(table / table.sum(axis=0)).astype(np.float32)


def _proportions(likelihood: np.ndarray, starts: np.ndarray, sizes: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expectation maximisation for many texts at once: proportions over each text's ``allowed`` languages, log-likelihood."""
    share = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(ROUNDS):
        weighted = likelihood * np.repeat(share, sizes, axis=0)
        total = weighted.sum(axis=1, keepdims=True) + 1e-30
        share = np.add.reduceat(weighted / total, starts, axis=0) / sizes[:, None]
    total = (likelihood * np.repeat(share, sizes, axis=0)).sum(axis=1) + 1e-30
    return share, np.add.reduceat(np.log(total), starts)


def mixtures(texts: list[str], model: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Language proportions (columns) of each non-empty text (rows), and how well its n-grams fit these languages.

    The fit is 1 where they are as likely as those of the learned texts, and 0 where none was ever seen.
    """
    pieces, sizes, lengths = [], [], []
    for text in texts:
        scores = model[ngram_buckets(text)]
        cuts = np.arange(0, len(scores), PIECE_BYTES)
        pieces.append(np.add.reduceat(scores, cuts, axis=0))
        sizes.append(len(cuts))
        lengths.append(len(scores))
    logs, sizes = np.concatenate(pieces).astype(float), np.array(sizes)
    likelihood = np.exp(logs - logs.max(axis=1, keepdims=True))
    starts = np.cumsum(sizes) - sizes
    languages = model.shape[1]
    full, _ = _proportions(likelihood, starts, sizes, np.ones((len(texts), languages)))
    rank = (-full).argsort(axis=1, kind="stable").argsort(axis=1)
    best, best_value = full, np.full(len(texts), -np.inf)
    for size in range(1, languages + 1):
        share, fit = _proportions(likelihood, starts, sizes, (rank < size).astype(float))
        value = fit - (size - 1) * (1 + np.log(sizes)) / 2
        better = value > best_value
        best, best_value = np.where(better[:, None], share, best), np.where(better, value, best_value)
    usual, unseen = (np.exp(model) * model).sum(axis=0), model.min(axis=0)
    top = best.argmax(axis=1)
    fit = np.add.reduceat(logs.max(axis=1), starts) / np.array(lengths)
    return best, (fit - unseen[top]) / np.maximum(usual - unseen, 1e-6)[top]


def identify_languages(docs: DataFrame, names: list[str], model: np.ndarray, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (its share of the text, 0 to 1), ``langs`` (language -> share) and ``fit``.

    ``fit`` is low for a text in a language that was not learned. Columns of these names are replaced.

    A text that is NULL or has no letter, and every text when no language was learned, is ``und`` with score 0.
    """
    prepare_workers(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast((names, model))

    @F.pandas_udf("lang_pred string, score double, langs map<string,double>, fit double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names, model = shared.value
        for values in batches:
            out = [(UNDETERMINED, 0.0, {}, 0.0)] * len(values)
            known = [i for i, v in enumerate(values) if v and names and any(map(str.isalpha, v))]
            for some in np.array_split(known, 1 + len(known) // 500):
                if len(some):
                    for i, share, fit in zip(some, *mixtures([values.iloc[i] for i in some], model)):
                        top = int(share.argmax())
                        out[i] = (names[top], float(share[top]), {names[j]: float(share[j]) for j in np.flatnonzero(share > 0)}, float(fit))
            yield pd.DataFrame(out, columns=["lang_pred", "score", "langs", "fit"])

    kept = [c for c in docs.columns if c not in ("lang_pred", "score", "langs", "fit")]
    return docs.select(*kept, identify(F.col(text)).alias("identified")).select(*kept, "identified.*")


def held_out(key: str = "doc_id"):
    """Whether a row belongs to the fold that is never learned from."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD, F.lit(False))


def keep_identified(docs: DataFrame, least_share: float = 0.5, text: str = "text", lang: str = "lang") -> DataFrame:
    """The rows of ``docs`` of which one learned language makes up at least ``least_share``; columns stay as they are.

    Texts whose n-grams fit no learned language, by ``LEAST_FIT``, are left out.
    """
    names, model = fit_languages(docs, text, lang)
    judged = identify_languages(docs.select(F.struct(*docs.columns).alias("row"), F.col(text).alias("text")), names, model)
    return judged.filter((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= least_share) & (F.col("fit") >= LEAST_FIT)).select("row.*")


def run_document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the four folds of labelled documents that are not held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    names, model = fit_languages(docs.filter(~held_out()))
    return identify_languages(docs.select("doc_id", "text", held_out().alias("held_out")), names, model).select(
        "doc_id", "held_out", "lang_pred", "score")
