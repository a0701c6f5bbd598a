"""Token counts per document by a two-tier lookup on the map side.

Tier one is a compact broadcast table of the corpus's frequent pre-token pieces and their token counts. A
piece that is not in it is looked up in the worker's own bounded cache, which encodes it on a miss. No
pre-token ever crosses the network; the frequent pieces are found with mergeable sketches of fixed size.
"""

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.encoding import text_encoder, tokenizer_path
from tidemark.llm.workers import prepare_workers

FREQUENT_PIECES = 8_192
TRACKED_PIECES = 16_384
CONTEXT_TOKENS = 1_024
# Cuts like BYTE_LEVEL_PIECES. Java's own Unicode white space is many times faster than a class that lists it.
JAVA_PIECES = r"(?U) ?\S+|\s+(?!\S)|\s+"


class PieceLengths(dict):
    """Frequent piece -> token count; other pieces come from the worker cache behind it."""

    def __init__(self, frequent: dict[str, int], encoder):
        super().__init__(frequent)
        self.encoder = encoder

    def __missing__(self, piece: str) -> int:
        return len(self.encoder.cache[piece]) // 4


def frequent_pieces(docs: DataFrame, text: str = "text", size: int = FREQUENT_PIECES) -> list[str]:
    """The corpus's most frequent white-space pieces (approximately), at most ``size`` of them.

    Every task sketches its own pieces; sketches meet in about the square root of their number of
    groups and then in one, so that no task reads more than a few hundred of them.
    """
    tasks = max(1, docs.rdd.getNumPartitions())
    pieces = docs.select((F.spark_partition_id() % math.isqrt(tasks)).alias("grp") if tasks > 3 else F.lit(0).alias("grp"),
                         F.explode(F.regexp_extract_all(F.col(text), F.lit(JAVA_PIECES), F.lit(0))).alias("piece"))
    sketches = pieces.filter("length(piece) <= 40").groupBy("grp").agg(
        F.expr(f"approx_top_k_accumulate(piece, {TRACKED_PIECES})").alias("sketch"))
    top = sketches.groupBy((F.col("grp") >= 0).alias("all")).agg(F.expr(f"approx_top_k_estimate(approx_top_k_combine(sketch, {TRACKED_PIECES}), {size})").alias("top"))
    found = top.first()  # None if there is no piece at all
    return [r["item"] for r in found["top"]] if found else []


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text", out: str = "n_tokens") -> DataFrame:
    """``docs`` with the token count of each whole text in column ``out``.

    NULL and empty texts have 0 tokens. Strings of the tokenizer's special tokens inside a text count as
    the library counts them by default. Every row and column is kept; an existing ``out`` is replaced.
    """
    prepare_workers(docs.sparkSession)
    encoder = text_encoder(tokenizer)
    frequent = {} if encoder.kind != "byte_level" else {p: len(encoder.piece_ids(p)) for p in frequent_pieces(docs, text)}
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    @F.pandas_udf("long")
    def lengths(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        local = text_encoder(tokenizer)
        table = PieceLengths(shared.value, local)

        def length(value: str | None) -> int:
            pieces = local.pieces(value) if value else []
            if pieces is None:
                return len(local.encode(value)) // 4
            return sum(map(table.__getitem__, pieces))

        for values in batches:
            yield values.map(length).astype("int64")

    return docs.withColumn(out, lengths(F.col(text)))


def run_document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    counted = count_tokens(docs, tokenizer_path("byte_bpe_50k.json"))
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
                          (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))
