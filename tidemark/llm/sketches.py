"""Bottom-k fingerprints of documents.

A fingerprint is the k smallest hashes of a text's distinct five-word shingles. Fingerprints of parts merge
into that of the whole, and two of them estimate resemblance, containment and the number of distinct
shingles without the texts. Everything is a built-in expression.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.shingles import let, run_hashes

SKETCH_SIZE = 128
HASH_BITS = 40
ROWS_PER_RANGE = 4_000
MOST_RANGES = 10_000  # with more rows than these ranges hold, ranges get longer


def text_sketch(text: Column, k: int = SKETCH_SIZE) -> Column:
    """The text's sketch: ascending hashes. A text under five words has one shingle, one without words none."""
    words = F.array_remove(F.split(F.lower(text), r"[ \t\n\x0B\f\r]+"), "")
    short = F.transform(run_hashes(words, 5, whole_if_short=True), lambda h: F.shiftrightunsigned(h, 64 - HASH_BITS))
    return F.slice(F.sort_array(F.array_distinct(short)), 1, k)


def merged(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """The sketch of two parts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated Jaccard likeness of the shingle sets, 0 to 1; 1 for two empty sketches."""
    return let(merged(a, b, k), lambda both: F.when(F.size(both) == 0, 1.0).otherwise(
        F.size(F.array_intersect(F.array_intersect(a, b), both)) / F.size(both)))


def distinct_shingles(sketch: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact below k."""
    return F.when(F.size(sketch) < k, F.size(sketch).cast("double")).otherwise((k - 1) * float(1 << HASH_BITS) / F.element_at(sketch, -1))


def containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of a's shingles that b has too; 1 for an empty a."""
    shared = resemblance(a, b, k) * distinct_shingles(merged(a, b, k), k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, k)))


def fingerprint(sketch: Column) -> Column:
    """The sketch as text, ten hexadecimal digits per hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.lower(F.hex(h)), HASH_BITS // 4, "0")), "")


def in_ranges(docs: DataFrame, place: Column, rows_per_range: int) -> DataFrame:
    """``docs`` with ``place`` and its ``range``: ranges follow the order of places and hold about equally many rows.

    They are cut at quantiles, so gaps between the places don't matter.
    """
    placed = docs.withColumn("place", place)
    ranges = min(placed.count() // rows_per_range + 1, MOST_RANGES)
    cuts = placed.approxQuantile("place", [i / ranges for i in range(1, ranges)], 0.2 / ranges) if ranges > 1 else []
    splits = sorted({float("-inf"), 0.0, *cuts, float("inf")})
    return Bucketizer(splits=splits, inputCol="place", outputCol="range").transform(placed)


def with_next(docs: DataFrame, key: str, text: str, rows_per_range: int = ROWS_PER_RANGE) -> tuple[DataFrame, Window]:
    """``docs`` with ``next_text`` in ascending ``key`` order (the first row's after the last) and the window used.

    Rows are split by ranges of ids. The first row of each range also goes to the range before it, as its end;
    those rows have ``guest`` set. The table of first ids has a row per range. NULL ids count as the lowest, and
    rows of one id follow each other by text.
    """
    place = F.coalesce(F.col("key").cast("long"), F.lit(-(1 << 62)))
    ranged = in_ranges(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), place, rows_per_range)
    rows = ranged.select("key", "place", "range", F.coalesce("text", F.lit("")).alias("text"))
    firsts = rows.groupBy("range").agg(F.min("place").alias("place"))
    ranges, every = Window.orderBy("range"), Window.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    guests = firsts.select("place", F.coalesce(F.lag("range").over(ranges), F.last("range").over(every)).alias("into"), F.lag("range").over(ranges).isNull().alias("wraps"))
    own = F.struct(F.col("range").alias("range"), F.lit(0).alias("guest"))
    extra = F.struct(F.col("into").alias("range"), F.when(F.col("wraps"), 2).otherwise(1).alias("guest"))
    spots = F.when(F.col("into").isNull(), F.array(own)).otherwise(F.array(own, extra))
    placed = rows.join(F.broadcast(guests), "place", "left").select("key", "place", "text", F.inline(spots))
    window = Window.partitionBy("range").orderBy("guest", "place", "text")
    return placed.withColumn("next_text", F.lead("text").over(window)), window


def compare_edits(docs: DataFrame, key: str = "doc_id", text: str = "text", rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Fingerprints of each text and of an edited copy, whose last quarter comes from the next text's beginning.

    NULL texts count as empty. Every row is returned, also those with a repeated or NULL id.
    """
    rows, window = with_next(docs, key, text, rows_per_range)
    quarter = F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.expr("substring(text, 1, length(text) - int(floor(length(text) / 4)))"), F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), quarter))
    sketched = rows.withColumn("sketch", text_sketch(F.col("text"))).withColumn("next_sketch", F.lead("sketch").over(window)).filter("guest = 0")
    edits = sketched.withColumn("edited", edited).withColumn("edited_sketch", text_sketch(F.col("edited")))
    return edits.select(F.col("key").alias(key), F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                        fingerprint(F.col("sketch")).alias("fingerprint"), fingerprint(F.col("edited_sketch")).alias("edited_fingerprint"),
                        resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"), resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"))


def run_document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited copy and with the next document."""
    return compare_edits(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
