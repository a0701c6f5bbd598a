"""Finds benchmark items in documents, also when their numbers, names and units were exchanged.

Texts become templates in which numbers, names and units are typed placeholders. Windows of eight template
words are matched by hash, with words that begin a sentence taken both as plain words and as names. Where enough windows of an item line up in a document, either enough of them are
the same word for word, or their names must correspond one to one; otherwise the document only has the same
kind of sentence. Numbers and units may coincide or differ freely, as small ones often do. Text outside the
matching windows has no say.
Everything is a built-in expression.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.shingles import joined, let, run_hashes
from tidemark.session import run_dir, working_tables

WINDOW = 8
LEAST_WINDOWS = 6
BROADCAST_ROWS = 1_000_000
LEAST_WORDS = 2  # one-word items, such as short answers, are no sign of a leak
COMMON = 1_000  # nor is an item with one window or none that more than one document in so many contains

# FIRST marks a capitalised word that begins a sentence, and so may be a name.
NAME, NUMBER, UNIT, FIRST = "\x01", "\x02", "\x03", "\x04"
# Units of measure and currency signs that follow or precede a number.
UNITS = "kg|g|mg|km|m|cm|mm|mi|miles?|ft|feet|inch(?:es)?|lbs?|l|ml|litres?|liters?|hours?|h|minutes?|min|seconds?|s|days?|weeks?|years?|dollars?|euros?|cents?|percent|%|°c|°f|\\$|€|£"


def template_words(text: Column, values: bool = False) -> Column:
    """The text's template as an array of words; with ``values``, each placeholder is followed by its value.

    A capitalised word counts as a name unless it begins a sentence; then it stays a word, marked with ``FIRST``.
    """
    value = "$1" if values else ""
    begun = F.regexp_replace(text, r"(\p{Lu}(?<![\p{L}\p{N}°].)(?<![\p{L}\p{N},;:] .))", f"{FIRST}$1")
    named = F.lower(F.regexp_replace(begun, r"(\p{Lu}(?<=[\p{Ll}\p{N},;:] .)\p{L}*)", f" {NAME}{value} "))
    plain = F.regexp_replace(named, r"(\p{N})[.,](?=\p{N})", "$1") if values else named
    numbered = F.regexp_replace(plain, r"(\p{N}+(?:[.,]\p{N}+)*)", f" {NUMBER}{value} ")
    measured = F.regexp_replace(numbered, rf"{NUMBER}(\p{{N}}*) +({UNITS})(?!\p{{L}})", f"{NUMBER}$1 {UNIT}{'$2' if values else ''} ")
    return F.array_remove(F.split(measured, rf"[^\p{{L}}\p{{N}}%°$€£{NAME}{NUMBER}{UNIT}{FIRST}]+"), "")


def text_windows(text: Column) -> Column:
    """``struct<count, hashes>``: a hash for each run of eight template words, none for a shorter text.

    There are ``count`` runs, and each has two hashes: first all runs with sentence-initial words as they are,
    then all runs with these words as names.
    """
    begins = lambda w: F.startswith(w, F.lit(FIRST))
    plain = lambda words: F.transform(words, lambda w: F.when(begins(w), F.substring(w, 2, 1 << 30)).otherwise(w))
    as_names = lambda words: F.transform(words, lambda w: F.when(begins(w), NAME).otherwise(w))
    runs = lambda words: run_hashes(words, WINDOW, whole_if_short=False)
    return let(template_words(text), lambda words: F.struct(
        F.greatest(F.size(words) - (WINDOW - 1), F.lit(0)).alias("count"), F.concat(runs(plain(words)), runs(as_names(words))).alias("hashes")))


def placed_windows(table: DataFrame, key: str, place: str) -> DataFrame:
    """``key``, ``place``, ``as_name`` and ``hash``: a row for each hash of the windows of ``text``."""
    spread = table.select(key, text_windows(F.col("text")).alias("w")).select(key, F.col("w.count").alias("n"), F.posexplode("w.hashes").alias("at", "hash"))
    return spread.select(key, (F.col("at") % F.col("n")).cast("int").alias(place), (F.col("at") >= F.col("n")).alias("as_name"), "hash")


def small(table: DataFrame) -> DataFrame:
    """A stored table, marked for broadcast only if its counted rows are few."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def find_leaks(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """``doc_id``, ``item_id``, ``windows`` and ``verbatim``: one row per document and benchmark item found in it.

    An item counts as found when six of its windows (all, if it has fewer) line up, which is a passage of
    thirteen words; ``verbatim`` tells whether so many are the same word for word.

    Items under eight words count as found where a document has them whole and unchanged, and as one window.
    Items without a letter or digit are not searched. NULL texts and documents without an id are never reported.
    Rows that share an id are reported once; so are items without one, with a NULL ``item_id``.
    """
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "decontamination")
    items.select(F.monotonically_increasing_id().alias("item_no"), F.col(item).alias("item_id"), F.col(item_text).alias("text")).filter("text is not null").write.parquet(f"{path}/items")
    numbered = spark.read.parquet(f"{path}/items")
    placed_windows(numbered, "item_no", "item_place").groupBy("item_no", "item_place", "hash").agg(F.min("as_name").alias("item_as_name")).write.parquet(f"{path}/windows")
    windows = spark.read.parquet(f"{path}/windows")
    needed = windows.groupBy("item_no").agg(F.least(F.countDistinct("item_place"), F.lit(LEAST_WINDOWS)).alias("needed"))

    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text")).filter("doc_id is not null and text is not null")
    found = placed_windows(rows, "doc_id", "place").join(small(windows), "hash")
    plain = F.when(~F.col("as_name") & ~F.col("item_as_name"), F.col("item_place"))
    aligned = (found.groupBy("doc_id", "item_no", (F.col("place") - F.col("item_place")).alias("shift"))
               .agg(F.collect_set("item_place").alias("places"), F.collect_set(plain).alias("plain_places"))
               .join(needed, "item_no").filter(F.size("places") >= F.col("needed")))
    aligned.write.parquet(f"{path}/aligned")

    hits = spark.read.parquet(f"{path}/aligned")
    both = (rows.join(small(hits), "doc_id").withColumn("words", template_words(F.col("text"), values=True)).drop("text")
            .join(numbered.select("item_no", "item_id", template_words(F.col("text"), values=True).alias("item_words")), "item_no"))
    same_names = one_to_one(name_pairs("places", [NAME, FIRST])) | ((F.size("plain_places") >= F.col("needed")) & one_to_one(name_pairs("plain_places", [NAME])))
    judged = both.select("doc_id", "item_id", F.size("places").alias("windows"), (literal_windows() >= F.col("needed")).alias("verbatim"), same_names.alias("same_names"))
    found = judged.filter("verbatim or same_names").drop("same_names").unionByName(find_short(rows, numbered, path))
    return found.groupBy("doc_id", "item_id").agg(F.max("windows").cast("long").alias("windows"), F.max("verbatim").alias("verbatim"))


def short_runs(words: Column, sizes: Sequence[int]) -> Column:
    """A hash for each run of words, for every one of the ascending ``sizes`` (1 to 7)."""
    def runs(one: Column, two: Column, four: Column) -> Column:
        of = {1: one, 2: two, 3: joined(two, two, 1), 4: four} | {n: joined(four, four, n - 4) for n in (5, 6, 7)}
        return F.concat(*[F.slice(of[n], F.lit(1), F.greatest(F.size(one) - (n - 1), F.lit(0))) for n in sizes])

    return let(F.transform(words, lambda w: F.xxhash64(w)), lambda one: let(joined(one, one, 1), lambda two: let(joined(two, two, 2), lambda four: runs(one, two, four))))


def find_short(rows: DataFrame, numbered: DataFrame, path: str) -> DataFrame:
    """``doc_id``, ``item_id``, ``windows`` and ``verbatim`` for items under eight words, which must occur as they are.

    Case, white space and punctuation around the item do not matter. Documents are only read if there are such items.
    """
    words = lambda text: F.array_remove(F.split(F.lower(text), r"(?:[^\p{L}\p{N}.,]|[.,](?!\p{N})|(?<!\p{N})[.,])+"), "")
    plain = lambda text: F.lower(F.regexp_replace(text, r"\s+", " "))
    brief = numbered.filter(F.size(template_words(F.col("text"))) < WINDOW).withColumn("words", words(F.col("text"))).filter(F.size("words") > 0)
    brief.select("item_no", "item_id", F.size("words").alias("size"), F.element_at(short_runs(F.col("words"), range(1, WINDOW)), -1).alias("hash"),
                 plain(F.regexp_replace("text", r"^[\p{P}\s]+|[\p{P}\s]+$", "")).alias("item")).write.parquet(f"{path}/short_items")
    short = rows.sparkSession.read.parquet(f"{path}/short_items")
    sizes = sorted(r["size"] for r in short.select("size").distinct().collect())
    if not sizes:
        return short.select(F.lit(None).cast(rows.schema["doc_id"].dataType).alias("doc_id"), "item_id", F.lit(1).alias("windows"), F.lit(True).alias("verbatim"))
    runs = rows.select("doc_id", F.explode(F.array_distinct(short_runs(words(F.col("text")), sizes))).alias("hash"))
    runs.join(small(short.select("item_no", "hash")), "hash").select("doc_id", "item_no").distinct().write.parquet(f"{path}/short_hits")
    hits = rows.sparkSession.read.parquet(f"{path}/short_hits")
    both = rows.withColumn("text", plain(F.col("text"))).join(small(hits), "doc_id").join(short, "item_no").filter(F.contains("text", "item"))
    return both.select("doc_id", "item_id", F.lit(1).alias("windows"), F.lit(True).alias("verbatim"))


def literal_windows() -> Column:
    """How many of the matching windows (``places``) have the same values in item and document."""
    window = lambda words, start: F.transform(F.slice(words, start + 1, WINDOW), lambda w: F.translate(w, NAME + FIRST, ""))
    return F.size(F.filter("places", lambda p: window("item_words", p) == window("words", p + F.col("shift"))))


def name_pairs(places: str, marks: list[str]) -> Column:
    """Distinct pairs of an item's name and the document's, at the places that matching windows cover.

    A name is a word that begins with one of ``marks`` in both.
    """
    covered = F.array_distinct(F.flatten(F.transform(places, lambda p: F.sequence(p, p + (WINDOW - 1)))))
    pairs = F.transform(covered, lambda i: F.struct(F.get("item_words", i).alias("theirs"), F.get("words", i + F.col("shift")).alias("ours")))
    marked = lambda w: F.substring(w, 1, 1).isin(marks)
    named = F.filter(pairs, lambda p: marked(p["theirs"]) & marked(p["ours"]))
    return F.array_distinct(F.transform(named, lambda p: F.struct(F.substring(p["theirs"], 2, 1 << 30).alias("theirs"), F.substring(p["ours"], 2, 1 << 30).alias("ours"))))


def one_to_one(pairs: Column) -> Column:
    """Whether no name stands for two others, in either direction."""
    return (F.size(F.array_distinct(pairs["theirs"])) == F.size(pairs)) & (F.size(F.array_distinct(pairs["ours"])) == F.size(pairs))


def drop_leaks(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` in which no benchmark item was found; rows without an id stay.

    Items of fewer than ``LEAST_WORDS`` words don't count, nor do items of up to eight words that more than ten
    documents and more than one in ``COMMON`` contain: these are ordinary phrases.
    """
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "leaking_documents")
    long_enough = items.filter(F.size(F.filter(F.split("text", r"\s+"), lambda w: w.rlike(r"[\p{L}\p{N}]"))) >= LEAST_WORDS)
    with working_tables(spark):
        find_leaks(docs, long_enough, key, text).write.parquet(f"{path}/found")
    found = spark.read.parquet(f"{path}/found")
    phrases = found.filter("windows = 1").groupBy("item_id").agg(F.count("*").alias("many")).filter(F.col("many") > max(10, docs.count() // COMMON))
    leaks = found.join(phrases, found["item_id"].eqNullSafe(phrases["item_id"]) & (found["windows"] == 1), "left_anti")
    leaks.select("doc_id").distinct().write.parquet(f"{path}/leaking")
    rows = docs.select(F.col(key).alias("id"), F.struct(*docs.columns).alias("row"))
    return rows.join(small(spark.read.parquet(f"{path}/leaking")), F.col("id") == F.col("doc_id"), "left_anti").select("row.*")


def run_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """The documents that contain benchmark items, with the items."""
    return find_leaks(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"), spark.read.parquet(f"{root}/benchmark.parquet"))
