"""Exact set-similarity join on word shingles, aware of set sizes.

Documents with equal sets count once. Small sets list every subset that is left when as many shingles are
taken away as the threshold lets two linked sets differ by: two sets link exactly if they share a large
enough subset, so no comparison follows. For large sets that would be too many; each is cut into regions by
its shingles' hashes, more regions than linked sets have differing shingles, so that linked sets have whole regions
in common. A set is put on the lists of its rarest regions, one more than may differ, and so meets each linked set
on some list. Other texts share a shingle now and then, but seldom a region. For low thresholds regions would hold
too few shingles; there the lists are those of a set's rarest shingles. Sets on a list are candidates and
compared in full. The boundary is the size from which subsets cost more than lists. A region is as rare as its
rarest shingle; shingles are counted over all documents in a table of fixed size.

Members of a list are first compared with one of them only. What that links is one component, and only
documents of different components are then compared with each other, so large groups of near copies cost
about as much as they have members.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.words import mixed, shingle_hashes, word_hashes
from tidemark.llm.workers import prepare_workers
from tidemark.operators.graph import connected_components
from tidemark.session import run_dir, working_tables

SHINGLE_WORDS = 3
PERCENT = 90
LIST_COST = 8  # of a list entry and the comparison it may cause, in subsets
COUNT_BITS = 20  # shingles are counted by so many bits of their hash
COUNT_BLOCKS = 64
LIST_BITS = 40  # of a list's number; sets that meet by chance are told apart when they are compared
REGION_PERCENT = 90  # from here on regions hold enough shingles to be rarer than single ones
BROADCAST_ROWS = 1_000_000

SETS = "doc_id long, n int, set_key string, parity array<long>, lists array<long>, subsets array<long>, subset_sizes array<int>"


def most_apart(sizes: int, percent: int) -> int:
    """How many shingles may be in only one of two linked sets, if their sizes add up to ``sizes``."""
    return sizes * (100 - percent) // (100 + percent)


def lists_of(size: int, percent: int) -> int:
    """One more than the shingles that a set of ``size`` may lack of those of a linked set."""
    return size - (size * percent + 99) // 100 + 1


def subsets_of(size: int, percent: int) -> int:
    """Number of subsets that a set of ``size`` would list."""
    return sum(comb(size, d) for d in range(size * (100 - percent) // 100 + 1))


@lru_cache(maxsize=8)
def list_boundary(percent: int) -> int:
    """The first size for which lists cost less than subsets."""
    return next(s for s in range(1, 10_000) if subsets_of(s, percent) > LIST_COST * (most_apart(2 * s, percent) + 1))


def count_slots(shingles: np.ndarray) -> np.ndarray:
    return (mixed(shingles) >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def count_shingles(docs: DataFrame, words: int) -> np.ndarray:
    """How many documents have each slot's shingles, over all ``docs``; a table of fixed size, however many they are."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in batches:
            if len(batch):
                total += np.bincount(np.concatenate([count_slots(shingle_set(t, words)) for t in batch["text"]]), minlength=len(total))
        yield pd.DataFrame({"block": range(COUNT_BLOCKS), "counts": [zlib.compress(c.tobytes(), 1) for c in np.split(total, COUNT_BLOCKS)]})

    def add(key: tuple, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum(np.frombuffer(zlib.decompress(c), np.int64) for batch in batches for c in batch["counts"])
        yield pd.DataFrame({"block": [key[0]], "counts": [total.tobytes()]})

    schema = "block int, counts binary"
    blocks = docs.select("text").mapInPandas(count, schema).groupBy("block").applyInPandas(add, schema).collect()
    return np.frombuffer(b"".join(r["counts"] for r in sorted(blocks, key=lambda r: r["block"])) or bytes(8 << COUNT_BITS), np.int64)


def region_lists(shingles: np.ndarray, counts: np.ndarray, percent: int) -> list[int]:
    """The lists on which a set that can link with a large one meets all sets it links with.

    The larger of two linked sets decides into how many regions both are cut: as many for all sizes from one
    doubling of the boundary to the next. Sets that can link with larger ones beyond the next are cut for these too.
    """
    size, low, keys = len(shingles), list_boundary(percent), []
    largest, spread, rarity = size * 100 // percent, mixed(shingles), counts[count_slots(shingles)]
    while low <= largest:
        high = 2 * low - 1
        if size <= high:
            regions = (most_apart(2 * high, percent) + 1) * 5 // 4 + 1
            place = (shingles >> np.uint64(32)) * np.uint64(regions) >> np.uint64(32)  # ascends with the shingles
            starts = np.flatnonzero(np.diff(place, prepend=np.uint64(regions)))
            filled = place[starts]
            empty = np.setdiff1d(np.arange(regions, dtype=np.uint64), filled)
            content = np.concatenate([np.add.reduceat(spread, starts), np.zeros(len(empty), np.uint64)])
            rare = np.concatenate([np.minimum.reduceat(rarity, starts), np.full(len(empty), np.iinfo(np.int64).max)])
            lists = mixed(content + mixed(np.concatenate([filled, empty]) + np.uint64(regions << 32))) >> np.uint64(64 - LIST_BITS)
            keys.append(lists[np.lexsort((lists, rare))[:most_apart(size + min(high, largest), percent) + 1]])
        low = high + 1
    return np.concatenate(keys).view(np.int64).tolist() if keys else []


def rarest(shingles: np.ndarray, counts: np.ndarray, percent: int) -> list[int]:
    """The shingles under which a set that can link with a large one is listed, in one order for all sets."""
    if len(shingles) * 100 < list_boundary(percent) * percent:
        return []
    order = np.lexsort((shingles, counts[count_slots(shingles)]))
    return shingles[order[:lists_of(len(shingles), percent)]].view(np.int64).tolist()


def parity_sketch(shingles: np.ndarray) -> list[int]:
    """For each of at least as many slots as the set has shingles, whether an odd number fall there."""
    slots = 1 << max(8, (len(shingles) - 1).bit_length())
    odd = np.bincount((mixed(shingles) & np.uint64(slots - 1)).astype(np.int64), minlength=slots).astype(np.uint8) & 1
    return np.packbits(odd).view(np.int64).tolist()


def subset_keys(shingles: np.ndarray, percent: int) -> tuple[list[int], list[int]]:
    """Hashes and sizes of the subsets of a small set."""
    spread = mixed(shingles)
    total, keys, sizes = spread.sum(dtype=np.uint64), [], []
    for gone in range(len(shingles) * (100 - percent) // 100 + 1):
        taken = np.array([spread[list(c)].sum(dtype=np.uint64) for c in combinations(range(len(shingles)), gone)], np.uint64)
        keys.append(mixed(total - taken + np.uint64(len(shingles) - gone)))
        sizes += [len(shingles) - gone] * len(taken)
    return np.concatenate(keys).view(np.int64).tolist(), sizes


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Ascending hashes of the text's distinct shingles."""
    return np.unique(shingle_hashes(word_hashes(text), words))


def describe_sets(docs: DataFrame, percent: int, words: int) -> DataFrame:
    """Size, identity, list keys and a parity sketch of each document's shingle set."""
    boundary, counts = list_boundary(percent), docs.sparkSession.sparkContext.broadcast(count_shingles(docs, words))

    keys = region_lists if percent >= REGION_PERCENT else rarest

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                s = shingle_set(text, words)
                subsets = subset_keys(s, percent) if 0 < len(s) < boundary else ([], [])
                rows.append((doc, len(s), xxhash.xxh3_128_hexdigest(s.tobytes()), parity_sketch(s), keys(s, counts.value, percent), *subsets))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "set_key", "parity", "lists", "subsets", "subset_sizes"])

    return docs.mapInPandas(describe, SETS)


def small(table: DataFrame) -> DataFrame:
    """A stored table, marked for broadcast only if its counted rows are few."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def similar_pairs(pairs: DataFrame, docs: DataFrame, percent: int, words: int, path: str) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose full shingle sets reach the threshold. Only sets of documents in pairs are built."""
    spark = pairs.sparkSession
    pairs.distinct().write.parquet(f"{path}/pairs")
    pairs = spark.read.parquet(f"{path}/pairs")
    pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct().write.parquet(f"{path}/ids")

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "shingles": [shingle_set(t, words).tobytes() for t in batch["text"]]})

    docs.join(small(spark.read.parquet(f"{path}/ids")), "doc_id").mapInPandas(build, "doc_id long, shingles binary").write.parquet(f"{path}/sets")
    sets = spark.read.parquet(f"{path}/sets")

    @F.pandas_udf("boolean")
    def links(a: pd.Series, b: pd.Series) -> pd.Series:
        def link(x: bytes, y: bytes) -> bool:
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            shared = len(x) + len(y) - len(np.union1d(x, y))
            return 100 * shared >= percent * (len(x) + len(y) - shared)

        return pd.Series([link(x, y) for x, y in zip(a, b)], dtype=bool)

    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"set_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").filter(links("set_a", "set_b")).select("a", "b")


def may_link(a: str, b: str, percent: int) -> Column:
    """A test that no linked pair fails: sizes, and parities, of which a differing shingle turns one at most."""
    def halved(sketch: Column, other: Column) -> Column:
        """The sketch for half as many slots, if the other set's has no more; linked sets differ by one doubling at most."""
        half = (F.size(sketch) / 2).cast("int")
        folded = F.zip_with(F.slice(sketch, F.lit(1), half), F.slice(sketch, half + 1, half), lambda x, y: x.bitwiseXOR(y))
        return F.when(F.size(sketch) > F.size(other), folded).otherwise(sketch)

    x, y = F.col(f"{a}.parity"), F.col(f"{b}.parity")
    flipped = F.aggregate(F.zip_with(halved(x, y), halved(y, x), lambda p, q: F.bit_count(p.bitwiseXOR(q))), F.lit(0), lambda total, n: total + n)
    sizes = F.col(f"{a}.n") + F.col(f"{b}.n")
    near = 100 * F.least(f"{a}.n", f"{b}.n") >= percent * F.greatest(f"{a}.n", f"{b}.n")
    return F.when(near, flipped * (100 + percent) <= sizes * (100 - percent)).otherwise(False)


def may_meet_first(a: str, b: str, percent: int) -> Column:
    """Whether a shingle can be the rarest one that two linked sets share: both must have enough left from there on."""
    return (100 + percent) * F.least(f"{a}.rest", f"{b}.rest") >= percent * (F.col(f"{a}.n") + F.col(f"{b}.n"))


def join_similar(docs: DataFrame, percent: int = PERCENT, words: int = SHINGLE_WORDS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (smallest id reachable by links) for each row of ``docs``.

    Two documents link if their sets share ``percent`` per cent of their union. A document without words has
    0 shingles and is its own component. Rows without an id get a NULL component and link nothing; rows that
    share an id share links.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    result = run_dir(spark, "similar_documents")
    with working_tables(spark):
        _grouped(docs, percent, words, key, text, run_dir(spark, "jaccard_join")).write.parquet(result)
    return spark.read.parquet(result)


def _grouped(docs: DataFrame, percent: int, words: int, key: str, text: str, path: str) -> DataFrame:
    spark = docs.sparkSession
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    described = rows.filter("doc_id is not null")
    describe_sets(described, percent, words).write.parquet(f"{path}/described")
    every = spark.read.parquet(f"{path}/described")
    firsts = every.filter("n > 0").groupBy("set_key").agg(F.min("doc_id").alias("first"))
    every.select("doc_id", "n", "set_key").join(firsts, "set_key", "left").select("doc_id", "n", F.coalesce("first", "doc_id").alias("first")).write.parquet(f"{path}/members")
    members = spark.read.parquet(f"{path}/members")
    members.filter("first = doc_id and n > 0").select("doc_id").distinct().write.parquet(f"{path}/firsts")
    unique = every.join(small(spark.read.parquet(f"{path}/firsts")), "doc_id")

    # Small sets: of all that share a subset, each that links with another also links with the smallest.
    subsets = unique.filter("size(subsets) > 0").select("doc_id", "n", F.explode(F.arrays_zip("subsets", "subset_sizes")).alias("s")).select("doc_id", "n", "s.*")
    least = subsets.groupBy("subsets", "subset_sizes").agg(F.min(F.struct("n", "doc_id")).alias("least"), F.count("*").alias("many")).filter("many > 1")
    subsets.join(least, ["subsets", "subset_sizes"]).filter(
        (F.col("doc_id") != F.col("least.doc_id")) & (100 * F.col("subset_sizes") >= percent * (F.col("n") + F.col("least.n") - F.col("subset_sizes")))
    ).select(F.col("doc_id").alias("a"), F.col("least.doc_id").alias("b")).write.parquet(f"{path}/small_links")

    # Large sets: lists with at least two members, and the one that the others are compared with first.
    # Dealt by list once, for both finding the shared ones and joining them. Regions have no order, so nothing is left after them.
    regions = percent >= REGION_PERCENT
    entries = unique.select("doc_id", "n", F.posexplode("lists").alias("rest", "part")).select("doc_id", "part", (F.col("n") - F.col("rest")).alias("rest"))
    entries = (entries.drop("rest") if regions else entries).repartition("part")
    shared = entries.groupBy("part").agg(F.min("doc_id").alias("head"), F.max("doc_id").alias("last")).filter("head < last")
    entries.join(shared.drop("last"), "part").write.parquet(f"{path}/lists")
    lists = spark.read.parquet(f"{path}/lists")
    listed = lists.select("doc_id").distinct()
    unique.select("doc_id", "n", "parity").join(listed, "doc_id").write.parquet(f"{path}/listed")
    listed = spark.read.parquet(f"{path}/listed")
    pairs = lists.filter("doc_id != head").select(F.greatest("doc_id", "head").alias("a"), F.least("doc_id", "head").alias("b")).distinct()
    left, right = listed.withColumnRenamed("doc_id", "a").alias("l"), listed.withColumnRenamed("doc_id", "b").alias("r")
    possible = pairs.join(left, "a").join(right, "b").filter(may_link("l", "r", percent)).select("a", "b")
    similar_pairs(possible, rows, percent, words, f"{path}/first").write.parquet(f"{path}/first_links")

    # What is still apart within a list is compared in full; one of the two is always outside the head's component.
    links = spark.read.parquet(f"{path}/small_links").unionByName(spark.read.parquet(f"{path}/first_links"))
    parts = connected_components(links)
    # Stored first: a join of stored tables can be split where one head has very many members.
    members_of_lists = listed.select("doc_id").distinct() if regions else listed
    members_of_lists.join(parts.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id")).write.parquet(f"{path}/components")
    placed = spark.read.parquet(f"{path}/components")
    heads = placed.join(lists.select(F.col("head").alias("doc_id")).distinct(), "doc_id", "left_semi").select(F.col("doc_id").alias("head"), F.col("component").alias("head_component"))
    heads.write.parquet(f"{path}/heads")
    lists.join(placed, "doc_id").join(small(spark.read.parquet(f"{path}/heads")), "head").write.parquet(f"{path}/placed")
    placed = spark.read.parquet(f"{path}/placed")
    mixed_lists = placed.filter("component != head_component").select("part").distinct()
    inside = placed.join(mixed_lists, "part").filter("doc_id != head")
    if regions:  # near copies share most regions, so sketches are only joined where lists hold several components
        inside.join(listed, "doc_id").write.parquet(f"{path}/mixed")
        inside = placed = spark.read.parquet(f"{path}/mixed")
    outside, inside = placed.filter("component != head_component").alias("l"), inside.alias("r")
    meet = F.lit(True) if regions else may_meet_first("l", "r", percent)
    apart = outside.join(inside, (F.col("l.part") == F.col("r.part")) & (F.col("l.component") != F.col("r.component")) & meet & may_link("l", "r", percent))
    rest = apart.select(F.greatest("l.doc_id", "r.doc_id").alias("a"), F.least("l.doc_id", "r.doc_id").alias("b"))
    similar_pairs(rest, rows, percent, words, f"{path}/second").write.parquet(f"{path}/second_links")

    final = connected_components(links.unionByName(spark.read.parquet(f"{path}/second_links")))
    named = members.join(final.withColumnRenamed("id", "first"), "first", "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component", "first").alias("component_id"))
    unnamed = rows.filter("doc_id is null").select("doc_id", F.lit(None).cast("long").alias("n_shingles"), F.lit(None).cast("long").alias("component_id"))
    return named.unionByName(unnamed)


def keep_one(docs: DataFrame, percent: int, words: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of linked documents: that with the smallest id.

    Of rows that share an id one stays. Rows without an id can't be told apart and all stay.
    """
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "near_duplicates")
    with working_tables(spark):
        groups = join_similar(docs, percent, words, key, text).filter("doc_id is not null")
        groups.groupBy("doc_id").agg(F.min("component_id").alias("first"), F.count("*").alias("many")).filter("doc_id != first or many > 1").write.parquet(path)
    marked = small(spark.read.parquet(path))
    rows = docs.select(F.col(key).cast("long").alias("id"), F.struct(*docs.columns).alias("row"))
    joined = rows.join(marked, F.col("id") == F.col("doc_id"), "left")
    repeated = joined.filter("doc_id = first").dropDuplicates(["doc_id"])
    return joined.filter("doc_id is null").unionByName(repeated).select("row.*")


def run_similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents grouped by links of 90 per cent shared three-word shingles."""
    return join_similar(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
