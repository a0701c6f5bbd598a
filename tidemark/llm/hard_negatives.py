"""Mines hard negatives for contrastive training: rows of another label that score just below an anchor's positives.

Both searches, for positives and for negatives, are threshold joins over inverted indexes, one index per block of
rows. An index lists the rows that have a band of dimensions. A row's leading bands are left out as long as their
norm alone cannot reach the threshold. Anchors stream past each block: partial scores add up from the last band to
the first, and a row is dropped once the norms of what is missing cannot lift it to the threshold. Thresholds are
lowered until every anchor's windows are full, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.workers import prepare_workers
from tidemark.session import run_dir

SCALE = 256
POSITIVES, NEGATIVES = 5, 5
LEAST_PERCENT = 80
ROWS_PER_BLOCK = 20_000
ANCHORS_AT_ONCE = 64
BAND = 8
LEVELS = (0.7, 0.5, 0.35, 0.2, 0.0)  # thresholds as parts of the highest score an anchor could have in a block; the last takes every row

FOUND = "anchor_id long, positive_id long, positive_score long, id long, score long"
POSITIVE = "array<struct<id:long,score:long>>"


def leading_norms(vectors: np.ndarray) -> np.ndarray:
    """Norm of each vector's first 0, 1, 2, ... bands."""
    squares = np.add.reduceat(vectors * vectors, np.arange(0, vectors.shape[1], BAND), axis=1)
    return np.sqrt(np.concatenate([np.zeros((len(vectors), 1)), np.cumsum(squares, axis=1)], axis=1))


class BandIndex:
    """Inverted lists of a block, complete for scores of at least ``least`` times an anchor's norm."""

    def __init__(self, vectors: np.ndarray, norms: np.ndarray, least: float):
        self.vectors, self.norms = vectors, norms
        self.lists = norms[:, 1:].T >= least  # a bitmap of rows for each band

    def search(self, anchors: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The rows that may reach the ``least`` score of some anchor."""
        reach, least = leading_norms(anchors), least * (1 - 1e-9) - 1e-6  # norms are rounded
        rows, found = np.flatnonzero(self.lists[-1]), []
        partial = np.zeros((len(rows), len(anchors)))
        for band in range(len(self.lists) - 1, -1, -1):
            part = slice(band * BAND, (band + 1) * BAND)
            partial += self.vectors[rows, part] @ anchors[:, part].T
            bound = np.multiply.outer(self.norms[rows, band], reach[:, band])
            bound += partial
            possible = (bound >= least).any(axis=1)
            # Rows that no further list holds are done; only the others need their partial scores.
            listed = self.lists[band - 1, rows] if band else np.zeros(len(rows), bool)
            found.append(rows[possible & ~listed])
            rows, partial = rows[possible & listed], partial[possible & listed]
        return np.concatenate(found)


class Block:
    """Rows to search, with one index per level that was needed."""

    def __init__(self, rows: pd.DataFrame):
        self.ids, self.labels = rows["id"].to_numpy(np.int64), rows["label"].to_numpy(np.int64)
        self.vectors = np.stack(rows["vector"]).astype(float)
        self.norms = leading_norms(self.vectors)
        self.longest, self.indexes = self.norms[:, -1].max(), {}

    def search(self, anchors: pd.DataFrame, pick: Callable[..., list[tuple] | None], span: Callable[..., tuple[float, float]]) -> list[tuple]:
        """What ``pick`` finds for each anchor at the first threshold at which it has enough.

        ``span`` gives the lowest score that counts for an anchor, and the highest threshold at which it can have enough.
        """
        found, vectors = [], np.stack(anchors["vector"]).astype(float)
        norms, anchors, waiting = np.sqrt((vectors ** 2).sum(axis=1)), list(anchors.itertuples(index=False)), np.arange(len(anchors))
        lowest, highest = np.array([span(anchor) for anchor in anchors], float).T
        for level in LEVELS:
            # At least half a point, as an anchor without length scores nothing anywhere.
            least = np.maximum(np.maximum(level * self.longest * norms, 0.5) if level else -np.inf, lowest)
            ready = waiting[least[waiting] <= highest[waiting]] if level else waiting
            if not len(ready):
                continue
            if level not in self.indexes:
                self.indexes[level] = BandIndex(self.vectors, self.norms, level * self.longest)
            rows = self.indexes[level].search(vectors[ready], least[ready])
            scores = np.rint(self.vectors[rows] @ vectors[ready].T).astype(np.int64)
            done = []
            for i, anchor in enumerate(ready):
                reached = scores[:, i] >= least[anchor]
                picked = pick(anchors[anchor], rows[reached], scores[reached, i], self, least[anchor])
                if picked is not None:
                    found += picked
                    done.append(anchor)
            waiting = np.setdiff1d(waiting, done)
            if not len(waiting):
                break
        return found


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> Iterator[tuple[int, int]]:
    """Id and score of the ``k`` highest scores; of equal ones the smallest ids."""
    if len(scores) > k:
        high = scores >= np.partition(scores, -k)[-k]
        ids, scores = ids[high], scores[high]
    order = np.lexsort((ids, -scores))[:k]
    return zip(ids[order].tolist(), scores[order].tolist())


def pick_positives(k: int) -> Callable[..., list[tuple] | None]:
    """Takes the best ``k`` other rows of an anchor's label."""

    def pick(anchor, rows, scores, block, least):
        same = (block.labels[rows] == anchor.label) & (block.ids[rows] != anchor.id)
        if same.sum() < k and least > -np.inf:
            return None
        return [(anchor.id, None, None, *row) for row in best(block.ids[rows[same]], scores[same], k)]

    return pick


def pick_negatives(k: int, least_percent: int) -> Callable[..., list[tuple] | None]:
    """Takes, for each of an anchor's positives, the best ``k`` rows of other labels in the window below its score."""

    def pick(anchor, rows, scores, block, least):
        other, found = block.labels[rows] != anchor.label, []
        for positive in anchor.positives:
            inside = other & (100 * scores >= least_percent * positive["score"]) & (scores <= positive["score"])
            if inside.sum() < k and 100 * least > least_percent * positive["score"]:
                return None
            found += [(anchor.id, positive["id"], positive["score"], *row) for row in best(block.ids[rows[inside]], scores[inside], k)]
        return found

    return pick


def any_score(anchor) -> tuple[float, float]:
    return -np.inf, np.inf


def below_positives(least_percent: int) -> Callable[..., tuple[float, float]]:
    """The window of an anchor's lowest positive reaches lowest, and stays empty at thresholds above that positive."""

    def span(anchor):
        score = min(positive["score"] for positive in anchor.positives)
        return least_percent * score // 100, score

    return span


def search_blocks(rows: DataFrame, anchors: DataFrame, blocks: int, pick: Callable[..., list[tuple] | None],
                  span: Callable[..., tuple[float, float]] = any_score, same_label: bool = False) -> DataFrame:
    """What ``pick`` finds in each block. A task holds one block at a time, and the anchors stream past it.

    With ``same_label`` an anchor meets only the rows of its own label: each label of a block is a block of its own.
    """
    keys = ["block", "label"] if same_label else ["block"]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, held, block = None, [], None
        for batch in batches:
            for (*at, probing), part in batch.groupby([*keys, "probing"], sort=True):
                if at != number:
                    number, held, block = at, [], None
                if not probing:
                    held.append(part)
                elif held or block:
                    block, held = block or Block(pd.concat(held)), []
                    for start in range(0, len(part), ANCHORS_AT_ONCE):
                        found = block.search(part.iloc[start:start + ANCHORS_AT_ONCE], pick, span)
                        yield pd.DataFrame(found, columns=["anchor_id", "positive_id", "positive_score", "id", "score"]).astype("Int64")

    probes = anchors.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).withColumn("probing", F.lit(True))
    searched = rows.withColumn("positives", F.lit(None).cast(POSITIVE)).withColumn("probing", F.lit(False))
    return searched.unionByName(probes).repartition(*keys).sortWithinPartitions(*keys, "probing").mapInPandas(search, FOUND)


def ranked(found: DataFrame, k: int, *keys: str) -> DataFrame:
    """The best ``k`` of each group over all blocks, with their ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def mine_negatives(rows: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, least_percent: int = LEAST_PERCENT,
                   scale: int = SCALE, key: str = "vec_id", label: str = "label", vector: str = "embedding") -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    A score is the inner product with the anchor after each component x became floor(``scale`` x); it is exact below
    2^53. An anchor's positives are the best ``positives`` other rows of its label. Each has the best ``negatives``
    rows of other labels that score at least ``least_percent`` per cent of its own score and at most all of it. Of
    equal scores the smaller id comes first. Rows without an id or a label take no part, nor do those whose vector is
    NULL or has a component that is not a finite number. Of rows that share an id, the one with the smallest label,
    then vector, counts. A shorter vector goes on with zeros.
    """
    spark, path = rows.sparkSession, run_dir(rows.sparkSession, "hard_negatives")
    prepare_workers(spark)
    finite = F.forall(F.col(vector), lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    whole = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale))
    valid = rows.filter(F.col(key).isNotNull() & F.col(label).isNotNull() & F.coalesce(finite, F.lit(False)))
    named = valid.select(F.col(key).cast("long").alias("id"), is_anchor.alias("is_anchor"), F.struct(F.col(label).cast("long").alias("label"), whole.alias("vector")).alias("row"))
    named.groupBy("id").agg(F.min("row").alias("row"), F.max("is_anchor").alias("is_anchor")).select("id", "is_anchor", "row.*").write.parquet(f"{path}/rows")
    stored = spark.read.parquet(f"{path}/rows")
    count, width = stored.agg(F.count("*"), F.max(F.size("vector"))).first()
    blocks, width = max(1, -(-count // ROWS_PER_BLOCK)), max(1, width or 1)
    padded = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector")))
    every = stored.select("id", "label", padded.alias("vector"), "is_anchor", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"))
    searched, anchors = every.drop("is_anchor"), every.filter("is_anchor").drop("is_anchor", "block")

    near = search_blocks(searched, anchors.withColumn("positives", F.lit(None).cast(POSITIVE)), blocks, pick_positives(positives), same_label=True)
    listed = ranked(near, positives, "anchor_id").groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    listed.write.parquet(f"{path}/positives")
    below = search_blocks(searched, anchors.join(spark.read.parquet(f"{path}/positives"), "id"), blocks, pick_negatives(negatives, least_percent),
                          below_positives(least_percent))
    return ranked(below, negatives, "anchor_id", "positive_id").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
