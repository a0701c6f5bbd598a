"""Hard negatives against plain Python."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidemark.llm import hard_negatives


def _mine(rows, every, positives, negatives, percent):
    """Scores every pair."""
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows
            if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = set()
    for a, own, v in rows:
        if a % every == 0:
            scored = sorted((-sum(x * y for x, y in zip(v, w)), i, label == own) for i, label, w in rows if i != a)
            for p, positive, _ in [s for s in scored if s[2]][:positives]:
                window = [(i, -n) for n, i, same in scored if not same and percent * -p <= 100 * -n <= 100 * -p][:negatives]
                found |= {(a, positive, rank, i, -p, n) for rank, (i, n) in enumerate(window, 1)}
    return found


@pytest.mark.parametrize("per_block", [20_000, 70])
def test_negatives_equal_brute_force(spark, monkeypatch, per_block):
    monkeypatch.setattr(hard_negatives, "ROWS_PER_BLOCK", per_block)
    random = np.random.default_rng(3)
    centres = random.normal(size=(6, 20)) / 4
    # Made-up vectors: clusters, equal vectors, one label with few rows, and vectors of all lengths up to none.
    rows = [(i, int(i % 5 if i % 50 else 9), [float(x) for x in (centres[i % 6] + random.normal(size=20) / 8) * (i % 11) / 8]) for i in range(400)]
    rows += [(400 + i, i % 3, rows[7][2]) for i in range(40)] + [(900, 1, rows[10][2][:5]), (901, 2, [])]
    rows += [(1_000, None, rows[0][2]), (1_010, 1, None), (1_020, 1, [math.nan] * 20), (1_030, 1, [None] * 20), (1_040, 1, [math.inf] * 20), (None, 1, rows[0][2])]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<float>, id string")
    rows = [(r["vec_id"], r["label"], r["embedding"]) for r in table.collect()]
    for every, positives, negatives, percent in ((10, 5, 5, 80), (7, 2, 9, 30)):
        found = hard_negatives.mine_negatives(table.unionByName(table.limit(30)), F.col("vec_id") % every == 0, positives, negatives, percent)
        assert sorted(map(tuple, found.collect())) == sorted(_mine(rows, every, positives, negatives, percent))
    assert hard_negatives.mine_negatives(table.limit(0), F.lit(True)).count() == 0


def test_index_keeps_what_can_reach_the_threshold_and_drops_most_of_the_rest():
    random = np.random.default_rng(5)
    # Made-up vectors with most of their length in the last components; one row has none at all.
    rows, anchors = (np.rint(random.normal(size=(n, 20)) * np.linspace(1, 60, 20)) for n in (500, 3))
    rows[7] = 0
    norms = hard_negatives.leading_norms(rows)
    for part in (0.7, 0.4, 0.0):
        floor = part * norms[:, -1].max()
        least = floor * np.linalg.norm(anchors, axis=1) if part else np.full(3, -np.inf)
        found = hard_negatives.BandIndex(rows, norms, floor).search(anchors, least)
        reaching = np.flatnonzero((rows @ anchors.T >= least).any(axis=1))
        assert len(set(found)) == len(found) and set(reaching) <= set(found)
        assert len(found) <= len(reaching) + 100


def test_positives_are_searched_among_rows_of_the_same_label(spark):
    rows = spark.createDataFrame([(i, i % 4, [i, 1], 0) for i in range(40)], "id long, label long, vector array<long>, block int")
    anchors = rows.filter("id < 8").drop("block").withColumn("positives", F.lit(None).cast(hard_negatives.POSITIVE))

    def pick(anchor, rows, scores, block, least):
        return [(anchor.id, None, None, int(i), 0) for i in block.ids]

    met = hard_negatives.search_blocks(rows, anchors, 1, pick, same_label=True).select("anchor_id", "id").collect()
    assert sorted(map(tuple, met)) == [(a, i) for a in range(8) for i in range(a % 4, 40, 4)]


def test_negatives_are_not_searched_above_or_below_their_windows():
    random = np.random.default_rng(8)
    # Made-up vectors; the positives score far below the first thresholds, at zero, and below zero.
    rows = pd.DataFrame({"id": range(300), "label": 1, "vector": [*np.rint(random.normal(size=(300, 16)) * 50)]})
    positives = [[{"id": 900, "score": s} for s in scores] for scores in ((9_000, 4_000), (0,), (3_000, -500))]
    anchors = pd.DataFrame({"id": [900, 901, 902], "label": 2, "vector": [*np.rint(random.normal(size=(3, 16)) * 50)], "positives": positives})
    block, tried = hard_negatives.Block(rows), []
    pick = hard_negatives.pick_negatives(5, 80)

    def watched(anchor, at, scores, block, least):
        tried.append(anchor.id)
        return pick(anchor, at, scores, block, least)

    found, expected = block.search(anchors, watched, hard_negatives.below_positives(80)), set()
    for a in anchors.itertuples():
        scored = sorted((-int(v @ a.vector), i) for i, v in zip(rows["id"], rows["vector"]))
        for p in a.positives:
            inside = [(i, -s) for s, i in scored if 80 * p["score"] <= -100 * s <= 100 * p["score"]][:5]
            expected |= {(a.id, p["id"], p["score"], i, s) for i, s in inside}
    assert set(found) == expected and len(found) == len(expected)
    assert sorted(tried) == [900, 901, 902]
