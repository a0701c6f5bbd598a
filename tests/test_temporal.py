"""The as-of join against plain Python."""

import random

import pytest

from tidemark.operators.temporal import asof_join


@pytest.mark.parametrize("merge_ranges", ["true", "false"])
def test_asof_join_equals_brute_force(spark, merge_ranges):
    # Made-up rows: one key holds most of them and spans several ranges; times tie, keys are missing.
    rng = random.Random(1)
    key = lambda: rng.choice(["hot"] * 8 + ["a", "b", "c", None])
    left = [(i, key(), rng.randrange(3_000)) for i in range(1_500)]
    right = [(f"r{i:03}", key(), rng.randrange(3_000)) for i in range(200)]
    times = lambda rows, ddl: spark.createDataFrame(rows, ddl).selectExpr("*", "timestamp_seconds(s) AS at")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", merge_ranges)
    try:
        found = asof_join(times(left, "id int, k string, s int"), times(right, "rid string, k string, s int"), "k", "at", "at", "rid", "id",
                          grace_seconds=60, right_cols=["rid"], previous="before")
        found = {r["id"]: (r["match"] and r["match"]["rid"], r["before"] and int(r["before"].timestamp())) for r in found.collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    want = {}
    for i, k, s in left:
        matches = [(t, r) for r, rk, t in right if k is not None and rk == k and t <= s + 60]
        earlier = [(t, j) for j, lk, t in left if k is not None and lk == k and (t, str(j)) < (s, str(i))]
        want[i] = (max(matches)[1] if matches else None, max(earlier)[0] if earlier else None)
    assert found == want
