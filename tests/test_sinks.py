"""Stored tables: what a write touches, and what a failed one leaves."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tidemark.operators import windows
from tidemark.plans import staging
from tidemark.sources import sinks


def _files(path) -> dict[str, int]:
    return {str(f.relative_to(path)): f.stat().st_mtime_ns for f in Path(path).rglob("*.parquet")}


def test_upsert_writes_only_the_parts_of_its_keys(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = lambda start, stop, line: spark.range(start, stop).select(F.col("id").cast("string").alias("key"), F.lit(line).cast("long").alias("line_id"))
    sinks.upsert_keyed(rows(0, 1_000, 1), path, ["key"])
    before = _files(path)
    for line in range(2, 25):  # past the version that gathers all parts again
        found = sinks.upsert_keyed(rows(7, 8, line), path, ["key"])
        new = {f for f in _files(path) if f.startswith(f"v={line - 1}/")}
        assert len(new) == (sinks.PARTS if line == 21 else 1)
        assert {r["line_id"]: r["n"] for r in found.groupBy("line_id").agg(F.count("*").alias("n")).collect()} == {1: 999, line: 1}
    assert before.items() <= _files(path).items()
    assert sorted(map(tuple, sinks.upsert_keyed(rows(0, 1_000, 1), path, ["key"]).collect())) == sorted(map(tuple, found.collect()))
    assert sinks.upsert_keyed(rows(0, 0, 1), path, ["key"]).count() == 1_000


def test_failed_write_leaves_the_table_it_should_replace(spark, tmp_path):
    path = str(tmp_path / "mart")
    days = spark.range(1_000).select("id", (F.col("id") % 3).alias("day")).repartition(7)
    assert sinks.write_mart(days, "mart", ["day"], path).count() == 1_000
    assert len(_files(path)) == 3  # one file a day
    with pytest.raises(Exception, match="made up for the test"):
        sinks.write_mart(days.withColumn("id", F.when(F.col("id") < 999, F.col("id")).otherwise(F.raise_error(F.lit("made up for the test")))), "mart", ["day"], path)
    assert spark.read.parquet(path).count() == 1_000
    assert sinks.write_mart(days.limit(10), "mart", ["day"], path).count() == spark.read.parquet(path).count() == 10


def test_restatement_writes_only_recent_days(spark, tables_dir, tmp_path):
    path = str(tmp_path / "stored")
    rows = staging.run_restate_recent_insights(spark, tables_dir, stored_path=path).count()
    before = _files(path)
    as_of = max(f.split("day=")[1][:10] for f in before if "day=2" in f)
    assert staging.run_restate_recent_insights(spark, tables_dir, as_of, days=3, stored_path=path).count() == rows
    changed = {f.split("/")[0] for f in _files(path).keys() - before.keys()}
    recent = spark.sql(f"SELECT explode(sequence(date_sub('{as_of}', 2), date '{as_of}')) d").collect()
    assert changed and changed <= {f"day={r['d']}" for r in recent}


def test_ids_with_a_long_common_prefix_are_numbered_by_several_tasks(spark, monkeypatch):
    ids = spark.range(20_000).select(F.format_string("1203300000%08d", "id").alias("id"), F.rand(1).alias("r")).repartition(6, "r")
    stored, keep = [], windows.store_in_order
    monkeypatch.setattr(windows, "store_in_order", lambda *a: stored.append(keep(*a)) or stored[0])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = windows.global_row_number(ids, ["id"], "n").filter("n = CAST(substring(id, 11) AS long) + 1").count()
        assert found == 20_000 and stored[0].select("_range").distinct().count() > 4
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
