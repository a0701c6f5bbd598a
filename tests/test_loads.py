"""Incremental slices and upserts against reference SQL and hand-built rows; the JSON-lines backup
against a read-back of what it wrote."""

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tidemark.plans import ingest, loads
from tidemark.sources.sinks import read_keyed
from tidemark.sources.tables import RAW_SCHEMAS, Tables

CASES = [
    ("incremental_session_slice", loads.run_incremental_session_slice, loads.INCREMENTAL_SESSION_SLICE_SQL),
    ("incremental_subscription_slice", loads.run_incremental_subscription_slice,
     loads.INCREMENTAL_SUBSCRIPTION_SLICE_SQL),
    ("export_funnel_backup", loads.run_export_funnel_backup, loads.EXPORT_FUNNEL_BACKUP_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, tables_dir, name, job, sql):
    assert_same(job(spark, tables_dir), tables_dir, sql)


def test_cut_is_one_hour_earlier_in_whole_seconds(spark):
    # Made-up rows around a stored maximum of 12:00:00.5.
    df = spark.createDataFrame([("a", "2025-01-01 10:59:59"), ("b", "2025-01-01 11:00:00"), ("c", None)],
                               "id string, created_at string").withColumn("created_at", F.col("created_at").cast("timestamp"))
    got = {r.id for r in loads.incremental_slice(df, "created_at", "2025-01-01 12:00:00.5").collect()}
    assert got == {"b"}
    assert {r.id for r in loads.incremental_slice(df, "created_at", None).collect()} == {"a", "b", "c"}
    assert {r.id for r in loads.incremental_slice(df, "created_at", "2025-01-01 12:00:00", full=True).collect()} == {"a", "b", "c"}


def test_upsert_replaces_whole_rows_but_keeps_first_load_time(spark):
    # Made-up stored and incoming subscriptions.
    cols = "id string, status string, updated_at string, loaded_at string"
    stored = spark.createDataFrame([("s1", "active", "2025-01-01", "L1"), ("s2", "trialing", "2025-01-01", "L1")], cols)
    batch = spark.createDataFrame([("s1", None, "2025-01-02", "L2"), ("s3", "active", "2025-01-02", "L2"),
                                   ("s3", "canceled", "2025-01-03", "L3")], cols)
    got = {r.id: (r.status, r.updated_at, r.loaded_at)
           for r in loads.upsert_by_id(stored, batch, ["updated_at", "loaded_at"]).collect()}
    assert got == {"s1": (None, "2025-01-02", "L1"), "s2": ("trialing", "2025-01-01", "L1"),
                   "s3": ("canceled", "2025-01-03", "L3")}


def test_backup_reads_back_as_the_tables(spark, tables_dir, tmp_path):
    folder = str(tmp_path / "backup")
    loads.export_funnel_backup(spark, tables_dir, folder)
    t = Tables(spark, tables_dir)
    for e in loads.FUNNEL_ENTITIES:
        src = getattr(t, e)
        back = spark.read.schema(src.schema).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX") \
            .json(f"{folder}/{e}")
        assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_loads_in_a_row_update_one_stored_table(spark, tmp_path):
    # Made-up sessions: the second load brings a changed row, a new one and a later load time.
    schema = RAW_SCHEMAS["funnel_sessions"]
    path = str(tmp_path / "stored")

    def load(day, *rows):
        root = tmp_path / f"day{day}"
        table = spark.createDataFrame(rows, "id string, city string, created_at string")
        full = table.select(*[F.col(f.name).cast(f.dataType).alias(f.name) if f.name in table.columns else F.lit(None).cast(f.dataType).alias(f.name)
                              for f in spark.createDataFrame([], schema).schema])
        full.withColumn("loaded_at", F.lit(f"2025-02-0{day}").cast("timestamp")).write.parquet(f"{root}/funnel_sessions.parquet")
        part = loads.run_incremental_session_slice(spark, str(root), stored_path=path)
        stored = read_keyed(spark, path, part.schema)
        return {r.id for r in part.collect()}, {r.id: (r.city, r.loaded_at.day) for r in stored.collect()}

    old, first, again, new = ("a", "x", "2025-01-01 08:00:00"), ("b", "y", "2025-01-01 12:00:00"), ("b", None, "2025-01-01 12:00:00"), ("c", "z", "2025-01-01 13:00:00")
    assert load(1, old, first)[1] == {"a": ("x", 1), "b": ("y", 1)}
    merged = {"a": ("x", 1), "b": (None, 1), "c": ("z", 2)}
    assert load(2, old, again, new) == ({"b", "c"}, merged)
    assert load(3, old, again, new)[1] == merged


def test_log_load_builds_on_its_stored_table(spark, tmp_path):
    # Made-up log lines of two days; the second replays an older line.
    def load(day, *lines):
        root = tmp_path / f"log{day}"
        rows = [(n, "f", f'{{"type": "RECORD", "stream": "invoices", "record": {{"id": "{i}", "status": "{s}"}}}}') for n, i, s in lines]
        spark.createDataFrame(rows, RAW_SCHEMAS["tap_messages"]).write.parquet(f"{root}/tap_messages.parquet")
        return {r.id: r.status for r in ingest.run_load_invoices(spark, str(root), stored_path=str(tmp_path / "invoices")).collect()}

    assert load(1, (1, "i1", "open"), (2, "i2", "open")) == {"i1": "open", "i2": "open"}
    assert load(2, (1, "i1", "open"), (3, "i2", "paid")) == {"i1": "open", "i2": "paid"}


def test_chargeback_loads_continue_from_the_latest_stored_alert(spark, tmp_path):
    # Made-up alerts of two days; the second day's log also brings one that is older than what is stored.
    def load(day, *alerts):
        root = tmp_path / f"log{day}"
        rows = [(n, "f", f'{{"type": "RECORD", "stream": "chargeback_alerts", "record": {{"external_id": "{i}", "created_at": "{at}"}}}}') for n, i, at in alerts]
        spark.createDataFrame(rows, RAW_SCHEMAS["tap_messages"]).write.parquet(f"{root}/tap_messages.parquet")
        return {r.external_id for r in ingest.run_normalize_chargeback_alerts(spark, str(root), stored_path=str(tmp_path / "alerts")).collect()}

    assert load(1, (1, "a", "2025-10-01 00:00:00"), (2, "b", "2025-10-03 00:00:00"), (3, "c", "2025-08-01 00:00:00")) == {"a", "b"}
    assert load(2, (4, "d", "2025-10-02 00:00:00"), (5, "e", "2025-10-04 00:00:00"), (6, "f", "")) == {"a", "b", "e", "f"}
