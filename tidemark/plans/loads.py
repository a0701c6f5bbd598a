"""Incremental loads of the funnel entity tables and their JSON-lines backup.

A daily load re-reads only the rows that may have changed: sessions created, or subscriptions updated,
from one hour before the greatest time already stored (the hour absorbs late writes upstream). The
slice is upserted into the stored table by id: incoming rows replace stored ones whole, NULLs
included, except ``loaded_at``, which keeps the time the row was first loaded. The merge is one full
outer join on id over the parts of the stored table that hold ids of the slice; the other parts are
neither read nor written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import run_dir
from tidemark.sources.sinks import merge_keyed, read_keyed
from tidemark.sources.tables import Tables

LOOKBACK = "INTERVAL 1 HOUR"


def incremental_cut(target_max: Column) -> Column:
    """One hour before the stored maximum, truncated to whole seconds."""
    return F.date_trunc("second", target_max - F.expr(LOOKBACK))


def incremental_slice(source: DataFrame, ts_col: str, target_max: str | None, full: bool = False) -> DataFrame:
    """Source rows with ``ts_col`` at or after the cut; every row when ``full`` or nothing is stored."""
    if full or target_max is None:
        return source
    cut = incremental_cut(F.lit(target_max).cast("timestamp"))
    return source.filter(F.col(ts_col) >= cut)


def stored_max(stored: DataFrame | None, ts_col: str) -> str | None:
    """The greatest ``ts_col`` of the stored table as text (one aggregate row), or None when empty."""
    if stored is None:
        return None
    v = stored.agg(F.max(ts_col).cast("string")).first()[0]
    return v


def upsert_by_id(stored: DataFrame | None, batch: DataFrame, order: Sequence[str],
                 keep_first: Sequence[str] = ("loaded_at",), key: str = "id") -> DataFrame:
    """Insert or replace rows of ``stored`` by ``key`` with the rows of ``batch``.

    Within the batch the row with the greatest ``order`` wins per key (a partial ``max`` of a struct).
    A replaced row takes every batch value, NULLs included, except ``keep_first`` columns, which keep
    the stored value when there is one. Nothing is deleted.
    """
    cols = batch.columns
    latest = (batch.filter(F.col(key).isNotNull()).groupBy(key)
              .agg(F.max(F.struct(*[F.col(o) for o in order], *[F.col(c).alias(f"_v_{c}") for c in cols if c != key]))
                   .alias("_b"))
              .select(key, *[F.col(f"_b._v_{c}").alias(c) for c in cols if c != key]))
    if stored is None:
        return latest.select(*cols)
    s = stored.select(*[F.col(c).alias(f"_s_{c}") for c in cols])
    j = s.join(latest.withColumn("_in", F.lit(True)), s[f"_s_{key}"] == latest[key], "full")
    fresh = F.col("_in").isNotNull()
    out = []
    for c in cols:
        if c in keep_first:
            out.append(F.coalesce(F.col(f"_s_{c}"), F.col(c)).alias(c))
        else:
            out.append(F.when(fresh, F.col(c)).otherwise(F.col(f"_s_{c}")).alias(c))
    return j.select(*out)


def run_incremental_load(spark, root: str, table: str, ts_col: str, order: Sequence[str],
                         stored_path: str, full: bool = False) -> DataFrame:
    """One daily load of ``table``: find the stored maximum, select the slice, upsert it by id.

    ``stored_path`` is the folder that holds the table from load to load. Returns the slice that was read:
    every row when nothing is stored yet.
    """
    source = getattr(Tables(spark, root), table)
    the_slice = incremental_slice(source, ts_col, stored_max(read_keyed(spark, stored_path, source.schema), ts_col), full)
    merge_keyed(the_slice, stored_path, ["id"], lambda stored, new: upsert_by_id(stored, new, order))
    return the_slice


def _load(spark, root: str, table: str, ts_col: str, stored_path: str | None, full: bool) -> DataFrame:
    """A load into the table at ``stored_path``; without one, the second load of a new table, which a first load fills."""
    order = [ts_col, "loaded_at"]
    path = stored_path or run_dir(spark, f"{table}_stored")
    if stored_path is None:
        run_incremental_load(spark, root, table, ts_col, order, path)
    return run_incremental_load(spark, root, table, ts_col, order, path, full)


def run_incremental_session_slice(spark, root: str, stored_path: str | None = None, full: bool = False) -> DataFrame:
    return _load(spark, root, "funnel_sessions", "created_at", stored_path, full)


def run_incremental_subscription_slice(spark, root: str, stored_path: str | None = None,
                                       full: bool = False) -> DataFrame:
    return _load(spark, root, "funnel_subscriptions", "updated_at", stored_path, full)


FUNNEL_ENTITIES = ("funnels", "funnel_sessions", "funnel_subscriptions")


def export_json_lines(df: DataFrame, path: str) -> int:
    """Write ``df`` as JSON lines (all columns, NULLs kept, ISO times, text as itself); lines written."""
    (df.write.option("ignoreNullFields", False).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
     .option("encoding", "UTF-8").mode("errorifexists").json(path))
    return df.sparkSession.read.text(path).count()


def export_funnel_backup(spark, root: str, folder: str | None = None) -> DataFrame:
    """A JSON-lines backup folder per funnel entity table and the lines written to each."""
    base = folder or run_dir(spark, "funnel_backup")
    t = Tables(spark, root)
    rows = [(e, export_json_lines(getattr(t, e), f"{base}/{e}")) for e in FUNNEL_ENTITIES]
    return spark.createDataFrame(rows, "entity string, rows bigint")


def run_export_funnel_backup(spark, root: str) -> DataFrame:
    return export_funnel_backup(spark, root)


# Reference SQL (DuckDB dialect, raw tables as views under their names).

EXPORT_FUNNEL_BACKUP_SQL = """
SELECT 'funnels' AS entity, count(*) AS rows FROM funnels
UNION ALL SELECT 'funnel_sessions', count(*) FROM funnel_sessions
UNION ALL SELECT 'funnel_subscriptions', count(*) FROM funnel_subscriptions"""

INCREMENTAL_SESSION_SLICE_SQL = """
SELECT * FROM funnel_sessions
WHERE created_at >= date_trunc('second', (SELECT max(created_at) FROM funnel_sessions) - INTERVAL 1 HOUR)"""

INCREMENTAL_SUBSCRIPTION_SLICE_SQL = """
SELECT * FROM funnel_subscriptions
WHERE updated_at >= date_trunc('second', (SELECT max(updated_at) FROM funnel_subscriptions) - INTERVAL 1 HOUR)"""
