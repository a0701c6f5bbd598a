"""Erasure of people who ask for it.

The behavioural tables are written anew without the rows of these people. Payment tables stay as they are:
they must be kept, and revenue must not change.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.events import page_session_id
from tidemark.plans.events import DEVICE_PROFILE_PREFIX
from tidemark.session import run_dir, working_tables
from tidemark.sources.sinks import write_mart
from tidemark.sources.tables import table_path
from tidemark.sources.tap import REPLY_SCHEMA, stream_records

ERASED_TABLES = ("funnel_sessions", "funnel_subscriptions", "onboarding_replies", "app_events", "installs", "tap_messages")


def busiest_profile(sessions: DataFrame) -> DataFrame:
    """The ``profile_id`` with the most sessions, ties by least id."""
    return (sessions.filter("profile_id != ''").groupBy("profile_id").count()
            .orderBy(F.desc("count"), "profile_id").limit(1).select("profile_id"))


def without(rows: DataFrame, value: str | Column, listed: DataFrame) -> DataFrame:
    """``rows`` but for those whose ``value`` is in ``listed`` (one column). Rows without a value stay."""
    value = F.col(value) if isinstance(value, str) else value
    return rows.join(listed.toDF("_listed"), value == F.col("_listed"), "left_anti")


def rows_to_keep(tables: dict[str, DataFrame], profiles: DataFrame, sessions: DataFrame) -> dict[str, DataFrame]:
    """Each table without the rows of ``profiles`` (column ``profile_id``) and of their ``sessions`` (column ``session_id``).

    A row goes if it names a profile or one of the sessions: events by user, by the device named after the
    profile or by the session in the page address, landed quiz replies by their session.
    """
    devices = profiles.select(F.concat(F.lit(DEVICE_PROFILE_PREFIX), "profile_id"))
    lines = tables["tap_messages"]
    replies = stream_records(lines, "session_replies", REPLY_SCHEMA).join(sessions, "session_id", "left_semi").select("line_id")
    events = without(without(tables["app_events"], "user_id", profiles), "device_id", devices)
    return {
        "funnel_sessions": without(tables["funnel_sessions"], "profile_id", profiles),
        "funnel_subscriptions": without(tables["funnel_subscriptions"], "profile_id", profiles),
        "onboarding_replies": without(without(tables["onboarding_replies"], "profile_id", profiles), "session_id", sessions),
        "app_events": without(events, page_session_id(), sessions),
        "installs": without(tables["installs"], "customer_user_id", profiles),
        "tap_messages": without(lines, "line_id", replies),
    }


def run_erase_profiles(spark, root: str, profile_ids: Sequence[str] | None = None, target: str | None = None) -> DataFrame:
    """Write the behavioural tables without ``profile_ids`` to the folder ``target`` and report the rows of each.

    By default the profile with the most sessions is erased, and the tables go to a fresh folder. ``target`` can
    be read like ``root`` and must be another folder. NULL and empty ids erase nothing. Tables are read with all
    the columns they have, so that nothing else is lost.
    """
    if target and target.rstrip("/") == root.rstrip("/"):
        raise ValueError("the tables without the erased rows need a folder of their own")
    target = target or run_dir(spark, "without_erased_profiles")
    tables = {name: spark.read.parquet(table_path(root, name)) for name in ERASED_TABLES}
    sessions = tables["funnel_sessions"]
    asked = busiest_profile(sessions) if profile_ids is None else spark.createDataFrame([(p,) for p in profile_ids], "profile_id string")
    with working_tables(spark):
        profiles = write_mart(asked.filter("profile_id != ''").distinct(), "profiles_to_erase")
        erased = write_mart(sessions.join(profiles, "profile_id", "left_semi").select(F.col("id").alias("session_id")), "sessions_to_erase")
        kept = {name: write_mart(rows, name, path=table_path(target, name)) for name, rows in rows_to_keep(tables, profiles, erased).items()}
    report = None
    for name in ERASED_TABLES:
        before = tables[name].agg(F.count("*").alias("rows_before"))
        counts = before.crossJoin(kept[name].agg(F.count("*").alias("rows_after"))).select(
            F.lit(name).alias("table_name"), "rows_before", (F.col("rows_before") - F.col("rows_after")).alias("rows_erased"), "rows_after")
        report = counts if report is None else report.unionByName(counts)
    return report
