"""One person behind many ids.

A visitor has a profile from the quiz, a customer id at the payment provider, and a device id in the app
and in the install feed. Reports that count users, payers and installs by these ids count a person several
times. This job links the ids that were seen together and numbers the groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.payments import flatten_subscription_json
from tidemark.operators.graph import connected_components
from tidemark.sources.sinks import write_mart
from tidemark.sources.tables import Tables

PROFILE_DEVICE = "fnlfx_"  # the app names a device after the profile that installed it


def _node(kind: str, column: str) -> Column:
    """``kind:id``; NULL when the id is missing or empty."""
    return F.when(F.col(column) != "", F.concat(F.lit(f"{kind}:"), F.col(column)))


def seen_together(sessions: DataFrame, events: DataFrame, subs: DataFrame, installs: DataFrame) -> DataFrame:
    """Distinct pairs ``a``, ``b`` of ids that one record holds; one side is NULL where a record holds one id."""
    customers = flatten_subscription_json(subs).select("customer", F.col("ff_session_id").alias("session_id"))
    profiles = sessions.filter(F.col("profile_id") != "").select(F.col("id").alias("session_id"), "profile_id")
    pairs = [
        events.select(_node("profile", "user_id"), _node("device", "device_id")),
        installs.select(_node("profile", "customer_user_id"), _node("install", "appsflyer_id")),
        customers.join(profiles, "session_id", "left").select(_node("profile", "profile_id"), _node("customer", "customer")),
        profiles.select(_node("profile", "profile_id"), F.lit(None).cast("string")),
    ]
    found = pairs[0].toDF("a", "b").distinct()
    for p in pairs[1:]:
        found = found.unionByName(p.toDF("a", "b").distinct())
    return found


def unify_people(sessions: DataFrame, events: DataFrame, subs: DataFrame, installs: DataFrame) -> DataFrame:
    """Every profile, customer, device and install id with the person it belongs to.

    Ids are linked when one event names both a user and a device, one install names both a profile and an
    install id, a subscription's session has a profile, or a device is named after a known profile.
    ``person_id`` is the least ``kind:id`` that can be reached over links, ``person_ids`` the size of the
    group. Missing and empty ids are left out. The pairs are stored once: events, the largest table, are
    read a single time.
    """
    pairs = write_mart(seen_together(sessions, events, subs, installs), "ids_seen_together")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).filter("id is not null").distinct()
    named = ids.filter(F.col("id").startswith(f"device:{PROFILE_DEVICE}")).select(
        F.concat(F.lit("profile:"), F.substring("id", len(f"device:{PROFILE_DEVICE}") + 1, 2**31 - 1)).alias("a"), F.col("id").alias("b"))
    named = named.join(ids.select(F.col("id").alias("a")), "a", "left_semi")
    groups = connected_components(pairs.unionByName(named))
    people = ids.join(groups, "id", "left").select("id", F.coalesce("component", "id").alias("person_id"))
    sizes = people.groupBy("person_id").agg(F.count("*").alias("person_ids"))
    colon = F.instr("id", ":")
    return people.join(sizes, "person_id").select(
        F.substring_index("id", ":", 1).alias("id_kind"), F.col("id").substr(colon + 1, F.length("id")).alias("id"),
        "person_id", "person_ids")


def run_unify_people(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return unify_people(t.funnel_sessions, t.app_events, t.psp_subscriptions, t.installs)
