"""Where visitors leave the quizzes of the funnels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.payments import session_id_from_metadata
from tidemark.sources.tables import Tables


def quiz_drop_off(replies: DataFrame, subs: DataFrame) -> DataFrame:
    """Per funnel and screen: sessions that answered there, and those that gave up there.

    A session gives up at the screen of its latest reply unless a subscription names it. An unanswered question
    counts as a visit too. Replies are reduced to one row per session and screen before anything else.
    """
    screen = ["funnel_id", "screen_custom_id"]
    visits = replies.groupBy("session_id", *screen).agg(
        F.max(F.struct("created_at", "id")).alias("latest"), F.sum("screen_index").alias("places"), F.count("screen_index").alias("placed"))
    last = visits.filter("session_id is not null").groupBy("session_id").agg(F.max(F.struct("latest", *screen)).alias("last"))
    bought = subs.select(session_id_from_metadata("metadata").alias("session_id"))
    left = last.join(bought, "session_id", "left_anti").select("last.funnel_id", "last.screen_custom_id", F.lit(1).alias("left_here"))
    # Stacked, not joined, as funnel and screen may be NULL.
    seen = visits.select(*screen, F.when(F.col("session_id").isNotNull(), 1).otherwise(0).alias("sessions"), "places", "placed")
    found = seen.unionByName(left, allowMissingColumns=True).groupBy(*screen).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("sessions", "left_here", "places", "placed")])
    rate = lambda part, whole: F.when(F.col(whole) > 0, F.col(part) / F.col(whole))
    return found.select(*screen, "sessions", "left_here", rate("left_here", "sessions").alias("drop_off_rate"), rate("places", "placed").alias("mean_position"))


def run_quiz_drop_off(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return quiz_drop_off(t.onboarding_replies, t.psp_subscriptions)


# Reference SQL (DuckDB dialect, raw tables as views under their names).

QUIZ_DROP_OFF_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY created_at DESC, id DESC) = 1
                     AND session_id NOT IN (SELECT metadata->>'$.ff_session_id' FROM psp_subscriptions WHERE metadata->>'$.ff_session_id' IS NOT NULL) AS gave_up
           FROM onboarding_replies)
SELECT funnel_id, screen_custom_id, count(DISTINCT session_id) AS sessions, count(*) FILTER (gave_up) AS left_here,
       count(*) FILTER (gave_up) / count(DISTINCT session_id) AS drop_off_rate, avg(screen_index) AS mean_position
FROM r GROUP BY ALL
"""
