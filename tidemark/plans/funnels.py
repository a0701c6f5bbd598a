"""Funnel jobs: session labels, first sessions, the conversion mart and its summaries, onboarding answers.

A funnel session is one quiz visit. It links to the payment provider through the session id that the
provider subscription carries in its metadata, then to the funnel's own copy of the subscription by
``psp_id``, and to the customer's charges in the subscription's first day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.funnels import hours_between, origin_shape, psp_id_shape, real_funnel_subscription, \
    user_agent_source
from tidemark.functions.money import MONEY, cents_to_usd, not_test_amount
from tidemark.functions.payments import SUCCEEDED, session_id_from_metadata
from tidemark.operators.temporal import interval_pairs
from tidemark.sources.sinks import write_mart
from tidemark.sources.tables import Tables

ONE_DAY_S = 86_400


def session_sources(sessions: DataFrame) -> DataFrame:
    return sessions.select(F.col("id").alias("session_id"), user_agent_source().alias("user_agent_source"))


def first_session_per_profile(sessions: DataFrame) -> DataFrame:
    """Each profile's earliest session (ties by least id).

    A ``min`` over a struct led by the order columns: a partial aggregation, so a profile with very
    many sessions is reduced map-side before the shuffle.
    """
    first = (sessions.filter(F.col("profile_id").isNotNull())
             .groupBy("profile_id")
             .agg(F.min(F.struct("created_at", "id", "funnel_id", "country", "city", "origin")).alias("f")))
    return first.select("profile_id", F.col("f.id").alias("session_id"), F.col("f.funnel_id").alias("funnel_id"),
                        F.col("f.country").alias("country"), F.col("f.city").alias("city"),
                        F.col("f.origin").alias("traffic_source"), F.col("f.created_at").alias("first_session_at"))


def conversion_rows(sessions: DataFrame, funnels: DataFrame, psp_subs: DataFrame, funnel_subs: DataFrame,
                    charges: DataFrame) -> DataFrame:
    """Each session with every combination of its provider subscription, funnel subscription and charge.

    Charges are matched per customer within the subscription's first day by a bucketed interval join,
    so a customer with many charges is compared day by day.
    """
    s = sessions.alias("s")
    ps = (psp_subs.select(F.col("id").alias("ps_id"), F.col("customer").alias("ps_customer"),
                          F.col("created").alias("ps_created"),
                          session_id_from_metadata("metadata").alias("ps_session_id"))
          .filter(F.col("ps_session_id").isNotNull()))
    fs = (funnel_subs.filter(real_funnel_subscription())
          .select(F.col("id").alias("fs_id"), F.col("psp_id").alias("fs_psp_id"), F.col("status").alias("fs_status"),
                  F.col("created_at").alias("fs_created_at")))
    ch = (charges.filter((F.col("status") == SUCCEEDED) & not_test_amount("amount"))
          .select(F.col("id").alias("ch_id"), F.col("customer").alias("ch_customer"),
                  F.col("created").alias("ch_created"), F.col("amount").alias("ch_amount"),
                  F.col("currency").alias("ch_currency")))
    # Charges of the subscription's customer in [created, created + 1 day), keyed by subscription.
    ps_keys = ps.select("ps_id", "ps_customer", "ps_created").filter(F.col("ps_customer").isNotNull())
    sub_charges = interval_pairs(ps_keys, ch, [("ps_customer", "ch_customer")], "ps_created", "ch_created", ONE_DAY_S)
    sub_charges = sub_charges.select("ps_id", "ch_id", "ch_created", "ch_amount", "ch_currency")
    ps_full = (ps.join(fs, F.col("fs_psp_id") == F.col("ps_id"), "left")
               .join(sub_charges, "ps_id", "left"))
    f = funnels.select(F.col("id").alias("f_id"), F.col("title").alias("funnel_title"),
                       F.col("type").alias("funnel_type"), F.col("environment").alias("funnel_environment"))
    return (s.join(ps_full, F.col("s.id") == F.col("ps_session_id"), "left")
            .join(f, F.col("s.funnel_id") == F.col("f_id"), "left"))


def converted_charges(sessions: DataFrame, funnels: DataFrame, psp_subs: DataFrame, funnel_subs: DataFrame,
                      charges: DataFrame) -> DataFrame:
    """``charge_id``, ``conversion_date`` and ``revenue_usd`` of each charge in the conversion mart, once."""
    rows = conversion_rows(sessions, funnels, psp_subs, funnel_subs, charges).filter(F.col("ch_id").isNotNull())
    return (rows.groupBy(F.col("ch_id").alias("charge_id"))
            .agg(F.min(F.to_date("ch_created")).alias("conversion_date"), F.min(cents_to_usd("ch_amount")).alias("revenue_usd")))


def funnel_conversions(sessions: DataFrame, funnels: DataFrame, psp_subs: DataFrame, funnel_subs: DataFrame,
                       charges: DataFrame) -> DataFrame:
    """The conversion mart: one row per session and combination of subscriptions and first-day charge."""
    return conversions_with_charge(sessions, funnels, psp_subs, funnel_subs, charges).drop("charge_id")


def conversions_with_charge(sessions: DataFrame, funnels: DataFrame, psp_subs: DataFrame, funnel_subs: DataFrame,
                            charges: DataFrame) -> DataFrame:
    """The conversion mart's rows with the ``charge_id`` of each, for reports that count a charge once."""
    rows = conversion_rows(sessions, funnels, psp_subs, funnel_subs, charges)
    sub = F.col("fs_id").isNotNull()
    paid = F.col("ch_id").isNotNull()
    trial = F.coalesce(F.col("fs_status") == "trialing", F.lit(False))
    def flag(c):
        return F.when(c, 1).otherwise(0)
    return rows.select(
        F.col("s.id").alias("session_id"), F.col("s.profile_id").alias("profile_id"),
        F.to_date(F.col("s.created_at")).alias("session_date"), F.col("s.created_at").alias("session_timestamp"),
        F.col("s.funnel_id").alias("funnel_id"), "funnel_title", "funnel_type", "funnel_environment",
        F.col("s.funnel_version").alias("funnel_version"), F.col("s.country").alias("country"),
        F.col("s.city").alias("city"), F.col("s.origin").alias("traffic_source"),
        flag(sub).alias("subscription_activated"), flag(sub & trial).alias("trial_started"),
        flag(sub & trial & paid).alias("trial_converted"), flag(paid & ~trial).alias("direct_paid"),
        flag(paid).alias("paid_successfully"), flag(sub).alias("converted"), paid.alias("had_purchase"),
        cents_to_usd("ch_amount").alias("revenue_usd"), F.col("ch_currency").alias("currency"),
        hours_between(F.col("s.created_at"), F.col("fs_created_at")).alias("time_to_conversion_hours"),
        F.col("fs_status").alias("subscription_status"), F.col("ch_created").alias("conversion_timestamp"),
        F.to_date("ch_created").alias("conversion_date"), F.col("ch_id").alias("charge_id"))


def conversion_summary(conv: DataFrame) -> DataFrame:
    """Per funnel title: mart rows, conversions and the conversion rate in percent."""
    return (conv.groupBy("funnel_title")
            .agg(F.count(F.lit(1)).alias("total_sessions"), F.sum("converted").cast("bigint").alias("conversions"))
            .withColumn("conversion_rate_pct",
                        F.round(F.lit(100.0) * F.col("conversions") / F.col("total_sessions"), 2))
            .orderBy(F.col("conversion_rate_pct").desc(), "funnel_title"))


def funnel_conversion_totals(conv: DataFrame) -> DataFrame:
    """The per-funnel summary plus a TOTAL row whose rate is recomputed from the summed counts."""
    per = conversion_summary(conv).withColumn("is_total", F.lit(False))
    tot = (per.groupBy().agg(F.sum("total_sessions").cast("bigint").alias("total_sessions"),
                             F.sum("conversions").cast("bigint").alias("conversions"))
           .withColumn("conversion_rate_pct",
                       F.round(F.lit(100.0) * F.col("conversions") / F.col("total_sessions"), 2))
           .withColumn("funnel_title", F.lit("TOTAL")).withColumn("is_total", F.lit(True)))
    cols = ["funnel_title", "is_total", "total_sessions", "conversions", "conversion_rate_pct"]
    return per.select(*cols).unionByName(tot.select(*cols))


def session_date_gaps(sessions: DataFrame, as_of: str, days: int = 90) -> DataFrame:
    """Days between the first and last observed session day of the trailing period with no session."""
    since = F.to_timestamp(F.date_sub(F.lit(as_of).cast("date"), days))
    observed = sessions.filter(F.col("created_at") >= since).select(F.to_date("created_at").alias("d")).distinct()
    span = observed.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    every = span.filter(F.col("lo") < F.col("hi")).select(F.explode(F.sequence("lo", "hi")).alias("missing_date"))
    return every.join(observed, every["missing_date"] == observed["d"], "left_anti")


KEY_QUESTIONS = (
    "gender", "age", "reason", "start_period", "intensity", "overwhelmed_frequency", "daily_emotional_experience",
    "impact", "emotional_support", "worry_about_future", "disconnected", "emotional_ups_downs",
    "emotionally_alone", "sleep_difficulty", "overthink_about_past", "biggest_challenge", "top_priority",
)


def onboarding_analytics(replies: DataFrame, funnels: DataFrame) -> DataFrame:
    """Distinct profiles per day, funnel, key question and answer, with each answer's share."""
    r = replies.filter(F.col("element_custom_id").isin(*KEY_QUESTIONS) & F.col("value").isNotNull()
                       & (F.col("value") != ""))
    counts = (r.groupBy(F.to_date("created_at").alias("date"), "funnel_id",
                        F.col("element_custom_id").alias("question"), F.col("value").alias("answer"))
              .agg(F.count_distinct("profile_id").alias("response_count")))
    w = Window.partitionBy("date", "funnel_id", "question")
    counts = (counts.withColumn("question_total", F.sum("response_count").over(w).cast("bigint"))
              .withColumn("answer_percentage", F.when(F.col("question_total") > 0, F.round(
                  F.col("response_count") / F.col("question_total"), 4))))
    titles = funnels.select(F.col("id").alias("funnel_id"), F.col("title").alias("funnel_title"))
    return counts.join(titles, "funnel_id", "left").select(
        "date", "funnel_id", "funnel_title", "question", "answer", "response_count", "question_total",
        "answer_percentage")


def origin_shapes(sessions: DataFrame) -> DataFrame:
    counts = sessions.groupBy(origin_shape().alias("shape")).agg(F.count(F.lit(1)).alias("sessions"))
    return counts.withColumn("share", F.col("sessions") / F.sum("sessions").over(Window.partitionBy()))


def psp_id_shapes(funnel_subs: DataFrame) -> DataFrame:
    return funnel_subs.groupBy(psp_id_shape().alias("shape")).agg(F.count(F.lit(1)).alias("rows"))


def orphan_references(sessions: DataFrame, funnels: DataFrame, replies: DataFrame) -> DataFrame:
    """Sessions naming no funnel and replies naming no session (NULL references are not orphans)."""
    s = sessions.filter(F.col("funnel_id").isNotNull())
    orphan_s = s.join(funnels.select(F.col("id").alias("funnel_id")), "funnel_id", "left_anti").select(
        F.lit("session_funnel").alias("check"), F.col("id").alias("child_id"), F.col("funnel_id").alias("missing_key"))
    r = replies.filter(F.col("session_id").isNotNull())
    orphan_r = r.join(sessions.select(F.col("id").alias("session_id")), "session_id", "left_anti").select(
        F.lit("reply_session").alias("check"), F.col("id").alias("child_id"),
        F.col("session_id").alias("missing_key"))
    return orphan_s.unionByName(orphan_r)


# Jobs over a folder of raw tables.

def _conv(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return funnel_conversions(t.funnel_sessions, t.funnels, t.psp_subscriptions, t.funnel_subscriptions, t.charges)


def run_user_agent_source(spark, root: str) -> DataFrame:
    return session_sources(Tables(spark, root).funnel_sessions)


def run_first_session_per_profile(spark, root: str) -> DataFrame:
    return first_session_per_profile(Tables(spark, root).funnel_sessions)


def run_funnel_conversions(spark, root: str) -> DataFrame:
    """Build the conversion mart and write it partitioned by session date."""
    return write_mart(_conv(spark, root), "funnel_conversions", partition_by=["session_date"])


def run_conversion_summary(spark, root: str) -> DataFrame:
    return conversion_summary(_conv(spark, root))


def run_funnel_conversion_totals(spark, root: str) -> DataFrame:
    return funnel_conversion_totals(_conv(spark, root))


def run_session_date_gaps(spark, root: str, as_of: str | None = None, days: int = 90) -> DataFrame:
    """By default the period ends on the last day with a session."""
    sessions = Tables(spark, root).funnel_sessions
    last = as_of or sessions.agg(F.max(F.to_date("created_at")).cast("string")).first()[0]
    return session_date_gaps(sessions, last, days)


def run_onboarding_analytics(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return write_mart(onboarding_analytics(t.onboarding_replies, t.funnels), "onboarding_analytics")


def run_origin_shapes(spark, root: str) -> DataFrame:
    return origin_shapes(Tables(spark, root).funnel_sessions)


def run_psp_id_shapes(spark, root: str) -> DataFrame:
    return psp_id_shapes(Tables(spark, root).funnel_subscriptions)


def run_orphan_references(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return orphan_references(t.funnel_sessions, t.funnels, t.onboarding_replies)


# Reference SQL (DuckDB dialect, raw tables as views under their names).

USER_AGENT_SOURCE_SQL = """
SELECT id AS session_id,
       CASE WHEN contains(user_agent, 'FBAN/FBIOS') OR contains(user_agent, 'FB_IAB/FB4A') THEN 'facebook'
            WHEN contains(user_agent, 'Instagram') THEN 'instagram'
            WHEN contains(user_agent, 'TikTok') THEN 'tiktok' ELSE 'organic' END AS user_agent_source
FROM funnel_sessions
"""

FIRST_SESSION_PER_PROFILE_SQL = """
SELECT profile_id, id AS session_id, funnel_id, country, city, origin AS traffic_source,
       created_at AS first_session_at
FROM funnel_sessions WHERE profile_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY profile_id ORDER BY created_at, id) = 1
"""

FUNNEL_CONVERSIONS_SQL = """
WITH ps AS (SELECT id, customer, created, json_extract_string(metadata, '$.ff_session_id') AS sid
            FROM psp_subscriptions),
fs AS (SELECT * FROM funnel_subscriptions WHERE sandbox = false AND price NOT IN (100, 200)),
ch AS (SELECT * FROM charges WHERE status = 'succeeded' AND amount NOT IN (100, 200))
SELECT s.id AS session_id, s.profile_id, CAST(s.created_at AS DATE) AS session_date,
       s.created_at AS session_timestamp, s.funnel_id, f.title AS funnel_title, f.type AS funnel_type,
       f.environment AS funnel_environment, s.funnel_version, s.country, s.city, s.origin AS traffic_source,
       CASE WHEN fs.id IS NOT NULL THEN 1 ELSE 0 END AS subscription_activated,
       CASE WHEN fs.status = 'trialing' THEN 1 ELSE 0 END AS trial_started,
       CASE WHEN fs.status = 'trialing' AND ch.id IS NOT NULL THEN 1 ELSE 0 END AS trial_converted,
       CASE WHEN ch.id IS NOT NULL AND (fs.status IS NULL OR fs.status <> 'trialing') THEN 1 ELSE 0 END
         AS direct_paid,
       CASE WHEN ch.id IS NOT NULL THEN 1 ELSE 0 END AS paid_successfully,
       CASE WHEN fs.id IS NOT NULL THEN 1 ELSE 0 END AS converted,
       ch.id IS NOT NULL AS had_purchase,
       CAST(ch.amount / 100.0 AS DECIMAL(18,2)) AS revenue_usd, ch.currency,
       (epoch_us(fs.created_at) - epoch_us(s.created_at)) / 3600000000.0 AS time_to_conversion_hours,
       fs.status AS subscription_status, ch.created AS conversion_timestamp,
       CAST(ch.created AS DATE) AS conversion_date
FROM funnel_sessions s
LEFT JOIN ps ON ps.sid = s.id
LEFT JOIN fs ON fs.psp_id = ps.id
LEFT JOIN ch ON ch.customer = ps.customer AND ch.created >= ps.created AND ch.created < ps.created + INTERVAL 1 DAY
LEFT JOIN funnels f ON f.id = s.funnel_id
"""

CONVERSION_SUMMARY_SQL = f"""
SELECT funnel_title, count(*) AS total_sessions, CAST(sum(converted) AS BIGINT) AS conversions,
       round(100.0 * sum(converted) / count(*), 2) AS conversion_rate_pct
FROM ({FUNNEL_CONVERSIONS_SQL}) GROUP BY funnel_title
"""

FUNNEL_CONVERSION_TOTALS_SQL = f"""
WITH per AS ({CONVERSION_SUMMARY_SQL})
SELECT funnel_title, false AS is_total, total_sessions, conversions, conversion_rate_pct FROM per
UNION ALL
SELECT 'TOTAL', true, CAST(sum(total_sessions) AS BIGINT), CAST(sum(conversions) AS BIGINT),
       round(100.0 * sum(conversions) / sum(total_sessions), 2) FROM per
"""

SESSION_DATE_GAPS_SQL = f"""
WITH o AS (SELECT DISTINCT CAST(created_at AS DATE) AS d FROM funnel_sessions
           WHERE created_at >= (SELECT CAST(CAST(max(created_at) AS DATE) - INTERVAL 90 DAY AS TIMESTAMP) FROM funnel_sessions)),
span AS (SELECT min(d) AS lo, max(d) AS hi FROM o)
SELECT CAST(g AS DATE) AS missing_date FROM span, generate_series(lo, hi, INTERVAL 1 DAY) t(g)
WHERE lo < hi AND CAST(g AS DATE) NOT IN (SELECT d FROM o)
"""

_KEYQ = ", ".join(f"'{q}'" for q in KEY_QUESTIONS)
ONBOARDING_ANALYTICS_SQL = f"""
WITH c AS (
  SELECT CAST(created_at AS DATE) AS date, funnel_id, element_custom_id AS question, value AS answer,
         count(DISTINCT profile_id) AS response_count
  FROM onboarding_replies
  WHERE element_custom_id IN ({_KEYQ}) AND value IS NOT NULL AND value <> ''
  GROUP BY ALL),
t AS (SELECT *, sum(response_count) OVER (PARTITION BY date, funnel_id, question) AS question_total FROM c)
SELECT t.date, t.funnel_id, f.title AS funnel_title, question, answer, response_count,
       CAST(question_total AS BIGINT) AS question_total,
       CASE WHEN question_total > 0 THEN round(response_count / question_total, 4) END AS answer_percentage
FROM t LEFT JOIN funnels f ON f.id = t.funnel_id
"""

ORIGIN_SHAPES_SQL = """
WITH s AS (SELECT CASE WHEN origin IS NULL OR origin = '' THEN 'empty'
                       WHEN contains(origin, 'utm_') THEN 'utm'
                       WHEN contains(origin, 'fbclid=') OR contains(origin, 'gclid=') OR contains(origin, 'ttclid=')
                         THEN 'click_id'
                       WHEN contains(origin, 'ad_id=') THEN 'ad_id' ELSE 'other' END AS shape
           FROM funnel_sessions)
SELECT shape, count(*) AS sessions, count(*) / sum(count(*)) OVER () AS share FROM s GROUP BY shape
"""

PSP_ID_SHAPES_SQL = """
SELECT CASE WHEN psp_id IS NULL THEN 'null' WHEN starts_with(psp_id, 'ch_') THEN 'ch_'
            WHEN starts_with(psp_id, 'pi_') THEN 'pi_' WHEN starts_with(psp_id, 'sub') THEN 'sub'
            WHEN starts_with(psp_id, 'cus') THEN 'cus' ELSE 'other' END AS shape, count(*) AS rows
FROM funnel_subscriptions GROUP BY shape
"""

ORPHAN_REFERENCES_SQL = """
SELECT 'session_funnel' AS "check", id AS child_id, funnel_id AS missing_key FROM funnel_sessions
WHERE funnel_id IS NOT NULL AND funnel_id NOT IN (SELECT id FROM funnels)
UNION ALL
SELECT 'reply_session', id, session_id FROM onboarding_replies
WHERE session_id IS NOT NULL AND session_id NOT IN (SELECT id FROM funnel_sessions)
"""
