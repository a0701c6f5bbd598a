"""Product engagement and funnel reports: course cohorts and lesson funnels, the step funnel,
conversion by a session field, user journeys and funnel performance.

Every report first reduces the large inputs to one row per entity (user and course, profile, session)
with a partial aggregation, then joins those compact tables; no report joins raw events to raw
charges, so event and charge counts never multiply each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.funnels import user_agent_source
from tidemark.functions.money import MONEY
from tidemark.functions.payments import SUCCEEDED
from tidemark.plans.funnels import conversions_with_charge
from tidemark.plans.marketing import url_param
from tidemark.sources.sinks import write_mart
from tidemark.sources.tables import Tables

LESSON_STARTED = "course_lesson_started"
LESSON_COMPLETED = "course_lesson_completed"
COURSE_COMPLETED = "course_completed"


def _prop_int(name: str) -> Column:
    return F.get_json_object("event_properties", f"$.{name}").try_cast("int")


def course_events(events: DataFrame) -> DataFrame:
    """Course events of known users with their course, lesson and time spent."""
    return (events.filter(F.col("user_id").isNotNull()
                          & F.col("event_type").isin(LESSON_STARTED, LESSON_COMPLETED, COURSE_COMPLETED))
            .select("user_id", "event_type", "event_time", _prop_int("course_id").alias("course_id"),
                    _prop_int("lesson_id").alias("lesson_id"),
                    F.get_json_object("event_properties", "$.time_spent_sec").try_cast("double").alias("time_spent_sec")))


def user_courses(ce: DataFrame) -> DataFrame:
    """One row per user and course: cohort week, whether they started and completed, last lesson done."""
    started = F.col("event_type") == LESSON_STARTED
    per = ce.groupBy("user_id", "course_id").agg(
        F.min(F.when(started, F.col("event_time"))).alias("_first_start"), F.min("event_time").alias("_first_any"),
        F.max(F.when(F.col("event_type") == COURSE_COMPLETED, True)).alias("_done"),
        F.max(F.when(F.col("event_type") == LESSON_COMPLETED, F.col("lesson_id"))).alias("_last_lesson"))
    week = F.to_date(F.date_trunc("week", F.coalesce("_first_start", "_first_any")))
    return per.select("user_id", "course_id", week.alias("cohort_week_start"),
                      F.col("_first_start").isNotNull().alias("has_start"),
                      F.coalesce("_done", F.lit(False)).alias("has_completed"), "_last_lesson")


def course_cohorts(events: DataFrame) -> DataFrame:
    """Per course and weekly cohort of first lesson start: starters, completers and completion rate."""
    uc = user_courses(course_events(events))
    g = uc.groupBy("course_id", "cohort_week_start").agg(
        F.count_if("has_start").alias("users_started"),
        F.count_if("has_completed").alias("users_completed_course"),
        F.max("_last_lesson").alias("total_lessons"))
    rate = F.when((F.col("users_completed_course") > 0) & (F.col("users_started") > 0),
                  F.col("users_completed_course") / F.col("users_started"))
    return g.select("course_id", "cohort_week_start", "users_started", "users_completed_course",
                    rate.alias("course_completion_rate"), F.col("total_lessons").cast("int"))


def lesson_funnel(events: DataFrame) -> DataFrame:
    """Per course cohort and lesson: starters, completers, completion and retention, mean time spent."""
    ce = course_events(events)
    uc = user_courses(ce)
    per_lesson = (ce.filter(F.col("event_type").isin(LESSON_STARTED, LESSON_COMPLETED))
                  .groupBy("user_id", "course_id", "lesson_id").agg(
                      F.max(F.when(F.col("event_type") == LESSON_STARTED, True)).alias("_s"),
                      F.max(F.when(F.col("event_type") == LESSON_COMPLETED, True)).alias("_c"),
                      F.sum(F.when(F.col("event_type") == LESSON_COMPLETED, F.col("time_spent_sec"))).alias("_t"),
                      F.count(F.when(F.col("event_type") == LESSON_COMPLETED, F.col("time_spent_sec"))).alias("_n")))
    # Events whose course id is missing still form a (NULL) course, as in course_cohorts.
    cohort = uc.select(F.col("user_id").alias("_u"), F.col("course_id").alias("_c_id"), "cohort_week_start")
    joined = per_lesson.join(cohort, (F.col("user_id") == F.col("_u")) & F.col("course_id").eqNullSafe(F.col("_c_id")))
    g = joined.groupBy("course_id", "cohort_week_start", "lesson_id").agg(
        F.count_if(F.col("_s")).alias("users_started"), F.count_if(F.col("_c")).alias("users_completed"),
        F.sum("_t").alias("_t"), F.sum("_n").alias("_n"))
    starters = uc.groupBy("course_id", "cohort_week_start").agg(F.count_if("has_start").alias("_cohort_started"))
    starters = starters.withColumnRenamed("course_id", "_s_course").withColumnRenamed("cohort_week_start", "_s_week")
    out = g.join(starters, F.col("course_id").eqNullSafe(F.col("_s_course"))
                 & (F.col("cohort_week_start") == F.col("_s_week")), "left")
    return out.select(
        "course_id", "cohort_week_start", "lesson_id", "users_started", "users_completed",
        F.when(F.col("users_started") > 0, F.col("users_completed") / F.col("users_started")).alias("lesson_completion_rate"),
        F.when(F.col("_cohort_started") > 0, F.col("users_started") / F.col("_cohort_started")).alias("funnel_retention_rate"),
        F.when(F.col("_n") > 0, F.col("_t") / F.col("_n")).alias("avg_time_spent_sec"))


def _in_period(ts: Column, start: str | None, end: str | None) -> Column:
    cond = F.lit(True)
    if start is not None:
        cond = cond & (ts >= F.lit(start).cast("timestamp"))
    if end is not None:
        cond = cond & (ts < F.lit(end).cast("timestamp"))
    return cond


STEP_NAMES = ("Step 1: Web Session", "Step 2: App Engagement", "Step 3: Payment")


def step_funnel(sessions: DataFrame, events: DataFrame, charges: DataFrame, ff_subs: DataFrame,
                start: str | None = None, end: str | None = None) -> DataFrame:
    """Distinct users at web session, app engagement and payment in ``[start, end)``.

    Steps are independent: each counts profiles that have a session at any time. Each step is a
    distinct set of profiles from a semi-join; the three counts are stacked into three rows.
    """
    known = sessions.filter(F.col("profile_id").isNotNull()).select(F.col("profile_id").alias("p")).distinct()
    s1 = (sessions.filter(F.col("profile_id").isNotNull() & _in_period(F.col("created_at"), start, end))
          .select(F.col("profile_id").alias("p")).distinct())
    s2 = (events.filter(F.col("user_id").isNotNull() & _in_period(F.col("event_time"), start, end))
          .select(F.col("user_id").alias("p")).distinct().join(known, "p", "left_semi"))
    paid = (charges.filter((F.col("status") == SUCCEEDED) & _in_period(F.col("created"), start, end))
            .select(F.col("id").alias("psp_id")))
    s3 = (ff_subs.filter(F.col("profile_id").isNotNull()).join(paid, "psp_id", "left_semi")
          .select(F.col("profile_id").alias("p")).distinct().join(known, "p", "left_semi"))
    counts = (s1.select(F.lit(1).alias("step_order"), "p")
              .unionByName(s2.select(F.lit(2).alias("step_order"), "p"))
              .unionByName(s3.select(F.lit(3).alias("step_order"), "p"))
              .groupBy("step_order").agg(F.count(F.lit(1)).alias("users")))
    steps = counts.sparkSession.createDataFrame([(i + 1, n) for i, n in enumerate(STEP_NAMES)],
                                                "step_order int, step string")
    one = steps.join(counts, "step_order", "left").withColumn("users", F.coalesce("users", F.lit(0)).cast("bigint"))
    # The step table has three rows, so an unpartitioned window over it is bounded.
    w = Window.orderBy("step_order")
    out = (one.withColumn("previous_step_users", F.lag("users").over(w))
           .withColumn("_first", F.first("users").over(w.rowsBetween(Window.unboundedPreceding, 0))))

    def pct(n: Column, d: Column) -> Column:
        return F.when(d > 0, F.round(F.lit(100.0) * n / d, 2))

    return out.select(F.col("step_order").cast("int"), "step", "users", "previous_step_users",
                      pct(F.col("users"), F.col("_first")).alias("pct_of_total"),
                      pct(F.col("users"), F.col("previous_step_users")).alias("step_conversion_rate"))


def profile_revenue(ff_subs: DataFrame, charges: DataFrame) -> DataFrame:
    """Per profile: succeeded charges reached through its funnel subscriptions' psp_id, each once."""
    paid = charges.filter(F.col("status") == SUCCEEDED).select(F.col("id").alias("psp_id"), "amount", "created")
    reached = (ff_subs.filter(F.col("profile_id").isNotNull()).select("profile_id", "psp_id").distinct()
               .join(paid, "psp_id"))
    return reached.groupBy("profile_id").agg(
        (F.sum("amount") / 100.0).alias("revenue"), F.count(F.lit(1)).alias("payments"),
        F.min(F.struct("created", "amount")).alias("_first"))


def conversion_by_dimension(sessions: DataFrame, events: DataFrame, charges: DataFrame, ff_subs: DataFrame,
                            group_by: str = "origin", start: str | None = None, end: str | None = None,
                            min_users: int = 10) -> DataFrame:
    """Per value of a session field: funnel users, app-engaged users, payers, rates and revenue."""
    dim = F.col(group_by).cast("string")
    users = (sessions.filter(F.col("profile_id").isNotNull() & dim.isNotNull() & (dim != "")
                             & _in_period(F.col("created_at"), start, end))
             .select(dim.alias("funnel_dimension"), "profile_id").distinct())
    engaged = events.filter(F.col("user_id").isNotNull()).select(F.col("user_id").alias("profile_id")).distinct()
    rev = profile_revenue(ff_subs, charges).select("profile_id", "revenue")
    rows = (users.join(engaged.withColumn("_e", F.lit(True)), "profile_id", "left")
            .join(rev, "profile_id", "left"))
    g = rows.groupBy("funnel_dimension").agg(
        F.count(F.lit(1)).alias("total_users"), F.count_if(F.col("_e").isNotNull()).alias("app_engaged_users"),
        F.count_if(F.col("revenue").isNotNull()).alias("paying_users"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("total_revenue"))

    def r(n: str, d: str, scale: float = 100.0) -> Column:
        return F.when(F.col(d) > 0, F.round(F.lit(scale) * F.col(n) / F.col(d), 2))

    return g.filter(F.col("total_users") >= min_users).select(
        "funnel_dimension", "total_users", "app_engaged_users", "paying_users",
        r("app_engaged_users", "total_users").alias("app_engagement_rate"),
        r("paying_users", "total_users").alias("conversion_rate"),
        r("paying_users", "app_engaged_users").alias("engaged_to_paid_rate"),
        F.round("total_revenue", 2).alias("total_revenue"),
        r("total_revenue", "paying_users", 1.0).alias("avg_revenue_per_paying_user"),
        r("total_revenue", "total_users", 1.0).alias("revenue_per_user"))


def user_journeys(sessions: DataFrame, events: DataFrame, charges: DataFrame, ff_subs: DataFrame,
                  start: str | None = None, end: str | None = None) -> DataFrame:
    """Per profile and session in ``[start, end)``: landing attribution, the profile's event counts
    and times, its revenue and first charge, and engagement and payment flags.

    Events and payments are each reduced to one row per profile before they meet the sessions, so
    neither multiplies the other.
    """
    s = sessions.filter(F.col("profile_id").isNotNull() & _in_period(F.col("created_at"), start, end)).select(
        "profile_id", F.col("id").alias("session_id"), F.col("created_at").alias("session_created_at"), "funnel_id",
        "country", *[url_param(F.col("origin"), p).alias(p) for p in ("utm_source", "utm_medium", "utm_campaign")])
    ev = events.filter(F.col("user_id").isNotNull()).groupBy(F.col("user_id").alias("profile_id")).agg(
        F.count(F.lit(1)).alias("event_count"), F.countDistinct("event_type").alias("distinct_event_types"),
        F.min("event_time").alias("first_event_at"), F.max("event_time").alias("last_event_at"))
    pay = profile_revenue(ff_subs, charges).select(
        "profile_id", F.round("revenue", 2).alias("total_revenue_usd"), "payments",
        F.col("_first.created").alias("first_charge_at"), (F.col("_first.amount") / 100.0).alias("first_charge_usd"))
    out = s.join(ev, "profile_id", "left").join(pay, "profile_id", "left")
    return out.select("*", F.col("event_count").isNotNull().alias("is_app_engaged"),
                      F.col("payments").isNotNull().alias("is_paying")) \
        .withColumn("event_count", F.coalesce("event_count", F.lit(0)).cast("bigint")) \
        .withColumn("payments", F.coalesce("payments", F.lit(0)).cast("bigint"))


def funnel_performance(sessions: DataFrame, funnels: DataFrame, psp_subs: DataFrame, ff_subs: DataFrame,
                       charges: DataFrame, events: DataFrame) -> DataFrame:
    """The report of ``performance_of`` over freshly built conversions, which are stored as it reads them several times."""
    return performance_of(write_mart(conversions_with_charge(sessions, funnels, psp_subs, ff_subs, charges), "conversions"), sessions, events)


def performance_of(conv: DataFrame, sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Per date, funnel and user-agent source over the conversion mart's rows: sessions, users,
    flag sums and rates per distinct session, revenue, mean hours to convert and app engagement.

    A session has a row for each subscription and charge that belong together. Each charge counts once in a
    group's revenue, and each profile's events once in its engagement.
    """
    ua = sessions.select(F.col("id").alias("session_id"), user_agent_source().alias("user_agent_source")).distinct()
    ev = events.filter(F.col("user_id").isNotNull()).groupBy(F.col("user_id").alias("profile_id")).agg(
        F.count(F.lit(1)).alias("_events"))
    rows = conv.join(ua, "session_id", "left").join(ev, "profile_id", "left")
    g = rows.groupBy("session_date", "funnel_id", "funnel_title", "user_agent_source").agg(
        F.countDistinct("session_id").alias("sessions"), F.countDistinct("profile_id").alias("users"),
        F.sum("subscription_activated").alias("subscriptions"), F.sum("trial_started").alias("trials"),
        F.sum("trial_converted").alias("trial_conversions"), F.sum("direct_paid").alias("direct_purchases"),
        F.sum("paid_successfully").alias("paid"), 
        F.avg("time_to_conversion_hours").alias("avg_hours_to_convert"),
        F.countDistinct(F.when(F.col("_events").isNotNull(), F.col("profile_id"))).alias("engaged_users"))
    group = ["session_date", "funnel_id", "user_agent_source"]
    paid = (rows.filter("charge_id is not null").select(*group, "charge_id", "revenue_usd").distinct()
            .groupBy(*group).agg(F.sum("revenue_usd").cast(MONEY).alias("revenue_usd")))
    engaged = (rows.filter("_events is not null").select(*group, "profile_id", "_events").distinct()
               .groupBy(*group).agg(F.sum("_events").alias("_events")))
    for once in (paid, engaged):
        once = once.select(*[F.col(c).alias(f"_g_{c}") for c in group], once.columns[-1])
        g = g.join(once, [g[c].eqNullSafe(once[f"_g_{c}"]) for c in group], "left").drop(*[f"_g_{c}" for c in group])

    def per_session(c: str) -> Column:
        return F.when(F.col("sessions") > 0, F.round(F.col(c) / F.col("sessions"), 4))

    return g.select(
        "session_date", "funnel_id", "funnel_title", "user_agent_source", "sessions", "users", "subscriptions",
        "trials", "trial_conversions", "direct_purchases", "paid",
        per_session("subscriptions").alias("subscription_rate"), per_session("paid").alias("paid_rate"),
        F.coalesce("revenue_usd", F.lit(0)).alias("revenue_usd"), F.round("avg_hours_to_convert", 2).alias("avg_hours_to_convert"),
        "engaged_users", F.when(F.col("engaged_users") > 0, F.round(F.col("_events") / F.col("engaged_users"), 2))
        .alias("events_per_engaged_user"))


# Jobs over a folder of raw tables: each takes (spark, root) and returns the result table.

def run_course_cohorts(spark, root: str) -> DataFrame:
    return course_cohorts(Tables(spark, root).app_events)


def run_lesson_funnel(spark, root: str) -> DataFrame:
    return lesson_funnel(Tables(spark, root).app_events)


def run_step_funnel(spark, root: str, start: str | None = None, end: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    return step_funnel(t.funnel_sessions, t.app_events, t.charges, t.funnel_subscriptions, start, end)


def run_conversion_by_dimension(spark, root: str, group_by: str = "origin", start: str | None = None,
                                end: str | None = None, min_users: int = 10, csv_path: str | None = None) -> DataFrame:
    """The report, also exported as CSV with a header (nothing is written for an empty report).

    It is stored first, as the export reads it more than once.
    """
    from tidemark.plans.events import export_csv
    from tidemark.session import run_dir

    t = Tables(spark, root)
    report = write_mart(conversion_by_dimension(t.funnel_sessions, t.app_events, t.charges, t.funnel_subscriptions,
                                                group_by, start, end, min_users), "conversion_report")
    export_csv(report.orderBy(F.col("total_users").desc(), "funnel_dimension"),
               csv_path or run_dir(spark, "conversion_by_dimension"))
    return report


def run_user_journeys(spark, root: str, start: str | None = None, end: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    return user_journeys(t.funnel_sessions, t.app_events, t.charges, t.funnel_subscriptions, start, end)


def run_funnel_performance(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return funnel_performance(t.funnel_sessions, t.funnels, t.psp_subscriptions, t.funnel_subscriptions,
                              t.charges, t.app_events)


# Reference SQL (DuckDB dialect, raw tables as views under their names).

_COURSE_CTES = """
WITH ce AS (
  SELECT user_id, event_type, event_time,
         TRY_CAST(json_extract_string(event_properties, '$.course_id') AS INTEGER) AS course_id,
         TRY_CAST(json_extract_string(event_properties, '$.lesson_id') AS INTEGER) AS lesson_id,
         TRY_CAST(json_extract_string(event_properties, '$.time_spent_sec') AS DOUBLE) AS time_spent_sec
  FROM app_events
  WHERE user_id IS NOT NULL AND event_type IN ('course_lesson_started', 'course_lesson_completed', 'course_completed')),
uc AS (
  SELECT user_id, course_id,
         CAST(date_trunc('week', coalesce(min(event_time) FILTER (WHERE event_type = 'course_lesson_started'),
                                          min(event_time))) AS DATE) AS cohort_week_start,
         count(*) FILTER (WHERE event_type = 'course_lesson_started') > 0 AS has_start,
         count(*) FILTER (WHERE event_type = 'course_completed') > 0 AS has_completed,
         max(lesson_id) FILTER (WHERE event_type = 'course_lesson_completed') AS last_lesson
  FROM ce GROUP BY user_id, course_id),
cc AS (
  SELECT course_id, cohort_week_start, count(*) FILTER (WHERE has_start) AS users_started,
         count(*) FILTER (WHERE has_completed) AS users_completed_course,
         max(last_lesson) AS total_lessons
  FROM uc GROUP BY course_id, cohort_week_start)
"""

COURSE_COHORTS_SQL = _COURSE_CTES + """
SELECT course_id, cohort_week_start, users_started, users_completed_course,
       CASE WHEN users_completed_course > 0 AND users_started > 0
            THEN users_completed_course / users_started END AS course_completion_rate,
       total_lessons
FROM cc"""

LESSON_FUNNEL_SQL = _COURSE_CTES + """,
pl AS (
  SELECT ce.course_id, uc.cohort_week_start, ce.lesson_id,
         count(DISTINCT ce.user_id) FILTER (WHERE ce.event_type = 'course_lesson_started') AS users_started,
         count(DISTINCT ce.user_id) FILTER (WHERE ce.event_type = 'course_lesson_completed') AS users_completed,
         avg(ce.time_spent_sec) FILTER (WHERE ce.event_type = 'course_lesson_completed') AS avg_time_spent_sec
  FROM ce JOIN uc ON uc.user_id = ce.user_id AND uc.course_id IS NOT DISTINCT FROM ce.course_id
  WHERE ce.event_type IN ('course_lesson_started', 'course_lesson_completed')
  GROUP BY ce.course_id, uc.cohort_week_start, ce.lesson_id)
SELECT pl.course_id, pl.cohort_week_start, pl.lesson_id, pl.users_started, pl.users_completed,
       CASE WHEN pl.users_started > 0 THEN pl.users_completed / pl.users_started END AS lesson_completion_rate,
       CASE WHEN cc.users_started > 0 THEN pl.users_started / cc.users_started END AS funnel_retention_rate,
       pl.avg_time_spent_sec
FROM pl LEFT JOIN cc ON cc.course_id IS NOT DISTINCT FROM pl.course_id AND cc.cohort_week_start = pl.cohort_week_start"""

STEP_FUNNEL_SQL = """
WITH known AS (SELECT DISTINCT profile_id FROM funnel_sessions WHERE profile_id IS NOT NULL),
s AS (
  SELECT 1 AS step_order, 'Step 1: Web Session' AS step, (SELECT count(DISTINCT profile_id) FROM funnel_sessions) AS users
  UNION ALL
  SELECT 2, 'Step 2: App Engagement', (SELECT count(DISTINCT user_id) FROM app_events WHERE user_id IN (SELECT profile_id FROM known))
  UNION ALL
  SELECT 3, 'Step 3: Payment', (SELECT count(DISTINCT profile_id) FROM funnel_subscriptions
      WHERE profile_id IN (SELECT profile_id FROM known)
        AND psp_id IN (SELECT id FROM charges WHERE status = 'succeeded'))),
w AS (SELECT *, lag(users) OVER (ORDER BY step_order) AS previous_step_users,
             first_value(users) OVER (ORDER BY step_order) AS first_users FROM s)
SELECT step_order, step, users, previous_step_users,
       CASE WHEN first_users > 0 THEN round(100.0 * users / first_users, 2) END AS pct_of_total,
       CASE WHEN previous_step_users > 0 THEN round(100.0 * users / previous_step_users, 2) END AS step_conversion_rate
FROM w"""

CONVERSION_BY_DIMENSION_SQL = """
WITH u AS (SELECT DISTINCT CAST(origin AS VARCHAR) AS funnel_dimension, profile_id FROM funnel_sessions
           WHERE profile_id IS NOT NULL AND origin IS NOT NULL AND origin <> ''),
e AS (SELECT DISTINCT user_id FROM app_events WHERE user_id IS NOT NULL),
reach AS (SELECT DISTINCT f.profile_id, c.id, c.amount FROM (SELECT DISTINCT profile_id, psp_id FROM funnel_subscriptions
            WHERE profile_id IS NOT NULL) f JOIN charges c ON c.id = f.psp_id AND c.status = 'succeeded'),
rev AS (SELECT profile_id, sum(amount) / 100.0 AS revenue FROM reach GROUP BY profile_id),
g AS (
  SELECT funnel_dimension, count(*) AS total_users, count(e.user_id) AS app_engaged_users,
         count(rev.revenue) AS paying_users, coalesce(sum(rev.revenue), 0) AS total_revenue
  FROM u LEFT JOIN e ON e.user_id = u.profile_id LEFT JOIN rev ON rev.profile_id = u.profile_id
  GROUP BY funnel_dimension)
SELECT funnel_dimension, total_users, app_engaged_users, paying_users,
       CASE WHEN total_users > 0 THEN round(100.0 * app_engaged_users / total_users, 2) END AS app_engagement_rate,
       CASE WHEN total_users > 0 THEN round(100.0 * paying_users / total_users, 2) END AS conversion_rate,
       CASE WHEN app_engaged_users > 0 THEN round(100.0 * paying_users / app_engaged_users, 2) END AS engaged_to_paid_rate,
       round(total_revenue, 2) AS total_revenue,
       CASE WHEN paying_users > 0 THEN round(total_revenue / paying_users, 2) END AS avg_revenue_per_paying_user,
       CASE WHEN total_users > 0 THEN round(total_revenue / total_users, 2) END AS revenue_per_user
FROM g WHERE total_users >= 10"""
