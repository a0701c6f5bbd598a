"""Engagement reports against reference SQL, and journeys and funnel performance against invariants."""

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tidemark.plans import engagement, funnels
from tidemark.sources.tables import Tables

CASES = [
    ("course_cohorts", engagement.run_course_cohorts, engagement.COURSE_COHORTS_SQL),
    ("lesson_funnel", engagement.run_lesson_funnel, engagement.LESSON_FUNNEL_SQL),
    ("step_funnel", engagement.run_step_funnel, engagement.STEP_FUNNEL_SQL),
    ("conversion_by_dimension", engagement.run_conversion_by_dimension, engagement.CONVERSION_BY_DIMENSION_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, tables_dir, name, job, sql):
    assert_same(job(spark, tables_dir), tables_dir, sql)


def test_conversion_by_dimension_writes_csv(spark, tables_dir, tmp_path):
    path = str(tmp_path / "report")
    report = engagement.run_conversion_by_dimension(spark, tables_dir, min_users=1, csv_path=path)
    n = report.count()
    if n:
        back = spark.read.option("header", True).csv(path)
        assert back.count() == n and back.columns == report.columns


def test_conversion_by_dimension_is_computed_once(spark, tables_dir, tmp_path):
    for min_users in (1, 10**9):
        path = tmp_path / f"report-{min_users}"
        report = engagement.run_conversion_by_dimension(spark, tables_dir, min_users=min_users, csv_path=str(path))
        assert not [f for f in report.inputFiles() if tables_dir in f]
        assert path.exists() == (report.count() > 0)


def test_cohort_of_user_without_start_is_first_course_event(spark):
    # Made-up course events: u1 completes before starting (cohort by first start), u2 never starts.
    rows = [("u1", "course_lesson_completed", "2025-03-03 10:00:00", '{"course_id": 1, "lesson_id": 2, "time_spent_sec": 30}'),
            ("u1", "course_lesson_started", "2025-03-12 10:00:00", '{"course_id": "1", "lesson_id": 1}'),
            ("u1", "course_lesson_started", "2025-03-12 11:00:00", '{"course_id": 1, "lesson_id": 1}'),
            ("u2", "course_completed", "2025-03-05 10:00:00", '{"course_id": 1}'),
            (None, "course_lesson_started", "2025-03-05 10:00:00", '{"course_id": 1, "lesson_id": 1}')]
    ev = spark.createDataFrame(rows, "user_id string, event_type string, event_time string, event_properties string") \
        .withColumn("event_time", F.col("event_time").cast("timestamp"))
    got = {(r.course_id, str(r.cohort_week_start)): (r.users_started, r.users_completed_course, r.total_lessons)
           for r in engagement.course_cohorts(ev).collect()}
    assert got == {(1, "2025-03-10"): (1, 0, 2), (1, "2025-03-03"): (0, 1, None)}
    lf = {(r.lesson_id, str(r.cohort_week_start)): (r.users_started, r.users_completed, r.avg_time_spent_sec)
          for r in engagement.lesson_funnel(ev).collect()}
    assert lf == {(1, "2025-03-10"): (1, 0, None), (2, "2025-03-10"): (0, 1, 30.0)}


def test_journeys_one_row_per_session_in_period(spark, tables_dir):
    t = Tables(spark, tables_dir)
    j = engagement.run_user_journeys(spark, tables_dir)
    assert j.count() == t.funnel_sessions.filter(F.col("profile_id").isNotNull()).count()
    assert j.filter(F.col("is_paying") & (F.col("total_revenue_usd") <= 0)).count() == 0


def test_funnel_performance_counts(spark, tables_dir):
    t = Tables(spark, tables_dir)
    perf = engagement.run_funnel_performance(spark, tables_dir)
    paid = funnels.converted_charges(t.funnel_sessions, t.funnels, t.psp_subscriptions, t.funnel_subscriptions, t.charges)
    assert perf.agg(F.sum("revenue_usd")).first()[0] == paid.agg(F.sum("revenue_usd")).first()[0]
    assert perf.agg(F.sum("sessions")).first()[0] == t.funnel_sessions.select("id").distinct().count()
    assert perf.filter(F.col("engaged_users") > F.col("users")).count() == 0
