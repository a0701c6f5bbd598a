import pytest

from tests.oracle import assert_same
from tidemark.plans import funnels

CASES = [
    ("user_agent_source", funnels.run_user_agent_source, funnels.USER_AGENT_SOURCE_SQL),
    ("first_session_per_profile", funnels.run_first_session_per_profile, funnels.FIRST_SESSION_PER_PROFILE_SQL),
    ("funnel_conversions", funnels.run_funnel_conversions, funnels.FUNNEL_CONVERSIONS_SQL),
    ("conversion_summary", funnels.run_conversion_summary, funnels.CONVERSION_SUMMARY_SQL),
    ("funnel_conversion_totals", funnels.run_funnel_conversion_totals, funnels.FUNNEL_CONVERSION_TOTALS_SQL),
    ("session_date_gaps", funnels.run_session_date_gaps, funnels.SESSION_DATE_GAPS_SQL),
    ("onboarding_analytics", funnels.run_onboarding_analytics, funnels.ONBOARDING_ANALYTICS_SQL),
    ("origin_shapes", funnels.run_origin_shapes, funnels.ORIGIN_SHAPES_SQL),
    ("psp_id_shapes", funnels.run_psp_id_shapes, funnels.PSP_ID_SHAPES_SQL),
    ("orphan_references", funnels.run_orphan_references, funnels.ORPHAN_REFERENCES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, tables_dir, name, job, sql):
    assert_same(job(spark, tables_dir), tables_dir, sql)


def test_session_date_gaps_finds_planted_gap(spark):
    # Made-up sessions on days 1, 2 and 5 of a month.
    df = spark.createDataFrame([("a", "2025-12-01 10:00:00"), ("b", "2025-12-02 10:00:00"),
                                ("c", "2025-12-05 23:59:59")], "id string, created_at string") \
        .selectExpr("id", "CAST(created_at AS timestamp) AS created_at")
    got = sorted(str(r["missing_date"]) for r in funnels.session_date_gaps(df, "2025-12-31", 90).collect())
    assert got == ["2025-12-03", "2025-12-04"]
