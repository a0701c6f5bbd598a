import pytest

from tests.oracle import assert_same
from tidemark.plans import ads

CASES = [
    ("ad_action_sums", ads.run_ad_action_sums, ads.AD_ACTION_SUMS_SQL),
    ("ad_daily_stats", ads.run_ad_daily_stats, ads.AD_DAILY_STATS_SQL),
    ("action_totals", ads.run_action_totals, ads.ACTION_TOTALS_SQL),
    ("top_action_types", ads.run_top_action_types, ads.TOP_ACTION_TYPES_SQL),
    ("action_breakdown", ads.run_action_breakdown, ads.ACTION_BREAKDOWN_SQL),
    ("ad_name_variants", ads.run_ad_name_variants, ads.AD_NAME_VARIANTS_SQL),
    ("ad_family_totals", ads.run_ad_family_totals, ads.AD_FAMILY_TOTALS_SQL),
    ("compare_action_aliases", ads.run_compare_action_aliases, ads.COMPARE_ACTION_ALIASES_SQL),
    ("ad_kpis", ads.run_ad_kpis, ads.AD_KPIS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, tables_dir, name, job, sql):
    assert_same(job(spark, tables_dir), tables_dir, sql)


def test_action_sums_ignore_aliases_and_bad_values(spark):
    # Made-up statistics rows: aliases, a non-numeric value, a NULL array.
    df = spark.createDataFrame(
        [("a1", "2025-10-01", [("purchase", "2"), ("omni_purchase", "2"), ("lead", "x")],
          [("omni_purchase", "5.5"), ("purchase", "6")], None, []),
         ("a2", "2025-10-01", None, None, None, None)],
        "ad_id string, date_start string, actions array<struct<action_type:string,value:string>>, "
        "cost_per_action_type array<struct<action_type:string,value:string>>, "
        "video_15_sec_watched_actions array<struct<action_type:string,value:string>>, "
        "cost_per_thruplay array<struct<action_type:string,value:string>>")
    got = {r["ad_id"]: r for r in ads.ad_action_sums(df).collect()}
    assert got["a1"]["purchases"] == 2.0 and got["a1"]["leads"] == 0.0
    assert got["a1"]["cost_per_purchase"] == 5.5 and got["a1"]["cost_per_thruplay"] is None
    assert got["a2"]["purchases"] == 0.0 and got["a2"]["cost_per_lead"] is None


def test_distinct_values_limit(spark, sf_dir):
    df = ads.run_distinct_campaign_names(spark, sf_dir)
    vals = [r["value"] for r in df.orderBy("rank").collect()]
    assert vals == sorted(vals) and len(vals) == len(set(vals))
