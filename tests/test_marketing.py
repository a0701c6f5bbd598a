"""Campaign and ad matching against reference SQL; the attribution mart and its reports against
invariants over the same tables and hand-built rows."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tidemark.plans import installs, marketing
from tidemark.sources.tables import Tables

CASES = [
    ("campaign_match", marketing.run_campaign_match, marketing.CAMPAIGN_MATCH_SQL),
    ("match_ads_from_origin", marketing.run_match_ads_from_origin, marketing.MATCH_ADS_FROM_ORIGIN_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, tables_dir, name, job, sql):
    assert_same(job(spark, tables_dir), tables_dir, sql)


def test_encoded_name_match_is_exact(spark):
    # Made-up campaigns: two share an encoded name (the later one wins), one is matched by id.
    camps = spark.createDataFrame(
        [("1", "A, B", "o1", "2025-01-01T00:00:00+0000"), ("2", "A, B", "o2", "2025-02-01T00:00:00+0000"),
         ("3", "Spring sale", "o3", None), ("4", None, "o4", None)],
        "id string, name string, objective string, created_time string")
    vals = spark.createDataFrame([("p1", "A%2C+B"), ("p2", "A, B"), ("p3", "3"), ("p4", "Spring+sale"), ("p5", None)],
                                 "profile_id string, utm_campaign string")
    got = {r.profile_id: r.facebook_campaign_id
           for r in marketing.match_campaigns(vals, "utm_campaign", camps).collect()}
    assert got == {"p1": "2", "p2": None, "p3": "3", "p4": "3", "p5": None}


def test_url_param_takes_first_occurrence_undecoded(spark):
    # Made-up landing URLs.
    df = spark.createDataFrame([("https://x/?utm_source=fb&fbad_id=9&ad_id=7",), ("https://x/?a=1",), (None,),
                                ("https://x/?utm_campaign=A%2C+B",)], "u string")
    got = [(r.s, r.a, r.c) for r in df.select(marketing.url_param(F.col("u"), "utm_source").alias("s"),
                                              marketing.url_param(F.col("u"), "ad_id").alias("a"),
                                              marketing.url_param(F.col("u"), "utm_campaign").alias("c")).collect()]
    assert got == [("fb", "9", None), (None, None, None), (None, None, None), (None, None, "A%2C+B")]


@pytest.fixture(scope="module")
def attribution(spark, tables_dir):
    df = marketing.attribution_of(Tables(spark, tables_dir)).cache()
    yield df
    df.unpersist()


def test_attribution_covers_production_sessions_and_credits_once(spark, tables_dir, attribution):
    t = Tables(spark, tables_dir)
    prod = (t.funnel_sessions.join(t.funnels.filter(F.col("environment") == "prod").select(F.col("id").alias("funnel_id")),
                                   "funnel_id").select("id").distinct())
    assert attribution.select("session_id").distinct().count() == prod.count()
    credited = attribution.filter(F.col("revenue_usd").isNotNull())
    assert credited.count() == credited.select("charge_id").distinct().count()


def test_dominant_funnel_and_breakdown_agree_with_attribution(spark, attribution):
    dom = marketing.dominant_funnel_per_campaign(attribution)
    campaigns = attribution.filter(F.col("facebook_campaign_id").isNotNull()).select("facebook_campaign_id").distinct()
    assert dom.count() == campaigns.count()
    assert dom.filter(F.col("funnel_sessions") > F.col("campaign_sessions")).count() == 0
    br = marketing.revenue_breakdown(attribution)
    sessions = attribution.select("session_id").distinct().count()
    total = attribution.agg(F.coalesce(F.sum("revenue_usd"), F.lit(0))).first()[0]
    for dim in ("billing_interval", "has_campaign", "has_charge", "utm_source_medium"):
        rows = br.filter(F.col("dimension") == dim)
        assert float(rows.agg(F.sum("revenue_usd")).first()[0] or 0) == pytest.approx(float(total))
        if dim in ("has_campaign", "utm_source_medium"):
            assert rows.agg(F.sum("sessions")).first()[0] == sessions


def test_performance_keeps_spend_and_attributed_revenue(spark, tables_dir, attribution):
    t = Tables(spark, tables_dir)
    perf = marketing.marketing_performance(t.ad_insights, t.ad_campaigns, t.ad_sets, t.ads, attribution)
    from tidemark.plans.ads import ad_daily_stats
    spend = ad_daily_stats(t.ad_insights).agg(F.sum("spend_usd")).first()[0] or 0
    assert float(perf.agg(F.sum("spend_usd")).first()[0] or 0) == pytest.approx(float(spend))
    rev = attribution.filter(F.col("facebook_campaign_id").isNotNull()).agg(F.sum("revenue_usd")).first()[0] or 0
    assert float(perf.agg(F.sum("revenue_usd")).first()[0] or 0) == pytest.approx(float(rev), abs=0.001)
    rep = marketing.creative_report(perf)
    assert rep.count() == perf.filter(F.col("ad_name").isNotNull()).select("ad_name").distinct().count()


def test_performance_keeps_all_installs(spark, tables_dir, attribution):
    t = Tables(spark, tables_dir)
    days = installs.install_stats(t.installs)
    tables = (t.ad_insights, t.ad_campaigns, t.ad_sets, t.ads, attribution)
    perf, without = marketing.marketing_performance(*tables, days), marketing.marketing_performance(*tables)
    sums = lambda df: tuple(map(float, df.agg(F.sum("installs"), F.sum("install_cost_usd")).first()))
    assert sums(perf) == pytest.approx(sums(days))
    assert perf.agg(F.sum("spend_usd"), F.sum("revenue_usd"), F.sum("clicks")).first() == without.agg(F.sum("spend_usd"), F.sum("revenue_usd"), F.sum("clicks")).first()
    placed = perf.filter("installs > 0 AND facebook_campaign_id IS NOT NULL").select("date", "facebook_ad_id")
    assert placed.exceptAll(days.select("date", "ad_id")).count() == 0


def test_performance_puts_campaign_day_results_on_the_first_ad(spark):
    # Made-up statistics: two ads of campaign c1 on one day; attributed sessions on that day (one of
    # them unpaid), on a day without statistics, and without a campaign. Ad a1 was renamed since.
    arr = "array<struct<action_type:string,value:string>>"
    ins = spark.createDataFrame(
        [("a1", "2025-01-01", "s1", "c1", "3", "10", "1", [("video_view", "5")], None, "Old"),
         ("a2", "2025-01-01", "s1", "c1", "1", "10", "1", None, None, "Other")],
        f"ad_id string, date_start string, adset_id string, campaign_id string, spend string, impressions string, "
        f"clicks string, actions {arr}, video_15_sec_watched_actions {arr}, ad_name string")
    for c in ("unique_clicks", "campaign_name", "adset_name"):
        ins = ins.withColumn(c, F.lit(None).cast("string"))
    ins = ins.withColumn("cost_per_action_type", F.lit(None).cast(arr)).withColumn("cost_per_thruplay", F.lit(None).cast(arr))
    columns = "id string, name string, objective string, status string, created_time string, campaign_id string"
    camps = spark.createDataFrame([("c1", "Camp", "SALES", "ACTIVE", None, None)], columns)
    ads = spark.createDataFrame([("a1", "New", None, "PAUSED", None, "c1")], columns)
    attr = spark.createDataFrame(
        [("x1", "p1", "2025-01-01", "c1", 8.33), ("x4", "p1", "2025-01-01", "c1", None), ("x2", "p2", "2025-01-02", "c1", 2.0),
         ("x3", "p3", "2025-01-01", None, 5.0)],
        "session_id string, profile_id string, session_date string, facebook_campaign_id string, revenue_usd double"
    ).withColumn("session_date", F.col("session_date").cast("date")).withColumn("funnel_id", F.lit("f")).withColumn("funnel_title", F.lit("F"))
    perf = marketing.marketing_performance(ins, camps, camps.limit(0), ads, attr)
    got = {(str(r.date), r.facebook_ad_id): (float(r.revenue_usd), r.conversions, r.attributed_profiles, r.attributed_users, r.campaign_status)
           for r in perf.collect()}
    assert got == {("2025-01-01", "a1"): (8.33, 1, 2, 1, "ACTIVE"), ("2025-01-01", "a2"): (0.0, 0, 0, 0, "ACTIVE"),
                   ("2025-01-02", None): (2.0, 1, 1, 1, "ACTIVE")}
    report = {r.ad_name: r.hook_rate for r in marketing.creative_report(perf).collect()}
    assert report == {"New": 0.5, "Other": 0.0}


def test_attribution_takes_plan_terms_and_credits_production_sessions(spark, tables_dir):
    # Made-up rows: two subscriptions share one charge; the earlier session is in a test funnel, and
    # the only funnel subscription is a sandbox one with other billing terms.
    t = Tables(spark, tables_dir)

    def rows(table, *values):
        schema = getattr(t, table).schema
        return spark.createDataFrame([tuple(v.get(f.name) for f in schema) for v in values], schema)

    at = lambda minute: datetime(2025, 1, 1, 12, minute)
    funnels = rows("funnels", {"id": "live", "environment": "prod"}, {"id": "trial", "environment": "dev"})
    sessions = rows("funnel_sessions", {"id": "S1", "funnel_id": "trial", "created_at": at(0)}, {"id": "S2", "funnel_id": "live", "created_at": at(1)})
    plan = '{"interval": "month", "interval_count": 3, "currency": "usd"}'
    subs = rows("psp_subscriptions", *[{"id": f"sub{i}", "customer": "c", "created": at(2), "plan": plan,
                                        "metadata": f'{{"ff_session_id": "S{i}"}}'} for i in (1, 2)])
    charges = rows("charges", {"id": "ch", "customer": "c", "amount": 999, "status": "succeeded", "refunded": False,
                               "description": "Subscription creation", "created": at(2)})
    sandbox = rows("funnel_subscriptions", {"id": "f", "psp_id": "sub2", "sandbox": True, "billing_interval": "week", "created_at": at(2)})
    got = marketing.marketing_attribution(sessions, funnels, subs, charges, sandbox, t.app_events.limit(0), t.ad_campaigns.limit(0)).collect()
    assert [(r.session_id, float(r.revenue_usd), r.billing_interval, int(r.billing_interval_count), r.funnel_subscription_id) for r in got] == [
        ("S2", 9.99, "month", 3, None)]
