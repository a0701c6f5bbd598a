"""Ad staging and statistics checks: staged tables and reconciliations against reference SQL, feed
agreement and restatement against hand-built rows."""

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tidemark.plans import staging
from tidemark.sources.tables import Tables

AS_OF = "2026-01-01 00:00:00"

STAGED = [
    ("stage_campaigns", lambda t: staging.stage_campaigns(t.ad_campaigns, AS_OF), staging.STAGE_CAMPAIGNS_SQL),
    ("stage_adsets", lambda t: staging.stage_adsets(t.ad_sets, AS_OF), staging.STAGE_ADSETS_SQL),
    ("stage_ads", lambda t: staging.stage_ads(t.ads, AS_OF), staging.STAGE_ADS_SQL),
]


@pytest.mark.parametrize("name,build,sql", STAGED, ids=[c[0] for c in STAGED])
def test_staged_tables_match_reference_sql(spark, tables_dir, name, build, sql):
    assert_same(build(Tables(spark, tables_dir)), tables_dir, sql)


CHECKS = [
    ("reconcile_spend", staging.run_reconcile_spend, staging.RECONCILE_SPEND_SQL),
    ("missing_ad_days", staging.run_missing_ad_days, staging.MISSING_AD_DAYS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CHECKS, ids=[c[0] for c in CHECKS])
def test_checks_match_reference_sql(spark, tables_dir, name, job, sql):
    assert_same(job(spark, tables_dir), tables_dir, sql)


def test_stage_writes_and_replaces(spark, tables_dir, tmp_path):
    path = str(tmp_path / "campaigns")
    first = staging.run_stage_campaigns(spark, tables_dir, AS_OF, path=path).count()
    again = staging.run_stage_campaigns(spark, tables_dir, AS_OF, path=path)
    assert again.count() == first
    ids = sorted(r.id for r in again.collect())
    assert ids == list(range(1, first + 1))


def test_row_ids_follow_text_order_across_buckets(spark):
    # Made-up ids spread over several prefix buckets, including ids shorter than the prefix.
    ids = ["9", "10", "1000000", "100000a", "2", "20000001", "200000", "abc", "Abc", None]
    df = spark.createDataFrame([(i, "x", "a") for i in ids], "id string, account_id string, name string")
    df = df.select("id", "account_id", "name", *[F.lit(None).cast("string").alias(c) for c in
                                                   ("objective", "status", "effective_status",
                                                    "created_time", "updated_time")])
    got = [r.facebook_campaign_id for r in staging.stage_campaigns(df, AS_OF).orderBy("id").collect()]
    assert got == sorted(i for i in ids if i is not None)


def test_statistics_layout_defaults_and_rates(spark, tables_dir):
    t = Tables(spark, tables_dir)
    out = staging.stage_ad_statistics(t.ad_insights, AS_OF)
    raw_dated = t.ad_insights.filter(F.col("date_start").isNotNull()).count()
    assert out.count() == raw_dated
    assert sorted(r.id for r in out.select("id").collect()) == list(range(1, raw_dated + 1))
    bad = out.filter(F.col("spend").isNull() | F.col("impressions").isNull() | (F.col("cpc") == 0)
                     | (F.col("cpm") == 0) | (F.col("ctr") == 0) | (F.col("hook_rate") < 0)).count()
    assert bad == 0


def test_agreement_summary(spark):
    # Made-up daily totals: day 1 matches, day 2 differs in spend, day 3 only in the old feed,
    # day 4 only in the new one.
    old = spark.createDataFrame([(1, 10.0, 100), (2, 5.0, 50), (3, 1.0, 10)], "date int, spend double, impressions int")
    new = spark.createDataFrame([(1, 10.0, 100), (2, 7.5, 50), (4, 9.0, 9)], "date int, spend double, impressions int")
    (r,) = staging.agreement_summary(old, new, "date", ["spend", "impressions"]).collect()
    assert (r.old_days, r.new_days, r.shared_days, r.matching_days) == (3, 3, 2, 1)
    assert (r.spend_diff_total, r.spend_differing_days) == (2.5, 1)
    assert (r.impressions_diff_total, r.impressions_differing_days) == (0, 0)
    assert r.matching_pct == 33.33


def test_restate_recent_replaces_window_keys_and_keeps_the_rest(spark):
    # Made-up stored and re-read statistics around an as-of day of 2025-03-10 with a 7-day window.
    cols = "ad_id string, date_start string, spend string"
    stored = spark.createDataFrame([("a", "2025-03-01", "1"), ("a", "2025-03-05", "2"), ("b", "2025-03-09", "3"),
                                    ("c", "2025-03-10", "4")], cols)
    fresh = spark.createDataFrame([("a", "2025-03-01", "100"), ("a", "2025-03-05", "20"), ("b", "2025-03-09", "30"),
                                   ("b", "2025-03-09", "31"), ("d", "2025-03-08", "5"), ("e", "2025-03-11", "6")],
                                  cols)
    got = sorted(tuple(r) for r in staging.restate_recent(stored, fresh, "2025-03-10", 7).collect())
    assert got == [("a", "2025-03-01", "1"), ("a", "2025-03-05", "20"), ("b", "2025-03-09", "30"),
                   ("b", "2025-03-09", "31"), ("c", "2025-03-10", "4"), ("d", "2025-03-08", "5")]


def test_restate_job_over_unchanged_source_keeps_every_row(spark, tables_dir):
    raw = Tables(spark, tables_dir).ad_insights
    out = staging.run_restate_recent_insights(spark, tables_dir)
    assert out.count() == raw.count()
    assert out.exceptAll(raw).count() == 0


def test_feed_agreement_runs_to_one_row(spark, tables_dir):
    (r,) = staging.run_feed_agreement(spark, tables_dir).collect()
    assert r.shared_days == r.old_days == r.new_days


def test_statistics_row_ids_follow_date_then_ad(spark, tables_dir):
    out = staging.stage_ad_statistics(Tables(spark, tables_dir).ad_insights, AS_OF)
    rows = [(r.date, r.facebook_ad_id) for r in out.orderBy("id").select("date", "facebook_ad_id").collect()]

    def key(x):
        d, a = x
        return (d is not None, d or 0, a is not None, a or "")
    assert rows == sorted(rows, key=key)


def test_feeds_with_a_changed_day_disagree_there(spark, tables_dir):
    new = Tables(spark, tables_dir).ad_insights
    day = new.agg(F.max("date_start")).first()[0]
    old = new.withColumn("clicks", F.when(F.col("date_start") == day, "1000000").otherwise(F.col("clicks")))  # a made-up error
    (same,), (r,) = staging.feed_agreement(new, new).collect(), staging.feed_agreement(old, new).collect()
    assert (same.clicks_differing_days, r.clicks_differing_days, r.impressions_differing_days) == (0, 1, 0)
    assert r.matching_days == same.matching_days - 1 and r.clicks_diff_total < 0
