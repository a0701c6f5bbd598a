"""Master charge table, daily payment health and the consistency check against invariants that tie
them to the raw charges."""

import pytest
from pyspark.sql import functions as F

from tidemark.functions.payments import real_charges
from tidemark.plans import master
from tidemark.plans.funnels import converted_charges
from tidemark.sources.tables import Tables


@pytest.fixture(scope="module")
def mc(spark, tables_dir):
    df = master.run_master_charges(spark, tables_dir).cache()
    yield df
    df.unpersist()


def test_one_row_per_non_test_charge(spark, tables_dir, mc):
    real = real_charges(Tables(spark, tables_dir).charges)
    assert mc.count() == real.count()
    assert mc.select("charge_id").distinct().count() == real.select("id").distinct().count()


def test_organic_means_no_funnel_subscription(mc):
    assert mc.filter(F.col("is_organic") & F.col("ff_subscription_id").isNotNull()).count() == 0
    assert mc.filter(F.col("first_session_id").isNotNull() & F.col("profile_id").isNull()).count() == 0


def test_payments_daily_adds_up_to_master(spark, tables_dir, mc):
    daily = master.run_payments_daily(spark, tables_dir)
    tot = daily.agg(F.sum("total_attempts"), F.sum("successful_payments"), F.sum("gross_revenue_usd")).first()
    ok = mc.filter(F.col("status") == "succeeded")
    assert tot[0] == mc.count()
    assert tot[1] == ok.count()
    assert float(tot[2] or 0) == pytest.approx(float(ok.agg(F.sum("amount_usd")).first()[0] or 0))
    assert daily.filter((F.col("success_rate") > 1) | (F.col("recovery_rate") > 1)).count() == 0


def test_consistency_has_no_gap_between_master_and_daily(spark, tables_dir):
    rows = {r.source: r for r in master.run_revenue_consistency(spark, tables_dir).collect()}
    assert set(rows) == {"master_charges", "payments_daily", "funnel_conversions"}
    assert rows["payments_daily"].payments_gap == 0 and float(rows["payments_daily"].revenue_gap_usd) == 0.0
    assert rows["master_charges"].payments_gap == 0


def test_consistency_counts_each_charge_once(spark, tables_dir):
    t = Tables(spark, tables_dir)
    conv = converted_charges(t.funnel_sessions, t.funnels, t.psp_subscriptions, t.funnel_subscriptions, t.charges)
    assert conv.count() == conv.select("charge_id").distinct().count()


def test_order_value_per_attempt_includes_failed_amounts(spark):
    # Made-up attempts of one intent: a failed 30.00, then a successful 10.00.
    dims = {"date": "2025-01-01", "funnel_name": None, "card_country": None, "card_brand": "visa", "description": "d"}
    rows = [(*dims.values(), status, amount, 0, False, category, "pi", created)
            for status, amount, category, created in (("failed", 3000, "card_declined", 1), ("succeeded", 1000, None, 2))]
    attempts = spark.createDataFrame(rows, "date string, funnel_name string, card_country string, card_brand string, description string, status string, "
                                     "amount long, amount_refunded long, refunded boolean, failure_category string, payment_intent string, created long")
    r = master.payments_daily(attempts).first()
    assert (float(r.avg_order_value_per_attempt), float(r.avg_order_value_per_success), float(r.failed_revenue_usd), r.failures_card_declined) == (20.0, 10.0, 30.0, 1)
