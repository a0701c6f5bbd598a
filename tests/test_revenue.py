import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tidemark.plans import revenue

CASES = [
    ("subscription_first_charge", revenue.run_subscription_first_charge, revenue.SUBSCRIPTION_FIRST_CHARGE_SQL),
    ("credit_charge_once", revenue.run_credit_charge_once, revenue.CREDIT_CHARGE_ONCE_SQL),
    ("new_subscriptions", revenue.run_new_subscriptions, revenue.NEW_SUBSCRIPTIONS_SQL),
    ("session_recovery", revenue.run_session_recovery, revenue.SESSION_RECOVERY_SQL),
    ("search_payments", revenue.run_search_payments, revenue.SEARCH_PAYMENTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, tables_dir, name, job, sql):
    assert_same(job(spark, tables_dir), tables_dir, sql)


def test_refund_details_counts_succeeded_and_takes_latest_reason(spark):
    # Made-up refunds: a pending refund is the latest one, a failed one is ignored in the sums,
    # two refunds share a time (the greater id wins), and a charge with no succeeded refund is absent.
    rows = [("r1", "ch1", 500, "succeeded", "duplicate", "2025-01-01 00:00:00"),
            ("r2", "ch1", 300, "succeeded", "fraudulent", "2025-01-02 00:00:00"),
            ("r3", "ch1", 900, "pending", "requested_by_customer", "2025-01-03 00:00:00"),
            ("r4", "ch2", 100, "succeeded", "a", "2025-01-05 00:00:00"),
            ("r5", "ch2", 100, "failed", "b", "2025-01-05 00:00:00"),
            ("r6", "ch3", 700, "failed", "c", "2025-01-06 00:00:00"),
            ("r7", "ch4", 250, "succeeded", None, None)]
    df = spark.createDataFrame(rows, "id string, charge string, amount bigint, status string, reason string, "
                                     "created string").withColumn("created", F.col("created").cast("timestamp"))
    got = {r.charge_id: r for r in revenue.refund_details(df).collect()}
    assert set(got) == {"ch1", "ch2", "ch4"}
    assert (got["ch1"].refund_count, float(got["ch1"].total_refund_amount_usd)) == (2, 8.0)
    assert str(got["ch1"].latest_refund_date) == "2025-01-02 00:00:00"
    assert got["ch1"].latest_refund_reason == "requested_by_customer"
    assert got["ch2"].latest_refund_reason == "b"
    assert got["ch4"].latest_refund_date is None and float(got["ch4"].total_refund_amount_usd) == 2.5
