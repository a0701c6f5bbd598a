import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.oracle import assert_same
from tidemark.plans import payments
from tidemark.sources.tables import Tables

CASES = [
    ("daily_payment_metrics", payments.run_daily_payment_metrics, payments.DAILY_PAYMENT_METRICS_SQL),
    ("charge_failure_classes", payments.run_charge_failure_classes, payments.CHARGE_FAILURE_CLASSES_SQL),
    ("intent_recovery", payments.run_intent_recovery, payments.INTENT_RECOVERY_SQL),
    ("charge_attempt_sequence", payments.run_charge_attempt_sequence, payments.CHARGE_ATTEMPT_SEQUENCE_SQL),
    ("charge_subscription_asof", payments.run_charge_subscription_asof, payments.CHARGE_SUBSCRIPTION_ASOF_SQL),
    ("trailing_chargeback_rate", payments.run_trailing_chargeback_rate, payments.TRAILING_CHARGEBACK_RATE_SQL),
    ("failure_breakdown", payments.run_failure_breakdown, payments.FAILURE_BREAKDOWN_SQL),
    ("subscription_dynamics", payments.run_subscription_dynamics, payments.SUBSCRIPTION_DYNAMICS_SQL),
    ("daily_risk_counts", payments.run_daily_risk_counts, payments.DAILY_RISK_COUNTS_SQL),
    ("risk_metrics", payments.run_risk_metrics, payments.RISK_METRICS_SQL),
    ("retry_history", payments.run_retry_history, payments.RETRY_HISTORY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, tables_dir, name, job, sql):
    assert_same(job(spark, tables_dir), tables_dir, sql)


def test_contract_columns(spark, tables_dir):
    df = payments.run_daily_payment_metrics(spark, tables_dir)
    assert [f.dataType.simpleString() for f in df.schema.fields][:6] == [
        "date", "string", "bigint", "bigint", "bigint", "decimal(18,2)"]


def test_null_intent_charges_number_as_one_sequence(spark):
    # Made-up charges: three without an intent, on different days, and a retried intent.
    rows = [("c1", None, "2025-10-01 10:00:00", "failed"), ("c2", None, "2025-10-03 10:00:00", "succeeded"),
            ("c3", None, "2025-10-02 10:00:00", "failed"), ("c4", "pi_1", "2025-10-01 10:00:00", "failed"),
            ("c5", "pi_1", "2025-10-02 10:00:00", "succeeded")]
    df = spark.createDataFrame(rows, "id string, payment_intent string, created string, status string") \
        .selectExpr("id", "payment_intent", "CAST(created AS timestamp) AS created", "status",
                    "1000L AS amount")
    got = {r["id"]: (r["attempt_number"], r["is_final_attempt"], r["intent_eventually_succeeded"])
           for r in payments.attempt_sequence(df).collect()}
    assert got == {"c1": (1, False, False), "c3": (2, False, False), "c2": (3, True, False),
                   "c4": (1, False, True), "c5": (2, True, True)}


def test_asof_initial_charge_example(spark):
    # Made-up: subscriptions on days 1 and 2, charges on days 3 and 4; both match day 2.
    subs = spark.createDataFrame(
        [("sub_1", "cus_1", "active", "2025-10-01 00:00:00"), ("sub_2", "cus_1", "active", "2025-10-02 00:00:00")],
        "id string, customer string, status string, created string").selectExpr(
        "id", "customer", "status", "CAST(created AS timestamp) AS created",
        "CAST(NULL AS timestamp) AS canceled_at", "'{}' AS metadata", "CAST(NULL AS string) AS plan")
    ch = spark.createDataFrame(
        [("ch_3", "cus_1", "2025-10-03 00:00:00"), ("ch_4", "cus_1", "2025-10-04 00:00:00"),
         ("ch_x", None, "2025-10-04 00:00:00")],
        "id string, customer string, created string").selectExpr(
        "id", "customer", "CAST(created AS timestamp) AS created", "1000L AS amount")
    got = {r["charge_id"]: (r["stripe_subscription_id"], r["is_initial_charge"], r["charge_type"])
           for r in payments.charge_subscription_asof(ch, subs).collect()}
    assert got == {"ch_3": ("sub_2", True, "Initial"), "ch_4": ("sub_2", False, "Not Initial"),
                   "ch_x": (None, None, "Not Initial")}


def test_reports_follow_the_data_past_any_date(spark, tmp_path):
    charges = Tables(spark, os.path.join(data_root(), "sf0.001")).charges
    later = charges.filter("status = 'failed' and amount not in (100, 200)").limit(1).withColumn("created", F.lit("2031-05-06 07:08:09").cast("timestamp_ntz"))
    charges.unionByName(later).write.parquet(f"{tmp_path}/charges.parquet")
    before = sum(r["failed_count"] for r in payments.failure_breakdown(charges, "2000-01-01", "2030-01-01").collect())
    assert sum(r["failed_count"] for r in payments.run_failure_breakdown(spark, str(tmp_path)).collect()) == before + 1
    assert {r["metric"]: r["current_value"] for r in payments.run_period_overview(spark, str(tmp_path)).collect()}["failed_count"] == 1
