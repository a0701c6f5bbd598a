"""Fraud and chargeback alerts: the next load's slice and how many chargebacks an alert preceded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.money import TEST_AMOUNTS, safe_ratio
from tidemark.functions.payments import card_brand
from tidemark.plans.ingest import DEFAULT_MERCHANT_ID
from tidemark.plans.loads import stored_max
from tidemark.session import run_dir
from tidemark.sources import tap
from tidemark.sources.sinks import read_keyed, upsert_keyed
from tidemark.sources.tables import Tables

FIRST_ALERT_DATE = "2024-01-01"


def alert_slice(alerts: DataFrame, bookmark: str | None, start_date: str = FIRST_ALERT_DATE, today: str | None = None) -> DataFrame:
    """Alerts created from the bookmark's date (``start_date`` without one) to ``today``, both included."""
    first = F.lit(bookmark or start_date).cast("timestamp").cast("date")
    last = F.lit(today).cast("date") if today else F.current_date()
    return alerts.filter(F.to_date("created_at").between(first, last))


def named_charges(fraud_alerts: DataFrame, chargeback_alerts: DataFrame) -> DataFrame:
    """The ``charge`` that each alert names and when it was raised; NULL where the time can't be read."""
    return fraud_alerts.select(F.col("transaction_id").alias("charge"), F.col("created_at").alias("alerted_at")).unionByName(
        chargeback_alerts.select(F.col("charge_id").alias("charge"),
                                 F.try_to_timestamp("created_at", F.lit("yyyy-MM-dd HH:mm:ss")).alias("alerted_at")))


def alert_coverage(disputes: DataFrame, charges: DataFrame, fraud_alerts: DataFrame, chargeback_alerts: DataFrame) -> DataFrame:
    """Chargebacks per card brand and week, and the share whose charge had an alert before the dispute.

    Only each charge's first alert matters, so alerts are reduced to one row per charge before the join.
    """
    alerts = named_charges(fraud_alerts, chargeback_alerts)
    first = alerts.filter("charge is not null").groupBy("charge").agg(F.min("alerted_at").alias("alerted_at"))
    paid = charges.select(F.col("id").alias("charge"), F.col("amount").alias("charge_amount"), "payment_method_details")
    found = (disputes.select("charge", "created").join(paid, "charge", "left")
             .filter(~F.coalesce(F.col("charge_amount").isin(*TEST_AMOUNTS), F.lit(False))).join(first, "charge", "left"))
    weeks = found.groupBy(card_brand().alias("card_brand"), F.to_date(F.date_trunc("week", "created")).alias("week_start")).agg(
        F.count("*").alias("chargebacks"), F.count_if(F.col("alerted_at") < F.col("created")).alias("alerted_chargebacks"))
    return weeks.withColumn("alert_share", safe_ratio(F.col("alerted_chargebacks"), F.col("chargebacks")))


def run_incremental_alert_slice(spark, root: str, bookmark: str | None = None, start_date: str = FIRST_ALERT_DATE,
                                today: str | None = None, stored_path: str | None = None) -> DataFrame:
    """Upsert the slice into the alerts stored at ``stored_path`` (default: a new table) and return it.

    Without a ``bookmark`` the load continues from the latest alert stored there.
    """
    alerts = tap.fraud_alerts(Tables(spark, root).tap_messages, DEFAULT_MERCHANT_ID)
    path = stored_path or run_dir(spark, "alerts")
    since = bookmark or stored_max(read_keyed(spark, path, alerts.schema), "created_at")
    selected = alert_slice(alerts, since, start_date, today)
    upsert_keyed(selected, path, ["alert_id"])
    return selected.drop("line_id")


def run_alert_coverage(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return alert_coverage(t.disputes, t.charges, tap.fraud_alerts(t.tap_messages, DEFAULT_MERCHANT_ID), tap.chargeback_alerts(t.tap_messages))
