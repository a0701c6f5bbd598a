"""Work lists for chargebacks: charges to refund before one comes, and evidence for those that await an answer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.money import cents_to_usd
from tidemark.functions.payments import SUCCEEDED, flatten_subscription_json, real_charges
from tidemark.operators.temporal import count_until
from tidemark.plans.alerts import named_charges
from tidemark.plans.events import device_profile, resolve_event_identity
from tidemark.plans.ingest import DEFAULT_MERCHANT_ID
from tidemark.plans.revenue import matched_subscription_ids
from tidemark.sources import tap
from tidemark.sources.sinks import write_mart
from tidemark.sources.tables import Tables

OPEN_FRAUD_ALERT, OPEN_CHARGEBACK_ALERT = "open", "new"
ENDED = ("canceled", "incomplete_expired")
AWAITS_ANSWER = "needs_response"


def alert_refund_queue(fraud_alerts: DataFrame, chargeback_alerts: DataFrame, charges: DataFrame, disputes: DataFrame, subs: DataFrame) -> DataFrame:
    """Paid charges that an open alert names and that are neither disputed nor refunded in full.

    ``subscription_id`` is the subscription to stop so that no renewal follows the refund; it is NULL when there
    is none or it has ended. Only the charges in the queue are matched to subscriptions.
    """
    is_open = lambda alerts, status: alerts.filter(F.lower("status") == status)
    named = named_charges(is_open(fraud_alerts, OPEN_FRAUD_ALERT), is_open(chargeback_alerts, OPEN_CHARGEBACK_ALERT))
    alerts = named.filter("charge is not null").groupBy(F.col("charge").alias("id")).agg(
        F.count("*").alias("open_alerts"), F.min("alerted_at").alias("first_alert_at"))
    disputed = disputes.select(F.col("charge").alias("id"))
    due = charges.filter((F.col("status") == SUCCEEDED) & (F.col("amount_refunded") < F.col("amount")) & ~F.coalesce("disputed", F.lit(False)))
    queue = write_mart(due.select("id", "customer", "created", "amount", "amount_refunded").join(alerts, "id").join(disputed, "id", "left_anti"), "refund_queue")

    running = subs.filter(~F.col("status").isin(*ENDED)).select(F.col("id").alias("matched_sub_id"), F.col("id").alias("subscription_id"))
    matched = matched_subscription_ids(real_charges(queue).select("id", "customer", "created"), subs).select("id", "matched_sub_id")
    return queue.join(matched.join(running, "matched_sub_id"), "id", "left").select(
        F.col("id").alias("charge_id"), "open_alerts", "first_alert_at",
        cents_to_usd(F.col("amount") - F.col("amount_refunded")).alias("refund_usd"), "subscription_id")


def disputed_purchases(disputes: DataFrame, charges: DataFrame, subs: DataFrame, sessions: DataFrame) -> DataFrame:
    """Each dispute that awaits an answer with its charge, subscription and funnel session, as far as they are known."""
    cases = disputes.filter(F.col("status") == AWAITS_ANSWER).select(
        F.col("id").alias("dispute_id"), F.col("charge").alias("charge_id"), "reason", cents_to_usd("amount").alias("amount_usd"),
        F.col("created").alias("disputed_at"))
    paid = charges.join(cases.select(F.col("charge_id").alias("id")).distinct(), "id", "left_semi").select("id", "customer", "created", "amount", "amount_refunded")
    matched = matched_subscription_ids(real_charges(paid).select("id", "customer", "created"), subs).select(
        F.col("id").alias("charge_id"), F.col("matched_sub_id").alias("subscription_id"))
    started = flatten_subscription_json(subs).select(F.col("id").alias("subscription_id"), F.col("ff_session_id").alias("named_session"))
    visits = sessions.select(F.col("id").alias("named_session"), F.col("id").alias("session_id"), F.col("ip").alias("session_ip"), "profile_id")
    charge = paid.select(F.col("id").alias("charge_id"), "customer", F.col("created").alias("charged_at"), cents_to_usd("amount_refunded").alias("refunded_usd"))
    return (cases.join(charge, "charge_id", "left").join(matched, "charge_id", "left").join(started, "subscription_id", "left")
            .join(visits, "named_session", "left").drop("named_session"))


def profile_events(profiles: DataFrame, events: DataFrame, sessions: DataFrame) -> DataFrame:
    """``profile_id`` and ``event_time`` of each distinct event of the given profiles."""
    named = F.explode(F.array_distinct(F.array("user_id", device_profile())))
    candidates = (events.select("uuid", "user_id", "device_id", "event_time", named.alias("profile_id"))
                  .join(profiles, "profile_id", "left_semi").drop("profile_id"))
    times = candidates.groupBy("uuid").agg(F.min("event_time").alias("event_time"))
    return resolve_event_identity(candidates, sessions).join(times, "uuid").select("profile_id", "event_time")


def dispute_evidence(disputes: DataFrame, charges: DataFrame, subs: DataFrame, sessions: DataFrame, events: DataFrame) -> DataFrame:
    """For each dispute that awaits an answer: the purchase, the session behind it, and signs of an honest one.

    These are the product events between charge and dispute, and the customer's earlier paid charges that
    nobody disputed. What is unknown stays NULL, and its counts are 0.
    """
    cases = write_mart(disputed_purchases(disputes, charges, subs, sessions), "disputed_purchases")
    just_before = F.col("charged_at") - F.expr("INTERVAL 0.000001 SECONDS")

    undisputed = (charges.filter(F.col("status") == SUCCEEDED).select("id", "customer", "created")
                  .join(disputes.select(F.col("charge").alias("id")), "id", "left_anti")
                  .join(cases.select("customer").distinct(), "customer", "left_semi"))
    earlier = count_until(cases.select("dispute_id", "customer", just_before.alias("at")), undisputed, "customer", "at", "created", "dispute_id")

    seen = profile_events(cases.filter("profile_id is not null").select("profile_id").distinct(), events, sessions)
    ends = F.explode(F.array(F.struct(just_before.alias("at"), F.lit(-1).alias("sign")), F.struct(F.col("disputed_at").alias("at"), F.lit(1).alias("sign"))))
    points = cases.select("dispute_id", "profile_id", ends.alias("end")).select("dispute_id", "profile_id", "end.*")
    used = count_until(points, seen, "profile_id", "at", "event_time", "dispute_id").groupBy("dispute_id").agg(
        F.greatest(F.sum(F.col("seen") * F.col("sign")), F.lit(0)).alias("events_after_charge"), F.max(F.when(F.col("sign") == 1, F.col("latest"))).alias("latest"))

    return cases.join(earlier.select("dispute_id", F.col("seen").alias("prior_undisputed_charges")), "dispute_id").join(used, "dispute_id").select(
        "dispute_id", "charge_id", "reason", "amount_usd", "charged_at", "refunded_usd", "subscription_id", "session_id", "session_ip", "profile_id",
        "events_after_charge", F.when(F.col("events_after_charge") > 0, F.col("latest")).alias("last_event_at"), "prior_undisputed_charges")


def run_alert_refund_queue(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return alert_refund_queue(tap.fraud_alerts(t.tap_messages, DEFAULT_MERCHANT_ID), tap.chargeback_alerts(t.tap_messages), t.charges, t.disputes, t.psp_subscriptions)


def run_dispute_evidence(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return dispute_evidence(t.disputes, t.charges, t.psp_subscriptions, t.funnel_sessions, t.app_events)
