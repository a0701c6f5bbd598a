"""The master charge table, daily payment health per funnel and card, and a revenue consistency check.

``master_charges`` puts every non-test charge beside what explains it: card and risk fields, failure
class, refund amounts, its place in the payment intent's retries, the intent record, the provider
subscription it belongs to (as-of match), the product, and the funnel session that led to the
purchase. Every enrichment is an equi-join on an id or the as-of and numbering operators over sorted ranges, so
the table is built in a fixed number of shuffles whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.money import MONEY
from tidemark.functions.payments import SUCCEEDED, real_charges
from tidemark.plans.funnels import converted_charges, first_session_per_profile
from tidemark.plans.payments import attempt_sequence, charge_facts, intent_groups, match_subscriptions, \
    payment_metrics
from tidemark.sources import tap
from tidemark.sources.sinks import write_mart
from tidemark.sources.tables import Tables


def _first_funnel_profile(ff_subs: DataFrame) -> DataFrame:
    """Per provider subscription id: the profile of its earliest non-sandbox funnel subscription."""
    live = ff_subs.filter((F.col("sandbox") == F.lit(False)) & F.col("psp_id").isNotNull())
    return (live.groupBy(F.col("psp_id").alias("_ff_psp"))
            .agg(F.min(F.struct("created_at", "id", "profile_id")).alias("_ff"))
            .select("_ff_psp", F.col("_ff.profile_id").alias("ff_profile_id"), F.col("_ff.id").alias("ff_subscription_id")))


def master_rows(charges: DataFrame, psp_subs: DataFrame, ff_subs: DataFrame, sessions: DataFrame,
                funnels: DataFrame, intents: DataFrame, products: DataFrame, with_attempts: bool = True) -> DataFrame:
    """Enriched charge rows with all working columns (the mart selects from these).

    ``with_attempts`` adds each charge's place in its intent's retries; reports that only group
    charges leave it out and skip that window.
    """
    rows = real_charges(charges)
    if with_attempts:
        rows = attempt_sequence(rows)
    m = charge_facts(match_subscriptions(rows, psp_subs))
    it = intents.select(F.col("id").alias("_pi_id"), F.col("status").alias("intent_status"),
                        F.col("cancellation_reason").alias("intent_cancellation_reason"))
    pr = products.select(F.col("id").alias("_pr_id"), F.col("name").alias("product_name"))
    ff = _first_funnel_profile(ff_subs)
    first = first_session_per_profile(sessions).select(
        F.col("profile_id").alias("_fs_profile"), F.col("session_id").alias("first_session_id"),
        F.col("funnel_id").alias("first_funnel_id"), F.col("traffic_source"),
        F.col("first_session_at"))
    fn = funnels.select(F.col("id").alias("_fn_id"), F.col("title").alias("funnel_name")).dropDuplicates(["_fn_id"])
    return (m.join(it, F.col("payment_intent") == F.col("_pi_id"), "left")
            .join(pr, F.col("sub.plan_product") == F.col("_pr_id"), "left")
            .join(ff, F.col("sub.id") == F.col("_ff_psp"), "left")
            .join(first, F.col("ff_profile_id") == F.col("_fs_profile"), "left")
            .join(fn, F.col("first_funnel_id") == F.col("_fn_id"), "left")
            .withColumn("is_organic", F.col("ff_subscription_id").isNull())
            .withColumn("date", F.to_date("created")))


def master_charges(charges: DataFrame, psp_subs: DataFrame, ff_subs: DataFrame, sessions: DataFrame,
                   funnels: DataFrame, intents: DataFrame, products: DataFrame) -> DataFrame:
    """One row per non-test charge with card, risk, refund, retry, intent, subscription, product,
    first-session and calendar fields."""
    return charge_report(master_rows(charges, psp_subs, ff_subs, sessions, funnels, intents, products))


def charge_report(rows: DataFrame) -> DataFrame:
    """The columns of the master charge table, from enriched charge rows."""
    return rows.select(
        F.col("id").alias("charge_id"), "customer", "payment_intent", "invoice", "status", "description", "currency",
        "amount_usd", "refund_amount_usd", "net_revenue_usd", "is_refunded", "is_fully_refunded", "refund_ratio",
        "is_disputed", "failure_code", "failure_category", "recovery_action", "is_fraud_decline", "is_blocked",
        "risk_level", "risk_score", "card_brand", "card_country", "card_funding", "card_bin", "card_last4",
        "billing_country", "attempt_number", "is_first_attempt", "is_final_attempt", "intent_eventually_succeeded",
        "intent_status", "intent_cancellation_reason",
        F.col("sub.id").alias("subscription_id"), F.col("sub.status").alias("subscription_status"),
        F.col("sub.created").alias("subscription_created_at"), F.col("sub.plan_interval").alias("plan_interval"),
        F.col("sub.plan_product").alias("product_id"), "product_name", "is_initial_charge", "charge_type",
        "ff_subscription_id", F.col("ff_profile_id").alias("profile_id"), "first_session_id", "first_funnel_id",
        "funnel_name", "traffic_source", "first_session_at", "is_organic",
        F.col("created").alias("created_at"), "date", F.to_date(F.date_trunc("week", "created")).alias("week_start"),
        F.trunc("date", "month").alias("month_start"), F.date_format("created", "EEEE").alias("day_of_week"),
        F.hour("created").alias("hour_of_day"))


PAYMENTS_DAILY_DIMS = ["date", "funnel_name", "card_country", "card_brand", "description"]


def payments_daily(rows: DataFrame) -> DataFrame:
    """Per date, funnel, card country, card brand and description: attempts and outcomes, success
    rate, order value per attempt (failed ones included) and per success, refund rate and recovery rate.

    Attempt metrics and intent retry metrics are two aggregations over the same keys, joined NULL-safe
    on the keys (a NULL card country is a group of its own).
    """
    dims = PAYMENTS_DAILY_DIMS
    a = payment_metrics(rows, dims)
    b = intent_groups(rows, dims).select(*[F.col(d).alias(f"_b_{d}") for d in dims], "intents_with_retry",
                                         "intents_recovered")
    cond = None
    for d in dims:
        c = F.col(d).eqNullSafe(F.col(f"_b_{d}"))
        cond = c if cond is None else cond & c
    j = a.join(b, cond, "left").drop(*[f"_b_{d}" for d in dims])

    def ratio(n: Column, d: Column, digits: int = 4) -> Column:
        return F.when(d > 0, F.round(n.cast("double") / d.cast("double"), digits))

    return j.select(
        *dims, "total_attempts", "successful_payments", "failed_payments", "gross_revenue_usd", "refunded_usd",
        "net_revenue_usd", "refund_count", "failed_revenue_usd", "failures_insufficient_funds", "failures_card_declined",
        "failures_fraud_block", "failures_authentication_required", "failures_technical_error",
        ratio(F.col("successful_payments"), F.col("total_attempts")).alias("success_rate"),
        ratio(F.col("gross_revenue_usd") + F.col("failed_revenue_usd"), F.col("total_attempts"), 2).alias("avg_order_value_per_attempt"),
        ratio(F.col("gross_revenue_usd"), F.col("successful_payments"), 2).alias("avg_order_value_per_success"),
        ratio(F.col("refunded_usd"), F.col("gross_revenue_usd")).alias("refund_rate"),
        F.coalesce("intents_with_retry", F.lit(0)).cast("bigint").alias("intents_with_retry"),
        F.coalesce("intents_recovered", F.lit(0)).cast("bigint").alias("intents_recovered"),
        ratio(F.col("intents_recovered"), F.col("intents_with_retry")).alias("recovery_rate"))


CONSISTENCY_DAYS = 30


def revenue_consistency(master: DataFrame, conversions: DataFrame, daily: DataFrame, as_of: str,
                        days: int = CONSISTENCY_DAYS) -> DataFrame:
    """Succeeded payments and revenue over the ``days`` days ending ``as_of`` from three marts, beside
    the master charge table, with the gaps to it.

    ``conversions`` has one row per charge, however many sessions and subscriptions lead to it. Each mart is reduced to one row; the four rows are stacked, and the master row is attached to each
    by a window over those four rows.
    """
    end = F.lit(as_of).cast("date")
    start = F.date_sub(end, days - 1)

    def within(c: str) -> Column:
        return (F.col(c) >= start) & (F.col(c) <= end)

    ok = F.col("status") == SUCCEEDED
    parts = [
        master.filter(within("date") & ok).agg(
            F.count(F.lit(1)).alias("payments"), F.sum("amount_usd").cast(MONEY).alias("revenue_usd"))
        .select(F.lit(0).alias("_o"), F.lit("master_charges").alias("source"), "payments", "revenue_usd"),
        daily.filter(within("date")).agg(
            F.sum("successful_payments").alias("payments"), F.sum("gross_revenue_usd").cast(MONEY).alias("revenue_usd"))
        .select(F.lit(1).alias("_o"), F.lit("payments_daily").alias("source"), "payments", "revenue_usd"),
        conversions.filter(within("conversion_date")).agg(
            F.count(F.lit(1)).alias("payments"), F.sum("revenue_usd").cast(MONEY).alias("revenue_usd"))
        .select(F.lit(2).alias("_o"), F.lit("funnel_conversions").alias("source"), "payments", "revenue_usd"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # Three rows: an unpartitioned window over them is bounded.
    w = Window.orderBy("_o").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ref_p = F.first(F.when(F.col("_o") == 0, F.col("payments")), ignorenulls=True).over(w)
    ref_r = F.first(F.when(F.col("_o") == 0, F.col("revenue_usd")), ignorenulls=True).over(w)
    return out.select(
        "source", start.alias("period_start"), end.alias("period_end"),
        F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
        F.coalesce("revenue_usd", F.lit(0)).cast(MONEY).alias("revenue_usd"),
        (F.coalesce("payments", F.lit(0)) - F.coalesce(ref_p, F.lit(0))).cast("bigint").alias("payments_gap"),
        (F.coalesce("revenue_usd", F.lit(0)) - F.coalesce(ref_r, F.lit(0))).cast(MONEY).alias("revenue_gap_usd"))


# Jobs over a folder of raw tables: each takes (spark, root) and returns the result table.

def _rows(t: Tables) -> DataFrame:
    lines = t.tap_messages
    return master_rows(t.charges, t.psp_subscriptions, t.funnel_subscriptions, t.funnel_sessions, t.funnels,
                       tap.payment_intents(lines), tap.products(lines), with_attempts=False)


# Columns of the enriched rows that the daily report and the consistency check read.
REPORT_COLUMNS = PAYMENTS_DAILY_DIMS + ["status", "amount", "amount_refunded", "refunded", "failure_category",
                                         "payment_intent", "amount_usd"]


def run_master_charges(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    lines = t.tap_messages
    return master_charges(t.charges, t.psp_subscriptions, t.funnel_subscriptions, t.funnel_sessions, t.funnels,
                          tap.payment_intents(lines), tap.products(lines))


def run_payments_daily(spark, root: str) -> DataFrame:
    return payments_daily(_rows(Tables(spark, root)))


def run_revenue_consistency(spark, root: str, as_of: str | None = None) -> DataFrame:
    """The check over the thirty days ending ``as_of`` (default: the latest charge date)."""
    t = Tables(spark, root)
    # Both the master side and the daily report read these rows: written once, read twice.
    rows = write_mart(_rows(t).select(*REPORT_COLUMNS), "payment_rows")
    if as_of is None:
        as_of = t.charges.agg(F.max(F.to_date("created")).cast("string")).first()[0] or "1970-01-01"
    master = rows.select("date", "status", "amount_usd")
    conv = converted_charges(t.funnel_sessions, t.funnels, t.psp_subscriptions, t.funnel_subscriptions, t.charges)
    return revenue_consistency(master, conv, payments_daily(rows), as_of)
