"""Payment health jobs: failure classes, attempt sequences, subscription matching and daily metrics.

Input is the provider's charge table (one row per payment attempt). Test payments (100 and 200 cents)
are removed first. Aggregations sum integer cents and convert once, so totals are exact.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.money import MONEY, cents_to_usd, sum_usd
from tidemark.functions.payments import (
    CREATION,
    FRAUD_CODES,
    SUCCEEDED,
    classify_failures,
    derive_refund_and_risk,
    flatten_charge_json,
    flatten_subscription_json,
    real_charges,
)
from tidemark.operators.temporal import asof_join
from tidemark.operators.windows import global_row_number
from tidemark.sources.tables import Tables

TECHNICAL_CATEGORIES = ("expired_card", "invalid_card", "processing_error", "technical_error")


def charge_facts(charges: DataFrame) -> DataFrame:
    """Non-test charges with card, outcome, failure class, refund and risk columns."""
    return derive_refund_and_risk(classify_failures(flatten_charge_json(real_charges(charges))))


def charge_failure_classes(charges: DataFrame) -> DataFrame:
    """Per non-test charge: failure category and recovery action, refund amounts, dispute and risk flags."""
    return charge_facts(charges).select(
        F.col("id").alias("charge_id"), "status", "failure_code", "failure_category", "recovery_action",
        "is_fraud_decline", "is_blocked", "risk_level", "risk_score", "amount_usd", "refund_amount_usd",
        "net_revenue_usd", "is_fully_refunded", "refund_ratio", "is_refunded", "is_disputed",
    )


def _count_if(cond) -> F.Column:
    return F.count_if(cond).cast("bigint")


def payment_metrics(facts: DataFrame, dims: list[str]) -> DataFrame:
    """Attempts, successes, failures, revenue, refunds and failure buckets per ``dims``, in one pass."""
    ok = F.col("status") == SUCCEEDED
    fail = ~ok | F.col("status").isNull()
    refund = F.coalesce(F.col("amount_refunded"), F.lit(0))
    cat = F.col("failure_category")
    return facts.groupBy(*dims).agg(
        F.count(F.lit(1)).alias("total_attempts"),
        _count_if(ok).alias("successful_payments"),
        _count_if(fail).alias("failed_payments"),
        sum_usd(F.when(ok, F.col("amount"))).alias("gross_revenue_usd"),
        sum_usd(F.when(fail, F.col("amount"))).alias("failed_revenue_usd"),
        sum_usd(F.when(ok, refund)).alias("refunded_usd"),
        _count_if(F.col("refunded")).alias("refund_count"),
        sum_usd(F.when(ok, F.col("amount") - refund)).alias("net_revenue_usd"),
        _count_if(fail & (cat == "insufficient_funds")).alias("failures_insufficient_funds"),
        _count_if(fail & (cat == "card_declined")).alias("failures_card_declined"),
        _count_if(fail & (cat == "fraud_block")).alias("failures_fraud_block"),
        _count_if(fail & (cat == "authentication_required")).alias("failures_authentication_required"),
        _count_if(fail & cat.isin(*TECHNICAL_CATEGORIES)).alias("failures_technical_error"),
        F.lit(0).cast("bigint").alias("failures_other"),
    )


def daily_payment_metrics(charges: DataFrame) -> DataFrame:
    """Payment attempts and outcomes per UTC day and lower-cased card brand."""
    facts = charge_facts(charges).withColumn("date", F.to_date("created"))
    return payment_metrics(facts, ["date", "card_brand"])


def intent_groups(facts: DataFrame, dims: list[str]) -> DataFrame:
    """Per ``dims``: intents with more than one attempt, and intents with a failure and a success.

    Intents are grouped together with the dims, so a retry on another day or brand is a separate group.
    """
    per_intent = (facts.filter(F.col("payment_intent").isNotNull())
                  .groupBy(*dims, "payment_intent")
                  .agg(F.count(F.lit(1)).alias("_n"),
                       F.bool_or(F.col("status") == SUCCEEDED).alias("_ok"),
                       F.bool_or(F.coalesce(F.col("status") != SUCCEEDED, F.lit(True))).alias("_bad")))
    return per_intent.groupBy(*dims).agg(
        _count_if(F.col("_n") > 1).alias("intents_with_retry"),
        _count_if(F.col("_ok") & F.col("_bad")).alias("intents_recovered"),
    )


def intent_recovery(charges: DataFrame) -> DataFrame:
    facts = charge_facts(charges).withColumn("date", F.to_date("created"))
    return intent_groups(facts, ["date", "card_brand"])


def attempt_sequence(facts: DataFrame) -> DataFrame:
    """Attempt number, first/final flags and eventual success of each charge within its intent.

    Charges with a NULL intent are numbered as one sequence. That sequence can be arbitrarily large, so
    it is numbered by ranges of the creation time instead of one window partition.
    Non-NULL intents are retry groups whose size the provider bounds, so a plain window serves them.
    """
    has = facts.filter(F.col("payment_intent").isNotNull())
    w = Window.partitionBy("payment_intent").orderBy(F.col("created").asc(), F.col("id").asc())
    wall = Window.partitionBy("payment_intent")
    seq = (has.withColumn("attempt_number", F.row_number().over(w))
           .withColumn("_size", F.count(F.lit(1)).over(wall))
           .withColumn("intent_eventually_succeeded",
                       F.coalesce(F.bool_or(F.col("status") == SUCCEEDED).over(wall), F.lit(False))))
    nulls = facts.filter(F.col("payment_intent").isNull())
    nulls = global_row_number(nulls, ["created", "id"], out="attempt_number")
    # One-row size of the NULL group, attached by a constant key (a broadcast of one row).
    n_null = nulls.groupBy(F.lit(0).alias("_g")).agg(F.count(F.lit(1)).alias("_size"))
    nulls = (nulls.withColumn("_g", F.lit(0)).join(F.broadcast(n_null), "_g").drop("_g")
             .withColumn("intent_eventually_succeeded", F.lit(False)))
    out = seq.unionByName(nulls.withColumn("attempt_number", F.col("attempt_number").cast("int")),
                          allowMissingColumns=False)
    return (out.withColumn("attempt_number", F.col("attempt_number").cast("int"))
            .withColumn("is_first_attempt", F.col("attempt_number") == 1)
            .withColumn("is_final_attempt", F.col("attempt_number") == F.col("_size"))
            .drop("_size"))


def charge_attempt_sequence(charges: DataFrame) -> DataFrame:
    facts = real_charges(charges)
    return attempt_sequence(facts).select(
        F.col("id").alias("charge_id"), F.col("payment_intent").alias("payment_intent_id"), "attempt_number",
        "is_first_attempt", "is_final_attempt", "intent_eventually_succeeded",
    )


GRACE_SECONDS = 3600


def match_subscriptions(charges: DataFrame, subs: DataFrame) -> DataFrame:
    """Each charge with its customer's latest subscription created no later than one hour after it.

    Adds ``sub`` (a struct of the matched subscription, NULL without one), ``is_initial_charge`` and
    ``charge_type``. A charge is initial when no earlier charge of the customer (by created, then id)
    is also a candidate for the matched subscription, i.e. the previous charge is more than one hour
    before the subscription or absent.
    """
    subs_f = flatten_subscription_json(subs).select(
        "id", "customer", "status", "created", "canceled_at", "ff_session_id", "plan_product", "plan_interval",
        "plan_interval_count", "plan_currency",
    )
    prev = asof_join(charges, subs_f, by="customer", lts="created", rts="created", right_tiebreak="id",
                     left_id="id", grace_seconds=GRACE_SECONDS, out="sub", previous="_prev_created")
    boundary = F.col("sub.created") - F.expr(f"INTERVAL {GRACE_SECONDS} SECONDS")
    initial = F.when(F.col("sub").isNull(), F.lit(None).cast("boolean")).otherwise(
        F.col("_prev_created").isNull() | (F.col("_prev_created") < boundary))
    return (prev.withColumn("is_initial_charge", initial)
            .withColumn("charge_type", F.when(F.col("is_initial_charge"), "Initial").otherwise("Not Initial"))
            .drop("_prev_created"))


def charge_subscription_asof(charges: DataFrame, subs: DataFrame) -> DataFrame:
    m = match_subscriptions(real_charges(charges), subs)
    return m.select(
        F.col("id").alias("charge_id"), F.col("sub.id").alias("stripe_subscription_id"),
        F.col("sub.status").alias("stripe_subscription_status"),
        F.col("sub.created").alias("subscription_created_at"), F.col("sub.plan_product").alias("product_id"),
        "is_initial_charge", "charge_type",
    )


def retry_history(charges: DataFrame) -> DataFrame:
    """For each charge, the attempts of its intent in time order (empty for a NULL intent)."""
    facts = classify_failures(real_charges(charges))
    attempt = F.struct(F.col("created").alias("created_at"), F.col("id").alias("charge_id"),
                       F.col("status"), F.col("failure_category"))
    per_intent = (facts.filter(F.col("payment_intent").isNotNull())
                  .groupBy("payment_intent")
                  .agg(F.array_sort(F.collect_list(attempt)).alias("_h")))
    hist = F.transform(F.col("_h"), lambda a: F.struct(a["charge_id"].alias("charge_id"),
                                                       a["created_at"].alias("created_at"),
                                                       a["status"].alias("status"),
                                                       a["failure_category"].alias("failure_category")))
    return (facts.select("id", "payment_intent").join(per_intent, "payment_intent", "left")
            .select(F.col("id").alias("charge_id"), F.col("payment_intent").alias("payment_intent_id"),
                    F.coalesce(hist, F.array().cast(
                        "array<struct<charge_id:string,created_at:timestamp,status:string,failure_category:string>>"
                    )).alias("retry_history")))


def daily_risk_counts(charges: DataFrame) -> DataFrame:
    """Per UTC day: refund, risk, block, fraud-decline and dispute counts and amounts, by card network."""
    f = charge_facts(charges).withColumn("date", F.to_date("created"))
    ok = F.col("status") == SUCCEEDED
    high = F.col("risk_level").isin("elevated", "highest")
    fraud = F.col("failure_code").isin(*FRAUD_CODES)
    disp = F.col("disputed")
    brand = F.col("card_brand")
    other = brand.isNotNull() & ~brand.isin("mastercard", "visa")
    amt = F.col("amount")
    return f.groupBy("date").agg(
        _count_if(F.col("refunded")).alias("refund_count"),
        sum_usd(F.coalesce(F.col("amount_refunded"), F.lit(0))).alias("refund_amount_usd"),
        _count_if(ok).alias("successful_count"),
        sum_usd(F.when(ok, amt)).alias("successful_amount_usd"),
        _count_if(F.col("risk_level") == "elevated").alias("elevated_risk_count"),
        _count_if(F.col("risk_level") == "highest").alias("highest_risk_count"),
        _count_if(high).alias("high_risk_count"),
        sum_usd(F.when(high, amt)).alias("high_risk_amount_usd"),
        _count_if(F.col("outcome_type") == "blocked").alias("blocked_count"),
        _count_if(fraud).alias("fraud_declined_count"),
        sum_usd(F.when(fraud, amt)).alias("fraud_declined_amount_usd"),
        _count_if(disp).alias("disputed_count"),
        sum_usd(F.when(disp, amt)).alias("disputed_amount_usd"),
        F.coalesce(F.avg("risk_score"), F.lit(0.0)).alias("avg_risk_score"),
        _count_if(disp & (brand == "mastercard")).alias("chb_count_mastercard"),
        sum_usd(F.when(disp & (brand == "mastercard"), amt)).alias("chb_amount_mastercard"),
        _count_if(disp & (brand == "visa")).alias("chb_count_visa"),
        sum_usd(F.when(disp & (brand == "visa"), amt)).alias("chb_amount_visa"),
        _count_if(disp & other).alias("chb_count_other"),
        sum_usd(F.when(disp & other, amt)).alias("chb_amount_other"),
        _count_if(ok & (brand == "mastercard")).alias("mc_successful_count"),
        _count_if(ok & (brand == "visa")).alias("visa_successful_count"),
    )


def trailing_chargeback_rate(charges: DataFrame, rows: int = 30) -> DataFrame:
    """Per day with charges, each network's disputes over its successes in the previous 30 charge days.

    The daily table has one row per day, so its unpartitioned trailing window is bounded by the number
    of days, not by the data.
    """
    daily = daily_risk_counts(charges)
    w = Window.orderBy("date").rowsBetween(-rows, -1)
    mc_prev = F.sum("mc_successful_count").over(w)
    visa_prev = F.sum("visa_successful_count").over(w)
    return (daily.select("date", "chb_count_mastercard", "chb_count_visa",
                         mc_prev.alias("mc_prev_30d_successful"), visa_prev.alias("visa_prev_30d_successful"))
            .select("date", F.col("mc_prev_30d_successful").cast("bigint").alias("mc_prev_30d_successful"),
                    F.col("visa_prev_30d_successful").cast("bigint").alias("visa_prev_30d_successful"),
                    F.when(F.col("mc_prev_30d_successful") > 0,
                           F.col("chb_count_mastercard") / F.col("mc_prev_30d_successful")).alias("chb_rate_mastercard"),
                    F.when(F.col("visa_prev_30d_successful") > 0,
                           F.col("chb_count_visa") / F.col("visa_prev_30d_successful")).alias("chb_rate_visa")))


def risk_metrics(charges: DataFrame, rows: int = 30) -> DataFrame:
    """Daily chargeback-risk mart: early-fraud proxy, chargebacks by network, trailing rates, program
    counts (dispute monitoring and early-fraud programs) and refund rate.

    The early-fraud proxy is high-risk plus fraud-declined charges (a charge can be both). The
    monitoring-program count adds Visa disputes to the proxy and divides by the day's Visa successes.
    Rapid-dispute-resolution counts are not in the data and stay 0.
    """
    daily = daily_risk_counts(charges)
    rate = trailing_chargeback_rate(charges, rows).select(
        "date", "mc_prev_30d_successful", "visa_prev_30d_successful", "chb_rate_mastercard", "chb_rate_visa")
    d = daily.join(rate, "date", "left")
    efw = F.col("high_risk_count") + F.col("fraud_declined_count")
    vamp = efw + F.col("chb_count_visa")
    return d.select(
        "date",
        F.col("successful_count").alias("total_successful_charges"),
        F.col("successful_amount_usd").alias("total_successful_amount_usd"),
        efw.alias("efw_proxy_count"),
        "high_risk_count", "elevated_risk_count", "highest_risk_count", "high_risk_amount_usd",
        "blocked_count", "fraud_declined_count", "fraud_declined_amount_usd",
        "disputed_count", "disputed_amount_usd",
        "chb_count_mastercard", "chb_amount_mastercard", "chb_count_visa", "chb_amount_visa",
        "chb_count_other", "chb_amount_other",
        "mc_successful_count", "visa_successful_count",
        "mc_prev_30d_successful", "visa_prev_30d_successful", "chb_rate_mastercard", "chb_rate_visa",
        vamp.alias("vamp_count"),
        F.when(F.col("visa_successful_count") > 0, vamp / F.col("visa_successful_count")).alias("vamp_rate"),
        F.lit(0).cast("bigint").alias("rdr_count"),
        F.lit(0).cast(MONEY).alias("rdr_amount_usd"),
        "refund_count", "refund_amount_usd",
        F.when(F.col("successful_amount_usd") > 0,
               F.col("refund_amount_usd").cast("double") / F.col("successful_amount_usd").cast("double")
               ).alias("refund_rate"),
        "avg_risk_score",
    ).orderBy(F.col("date").desc())


def failure_breakdown(charges: DataFrame, start: str, end: str) -> DataFrame:
    """Per failure category in [start, end] (dates): failed charges, lost revenue and recovery action."""
    f = classify_failures(real_charges(charges)).filter(
        (F.to_date("created") >= F.lit(start).cast("date")) & (F.to_date("created") <= F.lit(end).cast("date"))
        & ~(F.coalesce(F.col("status") == SUCCEEDED, F.lit(False))))
    return (f.groupBy("failure_category")
            .agg(F.count(F.lit(1)).alias("failed_count"), sum_usd(F.col("amount")).alias("lost_revenue_usd"),
                 F.first("recovery_action").alias("recovery_action"))
            .orderBy(F.col("failed_count").desc(), F.col("failure_category")))


def period_overview(charges: DataFrame, start: str, end: str) -> DataFrame:
    """Payment totals for [start, end] beside the previous period, with percent change.

    The previous period runs from ``start - n`` to ``start - 1`` where ``n = end - start`` days, as the
    dashboard specifies (one day shorter than the current period). One scan computes both periods.
    """
    s, e = F.lit(start).cast("date"), F.lit(end).cast("date")
    n = F.datediff(e, s)
    d = F.to_date("created")
    cur = (d >= s) & (d <= e)
    prev = (d >= F.date_sub(s, 0) - n) & (d <= F.date_sub(s, 1))
    f = real_charges(charges).filter(cur | prev)
    ok = F.col("status") == SUCCEEDED

    def metrics(p):
        return [
            (F.coalesce(F.sum(F.when(p & ok, F.col("amount"))), F.lit(0)) / 100.0).alias("total_revenue"),
            F.count_if(p).cast("double").alias("total_attempts"),
            F.count_if(p & ok).cast("double").alias("successful_count"),
            F.count_if(p & ~F.coalesce(ok, F.lit(False))).cast("double").alias("failed_count"),
            (F.coalesce(F.sum(F.when(p & ~F.coalesce(ok, F.lit(False)), F.col("amount"))), F.lit(0)) / 100.0
             ).alias("failed_revenue"),
        ]

    agg = f.agg(*[c.alias("cur_" + name) for c, name in zip(metrics(cur), _OVERVIEW)],
                *[c.alias("prev_" + name) for c, name in zip(metrics(prev), _OVERVIEW)])
    agg = (agg.withColumn("cur_success_rate", F.when(F.col("cur_total_attempts") > 0,
                                                     F.col("cur_successful_count") / F.col("cur_total_attempts"))
                          .otherwise(0.0))
           .withColumn("prev_success_rate", F.when(F.col("prev_total_attempts") > 0,
                                                   F.col("prev_successful_count") / F.col("prev_total_attempts"))
                       .otherwise(0.0)))
    names = ["total_revenue", "total_attempts", "successful_count", "failed_count", "success_rate", "failed_revenue"]
    stack = ", ".join(f"'{m}', cur_{m}, prev_{m}" for m in names)
    out = agg.selectExpr(f"stack({len(names)}, {stack}) as (metric, current_value, previous_value)")
    return out.withColumn("delta_pct", F.when(F.col("previous_value") == 0, F.lit(0.0)).otherwise(
        (F.col("current_value") - F.col("previous_value")) / F.col("previous_value") * 100.0))


_OVERVIEW = ["total_revenue", "total_attempts", "successful_count", "failed_count", "failed_revenue"]


def subscription_dynamics(charges: DataFrame, subs: DataFrame, start: str, end: str) -> DataFrame:
    """New, cancelled and net subscriptions for every calendar day of [start, end]."""
    days = (charges.sparkSession.range(1)
            .select(F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("date")))
    new = (real_charges(charges)
           .filter((F.col("status") == SUCCEEDED) & (F.col("description") == CREATION))
           .groupBy(F.to_date("created").alias("date")).agg(F.count(F.lit(1)).alias("new_subscriptions")))
    canc = (subs.filter((F.col("status") == "canceled") & F.col("canceled_at").isNotNull())
            .groupBy(F.to_date("canceled_at").alias("date")).agg(F.count(F.lit(1)).alias("cancelled_subscriptions")))
    out = (days.join(new, "date", "left").join(canc, "date", "left")
           .fillna(0, ["new_subscriptions", "cancelled_subscriptions"]))
    return out.select("date", F.col("new_subscriptions").cast("bigint"),
                      F.col("cancelled_subscriptions").cast("bigint"),
                      (F.col("new_subscriptions") - F.col("cancelled_subscriptions")).cast("bigint")
                      .alias("net_subscriptions"))


# Jobs over a folder of raw tables: each takes (spark, root) and returns the result table.

def run_charge_failure_classes(spark, root: str) -> DataFrame:
    return charge_failure_classes(Tables(spark, root).charges)


def run_daily_payment_metrics(spark, root: str) -> DataFrame:
    return daily_payment_metrics(Tables(spark, root).charges)


def run_intent_recovery(spark, root: str) -> DataFrame:
    return intent_recovery(Tables(spark, root).charges)


def run_charge_attempt_sequence(spark, root: str) -> DataFrame:
    return charge_attempt_sequence(Tables(spark, root).charges)


def run_charge_subscription_asof(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return charge_subscription_asof(t.charges, t.psp_subscriptions)


def run_retry_history(spark, root: str) -> DataFrame:
    return retry_history(Tables(spark, root).charges)


def run_daily_risk_counts(spark, root: str) -> DataFrame:
    return daily_risk_counts(Tables(spark, root).charges)


def run_trailing_chargeback_rate(spark, root: str) -> DataFrame:
    return trailing_chargeback_rate(Tables(spark, root).charges)


def run_risk_metrics(spark, root: str) -> DataFrame:
    return risk_metrics(Tables(spark, root).charges)


def charge_period(charges: DataFrame, start: str | None, end: str | None) -> tuple[str | None, str | None]:
    """``start`` and ``end`` (dates), each by default the first or last day with a charge; None for no charges."""
    if start and end:
        return start, end
    first, last = charges.agg(F.min(F.to_date("created")).cast("string"), F.max(F.to_date("created")).cast("string")).first()
    return start or first, end or last


RECENT_DAYS = 30


def run_failure_breakdown(spark, root: str, start: str | None = None, end: str | None = None) -> DataFrame:
    charges = Tables(spark, root).charges
    return failure_breakdown(charges, *charge_period(charges, start, end))


def run_period_overview(spark, root: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """By default the last 30 days with data against the days before them."""
    charges = Tables(spark, root).charges
    _, end = charge_period(charges, start, end)
    if end and not start:
        start = str(date.fromisoformat(end) - timedelta(days=RECENT_DAYS))
    return period_overview(charges, start, end)


def run_subscription_dynamics(spark, root: str, start: str | None = None, end: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    return subscription_dynamics(t.charges, t.psp_subscriptions, *charge_period(t.charges, start, end))


# Reference SQL (DuckDB dialect, raw tables as views under their names) stating what the jobs return.

_FAILURE_CASE = """CASE WHEN status = 'succeeded' THEN NULL
      WHEN failure_code IN ('insufficient_funds','card_velocity_exceeded') THEN 'insufficient_funds'
      WHEN failure_code IN ('card_declined','generic_decline','do_not_honor') THEN 'card_declined'
      WHEN failure_code IN ('fraudulent','merchant_blacklist','stolen_card','lost_card') THEN 'fraud_block'
      WHEN failure_code IN ('authentication_required','card_not_supported') THEN 'authentication_required'
      WHEN failure_code = 'expired_card' THEN 'expired_card'
      WHEN failure_code IN ('invalid_card_number','invalid_cvc','invalid_expiry_month','invalid_expiry_year')
        THEN 'invalid_card'
      WHEN failure_code IN ('processing_error','try_again_later') THEN 'processing_error'
      ELSE 'technical_error' END"""

DAILY_PAYMENT_METRICS_SQL = f"""
WITH c AS (
  SELECT *, CAST(created AS DATE) AS date,
         lower(json_extract_string(payment_method_details, '$.card.brand')) AS card_brand,
         status = 'succeeded' AS ok, {_FAILURE_CASE} AS cat
  FROM charges WHERE amount NOT IN (100, 200))
SELECT date, card_brand, count(*) AS total_attempts,
       count(*) FILTER (WHERE ok) AS successful_payments,
       count(*) FILTER (WHERE NOT ok) AS failed_payments,
       CAST(coalesce(sum(amount) FILTER (WHERE ok), 0) / 100.0 AS DECIMAL(18,2)) AS gross_revenue_usd,
       CAST(coalesce(sum(amount) FILTER (WHERE NOT ok), 0) / 100.0 AS DECIMAL(18,2)) AS failed_revenue_usd,
       CAST(coalesce(sum(coalesce(amount_refunded, 0)) FILTER (WHERE ok), 0) / 100.0 AS DECIMAL(18,2))
         AS refunded_usd,
       count(*) FILTER (WHERE refunded) AS refund_count,
       CAST(coalesce(sum(amount - coalesce(amount_refunded, 0)) FILTER (WHERE ok), 0) / 100.0 AS DECIMAL(18,2))
         AS net_revenue_usd,
       count(*) FILTER (WHERE NOT ok AND cat = 'insufficient_funds') AS failures_insufficient_funds,
       count(*) FILTER (WHERE NOT ok AND cat = 'card_declined') AS failures_card_declined,
       count(*) FILTER (WHERE NOT ok AND cat = 'fraud_block') AS failures_fraud_block,
       count(*) FILTER (WHERE NOT ok AND cat = 'authentication_required') AS failures_authentication_required,
       count(*) FILTER (WHERE NOT ok AND cat IN ('expired_card','invalid_card','processing_error','technical_error'))
         AS failures_technical_error,
       CAST(0 AS BIGINT) AS failures_other
FROM c GROUP BY date, card_brand
"""

CHARGE_FAILURE_CLASSES_SQL = f"""
SELECT id AS charge_id, status, failure_code, {_FAILURE_CASE} AS failure_category,
       CASE WHEN status = 'succeeded' THEN NULL
            WHEN failure_code IN ('insufficient_funds','card_velocity_exceeded','processing_error','try_again_later')
              THEN 'retry_eligible'
            WHEN failure_code IN ('card_declined','generic_decline','do_not_honor','expired_card',
                                  'invalid_card_number','invalid_cvc','invalid_expiry_month','invalid_expiry_year')
              THEN 'request_new_card'
            WHEN failure_code IN ('authentication_required','card_not_supported') THEN 'verify_3ds'
            ELSE 'contact_support' END AS recovery_action,
       failure_code IN ('fraudulent','merchant_blacklist','stolen_card','lost_card') AS is_fraud_decline,
       json_extract_string(outcome, '$.type') = 'blocked' AS is_blocked,
       json_extract_string(outcome, '$.risk_level') AS risk_level,
       CAST(json_extract(outcome, '$.risk_score') AS INTEGER) AS risk_score,
       CAST(amount / 100.0 AS DECIMAL(18,2)) AS amount_usd,
       CAST(coalesce(amount_refunded, 0) / 100.0 AS DECIMAL(18,2)) AS refund_amount_usd,
       CAST((amount - coalesce(amount_refunded, 0)) / 100.0 AS DECIMAL(18,2)) AS net_revenue_usd,
       coalesce(amount_refunded, 0) >= amount AS is_fully_refunded,
       CASE WHEN amount > 0 THEN coalesce(amount_refunded, 0) / amount ELSE 0.0 END AS refund_ratio,
       coalesce(refunded, false) AS is_refunded, coalesce(disputed, false) AS is_disputed
FROM charges WHERE amount NOT IN (100, 200)
"""

INTENT_RECOVERY_SQL = """
WITH g AS (
  SELECT CAST(created AS DATE) AS date,
         lower(json_extract_string(payment_method_details, '$.card.brand')) AS card_brand, payment_intent,
         count(*) AS n, bool_or(status = 'succeeded') AS ok, bool_or(status <> 'succeeded') AS bad
  FROM charges WHERE amount NOT IN (100, 200) AND payment_intent IS NOT NULL
  GROUP BY 1, 2, 3)
SELECT date, card_brand, count(*) FILTER (WHERE n > 1) AS intents_with_retry,
       count(*) FILTER (WHERE ok AND bad) AS intents_recovered
FROM g GROUP BY date, card_brand
"""

CHARGE_ATTEMPT_SEQUENCE_SQL = """
WITH c AS (SELECT * FROM charges WHERE amount NOT IN (100, 200)),
s AS (
  SELECT id AS charge_id, payment_intent AS payment_intent_id,
         CAST(row_number() OVER (PARTITION BY payment_intent ORDER BY created, id) AS INTEGER) AS attempt_number,
         count(*) OVER (PARTITION BY payment_intent) AS n,
         CASE WHEN payment_intent IS NULL THEN false
              ELSE coalesce(bool_or(status = 'succeeded') OVER (PARTITION BY payment_intent), false) END AS ev
  FROM c)
SELECT charge_id, payment_intent_id, attempt_number, attempt_number = 1 AS is_first_attempt,
       attempt_number = n AS is_final_attempt, ev AS intent_eventually_succeeded
FROM s
"""

CHARGE_SUBSCRIPTION_ASOF_SQL = """
WITH c AS (SELECT * FROM charges WHERE amount NOT IN (100, 200)),
cand AS (
  SELECT c.id AS charge_id, s.id AS sub_id, s.status AS sub_status, s.created AS sub_created,
         json_extract_string(s.plan, '$.product') AS product_id,
         row_number() OVER (PARTITION BY c.id ORDER BY s.created DESC, s.id DESC) AS rn
  FROM c JOIN psp_subscriptions s ON s.customer = c.customer AND s.created <= c.created + INTERVAL 1 HOUR),
m AS (SELECT * FROM cand WHERE rn = 1),
firsts AS (
  SELECT m.charge_id, m.sub_id,
         NOT EXISTS (SELECT 1 FROM c c2, c c1
                     WHERE c1.id = m.charge_id AND c2.customer = c1.customer
                       AND c2.created >= m.sub_created - INTERVAL 1 HOUR
                       AND (c2.created < c1.created OR (c2.created = c1.created AND c2.id < c1.id))) AS initial
  FROM m)
SELECT c.id AS charge_id, m.sub_id AS stripe_subscription_id, m.sub_status AS stripe_subscription_status,
       m.sub_created AS subscription_created_at, m.product_id, f.initial AS is_initial_charge,
       CASE WHEN f.initial THEN 'Initial' ELSE 'Not Initial' END AS charge_type
FROM c LEFT JOIN m ON m.charge_id = c.id LEFT JOIN firsts f ON f.charge_id = c.id
"""

TRAILING_CHARGEBACK_RATE_SQL = """
WITH c AS (
  SELECT CAST(created AS DATE) AS date, status, disputed,
         lower(json_extract_string(payment_method_details, '$.card.brand')) AS brand
  FROM charges WHERE amount NOT IN (100, 200)),
d AS (
  SELECT date,
         count(*) FILTER (WHERE status = 'succeeded' AND brand = 'mastercard') AS mc_ok,
         count(*) FILTER (WHERE status = 'succeeded' AND brand = 'visa') AS visa_ok,
         count(*) FILTER (WHERE disputed AND brand = 'mastercard') AS mc_chb,
         count(*) FILTER (WHERE disputed AND brand = 'visa') AS visa_chb
  FROM c GROUP BY date),
w AS (
  SELECT *, sum(mc_ok) OVER (ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS mc_prev,
            sum(visa_ok) OVER (ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS visa_prev
  FROM d)
SELECT date, CAST(mc_prev AS BIGINT) AS mc_prev_30d_successful, CAST(visa_prev AS BIGINT) AS visa_prev_30d_successful,
       CASE WHEN mc_prev > 0 THEN mc_chb / mc_prev END AS chb_rate_mastercard,
       CASE WHEN visa_prev > 0 THEN visa_chb / visa_prev END AS chb_rate_visa
FROM w
"""

FAILURE_BREAKDOWN_SQL = f"""
WITH f AS (
  SELECT amount, {_FAILURE_CASE} AS failure_category
  FROM charges
  WHERE amount NOT IN (100, 200) AND status <> 'succeeded')
SELECT failure_category, count(*) AS failed_count,
       CAST(sum(amount) / 100.0 AS DECIMAL(18,2)) AS lost_revenue_usd,
       CASE failure_category WHEN 'insufficient_funds' THEN 'retry_eligible'
         WHEN 'processing_error' THEN 'retry_eligible' WHEN 'authentication_required' THEN 'verify_3ds'
         WHEN 'card_declined' THEN 'request_new_card' WHEN 'expired_card' THEN 'request_new_card'
         WHEN 'invalid_card' THEN 'request_new_card' ELSE 'contact_support' END AS recovery_action
FROM f GROUP BY failure_category
"""

SUBSCRIPTION_DYNAMICS_SQL = f"""
WITH days AS (SELECT CAST(unnest(generate_series(date_trunc('day', min(created)), date_trunc('day', max(created)),
                                                 INTERVAL 1 DAY)) AS DATE) AS date FROM charges),
n AS (SELECT CAST(created AS DATE) AS date, count(*) AS k FROM charges
      WHERE status = 'succeeded' AND description = 'Subscription creation' AND amount NOT IN (100, 200)
      GROUP BY 1),
x AS (SELECT CAST(canceled_at AS DATE) AS date, count(*) AS k FROM psp_subscriptions
      WHERE status = 'canceled' AND canceled_at IS NOT NULL GROUP BY 1)
SELECT days.date, coalesce(n.k, 0) AS new_subscriptions, coalesce(x.k, 0) AS cancelled_subscriptions,
       coalesce(n.k, 0) - coalesce(x.k, 0) AS net_subscriptions
FROM days LEFT JOIN n USING (date) LEFT JOIN x USING (date)
"""

DAILY_RISK_COUNTS_SQL = """
WITH c AS (
  SELECT *, lower(json_extract_string(payment_method_details, '$.card.brand')) AS brand, json_extract_string(outcome, '$.risk_level') AS risk,
         status = 'succeeded' AS ok, failure_code IN ('fraudulent', 'merchant_blacklist', 'stolen_card', 'lost_card') AS fraud
  FROM charges WHERE amount NOT IN (100, 200))
SELECT CAST(created AS DATE) AS date, count(*) FILTER (refunded) AS refund_count, coalesce(sum(amount_refunded), 0) / 100 AS refund_amount_usd,
       count(*) FILTER (ok) AS successful_count, coalesce(sum(amount) FILTER (ok), 0) / 100 AS successful_amount_usd,
       count(*) FILTER (risk = 'elevated') AS elevated_risk_count, count(*) FILTER (risk = 'highest') AS highest_risk_count,
       count(*) FILTER (risk IN ('elevated', 'highest')) AS high_risk_count,
       coalesce(sum(amount) FILTER (risk IN ('elevated', 'highest')), 0) / 100 AS high_risk_amount_usd,
       count(*) FILTER (json_extract_string(outcome, '$.type') = 'blocked') AS blocked_count,
       count(*) FILTER (fraud) AS fraud_declined_count, coalesce(sum(amount) FILTER (fraud), 0) / 100 AS fraud_declined_amount_usd,
       count(*) FILTER (disputed) AS disputed_count, coalesce(sum(amount) FILTER (disputed), 0) / 100 AS disputed_amount_usd,
       coalesce(avg(CAST(json_extract_string(outcome, '$.risk_score') AS INTEGER)), 0) AS avg_risk_score,
       count(*) FILTER (disputed AND brand = 'mastercard') AS chb_count_mastercard,
       coalesce(sum(amount) FILTER (disputed AND brand = 'mastercard'), 0) / 100 AS chb_amount_mastercard,
       count(*) FILTER (disputed AND brand = 'visa') AS chb_count_visa,
       coalesce(sum(amount) FILTER (disputed AND brand = 'visa'), 0) / 100 AS chb_amount_visa,
       count(*) FILTER (disputed AND brand NOT IN ('mastercard', 'visa')) AS chb_count_other,
       coalesce(sum(amount) FILTER (disputed AND brand NOT IN ('mastercard', 'visa')), 0) / 100 AS chb_amount_other,
       count(*) FILTER (ok AND brand = 'mastercard') AS mc_successful_count, count(*) FILTER (ok AND brand = 'visa') AS visa_successful_count
FROM c GROUP BY ALL
"""

RISK_METRICS_SQL = f"""
SELECT d.* EXCLUDE (successful_count, successful_amount_usd), r.* EXCLUDE (date), successful_count AS total_successful_charges,
       successful_amount_usd AS total_successful_amount_usd, high_risk_count + fraud_declined_count AS efw_proxy_count,
       high_risk_count + fraud_declined_count + chb_count_visa AS vamp_count,
       CASE WHEN visa_successful_count > 0 THEN (high_risk_count + fraud_declined_count + chb_count_visa) / visa_successful_count END AS vamp_rate,
       0 AS rdr_count, 0.0 AS rdr_amount_usd, CASE WHEN successful_amount_usd > 0 THEN refund_amount_usd / successful_amount_usd END AS refund_rate
FROM ({DAILY_RISK_COUNTS_SQL}) d JOIN ({TRAILING_CHARGEBACK_RATE_SQL}) r USING (date)
"""

RETRY_HISTORY_SQL = f"""
WITH c AS (SELECT *, {_FAILURE_CASE} AS category FROM charges WHERE amount NOT IN (100, 200)),
h AS (SELECT payment_intent, list({{'charge_id': id, 'created_at': created, 'status': status, 'failure_category': category}} ORDER BY created, id) AS attempts
      FROM c WHERE payment_intent IS NOT NULL GROUP BY ALL)
SELECT id AS charge_id, payment_intent AS payment_intent_id, coalesce(attempts, []) AS retry_history FROM c LEFT JOIN h USING (payment_intent)
"""
