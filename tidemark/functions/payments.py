"""Column derivations on payment-provider charges and subscriptions.

JSON documents are parsed once per column with a declared schema (``from_json``), never re-parsed per
field, so the parse stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.money import cents_to_usd, not_test_amount

CARD_SCHEMA = (
    "struct<card:struct<brand:string,country:string,funding:string,last4:string,iin:string,"
    "issuer:string,product:string>>"
)
OUTCOME_SCHEMA = "struct<risk_level:string,risk_score:int,type:string,reason:string>"
BILLING_SCHEMA = "struct<address:struct<country:string>>"
SESSION_META_SCHEMA = "struct<ff_session_id:string>"
PLAN_SCHEMA = "struct<interval:string,interval_count:int,currency:string,product:string,amount:bigint>"

# Failure codes by category, with the recovery action of each category. A code outside every list,
# NULL included, is a technical error.
FAILURE_RULES: list[tuple[tuple[str, ...], str, str]] = [
    (("insufficient_funds", "card_velocity_exceeded"), "insufficient_funds", "retry_eligible"),
    (("card_declined", "generic_decline", "do_not_honor"), "card_declined", "request_new_card"),
    (("fraudulent", "merchant_blacklist", "stolen_card", "lost_card"), "fraud_block", "contact_support"),
    (("authentication_required", "card_not_supported"), "authentication_required", "verify_3ds"),
    (("expired_card",), "expired_card", "request_new_card"),
    (("invalid_card_number", "invalid_cvc", "invalid_expiry_month", "invalid_expiry_year"), "invalid_card",
     "request_new_card"),
    (("processing_error", "try_again_later"), "processing_error", "retry_eligible"),
]
FALLBACK_CATEGORY, FALLBACK_ACTION = "technical_error", "contact_support"
FRAUD_CODES = FAILURE_RULES[2][0]

SUCCEEDED = "succeeded"
CREATION = "Subscription creation"


def real_charges(charges: DataFrame) -> DataFrame:
    """Charges whose amount is not a test amount (100 or 200 cents)."""
    return charges.filter(not_test_amount("amount"))


def card_brand(col: str = "payment_method_details") -> Column:
    return F.lower(F.from_json(F.col(col), CARD_SCHEMA)["card"]["brand"])


def flatten_charge_json(charges: DataFrame) -> DataFrame:
    """Card, billing, outcome and metadata fields of each charge as plain columns."""
    card = F.from_json("payment_method_details", CARD_SCHEMA)["card"]
    outcome = F.from_json("outcome", OUTCOME_SCHEMA)
    return (
        charges.withColumn("_card", card)
        .withColumn("_outcome", outcome)
        .withColumn("card_brand", F.lower(F.col("_card.brand")))
        .withColumn("card_country", F.col("_card.country"))
        .withColumn("card_funding", F.col("_card.funding"))
        .withColumn("card_last4", F.col("_card.last4"))
        .withColumn("card_bin", F.col("_card.iin"))
        .withColumn("card_issuer", F.col("_card.issuer"))
        .withColumn("card_product", F.col("_card.product"))
        .withColumn("billing_country", F.from_json("billing_details", BILLING_SCHEMA)["address"]["country"])
        .withColumn("risk_level", F.col("_outcome.risk_level"))
        .withColumn("risk_score", F.col("_outcome.risk_score"))
        .withColumn("outcome_type", F.col("_outcome.type"))
        .withColumn("outcome_reason", F.col("_outcome.reason"))
        .withColumn("charge_session_id", F.from_json("metadata", SESSION_META_SCHEMA)["ff_session_id"])
        .drop("_card", "_outcome")
    )


def failure_category(status: Column, code: Column) -> Column:
    """Category of a failed charge's code; NULL when the charge succeeded."""
    expr = None
    for codes, cat, _ in FAILURE_RULES:
        expr = (F.when(code.isin(*codes), F.lit(cat)) if expr is None
                else expr.when(code.isin(*codes), F.lit(cat)))
    return F.when(status == SUCCEEDED, F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit(FALLBACK_CATEGORY)))


def recovery_action(status: Column, code: Column) -> Column:
    expr = None
    for codes, _, act in FAILURE_RULES:
        expr = (F.when(code.isin(*codes), F.lit(act)) if expr is None
                else expr.when(code.isin(*codes), F.lit(act)))
    return F.when(status == SUCCEEDED, F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit(FALLBACK_ACTION)))


def classify_failures(charges: DataFrame) -> DataFrame:
    st, code = F.col("status"), F.col("failure_code")
    return charges.withColumn("failure_category", failure_category(st, code)).withColumn(
        "recovery_action", recovery_action(st, code)
    )


def derive_refund_and_risk(charges: DataFrame) -> DataFrame:
    """Refund amounts and flags, and the risk flags, of flattened charges.

    ``is_fraud_decline`` and ``is_blocked`` stay NULL when their input is NULL.
    """
    refund = F.coalesce(F.col("amount_refunded"), F.lit(0))
    return (
        charges.withColumn("amount_usd", cents_to_usd("amount"))
        .withColumn("refund_amount_usd", cents_to_usd(refund))
        .withColumn("net_revenue_usd", cents_to_usd(F.col("amount") - refund))
        .withColumn("is_fully_refunded", refund >= F.col("amount"))
        .withColumn("refund_ratio", F.when(F.col("amount") > 0, refund / F.col("amount")).otherwise(F.lit(0.0)))
        .withColumn("is_refunded", F.coalesce(F.col("refunded"), F.lit(False)))
        .withColumn("is_disputed", F.coalesce(F.col("disputed"), F.lit(False)))
        .withColumn("is_fraud_decline", F.col("failure_code").isin(*FRAUD_CODES))
        .withColumn("is_blocked", F.col("outcome_type") == "blocked")
    )


def session_id_from_metadata(col: str = "metadata") -> Column:
    return F.from_json(F.col(col), SESSION_META_SCHEMA)["ff_session_id"]


def flatten_subscription_json(subs: DataFrame) -> DataFrame:
    """Session id from the metadata and the plan fields of provider subscriptions."""
    plan = F.from_json("plan", PLAN_SCHEMA)
    return (
        subs.withColumn("ff_session_id", session_id_from_metadata("metadata"))
        .withColumn("_plan", plan)
        .withColumn("plan_product", F.col("_plan.product"))
        .withColumn("plan_interval", F.col("_plan.interval"))
        .withColumn("plan_interval_count", F.col("_plan.interval_count"))
        .withColumn("plan_currency", F.col("_plan.currency"))
        .withColumn("plan_amount", F.col("_plan.amount"))
        .drop("_plan")
    )
