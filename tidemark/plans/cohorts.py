"""How groups of users and subscriptions pay over time, and how far funnel sessions of a campaign get."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.money import MONEY
from tidemark.functions.payments import SUCCEEDED, flatten_subscription_json, real_charges
from tidemark.plans.events import profile_first_touch_channel, web_events
from tidemark.plans.marketing import match_ads_from_origin
from tidemark.plans.revenue import matched_subscription_ids, subscription_first_charge, with_charge_profile
from tidemark.sources.sinks import write_mart
from tidemark.sources.tables import Tables

RENEWAL, UPSELL = "Subscription update", "Upsell"
DAYS_OF_INTERVAL = {"day": 1, "week": 7, "month": 30, "year": 365}


def month_index(time: Column | str) -> Column:
    return F.year(time) * 12 + F.month(time)


def channel_ltv_cohorts(events: DataFrame, charges: DataFrame, subs: DataFrame, ff_subs: DataFrame) -> DataFrame:
    """Cumulative payers and revenue per acquisition month, marketing channel and month since then.

    Every cohort has a row for each month up to the highest that any user's payment reached, with or without
    payments in it. A payment before the user's first event counts in month 0. Refunds are not deducted.
    """
    users = write_mart(profile_first_touch_channel(events).select(
        "profile_id", F.trunc("first_event_at", "month").alias("cohort_month"), "attribution_channel"), "acquired_users")
    cohort = ["cohort_month", "attribution_channel"]
    succeeded = real_charges(charges).filter(F.col("status") == SUCCEEDED).select("id", "customer", "created", "amount")
    paid = with_charge_profile(succeeded, subs, ff_subs).join(users, F.col("charge_profile_id") == F.col("profile_id"))
    month = F.greatest(month_index("created") - month_index("cohort_month"), F.lit(0)).alias("month_number")
    paid = write_mart(paid.groupBy("profile_id", *cohort, month).agg(F.sum("amount").alias("cents")), "paid_months")

    firsts = paid.groupBy("profile_id", *cohort).agg(F.min("month_number").alias("month_number"))
    monthly = paid.select(*cohort, "month_number", "cents", F.lit(0).alias("payers")).unionByName(
        firsts.select(*cohort, "month_number", F.lit(0).alias("cents"), F.lit(1).alias("payers")))
    last_month = paid.agg(F.max("month_number")).first()[0] or 0
    grid = users.groupBy(*cohort).agg(F.count("*").alias("profiles")).withColumn(
        "month_number", F.explode(F.sequence(F.lit(0), F.lit(last_month))))
    so_far = Window.partitionBy(*cohort).orderBy("month_number")
    sums = monthly.groupBy(*cohort, "month_number").agg(F.sum("cents").alias("cents"), F.sum("payers").alias("payers"))
    total = lambda c: F.coalesce(F.sum(c).over(so_far), F.lit(0))
    return grid.join(sums, [*cohort, "month_number"], "left").select(
        *cohort, "month_number", "profiles", total("payers").alias("paying_profiles"),
        (total("cents") / 100).cast(MONEY).alias("cumulative_revenue_usd"), (total("cents") / 100 / F.col("profiles")).alias("ltv_usd"))


def paid_renewals(charges: DataFrame, subs: DataFrame, end: Column) -> DataFrame:
    """``matched_sub_id`` and how many renewals that subscription had ``paid`` by ``end``; none without any."""
    renewals = real_charges(charges).filter((F.col("status") == SUCCEEDED) & (F.col("description") == RENEWAL) & (F.col("created") <= end))
    return matched_subscription_ids(renewals.select("id", "customer", "created"), subs).groupBy("matched_sub_id").agg(F.count("*").alias("paid"))


def renewal_retention(subs: DataFrame, charges: DataFrame, as_of: str | None = None) -> DataFrame:
    """Of the subscriptions whose n-th renewal was due by ``as_of``, how many had paid n renewals.

    One row per start month, billing interval, interval count and n. Cancelled subscriptions stay due.
    Subscriptions without a known interval or with a count below 1 are left out. ``as_of`` defaults to the
    latest charge. Subscriptions are counted by how many renewals were due and paid before these are listed
    one by one, so the listing grows with the calendar only.
    """
    end = F.lit(as_of or charges.agg(F.max("created").cast("string")).first()[0]).cast("timestamp")
    paid = paid_renewals(charges, subs, end)
    days = F.create_map(*[F.lit(x) for pair in DAYS_OF_INTERVAL.items() for x in pair])[F.col("plan_interval")]
    started = flatten_subscription_json(subs).filter("plan_interval_count >= 1").select(
        F.col("id").alias("matched_sub_id"), F.trunc("created", "month").alias("cohort_month"), F.col("plan_interval").alias("billing_interval"),
        F.col("plan_interval_count").cast("int").alias("interval_count"),
        F.floor((F.unix_micros(end) - F.unix_micros("created")) / (days * F.col("plan_interval_count") * 86_400_000_000)).cast("int").alias("due"))
    group = ["cohort_month", "billing_interval", "interval_count"]
    counted = started.filter("due >= 1").join(paid, "matched_sub_id", "left").groupBy(
        *group, "due", F.coalesce("paid", F.lit(0)).alias("paid")).agg(F.count("*").alias("n"))
    listed = counted.withColumn("renewal_number", F.explode(F.sequence(F.lit(1), F.col("due"))))
    return listed.groupBy(*group, "renewal_number").agg(
        F.sum("n").alias("due_subscriptions"), F.sum(F.when(F.col("paid") >= F.col("renewal_number"), F.col("n")).otherwise(0)).alias("renewed_subscriptions")
    ).withColumn("retention_rate", F.col("renewed_subscriptions") / F.col("due_subscriptions"))


def funnel_screen_rates(sessions: DataFrame, ads: DataFrame, campaigns: DataFrame, events: DataFrame, subs: DataFrame, charges: DataFrame) -> DataFrame:
    """Per day and matched campaign: how many sessions reach a second screen and the paywall, buy there, and buy an upsell.

    An event that was delivered repeatedly counts once. Rates are fractions, NULL where nobody could convert.
    """
    steps = web_events(events).filter(F.col("event_type").isin("quiz_step_viewed", "paywall_viewed")).select("ff_session_id", "event_type", "uuid").distinct()
    seen = steps.groupBy(F.col("ff_session_id").alias("id")).agg(
        F.count_if(F.col("event_type") == "quiz_step_viewed").alias("screens"), F.count_if(F.col("event_type") == "paywall_viewed").alias("paywalls"))
    upsold = charges.filter((F.col("status") == SUCCEEDED) & F.col("description").startswith(UPSELL)).select("customer", F.lit(True).alias("upsold")).distinct()
    buyers = subscription_first_charge(subs, charges).join(upsold, "customer", "left").groupBy(F.col("ff_session_id").alias("id")).agg(
        F.lit(True).alias("buyer"), F.bool_or("upsold").alias("upsold"))
    matched = match_ads_from_origin(sessions, ads, campaigns).select(F.col("session_id").alias("id"), F.col("matched_campaign_id").alias("campaign_id"))
    rows = sessions.select("id", F.to_date("created_at").alias("date")).join(matched, "id").join(seen, "id", "left").join(buyers, "id", "left")
    paywall = F.col("paywalls") > 0
    found = rows.groupBy("date", "campaign_id").agg(
        F.count("*").alias("sessions"), F.count_if(F.col("screens") > 0).alias("first"), F.count_if(F.col("screens") > 1).alias("second"),
        F.count_if(paywall).alias("paywall"), F.count_if(paywall & F.col("buyer")).alias("bought"), F.count("buyer").alias("buyers"), F.count_if("upsold").alias("upsold"))
    rate = lambda part, whole: F.when(F.col(whole) > 0, F.col(part) / F.col(whole))
    return found.select("date", "campaign_id", "sessions", rate("second", "first").alias("cr_1to2_screen"), rate("paywall", "sessions").alias("cr_to_paywall"),
                        rate("bought", "paywall").alias("paywall_cvr"), rate("upsold", "buyers").alias("upsell_cr"))


def run_channel_ltv_cohorts(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return channel_ltv_cohorts(t.app_events, t.charges, t.psp_subscriptions, t.funnel_subscriptions)


def run_renewal_retention(spark, root: str, as_of: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    return renewal_retention(t.psp_subscriptions, t.charges, as_of)


def run_funnel_screen_rates(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return funnel_screen_rates(t.funnel_sessions, t.ads, t.ad_campaigns, t.app_events, t.psp_subscriptions, t.charges)
