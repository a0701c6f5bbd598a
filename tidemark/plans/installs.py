"""App installs from the mobile attribution feed: daily statistics per ad and returns per campaign."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.money import safe_ratio, sum_usd
from tidemark.functions.payments import SUCCEEDED, real_charges
from tidemark.plans.revenue import with_charge_profile
from tidemark.sources.tables import Tables


def install_cost():
    """Sum of install costs; installs without a cost add nothing."""
    return F.coalesce(F.sum("cost_value"), F.lit(0.0)).alias("install_cost_usd")


def install_stats(installs: DataFrame, media_source: str | None = None) -> DataFrame:
    """Installs and their cost per UTC date and ad, from one ``media_source`` (default: from all).

    Installs without an ad form a group of their own.
    """
    chosen = installs if media_source is None else installs.filter(F.col("media_source") == media_source)
    return chosen.groupBy(F.to_date("install_time").alias("date"), "ad_id").agg(F.count("*").alias("installs"), install_cost())


def install_campaign_returns(installs: DataFrame, charges: DataFrame, subs: DataFrame, ff_subs: DataFrame) -> DataFrame:
    """Users, payers, install cost and revenue of each campaign that brought installs.

    A user belongs to the campaign of their earliest install. Payments are summed per profile before they meet
    the users, so a campaign's size does not matter to the join.
    """
    users = installs.filter("customer_user_id is not null").groupBy("customer_user_id").agg(
        F.min(F.struct(F.col("install_time").isNull().alias("undated"), "install_time", "id", "campaign_id")).alias("first"))
    payments = real_charges(charges).filter(F.col("status") == SUCCEEDED).select("id", "customer", "created", "amount")
    paid = (with_charge_profile(payments, subs, ff_subs).filter("charge_profile_id is not null")
            .groupBy(F.col("charge_profile_id").alias("customer_user_id")).agg(F.sum("amount").alias("paid")))
    results = users.join(paid, "customer_user_id", "left").groupBy(F.col("first.campaign_id").alias("user_campaign")).agg(
        F.count("*").alias("users"), F.count("paid").alias("paying_users"), sum_usd(F.col("paid")).alias("revenue_usd"))
    costs = installs.groupBy("campaign_id").agg(install_cost())
    joined = costs.join(results, F.col("campaign_id").eqNullSafe(F.col("user_campaign")), "left").fillna(
        0, ["users", "paying_users", "revenue_usd"])
    return joined.select(
        "campaign_id", "users", "paying_users", "install_cost_usd", "revenue_usd",
        safe_ratio(F.col("install_cost_usd"), F.col("paying_users")).alias("cac_usd"),
        safe_ratio(F.col("revenue_usd"), F.col("users")).alias("ltv_usd"),
        safe_ratio(F.col("revenue_usd"), F.col("install_cost_usd")).alias("roas"))


def run_install_stats(spark, root: str, media_source: str | None = None) -> DataFrame:
    return install_stats(Tables(spark, root).installs, media_source)


def run_install_campaign_returns(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return install_campaign_returns(t.installs, t.charges, t.psp_subscriptions, t.funnel_subscriptions)
