"""Credit for purchases, shared among the campaigns that led to them.

Crediting the last campaign alone hides those that brought the visitor first. Here every visitor's sessions
are a walk from campaign to campaign that ends with a purchase or without one, and a campaign is worth the
purchases that would be lost if every walk ended on reaching it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tidemark.operators.windows import previous_rows, store_in_order
from tidemark.plans.marketing import match_ads_from_origin
from tidemark.plans.revenue import subscription_first_charge
from tidemark.sources.tables import Tables


def campaign_steps(sessions: DataFrame, matched: DataFrame, buying: DataFrame) -> DataFrame:
    """Each profile's sessions up to its first purchase: ``profile_id``, ``campaign_id``, ``bought``, and the session ``before``.

    ``before`` is NULL for a profile's first session. A profile may hold any share of the sessions: they are
    sorted over all tasks.
    """
    campaign = matched.select(F.col("session_id").alias("id"), F.col("matched_campaign_id").alias("campaign_id"))
    named = buying.select(F.col("ff_session_id").alias("id"), F.lit(True).alias("bought")).distinct()
    visits = (sessions.filter("profile_id is not null").select("id", "profile_id", "created_at").join(campaign, "id")
              .join(named, "id", "left").withColumn("bought", F.coalesce("bought", F.lit(False))))
    first = visits.filter("bought").groupBy("profile_id").agg(F.min(F.struct("created_at", "id")).alias("purchase"))
    path = visits.join(first, "profile_id", "left").filter(F.col("purchase").isNull() | (F.struct("created_at", "id") <= F.col("purchase")))
    ordered = store_in_order(path.select("profile_id", "created_at", "id", "campaign_id", "bought"), ["profile_id", "created_at", "id"])
    steps = previous_rows(ordered, ["profile_id", "campaign_id"], "before")
    return steps.select("profile_id", "campaign_id", "bought", F.when(F.col("before.profile_id") == F.col("profile_id"), F.col("before")).alias("before"))


def campaign_moves(steps: DataFrame) -> DataFrame:
    """How often walks moved from each campaign to each other one, and how often the session there ended in a purchase."""
    return steps.groupBy("campaign_id", F.col("before.campaign_id").alias("before"), F.col("before").isNull().alias("first")).agg(
        F.count("*").alias("visits"), F.count_if("bought").alias("purchases"))


def removal_effects(moves: list[Row]) -> list[tuple[str | None, float | None, float | None]]:
    """Per campaign: the share of purchases lost without it, and the purchases credited to it.

    ``moves`` are those of ``campaign_moves``. With N[a, b] the mean number of visits to b in a walk that is
    at a, a walk from the start reaches c with chance N[start, c] / N[c, c]. N[start, c] is known: it is
    c's visits per path.
    """
    place = {c: i for i, c in enumerate(dict.fromkeys(m.campaign_id for m in moves))}
    visits, purchases, between = np.zeros(len(place)), np.zeros(len(place)), np.zeros((len(place), len(place)))
    for m in moves:
        visits[place[m.campaign_id]] += m.visits
        purchases[place[m.campaign_id]] += m.purchases
        if not m.first:
            between[place[m.before], place[m.campaign_id]] += m.visits
    if not purchases.sum():
        return [(c, None, None) for c in place]
    mean_visits = np.linalg.inv(np.eye(len(place)) - between / visits[:, None])
    buys_from = mean_visits @ (purchases / visits)
    effect = visits / np.diag(mean_visits) * buys_from / purchases.sum()
    credited = purchases.sum() * effect / effect.sum()
    return [(c, float(effect[i]), float(credited[i])) for c, i in place.items()]


def campaign_removal_effect(sessions: DataFrame, ads: DataFrame, campaigns: DataFrame, subs: DataFrame, charges: DataFrame) -> DataFrame:
    """Per campaign on any path: the paths that hold it, its removal effect and the purchases credited to it.

    Sessions that match no campaign count as one more campaign, NULL. Only the counts of moves between campaigns
    pass through the driver; they grow with the number of campaigns, of which ad accounts hold some thousands at most.
    """
    steps = campaign_steps(sessions, match_ads_from_origin(sessions, ads, campaigns), subscription_first_charge(subs, charges))
    effects = sessions.sparkSession.createDataFrame(removal_effects(campaign_moves(steps).collect()), "campaign string, removal_effect double, credited_conversions double")
    paths = steps.select("campaign_id", "profile_id").distinct().groupBy("campaign_id").agg(F.count("*").alias("paths"))
    return paths.join(effects, F.col("campaign_id").eqNullSafe(F.col("campaign"))).select("campaign_id", "paths", "removal_effect", "credited_conversions")


def run_campaign_removal_effect(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return campaign_removal_effect(t.funnel_sessions, t.ads, t.ad_campaigns, t.psp_subscriptions, t.charges)
