"""Marketing attribution: campaign matching, the attribution and performance marts, and reports.

A funnel session is tied to marketing in two ways: the profile's first product event carries the UTM
fields it arrived with, and the session's landing URL carries UTM fields, the click id and the ad id.
Campaign values are matched to the ad platform's campaigns by id or by the URL-encoded name; landing
URLs are matched to an ad by id, a campaign by name, or an ad by name.

Candidates of a name match are reduced per name with a ``max`` over a struct (latest created time,
then greatest id) before the join, so every match is a many-to-one equi-join: a hot campaign value
on the large side meets exactly one row, and adaptive execution splits a skewed partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.funnels import hours_between
from tidemark.functions.money import MONEY
from tidemark.functions.payments import flatten_subscription_json
from tidemark.plans.ads import ad_daily_stats
from tidemark.plans.events import profile_first_touch_channel
from tidemark.plans.installs import install_stats
from tidemark.plans.revenue import credit_charge_once, subscription_first_charge
from tidemark.plans.staging import platform_time
from tidemark.sources.sinks import write_mart
from tidemark.sources.tables import Tables


def encoded_name(name: Column) -> Column:
    """A campaign name as it appears in a URL parameter: spaces as ``+``, commas as ``%2C``."""
    return F.replace(F.replace(name, F.lit(" "), F.lit("+")), F.lit(","), F.lit("%2C"))


def latest_per(df: DataFrame, key: Column, fields: Sequence[str]) -> DataFrame:
    """Per ``key`` value, the row with the latest ``created_time`` (then greatest id): one row per key."""
    best = F.max(F.struct(platform_time("created_time").alias("_t"), F.col("id"), *[F.col(f) for f in fields]))
    return (df.filter(key.isNotNull()).groupBy(key.alias("_key")).agg(best.alias("_b"))
            .select("_key", F.col("_b.id").alias("id"), *[F.col(f"_b.{f}").alias(f) for f in fields]))


def match_campaigns(df: DataFrame, value: str, campaigns: DataFrame) -> DataFrame:
    """``df`` with the campaign its ``value`` column names: by id, else by encoded name."""
    by_id = campaigns.filter(F.col("id").isNotNull()).select(
        F.col("id").alias("_id_key"), F.col("id").alias("_i_id"), F.col("name").alias("_i_name"),
        F.col("objective").alias("_i_obj")).dropDuplicates(["_id_key"])
    by_name = latest_per(campaigns.filter(F.col("name").isNotNull()), encoded_name(F.col("name")),
                         ["name", "objective"]).select(
        F.col("_key").alias("_name_key"), F.col("id").alias("_n_id"), F.col("name").alias("_n_name"),
        F.col("objective").alias("_n_obj"))
    out = (df.join(by_id, F.col(value) == F.col("_id_key"), "left")
           .join(by_name, F.col(value) == F.col("_name_key"), "left"))
    hit = F.col("_i_id").isNotNull()
    return (out.withColumn("facebook_campaign_id", F.when(hit, F.col("_i_id")).otherwise(F.col("_n_id")))
            .withColumn("facebook_campaign_name", F.when(hit, F.col("_i_name")).otherwise(F.col("_n_name")))
            .withColumn("facebook_campaign_objective", F.when(hit, F.col("_i_obj")).otherwise(F.col("_n_obj")))
            .drop("_id_key", "_i_id", "_i_name", "_i_obj", "_name_key", "_n_id", "_n_name", "_n_obj"))


def campaign_match(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Each profile's first-touch campaign value with the ad campaign it names."""
    touch = profile_first_touch_channel(events).select("profile_id", "utm_campaign")
    return match_campaigns(touch, "utm_campaign", campaigns).select(
        "profile_id", "utm_campaign", "facebook_campaign_id", "facebook_campaign_name", "facebook_campaign_objective")


URL_PARAMS = ("utm_source", "utm_medium", "utm_campaign", "utm_content", "fbclid", "ad_id")


def url_param(url: Column, name: str) -> Column:
    """The text after the first ``name=`` in ``url`` up to the next ``&`` or the end, not decoded."""
    token = f"{name}="
    pos = F.instr(url, token)
    rest = F.substring(url, pos + F.lit(len(token)), F.lit(1 << 30))
    return F.when(pos > 0, F.substring_index(rest, "&", 1))


def match_ads_from_origin(sessions: DataFrame, ads: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Each session's landing-URL parameters and the ad or campaign they point to.

    First success wins: the ad id names an ad; else the campaign value is a campaign name; else the
    content value is an ad name.
    """
    s = sessions.select(F.col("id").alias("session_id"), *[url_param(F.col("origin"), p).alias(p) for p in URL_PARAMS])
    ad_by_id = latest_per(ads, F.col("id"), ["campaign_id"]).select(
        F.col("_key").alias("_a_key"), F.col("id").alias("_a_ad"), F.col("campaign_id").alias("_a_camp"))
    camp_by_name = latest_per(campaigns, F.col("name"), []).select(
        F.col("_key").alias("_c_key"), F.col("id").alias("_c_camp"))
    ad_by_name = latest_per(ads, F.col("name"), ["campaign_id"]).select(
        F.col("_key").alias("_n_key"), F.col("id").alias("_n_ad"), F.col("campaign_id").alias("_n_camp"))
    m = (s.join(ad_by_id, F.col("ad_id") == F.col("_a_key"), "left")
         .join(camp_by_name, F.col("utm_campaign") == F.col("_c_key"), "left")
         .join(ad_by_name, F.col("utm_content") == F.col("_n_key"), "left"))
    by_ad, by_camp, by_name = F.col("_a_key").isNotNull(), F.col("_c_key").isNotNull(), F.col("_n_key").isNotNull()
    method = (F.when(by_ad, F.lit("ad_id")).when(by_camp, F.lit("campaign_name"))
              .when(by_name, F.lit("ad_name")))
    ad = F.when(by_ad, F.col("_a_ad")).when(by_camp, F.lit(None)).when(by_name, F.col("_n_ad"))
    camp = F.when(by_ad, F.col("_a_camp")).when(by_camp, F.col("_c_camp")).when(by_name, F.col("_n_camp"))
    return m.select("session_id", *URL_PARAMS, method.alias("match_method"), ad.cast("string").alias("matched_ad_id"),
                    camp.alias("matched_campaign_id"))


PRODUCTION = "prod"
TOUCH_FIELDS = ["utm_source", "utm_medium", "utm_campaign", "utm_content", "utm_term", "fbclid", "gclid", "referrer",
                "referring_domain", "attribution_channel", "is_paid_traffic", "is_facebook_traffic"]


def marketing_attribution(sessions: DataFrame, funnels: DataFrame, psp_subs: DataFrame, charges: DataFrame,
                          ff_subs: DataFrame, events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Sessions of production funnels with their provider subscriptions, first charge credited once,
    the profile's first touch, the matched campaign and the marketing channel.

    One row per session and provider subscription that names it (one row with NULL subscription
    fields when none does). Revenue is the subscription's first charge, credited to the earliest
    production session that links to it. Billing terms are those of the provider's plan. The funnel
    subscription fields come from the earliest live (non-sandbox) funnel subscription whose ``psp_id``
    is the provider subscription. Hours to convert run from the session to the provider subscription.
    """
    prod = funnels.filter(F.col("environment") == PRODUCTION).select(
        F.col("id").alias("funnel_id"), F.col("title").alias("funnel_title"), F.col("type").alias("funnel_type"))
    in_production = sessions.join(prod.select("funnel_id"), "funnel_id", "left_semi")
    s = sessions.select(F.col("id").alias("session_id"), "profile_id", "funnel_id", "country", "city",
                        F.col("created_at").alias("session_created_at"), "origin").join(prod, "funnel_id")
    subs = (flatten_subscription_json(psp_subs).filter(F.col("ff_session_id").isNotNull())
            .select(F.col("id").alias("subscription_id"), F.col("ff_session_id").alias("session_id"), "customer",
                    F.col("created").alias("subscription_created_at"), F.col("status").alias("subscription_status"),
                    F.col("plan_interval").alias("billing_interval"),
                    F.col("plan_interval_count").alias("billing_interval_count"), F.col("plan_currency").alias("currency")))
    credited = credit_charge_once(in_production, subscription_first_charge(psp_subs, charges))
    ff_first = (ff_subs.filter(F.col("psp_id").isNotNull() & (F.col("sandbox") == F.lit(False)))
                .groupBy(F.col("psp_id").alias("subscription_id"))
                .agg(F.min(F.struct("created_at", "id", "status", "payment_provider")).alias("_f"))
                .select("subscription_id", F.col("_f.id").alias("funnel_subscription_id"),
                        F.col("_f.status").alias("funnel_subscription_status"), F.col("_f.payment_provider").alias("payment_provider")))
    linked = (subs.join(credited.select("session_id", "subscription_id", "charge_id", "revenue_usd"),
                        ["session_id", "subscription_id"], "left")
              .join(ff_first, "subscription_id", "left"))
    touch = profile_first_touch_channel(events).select("profile_id", *TOUCH_FIELDS)
    touch = match_campaigns(touch, "utm_campaign", campaigns).drop("facebook_campaign_objective")
    out = s.join(linked, "session_id", "left").join(touch, "profile_id", "left")
    return out.select(
        "session_id", F.to_date("session_created_at").alias("session_date"), "session_created_at", "profile_id",
        "funnel_id", "funnel_title", "funnel_type", "country", "city", "origin", "subscription_id", "customer",
        "subscription_created_at", "subscription_status", "billing_interval", "billing_interval_count", "currency",
        "funnel_subscription_id", "funnel_subscription_status", "payment_provider", "charge_id",
        F.col("revenue_usd").cast(MONEY).alias("revenue_usd"),
        F.col("subscription_id").isNotNull().alias("is_converted"), F.col("revenue_usd").isNotNull().alias("is_paid"),
        hours_between(F.col("session_created_at"), F.col("subscription_created_at")).alias("hours_to_convert"),
        *TOUCH_FIELDS, "facebook_campaign_id", "facebook_campaign_name")


def dominant_funnel_per_campaign(attribution: DataFrame) -> DataFrame:
    """Per matched campaign, the funnel most of its attributed sessions went through (ties: least id).

    Sessions are counted distinct per (campaign, funnel) first; the choice is a ``min`` over
    (-sessions, funnel) per campaign on that small table.
    """
    per = (attribution.filter(F.col("facebook_campaign_id").isNotNull())
           .groupBy("facebook_campaign_id", "funnel_id", "funnel_title")
           .agg(F.countDistinct("session_id").alias("sessions")))
    best = per.groupBy("facebook_campaign_id").agg(
        F.sum("sessions").alias("campaign_sessions"),
        F.min(F.struct((-F.col("sessions")).alias("_neg"), "funnel_id", "funnel_title", "sessions")).alias("_b"))
    return best.select("facebook_campaign_id", F.col("_b.funnel_id").alias("funnel_id"),
                       F.col("_b.funnel_title").alias("funnel_title"), F.col("_b.sessions").alias("funnel_sessions"),
                       F.col("campaign_sessions").cast("bigint").alias("campaign_sessions"),
                       F.round(F.col("_b.sessions") / F.col("campaign_sessions"), 4).alias("funnel_share"))


NONE_LABEL = "(none)"


def revenue_breakdown(attribution: DataFrame) -> DataFrame:
    """Sessions, converted sessions and revenue by UTM source/medium, billing interval, campaign
    presence and charge presence, stacked as (dimension, value) rows.

    Each row is expanded into its four dimension values and reduced in one aggregation.
    """
    dims = F.array(
        F.struct(F.lit("utm_source_medium").alias("dimension"),
                 F.concat_ws(" / ", F.coalesce("utm_source", F.lit(NONE_LABEL)),
                             F.coalesce("utm_medium", F.lit(NONE_LABEL))).alias("value")),
        F.struct(F.lit("billing_interval").alias("dimension"),
                 F.coalesce("billing_interval", F.lit(NONE_LABEL)).alias("value")),
        F.struct(F.lit("has_campaign").alias("dimension"),
                 F.col("facebook_campaign_id").isNotNull().cast("string").alias("value")),
        F.struct(F.lit("has_charge").alias("dimension"), F.col("charge_id").isNotNull().cast("string").alias("value")))
    rows = attribution.select("session_id", "is_converted", "revenue_usd", F.explode(dims).alias("d"))
    return (rows.groupBy(F.col("d.dimension").alias("dimension"), F.col("d.value").alias("value"))
            .agg(F.countDistinct("session_id").alias("sessions"),
                 F.countDistinct(F.when(F.col("is_converted"), F.col("session_id"))).alias("converted_sessions"),
                 F.coalesce(F.sum("revenue_usd"), F.lit(0)).cast(MONEY).alias("revenue_usd")))


def _div(n: Column, d: Column, scale: float = 1.0, digits: int | None = None) -> Column:
    r = F.when(d > 0, n.cast("double") / d.cast("double") * F.lit(scale))
    return F.round(r, digits) if digits is not None else r


def marketing_performance(insights: DataFrame, campaigns: DataFrame, adsets: DataFrame, ads: DataFrame,
                          attribution: DataFrame, install_days: DataFrame | None = None) -> DataFrame:
    """Per date, campaign, ad set and ad: spend and platform counts beside attributed results.

    Attributed profiles, conversions (rows with revenue) and revenue are known per campaign and session
    day. They stand whole on the campaign-day's first ad (least ad id), so sums over ads equal what was
    attributed. A campaign-day with attributed results but no statistics gets one row with NULL ad keys;
    results without a campaign are left out. Names prefer the current metadata, and the funnel is the one
    most of the campaign's sessions went through.

    ``install_days`` holds installs and their cost per date and ad; without it both are 0. They stand on the
    ad's row of that day. Installs of an ad without statistics, or of no ad, get rows without a campaign.
    """
    sums = ["impressions", "clicks", "unique_clicks", "video_3_sec_plays", "thru_plays", "fb_registrations", "fb_purchases", "fb_leads"]
    # A campaign-day holds one row per ad here, a number the ad platform bounds.
    first_ad = Window.partitionBy("date", "facebook_campaign_id").orderBy("facebook_ad_id", "facebook_adset_id")
    stats = (ad_daily_stats(insights)
             .groupBy("date", "facebook_campaign_id", "facebook_adset_id", "facebook_ad_id")
             .agg(F.sum("spend_usd").cast(MONEY).alias("spend_usd"), *[F.sum(c).alias(c) for c in sums],
                  F.max("campaign_name").alias("_s_campaign"), F.max("adset_name").alias("_s_adset"),
                  F.max("ad_name").alias("_s_ad"))
             .withColumn("_first", F.row_number().over(first_ad) == 1))
    results = ["attributed_profiles", "attributed_users", "conversions"]
    attr = (attribution.filter(F.col("facebook_campaign_id").isNotNull())
            .groupBy(F.col("session_date").alias("date"), "facebook_campaign_id")
            .agg(F.count(F.lit(1)).alias("attributed_profiles"), F.countDistinct("profile_id").alias("attributed_users"),
                 F.count("revenue_usd").alias("conversions"), F.sum("revenue_usd").cast(MONEY).alias("revenue_usd"))
            .withColumn("_first", F.lit(True)))
    rows = stats.join(attr, ["date", "facebook_campaign_id", "_first"], "full")
    if install_days is None:
        rows = rows.withColumns({"installs": F.lit(0).cast("bigint"), "install_cost_usd": F.lit(0.0)})
    else:
        once = Window.partitionBy("date", "facebook_ad_id").orderBy("facebook_campaign_id", "facebook_adset_id")
        ad_days = rows.withColumn("_first", F.col("facebook_ad_id").isNotNull() & (F.row_number().over(once) == 1))
        rows = ad_days.join(install_days.withColumnRenamed("ad_id", "facebook_ad_id").withColumn("_first", F.lit(True)), ["date", "facebook_ad_id", "_first"], "full")
    rows = rows.na.fill(0, ["spend_usd", "revenue_usd", "installs", "install_cost_usd", *sums, *results])

    def current(table: DataFrame, key: str, fields: dict[str, str]) -> DataFrame:
        return latest_per(table, F.col("id"), list(fields)).select(F.col("_key").alias(key), *[F.col(f).alias(n) for f, n in fields.items()])

    rows = (rows.join(current(campaigns, "facebook_campaign_id", {"name": "_campaign", "objective": "campaign_objective", "status": "campaign_status"}),
                      "facebook_campaign_id", "left")
            .join(current(adsets, "facebook_adset_id", {"name": "_adset", "status": "adset_status"}), "facebook_adset_id", "left")
            .join(current(ads, "facebook_ad_id", {"name": "_ad", "status": "ad_status"}), "facebook_ad_id", "left")
            .join(dominant_funnel_per_campaign(attribution).select("facebook_campaign_id", "funnel_id", "funnel_title"),
                  "facebook_campaign_id", "left"))

    def per(top: str, bottom: str, scale: float = 1.0) -> Column:
        return _div(F.col(top), F.col(bottom), scale)

    return rows.select(
        "date", "facebook_campaign_id", "facebook_adset_id", "facebook_ad_id",
        F.coalesce("_campaign", "_s_campaign").alias("campaign_name"), F.coalesce("_adset", "_s_adset").alias("adset_name"),
        F.coalesce("_ad", "_s_ad").alias("ad_name"), "campaign_objective", "campaign_status", "adset_status", "ad_status",
        "funnel_id", "funnel_title", F.col("spend_usd").cast(MONEY).alias("spend_usd"), *sums,
        "installs", "install_cost_usd", *results, F.col("revenue_usd").cast(MONEY).alias("revenue_usd"),
        per("spend_usd", "impressions", 1000.0).alias("cpm"), per("spend_usd", "clicks").alias("cpc"),
        per("clicks", "impressions").alias("ctr"), per("video_3_sec_plays", "impressions").alias("hook_rate"),
        per("thru_plays", "video_3_sec_plays").alias("hold_rate"),
        per("fb_registrations", "clicks").alias("clicks_to_regs_rate"),
        per("fb_purchases", "fb_registrations").alias("regs_to_purchase_rate"),
        per("fb_purchases", "clicks").alias("clicks_to_purchase_rate"),
        per("spend_usd", "fb_registrations").alias("cost_per_registration"),
        per("spend_usd", "fb_purchases").alias("cost_per_first_purchase"),
        per("spend_usd", "conversions").alias("cost_per_conversion"), per("install_cost_usd", "installs").alias("cost_per_install"),
        per("revenue_usd", "conversions").alias("revenue_per_conversion"), per("revenue_usd", "spend_usd").alias("roas"))


def creative_report(performance: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Per current ad name over ``[start, end]``: delivery sums, percent rates and unit costs to two places,
    mean hook and hold rates of its ad-days, and return on spend; highest spend first."""
    perf = performance.filter(F.col("ad_name").isNotNull())
    if start is not None:
        perf = perf.filter(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        perf = perf.filter(F.col("date") <= F.lit(end).cast("date"))
    sums = perf.groupBy("ad_name").agg(
        F.sum("spend_usd").cast(MONEY).alias("spend_usd"), F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"), F.sum("conversions").alias("conversions"),
        F.sum("revenue_usd").cast(MONEY).alias("revenue_usd"), F.avg("hook_rate").alias("hook_rate"), F.avg("hold_rate").alias("hold_rate"))
    s, i, c, v, r = (F.col(x) for x in ("spend_usd", "impressions", "clicks", "conversions", "revenue_usd"))
    return (sums.select("ad_name", "spend_usd", "impressions", "clicks", "conversions", "revenue_usd",
                        _div(c, i, 100.0, 2).alias("ctr_pct"), _div(v, c, 100.0, 2).alias("conversion_rate_pct"),
                        _div(s, c, 1.0, 2).alias("cpc"), _div(s, i, 1000.0, 2).alias("cpm"),
                        _div(s, v, 1.0, 2).alias("cost_per_conversion"), F.round("hook_rate", 4).alias("hook_rate"),
                        F.round("hold_rate", 4).alias("hold_rate"), _div(r, s, 1.0, 2).alias("roas"))
            .orderBy(F.col("spend_usd").desc_nulls_last(), F.col("ad_name")))


# Jobs over a folder of raw tables: each takes (spark, root) and returns the result table.

def attribution_of(t: Tables) -> DataFrame:
    return marketing_attribution(t.funnel_sessions, t.funnels, t.psp_subscriptions, t.charges,
                                 t.funnel_subscriptions, t.app_events, t.ad_campaigns)


def run_campaign_match(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return campaign_match(t.app_events, t.ad_campaigns)


def run_match_ads_from_origin(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return match_ads_from_origin(t.funnel_sessions, t.ads, t.ad_campaigns)


def run_marketing_attribution(spark, root: str) -> DataFrame:
    return attribution_of(Tables(spark, root))


def run_dominant_funnel_per_campaign(spark, root: str) -> DataFrame:
    return dominant_funnel_per_campaign(attribution_of(Tables(spark, root)))


def run_revenue_breakdown(spark, root: str) -> DataFrame:
    return revenue_breakdown(attribution_of(Tables(spark, root)))


def run_marketing_performance(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    # Results and dominant funnels both read the attribution: written once, read twice.
    attribution = write_mart(attribution_of(t), "marketing_attribution")
    return marketing_performance(t.ad_insights, t.ad_campaigns, t.ad_sets, t.ads, attribution, install_stats(t.installs))


def run_creative_report(spark, root: str, start: str | None = None, end: str | None = None) -> DataFrame:
    return creative_report(run_marketing_performance(spark, root), start, end)


# Reference SQL (DuckDB dialect, raw tables as views under their names).

MATCH_ADS_FROM_ORIGIN_SQL = """
WITH s AS (
  SELECT id AS session_id,
         CASE WHEN instr(origin, 'utm_source=') > 0 THEN split_part(substr(origin, instr(origin, 'utm_source=') + 11), '&', 1) END AS utm_source,
         CASE WHEN instr(origin, 'utm_medium=') > 0 THEN split_part(substr(origin, instr(origin, 'utm_medium=') + 11), '&', 1) END AS utm_medium,
         CASE WHEN instr(origin, 'utm_campaign=') > 0 THEN split_part(substr(origin, instr(origin, 'utm_campaign=') + 13), '&', 1) END AS utm_campaign,
         CASE WHEN instr(origin, 'utm_content=') > 0 THEN split_part(substr(origin, instr(origin, 'utm_content=') + 12), '&', 1) END AS utm_content,
         CASE WHEN instr(origin, 'fbclid=') > 0 THEN split_part(substr(origin, instr(origin, 'fbclid=') + 7), '&', 1) END AS fbclid,
         CASE WHEN instr(origin, 'ad_id=') > 0 THEN split_part(substr(origin, instr(origin, 'ad_id=') + 6), '&', 1) END AS ad_id
  FROM funnel_sessions),
a AS (SELECT id, campaign_id, name, row_number() OVER (PARTITION BY id ORDER BY CAST(substr(created_time, 1, 19) AS TIMESTAMP) DESC NULLS LAST, id DESC) AS rn FROM ads WHERE id IS NOT NULL),
an AS (SELECT id, campaign_id, name, row_number() OVER (PARTITION BY name ORDER BY CAST(substr(created_time, 1, 19) AS TIMESTAMP) DESC NULLS LAST, id DESC) AS rn FROM ads WHERE name IS NOT NULL),
cn AS (SELECT id, name, row_number() OVER (PARTITION BY name ORDER BY CAST(substr(created_time, 1, 19) AS TIMESTAMP) DESC NULLS LAST, id DESC) AS rn FROM ad_campaigns WHERE name IS NOT NULL)
SELECT s.*,
       CASE WHEN a.id IS NOT NULL THEN 'ad_id' WHEN cn.id IS NOT NULL THEN 'campaign_name' WHEN an.id IS NOT NULL THEN 'ad_name' END AS match_method,
       CASE WHEN a.id IS NOT NULL THEN a.id WHEN cn.id IS NOT NULL THEN NULL ELSE an.id END AS matched_ad_id,
       CASE WHEN a.id IS NOT NULL THEN a.campaign_id WHEN cn.id IS NOT NULL THEN cn.id ELSE an.campaign_id END AS matched_campaign_id
FROM s
LEFT JOIN a ON a.id = s.ad_id AND a.rn = 1
LEFT JOIN cn ON cn.name = s.utm_campaign AND cn.rn = 1
LEFT JOIN an ON an.name = s.utm_content AND an.rn = 1"""

CAMPAIGN_MATCH_SQL = """
WITH p AS (SELECT *, substr(device_id, 7) AS profile_id FROM app_events WHERE device_id LIKE 'fnlfx_%'),
r AS (SELECT *, row_number() OVER (PARTITION BY profile_id ORDER BY event_time, uuid,
  user_properties NULLS FIRST, device_id, amplitude_id NULLS FIRST, platform NULLS FIRST, os_name NULLS FIRST) AS rn
  FROM p),
t AS (SELECT profile_id, json_extract_string(user_properties, '$.initial_utm_campaign') AS utm_campaign
  FROM r WHERE rn = 1),
byname AS (
  SELECT id, name, objective, replace(replace(name, ' ', '+'), ',', '%2C') AS k,
         row_number() OVER (PARTITION BY replace(replace(name, ' ', '+'), ',', '%2C')
                            ORDER BY CAST(substr(created_time, 1, 19) AS TIMESTAMP) DESC NULLS LAST, id DESC) AS rn
  FROM ad_campaigns WHERE name IS NOT NULL)
SELECT t.profile_id, t.utm_campaign,
       CASE WHEN c.id IS NOT NULL THEN c.id ELSE n.id END AS facebook_campaign_id,
       CASE WHEN c.id IS NOT NULL THEN c.name ELSE n.name END AS facebook_campaign_name,
       CASE WHEN c.id IS NOT NULL THEN c.objective ELSE n.objective END AS facebook_campaign_objective
FROM t
LEFT JOIN ad_campaigns c ON c.id = t.utm_campaign
LEFT JOIN byname n ON n.k = t.utm_campaign AND n.rn = 1"""
