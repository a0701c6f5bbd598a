"""Ad statistics jobs: action sums, the daily statistics mart, ratios and action diagnostics.

Input is the ad platform's daily statistics, one row per ad and day, with numbers as text and actions
as arrays. Every job is a map over rows plus at most one aggregation keyed by ad, day or action type,
so each runs with map-side partial aggregation and one shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.ads import (
    ALIAS_FAMILIES,
    COST_LEAD_TYPES,
    COST_PURCHASE_TYPES,
    COST_REGISTRATION_TYPES,
    LEAD,
    PURCHASE,
    REGISTRATION,
    VIDEO_VIEW,
    action_sum,
    ad_date,
    first_value,
    integer,
    number,
    spend,
)
from tidemark.functions.money import MONEY
from tidemark.sources.tables import Tables


def with_action_sums(insights: DataFrame) -> DataFrame:
    """Adds the reported action sums and first-listed costs of each statistics row."""
    return (insights
            .withColumn("purchases", action_sum("actions", PURCHASE))
            .withColumn("leads", action_sum("actions", LEAD))
            .withColumn("registrations", action_sum("actions", REGISTRATION))
            .withColumn("video_3_sec_plays", action_sum("actions", VIDEO_VIEW))
            .withColumn("thru_plays", action_sum("video_15_sec_watched_actions", VIDEO_VIEW))
            .withColumn("cost_per_purchase", first_value("cost_per_action_type", COST_PURCHASE_TYPES))
            .withColumn("cost_per_lead", first_value("cost_per_action_type", COST_LEAD_TYPES))
            .withColumn("cost_per_registration", first_value("cost_per_action_type", COST_REGISTRATION_TYPES))
            .withColumn("cost_per_thruplay_value", first_value("cost_per_thruplay")))


def ad_action_sums(insights: DataFrame) -> DataFrame:
    """Per ad-day row with a date: the reported action sums and first-listed cost per action."""
    return (with_action_sums(insights.filter(F.col("date_start").isNotNull()))
            .select("ad_id", ad_date().alias("date"), "purchases", "leads", "registrations",
                    "video_3_sec_plays", "thru_plays", "cost_per_purchase", "cost_per_lead",
                    "cost_per_registration", F.col("cost_per_thruplay_value").alias("cost_per_thruplay")))


DAILY_KEY = ["date", "facebook_campaign_id", "facebook_adset_id", "facebook_ad_id", "campaign_name",
             "adset_name", "ad_name"]


def ad_daily_stats(insights: DataFrame) -> DataFrame:
    """Spend, delivery and action totals per day, campaign, ad set, ad and the names on the row."""
    rows = with_action_sums(insights.filter(F.col("date_start").isNotNull() & F.col("ad_id").isNotNull()))

    def total(c, typ):
        return F.coalesce(F.sum(c), F.lit(0).cast(typ))

    return (rows.groupBy(ad_date().alias("date"), F.col("campaign_id").alias("facebook_campaign_id"),
                         F.col("adset_id").alias("facebook_adset_id"), F.col("ad_id").alias("facebook_ad_id"),
                         "campaign_name", "adset_name", "ad_name")
            .agg(total(spend("spend"), MONEY).cast(MONEY).alias("spend_usd"),
                 total(integer("impressions"), "bigint").alias("impressions"),
                 total(integer("clicks"), "bigint").alias("clicks"),
                 total(integer("unique_clicks"), "bigint").alias("unique_clicks"),
                 total(F.col("video_3_sec_plays"), "double").alias("video_3_sec_plays"),
                 total(F.col("thru_plays"), "double").alias("thru_plays"),
                 total(F.col("registrations"), "double").alias("fb_registrations"),
                 total(F.col("purchases"), "double").alias("fb_purchases"),
                 total(F.col("leads"), "double").alias("fb_leads")))


def _ratio(num: str, den: str, scale: float = 1.0):
    return F.when(F.col(den) > 0, F.col(num).cast("double") / F.col(den).cast("double") * F.lit(scale))


def ad_kpis(insights: DataFrame) -> DataFrame:
    """Delivery and funnel-step ratios of each daily statistics row; NULL without a denominator."""
    d = ad_daily_stats(insights)
    return d.select(*DAILY_KEY,
                    _ratio("spend_usd", "impressions", 1000.0).alias("cpm"),
                    _ratio("spend_usd", "clicks").alias("cpc"),
                    _ratio("clicks", "impressions").alias("ctr"),
                    _ratio("video_3_sec_plays", "impressions").alias("hook_rate"),
                    _ratio("thru_plays", "video_3_sec_plays").alias("hold_rate"),
                    _ratio("fb_registrations", "clicks").alias("clicks_to_regs_rate"),
                    _ratio("fb_purchases", "fb_registrations").alias("regs_to_purchase_rate"),
                    _ratio("fb_purchases", "clicks").alias("clicks_to_purchase_rate"),
                    _ratio("spend_usd", "fb_registrations").alias("cost_per_registration"),
                    _ratio("spend_usd", "fb_purchases").alias("cost_per_ftd"))


def action_elements(insights: DataFrame, pattern: str | None = None) -> DataFrame:
    """One row per element of every actions array, optionally for types matching a LIKE pattern."""
    el = insights.select("ad_id", "date_start", F.explode("actions").alias("a")).select(
        "ad_id", "date_start", F.col("a.action_type").alias("action_type"), F.col("a.value").alias("value"))
    return el.filter(F.col("action_type").like(pattern)) if pattern is not None else el


def action_totals(insights: DataFrame, pattern: str | None = None) -> DataFrame:
    """Occurrences and summed value of each action type; aliases stay separate types."""
    return (action_elements(insights, pattern).groupBy("action_type")
            .agg(F.count(F.lit(1)).alias("occurrences"), F.sum(number("value")).alias("total_value")))


def top_action_types(insights: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` action types with the largest summed value, ranked 1..k.

    The ranking runs over the per-type totals, one row per action type, not over the statistics.
    """
    totals = action_totals(insights)
    w = Window.orderBy(F.col("total_value").desc_nulls_last(), F.col("action_type").asc())
    return (totals.orderBy(F.col("total_value").desc_nulls_last(), F.col("action_type").asc()).limit(k)
            .withColumn("rank", F.row_number().over(w))
            .select("rank", "action_type", "occurrences", "total_value"))


def action_breakdown(insights: DataFrame, pattern: str = "%purchase%") -> DataFrame:
    """Per ad and day: total of the matching actions and a ``type=value`` list in type order.

    The list is built per row from the row's own array, so no element is exploded or shuffled;
    rows sharing an ad and day (only possible without a date) are then merged.
    """
    picked = F.filter("actions", lambda a: a["action_type"].like(pattern))
    rows = (insights.select("ad_id", "date_start", picked.alias("m"))
            .filter(F.size("m") > 0))
    merged = (rows.groupBy("ad_id", "date_start")
              .agg(F.flatten(F.collect_list("m")).alias("m")))
    sorted_m = F.array_sort(F.transform("m", lambda a: F.struct(a["action_type"].alias("t"), a["value"].alias("v"))))
    total = F.aggregate("m", F.lit(None).cast("double"),
                        lambda acc, a: F.when(a["value"].try_cast("double").isNull(), acc)
                        .otherwise(F.coalesce(acc, F.lit(0.0)) + a["value"].try_cast("double")))
    return merged.select(
        "ad_id", "date_start", total.alias("total_value"),
        F.array_join(F.transform(sorted_m, lambda e: F.concat(e["t"], F.lit("="), e["v"])), ", ").alias("breakdown"))


def ad_name_variants(insights: DataFrame) -> DataFrame:
    """Ads whose statistics carry two or more distinct names, with the names in ascending order."""
    pairs = insights.filter(F.col("ad_name").isNotNull()).select("ad_id", "ad_name").distinct()
    return (pairs.groupBy("ad_id")
            .agg(F.count(F.lit(1)).alias("name_count"), F.array_sort(F.collect_list("ad_name")).alias("names"))
            .filter(F.col("name_count") >= 2))


def ad_family_totals(insights: DataFrame, patterns: Sequence[str], ignore_case: bool = False) -> DataFrame:
    """Daily rows, impressions and spend of ads whose name matches any of the LIKE ``patterns``."""
    name = F.col("ad_name")
    conds = [(F.lower(name).like(p.lower()) if ignore_case else name.like(p)) for p in patterns]
    match = conds[0]
    for c in conds[1:]:
        match = match | c
    rows = insights.filter(F.col("date_start").isNotNull() & F.coalesce(match, F.lit(False)))
    return (rows.groupBy("date_start")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.coalesce(F.sum(integer("impressions")), F.lit(0)).cast("bigint").alias("impressions"),
                 F.coalesce(F.sum(spend("spend")), F.lit(0)).cast(MONEY).alias("spend_usd")))


def compare_action_aliases(insights: DataFrame) -> DataFrame:
    """Daily value of each alias of a conversion beside the value of the family's reported alias."""
    family_of = F.lit(None).cast("string")
    for fam, aliases in ALIAS_FAMILIES.items():
        family_of = F.when(F.col("action_type").isin(*aliases), F.lit(fam)).otherwise(family_of)
    first_of = F.lit(None).cast("string")
    for fam, aliases in ALIAS_FAMILIES.items():
        first_of = F.when(F.col("family") == fam, F.lit(aliases[0])).otherwise(first_of)
    all_aliases = [a for aliases in ALIAS_FAMILIES.values() for a in aliases]
    el = (action_elements(insights.filter(F.col("date_start").isNotNull()))
          .filter(F.col("action_type").isin(*all_aliases))
          .withColumn("date", ad_date()).withColumn("family", family_of))
    per_alias = el.groupBy("date", "family", "action_type").agg(F.sum(number("value")).alias("alias_value"))
    # One row per date and alias: the window below runs over that small table.
    w = Window.partitionBy("date", "family")
    counted = F.max(F.when(F.col("action_type") == first_of, F.col("alias_value"))).over(w)
    return per_alias.select("date", "family", "action_type", "alias_value",
                            F.coalesce(counted, F.lit(0.0)).alias("counted_value"))


def distinct_values(df: DataFrame, column: str, limit: int) -> DataFrame:
    """The ``limit`` smallest distinct non-NULL values of ``column`` as text, ranked 1, 2, ..."""
    vals = df.select(F.col(column).cast("string").alias("value")).filter(F.col("value").isNotNull()).distinct()
    top = vals.orderBy("value").limit(limit)
    return top.withColumn("rank", F.row_number().over(Window.orderBy("value"))).select("rank", "value")


# Jobs over a folder of raw tables.

def run_ad_action_sums(spark, root: str) -> DataFrame:
    return ad_action_sums(Tables(spark, root).ad_insights)


def run_ad_daily_stats(spark, root: str) -> DataFrame:
    return ad_daily_stats(Tables(spark, root).ad_insights)


def run_ad_kpis(spark, root: str) -> DataFrame:
    return ad_kpis(Tables(spark, root).ad_insights)


def run_action_totals(spark, root: str) -> DataFrame:
    return action_totals(Tables(spark, root).ad_insights)


def run_top_action_types(spark, root: str) -> DataFrame:
    return top_action_types(Tables(spark, root).ad_insights, 10)


def run_action_breakdown(spark, root: str) -> DataFrame:
    return action_breakdown(Tables(spark, root).ad_insights, "%purchase%")


def run_ad_name_variants(spark, root: str) -> DataFrame:
    return ad_name_variants(Tables(spark, root).ad_insights)


# The user-generated-content creative family, in any case.
UGC_FAMILY = ("UGC\\_%", "%ugc%")


def run_ad_family_totals(spark, root: str) -> DataFrame:
    return ad_family_totals(Tables(spark, root).ad_insights, UGC_FAMILY, ignore_case=True)


def run_compare_action_aliases(spark, root: str) -> DataFrame:
    return compare_action_aliases(Tables(spark, root).ad_insights)


def run_distinct_campaign_names(spark, root: str) -> DataFrame:
    return distinct_values(Tables(spark, root).ad_insights, "campaign_name", 100)


# Reference SQL (DuckDB dialect, raw tables as views under their names).

def _duck_sum(arr: str, typ: str) -> str:
    return (f"coalesce(list_sum(list_transform(list_filter({arr}, lambda a: a.action_type = '{typ}'), "
            f"lambda a: coalesce(TRY_CAST(a.value AS DOUBLE), 0.0))), 0.0)")


def _duck_first(arr: str, types: tuple[str, ...] | None) -> str:
    if types is None:
        return f"TRY_CAST({arr}[1].value AS DOUBLE)"
    inlist = ", ".join(f"'{t}'" for t in types)
    return f"TRY_CAST(list_filter({arr}, lambda a: a.action_type IN ({inlist}))[1].value AS DOUBLE)"


AD_ACTION_SUMS_SQL = f"""
SELECT ad_id, CAST(date_start AS DATE) AS date,
       {_duck_sum('actions', PURCHASE)} AS purchases, {_duck_sum('actions', LEAD)} AS leads,
       {_duck_sum('actions', REGISTRATION)} AS registrations, {_duck_sum('actions', VIDEO_VIEW)} AS video_3_sec_plays,
       {_duck_sum('video_15_sec_watched_actions', VIDEO_VIEW)} AS thru_plays,
       {_duck_first('cost_per_action_type', COST_PURCHASE_TYPES)} AS cost_per_purchase,
       {_duck_first('cost_per_action_type', COST_LEAD_TYPES)} AS cost_per_lead,
       {_duck_first('cost_per_action_type', COST_REGISTRATION_TYPES)} AS cost_per_registration,
       {_duck_first('cost_per_thruplay', None)} AS cost_per_thruplay
FROM ad_insights WHERE date_start IS NOT NULL
"""

AD_DAILY_STATS_SQL = f"""
SELECT CAST(date_start AS DATE) AS date, campaign_id AS facebook_campaign_id, adset_id AS facebook_adset_id,
       ad_id AS facebook_ad_id, campaign_name, adset_name, ad_name,
       CAST(coalesce(sum(TRY_CAST(spend AS DECIMAL(18,2))), 0) AS DECIMAL(18,2)) AS spend_usd,
       coalesce(sum(TRY_CAST(impressions AS BIGINT)), 0) AS impressions,
       coalesce(sum(TRY_CAST(clicks AS BIGINT)), 0) AS clicks,
       coalesce(sum(TRY_CAST(unique_clicks AS BIGINT)), 0) AS unique_clicks,
       sum({_duck_sum('actions', VIDEO_VIEW)}) AS video_3_sec_plays,
       sum({_duck_sum('video_15_sec_watched_actions', VIDEO_VIEW)}) AS thru_plays,
       sum({_duck_sum('actions', REGISTRATION)}) AS fb_registrations,
       sum({_duck_sum('actions', PURCHASE)}) AS fb_purchases,
       sum({_duck_sum('actions', LEAD)}) AS fb_leads
FROM ad_insights WHERE date_start IS NOT NULL AND ad_id IS NOT NULL
GROUP BY ALL
"""

ACTION_TOTALS_SQL = """
SELECT a.action_type, count(*) AS occurrences, sum(TRY_CAST(a.value AS DOUBLE)) AS total_value
FROM (SELECT unnest(actions) AS a FROM ad_insights) GROUP BY a.action_type
"""

TOP_ACTION_TYPES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_value DESC NULLS LAST, action_type) AS INTEGER) AS rank, *
FROM ({ACTION_TOTALS_SQL}) QUALIFY rank <= 10
"""

ACTION_BREAKDOWN_SQL = """
WITH e AS (SELECT ad_id, date_start, unnest(actions) AS a FROM ad_insights)
SELECT ad_id, date_start, sum(TRY_CAST(a.value AS DOUBLE)) AS total_value,
       string_agg(a.action_type || '=' || a.value, ', ' ORDER BY a.action_type, a.value) AS breakdown
FROM e WHERE a.action_type LIKE '%purchase%' GROUP BY ad_id, date_start
"""

AD_NAME_VARIANTS_SQL = """
SELECT ad_id, count(DISTINCT ad_name) AS name_count, list_sort(list(DISTINCT ad_name)) AS names
FROM ad_insights WHERE ad_name IS NOT NULL GROUP BY ad_id HAVING count(DISTINCT ad_name) >= 2
"""

AD_FAMILY_TOTALS_SQL = """
SELECT date_start, count(*) AS rows, coalesce(sum(TRY_CAST(impressions AS BIGINT)), 0) AS impressions,
       CAST(coalesce(sum(TRY_CAST(spend AS DECIMAL(18,2))), 0) AS DECIMAL(18,2)) AS spend_usd
FROM ad_insights
WHERE date_start IS NOT NULL AND (lower(ad_name) LIKE 'ugc\\_%' ESCAPE '\\' OR lower(ad_name) LIKE '%ugc%')
GROUP BY date_start
"""

COMPARE_ACTION_ALIASES_SQL = """
WITH fam(family, action_type, is_first) AS (VALUES
  ('purchase', 'purchase', true), ('purchase', 'omni_purchase', false),
  ('purchase', 'offsite_conversion.fb_pixel_purchase', false),
  ('lead', 'lead', true), ('lead', 'offsite_conversion.fb_pixel_lead', false),
  ('registration', 'complete_registration', true), ('registration', 'omni_complete_registration', false),
  ('registration', 'offsite_conversion.fb_pixel_complete_registration', false)),
e AS (SELECT CAST(date_start AS DATE) AS date, unnest(actions) AS a FROM ad_insights WHERE date_start IS NOT NULL),
s AS (SELECT e.date, fam.family, fam.action_type, fam.is_first, sum(TRY_CAST(e.a.value AS DOUBLE)) AS alias_value
      FROM e JOIN fam ON e.a.action_type = fam.action_type GROUP BY ALL)
SELECT date, family, action_type, alias_value,
       coalesce(max(CASE WHEN is_first THEN alias_value END) OVER (PARTITION BY date, family), 0.0) AS counted_value
FROM s
"""

AD_KPIS_SQL = f"""
SELECT date, facebook_campaign_id, facebook_adset_id, facebook_ad_id, campaign_name, adset_name, ad_name,
       1000 * CAST(spend_usd AS DOUBLE) / nullif(impressions, 0) AS cpm, CAST(spend_usd AS DOUBLE) / nullif(clicks, 0) AS cpc,
       clicks / nullif(impressions, 0) AS ctr, video_3_sec_plays / nullif(impressions, 0) AS hook_rate,
       thru_plays / nullif(video_3_sec_plays, 0) AS hold_rate, fb_registrations / nullif(clicks, 0) AS clicks_to_regs_rate,
       fb_purchases / nullif(fb_registrations, 0) AS regs_to_purchase_rate, fb_purchases / nullif(clicks, 0) AS clicks_to_purchase_rate,
       CAST(spend_usd AS DOUBLE) / nullif(fb_registrations, 0) AS cost_per_registration, CAST(spend_usd AS DOUBLE) / nullif(fb_purchases, 0) AS cost_per_ftd
FROM ({AD_DAILY_STATS_SQL})
"""
