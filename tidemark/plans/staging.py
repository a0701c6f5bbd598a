"""Ad platform staging and checks on the daily statistics.

Staging conforms the ad platform's current campaigns, ad sets, ads and daily statistics to the tables
the marts read: typed columns, parsed times, budgets in currency units, a gap-free row id and audit
times. Each staged table replaces the previous one. The checks compare the raw statistics with the
daily mart (spend by day, ad-days the mart lacks) and two feeds with each other, and the restatement
re-reads the last days of statistics so late corrections land.

Row ids come from ``global_row_number``, which numbers ranges of rows side by side, so numbering never
collects the table into one partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.ads import ad_date, integer, number, spend
from tidemark.functions.money import MONEY
from tidemark.operators.windows import global_row_number
from tidemark.plans.ads import ad_daily_stats, with_action_sums
from tidemark.session import run_dir
from tidemark.sources.sinks import is_complete, replace_partitions, write_mart
from tidemark.sources.tables import Tables

SOURCE_TAG = "facebook_new"


def platform_time(text: Column | str) -> Column:
    """Platform time text such as ``2025-10-01T08:00:00+0000`` as a timestamp, the zone offset ignored."""
    c = F.col(text) if isinstance(text, str) else text
    return F.try_to_timestamp(F.substring(F.regexp_replace(c, "T", " "), 1, 19), F.lit("yyyy-MM-dd HH:mm:ss"))


def _as_of(as_of: Column | str | None) -> Column:
    if as_of is None:
        return F.current_timestamp()
    return as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp")


def _numbered(df: DataFrame, id_col: str) -> DataFrame:
    kept = df.filter(F.col(id_col).isNotNull())
    return global_row_number(kept, [id_col], out="id_num")


def stage_campaigns(campaigns: DataFrame, as_of: Column | str | None = None) -> DataFrame:
    """Current campaigns with a row id in campaign-id order, parsed times and audit times."""
    ts = _as_of(as_of)
    return _numbered(campaigns, "id").select(
        F.col("id_num").alias("id"), F.lit(SOURCE_TAG).alias("source"),
        F.col("id").alias("facebook_campaign_id"), F.col("account_id").alias("facebook_account_id"),
        F.col("name").alias("campaign_name"), "objective", "status", "effective_status",
        platform_time("created_time").alias("created_time"), platform_time("updated_time").alias("updated_time"),
        ts.alias("created_at"), ts.alias("updated_at"))


def budget(text: Column | str) -> Column:
    """Budget text in cents as currency units; 0, empty or non-numeric text is NULL."""
    c = F.col(text) if isinstance(text, str) else text
    cents = c.try_cast("decimal(38,6)")
    return F.when(cents != 0, cents / 100).cast(MONEY)


def _given(c: str) -> Column:
    return F.col(c).isNotNull() & (F.col(c) != "")


def stage_adsets(adsets: DataFrame, as_of: Column | str | None = None) -> DataFrame:
    """Current ad sets with budgets in currency units, the budget type and the targeted countries."""
    ts = _as_of(as_of)
    budget_type = (F.when(_given("daily_budget"), F.lit("daily"))
                   .when(_given("lifetime_budget"), F.lit("lifetime")))
    return _numbered(adsets, "id").select(
        F.col("id_num").alias("id"), F.lit(SOURCE_TAG).alias("source"),
        F.col("id").alias("facebook_adset_id"), F.col("campaign_id").alias("facebook_campaign_id"),
        F.col("account_id").alias("facebook_account_id"), F.col("name").alias("adset_name"),
        "status", "effective_status",
        budget("daily_budget").alias("daily_budget"), budget("lifetime_budget").alias("lifetime_budget"),
        budget_type.alias("budget_type"), "pacing_type",
        F.get_json_object("targeting", "$.geo_locations.countries").alias("target_countries"),
        platform_time("created_time").alias("created_time"), platform_time("updated_time").alias("updated_time"),
        ts.alias("created_at"), ts.alias("updated_at"))


def stage_ads(ads: DataFrame, as_of: Column | str | None = None) -> DataFrame:
    """Current ads with their ad set and campaign keys, a row id in ad-id order and audit times."""
    ts = _as_of(as_of)
    return _numbered(ads, "id").select(
        F.col("id_num").alias("id"), F.lit(SOURCE_TAG).alias("source"),
        F.col("id").alias("facebook_ad_id"), F.col("adset_id").alias("facebook_adset_id"),
        F.col("campaign_id").alias("facebook_campaign_id"), F.col("account_id").alias("facebook_account_id"),
        F.col("name").alias("ad_name"), "status", "effective_status",
        F.lit(None).cast("string").alias("ad_delivery_status"),
        platform_time("created_time").alias("created_time"), platform_time("updated_time").alias("updated_time"),
        ts.alias("created_at"), ts.alias("updated_at"))


def _nonzero(c: Column) -> Column:
    """A reported unit cost or rate; 0 means not computed, so it becomes NULL."""
    return F.when(c != 0, c)


def stage_ad_statistics(insights: DataFrame, as_of: Column | str | None = None) -> DataFrame:
    """Daily statistics in the legacy statistics layout.

    Rows without a date are dropped. Spend and counts default to 0; reported cpc, cpm, ctr and cost per
    unique click of 0 become NULL. Action sums and first-listed costs per action come from the action
    arrays; hook rate is 3-second plays per impression and hold rate thru-plays per 3-second play. The
    row id numbers rows by date, then ad id. Columns the new feed does not carry are typed NULLs.
    """
    ts = _as_of(as_of)
    rows = with_action_sums(insights.filter(F.col("date_start").isNotNull())).withColumn("date", ad_date())
    rows = global_row_number(rows, ["date", "ad_id", "date_start"], out="id_num")
    imps = F.coalesce(integer("impressions"), F.lit(0)).cast("bigint")
    plays = F.col("video_3_sec_plays")
    return rows.select(
        F.col("id_num").alias("id"), F.lit(SOURCE_TAG).alias("source"), "date",
        F.col("ad_id").alias("facebook_ad_id"), F.col("adset_id").alias("facebook_adset_id"),
        F.col("campaign_id").alias("facebook_campaign_id"), F.col("account_id").alias("facebook_account_id"),
        "account_name", "campaign_name", "adset_name", "ad_name",
        F.coalesce(spend("spend"), F.lit(0).cast(MONEY)).alias("spend"), imps.alias("impressions"),
        F.coalesce(integer("clicks"), F.lit(0)).cast("bigint").alias("clicks"),
        F.coalesce(integer("unique_clicks"), F.lit(0)).cast("bigint").alias("unique_clicks"),
        _nonzero(number("cpc")).alias("cpc"), _nonzero(number("cpm")).alias("cpm"),
        _nonzero(number("ctr")).alias("ctr"), _nonzero(number("cost_per_unique_click")).alias("cost_per_unique_click"),
        "purchases", "leads", "registrations", "video_3_sec_plays", "thru_plays",
        "cost_per_purchase", "cost_per_lead", "cost_per_registration",
        F.col("cost_per_thruplay_value").alias("cost_per_thruplay"),
        F.when(imps > 0, plays / imps).alias("hook_rate"),
        F.when(plays > 0, F.col("thru_plays") / plays).alias("hold_rate"),
        F.lit(None).cast("bigint").alias("reach"), F.lit(None).cast("double").alias("frequency"),
        F.lit(None).cast("bigint").alias("installs"), F.lit(None).cast(MONEY).alias("cost_per_install"),
        ts.alias("created_at"), ts.alias("updated_at"))


def reconcile_spend(insights: DataFrame) -> DataFrame:
    """Daily spend and impressions of the raw statistics against the daily mart, with differences.

    Both sides are reduced per date and stacked with side tags, then summed per date once, so a date
    on one side only gets zeros on the other without an outer join.
    """
    raw = insights.filter(F.col("date_start").isNotNull()).select(
        ad_date().alias("date"), F.coalesce(spend("spend"), F.lit(0).cast(MONEY)).alias("_rs"),
        F.coalesce(integer("impressions"), F.lit(0)).alias("_ri"),
        F.lit(0).cast(MONEY).alias("_ms"), F.lit(0).cast("bigint").alias("_mi"))
    mart = ad_daily_stats(insights).select(
        "date", F.lit(0).cast(MONEY).alias("_rs"), F.lit(0).cast("bigint").alias("_ri"),
        F.col("spend_usd").alias("_ms"), F.col("impressions").alias("_mi"))
    g = raw.unionByName(mart).groupBy("date").agg(
        F.sum("_rs").cast(MONEY).alias("raw_spend_usd"), F.sum("_ms").cast(MONEY).alias("mart_spend_usd"),
        F.sum("_ri").cast("bigint").alias("raw_impressions"), F.sum("_mi").cast("bigint").alias("mart_impressions"))
    return g.select(
        "date", "raw_spend_usd", "mart_spend_usd",
        (F.col("raw_spend_usd") - F.col("mart_spend_usd")).cast(MONEY).alias("spend_diff"),
        "raw_impressions", "mart_impressions",
        (F.col("raw_impressions") - F.col("mart_impressions")).alias("impressions_diff")
    ).withColumn("is_mismatch", (F.abs("spend_diff") > F.lit(0.01).cast(MONEY)) | (F.col("impressions_diff") != 0))


def _flag(df: DataFrame, col: str, ids: DataFrame, out: str) -> DataFrame:
    """``out`` is true when ``col`` is one of the ids; the ids are reduced to distinct values first."""
    hit = ids.filter(F.col("id").isNotNull()).select(F.col("id").alias("_hit")).distinct()
    return (df.join(hit, df[col] == hit["_hit"], "left")
            .withColumn(out, F.col("_hit").isNotNull()).drop("_hit"))


def missing_ad_days(insights: DataFrame, ads: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Raw ad-day rows the daily mart has no row for, with spend and whether their metadata exists."""
    mart_keys = ad_daily_stats(insights).select(F.col("facebook_ad_id").alias("_ad"), F.col("date").alias("_d"))
    raw = insights.select("ad_id", "date_stop", "campaign_id", ad_date().alias("_date"),
                          F.coalesce(spend("spend"), F.lit(0).cast(MONEY)).alias("spend_usd"))
    gone = raw.join(mart_keys, (raw["ad_id"] == mart_keys["_ad"]) & (raw["_date"] == mart_keys["_d"]), "left_anti")
    out = _flag(_flag(gone, "ad_id", ads, "ad_exists"), "campaign_id", campaigns, "campaign_exists")
    return out.select("ad_id", "date_stop", "spend_usd", "ad_exists", "campaign_exists")


def agreement_summary(old: DataFrame, new: DataFrame, key: str, measures: Sequence[str]) -> DataFrame:
    """How two feeds agree on the keys (days) both hold.

    Both inputs have one row per ``key``. Result, one row: days in each feed and in both, per measure
    the total of new - old over shared days and the number of shared days that differ, the days where
    every measure matches exactly, and those as a percent of the old feed's days.
    """
    o = old.select(key, F.lit(True).alias("_in_o"), *[F.col(m).alias(f"_o_{m}") for m in measures])
    n = new.select(key, F.lit(True).alias("_in_n"), *[F.col(m).alias(f"_n_{m}") for m in measures])
    both = F.col("_in_o").isNotNull() & F.col("_in_n").isNotNull()
    same = F.lit(True)
    aggs = []
    for m in measures:
        eq = F.col(f"_o_{m}").eqNullSafe(F.col(f"_n_{m}"))
        same = same & eq
        aggs += [F.sum(F.when(both, F.col(f"_n_{m}") - F.col(f"_o_{m}"))).alias(f"{m}_diff_total"),
                 F.count_if(both & ~eq).alias(f"{m}_differing_days")]
    # One outer join on the key, then a single global aggregation: a one-row result.
    out = o.join(n, key, "full").agg(
        F.count_if(F.col("_in_o").isNotNull()).alias("old_days"),
        F.count_if(F.col("_in_n").isNotNull()).alias("new_days"),
        F.count_if(both).alias("shared_days"), *aggs, F.count_if(both & same).alias("matching_days"))
    return out.withColumn("matching_pct", F.when(F.col("old_days") > 0,
                                                 F.round(F.col("matching_days") * 100.0 / F.col("old_days"), 2)))


def daily_totals(df: DataFrame, spend_col: str, imps_col: str, clicks_col: str) -> DataFrame:
    return (df.groupBy("date")
            .agg(F.sum(spend_col).cast(MONEY).alias("spend"), F.sum(imps_col).cast("bigint").alias("impressions"),
                 F.sum(clicks_col).cast("bigint").alias("clicks")))


def feed_agreement(old_insights: DataFrame, new_insights: DataFrame) -> DataFrame:
    """Daily totals of an old feed's statistics in the legacy layout against the daily mart of a new feed."""
    old = daily_totals(stage_ad_statistics(old_insights, as_of="1970-01-01 00:00:00"), "spend", "impressions", "clicks")
    new = daily_totals(ad_daily_stats(new_insights), "spend_usd", "impressions", "clicks")
    return agreement_summary(old.filter(F.col("date").isNotNull()), new.filter(F.col("date").isNotNull()),
                             "date", ["spend", "impressions", "clicks"])


RESTATE_KEYS = ("ad_id", "date_start")


def restate_recent(stored: DataFrame, fresh: DataFrame, as_of: Column | str, days: int = 7,
                   keys: Sequence[str] = RESTATE_KEYS) -> DataFrame:
    """Upsert the re-read of the last ``days`` days (up to ``as_of``) into ``stored`` on ``keys``.

    Every stored row whose key the re-read holds is replaced by the re-read's rows for that key; stored
    rows the re-read lacks stay. Only the re-read window moves through the join's build side.
    """
    day = F.to_date(_as_of(as_of))
    window = fresh.filter((ad_date() > F.date_sub(day, days)) & (ad_date() <= day))
    fresh_keys = window.select(*keys).distinct()
    kept = stored.join(fresh_keys, list(keys), "left_anti")
    return kept.unionByName(window.select(*stored.columns))


# Jobs over a folder of raw tables: each takes (spark, root) and returns the result table.

def run_stage_campaigns(spark, root: str, as_of: str | None = None, path: str | None = None) -> DataFrame:
    return write_mart(stage_campaigns(Tables(spark, root).ad_campaigns, as_of), "stage_campaigns", path=path)


def run_stage_adsets(spark, root: str, as_of: str | None = None, path: str | None = None) -> DataFrame:
    return write_mart(stage_adsets(Tables(spark, root).ad_sets, as_of), "stage_adsets", path=path)


def run_stage_ads(spark, root: str, as_of: str | None = None, path: str | None = None) -> DataFrame:
    return write_mart(stage_ads(Tables(spark, root).ads, as_of), "stage_ads", path=path)


def run_stage_ad_statistics(spark, root: str, as_of: str | None = None, path: str | None = None) -> DataFrame:
    return write_mart(stage_ad_statistics(Tables(spark, root).ad_insights, as_of), "stage_ad_statistics",
                      partition_by=["date"], path=path)


def run_reconcile_spend(spark, root: str) -> DataFrame:
    return reconcile_spend(Tables(spark, root).ad_insights)


def run_missing_ad_days(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return missing_ad_days(t.ad_insights, t.ads, t.ad_campaigns)


def run_feed_agreement(spark, root: str, old_root: str | None = None) -> DataFrame:
    """The statistics under ``root`` against those under ``old_root``; without one, the two layouts of the same statistics."""
    return feed_agreement(Tables(spark, old_root or root).ad_insights, Tables(spark, root).ad_insights)


def run_restate_recent_insights(spark, root: str, as_of: str | None = None, days: int = 7, stored_path: str | None = None) -> DataFrame:
    """Restate the last ``days`` days of the stored statistics from the raw table, and return the stored table.

    The statistics are stored at ``stored_path`` by day (default: a new table, filled from the raw table
    first). Only the days that are read again are merged and written; the merged days are complete in a
    folder of their own before they replace the stored ones, so a switch that was cut off can be repeated
    from there. ``as_of`` defaults to the latest date of the raw table.
    """
    fresh = Tables(spark, root).ad_insights
    by_day = fresh.withColumn("day", ad_date())
    path = stored_path or run_dir(spark, "ad_insights_stored")
    if not is_complete(spark, path):
        by_day.hint("rebalance", F.col("day")).write.mode("overwrite").partitionBy("day").parquet(path)
    stored = spark.read.schema(by_day.schema).parquet(path)
    if as_of is None:
        as_of = fresh.agg(F.max(ad_date()).cast("string")).first()[0]
    if as_of is not None:
        recent = stored.filter(F.col("day").between(F.date_sub(F.to_date(F.lit(as_of)), days - 1), F.to_date(F.lit(as_of))))
        merged = write_mart(restate_recent(recent.select(*fresh.columns), fresh, as_of, days), "restated_days")
        replace_partitions(merged.withColumn("day", ad_date()), path, ["day"])
    return spark.read.schema(by_day.schema).parquet(path).select(*fresh.columns)


# Reference SQL (DuckDB dialect, raw tables as views under their names).

_DUCK_SPEND = "CAST(coalesce(TRY_CAST(spend AS DECIMAL(38,6)), 0) AS DECIMAL(18,2))"
_DUCK_IMPS = "coalesce(TRY_CAST(impressions AS BIGINT), 0)"

RECONCILE_SPEND_SQL = f"""
WITH raw AS (
  SELECT TRY_CAST(date_start AS DATE) AS date, sum({_DUCK_SPEND}) AS s, sum({_DUCK_IMPS}) AS i
  FROM ad_insights WHERE date_start IS NOT NULL GROUP BY 1),
mart AS (
  SELECT TRY_CAST(date_start AS DATE) AS date, sum({_DUCK_SPEND}) AS s, sum({_DUCK_IMPS}) AS i
  FROM ad_insights WHERE date_start IS NOT NULL AND ad_id IS NOT NULL GROUP BY 1),
j AS (
  SELECT coalesce(raw.date, mart.date) AS date, coalesce(raw.s, 0) AS rs, coalesce(mart.s, 0) AS ms,
         coalesce(raw.i, 0) AS ri, coalesce(mart.i, 0) AS mi
  FROM raw FULL OUTER JOIN mart ON raw.date IS NOT DISTINCT FROM mart.date)
SELECT date, CAST(rs AS DECIMAL(18,2)) AS raw_spend_usd, CAST(ms AS DECIMAL(18,2)) AS mart_spend_usd,
       CAST(rs - ms AS DECIMAL(18,2)) AS spend_diff, ri AS raw_impressions, mi AS mart_impressions,
       ri - mi AS impressions_diff, abs(rs - ms) > 0.01 OR ri - mi <> 0 AS is_mismatch
FROM j"""

MISSING_AD_DAYS_SQL = f"""
SELECT i.ad_id, i.date_stop, {_DUCK_SPEND} AS spend_usd,
       coalesce(i.ad_id IN (SELECT id FROM ads WHERE id IS NOT NULL), false) AS ad_exists,
       coalesce(i.campaign_id IN (SELECT id FROM ad_campaigns WHERE id IS NOT NULL), false) AS campaign_exists
FROM ad_insights i
WHERE NOT EXISTS (
  SELECT 1 FROM ad_insights m
  WHERE m.date_start IS NOT NULL AND m.ad_id IS NOT NULL
    AND m.ad_id = i.ad_id AND TRY_CAST(m.date_start AS DATE) = TRY_CAST(i.date_start AS DATE))"""

STAGE_CAMPAIGNS_SQL = """
SELECT row_number() OVER (ORDER BY id) AS id, 'facebook_new' AS source, id AS facebook_campaign_id,
       account_id AS facebook_account_id, name AS campaign_name, objective, status, effective_status,
       CAST(substr(created_time, 1, 19) AS TIMESTAMP) AS created_time,
       CAST(substr(updated_time, 1, 19) AS TIMESTAMP) AS updated_time,
       TIMESTAMP '2026-01-01 00:00:00' AS created_at, TIMESTAMP '2026-01-01 00:00:00' AS updated_at
FROM ad_campaigns WHERE id IS NOT NULL"""

STAGE_ADSETS_SQL = """
SELECT row_number() OVER (ORDER BY id) AS id, 'facebook_new' AS source, id AS facebook_adset_id,
       campaign_id AS facebook_campaign_id, account_id AS facebook_account_id, name AS adset_name, status,
       effective_status,
       CAST(CASE WHEN TRY_CAST(daily_budget AS DECIMAL(38,6)) <> 0
                 THEN TRY_CAST(daily_budget AS DECIMAL(38,6)) / 100 END AS DECIMAL(18,2)) AS daily_budget,
       CAST(CASE WHEN TRY_CAST(lifetime_budget AS DECIMAL(38,6)) <> 0
                 THEN TRY_CAST(lifetime_budget AS DECIMAL(38,6)) / 100 END AS DECIMAL(18,2)) AS lifetime_budget,
       CASE WHEN daily_budget IS NOT NULL AND daily_budget <> '' THEN 'daily'
            WHEN lifetime_budget IS NOT NULL AND lifetime_budget <> '' THEN 'lifetime' END AS budget_type,
       pacing_type,
       CAST(json_extract(targeting, '$.geo_locations.countries') AS VARCHAR) AS target_countries,
       CAST(substr(created_time, 1, 19) AS TIMESTAMP) AS created_time,
       CAST(substr(updated_time, 1, 19) AS TIMESTAMP) AS updated_time,
       TIMESTAMP '2026-01-01 00:00:00' AS created_at, TIMESTAMP '2026-01-01 00:00:00' AS updated_at
FROM ad_sets WHERE id IS NOT NULL"""

STAGE_ADS_SQL = """
SELECT row_number() OVER (ORDER BY id) AS id, 'facebook_new' AS source, id AS facebook_ad_id,
       adset_id AS facebook_adset_id, campaign_id AS facebook_campaign_id, account_id AS facebook_account_id,
       name AS ad_name, status, effective_status, CAST(NULL AS VARCHAR) AS ad_delivery_status,
       CAST(substr(created_time, 1, 19) AS TIMESTAMP) AS created_time,
       CAST(substr(updated_time, 1, 19) AS TIMESTAMP) AS updated_time,
       TIMESTAMP '2026-01-01 00:00:00' AS created_at, TIMESTAMP '2026-01-01 00:00:00' AS updated_at
FROM ads WHERE id IS NOT NULL"""
