"""The daily refresh: load new records, then rebuild staging tables and marts in dependency order.

Each step writes its table under one folder of the run and the next steps read what was written, so
a lost executor or a failed step never forces earlier steps to be recomputed, and each table's
lineage starts at its inputs' files. The result lists every table written with its row count (read
from the written files).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.plans import ads, engagement, events, funnels, installs, marketing, master, payments, staging
from tidemark.session import run_dir
from tidemark.sources import tap
from tidemark.sources.sinks import write_mart
from tidemark.sources.tables import Tables


def daily_refresh(spark, root: str, folder: str | None = None, as_of: str | None = None) -> DataFrame:
    """Run the whole daily build over the raw tables under ``root``; one row per table written."""
    base = folder or run_dir(spark, "daily_refresh")
    t = Tables(spark, root)
    written: list[tuple[int, str, str]] = []

    def step(name: str, build: Callable[[], DataFrame], partition_by: tuple[str, ...] = ()) -> DataFrame:
        out = write_mart(build(), name, partition_by=partition_by, path=f"{base}/{name}")
        written.append((len(written) + 1, name, f"{base}/{name}"))
        return out

    # 1. Load: the extractor log into records and typed provider tables.
    log = step("tap_records", lambda: tap.records(t.tap_messages), ("stream",))
    step("tap_quarantine", lambda: tap.rejects(t.tap_messages))
    step("invoices", lambda: tap.invoices(log))
    intents = step("payment_intents", lambda: tap.payment_intents(log))
    products = step("products", lambda: tap.products(log))
    step("refunds", lambda: tap.refunds(log))

    # 2. Staging of the ad platform's metadata and statistics.
    step("stg_campaigns", lambda: staging.stage_campaigns(t.ad_campaigns, as_of))
    step("stg_adsets", lambda: staging.stage_adsets(t.ad_sets, as_of))
    step("stg_ads", lambda: staging.stage_ads(t.ads, as_of))
    step("stg_ad_statistics", lambda: staging.stage_ad_statistics(t.ad_insights, as_of), ("date",))

    # 3. Marts, upstream first.
    step("ad_daily_stats", lambda: ads.ad_daily_stats(t.ad_insights))
    charges = write_mart(master.master_rows(
        t.charges, t.psp_subscriptions, t.funnel_subscriptions, t.funnel_sessions, t.funnels, intents, products), "charge_rows")
    rows = step("payment_rows", lambda: charges.select(*master.REPORT_COLUMNS))
    step("master_charges", lambda: master.charge_report(charges))
    step("payments_daily", lambda: master.payments_daily(rows))
    step("risk_metrics", lambda: payments.risk_metrics(t.charges))
    conversions = write_mart(funnels.conversions_with_charge(
        t.funnel_sessions, t.funnels, t.psp_subscriptions, t.funnel_subscriptions, t.charges), "conversions")
    step("funnel_conversions", lambda: conversions.drop("charge_id"))
    step("funnel_performance", lambda: engagement.performance_of(conversions, t.funnel_sessions, t.app_events))
    step("session_attribution", lambda: events.session_attribution(t.funnel_sessions, t.funnels, t.app_events))
    attribution = step("marketing_attribution", lambda: marketing.attribution_of(t))
    step("marketing_performance", lambda: marketing.marketing_performance(
        t.ad_insights, t.ad_campaigns, t.ad_sets, t.ads, attribution, installs.install_stats(t.installs)))
    step("onboarding_analytics", lambda: funnels.onboarding_analytics(t.onboarding_replies, t.funnels))

    parts = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(order).alias("step_order"), F.lit(name).alias("table_name"), "rows")
             for order, name, path in written]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_daily_refresh(spark, root: str) -> DataFrame:
    return daily_refresh(spark, root)

