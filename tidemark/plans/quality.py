"""Data-quality and reconciliation jobs: table profiles, NULL and accepted-value audits, source
reconciliation, link coverage and id match rates.

Every check is a single aggregation pass over the table it profiles (conditional counts and sums side
by side), or a semi-join on a key followed by a global count; nothing is collected to the driver. The
one-row-per-check results are built with ``stack``/unions of one-row aggregates, so their size is fixed
by the number of checks, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.money import MONEY, cents_to_usd, decimal_text, safe_ratio, sum_usd
from tidemark.functions.payments import SUCCEEDED, session_id_from_metadata
from tidemark.sources import tap
from tidemark.sources.tables import Tables


def profile(df: DataFrame, name: str, id_col: str, date: F.Column, amount: F.Column | None) -> DataFrame:
    """One row: rows, distinct ids, first and last date, distinct days and the money total of ``df``."""
    d = df.select(F.col(id_col).alias("_id"), date.alias("_d"),
                  (amount if amount is not None else F.lit(None).cast(MONEY)).alias("_amt"))
    return d.agg(F.count(F.lit(1)).alias("row_count"), F.countDistinct("_id").alias("distinct_ids"),
                 F.min("_d").alias("first_date"), F.max("_d").alias("last_date"),
                 F.countDistinct("_d").alias("distinct_days"),
                 F.sum("_amt").cast(MONEY).alias("total_amount")).select(F.lit(name).alias("table_name"), "*")


def table_profiles(t: Tables) -> DataFrame:
    """Freshness profile of the funnel sessions, charges, product events and ad statistics."""
    parts = [
        profile(t.funnel_sessions, "funnel_sessions", "id", F.to_date("created_at"), None),
        profile(t.charges, "charges", "id", F.to_date("created"), cents_to_usd("amount")),
        profile(t.app_events, "app_events", "uuid", F.to_date("event_time"), None),
        profile(t.ad_insights, "ad_insights", "ad_id", F.to_date("date_start"), decimal_text("spend")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


INSIGHT_CHECKED = ("date_start", "spend", "impressions", "clicks", "actions")


def null_audit(df: DataFrame, columns: Sequence[str], money: F.Column) -> DataFrame:
    """Per checked column (and ``(any)``): rows where it is NULL and the money those rows carry."""
    checks = [(c, F.col(c).isNull()) for c in columns]
    anyc = F.lit(False)
    for _, cond in checks:
        anyc = anyc | cond
    checks.append(("(any)", anyc))
    aggs = []
    for i, (_, cond) in enumerate(checks):
        aggs += [F.count(F.when(cond, 1)).alias(f"n{i}"), F.sum(F.when(cond, money)).alias(f"m{i}")]
    row = df.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(name).alias("column_name"), F.col(f"n{i}").alias("null_rows"),
                                 F.coalesce(F.col(f"m{i}"), F.lit(0)).cast(MONEY).alias("null_spend_usd"))
                        for i, (name, _) in enumerate(checks)])
    return row.select(F.explode(entries).alias("e")).select("e.*")


def insight_null_audit(insights: DataFrame) -> DataFrame:
    return null_audit(insights, INSIGHT_CHECKED, decimal_text("spend"))


def accepted_values_audit(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Distinct non-NULL values of ``column`` outside ``values`` (exact match), with their row counts."""
    v = F.col(column).cast("string")
    return (df.filter(v.isNotNull() & ~v.isin(*values)).groupBy(v.alias("value"))
            .agg(F.count(F.lit(1)).alias("row_count")))


# Accepted values of the audited status columns.
ACCEPTED_VALUES = {
    ("funnel_subscriptions", "status"): ("trialing", "active", "canceled", "past_due"),
    ("funnels", "environment"): ("prod", "dev"),
    ("charges", "status"): ("succeeded", "failed", "pending"),
}


def _period(ts: F.Column, grain: str) -> F.Column:
    if grain == "day":
        return F.to_date(ts)
    if grain == "month":
        return F.trunc(F.to_date(ts), "month")
    if grain == "all":
        return F.lit(None).cast("date")
    raise ValueError(f"unknown grain {grain!r}")


def reconcile_charges_invoices(charges: DataFrame, invoices: DataFrame, grain: str = "day") -> DataFrame:
    """Succeeded charges against paid invoices per period: counts, amounts, differences and flags.

    Both sides are stacked with side tags and reduced in one aggregation by period, so a period
    present on only one side gets zeros on the other without an outer join.
    """
    a = charges.filter(F.col("status") == SUCCEEDED).select(
        _period(F.col("created"), grain).alias("period"), F.lit(1).alias("_a"), F.col("amount").alias("_a_c"),
        F.lit(0).alias("_b"), F.lit(None).cast("bigint").alias("_b_c"))
    b = invoices.filter(F.col("status") == "paid").select(
        _period(F.col("created"), grain).alias("period"), F.lit(0).alias("_a"), F.lit(None).cast("bigint").alias("_a_c"),
        F.lit(1).alias("_b"), F.col("amount_paid").alias("_b_c"))
    g = a.unionByName(b).groupBy("period").agg(
        F.sum("_a").cast("bigint").alias("a_count"), sum_usd(F.col("_a_c")).alias("a_amount_usd"),
        F.sum("_b").cast("bigint").alias("b_count"), sum_usd(F.col("_b_c")).alias("b_amount_usd"))
    diff = (F.col("a_amount_usd") - F.col("b_amount_usd")).cast(MONEY)
    return (g.withColumn("count_diff", F.col("a_count") - F.col("b_count"))
            .withColumn("amount_diff", diff)
            .withColumn("count_mismatch", F.col("count_diff") != 0)
            .withColumn("amount_mismatch", F.abs(F.col("amount_diff")) >= F.lit(0.01).cast(MONEY)))


def link_coverage(sessions: DataFrame, subs: DataFrame, invoices: DataFrame, charges: DataFrame) -> DataFrame:
    """Funnel sessions surviving each hop: session, provider subscription, invoice, paid charge.

    Each hop is a chain of equi-joins on ids; sessions are counted distinct and the revenue of the last
    hop sums each reached charge once.
    """
    s = sessions.filter(F.col("id").isNotNull()).select(F.col("id").alias("session_id")).distinct()
    sb = (subs.select(F.col("id").alias("sub_id"), session_id_from_metadata("metadata").alias("session_id"))
          .filter(F.col("session_id").isNotNull()).join(s, "session_id", "left_semi"))
    iv = invoices.select(F.col("subscription").alias("sub_id"), F.col("charge").alias("charge_id"))
    paid = charges.filter(F.col("status") == SUCCEEDED).select(F.col("id").alias("charge_id"), "amount")
    h3 = sb.join(iv.select("sub_id"), "sub_id", "left_semi")
    h4 = sb.join(iv.join(paid, "charge_id"), "sub_id")
    total = s.agg(F.count(F.lit(1)).alias("_total"))

    def hop(order: int, name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.countDistinct("session_id").alias("sessions")).select(
            F.lit(order).alias("hop_order"), F.lit(name).alias("hop"), "sessions",
            F.lit(None).cast(MONEY).alias("revenue_usd"))

    parts = [hop(1, "session", s), hop(2, "subscription", sb), hop(3, "invoice", h3)]
    # Revenue of the last hop: each reached charge once, attached to its session count as a one-row broadcast.
    rev = h4.select("charge_id", "amount").distinct().agg(sum_usd(F.col("amount")).alias("revenue_usd"))
    last = (h4.agg(F.countDistinct("session_id").alias("sessions")).withColumn("_g", F.lit(0))
            .join(F.broadcast(rev.withColumn("_g", F.lit(0))), "_g")
            .select(F.lit(4).alias("hop_order"), F.lit("paid_charge").alias("hop"), "sessions", "revenue_usd"))
    out = parts[0]
    for p in parts[1:] + [last]:
        out = out.unionByName(p)
    out = out.withColumn("_g", F.lit(0)).join(F.broadcast(total.withColumn("_g", F.lit(0))), "_g")
    return out.select(F.col("hop_order").cast("int"), "hop", "sessions",
                      safe_ratio(F.col("sessions"), F.col("_total")).alias("share"), "revenue_usd")


def psp_id_match_rates(ff_subs: DataFrame, candidates: dict[str, DataFrame]) -> DataFrame:
    """For each candidate id table, the share of distinct funnel ``psp_id`` values it contains."""
    ids = ff_subs.filter(F.col("psp_id").isNotNull()).select(F.col("psp_id").alias("_id")).distinct()
    total = ids.agg(F.count(F.lit(1)).alias("total_ids")).withColumn("_g", F.lit(0))
    parts = []
    for name, table in candidates.items():
        hit = ids.join(table.select(F.col("id").alias("_id")), "_id", "left_semi")
        parts.append(hit.agg(F.count(F.lit(1)).alias("matched_ids")).select(F.lit(name).alias("candidate"),
                                                                             "matched_ids"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.withColumn("_g", F.lit(0)).join(F.broadcast(total), "_g")
    return out.select("candidate", "total_ids", "matched_ids",
                      safe_ratio(F.col("matched_ids"), F.col("total_ids")).alias("match_rate"))


# Jobs over a folder of raw tables: each takes (spark, root) and returns the result table.

def run_table_profiles(spark, root: str) -> DataFrame:
    return table_profiles(Tables(spark, root))


def run_insight_null_audit(spark, root: str) -> DataFrame:
    return insight_null_audit(Tables(spark, root).ad_insights)


def run_accepted_values_audit(spark, root: str, table: str = "funnel_subscriptions",
                              column: str = "status") -> DataFrame:
    return accepted_values_audit(getattr(Tables(spark, root), table), column, ACCEPTED_VALUES[(table, column)])


RECONCILE_GRAIN = "day"


def run_reconcile_charges_invoices(spark, root: str, grain: str = RECONCILE_GRAIN) -> DataFrame:
    t = Tables(spark, root)
    return reconcile_charges_invoices(t.charges, tap.invoices(t.tap_messages), grain)


def run_link_coverage(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return link_coverage(t.funnel_sessions, t.psp_subscriptions, tap.invoices(t.tap_messages), t.charges)


def run_psp_id_match_rates(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return psp_id_match_rates(t.funnel_subscriptions, {"charges": t.charges,
                                                       "payment_intents": tap.payment_intents(t.tap_messages),
                                                       "subscriptions": t.psp_subscriptions})


# Reference SQL (DuckDB dialect, raw tables as views under their names).

TABLE_PROFILES_SQL = """
SELECT 'funnel_sessions' AS table_name, count(*) AS row_count, count(DISTINCT id) AS distinct_ids,
       min(CAST(created_at AS DATE)) AS first_date, max(CAST(created_at AS DATE)) AS last_date,
       count(DISTINCT CAST(created_at AS DATE)) AS distinct_days, CAST(NULL AS DECIMAL(18,2)) AS total_amount
FROM funnel_sessions
UNION ALL
SELECT 'charges', count(*), count(DISTINCT id), min(CAST(created AS DATE)), max(CAST(created AS DATE)),
       count(DISTINCT CAST(created AS DATE)), CAST(sum(amount) / 100 AS DECIMAL(18,2))
FROM charges
UNION ALL
SELECT 'app_events', count(*), count(DISTINCT uuid), min(CAST(event_time AS DATE)), max(CAST(event_time AS DATE)),
       count(DISTINCT CAST(event_time AS DATE)), NULL
FROM app_events
UNION ALL
SELECT 'ad_insights', count(*), count(DISTINCT ad_id), min(CAST(date_start AS DATE)), max(CAST(date_start AS DATE)),
       count(DISTINCT CAST(date_start AS DATE)), CAST(sum(TRY_CAST(spend AS DECIMAL(38,6))) AS DECIMAL(18,2))
FROM ad_insights"""

INSIGHT_NULL_AUDIT_SQL = """
WITH a AS (SELECT *, TRY_CAST(spend AS DECIMAL(38,6)) AS s,
                  date_start IS NULL OR spend IS NULL OR impressions IS NULL OR clicks IS NULL OR actions IS NULL AS anyn
           FROM ad_insights)
SELECT 'date_start' AS column_name, count(*) FILTER (WHERE date_start IS NULL) AS null_rows,
       CAST(coalesce(sum(s) FILTER (WHERE date_start IS NULL), 0) AS DECIMAL(18,2)) AS null_spend_usd FROM a
UNION ALL SELECT 'spend', count(*) FILTER (WHERE spend IS NULL), 0 FROM a
UNION ALL SELECT 'impressions', count(*) FILTER (WHERE impressions IS NULL),
       CAST(coalesce(sum(s) FILTER (WHERE impressions IS NULL), 0) AS DECIMAL(18,2)) FROM a
UNION ALL SELECT 'clicks', count(*) FILTER (WHERE clicks IS NULL),
       CAST(coalesce(sum(s) FILTER (WHERE clicks IS NULL), 0) AS DECIMAL(18,2)) FROM a
UNION ALL SELECT 'actions', count(*) FILTER (WHERE actions IS NULL),
       CAST(coalesce(sum(s) FILTER (WHERE actions IS NULL), 0) AS DECIMAL(18,2)) FROM a
UNION ALL SELECT '(any)', count(*) FILTER (WHERE anyn),
       CAST(coalesce(sum(s) FILTER (WHERE anyn), 0) AS DECIMAL(18,2)) FROM a"""

ACCEPTED_VALUES_AUDIT_SQL = """
SELECT status AS value, count(*) AS row_count FROM funnel_subscriptions
WHERE status IS NOT NULL AND status NOT IN ('trialing', 'active', 'canceled', 'past_due')
GROUP BY status"""
