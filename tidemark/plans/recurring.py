"""Recurring revenue: what moved it each month, and which renewals to expect next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.money import MONEY
from tidemark.functions.payments import flatten_subscription_json
from tidemark.plans.cohorts import DAYS_OF_INTERVAL, paid_renewals
from tidemark.sources.tables import Tables

CANCELED = "canceled"
NEVER_PAID = ("trialing", "incomplete", "incomplete_expired")
RENEWING = ("active", "trialing", "past_due")
MONTH_DAYS = 30


def with_period(subs: DataFrame) -> DataFrame:
    """Subscriptions with a known billing period, and its length as ``period_days``."""
    days = F.create_map(*[F.lit(x) for pair in DAYS_OF_INTERVAL.items() for x in pair])[F.col("plan_interval")]
    return flatten_subscription_json(subs).filter("plan_interval_count >= 1").withColumn(
        "period_days", days * F.col("plan_interval_count").cast("long")).filter("period_days is not null")


def mrr_movements(subs: DataFrame) -> DataFrame:
    """Monthly recurring revenue at the start and end of each calendar month, and the changes between.

    A customer's whole change in a month is new, returning, growing, shrinking or lost revenue. Subscriptions that
    never led to a payment are left out. Changes are summed per customer and month first, so the window over a
    customer holds a row a month at most.
    """
    status = F.coalesce("status", F.lit(""))
    valued = with_period(subs).filter(F.col("plan_amount").isNotNull() & ~status.isin(*NEVER_PAID) & ((status != CANCELED) | F.col("canceled_at").isNotNull()))
    # Whole cents, rounded half up.
    cents = F.expr(f"floor((2 * {MONTH_DAYS} * plan_amount + period_days) / (2 * period_days))").cast("long")
    runs = valued.select("customer", "created", F.when(status == CANCELED, F.col("canceled_at")).alias("ended"), cents.alias("cents"))
    first, last = F.trunc("created", "month"), F.trunc("ended", "month")
    edge = lambda month, amount: F.struct(month.alias("month"), amount.alias("change"))
    edges = F.when(last.isNull(), F.array(edge(first, F.col("cents")))).when(last > first, F.array(edge(first, F.col("cents")), edge(last, -F.col("cents"))))
    changes = runs.select("customer", F.inline(edges)).groupBy("customer", "month").agg(F.sum("change").alias("change")).filter("change != 0")

    past = Window.partitionBy("customer").orderBy("month")
    moved = changes.withColumn("now", F.sum("change").over(past)).withColumn("before", F.col("now") - F.col("change")).withColumn("known", F.row_number().over(past) > 1)
    kinds = {"new_usd": (F.col("before") == 0) & ~F.col("known"), "reactivated_usd": (F.col("before") == 0) & F.col("known"),
             "expansion_usd": (F.col("before") > 0) & (F.col("change") > 0), "contraction_usd": (F.col("now") > 0) & (F.col("change") < 0), "churned_usd": F.col("now") == 0}
    payers = F.when(F.col("before") == 0, 1).when(F.col("now") == 0, -1).otherwise(0)
    monthly = moved.groupBy("month").agg(F.sum("change").alias("change"), F.sum(payers).alias("payers"), *[F.sum(F.when(kind, F.col("change"))).alias(name) for name, kind in kinds.items()])

    span = runs.agg(F.min("created").alias("first"), F.greatest(F.max("created"), F.max("ended")).alias("last")).filter("first is not null")
    months = span.select(F.explode(F.sequence(F.trunc("first", "month"), F.trunc("last", "month"), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    so_far = Window.orderBy("month")  # a row for each calendar month
    usd = lambda c: (F.coalesce(c, F.lit(0)) / 100).cast(MONEY)
    closing = F.sum("change").over(so_far)
    return months.join(monthly, "month", "left").select(
        "month", usd(closing - F.coalesce("change", F.lit(0))).alias("opening_usd"), *[usd(F.col(name)).alias(name) for name in kinds],
        usd(closing).alias("closing_usd"), F.coalesce(F.sum("payers").over(so_far), F.lit(0)).alias("paying_customers"))


def renewal_forecast(subs: DataFrame, charges: DataFrame, as_of: str | None = None, days: int = 30) -> DataFrame:
    """Renewals that fall due on each of the next ``days`` days, and the revenue to expect from them.

    A renewal is worth its plan's amount times the share of due renewals that such plans paid so far, or that all
    plans paid where none of that plan was due. ``as_of`` defaults to the latest charge.
    """
    end = F.lit(as_of or charges.agg(F.max("created").cast("string")).first()[0]).cast("timestamp")
    until = end + F.expr(f"INTERVAL {days * 24} HOURS")
    plan = ["plan_interval", "plan_interval_count"]
    known = with_period(subs).filter(F.col("created") <= end).withColumn("period", F.col("period_days") * 86_400_000_000)

    def due_by(time: Column) -> Column:
        return F.greatest(F.expr("0L"), F.floor((F.unix_micros(time) - F.unix_micros("created")) / F.col("period")))

    past = known.select(F.col("id").alias("matched_sub_id"), *plan, due_by(F.least(end, F.col("canceled_at"))).alias("due"))
    reliable = past.join(paid_renewals(charges, subs, end), "matched_sub_id", "left").groupBy(*plan).agg(
        F.sum("due").alias("due"), F.sum(F.least("due", F.coalesce("paid", F.lit(0)))).alias("paid"))
    every = Window.partitionBy()  # a row for each plan
    share = lambda paid, due: F.when(due > 0, paid / due)
    shares = reliable.select(*plan, F.coalesce(share(F.col("paid"), F.col("due")), share(F.sum("paid").over(every), F.sum("due").over(every)), F.lit(0.0)).alias("share"))

    numbers = F.filter(F.sequence(due_by(end), due_by(until)), lambda n: n > due_by(end))
    coming = known.filter(F.col("status").isin(*RENEWING)).select(*plan, "plan_amount", "created", "period", F.explode(numbers).alias("n"))
    due_at = F.timestamp_micros(F.unix_micros("created") + F.col("n") * F.col("period"))
    daily = coming.groupBy(F.to_date(due_at).alias("date"), *plan).agg(F.count("*").alias("n"), F.coalesce(F.sum("plan_amount"), F.lit(0)).alias("cents"))
    expected = daily.join(shares, plan).groupBy("date").agg(
        F.sum("n").alias("n"), F.sum("cents").alias("cents"), F.sum(F.col("cents") / 100 * F.col("share")).alias("expected"))
    dates = subs.sparkSession.range(1).select(F.explode(F.sequence(F.to_date(end), F.to_date(until))).alias("date"))
    return dates.join(expected, "date", "left").select(
        "date", F.coalesce("n", F.lit(0)).alias("due_renewals"), (F.coalesce("cents", F.lit(0)) / 100).cast(MONEY).alias("due_usd"),
        F.coalesce("expected", F.lit(0.0)).alias("expected_usd"))


def run_mrr_movements(spark, root: str) -> DataFrame:
    return mrr_movements(Tables(spark, root).psp_subscriptions)


def run_renewal_forecast(spark, root: str, as_of: str | None = None, days: int = 30) -> DataFrame:
    t = Tables(spark, root)
    return renewal_forecast(t.psp_subscriptions, t.charges, as_of, days)


# Reference SQL (DuckDB dialect, raw tables as views under their names).

MRR_MOVEMENTS_SQL = """
WITH s AS (
  SELECT customer, created, CASE WHEN status = 'canceled' THEN canceled_at END AS ended,
         CAST(plan->>'$.amount' AS BIGINT) AS amount,
         CAST(plan->>'$.interval_count' AS BIGINT) * CASE plan->>'$.interval' WHEN 'day' THEN 1 WHEN 'week' THEN 7 WHEN 'month' THEN 30 WHEN 'year' THEN 365 END AS days
  FROM psp_subscriptions
  WHERE status NOT IN ('trialing', 'incomplete', 'incomplete_expired') AND (status <> 'canceled' OR canceled_at IS NOT NULL)),
v AS (SELECT *, round(CAST(amount * 30 AS DECIMAL(18,4)) / days) AS cents FROM s WHERE amount IS NOT NULL AND days > 0),
months AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(created)), date_trunc('month', max(greatest(created, ended))), INTERVAL 1 MONTH)) AS DATE) AS month FROM v),
held AS (
  SELECT c.customer, m.month, coalesce(sum(v.cents), 0) AS now
  FROM (SELECT DISTINCT customer FROM v) c CROSS JOIN months m
  LEFT JOIN v ON v.customer = c.customer AND v.created < m.month + INTERVAL 1 MONTH AND (v.ended IS NULL OR v.ended >= m.month + INTERVAL 1 MONTH)
  GROUP BY ALL),
moved AS (SELECT *, coalesce(lag(now) OVER w, 0) AS before, coalesce(max(now) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS most
          FROM held WINDOW w AS (PARTITION BY customer ORDER BY month))
SELECT month, sum(before) / 100 AS opening_usd,
       coalesce(sum(now) FILTER (before = 0 AND most = 0), 0) / 100 AS new_usd,
       coalesce(sum(now) FILTER (before = 0 AND most > 0), 0) / 100 AS reactivated_usd,
       coalesce(sum(now - before) FILTER (before > 0 AND now > before), 0) / 100 AS expansion_usd,
       coalesce(sum(now - before) FILTER (now > 0 AND now < before), 0) / 100 AS contraction_usd,
       coalesce(sum(-before) FILTER (now = 0), 0) / 100 AS churned_usd,
       sum(now) / 100 AS closing_usd, count(*) FILTER (now > 0) AS paying_customers
FROM moved GROUP BY month
"""
