"""Revenue linking jobs: first charges of funnel subscriptions, new subscriptions, refunds and recovery.

A provider charge reaches the web funnel along several carriers: the session id in its subscription's
metadata, a funnel subscription whose ``psp_id`` holds the charge or intent id, or the funnel profile and
a short time band. Each link is an equi-join on a key; the time-band links go through the bucketed
band joins of ``tidemark.operators.temporal`` so that a customer or profile with a very large share of
rows never turns into one task comparing all of its rows pairwise. Every "pick one" rule is a ``min``
over a struct led by the ordering columns, which Spark reduces map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.money import cents_to_usd, safe_ratio
from tidemark.functions.payments import (
    CREATION,
    SUCCEEDED,
    card_brand,
    flatten_subscription_json,
    real_charges,
)
from tidemark.operators.temporal import asof_join, nearest_pairs
from tidemark.plans.payments import GRACE_SECONDS, attempt_sequence, charge_period
from tidemark.sources import tap
from tidemark.sources.tables import Tables

# A first charge is the subscription's charge within this many seconds of its creation.
FIRST_CHARGE_RADIUS_S = 120
# A funnel subscription created within this many seconds of a charge, for the same profile, is its link.
PROFILE_LINK_RADIUS_S = 300
# Revenue at or below this amount (a card check or trial fee) is not credited to a session.
MIN_CREDITED_USD = 2.00


def refund_details(refunds: DataFrame) -> DataFrame:
    """Per refunded charge: succeeded refund count, amount and latest time, and the latest refund's reason.

    One aggregation per charge (no join): the succeeded figures are conditional aggregates, and the
    reason comes from the refund of any status with the greatest (created, id).
    """
    ok = F.col("status") == SUCCEEDED
    agg = refunds.groupBy(F.col("charge").alias("charge_id")).agg(
        F.count(F.when(ok, 1)).alias("refund_count"),
        F.sum(F.when(ok, F.col("amount"))).alias("_cents"),
        F.max(F.when(ok, F.col("created"))).alias("latest_refund_date"),
        F.max(F.struct("created", "id", "reason")).alias("_latest"),
    )
    return agg.filter(F.col("refund_count") > 0).select(
        "charge_id", "refund_count", cents_to_usd("_cents").alias("total_refund_amount_usd"),
        "latest_refund_date", F.col("_latest.reason").alias("latest_refund_reason"))


def subscription_first_charge(subs: DataFrame, charges: DataFrame) -> DataFrame:
    """Per funnel-linked provider subscription, the closest succeeded, unrefunded creation charge.

    Candidates share the subscription's customer and lie strictly within 120 seconds either way; the
    smallest gap wins, ties by least charge id. Subscriptions without a candidate are absent.
    """
    s = (flatten_subscription_json(subs).filter(F.col("ff_session_id").isNotNull())
         .select(F.col("id").alias("subscription_id"), "ff_session_id", "customer", F.col("created").alias("_s_at")))
    c = (charges.filter((F.col("status") == SUCCEEDED) & (F.col("refunded") == F.lit(False))
                        & (F.col("description") == CREATION))
         .select(F.col("id").alias("charge_id"), F.col("customer").alias("_c_customer"),
                 F.col("created").alias("_c_at"), F.col("amount").alias("_amount")))
    best = nearest_pairs(s, c, [("customer", "_c_customer")], "_s_at", "_c_at", "subscription_id", ["charge_id"],
                         FIRST_CHARGE_RADIUS_S, strict=True)
    return best.select("subscription_id", "ff_session_id", "customer", "charge_id",
                       cents_to_usd("_amount").alias("charge_amount_usd"), "gap_seconds")


def credit_charge_once(sessions: DataFrame, first_charges: DataFrame) -> DataFrame:
    """Each (session, subscription) pair with the subscription's first charge, revenue on one pair only.

    The pair credited is the one whose session was created first among all pairs of the same charge
    (ties by least session id), and only when the charge exceeds the minimum credited amount. The
    winner per charge is a partial ``min`` aggregation joined back on the charge id.
    """
    pairs = sessions.select(F.col("id").alias("session_id"), F.col("created_at").alias("_s_at")).join(
        first_charges.select("subscription_id", F.col("ff_session_id").alias("session_id"), "charge_id",
                             "charge_amount_usd"), "session_id")
    win = pairs.groupBy("charge_id").agg(F.min(F.struct("_s_at", "session_id", "subscription_id")).alias("_w"))
    out = pairs.join(win, "charge_id", "left")
    credited = ((F.col("session_id") == F.col("_w.session_id")) & (F.col("subscription_id") == F.col("_w.subscription_id"))
                & F.col("_s_at").eqNullSafe(F.col("_w._s_at")) & (F.col("charge_amount_usd") > F.lit(MIN_CREDITED_USD)))
    return out.select("session_id", "subscription_id", "charge_id",
                      F.when(credited, F.col("charge_amount_usd")).alias("revenue_usd"))


def matched_subscription_ids(charges: DataFrame, subs: DataFrame) -> DataFrame:
    """``charges`` with ``matched_sub_id``: the customer's latest subscription created by one hour after."""
    s = subs.select("id", "customer", "created")
    m = asof_join(charges, s, by="customer", lts="created", rts="created", right_tiebreak="id", left_id="id",
                  grace_seconds=GRACE_SECONDS, out="_sub", right_cols=["id"])
    return m.withColumn("matched_sub_id", F.col("_sub.id")).drop("_sub")


def profile_by_psp_subscription(ff_subs: DataFrame) -> DataFrame:
    """Per provider subscription id, the profile of its live (non-sandbox) funnel subscription, least id."""
    live = ff_subs.filter(F.col("sandbox") == F.lit(False)).filter(F.col("psp_id").isNotNull())
    g = live.groupBy(F.col("psp_id").alias("matched_sub_id")).agg(F.min(F.struct("id", "profile_id")).alias("_p"))
    return g.select("matched_sub_id", F.col("_p.profile_id").alias("charge_profile_id"))


def with_charge_profile(charges: DataFrame, subs: DataFrame, ff_subs: DataFrame) -> DataFrame:
    """``charges`` with ``charge_profile_id``, the funnel profile behind the charge's matched subscription."""
    m = matched_subscription_ids(charges, subs)
    return m.join(profile_by_psp_subscription(ff_subs), "matched_sub_id", "left")


def new_subscriptions(charges: DataFrame, subs: DataFrame, ff_subs: DataFrame, sessions: DataFrame) -> DataFrame:
    """Succeeded creation charges linked to a funnel subscription, with the profile's hours to convert.

    Link priority: a funnel subscription whose ``psp_id`` is the charge id, else its payment intent id,
    else one of the charge's profile created within five minutes (closest, then least id).
    """
    c = real_charges(charges).filter((F.col("status") == SUCCEEDED) & (F.col("description") == CREATION))
    c = with_charge_profile(c.select("id", "customer", "payment_intent", "created", "amount"), subs, ff_subs)

    by_psp = (ff_subs.filter(F.col("psp_id").isNotNull()).groupBy("psp_id")
              .agg(F.min(F.struct("id", "profile_id")).alias("_f")))
    by_charge = by_psp.select(F.col("psp_id").alias("id"), F.col("_f").alias("_by_charge"))
    by_intent = by_psp.select(F.col("psp_id").alias("payment_intent"), F.col("_f").alias("_by_intent"))
    c = c.join(by_charge, "id", "left").join(by_intent, "payment_intent", "left")

    ff = ff_subs.filter(F.col("profile_id").isNotNull()).select(
        F.col("id").alias("_ff_id"), F.col("profile_id").alias("_ff_profile"), F.col("created_at").alias("_ff_at"))
    near = nearest_pairs(c.select("id", "charge_profile_id", F.col("created").alias("_c_at")), ff,
                         [("charge_profile_id", "_ff_profile")], "_c_at", "_ff_at", "id", ["_ff_id"],
                         PROFILE_LINK_RADIUS_S, strict=False, gap="_gap")
    near = near.select("id", F.struct(F.col("_ff_id").alias("id"), F.col("_ff_profile").alias("profile_id"))
                       .alias("_by_time"))
    c = c.join(near, "id", "left")

    link = (F.when(F.col("_by_charge").isNotNull(), F.col("_by_charge"))
            .when(F.col("_by_intent").isNotNull(), F.col("_by_intent"))
            .otherwise(F.col("_by_time")))
    method = (F.when(F.col("_by_charge").isNotNull(), "charge_id").when(F.col("_by_intent").isNotNull(), "payment_intent")
              .when(F.col("_by_time").isNotNull(), "profile_time"))
    c = (c.withColumn("_link", link).withColumn("link_method", method)
         .withColumn("user_profile_id", F.coalesce(F.col("_link.profile_id"), F.col("charge_profile_id"))))

    first_session = (sessions.filter(F.col("profile_id").isNotNull()).groupBy(F.col("profile_id").alias("user_profile_id"))
                     .agg(F.min("created_at").alias("first_session_at")))
    c = c.join(first_session, "user_profile_id", "left")
    return c.select(F.col("id").alias("charge_id"), F.col("customer").alias("customer_id"),
                    F.col("created").alias("subscription_timestamp"), cents_to_usd("amount").alias("revenue_usd"),
                    F.col("_link.id").alias("ff_subscription_id"), "link_method", "user_profile_id",
                    "first_session_at",
                    ((F.unix_micros("created") - F.unix_micros("first_session_at")) / F.lit(3_600_000_000.0))
                    .alias("hours_to_convert"))


def session_recovery(charges: DataFrame, subs: DataFrame) -> DataFrame:
    """Failed charges lost for good against first failures whose funnel session paid later, and the rate.

    A charge's session is the session id in its matched subscription's metadata. Success per session is
    one aggregation joined back on the session id; the result is one global aggregate row.
    """
    facts = attempt_sequence(real_charges(charges))
    s = flatten_subscription_json(subs).select("id", "customer", "created", "ff_session_id")
    m = asof_join(facts.select("id", "customer", "created", "status", "is_first_attempt"), s, by="customer",
                  lts="created", rts="created", right_tiebreak="id", left_id="id", grace_seconds=GRACE_SECONDS,
                  out="_sub", right_cols=["ff_session_id"])
    m = m.withColumn("session_id", F.col("_sub.ff_session_id")).filter(F.col("session_id").isNotNull())
    paid = m.groupBy("session_id").agg(F.bool_or(F.col("status") == SUCCEEDED).alias("session_paid"))
    m = m.join(paid, "session_id")
    failed = F.col("status") != SUCCEEDED
    lost = F.count(F.when(failed & ~F.col("session_paid"), 1))
    recovered = F.count(F.when(failed & F.col("session_paid") & F.col("is_first_attempt"), 1))
    out = m.agg(lost.alias("lost_payments"), recovered.alias("recovered_payments"))
    return out.select("lost_payments", "recovered_payments",
                      safe_ratio(F.col("recovered_payments"), F.col("lost_payments") + F.col("recovered_payments"))
                      .alias("session_recovery_rate"))


def search_payments(charges: DataFrame, subs: DataFrame, ff_subs: DataFrame, start: str, end: str,
                    status: str = "All", brand: str = "All", search: str = "", page: int = 1,
                    page_size: int = 50) -> DataFrame:
    """One page of charges in a period, filtered by status and card brand and searched by id, newest first.

    The page is a top-k (``orderBy`` + ``limit`` of ``page * page_size`` rows, which Spark plans as a
    per-partition top-k and a small merge), numbered afterwards; the total count is one global
    aggregate attached as a one-row broadcast.
    """
    if page < 1 or page_size < 1:
        raise ValueError("page and page_size start at 1")
    c = real_charges(charges).filter(
        (F.to_date("created") >= F.to_date(F.lit(start))) & (F.to_date("created") <= F.to_date(F.lit(end))))
    c = c.select("id", "customer", "created", "amount", "status", card_brand().alias("card_brand"))
    if status == "Successful":
        c = c.filter(F.col("status") == SUCCEEDED)
    elif status == "Failed":
        c = c.filter(~F.col("status").eqNullSafe(SUCCEEDED))
    elif status != "All":
        raise ValueError(f"unknown status filter {status!r}")
    if brand != "All":
        c = c.filter(F.col("card_brand") == brand)
    c = with_charge_profile(c, subs, ff_subs)
    if search:
        needle = F.lower(F.lit(search))
        hit = F.lit(False)
        for col in ("id", "customer", "charge_profile_id"):
            hit = hit | F.coalesce(F.lower(F.col(col)).contains(needle), F.lit(False))
        c = c.filter(hit)
    order = [F.col("created").desc_nulls_last(), F.col("id").desc_nulls_last()]
    top = c.orderBy(*order).limit(page * page_size)
    numbered = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    total = c.agg(F.count(F.lit(1)).alias("total_count")).withColumn("_g", F.lit(0))
    page_rows = numbered.filter(F.col("position") > (page - 1) * page_size).withColumn("_g", F.lit(0))
    out = page_rows.join(F.broadcast(total), "_g")
    return out.select(F.col("id").alias("charge_id"), F.col("customer").alias("customer_id"),
                      F.col("charge_profile_id").alias("profile_id"), F.col("created").alias("created_at"),
                      cents_to_usd("amount").alias("amount_usd"), "status", "card_brand", "position", "total_count")


# Jobs over a folder of raw tables: each takes (spark, root) and returns the result table.

def run_refund_details(spark, root: str) -> DataFrame:
    return refund_details(tap.refunds(Tables(spark, root).tap_messages).drop("line_id"))


def run_subscription_first_charge(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return subscription_first_charge(t.psp_subscriptions, t.charges)


def run_credit_charge_once(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return credit_charge_once(t.funnel_sessions, subscription_first_charge(t.psp_subscriptions, t.charges))


def run_new_subscriptions(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return new_subscriptions(t.charges, t.psp_subscriptions, t.funnel_subscriptions, t.funnel_sessions)


def run_session_recovery(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return session_recovery(t.charges, t.psp_subscriptions)


# The explorer page shown by default: failed payments of the whole data span, second page.
SEARCH_PARAMS = dict(status="Failed", brand="All", search="", page=2, page_size=50)


def run_search_payments(spark, root: str, start: str | None = None, end: str | None = None, **params) -> DataFrame:
    t = Tables(spark, root)
    period = charge_period(t.charges, start, end)
    return search_payments(t.charges, t.psp_subscriptions, t.funnel_subscriptions, *period, **SEARCH_PARAMS | params)


# Reference SQL (DuckDB dialect, raw tables as views under their names) stating what the jobs return.

_MATCHED_SUB_SQL = """
c AS (SELECT * FROM charges WHERE amount NOT IN (100, 200)),
cand AS (
  SELECT c.id AS charge_id, s.id AS sub_id, json_extract_string(s.metadata, '$.ff_session_id') AS sub_session,
         row_number() OVER (PARTITION BY c.id ORDER BY s.created DESC, s.id DESC) AS rn
  FROM c JOIN psp_subscriptions s ON s.customer = c.customer AND s.created <= c.created + INTERVAL 1 HOUR),
m AS (SELECT charge_id, sub_id, sub_session FROM cand WHERE rn = 1),
prof AS (
  SELECT psp_id, arg_min(profile_id, id) AS profile_id FROM funnel_subscriptions
  WHERE sandbox = false AND psp_id IS NOT NULL GROUP BY psp_id),
cp AS (SELECT c.*, m.sub_id, m.sub_session, prof.profile_id AS charge_profile
       FROM c LEFT JOIN m ON m.charge_id = c.id LEFT JOIN prof ON prof.psp_id = m.sub_id)"""

SUBSCRIPTION_FIRST_CHARGE_SQL = """
WITH s AS (SELECT id, customer, created, json_extract_string(metadata, '$.ff_session_id') AS ff_session_id
           FROM psp_subscriptions WHERE json_extract_string(metadata, '$.ff_session_id') IS NOT NULL),
c AS (SELECT * FROM charges WHERE status = 'succeeded' AND refunded = false AND description = 'Subscription creation'),
p AS (SELECT s.id AS subscription_id, s.ff_session_id, s.customer, c.id AS charge_id,
             CAST(c.amount / 100 AS DECIMAL(18,2)) AS charge_amount_usd,
             abs(epoch_us(c.created) - epoch_us(s.created)) / 1e6 AS gap_seconds
      FROM s JOIN c ON c.customer = s.customer
      WHERE abs(epoch_us(c.created) - epoch_us(s.created)) < 120 * 1e6),
r AS (SELECT *, row_number() OVER (PARTITION BY subscription_id ORDER BY gap_seconds, charge_id) AS rn FROM p)
SELECT subscription_id, ff_session_id, customer, charge_id, charge_amount_usd, gap_seconds FROM r WHERE rn = 1"""

CREDIT_CHARGE_ONCE_SQL = f"""
WITH f AS ({SUBSCRIPTION_FIRST_CHARGE_SQL.strip()}),
p AS (SELECT s.id AS session_id, s.created_at, f.subscription_id, f.charge_id, f.charge_amount_usd
      FROM funnel_sessions s JOIN f ON f.ff_session_id = s.id),
r AS (SELECT *, row_number() OVER (PARTITION BY charge_id ORDER BY created_at NULLS FIRST, session_id,
                                   subscription_id) AS rn FROM p)
SELECT session_id, subscription_id, charge_id,
       CASE WHEN rn = 1 AND charge_amount_usd > 2.00 THEN charge_amount_usd END AS revenue_usd
FROM r"""

NEW_SUBSCRIPTIONS_SQL = f"""
WITH {_MATCHED_SUB_SQL.strip()},
n AS (SELECT * FROM cp WHERE status = 'succeeded' AND description = 'Subscription creation'),
by_psp AS (SELECT psp_id, min(id) AS ff_id FROM funnel_subscriptions WHERE psp_id IS NOT NULL GROUP BY psp_id),
near AS (
  SELECT n.id AS charge_id, f.id AS ff_id,
         row_number() OVER (PARTITION BY n.id ORDER BY abs(epoch_us(f.created_at) - epoch_us(n.created)), f.id) AS rn
  FROM n JOIN funnel_subscriptions f ON f.profile_id = n.charge_profile
  WHERE abs(epoch_us(f.created_at) - epoch_us(n.created)) <= 300 * 1e6),
l AS (
  SELECT n.*, coalesce(a.ff_id, b.ff_id, t.ff_id) AS ff_subscription_id,
         CASE WHEN a.ff_id IS NOT NULL THEN 'charge_id' WHEN b.ff_id IS NOT NULL THEN 'payment_intent'
              WHEN t.ff_id IS NOT NULL THEN 'profile_time' END AS link_method
  FROM n LEFT JOIN by_psp a ON a.psp_id = n.id LEFT JOIN by_psp b ON b.psp_id = n.payment_intent
         LEFT JOIN near t ON t.charge_id = n.id AND t.rn = 1),
u AS (SELECT l.*, coalesce(fs.profile_id, l.charge_profile) AS user_profile_id
      FROM l LEFT JOIN funnel_subscriptions fs ON fs.id = l.ff_subscription_id),
fs AS (SELECT profile_id, min(created_at) AS first_session_at FROM funnel_sessions
       WHERE profile_id IS NOT NULL GROUP BY profile_id)
SELECT u.id AS charge_id, u.customer AS customer_id, u.created AS subscription_timestamp,
       CAST(u.amount / 100 AS DECIMAL(18,2)) AS revenue_usd, u.ff_subscription_id, u.link_method, u.user_profile_id,
       fs.first_session_at,
       (epoch_us(u.created) - epoch_us(fs.first_session_at)) / 3600e6 AS hours_to_convert
FROM u LEFT JOIN fs ON fs.profile_id = u.user_profile_id"""

SESSION_RECOVERY_SQL = f"""
WITH {_MATCHED_SUB_SQL.strip()},
seq AS (SELECT id, row_number() OVER (PARTITION BY payment_intent ORDER BY created, id) = 1 AS first_attempt FROM c),
x AS (SELECT cp.*, seq.first_attempt, bool_or(cp.status = 'succeeded') OVER (PARTITION BY cp.sub_session) AS paid
      FROM cp JOIN seq ON seq.id = cp.id WHERE cp.sub_session IS NOT NULL),
t AS (SELECT count(*) FILTER (WHERE status <> 'succeeded' AND NOT paid) AS lost_payments,
             count(*) FILTER (WHERE status <> 'succeeded' AND paid AND first_attempt) AS recovered_payments FROM x)
SELECT lost_payments, recovered_payments,
       CASE WHEN lost_payments + recovered_payments > 0
            THEN recovered_payments / (lost_payments + recovered_payments) END AS session_recovery_rate
FROM t"""

SEARCH_PAYMENTS_SQL = f"""
WITH {_MATCHED_SUB_SQL.strip()},
f AS (SELECT cp.*, lower(json_extract_string(payment_method_details, '$.card.brand')) AS card_brand FROM cp
      WHERE status IS DISTINCT FROM 'succeeded'),
o AS (SELECT *, row_number() OVER (ORDER BY created DESC, id DESC) AS position, count(*) OVER () AS total_count
      FROM f)
SELECT id AS charge_id, customer AS customer_id, charge_profile AS profile_id, created AS created_at,
       CAST(amount / 100 AS DECIMAL(18,2)) AS amount_usd, status, card_brand, position, total_count
FROM o WHERE position BETWEEN {(SEARCH_PARAMS["page"] - 1) * SEARCH_PARAMS["page_size"] + 1}
                          AND {SEARCH_PARAMS["page"] * SEARCH_PARAMS["page_size"]}"""
