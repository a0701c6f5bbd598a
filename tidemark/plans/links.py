"""Checks on how charges link to subscriptions and sessions.

The payment provider and the funnel each hold part of a purchase: the funnel subscription names the
provider object in an ambiguous ``psp_id``, provider subscriptions and charges carry the funnel
session in their metadata, and invoices join subscriptions to charges. These jobs measure what each
link reaches: prices against what was charged, subscriptions that were never charged, revenue by
link path, and charges linked to subscriptions created around the same moment.

Every link is an equi-join on an id (provider ids are unique), followed by one aggregation; the
time-band link buckets its join key by time so a customer with many charges never meets all of its
subscriptions in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.money import MONEY, TEST_AMOUNTS, sum_usd
from tidemark.functions.payments import SUCCEEDED, session_id_from_metadata
from tidemark.operators.temporal import window_pairs
from tidemark.sources import tap
from tidemark.sources.tables import Tables


def _paid_charges(charges: DataFrame) -> DataFrame:
    return charges.filter(F.col("status") == SUCCEEDED).select(F.col("id").alias("charge_id"), "amount")


def first_invoices(invoices: DataFrame) -> DataFrame:
    """Each subscription's first invoice: least ``created`` (NULL last), ties by least id.

    A ``min`` of a struct per subscription: partial aggregation, no sort of a whole subscription.
    """
    first = F.min(F.struct(F.col("created").isNull().alias("_late"), "created", "id", "charge")).alias("_f")
    return (invoices.filter(F.col("subscription").isNotNull()).groupBy("subscription").agg(first)
            .select("subscription", F.col("_f.id").alias("invoice_id"), F.col("_f.charge").alias("charge_id")))


def price_variance(ff_subs: DataFrame, psp_subs: DataFrame, invoices: DataFrame, charges: DataFrame) -> DataFrame:
    """Funnel list price against the succeeded charge of the first invoice, per billing interval."""
    charged = first_invoices(invoices).join(_paid_charges(charges), "charge_id")
    known = psp_subs.select(F.col("id").alias("psp_id")).distinct()
    ff = ff_subs.select("psp_id", "billing_interval", "price").join(known, "psp_id", "left_semi")
    both = ff.join(charged, ff["psp_id"] == charged["subscription"])
    gap = (F.col("amount") - F.col("price"))
    return both.groupBy("billing_interval").agg(
        F.count(F.lit(1)).alias("compared"),
        F.count_if(F.col("amount") == F.col("price")).alias("matches"),
        F.count_if(F.col("amount") != F.col("price")).alias("mismatches"),
        F.coalesce(sum_usd(gap), F.lit(0).cast(MONEY)).alias("total_gap_usd"))


def charged_subscriptions(invoices: DataFrame, charges: DataFrame) -> DataFrame:
    """Provider subscription ids with an invoice whose charge succeeded."""
    inv = invoices.select(F.col("subscription"), F.col("charge").alias("charge_id"))
    return inv.join(_paid_charges(charges), "charge_id", "left_semi").select("subscription").distinct()


def uncharged_subscriptions(ff_subs: DataFrame, invoices: DataFrame, charges: DataFrame) -> DataFrame:
    """Funnel subscriptions that no succeeded charge reaches, by status and provider, with list value."""
    charged = charged_subscriptions(invoices, charges)
    open_subs = ff_subs.join(charged, ff_subs["psp_id"] == charged["subscription"], "left_anti")
    return open_subs.groupBy("status", "payment_provider").agg(
        F.count(F.lit(1)).alias("subscriptions"),
        F.coalesce(sum_usd(F.col("price").cast("bigint")), F.lit(0).cast(MONEY)).alias("list_value_usd"))


def _flag_ids(df: DataFrame, key: Column, ids: DataFrame, out: str) -> DataFrame:
    hit = ids.select(F.col(ids.columns[0]).alias("_hit")).distinct()
    return df.join(hit, key == hit["_hit"], "left").withColumn(out, F.col("_hit").isNotNull()).drop("_hit")


LINK_PATHS = ("subscription_invoice", "charge_metadata", "intent_metadata", "any", "all_three")


def revenue_by_link_path(charges: DataFrame, psp_subs: DataFrame, invoices: DataFrame, intents: DataFrame,
                         sessions: DataFrame) -> DataFrame:
    """Succeeded charges and revenue reached through each carrier of the funnel session id.

    Each path yields a set of charge ids (or intent ids) from joins on ids; each charge gets one flag
    per path from left joins with those distinct id sets, and a single aggregation counts every path.
    """
    known = sessions.filter(F.col("id").isNotNull()).select(F.col("id").alias("_sid")).distinct()
    paid = charges.filter(F.col("status") == SUCCEEDED).select(
        F.col("id").alias("charge_id"), "amount", "payment_intent",
        session_id_from_metadata("metadata").alias("_sid"))

    sub_sessions = (psp_subs.select(F.col("id").alias("subscription"), session_id_from_metadata("metadata").alias("_sid"))
                    .join(known, "_sid", "left_semi"))
    via_sub = (invoices.select("subscription", F.col("charge").alias("_cid"))
               .join(sub_sessions, "subscription", "left_semi").select("_cid"))
    via_intent = (intents.select(F.col("id").alias("_iid"), session_id_from_metadata("metadata").alias("_sid"))
                  .join(known, "_sid", "left_semi").select("_iid"))
    own = known.select(F.col("_sid").alias("_own"))

    flagged = _flag_ids(paid, paid["charge_id"], via_sub, "p1")
    flagged = _flag_ids(flagged, flagged["_sid"], own, "p2")
    flagged = _flag_ids(flagged, flagged["payment_intent"], via_intent, "p3")
    conds = {"subscription_invoice": F.col("p1"), "charge_metadata": F.col("p2"), "intent_metadata": F.col("p3"),
             "any": F.col("p1") | F.col("p2") | F.col("p3"), "all_three": F.col("p1") & F.col("p2") & F.col("p3")}
    aggs = []
    for i, path in enumerate(LINK_PATHS):
        aggs += [F.count_if(conds[path]).alias(f"c{i}"), sum_usd(F.when(conds[path], F.col("amount"))).alias(f"r{i}")]
    row = flagged.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(p).alias("path"), F.col(f"c{i}").alias("charges"),
                                 F.coalesce(F.col(f"r{i}"), F.lit(0).cast(MONEY)).alias("revenue_usd"))
                        for i, p in enumerate(LINK_PATHS)])
    return row.select(F.explode(entries).alias("e")).select("e.*")


NEW_SUBSCRIPTION_DESCRIPTION = "Subscription creation"
LINK_RADIUS_S = 60


def time_window_charge_links(charges: DataFrame, psp_subs: DataFrame, ff_subs: DataFrame,
                             radius_s: int = LINK_RADIUS_S, as_of: str | None = None) -> DataFrame:
    """Each new-subscription charge with the customer's provider subscriptions created within
    ``radius_s`` seconds of it (both ends included), and the live funnel subscriptions behind each.

    Charges without such a subscription keep one row with NULL subscription columns.
    """
    ch = charges.filter((F.col("status") == SUCCEEDED) & (F.col("description") == NEW_SUBSCRIPTION_DESCRIPTION)
                        & ~F.col("amount").isin(*TEST_AMOUNTS))
    if as_of is not None:
        ch = ch.filter(F.col("created") >= F.date_sub(F.to_date(F.lit(as_of)), 30).cast("timestamp"))
    ch = ch.select(F.col("id").alias("charge_id"), F.col("customer"), (F.col("amount") / 100.0).alias("amount_usd"),
                   F.col("created").alias("charge_created"))
    ps = psp_subs.select(F.col("id").alias("psp_subscription_id"), F.col("customer").alias("_ps_customer"),
                         F.col("created").alias("subscription_created"))
    pairs = window_pairs(ch.select("charge_id", F.col("customer").alias("_ch_customer"), "charge_created"), ps,
                         [("_ch_customer", "_ps_customer")], "charge_created", "subscription_created",
                         radius_s, radius_s).select("charge_id", "psp_subscription_id", "subscription_created")
    live = (ff_subs.filter(F.col("sandbox") == F.lit(False)).groupBy(F.col("psp_id").alias("psp_subscription_id"))
            .agg(F.count(F.lit(1)).alias("_n")))
    linked = pairs.join(live, "psp_subscription_id", "left")
    return (ch.join(linked, "charge_id", "left")
            .select("charge_id", "customer", "amount_usd", "charge_created", "psp_subscription_id",
                    "subscription_created", F.coalesce("_n", F.lit(0)).cast("bigint").alias("funnel_subscriptions")))


# Jobs over a folder of raw tables: each takes (spark, root) and returns the result table.

def run_price_variance(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return price_variance(t.funnel_subscriptions, t.psp_subscriptions, tap.invoices(t.tap_messages), t.charges)


def run_uncharged_subscriptions(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return uncharged_subscriptions(t.funnel_subscriptions, tap.invoices(t.tap_messages), t.charges)


def run_revenue_by_link_path(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    lines = t.tap_messages
    return revenue_by_link_path(t.charges, t.psp_subscriptions, tap.invoices(lines), tap.payment_intents(lines),
                                t.funnel_sessions)


def run_time_window_charge_links(spark, root: str, radius_s: int = LINK_RADIUS_S,
                                 as_of: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    return time_window_charge_links(t.charges, t.psp_subscriptions, t.funnel_subscriptions, radius_s, as_of)


# Reference SQL (DuckDB dialect, raw tables as views under their names).

TIME_WINDOW_CHARGE_LINKS_SQL = """
WITH c AS (
  SELECT id, customer, amount, created FROM charges
  WHERE status = 'succeeded' AND description = 'Subscription creation' AND amount NOT IN (100, 200)),
live AS (SELECT psp_id, count(*) AS n FROM funnel_subscriptions WHERE sandbox = false GROUP BY psp_id)
SELECT c.id AS charge_id, c.customer, c.amount / 100.0 AS amount_usd, CAST(c.created AS TIMESTAMP) AS charge_created,
       s.id AS psp_subscription_id, CAST(s.created AS TIMESTAMP) AS subscription_created,
       coalesce(live.n, 0) AS funnel_subscriptions
FROM c
LEFT JOIN psp_subscriptions s
  ON s.customer = c.customer AND s.created BETWEEN c.created - INTERVAL 60 SECOND AND c.created + INTERVAL 60 SECOND
LEFT JOIN live ON live.psp_id = s.id"""

# DuckDB views of the latest invoice and payment-intent record per id, parsed from the extractor log.
_TAP_CTES = """
WITH msg AS (
  SELECT line_id, CAST(line AS JSON) AS j FROM tap_messages WHERE json_valid(line)),
rec AS (
  SELECT line_id, json_extract_string(j, '$.stream') AS stream, json_extract(j, '$.record') AS r
  FROM msg WHERE json_extract_string(j, '$.type') = 'RECORD'),
invoices AS (
  SELECT id, subscription, charge, status, amount_paid, to_timestamp(created) AT TIME ZONE 'UTC' AS created FROM (
    SELECT json_extract_string(r, '$.id') AS id, json_extract_string(r, '$.subscription') AS subscription,
           json_extract_string(r, '$.charge') AS charge, json_extract_string(r, '$.status') AS status,
           TRY_CAST(json_extract(r, '$.amount_paid') AS BIGINT) AS amount_paid,
           TRY_CAST(json_extract(r, '$.created') AS BIGINT) AS created,
           row_number() OVER (PARTITION BY json_extract_string(r, '$.id') ORDER BY line_id DESC) AS rn
    FROM rec WHERE stream = 'invoices' AND json_extract_string(r, '$.id') IS NOT NULL) WHERE rn = 1),
intents AS (
  SELECT id, metadata FROM (
    SELECT json_extract_string(r, '$.id') AS id, json_extract_string(r, '$.metadata') AS metadata,
           row_number() OVER (PARTITION BY json_extract_string(r, '$.id') ORDER BY line_id DESC) AS rn
    FROM rec WHERE stream = 'payment_intents' AND json_extract_string(r, '$.id') IS NOT NULL) WHERE rn = 1)
"""

PRICE_VARIANCE_SQL = _TAP_CTES + """,
first_inv AS (
  SELECT subscription, charge FROM (
    SELECT subscription, charge,
           row_number() OVER (PARTITION BY subscription ORDER BY created ASC NULLS LAST, id) AS rn
    FROM invoices WHERE subscription IS NOT NULL) WHERE rn = 1),
paid AS (SELECT f.subscription, c.amount FROM first_inv f JOIN charges c ON c.id = f.charge AND c.status = 'succeeded')
SELECT fs.billing_interval, count(*) AS compared, count(*) FILTER (WHERE p.amount = fs.price) AS matches,
       count(*) FILTER (WHERE p.amount <> fs.price) AS mismatches,
       CAST(coalesce(sum((p.amount - fs.price) / 100.0), 0) AS DECIMAL(18,2)) AS total_gap_usd
FROM funnel_subscriptions fs JOIN paid p ON p.subscription = fs.psp_id
WHERE fs.psp_id IN (SELECT id FROM psp_subscriptions)
GROUP BY fs.billing_interval"""

UNCHARGED_SUBSCRIPTIONS_SQL = _TAP_CTES + """,
charged AS (
  SELECT DISTINCT i.subscription FROM invoices i JOIN charges c ON c.id = i.charge AND c.status = 'succeeded')
SELECT status, payment_provider, count(*) AS subscriptions,
       CAST(coalesce(sum(price / 100.0), 0) AS DECIMAL(18,2)) AS list_value_usd
FROM funnel_subscriptions fs
WHERE fs.psp_id IS NULL OR fs.psp_id NOT IN (SELECT subscription FROM charged WHERE subscription IS NOT NULL)
GROUP BY status, payment_provider"""

REVENUE_BY_LINK_PATH_SQL = _TAP_CTES + """,
known AS (SELECT DISTINCT id FROM funnel_sessions WHERE id IS NOT NULL),
paid AS (SELECT id, amount, payment_intent, json_extract_string(metadata, '$.ff_session_id') AS sid
         FROM charges WHERE status = 'succeeded'),
p1 AS (SELECT DISTINCT i.charge AS id FROM invoices i JOIN psp_subscriptions s ON s.id = i.subscription
       WHERE json_extract_string(s.metadata, '$.ff_session_id') IN (SELECT id FROM known)),
p3 AS (SELECT DISTINCT id FROM intents WHERE json_extract_string(metadata, '$.ff_session_id') IN (SELECT id FROM known)),
f AS (SELECT id, amount, id IN (SELECT id FROM p1 WHERE id IS NOT NULL) AS a,
             coalesce(sid IN (SELECT id FROM known), false) AS b,
             coalesce(payment_intent IN (SELECT id FROM p3 WHERE id IS NOT NULL), false) AS c FROM paid)
SELECT 'subscription_invoice' AS path, count(*) FILTER (WHERE a) AS charges,
       CAST(coalesce(sum(amount) FILTER (WHERE a), 0) / 100.0 AS DECIMAL(18,2)) AS revenue_usd FROM f
UNION ALL SELECT 'charge_metadata', count(*) FILTER (WHERE b),
       CAST(coalesce(sum(amount) FILTER (WHERE b), 0) / 100.0 AS DECIMAL(18,2)) FROM f
UNION ALL SELECT 'intent_metadata', count(*) FILTER (WHERE c),
       CAST(coalesce(sum(amount) FILTER (WHERE c), 0) / 100.0 AS DECIMAL(18,2)) FROM f
UNION ALL SELECT 'any', count(*) FILTER (WHERE a OR b OR c),
       CAST(coalesce(sum(amount) FILTER (WHERE a OR b OR c), 0) / 100.0 AS DECIMAL(18,2)) FROM f
UNION ALL SELECT 'all_three', count(*) FILTER (WHERE a AND b AND c),
       CAST(coalesce(sum(amount) FILTER (WHERE a AND b AND c), 0) / 100.0 AS DECIMAL(18,2)) FROM f"""
