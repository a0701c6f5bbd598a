"""Recurring revenue, quiz exits and dispute work lists against SQL or plain Python over the same rows."""

import datetime as dt
import json
from collections import defaultdict

import pytest

from tests.oracle import assert_same
from tidemark.operators.temporal import count_until
from tidemark.plans import disputes, payments, quiz, recurring
from tidemark.plans.events import resolve_event_identity
from tidemark.plans.ingest import DEFAULT_MERCHANT_ID
from tidemark.sources import tap
from tidemark.sources.tables import Tables

DAYS = {"day": 1, "week": 7, "month": 30, "year": 365}


def test_revenue_movements_match_sql(spark, tables_dir):
    assert_same(recurring.run_mrr_movements(spark, tables_dir), tables_dir, recurring.MRR_MOVEMENTS_SQL)


def test_each_change_of_a_customer_has_one_kind(spark):
    # Made-up subscriptions of one customer: upgraded in February, partly cancelled in March, gone in May, back in July.
    plan = lambda cents: json.dumps({"interval": "month", "interval_count": 1, "amount": cents})
    rows = [("a", "c", "canceled", "2025-01-31", "2025-05-01", "{}", plan(1000)), ("b", "c", "canceled", "2025-02-01", "2025-03-31", "{}", plan(500)),
            ("d", "c", "active", "2025-07-10", None, "{}", plan(700)), ("e", "x", "canceled", "2025-07-01", "2025-07-31", "{}", plan(900)),
            ("f", "y", "trialing", "2024-01-01", None, "{}", plan(900))]
    subs = spark.createDataFrame(rows, "id string, customer string, status string, created string, canceled_at string, metadata string, plan string")
    subs = subs.selectExpr("id", "customer", "status", "cast(created as timestamp) created", "cast(canceled_at as timestamp) canceled_at", "metadata", "plan")
    got = [tuple(map(int, r[1:])) for r in recurring.mrr_movements(subs).orderBy("month").collect()]
    assert got == [(0, 10, 0, 0, 0, 0, 10, 1), (10, 0, 0, 5, 0, 0, 15, 1), (15, 0, 0, 0, -5, 0, 10, 1), (10, 0, 0, 0, 0, 0, 10, 1),
                   (10, 0, 0, 0, 0, -10, 0, 0), (0, 0, 0, 0, 0, 0, 0, 0), (0, 0, 7, 0, 0, 0, 7, 1)]


@pytest.mark.parametrize("as_of", [None, "2025-11-30 12:00:00"])
def test_forecast_equals_plain_counts(spark, tables_dir, as_of):
    t = Tables(spark, tables_dir)
    end = dt.datetime.fromisoformat(as_of) if as_of else t.charges.agg({"created": "max"}).first()[0]
    renewals = t.charges.filter("status = 'succeeded' AND description = 'Subscription update'")
    paid = defaultdict(int)
    for r in payments.charge_subscription_asof(renewals, t.psp_subscriptions).join(renewals.selectExpr("id AS charge_id", "created"), "charge_id").collect():
        paid[r["stripe_subscription_id"]] += r["created"] <= end
    past, coming = defaultdict(lambda: [0, 0]), []
    for s in t.psp_subscriptions.collect():
        plan = json.loads(s["plan"] or "{}")
        period = dt.timedelta(days=DAYS.get(plan.get("interval"), 0) * (plan.get("interval_count") or 0))
        if s["created"] > end or period <= dt.timedelta(0):
            continue
        kind, at, due = (plan["interval"], plan["interval_count"]), s["created"] + period, 0
        while at <= end + dt.timedelta(days=30):
            if at > end and s["status"] in ("active", "trialing", "past_due"):
                coming.append((at.date(), kind, plan.get("amount") or 0))
            due += at <= end and (s["canceled_at"] is None or at <= s["canceled_at"])
            at += period
        past[kind][0] += min(due, paid[s["id"]])
        past[kind][1] += due
    total = [sum(p[i] for p in past.values()) for i in (0, 1)]
    share = lambda p: p[0] / p[1] if p[1] else total[0] / total[1] if total[1] else 0
    want = {end.date() + dt.timedelta(days=i): [0, 0, 0.0] for i in range(31)}
    for date, kind, cents in coming:
        want[date] = [a + b for a, b in zip(want[date], (1, cents, cents / 100 * share(past[kind])))]
    got = {r["date"]: [r["due_renewals"], int(r["due_usd"] * 100), pytest.approx(r["expected_usd"])] for r in recurring.run_renewal_forecast(spark, tables_dir, as_of).collect()}
    assert got == want


def test_quiz_exits_match_sql(spark, tables_dir):
    assert_same(quiz.run_quiz_drop_off(spark, tables_dir), tables_dir, quiz.QUIZ_DROP_OFF_SQL)


def test_counts_up_to_a_time(spark):
    rows = spark.createDataFrame([("a", i // 2) for i in range(40)] + [("b", 5), (None, 1)], "k string, s long").selectExpr("k", "timestamp_seconds(s) t")
    points = spark.createDataFrame([(1, "a", 7), (2, "a", -1), (3, "b", 4), (4, "b", 9), (5, "c", 9), (6, None, 9), (7, "a", 99)], "id long, k string, s long")
    got = count_until(points.selectExpr("id", "k", "timestamp_seconds(s) at"), rows, "k", "at", "t", "id").selectExpr("id", "seen", "unix_seconds(latest)").collect()
    assert sorted(map(tuple, got)) == [(1, 16, 7), (2, 0, None), (3, 0, None), (4, 1, 5), (5, 0, None), (6, 0, None), (7, 40, 19)]


def _matches(t):
    return {r["charge_id"]: r for r in payments.charge_subscription_asof(t.charges, t.psp_subscriptions).collect()}


def test_refund_queue_equals_plain_search(spark, tables_dir):
    t = Tables(spark, tables_dir)
    named = defaultdict(list)
    for a in tap.fraud_alerts(t.tap_messages, DEFAULT_MERCHANT_ID).collect():
        if (a["status"] or "").lower() == "open":
            named[a["transaction_id"]].append(a["created_at"])
    for a in tap.chargeback_alerts(t.tap_messages).collect():
        if (a["status"] or "").lower() == "new":
            try:
                named[a["charge_id"]].append(dt.datetime.strptime(a["created_at"] or "", "%Y-%m-%d %H:%M:%S"))
            except ValueError:
                named[a["charge_id"]].append(None)
    disputed, matches, want = {d["charge"] for d in t.disputes.collect()}, _matches(t), {}
    for c in t.charges.collect():
        if c["id"] in named and c["status"] == "succeeded" and c["amount_refunded"] < c["amount"] and not c["disputed"] and c["id"] not in disputed:
            m = matches.get(c["id"])
            ended = m is None or m["stripe_subscription_status"] in ("canceled", "incomplete_expired")
            want[c["id"]] = (len(named[c["id"]]), min(filter(None, named[c["id"]]), default=None), c["amount"] - c["amount_refunded"], None if ended else m["stripe_subscription_id"])
    got = {r[0]: (r[1], r[2], int(r[3] * 100), r[4]) for r in disputes.run_alert_refund_queue(spark, tables_dir).collect()}
    assert got == want


def test_evidence_equals_plain_search(spark, tables_dir):
    t = Tables(spark, tables_dir)
    charges, matches, all_disputes = {c["id"]: c for c in t.charges.collect()}, _matches(t), t.disputes.collect()
    named = {s["id"]: json.loads(s["metadata"]).get("ff_session_id") for s in t.psp_subscriptions.collect()}
    sessions, disputed, used = {s["id"]: s for s in t.funnel_sessions.collect()}, {d["charge"] for d in all_disputes}, defaultdict(dict)
    profile = {r["uuid"]: r["profile_id"] for r in resolve_event_identity(t.app_events, t.funnel_sessions).collect()}
    for e in t.app_events.select("uuid", "event_time").collect():
        used[profile[e["uuid"]]][e["uuid"]] = e["event_time"]
    want = {}
    for d in all_disputes:
        if d["status"] == "needs_response":
            c, m = charges.get(d["charge"]), matches.get(d["charge"])
            sub = m and m["stripe_subscription_id"]
            s = sessions.get(named.get(sub))
            times = [x for x in used[s["profile_id"]].values() if c["created"] <= x <= d["created"]] if s and s["profile_id"] else []
            prior = [x for x in charges.values() if c and c["customer"] and x["customer"] == c["customer"] and x["status"] == "succeeded" and x["created"] < c["created"] and x["id"] not in disputed]
            want[d["id"]] = (d["charge"], d["reason"], d["amount"], c and c["created"], c and c["amount_refunded"], sub, s and s["id"], s and s["ip"], s and s["profile_id"],
                             len(times), max(times, default=None), len(prior))
    cents = lambda x: None if x is None else int(x * 100)
    got = {r[0]: (r[1], r[2], cents(r[3]), r[4], cents(r[5]), *r[6:]) for r in disputes.run_dispute_evidence(spark, tables_dir).collect()}
    assert got == want
