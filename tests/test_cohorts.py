"""Cohort and screen reports against plain Python over the rows they are made of."""

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest

from tidemark.plans import cohorts, events, marketing, payments, revenue
from tidemark.sources.tables import Tables


def _month(t):
    return t.year * 12 + t.month


def test_lifetime_value_equals_plain_sums(spark, tables_dir):
    t = Tables(spark, tables_dir)
    users = {r["profile_id"]: (dt.date(r["first_event_at"].year, r["first_event_at"].month, 1), r["attribution_channel"])
             for r in events.profile_first_touch_channel(t.app_events).collect()}
    charges = revenue.with_charge_profile(t.charges.filter("status = 'succeeded' AND amount NOT IN (100, 200)"), t.psp_subscriptions, t.funnel_subscriptions)
    paid = [(r["charge_profile_id"], max(0, _month(r["created"]) - _month(users[r["charge_profile_id"]][0])), r["amount"])
            for r in charges.collect() if r["charge_profile_id"] in users]
    sizes, want = Counter(users.values()), {}
    for cohort, n in sizes.items():
        own = [p for p in paid if users[p[0]] == cohort]
        for month in range(max((m for _, m, _ in paid), default=0) + 1):
            until = [(p, a) for p, m, a in own if m <= month]
            cents = sum(a for _, a in until)
            want[(*cohort, month)] = (n, len({p for p, _ in until}), cents, round(cents / 100 / n, 9))
    found = {tuple(r)[:3]: (r["profiles"], r["paying_profiles"], int(r["cumulative_revenue_usd"] * 100), round(r["ltv_usd"], 9)) for r in cohorts.run_channel_ltv_cohorts(spark, tables_dir).collect()}
    assert found == want


@pytest.mark.parametrize("as_of", [None, "2025-12-01 00:00:00"])
def test_retention_equals_plain_counts(spark, tables_dir, as_of):
    t = Tables(spark, tables_dir)
    end = dt.datetime.fromisoformat(as_of) if as_of else t.charges.agg({"created": "max"}).first()[0]
    renewals = t.charges.filter("status = 'succeeded' AND description = 'Subscription update'")
    matched = payments.charge_subscription_asof(renewals, t.psp_subscriptions).join(renewals.selectExpr("id AS charge_id", "created"), "charge_id")
    paid = Counter(r["stripe_subscription_id"] for r in matched.collect() if r["created"] <= end)
    want = defaultdict(lambda: [0, 0])
    for s in t.psp_subscriptions.collect():
        plan = json.loads(s["plan"] or "{}")
        days = {"day": 1, "week": 7, "month": 30, "year": 365}.get(plan.get("interval"), 0) * (plan.get("interval_count") or 0)
        n = 1
        while days > 0 and s["created"] + dt.timedelta(days=n * days) <= end:
            row = want[(dt.date(s["created"].year, s["created"].month, 1), plan["interval"], plan["interval_count"], n)]
            row[0] += 1
            row[1] += paid[s["id"]] >= n
            n += 1
    assert {tuple(r)[:4]: [r[4], r[5]] for r in cohorts.run_renewal_retention(spark, tables_dir, as_of).collect()} == dict(want)


def test_screen_rates_equal_plain_counts(spark, tables_dir):
    t = Tables(spark, tables_dir)
    seen = defaultdict(lambda: defaultdict(set))
    for e in events.web_events(t.app_events).select("ff_session_id", "event_type", "uuid").collect():
        seen[e[0]][e[1]].add(e[2])
    upsold = {r["customer"] for r in t.charges.filter("status = 'succeeded' AND description LIKE 'Upsell%'").collect()}
    buyers = defaultdict(set)
    for r in revenue.subscription_first_charge(t.psp_subscriptions, t.charges).collect():
        buyers[r["ff_session_id"]].add(r["customer"])
    campaign = {r["session_id"]: r["matched_campaign_id"] for r in marketing.match_ads_from_origin(t.funnel_sessions, t.ads, t.ad_campaigns).collect()}
    groups = defaultdict(list)
    for s in t.funnel_sessions.select("id", "created_at").collect():
        screens, paywall = len(seen[s["id"]]["quiz_step_viewed"]), bool(seen[s["id"]]["paywall_viewed"])
        groups[s["created_at"].date(), campaign[s["id"]]].append((screens > 0, screens > 1, paywall, s["id"] in buyers, paywall and s["id"] in buyers, bool(buyers.get(s["id"], set()) & upsold)))
    rate = lambda a, b: a / b if b else None
    want = {}
    for g, rows in groups.items():
        first, second, paywall, buyer, bought, more = map(sum, zip(*rows))
        want[g] = (len(rows), rate(second, first), rate(paywall, len(rows)), rate(bought, paywall), rate(more, buyer))
    assert {tuple(r)[:2]: tuple(r)[2:] for r in cohorts.run_funnel_screen_rates(spark, tables_dir).collect()} == want
