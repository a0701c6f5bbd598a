"""Removal effects, against walks that are followed step by step in plain Python."""

import os
import random
from collections import Counter, defaultdict

import pytest

from tests.conftest import data_root
from tidemark.plans import credit
from tidemark.plans.marketing import match_ads_from_origin
from tidemark.plans.revenue import subscription_first_charge
from tidemark.sources.tables import Tables


def _paths(sessions, campaign, bought):
    found = defaultdict(list)
    for profile, _, session in sorted((p, at, s) for s, p, at in sessions if p is not None):
        if not (found[profile] and found[profile][-1] == "converted"):
            found[profile] += [campaign[session]] + ["converted"] * (session in bought)
    return [p if p[-1] == "converted" else p + ["lost"] for p in found.values()]


def _chance(moves, removed="none"):
    """Chance that a walk from the start converts if entering ``removed`` ends it."""
    at, done = {"start": 1.0}, 0.0
    while sum(at.values()) > 1e-9:
        later = defaultdict(float)
        for state, chance in at.items():
            total = sum(moves[state].values())
            for to, n in moves[state].items():
                if to == "converted":
                    done += chance * n / total
                elif to not in ("lost", removed):
                    later[to] += chance * n / total
        at = later
    return done


def _effects(paths):
    moves = defaultdict(Counter)
    for p in paths:
        for a, b in zip(["start", *p], p):
            moves[a][b] += 1
    holding = Counter(c for p in paths for c in set(p[:-1] if p[-1] == "lost" else p) - {"converted"})
    whole, sold = _chance(moves), sum(p[-1] == "converted" for p in paths)
    if not sold:
        return {c: (n, None, None) for c, n in holding.items()}
    effect = {c: 1 - _chance(moves, c) / whole for c in holding}
    return {c: (n, effect[c], sold * effect[c] / sum(effect.values())) for c, n in holding.items()}


def _same(found, wanted):
    assert {r[0] for r in found} == set(wanted)
    for campaign, *values in found:
        assert values == [pytest.approx(v, abs=1e-6) for v in wanted[campaign]]


def test_effects_on_stored_tables(spark):
    root = os.path.join(data_root(), "odd")
    t = Tables(spark, root)
    campaign = {r["session_id"]: r["matched_campaign_id"] for r in match_ads_from_origin(t.funnel_sessions, t.ads, t.ad_campaigns).collect()}
    bought = {r["ff_session_id"] for r in subscription_first_charge(t.psp_subscriptions, t.charges).collect()}
    sessions = t.funnel_sessions.select("id", "profile_id", "created_at").collect()
    _same(credit.run_campaign_removal_effect(spark, root).collect(), _effects(_paths(sessions, campaign, bought)))


@pytest.mark.parametrize("buyers", [0, 40])
def test_many_loops_and_a_profile_with_a_third_of_the_sessions(spark, buyers):
    random.seed(5)
    sessions = [(f"s{i:03}", "hot" if i % 3 == 0 else random.choice([*"abcdefghijklmnopqrstuvwxyz", None]), i // 4) for i in range(600)]
    campaign = {s: random.choice(["a", "b", "c", "d", None]) for s, _, _ in sessions}
    bought = set(random.sample([s for s, p, _ in sessions if p != "hot"], buyers))
    steps = credit.campaign_steps(spark.createDataFrame(sessions, "id string, profile_id string, created_at int"),
                                  spark.createDataFrame(list(campaign.items()), "session_id string, matched_campaign_id string"),
                                  spark.createDataFrame([(b,) for b in bought] * 2, "ff_session_id string"))
    paths = _paths(sessions, campaign, bought)
    assert steps.count() == sum(len([c for c in p if c not in ("lost", "converted")]) for p in paths)
    _same(credit.removal_effects(credit.campaign_moves(steps).collect()), {c: v[1:] for c, v in _effects(paths).items()})
