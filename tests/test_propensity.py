"""Chances to buy: what answers tell is learned, chance is not, and later purchases stay unseen."""

import datetime as dt
import math
import random

from tidemark.plans import propensity

CUT = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)


def _scores(spark, rows):
    """``rows``: session, days from the cutoff, answers by question, bought. Subscriptions and charges are made up to match."""
    sessions = spark.createDataFrame([(s, CUT + dt.timedelta(days=d)) for s, d, _, _ in rows], "id string, created_at timestamp")
    replies = spark.createDataFrame([(s, q, a) for s, _, answers, _ in rows for q, a in answers], "session_id string, element_custom_id string, value string")
    buyers = spark.createDataFrame([(s,) for s, _, _, b in rows if b] * 2, "ff_session_id string")
    original, propensity.subscription_first_charge = propensity.subscription_first_charge, lambda *_: buyers
    try:
        found = propensity.purchase_propensity(replies, sessions, None, None)
        return {r["session_id"]: (r["bought"], r["purchase_probability"]) for r in found.collect()}
    finally:
        propensity.subscription_first_charge = original


def _visitors(decides, n=2_400):
    random.seed(3)
    rows = []
    for i in range(n):
        goal = random.choice(["Sleep", " sleep ", "SLEEP", "Calm", "Focus", "Energy", "", None])
        bought = (goal or "").strip().lower() == "sleep" if decides else random.random() < 0.2
        answers = [("goal", goal), ("age", random.choice("1234")), ("name", f"name {random.randrange(900)}"), ("mood", random.choice("abcdefgh"))]
        rows.append((f"s{i}", i % 60 - 40, answers, bought))
    return rows


def test_a_deciding_answer_ranks_buyers_first_and_later_purchases_change_nothing(spark):
    rows = _visitors(decides=True)
    found = _scores(spark, rows)
    assert set(found) == {s for s, d, _, _ in rows if d >= 0}
    assert min(p for b, p in found.values() if b) > max(p for b, p in found.values() if not b)
    random.shuffle(rows)
    hidden = _scores(spark, [(s, d, a, b and d < 0) for s, d, a, b in rows])
    assert not any(b for b, _ in hidden.values())
    assert all(abs(hidden[s][1] - p) < 1e-3 for s, (_, p) in found.items())


def test_answers_without_meaning_do_no_harm(spark):
    rows = _visitors(decides=False)
    found = _scores(spark, rows)
    earlier = [b for _, d, _, b in rows if d < 0]
    share = sum(earlier) / len(earlier)
    loss = lambda chances: -sum(math.log(p if b else 1 - p) for b, p in chances) / len(found)
    assert loss(found.values()) <= 1.05 * loss([(b, share) for b, _ in found.values()])


def test_without_earlier_sessions_everyone_has_a_chance(spark):
    found = _scores(spark, [("only", 0, [("goal", "calm"), ("goal", None)], True)])
    assert found["only"][0] and 0 < found["only"][1] < 1
