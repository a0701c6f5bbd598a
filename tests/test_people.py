"""Persons behind ids, against plain union-find over the same rows."""

import json
import os
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.conftest import data_root
from tidemark.operators.graph import connected_components
from tidemark.plans import people


def _groups(links, nodes):
    """Least member of each node's group, by union-find."""
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            parent[n] = parent[parent[n]]
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in parent}


def _people(sessions, events, subs, installs):
    nodes, links = set(), []

    def seen(*ids):
        ids = [f"{kind}:{i}" for kind, i in ids if i]
        nodes.update(ids)
        if len(ids) == 2:
            links.append(ids)

    profiles = {s["id"]: s["profile_id"] for s in sessions}
    for p in profiles.values():
        seen(("profile", p))
    for e in events:
        seen(("profile", e["user_id"]), ("device", e["device_id"]))
    for i in installs:
        seen(("profile", i["customer_user_id"]), ("install", i["appsflyer_id"]))
    for s in subs:
        meta = json.loads(s["metadata"] or "{}")
        seen(("profile", profiles.get(meta.get("ff_session_id"))), ("customer", s["customer"]))
    links += [(n, "profile:" + n[13:]) for n in nodes if n.startswith("device:fnlfx_") and "profile:" + n[13:] in nodes]
    person = _groups(links, nodes)
    size = Counter(person.values())
    return sorted((*n.split(":", 1), p, size[p]) for n, p in person.items())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_people_equal_union_find(spark, folder):
    root = os.path.join(data_root(), folder)
    rows = [pq.read_table(f"{root}/{t}.parquet", columns=c).to_pylist() for t, c in (
        ("funnel_sessions", ["id", "profile_id"]), ("app_events", ["user_id", "device_id"]),
        ("psp_subscriptions", ["customer", "metadata"]), ("installs", ["customer_user_id", "appsflyer_id"]))]
    assert sorted(map(tuple, people.run_unify_people(spark, root).collect())) == _people(*rows)


def test_long_chain_and_node_with_very_many_links(spark):
    random.seed(2)
    chain = [(f"c{i:04}", f"c{i + 1:04}") for i in range(600)]
    star = [("hub", f"s{i:05}") for i in range(5_000)]
    loose = [(f"x{random.randrange(400)}", f"x{random.randrange(400)}") for _ in range(250)]
    links = chain + star + loose + [("only", "only"), ("half", None)]
    random.shuffle(links)
    found = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a string, b string")).collect()}
    real = [(a, b) for a, b in links if b and a != b]
    assert found == _groups(real, {n for pair in real for n in pair})
