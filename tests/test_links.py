"""Charge link checks against reference SQL that parses the extractor log itself."""

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tidemark.plans import links

CASES = [
    ("price_variance", links.run_price_variance, links.PRICE_VARIANCE_SQL),
    ("uncharged_subscriptions", links.run_uncharged_subscriptions, links.UNCHARGED_SUBSCRIPTIONS_SQL),
    ("revenue_by_link_path", links.run_revenue_by_link_path, links.REVENUE_BY_LINK_PATH_SQL),
    ("time_window_charge_links", links.run_time_window_charge_links, links.TIME_WINDOW_CHARGE_LINKS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, tables_dir, name, job, sql):
    assert_same(job(spark, tables_dir), tables_dir, sql)


def test_time_band_is_inclusive_and_keeps_unlinked_charges(spark):
    # Made-up charges and subscriptions of one busy customer and one with no subscription at all.
    ts = "timestamp"
    charges = spark.createDataFrame(
        [("c1", "k1", 999, "succeeded", "Subscription creation", "2025-05-01 10:00:00"),
         ("c2", "k2", 999, "succeeded", "Subscription creation", "2025-05-01 10:00:00"),
         ("c3", "k1", 100, "succeeded", "Subscription creation", "2025-05-01 10:00:00"),
         ("c4", None, 999, "succeeded", "Subscription creation", "2025-05-01 10:00:00")],
        "id string, customer string, amount bigint, status string, description string, created string"
    ).withColumn("created", F.col("created").cast(ts))
    subs = spark.createDataFrame(
        [("s1", "k1", "2025-05-01 10:01:00"), ("s2", "k1", "2025-05-01 09:59:00"), ("s3", "k1", "2025-05-01 10:01:01"),
         ("s4", None, "2025-05-01 10:00:00")],
        "id string, customer string, created string").withColumn("created", F.col("created").cast(ts))
    ff = spark.createDataFrame([("s1", False), ("s1", False), ("s1", None), ("s2", True)], "psp_id string, sandbox boolean")
    got = {(r.charge_id, r.psp_subscription_id): r.funnel_subscriptions
           for r in links.time_window_charge_links(charges, subs, ff, 60).collect()}
    assert got == {("c1", "s1"): 2, ("c1", "s2"): 0, ("c2", None): 0, ("c4", None): 0}
