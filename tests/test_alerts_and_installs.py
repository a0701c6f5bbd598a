"""Jobs on alerts, installs, stream rules and first touches. All rows are made up for these tests."""

import json

from pyspark.sql import functions as F

from tests.oracle import assert_same
from tidemark.plans import alerts, events, ingest, installs

INSTALL_STATS_SQL = """
SELECT CAST(install_time AS DATE) AS date, ad_id, count(*) AS installs, coalesce(sum(cost_value), 0) AS install_cost_usd
FROM read_parquet('{root}/installs.parquet') GROUP BY ALL"""


def timed(df, *columns):
    return df.withColumns({c: F.col(c).cast("timestamp") for c in columns})


def test_install_stats_match_sql(spark, tables_dir):
    assert_same(installs.run_install_stats(spark, tables_dir), tables_dir, INSTALL_STATS_SQL.format(root=tables_dir))


def test_user_belongs_to_earliest_install(spark):
    feed = timed(spark.createDataFrame([
        ("i2", "u1", "2025-10-02", "late", 5.0), ("i1", "u1", "2025-10-01", "early", 2.0), ("i3", "u2", "2025-10-01", None, None),
        ("i4", None, "2025-10-01", "early", 1.0)], "id string, customer_user_id string, install_time string, campaign_id string, cost_value double"), "install_time")
    charges = timed(spark.createDataFrame([
        ("c1", "cus", "2025-10-03", 999, "succeeded"), ("c2", "cus", "2025-10-04", 501, "succeeded"), ("c3", "cus", "2025-10-04", 100, "succeeded"),
        ("c4", "cus", "2025-10-05", 700, "failed")], "id string, customer string, created string, amount bigint, status string"), "created")
    subs = timed(spark.createDataFrame([("sub", "cus", "2025-10-03")], "id string, customer string, created string"), "created")
    funnel = spark.createDataFrame([("f", "sub", "u1", False)], "id string, psp_id string, profile_id string, sandbox boolean")
    got = {r.campaign_id: r for r in installs.install_campaign_returns(feed, charges, subs, funnel).collect()}
    assert (got["early"].users, got["early"].paying_users, float(got["early"].revenue_usd), got["early"].cac_usd, got["early"].roas) == (1, 1, 15.0, 3.0, 5.0)
    assert (got["late"].users, got["late"].install_cost_usd, got["late"].cac_usd, got["late"].ltv_usd, got["late"].roas) == (0, 5.0, None, None, 0.0)
    assert (got[None].users, got[None].paying_users, got[None].ltv_usd, got[None].roas) == (1, 0, 0.0, None)


def test_only_earlier_alerts_cover_a_chargeback(spark):
    disputes = timed(spark.createDataFrame([
        ("c1", "2025-11-05 10:00:00"), ("c1", "2025-11-06 10:00:00"), ("c2", "2025-11-05 10:00:00"), ("test", "2025-11-05 10:00:00"),
        (None, "2025-11-12 10:00:00")], "charge string, created string"), "created")
    card = json.dumps({"card": {"brand": "Visa"}})
    charges = spark.createDataFrame([("c1", 500, card), ("c2", 500, card), ("test", 200, card)], "id string, amount bigint, payment_method_details string")
    fraud = timed(spark.createDataFrame([("c1", "2025-11-05 10:00:00"), ("c2", None)], "transaction_id string, created_at string"), "created_at")
    chargebacks = spark.createDataFrame([("c2", "05/11/2025"), ("c1", "2025-11-07 00:00:00")], "charge_id string, created_at string")
    got = {(r.card_brand, str(r.week_start)): r[2:] for r in alerts.alert_coverage(disputes, charges, fraud, chargebacks).collect()}
    assert got == {("visa", "2025-11-03"): (3, 1, 1 / 3), (None, "2025-11-10"): (1, 0, 0.0)}


def test_alert_slice_starts_with_the_bookmarks_day(spark):
    feed = timed(spark.createDataFrame([("a", "2025-12-03 00:05:00"), ("b", "2025-12-02 23:59:00"), ("c", None), ("d", "2025-12-05 00:00:00")],
                                       "alert_id string, created_at string"), "created_at")
    ids = lambda bookmark: sorted(r.alert_id for r in alerts.alert_slice(feed, bookmark, today="2025-12-04").collect())
    assert ids("2025-12-03 17:40:00") == ["a"]
    assert ids(None) == ["a", "b"]


def test_alert_loads_continue_from_the_stored_table(spark, sf_dir, tmp_path):
    first = alerts.run_incremental_alert_slice(spark, sf_dir, stored_path=str(tmp_path / "alerts"))
    latest = first.agg(F.max(F.to_date("created_at"))).first()[0]
    again = alerts.run_incremental_alert_slice(spark, sf_dir, stored_path=str(tmp_path / "alerts"))
    assert again.count() == first.filter(F.to_date("created_at") == F.lit(latest)).count() > 0


def test_stream_rules_change_only_listed_fields(spark):
    values = [(2.9, 2), (-2.9, -2), (-0.5, 0), ("17", 17), (True, 1), (False, 0), (None, None), (5, 5), ("later", "later")]
    rows = [(i, "replies", json.dumps({"timeline_hidden": v, "x": {"timeline_hidden": 1.5}, "n": None, "t": "é"})) for i, (v, _) in enumerate(values)]
    rows += [(90, "events_list", "{}"), (91, "Events_list", '{"a": 1.50}')]
    got = {r.line_id: json.loads(r.record) for r in ingest.apply_stream_rules(spark.createDataFrame(rows, "line_id bigint, stream string, record string")).collect()}
    assert got.pop(91) == {"a": 1.5}
    assert got == {i: {"timeline_hidden": v, "x": {"timeline_hidden": 1.5}, "n": None, "t": "é"} for i, (_, v) in enumerate(values)}


def test_every_event_carries_its_sessions_first_touch(spark, tables_dir):
    rows = events.run_events_with_first_touch(spark, tables_dir)
    touch = {r.ff_session_id: (r.first_event_at, r.utm_source, r.utm_campaign, r.fbclid) for r in events.run_session_first_touch(spark, tables_dir).collect()}
    found = rows.collect()
    assert len(found) == events.run_session_engagement(spark, tables_dir).agg(F.sum("event_count")).first()[0]
    assert all(touch[r.ff_session_id] == tuple(r)[4:] for r in found)
