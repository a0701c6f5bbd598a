"""Data-quality and reconciliation jobs: profiles and audits against reference SQL, reconciliation,
link coverage and id match rates against hand-built rows."""

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tidemark.plans import quality

CASES = [
    ("table_profiles", quality.run_table_profiles, quality.TABLE_PROFILES_SQL),
    ("insight_null_audit", quality.run_insight_null_audit, quality.INSIGHT_NULL_AUDIT_SQL),
    ("accepted_values_audit", quality.run_accepted_values_audit, quality.ACCEPTED_VALUES_AUDIT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, tables_dir, name, job, sql):
    assert_same(job(spark, tables_dir), tables_dir, sql)


@pytest.mark.parametrize("table,column", list(quality.ACCEPTED_VALUES))
def test_accepted_values_every_instance(spark, tables_dir, table, column):
    values = ", ".join(f"'{v}'" for v in quality.ACCEPTED_VALUES[(table, column)])
    sql = (f"SELECT CAST({column} AS VARCHAR) AS value, count(*) AS row_count FROM {table} "
           f"WHERE {column} IS NOT NULL AND CAST({column} AS VARCHAR) NOT IN ({values}) GROUP BY 1")
    assert_same(quality.run_accepted_values_audit(spark, tables_dir, table, column), tables_dir, sql)


def _ts(df, *cols):
    for c in cols:
        df = df.withColumn(c, F.col(c).cast("timestamp"))
    return df


@pytest.fixture(scope="module")
def ledger(spark):
    # Made-up charges and invoices: day 1 agrees, day 2 differs by a cent, day 3 has only a charge,
    # day 4 only a paid invoice; failed charges and open invoices are ignored.
    charges = _ts(spark.createDataFrame(
        [("ch1", "succeeded", 1000, "2025-03-01 10:00:00"), ("ch2", "succeeded", 501, "2025-03-02 10:00:00"),
         ("ch3", "failed", 999, "2025-03-02 11:00:00"), ("ch4", "succeeded", 200, "2025-03-03 00:00:00"),
         ("ch5", "succeeded", 300, "2025-04-01 00:00:00")],
        "id string, status string, amount bigint, created string"), "created")
    invoices = _ts(spark.createDataFrame(
        [("in1", "paid", 1000, "2025-03-01 23:59:59"), ("in2", "paid", 500, "2025-03-02 00:00:00"),
         ("in3", "open", 700, "2025-03-03 00:00:00"), ("in4", "paid", 400, "2025-03-04 00:00:00"),
         ("in5", "paid", 300, "2025-04-01 01:00:00")],
        "id string, status string, amount_paid bigint, created string"), "created")
    return charges, invoices


def test_reconcile_by_day(ledger):
    got = {str(r.period): r for r in quality.reconcile_charges_invoices(*ledger, grain="day").collect()}
    assert set(got) == {"2025-03-01", "2025-03-02", "2025-03-03", "2025-03-04", "2025-04-01"}
    d1, d2, d3, d4 = got["2025-03-01"], got["2025-03-02"], got["2025-03-03"], got["2025-03-04"]
    assert (d1.count_mismatch, d1.amount_mismatch) == (False, False)
    assert (d2.count_diff, float(d2.amount_diff), d2.amount_mismatch) == (0, 0.01, True)
    assert (d3.a_count, d3.b_count, float(d3.b_amount_usd), d3.count_mismatch) == (1, 0, 0.0, True)
    assert (d4.a_count, float(d4.a_amount_usd), d4.b_count, float(d4.amount_diff)) == (0, 0.0, 1, -4.0)


def test_reconcile_by_month_and_overall(ledger):
    by_month = {str(r.period): r for r in quality.reconcile_charges_invoices(*ledger, grain="month").collect()}
    assert set(by_month) == {"2025-03-01", "2025-04-01"}
    m = by_month["2025-03-01"]
    assert (m.a_count, float(m.a_amount_usd), m.b_count, float(m.b_amount_usd)) == (3, 17.01, 3, 19.0)
    (overall,) = quality.reconcile_charges_invoices(*ledger, grain="all").collect()
    assert overall.period is None and (overall.a_count, overall.b_count) == (4, 4)
    assert float(overall.amount_diff) == -1.99 and overall.amount_mismatch


def test_link_coverage_hops(spark):
    # Made-up chain: s1 reaches a paid charge through two invoices of one subscription (charge ch1 is
    # reached twice and counted once), s2 stops at an invoice with a failed charge, s3 has a subscription
    # without invoices, s4 has nothing, and a subscription names a session that does not exist.
    sessions = spark.createDataFrame([("s1",), ("s2",), ("s3",), ("s4",), ("s4",)], "id string")
    subs = spark.createDataFrame(
        [("sub1", '{"ff_session_id": "s1"}'), ("sub2", '{"ff_session_id": "s2"}'),
         ("sub3", '{"ff_session_id": "s3"}'), ("sub4", '{"ff_session_id": "nope"}'), ("sub5", None)],
        "id string, metadata string")
    invoices = spark.createDataFrame(
        [("in1", "sub1", "ch1"), ("in2", "sub1", "ch1"), ("in3", "sub2", "ch2"), ("in4", "sub4", "ch3")],
        "id string, subscription string, charge string")
    charges = spark.createDataFrame([("ch1", "succeeded", 1250), ("ch2", "failed", 900), ("ch3", "succeeded", 50)],
                                    "id string, status string, amount bigint")
    got = {r.hop_order: r for r in quality.link_coverage(sessions, subs, invoices, charges).collect()}
    assert [(got[i].hop, got[i].sessions) for i in (1, 2, 3, 4)] == [
        ("session", 4), ("subscription", 3), ("invoice", 2), ("paid_charge", 1)]
    assert got[2].share == 0.75 and got[4].share == 0.25
    assert got[1].revenue_usd is None and float(got[4].revenue_usd) == 12.5


def test_psp_id_match_rates(spark):
    # Made-up ids: three distinct psp_id values (one repeated, one NULL row ignored).
    ff = spark.createDataFrame([("a",), ("a",), ("b",), ("c",), (None,)], "psp_id string")
    cands = {"charges": spark.createDataFrame([("a",), ("b",)], "id string"),
             "payment_intents": spark.createDataFrame([("A",)], "id string"),
             "subscriptions": spark.createDataFrame([("c",), ("c",)], "id string")}
    got = {r.candidate: r for r in quality.psp_id_match_rates(ff, cands).collect()}
    assert {k: (r.total_ids, r.matched_ids) for k, r in got.items()} == {
        "charges": (3, 2), "payment_intents": (3, 0), "subscriptions": (3, 1)}
    assert abs(got["charges"].match_rate - 2 / 3) < 1e-12
    empty = ff.filter(F.lit(False))
    assert all(r.match_rate is None for r in quality.psp_id_match_rates(empty, cands).collect())
