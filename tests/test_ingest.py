"""Extractor-log loading checked against a plain Python parse of every line, and the stream against a
single batch load."""

import json
import os
import re
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tidemark.plans import ingest
from tidemark.sources import tap
from tidemark.streaming import tap_stream

LONE = re.compile(r"[\ud800-\udfff]")


def _mend(v):
    if isinstance(v, str):
        return LONE.sub("?", v)
    if isinstance(v, list):
        return [_mend(x) for x in v]
    if isinstance(v, dict):
        return {_mend(k): _mend(x) for k, x in v.items()}
    return v


def _python_parse(root):
    """(records by line id, reject line ids) computed line by line with the json module."""
    rows = pq.read_table(os.path.join(root, "tap_messages.parquet")).to_pylist()
    recs, rejects = {}, set()
    for r in rows:
        line = r["line"]
        if not line.strip():
            continue
        try:
            m = json.loads(line)
        except ValueError:
            m = None
        if not isinstance(m, dict):
            rejects.add(r["line_id"])
            continue
        if m.get("type") == "RECORD":
            recs[r["line_id"]] = (m.get("stream"), _mend(m.get("record")))
    return recs, rejects


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def log_root(request):
    return os.path.join(data_root(), request.param)


def test_records_and_rejects_match_python_parse(spark, log_root):
    want_recs, want_rej = _python_parse(log_root)
    got = {r["line_id"]: (r["stream"], json.loads(r["record"]) if r["record"] is not None else None)
           for r in ingest.run_ingest_tap_messages(spark, log_root).collect()}
    assert got == want_recs
    got_rej = {r["line_id"] for r in ingest.run_tap_message_rejects(spark, log_root).collect()}
    assert got_rej == want_rej


def test_typed_tables_take_latest_line_per_id(spark, log_root):
    recs, _ = _python_parse(log_root)
    want = {}
    for lid in sorted(recs):
        stream, rec = recs[lid]
        if stream == "invoices" and isinstance(rec, dict) and rec.get("id") is not None:
            want[rec["id"]] = (rec.get("status"), rec.get("amount_paid"))
    got = {r["id"]: (r["status"], r["amount_paid"]) for r in ingest.run_load_invoices(spark, log_root).collect()}
    assert got == want


def _recent_alert(rec):
    """Whether a chargeback alert is real and not known to be older than the default start."""
    at = rec.get("created_at")
    return rec.get("is_demo") is not True and not (re.fullmatch(r"\d{4}(-\d\d){2} \d\d(:\d\d){2}", at or "") and at < "2025-09-01 00:00:00")


@pytest.mark.parametrize("stream,key,load,fields,wanted", [
    ("session_replies", "id", ingest.run_load_session_replies, ["session_id", "data"], lambda r: r["id"] != ""),
    ("products", "id", ingest.run_load_products, ["name", "description", "type", "active"], lambda r: True),
    ("chargeback_alerts", "external_id", ingest.run_normalize_chargeback_alerts,
     ["created_at", "is_demo", "is_duplicated", "is_manual", "alert_age", "alert_cost", "amount", "currency", "charge_id", "status"], _recent_alert)])
def test_loaded_fields_match_python_parse(spark, log_root, stream, key, load, fields, wanted):
    recs, _ = _python_parse(log_root)
    want = {}
    for _, (name, rec) in sorted(recs.items()):
        if name == stream and rec and rec.get(key) is not None and wanted(rec):
            want[rec[key]] = [rec.get(f) for f in fields]
    got = {r[key]: [json.loads(r[f]) if f == "data" and r[f] else r[f] for f in fields] for r in load(spark, log_root).collect()}
    assert want and got == want


def test_upsert_replay_changes_nothing(spark, sf_dir):
    lines = spark.read.parquet(os.path.join(sf_dir, "tap_messages.parquet"))
    path = tempfile.mkdtemp(prefix="upsert-", dir=tempfile.gettempdir()) + "/refunds"
    first = sorted(map(tuple, ingest.load_keyed(tap.refunds(lines), path, "id").collect()))
    half = lines.filter("line_id % 2 = 0")
    ingest.load_keyed(tap.refunds(half), path, "id")
    again = sorted(map(tuple, ingest.load_keyed(tap.refunds(lines), path, "id").collect()))
    assert first == again


def test_fraud_alert_aliases(spark):
    # Made-up alert records: a zero amount falls through to the next alias, text amounts are cleaned.
    msgs = [
        {"type": "RECORD", "stream": "alerts",
         "record": {"alertId": "a1", "transactionAmount": 0, "amount": "$1,200.50", "type": "fraud"}},
        {"type": "RECORD", "stream": "alerts", "record": {"id": "a2", "amount": "n/a", "merchantId": "m9"}},
        {"type": "RECORD", "stream": "alerts", "record": {"alertId": "", "id": "a3", "alertType": False}},
    ]
    lines = spark.createDataFrame([(i, "f", json.dumps(m)) for i, m in enumerate(msgs)],
                                  "line_id bigint, file_name string, line string")
    got = {r["alert_id"]: (r["transaction_amount"], r["merchant_id"], r["alert_type"])
           for r in tap.fraud_alerts(lines, "m0").collect()}
    assert got == {"a1": (1200.5, "m0", "fraud"), "a2": (None, "m9", None), "a3": (None, "m0", None)}


def test_blank_and_surrogate_lines(spark):
    # Made-up log lines: blanks, a cut-off record and a lone surrogate escape.
    raw = ["", "  \t ", '{"type": "RECORD", "stream": "s", "record": {"id": "x\\ud83dy"}}',
           '{"type": "RECORD", "stream": "s", "record": {"id": "ok", "n":', '[1, 2]',
           '{"type": "STATE", "value": {}}']
    lines = spark.createDataFrame([(i, "f", t) for i, t in enumerate(raw)],
                                  "line_id bigint, file_name string, line string")
    assert {r["line_id"] for r in tap.rejects(lines).collect()} == {3, 4}
    recs = tap.records(lines).collect()
    assert [json.loads(r["record"]) for r in recs] == [{"id": "x?y"}]


def test_stream_resumes_to_single_batch_state(spark, sf_dir):
    table = pq.read_table(os.path.join(sf_dir, "tap_messages.parquet")).sort_by("line_id")
    base = tempfile.mkdtemp(prefix="tapstream-", dir=tempfile.gettempdir())
    src = f"{base}/log"
    os.makedirs(src)
    n = table.num_rows
    cuts = [0, n // 3, 2 * n // 3, n]
    state, ckpt, quar = f"{base}/state", f"{base}/ckpt", f"{base}/quarantine"
    for part, (a, b) in enumerate(zip(cuts, cuts[1:])):
        pq.write_table(table.slice(a, b - a), f"{src}/part-{part:03d}.parquet")
        q = tap_stream.start(spark, src, state, ckpt, quar, files_per_batch=1)
        q.awaitTermination()
    got = tap_stream.state(spark, state)
    want = ingest.keyed_state(spark.read.parquet(os.path.join(sf_dir, "tap_messages.parquet")))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    q = tap_stream.start(spark, src, state, f"{base}/ckpt2", quar)
    q.awaitTermination()
    again = tap_stream.state(spark, state)
    assert again.exceptAll(want).count() == 0 and want.exceptAll(again).count() == 0


def _log(spark, *lines):
    return spark.createDataFrame([(i, "made-up.jsonl", x) for i, x in enumerate(lines)], "line_id long, file_name string, line string")


def test_only_lines_with_exactly_one_object_parse(spark):
    # Made-up log lines, several of them deliberately broken.
    good = ['{"type":"RECORD","stream":"s","record":{"id":"a\\\\ud83d"}}', '{"type":"SCHEMA","stream":"s","key_properties":"id"}',
            ' {"type":"STATE"} ', '{"type":"RECORD","stream":"s","record":{"id":"\\ud83d"}}', '{"type":"RECORD","stream":"s","record":{"id":1,"id":2}}', '{}']
    bad = ['{"type":"STATE"} tail', '{"type":"STATE"}{"type":"STATE"}', '{"type":"STATE"},{"type":"STATE"}', "{'type':'STATE'}", "[]", "1", '{"type":', "null"]
    lines = _log(spark, *good, *bad)
    assert {r["line"] for r in tap.rejects(lines).collect()} == set(bad)
    assert [json.loads(r["record"])["id"] for r in tap.records(lines).orderBy("line_id").collect()] == ["a\\ud83d", "?", 2]


def test_copies_are_equal_as_json(spark):
    record = '{"type":"RECORD","stream":"s","record":%s}'
    lines = _log(spark, *(record % r for r in ('{"id":"a","n":{"x":1,"y":2}}', '{"n":{"y":2,"x":1},"id":"a"}', '{"id":"b","n":1}', '{"id":"b","n":"1"}')))
    assert {r["record_key"]: r["identical_copies"] for r in tap.duplicate_stream_records(lines).collect()} == {"a": True, "b": False}


def test_records_of_one_stream_are_spread_over_tasks(spark):
    # Made-up records of a single stream, each on two lines; a large log is never broadcast on its own.
    lines = _log(spark, *(f'{{"type":"RECORD","stream":"s","record":{{"id":"{i % 100}"}}}}' for i in range(200)))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = tap.duplicate_stream_records(lines).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(found) == 100 and len({r["task"] for r in found}) > 1


def test_declared_key_holds_in_later_batches(spark, tmp_path):
    first = '{"type":"SCHEMA","stream":"s","key_properties":["code"]}'
    record = '{"type":"RECORD","stream":"s","record":{"code":"k","id":"%s"}}'
    batches = [_log(spark, first), _log(spark, "", record % 1, record % 2)]
    write = tap_stream._batch_writer(f"{tmp_path}/state", f"{tmp_path}/rejects")
    for n, batch in enumerate(batches):
        write(batch, n)
    assert [(r["record_key"], json.loads(r["record"])["id"]) for r in tap_stream.state(spark, f"{tmp_path}/state").collect()] == [("k", "2")]
