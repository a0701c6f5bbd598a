import csv
import glob
import os

import pytest

from tests.oracle import assert_same
from tidemark.plans import events

CASES = [
    ("session_first_touch", events.run_session_first_touch, events.SESSION_FIRST_TOUCH_SQL),
    ("session_engagement", events.run_session_engagement, events.SESSION_ENGAGEMENT_SQL),
    ("profile_first_touch_channel", events.run_profile_first_touch_channel, events.PROFILE_FIRST_TOUCH_CHANNEL_SQL),
    ("duplicate_event_uuids", events.run_duplicate_event_uuids, events.DUPLICATE_EVENT_UUIDS_SQL),
    ("resolve_event_identity", events.run_resolve_event_identity, events.RESOLVE_EVENT_IDENTITY_SQL),
    ("event_extract", events.run_event_extract, events.EVENT_EXTRACT_SQL),
    ("attribution_coverage", events.run_attribution_coverage, events.ATTRIBUTION_COVERAGE_SQL),
    ("user_engagement", events.run_user_engagement, events.USER_ENGAGEMENT_SQL),
    ("session_attribution", events.run_session_attribution, events.SESSION_ATTRIBUTION_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, tables_dir, name, job, sql):
    assert_same(job(spark, tables_dir), tables_dir, sql)


def _events(spark, rows):
    cols = ("uuid string, user_id string, device_id string, amplitude_id bigint, session_id bigint, "
            "event_type string, event_time string, server_upload_time string, platform string, os_name string, "
            "os_version string, device_type string, country string, city string, user_properties string, "
            "event_properties string")
    df = spark.createDataFrame(rows, cols)
    return (df.withColumn("event_time", df.event_time.cast("timestamp"))
            .withColumn("server_upload_time", df.server_upload_time.cast("timestamp")))


def _ev(uuid, t, props="{}", user_props="{}", etype="page", user=None, device="d1", upload=None):
    return (uuid, user, device, 1, 1, etype, t, upload or t, "Web", "Mac", "14", "desktop", "US", "NYC",
            user_props, props)


def test_session_engagement_counts_repeats_and_ignores_lower_case_ids(spark):
    # Made-up web events: two sessions, one lower-case id that must not match.
    loc = '{"[Amplitude] Page Location": "https://q.example/f/1?fsid=%s&x=1"}'
    rows = [_ev("a", "2025-01-01 00:00:00", loc % "S1", etype="view"),
            _ev("a", "2025-01-01 00:00:00", loc % "S1", etype="view"),
            _ev("b", "2025-01-01 00:00:01.5", loc % "S1", etype="click"),
            _ev("c", "2025-01-01 00:00:02", loc % "s2"),
            _ev("d", "2025-01-01 00:00:03", "{}")]
    got = events.session_engagement(_events(spark, rows)).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.session_id, r.event_count, r.distinct_event_types) == ("S1", 3, 2)
    assert r.duration_seconds == pytest.approx(1.5)
    assert r.event_types == ["click", "view"]
    assert r.type_counts == {"click": 1, "view": 2}


def test_first_touch_takes_earliest_and_reads_empty_as_null(spark):
    loc = '{"[Amplitude] Page Location": "https://q.example/f/1?fsid=S9"}'
    late = '{"initial_utm_source": "google", "initial_gclid": "g1"}'
    early = '{"initial_utm_source": "EMPTY", "initial_fbclid": "EMPTY", "initial_referring_domain": "l.facebook.com"}'
    rows = [_ev("z", "2025-01-02 00:00:00", loc, late), _ev("y", "2025-01-01 00:00:00", loc, early)]
    r = events.session_first_touch(_events(spark, rows)).collect()[0]
    assert r.utm_source is None and r.fbclid is None
    assert r.traffic_source_category == "Organic Social"
    assert r.is_paid_traffic is False and r.ad_platform is None


def test_csv_export_round_trip_and_empty(spark, tmp_path):
    # Made-up events with commas, quotes, line breaks and non-ASCII text in their values.
    rows = [_ev("a", "2025-01-01 00:00:00", '{"t": "a, \\"b\\"\\nc"}'),
            _ev("b", "2025-01-03 00:00:00", "{}", '{"name": "Łódź — café"}', user="u1"),
            _ev("c", "2025-01-02 00:00:00", "{}", etype="other")]
    df = _events(spark, rows)
    extract = events.event_extract(df, event_types=["page"])
    out = str(tmp_path / "csv")
    res = events.export_csv(extract, out).collect()[0]
    assert (res.rows_written, res.written) == (2, True)
    lines = []
    for part in sorted(glob.glob(os.path.join(out, "part-*.csv"))):
        with open(part, encoding="utf-8", newline="") as fh:
            rd = list(csv.reader(fh))
            assert rd[0] == list(extract.columns)
            lines.extend(rd[1:])
    assert [ln[2][:10] for ln in lines] == ["2025-01-03", "2025-01-01"]
    assert lines[0][12] == '{"name": "Łódź — café"}'
    assert lines[1][11] == '{"t": "a, \\"b\\"\\nc"}'
    assert lines[1][0] == ""
    back = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(out)
    assert back.count() == 2
    empty = str(tmp_path / "none")
    res = events.export_csv(events.event_extract(df, event_types=["missing"]), empty).collect()[0]
    assert (res.rows_written, res.written) == (0, False)
    assert not os.path.exists(empty)


def test_identity_prefers_user_id_and_matches_case(spark):
    rows = [_ev("a", "2025-01-01 00:00:00", user="P1", device="fnlfx_P2"),
            _ev("b", "2025-01-01 00:00:00", user="nobody", device="fnlfx_P2"),
            _ev("c", "2025-01-01 00:00:00", device="fnlfx_p2"),
            _ev("d", "2025-01-01 00:00:00", device="fnlfxXP2")]
    sessions = spark.createDataFrame([("s1", "P1"), ("s2", "P2"), ("s3", None)], "id string, profile_id string")
    got = {r.uuid: (r.profile_id, r.match_method)
           for r in events.resolve_event_identity(_events(spark, rows), sessions).collect()}
    assert got == {"a": ("P1", "user_id"), "b": ("P2", "device_id"), "c": (None, None), "d": (None, None)}


def test_extract_is_exported_with_a_header(spark, tables_dir, tmp_path):
    path = str(tmp_path / "extract")
    extract = events.run_event_extract(spark, tables_dir, csv_path=path)
    assert spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path).columns == extract.columns
