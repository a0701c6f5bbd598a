"""Erased people, against a plain reading of every row of the tables."""

import json
import os
import re
from collections import Counter

import pytest

from tests.conftest import data_root
from tidemark.plans import privacy


def _rows(spark, path, table):
    return [r.asDict() for r in spark.read.parquet(f"{path}/{table}.parquet").collect()]


def _names(row, table, profiles, sessions):
    """Whether the row belongs to one of the people."""
    if table == "app_events":
        page = json.loads(row["event_properties"] or "{}").get("[Amplitude] Page Location") or ""
        found = re.search("fsid=([A-Z0-9]+)", page)
        return row["user_id"] in profiles or row["device_id"] in {f"fnlfx_{p}" for p in profiles} or bool(found) and found[1] in sessions
    if table == "installs":
        return row["customer_user_id"] in profiles
    if table == "tap_messages":
        try:
            message = json.loads(row["line"])
        except ValueError:
            return False
        return isinstance(message, dict) and message.get("type") == "RECORD" and message["stream"] == "session_replies" \
            and message["record"].get("session_id") in sessions
    return row["profile_id"] in profiles or table == "onboarding_replies" and row["session_id"] in sessions


def test_only_rows_of_the_people_go_and_a_second_run_changes_nothing(spark, tmp_path):
    root = os.path.join(data_root(), "odd")
    sessions = _rows(spark, root, "funnel_sessions")
    counts = Counter(s["profile_id"] for s in sessions if s["profile_id"])
    asked = [min(counts, key=lambda p: (-counts[p], p)), min(counts), "nobody", "", None]
    people = set(asked) - {"", None}
    theirs = {s["id"] for s in sessions if s["profile_id"] in people}
    target = str(tmp_path / "kept")
    report = {r["table_name"]: r[1:] for r in privacy.run_erase_profiles(spark, root, asked, target).collect()}
    assert set(report) == set(privacy.ERASED_TABLES)
    for table in report:
        before = _rows(spark, root, table)
        kept = [r for r in before if not _names(r, table, people, theirs)]
        assert report[table] == (len(before), len(before) - len(kept), len(kept)), table
        assert Counter(map(str, _rows(spark, target, table))) == Counter(map(str, kept)), table
    again = privacy.run_erase_profiles(spark, target, asked).collect()
    assert [r["rows_erased"] for r in again] == [0] * len(report)


def test_busiest_profile_is_erased_by_default_and_the_given_folder_is_never_the_target(spark):
    rows = [("b",), ("b",), ("a",), ("a",), ("c",), ("",), ("",), ("",), (None,), (None,), (None,)]
    assert privacy.busiest_profile(spark.createDataFrame(rows, "profile_id string")).collect() == [("a",)]
    with pytest.raises(ValueError):
        privacy.run_erase_profiles(spark, "/given", target="/given/")
