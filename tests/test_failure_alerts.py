"""Hours with many failed payments: reference SQL, and the same result in any order, after stops and after errors."""

import os
import random

import pyarrow.parquet as pq
import pytest

from tests.conftest import data_root
from tests.oracle import assert_same
from tidemark.streaming import failure_alerts


def test_matches_reference_sql(spark, tables_dir):
    assert_same(failure_alerts.run_failure_rate_spikes(spark, tables_dir), tables_dir, failure_alerts.FAILURE_RATE_SPIKES_SQL)


def test_late_charges_and_stops_change_nothing(spark, tmp_path, monkeypatch):
    root = os.path.join(data_root(), "sf0.001")
    table = pq.read_table(f"{root}/charges.parquet")
    order = random.Random(4).sample(range(table.num_rows), table.num_rows)
    landed, hours, checkpoint = str(tmp_path / "landed"), str(tmp_path / "hours"), str(tmp_path / "checkpoint")
    os.makedirs(landed)
    cut = table.num_rows // 4 + 1
    run = lambda: failure_alerts.start(spark, landed, hours, checkpoint, files_per_batch=1).awaitTermination()
    for n in range(4):
        pq.write_table(table.take(order[n * cut:(n + 1) * cut]), f"{landed}/{n}.parquet")
        if n == 2:  # the batch stores its hours, then fails before the stream has noted it as done
            write, written = type(spark.range(1).write).parquet, []

            def failing(writer, path, *args, **kwargs):
                write(writer, path, *args, **kwargs)
                written.append(path)
                raise OSError("made up for the test")

            with monkeypatch.context() as m:
                m.setattr(type(spark.range(1).write), "parquet", failing)
                with pytest.raises(Exception, match="made up for the test"):
                    run()
            assert written == [f"{hours}/batch=2"]
        run()
    assert_same(failure_alerts.failure_spikes(failure_alerts.counted_hours(spark, hours)), root, failure_alerts.FAILURE_RATE_SPIKES_SQL)


def test_spikes_compare_with_the_week_before(spark):
    # Made-up hours: a quiet week, a spike, a spike with too few attempts, and an hour without a week before it.
    rows = [("2025-01-01 00:00:00", 100, 10), ("2025-01-08 00:00:00", 20, 5), ("2025-01-08 01:00:00", 9, 9), ("2025-02-01 00:00:00", 50, 50)]
    hours = spark.createDataFrame(rows, "h string, attempts long, failures long").selectExpr("CAST(h AS timestamp) AS hour_start", "attempts", "failures")
    found = [tuple(r)[4:] for r in failure_alerts.failure_spikes(hours).orderBy("hour_start").collect()]
    assert found == [(0, None, False), (100, 0.1, True), (20, 0.25, False), (0, None, False)]


def test_state_is_updated_by_many_tasks(spark, tmp_path):
    query = failure_alerts.start(spark, os.path.join(data_root(), "sf0.001", "charges.parquet"), f"{tmp_path}/hours", f"{tmp_path}/checkpoint")
    query.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(job).stageIds]
    assert max(s.numTasks for s in stages if s) == int(spark.conf.get("spark.sql.shuffle.partitions"))
