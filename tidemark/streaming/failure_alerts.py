"""Watches card payments as they arrive for hours in which unusually many fail.

A stream counts attempts and failures per clock hour. Its state has one row per hour, so it grows with the
calendar and not with the number of payments, and no hour is ever closed: a charge that arrives late still
corrects its own hour. Each batch stores the new totals of the hours that it changed. Baselines and spikes
are derived from the stored hours when they are read, so a late charge also corrects the baselines after it.

The stream's checkpoint keeps counts and read positions together. After a stop, an unfinished batch is run
again from the counts before it and overwrites what it had stored, so no charge is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.payments import SUCCEEDED, real_charges
from tidemark.session import run_dir
from tidemark.sources.tables import table_path
from tidemark.streaming.files import stream_table

HOUR = 3_600
BASELINE_HOURS = 168
HOURS_SCHEMA = "hour_start timestamp, attempts bigint, failures bigint, batch bigint"


def hourly_outcomes(charges: DataFrame) -> DataFrame:
    """Attempts and failures (anything but succeeded) per clock hour, without test payments."""
    return real_charges(charges).groupBy(F.date_trunc("hour", "created").alias("hour_start")).agg(
        F.count("*").alias("attempts"), F.count_if(~F.col("status").eqNullSafe(SUCCEEDED)).alias("failures"))


def failure_spikes(hours: DataFrame, factor: float = 2.0, min_attempts: int = 10) -> DataFrame:
    """Each hour beside the 168 hours before it; a spike fails more than ``factor`` times as often as they did.

    Hours with fewer than ``min_attempts`` attempts, or without any charge in the week before, are never
    spikes. One window over all hours: their number is bounded by the calendar.
    """
    week = Window.orderBy(F.unix_seconds("hour_start")).rangeBetween(-BASELINE_HOURS * HOUR, -HOUR)
    rated = hours.select(
        "hour_start", "attempts", "failures", (F.col("failures") / F.col("attempts")).alias("failure_rate"),
        F.coalesce(F.sum("attempts").over(week), F.lit(0)).alias("baseline_attempts"),
        (F.sum("failures").over(week) / F.sum("attempts").over(week)).alias("baseline_rate"))
    spike = (F.col("attempts") >= min_attempts) & (F.col("failure_rate") > factor * F.col("baseline_rate"))
    return rated.withColumn("is_spike", F.coalesce(spike, F.lit(False)))


def start(spark: SparkSession, source: str, hours_path: str, checkpoint: str, files_per_batch: int | None = None,
          available_now: bool = True):
    """Counts the charges landed under ``source``; returns the running query.

    With ``available_now`` it ends once all landed files are counted, otherwise it looks for new ones every
    minute. The next start with the same ``checkpoint`` goes on where this one stopped.
    """
    def store(changed: DataFrame, batch: int) -> None:
        # One small file a batch; ``coalesce`` would also update all parts of the state in a single task.
        changed.repartition(1).write.mode("overwrite").parquet(f"{hours_path}/batch={batch}")

    w = (hourly_outcomes(stream_table(spark, source, "charges", files_per_batch)).writeStream.outputMode("update")
         .foreachBatch(store).option("checkpointLocation", checkpoint))
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")).start()


def counted_hours(spark: SparkSession, hours_path: str) -> DataFrame:
    """The latest totals of each hour."""
    stored = spark.read.schema(HOURS_SCHEMA).parquet(hours_path)
    return stored.groupBy("hour_start").agg(F.max_by(F.struct("attempts", "failures"), "batch").alias("n")).select("hour_start", "n.*")


def run_failure_rate_spikes(spark: SparkSession, root: str, factor: float = 2.0, min_attempts: int = 10) -> DataFrame:
    """Streams all charges until the count has caught up, and returns every hour with its baseline."""
    base = run_dir(spark, "failure_alerts")
    start(spark, table_path(root, "charges"), f"{base}/hours", f"{base}/_checkpoint").awaitTermination()
    return failure_spikes(counted_hours(spark, f"{base}/hours"), factor, min_attempts)


# Reference SQL (DuckDB dialect, raw tables as views under their names).

FAILURE_RATE_SPIKES_SQL = """
WITH hours AS (
  SELECT date_trunc('hour', created) AS hour_start, count(*) AS attempts,
         count(*) FILTER (WHERE status <> 'succeeded') AS failures
  FROM charges WHERE amount NOT IN (100, 200) GROUP BY 1),
rated AS (
  SELECT h.hour_start, h.attempts, h.failures, h.failures / h.attempts AS failure_rate,
         CAST(coalesce(sum(b.attempts), 0) AS BIGINT) AS baseline_attempts, sum(b.failures) / sum(b.attempts) AS baseline_rate
  FROM hours h LEFT JOIN hours b ON b.hour_start < h.hour_start AND b.hour_start >= h.hour_start - INTERVAL 168 HOUR
  GROUP BY ALL)
SELECT *, coalesce(attempts >= 10 AND failure_rate > 2 * baseline_rate, false) AS is_spike FROM rated"""
