"""The landed extractor log as a resumable stream into per-stream keyed tables.

The log folder is read with Structured Streaming (a declared schema, files in arrival order). Every
micro-batch diverts its malformed lines to a quarantine folder and upserts its keyed records into the
state table by (stream, record key), the greatest line id winning. A stream's key field, once declared, holds for
later batches too: declarations are stored beside the state. A batch rewrites only the parts of the state
that hold its keys. Loading a record twice changes nothing, so a restart at any point, or a replay of the
whole log, ends in the same state. An error fails the batch (and the
query) instead of skipping it; the next start resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import run_dir
from tidemark.sources import tap
from tidemark.sources.sinks import read_keyed, upsert_keyed
from tidemark.sources.tables import table_path
from tidemark.streaming.files import stream_table

STATE_COLUMNS = ["stream", "record_key", "line_id", "record"]
STATE_SCHEMA = "stream string, record_key string, line_id bigint, record string"


def _batch_writer(state_path: str, quarantine_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            tap.rejects(batch).write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}")
            keys_path = f"{state_path}_keys"
            tap.schema_keys(batch).write.mode("overwrite").parquet(f"{keys_path}/batch={batch_id}")
            declared = batch.sparkSession.read.schema("stream string, key_field string, line_id bigint, batch bigint").parquet(keys_path)
            keys = tap.latest_per_key(declared.filter(F.col("batch") <= batch_id).drop("batch"), "stream")
            keyed = tap.keyed_records(batch, keys).select(*STATE_COLUMNS)
            upsert_keyed(keyed, state_path, ["stream", "record_key"])
        finally:
            batch.unpersist()
    return write


def start(spark: SparkSession, source: str, state_path: str, checkpoint: str, quarantine_path: str,
          files_per_batch: int | None = None, available_now: bool = True):
    """Start the stream from the log folder ``source``; returns the running query."""
    lines = stream_table(spark, source, "tap_messages", files_per_batch)
    w = (lines.writeStream.foreachBatch(_batch_writer(state_path, quarantine_path))
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def state(spark: SparkSession, state_path: str) -> DataFrame:
    """The current keyed state (empty before the first batch commits)."""
    df = read_keyed(spark, state_path, STATE_SCHEMA)
    return df.select(*STATE_COLUMNS) if df is not None else spark.createDataFrame([], STATE_SCHEMA)


def run_resumable_tap_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Run the stream over the landed log until it has caught up, and return the keyed state."""
    base = run_dir(spark, "tap_stream")
    q = start(spark, table_path(root, "tap_messages"), f"{base}/state", f"{base}/_checkpoint",
              f"{base}/quarantine")
    q.awaitTermination()
    return state(spark, f"{base}/state")
