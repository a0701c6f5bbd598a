"""Loading the landed extractor log into records, a quarantine and typed keyed tables.

The log holds one JSON message per line. Records are split off once with a declared envelope schema;
lines that do not parse go to a quarantine folder rather than stopping the load. Each typed table is
an upsert by its key in which the greatest line id wins, so a replayed or reordered log leaves the
table unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import run_dir
from tidemark.sources import tap
from tidemark.sources.sinks import read_keyed, upsert_keyed, write_mart
from tidemark.sources.tables import Tables

RECORD_COLUMNS = ["line_id", "file_name", "stream", "record", "time_extracted"]


def ingest(lines: DataFrame, records_path: str | None = None, quarantine_path: str | None = None) -> DataFrame:
    """Write the rejects to quarantine and the records partitioned by stream; return the records."""
    write_mart(tap.rejects(lines), "tap_quarantine", path=quarantine_path)
    return write_mart(tap.records(lines), "tap_records", partition_by=["stream"],
                      path=records_path).select(*RECORD_COLUMNS)


def apply_stream_rules(records: DataFrame, drop_streams: Sequence[str] = ("events_list",),
                       integer_fields: Sequence[str] = ("timeline_hidden",)) -> DataFrame:
    """Records outside ``drop_streams``, their top-level ``integer_fields`` made whole numbers.

    Fractions are cut off, true and false become 1 and 0, and text that holds a number becomes that number.
    NULL and any other value stay. Records without such a field keep their text.
    """
    def whole(value: Column) -> Column:
        text = value.cast("string")
        number = F.when(text == "true", "1").when(text == "false", "0").otherwise(
            F.regexp_extract(text.try_cast("decimal(38,10)").cast("string"), r"^-?\d+", 0))
        return F.when(F.length(number) > 0, F.try_parse_json(number)).otherwise(value)

    fields = F.from_json("record", "map<string,variant>")
    changed = F.transform_values(fields, lambda k, v: F.when(k.isin(*integer_fields), whole(v)).otherwise(v))
    present = F.exists(F.json_object_keys("record"), lambda k: k.isin(*integer_fields))
    return records.filter(~F.col("stream").isin(*drop_streams)).select(
        "line_id", "stream", F.when(present, F.to_json(changed, {"ignoreNullFields": "false"})).otherwise(F.col("record")).alias("record"))


def load_keyed(batch: DataFrame, path: str, key: str) -> DataFrame:
    """Upsert a typed batch (with its ``line_id``) into the table at ``path``; return it without line ids.

    The loads below take that path as ``stored_path``, so that each builds on the one before; without it
    they start a new table.
    """
    return upsert_keyed(batch, path, [key]).drop("line_id")


def run_ingest_tap_messages(spark, root: str) -> DataFrame:
    return ingest(Tables(spark, root).tap_messages)


def run_apply_stream_rules(spark, root: str) -> DataFrame:
    return apply_stream_rules(tap.records(Tables(spark, root).tap_messages))


def run_tap_message_rejects(spark, root: str) -> DataFrame:
    return write_mart(tap.rejects(Tables(spark, root).tap_messages), "tap_quarantine")


def run_load_payment_intents(spark, root: str, stored_path: str | None = None) -> DataFrame:
    lines = Tables(spark, root).tap_messages
    return load_keyed(tap.payment_intents(lines), stored_path or run_dir(spark, "payment_intents"), "id")


def run_load_invoices(spark, root: str, stored_path: str | None = None) -> DataFrame:
    return load_keyed(tap.invoices(Tables(spark, root).tap_messages), stored_path or run_dir(spark, "invoices"), "id")


def run_load_refunds(spark, root: str, stored_path: str | None = None) -> DataFrame:
    return load_keyed(tap.refunds(Tables(spark, root).tap_messages), stored_path or run_dir(spark, "refunds"), "id")


def run_load_products(spark, root: str, stored_path: str | None = None) -> DataFrame:
    return load_keyed(tap.products(Tables(spark, root).tap_messages), stored_path or run_dir(spark, "products"), "id")


def run_load_session_replies(spark, root: str, stored_path: str | None = None) -> DataFrame:
    lines = Tables(spark, root).tap_messages
    return load_keyed(tap.session_replies(lines), stored_path or run_dir(spark, "session_replies"), "id")


# Merchant id given to alerts whose record does not carry one.
DEFAULT_MERCHANT_ID = "default"


def run_normalize_fraud_alerts(spark, root: str, merchant_id: str = DEFAULT_MERCHANT_ID, stored_path: str | None = None) -> DataFrame:
    lines = Tables(spark, root).tap_messages
    return load_keyed(tap.fraud_alerts(lines, merchant_id), stored_path or run_dir(spark, "alerts"), "alert_id")


def run_normalize_chargeback_alerts(spark, root: str, since: str | None = None, stored_path: str | None = None) -> DataFrame:
    """Upsert the alerts dated from ``since`` on: by default from the latest one stored at ``stored_path``."""
    lines, path = Tables(spark, root).tap_messages, stored_path or run_dir(spark, "chargeback_alerts")
    stored = read_keyed(spark, path, tap.chargeback_alerts(lines).schema)
    if since is None and stored is not None:
        since = tap.chargeback_bookmark(stored).select(F.col("bookmark").cast("string")).first()[0]
    return load_keyed(tap.chargeback_alerts(lines, since or tap.CHARGEBACK_SINCE), path, "external_id")


def run_duplicate_stream_records(spark, root: str) -> DataFrame:
    return tap.duplicate_stream_records(Tables(spark, root).tap_messages)


def keyed_state(lines: DataFrame) -> DataFrame:
    """The single-batch form of the streamed keyed tables: latest record per stream and key."""
    k = tap.keyed_records(lines).select("stream", "record_key", "line_id", "record")
    return tap.latest_per_key(k, ["stream", "record_key"])


def run_keyed_state(spark, root: str) -> DataFrame:
    return keyed_state(Tables(spark, root).tap_messages).select(
        "stream", "record_key", "line_id", F.col("record"))
