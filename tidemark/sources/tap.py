"""The landed extractor log: one JSON message per line (SCHEMA, STATE or RECORD).

A line must hold exactly one JSON object. Any other line that is not blank is a reject and goes to
quarantine whole, also if it starts with an object: text after it, or a second message, would be lost
otherwise. Half of a UTF-16 surrogate pair, which some extractors leave when they cut a string, becomes
``?``. Records stay JSON text, with sorted field names, until a stream's loader parses them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parse_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines with their parsed envelope ``m`` and a ``malformed`` flag; of repeated fields the last counts."""
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    nonblank = lines.filter(~F.col("line").rlike(r"(?U)^\s*$"))
    # In brackets, a line with anything beside one value has no or several elements.
    parsed = nonblank.withColumn("_v", F.try_parse_json(F.concat(F.lit("["), F.col("line"), F.lit("]"))))
    field = lambda name, kind: F.try_variant_get("_v", f"$[0].{name}", kind)
    one_object = F.schema_of_variant("_v").startswith("ARRAY<OBJECT<") & F.try_variant_get("_v", "$[1]", "variant").isNull()
    record = field("record", "variant")
    envelope = F.struct(field("type", "string").alias("type"), field("stream", "string").alias("stream"),
                        F.when(~F.is_variant_null(record), F.to_json(record)).alias("record"),
                        field("time_extracted", "string").alias("time_extracted"), field("key_properties", "array<string>").alias("key_properties"))
    return parsed.withColumn("malformed", ~F.coalesce(one_object, F.lit(False))).withColumn("m", envelope).drop("_v")


def rejects(lines: DataFrame) -> DataFrame:
    """Lines that are not blank and do not parse as a JSON object, unchanged."""
    return parse_lines(lines).filter("malformed").select("line_id", "file_name", "line")


def records(lines: DataFrame) -> DataFrame:
    """One row per RECORD message: line id, file, stream, record JSON text and extraction time."""
    p = parse_lines(lines).filter(~F.col("malformed") & (F.col("m.type") == "RECORD"))
    return p.select("line_id", "file_name", F.col("m.stream").alias("stream"), F.col("m.record").alias("record"),
                    F.col("m.time_extracted").try_cast("timestamp").alias("time_extracted"))


def schema_keys(lines: DataFrame) -> DataFrame:
    """Per stream, the first key property its SCHEMA messages declare (latest line wins), with that line's id."""
    p = parse_lines(lines).filter(~F.col("malformed") & (F.col("m.type") == "SCHEMA"))
    return latest_per_key(p.select(F.col("m.stream").alias("stream"), F.try_element_at(F.col("m.key_properties"), F.lit(1)).alias("key_field"), "line_id"), "stream")


def record_key(stream: Column, rec_map: Column, key_field: Column) -> Column:
    """Key text of a record: alerts by alertId, else id; chargeback alerts by external_id; others by the
    declared key field, or by id if none is declared. Empty keys are NULL."""
    def nz(c: Column) -> Column:
        return F.when(c != "", c)

    declared = nz(F.try_element_at(rec_map, F.coalesce(key_field, F.lit("id"))))
    return (F.when(stream == "alerts", F.coalesce(nz(rec_map["alertId"]), nz(rec_map["id"])))
            .when(stream == "chargeback_alerts", nz(rec_map["external_id"]))
            .otherwise(declared))


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: str = "line_id") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order``, whole (NULL fields included).

    A ``max`` over a struct led by ``order``: partial aggregation, so a key replayed on many lines is
    reduced before the shuffle, and a hot key never lands whole in one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in (*keys, order)]
    best = df.groupBy(*keys).agg(F.max(F.struct(order, *others)).alias("_w"))
    return best.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in [order, *others]]).select(*df.columns)


def stream_records(lines: DataFrame, stream: str, schema: str) -> DataFrame:
    """Parsed records of one stream, as columns of ``schema``, with their line id.

    ``lines`` are log lines, or what ``records`` made of them: stored once, they need not be parsed again.
    """
    r = (lines if "record" in lines.columns else records(lines)).filter(F.col("stream") == stream)
    return r.select("line_id", F.from_json("record", schema).alias("r"), "record").select("line_id", "r.*", "record")


PAYMENT_INTENT_SCHEMA = ("struct<id:string,status:string,created:bigint,canceled_at:bigint,"
                         "cancellation_reason:string,description:string,amount:bigint,metadata:string>")
INVOICE_SCHEMA = ("struct<id:string,subscription:string,customer:string,charge:string,status:string,"
                  "amount_paid:bigint,created:bigint>")
REFUND_SCHEMA = "struct<id:string,charge:string,amount:bigint,status:string,reason:string,created:bigint>"
PRODUCT_SCHEMA = "struct<id:string,name:string,description:string,type:string,active:boolean>"
CHARGEBACK_SCHEMA = ("struct<external_id:string,created_at:string,is_demo:boolean,is_duplicated:boolean,"
                     "is_manual:boolean,alert_age:int,alert_cost:int,amount:string,currency:string,"
                     "card_brand:string,card_bin:string,card_last4:string,descriptor:string,charge_id:string,"
                     "status:string>")
REPLY_SCHEMA = "struct<id:string,session_id:string,data:string>"


def _epoch(c: str) -> Column:
    return F.timestamp_seconds(F.col(c))


def payment_intents(lines: DataFrame) -> DataFrame:
    r = stream_records(lines, "payment_intents", PAYMENT_INTENT_SCHEMA).filter(F.col("id").isNotNull())
    r = latest_per_key(r.drop("record"), "id")
    return r.select("line_id", "id", "status", _epoch("created").alias("created"),
                    _epoch("canceled_at").alias("canceled_at"), "cancellation_reason", "description", "amount",
                    "metadata")


def invoices(lines: DataFrame) -> DataFrame:
    r = stream_records(lines, "invoices", INVOICE_SCHEMA).filter(F.col("id").isNotNull())
    r = latest_per_key(r.drop("record"), "id")
    return r.select("line_id", "id", "subscription", "customer", "charge", "status", "amount_paid",
                    _epoch("created").alias("created"))


def refunds(lines: DataFrame) -> DataFrame:
    r = stream_records(lines, "refunds", REFUND_SCHEMA).filter(F.col("id").isNotNull())
    r = latest_per_key(r.drop("record"), "id")
    return r.select("line_id", "id", "charge", "amount", "status", "reason", _epoch("created").alias("created"))


def products(lines: DataFrame) -> DataFrame:
    r = stream_records(lines, "products", PRODUCT_SCHEMA).filter(F.col("id").isNotNull())
    return latest_per_key(r.drop("record"), "id").select("line_id", "id", "name", "description", "type", "active")


def session_replies(lines: DataFrame) -> DataFrame:
    r = stream_records(lines, "session_replies", REPLY_SCHEMA).filter(F.col("id").isNotNull() & (F.col("id") != ""))
    return latest_per_key(r.drop("record"), "id").select("line_id", "id", "session_id", "data")


CHARGEBACK_SINCE = "2025-09-01 00:00:00"


def chargeback_alerts(lines: DataFrame, since: str = CHARGEBACK_SINCE) -> DataFrame:
    """Chargeback alerts without demo alerts and without those dated before ``since``; undated kept."""
    r = stream_records(lines, "chargeback_alerts", CHARGEBACK_SCHEMA).filter(F.col("external_id").isNotNull())
    dated = F.try_to_timestamp(F.col("created_at"), F.lit("yyyy-MM-dd HH:mm:ss"))
    keep = ~F.coalesce(F.col("is_demo"), F.lit(False)) & ~F.coalesce(dated < F.lit(since).cast("timestamp"),
                                                                    F.lit(False))
    r = latest_per_key(r.filter(keep).drop("record"), "external_id")
    return r.select("line_id", "external_id", "created_at", "is_demo", "is_duplicated", "is_manual", "alert_age", "alert_cost",
                    "amount", "currency", "card_brand", "card_bin", "card_last4", "descriptor", "charge_id", "status")


def chargeback_bookmark(alerts: DataFrame) -> DataFrame:
    """The next incremental start: the latest parseable created_at among the loaded alerts."""
    return alerts.agg(F.max(F.try_to_timestamp(F.col("created_at"), F.lit("yyyy-MM-dd HH:mm:ss"))).alias("bookmark"))


# Fraud alerts name the same field differently by source; each column lists its names in priority order.
ALERT_FIELDS: dict[str, tuple[str, ...]] = {
    "alert_id": ("alertId", "id"),
    "alert_type": ("alertType", "type"),
    "transaction_id": ("transactionId", "transactionReference"),
    "transaction_amount": ("transactionAmount", "amount"),
    "transaction_currency": ("transactionCurrency", "currency"),
    "card_brand": ("cardBrand", "cardNetwork"),
    "reason_description": ("reasonDescription", "reason"),
    "status": ("status",),
    "created_at": ("createdAt", "alertDate", "created"),
    "comments": ("comments", "notes"),
    "merchant_id": ("merchantId",),
}


def _alert_fields() -> list[str]:
    return sorted({f for names in ALERT_FIELDS.values() for f in names})


def fraud_alerts(lines: DataFrame, merchant_id: str) -> DataFrame:
    """Fraud alerts mapped to fixed columns; the first truthy field of each column's names wins.

    Truthy means present, not NULL, not '', not the number 0 and not false. Records are parsed twice,
    once as text and once as numbers and booleans, to tell the number 0 and false from the text
    ``"0"`` and ``"false"``.
    """
    names = _alert_fields()
    text_schema = "struct<" + ",".join(f"`{n}`:string" for n in names) + ">"
    num_schema = "struct<" + ",".join(f"`{n}`:double" for n in names) + ">"
    bool_schema = "struct<" + ",".join(f"`{n}`:boolean" for n in names) + ">"
    r = records(lines).filter(F.col("stream") == "alerts").select(
        "line_id", "record", F.from_json("record", text_schema).alias("t"),
        F.from_json("record", num_schema).alias("n"), F.from_json("record", bool_schema).alias("b"))

    def truthy(f: str) -> Column:
        t, n, b = F.col(f"t.`{f}`"), F.col(f"n.`{f}`"), F.col(f"b.`{f}`")
        return t.isNotNull() & (t != "") & F.coalesce(n != 0, F.lit(True)) & F.coalesce(b, F.lit(True))

    def pick(fields: tuple[str, ...]) -> Column:
        out = F.col(f"t.`{fields[-1]}`")
        for f in reversed(fields):
            out = F.when(truthy(f), F.col(f"t.`{f}`")).otherwise(out)
        return out

    cols = {c: pick(fields) for c, fields in ALERT_FIELDS.items()}
    amount_text = F.regexp_replace(cols["transaction_amount"], r"[,$ ]", "")
    out = r.select(
        "line_id",
        cols["alert_id"].alias("alert_id"),
        F.coalesce(F.when(truthy("merchantId"), F.col("t.merchantId")), F.lit(merchant_id)).alias("merchant_id"),
        cols["alert_type"].alias("alert_type"), cols["transaction_id"].alias("transaction_id"),
        amount_text.try_cast("decimal(38,10)").cast("double").alias("transaction_amount"),
        cols["transaction_currency"].alias("transaction_currency"), cols["card_brand"].alias("card_brand"),
        cols["reason_description"].alias("reason_description"), cols["status"].alias("status"),
        cols["created_at"].try_cast("timestamp").alias("created_at"), cols["comments"].alias("comments"),
        F.col("record").alias("raw_data"),
    ).filter(F.col("alert_id").isNotNull())
    return latest_per_key(out, "alert_id")


def keyed_records(lines: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Every parsed record with its stream key as text; records without a key are left out.

    ``keys`` are the streams' key fields as ``schema_keys`` gives them, by default those declared in ``lines``.
    They are one row per stream and go to every task: joined by shuffle, all records of a stream would meet in one.
    """
    keys = (schema_keys(lines) if keys is None else keys).select("stream", "key_field")
    r = records(lines).withColumn("_m", F.from_json("record", "map<string,string>"))
    r = r.join(F.broadcast(keys), "stream", "left")
    return (r.withColumn("record_key", record_key(F.col("stream"), F.col("_m"), F.col("key_field")))
            .filter(F.col("record_key").isNotNull())
            .drop("_m", "key_field"))


def duplicate_stream_records(lines: DataFrame) -> DataFrame:
    """Stream keys on two or more lines, and whether all those records are equal as parsed JSON.

    Records are compared by their SHA-256 digests, so that tasks hold no whole records.
    """
    return (keyed_records(lines).groupBy("stream", "record_key")
            .agg(F.count(F.lit(1)).alias("line_count"),
                 (F.count_distinct(F.sha2("record", 256)) == 1).alias("identical_copies"))
            .filter(F.col("line_count") >= 2))
