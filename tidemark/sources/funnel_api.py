"""Landed funnel API pages: unwrap them into records and type the records as entity tables.

A page is one landed response body. Its records sit in an envelope array (``data``, ``results`` or
``alerts``) or the body is a bare list. Records are kept as JSON text while unwrapping (Spark's JSON
reader returns an object's own text for a string-typed field), then typed per entity with a declared
schema. Pages are independent, so unwrapping is a map over pages with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.sources.tables import RAW_SCHEMAS

ENVELOPES = ("data", "results", "alerts")


def unwrap_pages(pages: DataFrame, envelope: str | None = "data", body: str = "body") -> DataFrame:
    """One row per record of each page: the page columns, ``record_index`` and ``record`` (JSON text).

    ``envelope`` names the array holding the records; None reads the body as a bare list. A body
    that does not parse, or lacks the array, gives no records.
    """
    if envelope is None:
        arr = F.from_json(F.col(body), "array<string>")
    else:
        if envelope not in ENVELOPES:
            raise ValueError(f"unknown envelope {envelope!r}")
        arr = F.from_json(F.col(body), f"struct<{envelope}:array<string>>")[envelope]
    keep = [c for c in pages.columns if c != body]
    return pages.select(*keep, F.posexplode(arr).alias("record_index", "record"))


def _fields(entity: str) -> list[tuple[str, str]]:
    out = []
    for part in RAW_SCHEMAS[entity].split(", "):
        name, typ = part.split(" ", 1)
        if name != "loaded_at":
            out.append((name, typ))
    return out


def normalize_entities(records: DataFrame, entity: str, loaded_at: Column | None = None) -> DataFrame:
    """Typed rows of ``entity`` (funnels, funnel_sessions or funnel_subscriptions) from record text.

    ``profile_id`` is ``profile.id`` when the record's ``profile`` is an object, else the flat field.
    Missing ``tags`` become an empty list. ``loaded_at`` stamps the load (default: now).
    """
    fields = _fields(entity)
    ddl = ", ".join(f"{n}: {t}" for n, t in fields if n != "profile_id")
    if any(n == "profile_id" for n, _ in fields):
        ddl += ", profile_id: string, profile: string"
    parsed = records.select(F.from_json(F.col("record"), f"struct<{ddl}>").alias("r"))
    cols = []
    for n, t in fields:
        if n == "profile_id":
            nested = F.when(F.col("r.profile").startswith("{"), F.get_json_object(F.col("r.profile"), "$.id"))
            cols.append(F.coalesce(nested, F.col("r.profile_id")).alias(n))
        elif n == "tags":
            cols.append(F.coalesce(F.col("r.tags"), F.array().cast(t)).alias(n))
        else:
            cols.append(F.col(f"r.{n}").alias(n))
    stamp = loaded_at if loaded_at is not None else F.current_timestamp()
    return parsed.filter(F.col("r").isNotNull()).select(*cols, stamp.alias("loaded_at"))
