"""Product event jobs: web session touches, engagement, profile first touch, identity and extracts.

Product events are the app and web analytics stream. Web events carry the funnel session id in the
page URL, app events carry the funnel profile in the device id or as the user id. Every per-key result
here is reduced by a partial aggregation (a ``min`` over a struct led by the order columns, or counts
per key and event type) before the shuffle, so a session or profile holding a large share of all
events is folded map-side and never lands whole in one task. JSON properties are parsed after that
reduction, once per output row rather than once per event.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.events import CLICK_IDS, ad_platform, attribution_channel, initial, is_paid_traffic, \
    no_match_key, page_session_id, profile_facebook_flag, profile_paid_flag, traffic_source_category
from tidemark.session import run_dir
from tidemark.sources.tables import Tables

# First-touch fields read from ``initial_<name>`` user properties, in output order.
TOUCH_FIELDS = ("utm_source", "utm_medium", "utm_campaign") + CLICK_IDS + ("referrer", "referring_domain")

DEVICE_PROFILE_PREFIX = "fnlfx_"


def web_events(events: DataFrame) -> DataFrame:
    """Events whose page URL carries a funnel session id, with that id as ``ff_session_id``."""
    return (events.withColumn("ff_session_id", page_session_id("event_properties"))
            .filter(F.col("ff_session_id").isNotNull()))


def session_first_touch(events: DataFrame) -> DataFrame:
    """Per funnel session id, the earliest web event's first-touch fields and traffic category."""
    first = (web_events(events).groupBy("ff_session_id")
             .agg(F.min(F.struct("event_time", "uuid", "user_properties")).alias("f")))
    touch = first.select("ff_session_id", F.col("f.event_time").alias("first_event_at"),
                         *[initial("f.user_properties", n).alias(n if not n.startswith("refer") else f"initial_{n}")
                           for n in TOUCH_FIELDS])
    return touch.select("*", traffic_source_category().alias("traffic_source_category"),
                        is_paid_traffic().alias("is_paid_traffic"), ad_platform().alias("ad_platform"))


def events_with_first_touch(events: DataFrame) -> DataFrame:
    """Every web event with the source, campaign and click id of its funnel session's earliest event."""
    touch = session_first_touch(events).select("ff_session_id", "first_event_at", "utm_source", "utm_campaign", "fbclid")
    return web_events(events).select("uuid", "event_type", "event_time", "ff_session_id").join(touch, "ff_session_id").select(
        "uuid", "event_type", "event_time", "ff_session_id", "first_event_at", "utm_source", "utm_campaign", "fbclid")


def session_engagement(events: DataFrame) -> DataFrame:
    """Per funnel session id seen in web events: counts, time span and counts per event type.

    Counted in two steps: rows per (session, event type) first, then per session over those few rows,
    so the per-type map and the distinct count never need a session's raw events in one place.
    """
    per_type = (web_events(events).groupBy("ff_session_id", "event_type")
                .agg(F.count(F.lit(1)).alias("n"), F.min("event_time").alias("t0"), F.max("event_time").alias("t1")))
    agg = per_type.groupBy("ff_session_id").agg(
        F.sum("n").alias("event_count"), F.count(F.lit(1)).alias("distinct_event_types"),
        F.min("t0").alias("first_event_at"), F.max("t1").alias("last_event_at"),
        F.sort_array(F.collect_list(F.struct("event_type", "n"))).alias("types"))
    return agg.select(
        F.col("ff_session_id").alias("session_id"), "event_count", "distinct_event_types", "first_event_at",
        "last_event_at",
        (F.unix_micros("last_event_at") - F.unix_micros("first_event_at")).cast("double").__truediv__(1e6)
        .alias("duration_seconds"),
        F.transform("types", lambda x: x["event_type"]).alias("event_types"),
        F.map_from_entries("types").alias("type_counts"))


def user_engagement(events: DataFrame) -> DataFrame:
    """Per product user (user id neither NULL nor empty): event count, distinct event types, first and last event time."""
    per_type = (events.filter(F.col("user_id") != "").groupBy("user_id", "event_type")
                .agg(F.count(F.lit(1)).alias("n"), F.min("event_time").alias("t0"), F.max("event_time").alias("t1")))
    return per_type.groupBy("user_id").agg(
        F.sum("n").alias("event_count"), F.count(F.lit(1)).alias("distinct_event_types"),
        F.min("t0").alias("first_event_at"), F.max("t1").alias("last_event_at"))


def device_profile(device_id: str = "device_id") -> F.Column:
    """The funnel profile in a web-funnel device id: the text from the 7th character of ``fnlfx?...``."""
    d = F.col(device_id)
    return F.when(d.like("fnlfx_%"), F.substring(d, 7, 1 << 30))


def profile_first_touch_channel(events: DataFrame) -> DataFrame:
    """Each funnel profile's earliest event with first-touch fields, device fields and channel."""
    first = (events.withColumn("profile_id", device_profile()).filter(F.col("profile_id").isNotNull())
             .groupBy("profile_id")
             .agg(F.min(F.struct("event_time", "uuid", "user_properties", "device_id", "amplitude_id", "platform",
                                 "os_name")).alias("f")))
    fields = ("utm_source", "utm_medium", "utm_campaign", "utm_content", "utm_term", "fbclid", "gclid",
              "referrer", "referring_domain")
    touch = first.select("profile_id", F.col("f.event_time").alias("first_event_at"),
                         *[initial("f.user_properties", n, empty_is_null=False).alias(n) for n in fields],
                         F.col("f.device_id").alias("amplitude_device_id"), F.col("f.amplitude_id").alias("amplitude_id"),
                         F.col("f.platform").alias("amplitude_platform"), F.col("f.os_name").alias("amplitude_os"))
    return touch.select("*", attribution_channel().alias("attribution_channel"),
                        profile_paid_flag().alias("is_paid_traffic"),
                        profile_facebook_flag().alias("is_facebook_traffic"))


def duplicate_event_uuids(events: DataFrame) -> DataFrame:
    """Event ids on more than one row, with their row count and distinct upload times."""
    per_upload = events.groupBy("uuid", "server_upload_time").agg(F.count(F.lit(1)).alias("n"))
    per_uuid = per_upload.groupBy("uuid").agg(F.sum("n").alias("row_count"),
                                              F.count("server_upload_time").alias("distinct_upload_times"))
    return per_uuid.filter(F.col("row_count") > 1)


def resolve_event_identity(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Each distinct event id linked to a funnel profile by user id, else by the device-id profile.

    Two equi-joins against the distinct known profiles. Events without a candidate key get a key that
    matches nothing but spreads over partitions, and a user with a large share of all events is split
    by adaptive skew-join handling (the profile side holds one row per key).
    """
    ev = events.groupBy("uuid").agg(F.min("user_id").alias("user_id"), F.min("device_id").alias("device_id"))
    ev = ev.withColumn("device_profile", F.when(F.col("device_id").startswith(DEVICE_PROFILE_PREFIX),
                                                F.substring("device_id", len(DEVICE_PROFILE_PREFIX) + 1, 1 << 30)))
    known = sessions.filter(F.col("profile_id").isNotNull()).select("profile_id").distinct()
    by_user = known.select(F.col("profile_id").alias("user_key"), F.lit(True).alias("user_known"))
    by_device = known.select(F.col("profile_id").alias("device_key"), F.lit(True).alias("device_known"))
    j = (ev.join(by_user, no_match_key(F.col("user_id"), F.col("uuid")) == F.col("user_key"), "left")
         .join(by_device, no_match_key(F.col("device_profile"), F.col("uuid")) == F.col("device_key"), "left"))
    method = F.when(F.col("user_known"), F.lit("user_id")).when(F.col("device_known"), F.lit("device_id"))
    profile = F.when(F.col("user_known"), F.col("user_id")).when(F.col("device_known"), F.col("device_profile"))
    return j.select("uuid", profile.alias("profile_id"), method.alias("match_method"))


EXTRACT_COLUMNS = ("event_type", "event_time", "device_id", "session_id", "platform", "os_name", "os_version",
                   "device_type", "country", "city", "event_properties", "user_properties")


def event_extract(events: DataFrame, start: str | None = None, end: str | None = None,
                  event_types: Sequence[str] | None = None) -> DataFrame:
    """Events in ``[start, end)`` of the listed types (each bound optional), newest first."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("event_time") >= F.lit(start).cast("timestamp"))
    if end is not None:
        cond = cond & (F.col("event_time") < F.lit(end).cast("timestamp"))
    if event_types is not None:
        cond = cond & F.col("event_type").isin(*event_types)
    return (events.filter(cond).select(F.col("user_id").alias("profile_id"), *EXTRACT_COLUMNS)
            .orderBy(F.col("event_time").desc()))


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as UTF-8 CSV with a header under ``path``, in its order; nothing when it is empty.

    The rows are written in parallel by range: Spark's global sort gives each task one contiguous run
    and part files in name order hold the runs in order, every part with its own header line, so the
    folder reads back as one CSV table in the extract's order. Fields with commas, quotes or line
    breaks are quoted, NULL is an empty field. Returns one row: rows written and whether anything was.
    """
    spark = df.sparkSession
    n = df.count()
    if n > 0:
        (df.write.option("header", True).option("encoding", "UTF-8").option("escape", '"')
         .option("nullValue", "").option("emptyValue", '""')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).mode("errorifexists").csv(path))
    return spark.createDataFrame([(n, n > 0)], "rows_written bigint, written boolean")


def session_attribution(sessions: DataFrame, funnels: DataFrame, events: DataFrame) -> DataFrame:
    """Every funnel session with its funnel and the first web-event touch found by its session id."""
    touch = session_first_touch(events)
    f = funnels.select(F.col("id").alias("funnel_id"), F.col("title").alias("funnel_title"),
                       F.col("environment").alias("funnel_environment"))
    s = sessions.select(F.col("id").alias("session_id"), "profile_id", "funnel_id", "created_at", "country", "origin")
    out = (s.join(f, "funnel_id", "left")
           .join(touch, s["session_id"] == touch["ff_session_id"], "left"))
    return out.select("session_id", "profile_id", "funnel_id", "funnel_title", "funnel_environment", "created_at",
                      "country", "origin", F.col("ff_session_id").isNotNull().alias("has_web_touch"),
                      "first_event_at", *[c for c in touch.columns if c not in ("ff_session_id", "first_event_at")])


def attribution_coverage(events: DataFrame) -> DataFrame:
    """Fill rates of first-touch fields over funnel sessions seen in web events, one row per field."""
    touch = session_first_touch(events)
    fields = ("utm_source", "utm_medium", "utm_campaign", "fbclid", "gclid", "initial_referrer")
    any_click = F.lit(False)
    for c in CLICK_IDS:
        any_click = any_click | F.col(c).isNotNull()
    totals = touch.agg(F.count(F.lit(1)).alias("total_sessions"),
                       *[F.count(c).alias(c) for c in fields],
                       F.count(F.when(any_click, 1)).alias("any_click_id"))
    names = list(fields) + ["any_click_id"]
    long = totals.unpivot(["total_sessions"], names, "field", "filled_sessions")
    return long.select("field", F.col("filled_sessions").cast("bigint").alias("filled_sessions"),
                       "total_sessions",
                       F.when(F.col("total_sessions") > 0, F.col("filled_sessions") / F.col("total_sessions"))
                       .alias("fill_rate"))


def run_session_first_touch(spark, root: str) -> DataFrame:
    return session_first_touch(Tables(spark, root).app_events)


def run_events_with_first_touch(spark, root: str) -> DataFrame:
    return events_with_first_touch(Tables(spark, root).app_events)


def run_session_engagement(spark, root: str) -> DataFrame:
    return session_engagement(Tables(spark, root).app_events)


def run_user_engagement(spark, root: str) -> DataFrame:
    return user_engagement(Tables(spark, root).app_events)


def run_profile_first_touch_channel(spark, root: str) -> DataFrame:
    return profile_first_touch_channel(Tables(spark, root).app_events)


def run_duplicate_event_uuids(spark, root: str) -> DataFrame:
    return duplicate_event_uuids(Tables(spark, root).app_events)


def run_resolve_event_identity(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return resolve_event_identity(t.app_events, t.funnel_sessions)


def run_event_extract(spark, root: str, csv_path: str | None = None) -> DataFrame:
    """The extract, also exported as CSV with a header (nothing is written for an empty one)."""
    extract = event_extract(Tables(spark, root).app_events)
    export_csv(extract, csv_path or run_dir(spark, "event_extract"))
    return extract


def run_export_event_extract_csv(spark, root: str) -> DataFrame:
    return export_csv(event_extract(Tables(spark, root).app_events), run_dir(spark, "event_extract_csv"))


def run_session_attribution(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return session_attribution(t.funnel_sessions, t.funnels, t.app_events)


def run_attribution_coverage(spark, root: str) -> DataFrame:
    return attribution_coverage(Tables(spark, root).app_events)


_PAGE_SESSION = ("regexp_extract(json_extract_string(event_properties, '$.\"[Amplitude] Page Location\"'), "
                 "'fsid=([A-Z0-9]+)', 1)")


def _touch_sql() -> str:
    def init(n, keep_empty=False):
        v = f"json_extract_string(user_properties, '$.initial_{n}')"
        return v if keep_empty else f"NULLIF({v}, 'EMPTY')"
    cols = ", ".join(f"{init(n)} AS {n if not n.startswith('refer') else 'initial_' + n}" for n in TOUCH_FIELDS)
    return f"""
WITH w AS (SELECT *, {_PAGE_SESSION} AS sid FROM app_events),
r AS (SELECT *, row_number() OVER (PARTITION BY sid ORDER BY event_time, uuid) AS rn FROM w WHERE sid <> ''),
t AS (SELECT sid AS ff_session_id, event_time AS first_event_at, {cols} FROM r WHERE rn = 1),
c AS (SELECT *, lower(utm_source) AS s, lower(utm_medium) AS m, lower(initial_referring_domain) AS d FROM t)
SELECT ff_session_id, first_event_at, utm_source, utm_medium, utm_campaign, fbclid, gclid, msclkid, ttclid, twclid,
  li_fat_id, initial_referrer, initial_referring_domain,
  CASE WHEN fbclid IS NOT NULL OR coalesce(s LIKE '%facebook%' OR s LIKE '%fb%', false) THEN 'Facebook Ads'
       WHEN gclid IS NOT NULL OR coalesce(s LIKE '%google%', false) THEN 'Google Ads'
       WHEN msclkid IS NOT NULL OR coalesce(s LIKE '%bing%', false) THEN 'Microsoft Ads'
       WHEN ttclid IS NOT NULL OR coalesce(s LIKE '%tiktok%', false) THEN 'TikTok Ads'
       WHEN twclid IS NOT NULL OR coalesce(s LIKE '%twitter%' OR s LIKE '%x.com%', false) THEN 'Twitter/X Ads'
       WHEN li_fat_id IS NOT NULL OR coalesce(s LIKE '%linkedin%', false) THEN 'LinkedIn Ads'
       WHEN coalesce(m LIKE '%paid%' OR m LIKE '%cpc%' OR m LIKE '%ppc%', false) THEN 'Paid (Other)'
       WHEN coalesce(m LIKE '%email%', false) OR coalesce(s LIKE '%email%', false) THEN 'Email'
       WHEN coalesce(m LIKE '%social%', false)
            OR coalesce(d LIKE '%facebook%' OR d LIKE '%instagram%' OR d LIKE '%twitter%', false) THEN 'Organic Social'
       WHEN coalesce(m LIKE '%organic%', false) OR coalesce(s LIKE '%organic%', false) THEN 'Organic Search'
       WHEN initial_referring_domain IS NOT NULL AND initial_referring_domain <> '' THEN 'Referral'
       WHEN utm_source IS NULL AND initial_referrer IS NULL THEN 'Direct'
       ELSE 'Other' END AS traffic_source_category,
  (fbclid IS NOT NULL OR gclid IS NOT NULL OR msclkid IS NOT NULL OR ttclid IS NOT NULL OR twclid IS NOT NULL
   OR li_fat_id IS NOT NULL OR coalesce(m LIKE '%paid%' OR m LIKE '%cpc%' OR m LIKE '%ppc%', false)) AS is_paid_traffic,
  CASE WHEN fbclid IS NOT NULL THEN 'Facebook' WHEN gclid IS NOT NULL THEN 'Google'
       WHEN msclkid IS NOT NULL THEN 'Microsoft' WHEN ttclid IS NOT NULL THEN 'TikTok'
       WHEN twclid IS NOT NULL THEN 'Twitter' WHEN li_fat_id IS NOT NULL THEN 'LinkedIn' END AS ad_platform
FROM c"""


SESSION_FIRST_TOUCH_SQL = _touch_sql()

SESSION_ENGAGEMENT_SQL = f"""
WITH w AS (SELECT *, {_PAGE_SESSION} AS sid FROM app_events),
t AS (SELECT sid, event_type, count(*) AS n FROM w WHERE sid <> '' GROUP BY 1, 2)
SELECT w.sid AS session_id, count(*) AS event_count, count(DISTINCT w.event_type) AS distinct_event_types,
  min(event_time) AS first_event_at, max(event_time) AS last_event_at,
  (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 1e6 AS duration_seconds,
  (SELECT list(DISTINCT event_type ORDER BY event_type) FROM t WHERE t.sid = w.sid) AS event_types,
  (SELECT map_from_entries(list((event_type, n))) FROM t WHERE t.sid = w.sid) AS type_counts
FROM w WHERE w.sid <> '' GROUP BY w.sid"""

PROFILE_FIRST_TOUCH_CHANNEL_SQL = """
WITH p AS (SELECT *, substr(device_id, 7) AS profile_id FROM app_events WHERE device_id LIKE 'fnlfx_%'),
r AS (SELECT *, row_number() OVER (PARTITION BY profile_id ORDER BY event_time, uuid,
  user_properties NULLS FIRST, device_id, amplitude_id NULLS FIRST, platform NULLS FIRST, os_name NULLS FIRST) AS rn
  FROM p),
t AS (SELECT profile_id, event_time AS first_event_at,
  json_extract_string(user_properties, '$.initial_utm_source') AS utm_source,
  json_extract_string(user_properties, '$.initial_utm_medium') AS utm_medium,
  json_extract_string(user_properties, '$.initial_utm_campaign') AS utm_campaign,
  json_extract_string(user_properties, '$.initial_utm_content') AS utm_content,
  json_extract_string(user_properties, '$.initial_utm_term') AS utm_term,
  json_extract_string(user_properties, '$.initial_fbclid') AS fbclid,
  json_extract_string(user_properties, '$.initial_gclid') AS gclid,
  json_extract_string(user_properties, '$.initial_referrer') AS referrer,
  json_extract_string(user_properties, '$.initial_referring_domain') AS referring_domain,
  device_id AS amplitude_device_id, amplitude_id, platform AS amplitude_platform, os_name AS amplitude_os
  FROM r WHERE rn = 1)
SELECT *,
  CASE WHEN lower(utm_source) IN ('facebook', 'fb') AND lower(utm_medium) IN ('cpc', 'paid', 'ppc', 'paidsocial', 'paid_social')
         THEN 'facebook_paid'
       WHEN lower(utm_source) IN ('facebook', 'fb') THEN 'facebook_organic'
       WHEN fbclid IS NOT NULL THEN 'facebook_paid'
       WHEN lower(utm_source) = 'google' AND lower(utm_medium) IN ('cpc', 'paid', 'ppc') THEN 'google_paid'
       WHEN lower(utm_source) = 'google' THEN 'google_organic'
       WHEN gclid IS NOT NULL THEN 'google_paid'
       WHEN lower(utm_medium) IN ('cpc', 'paid', 'ppc') THEN 'other_paid'
       WHEN utm_source IS NOT NULL THEN 'other_' || lower(utm_source)
       ELSE 'direct' END AS attribution_channel,
  coalesce(lower(utm_medium) IN ('cpc', 'paid', 'ppc', 'paidsocial', 'paid_social'), false)
    OR fbclid IS NOT NULL OR gclid IS NOT NULL AS is_paid_traffic,
  coalesce(lower(utm_source) IN ('facebook', 'fb'), false) OR fbclid IS NOT NULL AS is_facebook_traffic
FROM t"""

DUPLICATE_EVENT_UUIDS_SQL = """
SELECT uuid, count(*) AS row_count, count(DISTINCT server_upload_time) AS distinct_upload_times
FROM app_events GROUP BY uuid HAVING count(*) > 1"""

RESOLVE_EVENT_IDENTITY_SQL = """
WITH e AS (SELECT uuid, min(user_id) AS user_id, min(device_id) AS device_id FROM app_events GROUP BY uuid),
k AS (SELECT DISTINCT profile_id FROM funnel_sessions WHERE profile_id IS NOT NULL)
SELECT uuid,
  CASE WHEN user_id IN (SELECT profile_id FROM k) THEN user_id
       WHEN starts_with(device_id, 'fnlfx_') AND substr(device_id, 7) IN (SELECT profile_id FROM k)
         THEN substr(device_id, 7) END AS profile_id,
  CASE WHEN user_id IN (SELECT profile_id FROM k) THEN 'user_id'
       WHEN starts_with(device_id, 'fnlfx_') AND substr(device_id, 7) IN (SELECT profile_id FROM k)
         THEN 'device_id' END AS match_method
FROM e"""

EVENT_EXTRACT_SQL = """
SELECT user_id AS profile_id, event_type, event_time, device_id, session_id, platform, os_name, os_version,
  device_type, country, city, event_properties, user_properties
FROM app_events"""

ATTRIBUTION_COVERAGE_SQL = f"""
WITH t AS ({_touch_sql()}),
a AS (SELECT count(*) AS total_sessions, count(utm_source) AS utm_source, count(utm_medium) AS utm_medium,
  count(utm_campaign) AS utm_campaign, count(fbclid) AS fbclid, count(gclid) AS gclid,
  count(initial_referrer) AS initial_referrer,
  count(*) FILTER (WHERE fbclid IS NOT NULL OR gclid IS NOT NULL OR msclkid IS NOT NULL OR ttclid IS NOT NULL
                   OR twclid IS NOT NULL OR li_fat_id IS NOT NULL) AS any_click_id FROM t)
SELECT field, filled_sessions, total_sessions,
  CASE WHEN total_sessions > 0 THEN filled_sessions / total_sessions END AS fill_rate
FROM a UNPIVOT (filled_sessions FOR field IN (utm_source, utm_medium, utm_campaign, fbclid, gclid, initial_referrer,
  any_click_id))"""

USER_ENGAGEMENT_SQL = """
SELECT user_id, count(*) AS event_count, count(DISTINCT event_type) AS distinct_event_types, min(event_time) AS first_event_at, max(event_time) AS last_event_at
FROM app_events WHERE user_id <> '' GROUP BY user_id
"""

SESSION_ATTRIBUTION_SQL = f"""
SELECT s.id AS session_id, s.profile_id, s.funnel_id, f.title AS funnel_title, f.environment AS funnel_environment, s.created_at, s.country, s.origin,
       t.ff_session_id IS NOT NULL AS has_web_touch, t.* EXCLUDE (ff_session_id)
FROM funnel_sessions s LEFT JOIN funnels f ON f.id = s.funnel_id LEFT JOIN ({SESSION_FIRST_TOUCH_SQL}) t ON t.ff_session_id = s.id
"""
