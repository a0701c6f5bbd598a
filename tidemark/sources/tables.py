"""Raw tables with declared schemas.

Each raw table is read with an explicit schema, never inferred, so a drifting file fails loudly
instead of silently changing types. Payment tables store provider times as timestamps without a
zone that hold UTC wall time; they are cast to ordinary timestamps on read (the session zone is
UTC), so every table exposes ``timestamp`` columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType

from tidemark.session import use_utc

_ACTION_LIST = "array<struct<action_type:string,value:string>>"

# Column lists of the raw tables, as landed.
RAW_SCHEMAS: dict[str, str] = {
    "funnels": (
        "id string, alias string, environment string, last_published_at timestamp, status string, "
        "tags array<string>, title string, type string, variation_count int, version int, loaded_at timestamp"
    ),
    "funnel_sessions": (
        "id string, city string, country string, created_at timestamp, funnel_id string, funnel_version int, "
        "ip string, origin string, postal string, profile_id string, user_agent string, loaded_at timestamp"
    ),
    "funnel_subscriptions": (
        "id string, billing_interval string, billing_interval_count int, created_at timestamp, currency string, "
        "funnel_version int, payment_provider string, period_ends_at timestamp, period_starts_at timestamp, "
        "price int, price_usd int, profile_id string, psp_id string, renews boolean, sandbox boolean, "
        "status string, updated_at timestamp, loaded_at timestamp"
    ),
    "psp_subscriptions": (
        "id string, customer string, status string, created timestamp_ntz, canceled_at timestamp_ntz, "
        "metadata string, plan string"
    ),
    "charges": (
        "id string, customer string, payment_intent string, invoice string, amount bigint, amount_refunded bigint, "
        "currency string, status string, failure_code string, failure_message string, description string, "
        "refunded boolean, disputed boolean, dispute string, created timestamp_ntz, metadata string, "
        "outcome string, billing_details string, payment_method_details string"
    ),
    "app_events": (
        "uuid string, user_id string, device_id string, amplitude_id bigint, session_id bigint, event_type string, "
        "event_time timestamp, server_upload_time timestamp, platform string, os_name string, os_version string, "
        "device_type string, country string, city string, user_properties string, event_properties string"
    ),
    "ad_insights": (
        "ad_id string, date_start string, date_stop string, adset_id string, campaign_id string, account_id string, "
        "account_name string, campaign_name string, adset_name string, ad_name string, spend string, "
        "impressions string, clicks string, unique_clicks string, cpc string, cpm string, ctr string, "
        f"cost_per_unique_click string, actions {_ACTION_LIST}, cost_per_action_type {_ACTION_LIST}, "
        f"video_15_sec_watched_actions {_ACTION_LIST}, cost_per_thruplay {_ACTION_LIST}, "
        "created_time string, updated_time string"
    ),
    "ad_campaigns": (
        "id string, account_id string, name string, objective string, status string, effective_status string, "
        "created_time string, updated_time string"
    ),
    "ad_sets": (
        "id string, campaign_id string, account_id string, name string, status string, effective_status string, "
        "daily_budget string, lifetime_budget string, pacing_type string, targeting string, "
        "created_time string, updated_time string"
    ),
    "ads": (
        "id string, adset_id string, campaign_id string, account_id string, name string, status string, "
        "effective_status string, created_time string, updated_time string"
    ),
    "onboarding_replies": (
        "id string, funnel_id string, profile_id string, session_id string, screen_custom_id string, "
        "screen_index int, element_custom_id string, element_type string, value string, created_at timestamp"
    ),
    "tap_messages": "line_id bigint, file_name string, line string",
    "disputes": (
        "id string, charge string, amount bigint, currency string, reason string, status string, "
        "is_charge_refundable boolean, created timestamp_ntz, updated timestamp_ntz"
    ),
    "installs": (
        "id string, appsflyer_id string, customer_user_id string, install_time timestamp, media_source string, "
        "campaign string, campaign_id string, adset_id string, ad_id string, platform string, country_code string, "
        "is_retargeting boolean, cost_value double, cost_currency string"
    ),
}


def schema_of(table: str) -> StructType:
    return StructType.fromDDL(RAW_SCHEMAS[table])


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def normalize_times(df: DataFrame) -> DataFrame:
    """Cast zone-less timestamps (UTC wall time) to ordinary timestamps."""
    cols = [
        F.col(f.name).cast("timestamp").alias(f.name) if isinstance(f.dataType, TimestampNTZType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Scan one raw table under ``root`` with its declared schema."""
    use_utc(spark)
    return normalize_times(spark.read.schema(schema_of(table)).parquet(table_path(root, table)))


class Tables:
    """Lazy access to the raw tables under one folder: ``Tables(spark, root).charges``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
