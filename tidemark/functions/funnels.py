"""Column derivations on funnel sessions and subscriptions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.money import TEST_AMOUNTS


def user_agent_source(ua: Column | str = "user_agent") -> Column:
    """Traffic source from in-app browser marks (case-sensitive, first rule wins); else organic."""
    u = F.col(ua) if isinstance(ua, str) else ua
    return (F.when(u.contains("FBAN/FBIOS") | u.contains("FB_IAB/FB4A"), F.lit("facebook"))
            .when(u.contains("Instagram"), F.lit("instagram"))
            .when(u.contains("TikTok"), F.lit("tiktok"))
            .otherwise(F.lit("organic")))


def origin_shape(origin: Column | str = "origin") -> Column:
    """What a landing URL carries: empty, utm, click_id, ad_id or other (first rule wins)."""
    o = F.col(origin) if isinstance(origin, str) else origin
    return (F.when(o.isNull() | (o == ""), F.lit("empty"))
            .when(o.contains("utm_"), F.lit("utm"))
            .when(o.contains("fbclid=") | o.contains("gclid=") | o.contains("ttclid="), F.lit("click_id"))
            .when(o.contains("ad_id="), F.lit("ad_id"))
            .otherwise(F.lit("other")))


def psp_id_shape(psp_id: Column | str = "psp_id") -> Column:
    p = F.col(psp_id) if isinstance(psp_id, str) else psp_id
    out = F.when(p.isNull(), F.lit("null"))
    for prefix in ("ch_", "pi_", "sub", "cus"):
        out = out.when(p.startswith(prefix), F.lit(prefix))
    return out.otherwise(F.lit("other"))


def real_funnel_subscription() -> Column:
    """Not sandbox and not a test price; a NULL flag or price fails."""
    return F.coalesce((F.col("sandbox") == F.lit(False)) & ~F.col("price").isin(*TEST_AMOUNTS), F.lit(False))


def hours_between(a: Column, b: Column) -> Column:
    """Signed fractional hours ``b - a``."""
    return (F.unix_micros(b) - F.unix_micros(a)) / F.lit(3_600_000_000.0)
