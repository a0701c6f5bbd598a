"""Column derivations on product events: the funnel session id in a page URL and first-touch fields.

Web events carry the funnel session id in the page URL (``fsid=``) and first-touch attribution in
user properties (``initial_*`` keys, the text ``EMPTY`` standing for no value).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PAGE_LOCATION = "[Amplitude] Page Location"

# Click id fields, in the order that decides the ad platform.
CLICK_IDS = ("fbclid", "gclid", "msclkid", "ttclid", "twclid", "li_fat_id")
CLICK_PLATFORMS = ("Facebook", "Google", "Microsoft", "TikTok", "Twitter", "LinkedIn")


def json_field(col: str, key: str) -> Column:
    """One top-level field of a JSON text column as text (NULL when absent or JSON null).

    A path lookup rather than a parse into a map: it needs no schema, reads only the field it is
    asked for and tolerates repeated keys.
    """
    return F.get_json_object(F.col(col), f"$['{key}']")


def page_session_id(event_properties: str = "event_properties") -> Column:
    """The upper-case run after ``fsid=`` in the page URL; NULL when there is none."""
    loc = json_field(event_properties, PAGE_LOCATION)
    sid = F.regexp_extract(loc, r"fsid=([A-Z0-9]+)", 1)
    return F.when(loc.contains("fsid=") & (sid != ""), sid)


def initial(user_properties: str, name: str, empty_is_null: bool = True) -> Column:
    """``initial_<name>`` from a user-properties JSON column; ``EMPTY`` read as NULL unless told otherwise."""
    v = json_field(user_properties, f"initial_{name}")
    return F.nullif(v, F.lit("EMPTY")) if empty_is_null else v


def _has(c: Column, *words: str) -> Column:
    low = F.lower(c)
    out = F.lit(False)
    for w in words:
        out = out | F.coalesce(low.contains(w), F.lit(False))
    return out


def _set(c: str) -> Column:
    return F.col(c).isNotNull()


def traffic_source_category() -> Column:
    """Traffic category of a first touch (first rule wins, case-blind substring tests)."""
    src, med, dom = F.col("utm_source"), F.col("utm_medium"), F.col("initial_referring_domain")
    return (F.when(_set("fbclid") | _has(src, "facebook", "fb"), "Facebook Ads")
            .when(_set("gclid") | _has(src, "google"), "Google Ads")
            .when(_set("msclkid") | _has(src, "bing"), "Microsoft Ads")
            .when(_set("ttclid") | _has(src, "tiktok"), "TikTok Ads")
            .when(_set("twclid") | _has(src, "twitter", "x.com"), "Twitter/X Ads")
            .when(_set("li_fat_id") | _has(src, "linkedin"), "LinkedIn Ads")
            .when(_has(med, "paid", "cpc", "ppc"), "Paid (Other)")
            .when(_has(med, "email") | _has(src, "email"), "Email")
            .when(_has(med, "social") | _has(dom, "facebook", "instagram", "twitter"), "Organic Social")
            .when(_has(med, "organic") | _has(src, "organic"), "Organic Search")
            .when(dom.isNotNull() & (dom != ""), "Referral")
            .when(src.isNull() & F.col("initial_referrer").isNull(), "Direct")
            .otherwise("Other"))


def is_paid_traffic() -> Column:
    out = _has(F.col("utm_medium"), "paid", "cpc", "ppc")
    for c in CLICK_IDS:
        out = out | _set(c)
    return out


def ad_platform() -> Column:
    out = F.when(F.lit(False), F.lit(None).cast("string"))
    for c, p in zip(CLICK_IDS, CLICK_PLATFORMS):
        out = out.when(_set(c), F.lit(p))
    return out


PAID_MEDIA = ("cpc", "paid", "ppc", "paidsocial", "paid_social")


def attribution_channel(source: str = "utm_source", medium: str = "utm_medium") -> Column:
    """Marketing channel of a profile's first touch, on lower-cased source and medium."""
    s, m = F.lower(F.col(source)), F.lower(F.col(medium))
    fb = s.isin("facebook", "fb")
    return (F.when(fb & m.isin(*PAID_MEDIA), "facebook_paid")
            .when(fb, "facebook_organic")
            .when(F.col("fbclid").isNotNull(), "facebook_paid")
            .when((s == "google") & m.isin("cpc", "paid", "ppc"), "google_paid")
            .when(s == "google", "google_organic")
            .when(F.col("gclid").isNotNull(), "google_paid")
            .when(m.isin("cpc", "paid", "ppc"), "other_paid")
            .when(F.col(source).isNotNull(), F.concat(F.lit("other_"), s))
            .otherwise("direct"))


def profile_paid_flag(medium: str = "utm_medium") -> Column:
    return F.coalesce(F.lower(F.col(medium)).isin(*PAID_MEDIA), F.lit(False)) | _set("fbclid") | _set("gclid")


def profile_facebook_flag(source: str = "utm_source") -> Column:
    return F.coalesce(F.lower(F.col(source)).isin("facebook", "fb"), F.lit(False)) | _set("fbclid")


def no_match_key(key: Column, row_id: Column) -> Column:
    """A join key whose NULLs become distinct values that match nothing.

    Rows without a key cannot match, but as NULLs they would all hash to one shuffle partition; spread
    over their row ids they stay balanced.
    """
    return F.coalesce(key, F.concat(F.lit("\u0000"), row_id.cast("string")))
