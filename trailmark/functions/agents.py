"""User-agent rules: bot flags and device classes.

Tests ignore case; version extraction is case-sensitive, as browsers write
their own tokens.  Each list is ordered and the first match wins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bot rules, in order: (case-insensitive substrings, bot_reason).
BOT_RULES: tuple[tuple[tuple[str, ...], str], ...] = (
    (("googlebot", "google-inspectiontool"), "Googlebot"),
    (("bingbot", "msnbot"), "Bingbot"),
    (("facebookexternalhit", "facebot"), "Facebook crawler"),
    (("twitterbot",), "Twitter crawler"),
    (("linkedinbot",), "LinkedIn crawler"),
    (("slackbot",), "Slackbot"),
    (("whatsapp",), "WhatsApp preview"),
    (("bot", "crawler", "spider", "scraper", "headless"), "Generic bot"),
    (("python-requests", "axios", "node-fetch", "curl", "wget", "httpie"), "HTTP library"),
    (("phantomjs", "selenium", "puppeteer", "playwright"), "Automation tool"),
)
SHORT_AGENT_REASON = "Missing or short user-agent"
MIN_AGENT_LENGTH = 10


def _contains_any(lowered: Column, needles) -> Column:
    cond = None
    for n in needles:
        c = lowered.contains(n)
        cond = c if cond is None else (cond | c)
    return cond


def bot_reason(ua: Column) -> Column:
    """The reason a user agent is a bot, or '' for a human browser."""
    low = F.lower(ua)
    expr = F.when(ua.isNull() | (F.length(ua) < MIN_AGENT_LENGTH), F.lit(SHORT_AGENT_REASON))
    for needles, reason in BOT_RULES:
        expr = expr.when(_contains_any(low, needles), F.lit(reason))
    return expr.otherwise(F.lit(""))


def is_bot(reason: Column) -> Column:
    return F.when(reason != F.lit(""), F.lit(1)).otherwise(F.lit(0)).cast("int")


def _version_after(ua: Column, token: str) -> Column:
    return F.regexp_extract(ua, token + r"([0-9.]+)", 1)


def browser_and_version(ua: Column) -> tuple[Column, Column]:
    low = F.lower(F.coalesce(ua, F.lit("")))
    is_edge = low.contains("edg/")
    is_opera = low.contains("opr/")
    is_chrome = low.contains("chrome/") & ~low.contains("chromium")
    is_safari = low.contains("safari/") & ~low.contains("chrome")
    is_firefox = low.contains("firefox/")
    browser = (
        F.when(is_edge, "Edge").when(is_opera, "Opera").when(is_chrome, "Chrome")
        .when(is_safari, "Safari").when(is_firefox, "Firefox").otherwise("Unknown")
    )
    version = (
        F.when(is_edge, _version_after(ua, "Edg/"))
        .when(is_opera, _version_after(ua, "OPR/"))
        .when(is_chrome, _version_after(ua, "Chrome/"))
        .when(is_safari, _version_after(ua, "Version/"))
        .when(is_firefox, _version_after(ua, "Firefox/"))
        .otherwise(F.lit(""))
    )
    return browser, F.coalesce(version, F.lit(""))


def operating_system(ua: Column) -> Column:
    low = F.lower(F.coalesce(ua, F.lit("")))
    return (
        F.when(low.contains("windows"), "Windows")
        .when(low.contains("mac os x"), "macOS")
        .when(low.contains("iphone") | low.contains("ipad"), "iOS")
        .when(low.contains("android"), "Android")
        .when(low.contains("linux"), "Linux")
        .otherwise("Unknown")
    )


def is_mobile(ua: Column) -> Column:
    low = F.lower(F.coalesce(ua, F.lit("")))
    cond = low.contains("mobile") | low.contains("android") | low.contains("iphone") | low.contains("ipad")
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("int")
