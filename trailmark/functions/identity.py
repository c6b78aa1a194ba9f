"""Advertising identifier rules: Meta browser/click cookies and GA4 cookies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trailmark.functions.text import present

# Two-label public suffixes under which a site's registrable domain has three
# labels (Meta's cookie domain index is then 2).
TWO_LABEL_SUFFIXES = (
    "com.br", "com.ar", "com.mx", "com.co", "com.pe", "com.ve", "com.ec",
    "com.au", "com.pt", "com.pl", "com.tr", "com.ua", "com.ru",
    "com.cn", "com.tw", "com.hk", "com.sg", "com.my", "com.ph", "com.vn",
    "co.uk", "co.jp", "co.kr", "co.nz", "co.za", "co.in", "co.id",
)

_DIGITS = r"^[0-9]+\z"


def valid_fb_cookie(value: Column) -> Column:
    """True for a well-formed ``fb.<index>.<ms>.<payload>[.<extra>]`` value."""
    parts = F.split(value, r"\.")
    n = F.size(parts)
    return F.coalesce(
        present(value)
        & n.between(4, 5)
        & (F.get(parts, 0) == F.lit("fb"))
        & F.get(parts, 1).rlike(_DIGITS)
        & F.get(parts, 2).rlike(_DIGITS)
        & present(F.get(parts, 3)),
        F.lit(False),
    )


def fb_payload(value: Column) -> Column:
    """The fourth '.'-part of a Meta cookie ('' when missing)."""
    return F.coalesce(F.get(F.split(F.coalesce(value, F.lit("")), r"\."), 3), F.lit(""))


def sub_domain_index(host: Column) -> Column:
    """Meta's cookie domain index of the requested host."""
    name = F.lower(F.substring_index(host, ":", 1))
    labels = F.split(name, r"\.")
    last_two = F.concat_ws(".", F.slice(labels, -2, 2))
    return (
        F.when(host.isNull() | (host == F.lit("")), F.lit(1))
        .when(F.size(labels) < 2, F.lit(0))
        .when(last_two.isin(*TWO_LABEL_SUFFIXES), F.lit(2))
        .otherwise(F.lit(1))
        .cast("int")
    )


def ga_client_id_from_cookie(ga: Column) -> Column:
    """``<part3>.<part4>`` of a ``_ga`` cookie with at least four parts, else ''."""
    parts = F.split(F.coalesce(ga, F.lit("")), r"\.")
    return F.when(present(ga) & (F.size(parts) >= 4),
                  F.concat(F.get(parts, 2), F.lit("."), F.get(parts, 3))).otherwise(F.lit(""))


def _ga_session_candidate(value: Column) -> Column:
    """Session id a single ``_ga_<stream>`` cookie value yields, else NULL."""
    parts = F.split(value, r"\.")
    gs2_pieces = F.split(F.array_join(F.slice(parts, 3, F.size(parts)), "."), r"\$")
    gs2 = F.get(F.filter(gs2_pieces, lambda s: s.rlike(r"^s[0-9]+\z")), 0)
    other = F.when((F.size(parts) >= 3) & F.get(parts, 2).rlike(_DIGITS), F.get(parts, 2))
    return (
        F.when(~present(value), F.lit(None).cast("string"))
        .when(value.startswith("GS2"), F.substr(gs2, F.lit(2)))
        .otherwise(other)
    )


def ga_session_id_from_cookies(pairs: Column) -> Column:
    """First ``_ga_*`` cookie (in order of first appearance) that yields digits."""
    named = F.filter(pairs, lambda p: p["name"].startswith("_ga_") & (F.length(p["name"]) > 4))
    names = F.array_distinct(F.transform(named, lambda p: p["name"]))
    candidates = F.transform(
        names,
        lambda n: _ga_session_candidate(
            F.try_element_at(F.filter(named, lambda p: p["name"] == n), F.lit(-1))["value"]
        ),
    )
    return F.get(F.filter(candidates, lambda c: c.isNotNull()), 0)
