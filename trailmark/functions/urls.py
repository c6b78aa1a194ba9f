"""URL rules for page hits.

Parsing is regex based: ``parse_url`` throws (and ``try_parse_url`` returns
NULL) on characters such as ``{`` or ``|`` that real campaign URLs carry.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCHEME = r"^[A-Za-z][A-Za-z0-9+.\-]*://"


def url_path(url: Column) -> Column:
    """The URL text after its host, up to the first '?' or '#'."""
    return F.regexp_extract(url, _SCHEME + r"[^/?#]*([^?#]*)", 1)


def url_host(url: Column) -> Column:
    """The authority part of an absolute URL."""
    return F.regexp_extract(url, _SCHEME + r"([^/?#]*)", 1)


def url_query(url: Column) -> Column:
    """The query string: text after the first '?' and before the fragment."""
    return F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)


def bare_host(host: Column) -> Column:
    """Lower-cased host name without its port."""
    return F.lower(F.substring_index(host, ":", 1))


def raw_param(query: Column, name: str) -> Column:
    """First ``[?&]name=([^&]*)`` match in '?' + query, undecoded; '' if absent.

    Click ids are kept exactly as sent, so this never decodes.
    """
    return F.regexp_extract(F.concat(F.lit("?"), query), r"[?&]" + name + r"=([^&]*)", 1)


def form_decode(text: Column) -> Column:
    """Decode a form-encoded value: '+' is a space, %XX escapes are decoded and
    any '%' that does not start a valid escape stays literally."""
    fixed = F.regexp_replace(text, r"%(?![0-9A-Fa-f]{2})", "%25")
    return F.url_decode(fixed)


def decoded_param(query: Column, name: str) -> Column:
    """Value of the first '&'-separated parameter named exactly ``name``.

    A bare name gives ''; the value is form-decoded.  '' when absent.
    """
    raw = F.regexp_extract(query, r"(?:^|&)" + name + r"(=[^&]*)?(?=&|\z)", 1)
    return form_decode(F.regexp_replace(raw, r"^=", ""))
