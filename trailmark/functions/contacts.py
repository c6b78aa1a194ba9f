"""Contact normalisation and SHA-256 match keys for ad-platform matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trailmark.functions.text import js_trim, present


def normalize_phone(phone: Column, calling_code: str = "55") -> Column:
    """Digits of a phone with the default calling code added to local numbers.

    Leading zeros are dropped.  A number that already starts with the calling
    code and has 8 to 11 more digits is kept; one with 8 to 11 digits gets the
    code prefixed; anything else is kept as is ('' without digits).
    """
    digits = F.regexp_replace(F.regexp_replace(F.coalesce(phone, F.lit("")), r"[^0-9]", ""), r"^0+", "")
    n = F.length(digits)
    cc = len(calling_code)
    return (
        F.when(digits.startswith(calling_code) & n.between(cc + 8, cc + 11), digits)
        .when(n.between(8, 11), F.concat(F.lit(calling_code), digits))
        .otherwise(digits)
    )


def normalize_name(name: Column) -> Column:
    """Trimmed, lower-cased name; accents and punctuation are kept."""
    return F.lower(js_trim(F.coalesce(name, F.lit(""))))


def match_key(value: Column) -> Column:
    """Lower-case hex SHA-256 of the lower-cased, trimmed value; '' for NULL or ''.

    A value of blanks only is present, so it hashes the empty string.
    """
    return F.when(present(value), F.sha2(js_trim(F.lower(value)), 256)).otherwise(F.lit(""))
