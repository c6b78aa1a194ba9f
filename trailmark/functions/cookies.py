"""Cookie-header parsing as browsers' servers see it.

A header becomes an ordered array of ``struct(name, value)``: split on ';',
trim each piece, split at the first '='.  The trimmed left side is the name
and the rest the value, undecoded.  Pieces with an empty name are dropped; a
bare name has value ''.  Lookups take the last piece of a name.  Maps are not
used because ``str_to_map``/``map_from_entries`` reject repeated names.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from trailmark.functions.text import has_whitespace, js_trim


def _pairs(pieces: Column, trim: Callable[[Column], Column]) -> Column:
    pairs = F.transform(
        pieces,
        lambda t: F.struct(
            trim(F.substring_index(t, "=", 1)).alias("name"),
            F.when(F.instr(t, "=") > 0, F.substr(t, F.instr(t, "=") + 1)).otherwise(F.lit("")).alias("value"),
        ),
    )
    return F.filter(pairs, lambda p: p["name"] != F.lit(""))


def cookie_pairs(header: Column) -> Column:
    """Ordered ``array<struct<name, value>>`` of a Cookie header (NULL reads as '').

    Browsers put one space after each ';' and none elsewhere.  Only headers with
    other whitespace have their pieces trimmed one by one, which takes most of the time.
    """
    header = F.coalesce(header, F.lit(""))
    tidy = F.replace(header, F.lit("; "), F.lit(";"))
    trimmed = F.transform(F.split(header, ";"), js_trim)
    return F.when(has_whitespace(tidy), _pairs(trimmed, js_trim)).otherwise(_pairs(F.split(tidy, ";"), lambda name: name))


def cookie_value(pairs: Column, name: str) -> Column:
    """Value of the last cookie called ``name``; NULL when absent."""
    return F.try_element_at(F.filter(pairs, lambda p: p["name"] == F.lit(name)), F.lit(-1))["value"]


def cookie_name_count(pairs: Column) -> Column:
    """Number of distinct cookie names."""
    return F.size(F.array_distinct(F.transform(pairs, lambda p: p["name"])))
