"""Generic text and number rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as browsers' String.prototype.trim sees it: ASCII blanks, every
# Unicode space separator (which includes the no-break space) and the BOM.
_WS = r"[\s\p{Z}\x{FEFF}]"


def js_trim(col: Column) -> Column:
    """Trim all leading and trailing whitespace (Spark's ``trim`` only strips spaces)."""
    return F.regexp_replace(col, rf"^{_WS}+|{_WS}+\z", "")


def has_whitespace(col: Column) -> Column:
    """True when any character is one that :func:`js_trim` strips."""
    return col.rlike(_WS)


def present(col: Column) -> Column:
    """True when the text is neither NULL nor empty."""
    return F.coalesce(col != F.lit(""), F.lit(False))


def or_empty(col: Column) -> Column:
    """NULL read as ''."""
    return F.coalesce(col, F.lit(""))


def blank_as(col: Column, label: str) -> Column:
    """NULL or '' replaced by ``label``."""
    return F.when(present(col), col).otherwise(F.lit(label))


def leading_int(col: Column) -> Column:
    """The leading integer of a text (after blanks, optional sign), else 0."""
    digits = F.regexp_extract(F.coalesce(col, F.lit("")), r"^\s*([+-]?[0-9]+)", 1)
    return F.coalesce(digits.try_cast("bigint"), F.lit(0).cast("bigint"))


def leading_decimal(col: Column) -> Column:
    """The longest leading decimal number of a text as a double, else 0.0.

    NULL or '' read as '0'; a comma ends the number, so '12,5' is 12.
    """
    text = F.coalesce(F.nullif(col, F.lit("")), F.lit("0"))
    num = F.regexp_extract(text, r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)", 1)
    return F.coalesce(num.try_cast("double"), F.lit(0.0))


def round_half_up(col: Column) -> Column:
    """Round a double to the nearest integer, halves going up: floor(x + 0.5)."""
    return F.floor(col + F.lit(0.5)).cast("bigint")


def flag(cond: Column) -> Column:
    """A 0/1 integer flag from a condition (NULL counts as false)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("int")


def money_sum(col: Column) -> Column:
    """Sum of a money column computed exactly (as decimals), returned as a double.

    Summing doubles depends on the order rows arrive in; decimals do not.
    """
    return F.sum(col.cast("decimal(38,6)")).cast("double")


def money_avg(col: Column) -> Column:
    """Mean of a money column computed exactly, returned as a double."""
    return F.avg(col.cast("decimal(38,6)")).cast("double")
