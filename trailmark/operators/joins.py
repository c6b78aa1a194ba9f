"""Join helpers for keys that are often empty."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_present(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``left.join(right, key, "left")`` where rows whose key is NULL or ''
    skip the join and get NULL right-hand columns.

    Cookieless traffic shares the empty visitor id, so in a plain join all of
    it would hash to one task; those rows can never match (no stored row has
    an empty key), so they are routed around the shuffle instead.
    """
    present = F.coalesce(F.col(key) != F.lit(""), F.lit(False))
    matched = left.filter(present).join(right, key, "left")
    extra = [f for f in right.schema.fields if f.name != key]
    rest = left.filter(~present).select(
        *left.columns, *(F.lit(None).cast(f.dataType).alias(f.name) for f in extra))
    return matched.unionByName(rest)
