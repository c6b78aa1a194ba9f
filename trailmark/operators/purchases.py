"""Purchase webhook log maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedup_purchases(purchases: DataFrame) -> DataFrame:
    """Drop webhook retries: the first row (smallest ``id``) per non-NULL
    ``transaction_id``; rows without a transaction id are all kept.

    Done as an aggregate plus a semi-join on ``(transaction_id, id)`` rather
    than a window, so a transaction retried very many times is reduced by
    partial aggregation instead of landing whole in one task.
    """
    with_tid = purchases.filter(F.col("transaction_id").isNotNull())
    firsts = with_tid.groupBy("transaction_id").agg(F.min("id").alias("id"))
    kept = with_tid.join(firsts, ["transaction_id", "id"], "left_semi")
    return kept.unionByName(purchases.filter(F.col("transaction_id").isNull()))
