"""Visitor identity clusters: sessions of one person across lost cookies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmark.functions.text import present
from trailmark.sources.tables import workspace


def identity_clusters(sessions: DataFrame) -> DataFrame:
    """Connected components of sessions linked by a shared non-empty
    ``external_id`` or ``fbp``; ``cluster_id`` is the smallest session id.

    Iterative minimum-label propagation over the session-identifier bipartite
    graph, with a pointer-jumping step (a session adopts its label's label)
    so long chains converge in few rounds.  Every round is a few shuffles
    keyed by identifier or session (a very common identifier is reduced by
    partial aggregation); labels are checkpointed to the shared checkpoint
    folder each round so lineage stays short.  The loop runs until no label
    changes - no round cap.
    """
    spark = sessions.sparkSession
    workspace(spark)
    links = sessions.select(
        "session_id",
        F.explode(F.array(
            F.when(present(F.col("external_id")), F.concat(F.lit("e:"), F.col("external_id"))),
            F.when(present(F.col("fbp")), F.concat(F.lit("p:"), F.col("fbp"))),
        )).alias("token"),
    ).filter(F.col("token").isNotNull()).checkpoint()
    labels = sessions.select("session_id", F.col("session_id").alias("label")).checkpoint()
    while True:
        token_min = links.join(labels, "session_id").groupBy("token").agg(F.min("label").alias("tl"))
        proposed = links.join(token_min, "token").groupBy("session_id").agg(F.min("tl").alias("tl"))
        stepped = labels.join(proposed, "session_id", "left").select(
            "session_id", F.least(F.col("label"), F.coalesce(F.col("tl"), F.col("label"))).alias("label"))
        hop = stepped.select(F.col("session_id").alias("label"), F.col("label").alias("hop"))
        jumped = stepped.join(hop, "label", "left").select(
            "session_id", F.least(F.col("label"), F.coalesce(F.col("hop"), F.col("label"))).alias("label")
        ).checkpoint()
        changed = (jumped.join(labels.withColumnRenamed("label", "old"), "session_id")
                   .filter(F.col("label") != F.col("old")).limit(1).count())
        labels = jumped
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select("session_id", F.col("label").alias("cluster_id"), "cluster_size")
