"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmark.llm.corpus import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Components of an undirected graph given as links (``a``, ``b``).

    Returns ``node``, ``root`` for every linked node that is not itself the
    smallest of its component.  Null ends and self-links are ignored.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours too.  Paths
    halve in each round and the number of links never grows.  Both steps take
    a minimum per node (summed up before the shuffle) and join it back, which
    adaptive execution can split for a node with very many links.  The joins
    are merge joins, so no table of nodes has to fit on the driver.  Each
    round's links are written to the shared folder.
    """
    links = links.filter("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
    links = stored(links.distinct(), "links")
    state = _summary(links)
    while True:
        links = stored(_pull_down(_hand_over(links)).distinct(), "links")
        previous, state = state, _summary(links)
        if state == previous:
            return links.select(F.col("hi").alias("node"), F.col("lo").alias("root"))


def _hand_over(links: DataFrame) -> DataFrame:
    """Every node links its larger neighbours to the least of its neighbours and itself."""
    least = links.select(F.explode(F.array(
        F.struct(F.col("hi").alias("node"), F.col("lo").alias("least")),
        F.struct(F.col("lo").alias("node"), F.col("lo").alias("least")))).alias("x")
    ).select("x.*").groupBy("node").agg(F.min("least").alias("least"))
    return links.join(least.hint("merge"), links["lo"] == least["node"]).select("hi", F.col("least").alias("lo"))


def _pull_down(links: DataFrame) -> DataFrame:
    """Every node links its smaller neighbours and itself to the least of them."""
    least = links.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("least"))
    pairs = links.join(least.hint("merge"), links["hi"] == least["node"]).select(F.explode(F.array(
        F.struct("hi", F.col("least").alias("lo")),
        F.struct(F.col("lo").alias("hi"), F.col("least").alias("lo")))).alias("x")).select("x.*")
    return pairs.filter("hi <> lo")


def _summary(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(20,0)"))).first()
    return tuple(row)
