"""Merkle manifest of a dataset: one hash for all rows, and a proof for each."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailmark.llm.corpus import stored

FANOUT = 3
# Levels that one shuffle covers: a task holds the 729 nodes below one node at a time.
LEVELS = 6
BLOCK = FANOUT**LEVELS
HASHED = ("doc_id", "source", "lang", "n_chars", "text")
PROOF = "array<struct<before: string, after: string>>"


def digest_of(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def row_digest(columns: tuple[str, ...] = HASHED) -> Column:
    """SHA-256 of a row: each value as its number of UTF-8 bytes, a colon and the
    value, or ``-`` if it is null."""
    texts = [F.col(c).cast("string") for c in columns]
    return digest_of(*(F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts))


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their ``place`` in their ``group``, from 0, and its ``size``.

    Rows are sorted across all tasks, so a group of any size is spread over
    many.  Only how many rows each task has of each group is summed up."""
    ranges = rows.repartitionByRange("group", *order).sortWithinPartitions("group", *order)
    # The upper bits tell the partition, the others count its rows.
    rows = stored(ranges.withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.shiftright("at", 33)), "sorted-rows")
    parts = rows.groupBy("group", "part").agg(F.min("at").alias("begin"), F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy("group")
    before = F.sum("n").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")
    parts = parts.select("group", "part", F.sum("n").over(whole).alias("size"), (before - F.col("begin")).alias("offset"))
    return rows.join(parts, ["group", "part"]).withColumn("place", F.col("at") + F.col("offset")).drop("at", "part", "offset")


def hash_blocks(nodes: DataFrame) -> DataFrame:
    """Hash nodes (``group``, ``place``, ``size``, ``digest``) up to LEVELS levels, within blocks.

    Every three consecutive nodes of a group become one, until it has a single
    one.  On each level, conditional aggregates spread the children of a parent
    into one column for each slot.  Joined, they give the parent's digest;
    without the column of a node's own slot, they are its siblings.

    Adds ``block`` (the node reached, numbered in its group), its digest ``top``,
    and ``proof``: the siblings before and after on each level.  Blocks are
    shuffled and sorted once for all levels."""
    node = [F.floor(F.col("place") / FANOUT**level) for level in range(LEVELS)]
    rows = nodes.withColumns({f"node{level}": node[level] for level in range(1, LEVELS)} | {
        "block": F.floor(F.col("place") / BLOCK), "top": F.col("digest"), "proof": F.array().cast(PROOF)}).repartition("group", "block")
    for level in range(1, LEVELS + 1):
        family = Window.partitionBy("group", "block", *(f"node{above}" for above in range(LEVELS - 1, level - 1, -1)))
        slot = F.pmod(node[level - 1], F.lit(FANOUT))
        rows = rows.withColumns({f"slot{i}": F.coalesce(F.max(F.when(slot == i, F.col("top"))).over(family), F.lit("")) for i in range(FANOUT)})
        slots = [F.col(f"slot{i}") for i in range(FANOUT)]
        siblings = F.struct(F.concat(*(F.when(slot > i, slots[i]).otherwise("") for i in range(FANOUT))).alias("before"),
                            F.concat(*(F.when(slot < i, slots[i]).otherwise("") for i in range(FANOUT))).alias("after"))
        many = F.col("size") > FANOUT ** (level - 1)
        rows = rows.withColumns({"top": F.when(many, digest_of(*slots)).otherwise(F.col("top")),
                                 "proof": F.when(many, F.concat("proof", F.array(siblings))).otherwise(F.col("proof"))})
    return rows.drop(*(f"slot{i}" for i in range(FANOUT)), *(f"node{level}" for level in range(1, LEVELS)))


def hash_groups(nodes: DataFrame, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Hash the nodes of each group into one, and add their ``proof``.

    ``finish`` takes the groups' last nodes (``group``, ``place``, ``digest``) and
    returns them with the ``proof`` that goes on from there and any columns to
    add to all nodes of the group.  They are handed down from block to block, so
    no join meets a large group whole."""
    largest = nodes.agg(F.max("size")).first()[0] or 0
    hashed = hash_blocks(nodes)
    blocks = stored(hashed.filter(F.col("place") % BLOCK == 0).select(
        "group", F.col("block").alias("place"), F.ceil(F.col("size") / BLOCK).alias("size"), F.col("top").alias("digest")), "hashed-blocks")
    above = finish(blocks) if largest <= BLOCK else hash_groups(blocks, finish)
    above = above.drop("size", "digest").withColumnsRenamed({"place": "block", "proof": "rest"})
    return hashed.join(above, ["group", "block"]).withColumn("proof", F.concat("proof", "rest")).drop("block", "top", "rest")


def manifest(docs: DataFrame, columns: tuple[str, ...] = HASHED, keep: tuple[str, ...] = ()) -> DataFrame:
    """A Merkle tree over all rows, by ``source`` and then ``doc_id``.

    Returns for every row ``doc_id``, the columns to ``keep``, its digest
    ``leaf``, the ``subroot`` of its source, the ``root`` of the whole dataset,
    and ``proof``: the digests that lead from the leaf to the root, see
    :func:`folded`.  The order of rows or files in storage makes no difference.

    Nulls are hashed apart from empty texts, and a null source or ``doc_id``
    comes first, as a source or id of its own.  Repeated rows are leaves each.
    Columns other than ``columns`` don't count.  No rows give no manifest.
    """
    leaves = docs.select(F.struct("source").alias("group"), F.struct("doc_id", *keep).alias("row"), row_digest(columns).alias("digest"))
    leaves = leaves.withColumn("id", F.col("row.doc_id"))

    def join_sources(subroots: DataFrame) -> DataFrame:
        sources = numbered(subroots.select(F.struct(F.lit(0)).alias("group"), F.col("group").alias("source"), "digest"), ["source"])
        rooted = hash_groups(sources, lambda last: last.withColumns({"root": F.col("digest"), "proof": F.array().cast(PROOF)}))
        return rooted.select(F.col("source").alias("group"), F.lit(0).cast("bigint").alias("place"), "proof", F.col("digest").alias("subroot"), "root")

    rows = hash_groups(numbered(stored(leaves, "leaves"), ["id", "digest"]), join_sources)
    return rows.select("row.*", F.col("digest").alias("leaf"), "subroot", "root", "proof")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to.  It is the dataset's only if
    the row is the one that the manifest was made of."""
    return F.aggregate(proof, leaf, lambda digest, level: digest_of(level["before"], digest, level["after"]))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings in a proof, from the leaf up."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""), 256)
