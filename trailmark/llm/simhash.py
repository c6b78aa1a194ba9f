"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trailmark.llm.components import connected_components
from trailmark.llm.corpus import read_documents, stored

BITS = 64
# Each half of a fingerprint has a table; buckets with more entries are split.
SEGMENTS = 2
CROWDED = 64
_LOW_BITS = np.uint64(0x0101010101010101)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """64-bit SimHash of a UTF-8 text.

    Words are runs without ASCII white space, A-Z in lower case.  A bit is set
    when more than half of the XXH64 hashes (seed 42) of the text's shingles,
    repeats included, have it set.  A text with fewer words than a shingle is
    one shingle; one without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64)
    # Every eighth bit is added up in one go, in bytes that hold up to 255.
    starts = np.arange(0, len(hashes), 255)
    counts = np.stack([
        np.add.reduceat((hashes >> np.uint64(bit)) & _LOW_BITS, starts).view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
        for bit in range(8)], axis=1)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (the 64 bits as a long) of every row; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(x.as_py() or b"", shingle_words) for x in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("fingerprint", T.LongType())])
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(run, schema)


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def _flips(bits: int, radius: int) -> list[int]:
    """Every way to change at most ``radius`` of the lowest ``bits`` bits."""
    return [sum(1 << bit for bit in chosen) for k in range(radius + 1) for chosen in combinations(range(bits), k)]


def _segment_values(prints: DataFrame, radii: list[int]) -> DataFrame:
    """``fingerprint``, ``segment`` (as a mask) and every ``value`` within its
    radius of what the fingerprint has there."""
    width = BITS // SEGMENTS
    around = [F.struct(F.lit(_signed((1 << width) - 1 << width * i)).alias("segment"), F.lit(_signed(flip << width * i)).alias("flip"))
              for i, radius in enumerate(radii) for flip in _flips(width, radius)]
    return prints.select("fingerprint", F.inline(F.array(*around))).select(
        "fingerprint", "segment", F.col("fingerprint").bitwiseAND(F.col("segment")).bitwiseXOR(F.col("flip")).alias("value"))


def near_fingerprints(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all ``fingerprint`` values (distinct)
    which differ in at most ``max_distance`` bits.

    Multi-index hashing: the table of each half of the bits holds every
    fingerprint under its value there.  Two fingerprints within the distance
    differ in half as many bits at most in one of the halves, so the small
    Hamming ball around each half is enumerated, each value is looked up in
    that half's table, and matches are checked for their complete distance.

    Near copies of one text can share a half by the thousand.  Where more than
    ``CROWDED`` do, the bucket isn't paired but split by the other half too,
    see :func:`_links_by_both_halves`.

    The joins are merge joins: Spark takes a table of many values for as small
    as the fingerprints they come from, and would collect it on the driver to
    broadcast it.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError("max_distance must be from 0 to 4")
    radii = [max_distance // 2] + [(max_distance - 1) // 2] * (max_distance > 0)
    bucket = ["segment", "value"]
    table = _segment_values(prints, [0] * len(radii))
    crowded = table.groupBy(bucket).count().filter(F.col("count") > CROWDED).select(bucket)
    # A crowded bucket answers with a single null.
    answers = table.join(crowded.hint("merge"), bucket, "left_anti").select(*bucket, F.col("fingerprint").alias("b")).unionByName(
        crowded.withColumn("b", F.lit(None).cast("bigint")))
    matches = _segment_values(prints, radii).withColumnRenamed("fingerprint", "a").join(answers.hint("merge"), bucket)
    near = (F.col("a") > F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
    found = stored(matches.filter(F.col("b").isNull() | near).select("a", "b").distinct(), "near-fingerprints")
    return found.filter("b is not null").unionByName(
        _links_by_both_halves(found.filter("b is null").select(F.col("a").alias("fingerprint")), max_distance))


def _links_by_both_halves(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links as in :func:`near_fingerprints`, for fingerprints in crowded buckets.

    Every fingerprint enumerates all values at half the distance or less, over
    both halves.  Two within the distance meet in the value between them, where
    only few can (65 for a distance of 2), however many near copies there are.
    All that meet are linked to one of them, so links never outnumber values.
    """
    flips = [_signed(flip) for flip in _flips(BITS, (max_distance + 1) // 2)]
    variants = prints.select("fingerprint", F.explode(F.array(*map(F.lit, flips)).cast("array<bigint>")).alias("flip"))
    variants = variants.select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("variant"),
        F.when(F.bit_count("flip") <= max_distance // 2, F.col("fingerprint")).alias("centre"))
    centre = F.min("centre").over(Window.partitionBy("variant"))
    return (variants.select(F.col("fingerprint").alias("a"), centre.alias("b"))
            .filter(F.col("a") != F.col("b"))
            .filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
            .distinct())


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Takes ``doc_id`` and ``text`` (other columns are ignored) and returns
    ``doc_id``, ``fingerprint`` (long) and ``component_id``, the smallest
    ``doc_id`` of the group, with one row per input row.  Null and empty texts
    have fingerprint 0 and form a group like any other; repeated rows share
    their group; a null ``doc_id`` never names a group unless all are null.
    No documents give no rows.

    Equal fingerprints are merged first, so a large group of copies costs one
    fingerprint in the search.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(near_fingerprints(distinct, max_distance))
    rooted = distinct.join(roots.hint("merge"), distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(groups.hint("merge"), "root").select("fingerprint", "component_id")
    return prints.join(named.hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` without near duplicates: of each group the document with the
    smallest ``doc_id`` stays, with all its columns.

    Rows that repeat a ``doc_id`` are one document and stay or go together;
    rows without a ``doc_id`` stay.

    The list of dropped documents grows with the corpus, so it is shuffled to
    them instead of being broadcast by the driver.  It is hashed in each task,
    which saves sorting the texts.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    dropped = stored(groups.filter("doc_id <> component_id").select(F.col("doc_id").alias("dropped_id")).distinct(), "dropped")
    return docs.join(dropped.hint("shuffle_hash"), docs["doc_id"] == dropped["dropped_id"], "left_anti")


def simhash_groups_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: 3-word shingles, at most 2 differing bits."""
    groups = near_duplicate_groups(read_documents(spark, data_dir), shingle_words=3, max_distance=2)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
