"""Document fingerprints by Order MinHash, sensitive to edit distance."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.llm.corpus import read_documents

# Odd multipliers spread a hash over all 64 or 32 bits.
_BASE = np.uint64(0x9E3779B97F4A7C15)
_POWERS = [np.uint64(pow(int(_BASE), 1 << i, 1 << 64)) for i in range(3)]
_MIX = np.uint64(0xD6E8FEB86659FD93)
_PAIR = np.array([0x85EBCA6B, 0xC2B2AE35], dtype=np.uint32)


class OrderMinHash:
    """Signatures of ``size`` numbers in which texts at a small edit distance agree.

    For each of ``size`` random orders, the two least k-mers of the text (8
    characters each) are selected, put back in the order in which the text has
    them, and hashed together.  The n-th occurrence of a k-mer counts as one of
    its own, so repeats tell.  The share of equal numbers in two signatures is
    the likeness of their texts.
    """

    def __init__(self, size: int = 64, seed: int = 42):
        rng = np.random.default_rng(seed)
        self.factors = rng.integers(0, 1 << 31, (size, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        self.shifts = rng.integers(0, 1 << 32, (size, 1), dtype=np.uint32)

    def signature(self, text: str) -> np.ndarray:
        kmers = self.numbered_kmers(text)
        n, size = len(kmers), len(self.factors)
        if not n:
            return np.zeros(size, np.uint16)
        out, step = [], max(1, 65_536 // n)
        for i in range(0, size, step):
            order = kmers * self.factors[i:i + step] + self.shifts[i:i + step]
            rows = np.arange(len(order))
            least = order.argmin(axis=1)
            order[rows, least] = np.uint32(0xFFFFFFFF)
            second = order.argmin(axis=1) if n > 1 else least
            first, last = np.minimum(least, second), np.maximum(least, second)
            out.append((kmers[first] * _PAIR[0] ^ kmers[last]) * _PAIR[1] >> np.uint32(16))
        return np.concatenate(out).astype(np.uint16)

    @staticmethod
    def numbered_kmers(text: str) -> np.ndarray:
        """A hash of each k-mer and of how often it has occurred before, in text order."""
        hashes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
        for i, power in enumerate(_POWERS):  # k-mers of 2, 4, 8 characters
            if len(hashes) <= 1 << i:
                break  # a short text has shorter ones
            hashes = hashes[:-(1 << i)] * power + hashes[1 << i:]
        hashes = hashes * _MIX
        n = len(hashes)
        if n < 2:
            return (hashes >> np.uint64(32)).astype(np.uint32)
        # Sorted with their positions in the low bits, equal k-mers stand together in text order.
        low = np.uint64((1 << int(n).bit_length()) - 1)
        ordered = np.sort(hashes & ~low | np.arange(n, dtype=np.uint64))
        position = (ordered & low).astype(np.int64)
        new = np.concatenate([[True], ordered[1:] & ~low != ordered[:-1] & ~low])
        rank = np.arange(n)
        occurrence = np.empty(n, np.uint64)
        occurrence[position] = rank - np.maximum.accumulate(np.where(new, rank, 0))
        return ((hashes ^ occurrence * _BASE) * _MIX >> np.uint64(32)).astype(np.uint32)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    return float((a == b).mean())


def as_hex(signature: np.ndarray) -> str:
    return signature.astype(">u2").tobytes().hex()


def fingerprint_documents(docs: DataFrame, size: int = 64) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) with their ``fingerprint`` in hex; null counts as empty."""
    hasher = OrderMinHash(size)

    @F.arrow_udf("string")
    def signed(texts: pa.Array) -> pa.Array:
        return pa.array([as_hex(hasher.signature(x.as_py() or "")) for x in texts], pa.string())

    return docs.select("doc_id", signed("text").alias("fingerprint"))


def with_successors(docs: DataFrame, parts: int) -> DataFrame:
    """Rows ``part``, ``extra``, ``doc_id``, ``text``, to be read in order: each
    document's successor by descending ``doc_id`` is the next row of its part.

    The ids are cut into ranges of about equal size.  Each range ends with an
    extra copy of the document that begins the next one (the last range's, of
    the first document), so no task needs rows of another.
    """
    ids = docs.select("doc_id")
    bounds = ids.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.1 / parts) if parts > 1 else []
    bounds = F.array(*map(F.lit, sorted(set(bounds)))).cast("array<double>")
    part = F.coalesce(F.size(F.filter(bounds, lambda x: x > F.col("doc_id"))), F.size(bounds))
    part = F.when(F.col("doc_id").isNull(), F.size(bounds)).otherwise(part)
    firsts = sorted(tuple(r) for r in ids.groupBy(part.alias("part")).agg(F.max("doc_id").alias("first")).collect())
    before = [(first, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts)]
    heads = docs.sparkSession.createDataFrame(before, f"first {docs.schema['doc_id'].dataType.simpleString()}, part int")
    copies = docs.join(F.broadcast(heads), F.col("doc_id").eqNullSafe(F.col("first"))).select("part", F.lit(True).alias("extra"), "doc_id", "text")
    rows = docs.select(part.alias("part"), F.lit(False).alias("extra"), "doc_id", "text").unionByName(copies)
    return rows.repartition("part").sortWithinPartitions("part", "extra", F.desc_nulls_last("doc_id"), "text")


def edited_fingerprints(docs: DataFrame, size: int = 64, parts: int = 64) -> DataFrame:
    """Fingerprint of every document beside that of an edited copy, and how alike they are.

    The copy's last third is replaced by the beginning of the next document by
    descending ``doc_id`` (of the first one after the last).  Returns one row
    per input row: ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``, the likeness to
    the edited copy and to the next document.  Null texts count as empty, and
    empty texts are alike.  Rows without an id come last, and rows with the
    same id by their text.  No documents give no rows.
    """
    hasher = OrderMinHash(size)
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def compare(doc_id, text: str, own: np.ndarray, after: str, other: np.ndarray) -> tuple:
        third = len(text) // 3
        edited = text[:len(text) - third] + after[:third]
        changed = hasher.signature(edited) if edited != text else own
        return (doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), as_hex(own), as_hex(changed), likeness(own, changed), likeness(own, other))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            found = []
            for part, extra, doc_id, text in zip(*(batch.column(i).to_pylist() for i in range(3)), batch.column(3)):
                text = text.as_py() or ""
                if held and held[0] == part:
                    # Of several extra rows the first is the successor.
                    signature = hasher.signature(text)
                    found.append(compare(*held[1:], text, signature))
                elif not extra:
                    signature = hasher.signature(text)
                held = None if extra else (part, doc_id, text, signature)
            if found:
                columns = [pa.array(x) for x in zip(*found)]
                columns[0] = columns[0].cast(batch.schema.field("doc_id").type)
                yield pa.RecordBatch.from_arrays(columns, names)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return with_successors(docs.select("doc_id", "text"), parts).mapInArrow(
        run, f"doc_id {id_type}, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")


def edited_fingerprints_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order MinHash fingerprint of every document and of its edited copy."""
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    return edited_fingerprints(read_documents(spark, data_dir), parts=parts)
