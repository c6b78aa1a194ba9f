"""Exact duplicates by Grace hashing over complete contents."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trailmark.llm.corpus import read_documents, stored

WHITE_SPACE = b" \t\n\v\f\r"


def normalise(text: str | None) -> bytes:
    """UTF-8 text without ASCII white space; null counts as empty."""
    return (text or "").encode().translate(None, WHITE_SPACE)


class ContentTable:
    """Groups of equal contents, up to about ``limit`` bytes of them.

    A Python dict is an open-addressing hash table that compares the complete
    keys, here the contents themselves.  ``add`` returns False for a content
    that is not in the table once that is full.
    """

    def __init__(self, limit: int):
        self.limit, self.size, self.groups = limit, 0, {}

    def add(self, digest: bytes, content: bytes, n_chars: int, doc_id, copies: int) -> bool:
        group = self.groups.get(content)
        if group is None:
            if self.size >= self.limit:
                return False
            self.groups[content] = [digest, n_chars, doc_id, copies]
            self.size += len(content) + 300
            return True
        group[3] += copies
        if n_chars > group[1] or n_chars == group[1] and doc_id is not None and (group[2] is None or doc_id < group[2]):
            group[1:3] = n_chars, doc_id
        return True

    def take(self) -> list[tuple]:
        """(digest, content, n_chars, doc_id, copies) of all groups; the table is empty afterwards."""
        rows = [(g[0], content, *g[1:]) for content, g in self.groups.items()]
        self.size, self.groups = 0, {}
        return rows


def _batches(rows: list[tuple], schema: pa.Schema, step: int = 2000) -> Iterator[pa.RecordBatch]:
    for i in range(0, len(rows), step):
        columns = zip(*rows[i:i + step])
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def duplicate_groups(docs: DataFrame, table_bytes: int = 64 << 20) -> DataFrame:
    """Every document's group of equal texts, where white space doesn't count.

    Takes ``doc_id`` and ``text``; returns one row per input row: ``doc_id``,
    ``keep_id`` (of the longest original text, then the smallest id),
    ``group_size``, ``kept`` and ``text_sha256`` of the normalised text.  Null
    texts count as empty.  Rows that repeat a ``doc_id`` share its decision; a
    null id gives way to any other.  No documents give no rows.

    Grace hashing: contents are dealt to buckets by hash, and each bucket
    fills one table that compares complete contents, of about ``table_bytes``.
    What doesn't fit is written out and dealt again by another hash, until
    every bucket fits.  Each task merges the copies that it reads before
    anything moves, so a content is sent once per task however many copies
    there are.
    """
    id_type = docs.schema["doc_id"].dataType
    group_schema = T.StructType([
        T.StructField("digest", T.BinaryType()), T.StructField("content", T.BinaryType()),
        T.StructField("n_chars", T.LongType()), T.StructField("doc_id", id_type), T.StructField("copies", T.LongType())])
    row_schema = T.StructType([T.StructField("doc_id", id_type), T.StructField("digest", T.BinaryType())])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [hashlib.sha256(normalise(x.as_py())).digest() for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["doc_id", "digest"])

    def merge_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, schema = ContentTable(table_bytes), None
        for batch in batches:
            schema = schema or _arrow_schema(batch.schema.field("doc_id").type)
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or ""
                content = normalise(text)
                row = hashlib.sha256(content).digest(), content, len(text), doc_id, 1
                if not table.add(*row):
                    yield from _batches(table.take(), schema)
                    table.add(*row)
        if schema:
            yield from _batches(table.take(), schema)

    def fill_table(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, schema = ContentTable(table_bytes), None
        for batch in batches:
            schema = schema or _arrow_schema(batch.schema.field("doc_id").type)
            rows = zip(*(column.to_pylist() for column in batch.columns))
            yield from _batches([row for row in rows if not table.add(*row)], schema)
        if schema:
            yield from _batches([(digest, None, *rest) for digest, _, *rest in table.take()], schema)

    docs = docs.select("doc_id", "text")
    waiting, groups = docs.mapInArrow(merge_copies, group_schema), None
    level = 0
    while True:
        dealt = waiting.repartition(F.xxhash64("digest", F.lit(level)))
        done = stored(dealt.mapInArrow(fill_table, group_schema), "content-groups")
        finished = done.filter("content is null").drop("content")
        groups = finished if groups is None else groups.unionByName(finished)
        waiting, level = done.filter("content is not null"), level + 1
        if waiting.isEmpty():
            break
    groups = groups.select("digest", F.col("doc_id").alias("keep_id"), F.col("copies").alias("group_size"))
    return docs.mapInArrow(digests, row_schema).join(groups, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def _arrow_schema(id_type: pa.DataType) -> pa.Schema:
    return pa.schema([("digest", pa.binary()), ("content", pa.binary()), ("n_chars", pa.int64()), ("doc_id", id_type), ("copies", pa.int64())])


def exact_duplicates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of equal texts of every document, and which document of each group stays."""
    return duplicate_groups(read_documents(spark, data_dir))
