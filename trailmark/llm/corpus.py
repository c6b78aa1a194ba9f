"""Reading document tables and keeping intermediate results."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.sources.tables import new_run_dir, table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table stored under ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later steps read the files instead of repeating the work, a lost executor
    costs nothing that was stored, and the planner knows the table's size, so
    it broadcasts the table only when that is small.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold_of(id_column: Column, folds: int = 5) -> Column:
    """Fold of a document: CRC-32 of its id written as text, modulo ``folds``
    (0 when the id is null)."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % folds, F.lit(0))


def portions(texts: pa.Array, limit: int = 1 << 20) -> Iterator[tuple[int, list[bytes]]]:
    """UTF-8 texts of a column, in runs of about ``limit`` bytes at most (one
    text at least), each with the row it starts at.  Nulls are empty."""
    start, found, size = 0, [], 0
    for row, text in enumerate(texts):
        found.append(text.as_py() or b"")
        size += len(found[-1]) + 100
        if size >= limit:
            yield start, found
            start, found, size = row + 1, [], 0
    if found:
        yield start, found
