"""Tables that a stream adds to batch by batch, kept in a bounded number of files.

A micro-batch writes a part of its own, ``batch=N``.  Every ``merge_every`` batches
the newest parts are written anew as one, ``batches=FIRST-LAST``, divided into
folders by the values of one column.  ``FAN_IN`` of these become one again, and so
on, so a row is rewritten once for each tenfold growth, and a thousand or a million
batches leave a few dozen merged parts at most.

Names alone tell which parts count: of those that begin with the same batch, the one
that was written to its end and reaches furthest.  So readers see each batch once at
any time, also while a merge is running or after one has failed.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from trailmark.sources.tables import folder_names, path_exists, remove_own_path

FAN_IN = 10


@dataclass(frozen=True, order=True)
class Part:
    first: int
    last: int
    name: str

    @property
    def merged(self) -> bool:
        return self.name.startswith("batches=")


@dataclass
class PartTable:
    """A table at ``path`` with columns ``schema``, merged into folders by the column ``by``."""

    path: str
    schema: T.StructType
    by: str
    merge_every: int = 100
    _made: set[str] = field(default_factory=set)
    _replaced: list[str] = field(default_factory=list)

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Store the rows of a batch; a repeated batch replaces what it stored before."""
        self._write(rows.select(*self.schema.fieldNames()), f"batch={batch_id}")
        if batch_id % self.merge_every == self.merge_every - 1:
            self._merge(rows.sparkSession, batch_id)

    def parts(self, spark: SparkSession) -> list[Part]:
        """The parts that together hold every batch once."""
        furthest: dict[int, Part] = {}
        for name in folder_names(spark, self.path):
            kind, _, batches = name.partition("=")
            if kind in ("batch", "batches") and path_exists(spark, f"{self.path}/{name}/_SUCCESS"):
                first, last = batches.split("-") if kind == "batches" else (batches, batches)
                part = Part(int(first), int(last), name)
                furthest[part.first] = max(furthest.get(part.first, part), part)
        live: list[Part] = []
        for first in sorted(furthest):
            if not live or first > live[-1].last:
                live.append(furthest[first])
        return live

    def values(self, spark: SparkSession, parts: list[Part]) -> set[str]:
        """The values that the merged ones of ``parts`` are divided by."""
        found = (name for part in parts if part.merged for name in folder_names(spark, f"{self.path}/{part.name}"))
        return {name.split("=", 1)[1] for name in found if name.startswith(f"{self.by}=")}

    def read(self, spark: SparkSession, parts: list[Part] | None = None, values: set[str] | None = None) -> DataFrame:
        """The rows of ``parts``, by default of all that count.  With ``values``, merged
        parts are read in the folders of these values only; rows of others can still
        come from batches that aren't merged yet."""
        parts = self.parts(spark) if parts is None else parts
        rows = spark.createDataFrame([], self.schema)
        for merged, column in ((True, "batches"), (False, "batch")):
            paths = [f"{self.path}/{part.name}" for part in parts if part.merged == merged]
            if merged and values is not None:
                wanted = {f"{self.by}={value}" for value in values}
                paths = [f"{path}/{name}" for path in paths for name in folder_names(spark, path) if name in wanted]
            if paths:
                found = spark.read.schema(self.schema).option("basePath", self.path).parquet(*paths)
                rows = rows.unionByName(found.drop(column))
        return rows

    def _write(self, rows: DataFrame, name: str, by: str | None = None) -> None:
        self._made.add(name)
        if by:
            rows.hint("rebalance", by).write.mode("overwrite").partitionBy(by).parquet(f"{self.path}/{name}")
        else:
            rows.write.mode("overwrite").parquet(f"{self.path}/{name}")

    def _merge(self, spark: SparkSession, last: int) -> None:
        """Write the parts up to ``last`` as one.

        What the merge before has replaced is deleted now, as no reader can still be
        at it, but only if this run wrote it; other replaced parts are just ignored.
        """
        merges, span = (last + 1) // self.merge_every, self.merge_every
        while merges % FAN_IN == 0:
            merges, span = merges // FAN_IN, span * FAN_IN
        first = last + 1 - span
        parts = [part for part in self.parts(spark) if part.first >= first and part.last <= last]
        if [(part.first, part.last) for part in parts if part.merged] == [(first, last)]:
            return  # A repeated batch: it was merged before the run ended.
        self._write(self.read(spark, parts), f"batches={first}-{last}", self.by)
        for name in self._replaced:
            remove_own_path(spark, f"{self.path}/{name}")
        self._replaced = [part.name for part in parts if part.name in self._made]
