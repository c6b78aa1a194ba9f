"""Typed table scans and the partition-rewriting sinks behind every upsert.

Stored tables are plain Parquet directories.  Upserts never rewrite a whole
table: a job computes the new contents of the partitions it touches (days,
or hash buckets of a key), stages them, then swaps exactly those partitions
in with dynamic partition overwrite.  Staging under the target directory
(``_staging/<run>``) keeps the swap on the same file system, and Spark's
readers ignore names starting with ``_``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark import schemas


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under ``root``: ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan table ``name`` stored under ``root`` with its declared schema."""
    return read_path(spark, table_path(root, name), name)


def read_path(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Scan a stored table at ``path`` with its declared schema.

    Stored tables evolve only by adding columns.  Files of one schema version
    sit together - the whole table, or one ``version=N`` folder per version -
    so the columns a version lacks are found from one footer per version and
    take their declared defaults (NULL when none is declared).  Columns that
    a version has keep their values, NULLs included.
    """
    versions = _version_dirs(spark, path)
    if not versions:
        return _read_version(spark, path, name)
    parts = [_read_version(spark, v, name) for v in versions]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _read_version(spark: SparkSession, path: str, name: str) -> DataFrame:
    schema = schemas.TABLES[name]
    stored = set(spark.read.parquet(path).schema.fieldNames())
    defaults = schemas.COLUMN_DEFAULTS.get(name, {})
    df = spark.read.schema(schema).parquet(path)
    cols = []
    for f in schema.fields:
        if f.name in stored:
            cols.append(F.col(f.name))
        else:
            cols.append(F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def _version_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath) or not fs.getFileStatus(jpath).isDirectory():
        return []
    out = []
    for st in fs.listStatus(jpath):
        n = st.getPath().getName()
        if st.isDirectory() and n.startswith("version="):
            out.append(st.getPath().toString())
    return sorted(out)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none if it doesn't exist."""
    fs, jpath = _fs_and_path(spark, path)
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory()) if fs.exists(jpath) else []


def numbered_parts(spark: SparkSession, path: str, name: str) -> list[int]:
    """Numbers N of the folders ``<name>=N`` under ``path`` that were written to the end."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    found = [st.getPath() for st in fs.listStatus(jpath) if st.getPath().getName().startswith(f"{name}=")]
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return sorted(int(p.getName().split("=")[1]) for p in found if fs.exists(done(p, "_SUCCESS")))


def workspace(spark: SparkSession) -> str:
    """Shared folder for intermediate tables and job outputs of this session.

    It is the cluster's ``spark.checkpoint.dir`` (the folder every executor
    can reach).  Only a local-mode session without one configured gets a
    fresh private temporary folder, so tests and notebooks work out of the
    box; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
    if not current:
        master = sc.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        current = tempfile.mkdtemp(prefix="trailmark-")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder, unique to this run, inside the session's workspace."""
    return f"{workspace(spark)}/trailmark/{label}-{uuid.uuid4().hex[:12]}"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created during the current run."""
    fs, jpath = _fs_and_path(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a new table (replacing any table at ``path``).

    A partitioned table is rebalanced by its partition columns first, so each
    partition value is written by few tasks (few files) rather than every task
    opening a file in every partition; adaptive execution still splits a value
    too big for one task.
    """
    if not partition_by:
        df.write.mode("overwrite").parquet(path)
        return
    df.hint("rebalance", *partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(path)


def replace_partitions(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Swap in the partitions of ``path`` that ``df`` holds rows for.

    ``df`` must hold the complete new contents of every partition it touches;
    other partitions are left as they are.  The rows are first staged (which
    also cuts ``df``'s lineage, so ``df`` may itself read ``path``), then the
    touched partitions are replaced with dynamic partition overwrite, set on
    the write itself so concurrent jobs of the session are not affected.

    Staging clusters rows by partition value with a rebalance, so each value
    is written by few tasks (few files) while adaptive execution still splits
    a value too big for one task.
    """
    staging = f"{path.rstrip('/')}/_staging/{uuid.uuid4().hex}"
    df.hint("rebalance", *partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(staging)
    staged = spark.read.schema(df.schema).parquet(staging).select(*df.columns)
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))
    # Only now: after a failed swap the staged copy may be the only complete one.
    remove_own_path(spark, staging)


