"""Idempotent tables written one micro-batch at a time, without deleting anything.

Two layouts, both plain Parquet folders:

* an *appended* table holds the rows of each micro-batch under ``batch=<id>``;
* a *merged* table holds one complete version per micro-batch under
  ``version=<id>``: the newest complete version below the micro-batch id merged
  with the micro-batch's rows.

Each try of a micro-batch writes to a fresh ``attempt=<uuid>`` folder inside its
batch or version folder, and counts once Spark's ``_SUCCESS`` marker is in it.
Readers take exactly one complete attempt per batch or version, so a micro-batch
replayed after a failure is neither lost nor counted twice, and a try cut short is
never read. Nothing is overwritten or removed.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_BATCH = re.compile(r"^batch=(\d+)$")
_VERSION = re.compile(r"^version=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder, through Hadoop's file system so any store works."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def _exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def _complete_attempt(spark: SparkSession, folder: str) -> str | None:
    """One complete attempt in a batch or version folder (the first by name)."""
    for name in sorted(folder_names(spark, folder)):
        if name.startswith("attempt=") and _exists(spark, f"{folder}/{name}/_SUCCESS"):
            return f"{folder}/{name}"
    return None


def _write_attempt(df: DataFrame, folder: str) -> None:
    df.write.parquet(f"{folder}/attempt={uuid.uuid4().hex}")


def write_appended(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows under ``path/batch=<id>`` unless already written."""
    folder = f"{path.rstrip('/')}/batch={batch_id}"
    if _complete_attempt(df.sparkSession, folder) is None:
        _write_attempt(df, folder)


def read_appended(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows of an appended table: one complete attempt per micro-batch."""
    empty = spark.createDataFrame([], schema)
    root = path.rstrip("/")
    parts = [_complete_attempt(spark, f"{root}/{name}") for name in folder_names(spark, root) if _BATCH.match(name)]
    parts = [p for p in parts if p]
    if not parts:
        return empty
    return spark.read.schema(schema).parquet(*parts).select(*empty.columns)


def latest_version(spark: SparkSession, path: str, below: int | None = None) -> tuple[int, str] | None:
    """Newest complete version of a merged table (optionally below a micro-batch id),
    with the folder of its complete attempt."""
    root = path.rstrip("/")
    best = None
    for name in folder_names(spark, root):
        m = _VERSION.match(name)
        if not m:
            continue
        v = int(m.group(1))
        if (below is not None and v >= below) or (best is not None and v <= best[0]):
            continue
        attempt = _complete_attempt(spark, f"{root}/{name}")
        if attempt:
            best = (v, attempt)
    return best


def write_merged(spark: SparkSession, batch: DataFrame, path: str, batch_id: int, schema: str,
                 merge: Callable[[DataFrame], DataFrame]) -> None:
    """Write version ``batch_id`` = ``merge(previous version ∪ batch)`` unless it exists.

    ``batch`` must already have the table's ``schema``; ``merge`` folds rows of the
    same key into one (adding counts, keeping the newest row, ...).
    """
    folder = f"{path.rstrip('/')}/version={batch_id}"
    if _complete_attempt(spark, folder) is not None:
        return
    prev = latest_version(spark, path, below=batch_id)
    rows = batch
    if prev is not None:
        rows = spark.read.schema(schema).parquet(prev[1]).unionByName(batch)
    _write_attempt(merge(rows), folder)


def read_merged(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The newest complete version of a merged table (empty before the first one)."""
    latest = latest_version(spark, path)
    if latest is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(latest[1])
