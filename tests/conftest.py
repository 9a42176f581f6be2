import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from scour.sources.lines import LINE_SCHEMA


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]").appName("scour-tests")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.driver.memory", "4g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="scour-test-checkpoints-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01, sf0.1 and odd."""
    return os.environ["TEST_DATA_DIR"]


def line_rows(lines, file_name="f/a.json", loaded_at=dt.datetime(2019, 1, 1), batch_id=1):
    """Rows of a line table for ``lines`` of one file, with true byte offsets."""
    rows, offset = [], 0
    for line in lines:
        rows.append({"file_name": file_name, "byte_offset": offset, "batch_id": batch_id,
                     "loaded_at": loaded_at, "line": line})
        offset += len(line.encode("utf-8")) + 1
    return rows


def write_tables(spark, folder, **tables):
    """Write each named table of row dicts as <folder>/<name>.parquet; return folder."""
    for name, rows in tables.items():
        df = spark.createDataFrame([tuple(r[c] for c in ("file_name", "byte_offset", "batch_id", "loaded_at", "line"))
                                    for r in rows], LINE_SCHEMA)
        df.write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def read_rows(spark, folder, table):
    """Row dicts of a line table file."""
    df = spark.read.parquet(os.path.join(folder, f"{table}.parquet"))
    return [r.asDict() for r in df.collect()]


def as_multiset(rows, digits=9):
    """Rows as a sorted list of tuples with floats rounded, for order-free comparison."""
    def norm(v):
        return round(v, digits) if isinstance(v, float) else v
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)
