"""Parquet tables that grow by deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from scour.streaming.tables import folder_names


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, without rows if nothing has been written there yet."""
    if not folder_names(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def add_missing_rows(rows: DataFrame, path: str, schema: str, key: Sequence[str], divided_by: str | None = None) -> None:
    """Add those of ``rows`` (with one row a key) to the table at ``path`` whose ``key`` it lacks.

    Files that are there stay as they are. So an addition that failed midway loses nothing, and the next one
    adds what is missing. With ``divided_by``, a column on which the key decides, rows lie in one folder for each of its values;
    only the folders that ``rows`` belong to are read and added to.
    """
    spark = rows.sparkSession
    held, names = read_or_empty(spark, path, schema), list(key)
    if divided_by:
        values = [row[0] for row in rows.select(divided_by).distinct().collect()]
        held, names = held.filter(held[divided_by].isin(values)), [*names, divided_by]
    new = rows.join(held.select(*names), names, "left_anti").select(*spark.createDataFrame([], schema).columns)
    if divided_by:
        # Few files for each value, but several tasks for one that has many rows.
        new.hint("rebalance", divided_by).write.partitionBy(divided_by).mode("append").parquet(path)
    else:
        new.write.mode("append").parquet(path)
