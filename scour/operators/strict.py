"""Strict runs: stop at bad input instead of setting it aside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scour.sources.lines import once_per_line


def count_lines(bad: DataFrame, job: str) -> DataFrame:
    """One row: ``job``, its number of distinct ``bad_lines``, and whether it ``stops`` at them."""
    count = F.count(F.lit(1))
    return once_per_line(bad, keep_key=True).agg(count.alias("bad_lines")).select(
        F.lit(job).alias("job"), "bad_lines", (F.col("bad_lines") > 0).alias("stops"))


def stop_at(df: DataFrame, bad: Column, checked: str) -> DataFrame:
    """``df``, whose job fails at a row that is ``bad`` with an error that names its line.

    The check is part of the column ``checked``, so it costs no pass of its own. It takes place where this column is
    read, which later steps must do to choose their rows.
    """
    line = F.concat(F.lit("bad line in "), "file_name", F.lit(" at byte "), F.col("byte_offset").cast("string"))
    # Row numbers keep the optimizer from moving later filters ahead of the check, where they would hide bad rows.
    number = F.monotonically_increasing_id()
    return df.withColumn(checked, F.when(bad, F.raise_error(line).cast("string")).when(number >= 0, F.col(checked)))
