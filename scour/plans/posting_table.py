"""Curated postings as a stored table, divided by the month in which their lines were loaded.

Postings arrive in deliveries, some of them months late. :func:`add_postings` curates only the lines of a
delivery and adds those that the table lacks as files of their own load months, so other months are not touched,
and a delivery that failed midway can be repeated. Reports run from the table instead of parsing the dump
again, and read only the months and columns they ask for::

    counts = posting_table.add_postings(new_lines, "/data/curated_postings")
    stored = posting_table.read_postings(spark, "/data/curated_postings", first="2019-01-01", last="2019-03-01")
    posting_reports.postings_per_city(spark, root, curated=stored)
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scour.operators.quality import write_counted
from scour.plans.postings import CURATED_COLUMNS, CURATED_SCHEMA, TABLE, audit_counters, audited_postings, curate
from scour.session import new_work_path
from scour.sources.lines import LINE_KEY, read_table
from scour.sources.stored_tables import add_missing_rows, read_or_empty

SCHEMA = f"file_name string, byte_offset bigint, {CURATED_SCHEMA}, load_month date"


def load_month(loaded_at: str = "loaded_at") -> Column:
    """First day of the load time's month, as the time is stored, whatever the session's time zone."""
    return F.trunc(F.to_date(F.to_utc_timestamp(loaded_at, F.current_timezone())), "month")


def add_postings(lines: DataFrame, table: str) -> DataFrame:
    """Add the curated postings of ``lines`` to the table at the path ``table``, which the first call creates.

    Returns the counters of the curated-postings job over ``lines``, gathered while curating. Postings are known by
    their line, so a line delivered again adds nothing. Only one call at a time may add to a table.
    """
    spark, kept = lines.sparkSession, F.col("rule").isNull()
    fields = [F.when(kept, F.col(c)).alias(c) for c in CURATED_COLUMNS]
    rows = audited_postings(curate(lines), *fields, load_month().alias("load_month"))
    path = new_work_path(spark, "delivery")
    counts = write_counted(rows, path, audit_counters())
    delivered = spark.read.schema(rows.schema).parquet(path).filter(kept)
    add_missing_rows(delivered, table, SCHEMA, LINE_KEY, divided_by="load_month")
    return counts


def read_postings(spark: SparkSession, table: str, first: str | None = None, last: str | None = None) -> DataFrame:
    """Stored postings with their ``load_month``, those loaded from month ``first`` through month ``last`` (days, both optional)."""
    rows = read_or_empty(spark, table, SCHEMA).select("load_month", *CURATED_COLUMNS)
    if first:
        rows = rows.filter(F.col("load_month") >= F.trunc(F.lit(first).cast("date"), "month"))
    if last:
        rows = rows.filter(F.col("load_month") <= F.lit(last).cast("date"))
    return rows


def postings_curated_table(spark: SparkSession, root: str) -> DataFrame:
    """All postings of the dump in a new stored table, read back."""
    table = new_work_path(spark, "curated-postings")
    add_postings(read_table(spark, root, TABLE), table)
    return read_postings(spark, table)
