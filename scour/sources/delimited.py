"""Delimited text readers and writers.

Writers always emit every separator, keep leading and trailing blanks, quote values
that hold the separator, quotes or line breaks, and write the empty text as ``""``
so that it reads back as '' while NULL (an unquoted empty field) reads back as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_WRITE_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "dateFormat": "yyyy-MM-dd",
    "lineSep": "\n",
    "encoding": "UTF-8",
}

# Reading: an unquoted empty field is NULL and a quoted one ("") is ''. Spark turns a
# parsed value equal to nullValue into NULL, so nullValue must not be '' (which a
# quoted empty field also parses to); the parser hands back nullValue itself for an
# unquoted empty field, so any text that never occurs in the data will do.
_NULL_MARK = "\u0000scour-null\u0000"

_READ_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": _NULL_MARK,
    "dateFormat": "yyyy-MM-dd",
    "lineSep": "\n",  # else a CR LF inside a value would become LF
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def write_delimited(df: DataFrame, path: str, sep: str = "|", header: bool = False,
                    single_file: bool = False, order_by: list[str] | None = None,
                    mode: str = "errorifexists") -> None:
    """Write rows as ``sep``-separated text, in column order.

    ``single_file`` writes exactly one part file (for small results only: all rows
    pass through one task); ``order_by`` sorts within it. An existing ``path`` is an
    error unless the caller asks for another ``mode``. Without ``single_file`` the
    write is parallel and a sort order is kept across part files by range partitioning.
    """
    out = df
    if single_file:
        out = df.repartition(1)  # only writing takes place in one task, not the work before it
        out = out.sortWithinPartitions(*order_by) if order_by else out
    elif order_by:
        out = out.orderBy(*order_by)
    (out.write.mode(mode).options(**_WRITE_OPTIONS).option("sep", sep)
        .option("header", str(header).lower()).csv(path))


def read_delimited(spark: SparkSession, path: str, schema: str, sep: str = "|",
                   header: bool = False, line_breaks: bool = True) -> DataFrame:
    """Read text written by :func:`write_delimited` back with an explicit schema.

    If no value holds a line break, ``line_breaks=False`` lets several tasks share a large file.
    """
    return (spark.read.options(**_READ_OPTIONS).option("sep", sep).option("multiLine", str(line_breaks).lower())
            .option("header", str(header).lower()).schema(schema).csv(path))


def write_report(df: DataFrame, path: str, single_file: bool = False,
                 order_by: list[str] | None = None) -> None:
    """Tab-separated report: keys, then measures, no header."""
    write_delimited(df, path, sep="\t", single_file=single_file, order_by=order_by)


def format_fixed(c, places: int = 6):
    """Render a measure with a fixed number of decimals (no thousands separators)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.format_string(f"%.{places}f", F.round(col.cast("decimal(38,18)"), places).cast("double"))
