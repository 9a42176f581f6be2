"""Tables of raw text lines.

Every source table holds one row per line of a delivered file::

    file_name string, byte_offset bigint, batch_id bigint, loaded_at timestamp, line string

``(file_name, byte_offset)`` names a line. A file delivered twice yields exact copies
of its rows, so every job takes each line once. Copies are equal in every column,
which makes "one row per (file_name, byte_offset)" the same as a plain ``distinct``
over the key and whatever columns a job carries. A distinct plans as a hash
aggregate with a map-side partial step: a line repeated many times collapses inside
each task before the shuffle, and only the carried columns cross it. Jobs therefore
project what they need (often a parsed field or a reject rule) before taking lines
once, instead of shuffling whole raw lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scour.functions.text import last_byte

LINE_SCHEMA = "file_name string, byte_offset bigint, batch_id bigint, loaded_at timestamp, line string"
LINE_KEY = ("file_name", "byte_offset")


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a line table stored as Parquet."""
    return spark.read.schema(LINE_SCHEMA).parquet(path)


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` inside a folder holding one ``<name>.parquet`` per table."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read line table ``name`` from ``root`` with its known schema (no footer scan to infer one)."""
    return read_line_table(spark, table_path(root, name))


def once_per_line(df: DataFrame, *columns: str | Column, keep_key: bool = False) -> DataFrame:
    """Take each (file_name, byte_offset) once, carrying ``columns``.

    ``columns`` must be functions of the line's own columns, so that copies agree.
    """
    out = df.select(*LINE_KEY, *columns).distinct()
    return out if keep_key else out.drop(*LINE_KEY)


# A record line of a JSON dump loses trailing blanks and CR, then one final comma.
_TRAILING_BLANKS = " \t\r"


def framed_text(line: Column | str = "line") -> Column:
    """The line with trailing blanks and CR stripped, then one final comma removed.

    Both ends of the work are cheap for long lines: the last byte tells whether there is
    anything to trim, and the comma is cut off the bytes, without counting characters. A
    regular expression would decode every line to UTF-16 and back.
    """
    c = F.col(line) if isinstance(line, str) else line
    stripped = F.when(last_byte(c).isin(*[blank.encode() for blank in _TRAILING_BLANKS]),
                      F.rtrim(c, F.lit(_TRAILING_BLANKS))).otherwise(c)
    return F.when(stripped.endswith(","),
                  F.substring(stripped.cast("binary"), F.lit(1), F.octet_length(stripped) - 1).cast("string")).otherwise(stripped)


def is_record(framed: Column) -> Column:
    """Whether a framed line is a record: not empty and not a bare '[' or ']'."""
    return ~framed.isin("", "[", "]")


def record_lines(lines: DataFrame, framed_col: str = "record") -> DataFrame:
    """Keep the record lines of a JSON dump (one array element or object per line)
    and add their framed text as ``framed_col``."""
    return lines.withColumn(framed_col, framed_text("line")).filter(is_record(F.col(framed_col)))
