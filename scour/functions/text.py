"""Text cleanup expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character from U+0000 to U+0020: what a Java-style String.trim() removes.
# Tabs and control characters go; U+3000 (ideographic space) stays.
ASCII_BLANKS = "".join(chr(code) for code in range(0x21))

# The full-width brackets that wrap a skill list, e.g. "【Spark, HBase】".
SKILL_BRACKETS = "【】"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c: Column | str) -> Column:
    """Strip U+0000-U+0020 from both ends."""
    c = col_of(c)
    return F.when((c >= "!") & (last_byte(c) > F.lit(b" ")), c).otherwise(F.btrim(c, F.lit(ASCII_BLANKS)))


def last_byte(c: Column) -> Column:
    """The last byte of a text, empty for an empty one.

    Trims for given characters walk through a whole text, however long, so callers look here first whether there is
    anything to trim. In UTF-8 only ASCII characters have bytes below 0x80.
    """
    return F.substring(c.cast("binary"), -1, 1)


def delete_chars(c: Column | str, chars: str) -> Column:
    """Delete every occurrence of each character in ``chars``."""
    return F.translate(col_of(c), chars, "")


def strip_line_breaks(c: Column | str) -> Column:
    """Delete CR and LF, leaving no space in their place. Texts without them, nearly all, are only searched."""
    c = col_of(c)
    return F.when(c.contains("\n") | c.contains("\r"), delete_chars(c, "\r\n")).otherwise(c)
