"""Skill tags from comma-separated lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scour.functions.text import ASCII_BLANKS, col_of


def split_tags(c: Column | str, keep_empty: bool = False) -> Column:
    """Array of tags: split on the ASCII comma only (a full-width '，' does not split),
    strip U+0000-U+0020 from both ends, lower-case by Unicode rules, and drop empty
    pieces unless ``keep_empty``. Repeats within one list are kept."""
    pieces = F.transform(F.split(col_of(c), ",", -1), lambda x: F.lower(F.btrim(x, F.lit(ASCII_BLANKS))))
    return pieces if keep_empty else F.filter(pieces, lambda x: x != "")
