"""Comma-separated fields with double-quote quoting, split on the JVM.

Splitting follows the usual CSV reading rules: a field that starts with a double
quote runs to the matching closing quote (``""`` inside stands for one quote) and
may hold commas; text after the closing quote up to the next comma is kept; an
unclosed quote runs to the end of the line; quotes inside an unquoted field are
plain characters. Possessive quantifiers keep the regular expressions linear.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scour.functions.text import col_of

# One field token after its leading comma: quoted (possibly unclosed) or plain.
_TOKEN = r'(?s),("(?:[^"]++|"")*+(?:"[^,]*+)?|[^,]*+)'
# Pieces of a quoted token: the quoted body and whatever follows the closing quote.
_QUOTED = r'(?s)^"((?:[^"]++|"")*+)(?:"(.*))?$'


def csv_fields(line: Column | str) -> Column:
    """Array of the CSV fields of ``line`` (quotes removed)."""
    tokens = F.regexp_extract_all(F.concat(F.lit(","), col_of(line)), F.lit(_TOKEN), 1)

    def unquote(token: Column) -> Column:
        body = F.replace(F.regexp_extract(token, _QUOTED, 1), F.lit('""'), F.lit('"'))
        rest = F.regexp_extract(token, _QUOTED, 2)
        return F.when(token.startswith('"'), F.concat(body, rest)).otherwise(token)

    return F.transform(tokens, unquote)


def plain_fields(line: Column | str, sep: str = ",") -> Column:
    """Array of fields split on ``sep`` with no quoting; trailing empty fields kept."""
    return F.split(col_of(line), "\\" + sep if sep in ".|^$*+?()[]{}\\" else sep, -1)
