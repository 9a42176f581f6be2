"""Strict JSON object extraction.

Spark's JSON reader is lenient at the top level: it stops after the first complete
value and ignores whatever follows, so ``{"a":1}}`` or ``{"a":1} junk`` would parse.
:func:`json_object` wraps the text as ``[text,{END:1}]`` and asks for an array of
objects. The text is exactly one JSON object only when the result has two elements
and the second is the end marker: trailing text either breaks the array or ends it
early, and a bare array, number, string or ``null`` is not an object element.
Single-quoted strings and NaN are refused, as in standard JSON.

Inside the object, a field declared as a struct is NULL unless its value is an
object; a field declared as text takes strings decoded (``\\uXXXX`` escapes
included), integers in their JSON spelling, and nested objects or arrays as JSON text.
An absent key or a JSON ``null`` gives NULL.

Spark would print other numbers anew (``1.50`` as ``1.5``), so they are parsed as marked
strings; :func:`field_text` takes the mark off.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scour.functions.text import col_of
from scour.operators.compute import with_computed

_END = "__scour_end_of_object__"

# A complete JSON number that Spark would print differently: one with a fraction or an exponent, or -0.
# It must stand as a value, so that marking it can't make broken JSON valid. Strings are matched
# first, and so skipped; the possessive loops need no stack, however long a string is.
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = (r"(?<![\w.+\-])(?:-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++(?:[eE][+\-]?[0-9]++)?|[eE][+\-]?[0-9]++)|-0)"
           r"(?=[ \t\r\n]*+[,\]}])")
# Two searches, the second only for texts with "-0", are faster than one for either.
_MAYBE_NUMBER, _MAYBE_ZERO = r"[0-9][.eE][0-9+\-]", "-0(?![0-9])"
_MARK = "\ufdd0number:"  # begins with a code point that no text may hold
_BREAK = "\x01"  # never occurs unescaped in valid JSON

STRICT_JSON = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowUnquotedControlChars": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowNumericLeadingZeros": "false",
}


def text_struct(keys: Sequence[str]) -> T.StructType:
    """A struct type with one text field per key."""
    return T.StructType([T.StructField(key, T.StringType()) for key in keys])


def _marked_numbers(text: Column) -> Column:
    """JSON text whose numbers that Spark would print anew are marked strings instead."""
    # An unmatched group is empty, so a string gets two breaks behind it and a number one on each side.
    split = F.regexp_replace(text, f"({_STRING})|({_NUMBER})", f"$1{_BREAK}$2{_BREAK}")
    whole = F.replace(split, F.lit(_BREAK * 2), F.lit(""))
    marked = F.regexp_replace(whole, f"{_BREAK}([^{_BREAK}]++){_BREAK}", f'"{_MARK}$1"')
    maybe = text.rlike(_MAYBE_NUMBER) | (text.contains("-0") & text.rlike(_MAYBE_ZERO))
    return F.when(maybe & ~text.contains(_BREAK), marked).otherwise(text)


def field_text(field: Column) -> Column:
    """A text field of a parsed object with its numbers, nested ones too, as they were written."""
    return F.when(field.contains(_MARK), F.regexp_replace(field, f'"?{_MARK}([^"]++)"?', "$1")).otherwise(field)


def parse_wrapped(text: Column | str, schema: T.StructType | Sequence[str]) -> Column:
    """Step one of :func:`with_json_object`: the raw parse of ``[text,{END:1}]``."""
    struct = schema if isinstance(schema, T.StructType) else text_struct(schema)
    element = T.StructType(list(struct.fields) + [T.StructField(_END, T.IntegerType())])
    wrapped = F.concat(F.lit("["), _marked_numbers(col_of(text)), F.lit(",{\"%s\":1}]" % _END))
    return F.from_json(wrapped, T.ArrayType(element), STRICT_JSON)


def object_of(parsed: Column, has_fields: bool = True) -> Column:
    """Step two of :func:`with_json_object`: the object, or NULL when the parse in
    ``parsed`` was not exactly one JSON object. Without fields, the result is just
    TRUE for an object."""
    first = parsed.getItem(0)
    ok = (F.size(parsed) == 2) & (parsed.getItem(1).getField(_END) == 1) & first.isNotNull()
    return F.when(ok, first.dropFields(_END) if has_fields else F.lit(True))


def with_json_object(df: DataFrame, text: Column | str, schema: T.StructType | Sequence[str],
                     name: str, only_if: Column | None = None) -> DataFrame:
    """Add column ``name``: the fields of ``schema`` when ``text`` is exactly one JSON
    object, else NULL. With ``only_if``, rows where it is not true are not parsed.

    The parse is produced by :func:`scour.operators.compute.with_computed`, so each
    line is parsed once however many fields, filters and checks read the result.
    """
    parsed = parse_wrapped(text, schema)
    if only_if is not None:
        parsed = F.when(only_if, parsed)
    has_fields = len(schema.fields if isinstance(schema, T.StructType) else schema) > 0
    tmp = f"__{name}_parsed"
    return with_computed(df, tmp, parsed).withColumn(name, object_of(F.col(tmp), has_fields)).drop(tmp)
