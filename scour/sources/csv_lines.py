"""Comma-separated tables held as line tables.

:func:`split_csv_lines` names the fields of each line and classifies it, so that
header lines (wherever files were concatenated), empty lines and lines with the
wrong number of fields can be skipped, counted or quarantined by rule instead of
failing a job or shifting columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scour.functions.csv import csv_fields, plain_fields
from scour.operators.compute import with_computed, with_computed_columns

BOM = "﻿"


def split_csv_lines(lines: DataFrame, columns: Sequence[str], header_label: str | None = None,
                    null_token: str | None = "NULL", quoted: bool = True, strip_bom: bool = False,
                    empty_as_null: bool = False) -> DataFrame:
    """Add ``kind`` (empty, header, malformed or data), ``field_count`` and one text
    column per name in ``columns`` (set for data lines only).

    ``quoted`` splits with double-quote quoting, otherwise on every comma. A line is
    a header when its first field equals ``header_label``; data lines must have
    exactly ``len(columns)`` fields. A field equal to ``null_token`` becomes NULL, and
    with ``empty_as_null`` so does ''. ``strip_bom`` removes one leading U+FEFF first.
    """
    text = F.coalesce(F.col("line"), F.lit(""))
    if strip_bom:
        text = F.when(text.startswith(BOM), F.substring(text, 2, 1 << 30)).otherwise(text)
    df = with_computed(lines, "_text", text)
    split = csv_fields(F.col("_text")) if quoted else plain_fields(F.col("_text"), ",")
    df = with_computed(df, "_fields", split)
    count = F.size(F.col("_fields"))
    kind = F.when(F.col("_text") == "", "empty")
    if header_label is not None:
        kind = kind.when(F.get(F.col("_fields"), 0) == header_label, "header")
    kind = kind.when(count != len(columns), "malformed").otherwise("data")
    named = []
    for i, name in enumerate(columns):
        value = F.get(F.col("_fields"), i)
        if null_token is not None:
            value = F.when(value != null_token, value)
        if empty_as_null:
            value = F.nullif(value, F.lit(""))
        named.append(F.when(F.col("kind") == "data", value).alias(name))
    df = df.withColumn("kind", kind).withColumn("field_count", count.cast("int"))
    keep = [c for c in df.columns if c not in ("_fields", "_text")]
    return with_computed_columns(df, named, keep)
