"""Columns computed once per row.

Catalyst pushes a filter below the projections that define its columns by
substituting their expressions, and it may inline a projection into the next one.
For an expensive expression (a JSON parse, a CSV split) read by many later
expressions, that means evaluating it again for every use. Producing the
value through a one-row generator (``inline(array(struct(expr)))``) stops both:
filters and projections above see a plain column, so the expression runs once per
row, inside the same pipelined stage.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def computed(columns: list[Column]) -> Column:
    """A generator column producing ``columns`` (aliased expressions) once per row;
    select it beside the columns to keep."""
    return F.inline(F.array(F.struct(*columns)))


def with_computed(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """``df`` plus column ``name`` = ``expr``, evaluated exactly once per row."""
    return df.select("*", computed([expr.alias(name)]))


def with_computed_columns(df: DataFrame, columns: list[Column], keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns of ``df`` (default all) plus ``columns`` (aliased Column
    expressions), all evaluated exactly once per row behind one generator."""
    kept = list(df.columns if keep is None else keep)
    return df.select(*kept, computed(columns))


def each_text(texts: Sequence[Column], change: Callable[[Column], Column]) -> Column:
    """An array of ``texts``, each changed alike.

    Written out column by column, a change to a dozen fields becomes one Java method of more than 8000 bytes, which
    the JVM never compiles to machine code. Here it is one small expression, whatever the number of fields.
    """
    return F.transform(F.array(*texts), change)


def items(array: str, names: Sequence[str]) -> list[Column]:
    """The items of column ``array`` as columns ``names``."""
    return [F.col(array)[i].alias(name) for i, name in enumerate(names)]
