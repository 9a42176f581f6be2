"""Row filters and the per-rule audit counts that go with them.

Each rule is a named predicate that is true when a row *fails* it. One expression
(:func:`first_failing_rule`) names the first rule a row fails, so a filter and its
audit count share a single definition and a row dropped by an earlier rule is never
counted again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

Rule = tuple[str, Column]


def first_failing_rule(rules: Sequence[Rule]) -> Column:
    """Name of the first rule whose predicate is true, else NULL (the row is kept).

    A NULL predicate counts as passing.
    """
    expr = None
    for name, fails in rules:
        cond = F.coalesce(fails, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def count_missing(columns: Sequence[str | Column]) -> Column:
    """Number of NULL values among ``columns``."""
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    return sum((F.when(c.isNull(), 1).otherwise(0) for c in cols), F.lit(0))


def drop_sparse_rows(df: DataFrame, max_missing: int = 3, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with more than ``max_missing`` NULL fields; exactly ``max_missing`` stays."""
    cols = list(columns or df.columns)
    return df.na.drop(thresh=len(cols) - max_missing, subset=cols)


def require_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows missing any of ``columns``."""
    return df.na.drop(how="any", subset=list(columns))


def any_token(columns: Sequence[str | Column], tokens: Sequence[str] = ("", "null")) -> Column:
    """True when any of ``columns`` is NULL or exactly one of ``tokens``."""
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    out = F.lit(False)
    for c in cols:
        out = out | c.isNull() | c.isin(*tokens)
    return out


def any_contains(columns: Sequence[str | Column], text: str) -> Column:
    """True when any of ``columns`` contains ``text``."""
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    out = F.lit(False)
    for c in cols:
        out = out | F.coalesce(c.contains(text), F.lit(False))
    return out


def audit_counts(df: DataFrame, counters: Sequence[tuple[str, Column]]) -> DataFrame:
    """One row per counter: ``rule_order`` (1-based), ``rule`` and ``rows``.

    ``counters`` are (name, boolean column) pairs counted over ``df`` in one global
    aggregation, so every counter is present even when it is 0. Only one partial
    count per task crosses the shuffle.
    """
    wide = df.agg(*_counts(counters))
    pairs = ", ".join(f"{i + 1}, '{name}', c{i}" for i, (name, _) in enumerate(counters))
    return wide.selectExpr(f"stack({len(counters)}, {pairs}) as (rule_order, rule, rows)").select(
        F.col("rule_order").cast("int"), F.col("rule").cast("string"), F.col("rows").cast("bigint"))


def _counts(counters: Sequence[tuple[str, Column]]) -> list[Column]:
    return [F.count_if(F.coalesce(cond, F.lit(False))).alias(f"c{i}") for i, (_, cond) in enumerate(counters)]


def write_counted(df: DataFrame, path: str, counters: Sequence[tuple[str, Column]]) -> DataFrame:
    """Write ``df`` to the new Parquet folder ``path`` and return its :func:`audit_counts`, gathered in the same pass.

    The tasks that write the rows count them. Spark takes each task's part once, of rows and counts alike, however
    often the task is tried.
    """
    counted = Observation()
    df.observe(counted, *_counts(counters)).write.parquet(path)
    found = counted.get
    rows = [(i + 1, name, found.get(f"c{i}", 0)) for i, (name, _) in enumerate(counters)]
    return df.sparkSession.createDataFrame(rows, "rule_order int, rule string, rows bigint").coalesce(1)
