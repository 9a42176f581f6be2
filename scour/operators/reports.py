"""Grouped reports: counts, totals, means and orderings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def total(value: str) -> Column:
    """Sum of counts or amounts that aren't negative, missing ones as 0; NULL when it exceeds 64 bits."""
    return F.try_sum(F.coalesce(F.col(value), F.lit(0)))


def group_count_sum(df: DataFrame, keys: Sequence[str], value: str,
                    count_name: str = "row_count", sum_name: str = "value_total") -> DataFrame:
    """Row count and total of ``value`` per key; duplicate rows count again."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name), total(value).alias(sum_name))


def group_mean(df: DataFrame, keys: Sequence[str], value: str, name: str = "mean") -> DataFrame:
    """Unweighted mean of the non-NULL ``value`` per key, as a double.

    Decimal values are summed exactly; the sum and the count meet as doubles in one
    division at the end, so the mean does not depend on the order rows arrive in.
    """
    return df.groupBy(*keys).agg((F.sum(value).cast("double") / F.count(value).cast("double")).alias(name))


def value_counts(df: DataFrame, column: str, name: str = "count", keys: Sequence[str] = ()) -> DataFrame:
    """Occurrences of each value of ``column`` (within each of ``keys``)."""
    return df.groupBy(*keys, column).agg(F.count(F.lit(1)).alias(name))


def sort_by_measure(df: DataFrame, measure: str, tie_break: Sequence[str]) -> DataFrame:
    """All rows by ``measure`` descending, ties by ``tie_break`` ascending."""
    return df.orderBy(F.col(measure).desc(), *[F.col(c).asc() for c in tie_break])


def sort_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows by ``keys`` ascending, in binary (code-point) order."""
    return df.orderBy(*[F.col(k).asc() for k in keys])
