"""Reading input tables, storing intermediate ones, and keeping column names apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scour.session import new_work_path

# White space as ASCII text has it: blank, tab, line feed, vertical tab, form feed, return.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    Later steps then start from files that outlive any executor.
    """
    path = new_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


ROW = "stored row"


def keyed(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` stored with a number for each row in the column ``ROW``, which tells apart rows that repeat or lack a ``doc_id``."""
    return stored(docs.select("*", F.monotonically_increasing_id().alias(ROW)), name)


def chosen_rows(docs: DataFrame, groups: DataFrame, group: str, *merit: Column) -> DataFrame:
    """One row of :func:`keyed` ``docs`` for each ``group``: the most ``merit``, then the smallest ``doc_id``, nulls last.

    ``groups`` names rows by their number, as ``doc_id``.
    """
    order = F.struct(*merit, docs["doc_id"].isNotNull(), -docs["doc_id"].cast("long"), -docs[ROW])
    best = (docs.select(ROW, order.alias("order")).join(groups.select(F.col("doc_id").alias(ROW), group), ROW)
            .groupBy(group).agg(F.max_by(ROW, "order").alias(ROW)))
    return docs.join(best.select(ROW), ROW, "left_semi").select(*[docs[f"`{c}`"] for c in docs.columns if c != ROW])


def other_columns(df: DataFrame, *made: str) -> list[Column]:
    """The columns of ``df`` but those that a result names itself (in any letter case)."""
    names = {m.lower() for m in made}
    return [df[f"`{c}`"] for c in df.columns if c.lower() not in names]


def whole_text(df: DataFrame, column: str = "text") -> Column:
    """The text, empty where it is null."""
    return F.coalesce(df[column], F.lit(""))
