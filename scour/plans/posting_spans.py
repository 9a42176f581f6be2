"""Estimates for any span of load months from small monthly summaries.

Distinct companies and medians of months can't be added up. Sketches can be merged: one for companies (HyperLogLog) and one for
salary midpoints (KLL) is stored for each load month, some kilobytes each. Any span is then answered without the postings::

    posting_spans.store_summaries(posting_table.read_postings(spark, table, "2019-03-01"), summaries)   # only these months are replaced
    posting_spans.estimate_spans(spark.read.parquet(summaries))
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scour.plans import postings
from scour.plans.posting_reports import with_midpoint
from scour.plans.posting_table import load_month
from scour.session import new_work_path
from scour.sources.lines import read_table

COMPANY_BITS = 14  # 2 ** 14 registers: about 0.8% standard error
MIDPOINT_K = 1000  # ranks are off by about 0.3%


def summarize_months(rows: DataFrame) -> DataFrame:
    """One row per ``load_month`` of curated postings: their number and the sketches."""
    return with_midpoint(rows).groupBy("load_month").agg(
        F.count(F.lit(1)).alias("postings"), F.hll_sketch_agg("company_name", COMPANY_BITS).alias("companies"),
        F.count("salary_midpoint").alias("known"), F.kll_sketch_agg_bigint("salary_midpoint", F.lit(MIDPOINT_K)).alias("midpoints"))


def store_summaries(rows: DataFrame, path: str) -> None:
    """Store the summaries of all months of ``rows`` in the table at ``path``, in place of older ones of these months; others stay.

    ``rows`` must hold all postings of their months.
    """
    (summarize_months(rows).repartition(1, "load_month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("load_month").parquet(path))


def estimate_spans(summaries: DataFrame) -> DataFrame:
    """For each pair of months: postings, estimated distinct companies and median salary midpoint from the first through the last."""
    of_each = summaries.withColumn("months", summaries.agg(F.collect_set("load_month")).scalar())
    of_first = of_each.select("*", F.explode(F.filter("months", lambda m: m <= F.col("load_month"))).alias("from_month"))
    of_both = of_first.select("*", F.explode(F.filter("months", lambda m: m >= F.col("load_month"))).alias("to_month"))
    merged = of_both.groupBy("from_month", "to_month").agg(
        F.sum("postings").alias("postings"), F.hll_union_agg("companies").alias("companies"),
        F.sum("known").alias("known"), F.kll_merge_agg_bigint("midpoints").alias("midpoints"))
    return merged.select("from_month", "to_month", "postings", F.hll_sketch_estimate("companies").alias("approx_companies"),
                         F.when(F.col("known") > 0, F.kll_sketch_get_quantile_bigint("midpoints", F.lit(0.5))).alias("median_midpoint"))


def posting_spans_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimates for all spans of load months of the dump, from summaries stored on the way."""
    rows = postings.curated_postings(read_table(spark, root, postings.TABLE), "company_name", "salary_range", "loaded_at")
    path = new_work_path(spark, "monthly-summaries")
    store_summaries(rows.withColumn("load_month", load_month()), path)
    return estimate_spans(spark.read.schema("postings bigint, companies binary, known bigint, midpoints binary, load_month date").parquet(path))
