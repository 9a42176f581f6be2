"""Reports over curated postings: per city, company, month, skill and salary.

Each report asks :func:`scour.plans.postings.curated_postings` for just the columns
it needs, so the shuffle that takes each line once carries only those, and the
grouping shuffle carries only partial aggregates. Identical postings reposted on
other lines count again.

Reports with the argument ``curated`` also run from postings curated before, such as those of
:func:`scour.plans.posting_table.read_postings`; ``root`` is not read then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scour.functions.numbers import digits_value, range_bounds, range_midpoint
from scour.functions.tags import split_tags
from scour.functions.text import strip_blanks, strip_line_breaks
from scour.operators.reports import total
from scour.plans import postings, results
from scour.plans.skills import BIG_DATA_KEYWORD
from scour.sources.lines import read_table


def _curated(spark: SparkSession, root: str, *columns: str, curated: DataFrame | None = None) -> DataFrame:
    if curated is not None:
        return curated.select(*(columns or postings.CURATED_COLUMNS))
    return postings.curated_postings(read_table(spark, root, postings.TABLE), *columns)


def postings_per_city(spark: SparkSession, root: str, curated: DataFrame | None = None) -> DataFrame:
    """Postings and advertised headcount per city (unknown headcounts counted apart)."""
    rows = _curated(spark, root, "city", "headcount", curated=curated).withColumn("n", digits_value(F.col("headcount")))
    return rows.groupBy("city").agg(
        F.count(F.lit(1)).alias("postings"),
        total("n").alias("headcount_total"),
        F.count_if(F.col("n").isNull()).alias("headcount_unknown"))


def company_posting_counts(spark: SparkSession, root: str, curated: DataFrame | None = None) -> DataFrame:
    """Postings, distinct cities and advertised headcount per company."""
    rows = _curated(spark, root, "company_name", "city", "headcount", curated=curated)
    rows = rows.withColumn("n", digits_value(F.col("headcount")))
    return rows.groupBy("company_name").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_distinct("city").alias("city_count"),
        total("n").alias("headcount_total"))


def postings_per_month(spark: SparkSession, root: str, curated: DataFrame | None = None) -> DataFrame:
    """Postings per calendar month of the posting date; undated postings form one row."""
    rows = _curated(spark, root, "title", "posted_on", curated=curated)
    return rows.groupBy(F.trunc("posted_on", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_if(F.col("title").contains(BIG_DATA_KEYWORD)).alias("big_data_postings"))


def with_midpoint(rows: DataFrame) -> DataFrame:
    return rows.withColumn("salary_midpoint", range_midpoint(F.col("salary_range")))


def salary_midpoint(spark: SparkSession, root: str, curated: DataFrame | None = None) -> DataFrame:
    """Each curated posting's truncated salary midpoint."""
    rows = _curated(spark, root, "title", "company_name", "city", "salary_range", curated=curated)
    return with_midpoint(rows)


def salary_midpoint_by_city(spark: SparkSession, root: str, curated: DataFrame | None = None) -> DataFrame:
    """Count, mean, minimum and maximum salary midpoint per city."""
    rows = with_midpoint(_curated(spark, root, "city", "salary_range", curated=curated))
    rows = rows.filter(F.col("salary_midpoint").isNotNull())
    return rows.groupBy("city").agg(
        F.count(F.lit(1)).alias("postings"),
        F.avg("salary_midpoint").alias("avg_midpoint"),
        F.min("salary_midpoint").alias("min_midpoint"),
        F.max("salary_midpoint").alias("max_midpoint"))


def salary_midpoint_by_skill(spark: SparkSession, root: str, curated: DataFrame | None = None) -> DataFrame:
    """Postings naming each tag (once per posting) and their mean salary midpoint."""
    rows = with_midpoint(_curated(spark, root, "skills", "salary_range", curated=curated))
    rows = rows.filter(F.col("salary_midpoint").isNotNull())
    tagged = rows.select("salary_midpoint", F.explode(F.array_distinct(split_tags(F.col("skills")))).alias("tag"))
    return tagged.groupBy("tag").agg(F.count(F.lit(1)).alias("postings"),
                                     F.avg("salary_midpoint").alias("avg_midpoint"))


def postings_distinct(spark: SparkSession, root: str, curated: DataFrame | None = None) -> DataFrame:
    """Curated postings equal in all eleven columns collapsed, with their copies."""
    rows = _curated(spark, root, curated=curated)
    return rows.groupBy(*postings.CURATED_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def distinct_companies_per_city_approx(spark: SparkSession, root: str, rsd: float = 0.01, curated: DataFrame | None = None) -> DataFrame:
    """Exact postings and an estimate of distinct companies per city.

    The estimate is a HyperLogLog++ sketch per city (``rsd`` relative standard
    deviation), so its memory does not grow with the number of companies.
    """
    rows = _curated(spark, root, "city", "company_name", curated=curated)
    return rows.groupBy("city").agg(
        F.count(F.lit(1)).alias("postings"),
        F.approx_count_distinct("company_name", rsd).alias("approx_companies"))


def salary_midpoint_quantiles_approx(spark: SparkSession, root: str, accuracy: int = 10000, curated: DataFrame | None = None) -> DataFrame:
    """Median and 90th percentile salary midpoint per city, from a quantile sketch.

    Each reported value is one of the city's midpoints whose rank is within
    1/``accuracy`` of the asked quantile.
    """
    rows = with_midpoint(_curated(spark, root, "city", "salary_range", curated=curated))
    rows = rows.filter(F.col("salary_midpoint").isNotNull())
    q = F.percentile_approx("salary_midpoint", [0.5, 0.9], accuracy)
    return rows.groupBy("city").agg(F.count(F.lit(1)).alias("postings"), q.alias("q")).select(
        "city", "postings", F.col("q")[0].alias("median_midpoint"), F.col("q")[1].alias("p90_midpoint"))


def salary_midpoint_by_title(spark: SparkSession, root: str, curated: DataFrame | None = None) -> DataFrame:
    """Salary midpoints per posting title: count, mean, exact median, spread and range.

    The title is the strongest predictor of salary in the postings, so this is the
    first table to read when pricing a role. The median is exact (Spark keeps a count
    per distinct midpoint of each title, bounded by the salary range, not the rows).
    """
    rows = with_midpoint(_curated(spark, root, "title", "salary_range", curated=curated))
    rows = rows.filter(F.col("salary_midpoint").isNotNull())
    return rows.groupBy("title").agg(
        F.count(F.lit(1)).alias("postings"),
        F.avg("salary_midpoint").alias("avg_midpoint"),
        F.median("salary_midpoint").alias("median_midpoint"),
        F.stddev_samp("salary_midpoint").alias("stddev_midpoint"),
        F.min("salary_midpoint").alias("min_midpoint"),
        F.max("salary_midpoint").alias("max_midpoint"))


def posting_load_delay(spark: SparkSession, root: str, late_after_days: int = 30) -> DataFrame:
    """How long postings take to arrive: days from the normalized posting date to the
    load time of the posting's line, per month of loading.

    Per load month: postings with a date, their mean and largest delay in days, and
    how many arrived more than ``late_after_days`` after being posted. Undated
    postings are counted apart.
    """
    lines = read_table(spark, root, postings.TABLE)
    rows = postings.curated_postings(lines, "posted_on", "loaded_at")
    delay = F.datediff(F.to_date("loaded_at"), F.col("posted_on"))
    return rows.groupBy(F.trunc(F.to_date("loaded_at"), "month").alias("load_month")).agg(
        F.count(F.col("posted_on")).alias("dated_postings"),
        F.count_if(F.col("posted_on").isNull()).alias("undated_postings"),
        F.avg(delay).alias("avg_delay_days"),
        F.max(delay).alias("max_delay_days"),
        F.count_if(delay > late_after_days).alias("late_postings"))


POSITION = ("company_name", "city", "title")


def positions_both_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Each position (company, city, title) of either feed: its postings per feed and its pay span over both.

    Line breaks and outer blanks don't tell positions apart. Only salary texts of two
    numbers joined by '-' count for the span.
    """
    dump = _curated(spark, root, *POSITION, "salary_range").withColumn("in_dump", F.lit(True))
    feed = results.flattened_results(read_table(spark, root, results.TABLE))
    rows = dump.unionByName(feed.select(*POSITION, "salary_range", F.lit(False).alias("in_dump")))
    low, high = range_bounds("salary_range")
    keys = [strip_blanks(strip_line_breaks(F.col(c))).alias(c) for c in POSITION]
    return rows.select(*keys, "in_dump", F.least(low, high).alias("low"), F.greatest(low, high).alias("high")).groupBy(
        *POSITION).agg(F.count_if("in_dump").alias("feed_b_postings"),
                       F.count_if(~F.col("in_dump")).alias("feed_a_postings"),
                       F.min("low").alias("salary_low"), F.max("high").alias("salary_high"))


def skills_asked_together(spark: SparkSession, root: str, curated: DataFrame | None = None) -> DataFrame:
    """Pairs of skill tags that postings name together, and how much more often than by chance.

    ``lift`` compares the postings naming both with what independent tags would give. Postings
    are first counted by their set of tags, so that each set gives its pairs once.
    """
    tags = F.array_sort(F.array_distinct(split_tags("skills")))
    sets = _curated(spark, root, "skills", curated=curated).groupBy(tags.alias("tags")).agg(F.count(F.lit(1)).alias("n"))
    all_postings = sets.agg(F.sum("n")).scalar().cast("double")

    first = sets.select("tags", "n", F.posexplode("tags").alias("place", "tag_a"))
    later = F.explode(F.slice("tags", F.col("place") + 2, F.size("tags")))
    pairs = first.select("tag_a", "n", later.alias("tag_b")).groupBy("tag_a", "tag_b").agg(F.sum("n").alias("both_count"))
    counts = sets.select("n", F.explode("tags").alias("tag")).groupBy("tag").agg(F.sum("n").alias("count"))
    both = (pairs.join(counts.select(F.col("tag").alias("tag_a"), F.col("count").alias("a_count")), "tag_a")
            .join(counts.select(F.col("tag").alias("tag_b"), F.col("count").alias("b_count")), "tag_b"))
    lift = F.col("both_count") * all_postings / (F.col("a_count").cast("double") * F.col("b_count"))
    return both.select("tag_a", "tag_b", "both_count", "a_count", "b_count", lift.alias("lift"))


def position_pay_changes(spark: SparkSession, root: str, curated: DataFrame | None = None) -> DataFrame:
    """The days on which a position (company, city, title) was posted with other pay than on the day before that it was posted.

    Pay on a day spans from the smallest to the largest bound of its postings. Postings are reduced to one row per position and day
    inside each task before days are compared.
    """
    rows = _curated(spark, root, *POSITION, "posted_on", "salary_range", curated=curated).filter(F.col("posted_on").isNotNull())
    low, high = range_bounds("salary_range")
    days = (rows.select(*POSITION, "posted_on", F.least(low, high).alias("low"), F.greatest(low, high).alias("high"))
            .filter(F.col("low").isNotNull()).groupBy(*POSITION, "posted_on").agg(F.min("low").alias("low"), F.max("high").alias("high")))
    in_time = Window.partitionBy(*POSITION).orderBy("posted_on")
    before = [F.lag(c).over(in_time).alias(f"previous_{name}") for c, name in (("posted_on", "on"), ("low", "low"), ("high", "high"))]
    changed = (F.col("low") != F.col("previous_low")) | (F.col("high") != F.col("previous_high"))
    return days.select("*", *before).filter(changed).select(*POSITION, "posted_on", "previous_on", "previous_low", "previous_high", "low", "high")
