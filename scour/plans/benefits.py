"""Benefit rolls: headerless comma-separated welfare payment lists.

Each file starts with a UTF-8 byte-order mark. A record has 11 fields: record id,
district (sometimes blank), street, community, household head, member name, a
partly masked ID number, person category, health status, record date
(``yyyy/M/d``) and amount in yuan (sometimes blank). There is no quoting.
Payout rolls have a household id before these fields.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scour.functions.dates import parse_slash_date
from scour.functions.numbers import digits_value
from scour.operators.reports import total
from scour.sources.csv_lines import split_csv_lines
from scour.sources.lines import LINE_KEY, once_per_line, read_table

TABLE = "benefit_roll_lines"
ROLL_COLUMNS = ["record_id", "district", "street", "community", "household_head", "member_name",
                "masked_id", "person_category", "health_status", "record_date", "amount"]
NUMBERS = ("household_id", "record_id", "amount")
HOUSEHOLD_TABLE = "benefit_household_lines"
# Health statuses that mark a disability contain this word ("disability").
DISABILITY_MARK = "残疾"


def _typed(column: str) -> Column:
    field = F.col(f"_{column}")
    if column in NUMBERS:
        return digits_value(field)
    return parse_slash_date(field) if column == "record_date" else F.nullif(field, F.lit(""))


def load_roll(lines: DataFrame, columns: Sequence[str] = ROLL_COLUMNS, keep_key: bool = False) -> DataFrame:
    """Typed roll records from raw lines, each line once.

    One leading byte-order mark is removed, empty lines are skipped, and lines that
    do not split into exactly as many fields as ``columns`` are dropped. Ids and amounts must be 1-18
    ASCII digits; blank texts become NULL; dates must exist.
    """
    rows = split_csv_lines(lines, [f"_{c}" for c in columns], quoted=False, null_token=None,
                           strip_bom=True).filter(F.col("kind") == "data")
    typed = rows.select(*LINE_KEY, *[_typed(c).alias(c) for c in columns])
    return once_per_line(typed, *columns, keep_key=keep_key)


def _roll(spark: SparkSession, root: str) -> DataFrame:
    return load_roll(read_table(spark, root, TABLE))


def benefit_roll_load(spark: SparkSession, root: str) -> DataFrame:
    """Benefit-roll lines as typed records; a record entered twice gives two rows."""
    return _roll(spark, root)


def benefit_amount_by_district(spark: SparkSession, root: str) -> DataFrame:
    """Records, total amount and records without an amount per district (blank
    districts form one group)."""
    return _roll(spark, root).groupBy("district").agg(
        F.count(F.lit(1)).alias("records"),
        total("amount").alias("amount_total"),
        F.count_if(F.col("amount").isNull()).alias("amount_missing"))


def benefit_roll_repeated_records(spark: SparkSession, root: str) -> DataFrame:
    """Record ids found on more than one row, and whether all those rows agree.

    Rows agree when the smallest and largest whole row of the id are the same
    (NULL equal to NULL), so no group is ever gathered in one place.
    """
    rows = _roll(spark, root).filter(F.col("record_id").isNotNull())
    whole = F.struct(*[F.col(c) for c in ROLL_COLUMNS])
    grouped = rows.groupBy("record_id").agg(F.count(F.lit(1)).alias("copies"),
                                            F.min(whole).alias("lo"), F.max(whole).alias("hi"))
    return grouped.filter(F.col("copies") > 1).select(
        "record_id", "copies", F.col("lo").eqNullSafe(F.col("hi")).alias("identical"))


def benefit_roll_report(spark: SparkSession, root: str) -> DataFrame:
    """Payout summary per district and person category.

    Rows entered twice (equal in every field) are paid once, so they count once.
    Per (district, person_category): records, people (distinct masked IDs),
    households (distinct street, community and household head), amount_total,
    avg_amount (over records with an amount), disability_records (health status
    naming a disability), and the first and last record_date.
    """
    roll = _roll(spark, root).distinct()
    household = F.struct("street", "community", "household_head")
    return roll.groupBy("district", "person_category").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("masked_id").alias("people"),
        F.count_distinct(household).alias("households"),
        total("amount").alias("amount_total"),
        F.avg("amount").alias("avg_amount"),
        F.count_if(F.coalesce(F.col("health_status").contains(DISABILITY_MARK), F.lit(False)))
        .alias("disability_records"),
        F.min("record_date").alias("first_record_date"),
        F.max("record_date").alias("last_record_date"))


def paid_spans(payments: DataFrame) -> DataFrame:
    """Unbroken runs of calendar months in which each household was paid.

    ``payments`` are payout records with the ``file_name`` and ``byte_offset`` of their lines; those without a household or
    date don't count, and records equal in every field were entered twice but paid once. ``missing_months`` is the gap since
    the household's run before, ``double_months`` counts months in which someone was paid twice, ``moves`` those in which the
    household's last line names another street or community than in the month paid before.

    Payments are reduced to one row per household and month inside each task before months are compared.
    """
    fields = [c for c in payments.columns if c not in LINE_KEY]
    paid = (payments.filter(F.col("household_id").isNotNull() & F.col("record_date").isNotNull())
            .groupBy(*fields).agg(F.max(F.struct(*LINE_KEY)).alias("place")))
    people = (paid.groupBy("household_id", F.trunc("record_date", "month").alias("month"), "member_name", "masked_id")
              .agg(F.count(F.lit(1)).alias("payments"), total("amount").alias("amount"), F.max("place").alias("place"),
                   F.max_by(F.struct("street", "community"), "place").alias("home")))
    months = people.groupBy("household_id", "month").agg(
        (F.max("payments") > 1).alias("is_double"), total("amount").alias("amount"), F.max_by("home", "place").alias("home"))

    in_time = Window.partitionBy("household_id").orderBy("month")
    gap = F.months_between("month", F.lag("month").over(in_time)).cast("long") - 1
    moved = F.lag("month").over(in_time).isNotNull() & ~F.col("home").eqNullSafe(F.lag("home").over(in_time))
    compared = months.select("*", gap.alias("gap"), moved.alias("moved"))
    run = F.count_if(F.col("gap").isNull() | (F.col("gap") > 0)).over(in_time)
    return compared.withColumn("run", run).groupBy("household_id", "run").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"),
        F.nullif(F.max("gap"), F.lit(0)).alias("missing_months"), F.count_if("is_double").alias("double_months"),
        F.count_if("moved").alias("moves"), total("amount").alias("amount_total")).drop("run")


def household_paid_spans(spark: SparkSession, root: str) -> DataFrame:
    """The spans of months in which each household was paid, with gaps, double payments and moves."""
    return paid_spans(load_roll(read_table(spark, root, HOUSEHOLD_TABLE), ["household_id", *ROLL_COLUMNS], keep_key=True))
