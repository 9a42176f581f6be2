"""Hotel exports: comma-separated files of 26 fields with a header line.

Lines are split as CSV (double quotes enclose a field that may hold commas). Empty
lines and header lines (first field ``SEQ``, wherever they occur, since exports
get concatenated) are skipped; any other line is a data line, malformed unless it
has exactly 26 fields. Only the exact text ``NULL`` means missing; '' and ``null``
are values, and nothing is trimmed.

Reports built on the data lines:

* ``hotels_drop_sparse``: rows with at most three missing fields;
* ``hotels_require_ratings``: rows with a star level, a score and a review count;
* ``city_capacity``: hotels and rooms per (province, city), and its rankings;
* ``province_rejection_rate``: mean direct-sale rejection rate per province;
* ``hotel_rate_flag_check``: rows whose at-most-city-average flag is wrong;
* ``hotel_current_snapshot``: the latest exported row of every hotel;
* ``hotel_history``: every version of each hotel's row, with its time span;
* ``hotel_ratings_by_star``: scores and reviews of current hotels per star level;
* ``hotel_room_subtotals``: hotels and rooms by place, with all subtotals;
* ``hotel_city_figures_by_day``: each row's city figures as they stood on its crawl day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scour.functions.numbers import digits_value, percent_fraction
from scour.operators.quality import (audit_counts, count_missing, drop_sparse_rows, first_failing_rule,
                                     require_columns, write_counted)
from scour.operators.reports import group_count_sum, group_mean, sort_by_keys, sort_by_measure, total
from scour.operators.strict import stop_at
from scour.session import new_work_path
from scour.sources.csv_lines import split_csv_lines
from scour.sources.delimited import format_fixed, read_delimited, write_delimited, write_report
from scour.sources.lines import LINE_KEY, once_per_line, read_table

TABLE = "hotel_export_lines"

# The export's header labels, in field order, with our column names.
HOTEL_FIELDS = [
    ("SEQ", "seq"),
    ("酒店", "hotel_name"),
    ("国家", "country"),
    ("省份", "province"),
    ("城市", "city"),
    ("商圈", "business_district"),
    ("星级", "star_level"),
    ("业务部门", "business_unit"),
    ("房间数", "room_count"),
    ("图片数", "picture_count"),
    ("评分", "score"),
    ("评论数", "review_count"),
    ("城市平均实住间夜", "city_avg_stayed_nights"),
    ("酒店总订单", "total_orders"),
    ("酒店总间夜", "total_nights"),
    ("酒店实住订单", "stayed_orders"),
    ("酒店实住间夜", "stayed_nights"),
    ("酒店直销订单", "direct_orders"),
    ("酒店直销间夜", "direct_nights"),
    ("酒店直销实住订单", "direct_stayed_orders"),
    ("酒店直销实住间夜", "direct_stayed_nights"),
    ("酒店直销拒单", "direct_rejections"),
    ("酒店直销拒单率", "direct_rejection_rate"),
    ("城市直销订单", "city_direct_orders"),
    ("城市直销拒单率", "city_direct_rejection_rate"),
    ("拒单率是否小于等于直销城市均值", "rate_at_most_city_avg"),
]
HOTEL_COLUMNS = [name for _, name in HOTEL_FIELDS]
HEADER_LABEL = HOTEL_FIELDS[0][0]
NULL_TOKEN = "NULL"
MAX_MISSING = 3
RATING_COLUMNS = ("star_level", "score", "review_count")
CAPACITY_SCHEMA = "province string, city string, hotel_count bigint, room_total bigint"

# ---------------------------------------------------------------- stages (narrow)

def split_hotel_lines(lines: DataFrame) -> DataFrame:
    """Add ``kind`` (empty, header, malformed or data), ``field_count`` and the 26
    named fields (data lines only; NULL where the field is exactly 'NULL')."""
    return split_csv_lines(lines, HOTEL_COLUMNS, header_label=HEADER_LABEL, null_token=NULL_TOKEN)


def hotel_rows(lines: DataFrame, bad: Column | None = None) -> DataFrame:
    """Data lines with exactly 26 fields (not yet taken once per line). Rows that are ``bad`` (see :func:`stop_at`) stop the job."""
    rows = split_hotel_lines(lines)
    if bad is not None:
        rows = stop_at(rows, bad, "kind")
    return rows.filter(F.col("kind") == "data")


def missing_count() -> Column:
    return count_missing(HOTEL_COLUMNS)


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TABLE)


def _once(df: DataFrame, *columns) -> DataFrame:
    return once_per_line(df, *columns)


# ---------------------------------------------------------------- parse and quarantine

def hotel_export_parse(spark: SparkSession, root: str) -> DataFrame:
    """Every data line with exactly 26 fields, as text, with provenance and load time."""
    return once_per_line(hotel_rows(_lines(spark, root)), "loaded_at", *HOTEL_COLUMNS, keep_key=True)


def hotel_export_malformed(spark: SparkSession, root: str) -> DataFrame:
    """Data lines that do not split into exactly 26 fields."""
    bad = split_hotel_lines(_lines(spark, root)).filter(F.col("kind") == "malformed")
    return once_per_line(bad, "field_count", "line", keep_key=True)


# ---------------------------------------------------------------- row filters and audits

def sparse_rule() -> Column:
    return first_failing_rule([("malformed", F.col("kind") == "malformed"),
                               ("sparse", missing_count() > MAX_MISSING)])


def _ratings_rule() -> Column:
    return first_failing_rule([("malformed", F.col("kind") == "malformed"),
                               ("missing_ratings", F.greatest(*[F.col(c).isNull() for c in RATING_COLUMNS]))])


def kept_sparse_rows(lines: DataFrame, bad: Column | None = None) -> DataFrame:
    """:func:`hotel_rows` with at most three missing fields."""
    return drop_sparse_rows(hotel_rows(lines, bad), MAX_MISSING, HOTEL_COLUMNS)


def hotels_drop_sparse(spark: SparkSession, root: str) -> DataFrame:
    """Data lines of 26 fields with at most three 'NULL' fields, as 26 text columns."""
    return _once(kept_sparse_rows(_lines(spark, root)), *HOTEL_COLUMNS)


def _audit_counters(rule: str, reject_names: tuple[str, ...]) -> list[tuple[str, Column]]:
    data, r = F.col("kind") != "header", F.col(rule)
    return ([("header", ~data), ("data_lines", data)] + [(name, data & (r == name)) for name in reject_names]
            + [("kept", data & r.isNull())])


def _audit(lines: DataFrame, rule: Column, reject_names: tuple[str, ...]) -> DataFrame:
    staged = split_hotel_lines(lines).filter(F.col("kind") != "empty")
    per_line = _once(staged, "kind", F.when(F.col("kind") != "header", rule).alias("rule"))
    return audit_counts(per_line, _audit_counters("rule", reject_names))


def hotels_drop_sparse_audit(spark: SparkSession, root: str) -> DataFrame:
    """Header lines skipped, data lines, and those rejected (malformed, sparse) or kept."""
    return _audit(_lines(spark, root), sparse_rule(), ("malformed", "sparse"))


def hotels_require_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Data lines of 26 fields that have a star level, a score and a review count."""
    rows = require_columns(hotel_rows(_lines(spark, root)), RATING_COLUMNS)
    return _once(rows, *HOTEL_COLUMNS)


def hotels_require_ratings_audit(spark: SparkSession, root: str) -> DataFrame:
    """Header lines skipped, data lines, and those rejected (malformed, missing
    ratings) or kept."""
    return _audit(_lines(spark, root), _ratings_rule(), ("malformed", "missing_ratings"))


def hotels_sparse_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Data lines that hotels_drop_sparse rejects, with the reason and the counts."""
    staged = split_hotel_lines(_lines(spark, root)).filter(F.col("kind").isin("data", "malformed"))
    staged = staged.withColumn("reason", sparse_rule()).filter(F.col("reason").isNotNull())
    return once_per_line(staged, "line", "reason", "field_count",
                         F.when(F.col("kind") == "data", missing_count()).cast("int").alias("missing_count"),
                         keep_key=True)


# ---------------------------------------------------------------- capacity

def capacity_by_city(lines: DataFrame, bad: Column | None = None) -> DataFrame:
    """Hotel rows and room total per (province, city), as exact text.

    Rows need a province, a city and an all-digit room count; repeated lines and
    later exports of a hotel count again. Each line is taken once over just the
    three fields it contributes, and only partial sums cross the second shuffle.
    """
    return total_rooms(hotel_rows(lines, bad))


def total_rooms(rows: DataFrame) -> DataFrame:
    """:func:`capacity_by_city` of hotel rows."""
    rows = rows.select(*LINE_KEY, "province", "city", digits_value(F.col("room_count")).alias("rooms"))
    rows = rows.filter(F.col("province").isNotNull() & F.col("city").isNotNull()
                       & F.col("rooms").isNotNull())
    once = _once(rows, "province", "city", "rooms")
    return group_count_sum(once, ["province", "city"], "rooms", "hotel_count", "room_total")


def _uncounted_rooms() -> Column:
    return (F.col("kind") == "malformed") | (
        F.col("province").isNotNull() & F.col("city").isNotNull() & F.col("room_count").isNotNull() & digits_value("room_count").isNull())


def uncounted_room_lines(lines: DataFrame) -> DataFrame:
    """Malformed data lines, and rows of a city whose room count is given but no number."""
    return split_hotel_lines(lines).filter(_uncounted_rooms())


def city_capacity(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Hotels and rooms per province and city, by province then city.

    With ``strict``, malformed lines and room counts stop the job.
    """
    return sort_by_keys(capacity_by_city(_lines(spark, root), _uncounted_rooms() if strict else None), ["province", "city"])


def rank_cities(capacity: DataFrame) -> DataFrame:
    """Cities by room total, largest first; ties by province then city."""
    return sort_by_measure(capacity, "room_total", ["province", "city"])


def city_capacity_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Cities ranked by total hotel rooms, largest first."""
    return rank_cities(capacity_by_city(_lines(spark, root)))


def write_capacity_report(capacity: DataFrame, path: str) -> None:
    """The capacity report as tab-separated text: province, city, hotels, rooms."""
    write_report(capacity.select("province", "city", "hotel_count", "room_total"), path)


def read_capacity_report(spark: SparkSession, path: str) -> DataFrame:
    return read_delimited(spark, path, CAPACITY_SCHEMA, sep="\t")


def city_capacity_ranking_from_report(spark: SparkSession, root: str) -> DataFrame:
    """The ranking computed from the written capacity report, itself written in rank order and read back."""
    path, ranking = new_work_path(spark, "city-capacity"), new_work_path(spark, "city-ranking")
    write_capacity_report(capacity_by_city(_lines(spark, root)), path)
    write_capacity_report(rank_cities(read_capacity_report(spark, path)), ranking)
    return rank_cities(read_capacity_report(spark, ranking))


def province_capacity(spark: SparkSession, root: str) -> DataFrame:
    """Cities, hotels and rooms per province, from the city capacity figures."""
    cities = capacity_by_city(_lines(spark, root))
    return cities.groupBy("province").agg(F.count(F.lit(1)).alias("city_count"),
                                          F.sum("hotel_count").alias("hotel_count"),
                                          added_totals("room_total").alias("room_total"))


def added_totals(column: str) -> Column:
    """The sum of totals; NULL if it or one of them exceeds 64 bits."""
    return F.when(F.bool_and(F.col(column).isNotNull()), total(column))


# ---------------------------------------------------------------- rejection rates

def mean_rates(rows: DataFrame, rate_col: str, name: str) -> DataFrame:
    """The plain mean of the percentage ``rate_col`` per province."""
    rows = rows.select(*LINE_KEY, "province", percent_fraction(F.col(rate_col)).alias("rate"))
    rows = rows.filter(F.col("province").isNotNull() & F.col("rate").isNotNull())
    once = _once(rows, "province", "rate")
    return group_mean(once, ["province"], "rate", name)


def _unrated() -> Column:
    return (F.col("kind") == "malformed") | (
        (F.col("kind") == "data") & (missing_count() <= MAX_MISSING) & F.col("province").isNotNull()
        & F.col("direct_rejection_rate").isNotNull() & percent_fraction("direct_rejection_rate").isNull())


def unrated_lines(lines: DataFrame) -> DataFrame:
    """Malformed data lines, and kept rows of a province whose rejection rate is given but no percentage."""
    return split_hotel_lines(lines).filter(_unrated())


def province_rejection_rate(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Plain mean of the hotels' direct-sale rejection rate per province, as a
    fraction, over the rows hotels_drop_sparse keeps.

    With ``strict``, malformed lines and rates stop the job.
    """
    rows = kept_sparse_rows(_lines(spark, root), _unrated() if strict else None)
    rates = mean_rates(rows, "direct_rejection_rate", "avg_rejection_rate")
    return sort_by_keys(rates, ["province"])


def province_city_rejection_rate(spark: SparkSession, root: str) -> DataFrame:
    """Plain mean of the city direct rejection rate carried on each hotel row, per
    province (cities weigh by their number of hotel rows)."""
    return mean_rates(kept_sparse_rows(_lines(spark, root)), "city_direct_rejection_rate", "avg_city_rejection_rate")


def write_rate_report(rates: DataFrame, path: str) -> None:
    """The province rate report: tab-separated, the rate with six decimals."""
    write_report(rates.select("province", format_fixed("avg_rejection_rate", 6).alias("rate")), path,
                 order_by=["province"])


def hotel_rejection_rates(spark: SparkSession, root: str) -> DataFrame:
    """Each parsed hotel row's own and city rejection percentages as exact fractions."""
    rows = hotel_rows(_lines(spark, root)).select(
        "file_name", "byte_offset", "seq",
        percent_fraction(F.col("direct_rejection_rate")).try_cast("decimal(12,6)").alias("hotel_rate"),
        percent_fraction(F.col("city_direct_rejection_rate")).try_cast("decimal(12,6)").alias("city_rate"))
    return once_per_line(rows, "seq", "hotel_rate", "city_rate", keep_key=True)


def hotel_rate_flag_check(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose at-most-city-average flag disagrees with the two rates.

    The flag should be 1 exactly when the hotel rate is at most the city rate,
    compared as exact decimals.
    """
    rows = hotel_rows(_lines(spark, root)).select(
        "file_name", "byte_offset", "seq",
        percent_fraction(F.col("direct_rejection_rate")).alias("hotel_exact"),
        percent_fraction(F.col("city_direct_rejection_rate")).alias("city_exact"),
        F.col("rate_at_most_city_avg").alias("flag_text"))
    rows = rows.filter(F.col("hotel_exact").isNotNull() & F.col("city_exact").isNotNull()
                       & F.col("flag_text").isin("0", "1"))
    expected = F.when(F.col("hotel_exact") <= F.col("city_exact"), "1").otherwise("0")
    wrong = rows.filter(F.col("flag_text") != expected)
    return once_per_line(wrong, "seq",
                         F.col("hotel_exact").try_cast("decimal(12,6)").alias("hotel_rate"),
                         F.col("city_exact").try_cast("decimal(12,6)").alias("city_rate"),
                         F.col("flag_text").cast("int").alias("flag"), keep_key=True)


# ---------------------------------------------------------------- current hotels

def latest_per_hotel(rows: DataFrame, carry: tuple[str, ...] = ("loaded_at",)) -> DataFrame:
    """One row per seq: the row with the latest loaded_at, ties to the larger
    file_name, then the larger byte_offset.

    The winner is picked by ``max_by`` in a grouped aggregation, so a hotel exported
    very often is reduced inside each task before the shuffle. Copies of a line are
    identical, so they need not be removed first, and the result does not depend on
    the order exports arrive in.
    """
    rows = rows.filter(F.col("seq").isNotNull())
    payload = F.struct(*[F.col(c) for c in HOTEL_COLUMNS if c != "seq"], *[F.col(c) for c in carry])
    order = F.struct("loaded_at", "file_name", "byte_offset")
    latest = rows.groupBy("seq").agg(F.max_by(payload, order).alias("_row"))
    return latest.select("seq", "_row.*")


def hotel_current_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The current row of every hotel: the most recently loaded export wins."""
    return latest_per_hotel(hotel_rows(_lines(spark, root)))


def hotel_versions(rows: DataFrame) -> DataFrame:
    """Every version of each hotel's row with the time span in which it was current.

    Of several rows of a hotel with one load time, the one with the larger file_name, then the
    larger byte_offset counts. Equal rows in a row (in time) are one version; a return to
    earlier values begins a new one. ``valid_to`` is NULL while a version is current.
    Rows are reduced to one per hotel and load inside each task before the shuffle.
    """
    fields = [c for c in HOTEL_COLUMNS if c != "seq"]
    loads = (rows.filter(F.col("seq").isNotNull()).groupBy("seq", "loaded_at")
             .agg(F.max_by(F.struct(*fields), F.struct("file_name", "byte_offset")).alias("state")))
    in_time = Window.partitionBy("seq").orderBy("loaded_at")
    changes = (loads.withColumn("continues", F.col("state").eqNullSafe(F.lag("state").over(in_time)))
               .filter(~F.col("continues")))
    return changes.select("seq", F.col("loaded_at").alias("valid_from"),
                          F.lead("loaded_at").over(in_time).alias("valid_to"), "state.*")


def hotel_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each hotel's record over all exports."""
    return hotel_versions(hotel_rows(_lines(spark, root)))


SCORE = r"^[0-9]+(\.[0-9]+)?\z"


def hotel_ratings_by_star(spark: SparkSession, root: str) -> DataFrame:
    """Guest ratings per star level over the current row of every hotel with a score and a review count.

    Gives the number of hotels, their plain mean score, all reviews, and the mean score
    weighted by reviews (NULL without any).
    """
    score = F.when(F.col("score").rlike(SCORE), F.col("score").try_cast("double"))
    rated = (hotel_current_snapshot(spark, root)
             .select("star_level", score.alias("score"), digits_value("review_count").alias("reviews"))
             .na.drop())
    weighted = F.sum(F.col("score") * F.col("reviews")) / F.nullif(F.sum(F.col("reviews").cast("double")), F.lit(0.0))

    def in_range(mean: Column) -> Column:
        # Rounding may take a mean of equal scores just past them.
        return F.when(mean.isNotNull(), F.least(F.greatest(mean, F.min("score")), F.max("score")))

    return rated.groupBy("star_level").agg(
        F.count(F.lit(1)).alias("hotel_count"), in_range(F.avg("score")).alias("avg_score"),
        total("reviews").alias("review_total"), in_range(weighted).alias("weighted_score"))


# A current-hotel table keeps each row's provenance so later merges can break ties.
CURRENT_CARRY = ("loaded_at", "file_name", "byte_offset")
CURRENT_SCHEMA = ", ".join(f"{c} string" for c in HOTEL_COLUMNS) + \
    ", loaded_at timestamp, file_name string, byte_offset bigint"


def merge_current_hotels(spark: SparkSession, root: str, table: str) -> int:
    """Merge every export in ``root`` into the current-hotel table at ``table``.

    The table keeps one version per merge: the newest version plus the new rows,
    reduced to the winning row per seq (later load, then larger file name, then
    larger offset), so new hotels are inserted, older rows replaced, and merging
    exports that are already in changes nothing. Returns the new version number.
    """
    from scour.streaming.tables import latest_version, write_merged

    latest = latest_version(spark, table)
    version = 0 if latest is None else latest[0] + 1
    rows = hotel_rows(_lines(spark, root)).select(*HOTEL_COLUMNS, *CURRENT_CARRY)
    write_merged(spark, rows, table, version, CURRENT_SCHEMA, lambda r: latest_per_hotel(r, CURRENT_CARRY))
    return version


def read_current_hotels(spark: SparkSession, table: str) -> DataFrame:
    """The newest version of a current-hotel table, in report columns."""
    from scour.streaming.tables import read_merged

    return read_merged(spark, table, CURRENT_SCHEMA).select(*HOTEL_COLUMNS, "loaded_at")


def write_outputs(spark: SparkSession, root: str, out: str, single_file: bool = False) -> None:
    """Hotel jobs end to end, into a new folder ``out``: parsed rows (Parquet table),
    malformed and sparse lines (quarantine), kept rows as CSV, audits and reports.

    The exports are split once. Row outputs, quarantine and the first audit come from that pass; reports start from the parsed rows.
    """
    kind = F.col("kind")
    staged = split_hotel_lines(_lines(spark, root)).filter(kind != "empty")
    reason = F.when(kind != "header", sparse_rule())
    rows = once_per_line(staged, "loaded_at", "kind", "field_count", reason.alias("reason"), _ratings_rule().alias("unrated"),
                         F.when(reason.isNotNull(), F.col("line")).alias("line"), *HOTEL_COLUMNS, keep_key=True)
    path = new_work_path(spark, "staged-hotels")
    write_counted(rows, path, _audit_counters("reason", ("malformed", "sparse"))).write.parquet(f"{out}/audit")
    rows = spark.read.schema(rows.schema).parquet(path)

    parsed, kept = rows.filter(kind == "data"), F.col("reason").isNull()
    parsed.select(*LINE_KEY, "loaded_at", *HOTEL_COLUMNS).write.parquet(f"{out}/parsed")
    rows.filter(kind == "malformed").select(*LINE_KEY, "field_count", "line").write.parquet(f"{out}/quarantine/malformed")
    write_delimited(parsed.filter(kept).select(*HOTEL_COLUMNS), f"{out}/drop_sparse", sep=",", single_file=single_file)
    missing = F.when(kind == "data", missing_count()).cast("int").alias("missing_count")
    rows.filter(~kept).select(*LINE_KEY, "line", "reason", "field_count", missing).write.parquet(f"{out}/quarantine/sparse")
    write_delimited(parsed.filter(F.col("unrated").isNull()).select(*HOTEL_COLUMNS), f"{out}/require_ratings", sep=",", single_file=single_file)
    counters = _audit_counters("unrated", ("malformed", "missing_ratings"))
    audit_counts(rows, counters).coalesce(1).write.parquet(f"{out}/require_ratings_audit")
    write_capacity_report(total_rooms(parsed), f"{out}/city_capacity")
    write_capacity_report(rank_cities(read_capacity_report(spark, f"{out}/city_capacity")), f"{out}/city_capacity_ranking")
    write_rate_report(sort_by_keys(mean_rates(parsed.filter(kept), "direct_rejection_rate", "avg_rejection_rate"), ["province"]), f"{out}/province_rate")
    hotel_versions(parsed).write.parquet(f"{out}/history")


def hotel_export_file_check(spark: SparkSession, root: str) -> DataFrame:
    """Per export file: lines, empty lines, header lines, data lines and malformed
    lines, each line once. A file with several header lines was concatenated from
    several exports; a high malformed share points at a broken export."""
    staged = split_hotel_lines(_lines(spark, root))
    per_line = once_per_line(staged, "kind", keep_key=True)
    kind = F.col("kind")
    return per_line.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(kind == "empty").alias("empty_lines"),
        F.count_if(kind == "header").alias("header_lines"),
        F.count_if(kind.isin("data", "malformed")).alias("data_lines"),
        F.count_if(kind == "malformed").alias("malformed"))


# Fields an export repeats on every hotel row of a city.
CITY_LEVEL_FIELDS = ("city_avg_stayed_nights", "city_direct_orders", "city_direct_rejection_rate")


def hotel_city_field_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Cities whose hotel rows disagree on a city-level field.

    Average stayed nights, city direct orders and the city rejection rate describe
    the city, so every hotel row of a (province, city) should carry the same text.
    One row per city where some field has more than one non-NULL value: the number
    of rows, and the names of the fields in conflict. Each field is compared by its
    smallest and largest value, so no city's rows are ever gathered in one place.
    """
    rows = hotel_rows(_lines(spark, root)).filter(F.col("province").isNotNull() & F.col("city").isNotNull())
    once = _once(rows, "province", "city", *CITY_LEVEL_FIELDS)
    aggs = [F.count(F.lit(1)).alias("hotel_rows")]
    for c in CITY_LEVEL_FIELDS:
        aggs += [F.min(c).alias(f"{c}_lo"), F.max(c).alias(f"{c}_hi")]
    per_city = once.groupBy("province", "city").agg(*aggs)
    conflicts = F.filter(F.array(*[F.when(F.col(f"{c}_lo") != F.col(f"{c}_hi"), F.lit(c))
                                   for c in CITY_LEVEL_FIELDS]), lambda x: x.isNotNull())
    return (per_city.select("province", "city", "hotel_rows", conflicts.alias("conflicting_fields"))
            .filter(F.size("conflicting_fields") > 0))


PLACE_LEVELS = ("country", "province", "city", "business_district")


def hotel_room_subtotals(spark: SparkSession, root: str) -> DataFrame:
    """Current hotels and their rooms by country, province, city and business district, with all subtotals.

    ``level`` says by how many of these a row is divided, which tells a total (NULL below its level) from hotels
    without a value. Hotels whose room count isn't a number are counted in ``rooms_unknown``. All levels come from one
    pass over the current hotels.
    """
    rooms = digits_value("room_count")
    hotels = hotel_current_snapshot(spark, root).select(*PLACE_LEVELS, rooms.cast("decimal(19,0)").alias("rooms"))
    return hotels.rollup(*PLACE_LEVELS).agg(
        (len(PLACE_LEVELS) - F.bit_count(F.grouping_id())).cast("int").alias("level"), F.count(F.lit(1)).alias("hotel_count"),
        F.coalesce(F.sum("rooms"), F.lit(0)).cast("decimal(38,0)").alias("room_total"),
        F.count_if(F.col("rooms").isNull()).alias("rooms_unknown"),
    ).select("level", *PLACE_LEVELS, "hotel_count", "room_total", "rooms_unknown")


UPDATE_TABLE = "hotel_update_lines"
# City-level fields, with the names of the figures that are valid on a day.
CITY_FIGURES = dict(zip(CITY_LEVEL_FIELDS, ("valid_nights", "valid_orders", "valid_rate")))


def crawl_day() -> Column:
    """The first folder of ``file_name`` that is a date."""
    parts = F.split("file_name", "/")
    folders = F.slice(parts, F.lit(2), F.greatest(F.size(parts) - 2, F.lit(0)))
    days = F.transform(folders, lambda p: F.when(p.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), p.try_cast("date")))
    return F.get(F.filter(days, lambda d: d.isNotNull()), 0)


def _known(figure: str) -> Column:
    return ~F.col(figure).isin("", "null")  # NULL stays NULL, which is not known either


def figures_by_day(rows: DataFrame, updates: DataFrame) -> DataFrame:
    """Each of ``rows`` with its city's figures as ``updates`` had them on its ``crawl_day``, or last before it.

    Both are hotel rows with a ``crawl_day``. Of several figures of a day, the one of the larger file_name, then byte_offset counts.
    ``outdated`` counts the row's own known figures that differ.

    Only cities and days are put in order, one row each, so a city with many hotels is no burden.
    """
    keys = ["province", "city", "crawl_day"]
    place = F.struct("file_name", "byte_offset")
    stated = updates.groupBy(*keys).agg(*[F.max_by(c, F.when(_known(c), place)).alias(name) for c, name in CITY_FIGURES.items()])
    asked = rows.select(*keys).distinct()
    up_to_day = Window.partitionBy("province", "city").orderBy("crawl_day")
    days = (stated.unionByName(asked, allowMissingColumns=True).na.drop(subset=keys)
            .groupBy(*keys).agg(*[F.max(name).alias(name) for name in CITY_FIGURES.values()])
            .select(*keys, *[F.last(name, ignorenulls=True).over(up_to_day).alias(name) for name in CITY_FIGURES.values()]))
    outdated = sum(F.when(_known(c) & (F.col(c) != F.col(name)), 1).otherwise(0) for c, name in CITY_FIGURES.items())
    return rows.join(days, keys, "left").select(
        "file_name", "byte_offset", "seq", "crawl_day", *CITY_FIGURES.values(), outdated.cast("int").alias("outdated"))


def hotel_city_figures_by_day(spark: SparkSession, root: str) -> DataFrame:
    """All hotel rows of exports and updates, with the figures of their city on the crawl day.

    The updates carry recomputed figures, so they decide which one is valid.
    """
    def dated(table: str) -> DataFrame:
        return once_per_line(hotel_rows(read_table(spark, root, table)), "seq", "province", "city", *CITY_LEVEL_FIELDS,
                             crawl_day().alias("crawl_day"), keep_key=True)

    updates = dated(UPDATE_TABLE)
    return figures_by_day(dated(TABLE).unionByName(updates), updates)


def hotel_outdated_city_figures(spark: SparkSession, root: str) -> DataFrame:
    """The hotel rows that carry another figure of their city than was valid on their crawl day."""
    return hotel_city_figures_by_day(spark, root).filter(F.col("outdated") > 0)
