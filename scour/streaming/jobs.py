"""Continuous versions of the batch jobs.

Every ``*_stream`` function takes a streaming DataFrame of line rows (see
:func:`line_stream`), an output folder and a checkpoint folder, starts the query and
returns it. ``available_now=True`` processes what has arrived and stops, which is
how a scheduled job or a test drives it; otherwise it keeps running with
``processing_time`` between micro-batches. ``read_*`` functions open the results.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scour.functions.numbers import percent_fraction
from scour.plans import hotels, postings, results, skills
from scour.sources.lines import LINE_SCHEMA
from scour.streaming.tables import folder_names, read_appended, read_merged, write_appended, write_merged


def line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Line rows from Parquet files arriving in ``source``, oldest file first."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def take_lines_once(stream: DataFrame) -> DataFrame:
    """Drop repeated (file_name, byte_offset) lines, also across micro-batches.

    Keys stay in the state store (on local disk, see ``build_session``) for good, so
    a line counts however late its file arrives.
    """
    return stream.dropDuplicates(["file_name", "byte_offset"])


def _start(stream: DataFrame, handle: Callable[[DataFrame, int], None], out: str, checkpoint: str,
           available_now: bool, processing_time: str, stage: Callable[[DataFrame], DataFrame] | None = None) -> StreamingQuery:
    """Hand each micro-batch to ``handle``, after ``stage``, which runs once however many tables ``handle`` writes."""
    if folder_names(stream.sparkSession, out) and not folder_names(stream.sparkSession, checkpoint):
        # Micro-batches would count from 0 again and be taken for those written already.
        raise ValueError(f"{out} holds results of another checkpoint; a new checkpoint needs a new output folder")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = (stage(batch) if stage else batch).persist()
        try:
            # A repeated micro-batch may find its rows written already; its state must be updated all the same.
            batch.count()
            handle(batch, batch_id)
        finally:
            batch.unpersist()

    writer = (take_lines_once(stream).writeStream.foreachBatch(each_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def _rule_counts(staged: DataFrame, rules: tuple[str, ...]) -> DataFrame:
    """Per-micro-batch counts: records_in, each rule, kept."""
    rule = F.col("rule")
    counters = [("records_in", F.lit(True))] + [(r, rule == r) for r in rules] + [("kept", rule.isNull())]
    wide = staged.agg(*[F.count_if(c).alias(n) for n, c in counters])
    return wide.select(F.explode(F.map_from_arrays(
        F.array(*[F.lit(n) for n, _ in counters]), F.array(*[F.col(n) for n, _ in counters])))
        .alias("rule", "rows"))


COUNTS_SCHEMA = "rule string, rows bigint"


def _sum_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("rule").agg(F.sum("rows").alias("rows"))


def read_counts(spark: SparkSession, out: str) -> DataFrame:
    """Running per-rule counts of a cleaning stream."""
    return read_merged(spark, f"{out}/counts", COUNTS_SCHEMA)


# ---------------------------------------------------------------- appending jobs

POSTINGS_SCHEMA = ", ".join(f"{c} string" for c in postings.POSTING_COLUMNS)
REJECTS_SCHEMA = "file_name string, byte_offset bigint, line string, rule string"


def _posting_stream(stream: DataFrame, out: str, checkpoint: str, stage, columns: list[str],
                    available_now: bool, processing_time: str) -> StreamingQuery:
    """Run a feed-B ``stage`` per micro-batch: kept rows (``columns``) to ``out/rows``,
    rejected lines with their rule to ``out/rejects``, running counts to ``out/counts``."""
    spark = stream.sparkSession

    def parsed(batch: DataFrame) -> DataFrame:
        # Only rejected lines are written as they came.
        return stage(batch).select(*columns, "file_name", "byte_offset", "rule", F.when(F.col("rule").isNotNull(), F.col("line")).alias("line"))

    def handle(staged: DataFrame, batch_id: int) -> None:
        write_appended(staged.filter(F.col("rule").isNull()).select(*columns), f"{out}/rows", batch_id)
        write_appended(staged.filter(F.col("rule").isNotNull()).select("file_name", "byte_offset", "line", "rule"),
                       f"{out}/rejects", batch_id)
        write_merged(spark, _rule_counts(staged, postings.CLEAN_RULES), f"{out}/counts", batch_id,
                     COUNTS_SCHEMA, _sum_counts)

    return _start(stream, handle, out, checkpoint, available_now, processing_time, parsed)


def postings_clean_stream(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True,
                          processing_time: str = "1 minute") -> StreamingQuery:
    """Clean feed-B lines as they arrive: kept postings appended to ``out/rows``,
    rejected lines with their rule to ``out/rejects``, running counts in ``out/counts``."""
    return _posting_stream(stream, out, checkpoint,
                           lambda batch: postings.clean_postings(postings.parse_records(batch)),
                           postings.POSTING_COLUMNS, available_now, processing_time)


def read_clean_postings(spark: SparkSession, out: str) -> DataFrame:
    return read_appended(spark, f"{out}/rows", POSTINGS_SCHEMA)


def postings_curated_stream(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True,
                            processing_time: str = "1 minute") -> StreamingQuery:
    """Curate feed-B lines as they arrive, appending curated rows to ``out/rows``
    (rejects and running counts as for :func:`postings_clean_stream`)."""
    return _posting_stream(stream, out, checkpoint, postings.curate, postings.CURATED_COLUMNS,
                           available_now, processing_time)


def read_curated_postings(spark: SparkSession, out: str) -> DataFrame:
    return read_appended(spark, f"{out}/rows", postings.CURATED_SCHEMA)


FLATTEN_SCHEMA = ", ".join(f"{c} string" for c in results.RESULT_COLUMNS)
MALFORMED_SCHEMA = "file_name string, byte_offset bigint, line string"


def postings_flatten_stream(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True,
                            processing_time: str = "1 minute") -> StreamingQuery:
    """Flatten feed-A lines as they arrive: kept records to ``out/rows``, malformed
    lines to ``out/malformed``, running counts in ``out/counts``."""
    spark = stream.sparkSession

    def parsed(batch: DataFrame) -> DataFrame:
        return results.flatten_results(results.parse_results(batch)).select(
            *results.RESULT_COLUMNS, "file_name", "byte_offset", "rule", F.when(F.col("rule") == "malformed", F.col("line")).alias("line"))

    def handle(staged: DataFrame, batch_id: int) -> None:
        write_appended(staged.filter(F.col("rule").isNull()).select(*results.RESULT_COLUMNS),
                       f"{out}/rows", batch_id)
        write_appended(staged.filter(F.col("rule") == "malformed").select("file_name", "byte_offset", "line"),
                       f"{out}/malformed", batch_id)
        write_merged(spark, _rule_counts(staged, results.FLATTEN_RULES), f"{out}/counts", batch_id,
                     COUNTS_SCHEMA, _sum_counts)

    return _start(stream, handle, out, checkpoint, available_now, processing_time, parsed)


def read_flattened(spark: SparkSession, out: str) -> DataFrame:
    return read_appended(spark, f"{out}/rows", FLATTEN_SCHEMA)


HOTEL_SCHEMA = ", ".join(f"{c} string" for c in hotels.HOTEL_COLUMNS)
HOTEL_REJECTS_SCHEMA = "file_name string, byte_offset bigint, line string, reason string"


def hotels_drop_sparse_stream(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True,
                              processing_time: str = "1 minute") -> StreamingQuery:
    """Filter hotel lines as they arrive: rows with at most three missing fields to
    ``out/rows``, malformed and sparse lines with their reason to ``out/rejects``."""
    def split(batch: DataFrame) -> DataFrame:
        rows = hotels.split_hotel_lines(batch).filter(F.col("kind").isin("data", "malformed"))
        return rows.withColumn("reason", hotels.sparse_rule())

    def handle(staged: DataFrame, batch_id: int) -> None:
        write_appended(staged.filter(F.col("reason").isNull()).select(*hotels.HOTEL_COLUMNS),
                       f"{out}/rows", batch_id)
        write_appended(staged.filter(F.col("reason").isNotNull())
                       .select("file_name", "byte_offset", "line", "reason"), f"{out}/rejects", batch_id)

    return _start(stream, handle, out, checkpoint, available_now, processing_time, split)


def read_sparse_kept(spark: SparkSession, out: str) -> DataFrame:
    return read_appended(spark, f"{out}/rows", HOTEL_SCHEMA)


# ---------------------------------------------------------------- running totals

TAG_COUNTS_SCHEMA = "tag string, tag_count bigint"


def skill_frequency_stream(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True,
                           processing_time: str = "1 minute") -> StreamingQuery:
    """Keep tag counts of arriving skill-list lines in a table merged per tag."""
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        tags = batch.select(skills.list_tags(F.col("line")).alias("tags"))
        write_merged(spark, skills.count_tags(tags), f"{out}/tags", batch_id, TAG_COUNTS_SCHEMA,
                     lambda rows: rows.groupBy("tag").agg(F.sum("tag_count").alias("tag_count")))

    return _start(stream, handle, out, checkpoint, available_now, processing_time)


def read_tag_counts(spark: SparkSession, out: str) -> DataFrame:
    return read_merged(spark, f"{out}/tags", TAG_COUNTS_SCHEMA)


CAPACITY_SCHEMA = hotels.CAPACITY_SCHEMA


def city_capacity_stream(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True,
                         processing_time: str = "1 minute") -> StreamingQuery:
    """Keep hotel counts and room totals per (province, city) up to date."""
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        per_city = hotels.capacity_by_city(batch)
        write_merged(spark, per_city.select("province", "city", "hotel_count", "room_total"),
                     f"{out}/capacity", batch_id, CAPACITY_SCHEMA,
                     lambda rows: rows.groupBy("province", "city").agg(
                         F.sum("hotel_count").alias("hotel_count"), hotels.added_totals("room_total").alias("room_total")))

    return _start(stream, handle, out, checkpoint, available_now, processing_time)


def read_city_capacity(spark: SparkSession, out: str) -> DataFrame:
    return read_merged(spark, f"{out}/capacity", CAPACITY_SCHEMA)


RATE_SUMS_SCHEMA = "province string, rate_sum decimal(38,14), rate_rows bigint"


def province_rejection_rate_stream(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True,
                                   processing_time: str = "1 minute") -> StreamingQuery:
    """Keep exact per-province sums and counts of the direct rejection rate of rows
    that survive the sparse-row rule; :func:`read_province_rates` gives the means."""
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = hotels.kept_sparse_rows(batch).select(
            "province", percent_fraction(F.col("direct_rejection_rate")).alias("rate"))
        rows = rows.filter(F.col("province").isNotNull() & F.col("rate").isNotNull())
        sums = rows.groupBy("province").agg(F.sum("rate").cast("decimal(38,14)").alias("rate_sum"),
                                            F.count(F.lit(1)).alias("rate_rows"))
        write_merged(spark, sums, f"{out}/rates", batch_id, RATE_SUMS_SCHEMA,
                     lambda r: r.groupBy("province").agg(F.sum("rate_sum").cast("decimal(38,14)").alias("rate_sum"),
                                                         F.sum("rate_rows").alias("rate_rows")))

    return _start(stream, handle, out, checkpoint, available_now, processing_time)


def read_province_rates(spark: SparkSession, out: str) -> DataFrame:
    sums = read_merged(spark, f"{out}/rates", RATE_SUMS_SCHEMA)
    return sums.select("province", (F.col("rate_sum").cast("double") / F.col("rate_rows").cast("double"))
                       .alias("avg_rejection_rate"))


SNAPSHOT_SCHEMA = hotels.CURRENT_SCHEMA


def hotel_current_snapshot_stream(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True,
                                  processing_time: str = "1 minute") -> StreamingQuery:
    """Merge arriving hotel rows into the current-hotel table by seq: an unseen seq is
    inserted, a seen one replaced only by a row that wins (later load, then larger
    file name, then larger offset), so a late file never overwrites a newer row."""
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = hotels.hotel_rows(batch).select(*hotels.HOTEL_COLUMNS, *hotels.CURRENT_CARRY)
        write_merged(spark, rows, f"{out}/current", batch_id, SNAPSHOT_SCHEMA,
                     lambda r: hotels.latest_per_hotel(r, hotels.CURRENT_CARRY))

    return _start(stream, handle, out, checkpoint, available_now, processing_time)


def read_current_hotels(spark: SparkSession, out: str) -> DataFrame:
    snap = read_merged(spark, f"{out}/current", SNAPSHOT_SCHEMA)
    return snap.select(*hotels.HOTEL_COLUMNS, "loaded_at")
