"""The stored posting table: deliveries in any order, late files, repeats, and reports that run from it."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from scour.plans import posting_reports, posting_table, postings, results
from scour.sources.delimited import read_delimited
from scour.sources.lines import read_table
from tests.conftest import as_multiset


def rows(df):
    return as_multiset(df.collect())


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def lines(spark, root):
    return read_table(spark, root, postings.TABLE)


@pytest.fixture(scope="module")
def table(lines, tmp_path_factory):
    """All lines in three deliveries, the second one delivered twice."""
    path = str(tmp_path_factory.mktemp("table") / "postings")
    part = F.pmod(F.xxhash64("file_name"), F.lit(3))
    for number in (2, 0, 0, 1):
        counts = posting_table.add_postings(lines.filter(part == number), path)
        assert counts.columns == ["rule_order", "rule", "rows"]
    return path


def test_rows_equal_the_curated_postings(spark, root, table):
    got = posting_table.read_postings(spark, table)
    assert rows(got.drop("load_month")) == rows(postings.postings_curated(spark, root))
    assert rows(posting_table.postings_curated_table(spark, root)) == rows(got)


def test_counts_equal_the_audit(spark, root, lines, tmp_path):
    counts = posting_table.add_postings(lines, str(tmp_path / "t"))
    assert rows(counts) == rows(postings.postings_curated_audit(spark, root))
    nothing = posting_table.add_postings(lines.limit(0), str(tmp_path / "t"))
    assert [r.rows for r in nothing.orderBy("rule_order").collect()] == [0] * 9


def test_late_file_changes_only_its_month(spark, lines, tmp_path):
    path = str(tmp_path / "t")
    months = lines.groupBy(posting_table.load_month().alias("m")).agg(F.min("file_name").alias("file"), F.count("*").alias("n"))
    late = months.filter("n > 20").orderBy("m").first()
    is_late = F.col("file_name") == late.file
    posting_table.add_postings(lines.filter(~is_late), path)
    before = set(glob.glob(f"{path}/**/*.parquet", recursive=True))
    posting_table.add_postings(lines.filter(is_late), path)
    new = set(glob.glob(f"{path}/**/*.parquet", recursive=True)) - before
    assert before < before | new
    want = {f"load_month={r[0]}" for r in lines.filter(is_late).select(posting_table.load_month()).distinct().collect()}
    assert {os.path.basename(os.path.dirname(f)) for f in new} == want


def test_reports_read_only_the_months_asked_for(spark, root, table, capsys):
    whole = posting_table.read_postings(spark, table)
    for report in (posting_reports.postings_per_city, posting_reports.salary_midpoint_by_skill, posting_reports.postings_distinct):
        assert rows(report(spark, root, curated=whole)) == rows(report(spark, root))
    some = posting_table.read_postings(spark, table, "2019-01-15", "2019-03-01")
    assert rows(some) == [r for r in rows(whole) if "2019-01-01" <= str(r[0]) <= "2019-03-01"]
    posting_reports.postings_per_city(spark, root, curated=some).explain("formatted")
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(load_month" in plan and "company_intro" not in plan


def test_month_is_that_of_the_stored_time(spark):
    table = spark.sql("select timestamp_micros(1551398399000000) as loaded_at")  # 2019-02-28 23:59:59
    try:
        for zone in ("Asia/Shanghai", "America/New_York", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert str(table.select(posting_table.load_month()).first()[0]) == "2019-02-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_whole_job_writes_what_each_part_gives(spark, root, tmp_path):
    out = str(tmp_path / "out")
    postings.write_outputs(spark, root, out)
    assert rows(spark.read.parquet(f"{out}/parsed")) == rows(postings.posting_dump_parse(spark, root))
    assert rows(spark.read.parquet(f"{out}/quarantine/malformed")) == rows(postings.posting_dump_malformed(spark, root))
    assert rows(spark.read.parquet(f"{out}/quarantine/rejected")) == rows(postings.postings_clean_rejects(spark, root))
    assert rows(spark.read.parquet(f"{out}/audit")) == rows(postings.postings_curated_audit(spark, root))
    assert rows(postings.read_curated(spark, f"{out}/curated")) == rows(postings.postings_curated(spark, root))
    clean = read_delimited(spark, f"{out}/clean", ", ".join(f"{c} string" for c in postings.POSTING_COLUMNS), sep="|")
    assert rows(clean) == rows(postings.postings_clean(spark, root))


def test_whole_job_of_the_other_feed(spark, root, tmp_path):
    out = str(tmp_path / "out")
    results.write_outputs(spark, root, out)
    assert rows(spark.read.parquet(f"{out}/parsed")) == rows(results.result_feed_parse(spark, root))
    assert rows(spark.read.parquet(f"{out}/malformed")) == rows(results.result_feed_malformed(spark, root))
    assert rows(spark.read.parquet(f"{out}/audit")) == rows(results.result_feed_audit(spark, root))
    flat = read_delimited(spark, f"{out}/flattened", ", ".join(f"{c} string" for c in results.RESULT_COLUMNS), sep="|")
    assert rows(flat) == rows(results.postings_flatten(spark, root))
