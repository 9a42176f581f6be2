"""Streams over arriving line files: equal to the batch jobs, safe across restarts."""

import datetime as dt
import os

import pytest

from scour.plans import hotels, postings, skills
from scour.sources.lines import LINE_SCHEMA
from scour.streaming import jobs
from tests.conftest import as_multiset, line_rows, write_tables
from tests.test_hotels import EXPORT
from tests.test_postings import FEED_B


def _arrivals(spark, folder, batches):
    """Write each batch of line rows as its own file, oldest first."""
    src = os.path.join(folder, "arrivals")
    for i, rows in enumerate(batches):
        df = spark.createDataFrame([tuple(r[c] for c in ("file_name", "byte_offset", "batch_id", "loaded_at", "line"))
                                    for r in rows], LINE_SCHEMA)
        part = os.path.join(src, f"b{i:03d}")
        df.coalesce(1).write.parquet(part)
        for name in os.listdir(part):
            os.utime(os.path.join(part, name), (1_600_000_000 + i, 1_600_000_000 + i))
    return src


def _flat(folder):
    """Move nothing: point the stream at a glob over the per-batch folders."""
    return os.path.join(folder, "arrivals", "*")


def _run(spark, job, src, out, chk, max_files=1):
    q = job(jobs.line_stream(spark, src, max_files_per_trigger=max_files), out, chk, available_now=True)
    q.awaitTermination()


@pytest.fixture()
def posting_batches():
    first = line_rows(FEED_B[:6], "dump/a.json", loaded_at=dt.datetime(2019, 1, 1))
    rest = line_rows(FEED_B, "dump/a.json", loaded_at=dt.datetime(2019, 1, 1))[6:]
    again = line_rows(FEED_B[:4], "dump/a.json", loaded_at=dt.datetime(2019, 1, 1))  # copies in a later batch
    other = line_rows(FEED_B[1:3], "dump/b.json", loaded_at=dt.datetime(2019, 1, 2))
    return [first, rest + again, other]


def test_clean_stream_equals_batch_and_survives_restart(spark, tmp_path, posting_batches):
    folder = str(tmp_path)
    src = _arrivals(spark, folder, posting_batches)
    out, chk = os.path.join(folder, "out"), os.path.join(folder, "chk")
    # Take only the first file, stop, then resume with the same checkpoint.
    _run(spark, jobs.postings_clean_stream, os.path.join(src, "b000"), out, chk)
    assert jobs.read_clean_postings(spark, out).count() == 2
    _run(spark, jobs.postings_clean_stream, _flat(folder), out, chk)
    _run(spark, jobs.postings_clean_stream, _flat(folder), out, chk)  # nothing new: changes nothing
    batch_root = write_tables(spark, os.path.join(folder, "batch"),
                              posting_dump_lines=[r for b in posting_batches for r in b])
    want = as_multiset(postings.postings_clean(spark, batch_root).collect())
    assert as_multiset(jobs.read_clean_postings(spark, out).collect()) == want
    counts = {r.rule: r.rows for r in jobs.read_counts(spark, out).collect()}
    audit = {r.rule: r.rows for r in postings.postings_clean_audit(spark, batch_root).collect()}
    assert counts == audit


def test_lines_are_parsed_once(spark, tmp_path, posting_batches, monkeypatch):
    folder, parse, seen = str(tmp_path), postings.parse_records, spark.sparkContext.accumulator(0)

    def count(frames):
        for frame in frames:
            seen.add(len(frame))
            yield frame

    monkeypatch.setattr(postings, "parse_records", lambda lines: parse(lines.mapInPandas(count, lines.schema)))
    _arrivals(spark, folder, posting_batches)
    for job in jobs.postings_clean_stream, jobs.postings_curated_stream:
        seen.value = 0
        out = os.path.join(folder, job.__name__)
        _run(spark, job, _flat(folder), f"{out}/out", f"{out}/chk")
        assert seen.value == len({(r["file_name"], r["byte_offset"]) for b in posting_batches for r in b})


def test_running_totals_and_snapshot(spark, tmp_path):
    folder = str(tmp_path)
    early = line_rows(EXPORT, "hotels/a.csv", loaded_at=dt.datetime(2019, 1, 1))
    late = line_rows([EXPORT[0], EXPORT[1].replace("4.5", "4.6")], "hotels/b.csv", loaded_at=dt.datetime(2019, 2, 1))
    batches = [early[:5], early[5:] + early[:2], late]
    src = _arrivals(spark, folder, batches)
    batch_root = write_tables(spark, os.path.join(folder, "batch"), hotel_export_lines=[r for b in batches for r in b])
    for job, read, want in [
        (jobs.city_capacity_stream, jobs.read_city_capacity, hotels.city_capacity),
        (jobs.hotel_current_snapshot_stream, jobs.read_current_hotels, hotels.hotel_current_snapshot),
        (jobs.province_rejection_rate_stream, jobs.read_province_rates, hotels.province_rejection_rate),
        (jobs.hotels_drop_sparse_stream, jobs.read_sparse_kept, hotels.hotels_drop_sparse),
    ]:
        name = job.__name__
        out, chk = os.path.join(folder, name, "out"), os.path.join(folder, name, "chk")
        _run(spark, job, _flat(folder), out, chk)
        assert as_multiset(read(spark, out).collect()) == as_multiset(want(spark, batch_root).collect()), name


def test_skill_counts_stream(spark, tmp_path):
    from tests.test_skills_and_rolls import LISTS

    folder = str(tmp_path)
    rows = line_rows(LISTS, "skills/a.txt")
    batches = [rows[:3], rows[3:] + rows[:2]]
    src = _arrivals(spark, folder, batches)
    out, chk = os.path.join(folder, "out"), os.path.join(folder, "chk")
    _run(spark, jobs.skill_frequency_stream, _flat(folder), out, chk)
    batch_root = write_tables(spark, os.path.join(folder, "batch"), skill_list_lines=rows)
    assert sorted(map(tuple, jobs.read_tag_counts(spark, out).collect())) == \
        sorted(map(tuple, skills.skill_frequency(spark, batch_root).collect()))
    assert src


def test_replayed_batches_neither_lost_nor_doubled(spark, tmp_path):
    from scour.streaming import tables

    out = str(tmp_path / "t")
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n bigint")
    tables.write_appended(rows, out, 0)
    tables.write_appended(rows, out, 0)  # the same micro-batch replayed: skipped
    os.makedirs(os.path.join(out, "batch=1", "attempt=0-cut-short"))  # a try that never finished
    spark.createDataFrame([("z", 9)], "k string, n bigint").write.parquet(
        os.path.join(out, "batch=1", "attempt=0-cut-short", "part"))
    tables.write_appended(spark.createDataFrame([("c", 3)], "k string, n bigint"), out, 1)
    got = sorted(map(tuple, tables.read_appended(spark, out, "k string, n bigint").collect()))
    assert got == [("a", 1), ("b", 2), ("c", 3)]

    merged = str(tmp_path / "m")
    def add(df):
        return df.groupBy("k").agg({"n": "sum"}).withColumnRenamed("sum(n)", "n")

    for batch_id, data in [(0, [("a", 1)]), (1, [("a", 2), ("b", 5)]), (1, [("a", 2), ("b", 5)])]:
        tables.write_merged(spark, spark.createDataFrame(data, "k string, n bigint"), merged, batch_id,
                            "k string, n bigint", add)
    assert sorted(map(tuple, tables.read_merged(spark, merged, "k string, n bigint").collect())) == [("a", 3), ("b", 5)]
