"""Reports over both feeds, tag pairs, hotel history and strict runs against plain-Python versions."""

import datetime as dt
import itertools
import os
import re
from collections import Counter, defaultdict

import pytest

from scour.plans import hotels, input_checks, posting_reports, postings, results
from scour.sources.delimited import read_delimited
from tests import brute
from tests.conftest import as_multiset, line_rows, read_rows, write_tables


@pytest.fixture(scope="module")
def odd(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    return folder, brute.postings_curated(read_rows(spark, folder, "posting_dump_lines"))


def test_positions_of_both_feeds(spark, odd):
    folder, curated = odd
    feed = brute.postings_flatten(read_rows(spark, folder, "posting_result_lines"))
    want = defaultdict(lambda: [0, 0, []])
    # company, city, title and salary text of each row, by feed
    for side, rows in [(0, [(r[1], r[2], r[0], r[5]) for r in curated]),
                       (1, [(r[0], r[1], r[5], r[4]) for r in feed])]:
        for *key, salary in rows:
            entry = want[tuple(brute.strip_blanks(k.replace("\r", "").replace("\n", "")) for k in key)]
            entry[side] += 1
            if re.fullmatch("[0-9]{1,18}-[0-9]{1,18}", salary or ""):
                entry[2] += map(int, salary.split("-"))
    rows = [(*k, b, a, min(s, default=None), max(s, default=None)) for k, (b, a, s) in want.items()]
    assert as_multiset(posting_reports.positions_both_feeds(spark, folder).collect()) == as_multiset(rows)


def test_skills_asked_together(spark, odd):
    folder, curated = odd
    sets = [sorted(set(brute.tags(r[6]))) for r in curated]
    single = Counter(t for s in sets for t in s)
    pairs = Counter(p for s in sets for p in itertools.combinations(s, 2))
    want = [(a, b, n, single[a], single[b], n * len(sets) / (single[a] * single[b])) for (a, b), n in pairs.items()]
    assert as_multiset(posting_reports.skills_asked_together(spark, folder).collect()) == as_multiset(want)


def _hotel(seq, rooms="5", star="三星", score="4.1", reviews="3"):
    fields = [seq, "店", "中国", "甲省", "一市", "中心", star, "OTA", rooms, "1", score, reviews] + ["1"] * 14
    return ",".join(fields)


@pytest.fixture(scope="module")
def exports(spark, tmp_path_factory):
    # Made-up exports: h1 changes, stays, returns; two files share the last load.
    days = [dt.datetime(2019, 1, day) for day in range(1, 5)]
    loads = [("c", days[3], [_hotel("h1", "5"), _hotel("h2", score="x")]), ("a", days[0], [_hotel("h1", "5")]),
             ("b", days[1], [_hotel("h1", "6")]), ("b2", days[2], [_hotel("h1", "6"), _hotel("h3", reviews="0")]),
             ("d", days[3], [_hotel("h1", "7"), _hotel("h1", "5")])]
    rows = [row for name, time, lines in loads for row in line_rows(lines, name, time)]
    return write_tables(spark, str(tmp_path_factory.mktemp("exports")), hotel_export_lines=rows), days


def test_hotel_history(spark, exports):
    folder, days = exports
    got = [(r.seq, r.valid_from, r.valid_to, r.room_count) for r in hotels.hotel_history(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted([("h1", days[0], days[1], "5"), ("h1", days[1], days[3], "6"), ("h1", days[3], None, "5"),
                                            ("h2", days[3], None, "5"), ("h3", days[2], None, "5")], key=repr)


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_open_versions_are_the_current_hotels(spark, data_dir, sf):
    folder = os.path.join(data_dir, sf)
    current = hotels.hotel_history(spark, folder).filter("valid_to is null").select(*hotels.HOTEL_COLUMNS)
    want = hotels.hotel_current_snapshot(spark, folder).select(*hotels.HOTEL_COLUMNS)
    assert as_multiset(current.collect()) == as_multiset(want.collect())


def test_ratings_by_star(spark, exports):
    row, = hotels.hotel_ratings_by_star(spark, exports[0]).collect()
    assert tuple(row) == ("三星", 2, 4.1, 3, 4.1)


def test_strict_runs_stop_where_the_check_says(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "odd")
    jobs = {"postings_flatten": results.postings_flatten, "postings_salary": postings.postings_salary,
            "city_capacity": hotels.city_capacity, "province_rejection_rate": hotels.province_rejection_rate}
    checks = {r.job: r for r in input_checks.strict_run_check(spark, folder).collect()}
    assert set(checks) == set(jobs)
    for name, job in jobs.items():
        assert checks[name].stops == (checks[name].bad_lines > 0)
        if checks[name].stops:
            with pytest.raises(Exception, match=r"bad line in [^ ]+ at byte [0-9]+"):
                job(spark, folder, strict=True).collect()
        else:
            assert job(spark, folder, strict=True).count() == job(spark, folder).count()
        plan = job(spark, folder, strict=True)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("Relation [") == 1  # no pass of its own


def test_bad_hotel_lines(spark, tmp_path):
    # Made-up lines: a short one (twice delivered), an unreadable room count, and good ones.
    rows = line_rows(["h1,店", _hotel("h2", rooms="约80"), _hotel("h3"), _hotel("h4", rooms="NULL")])
    tables = {"hotel_export_lines": rows + rows[:1], "posting_dump_lines": [], "posting_result_lines": []}
    found = input_checks.strict_run_check(spark, write_tables(spark, str(tmp_path), **tables)).collect()
    assert {r.job: r.bad_lines for r in found} == {"postings_flatten": 0, "postings_salary": 0, "city_capacity": 2,
                                                  "province_rejection_rate": 4}


def test_reports_leave_out_stages_they_do_not_need(spark, odd):
    plan = posting_reports.postings_per_city(spark, odd[0])._jdf.queryExecution().executedPlan().toString()
    assert "date_layout" not in plan and "salary_range" not in plan


@pytest.mark.parametrize("module", [hotels, postings, results], ids=lambda m: m.__name__)
def test_whole_jobs_write_their_outputs(spark, data_dir, tmp_path, module):
    out = tmp_path / "out"
    module.write_outputs(spark, os.path.join(data_dir, "sf0.001"), str(out))
    assert all((folder / "_SUCCESS").exists() for folder in out.iterdir() if folder.name != "quarantine")
    if module is hotels:
        rooms = [int(line.split("\t")[3]) for part in sorted((out / "city_capacity_ranking").glob("part-*"))
                 for line in part.read_text(encoding="utf-8").splitlines()]
        assert rooms and rooms == sorted(rooms, reverse=True)
        rates = [line for part in (out / "province_rate").glob("part-*") for line in part.read_text(encoding="utf-8").splitlines()]
        assert rates and all(re.search(r"\t[0-9]+\.[0-9]{6}$", line) for line in rates)


def test_hotel_outputs_equal_each_part(spark, data_dir, tmp_path):
    root, out = os.path.join(data_dir, "sf0.001"), str(tmp_path / "out")
    hotels.write_outputs(spark, root, out)
    for name, part in [("parsed", hotels.hotel_export_parse), ("quarantine/malformed", hotels.hotel_export_malformed),
                       ("quarantine/sparse", hotels.hotels_sparse_rejects), ("audit", hotels.hotels_drop_sparse_audit),
                       ("require_ratings_audit", hotels.hotels_require_ratings_audit), ("history", hotels.hotel_history)]:
        want = part(spark, root)
        assert as_multiset(spark.read.parquet(f"{out}/{name}").select(want.columns).collect()) == as_multiset(want.collect()), name
    schema = ", ".join(f"{c} string" for c in hotels.HOTEL_COLUMNS)
    for name, part in [("drop_sparse", hotels.hotels_drop_sparse), ("require_ratings", hotels.hotels_require_ratings)]:
        assert as_multiset(read_delimited(spark, f"{out}/{name}", schema, sep=",").collect()) == as_multiset(part(spark, root).collect())
    assert as_multiset(hotels.read_capacity_report(spark, f"{out}/city_capacity").collect()) == as_multiset(hotels.city_capacity(spark, root).collect())
