"""Reports over curated postings and hotel rows against plain-Python versions."""

import os
import re
import statistics
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from scour.plans import hotels, posting_reports, postings, results
from tests import brute
from tests.conftest import as_multiset, read_rows

CITY, COMPANY, HEADCOUNT, RANGE, SKILLS, POSTED, TITLE = 2, 1, 4, 5, 6, 7, 0


@pytest.fixture(scope="module")
def sf(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    rows = read_rows(spark, folder, "posting_dump_lines")
    return folder, rows, brute.postings_curated(rows)


def _digits(s):
    return int(s) if re.fullmatch(r"[0-9]{1,18}", s or "") else None


def test_postings_per_city(spark, sf):
    folder, _, cur = sf
    acc = defaultdict(lambda: [0, 0, 0])
    for r in cur:
        n = _digits(r[HEADCOUNT])
        a = acc[r[CITY]]
        a[0] += 1
        a[1] += n or 0
        a[2] += n is None
    want = [(c, *v) for c, v in acc.items()]
    assert as_multiset(posting_reports.postings_per_city(spark, folder).collect()) == as_multiset(want)


def test_company_posting_counts(spark, sf):
    folder, _, cur = sf
    acc = defaultdict(lambda: [0, set(), 0])
    for r in cur:
        a = acc[r[COMPANY]]
        a[0] += 1
        a[1].add(r[CITY])
        a[2] += _digits(r[HEADCOUNT]) or 0
    want = [(c, n, len(cities), h) for c, (n, cities, h) in acc.items()]
    assert as_multiset(posting_reports.company_posting_counts(spark, folder).collect()) == as_multiset(want)


def test_postings_per_month(spark, sf):
    folder, _, cur = sf
    acc = defaultdict(lambda: [0, 0])
    for r in cur:
        month = r[POSTED].replace(day=1) if r[POSTED] else None
        acc[month][0] += 1
        acc[month][1] += "大数据" in r[TITLE]
    want = [(m, *v) for m, v in acc.items()]
    assert as_multiset(posting_reports.postings_per_month(spark, folder).collect()) == as_multiset(want)


def test_midpoint_reports(spark, sf):
    folder, _, cur = sf
    by_city, by_tag, by_title = defaultdict(list), defaultdict(list), defaultdict(list)
    for r in cur:
        m = brute.midpoint(r[RANGE])
        if m is None:
            continue
        by_city[r[CITY]].append(m)
        by_title[r[TITLE]].append(m)
        for t in set(brute.tags(r[SKILLS])):
            by_tag[t].append(m)
    want = [(c, len(v), sum(v) / len(v), min(v), max(v)) for c, v in by_city.items()]
    assert as_multiset(posting_reports.salary_midpoint_by_city(spark, folder).collect()) == as_multiset(want)
    want = [(t, len(v), sum(v) / len(v)) for t, v in by_tag.items()]
    assert as_multiset(posting_reports.salary_midpoint_by_skill(spark, folder).collect()) == as_multiset(want)
    got = {r.title: (r.postings, r.median_midpoint, r.min_midpoint, r.max_midpoint)
           for r in posting_reports.salary_midpoint_by_title(spark, folder).collect()}
    assert got == {t: (len(v), float(statistics.median(v)), min(v), max(v)) for t, v in by_title.items()}
    mids = [(r[TITLE], r[COMPANY], r[CITY], r[RANGE], brute.midpoint(r[RANGE])) for r in cur]
    assert as_multiset(posting_reports.salary_midpoint(spark, folder).collect()) == as_multiset(mids)


def test_postings_distinct(spark, sf):
    folder, _, cur = sf
    want = [(*k, n) for k, n in Counter(cur).items()]
    assert as_multiset(posting_reports.postings_distinct(spark, folder).collect()) == as_multiset(want)


def test_date_layout_counts(spark, sf):
    folder, rows, _ = sf
    acc = defaultdict(lambda: [0, 0])
    for t in brute.postings_clean(rows):
        merged, _ = brute.merge_salary(t)
        layout, day = brute.parse_date(brute.strip_blanks(merged[7]))
        acc[layout][0] += 1
        acc[layout][1] += layout is not None and day is None
    want = [(k, *v) for k, v in acc.items()]
    assert as_multiset(postings.posting_date_layout_counts(spark, folder).collect()) == as_multiset(want)


def test_clean_rejects_and_parse(spark, sf):
    folder, rows, _ = sf
    recs = brute.dump_records(rows)
    want = [(r["file_name"], r["byte_offset"], r["line"], brute.clean_rule(f)[0]) for r, f in recs
            if brute.clean_rule(f)[0] is not None]
    assert as_multiset(postings.postings_clean_rejects(spark, folder).collect()) == as_multiset(want)
    want = [(r["file_name"], r["byte_offset"], r["loaded_at"], *f) for r, f in recs if f is not None]
    assert as_multiset(postings.posting_dump_parse(spark, folder).collect()) == as_multiset(want)
    want = [(r["file_name"], r["byte_offset"], r["line"]) for r, f in recs if f is None]
    assert as_multiset(postings.posting_dump_malformed(spark, folder).collect()) == as_multiset(want)


def test_result_feed_parse(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    rows = read_rows(spark, folder, "posting_result_lines")
    recs = brute.result_records(rows)
    want = [(r["file_name"], r["byte_offset"], *f) for r, f in recs if f is not None]
    assert as_multiset(results.result_feed_parse(spark, folder).collect()) == as_multiset(want)
    want = [(r["file_name"], r["byte_offset"], r["line"]) for r, f in recs if f is None]
    assert as_multiset(results.result_feed_malformed(spark, folder).collect()) == as_multiset(want)


@pytest.mark.parametrize("sf_name", ["odd", "sf0.01"])
def test_hotel_row_reports(spark, data_dir, sf_name):
    folder = os.path.join(data_dir, sf_name)
    rows = read_rows(spark, folder, "hotel_export_lines")
    lines = brute.hotel_lines(rows)
    want = [(r["file_name"], r["byte_offset"], r["loaded_at"], *f) for r, k, f in lines if k == "data"]
    assert as_multiset(hotels.hotel_export_parse(spark, folder).collect()) == as_multiset(want)
    want = [(r["file_name"], r["byte_offset"], len(f), r["line"]) for r, k, f in lines if k == "malformed"]
    assert as_multiset(hotels.hotel_export_malformed(spark, folder).collect()) == as_multiset(want)

    def rate6(text):
        v = brute.rate(text)
        return None if v is None else v.quantize(Decimal("0.000001"))

    want = [(r["file_name"], r["byte_offset"], f[0], rate6(f[22]), rate6(f[24])) for r, k, f in lines if k == "data"]
    assert as_multiset(hotels.hotel_rejection_rates(spark, folder).collect()) == as_multiset(want)
    wrong = []
    for r, k, f in lines:
        h, c = brute.rate(f[22]) if k == "data" else None, brute.rate(f[24]) if k == "data" else None
        if k == "data" and h is not None and c is not None and f[25] in ("0", "1"):
            if (f[25] == "1") != (h <= c):
                wrong.append((r["file_name"], r["byte_offset"], f[0], rate6(f[22]), rate6(f[24]), int(f[25])))
    assert as_multiset(hotels.hotel_rate_flag_check(spark, folder).collect()) == as_multiset(wrong)
    got = [(p, round(v, 12)) for p, v in hotels.province_city_rejection_rate(spark, folder).collect()]
    want = [(p, round(v, 12)) for p, v in brute.province_rejection_rate(rows, index=24)]
    assert sorted(got) == want


def test_salary_and_posting_tags(spark, sf):
    from scour.plans import skills

    folder, rows, _ = sf
    clean = brute.postings_clean(rows)
    want = [brute.merge_salary(t)[0] for t in clean]
    assert as_multiset(postings.postings_salary(spark, folder).collect()) == as_multiset(want)
    every = Counter(t for r in clean for t in brute.tags(r[7]))
    big = Counter(t for r in clean if "大数据" in r[0] for t in brute.tags(r[7]))
    assert [tuple(r) for r in skills.big_data_skill_frequency(spark, folder).collect()] == sorted(big.items())
    assert as_multiset(skills.posting_skill_frequency(spark, folder).collect()) == as_multiset(every.items())


@pytest.mark.parametrize("sf_name", ["odd", "sf0.01"])
def test_sparse_rejects(spark, data_dir, sf_name):
    folder = os.path.join(data_dir, sf_name)
    want = []
    for r, k, f in brute.hotel_lines(read_rows(spark, folder, "hotel_export_lines")):
        if k == "malformed":
            want.append((r["file_name"], r["byte_offset"], r["line"], "malformed", len(f), None))
        elif k == "data" and sum(v is None for v in f) > 3:
            want.append((r["file_name"], r["byte_offset"], r["line"], "sparse", 26, sum(v is None for v in f)))
    assert as_multiset(hotels.hotels_sparse_rejects(spark, folder).collect()) == as_multiset(want)
