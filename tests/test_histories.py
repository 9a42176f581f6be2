"""Reports that compare days or months, against plain Python."""

import datetime as dt
import os
from collections import defaultdict
from itertools import groupby

import pytest

from scour.plans import benefits, hotels, posting_reports
from tests import brute
from tests.conftest import as_multiset, line_rows, read_rows, write_tables


@pytest.fixture(params=["odd", "sf0.01"])
def folder(data_dir, request):
    return os.path.join(data_dir, request.param)


def paid_spans(rows):
    payments = {}
    for r in brute.distinct_lines(rows):
        f = r["line"].removeprefix("﻿").split(",")
        if len(f) == 12 and brute.digits(f[0]) and (day := brute.slash_date(f[10])):
            key = (brute.digits(f[0]), brute.digits(f[1]), *f[2:10], day, brute.digits(f[11]))
            payments[key] = max(payments.get(key, ("", 0)), (r["file_name"], r["byte_offset"]))
    households = defaultdict(lambda: defaultdict(list))
    for key, place in payments.items():
        households[key[0]][key[10].year * 12 + key[10].month - 1].append((place, key))

    def day(month):
        return dt.date(month // 12, month % 12 + 1, 1)

    out = []
    for household, months in households.items():
        runs, before, home = [], None, None
        for month, paid in sorted(months.items()):
            people = [key[6:8] for _, key in paid]
            new_home = max(paid)[1][3:5]
            if before is None or month > before + 1:
                runs.append([household, day(month), None, None if before is None else month - before - 1, 0, 0, 0])
            run = runs[-1]
            run[2] = day(month)
            run[4] += len(set(people)) < len(people)
            run[5] += before is not None and new_home != home
            run[6] += sum(key[11] or 0 for _, key in paid)
            before, home = month, new_home
        out += [tuple(r) for r in runs]
    return out


def test_household_spans(spark, folder):
    got = benefits.household_paid_spans(spark, folder)
    assert got.columns == ["household_id", "first_month", "last_month", "missing_months", "double_months", "moves", "amount_total"]
    want = paid_spans(read_rows(spark, folder, "benefit_household_lines"))
    assert want and as_multiset(got.collect()) == as_multiset(want)


def test_household_gap_double_and_move(spark, tmp_path):
    """Payments made up for the test."""
    def paid(record, month, community="东社区", member="乙", amount="100"):
        return f"1,{record},区,街,{community},甲,{member},36975899387920xxxx,特困供养,健康,2019/{month}/1,{amount}"
    lines = [paid(1, 1), paid(1, 1), paid(2, 2), paid(3, 2, amount=""), paid(4, 5, "西社区"), paid(5, 6, "西社区", "丙"), paid(6, 6, "西社区"), ",7" + paid(7, 6)[3:]]
    root = write_tables(spark, str(tmp_path), benefit_household_lines=line_rows(lines))
    day = lambda m: dt.date(2019, m, 1)
    assert sorted(tuple(r) for r in benefits.household_paid_spans(spark, root).collect()) == [
        (1, day(1), day(2), None, 1, 0, 200), (1, day(5), day(6), 2, 0, 1, 300)]


def crawl_day(name):
    for part in name.split("/")[1:-1]:
        try:
            if len(part) == 10:
                return dt.datetime.strptime(part, "%Y-%m-%d").date()
        except ValueError:
            pass


def city_figures(exports, updates):
    stated = defaultdict(dict)
    parsed = [[(r, f) for r, kind, f in brute.hotel_lines(rows) if kind == "data"] for rows in (exports, updates)]
    for r, f in parsed[1]:
        if f[3] is not None and f[4] is not None and crawl_day(r["file_name"]):
            for figure in (12, 23, 24):
                if f[figure] not in (None, "", "null"):
                    stated[f[3], f[4], figure][crawl_day(r["file_name"]), r["file_name"], r["byte_offset"]] = f[figure]
    for r, f in parsed[0] + parsed[1]:
        day, valid = crawl_day(r["file_name"]), []
        for figure in (12, 23, 24):
            known = [(place, value) for place, value in stated.get((f[3], f[4], figure), {}).items() if day and place[0] <= day]
            valid.append(max(known)[1] if known else None)
        wrong = sum(v is not None and f[i] not in (None, "", "null", v) for i, v in zip((12, 23, 24), valid))
        yield r["file_name"], r["byte_offset"], f[0], day, *valid, wrong


def test_city_figures(spark, folder):
    got = as_multiset(hotels.hotel_city_figures_by_day(spark, folder).collect())
    want = as_multiset(city_figures(*[read_rows(spark, folder, f"hotel_{t}_lines") for t in ("export", "update")]))
    assert got == want and any(r[-1] for r in want)
    assert as_multiset(hotels.hotel_outdated_city_figures(spark, folder).collect()) == [r for r in want if r[-1]]


def test_crawl_day(spark):
    names = ["a/2019-02-30/2019-02-28/x", "2019-02-28/x", "a/2019-02-28", "x", "a/ 2019-02-28/2019-2-3/b", "a/b/2020-01-01/2021-01-01/c"]
    got = spark.createDataFrame([(n,) for n in names], "file_name string").select(hotels.crawl_day()).collect()
    assert [str(r[0]) for r in got] == ["2019-02-28", "None", "None", "None", "None", "2020-01-01"]


def test_room_subtotals(spark, folder):
    current = [tuple(r) for r in hotels.hotel_current_snapshot(spark, folder).select(
        "country", "province", "city", "business_district", "room_count").collect()]
    want = []
    for level in range(5):
        for key, group in groupby(sorted(current, key=lambda r: repr(r[:level])), key=lambda r: r[:level]):
            rooms = [brute.digits(r[4]) for r in group]
            want.append((level, *key, *[None] * (4 - level), len(rooms), sum(r or 0 for r in rooms), rooms.count(None)))
    assert as_multiset([(*r[:6], int(r[6]), r[7]) for r in hotels.hotel_room_subtotals(spark, folder).collect()]) == as_multiset(want)


def test_pay_changes(spark, folder):
    days = defaultdict(dict)
    for t in brute.postings_curated(read_rows(spark, folder, "posting_dump_lines")):
        title, company, city, pay, posted_on = t[0], t[1], t[2], t[5], t[7]
        if posted_on and pay:
            bounds = [int(p) for p in pay.split("-")]
            days[company, city, title].setdefault(posted_on, []).extend(bounds)
    want = []
    for position, by_day in days.items():
        spans = [(day, min(b), max(b)) for day, b in sorted(by_day.items())]
        want += [(*position, new[0], *old, *new[1:]) for old, new in zip(spans, spans[1:]) if old[1:] != new[1:]]
    got = posting_reports.position_pay_changes(spark, folder)
    assert as_multiset(got.collect()) == as_multiset(want)
