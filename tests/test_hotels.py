import datetime as dt
import os

import pytest

from scour.plans import hotels
from tests import brute
from tests.conftest import as_multiset, line_rows, read_rows, write_tables

HEADER = ",".join(label for label, _ in hotels.HOTEL_FIELDS)
# Made-up hotel export lines for the test.
EXPORT = [
    HEADER,
    "h1,店1,中国,甲省,一市,中心,四星,OTA,100,9,4.5,10,18.00,6,7,5,5,10,7,5,5,1,10.00%,6207,6.11%,0",
    "h2,店2,中国,甲省,一市,NULL,二星,低星,50,NULL,NULL,10,18.00,6,7,5,5,6,7,5,5,1,16.67%,6207,6.11%,1",
    "h3,店3,中国,甲省,二市,NULL,NULL,低星,150,NULL,4.0,NULL,9.00,1,1,1,1,1,1,1,1,1,100.00%,950,3.00%,0",
    HEADER,
    'h4,"店4,东门店",中国,乙省,三市,中心,五星,OTA,200,3,4.9,80,30.00,9,9,9,9,NULL,NULL,NULL,NULL,NULL,NULL,34000,7.90%,0',
    "h5,店5,中国,乙省,三市,,三星,,NULL,,3.9,5,30.00,9,9,9,9,200,9,9,9,11,5.50%,34000,7.90%,1",
    "h6,店6,中国,NULL,四市,中心,三星,OTA,10,1,3.0,2,5.00,2,2,2,2,2,2,2,2,0,0.00%,120,1.00%,1",
    "h7,店7,中国,乙省,三市 ,中心,三星,OTA,约80,1,3.0,2,5.00,2,2,2,2,2,2,2,2,0,0.00%,120,1.00%,1",
    "h8,店8,中国,乙省,三市,中心,三星,OTA,80,1,3.0,2,5.00,2,2,2,2,2,2,2,2,0,0.00%,120,1.00%,1,",
    "h9,店9,中国,乙省,三市",
    "",
]


@pytest.fixture(scope="module")
def export(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("hotels"))
    early = line_rows(EXPORT, "hotels/2019-01-01/a.csv", loaded_at=dt.datetime(2019, 1, 1))
    late = line_rows([HEADER, EXPORT[1].replace("4.5", "4.6")], "hotels/2019-02-01/b.csv",
                     loaded_at=dt.datetime(2019, 2, 1))
    rows = early + early[:3] + late
    write_tables(spark, folder, hotel_export_lines=rows)
    return folder, rows


def test_drop_sparse_and_audit(spark, export):
    folder, rows = export
    kept = hotels.hotels_drop_sparse(spark, folder).collect()
    assert as_multiset(kept) == as_multiset(brute.hotels_drop_sparse(rows))
    assert sorted(r.seq for r in kept) == ["h1", "h1", "h2", "h5", "h6", "h7"]
    audit = [tuple(r) for r in hotels.hotels_drop_sparse_audit(spark, folder).orderBy("rule_order").collect()]
    assert audit == brute.hotels_drop_sparse_audit(rows)
    rejects = {r.seq_line: (r.reason, r.field_count, r.missing_count) for r in
               hotels.hotels_sparse_rejects(spark, folder).selectExpr("split(line, ',')[0] seq_line", "*").collect()}
    assert rejects == {"h3": ("sparse", 26, 4), "h4": ("sparse", 26, 6), "h8": ("malformed", 27, None),
                       "h9": ("malformed", 5, None)}


def test_require_ratings(spark, export):
    folder, _ = export
    assert sorted(r.seq for r in hotels.hotels_require_ratings(spark, folder).collect()) == \
        ["h1", "h1", "h4", "h5", "h6", "h7"]


def test_capacity_reports(spark, export):
    folder, rows = export
    assert [tuple(r) for r in hotels.city_capacity(spark, folder).collect()] == brute.city_capacity(rows)
    ranking = [tuple(r) for r in hotels.city_capacity_ranking(spark, folder).collect()]
    assert ranking == [("甲省", "一市", 3, 250), ("乙省", "三市", 1, 200), ("甲省", "二市", 1, 150)]
    assert [tuple(r) for r in hotels.city_capacity_ranking_from_report(spark, folder).collect()] == ranking
    prov = {r.province: (r.city_count, r.hotel_count, r.room_total)
            for r in hotels.province_capacity(spark, folder).collect()}
    assert prov == {"甲省": (2, 4, 400), "乙省": (1, 1, 200)}


def test_rejection_rates(spark, export):
    folder, rows = export
    got = [(r.province, round(r.avg_rejection_rate, 12)) for r in hotels.province_rejection_rate(spark, folder).collect()]
    assert got == [(p, round(v, 12)) for p, v in brute.province_rejection_rate(rows)]
    flags = hotels.hotel_rate_flag_check(spark, folder).collect()
    assert [(r.seq, str(r.hotel_rate), str(r.city_rate), r.flag) for r in flags] == \
        [("h2", "0.166700", "0.061100", 1)]


def test_current_snapshot(spark, export):
    folder, rows = export
    got = {r.seq: r for r in hotels.hotel_current_snapshot(spark, folder).collect()}
    assert got["h1"].score == "4.6" and got["h1"].loaded_at == dt.datetime(2019, 2, 1)
    assert as_multiset(got.values()) == as_multiset(brute.hotel_current_snapshot(rows))


@pytest.mark.parametrize("sf", ["odd", "sf0.001"])
def test_given_tables_match_brute_force(spark, data_dir, sf):
    folder = os.path.join(data_dir, sf)
    rows = read_rows(spark, folder, "hotel_export_lines")
    assert as_multiset(hotels.hotels_drop_sparse(spark, folder).collect()) == as_multiset(brute.hotels_drop_sparse(rows))
    assert [tuple(r) for r in hotels.city_capacity(spark, folder).collect()] == brute.city_capacity(rows)
    got = [(r[0], round(r[1], 12)) for r in hotels.province_rejection_rate(spark, folder).collect()]
    assert got == [(p, round(v, 12)) for p, v in brute.province_rejection_rate(rows)]
    assert as_multiset(hotels.hotel_current_snapshot(spark, folder).collect()) == \
        as_multiset(brute.hotel_current_snapshot(rows))
    ranking = [tuple(r) for r in hotels.city_capacity_ranking(spark, folder).collect()]
    assert [tuple(r) for r in hotels.city_capacity_ranking_from_report(spark, folder).collect()] == ranking


def test_merge_current_hotels_is_repeatable(spark, export, tmp_path):
    folder, rows = export
    table = str(tmp_path / "current")
    assert hotels.merge_current_hotels(spark, folder, table) == 0
    first = as_multiset(hotels.read_current_hotels(spark, table).collect())
    assert first == as_multiset(hotels.hotel_current_snapshot(spark, folder).collect())
    assert hotels.merge_current_hotels(spark, folder, table) == 1  # the same exports again
    assert as_multiset(hotels.read_current_hotels(spark, table).collect()) == first


def test_city_field_conflicts(spark, tmp_path):
    # Made-up export: two hotels of one city disagree on the city rate.
    base = EXPORT[1]
    other = base.replace("h1,", "h9,").replace(",6.11%,", ",6.12%,")
    rows = line_rows([EXPORT[0], base, other, EXPORT[2]], "hotels/c.csv")
    folder = write_tables(spark, str(tmp_path), hotel_export_lines=rows)
    got = [tuple(r) for r in hotels.hotel_city_field_conflicts(spark, folder).collect()]
    assert got == [("甲省", "一市", 3, ["city_direct_rejection_rate"])]


def test_city_field_conflicts_brute(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    values = {}
    for _, k, f in brute.hotel_lines(read_rows(spark, folder, "hotel_export_lines")):
        if k == "data" and f[3] is not None and f[4] is not None:
            entry = values.setdefault((f[3], f[4]), [0, set(), set(), set()])
            entry[0] += 1
            for i, idx in enumerate((12, 23, 24)):
                if f[idx] is not None:
                    entry[i + 1].add(f[idx])
    names = list(hotels.CITY_LEVEL_FIELDS)
    want = sorted((p, c, v[0], [n for n, s in zip(names, v[1:]) if len(s) > 1])
                  for (p, c), v in values.items() if any(len(s) > 1 for s in v[1:]))
    got = sorted(tuple(r) for r in hotels.hotel_city_field_conflicts(spark, folder).collect())
    assert got == want
