import os

import pytest

from scour.plans import benefits, skills
from tests import brute
from tests.conftest import as_multiset, line_rows, read_rows, write_tables

# Made-up skill lists for the test.
LISTS = ["Spark, HBase,java", "【Spark, HBase】", "", " spark ,SPARK,, Ｓｐａｒｋ ", "python，sql", "Java,"]


def test_skill_frequency(spark, tmp_path):
    rows = line_rows(LISTS, "skills/a.txt") + line_rows(LISTS[:2], "skills/a.txt")
    folder = write_tables(spark, str(tmp_path), skill_list_lines=rows)
    got = [tuple(r) for r in skills.skill_frequency(spark, folder).collect()]
    assert got == brute.skill_frequency(rows)
    assert dict(got) == {"spark": 4, "hbase": 2, "java": 2, "ｓｐａｒｋ": 1, "python，sql": 1}


def test_top_k_within_error(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    rows = read_rows(spark, folder, "skill_list_lines")
    exact = dict(brute.skill_frequency(rows))
    n = sum(exact.values())
    got = {r.tag: r.approx_count for r in skills.skill_top_k_approx(spark, folder).collect()}
    c20 = sorted(exact.values(), reverse=True)[min(20, len(exact)) - 1]
    assert len(got) == min(20, len(exact))
    for tag, approx in got.items():
        assert abs(approx - exact[tag]) <= 0.001 * n
        assert exact[tag] >= c20 - 0.002 * n
    for tag, c in exact.items():
        if c > c20 + 0.002 * n:
            assert tag in got


def test_top_tags_of_many_alike(spark):
    tags = spark.range(200_000).selectExpr("concat('tag', lpad(id, 6, '0')) AS tag")
    assert [tuple(r) for r in skills.top_tags(tags).collect()] == [(f"tag{i:06}", 1) for i in range(20)]


# Made-up benefit-roll lines for the test (invented names and ids).
ROLL = [
    "﻿1,洲区,洲街道2,关社区,甲,甲,36572858552312xxxx,低保,四级残疾,2019/5/13,1850",
    "2,,福街道4,桥社区,乙,丙,99341700949834xxxx,残疾补贴,健康,2019/10/8,",
    "2,,福街道4,桥社区,乙,丙,99341700949834xxxx,残疾补贴,健康,2019/10/8,",
    "3,洲区,洲街道2,关社区,丁,丁,27452478165408XXXX,低保,健康,2019/2/30,100",
    "4,洲区,too,few,fields",
    "",
    "x5,洲区,洲街道1,关社区,戊,戊,1234567890123xxx,临时救助,健康,2018/3/5,350",
]


def test_benefit_roll(spark, tmp_path):
    rows = line_rows(ROLL, "roll/r.csv")
    folder = write_tables(spark, str(tmp_path), benefit_roll_lines=rows)
    loaded = benefits.benefit_roll_load(spark, folder).collect()
    assert as_multiset(loaded) == as_multiset(brute.benefit_roll_load(rows))
    assert len(loaded) == 5
    by = {r.district: (r.records, r.amount_total, r.amount_missing)
          for r in benefits.benefit_amount_by_district(spark, folder).collect()}
    assert by == {"洲区": (3, 2300, 0), None: (2, 0, 2)}
    rep = [tuple(r) for r in benefits.benefit_roll_repeated_records(spark, folder).collect()]
    assert rep == [(2, 2, True)]
    report = {(r.district, r.person_category): r.records for r in benefits.benefit_roll_report(spark, folder).collect()}
    assert report[(None, "残疾补贴")] == 1


@pytest.mark.parametrize("sf", ["odd", "sf0.001"])
def test_given_tables_match_brute_force(spark, data_dir, sf):
    folder = os.path.join(data_dir, sf)
    rows = read_rows(spark, folder, "skill_list_lines")
    assert [tuple(r) for r in skills.skill_frequency(spark, folder).collect()] == brute.skill_frequency(rows)
    roll = read_rows(spark, folder, "benefit_roll_lines")
    assert as_multiset(benefits.benefit_roll_load(spark, folder).collect()) == as_multiset(brute.benefit_roll_load(roll))
