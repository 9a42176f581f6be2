import json
import os
import re

import pytest

from scour.functions.text import strip_blanks, strip_line_breaks
from scour.plans import posting_reports, postings, results
from scour.sources.lines import framed_text, read_table
from tests import brute
from tests.conftest import as_multiset, line_rows, read_rows, write_tables


def _rec(title, **detail):
    return json.dumps({"name": title, "detail": detail}, ensure_ascii=False)


FULL = dict(zip(brute.DETAIL_KEYS, ["甲", "一市", "熟悉\r\nSQL", 3, "12000", "7001", "【Spark, HBase, JAVA】",
                                   "Dec 29 2008 11:45 PM", "不限", "简介", " 本科"]))

# Made-up feed-B dump lines for the test: one of each kind of dirt.
FEED_B = [
    "[",
    _rec("大数据工程师", **FULL) + ",",
    _rec("高级大数据分析师", **{**FULL, "公司名称": "乙", "薪资上限": "9000", "薪资下限": "15000",
                                "工作技术": "【spark, Java,, java】", "发布时间": "18th,Sept,2019 10:52:53"}) + ", \r",
    _rec("测试", **{**FULL, "公司名称": "丙", "薪资下限": "-4000"}) + ",",
    _rec("运维", **{k: v for k, v in FULL.items() if k != "工作城市"}) + ",",
    _rec("前端", **{**FULL, "工作城市": "null", "薪资上限": "-8000"}) + ",",
    _rec("产品经理 [急聘]", **{**FULL, "公司名称": "己", "薪资上限": "8000", "薪资下限": "8000",
                             "公司描述": "a|b \"q\"", "发布时间": "2019-03-28"}) + ",",
    json.dumps({"name": "串", "detail": json.dumps({**FULL, "公司名称": "庚"}, ensure_ascii=False)}) + ",",
    json.dumps({"name": "转义", "detail": {**FULL, "公司名称": "辛", "发布时间": "02-30-2019"}}) + ",",
    _rec("面议", **{**FULL, "公司名称": "壬", "薪资上限": "面议"}) + ",",
    '{"name": "cut short", "detail": {"公司名称": "癸"',
    '{"name": "x", "detail": null},',
    "[1, 2],",
    "",
    "   ",
    "]\r",
]


@pytest.fixture(scope="module")
def feed_b(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("feed_b"))
    rows = line_rows(FEED_B, "dump/a.json") + line_rows(FEED_B[:4], "dump/a.json")  # a repeated delivery
    write_tables(spark, folder, posting_dump_lines=rows)
    return folder, rows


def test_clean_matches_rules(spark, feed_b):
    folder, rows = feed_b
    got = as_multiset(postings.postings_clean(spark, folder).collect())
    assert got == as_multiset(brute.postings_clean(rows))
    companies = sorted(r[1] for r in got)
    assert companies == ["乙", "壬", "己", "庚", "甲", "辛"]


def test_clean_audit_adds_up(spark, feed_b):
    folder, rows = feed_b
    audit = [tuple(r) for r in postings.postings_clean_audit(spark, folder).orderBy("rule_order").collect()]
    assert audit == brute.postings_clean_audit(rows)
    assert audit == [(1, "records_in", 12), (2, "malformed", 2), (3, "incomplete", 3),
                     (4, "negative_salary", 1), (5, "kept", 6)]
    rejects = postings.postings_clean_rejects(spark, folder).groupBy("rule").count().collect()
    assert {r["rule"]: r["count"] for r in rejects} == {"malformed": 2, "incomplete": 3, "negative_salary": 1}


def test_parse_and_malformed_partition_the_records(spark, feed_b):
    folder, _ = feed_b
    parsed = postings.posting_dump_parse(spark, folder).select("file_name", "byte_offset").collect()
    bad = postings.posting_dump_malformed(spark, folder).collect()
    assert len(parsed) + len(bad) == 12
    assert {r.line for r in bad} == {FEED_B[10], "[1, 2],"}
    row = postings.posting_dump_parse(spark, folder).filter("company_name = '甲'").first()
    assert row.requirements == "熟悉\r\nSQL" and row.headcount == "3" and row.education == " 本科"


def test_curated_rows_and_audit(spark, feed_b):
    folder, rows = feed_b
    got = {r.company_name: r for r in postings.postings_curated(spark, folder).collect()}
    assert got["甲"].salary_range == "12000-7001" and str(got["甲"].posted_on) == "2008-12-29"
    assert got["甲"].requirements == "熟悉SQL" and got["甲"].education == "本科"
    assert got["乙"].salary_range == "15000-9000" and str(got["乙"].posted_on) == "2019-09-18"
    assert got["乙"].skills == "spark, Java,, java"
    assert got["己"].salary_range == "8000-8000" and got["己"].company_intro == 'a|b "q"'
    assert got["辛"].posted_on is None and got["壬"].salary_range is None
    assert as_multiset(postings.postings_curated(spark, folder).collect()) == as_multiset(brute.postings_curated(rows))
    audit = [tuple(r) for r in postings.postings_curated_audit(spark, folder).orderBy("rule_order").collect()]
    assert audit == brute.postings_curated_audit(rows)


def test_pipe_roundtrip_keeps_every_value(spark, feed_b):
    folder, _ = feed_b
    before = as_multiset(postings.postings_curated(spark, folder).collect())
    assert as_multiset(postings.postings_pipe_roundtrip(spark, folder).collect()) == before


def test_midpoint_law(spark, feed_b):
    folder, _ = feed_b
    for r in posting_reports.salary_midpoint(spark, folder).collect():
        if r.salary_range is not None:
            a, b = sorted(int(x) for x in r.salary_range.split("-"))
            assert a <= r.salary_midpoint <= b


def test_file_check(spark, feed_b):
    folder, _ = feed_b
    r = postings.posting_dump_file_check(spark, folder).first()
    assert (r.lines, r.records, r.malformed, r.opens, r.closes) == (16, 12, 2, True, True)


@pytest.mark.parametrize("sf", ["odd", "sf0.001"])
def test_given_tables_match_brute_force(spark, data_dir, sf):
    folder = os.path.join(data_dir, sf)
    rows = read_rows(spark, folder, "posting_dump_lines")
    assert as_multiset(postings.postings_curated(spark, folder).collect()) == as_multiset(brute.postings_curated(rows))
    audit = [tuple(r) for r in postings.postings_curated_audit(spark, folder).orderBy("rule_order").collect()]
    assert audit == brute.postings_curated_audit(rows)
    result_rows = read_rows(spark, folder, "posting_result_lines")
    assert (as_multiset(results.postings_flatten(spark, folder).collect())
            == as_multiset(brute.postings_flatten(result_rows)))


# Made-up feed-A lines for the test.
FEED_A = [
    '{"result":{"公司名称":"甲","工作城市":"一市","工作要求":"规划","招聘人数":14,"工资情况":"5000-10000","name":"产品经理","detail":"说明"}},',
    '{"result":{"公司名称":"乙","name":"测试","detail":null}},',
    '{"result":{"公司名称":"","name":"运维"}},',
    '{"other":1}',
    '{"result": null}',
    '{"result": "{\\"公司名称\\": \\"丙\\"}"}',
    '{"result":{"公司名称":"丁","工资情况":"10000-5000"',
]


def test_flatten_feed_a(spark, tmp_path):
    rows = line_rows(FEED_A, "feed/r.jsonl")
    folder = write_tables(spark, str(tmp_path), posting_result_lines=rows)
    got = as_multiset(results.postings_flatten(spark, folder).collect())
    assert got == as_multiset(brute.postings_flatten(rows))
    assert [r[0] for r in got] == ["乙", "甲"]
    audit = [tuple(r) for r in results.result_feed_audit(spark, folder).orderBy("rule_order").collect()]
    assert audit == [(1, "records_in", 7), (2, "malformed", 1), (3, "blank_company", 4), (4, "kept", 2)]
    mid = {r.company_name: (r.salary_low, r.salary_high, r.salary_midpoint)
           for r in results.result_feed_salary_midpoint(spark, folder).collect()}
    assert mid == {"甲": (5000, 10000, 7500), "乙": (None, None, None)}


def test_file_check_framing_rules(spark, tmp_path):
    # Made-up dump files: one closed then padded with empty lines, one never closed,
    # one without an opening bracket.
    rows = (line_rows(["[", _rec("a", **FULL) + ",", _rec("b", **FULL), "]", "", "  \r"], "dump/closed.json")
            + line_rows(["[", _rec("a", **FULL) + ",", '{"name": "cut'], "dump/open.json")
            + line_rows([_rec("a", **FULL), "]"], "dump/no_open.json"))
    folder = write_tables(spark, str(tmp_path), posting_dump_lines=rows)
    got = {r.file_name: (r.lines, r.records, r.malformed, r.opens, r.closes)
           for r in postings.posting_dump_file_check(spark, folder).collect()}
    assert got == {"dump/closed.json": (6, 2, 0, True, True), "dump/open.json": (3, 2, 1, True, False),
                   "dump/no_open.json": (2, 1, 0, False, True)}


def test_cleaning_compiles_to_machine_code(spark, tmp_path, capsys):
    root = write_tables(spark, str(tmp_path), posting_dump_lines=line_rows(FEED_B))
    lines = read_table(spark, root, "posting_dump_lines")
    for stage in lambda rows: postings.clean_postings(postings.parse_records(rows)), postings.curate:
        capsys.readouterr()
        stage(lines).explain("codegen")
        sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
        assert sizes and max(sizes) < 8000  # the JVM only interprets larger methods


def test_ends_and_breaks_of_texts(spark):
    texts = [None, "", " ", ",", ",,", ", \r", "a,", "a, \t\r", "a\x00", "\x00a", "\x1f職\x20", "職", "職,", "　a　", "a\r\nb", "\r", "a\n", "!", "é,\n"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", framed_text("t").alias("framed"), strip_blanks("t").alias("stripped"), strip_line_breaks("t").alias("unbroken")).collect()
    for t, framed, stripped, unbroken in rows:
        if t is None:
            assert framed is stripped is unbroken is None
            continue
        assert framed == t.rstrip(" \t\r").removesuffix(",")
        assert stripped == t.strip("".join(map(chr, range(0x21))))
        assert unbroken == t.replace("\r", "").replace("\n", "")
