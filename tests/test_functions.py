import csv
import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scour.functions import dates, numbers
from scour.functions.csv import csv_fields
from scour.functions.dates import date_layout, parse_layout_date
from scour.functions.json import with_json_object
from scour.functions.numbers import range_midpoint, register_sql_functions
from scour.functions.tags import split_tags
from scour.functions.text import strip_blanks


def test_json_object_is_strict(spark):
    cases = {
        '{"name":"x","detail":{"a":1}}': True,
        '{"a":1} junk': False,
        '{"a":1}}': False,
        '{"a":1}]': False,
        '{"a":1}, {"b":2}': False,
        '[{"name":"y"}]': False,
        '5': False,
        '"text"': False,
        'null': False,
        '{}': True,
        '{"a":1,}': False,
        "{'name':'x'}": False,
        '{"name": NaN}': False,
        '{"name":"x"}\t': True,
        ' {"name":"q"}': True,
        '{"name":"cut short': False,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.o is not None for r in with_json_object(df, F.col("t"), ["name"], "o").collect()}
    assert got == cases


def test_json_object_reads_values_as_text(spark):
    df = spark.createDataFrame([('{"name":"\\u6570\\u636e","n":12,"b":true,"o":{"k":[1,2]},"z":null}',)], "t string")
    r = with_json_object(df, F.col("t"), ["name", "n", "b", "o", "z", "absent"], "o").select("o.*").first()
    assert (r["name"], r["n"], r["b"], r["o"], r["z"], r["absent"]) == ("数据", "12", "true", '{"k":[1,2]}', None, None)


# Lines shaped like hotel exports: quoted names with commas, empty fields, odd quotes.
CSV_CASES = [
    'a,b,c', 'a,,c', ',a', 'a,', '', '"x,y",z', '"he said ""hi""",1', '"open,quote', 'ab"c,d',
    '"q"tail,e', 'sfh_155,"庆嘉宸科公寓,东门店",中国,,NULL',
]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet='ab," ', max_size=12), min_size=1, max_size=8))
def test_csv_fields_match_python_csv(spark, pieces):
    line = ",".join(pieces)
    got = spark.createDataFrame([(line,)], "l string").select(csv_fields(F.col("l")).alias("f")).first().f
    want = next(csv.reader([line]), [""]) if line else [""]
    assert got == (want or [""])


def test_csv_fields_fixed_cases(spark):
    df = spark.createDataFrame([(c,) for c in CSV_CASES], "l string")
    got = {r.l: r.f for r in df.select("l", csv_fields(F.col("l")).alias("f")).collect()}
    for line in CSV_CASES:
        assert got[line] == (next(csv.reader([line]), [""]) or [""]), line


def test_date_layouts(spark):
    cases = {
        "2019-03-28": (0, dt.date(2019, 3, 28)),
        "Dec 29 2008 11:45 PM": (1, dt.date(2008, 12, 29)),
        "12-29-2008": (2, dt.date(2008, 12, 29)),
        "29 Dec 2008 16:25:46": (3, dt.date(2008, 12, 29)),
        "18th,Apr,2019,10:52:53:000000": (4, dt.date(2019, 4, 18)),
        "Apr,18th,2019,10:46 AM": (5, dt.date(2019, 4, 18)),
        "18th,Apr,2019 10:52:53": (6, dt.date(2019, 4, 18)),
        "5 Sep 2019 1:02:03": (3, dt.date(2019, 9, 5)),
        "sept,1st,2019,9:05 am": (5, dt.date(2019, 9, 1)),
        "18th,SEPT,2019 10:52:53": (6, dt.date(2019, 9, 18)),
        "03-04-2019": (2, dt.date(2019, 3, 4)),
        "02-30-2019": (2, None),
        "2019-13-01": (0, None),
        "29 Foo 2008 16:25:46": (None, None),
        "yesterday": (None, None),
        "昨天": (None, None),
        "2019-03-28 ": (None, None),
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    out = df.select("t", date_layout(F.col("t")).alias("l"), parse_layout_date(F.col("t")).alias("d")).collect()
    assert {r.t: (r.l, r.d) for r in out} == cases


def test_range_midpoint_and_sql(spark):
    register_sql_functions(spark)
    cases = {"12000-7001": 9500, "8000-8000": 8000, "7001-12000": 9500, "5k-8k": None, "5000 - 8000": None,
             "8000": None, "": None, None: None, "999999999999999999-999999999999999999": 999999999999999999}
    df = spark.createDataFrame([(k,) for k in cases], "r string")
    df.createOrReplaceTempView("ranges")
    got = {r.r: (r.m, r.s) for r in spark.sql("select r, range_midpoint(r) s from ranges")
           .join(df.select("r", range_midpoint(F.col("r")).alias("m")), "r", "full").collect()}
    got[None] = (None, None)
    assert {k: v[0] for k, v in got.items()} == cases
    assert {k: v[1] for k, v in got.items()} == cases


def test_split_tags_and_strip(spark):
    df = spark.createDataFrame([(" Spark, HBase,,java ，Hive,ＳＰＡＲＫ,\tSQL\x01 ",)], "s string")
    r = df.select(split_tags(F.col("s")).alias("t"), strip_blanks(F.lit("\x00 a　 \t")).alias("b")).first()
    assert r.t == ["spark", "hbase", "java ，hive", "ｓｐａｒｋ", "sql"]
    assert r.b == "a　"


def test_merge_salary_orders(spark):
    from scour.plans.postings import merge_salary

    rows = [("7001", "12000"), ("15000", "9000"), ("8000", "8000"), ("面议", "5000"), ("007", "12")]
    df = spark.createDataFrame(rows, "salary_max string, salary_min string")
    high = [(r.salary_range, r.salary_swapped) for r in merge_salary(df).collect()]
    low = [r.salary_range for r in merge_salary(df, order="low-high").collect()]
    assert high == [("12000-7001", True), ("15000-9000", False), ("8000-8000", False), (None, False),
                    ("12-007", True)]
    assert low == ["7001-12000", "9000-15000", "8000-8000", None, "007-12"]


def test_split_csv_lines_kinds(spark):
    from scour.sources.csv_lines import split_csv_lines

    lines = ["A,B,C", "1,NULL,x", '2,"y,z",', "3,4", "", "A,B,C"]
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    out = split_csv_lines(df, ["a", "b", "c"], header_label="A").collect()
    assert [(r.kind, r.field_count, r.a, r.b, r.c) for r in out] == [
        ("header", 3, None, None, None), ("data", 3, "1", None, "x"), ("data", 3, "2", "y,z", ""),
        ("malformed", 2, None, None, None), ("empty", 1, None, None, None), ("header", 3, None, None, None)]


@pytest.mark.parametrize("end", ["\n", "\r", "\u0085", "\u2028"])
def test_line_end_after_a_value_makes_it_unknown(spark, end):
    numbers.register_sql_functions(spark)
    df = spark.createDataFrame([("3", "10-12", "7.90%", "2019-03-28", "2019/5/13")], "a string, b string, c string, d string, e string")
    def parsed(df):
        return tuple(df.select(numbers.digits_value("a"), numbers.range_midpoint("b"), F.expr("range_midpoint(b)"),
                               numbers.percent_fraction("c"), dates.date_layout("d"), dates.parse_slash_date("e")).first())
    assert None not in parsed(df)
    assert parsed(df.select(*[F.concat(c, F.lit(end)).alias(c) for c in df.columns])) == (None,) * 6
