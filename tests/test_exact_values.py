"""Values stay as they were written: JSON numbers and delimited text. All rows are made up."""

import pytest

from scour.functions.json import field_text, with_json_object
from scour.plans import postings, results
from scour.sources.delimited import read_delimited, write_delimited
from tests.conftest import line_rows, write_tables

NUMBERS = ["1.50", "1e3", "-0", "-2.5E+07", "12345678901234567890.10", "7"]


@pytest.mark.parametrize("number", NUMBERS)
def test_numbers_of_both_feeds(spark, tmp_path, number):
    folder = write_tables(
        spark, str(tmp_path),
        posting_dump_lines=line_rows(['{"name": %s, "detail": {"招聘人数": %s , "工作城市": "a 1.50, \\" 2.5,"}}' % (number, number),
                                      '{"name": "x", "detail": "{\\"招聘人数\\": %s}"}' % number]),
        posting_result_lines=line_rows(['{"result": {"公司名称": %s, "detail": {"a": [%s, "1.0"]}}}' % (number, number)]))
    first, second = sorted(postings.posting_dump_parse(spark, folder).collect(), key=lambda r: r.byte_offset)
    assert (first.title, first.headcount, first.city) == (number, number, 'a 1.50, " 2.5,')
    assert second.headcount == number
    row = results.result_feed_parse(spark, folder).first()
    assert (row.company_name, row.description) == (number, '{"a":[%s,"1.0"]}' % number)


@pytest.mark.parametrize("text", ['{"a": 01.5}', '{"a": 1.2.3}', '{"a": 1.}', '{1.5: "a"}', '{"a": .5}', '{"a": +1.5}',
                                  '{"a": 1.5 2.5}', '{"a": "x, 1.5}', '{"a": x1.5}', '{"a": 1.5}}', '1.5'])
def test_broken_numbers_stay_malformed(spark, text):
    parsed = with_json_object(spark.createDataFrame([(text,)], "t string"), "t", ["a"], "o")
    assert parsed.first().o is None


def test_long_strings_need_no_stack(spark):
    text = '{"b": "' + "\\u4e2d" * 200_000 + '", "a": 1.50}'
    parsed = with_json_object(spark.createDataFrame([(text,)], "t string"), "t", ["a"], "o")
    assert parsed.select(field_text(parsed["o.a"]).alias("a")).first().a == "1.50"


@pytest.mark.parametrize("single_file", [True, False])
def test_delimited_text_keeps_values(spark, tmp_path, single_file):
    rows = [("a\r\nb", "x|y"), ("", 'q"r'), (None, "\r"), ("\n", " l ")]
    path = str(tmp_path / "out")
    write_delimited(spark.createDataFrame(rows, "a string, b string"), path, single_file=single_file)
    assert set(map(tuple, read_delimited(spark, path, "a string, b string").collect())) == set(rows)
    assert not single_file or len(list((tmp_path / "out").glob("part-*"))) == 1
