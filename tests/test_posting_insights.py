"""Keys, spans of months and skills in texts, against plain Python."""

import bisect
import json
import os
import re
from collections import Counter, defaultdict

import pytest

from scour.plans import posting_keys, posting_spans, posting_table, skills
from scour.sources.lines import read_table
from tests import brute
from tests.conftest import as_multiset, line_rows, read_rows, write_tables


@pytest.fixture(params=["odd", "sf0.01"])
def folder(data_dir, request):
    return os.path.join(data_dir, request.param)


def type_of(v):
    return {str: "string", dict: "object", list: "array", bool: "boolean", type(None): "null"}.get(type(v), "number")


def json_keys(dump, feed):
    found = defaultdict(list)
    known = {("B", None): ["name", "detail"], ("B", "detail"): brute.DETAIL_KEYS, ("A", None): ["result"], ("A", "result"): brute.RESULT_KEYS}
    for name, child, rows in (("B", "detail", dump), ("A", "result", feed)):
        for r in brute.distinct_lines(rows):
            text = brute.frame(r["line"])
            if text in ("", "[", "]") or brute.loads_object(text) is None:
                continue
            record = json.loads(text)
            inner = record.get(child)
            if name == "B" and isinstance(inner, str):
                inner = json.loads(inner) if brute.loads_object(inner) is not None else None
            for parent, values in ((None, record), (child, inner if isinstance(inner, dict) else {})):
                for key, value in values.items():
                    found[name, parent, key, type_of(value)].append((r["loaded_at"], r["file_name"]))
    return [(*k, len(v), k[2] in known[k[:2]], min(v)[1]) for k, v in found.items()]


def test_json_keys(spark, folder):
    want = json_keys(*[read_rows(spark, folder, t) for t in ("posting_dump_lines", "posting_result_lines")])
    assert as_multiset(posting_keys.posting_json_keys(spark, folder).collect()) == as_multiset(want)


def test_odd_json_keys(spark, tmp_path):
    """Records made up for the test."""
    dump = line_rows(["[", '{"na\\u006de": 1e400, "detail": {"a": [1], "b": {"c": 1}}, "new": true},', '{"name": null, "detail": "{\\"a\\": -0.5}"}',
                      '{"detail": "{} x", "": {}}', '{"x": 1} y', '[{"x": 1}]'])
    feed = line_rows(['{"result": {"name": "n"}}', '{"result": "{\\"name\\": 1}"}', '{"result": null}'])
    root = write_tables(spark, str(tmp_path), posting_dump_lines=dump, posting_result_lines=feed)
    got = posting_keys.posting_json_keys(spark, root)
    assert got.columns == ["feed", "parent", "field", "json_type", "records", "known", "first_file"]
    assert as_multiset(got.collect()) == as_multiset(json_keys(dump, feed))


def test_repeated_key_does_not_hide_a_record(spark, tmp_path):
    rows = line_rows(['{"name": 1, "other": 2, "name": 3}'])
    root = write_tables(spark, str(tmp_path), posting_dump_lines=rows, posting_result_lines=[])
    got = {(r.field, r.json_type, r.known) for r in posting_keys.posting_json_keys(spark, root).collect()}
    assert got == {("name", None, True), ("other", None, False)}


def test_spans_of_months(spark, folder):
    months = defaultdict(list)
    for r in brute.distinct_lines(read_rows(spark, folder, "posting_dump_lines")):
        months[r["loaded_at"].date().replace(day=1)].append(r)
    curated = {m: [(t[1], brute.midpoint(t[5])) for t in brute.postings_curated(rows)] for m, rows in months.items()}
    curated = {m: rows for m, rows in curated.items() if rows}
    got = {(r.from_month, r.to_month): r for r in posting_spans.posting_spans_approx(spark, folder).collect()}
    assert set(got) == {(a, b) for a in curated for b in curated if a <= b}
    for (first, last), r in got.items():
        rows = [row for m, part in curated.items() if first <= m <= last for row in part]
        companies, midpoints = len({c for c, _ in rows}), sorted(m for _, m in rows if m is not None)
        assert r.postings == len(rows) and abs(r.approx_companies - companies) <= max(2, 0.05 * companies)
        if not midpoints:
            assert r.median_midpoint is None
            continue
        assert r.median_midpoint in midpoints
        assert bisect.bisect_left(midpoints, r.median_midpoint) <= 0.52 * len(midpoints)
        assert bisect.bisect_right(midpoints, r.median_midpoint) >= 0.48 * len(midpoints)


def test_new_month_leaves_other_summaries(spark, data_dir, tmp_path):
    table, path = str(tmp_path / "postings"), str(tmp_path / "summaries")
    posting_table.add_postings(read_table(spark, os.path.join(data_dir, "sf0.001"), "posting_dump_lines"), table)
    posting_spans.store_summaries(posting_table.read_postings(spark, table, last="2019-01-01"), path)
    before = {f: f.stat().st_mtime_ns for f in (tmp_path / "summaries").glob("*/*.parquet")}
    posting_spans.store_summaries(posting_table.read_postings(spark, table, first="2019-02-01"), path)
    after = {f: f.stat().st_mtime_ns for f in (tmp_path / "summaries").glob("*/*.parquet")}
    assert before and before.items() < after.items()


def named_skills(postings):
    tags = [set(brute.tags(t[6])) for t in postings]
    texts = [(t[0].lower(), t[3].lower()) for t in postings]
    out = []
    for tag, tagged in Counter(t for s in tags for t in s).items():
        word = "[A-Za-z0-9]"
        pattern = (f"(?<!{word})" if re.match(word, tag) else "") + re.escape(tag) + (f"(?!{word})" if re.match(word, tag[-1]) else "")
        named = [any(re.search(pattern, text) for text in pair) for pair in texts]
        out.append((tag, tagged, sum(named), sum(n and tag not in s for n, s in zip(named, tags))))
    return out


def test_skills_in_texts(spark, folder):
    want = named_skills(brute.postings_curated(read_rows(spark, folder, "posting_dump_lines")))
    assert as_multiset(skills.skills_named_untagged(spark, folder).collect()) == as_multiset(want)


def test_odd_skills_in_texts(spark):
    """Postings made up for the test."""
    rows = [("Java工程师", "c++, javascript and c", "Java,C++,c,大 数据,$1\\E,r"), ("大 数据", "java2 R&D $1\\e", "r&d,.*,(,q"), ("q", "aq q", "js")] * 2
    table = spark.createDataFrame(rows, "title string, requirements string, skills string")
    want = named_skills([(t, None, None, r, None, None, s) for t, r, s in rows])
    assert as_multiset(skills.skills_named_untagged(spark, "", curated=table).collect()) == as_multiset(want)
