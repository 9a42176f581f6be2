"""Plain-Python versions of the jobs, written row by row from the rules alone.

They share no code with the library: JSON comes from the standard ``json`` module,
CSV from ``csv``, dates from ``datetime``. Tests run both on the same lines and
compare the results as multisets.
"""

from __future__ import annotations

import csv
import datetime as dt
import json
import re
from collections import Counter, defaultdict
from decimal import Decimal

DETAIL_KEYS = ["公司名称", "工作城市", "工作要求", "招聘人数", "薪资上限", "薪资下限", "工作技术", "发布时间",
               "招聘性别", "公司描述", "学历要求"]
RESULT_KEYS = ["公司名称", "工作城市", "工作要求", "招聘人数", "工资情况", "name", "detail"]
BLANKS = "".join(chr(i) for i in range(0x21))


# ---------------------------------------------------------------- shared

def distinct_lines(rows):
    """One row per (file_name, byte_offset)."""
    seen = {}
    for r in rows:
        seen.setdefault((r["file_name"], r["byte_offset"]), r)
    return list(seen.values())


def frame(line):
    s = line.rstrip(" \t\r")
    return s[:-1] if s.endswith(",") else s


def _reject_constant(name):
    raise ValueError(name)


def as_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, (dict, list)):
        return json.dumps(v, ensure_ascii=False, separators=(",", ":"))
    return str(v)


def loads_object(text):
    """The dict when ``text`` is exactly one JSON object, else None (numbers kept as text)."""
    try:
        v = json.loads(text, parse_int=str, parse_float=str, parse_constant=_reject_constant)
    except (ValueError, TypeError):
        return None
    return v if isinstance(v, dict) else None


def strip_blanks(s):
    return s.strip(BLANKS)


def digits(s):
    return int(s) if s is not None and re.fullmatch(r"[0-9]{1,18}", s) else None


# ---------------------------------------------------------------- feed B

def dump_records(rows):
    out = []
    for r in distinct_lines(rows):
        f = frame(r["line"])
        if f in ("", "[", "]"):
            continue
        obj = loads_object(f)
        fields = None
        if obj is not None:
            detail = obj.get("detail")
            if isinstance(detail, str):
                detail = loads_object(detail)
            if not isinstance(detail, dict):
                detail = {}
            fields = [as_text(obj.get("name"))] + [as_text(detail.get(k)) for k in DETAIL_KEYS]
        out.append((r, fields))
    return out


def clean_rule(fields):
    if fields is None:
        return "malformed", None
    unbroken = ["" if v is None else v.replace("\r", "").replace("\n", "") for v in fields]
    if any(v in ("", "null") for v in unbroken):
        return "incomplete", None
    if "-" in unbroken[5] or "-" in unbroken[6]:
        return "negative_salary", None
    tidy = [strip_blanks(v.replace("【", "").replace("】", "") if i == 7 else v) for i, v in enumerate(unbroken)]
    return None, tidy


def postings_clean(rows):
    return [tuple(t) for _, f in dump_records(rows) for rule, t in [clean_rule(f)] if rule is None]


def postings_clean_audit(rows):
    c = Counter(clean_rule(f)[0] for _, f in dump_records(rows))
    total = sum(c.values())
    return [(1, "records_in", total), (2, "malformed", c["malformed"]), (3, "incomplete", c["incomplete"]),
            (4, "negative_salary", c["negative_salary"]), (5, "kept", c[None])]


def merge_salary(t):
    hi, lo = t[5], t[6]
    hv, lv = digits(hi), digits(lo)
    rng, swapped = None, False
    if hv is not None and lv is not None:
        swapped = lv > hv
        rng = f"{lo}-{hi}" if swapped else f"{hi}-{lo}"
    return tuple(t[:5]) + (rng,) + tuple(t[7:]), swapped


MONTHS = {"jan": 1, "feb": 2, "mar": 3, "apr": 4, "may": 5, "jun": 6, "jul": 7, "aug": 8, "sep": 9,
          "sept": 9, "oct": 10, "nov": 11, "dec": 12}
MON = "(jan|feb|mar|apr|may|jun|jul|aug|sept|sep|oct|nov|dec)"
SUF = "(?:st|nd|rd|th)"
LAYOUTS = [
    (r"(\d{4})-(\d{1,2})-(\d{1,2})", "ymd"),
    (MON + r" (\d{1,2}) (\d{4}) \d{1,2}:\d{2} (?:am|pm)", "Mdy"),
    (r"(\d{1,2})-(\d{1,2})-(\d{4})", "mdy"),
    (r"(\d{1,2}) " + MON + r" (\d{4}) \d{1,2}:\d{2}:\d{2}", "dMy"),
    (r"(\d{1,2})" + SUF + "," + MON + r",(\d{4}),\d{1,2}:\d{2}:\d{2}:\d{6}", "dMy"),
    (MON + r",(\d{1,2})" + SUF + r",(\d{4}),\d{1,2}:\d{2} (?:am|pm)", "Mdy"),
    (r"(\d{1,2})" + SUF + "," + MON + r",(\d{4}) \d{1,2}:\d{2}:\d{2}", "dMy"),
]


def parse_date(text):
    """(layout, date or None); layout None when nothing matches."""
    for n, (pattern, order) in enumerate(LAYOUTS):
        m = re.fullmatch(pattern, text, flags=re.IGNORECASE | re.ASCII)
        if not m:
            continue
        parts = dict(zip(order, m.groups()))
        month = parts.get("m") or parts.get("M")
        month = MONTHS[month.lower()] if "M" in parts else int(month)
        try:
            return n, dt.date(int(parts["y"]), month, int(parts["d"]))
        except ValueError:
            return n, None
    return None, None


def curated_rows(rows):
    """(curated tuple, swapped, layout) per kept record."""
    out = []
    for t in postings_clean(rows):
        merged, swapped = merge_salary(t)
        merged = tuple(None if v is None else strip_blanks(v) for v in merged)
        layout, day = parse_date(merged[7])
        out.append((merged[:7] + (day,) + merged[8:], swapped, layout))
    return out


def postings_curated(rows):
    return [c for c, _, _ in curated_rows(rows)]


def postings_curated_audit(rows):
    base = postings_clean_audit(rows)
    cur = curated_rows(rows)
    return base + [
        (6, "salary_swapped", sum(1 for _, s, _ in cur if s)),
        (7, "salary_unknown", sum(1 for c, _, _ in cur if c[5] is None)),
        (8, "date_rewritten", sum(1 for c, _, lay in cur if c[7] is not None and lay != 0)),
        (9, "date_unknown", sum(1 for c, _, _ in cur if c[7] is None)),
    ]


def midpoint(rng):
    m = re.fullmatch(r"([0-9]{1,18})-([0-9]{1,18})", rng or "")
    return (int(m.group(1)) + int(m.group(2))) // 2 if m else None


# ---------------------------------------------------------------- feed A

def result_records(rows):
    out = []
    for r in distinct_lines(rows):
        f = frame(r["line"])
        if f in ("", "[", "]"):
            continue
        obj = loads_object(f)
        fields = None
        if obj is not None:
            res = obj.get("result")
            res = res if isinstance(res, dict) else {}
            fields = [as_text(res.get(k)) for k in RESULT_KEYS]
        out.append((r, fields))
    return out


def postings_flatten(rows):
    out = []
    for _, f in result_records(rows):
        if f is None:
            continue
        filled = tuple("" if v is None else v for v in f)
        if filled[0] != "":
            out.append(filled)
    return out


# ---------------------------------------------------------------- hotels

def hotel_lines(rows):
    """(row, kind, fields) for every non-empty line."""
    out = []
    for r in distinct_lines(rows):
        if r["line"] == "":
            continue
        fields = next(csv.reader([r["line"]]))
        if fields and fields[0] == "SEQ":
            out.append((r, "header", fields))
        elif len(fields) != 26:
            out.append((r, "malformed", fields))
        else:
            out.append((r, "data", [None if v == "NULL" else v for v in fields]))
    return out


def hotels_drop_sparse(rows):
    return [tuple(f) for _, k, f in hotel_lines(rows) if k == "data" and sum(v is None for v in f) <= 3]


def hotels_drop_sparse_audit(rows):
    lines = hotel_lines(rows)
    header = sum(k == "header" for _, k, _ in lines)
    data = [(k, f) for _, k, f in lines if k != "header"]
    malformed = sum(k == "malformed" for k, _ in data)
    sparse = sum(k == "data" and sum(v is None for v in f) > 3 for k, f in data)
    return [(1, "header", header), (2, "data_lines", len(data)), (3, "malformed", malformed),
            (4, "sparse", sparse), (5, "kept", len(data) - malformed - sparse)]


def city_capacity(rows):
    acc = defaultdict(lambda: [0, 0])
    for _, k, f in hotel_lines(rows):
        if k != "data":
            continue
        rooms = digits(f[8])
        if f[3] is None or f[4] is None or rooms is None:
            continue
        acc[(f[3], f[4])][0] += 1
        acc[(f[3], f[4])][1] += rooms
    return sorted((p, c, n, r) for (p, c), (n, r) in acc.items())


def rate(text):
    if text is None or not re.fullmatch(r"[0-9]+(\.[0-9]+)?%", text):
        return None
    return Decimal(text[:-1]) / 100


def province_rejection_rate(rows, index=22):
    acc = defaultdict(list)
    for f in hotels_drop_sparse(rows):
        r = rate(f[index])
        if f[3] is not None and r is not None:
            acc[f[3]].append(r)
    return sorted((p, float(sum(v) / len(v))) for p, v in acc.items())


def hotel_current_snapshot(rows):
    best = {}
    for r, k, f in hotel_lines(rows):
        if k != "data" or f[0] is None:
            continue
        order = (r["loaded_at"], r["file_name"], r["byte_offset"])
        if f[0] not in best or order > best[f[0]][0]:
            best[f[0]] = (order, tuple(f) + (r["loaded_at"],))
    return [v for _, v in best.values()]


# ---------------------------------------------------------------- skills and rolls

def tags(text):
    pieces = [strip_blanks(p).lower() for p in text.replace("【", "").replace("】", "").split(",")]
    return [p for p in pieces if p != ""]


def skill_frequency(rows):
    c = Counter(t for r in distinct_lines(rows) for t in tags(r["line"]))
    return sorted(c.items())


def slash_date(text):
    m = re.fullmatch(r"(\d{4})/(\d{1,2})/(\d{1,2})", text, flags=re.ASCII)
    try:
        return dt.date(*map(int, m.groups())) if m else None
    except ValueError:
        return None


def benefit_roll_load(rows):
    out = []
    for r in distinct_lines(rows):
        text = r["line"][1:] if r["line"].startswith("﻿") else r["line"]
        if text == "":
            continue
        f = text.split(",")
        if len(f) != 11:
            continue
        out.append((digits(f[0]),) + tuple(v if v != "" else None for v in f[1:9]) + (slash_date(f[9]), digits(f[10])))
    return out
